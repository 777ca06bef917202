"""Interleaving sources by target weights, so that every stretch of the mix follows them.

Each source is cut into blocks of documents. With weight ``w`` out of a total of ``t``, block ``b`` of a source (from 0)
may take a turn from turn ``floor(b * t / w)`` on and must have had it before turn ``ceil((b + 1) * t / w)``. Giving each turn
to the waiting block with the earliest deadline meets all deadlines, which keeps every source within one block of its
share at every moment (proportional fair scheduling). The order repeats after ``t`` turns, so one period is planned and
each block finds its turn by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from ragloom.llm.tables import saved
from ragloom.sources.tables import read_table

BLOCK_DOCS = 32
#: Documents of a source that are numbered in one task.
BUCKET_DOCS = 2_000
#: Turns in a period, about: the precision of weights derived from sizes.
PERIOD = 1_000

#: One turn after another: ``done`` counts each source's blocks so far, ``turns`` lists whose turn it was.
PLAN = """
aggregate(
  sequence(0L, total - 1),
  named_struct('done', transform(weights, w -> 0L), 'turns', cast(array() AS array<int>)),
  (plan, turn) -> element_at(transform(
    array(array_min(filter(
      transform(weights, (w, s) -> if(plan.done[s] * total div w <= turn,
                                      named_struct('deadline', ((plan.done[s] + 1) * total + w - 1) div w, 'source', s), null)),
      waiting -> waiting IS NOT NULL)).source),
    next -> named_struct('done', transform(plan.done, (n, s) -> if(s = next, n + 1, n)), 'turns', concat(plan.turns, array(next)))), 1),
  plan -> plan.turns)
"""


def planned_turns(weights: DataFrame) -> DataFrame:
    """The turns of each source within one period: ``source, turns, total`` from ``source, weight`` (whole, positive).

    Planning takes time in proportion to the number of sources and the sum of their weights, not to their sizes.
    """
    listed = (weights.agg(F.array_sort(F.collect_list(F.struct("source", F.col("weight").cast("bigint").alias("weight")))).alias("listed"))
              .select(F.col("listed.source").alias("sources"), F.col("listed.weight").alias("weights"))
              .withColumn("total", F.aggregate("weights", F.lit(0).cast("bigint"), lambda a, b: a + b)).filter("total > 0"))
    turns = listed.select("sources", "total", F.posexplode(F.expr(PLAN)).alias("turn", "s"))
    return (turns.groupBy(F.element_at("sources", F.col("s") + 1).alias("source"), "total")
            .agg(F.array_sort(F.collect_list("turn")).alias("turns")))


def tempered_weights(sizes: DataFrame, period: int = PERIOD) -> DataFrame:
    """Weights in proportion to the square root of each source's ``size``: large sources lead, small ones are lifted."""
    everything = Window.partitionBy()
    return sizes.select("source", F.greatest(F.lit(1), F.round(period * F.sqrt("size") / F.sum(F.sqrt("size")).over(everything))).alias("weight"))


def mixed(docs: DataFrame, weights: DataFrame | None = None, job: str = "mixing") -> DataFrame:
    """All rows of ``docs`` in their mixed order, with ``mix_turn`` and ``mix_place`` (place in the block) added.

    ``weights`` gives whole positive numbers per ``source``; a source without one has weight 1, and without any weights
    they follow the square root of the sources' sizes. Within a source, documents come in a fixed shuffled order. While
    all sources last, each is within one block of its share; when one runs out, the rest keep their proportions. A null
    source is the source with the empty name. Columns of the result's two names are replaced.
    """
    source, bucket = F.coalesce("source", F.lit("")), F.col("mix_bucket")
    docs = docs.drop("mix_turn", "mix_place")
    buckets = 1 + docs.count() // BUCKET_DOCS
    docs = docs.withColumn("mix_source", source).withColumn("mix_bucket", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(buckets)))
    counted = saved(docs.groupBy("mix_source", "mix_bucket").agg(F.count("*").alias("n")), job)
    sizes = counted.groupBy(F.col("mix_source").alias("source")).agg(F.sum("n").alias("size"))
    if weights is None:
        weights = tempered_weights(sizes)
    else:
        weights = sizes.join(weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.max("weight").alias("weight")), "source", "left")
        weights = weights.select("source", F.coalesce("weight", F.lit(1)).alias("weight"))
    before = F.sum("n").over(Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = saved(counted.withColumn("mix_start", F.coalesce(before, F.lit(0))).drop("n"), job)
    turns = saved(planned_turns(weights).select(F.col("source").alias("mix_source"), F.col("turns").alias("mix_turns"), F.col("total").alias("mix_total")), job)
    within = Window.partitionBy("mix_source", "mix_bucket").orderBy("doc_id", "text")
    number = F.col("mix_start") + F.col("mix_number") - 1
    block, weight = F.floor(F.col("mix_number") / BLOCK_DOCS), F.size("mix_turns")
    turn = F.floor(block / weight) * F.col("mix_total") + F.element_at("mix_turns", (block % weight + 1).cast("int"))
    return (docs.withColumn("mix_number", F.row_number().over(within))
            .join(starts, ["mix_source", "mix_bucket"]).withColumn("mix_number", number).join(turns, "mix_source")
            .withColumn("mix_turn", turn).withColumn("mix_place", (F.col("mix_number") % BLOCK_DOCS).cast("int"))
            .drop("mix_source", "mix_bucket", "mix_start", "mix_turns", "mix_total", "mix_number")
            .repartitionByRange("mix_turn", "mix_place").sortWithinPartitions("mix_turn", "mix_place"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in the order in which training should read them, sources mixed by tempered weights."""
    return mixed(read_table(spark, root, "documents"))
