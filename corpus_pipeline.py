"""From raw documents to a training corpus: language, near copies, benchmark leaks, personal data, mixing.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns it was given; the last adds
the training order. ``run`` writes every stage's result before the next reads it, so a lost executor costs no more than
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ragloom.llm import contamination, language, mixing, near_copies, personal_data
from ragloom.llm.tables import saved
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Posterior probability below which a text counts as being in no known language.
LEAST_CERTAINTY = 0.5


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and set ``lang`` to it.

    Documents without text or letters go, and those for which no language is more likely than all others together.
    """
    model = language.train(docs)
    found = unused(docs, "found_language")
    kept = docs.withColumn(found, language.language_of(spark, model, F.col("text"))).filter(
        (F.col(f"{found}.lang") != language.UNKNOWN) & (F.col(f"{found}.score") >= LEAST_CERTAINTY))
    return kept.withColumn("lang", F.col(f"{found}.lang")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (four-word shingles, at most four bits).

    Of rows that repeat both id and text one stays. Texts that share an id are judged one by one, so none of them is lost
    because another one is a copy. Documents without an id are kept once for each text.
    """
    digest = unused(docs, "text_digest")
    docs_by_text = docs.withColumn(digest, F.xxhash64("text"))
    groups = near_copies.near_copy_components(docs_by_text, shingle_words=4, radius=4, also=[digest])
    copies = saved(groups.filter("doc_id <> component_id").select("doc_id", digest).distinct(), "near-copies")
    return docs_by_text.join(copies, ["doc_id", digest], "left_anti").dropDuplicates(["doc_id", digest]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item (five-word shingles at a similarity of 0.8 or more)."""
    leaks = contamination.benchmark_items_in(spark, F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(leaks) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters of changed texts anew; every document stays."""
    ship_package(spark)
    name = unused(docs, "masked_text")
    masked = docs.withColumn(name, personal_data.mask_personal_data(F.col("text")))
    n_chars = F.when(F.col(name) != F.col("text"), F.length(name).cast("bigint")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).withColumn("text", F.col(name)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents into training order, sources interleaved by weights that follow the root of their sizes."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data masking", without_personal_data),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
