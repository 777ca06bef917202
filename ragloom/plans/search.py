"""Search jobs: exact and cell-probing top-k over a snapshot, context, prompts and answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ragloom.functions.prompts import render_prompt
from ragloom.operators import corpus as ops
from ragloom.operators.cells import SEARCH_GAIN, assign_cells, train_cells
from ragloom.operators.coded_index import CodedIndex
from ragloom.operators.embed import embed_column, embed_distinct_texts, spread
from ragloom.operators.generate import generate
from ragloom.operators.index import ParquetIndex, index_entries, loadable_rows
from ragloom.operators.models import DigestGenerator, HashingEmbedder
from ragloom.operators.search import (
    assemble_context as join_hits,
    cell_count,
    knn_cells,
    knn_join,
    topn_k,
    valid_vectors,
    with_score,
)
from ragloom.operators import search as ops_search
from ragloom.operators.answers import latest_versions
from ragloom.plans.corpus import KEYWORD_CHUNK_POSITIONS_SQL, chunk_ordinal
from ragloom.plans.hash_sql import hash_embedding_ctes
from ragloom.sources.snapshots import latest_date
from ragloom.sources.tables import checkpointed, read_table, work_dir

# Model and dimension of the stored snapshot vectors that search and the index accept.
SNAPSHOT_MODEL = "embed-base-128"
SNAPSHOT_DIM = 128
HIT_COLS = ["answer_id", "chunk_no", "chunk"]

_FINITE = "list_bool_and(list_transform({v}, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))"
_NONZERO = "list_sum(list_transform({v}, lambda x: x::DOUBLE * x::DOUBLE)) > 0"
_COS = ("list_dot_product({a}::DOUBLE[], {b}::DOUBLE[]) / (sqrt(list_dot_product({a}::DOUBLE[], {a}::DOUBLE[]))"
        " * sqrt(list_dot_product({b}::DOUBLE[], {b}::DOUBLE[])))")

_EXACT_HITS = f"""
cand AS (
  SELECT DISTINCT ce.* FROM chunk_embeddings ce
  WHERE exec_date = (SELECT max(exec_date) FROM chunk_embeddings) AND model = 'embed-base-128'
    AND embedding IS NOT NULL AND len(embedding) = 128 AND {_FINITE.format(v='embedding')} AND {_NONZERO.format(v='embedding')}),
q AS (
  SELECT DISTINCT av.ask_id, coalesce(a.topn, 10) AS k, av.embedding
  FROM ask_vectors av JOIN asks a USING (ask_id)
  WHERE av.model = 'embed-base-128' AND av.embedding IS NOT NULL AND len(av.embedding) = 128
    AND {_FINITE.format(v='av.embedding')} AND {_NONZERO.format(v='av.embedding')}),
scored AS (
  SELECT q.ask_id, q.k, c.answer_id, c.chunk_no, c.chunk, {_COS.format(a='q.embedding', b='c.embedding')} AS cosine
  FROM q, cand c WHERE q.k > 0),
hits AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ask_id ORDER BY cosine DESC,
      answer_id DESC NULLS LAST, chunk_no DESC NULLS LAST, chunk DESC NULLS LAST) AS rank FROM scored)
  WHERE rank <= k)"""

EXACT_TOP_K_HITS_SQL = f"""WITH {_EXACT_HITS}
SELECT ask_id, rank::INT AS rank, answer_id, chunk_no, chunk, cosine, round_even((1 + cosine) / 2, 3) AS score FROM hits
"""

_CONTEXTS = _EXACT_HITS + """,
ctx AS (
  SELECT a.ask_id, a.question, count(h.rank)::INT AS n_hits,
         coalesce(string_agg(chr(10) || ' AI: ' || h.chunk, '' ORDER BY h.rank), '') AS context
  FROM asks a LEFT JOIN hits h USING (ask_id) WHERE a.question IS NOT NULL GROUP BY a.ask_id, a.question),
prompts AS (
  SELECT *, chr(10) || 'With the conversation context: ' || context || chr(10) || 'Please answer ' || question
            || chr(10) || chr(10) AS prompt FROM ctx)"""

QUESTION_CONTEXTS_SQL = f"WITH {_CONTEXTS}\nSELECT ask_id, n_hits, context FROM prompts"
QUESTION_PROMPTS_SQL = f"WITH {_CONTEXTS}\nSELECT ask_id, prompt FROM prompts"
QUESTION_ANSWERS_SQL = f"WITH {_CONTEXTS}\nSELECT ask_id, 'ans-' || substr(md5(prompt), 1, 8) AS answer FROM prompts"
ANSWERED_QUESTIONS_SQL = (
    f"WITH {_CONTEXTS}\nSELECT ask_id, question, n_hits, prompt, 'ans-' || substr(md5(prompt), 1, 8) AS answer FROM prompts"
)

KEYWORD_CORPUS_SEARCH_SQL = (
    """WITH d AS (SELECT DISTINCT answer_id, text FROM answers
      WHERE text IS NOT NULL AND length(text) > 0 AND contains(text, 'game') AND contains(text, 'hardware')),
kc AS (SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk
       FROM (SELECT answer_id, text, unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d)),
aq AS (SELECT ask_id, question, coalesce(topn, 10) AS k FROM asks WHERE question IS NOT NULL),"""
    + hash_embedding_ctes("kc", ["answer_id", "chunk_no", "chunk"], "chunk", "ce") + ","
    + hash_embedding_ctes("aq", ["ask_id"], "question", "qe")
    + f""",
scored AS (
  SELECT q.ask_id, q.k, c.answer_id, c.chunk_no, c.chunk, {_COS.format(a='q.embedding', b='c.embedding')} AS cosine
  FROM qe q, ce c WHERE q.k > 0 AND {_NONZERO.format(v='q.embedding')} AND {_NONZERO.format(v='c.embedding')})
SELECT ask_id, rank::INT AS rank, answer_id, chunk_no, chunk, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY ask_id ORDER BY cosine DESC, answer_id DESC NULLS LAST,
         chunk_no DESC NULLS LAST, chunk DESC NULLS LAST) AS rank FROM scored) WHERE rank <= k
"""
)


#: Share of a sample's exact hits that the probed cells must hold; leaves room above 0.9 for the other questions.
SEARCH_RECALL = 0.95


def snapshot_candidates(spark: SparkSession, root: str, exec_date=None, model: str = SNAPSHOT_MODEL, dim: int = SNAPSHOT_DIM) -> DataFrame:
    """Searchable rows of one snapshot date (default the latest), exact repeats once.

    The date is resolved to a literal first, so the filter prunes partitions and
    row groups of a date-partitioned snapshot table.
    """
    snap = read_table(spark, root, "chunk_embeddings")
    day = exec_date or latest_date(snap)
    rows = snap.filter((F.col("exec_date") == F.lit(day)) & (F.col("model") == F.lit(model)))
    return valid_vectors(rows, "embedding", dim).dropDuplicates()


def question_vectors(spark: SparkSession, root: str, model: str = SNAPSHOT_MODEL, dim: int = SNAPSHOT_DIM) -> DataFrame:
    """Questions with a usable vector of ``model``: ``ask_id, k, qvec``."""
    vecs = valid_vectors(read_table(spark, root, "ask_vectors").filter(F.col("model") == F.lit(model)), "embedding", dim)
    asks = read_table(spark, root, "asks").select("ask_id", topn_k().alias("k"))
    return vecs.select("ask_id", F.col("embedding").alias("qvec")).dropDuplicates(["ask_id", "qvec"]).join(asks, "ask_id")


def knn_exact(spark: SparkSession, root: str, exec_date=None) -> DataFrame:
    """For every question vector, its k most similar stored chunks by cosine, exactly."""
    cands = snapshot_candidates(spark, root, exec_date).select(*HIT_COLS, F.col("embedding").alias("cvec"))
    hits = knn_join(question_vectors(spark, root), cands, ["ask_id"], HIT_COLS, "qvec", "cvec", "k")
    return with_score(hits)


def _asked(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asks").filter(F.col("question").isNotNull()).select("ask_id", "question")


def assemble_context(spark: SparkSession, root: str) -> DataFrame:
    """Each question's hits joined best first into the context its prompt receives."""
    return join_hits(_asked(spark, root), knn_exact(spark, root)).select("ask_id", "n_hits", "context")


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The answering prompt for each question, filled with its retrieved context."""
    ctx = join_hits(_asked(spark, root), knn_exact(spark, root))
    return ctx.select("ask_id", render_prompt("context", "question").alias("prompt"))


def generate_answers(spark: SparkSession, root: str) -> DataFrame:
    """One completion per prompt from the pluggable generator."""
    return generate(render_prompts(spark, root), DigestGenerator()).select("ask_id", "answer")


def batch_question_answering(spark: SparkSession, root: str) -> DataFrame:
    """A whole table of questions answered at once: retrieve, build context, prompt, generate."""
    ctx = join_hits(_asked(spark, root), knn_exact(spark, root))
    prompts = ctx.select("ask_id", "question", "n_hits", render_prompt("context", "question").alias("prompt"))
    return generate(prompts, DigestGenerator()).select("ask_id", "question", "n_hits", "prompt", "answer")


def notebook_exact_search(spark: SparkSession, root: str) -> DataFrame:
    """Interactive search: keyword corpus chunks and questions embedded alike, ranked by cosine.

    Embedded chunks and questions are checkpointed before the search so the model
    runs once for each, however many passes the search plan makes.
    """
    emb = HashingEmbedder(128)
    kept = ops.keyword_filter(ops.distinct_answers(read_table(spark, root, "answers")))
    chunks = ops.chunk_text(kept, 512, 5120)
    corpus = embed_column(spread(chunks), emb, "chunk", out_col="cvec")
    corpus = checkpointed(valid_vectors(corpus, "cvec"))
    asks = read_table(spark, root, "asks").filter(F.col("question").isNotNull())
    qs = asks.select("ask_id", "question", topn_k().alias("k"))
    qs = checkpointed(valid_vectors(embed_column(spread(qs), emb, "question", out_col="qvec", kind="query"), "qvec"))
    return knn_join(qs, corpus, ["ask_id"], HIT_COLS, "qvec", "cvec", "k")


def train_index_cells(spark: SparkSession, root: str, k: int = 16) -> DataFrame:
    """k cosine cluster centres of the latest snapshot's searchable vectors, with member counts."""
    cands = snapshot_candidates(spark, root)
    cents, counts = train_cells(cands, "embedding", k)
    rows = [(int(i), [float(x) for x in c], int(n)) for i, (c, n) in enumerate(zip(cents, counts))]
    return spark.createDataFrame(rows, "cell INT, centroid ARRAY<DOUBLE>, n_members BIGINT")


def build_cell_index(spark: SparkSession, root: str, cells: int | None = None, num_candidates: int = 20):
    """Searchable rows of the latest snapshot with their cell, plus centroids and cell sizes.

    Without ``cells``, the count follows :func:`cell_count` from the number of rows.
    """
    cands = checkpointed(snapshot_candidates(spark, root).select(*HIT_COLS, "embedding"))
    k = cells or cell_count(cands.count(), num_candidates)
    cents, _ = train_cells(cands, "embedding", k, least_gain=SEARCH_GAIN)
    index = checkpointed(assign_cells(cands, cents, "embedding").drop("cosine").withColumnRenamed("embedding", "cvec"))
    sizes = np.zeros(len(cents), dtype=np.int64)
    for r in index.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    return index, cents, sizes


def knn_approx(spark: SparkSession, root: str, num_candidates: int | None = None, index_uri: str | None = None) -> DataFrame:
    """Approximate top-k per question over compressed vectors, with exact cosines for the rows returned.

    The latest snapshot is indexed at ``index_uri``, which later calls search without building it again; without one the
    index serves this call alone. As many nearest cells are searched as held ``SEARCH_RECALL`` of the exact hits of a sample
    of the questions when the index was built. ``num_candidates`` rows per question (default twice its own k) are compared
    exactly.
    """
    questions = question_vectors(spark, root)
    index = CodedIndex(spark, index_uri or work_dir(spark, "coded-index"))
    if not index.complete:
        index.build(snapshot_candidates(spark, root), HIT_COLS, "embedding", questions, SEARCH_RECALL)
    questions = questions.withColumn("candidates", F.lit(num_candidates).cast("int") if num_candidates else 2 * F.col("k"))
    return with_score(index.search(questions, "ask_id", HIT_COLS, candidates="candidates"))


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Mean share of each question's exact hits that the approximate search returned.

    Hits are matched on ``ask_id`` and the chunk identity, nulls equal.
    """
    a = approx.select("ask_id", *HIT_COLS).alias("a")
    e = exact.select("ask_id", *HIT_COLS).alias("e")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ["ask_id", *HIT_COLS]]
    found = e.join(a, cond, "left_semi")
    per_q = exact.groupBy("ask_id").agg(F.count(F.lit(1)).alias("want")).join(
        found.groupBy("ask_id").agg(F.count(F.lit(1)).alias("got")), "ask_id", "left"
    )
    return per_q.agg(
        F.count(F.lit(1)).cast("long").alias("questions"),
        F.avg(F.coalesce(F.col("got"), F.lit(0)) / F.col("want")).alias("recall"),
    )


def approx_recall_report(spark: SparkSession, root: str, num_candidates: int = 20, probes=(1, 2, 4, 8, 16)) -> DataFrame:
    """Recall at k of cell probing against exact search, per number of probed cells.

    One row per probe count, plus ``n_probe = 0`` for the default rule of probing
    until ``num_candidates`` rows are covered.
    """
    index, cents, sizes = build_cell_index(spark, root, None, num_candidates)
    qs = checkpointed(question_vectors(spark, root))
    exact = checkpointed(knn_join(qs, index.drop("cell"), ["ask_id"], HIT_COLS, "qvec", "cvec", "k"))
    runs = [(0, num_candidates)] + [(p, 0) for p in probes if p <= len(cents)]
    parts = []
    for p, cover in runs:
        approx = knn_cells(qs, index, cents, ["ask_id"], HIT_COLS, "qvec", "cvec", "k", max(p, 1),
                           cell_sizes=sizes, num_candidates=cover)
        parts.append(recall_at_k(approx, exact).select(
            F.lit(int(p)).alias("n_probe"), F.lit(len(cents)).alias("cells"), "questions", "recall"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




def index_cell_balance(spark: SparkSession, root: str, num_candidates: int = 20) -> DataFrame:
    """Rows per index cell of the latest snapshot and each cell's share, to watch cell skew.

    A cell far above its share makes every probe of it expensive; the blocked kernel
    splits it, but a growing imbalance is the signal to retrain the cells.
    """
    index, cents, sizes = build_cell_index(spark, root, None, num_candidates)
    total = max(1, int(sizes.sum()))
    rows = [(int(c), int(n), float(n) / total) for c, n in enumerate(sizes)]
    return spark.createDataFrame(rows, "cell INT, n_rows BIGINT, share DOUBLE")


def recall_by_candidates(spark: SparkSession, root: str, budgets=(1, 2, 4)) -> DataFrame:
    """Recall at k of cell probing per candidate budget (1k, 2k and 4k rows), to size ``num_candidates``.

    Each question probes cells nearest first until they hold ``multiple x k`` rows;
    recall is against exact search over the same rows.
    """
    index, cents, sizes = build_cell_index(spark, root, None, 20)
    qs = checkpointed(question_vectors(spark, root))
    exact = checkpointed(knn_join(qs, index.drop("cell"), ["ask_id"], HIT_COLS, "qvec", "cvec", "k"))
    parts = []
    for m in budgets:
        probe = qs.withColumn("_budget", F.lit(int(m)) * F.col("k"))
        approx = knn_cells(probe, index, cents, ["ask_id"], HIT_COLS, "qvec", "cvec", "k", 1,
                           cell_sizes=sizes, num_candidates="_budget")
        parts.append(recall_at_k(approx, exact).select(
            F.lit(int(m)).alias("candidates_per_hit"), F.lit(len(cents)).alias("cells"), "questions", "recall"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STORED_HITS_WITH_CHUNKS_SQL = f"""
WITH c AS ({KEYWORD_CHUNK_POSITIONS_SQL})
SELECT h.ask_id, h.rank, h.position, c.answer_id, c.chunk_no, c.chunk
FROM (SELECT DISTINCT ask_id, rank, position FROM stored_hits) h LEFT JOIN c ON c.chunk_ord = h.position
"""

CHUNKS_LIKE_GAMING_PC_SQL = (
    f"WITH kc AS ({KEYWORD_CHUNK_POSITIONS_SQL}), q AS (SELECT 1 AS id, 'choices of gaming pc' AS question),"
    + hash_embedding_ctes("kc", ["chunk_ord"], "chunk", "ce") + ","
    + hash_embedding_ctes("q", ["id"], "question", "qe")
    + f""",
scored AS (SELECT c.chunk_ord, c.answer_id, c.chunk_no, c.chunk, {_COS.format(a='q.embedding', b='c.embedding')} AS cosine
           FROM qe q, ce c WHERE {_NONZERO.format(v='c.embedding')})
SELECT (row_number() OVER (ORDER BY cosine DESC, chunk_ord DESC))::INT AS rank, chunk_ord, cosine, answer_id, chunk_no, chunk
FROM scored ORDER BY rank LIMIT 10
"""
)

SOURCES_PER_QUESTION_SQL = f"""WITH {_EXACT_HITS},
latest AS (
  SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY ingested_at DESC, votes DESC NULLS LAST,
         text DESC NULLS LAST, posted_at DESC, thread_id DESC) = 1)
SELECT h.ask_id, h.answer_id, min(h.rank)::INT AS best_rank, count(*) AS n_chunks, any_value(l.thread_id) AS thread_id,
       any_value(l.votes) AS votes, any_value(l.posted_at) AS posted_at
FROM hits h LEFT JOIN latest l USING (answer_id) WHERE h.answer_id IS NOT NULL GROUP BY h.ask_id, h.answer_id
"""

REPEATED_QUESTIONS_SQL = r"""
WITH q AS (SELECT ask_id, question, trim(regexp_replace(lower(question), '[ \t\r\n]+', ' ', 'g')) AS norm
           FROM asks WHERE question IS NOT NULL)
SELECT norm AS normalized, count(*) AS asks, count(DISTINCT question) AS forms, min(ask_id) AS first_ask_id
FROM q GROUP BY norm HAVING count(*) > 1
"""


def repeated_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions asked more than once up to case and spacing: how often an answer could be reused.

    Questions are lower-cased, runs of spaces, tabs and line breaks become one space
    and the ends are trimmed; one row per normalised form asked more than once.
    """
    asked = read_table(spark, root, "asks").filter(F.col("question").isNotNull())
    norm = F.trim(F.regexp_replace(F.lower("question"), "[ \\t\\r\\n]+", " "))
    grouped = asked.select("ask_id", "question", norm.alias("normalized")).groupBy("normalized").agg(
        F.count(F.lit(1)).cast("long").alias("asks"),
        F.countDistinct("question").cast("long").alias("forms"),
        F.min("ask_id").alias("first_ask_id"),
    )
    return grouped.filter(F.col("asks") > 1)


def hit_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored hits, kept as bare positions in the flat chunk list, resolved back to their chunks."""
    hits = read_table(spark, root, "stored_hits").select("ask_id", "rank", "position").distinct()
    chunks = chunk_ordinal(spark, root).withColumnRenamed("chunk_ord", "position")
    return ops_search.hit_lookup(hits, chunks, key="position")


def top_k_similar(spark: SparkSession, root: str, question: str = "choices of gaming pc", k: int = 10) -> DataFrame:
    """The ``k`` chunks of the keyword corpus most similar to one typed question, best first.

    A question without tokens has no direction and gives no rows.
    """
    embedder = HashingEmbedder(128)
    chunks = embed_column(spread(chunk_ordinal(spark, root)), embedder, "chunk")
    vector = embedder.embed([question], kind="query")[0]
    top = ops_search.top_k_similar(chunks, vector, max(0, k), cid=["chunk_ord", "answer_id", "chunk_no", "chunk"])
    best_first = Window.orderBy(F.col("cosine").desc(), F.col("chunk_ord").desc())  # over k rows at most
    return top.select(F.row_number().over(best_first).alias("rank"), "chunk_ord", "cosine", "answer_id", "chunk_no", "chunk")


def answer_sources(spark: SparkSession, root: str) -> DataFrame:
    """The forum answers behind each question's hits, with what a reader needs to check them.

    An answer counts once per question with its best rank and number of hits; one that the
    corpus no longer holds keeps its row without thread, votes and posting time.
    """
    hits = knn_exact(spark, root).filter(F.col("answer_id").isNotNull())
    cited = hits.groupBy("ask_id", "answer_id").agg(F.min("rank").alias("best_rank"), F.count("*").alias("n_chunks"))
    latest = latest_versions(read_table(spark, root, "answers")).select("answer_id", "thread_id", "votes", "posted_at")
    return cited.join(latest, "answer_id", "left").select("ask_id", "answer_id", "best_rank", "n_chunks", "thread_id", "votes", "posted_at")


HITS_AFTER_MODEL_SWITCH_SQL = (
    f"WITH {_EXACT_HITS}," + """
nc AS (SELECT DISTINCT answer_id, chunk_no, chunk FROM chunk_embeddings WHERE exec_date = (SELECT max(exec_date) FROM chunk_embeddings)),
nq AS (SELECT ask_id, question, coalesce(topn, 10) AS k FROM asks WHERE question IS NOT NULL),"""
    + hash_embedding_ctes("nc", ["answer_id", "chunk_no", "chunk"], "chunk", "nce") + ","
    + hash_embedding_ctes("nq", ["ask_id"], "question", "nqe")
    + f""",
ns AS (SELECT q.ask_id, q.k, c.answer_id, c.chunk_no, c.chunk, {_COS.format(a='q.embedding', b='c.embedding')} AS cosine
       FROM nqe q, nce c WHERE q.k > 0 AND {_NONZERO.format(v='q.embedding')} AND {_NONZERO.format(v='c.embedding')}),
nh AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ask_id ORDER BY cosine DESC, answer_id DESC NULLS LAST,
              chunk_no DESC NULLS LAST, chunk DESC NULLS LAST) AS rank FROM ns) WHERE rank <= k),
b AS (SELECT ask_id, answer_id, chunk_no, chunk, min(rank) AS r, 0 AS new FROM hits GROUP BY ALL
      UNION ALL SELECT ask_id, answer_id, chunk_no, chunk, min(rank), 1 FROM nh GROUP BY ALL),
m AS (SELECT ask_id, count(*) FILTER (WHERE new = 0) AS o, count(*) FILTER (WHERE new = 1) AS n, max(r) = 1 AND count(*) = 2 AS best
      FROM b GROUP BY ask_id, answer_id, chunk_no, chunk)
SELECT ask_id, coalesce(sum(o), 0)::INT AS old_hits, coalesce(sum(n), 0)::INT AS new_hits, coalesce(sum(o * n), 0)::INT AS shared,
       coalesce(bool_or(best), false) AS same_best
FROM nq LEFT JOIN m USING (ask_id) GROUP BY ask_id
"""
)


def embedding_model_switch(spark: SparkSession, root: str) -> DataFrame:
    """How each question's hits change when the latest snapshot's chunks move to another embedding model.

    Every chunk is embedded anew, whatever its old vector, and written as an index of its
    own beside the old one, which stays as it is. One row per question: distinct chunks
    found before and after, those found both times, and whether the best hit is the same.
    """
    embedder, base = HashingEmbedder(128), work_dir(spark, "embedding_model_switch")
    snap = read_table(spark, root, "chunk_embeddings")
    chunks = snap.filter(F.col("exec_date") == F.lit(latest_date(snap))).select(*HIT_COLS).distinct()
    corpus = checkpointed(embed_distinct_texts(chunks, embedder))
    index = ParquetIndex(spark, f"{base}/index-{embedder.name}")
    index.create(f"answers-{embedder.name}", embedder.name, embedder.dim)
    index.load(index_entries(loadable_rows(corpus, embedder.name, embedder.dim)))

    asks = read_table(spark, root, "asks").filter(F.col("question").isNotNull())
    questions = embed_column(spread(asks.select("ask_id", "question", topn_k().alias("k"))), embedder, "question", out_col="qvec", kind="query")
    after = knn_join(checkpointed(valid_vectors(questions, "qvec")), valid_vectors(corpus.withColumnRenamed("embedding", "cvec"), "cvec"),
                     ["ask_id"], HIT_COLS, "qvec", "cvec", "k")
    found = lambda hits, name: hits.select("ask_id", *HIT_COLS, F.lit(name).alias("model"), "rank")
    both = found(knn_exact(spark, root), "old").unionByName(found(after, "new"))
    rank = lambda name: F.min(F.when(F.col("model") == name, F.col("rank"))).alias(name)
    changes = both.groupBy("ask_id", *HIT_COLS).agg(rank("old"), rank("new")).groupBy("ask_id").agg(
        F.count("old").alias("old_hits"), F.count("new").alias("new_hits"), F.count(F.col("old") + F.col("new")).alias("shared"),
        F.max((F.col("old") == 1) & (F.col("new") == 1)).alias("same_best"))
    counts = [F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in ("old_hits", "new_hits", "shared")]
    return asks.select("ask_id").join(changes, "ask_id", "left").select("ask_id", *counts, F.coalesce("same_best", F.lit(False)).alias("same_best"))
