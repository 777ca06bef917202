"""Corpus jobs over ``answers``: lengths, filters, cuts, samples, chunks and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.text import CHUNK_SIZE, DEFAULT_KEYWORDS, MAX_CHARS, chunk_count, text_length
from ragloom.operators import corpus as ops
from ragloom.sources.tables import read_table

ANSWER_LENGTHS_SQL = """
SELECT answer_id, length(text)::INT AS answer_len_in_char FROM answers
"""

ANSWERS_WITH_ALL_KEYWORDS_SQL = """
SELECT answer_id, thread_id, text FROM answers
WHERE text IS NOT NULL AND length(text) > 0 AND contains(text, 'game') AND contains(text, 'hardware')
"""

ANSWERS_CUT_TO_5120_SQL = """
SELECT answer_id, substr(text, 1, 5120) AS text FROM answers
"""

ANSWERS_RANKED_BY_LENGTH_SQL = """
SELECT answer_id, length(text)::INT AS answer_len_in_char,
       row_number() OVER (ORDER BY length(text) DESC, answer_id, text) AS len_rank
FROM (SELECT DISTINCT answer_id, text FROM answers WHERE text IS NOT NULL)
"""

ANSWER_CHUNKS_SQL = """
WITH d AS (SELECT DISTINCT answer_id, text FROM answers WHERE text IS NOT NULL AND length(text) > 0),
n AS (SELECT answer_id, text, unnest(range(0, CAST(ceil(length(text) / 512.0) AS BIGINT))) AS i FROM d)
SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk FROM n
"""

KEYWORD_CHUNK_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT answer_id, text FROM answers
           WHERE text IS NOT NULL AND contains(text, 'game') AND contains(text, 'hardware')),
n AS (SELECT answer_id, text, length(text) AS len,
             unnest(range(0, CAST(ceil(least(length(text), 5120) / 512.0) AS BIGINT))) AS i FROM d)
SELECT answer_id, i::INT AS chunk_no, substr(text, (i * 512 + 1)::BIGINT, 512) AS chunk,
       row_number() OVER (ORDER BY len DESC, answer_id, text, i) - 1 AS chunk_ord
FROM n
"""

ROWS_PER_EMBEDDING_STAGE_SQL = """
WITH d AS (SELECT DISTINCT answer_id, text FROM answers WHERE text IS NOT NULL),
l AS (SELECT text, length(text) AS len, contains(text, 'game') AND contains(text, 'hardware') AS kw FROM d)
SELECT 'corpus' AS stage, (SELECT count(*) FROM answers) AS n_rows
UNION ALL SELECT 'answers', count(*) FROM l
UNION ALL SELECT 'filtered', count(*) FILTER (WHERE kw AND len > 0) FROM l
UNION ALL SELECT 'chunks_full', sum(ceil(len / 512.0))::BIGINT FROM l
UNION ALL SELECT 'chunks_cut', sum(ceil(least(len, 5120) / 512.0))::BIGINT FROM l
UNION ALL SELECT 'chunks_filtered', coalesce(sum(ceil(least(len, 5120) / 512.0)) FILTER (WHERE kw), 0)::BIGINT FROM l
UNION ALL SELECT 'embedded', coalesce(sum(ceil(least(len, 5120) / 512.0)) FILTER (WHERE kw), 0)::BIGINT FROM l
"""


def answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "answers")


def answer_text_length(spark: SparkSession, root: str) -> DataFrame:
    """Every answer row with its text length in code points, the key the corpus is sorted by."""
    df = answers(spark, root).select("answer_id", "text")
    return ops.with_text_length(df).select("answer_id", "answer_len_in_char")


def keyword_filter(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Answer rows whose text holds every keyword, as the embedding job selects them."""
    df = answers(spark, root).select("answer_id", "thread_id", "text")
    return ops.keyword_filter(df, keywords)


def truncate_text(spark: SparkSession, root: str, max_chars: int = MAX_CHARS) -> DataFrame:
    """Every answer row cut to its first ``max_chars`` code points."""
    return ops.truncate_text(answers(spark, root).select("answer_id", "text"), max_chars)


def sample_answers(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of answer ids, all rows of a kept id included."""
    return ops.keyed_sample(answers(spark, root), fraction, seed)


def chunk_answers(spark: SparkSession, root: str, size: int = CHUNK_SIZE, max_chars: int | None = None) -> DataFrame:
    """Distinct answers cut into fixed-size chunks with their position."""
    return ops.chunk_text(ops.distinct_answers(answers(spark, root)), size, max_chars)


def answers_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Distinct answers ranked longest first, the sorted corpus the chunk positions follow."""
    return ops.answers_by_length(ops.distinct_answers(answers(spark, root)))


def chunk_ordinal(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Dense chunk positions over the keyword corpus, longest answers first."""
    kept = ops.keyword_filter(ops.distinct_answers(answers(spark, root)), keywords)
    return ops.chunk_ordinal(kept)


def answer_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length percentiles and the exact maximum, to size the cut and chunk budget."""
    return ops.length_quantiles(ops.distinct_answers(answers(spark, root)))


def stage_counts(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows left at each stage of the embedding job.

    Chunk counts come from text lengths, so no model runs. ``embedded`` equals
    ``chunks_filtered``: a batch answered with fewer vectors than texts fails its task.
    """
    raw = answers(spark, root)
    distinct = ops.distinct_answers(raw)
    totals = ops.chunk_counts(distinct, keywords)
    columns = {n: n for n in ["answers", "filtered", "chunks_full", "chunks_cut", "chunks_filtered"]}
    columns["embedded"] = "chunks_filtered"
    stack = F.explode(
        F.array(*[F.struct(F.lit(n).alias("stage"), F.col(c).cast("long").alias("n_rows")) for n, c in columns.items()])
    )
    middle = totals.select(stack.alias("s")).select("s.stage", "s.n_rows")
    first = raw.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(F.lit("corpus").alias("stage"), "n_rows")
    out = first.unionByName(middle)
    return out.select("stage", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def distinct_chunk_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Exact chunk count and estimated distinct chunk texts, to size model work up front."""
    return ops.distinct_chunk_estimate(ops.distinct_answers(answers(spark, root)))


ROWS_AND_CHUNKS_PER_THREAD_SQL = """
WITH r AS (SELECT thread_id, count(*) AS n_rows FROM answers GROUP BY thread_id),
d AS (SELECT DISTINCT answer_id, thread_id, text FROM answers WHERE text IS NOT NULL),
c AS (SELECT thread_id, count(*) AS n_answers, sum(ceil(least(length(text), 5120) / 512.0))::BIGINT AS n_chunks FROM d GROUP BY thread_id),
t AS (SELECT sum(n_rows) AS total FROM r)
SELECT r.thread_id, r.n_rows, coalesce(c.n_answers, 0) AS n_answers, coalesce(c.n_chunks, 0) AS n_chunks,
       r.n_rows / t.total AS row_share
FROM r LEFT JOIN c USING (thread_id), t
"""


def thread_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct answers and embedding chunks per thread, with each thread's share of rows.

    A single megathread can hold a large share of the corpus; this sizes its part of
    the embedding work before a run. Counts aggregate map-side; the row total is a
    single number computed first.
    """
    raw = answers(spark, root)
    rows = raw.groupBy("thread_id").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = raw.select("answer_id", "thread_id", "text").filter(F.col("text").isNotNull()).dropDuplicates()
    chunks = distinct.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.sum(chunk_count(text_length("text"), CHUNK_SIZE, MAX_CHARS)).alias("n_chunks"),
    )
    total = max(1, raw.count())
    out = rows.join(chunks, "thread_id", "left").withColumn("_total", F.lit(total))
    return out.select(
        "thread_id",
        F.col("n_rows").cast("long"),
        F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"),
        F.coalesce("n_chunks", F.lit(0)).cast("long").alias("n_chunks"),
        (F.col("n_rows") / F.col("_total")).alias("row_share"),
    )


LATE_ARRIVALS_SQL = """
WITH a AS (SELECT floor(epoch(posted_at) / 86400)::BIGINT AS day, epoch(posted_at) AS p, epoch(ingested_at) AS i,
                  (floor((epoch(posted_at) - 21 * 3600) / 86400) + 1) * 86400 + 21 * 3600 AS next_run FROM answers)
SELECT (DATE '1970-01-01' + day::INT) AS posted_day, count(*) AS n_rows,
       count(*) FILTER (WHERE i >= next_run) AS missed_next_run,
       max(i - p) / 3600.0 AS max_delay_hours
FROM a GROUP BY day
"""


def late_arrivals(spark: SparkSession, root: str, run_hour_utc: int = 21) -> DataFrame:
    """Per UTC posting day: answers posted, how many arrived after the next daily run began, and the longest delay.

    Runs start at 05:00 UTC+8, that is 21:00 UTC. An answer is in time when it is
    ingested before the first run that starts after it was posted.
    Counting those that miss it sizes what as-of reruns and incremental runs pick up.
    Day arithmetic is on epoch seconds, so the session time zone plays no part.
    """
    raw = answers(spark, root)
    posted = F.unix_micros("posted_at") / F.lit(1_000_000.0)
    ingested = F.unix_micros("ingested_at") / F.lit(1_000_000.0)
    day = F.floor(posted / 86400).cast("long")
    run_second = int(run_hour_utc) * 3600
    cutoff = (F.floor((posted - run_second) / 86400) + 1) * 86400 + run_second
    rows = raw.select(day.alias("day"), (ingested >= cutoff).alias("missed"), (ingested - posted).alias("delay"))
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum(F.col("missed").cast("long")).cast("long").alias("missed_next_run"),
        (F.max("delay") / F.lit(3600.0)).alias("max_delay_hours"),
    )
    return agg.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("posted_day"),
                      "n_rows", "missed_next_run", "max_delay_hours")
