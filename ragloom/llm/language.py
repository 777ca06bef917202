"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

BINS = 1 << 14
LONGEST_GRAM = 3
#: Labelled texts per language that training reads at most (on average; chosen by a hash of the text).
TEXTS_PER_LANGUAGE = 4000
UNKNOWN = "und"
#: Code points handled at once, so that memory doesn't follow the length of a text.
PIECE = 1 << 20


@dataclass
class LanguageModel:
    """``weights[bin, k]`` is the log-probability of an n-gram bin in language ``languages[k]``."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to ``LONGEST_GRAM`` lower-cased characters occurs in the whole text."""
    counts = np.zeros(BINS, np.int64)
    for start in range(0, len(text), PIECE):
        piece = text[max(0, start - LONGEST_GRAM + 1):start + PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        again = min(start, LONGEST_GRAM - 1)  # characters of the piece before, for n-grams across the border
        grams = np.zeros_like(codes)
        for n in range(1, LONGEST_GRAM + 1):
            grams = (grams[:-1] if n > 1 else grams) * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            hashed = (grams[max(0, again - n + 1):] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BINS.bit_length() + 1)
            counts += np.bincount(hashed, minlength=BINS)
            if len(codes) <= n:
                break
    return counts


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and n-gram bin that a partition holds."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            totals[lang.as_py()] = totals.get(lang.as_py(), 0) + gram_counts(text.as_py())
    for lang, counts in totals.items():
        bins = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins), pa.string()), pa.array(bins, pa.int64()),
                                          pa.array(counts[bins], pa.int64())], names=["lang", "bin", "n"])


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from the columns ``lang`` and ``text``; rows with a null in either teach nothing.

    Training reads about ``texts_per_language`` texts of each language at most, and all of a rarer language.
    Counts are summed by Spark; the driver gets one number per language and n-gram bin.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    texts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BINS, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / texts[lang])]), F.col("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.filter(place < share).repartition(1 + len(languages) * texts_per_language // 1000)
    summed = (sample.mapInArrow(_partial_counts, "lang string, bin bigint, n bigint")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list("bin").alias("bins"), F.collect_list("n").alias("n")))
    counts = np.full((BINS, len(languages)), 0.5)
    for row in summed.collect():
        counts[row["bins"], languages.index(row["lang"])] += row["n"]
    priors = np.array([texts[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=0)))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The most probable language of each whole text and its posterior probability: ``{lang, score}``.

    A text that is null or has no letter, and every text under a model without languages, is ``und`` with score 0.
    Equal probabilities go to the language that sorts first.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        known, langs, scores = shared.value, [UNKNOWN] * len(texts), np.zeros(len(texts))
        for first in range(0, len(texts), 64):
            rows, bins, counts = [], [], []
            for row in range(first, min(first + 64, len(texts))):
                value = texts[row].as_py()
                if value and known.languages and any(map(str.isalpha, value)):
                    found = gram_counts(value)
                    rows.append(row)
                    bins.append(np.flatnonzero(found))
                    counts.append(found[bins[-1]])
            if not rows:
                continue
            starts = np.cumsum([0, *map(len, bins[:-1])])
            terms = known.weights[np.concatenate(bins)] * np.concatenate(counts)[:, None]
            logs = np.add.reduceat(terms, starts) + known.priors
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            scores[rows] = odds.max(axis=1) / odds.sum(axis=1)
            for row, best in zip(rows, logs.argmax(axis=1)):
                langs[row] = known.languages[best]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    # Called non-deterministic so that a filter on the result doesn't make Spark predict twice.
    return F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()(text)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by checksum of the id, that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every row of ``documents``, by a model trained on the rows that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
