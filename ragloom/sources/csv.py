"""Semicolon-separated corpus files with quoted, multi-line text.

A record may span lines, so a line alone doesn't tell whether it begins one. Reading from left to right, a line begins
either a record or within a quoted field. Every split of a file is read for both cases at once and ends in one state for
each. Joined in order, these tell how each split really begins, and lines become records in parallel, however large the
file is. Quotes count as Spark's own reader counts them: only at the start of a field do they open one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ragloom.sources.shipping import ship_package
from ragloom.sources.snapshots import parquet_sink

CORRUPT = "_corrupt_record"
# Marks a quoted empty field while parsing, so it reads back as "" and not as null.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def ends_quoted(line: str, sep: str, quoted: bool) -> bool:
    """Whether a quoted field is open at the end of a line that begins within one or not.

    A quote in a quoted field ends it unless it is doubled; what follows up to the separator belongs to the field. A
    quote within an unquoted field is an ordinary character.
    """
    at = 0
    while True:
        if not quoted and line.startswith('"', at):
            quoted, at = True, at + 1
        if quoted:
            at = line.find('"', at)
            if at < 0:
                return True
            if line.startswith('"', at + 1):
                at += 2
                continue
            quoted = False
        at = line.find(sep, at)
        if at < 0:
            return False
        at += len(sep)


def _read_both_ways(sep: str):
    """Per line, how many records its split has begun so far, and whether a quoted field is open after it, in either case."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, begun = None, [False, True], [0, 0]
        for batch in batches:
            out = {"begun_if_outside": [], "begun_if_inside": [], "open_if_outside": [], "open_if_inside": []}
            for file, block, line in zip(*(batch[name].to_pylist() for name in ("file", "block", "value"))):
                if (file, block) != split:
                    split, inside, begun = (file, block), [False, True], [0, 0]
                begun = [n + (not quoted) for n, quoted in zip(begun, inside)]
                if '"' in line:
                    inside = [ends_quoted(line, sep, quoted) for quoted in inside]
                for name, value in zip(out, (*begun, *map(int, inside))):
                    out[name].append(value)
            for name, values in out.items():
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    return read


def csv_records(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The records of all files at ``path`` as text: ``file, record_no, record``, the header as record 0.

    Empty lines between records are left out.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value")
    counts = "begun_if_outside bigint, begun_if_inside bigint, open_if_outside bigint, open_if_inside bigint"
    read = lines.mapInArrow(_read_both_ways(sep), f"file string, block bigint, line bigint, value string, {counts}")
    # The last line's two states, packed behind its number: a maximum of numbers needs no sorting, however many lines there are.
    last = F.max(F.col("line") * 4 + F.col("open_if_outside") * 2 + F.col("open_if_inside"))
    blocks = read.groupBy("file", "block").agg(last.alias("last_line"), F.max("begun_if_outside").alias("if_outside"), F.max("begun_if_inside").alias("if_inside"))
    blocks = blocks.withColumn("end", F.struct((F.shiftright("last_line", 1) % 2).alias("open_if_outside"), (F.col("last_line") % 2).alias("open_if_inside")))
    in_order = Window.partitionBy("file").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A split ends in a state of its own, or keeps or turns the one it began in. So a split begins in the last such state
    # before it, turned as often as splits since then turned it.
    fixed, turns = F.col("end.open_if_outside") == F.col("end.open_if_inside"), F.col("end.open_if_outside") > F.col("end.open_if_inside")
    blocks = blocks.withColumn("turned", F.sum(turns.cast("long")).over(in_order))
    blocks = blocks.withColumn("last", F.last(F.when(fixed, F.struct(F.col("end.open_if_outside").alias("open"), "turned")), ignorenulls=True).over(earlier))
    before = F.coalesce(F.lag("turned").over(in_order), F.lit(0))
    inside = (F.coalesce("last.open", F.lit(0)) + before - F.coalesce("last.turned", F.lit(0))) % 2 == 1
    blocks = blocks.select("file", "block", inside.alias("inside"), F.when(inside, F.col("if_inside")).otherwise(F.col("if_outside")).alias("own"))
    blocks = blocks.select("file", "block", "inside", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("records_before"))
    begun = F.when(F.col("inside"), F.col("begun_if_inside")).otherwise(F.col("begun_if_outside"))
    # One row for each split, so lines stay where they are read.
    numbered = read.join(F.broadcast(blocks), ["file", "block"]).withColumn("record_no", F.col("records_before") + begun - 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    records = numbered.groupBy("file", "record_no").agg(F.array_join(parts["value"], "\n").alias("record"))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).filter("record <> ''")


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ";") -> DataFrame:
    """Read a headed CSV: quoted fields may hold the separator, doubled quotes and line breaks.

    An unquoted empty field reads as null and a quoted empty one as "". With a
    declared ``schema``, records that do not parse keep their raw text in
    ``_corrupt_record``; without one, types are inferred first, for which one task
    reads each file, so large files should come with a schema.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "emptyValue": _EMPTY_MARK, "multiLine": "true"}
    if schema is None:
        declared = spark.read.options(**options, header=True, inferSchema=True).csv(path).schema
        parsed = declared
    else:
        declared = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
        parsed = StructType([*declared.fields, StructField(CORRUPT, StringType(), True)])
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    rows = csv_records(spark, path, sep).filter("record_no > 0")
    df = rows.select(F.from_csv("record", parsed.toDDL(), options | {"lineSep": "\n"}).alias("row")).select("row.*")
    for f in declared.fields:
        if isinstance(f.dataType, StringType):
            df = df.withColumn(f.name, F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)))
    return df


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType | str, quarantine: str | None = None, sep: str = ";") -> DataFrame:
    """Convert a corpus CSV to zstd Parquet with a declared schema, losing no value.

    Records that fail to parse go to ``quarantine`` (raw text kept) instead of the
    output. The parsed rows are cached for the two writes, and the written Parquet
    is returned as re-read.
    """
    rows = csv_scan(spark, src, schema, sep).cache()
    try:
        bad = rows.filter(F.col(CORRUPT).isNotNull())
        good = rows.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
        if quarantine:
            parquet_sink(bad.select(CORRUPT), quarantine)
        parquet_sink(good, dst)
    finally:
        rows.unpersist()
    return spark.read.parquet(dst)
