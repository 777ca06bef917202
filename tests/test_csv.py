"""Semicolon-separated files with quoted, multi-line text: nothing lost, however the file is split."""

import random

import pytest
from pyspark.sql import functions as F

from ragloom.sources.csv import csv_records, csv_scan, csv_to_parquet

SCHEMA = "answer_id BIGINT, thread_id BIGINT, text STRING"


@pytest.fixture(params=[64, 1 << 27])
def split_bytes(spark, request):
    """Read files in splits of a few words, so that records cross many of them, and whole."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, str(request.param))
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def written(folder, rows, newline="\n"):
    quoted = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    lines = ["answer_id;thread_id;text", *(f"{a};{t};{quoted(x)}" for a, t, x in rows)]
    folder.mkdir()
    (folder / "part.csv").write_bytes((newline.join(lines) + newline).encode())
    return str(folder)


ODD = [(1, 1, "a;b"), (2, 1, None), (3, 1, ""), (4, 2, 'say "hi"\nthen; "bye"'), (5, 2, "\r\nx\r\n\r\ny\r"), (6, 2, " pad "), (6, 2, " pad "),
       (7, 3, '"'), (8, 3, '""\n""'), (9, 3, "\n" * 200), (10, 3, "日本語 é 😀;\n" * 60), (11, 4, "\\"), (12, 4, "last")]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_every_value_survives(spark, tmp_path, split_bytes, newline):
    got = csv_scan(spark, written(tmp_path / "in", ODD, newline), SCHEMA)
    assert sorted(map(tuple, got.select("answer_id", "thread_id", "text").collect()), key=str) == sorted(ODD, key=str)
    assert got.filter("_corrupt_record IS NOT NULL").count() == 0


def test_records_are_numbered_within_their_file(spark, tmp_path, split_bytes):
    numbers = csv_records(spark, written(tmp_path / "in", ODD)).select("record_no").collect()
    assert sorted(r[0] for r in numbers) == list(range(len(ODD) + 1))


def test_unreadable_records_are_kept_apart(spark, tmp_path):
    source = written(tmp_path / "in", [("x", 1, "bad id"), (2, 2, "good")])
    good = csv_to_parquet(spark, source, str(tmp_path / "out"), SCHEMA, quarantine=str(tmp_path / "bad"))
    assert [tuple(r) for r in good.collect()] == [(2, 2, "good")]
    assert spark.read.parquet(str(tmp_path / "bad")).first()[0] == 'x;1;"bad id"'


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    got = csv_scan(spark, written(tmp_path / "in", [(1, 2, "a\nb")]))
    assert dict(got.dtypes) == {"answer_id": "int", "thread_id": "int", "text": "string"} and got.count() == 1


def by_spark(spark, path):
    options = {"sep": ";", "quote": '"', "escape": '"', "multiLine": True, "header": True, "mode": "PERMISSIVE", "lineSep": "\n"}
    return spark.read.options(**options).schema("a STRING, b STRING, c STRING").csv(path)


def test_stray_quotes_read_as_by_sparks_own_reader(spark, tmp_path, split_bytes):
    """Deliberately untidy records: quotes inside unquoted fields, text after a closing quote, lines within quotes."""
    draw = random.Random(11)
    fields = ['5" pipe', 'x', '"a;b"', '"say ""hi"""', '"two\nlines"', 'an "aside" here', '"two ""\n"" lines;"', "", "it''s", '"end"ing', '7"', '"\n\n"', "plain text"]
    for trial in range(3):
        records = [";".join(["r" + str(k), *draw.choices(fields, k=2)]) for k in range(60)]
        (tmp_path / f"{trial}.csv").write_text("a;b;c\n" + "\n".join(records) + "\n")
        path = str(tmp_path / f"{trial}.csv")
        own = csv_scan(spark, path, "a STRING, b STRING, c STRING").select("a", *[F.nullif(c, F.lit("")) for c in ("b", "c")])
        assert sorted(map(tuple, own.collect()), key=str) == sorted(map(tuple, by_spark(spark, path).collect()), key=str)


def test_lines_are_not_sorted_to_find_how_splits_begin(spark, tmp_path, capsys):
    csv_records(spark, written(tmp_path / "csv", [(1, 2, "a\nb")])).explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
