"""Listing operators on the documented small listing, and applying a copy plan."""

import datetime as dt

from ragloom.functions.listing import size_label
from ragloom.operators import listing as ops


def _listing(spark):
    # A made-up object listing for the test.
    rows = [
        ("llm/", 0, dt.datetime(2024, 1, 1, 0, 0, 0)),
        ("llm/a/_SUCCESS", 0, dt.datetime(2024, 1, 1, 23, 59, 59)),
        ("llm/a/p.parquet", 1234567, dt.datetime(2024, 1, 2, 0, 0, 0)),
        ("llm/b/p.parquet", 2000000, dt.datetime(2024, 1, 3, 0, 0, 0)),
        ("llm/b/q.parquet", 125000, dt.datetime(2024, 1, 3, 0, 0, 0)),
        ("LLM/b/z.parquet", 5, dt.datetime(2024, 2, 1, 0, 0, 0)),
    ]
    return spark.createDataFrame(rows, "key STRING, size BIGINT, last_modified TIMESTAMP")


def test_size_labels(spark):
    df = spark.createDataFrame([(1234567,), (2000000,), (125000,), (0,), (165000,), (10 ** 13,)], "size BIGINT")
    assert [r[0] for r in df.select(size_label("size")).collect()] == ["1.23 M", "2.0 M", "0.12 M", "0.0 M", "0.16 M", "10000000.0 M"]


def test_latest_expire_and_copy(spark):
    lst = _listing(spark)
    assert ops.latest_key(lst, "llm/").first()["key"] == "llm/b/p.parquet"
    assert ops.latest_key(lst, "llm/", "/a/").first()["key"] == "llm/a/p.parquet"
    assert ops.latest_key(lst, "llm/", "zzz").count() == 0
    assert [r["key"] for r in ops.expire_manifest(lst, "llm/", "2024-01-02").collect()] == ["llm/a/_SUCCESS"]
    got = sorted((r["src_key"], r["dst_key"]) for r in ops.copy_manifest(lst, "llm/a/", "bak/").collect())
    assert got == [("llm/a/_SUCCESS", "bak/_SUCCESS"), ("llm/a/p.parquet", "bak/p.parquet")]


def test_applying_a_copy_plan(spark, tmp_path):
    src, dst = tmp_path / "src", tmp_path / "dst"
    (src / "llm" / "a").mkdir(parents=True)
    (src / "llm" / "a" / "p.parquet").write_bytes(b"abc")
    (src / "llm" / "a" / "_SUCCESS").write_bytes(b"")
    lst = spark.createDataFrame([("llm/a/p.parquet", 3, dt.datetime(2024, 1, 2)), ("llm/a/_SUCCESS", 0, dt.datetime(2024, 1, 2))],
                                "key STRING, size BIGINT, last_modified TIMESTAMP")
    done = ops.apply_copy_manifest(ops.copy_manifest(lst, "llm/a/", "bak/"), str(src), str(dst)).collect()
    assert sorted(r["bytes"] for r in done) == [0, 3]
    assert (dst / "bak" / "p.parquet").read_bytes() == b"abc"


def test_prefix_exists_uses_whole_prefixes(spark):
    lst = _listing(spark)
    probes = spark.createDataFrame([("llm/a/",), ("llm/c/",), ("LLM/",), ("llm/b/p",)], "p STRING")
    got = {r["p"]: r["e"] for r in ops.prefix_exists(lst, probes, "p", "e").collect()}
    assert got == {"llm/a/": True, "llm/c/": False, "LLM/": True, "llm/b/p": True}


def test_listing_real_storage(spark, tmp_path):
    from ragloom.sources.listing import list_objects

    (tmp_path / "llm" / "2025-05-01" / "llm_em.parquet").mkdir(parents=True)
    (tmp_path / "llm" / "2025-05-01" / "llm_em.parquet" / "part-0.parquet").write_bytes(b"12345")
    (tmp_path / "llm" / "2025-05-01" / "llm_em.parquet" / "_SUCCESS").write_bytes(b"")
    (tmp_path / "bak").mkdir()
    (tmp_path / "bak" / "x").write_bytes(b"1")
    got = {r["key"]: r["size"] for r in list_objects(spark, str(tmp_path), ["llm/", "llm/2025-05-01/"]).collect()}
    assert got == {"llm/2025-05-01/llm_em.parquet/part-0.parquet": 5, "llm/2025-05-01/llm_em.parquet/_SUCCESS": 0}


def test_run_lock_blocks_a_second_run(spark, tmp_path):
    import pytest

    from ragloom.plans.daily import RunLock

    lock = str(tmp_path / "_run.lock")
    with RunLock(spark, lock):
        with pytest.raises(RuntimeError):
            with RunLock(spark, lock):
                pass
    with RunLock(spark, lock):
        pass
