"""The history of daily snapshots over small snapshots that are made up here."""

import datetime as dt

import pytest

from ragloom.operators.history import VERSION, VERSION_SCHEMA, SnapshotHistory
from tests.oracle import spark_rows

NAN = float("nan")
KEPT = (1, 0, "kept", "m", [1.0, 2.0])
ODD = (None, None, "", None, [NAN, None, 0.0])
RETURNS = (2, 0, "returns", "m", None)
MOVED_BEFORE, MOVED_AFTER = (3, 0, "re-embedded", "m", [1.0]), (3, 0, "re-embedded", "m", [2.0])
# The 4th has no snapshot, so the 3rd and the 5th are neighbours.
DAYS = {1: [KEPT, KEPT, ODD, RETURNS], 2: [KEPT, ODD, MOVED_BEFORE], 3: [KEPT, ODD, RETURNS, MOVED_AFTER], 5: [KEPT, RETURNS, MOVED_AFTER], 6: []}


def day(n):
    return dt.date(2025, 5, n)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    history = SnapshotHistory(spark, str(tmp_path_factory.mktemp("history") / "h"))
    for n, rows in DAYS.items():
        history.add(spark.createDataFrame(rows, VERSION_SCHEMA), day(n))
        if n == 5:
            history.through_fifth = sorted((r["chunk"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.read().collect())
    return history


def test_each_run_of_dates_is_one_row(history):
    assert history.through_fifth == sorted([("kept", 1, None), ("", 1, 3), ("returns", 1, 1), ("returns", 3, None), ("re-embedded", 2, 2),
                                            ("re-embedded", 3, None)], key=lambda r: r[:2])


def test_any_day_can_be_rebuilt(spark, history):
    for n, rows in DAYS.items():
        want = spark_rows(spark.createDataFrame(rows, VERSION_SCHEMA), VERSION)
        assert spark_rows(history.snapshot(day(n)), VERSION) == {row: 1 for row in want}
    with pytest.raises(ValueError):
        history.snapshot(day(4))


def test_dates_are_added_in_order_and_a_failed_one_again(spark, history, tmp_path):
    with pytest.raises(ValueError):
        history.add(spark.createDataFrame([KEPT], VERSION_SCHEMA), day(6))
    other = SnapshotHistory(spark, str(tmp_path / "h"))
    other.add(spark.createDataFrame([KEPT], VERSION_SCHEMA), day(1))
    # A run that wrote the ends of the 2nd and then stopped.
    other.read().selectExpr("'lost' AS run_id", "valid_from AS valid_to").write.parquet(f"{other.uri}/ended/by=2025-05-02")
    assert other.dates() == [day(1)] and other.read().count() == 1
    other.add(spark.createDataFrame([ODD], VERSION_SCHEMA), day(2))
    assert sorted((r["chunk"], r["valid_to"]) for r in other.read().collect()) == [("", None), ("kept", day(1))]
