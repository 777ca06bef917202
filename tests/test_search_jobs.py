"""Job-level checks for approximate search, whose rows are not fixed exactly."""

import pytest
from pyspark.sql import functions as F

from ragloom.plans import search
from tests.oracle import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_cell_probing_meets_its_recall_and_exactness(spark, sf):
    root = data_dir(sf)
    approx = search.knn_approx(spark, root).cache()
    exact = search.knn_exact(spark, root).cache()
    try:
        assert approx.groupBy("ask_id", "answer_id", "chunk_no", "chunk").count().filter("count > 1").count() == 0
        dense = approx.groupBy("ask_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
        assert dense.filter("m <> n").count() == 0
        recall = search.recall_at_k(approx, exact).first()["recall"]
        assert recall >= 0.9
        cos = F.col("a.cosine") - F.col("e.cosine")
        ident = [F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ["ask_id", "answer_id", "chunk_no", "chunk"]]
        both = approx.alias("a").join(exact.alias("e"), ident)
        assert both.filter(F.abs(cos) > 1e-9).count() == 0
    finally:
        approx.unpersist()
        exact.unpersist()
