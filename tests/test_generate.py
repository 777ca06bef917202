"""Answers to long prompts."""

from ragloom.operators.generate import generate


def test_only_prompts_at_work_become_strings(spark, capsys):
    answered = generate(spark.createDataFrame([(1, "a"), (2, None)], "id INT, prompt STRING"))
    assert {r["id"]: r["answer"] for r in answered.collect()} == {1: "ans-0cc175b9", 2: "ans-d41d8cd9"}
    answered.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "MapInPandas" not in plan
