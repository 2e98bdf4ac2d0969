"""The physical plans are the ones intended for large inputs."""

import os


def test_flagship_plan(spark, data_dir):
    from lexicount.plans import rankings

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = rankings.top_words_per_document(spark, os.path.join(data_dir, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PartialAggregate" in plan or "HashAggregate" in plan
    # Only the needed columns are read from text_lines.
    scan = [line for line in plan.splitlines() if "text_lines" in line][0]
    assert "written_at" not in scan and "arrived_at" not in scan


def test_corpus_top_is_a_distributed_take_ordered(spark, data_dir):
    from lexicount.plans import rankings

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = rankings.top_words_corpus(spark, os.path.join(data_dir, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan
