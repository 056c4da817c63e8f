"""Physical plan checks: native expressions only, pruned scans, one aggregation pass per log."""

import pytest
from pyspark.sql import functions as F

from listenchurn.plans import landed, reports
from listenchurn.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_churn_table_plan(spark, data_root):
    plan = plan_text(landed.churn_table(spark, f"{data_root}/sf0.01"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInArrow" not in plan
    assert "ingested_at" not in plan and "line_no" not in plan
    # Plays have two distinct counts (one Expand); downloads' single distinct count needs none.
    assert plan.count("Expand") == 1
    assert plan.count("Exchange hashpartitioning(uid") >= 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_daily_activity_plan_has_no_join(spark, data_root):
    plan = plan_text(reports.daily_activity(spark, f"{data_root}/sf0.01"))
    assert "Join" not in plan and "PythonUDF" not in plan


def test_mistyped_column_fails(spark, data_root, scratch):
    bad = tables.play_lines(spark, f"{data_root}/sf0.001").withColumn("line_no", F.col("line_no").cast("string"))
    bad.write.parquet(f"{scratch}/play_lines.parquet")
    with pytest.raises(ValueError, match="line_no"):
        tables.play_lines(spark, scratch)
