"""Physical-plan checks: pruned scans, per-task top-n, no row-at-a-time Python."""

from __future__ import annotations

from tidings.operators.interactions import interaction_matrix
from tidings.operators.ranking import top_n_per_user
from tidings.plans import basics, neighbors, profiles
from tidings.plans.common import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_summary_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(profiles.click_summary(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,article_ids_clicked:array<bigint>>" in plan


def test_recent_articles_prunes_the_catalogue_scan(spark, sf001):
    plan = plan_text(basics.recent_articles(spark, sf001))
    assert "body" not in plan and "title" not in plan


def test_per_user_top_n_limits_inside_each_task(spark, sf001):
    scored = interaction_matrix(Inputs(spark, sf001).behaviors).withColumnRenamed("clicked", "score")
    plan = plan_text(top_n_per_user(scored, 5))
    assert "WindowGroupLimit" in plan


def test_no_row_at_a_time_python(spark, sf001):
    for df in (neighbors.recommend_knn(spark, sf001), profiles.data_quality_report(spark, sf001)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
