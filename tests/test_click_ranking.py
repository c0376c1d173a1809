"""The click ranker: what it may know, which rows it returns, and how well it ranks."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidings.operators.click_ranking import totals_before
from tidings.plans.click_ranking import train_click_ranker


def test_only_earlier_days_are_summed(spark):
    days = [dt.date(2023, 6, d) for d in range(1, 7)]
    facts = spark.createDataFrame([(1, days[0], 5), (1, days[2], 7), (2, days[2], 1), (1, days[2], 1)], "k bigint, day date, n bigint")
    asked = spark.createDataFrame([(1, days[0]), (1, days[1]), (1, days[2]), (1, days[5]), (3, days[5])], "k bigint, day date")
    found = {(r.k, r.day): r.n for r in totals_before(facts, asked, ["k"], ["n"]).collect()}
    assert found == {(1, days[0]): 0, (1, days[1]): 5, (1, days[2]): 5, (1, days[5]): 13, (3, days[5]): 0}


def test_ranks_the_next_week_without_its_clicks(spark, odd, tmp_path):
    ranked = train_click_ranker(spark, odd, str(tmp_path / "ranked")).toPandas()
    shown = spark.read.parquet(f"{odd}/behaviors_valid.parquet").select("impression_id", F.explode("article_ids_inview").alias("article_id"))
    assert len(ranked) == shown.distinct().count() == len(ranked.drop_duplicates(["impression_id", "article_id"]))
    assert ranked.probability.between(0, 1).all()
    order = ranked.sort_values(["impression_id", "probability", "article_id"], ascending=[True, False, True])
    assert (order["rank"].to_numpy() == order.groupby("impression_id").cumcount().to_numpy() + 1).all()
    places = ranked.probability.rank()
    clicks, others = places[ranked.clicked], places[~ranked.clicked]
    share = (clicks.sum() - len(clicks) * (len(clicks) + 1) / 2) / (len(clicks) * len(others))
    assert share > 0.6
    PipelineModel.load(str(tmp_path / "ranked_model"))

    for name in ("articles", "behaviors", "history_train"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(tmp_path / "hidden" / f"{name}.parquet"))
    hidden = spark.read.parquet(f"{odd}/behaviors_valid.parquet").withColumns(
        {"article_ids_clicked": F.array().cast("array<bigint>"), "read_time": F.lit(1.0), "scroll_percentage": F.lit(None).cast("double")}
    )
    hidden.write.parquet(str(tmp_path / "hidden" / "behaviors_valid.parquet"))
    again = train_click_ranker(spark, str(tmp_path / "hidden"), str(tmp_path / "again")).toPandas()
    both = ranked.merge(again, on=["impression_id", "article_id"])
    assert len(both) == len(ranked) and (both.probability_x - both.probability_y).abs().max() < 1e-9 and not again.clicked.any()
