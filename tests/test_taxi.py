"""Taxi layouts, sampling and backtests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.jobs import taxi as jobs
from quarry.plans.taxi import backtest, base, demand, models, study
from quarry.sources import sinks
from quarry.sources.sinks import read_clustered, write_clustered
from quarry.streaming import flow


def test_clustered_layout_prunes_and_matches(spark, sf_mid):
    trips = spark.read.parquet(os.path.join(sf_mid, "taxi_trips.parquet"))
    b = base.trip_base(trips)
    path = tempfile.mkdtemp(prefix="layout-test-") + "/clustered"
    write_clustered(b, path, "pickup_date", ["pickup_location_id", "dropoff_location_id"])
    start, end = dt.date(2022, 6, 1), dt.date(2022, 7, 1)
    clustered = read_clustered(spark, path, "pickup_date", start, end)
    q = base.pruned_range_summary(clustered, start, end, "161")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "PushedFilters" in plan
    assert q.first() == base.pruned_range_summary(b, start, end, "161").first()
    whole = read_clustered(spark, path, "pickup_date", dt.date(2022, 1, 1), dt.date(2023, 1, 1))
    eq = base.layout_equality(b, whole).collect()
    assert all(r.equal for r in eq)


def test_larger_layouts_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sinks, "SORTED_ROWS", 50)
    path = tempfile.mkdtemp(prefix="layout-test-") + "/clustered"
    rows = spark.range(2000).select((F.col("id") % 2).alias("day"), F.col("id").alias("zone"))
    write_clustered(rows, path, "day", ["zone"])
    stored = spark.read.parquet(path).groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert stored[0] == 2000 and stored[1] < 200


def test_layouts_sorted_by_many_tasks_are_equal(spark, sf_small, monkeypatch):
    monkeypatch.setattr(sinks, "SORTED_ROWS", 50)
    measures = jobs.layout_equality(spark, sf_small).collect()
    assert len(measures) == 4 and all(r.equal and r.plain_value > 0 for r in measures)


def test_base_filter_reaches_scan(spark, sf_mid):
    trips = spark.read.parquet(os.path.join(sf_mid, "taxi_trips.parquet"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = base.top_zones(base.trip_base(trips))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(pickup_datetime" in pushed and "IsNotNull(fare_amount)" in pushed


def test_sample_is_repeatable_and_unique(spark, sf_mid):
    trips = spark.read.parquet(os.path.join(sf_mid, "taxi_trips.parquet"))
    a = models.model_sample(base.trip_base(trips))
    b = models.model_sample(base.trip_base(trips.repartition(7)))
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert a.select("id").distinct().count() == a.count()


def _daily_scores(spark, days, changed_day=None, skip=None):
    rows = []
    for d in range(days):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        if skip is not None and d == skip:
            continue
        for i in range(10):
            fare = 25.0 if (i + d) % 3 == 0 else 10.0
            if changed_day is not None and d == changed_day:
                fare = 30.0
            rows.append((day, fare, fare, 0.9 if fare >= 20 else 0.1))
    df = spark.createDataFrame(rows, "day date, actual double, pred double, prob double")
    return df.select("*", (F.col("actual") >= 20).cast("int").alias("real"),
                     (F.col("pred") >= 20).cast("int").alias("lineal"),
                     (F.col("prob") >= 0.5).cast("int").alias("logistica"))


def test_rolling_origin_has_no_leakage(spark):
    base_fc = {r.day: r for r in backtest.rolling_origin_forecast(_daily_scores(spark, 30)).collect()}
    assert len(base_fc) == 23
    changed = {r.day: r for r in backtest.rolling_origin_forecast(_daily_scores(spark, 30, changed_day=8)).collect()}
    day8 = dt.date(2024, 1, 9)
    assert changed[day8].fc_baseline == base_fc[day8].fc_baseline
    assert changed[day8].actual_rate != base_fc[day8].actual_rate


def test_rolling_origin_drops_days_after_gap(spark):
    fc = {r.day for r in backtest.rolling_origin_forecast(_daily_scores(spark, 30, skip=10)).collect()}
    gap = dt.date(2024, 1, 11)
    assert all((gap + dt.timedelta(days=k)) not in fc for k in range(1, 8))
    assert gap + dt.timedelta(days=8) in fc
    check = backtest.forecast_window_check(backtest.rolling_origin_forecast(_daily_scores(spark, 30, skip=10)),
                                           _daily_scores(spark, 30, skip=10)).first()
    assert (check.bad_windows, check.bad_rates) == (0, 0)


def test_logistic_model_scores_after_observed_write(spark):
    import random
    from quarry.operators import ml
    from quarry.sources.sinks import write_counted
    # an observed write first, as a load does before training in the same session
    assert write_counted(spark.range(5), tempfile.mkdtemp(prefix="obs-test-") + "/t") == 5
    rnd = random.Random(11)
    rows = [(rnd.uniform(0, 30), rnd.choice(["a", "b"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "x double, c string").withColumn("y", (F.col("x") > 15).cast("double"))
    model = ml.train_logistic(df, ["x"], ["c"], "y")
    scored = ml.positive_probability(model.transform(df))
    acc = scored.agg(F.avg(((F.col("probability_1") >= 0.5).cast("double") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.9


def test_boosted_trees_beat_training_mean(spark, data_root):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.1", "taxi_trips.parquet"))
    sample = models.model_sample(base.trip_base(trips))
    split = models.sequential_split(sample)
    mean = models.training_rows(split.where("split = 'train'")).agg(F.avg("fare")).first()[0]
    scored = models.fare_boosted_trees(sample)
    r = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
                   F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("baseline"), F.count(F.lit(1)).alias("n")).first()
    assert r.n == split.where("split = 'test'").count()
    assert r.mae <= r.baseline


def test_scores_of_every_trip(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="study-test-")
    trips = spark.read.parquet(f"{sf_mid}/taxi_trips.parquet")
    trip_base = base.trip_base(trips)
    study.train_models(trip_base, root)
    scored = study.score_trips(trip_base, root)
    fares = trip_base.where("month(pickup_date) <= 8 and fare_amount between 2 and 250").agg(F.avg("fare_amount")).first()[0]
    november = scored.where("month(pickup_date) = 11").agg(F.avg("abs_error"), F.avg(F.abs(F.col("actual") - float(fares)))).first()
    assert scored.count() == trip_base.count() and november[0] <= november[1]
    assert backtest.classifier_metrics(scored).first().roc_auc > 0.5
    odd = trip_base.limit(5).withColumns({"vendor_id": F.lit(None).cast("string"), "pickup_location_id": F.lit("unseen")})
    assert study.score_trips(odd, root).where("pred is null or prob is null or isnan(pred)").count() == 0
    # what trips cost from November on is never learned from
    later = trip_base.withColumn("fare_amount", F.when(F.month("pickup_date") >= 11, F.lit(1)).otherwise(F.col("fare_amount")))
    study.train_models(later, f"{root}/later")
    sums = [study.score_trips(trip_base, r).agg(F.sum("pred"), F.sum("prob")).first() for r in (root, f"{root}/later")]
    assert sums[0] == pytest.approx(sums[1])


def test_study_keeps_its_steps(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(sinks, "SORTED_ROWS", 1000)
    root = tempfile.mkdtemp(prefix="study-test-")
    trip_base = base.trip_base(spark.read.parquet(f"{sf_mid}/taxi_trips.parquet"))
    errors = {r.method: r for r in study.run_study(spark, trip_base, root).collect()}
    assert set(errors) == {"baseline", "lineal", "logistica"} and {r.days for r in errors.values()} == {23}
    assert errors["baseline"].first_day == dt.date(2022, 11, 8)
    for name in ("base", "scored", "fare_metrics", "class_metrics", "confusion", "forecasts"):
        assert spark.read.parquet(f"{root}/{name}").count() > 0
    files = spark.read.parquet(f"{root}/clustered").select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"))
    assert files.groupBy("task").count().agg(F.max("count")).first()[0] < 2500
    none = study.forecast_report(spark, spark.read.parquet(f"{root}/forecasts").limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(0, None, None, None, None, None)] * 3


def test_demand_is_learned_from_the_past(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="demand-test-")
    trip_base = base.trip_base(spark.read.parquet(f"{sf_mid}/taxi_trips.parquet"))
    start, end = dt.date(2022, 11, 1), dt.date(2022, 12, 1)
    demand.fit_demand(trip_base, dt.date(2022, 1, 1), start, root)
    got = demand.forecast_demand(trip_base, start, end, root)
    seen = demand.demand_errors(got, root).first()
    zones = trip_base.where("pickup_date < '2022-11-01'").select("pickup_location_id").distinct()
    assert got.count() == zones.count() * 720 and got.where("forecast is null or forecast < 0").count() == 0
    assert seen.forecast_rmse <= 1.02 * seen.mean_rmse and abs(seen.forecast_trips / seen.trips - 1) < 0.3
    assert seen.trips == trip_base.where("month(pickup_date) = 11").join(zones, "pickup_location_id").count()
    past = demand.forecast_demand(trip_base.where("pickup_date < '2022-11-01'"), start, end, root)
    assert past.agg(F.sum("trips"), F.sum("forecast")).first() == (0, pytest.approx(seen.forecast_trips))


def test_zone_flow_goes_on_after_a_stop(spark, sf_small):
    root = tempfile.mkdtemp(prefix="flow-test-")
    trips = spark.read.parquet(f"{sf_small}/taxi_trips.parquet")
    first, second = trips.randomSplit([0.6, 0.4], 1)

    def follow():
        stream = spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        flow.follow_zone_flow(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return flow.read_zone_flow(spark, f"{root}/out")

    assert flow.read_zone_flow(spark, f"{root}/none").count() == 0
    second.repartition(2).write.parquet(f"{root}/in")
    early = follow().agg(F.sum("departures"), F.sum("net")).first()
    first.repartition(3).write.mode("append").parquet(f"{root}/in")
    got, again = follow().collect(), follow().collect()
    want = flow.zone_movements(trips).withColumn("net", F.col("arrivals") - F.col("departures")).collect()
    assert set(got) == set(again) == set(want) and len(got) == len(want)
    assert 0 < early[0] < sum(r.departures for r in got) and early[1] == 0
