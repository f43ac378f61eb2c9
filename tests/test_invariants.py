"""Invariants of the reports, on full tables and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import complaints, segments, stations, tickets, trips


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_complaint_shares_are_bounded(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/complaints.parquet")
    report = complaints.complaint_report(table)
    bad = report.where((F.col("highest_percent") > 100)
                       | (F.col("highest_percent") < F.round(F.lit(100.0) / F.col("companies")) - 1))
    assert bad.count() == 0
    assert report.agg(F.sum("complaints")).first()[0] == complaints.complaints_clean(table).count()


def test_segment_counts_never_exceed_kept_tickets(spark, data_dir):
    total = segments.segment_trend_total_job(spark, data_dir).first()["total"]
    kept = tickets.violations_clean_job(spark, data_dir).count()
    assert 0 <= total <= kept
    ids = spark.read.parquet(f"{data_dir}/centerline.parquet").where(F.col("physical_id").isNotNull())
    assert segments.segment_violation_trend_job(spark, data_dir).count() == ids.select("physical_id").distinct().count()


def test_station_touches_count_both_ends(spark, data_dir):
    t = spark.read.parquet(f"{data_dir}/trips.parquet")
    touches = stations.station_touch_totals_job(spark, data_dir)
    ends = t.where(F.col("start_station_name").isNotNull()).count() + t.where(F.col("end_station_name").isNotNull()).count()
    named = touches.where(F.col(touches.columns[0]).isNotNull()).agg(F.sum(touches.columns[-1])).first()[0]
    assert named == ends


def test_hour_histogram_sums_to_trips(spark, data_dir):
    t = spark.read.parquet(f"{data_dir}/trips.parquet")
    hist = trips.trips_by_hour_job(spark, data_dir)
    assert hist.agg(F.sum("trips")).first()[0] == t.where(F.col("starttime").isNotNull()).count()
    assert hist.where((F.col("hour") < 0) | (F.col("hour") > 23)).count() == 0
