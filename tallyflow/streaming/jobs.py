"""Streaming forms of the one-pass jobs; once the input is processed, each equals its batch job.

Each job has a ``*_stream`` function that takes a streaming DataFrame and a checkpoint
folder, runs one query over everything available and returns the current result as a
batch DataFrame, read from the query's state. Running it again with the same folder
after more input has arrived resumes: rows already counted are not read again.

None of the jobs drops late rows. Their state grows with the number of keys, not rows:

* Sales summary: revenue per product and customer. Distinct customers are then a count
  of rows, and a best-selling product is spread over all tasks.
* Trips by hour: a count per hour of day.
* First trip per day: the first trip of each calendar day.
* Peak active bikes and peak concurrent trips: one segment per hour (``streaming.peaks``).
* Overdue bikes: the open rentals and dockings of a group of bikes over a day (``streaming.overdue``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date, utc_hour
from tallyflow.operators.sequences import interval_deltas
from tallyflow.plans.trips import FIRST_TRIP_ORDER, TRIP_COLUMNS, dock_delta
from tallyflow.streaming.overdue import overdue_rentals, run_overdue
from tallyflow.streaming.peaks import current_peak, run_peaks
from tallyflow.streaming.runner import read_state, run_available, stream_checkpoint, table_stream


def sales_summary_stream(purchases: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Per product: distinct non-null customers and exact revenue, over all input so far."""
    run_available(purchases.groupBy("product_id", "customer_id").agg(F.sum("item_cost")), checkpoint_dir)
    revenue = F.when(~F.col("value.isEmpty"), F.col("value.sum"))
    return (read_state(purchases.sparkSession, checkpoint_dir).groupBy("key.product_id")
            .agg(F.count("key.customer_id").alias("customer_count"), F.sum(revenue).cast("decimal(28,2)").alias("total_revenue"))
            .orderBy("product_id"))


def trips_by_hour_stream(trips: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Trips per UTC hour of day of their start."""
    run_available(trips.select(utc_hour("starttime").alias("hour")).groupBy("hour").agg(F.count(F.lit(1))), checkpoint_dir)
    return read_state(trips.sparkSession, checkpoint_dir).select("key.hour", F.col("value.count").alias("trips"))


def first_trip_per_day_stream(trips: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Earliest trip per UTC day; a late row that starts earlier replaces the day's first."""
    rest = [c for c in TRIP_COLUMNS if c not in FIRST_TRIP_ORDER]
    days = trips.select(utc_date("starttime").alias("day"), F.struct(*FIRST_TRIP_ORDER, *rest).alias("trip"))
    run_available(days.groupBy("day").agg(F.min("trip")), checkpoint_dir)
    return read_state(trips.sparkSession, checkpoint_dir).select("key.day", *[F.col(f"value.min.{c}").alias(c) for c in TRIP_COLUMNS])


def peak_active_bikes_stream(events: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Most bikes out at once, from dock events in any order."""
    run_peaks(events.select(F.col("time").alias("t"), dock_delta().alias("d")), checkpoint_dir)
    return current_peak(events.sparkSession, checkpoint_dir)


def peak_concurrent_trips_stream(trips: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Most trips in progress at once, from trips in any order that may last for days."""
    run_peaks(interval_deltas(trips, "starttime", "stoptime"), checkpoint_dir)
    return current_peak(trips.sparkSession, checkpoint_dir)


def overdue_bikes_stream(events: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Bikes not docked within an hour of being taken out, from dock events in any order."""
    run_overdue(events, checkpoint_dir)
    return overdue_rentals(events.sparkSession, checkpoint_dir)


def sales_summary_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, data_dir, "purchases", ["product_id", "customer_id", "item_cost"])
    return sales_summary_stream(stream, stream_checkpoint(spark, "sales_summary"))


def trips_by_hour_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_hour_stream(table_stream(spark, data_dir, "trips", ["starttime"]), stream_checkpoint(spark, "trips_by_hour"))


def first_trip_per_day_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_trip_per_day_stream(table_stream(spark, data_dir, "trips", TRIP_COLUMNS), stream_checkpoint(spark, "first_trip_per_day"))


def peak_active_bikes_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, data_dir, "dock_events", ["time", "event"])
    return peak_active_bikes_stream(stream, stream_checkpoint(spark, "peak_active_bikes"))


def peak_concurrent_trips_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, data_dir, "trips", ["starttime", "stoptime"])
    return peak_concurrent_trips_stream(stream, stream_checkpoint(spark, "peak_concurrent_trips"))


def overdue_bikes_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, data_dir, "dock_events", ["bikeid", "station_id", "event", "time"])
    return overdue_bikes_stream(stream, stream_checkpoint(spark, "overdue_bikes"))
