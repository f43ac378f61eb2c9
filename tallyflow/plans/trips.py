"""Bike trips and dock events over time: hour histograms, first trip per day, peak counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import utc_date, utc_hour, utc_weekday
from tallyflow.operators.sequences import first_per_group, interval_peak, running_peak
from tallyflow.sources.tables import read_table

TRIP_COLUMNS = ["tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
                "end_station_id", "end_station_name", "bikeid", "usertype", "birth_year", "gender"]
# Order that picks one trip among those sharing the earliest start of a day.
FIRST_TRIP_ORDER = ["starttime", "stoptime", "start_station_id", "end_station_id", "bikeid", "tripduration",
                    "start_station_name", "end_station_name", "usertype", "birth_year", "gender"]
# Running-count changes per dock event; any other event value changes nothing.
DOCK_DELTAS = {"undock": 1, "dock": -1}


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per UTC hour of day of their start."""
    return trips.groupBy(utc_hour("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_hour(read_table(spark, data_dir, "trips", ["starttime"]))


def trips_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Trips per weekday (0 Monday .. 6 Sunday) and hour of their start."""
    return trips.groupBy(utc_weekday("starttime").alias("weekday"),
                         utc_hour("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def trips_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_weekday_hour(read_table(spark, data_dir, "trips", ["starttime"]))


def first_trip_per_day(trips: DataFrame) -> DataFrame:
    """The complete record of the earliest-starting trip of each UTC calendar day."""
    return first_per_group(trips.select(*TRIP_COLUMNS), utc_date("starttime"), "day", FIRST_TRIP_ORDER,
                           few_groups=True)


def first_trip_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_trip_per_day(read_table(spark, data_dir, "trips", TRIP_COLUMNS))


def dock_delta(event: str = "event") -> F.Column:
    out = F.lit(0)
    for value, delta in DOCK_DELTAS.items():
        out = F.when(F.col(event) == value, F.lit(delta)).otherwise(out)
    return out


def dock_log_trips(events: DataFrame) -> DataFrame:
    """Each undocking with the docking that ended it, or nulls when the log lacks the end.

    A trip ends at the bike's next later dock unless another undock comes in between.
    Events are first reduced to one row per bike and instant; one pass from the latest
    to the earliest then carries the next dock and the next undock along.
    """
    out, back = F.col("event") == "undock", F.col("event") == "dock"
    instants = events.where(out | back).groupBy("bikeid", "time").agg(
        F.collect_set(F.when(out, F.struct("station_id"))).alias("starts"),
        F.max(back).alias("docked"), F.min(F.when(back, F.col("station_id"))).alias("dock_station"))
    later = Window.partitionBy("bikeid").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    ends = instants.select(
        "bikeid", "time", "starts",
        F.min(F.when(F.col("docked"), F.struct("time", "dock_station"))).over(later).alias("dock"),
        F.min(F.when(F.size("starts") > 0, F.col("time"))).over(later).alias("next_out"))
    ended = F.col("next_out").isNull() | (F.col("next_out") >= F.col("dock.time"))
    return ends.select(
        "bikeid", F.col("time").alias("undocked_at"), F.explode("starts").alias("start"),
        F.when(ended, F.col("dock.time")).alias("docked_at"), F.when(ended, F.col("dock.dock_station")).alias("end_station_id"),
    ).select("bikeid", "undocked_at", F.col("start.station_id").alias("start_station_id"), "docked_at", "end_station_id")


def dock_log_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dock_log_trips(read_table(spark, data_dir, "dock_events"))


def bike_moves(trips: DataFrame) -> DataFrame:
    """Bikes carried between stations: a trip starts elsewhere than the bike's last one ended.

    Rows: from_station_id, to_station_id, moves and the distinct bikes moved. A bike's trips
    follow each other by start, then stop, then stations; repeated trips count once.
    """
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    rides = trips.select("bikeid", *order).distinct()
    following = F.lead("start_station_id").over(Window.partitionBy("bikeid").orderBy(*order))
    moved = rides.select("bikeid", F.col("end_station_id").alias("from_station_id"), following.alias("to_station_id")).where(
        "from_station_id != to_station_id")
    per_bike = moved.groupBy("from_station_id", "to_station_id", "bikeid").agg(F.count(F.lit(1)).alias("n"))
    return per_bike.groupBy("from_station_id", "to_station_id").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("bikes"))


def bike_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_moves(read_table(spark, data_dir, "trips", ["bikeid", "starttime", "stoptime", "start_station_id", "end_station_id"]))


def peak_active_bikes(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Highest running count of bikes out: 'undock' +1, 'dock' -1, other events 0."""
    return running_peak(events.select("time", dock_delta().alias("d")), "time", "d", bucket_seconds)


def peak_active_bikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_active_bikes(read_table(spark, data_dir, "dock_events", ["time", "event"]))


def peak_concurrent_trips(trips: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Most trips in progress at one instant, trips being [starttime, stoptime)."""
    return interval_peak(trips, "starttime", "stoptime", bucket_seconds)


def peak_concurrent_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_trips(read_table(spark, data_dir, "trips", ["starttime", "stoptime"]))


TRIPS_BY_HOUR_SQL = """
SELECT CAST(hour(timezone('UTC', starttime)) AS INTEGER) AS hour, count(*) AS trips FROM trips GROUP BY 1
"""

TRIPS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(timezone('UTC', starttime)) - 1 AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', starttime)) AS INTEGER) AS hour, count(*) AS trips
FROM trips GROUP BY 1, 2
"""

FIRST_TRIP_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', starttime) AS DATE) AS day, {", ".join(TRIP_COLUMNS)}
FROM trips
QUALIFY row_number() OVER (PARTITION BY CAST(timezone('UTC', starttime) AS DATE)
                           ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in FIRST_TRIP_ORDER)}) = 1
"""

PEAK_ACTIVE_BIKES_SQL = """
WITH i AS (
  SELECT time AS t, sum(CASE event WHEN 'undock' THEN 1 WHEN 'dock' THEN -1 ELSE 0 END) AS d
  FROM dock_events GROUP BY time
),
r AS (SELECT sum(d) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM i)
SELECT CAST(greatest(coalesce(max(run), 0), 0) AS BIGINT) AS peak FROM r
"""

PEAK_CONCURRENT_TRIPS_SQL = """
WITH e AS (
  SELECT starttime AS t, 1 AS d FROM trips WHERE stoptime > starttime
  UNION ALL SELECT stoptime, -1 FROM trips WHERE stoptime > starttime
),
i AS (SELECT t, sum(d) AS d FROM e GROUP BY t),
r AS (SELECT sum(d) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM i)
SELECT CAST(greatest(coalesce(max(run), 0), 0) AS BIGINT) AS peak FROM r
"""

DOCK_LOG_TRIPS_SQL = """
WITH e AS (SELECT DISTINCT time, bikeid, station_id, event FROM dock_events WHERE event IN ('undock', 'dock')),
t AS (
  SELECT u.bikeid, u.time AS undocked_at, u.station_id AS start_station_id,
         (SELECT min(d.time) FROM e d WHERE d.event = 'dock' AND d.bikeid = u.bikeid AND d.time > u.time) AS dock,
         (SELECT min(o.time) FROM e o WHERE o.event = 'undock' AND o.bikeid = u.bikeid AND o.time > u.time) AS out
  FROM e u WHERE u.event = 'undock'
),
k AS (SELECT * EXCLUDE (dock, out), CASE WHEN out IS NULL OR out >= dock THEN dock END AS docked_at FROM t)
SELECT k.*, (SELECT min(d.station_id) FROM e d WHERE d.event = 'dock' AND d.bikeid = k.bikeid AND d.time = k.docked_at)
  AS end_station_id
FROM k
"""

BIKE_MOVES_SQL = """
WITH r AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM trips),
m AS (
  SELECT bikeid, end_station_id AS from_station_id, lead(start_station_id) OVER (
    PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id NULLS FIRST) AS to_station_id
  FROM r
)
SELECT from_station_id, to_station_id, count(*) AS moves, count(DISTINCT bikeid) AS bikes
FROM m WHERE from_station_id != to_station_id GROUP BY ALL
"""
