"""Bike-share trips between stations: touches per station, busy stations, pairs, top station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.codes import GENDER_LABELS, map_codes
from tallyflow.operators.aggregates import top_item_per_group
from tallyflow.sources.tables import read_table

BUSY_ABOVE = 1000


def station_touch_totals(trips: DataFrame) -> DataFrame:
    """Per station name, trips that start or end there (a round trip counts twice; NULL is a station)."""
    ends = trips.select(F.explode(F.array("start_station_name", "end_station_name")).alias("station"))
    return ends.groupBy("station").agg(F.count(F.lit(1)).alias("trips"))


def station_touch_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_touch_totals(read_table(spark, data_dir, "trips", ["start_station_name", "end_station_name"]))


def busy_stations(trips: DataFrame, above: int = BUSY_ABOVE) -> DataFrame:
    """Stations touched by strictly more than ``above`` trips."""
    return station_touch_totals(trips).filter(F.col("trips") > above)


def busy_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busy_stations(read_table(spark, data_dir, "trips", ["start_station_name", "end_station_name"]))


def station_pair_trips(trips: DataFrame) -> DataFrame:
    """Trips per unordered station pair (a <= b), both directions together, round trips kept."""
    named = trips.filter(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    pairs = named.select(F.least("start_station_name", "end_station_name").alias("a"),
                         F.greatest("start_station_name", "end_station_name").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("trips"))


def station_pair_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_pair_trips(read_table(spark, data_dir, "trips", ["start_station_name", "end_station_name"]))


def top_subscriber_station_by_gender(trips: DataFrame, usertype: str = "Subscriber") -> DataFrame:
    """Per gender label, the busiest start station among one user type; ties to the smallest name."""
    subs = trips.filter(F.col("usertype") == usertype).select(
        map_codes("gender", GENDER_LABELS).alias("gender_label"), F.col("start_station_name").alias("station"))
    subs = subs.filter(F.col("gender_label").isNotNull())
    return top_item_per_group(subs, ["gender_label"], "station", "trips")


def top_subscriber_station_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_subscriber_station_by_gender(
        read_table(spark, data_dir, "trips", ["usertype", "gender", "start_station_name"]))


STATION_TOUCH_TOTALS_SQL = """
SELECT station, count(*) AS trips FROM (
  SELECT start_station_name AS station FROM trips UNION ALL SELECT end_station_name FROM trips
) GROUP BY station
"""

BUSY_STATIONS_SQL = """
SELECT station, count(*) AS trips FROM (
  SELECT start_station_name AS station FROM trips UNION ALL SELECT end_station_name FROM trips
) GROUP BY station HAVING count(*) > 1000
"""

STATION_PAIR_TRIPS_SQL = """
SELECT least(start_station_name, end_station_name) AS a, greatest(start_station_name, end_station_name) AS b,
       count(*) AS trips
FROM trips WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY 1, 2
"""

TOP_SUBSCRIBER_STATION_BY_GENDER_SQL = """
WITH c AS (
  SELECT CASE gender WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS gender_label,
         start_station_name AS station, count(*) AS n
  FROM trips WHERE usertype = 'Subscriber' GROUP BY 1, 2
)
SELECT gender_label, arg_min(station, (-n, station)) AS station, CAST(max(n) AS BIGINT) AS trips
FROM c WHERE gender_label IS NOT NULL GROUP BY gender_label
"""
