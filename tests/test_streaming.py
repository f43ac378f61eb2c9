"""Streaming jobs over several micro-batches with a stop and a restart equal their batch jobs."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyflow.plans import trips
from tallyflow.streaming import jobs, overdue, peaks
from tallyflow.streaming.runner import folder_stream, read_state
from tests.compare import assert_same_rows, duck_frame


def _split_into(folder, table_path, parts, start, stop, shuffle=False):
    """Write rows of a table, in stored order (or shuffled), as files ``start..stop-1`` of ``parts``."""
    t = pq.read_table(table_path)
    if shuffle:
        import numpy as np
        t = t.take(np.random.default_rng(7).permutation(t.num_rows))
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_twice(spark, tmp_path, table, stream_fn, columns, parts=6, shuffle=False):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{table}.parquet")
    folder, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    schema = spark.read.parquet(src).schema
    for start, stop in ((0, parts // 2), (parts // 2, parts)):
        _split_into(folder, src, parts, start, stop, shuffle)
        final = stream_fn(folder_stream(spark, folder, schema, 1).select(*columns), checkpoint)
        final.count()
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) >= parts
    return final


def test_trips_by_hour_stream(spark, tmp_path, sf001):
    final = _run_twice(spark, tmp_path, "trips", jobs.trips_by_hour_stream, ["starttime"])
    assert_same_rows(final, trips.trips_by_hour_job(spark, sf001).toPandas())


@pytest.mark.parametrize("shuffle", [False, True])
def test_first_trip_per_day_stream_keeps_late_rows(spark, tmp_path, sf001, shuffle):
    final = _run_twice(spark, tmp_path, "trips", jobs.first_trip_per_day_stream, trips.TRIP_COLUMNS, shuffle=shuffle)
    assert_same_rows(final, trips.first_trip_per_day_job(spark, sf001).toPandas())


@pytest.mark.parametrize("shuffle", [False, True])
def test_peak_streams_keep_late_rows(spark, tmp_path, sf001, shuffle):
    final = _run_twice(spark, tmp_path / "a", "dock_events", jobs.peak_active_bikes_stream, ["time", "event"], shuffle=shuffle)
    assert final.collect() == trips.peak_active_bikes_job(spark, sf001).collect()
    final = _run_twice(spark, tmp_path / "b", "trips", jobs.peak_concurrent_trips_stream, ["starttime", "stoptime"], shuffle=shuffle)
    assert final.collect() == trips.peak_concurrent_trips_job(spark, sf001).collect()


def test_a_late_change_updates_one_segment(spark, tmp_path):
    schema = StructType.fromDDL("t timestamp, d int")
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    hour = datetime(2019, 6, 1)

    def arrive(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        peaks.run_peaks(folder_stream(spark, source, schema), checkpoint)
        held = read_state(spark, checkpoint, peaks.SEGMENTS).select("key.segment", "value.net", "value.top").collect()
        return {(r.net, r.top) for r in held}, peaks.current_peak(spark, checkpoint).first().peak

    first = [(hour, 2), (hour + timedelta(minutes=5), -1), (hour + timedelta(hours=30), 1), (None, 9)]
    assert arrive(first) == ({(1, 2), (1, 1)}, 2)
    assert arrive([(hour + timedelta(minutes=1), 3), (hour + timedelta(minutes=1), -1)]) == ({(3, 4), (1, 1)}, 4)
    assert arrive([(hour - timedelta(days=400), -9)]) == ({(-9, -9), (3, 4), (1, 1)}, 0)


@pytest.mark.parametrize("shuffle", [False, True])
def test_overdue_bikes_stream_keeps_late_rows(spark, tmp_path, duck_sf001, shuffle):
    final = _run_twice(spark, tmp_path, "dock_events", jobs.overdue_bikes_stream, ["bikeid", "station_id", "event", "time"], parts=4, shuffle=shuffle)
    assert_same_rows(final, duck_frame(duck_sf001, overdue.OVERDUE_BIKES_SQL))


def test_overdue_bikes_are_reported_once_and_taken_back(spark, tmp_path):
    schema = StructType.fromDDL("bikeid long, station_id long, event string, time timestamp")
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    noon = datetime(2019, 6, 1, 12)

    def arrive(*rows):
        """What is reported after these (bike, station, event, minutes after noon) have arrived."""
        told = []
        events = [(bike, station, event, noon + timedelta(minutes=minute)) for bike, station, event, minute in rows]
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(source)
        overdue.run_overdue(folder_stream(spark, source, schema), checkpoint, lambda new, _: told.extend(map(tuple, new.collect())))
        now = {(r.bikeid, (r.undocked_at - noon).seconds // 60) for r in overdue.overdue_rentals(spark, checkpoint).collect()}
        return sorted((bike, (out - noon).seconds // 60, late) for bike, out, _, late in told), now

    # Bike 1 is back after exactly an hour, bike 2 docked at the instant it was taken out, bike 3 has time left.
    assert arrive((1, 7, "undock", 0), (1, 8, "dock", 60), (2, 7, "undock", 5), (2, 7, "dock", 5), (2, 7, "undock", 5),
                  (3, 7, "undock", 20), (9, 7, "repair", 80)) == ([(2, 5, True)], {(2, 5)})
    assert arrive((9, 7, "repair", 81)) == ([(3, 20, True)], {(2, 5), (3, 20)})
    # Days later: a docking of bike 2 that took long to arrive, and a rental of bike 4 from before.
    assert arrive((9, 7, "repair", 9000)) == ([], {(2, 5), (3, 20)})
    assert arrive((2, 8, "dock", 65), (4, 7, "undock", 1)) == ([(2, 5, False), (4, 1, True)], {(3, 20), (4, 1)})


def test_overdue_state_keeps_many_bikes_in_few_rows(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    # 2,000 bikes go out at 23:30. Those below 1,000 are back after exactly an hour, the next day; the others a minute later.
    bikes = spark.range(2000).selectExpr("id AS bikeid", "id % 7 AS station_id")
    out = bikes.selectExpr("*", "'undock' AS event", "timestamp '2019-06-01 23:30:00' AS time")
    back = bikes.selectExpr("*", "'dock' AS event", "timestamp '2019-06-02 00:30:00' + if(bikeid < 1000, 0, 1) * interval 1 minute AS time")
    out.union(back).write.parquet(source)
    overdue.run_overdue(folder_stream(spark, source, out.schema), checkpoint)
    assert {r.bikeid for r in overdue.overdue_rentals(spark, checkpoint).collect()} == set(range(1000, 2000))
    assert read_state(spark, checkpoint, overdue.RENTALS).count() <= 2 * overdue.BIKE_GROUPS
