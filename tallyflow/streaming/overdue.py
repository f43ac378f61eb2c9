"""Rentals that stay open too long, from a dock log that arrives in any order.

Each key of the state holds a group of bikes over a period, so that a call of the stateful
step handles many events. Of a bike's dockings it keeps the first and last within each time
limit: the last tells whether a rental begun in that time was ended in it, and the first
whether an earlier one was. A docking also counts for the period before, if it can still
settle a rental there, so each key decides without looking at others. A rental is kept only
while nothing settles it.

Event-time timers report a rental once the log has moved past its limit. Timers need a
watermark, which normally also drops late rows. Here the stateful step sees times as
plain numbers, not the column that carries the watermark. So no row is too late, and a
late docking takes back an earlier report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tallyflow.streaming.runner import read_state, run_available

LIMIT_MINUTES = 60
# A key of the state: one of so many groups of bikes, over a period of so many time limits.
BIKE_GROUPS = 64
PERIOD_LIMITS = 24
RENTALS = "rentals"
KEY = ["bikes", "period"]
EVENT = ["bikeid", "station_id", "kind", "at"]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a batch's distinct events of each key into one row, so that few rows are shuffled and handed over."""
    for batch in batches:
        distinct = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([])
        lists = distinct.group_by(KEY).aggregate([(column, "list") for column in EVENT])
        yield from lists.select([*KEY, *(f"{column}_list" for column in EVENT)]).rename_columns([*KEY, *EVENT]).to_batches()


class OpenRentals(StatefulProcessor):
    """Keeps the open rentals and the dockings of a key; yields rentals that become overdue, or no longer are."""

    def __init__(self, limit: int) -> None:
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.rentals = handle.getValueState(
            RENTALS, "latest long, out array<struct<bikeid: long, at: long, station_id: long, told: boolean>>")
        self.dockings = handle.getValueState("dockings", "docked array<struct<bikeid: long, first: long, last: long>>")

    def _held(self) -> tuple[int | None, dict]:
        latest, out = self.rentals.get() or (None, [])
        return latest, {(bike, at, station): told for bike, at, station, told in out}

    def _keep(self, latest: int, out: dict) -> None:
        self.rentals.update((latest, [(*rental, told) for rental, told in out.items()]))
        waiting = [at for (_, at, _), told in out.items() if not told]
        if waiting:
            self.handle.registerTimer((min(waiting) + self.limit) // 1000 + 1)

    def _held_dockings(self) -> dict:
        (docked,) = self.dockings.get() or ([],)
        return {(bike, first // self.limit): (first, last) for bike, first, last in docked}

    def _is_open(self, bike: int, at: int, docked: dict) -> bool:
        _, last = docked.get((bike, at // self.limit), (at, at))
        first, _ = docked.get((bike, at // self.limit + 1), (at + self.limit + 1, None))
        return last <= at and first > at + self.limit

    def handleInputRows(self, key, rows, timerValues):
        latest, out = self._held()
        docked = self._held_dockings()
        for bike, station, kind, at in chain.from_iterable(zip(row.bikeid, row.station_id, row.kind, row.at) for row in rows):
            if kind == "dock":
                first, last = docked.get((bike, at // self.limit), (at, at))
                docked[bike, at // self.limit] = min(first, at), max(last, at)
            elif kind == "undock":
                out.setdefault((bike, at, station), False)
            latest = at if latest is None else max(latest, at)
        still = {}
        for (bike, at, station), told in out.items():
            if self._is_open(bike, at, docked):
                still[bike, at, station] = told
            elif told:
                yield Row(bikeid=bike, at=at, station_id=station, overdue=False)
        self.dockings.update(([(bike, *ends) for (bike, _), ends in docked.items()],))
        self._keep(latest, still)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        latest, out = self._held()
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        for (bike, at, station), told in out.items():
            if not told and at + self.limit < passed:
                out[bike, at, station] = True
                yield Row(bikeid=bike, at=at, station_id=station, overdue=True)
        self._keep(latest, out)

    def close(self) -> None:
        pass


def run_overdue(events: DataFrame, checkpoint_dir: str, report: Callable[[DataFrame, int], None] | None = None,
                limit_minutes: int = LIMIT_MINUTES) -> None:
    """Process the dock events (bikeid, station_id, event, time) available now, and stop.

    ``report(rows, batch_id)`` receives bikeid, undocked_at, station_id and overdue: true
    for a rental that has become overdue, false for one that a late docking takes back.
    """
    limit = limit_minutes * 60_000_000
    at = F.unix_micros("time")
    times = F.when(F.col("event") == "dock", F.array(at - limit, at)).otherwise(F.array(at))
    periods = F.array_distinct(F.transform(times, lambda t: F.floor(t / (limit * PERIOD_LIMITS))))
    rows = (events.where("time IS NOT NULL").withWatermark("time", "0 seconds")
            .select(F.pmod(F.hash("bikeid"), F.lit(BIKE_GROUPS)).alias("bikes"), F.explode(periods).alias("period"),
                    "bikeid", "station_id", F.col("event").alias("kind"), at.alias("at")))
    packed = rows.mapInArrow(_packed, "bikes int, period long, bikeid array<long>, station_id array<long>, kind array<string>, at array<long>")
    changed = packed.groupBy(*KEY).transformWithState(
        OpenRentals(limit), "bikeid long, at long, station_id long, overdue boolean", "Update", "EventTime")
    run_available(changed.select("bikeid", F.timestamp_micros("at").alias("undocked_at"), "station_id", "overdue"),
                  checkpoint_dir, report)


def overdue_rentals(spark: SparkSession, checkpoint_dir: str, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Rentals overdue by the latest time in the log: bikeid, undocked_at, station_id."""
    limit = limit_minutes * 60_000_000
    held = read_state(spark, checkpoint_dir, RENTALS)
    now = held.agg(F.max("value.latest").alias("now"))
    return (held.select(F.inline("value.out")).join(F.broadcast(now), F.col("now") > F.col("at") + limit)
            .select("bikeid", F.timestamp_micros("at").alias("undocked_at"), "station_id"))


OVERDUE_BIKES_SQL = """
WITH last AS (SELECT max(time) AS now FROM dock_events)
SELECT DISTINCT bikeid, time AS undocked_at, station_id
FROM dock_events u, last
WHERE event = 'undock' AND now > u.time + INTERVAL 60 MINUTE AND NOT EXISTS (
  SELECT 1 FROM dock_events d
  WHERE d.event = 'dock' AND d.bikeid = u.bikeid AND d.time > u.time AND d.time <= u.time + INTERVAL 60 MINUTE)
"""
