"""The highest running sum over a stream of changes that arrive in any order.

Time is cut into segments. The state holds one row per segment: its net change, the
highest running sum within it, and its changes per instant. Segments merge like
numbers: the sum before a segment is the net change of all earlier ones. A late change
therefore updates its own segment only, and no row is ever too late.

An instant appears once in a segment, so a segment's size follows its length in time,
not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tallyflow.streaming.runner import read_state, run_available

SEGMENT_SECONDS = 3600
SEGMENTS = "segments"


def _added_up(instants: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each instant once, in order, with the sum of its changes."""
    distinct, place = np.unique(instants, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, changes)
    return distinct, sums


def _per_instant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what a batch changes at each instant, before it is shuffled."""
    for batch in batches:
        instants, sums = _added_up(np.asarray(batch["instant"]), np.asarray(batch["change"]))
        yield pa.record_batch([pa.array(instants), pa.array(sums)], ["instant", "change"])


class SegmentPeaks(StatefulProcessor):
    """Keeps net change, highest running sum and changes per instant of a segment."""

    def init(self, handle) -> None:
        self.segment = handle.getValueState(SEGMENTS, "net long, top long, instants binary, changes binary")

    def handleInputRows(self, key, rows, timerValues):
        new = np.array([(row.instant, row.change) for row in rows], np.int64).reshape(-1, 2)
        instants, changes = new[:, 0], new[:, 1]
        if self.segment.exists():
            held = self.segment.get()
            instants = np.concatenate([np.frombuffer(held[2], "<i8"), instants])
            changes = np.concatenate([np.frombuffer(held[3], "<i8"), changes])
        instants, changes = _added_up(instants, changes)
        running = np.cumsum(changes)
        net, top = int(running[-1]), int(running.max())
        self.segment.update((net, top, instants.astype("<i8").tobytes(), changes.astype("<i8").tobytes()))
        yield Row(segment=key[0], net=net, top=top)

    def close(self) -> None:
        pass


def run_peaks(changes: DataFrame, checkpoint_dir: str, segment_seconds: int = SEGMENT_SECONDS) -> None:
    """Process the changes (t timestamp, d number) available now into segments, and stop."""
    rows = changes.where("t IS NOT NULL").select(F.unix_micros("t").alias("instant"), F.col("d").cast("long").alias("change"))
    segment = F.floor(F.col("instant") / (segment_seconds * 1_000_000)).alias("segment")
    keyed = rows.mapInArrow(_per_instant, "instant long, change long").select(segment, "instant", "change")
    run_available(keyed.groupBy("segment").transformWithState(
        SegmentPeaks(), "segment long, net long, top long", "Update", "None"), checkpoint_dir)


def current_peak(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """One row, ``peak``: the highest running sum from 0 over all segments, 0 if never positive."""
    segments = read_state(spark, checkpoint_dir, SEGMENTS).select("key.segment", "value.net", "value.top")
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    highest = segments.select((F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("top")).alias("top"))
    return highest.agg(F.greatest(F.coalesce(F.max("top"), F.lit(0)), F.lit(0)).cast("bigint").alias("peak"))
