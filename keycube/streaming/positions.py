"""Each bus record once on the stream, by the positions seen so far.

The bus delivers some records twice, possibly in different micro-batches and
however late. Remembering every position would grow with the records for ever;
instead, the offsets seen in a topic's partition are kept as intervals. Offsets
are numbered without a break, so copies and late records only ever leave a few
gaps, and a finished stretch is a single interval. Partitions are cut into blocks
of offsets, so that a busy one is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

# Offsets that share one entry of the state.
BLOCK = 1 << 16


def add_points(starts: np.ndarray, stops: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-open intervals, in order and apart, with further whole numbers."""
    starts, stops = np.concatenate([starts, points]), np.concatenate([stops, points + 1])
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    apart = starts[1:] > stops[:-1]
    return starts[np.append(True, apart)[:len(starts)]], stops[np.append(apart, True)[:len(starts)]]


def contained(starts: np.ndarray, stops: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Which points lie in one of the intervals."""
    return np.searchsorted(starts, points, side="right") > np.searchsorted(stops, points, side="right")


def _first_of_block(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get if state.exists else ([], [])
    starts, stops = (np.array(list(side), np.int64) for side in seen)
    for frame in frames:
        offsets = frame["kafka_offset"].to_numpy(np.int64)
        new = ~contained(starts, stops, offsets) & ~frame["kafka_offset"].duplicated().to_numpy()
        starts, stops = add_points(starts, stops, offsets[new])
        yield frame[new].drop(columns="block")
    state.update((starts.tolist(), stops.tolist()))


def first_bus_records(rows: DataFrame) -> DataFrame:
    """The rows of a stream whose bus position was not seen before. Copies of a
    record are equal, so rows may be filtered and cut to a few columns first."""
    dates = [f.name for f in rows.schema if isinstance(f.dataType, T.DateType)]  # may lie beyond what Python can hold
    plain = rows.withColumns({c: F.unix_date(c) for c in dates})
    blocks = plain.withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))
    first = blocks.groupBy("topic", "kafka_partition", "block").applyInPandasWithState(
        _first_of_block, plain.schema, "starts array<long>, stops array<long>", "append", "NoTimeout")
    return first.withColumns({c: F.date_from_unix_date(c) for c in dates})
