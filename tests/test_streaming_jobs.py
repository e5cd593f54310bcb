"""The streaming jobs on records that arrive late, out of order and twice.

The log lines, client rows and times below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from keycube.sources.clients import CLIENT_FILE_SCHEMA
from keycube.streaming import batches, positions

UTC = dt.timezone.utc
DAY = 86_400
START = 1_772_323_200  # 2026-03-01 00:00:00 UTC


def account(secs, user):
    return "\t".join(["s", "x", "2", str(secs), "x", "-", "11000", user, "x", "x", "1", "a", "7", "ch", "v", "n", "c1"])


def payment(secs, user, amount):
    fields = ["s", "x", "3", str(secs), "x", "-", "12006", user, "x", "x", "1", "x", "7", "ch", "x", "n", "c1", f"o{secs}"]
    return "\t".join([*fields, "x", "x", "p1", "x", "x", "x", amount, "x", "t1"])


def client_file(spark, nick="n"):
    published = dt.datetime(2026, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(1, 1, f"c1\t7\tl\ta\tch\tv\t{nick}", published)], CLIENT_FILE_SCHEMA)


def test_intervals_equal_a_set():
    rng = np.random.default_rng(1)
    for _ in range(50):
        starts = stops = np.empty(0, np.int64)
        seen = set()
        for _ in range(8):
            points = np.unique(rng.integers(0, 60, rng.integers(0, 15)))
            assert positions.contained(starts, stops, points).tolist() == [p in seen for p in points.tolist()]
            starts, stops = positions.add_points(starts, stops, points)
            seen |= set(points.tolist())
            assert [x for a, b in zip(starts, stops) for x in range(a, b)] == sorted(seen)
            assert (starts[1:] > stops[:-1]).all()


def test_a_batch_that_runs_again_replaces_its_rows(spark, scratch_dir):
    for batch, rows in ((0, [1, 2]), (1, [3]), (0, [7]), (1, [])):
        batches.write_batch({"t": spark.createDataFrame([(r,) for r in rows], "x int")}, scratch_dir, batch)
    assert [tuple(r) for r in batches.read_batches(spark, scratch_dir, "t", "x int").select("batch", "x").collect()] == [(0, 7)]
    assert batches.read_batches(spark, scratch_dir, "other", "x int").count() == 0


def hours(*counts):
    return [dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(hours=h) for h in counts]
