"""Builders for small hand-made inputs used by the tests."""

from __future__ import annotations

import datetime as dt

from tachyard import schemas

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC
BASE = dt.datetime(2024, 1, 1)


def lines_df(spark, lines, start_offset=0, partition=0, broker=None):
    """A readings-topic table with one record per line, offsets in order."""
    rows = []
    for i, line in enumerate(lines):
        t = broker[i] if broker else BASE + dt.timedelta(seconds=start_offset + i)
        rows.append((partition, start_offset + i, t, line))
    return spark.createDataFrame(rows, schemas.READING_LINES)


def reading_lines(readings):
    """Lines for (vehicle, speed, ms offset from 2024-01-01) triples."""
    return [f"{car},{speed},1.0,{BASE_MS + off}" for car, speed, off in readings]


def at(ms_offset):
    return BASE + dt.timedelta(milliseconds=ms_offset)
