"""Replaying a stored table as a stream: stage it as files in time order.

A file stream source picks up new files as they appear, oldest first; staging a table
slice by slice into one folder replays it as a sequence of arrivals, e.g. for a backfill
through the stream jobs or for stopping and resuming a job between slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_in_time_order(df: DataFrame, ts_col: str, n_slices: int) -> Callable[[int, str], None]:
    """Split `df` into `n_slices` consecutive time ranges of equal length.

    Returns write(j, folder), which appends slice j to `folder` as new files.  Only the
    bounds of the time column are computed up front (one aggregate row).
    """
    lo, hi = df.agg(F.min(F.unix_micros(ts_col)), F.max(F.unix_micros(ts_col))).first()
    span = max((hi or 0) - (lo or 0), 1)
    step = -(-span // n_slices) + (1 if span % n_slices == 0 else 0)
    bucket = F.least(F.floor((F.unix_micros(ts_col) - F.lit(lo)) / F.lit(step)), F.lit(n_slices - 1))

    def write(j: int, folder: str) -> None:
        df.filter(bucket == j).write.mode("append").parquet(folder)

    return write
