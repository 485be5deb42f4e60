"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "left",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join `big` with `small`, broadcasting `small` only when it has at most `max_rows` rows.

    A broadcast join never shuffles `big`, so a hot key on the big side (such as a
    broken client's constant id) does not land in one reduce task.  Beyond the bound the
    join is a shuffle join, with adaptive execution splitting skewed partitions.
    """
    n = small.count()
    right = F.broadcast(small) if n <= max_rows else small
    return big.join(right, on, how)
