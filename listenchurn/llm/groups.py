"""Give every row the summary of its group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group counts as large from this share of all rows, so at most 1 / LARGE_SHARE groups do.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join `groups` (one row per `key`, with its row count in `size`) to `rows`.

    A group of a third of all rows would meet in one task of a shuffle join.
    The groups that hold at least a thousandth of the `total` rows number at
    most a thousand, so those are broadcast; the rest are joined by key.
    `key` must not be null.
    """
    least = max(2, int(total * LARGE_SHARE))
    large = F.broadcast(groups.filter(F.col(size) >= least))
    return (rows.join(large, key)
            .unionByName(rows.join(large.select(key), key, "left_anti").join(groups.filter(F.col(size) < least), key)))


#: Rows of a few numbers each that may be broadcast.
MOST_BROADCAST = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a table of ids for broadcast if it has at most MOST_BROADCAST rows, else leave the join to a shuffle."""
    return F.broadcast(rows) if rows.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else rows
