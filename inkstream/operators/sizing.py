"""Size-checked broadcast joins."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("inkstream")

# Largest table, in rows, that is ever broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the plain
    DataFrame is returned and Spark shuffles (adaptive execution may still
    broadcast it if its measured size is small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    log.info("not broadcasting: more than %d rows", max_rows)
    return df
