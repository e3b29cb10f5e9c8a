"""Join helpers for small metadata sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest metadata side, in rows, that is held on the driver and shipped to
# every task instead of shuffled: some 20 MB of table metadata.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; beyond the bound the
    join stays a shuffle join (which AQE may still convert at run time). A
    local relation was already bounded when it was collected."""
    if getattr(df, "_bounded", False) or df.isLocal() or df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded(df: DataFrame) -> DataFrame:
    """Mark ``df`` as known to be within the broadcast bound."""
    df._bounded = True
    return df


def materialize_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Compute a metadata table once and keep it as a local relation, so later
    joins broadcast it without recomputing its lineage. Tables over the bound
    are checkpointed instead and joined by shuffle."""
    if getattr(df, "_bounded", False) or df.isLocal():
        return bounded(F.broadcast(df))
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return bounded(F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)))
    return df.checkpoint()
