"""Join helpers for handling skewed keys and broadcasting based on measured size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

MAX_BROADCAST_BYTES = 64 << 20


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``rows`` with a null-safe join on ``keys``.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly from a
    shuffle. A lookup is usually an aggregate, so joining on its grouping keys would reuse its
    partitioning and leave the hot key in one task. Joining on a struct of the keys avoids this.
    Spark may broadcast a lookup whose estimated or runtime size is small; a hint on the lookup overrides that.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(keyed_lookup_df, "_key", how)
        .drop("_key")
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the size of ``df`` as JSON is within ``max_bytes``, otherwise a sort-merge join."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= max_bytes else "merge")
