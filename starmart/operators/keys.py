"""Gap-free, stable surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task,
and ``monotonically_increasing_id`` alone is neither dense nor reproducible.
Instead rows are range-partitioned and sorted on the order columns and the
result is checkpointed, which fixes the sampled range bounds.  Each row's
position in its partition then comes from ``monotonically_increasing_id``
(partition index in the upper bits, row position in the lower 33 bits), and a
tiny per-partition count table (one row per partition, broadcast) turns
positions into global ranks.  Only the range shuffle moves data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookups import estimated_bytes
from starmart.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1
# Inputs whose size estimate is below this are numbered by one ordered window.
SMALL_INPUT_BYTES = 8 * 1024 * 1024


def assign_dense_keys(df: DataFrame, order: Sequence[str | Column], key_col: str,
                      start: int | Column = 0, num_partitions: int | None = None,
                      reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ascending ``order``.

    ``order`` must be unique per row for the numbering to be reproducible.  Where
    it is not, ``reduce`` makes one row of those with equal ``order``: a grouping by
    those columns, which keeps them.  It runs where the rows already lie together by
    range, so they are shuffled once and not for the grouping too.
    ``start`` is the largest key already handed out (0 for a new table).
    When Catalyst's size estimate proves the input small, a single ordered
    window numbers it; otherwise the distributed range path runs.
    """
    spark = df.sparkSession
    base = start if isinstance(start, Column) else F.lit(int(start))
    reduce = reduce or (lambda rows: rows)
    if num_partitions is None and estimated_bytes(df) <= SMALL_INPUT_BYTES:
        ordered = [F.col(c) if isinstance(c, str) else c for c in order]
        return reduce(df).withColumn(key_col, (base.cast("long") + F.row_number().over(
            Window.orderBy(*ordered))).cast("long"))
    checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count the range exchange follows the cluster's
    # shuffle settings and AQE may merge adjacent ranges, which keeps order.
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    ranged = reduce(ranged).sortWithinPartitions(*cols).checkpoint(eager=True)
    with_pos = ranged.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = with_pos.withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total stays tiny whatever the data size.
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    keyed = with_pos.join(F.broadcast(offsets), "_pid").withColumn(
        key_col, (base.cast("long") + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
    return keyed.drop("_mid", "_pid", "_pos", "_offset")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key stored so far, 0 for an empty table."""
    row = df.agg(F.max(key_col).alias("m")).collect()[0]
    return int(row["m"] or 0)
