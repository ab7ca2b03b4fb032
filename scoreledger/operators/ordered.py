"""Global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. ``with_positions`` gives
the same dense 1..n numbering at any scale:

1. range-partition on the (unique) order key and sort inside each partition -- balanced even when one
   value of a leading sort column is hot, because the key as a whole is unique;
2. checkpoint, so the sampled range boundaries and the row order are fixed for every later job and for
   task retries after a lost executor;
3. number rows inside each partition with ``monotonically_increasing_id`` (partition index in the upper
   bits, position in the lower 33 bits) -- no shuffle;
4. count rows per partition and turn the counts into offsets; that table has one row per partition,
   a size bounded by the partition count, so it is broadcast to the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..session import stored, work_dir

_LOW_BITS = 33

# Range partitions are sized from the tables that the input reads: about this many bytes each, and never
# fewer than the session's shuffle partitions.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Spark gives inputs of unknown size this many bytes or more.
_UNKNOWN_BYTES = 1 << 62


def range_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Number of range partitions for ``df``: the size of the tables it reads over ``target_bytes``.

    Adaptive execution can merge small shuffle partitions but cannot split a range partition, so the
    count must grow with the data. Sizes of tables are used, not the estimate for the whole plan, which
    multiplies the sides of a join.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    known = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-known // target_bytes))


def with_positions(
    df: DataFrame,
    order_by: list,
    name: str = "position",
    start=0,
    total_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ``order_by`` order (the order key must be unique).

    ``start`` may be a number or a Column (for example a scalar subquery giving the last id written).
    With ``total_name`` the row count of the whole input is added as a column, at no extra scan.
    """
    spark = df.sparkSession
    work_dir(spark)
    n_parts = partitions or range_partitions(df)
    ordered = df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
    pinned = ordered.checkpoint(eager=True)
    tagged = pinned.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _LOW_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOW_BITS), _LOW_BITS)).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is cheap and bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    )
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_offset", "_total")


def numbered_as_written(df: DataFrame, name: str, start: int, label: str = "numbered") -> DataFrame:
    """Write ``df`` to the work folder and add ``name`` = start + 1, start + 2, ... by file and place in the file.

    For new ids whose order doesn't matter: the input is computed once, and nothing is shuffled or sorted. The files
    fix the numbers for all later reads. The table of offsets has one row per file.
    """
    # The row's own columns stay together, whatever their names.
    placed = stored(df, label).select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place")
    )
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.lit(start) + F.col("offset") + F.col("place") + 1
    return placed.join(F.broadcast(offsets), "file").select("row.*", number.cast("bigint").alias(name))


def with_block_context(df: DataFrame, group: list[str], block: Column, summary: list[Column],
                       context: dict[str, Callable[[WindowSpec], Column]], as_rows: bool = False) -> DataFrame:
    """Add values that depend on a whole group without bringing the group into one task.

    ``block`` cuts each group into blocks and must rise with the order in question. ``summary`` lists
    aggregates per block, and ``context`` makes new columns from them over a window on the group's blocks
    in order. Only the small table of blocks is sorted by group; each row then receives the values of its
    block. The block stays in the column ``_block``, for windows inside it.

    With ``as_rows``, the values are not joined to the rows. They come as one more row per block, whose other columns are
    NULL. A window inside the block then brings both together, so that rows are shuffled once.
    """
    marked = df.withColumn("_block", block)
    keys = [*group, "_block"]
    in_order = Window.partitionBy(*group).orderBy("_block")
    placed = marked.groupBy(*keys).agg(*summary).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], *[make(in_order).alias(name) for name, make in context.items()]
    )
    if as_rows:
        return marked.unionByName(placed.withColumnsRenamed({f"_of_{k}": k for k in keys}), allowMissingColumns=True)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return marked.join(placed, same).drop(*[f"_of_{k}" for k in keys])


def total_before(column: str) -> Callable[[WindowSpec], Column]:
    """Sum of ``column`` over the blocks before this one, for ``with_block_context``."""
    return lambda w: F.coalesce(F.sum(column).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order_cols`` order, numbered 1..k.

    The rank filter lets Spark insert a partial per-group limit before the shuffle, so a hot group
    sends at most k rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
