"""Running aggregates that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(pos)`` sends a whole group to one
task.  Topic partitions and hot keys can each hold a large share of a log, so
these helpers cut every group into blocks of the ordering column (of a fixed size,
or the equal shares of :mod:`keyroute.operators.shares`), run the
window inside each block, and carry the result of all earlier blocks in from a
small per-block summary.  The summary has one row per block, so its own window
stays tiny however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _block(col: Column, block_size: int) -> Column:
    return F.floor(col / F.lit(block_size)).cast("long")


def _dedupe_within(df: DataFrame, keys: list[str], dedupe_on: list[str] | None) -> DataFrame:
    """Keep one row per ``keys + dedupe_on`` (copies of a record), inside the
    exchange on ``keys`` that the running aggregate needs anyway: the window
    over the wider key set is satisfied by that partitioning, so removing
    copies costs no extra shuffle."""
    if not dedupe_on:
        return df
    part = df.repartition(*keys)
    w = Window.partitionBy(*keys, *dedupe_on).orderBy(*dedupe_on)
    return part.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def running_max(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                out_col: str, *, inclusive: bool = True, block_col: Column | None = None,
                block_size: int = DEFAULT_BLOCK, dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the same group that come
    earlier in ``order_col`` order (and the row itself when ``inclusive``).

    ``block_col`` must be non-decreasing in ``order_col`` within a group; by
    default it is ``order_col // block_size``.  Rows tied on ``order_col`` must
    be copies when ``inclusive`` is false.  With ``dedupe_on``, rows equal in
    the group, block and these columns are copies and only one is kept.
    """
    blk = "_rm_blk"
    with_blk = df.withColumn(blk, block_col if block_col is not None
                             else _block(F.col(order_col), block_size))
    keys = group_cols + [blk]
    # copies do not change a maximum: the block summary reads the rows as they
    # are, combined map-side, and only the row-level window sees them deduplicated
    summary = (with_blk.groupBy(*keys).agg(F.max(value_col).alias("_rm_blkmax"))
               .withColumn("_rm_carry", F.max("_rm_blkmax").over(
                   Window.partitionBy(*group_cols).orderBy(blk)
                   .rowsBetween(Window.unboundedPreceding, -1)))
               # a group's first block has nothing to carry in, and most groups have no other
               .filter("_rm_carry IS NOT NULL").select(*keys, "_rm_carry"))
    frame_end = Window.currentRow if inclusive else -1
    inner = _dedupe_within(with_blk, keys, dedupe_on).withColumn("_rm_in", F.max(value_col).over(
        Window.partitionBy(*keys).orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)))
    joined = inner.join(summary, on=keys, how="left")
    return (joined.withColumn(out_col, F.greatest("_rm_in", "_rm_carry"))
            .drop(blk, "_rm_in", "_rm_carry"))


def running_count(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str,
                  block_col: Column, dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within its group in
    ``order_cols`` order (a row_number), computed block by block.

    ``block_col`` must be non-decreasing in the ordering within a group.  With
    ``dedupe_on``, copies (equal in group, block and these columns) count once.
    """
    blk = "_rc_blk"
    with_blk = df.withColumn(blk, block_col)
    keys = group_cols + [blk]
    with_blk = _dedupe_within(with_blk, keys, dedupe_on)
    summary = (with_blk.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rc_n"))
               .withColumn("_rc_carry", F.coalesce(F.sum("_rc_n").over(
                   Window.partitionBy(*group_cols).orderBy(blk)
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*keys, "_rc_carry"))
    inner = with_blk.withColumn("_rc_in", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_cols)))
    return (inner.join(summary, on=keys, how="left")
            .withColumn(out_col, (F.col("_rc_in") + F.col("_rc_carry")).cast("long"))
            .drop(blk, "_rc_in", "_rc_carry"))


def neighbor_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      value_col: str, out_col: str, block_col: Column, *,
                      following: bool = False, dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the previous row of the group in
    ``order_cols`` order (the next row when ``following``), null at the edge.

    Like :func:`running_max` the group is cut into blocks that are
    non-decreasing in the ordering; rows at a block edge take the neighbour from
    the adjacent non-empty block through a one-row-per-block summary.
    """
    blk = "_nb_blk"
    with_blk = df.withColumn(blk, block_col)
    keys = group_cols + [blk]
    order_struct = F.struct(*order_cols)
    edge = (F.min_by if following else F.max_by)(F.col(value_col), order_struct)
    sw = Window.partitionBy(*group_cols).orderBy(blk)
    summary = (with_blk.groupBy(*keys).agg(edge.alias("_nb_edge"))
               .withColumn("_nb_carry", (F.lead if following else F.lag)("_nb_edge").over(sw))
               .select(*keys, "_nb_carry"))
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    pick = F.lead if following else F.lag
    # the block edges are the same with or without copies; rows are deduplicated
    # only inside the row-level window's exchange
    inner = (_dedupe_within(with_blk, keys, dedupe_on).withColumn("_nb_in", pick(F.col(value_col)).over(w))
             .withColumn("_nb_pos", F.row_number().over(w))
             .withColumn("_nb_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    at_edge = (F.col("_nb_pos") == F.col("_nb_cnt")) if following else (F.col("_nb_pos") == 1)
    return (inner.join(summary, on=keys, how="left")
            .withColumn(out_col, F.when(at_edge, F.col("_nb_carry")).otherwise(F.col("_nb_in")))
            .drop(blk, "_nb_in", "_nb_pos", "_nb_cnt", "_nb_carry"))
