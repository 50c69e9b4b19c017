"""Equal shares of the rows of hot keys.

Work in time order within a key would send the whole key to one task.  A key can hold
a third of all rows, so keys with more than ``rows_per_share`` are cut by time into
shares of about that many rows.  All other keys are one share.  What a share needs
from the ones before it, such as the last change or a count, is carried in as one
row for each share (see :mod:`keyroute.operators.asof` and
:mod:`keyroute.operators.running`); no other row is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.session import store

ROWS_PER_SHARE = 1 << 19
SECOND = 1_000_000


def find_cuts(rows: DataFrame, key: str, time: str, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame | None:
    """Stored ``(key, cuts)``: the times, in microseconds, at which the shares of each hot
    key begin, but for its first.  None when no key is hot.

    There is one cut for each ``rows_per_share`` rows at most, so the table can be
    sent to every executor.  Rows of the same second stay together.
    """
    keyed = rows.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.unix_micros(time).alias("at"))
    hot = store(keyed.groupBy("key").count().filter(F.col("count") > rows_per_share).select("key"), "hot_keys")
    if hot.isEmpty():
        return None
    seconds = (keyed.join(F.broadcast(hot), "key")
               .groupBy("key", (F.floor(F.col("at") / SECOND) * SECOND).alias("second")).count())
    earlier = Window.partitionBy("key").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0))
    starts = (seconds.withColumn("part", F.floor(before / rows_per_share))
              .groupBy("key", "part").agg(F.min("second").alias("start")).filter("part > 0"))
    return store(starts.groupBy("key").agg(F.sort_array(F.collect_list("start")).alias("cuts")), "share_cuts")


def with_share(rows: DataFrame, cuts: DataFrame | None, key: str, time: str, name: str = "_share") -> DataFrame:
    """``rows`` with the number of their share, which never falls as time goes on."""
    if cuts is None:
        return rows.withColumn(name, F.lit(0))
    own = F.broadcast(cuts.select(F.col("key").alias("_cut_key"), "cuts"))
    at = F.unix_micros(time)
    return (rows.join(own, F.col(key) == F.col("_cut_key"), "left")
            .withColumn(name, F.coalesce(F.size(F.filter("cuts", lambda c: c <= at)), F.lit(0)))
            .drop("_cut_key", "cuts"))


def carried_in(changes: DataFrame, cuts: DataFrame, order: list[str], what: list[str]) -> DataFrame:
    """One row ``key, _share, *what`` for each share of a hot key that has a change before it: the last one."""
    last = (changes.join(F.broadcast(cuts), "key").groupBy("key", "_share", F.size("cuts").alias("end"))
            .agg(F.max_by(F.struct(*what), F.struct(*order)).alias("last")))
    following = F.lead("_share").over(Window.partitionBy("key").orderBy("_share"))
    return (last.withColumn("until", F.coalesce(following, "end")).filter("_share < until")
            .select("key", F.explode(F.sequence(F.col("_share") + 1, "until")).alias("_share"), "last.*"))
