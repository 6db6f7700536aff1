"""Keep-one-copy-per-key de-duplication with a priority order.

One hash exchange on the key, then a sort within each partition.  When only
the winner is wanted (``rank == 1`` right after the window), Spark inserts a
partial group limit before the shuffle, so at most one row per key and map
task crosses the network.  Keys hold a handful of copies each, so the window
partitions stay small even on the largest exports.
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_copies(df: DataFrame, key: str, order_by: list, rank_col: str = "copy_rank") -> DataFrame:
    """Add ``rank_col``: 1 for the winning copy of each key, 2.. for the others."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w))


def keep_first(df: DataFrame, key: str, order_by: list) -> DataFrame:
    """One row per key: the first copy in ``order_by`` order."""
    return rank_copies(df, key, order_by, "_copy_rank").where("_copy_rank = 1").drop("_copy_rank")


def rank_with_group_facts(df: DataFrame, key: str, order_by: list, group_col: str) -> DataFrame:
    """Rank copies and add per-key facts in the same window exchange.

    Adds ``copy_rank``, ``copies`` (rows with the key), ``distinct_groups_gt1``
    (the key occurs under at least two values of ``group_col``) and
    ``winner_group`` (``group_col`` of the winning copy).
    """
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy(*order_by)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df
            .withColumn("copy_rank", F.row_number().over(ordered))
            .withColumn("copies", F.count(F.lit(1)).over(by_key))
            .withColumn("distinct_groups_gt1",
                        F.min(group_col).over(by_key) != F.max(group_col).over(by_key))
            .withColumn("winner_group", F.first(group_col).over(whole)))
