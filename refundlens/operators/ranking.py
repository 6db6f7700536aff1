"""Global row numbers without funnelling the table through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the caller names *coarse* keys: a prefix of the ordering
whose values are non-decreasing along it (a class, a day, an id prefix).
Each row is numbered within its coarse group by a partitioned window, and the
rows of all earlier groups are added from a small table of group counts
(one row per group, bounded by the calendar or the key prefix, not by the
data).  The numbering depends only on values, never on physical partitions,
so it is the same under any partitioning, adaptive coalescing or re-execution.
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, order_by: list, coarse: dict, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1..n in ``order_by`` order.

    ``coarse`` maps new column names to non-null expressions that, compared
    ascending in the given order, never decrease along ``order_by``.  Make
    ``order_by`` total (end with a unique key) for a unique numbering.
    """
    names = list(coarse)
    keyed = df.withColumns(coarse)
    numbered = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(*names).orderBy(*order_by)))
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (numbered.join(offsets, names, "left")
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_rn", "_offset", *names))
