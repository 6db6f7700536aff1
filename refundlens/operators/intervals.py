"""Interval lookup with a fallback: pick a dated dimension row (a stint) per fact.

The dimension is folded to one sorted array of stints per key, in preference
order, so the fact side needs no window and no second shuffle: each fact row
filters its key's array to the stints that cover its day and takes the first,
else the first stint overall.  Stints per key are few (an agent changes team a
handful of times), so the arrays are small whatever the number of facts.
"""
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stint_arrays(dim: DataFrame, key: str, start: str, end: str, order_by: list,
                 payload: list, out: str = "stints") -> DataFrame:
    """One row per key with ``out``: array of structs (start, end, *payload), best first."""
    w = Window.partitionBy(key).orderBy(*order_by)
    fields = [F.col(start).alias("start"), F.col(end).alias("end")] + [F.col(c) for c in payload]
    return (dim.withColumn("_pos", F.row_number().over(w))
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), *fields))).alias(out)))


def covers(stint: Column, day: Column) -> Column:
    """Both ends inclusive, a null end is open, a null start or day never covers."""
    return (stint["start"] <= day) & (stint["end"].isNull() | (day <= stint["end"]))


def pick_stint(stints: Column, day: Column):
    """(chosen stint, whether it covers the day) for an array built by :func:`stint_arrays`."""
    covering = F.filter(stints, lambda s: F.coalesce(covers(s, day), F.lit(False)))
    chosen = F.coalesce(F.try_element_at(covering, F.lit(1)), F.try_element_at(stints, F.lit(1)))
    return chosen, F.size(covering) > 0
