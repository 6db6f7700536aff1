"""Backward as-of lookup on a day calendar, safe for hot keys.

For each probe (keys, day) we want the event of the same keys with
the latest day on or before the probe's day; among events of that day, the
greatest id.  A plain range join fans out: one reseller key with many orders
and many tickets would emit every (ticket, order) pair.

Instead both sides are first collapsed to distinct calendar points:

* events:  (keys, day) -> max(id)           hash aggregate, map-side combined
* probes:  distinct (keys, day)             hash aggregate, map-side combined

and the two point sets are unioned and scanned with a running ``last`` window
per key.  A key then holds at most one row per calendar day on each side, so
even a key that owns a third of all rows is a partition of a few thousand
rows.  The caller joins its probes back on (keys, day), an equi-join that
adaptive execution can split when one day of a hot key is large.
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(probes: DataFrame, events: DataFrame, keys: list,
                        probe_day: str, event_day: str, event_id: str,
                        out_id: str = "asof_id", out_day: str = "asof_day") -> DataFrame:
    """Distinct (keys, probe_day) of ``probes`` with the chosen event id and day.

    Null keys and null days never match.  Probes without a candidate get nulls.
    """
    not_null = [F.col(k).isNotNull() for k in keys]
    ev_ok = not_null[0]
    for c in not_null[1:]:
        ev_ok = ev_ok & c
    ev = (events.where(ev_ok & F.col(event_day).isNotNull() & F.col(event_id).isNotNull())
          .groupBy(*keys, F.col(event_day).alias("_day"))
          .agg(F.max(event_id).alias("_id"))
          .withColumn("_kind", F.lit(0)))
    pts = (probes.where(ev_ok & F.col(probe_day).isNotNull())
           .select(*keys, F.col(probe_day).alias("_day"))
           .distinct()
           .withColumn("_id", F.lit(None).cast(events.schema[event_id].dataType))
           .withColumn("_kind", F.lit(1)))
    # Events sort before probes of the same day, so "on or before" includes that day.
    w = (Window.partitionBy(*keys).orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("_day").alias("d"), F.col("_id").alias("i"))),
                  ignorenulls=True).over(w)
    return (ev.unionByName(pts)
            .withColumn("_best", best)
            .where(F.col("_kind") == 1)
            .select(*keys, F.col("_day").alias(probe_day),
                    F.col("_best.i").alias(out_id), F.col("_best.d").alias(out_day)))
