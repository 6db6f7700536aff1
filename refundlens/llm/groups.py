"""Helpers for work on groups of rows: complete groups inside a task, and linked groups across the cluster."""
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.llm.storage import written


def complete_groups(batches, keys: list):
    """Consecutive rows with equal ``keys`` as one frame each, from a partition sorted by them.

    Memory holds one group and one batch.
    """
    rest = []
    for batch in batches:
        if not len(batch):
            continue
        change = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        if rest and (rest[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            change = change[1:]
        elif rest:
            yield pd.concat(rest, ignore_index=True)
            rest = []
            change = change[1:]
        last = 0
        for at in change:
            yield pd.concat([*rest, batch.iloc[last:at]], ignore_index=True)
            rest, last = [], at
        rest.append(batch.iloc[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked group: rows (id, root) for every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one near it, then its smaller ones.  The links stay as
    many as they were, and the number of rounds grows with the logarithm of the
    longest path.  Each round is written to the shared folder.
    """
    near = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = near.union(near.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        wide = written(wide.filter("a <> b"), "links")
        least = written(wide.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        tight = wide.join(least, "a")
        near = written(tight.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct(), "links")
        now = near.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = near.select(F.col("a").alias("id"), F.col("b").alias("root"))
            return roots.union(near.select("b", "b").distinct())
        state = now
