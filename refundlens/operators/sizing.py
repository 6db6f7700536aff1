"""Join helpers that broadcast a side only after checking its size."""
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens import config


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: str, how: str = "left",
                   max_rows: int = config.BROADCAST_MAX_ROWS, spread: str = None) -> DataFrame:
    """Join a dimension on one key column, broadcasting it when its row count is proven small.

    Above the bound the join stays a shuffle join (adaptive execution may still
    pick a broadcast from the measured size at run time).  For a left join with
    ``spread`` (a unique fact column such as the ticket id), fact rows with a
    null key are spread over all partitions instead of hashing to one.
    """
    if fits(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    if spread is None or how != "left":
        return fact.join(dim, on, how)
    keyed = dim.withColumn("_dim_key", namespaced(on, "d")).drop(on)
    return (fact.withColumn("_fact_key", spread_key(on, spread, "d"))
            .join(keyed, F.col("_fact_key") == F.col("_dim_key"), "left")
            .drop("_fact_key", "_dim_key"))


def spread_key(key, spread, namespace: str = "k") -> "Column":
    """Join key for a left join whose fact side has many null keys.

    A null key can never match, but a shuffle join still hashes every null to
    one partition.  Non-null keys become ``namespace:value``; null keys become
    ``~:<spread>`` (e.g. the row's own id), which spreads them evenly and can
    never equal a namespaced key.  Use ``namespaced`` on the other side.
    """
    key, spread = F.col(key) if isinstance(key, str) else key, F.col(spread) if isinstance(spread, str) else spread
    return F.when(key.isNull(), F.concat(F.lit("~:"), spread)).otherwise(namespaced(key, namespace))


def namespaced(key, namespace: str = "k") -> "Column":
    key = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(namespace + ":"), key)
