"""Connected groups: members that share a key, directly or through others."""
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.session import written


def connected(links: DataFrame, member: str, key: str, rounds: int = 60) -> DataFrame:
    """The lowest member of each member's group, for members that share a key: ``member``, ``lowest``.

    ``links`` has a row for each member and key.  In every round the lowest known member
    passes over each key, and everybody then takes over what that member itself knows, so
    that long chains close in few rounds.  A key shared by very many members is reduced to
    its lowest one before anything is joined.
    """
    links = links.select(member, key).where(F.col(member).isNotNull() & F.col(key).isNotNull()).distinct()
    shared = links.groupBy(key).count().where("count > 1").select(key)
    links = written(links.join(shared, key), "shared-keys")
    known = written(links.select(member, F.col(member).alias("lowest")).distinct(), "groups")
    for _ in range(rounds):
        per_key = links.join(known, member).groupBy(key).agg(F.min("lowest").alias("lowest"))
        near = written(links.join(per_key, key).groupBy(member).agg(F.min("lowest").alias("lowest")), "groups")
        far = near.select(F.col(member).alias("lowest"), F.col("lowest").alias("further"))
        after = written(near.join(far, "lowest").select(member, F.col("further").alias("lowest")), "groups")
        changed = after.join(known.withColumnRenamed("lowest", "before"), member).where("lowest <> before").limit(1).count()
        known = after
        if not changed:
            return known
    raise RuntimeError(f"groups did not settle within {rounds} rounds")
