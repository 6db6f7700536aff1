"""Monthly refund summaries that answer questions about any span of months without the tickets.

A month is kept as a sketch of its refunded customers (HyperLogLog) and as a few hundred of
its refund amounts, taken at even steps of rank.  Both can be merged, and neither holds
anything random: the same tickets always give the same answers.  Each month lies in a folder
of its own, so a corrected export replaces a month without touching the others.
"""
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.functions import parsing as P

CUSTOMER_BITS = 14  # 2^14 registers: distinct counts within about 1%
AMOUNTS = 500  # ranks within 0.2% of all amounts
POINT = f"struct<amount: {P.NORM_TYPE}, weight: bigint>"
SUMMARY_SCHEMA = f"refund_count long, customers binary, amounts array<{POINT}>, month string"


def even_ranks(refunds: DataFrame, points: int = AMOUNTS) -> DataFrame:
    """Per month, amounts in the middle of equal steps of rank, with the number of refunds that they stand for.

    Equal amounts are counted before anything is put in order.
    """
    counted = refunds.groupBy("month", "amount_norm").agg(F.count(F.lit(1)).alias("n"))
    step = F.ceil(F.sum("n").over(Window.partitionBy("month")) / points)
    ranked = counted.withColumns({"step": step, "upto": F.sum("n").over(Window.partitionBy("month").orderBy("amount_norm"))})

    def middles(rank):
        return F.floor((rank + F.floor(F.col("step") / 2)) / F.col("step"))

    weight = ((middles(F.col("upto")) - middles(F.col("upto") - F.col("n"))) * F.col("step")).cast("bigint")
    return (ranked.withColumn("weight", weight).where("weight > 0").groupBy("month")
            .agg(F.collect_list(F.struct(F.col("amount_norm").alias("amount"), "weight")).alias("amounts")))


def write_months(refunds: DataFrame, store_dir: str, months: list = None) -> None:
    """Summarise canonical refunds per month and write each month's folder anew.

    With ``months``, only these are replaced; one that has no refunds left becomes empty.
    Refunds without a known month are left out.
    """
    rows = refunds.where("month <> 'unknown'").select("month", "customer_id", "amount_norm")
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("refund_count"), F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_BITS)).alias("customers"))
    summaries = counts.join(even_ranks(rows), "month")
    if months is not None:
        listed = refunds.sparkSession.createDataFrame([(m,) for m in months], "month string")
        summaries = listed.join(summaries, "month", "left").na.fill(0, ["refund_count"])
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store_dir)


def middle_amount(points, refund_count):
    """The amount at which the weights reach half of all refunds."""
    start = F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(None).cast(P.NORM_TYPE).alias("amount"))

    def step(state, point):
        found = F.when(state["sum"] < refund_count / 2, point["amount"]).otherwise(state["amount"])
        return F.struct((state["sum"] + point["weight"]).alias("sum"), found.alias("amount"))

    return F.aggregate(F.array_sort(points), start, step)["amount"]


def spans(spark: SparkSession, store_dir: str) -> DataFrame:
    """Refunds, refunded customers and median refund of every span of months, from the summaries alone.

    For each first month the later ones are merged in one after another.  There is one
    summary per month of the calendar, however many tickets there are.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(store_dir).where("refund_count > 0")
    begun = (stored.withColumn("months", F.collect_list("month").over(Window.partitionBy()))
             .withColumn("from_month", F.explode(F.filter("months", lambda m: m <= F.col("month")))))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = begun.select(
        "from_month", F.col("month").alias("to_month"), F.sum("refund_count").over(so_far).alias("refund_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("customers"), F.collect_list("amounts").over(so_far).alias("amounts"))
    return merged.select("from_month", "to_month", "refund_count", "customers",
                         middle_amount(F.flatten("amounts"), F.col("refund_count")).cast("double").alias("median_refund"))
