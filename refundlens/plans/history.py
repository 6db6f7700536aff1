"""How refund totals move: from quarter to quarter, and as later exports restate them."""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions import parsing as P

VALUE_TYPE = "decimal(22,4)"


def refund_growth_drivers(canon: DataFrame) -> DataFrame:
    """Each quarter's change in refund value, split into the effects of volume, refund rate and average refund.

    Attended tickets with a known quarter count.  The change is null when the quarter
    before has no tickets; its effects are also null when that quarter has no refunds.
    """
    per_quarter = (canon.where(F.col("is_attended") & (F.col("quarter") != "unknown")).groupBy("quarter")
                   .agg(F.count(F.lit(1)).alias("tickets"), F.count("amount_norm").alias("refunds"),
                        F.coalesce(F.sum("amount_norm"), F.lit(0)).cast(VALUE_TYPE).alias("refund_value")))
    number = F.substring("quarter", 1, 4).cast("int") * 4 + F.substring("quarter", 6, 1).cast("int")
    before = Window.orderBy("_number").rangeBetween(-1, -1)  # one row per quarter
    both = (per_quarter.withColumn("_number", number)
            .withColumn("_before", F.first(F.struct("tickets", "refunds", "refund_value")).over(before)))
    average = P.ratio("_before.refund_value", "_before.refunds")
    rate = P.ratio("_before.refunds", "_before.tickets")
    return (both
            .withColumns({
                "value_change": (F.col("refund_value") - F.col("_before.refund_value")).cast(VALUE_TYPE),
                "volume_effect": (F.col("tickets") - F.col("_before.tickets")) * rate * average,
                "rate_effect": F.col("tickets") * (P.ratio("refunds", "tickets") - rate) * average,
            })
            .withColumn("average_effect", F.col("value_change").cast("double") - F.col("volume_effect") - F.col("rate_effect"))
            .drop("_number", "_before"))


def refund_restatement(typed: DataFrame) -> DataFrame:
    """Canonical refunds per quarter as they stood after each month's exports, and the change against the month before.

    ``typed`` holds the typed raw rows.  A ticket's best copy is followed from month to
    month; only where it changes, its old refund is taken out and the new one put in.
    A quarter is listed from its first refund on.
    """
    copy = F.struct(P.source_priority().alias("priority"), "export_seq", "quarter", "amount_norm")
    monthly = (typed.withColumn("as_of_month", P.month_of("exported_at"))
               .groupBy("ticket_id", "as_of_month").agg(F.min(copy).alias("copy")))
    by_month = Window.partitionBy("ticket_id").orderBy("as_of_month")
    best = monthly.withColumn("now", F.min("copy").over(by_month)).withColumn("old", F.lag("now").over(by_month))

    def step(copy: str, sign: int):
        counts = F.col(f"{copy}.amount_norm").isNotNull() & ~F.col("now").eqNullSafe(F.col("old"))
        return F.when(counts, F.struct(F.col(f"{copy}.quarter").alias("quarter"), F.lit(sign).alias("refunds"),
                                       (F.col(f"{copy}.amount_norm") * sign).cast(VALUE_TYPE).alias("value")))

    # The null step keeps a month in which no refund changed.
    steps = best.select("as_of_month", F.explode(F.array_distinct(F.array(step("now", 1), step("old", -1), F.lit(None)))).alias("step"))
    changes = (steps.groupBy("as_of_month", F.col("step.quarter").alias("quarter"))
               .agg(F.sum("step.refunds").alias("count_change"), F.sum("step.value").cast(VALUE_TYPE).alias("value_change"))
               .withColumn("months", F.collect_set("as_of_month").over(Window.partitionBy()))  # a row per month and quarter
               .where("quarter IS NOT NULL"))
    listed = (changes.groupBy("quarter").agg(F.min("as_of_month").alias("first"), F.first("months").alias("months"))
              .select("quarter", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("as_of_month")))
    so_far = Window.partitionBy("quarter").orderBy("as_of_month")
    return (listed.join(changes.drop("months"), ["as_of_month", "quarter"], "left")
            .na.fill(0, ["count_change"]).withColumn("value_change", F.coalesce("value_change", F.lit(0)).cast(VALUE_TYPE))
            .select("as_of_month", "quarter", F.sum("count_change").over(so_far).alias("refund_count"),
                    F.sum("value_change").over(so_far).cast(VALUE_TYPE).alias("refund_value"), "count_change", "value_change"))
