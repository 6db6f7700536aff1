"""Which policy exceptions each month's exports raised, reclassified or withdrew.

The register isn't rebuilt month by month.  Each ticket is followed from one best copy to
the next, and each order through the months in which one of its tickets has a recorded
replacement.  Together they give the months from which and until which a ticket is an
exception of a class, and only where these meet or end has something changed.
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions import parsing as P
from refundlens.functions import text as T
from refundlens.plans.canonical import ENRICH_KEYS, resolve_orders, typed_tickets
from refundlens.plans.controls import direct_class
from refundlens.session import written


def best_copies(tickets: DataFrame) -> DataFrame:
    """Every copy that was a ticket's best one, with the month since which and the month at which it no longer was (or null)."""
    typed = typed_tickets(tickets).withColumns({
        "as_of_month": P.month_of("exported_at"), "refund": F.col("amount_norm").isNotNull(),
        "replaced": F.coalesce(F.col("replacement_issued") == "Y", F.lit(False))})
    typed = typed.withColumn("own_class", F.when(F.col("refund"), direct_class(F.col("replaced"), T.replacement_signal("agent_notes"))))
    facts = [k for k in ENRICH_KEYS if k != "ticket_id"] + ["refund", "replaced", "own_class"]
    copy = F.struct(P.source_priority().alias("priority"), "export_seq", *facts)
    monthly = typed.groupBy("ticket_id", "as_of_month").agg(F.min(copy).alias("copy"))
    by_month = Window.partitionBy("ticket_id").orderBy("as_of_month")
    best = monthly.withColumn("best", F.min("copy").over(by_month)).withColumn("before", F.lag("best").over(by_month))
    changed = best.where(~F.col("best").eqNullSafe(F.col("before")))
    return changed.select("ticket_id", F.col("as_of_month").alias("since"), F.lead("as_of_month").over(by_month).alias("until"),
                          *[F.col(f"best.{f}").alias(f) for f in facts])


def replaced_months(copies: DataFrame) -> DataFrame:
    """Per order, the spans of months in which at least one of its tickets has a recorded replacement."""
    steps = copies.where("replaced AND resolved_order_id IS NOT NULL").select("resolved_order_id", F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("step")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")))).alias("s"))
    by_month = Window.partitionBy("resolved_order_id").orderBy("month")
    held = (steps.where("s.month IS NOT NULL").groupBy("resolved_order_id", F.col("s.month").alias("month")).agg(F.sum("s.step").alias("step"))
            .withColumn("held", F.sum("step").over(by_month) > 0).withColumn("before", F.lag("held", 1, False).over(by_month)))
    return (held.where("held <> before").withColumn("order_until", F.lead("month").over(by_month)).where("held")
            .select(F.col("resolved_order_id").alias("replaced_order_id"), F.col("month").alias("order_since"), "order_until"))


def register_changes(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per month and ticket whose exception class differs from the month before."""
    copies = written(resolve_orders(best_copies(tickets), orders)
                     .select("ticket_id", "since", "until", "refund", "replaced", "own_class", "resolved_order_id"), "best-copies")
    own = copies.where("own_class IS NOT NULL").select("ticket_id", "since", "until", F.col("own_class").alias("class"))
    open_ = copies.where("refund AND own_class IS NULL AND resolved_order_id IS NOT NULL")
    by_order = (open_.join(replaced_months(copies), F.col("resolved_order_id") == F.col("replaced_order_id"))
                .select("ticket_id", F.greatest("since", "order_since").alias("since"), F.least("until", "order_until").alias("until"),
                        F.lit("ambiguous").alias("class"))
                .where("until IS NULL OR since < until"))
    in_order = Window.partitionBy("ticket_id").orderBy("since")
    spans = own.unionByName(by_order).withColumns({
        "before": F.lag(F.struct("until", "class")).over(in_order), "next": F.lead("since").over(in_order)})
    begins = F.struct(F.col("since").alias("as_of_month"), F.when(F.col("before.until") == F.col("since"), F.col("before.class")).alias("old_class"),
                      F.col("class").alias("new_class"))
    ends = F.when(F.col("until").isNotNull() & ~F.col("next").eqNullSafe(F.col("until")),
                  F.struct(F.col("until").alias("as_of_month"), F.col("class").alias("old_class"), F.lit(None).cast("string").alias("new_class")))
    changes = spans.select("ticket_id", F.explode(F.array(begins, ends)).alias("c")).where("c IS NOT NULL").select("c.as_of_month", "ticket_id", "c.old_class", "c.new_class")
    kind = F.when(F.col("old_class").isNull(), F.lit("raised")).when(F.col("new_class").isNull(), F.lit("withdrawn")).otherwise(F.lit("reclassified"))
    return changes.where(~F.col("old_class").eqNullSafe(F.col("new_class"))).withColumn("change", kind)
