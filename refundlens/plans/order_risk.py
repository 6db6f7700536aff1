"""How orders fare after the sale: time until a refund, and production lots with unusual refund rates."""
import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import parsing as P
from refundlens.plans.canonical import CANONICAL_SQL_CTE

WATCHED_UNTIL = datetime.date(2026, 6, 30)


def order_to_refund_time(refunds: DataFrame, orders: DataFrame, until: datetime.date = WATCHED_UNTIL) -> DataFrame:
    """Share of orders refunded within any number of days, per order quarter (Kaplan-Meier estimate).

    ``refunds`` are canonical refunds with their resolved order.  Orders without a refund
    are watched until ``until``.  Only refunded orders are followed one by one: all orders
    are counted per order date, and the refunded ones are taken out of these counts.
    """
    quarter = P.quarter_of("order_date").alias("order_quarter")
    end = F.lit(until)
    first = (refunds.where(F.col("created_date").between(F.col("order_date"), end))
             .groupBy("resolved_order_id", "order_date").agg(F.datediff(F.min("created_date"), "order_date").alias("day")))
    watched = F.datediff(end, "order_date")
    steps = first.select(quarter, F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("refunded"), F.lit(1).alias("leave")),
        F.struct(watched.alias("day"), F.lit(0).alias("refunded"), F.lit(-1).alias("leave")))).alias("s")).select("order_quarter", "s.*")
    placed = (orders.where(F.col("order_date") <= end).groupBy("order_date").agg(F.count(F.lit(1)).alias("leave"))
              .select(quarter, watched.alias("day"), F.lit(0).alias("refunded"), "leave"))
    days = steps.unionByName(placed).groupBy("order_quarter", "day").agg(F.sum("refunded").alias("refunded"), F.sum("leave").alias("leave"))
    by_day = Window.partitionBy("order_quarter").orderBy("day")
    still_there = by_day.rowsBetween(0, Window.unboundedFollowing)
    return (days.withColumn("at_risk", F.sum("leave").over(still_there)).where("refunded > 0")
            .withColumn("refunded_share", 1 - F.product(1 - P.ratio("refunded", "at_risk")).over(by_day))
            .select("order_quarter", "day", "at_risk", "refunded", "refunded_share"))


def lot_refund_outliers(refunds: DataFrame, orders: DataFrame, limit: float = config.OUTLIER_Z) -> DataFrame:
    """Refunded orders of each production lot against what its products would lead one to expect.

    An order of a product is refunded with that product's overall share.  ``refunds`` are
    canonical refunds with their resolved order.
    """
    hit = refunds.where("resolved_order_id IS NOT NULL").select(F.col("resolved_order_id").alias("order_id")).distinct().withColumn("hit", F.lit(1))
    parts = (orders.select("order_id", "lot_code", "sku").join(hit, "order_id", "left")
             .groupBy("lot_code", "sku").agg(F.count(F.lit(1)).alias("orders"), F.count("hit").alias("refunded")))
    share = parts.groupBy("sku").agg(P.ratio(F.sum("refunded"), F.sum("orders")).alias("p"))
    lots = (parts.join(share, "sku").groupBy("lot_code")
            .agg(F.sum("orders").alias("orders"), F.sum("refunded").alias("refunded"), F.sum(F.col("orders") * F.col("p")).alias("expected"),
                 F.sqrt(F.sum(F.col("orders") * F.col("p") * (1 - F.col("p")))).alias("spread")))
    return (lots.withColumn("z", F.try_divide(F.col("refunded") - F.col("expected"), "spread"))
            .withColumn("outlier", F.coalesce(F.abs("z") > limit, F.lit(False))).drop("spread"))


# Cross-check SQL (DuckDB), order by order, with every candidate order of a ticket compared.
_REFUNDED_SQL_CTE = CANONICAL_SQL_CTE + """,
cand AS (
  SELECT c.ticket_id, arg_max(o.order_id, (o.order_date, o.order_id)) AS order_id
  FROM refunds c JOIN shop_orders o ON o.customer_id = c.customer_id AND o.sku = c.product_sku AND o.order_date <= c.created_date
  WHERE c.order_id IS NULL GROUP BY c.ticket_id
),
resolved AS (SELECT r.created_date, COALESCE(r.order_id, k.order_id) AS resolved_order_id FROM refunds r LEFT JOIN cand k USING (ticket_id))"""

ORDER_TO_REFUND_TIME_SQL = "WITH " + _REFUNDED_SQL_CTE + """,
times AS (
  SELECT o.order_id, CAST(year(o.order_date) AS VARCHAR) || 'Q' || CAST(quarter(o.order_date) AS VARCHAR) AS q,
         min(r.created_date) IS NOT NULL AS refunded, COALESCE(min(r.created_date), DATE '2026-06-30') - o.order_date AS day
  FROM shop_orders o LEFT JOIN resolved r
    ON r.resolved_order_id = o.order_id AND r.created_date BETWEEN o.order_date AND DATE '2026-06-30'
  WHERE o.order_date <= DATE '2026-06-30' GROUP BY o.order_id, o.order_date
),
steps AS (
  SELECT e.q, e.day, (SELECT count(*) FROM times t WHERE t.q = e.q AND t.day >= e.day) AS at_risk, count(*) AS refunded
  FROM times e WHERE e.refunded GROUP BY e.q, e.day
)
SELECT q, CAST(day AS INTEGER), at_risk, refunded,
       1 - (SELECT product(1 - s.refunded / s.at_risk) FROM steps s WHERE s.q = steps.q AND s.day <= steps.day)
FROM steps"""

LOT_REFUND_OUTLIERS_SQL = "WITH " + _REFUNDED_SQL_CTE + """,
flagged AS (SELECT *, order_id IN (SELECT resolved_order_id FROM resolved WHERE resolved_order_id IS NOT NULL) AS hit FROM shop_orders),
chances AS (SELECT *, avg(CAST(hit AS INTEGER)) OVER (PARTITION BY sku) AS p FROM flagged),
lots AS (
  SELECT lot_code, count(*) AS orders, count(CASE WHEN hit THEN 1 END) AS refunded, sum(p) AS expected, sqrt(sum(p * (1 - p))) AS spread
  FROM chances GROUP BY lot_code
)
SELECT lot_code, orders, refunded, expected, (refunded - expected) / NULLIF(spread, 0) AS z,
       COALESCE(abs((refunded - expected) / NULLIF(spread, 0)) > 3, false)
FROM lots"""
