"""How tickets arrive and wait: repeated contacts about one problem, and open tickets per team and hour."""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions import parsing as P
from refundlens.plans.canonical import CANONICAL_SQL_CTE, ROSTER_SQL_CTE

VALUE_TYPE = "decimal(22,4)"


def hour_of(ts):
    """The start of a local time's hour, untouched by the session's time zone."""
    return F.concat(F.substring(P.col_of(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def repeat_contacts(canon: DataFrame, gap_days: int = 14) -> DataFrame:
    """The tickets of one customer and product as problems; a pause of more than ``gap_days`` starts a new one.

    Tickets are first summed up per calendar day.  A day never falls apart, as the gap is
    at least a day long, so a customer with millions of tickets has at most one row per
    day and product when the days are put in order.
    """
    if gap_days < 1:
        raise ValueError("the gap must be at least one day")
    key = ["customer_id", "product_sku"]
    days = (canon.where("created_ts IS NOT NULL AND product_sku IS NOT NULL").groupBy(*key, "created_date")
            .agg(F.min(F.struct("created_ts", "ticket_id")).alias("first"), F.max("created_ts").alias("last"),
                 F.count(F.lit(1)).alias("contacts"), F.count("amount_norm").alias("refunds"), F.sum("amount_norm").alias("value")))
    in_order = Window.partitionBy(*key).orderBy("created_date")
    starts = F.coalesce(F.col("first.created_ts") > F.lag("last").over(in_order) + F.expr(f"INTERVAL '{gap_days}' DAY"), F.lit(True))
    problems = days.withColumn("starts", starts.cast("int")).withColumn("problem", F.sum("starts").over(in_order))
    return (problems.groupBy(*key, "problem")
            .agg(F.min("first").alias("first"), F.max("last").alias("last_contact_at"), F.sum("contacts").alias("contacts"),
                 F.sum("refunds").alias("refunds"), F.coalesce(F.sum("value"), F.lit(0)).cast(VALUE_TYPE).alias("refund_value"))
            .select(F.col("first.ticket_id").alias("first_ticket_id"), *key, F.col("first.created_ts").alias("started_at"),
                    "last_contact_at", "contacts", "refunds", "refund_value"))


def team_backlog(canon_roster: DataFrame) -> DataFrame:
    """Open tickets per team at the end of each hour in which one opened or closed.

    Every ticket becomes an opening and, once attended, a closing.  Both are counted per
    team and hour before the running sum, which then sees one row per hour.
    """
    closes = P.minute_timestamp("resolved_at")
    sound = (F.col("created_ts").isNotNull() & F.col("agent_team").isNotNull()
             & (~F.col("is_attended") | F.coalesce(closes >= F.col("created_ts"), F.lit(False))))
    opening = F.struct(hour_of("created_ts").alias("hour"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closing = F.struct(hour_of(closes).alias("hour"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    events = canon_roster.where(sound).select("agent_team", F.explode(F.when(F.col("is_attended"), F.array(opening, closing))
                                                                      .otherwise(F.array(opening))).alias("e"))
    hours = events.groupBy("agent_team", F.col("e.hour").alias("hour")).agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed"))
    so_far = Window.partitionBy("agent_team").orderBy("hour")
    return hours.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far))


# Cross-check SQL (DuckDB), ticket by ticket.
REPEAT_CONTACTS_SQL = "WITH " + CANONICAL_SQL_CTE + """,
marked AS (
  SELECT *, COALESCE(created_ts > lag(created_ts) OVER w + INTERVAL 14 DAY, true) AS starts
  FROM canon WHERE created_ts IS NOT NULL AND product_sku IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, product_sku ORDER BY created_ts, ticket_id)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_id, product_sku ORDER BY created_ts, ticket_id) AS problem FROM marked
)
SELECT arg_min(ticket_id, (created_ts, ticket_id)), customer_id, product_sku, min(created_ts), max(created_ts), count(*),
       count(amount_norm), CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,4))
FROM numbered GROUP BY customer_id, product_sku, problem"""

TEAM_BACKLOG_SQL = "WITH " + ROSTER_SQL_CTE + """,
timed AS (
  SELECT *, CASE WHEN regexp_full_match(resolved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(resolved_at AS TIMESTAMP) END AS resolved_ts
  FROM rostered WHERE created_ts IS NOT NULL AND agent_team IS NOT NULL
),
kept AS (SELECT * FROM timed WHERE NOT is_attended OR resolved_ts >= created_ts),
hours AS (
  SELECT agent_team, date_trunc('hour', created_ts) AS hour FROM kept
  UNION SELECT agent_team, date_trunc('hour', resolved_ts) FROM kept WHERE is_attended
)
SELECT h.agent_team, h.hour,
       count(CASE WHEN k.created_ts >= h.hour THEN 1 END), count(CASE WHEN k.is_attended AND date_trunc('hour', k.resolved_ts) = h.hour THEN 1 END),
       count(*) - count(CASE WHEN k.is_attended AND k.resolved_ts < h.hour + INTERVAL 1 HOUR THEN 1 END)
FROM hours h JOIN kept k ON k.agent_team = h.agent_team AND k.created_ts < h.hour + INTERVAL 1 HOUR
GROUP BY h.agent_team, h.hour"""
