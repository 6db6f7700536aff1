"""Canonical tickets: one row per ticket id from the overlapping exports.

Steps, all lazy DataFrame transformations:

1. type the raw text fields (amount, timestamps, periods) - narrow, no shuffle;
2. rank the copies of each ticket id: helpdesk first, then the lowest
   export sequence - one exchange on ``ticket_id``;
3. resolve the order: quoted ids by equi-join, missing ids by the
   calendar-bounded as-of lookup on (customer, SKU) - hot keys stay bounded;
4. attach products (broadcast after a size check), customers (shuffle join,
   skew split by adaptive execution) and the roster stint (per-agent arrays,
   broadcast after a size check).
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import parsing as P
from refundlens.functions import text as T
from refundlens.operators.asof import latest_on_or_before
from refundlens.operators.dedupe import keep_first, rank_with_group_facts
from refundlens.operators.intervals import pick_stint, stint_arrays
from refundlens.operators.sizing import fits, join_dimension, namespaced, spread_key


def far_future():
    """A date later than any stint bound; stands in for "open" or "unknown start"."""
    return F.lit("9999-12-31").cast("date")


def copy_order():
    """Winner order among copies of one ticket id."""
    return [P.source_priority(), F.col("export_seq")]


def typed_tickets(tickets: DataFrame) -> DataFrame:
    """Raw rows plus parsed fields.  Unused fields are pruned by the optimizer."""
    return (tickets
            .withColumns({
                "amount_raw": P.plain_number("refund_amount_inr"),
                "created_ts": P.minute_timestamp("created_at"),
                "scale_divisor": P.scale_divisor(),
                "is_attended": F.coalesce(F.col("status").isin(*config.ATTENDED_STATUSES), F.lit(False)),
            })
            .withColumns({
                "amount_norm": P.rupees("amount_raw"),
                "created_date": F.col("created_ts").cast("date"),
                "month": P.month_of("created_ts"),
                "quarter": P.quarter_of("created_ts"),
                "has_refund": F.col("amount_raw").isNotNull(),
            }))


def ranked_tickets(tickets: DataFrame) -> DataFrame:
    """Every raw row with ``copy_rank`` (1 = kept), ``copies``, ``in_reimport_pair``, ``winner_source``.

    The rows are shuffled as they came; their fields are typed afterwards.
    """
    ranked = (rank_with_group_facts(tickets, "ticket_id", copy_order(), "source_system")
              .withColumnRenamed("distinct_groups_gt1", "in_reimport_pair")
              .withColumnRenamed("winner_group", "winner_source"))
    return typed_tickets(ranked)


def canonical_rows(tickets: DataFrame) -> DataFrame:
    """One row per ticket id (the winner), without joins; only winners are typed."""
    return typed_tickets(keep_first(tickets, "ticket_id", copy_order()))


def canonical_refunds(tickets: DataFrame) -> DataFrame:
    return canonical_rows(tickets).where("has_refund")


def dropped_copies(tickets: DataFrame, ranked: DataFrame = None) -> DataFrame:
    """Losing copies in raw units, with why they lost (``ranked``: an already ranked export)."""
    ranked = ranked_tickets(tickets) if ranked is None else ranked
    return (ranked.where("copy_rank > 1")
            .withColumn("reason", F.when(F.col("source_system") != F.col("winner_source"), F.lit("reimport"))
                        .otherwise(F.lit("same_source_repeat"))))


def _orders_for_lookup(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("_o_id"),
        F.col("customer_id").alias("_o_customer_id"),
        F.col("sku").alias("_o_sku"),
        "order_date",
        F.col("channel").alias("order_channel"),
        F.col("qty").alias("order_qty"),
        "order_value_inr",
        "lot_code",
    )


def inferred_orders(probes: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_id, product_sku, created_date) -> latest order on or before that day."""
    events = orders.select("customer_id", F.col("sku").alias("product_sku"), "order_date", "order_id")
    return latest_on_or_before(probes, events, ["customer_id", "product_sku"],
                               probe_day="created_date", event_day="order_date", event_id="order_id",
                               out_id="inferred_order_id", out_day="inferred_order_date")


def resolve_orders(canon: DataFrame, orders: DataFrame, probe_rows: DataFrame = None, replacements: bool = False) -> DataFrame:
    """Attach the quoted order, or infer one for tickets without an order id.

    Adds ``order_join``, ``resolved_order_id``, the order's date, channel, qty,
    value and lot, and the customer / SKU integrity flags of quoted matches.

    ``probe_rows`` (default ``canon``) supplies the (customer, SKU, day) points to
    look up; passing the typed raw rows gives a superset of points with no
    de-duplication window, so the canonical rows are computed once.

    With ``replacements``, ``order_replacement_ticket`` is added too: the lowest ticket id in
    ``canon`` that recorded a replacement on the same order.
    """
    probes = (canon if probe_rows is None else probe_rows).where(F.col("order_id").isNull())
    found = (inferred_orders(probes, orders)
             .select(F.concat(F.lit("c:"), F.col("customer_id")).alias("_p_key"), F.col("product_sku").alias("_p_sku"),
                     F.col("created_date").alias("_p_day"), "inferred_order_id"))
    # Tickets with a quoted order must not match a point, and must not pile up on one
    # (customer, SKU) either: their key is their own ticket id, in a namespace no point uses.
    missing = F.col("order_id").isNull()
    key = F.when(missing, F.concat(F.lit("c:"), F.col("customer_id"))).otherwise(F.concat(F.lit("t:"), F.col("ticket_id")))
    both = (canon.withColumn("_key", key)
            .join(found, (F.col("_key") == F.col("_p_key")) & (F.col("product_sku") == F.col("_p_sku"))
                  & (F.col("created_date") == F.col("_p_day")), "left")
            .drop("_key", "_p_key", "_p_sku", "_p_day"))
    both = both.withColumn("resolved_order_id", F.coalesce("order_id", "inferred_order_id"))
    # Tickets with no order at all (null key) are spread by their own id rather than hashed together.
    lookup = _orders_for_lookup(orders).withColumn("_o_key", namespaced("_o_id", "o"))
    joined = (both.withColumn("_t_key", spread_key("resolved_order_id", "ticket_id", "o"))
              .join(lookup, F.col("_t_key") == F.col("_o_key"), "left"))
    if replacements:
        # The rows already lie by order here, so this moves none of them.
        replaced = F.when(F.col("replacement_issued") == "Y", F.col("ticket_id"))
        joined = joined.withColumn("order_replacement_ticket", F.when(
            F.col("resolved_order_id").isNotNull(), F.min(replaced).over(Window.partitionBy("_t_key"))))
    joined = joined.drop("_t_key", "_o_key")
    matched = F.col("_o_id").isNotNull()
    quoted_hit = F.col("order_id").isNotNull() & matched
    return (joined
            .withColumns({
                "order_join": F.when(F.col("order_id").isNotNull(),
                                     F.when(matched, F.lit("order_id")).otherwise(F.lit("order_id_not_found")))
                               .when(F.col("inferred_order_id").isNotNull(), F.lit("fallback_cust_sku"))
                               .otherwise(F.lit("unmatched")),
                "order_cust_mismatch": quoted_hit & F.coalesce(F.col("_o_customer_id") != F.col("customer_id"), F.lit(True)),
                "order_sku_mismatch": quoted_hit & F.coalesce(F.col("_o_sku") != F.col("product_sku"), F.lit(True)),
            })
            .drop("_o_id", "_o_customer_id", "_o_sku", "inferred_order_id"))


def exact_order_join(canon: DataFrame, orders: DataFrame) -> DataFrame:
    """Only the quoted order id: order_join is no_order_id, order_id or order_id_not_found."""
    lookup = _orders_for_lookup(orders).withColumn("_o_key", namespaced("_o_id", "o"))
    joined = (canon.withColumn("_t_key", spread_key("order_id", "ticket_id", "o"))
              .join(lookup, F.col("_t_key") == F.col("_o_key"), "left").drop("_t_key", "_o_key"))
    matched = F.col("_o_id").isNotNull()
    return joined.withColumns({
        "order_join": F.when(F.col("order_id").isNull(), F.lit("no_order_id"))
                       .when(matched, F.lit("order_id")).otherwise(F.lit("order_id_not_found")),
        "order_cust_mismatch": matched & F.coalesce(F.col("_o_customer_id") != F.col("customer_id"), F.lit(True)),
        "order_sku_mismatch": matched & F.coalesce(F.col("_o_sku") != F.col("product_sku"), F.lit(True)),
    })


def attach_products(df: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(F.col("sku").alias("product_sku"), "product_name", "family",
                        "retail_price_inr", "unit_cost_inr")
    return join_dimension(df, p, "product_sku", spread="ticket_id" if "ticket_id" in df.columns else None)


def attach_customers(df: DataFrame, customers: DataFrame, extra=()) -> DataFrame:
    c = customers.select("customer_id", "care_plus", "signup_date", *extra)
    return df.join(c, "customer_id", "left")


def roster_stints(agents: DataFrame) -> DataFrame:
    """Per agent, stints best first: latest start (a missing start ranks highest),
    then latest end (open ranks highest), then team and the remaining fields."""
    order = [F.coalesce("from_date", far_future()).desc(), F.coalesce("to_date", far_future()).desc(),
             F.col("team").asc_nulls_last(), F.col("site").asc_nulls_last(), F.col("shift").asc_nulls_last(),
             F.col("name").asc_nulls_last(), F.col("tier").asc_nulls_last()]
    return stint_arrays(agents, "agent_id", "from_date", "to_date", order,
                        ["name", "team", "tier", "site", "shift"], out="_stints")


def attach_roster(df: DataFrame, agents: DataFrame, day: str = "created_date") -> DataFrame:
    """Add agent_name, agent_team, agent_tier, agent_site, agent_shift and roster_match."""
    joined = join_dimension(df, roster_stints(agents), "agent_id",
                            spread="ticket_id" if "ticket_id" in df.columns else None)
    chosen, covered = pick_stint(F.col("_stints"), F.col(day))
    return (joined
            .withColumn("_chosen", chosen)
            .withColumns({
                "agent_name": F.col("_chosen.name"),
                "agent_team": F.col("_chosen.team"),
                "agent_tier": F.col("_chosen.tier").cast("int"),
                "agent_site": F.col("_chosen.site"),
                "agent_shift": F.col("_chosen.shift"),
                "roster_match": F.when(F.col("_stints").isNull(), F.lit("agent_not_in_roster"))
                                 .when(covered, F.lit("in_window")).otherwise(F.lit("outside_window")),
            })
            .drop("_stints", "_chosen"))


ENRICH_KEYS = ["ticket_id", "customer_id", "product_sku", "order_id", "agent_id", "created_date"]


def build_canonical(tickets: DataFrame, orders: DataFrame, products: DataFrame,
                    customers: DataFrame, agents: DataFrame, ranked: DataFrame = None) -> DataFrame:
    """The full canonical ticket table: every source column plus the derived,
    order, product, customer and roster attributes (``ranked``: an already ranked export).

    The wide canonical rows (free text included) are hash-partitioned by ``ticket_id`` after
    de-duplication and are not shuffled again: only keys travel through the customer and order
    joins, whose results are joined back by ticket id.  Order attributes come last, as they are the
    widest.  Products and roster are broadcast to the wide rows, or joined to the keys if too large.
    """
    ranked = ranked_tickets(tickets) if ranked is None else ranked
    canon = ranked.where("copy_rank = 1").drop("copy_rank", "winner_source", "copies")
    dimensions = [(attach, dim, fits(dim, config.BROADCAST_MAX_ROWS))
                  for attach, dim in ((attach_products, products), (attach_roster, agents))]
    added = canon.select(*ENRICH_KEYS, "replacement_issued")
    for attach, dim, small in dimensions:
        added = added if small else attach(added, dim)
    added = resolve_orders(attach_customers(added, customers), orders, typed_tickets(tickets), replacements=True)
    out = canon.join(added.drop(*[k for k in [*ENRICH_KEYS, "replacement_issued"] if k != "ticket_id"]), "ticket_id", "inner")
    for attach, dim, small in dimensions:
        out = attach(out, dim) if small else out
    return out


def with_text_flags(df: DataFrame, refunds_only: bool = True) -> DataFrame:
    """Attach the rule-based text columns; with ``refunds_only`` they are null on non-refund rows."""
    topic, source = T.topic_parts("agent_notes", "customer_message")
    signal = T.replacement_signal("agent_notes")
    cols = {"ai_topic": topic, "ai_topic_source": source,
            "ai_replacement_signal": signal, "ai_low_info_note": T.low_info("agent_notes")}
    out = df.withColumns(cols)
    out = out.withColumns(T.classification_columns("ai_topic", "ai_replacement_signal", "refund_reason_code"))
    if refunds_only:
        names = list(cols) + ["ai_suggested_codes", "ai_code_matches_text", "ai_gw_specific_reason",
                              "ai_code_mismatch", "ai_needs_review"]
        out = out.withColumns({n: F.when(F.col("has_refund"), F.col(n)) for n in names})
    return out


def median_sql(x: str) -> str:
    """Exact median in DuckDB with Spark's interpolation (0.5 * lower + 0.5 * upper for an even count)."""
    vals = f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))"
    return (f"CASE WHEN count({x}) % 2 = 1 THEN {vals}[(count({x}) + 1) // 2] "
            f"WHEN count({x}) > 0 THEN 0.5 * {vals}[count({x}) // 2] + 0.5 * {vals}[count({x}) // 2 + 1] END")


# Cross-check SQL (DuckDB) stating the canonical rows: typed fields, copy rank, kept copy.
CANONICAL_SQL_CTE = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(refund_amount_inr), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(trim(refund_amount_inr) AS DECIMAL(18,2)) END AS amount_raw,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_ts,
    CASE source_system WHEN 'helpdesk' THEN 0 WHEN 'legacy_fd' THEN 1 ELSE 2 END AS pri
  FROM tickets
),
typed2 AS (
  SELECT *,
    CAST(CASE WHEN source_system = 'legacy_fd' THEN amount_raw * 0.01 ELSE amount_raw END AS DECIMAL(18,4)) AS amount_norm,
    COALESCE(strftime(created_ts, '%Y-%m'), 'unknown') AS month,
    COALESCE(CAST(year(created_ts) AS VARCHAR) || 'Q' || CAST(quarter(created_ts) AS VARCHAR), 'unknown') AS quarter,
    CAST(created_ts AS DATE) AS created_date,
    COALESCE(status IN ('resolved', 'closed'), false) AS is_attended
  FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY pri, export_seq) AS copy_rank,
         count(*) OVER (PARTITION BY ticket_id) AS copies
  FROM typed2
),
canon AS (SELECT * FROM ranked WHERE copy_rank = 1),
refunds AS (SELECT * FROM canon WHERE amount_raw IS NOT NULL)
"""

DEDUPE_BY_PRIORITY_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT ticket_id, source_system, export_seq, status, refund_amount_inr, copies FROM canon"""

DROPPED_ROWS_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT r.ticket_id, r.source_system, r.export_seq, r.amount_raw,
       CASE WHEN r.source_system <> c.source_system THEN 'reimport' ELSE 'same_source_repeat' END AS reason
FROM ranked r JOIN canon c USING (ticket_id) WHERE r.copy_rank > 1"""

NORMALISE_MONEY_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT ticket_id, source_system, amount_raw,
       CAST(CASE WHEN source_system = 'legacy_fd' THEN 100 ELSE 1 END AS INTEGER) AS scale_divisor,
       amount_norm, amount_norm IS NOT NULL AS has_refund FROM canon"""

DERIVE_PERIODS_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT ticket_id, month, quarter, is_attended FROM canon"""

JOIN_ORDERS_EXACT_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT c.ticket_id, c.order_id,
       CASE WHEN c.order_id IS NULL THEN 'no_order_id' WHEN o.order_id IS NOT NULL THEN 'order_id'
            ELSE 'order_id_not_found' END AS order_join,
       o.order_date, o.channel AS order_channel,
       (o.order_id IS NOT NULL AND COALESCE(o.customer_id <> c.customer_id, true)) AS order_cust_mismatch,
       (o.order_id IS NOT NULL AND COALESCE(o.sku <> c.product_sku, true)) AS order_sku_mismatch
FROM canon c LEFT JOIN shop_orders o ON o.order_id = c.order_id"""

# Brute force on purpose: every candidate pair, then the latest (order_date, order_id).
JOIN_ORDERS_ASOF_SQL = "WITH " + CANONICAL_SQL_CTE + """,
cand AS (
  SELECT c.ticket_id, o.order_id, o.order_date,
         row_number() OVER (PARTITION BY c.ticket_id ORDER BY o.order_date DESC, o.order_id DESC) AS rn
  FROM canon c JOIN shop_orders o
    ON o.customer_id = c.customer_id AND o.sku = c.product_sku AND o.order_date <= c.created_date
  WHERE c.order_id IS NULL
)
SELECT c.ticket_id, CASE WHEN k.order_id IS NOT NULL THEN 'fallback_cust_sku' ELSE 'unmatched' END AS order_join,
       k.order_id AS resolved_order_id, k.order_date
FROM canon c LEFT JOIN (SELECT * FROM cand WHERE rn = 1) k USING (ticket_id)
WHERE c.order_id IS NULL"""

JOIN_ROSTER_SQL = "WITH " + CANONICAL_SQL_CTE + """,
cand AS (
  SELECT c.ticket_id, a.name, a.team, a.tier, a.site,
         COALESCE(a.from_date <= c.created_date AND (a.to_date IS NULL OR c.created_date <= a.to_date), false) AS covers,
         row_number() OVER (PARTITION BY c.ticket_id ORDER BY
           COALESCE(a.from_date <= c.created_date AND (a.to_date IS NULL OR c.created_date <= a.to_date), false) DESC,
           COALESCE(a.from_date, DATE '9999-12-31') DESC, COALESCE(a.to_date, DATE '9999-12-31') DESC,
           a.team, a.site, a.shift, a.name, a.tier) AS rn
  FROM canon c JOIN agents a ON a.agent_id = c.agent_id
)
SELECT c.ticket_id, k.name AS agent_name, k.team AS agent_team, CAST(k.tier AS INTEGER) AS agent_tier,
       k.site AS agent_site,
       CASE WHEN k.ticket_id IS NULL THEN 'agent_not_in_roster' WHEN k.covers THEN 'in_window'
            ELSE 'outside_window' END AS roster_match
FROM canon c LEFT JOIN (SELECT * FROM cand WHERE rn = 1) k USING (ticket_id)"""

FLAG_REIMPORTS_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT ticket_id, source_system, export_seq,
       min(source_system) OVER (PARTITION BY ticket_id) <> max(source_system) OVER (PARTITION BY ticket_id)
         AS in_reimport_pair,
       copies AS rows_for_id
FROM ranked"""

SPLIT_KEPT_DROPPED_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT r.ticket_id, r.source_system, r.export_seq, r.source_system = c.source_system AS kept_pair,
       r.copy_rank = 1 AS ranked_first
FROM ranked r JOIN canon c USING (ticket_id)"""

JOIN_DIMENSIONS_SQL = "WITH " + CANONICAL_SQL_CTE + """
SELECT c.ticket_id, p.product_name, p.family, p.unit_cost_inr, u.care_plus, u.signup_date
FROM canon c LEFT JOIN products p ON p.sku = c.product_sku LEFT JOIN customers u ON u.customer_id = c.customer_id"""

# Canonical rows with the roster stint chosen by brute force over all stints of the agent.
ROSTER_SQL_CTE = CANONICAL_SQL_CTE + """,
stint AS (
  SELECT c.ticket_id, a.name, a.team, a.tier, a.site,
         COALESCE(a.from_date <= c.created_date AND (a.to_date IS NULL OR c.created_date <= a.to_date), false) AS covers,
         row_number() OVER (PARTITION BY c.ticket_id ORDER BY
           COALESCE(a.from_date <= c.created_date AND (a.to_date IS NULL OR c.created_date <= a.to_date), false) DESC,
           COALESCE(a.from_date, DATE '9999-12-31') DESC, COALESCE(a.to_date, DATE '9999-12-31') DESC,
           a.team, a.site, a.shift, a.name, a.tier) AS rn
  FROM canon c JOIN agents a ON a.agent_id = c.agent_id
),
rostered AS (
  SELECT c.*, s.name AS agent_name, s.team AS agent_team, CAST(s.tier AS INTEGER) AS agent_tier, s.site AS agent_site
  FROM canon c JOIN (SELECT * FROM stint WHERE rn = 1) s USING (ticket_id)
)"""
