"""Refund breakdowns by period, reason, team and agent.

Every report is one grouped aggregate over canonical rows with conditional
measures (map-side partial aggregation, one exchange on the group key).
Shares and ranks are taken on the aggregated result, whose size is bounded by
the number of groups (codes, teams, quarters), never by the number of tickets.
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import parsing as P


def _refund_totals(df: DataFrame, key: str) -> DataFrame:
    r = df.where(F.col("has_refund"))
    return (r.groupBy(key)
            .agg(F.count(F.lit(1)).alias("refund_count"), F.sum("amount_norm").alias("_value"))
            .select(key, "refund_count", P.money("_value").alias("refund_value"),
                    P.ratio("_value", "refund_count").alias("average_refund")))


def monthly_refunds(canon: DataFrame) -> DataFrame:
    return _refund_totals(canon, "month")


def quarterly_refunds(canon: DataFrame) -> DataFrame:
    return _refund_totals(canon, "quarter")


def reason_summary(canon: DataFrame) -> DataFrame:
    """Per recorded code: count, value, mean, exact median, shares and a value rank.

    Equal amounts are counted first, so a frequent code reaches its task as counts.
    """
    r = canon.where(F.col("has_refund") & F.col("refund_reason_code").isNotNull())
    g = (r.groupBy("refund_reason_code", "amount_norm").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_norm").alias("_sum"))
         .groupBy("refund_reason_code")
         .agg(F.sum("_n").alias("refund_count"), F.sum("_sum").alias("_value"),
              F.percentile(F.col("amount_norm").cast("double"), F.lit(0.5), F.col("_n")).alias("median_refund")))
    every = Window.partitionBy()
    ranked = Window.orderBy(F.col("_value").desc(), F.col("refund_reason_code"))
    return g.select(
        "refund_reason_code", "refund_count", P.money("_value").alias("refund_value"),
        P.ratio("_value", "refund_count").alias("average_refund"), "median_refund",
        (100 * P.ratio("refund_count", F.sum("refund_count").over(every))).alias("pct_of_count"),
        (100 * P.ratio("_value", F.sum("_value").over(every))).alias("pct_of_value"),
        F.row_number().over(ranked).alias("report_rank"))


def approx_reason_median(canon: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per code: exact count and an approximate median (a sketch, constant memory per group)."""
    r = canon.where(F.col("has_refund") & F.col("refund_reason_code").isNotNull())
    return (r.groupBy("refund_reason_code")
            .agg(F.count(F.lit(1)).alias("refund_count"),
                 F.percentile_approx(F.col("amount_norm").cast("double"), 0.5, accuracy).alias("approx_median")))


def _code_column(code: str) -> str:
    return code.lower().replace("-", "_")


def reason_by_month(canon: DataFrame, codes=config.REASON_CODES) -> DataFrame:
    """Month x code grid of counts and values; the code list is fixed, so no discovery job."""
    r = canon.where(F.col("has_refund") & F.col("refund_reason_code").isNotNull())
    code = F.col("refund_reason_code")
    other = ~code.isin(*codes)
    aggs = []
    for c in codes:
        n = _code_column(c)
        aggs += [F.count(F.when(code == c, 1)).alias(f"{n}_count"),
                 P.zero_money(F.sum(F.when(code == c, F.col("amount_norm")))).alias(f"{n}_value")]
    aggs += [F.count(F.when(other, 1)).alias("other_count"),
             P.zero_money(F.sum(F.when(other, F.col("amount_norm")))).alias("other_value")]
    return r.groupBy("month").agg(*aggs)


def reason_by_quarter(canon: DataFrame, codes=config.REASON_CODES) -> DataFrame:
    r = canon.where(F.col("has_refund") & F.col("refund_reason_code").isNotNull())
    code = F.col("refund_reason_code")
    aggs = [P.zero_money(F.sum(F.when(code == c, F.col("amount_norm")))).alias(_code_column(c)) for c in codes]
    aggs.append(P.zero_money(F.sum(F.when(~code.isin(*codes), F.col("amount_norm")))).alias("other"))
    return r.groupBy("quarter").agg(*aggs)


def refund_incidence(canon_dims: DataFrame, by=("family", "care_plus")) -> DataFrame:
    """Attended tickets by any dimensions: tickets, refunds, value, rate, average."""
    a = canon_dims.where(F.col("is_attended"))
    for k in by:
        a = a.where(F.col(k).isNotNull())
    g = a.groupBy(*by).agg(F.count(F.lit(1)).alias("tickets"), F.count(F.when(F.col("has_refund"), 1)).alias("refunds"),
                           F.sum(F.when(F.col("has_refund"), F.col("amount_norm"))).alias("_value"))
    return g.select(*by, "tickets", "refunds", P.zero_money("_value").alias("refund_value"),
                    P.ratio("refunds", "tickets").alias("refund_rate"),
                    P.ratio("_value", "refunds").alias("avg_refund"))


def _rostered(canon_roster: DataFrame) -> DataFrame:
    return canon_roster.where(F.col("roster_match") != "agent_not_in_roster")


def agent_monthly(canon_roster: DataFrame, names: bool = False) -> DataFrame:
    """Per month and rostered stint: attended, refunds, attended refunds, rates, top code; with ``names``, who it is."""
    who = ["agent_name"] if names else []
    att = F.col("is_attended")
    g = (_rostered(canon_roster)
         .groupBy("month", "agent_id", *who, F.col("agent_team").alias("team"), F.col("agent_tier").alias("tier"),
                  F.col("agent_site").alias("site"))
         .agg(F.count(F.when(att, 1)).alias("resolved_ticket_count"),
              F.count(F.when(F.col("has_refund"), 1)).alias("refund_count"),
              F.sum(F.when(F.col("has_refund"), F.col("amount_norm"))).alias("_value"),
              F.count(F.when(F.col("has_refund") & att, 1)).alias("refund_count_attended"),
              F.mode(F.when(F.col("has_refund"), F.col("refund_reason_code")), deterministic=True).alias("top_reason_code")))
    return g.select("month", "agent_id", *who, "team", "tier", "site", "resolved_ticket_count", "refund_count",
                    P.zero_money("_value").alias("refund_value"), "refund_count_attended", "top_reason_code",
                    P.ratio("refund_count_attended", "resolved_ticket_count").alias("refund_rate"),
                    P.ratio(F.coalesce("_value", F.lit(0)), "resolved_ticket_count").alias("value_per_resolved_ticket"),
                    P.ratio("_value", "refund_count").alias("average_refund"))


def agent_totals(canon_roster: DataFrame) -> DataFrame:
    """Whole-period figures per rostered agent and stint attributes; an agent who moved has a row for each team."""
    att = F.col("is_attended")
    g = (_rostered(canon_roster)
         .groupBy("agent_id", "agent_name", F.col("agent_team").alias("team"), F.col("agent_tier").alias("tier"),
                  F.col("agent_site").alias("site"))
         .agg(F.count(F.when(att, 1)).alias("attended"), F.count(F.when(F.col("has_refund"), 1)).alias("refund_count"),
              F.coalesce(F.sum(F.when(F.col("has_refund"), F.col("amount_norm"))), F.lit(0)).cast("decimal(22,4)").alias("refund_value"),
              F.count(F.when(F.col("has_refund") & att, 1)).alias("refund_attended")))
    return g.withColumns({"refund_rate": P.ratio("refund_attended", "attended"),
                          "avg_refund": P.ratio("refund_value", "refund_count"),
                          "value_per_ticket": P.ratio("refund_value", "attended")})


def explorer_filter_options(refunds: DataFrame) -> DataFrame:
    """The distinct values that each filter of ``explore_refunds`` can take, numbered in order.

    One pass collapses each filter's values before any ordering, so the windows hold
    distinct values only.
    """
    columns = {"months": "month", "codes": "refund_reason_code", "teams": "agent_team", "tiers": "agent_tier",
               "agent_names": "agent_name", "sources": "source_system", "channels": "order_channel"}
    pairs = F.array(*[F.struct(F.lit(k).alias("filter"), F.col(c).cast("string").alias("value")) for k, c in columns.items()])
    values = refunds.select(F.explode(pairs).alias("o")).select("o.*").where("value IS NOT NULL").distinct()
    number = F.when(F.col("filter") == "tiers", F.col("value").try_cast("int"))
    return values.withColumn("position", F.row_number().over(
        Window.partitionBy("filter").orderBy(number, "value")).cast("bigint"))


def agent_peer_zscore(canon_roster: DataFrame, limit: float = config.OUTLIER_Z) -> DataFrame:
    """Each rostered agent's attended refund rate against their own team's pooled rate."""
    att = F.col("is_attended")
    g = (_rostered(canon_roster)
         .groupBy("agent_id", F.col("agent_team").alias("team"))
         .agg(F.count(F.when(att, 1)).alias("attended"),
              F.count(F.when(F.col("has_refund"), 1)).alias("refund_count"),
              F.count(F.when(F.col("has_refund") & att, 1)).alias("refund_attended"),
              F.sum(F.when(F.col("has_refund"), F.col("amount_norm"))).alias("_value")))
    team = Window.partitionBy("team")
    g = g.withColumns({
        "refund_rate": P.ratio("refund_attended", "attended"),
        "team_att": F.sum("attended").over(team),
        "team_ref": F.sum("refund_attended").over(team),
    }).withColumn("team_rate", P.ratio("team_ref", "team_att"))
    se = F.sqrt(F.try_divide(F.col("team_rate") * (1 - F.col("team_rate")), F.col("attended").cast("double")))
    z = F.try_divide(F.col("refund_rate") - F.col("team_rate"), F.when(se != 0, se))
    return (g.withColumn("z_vs_team", z)
            .withColumn("outside_normal_range", F.coalesce(F.abs("z_vs_team") > limit, F.lit(False)))
            .select("agent_id", "team", "attended", "refund_count", "refund_attended", "refund_rate",
                    "team_att", "team_ref", "team_rate", "z_vs_team", "outside_normal_range",
                    P.zero_money("_value").alias("refund_value")))


def team_summary(canon_roster: DataFrame) -> DataFrame:
    """Per team and tier; the rate's numerator counts refunds on open tickets too."""
    g = (_rostered(canon_roster)
         .groupBy(F.col("agent_team").alias("team"), F.col("agent_tier").alias("tier"))
         .agg(F.count(F.when(F.col("is_attended"), 1)).alias("attended"),
              F.count(F.when(F.col("has_refund"), 1)).alias("refunds"),
              F.sum(F.when(F.col("has_refund"), F.col("amount_norm"))).alias("_value")))
    every = Window.partitionBy()
    return g.select("team", "tier", "attended", "refunds", P.zero_money("_value").alias("refund_value"),
                    P.ratio("refunds", "attended").alias("refund_rate"),
                    P.ratio("_value", "refunds").alias("avg_refund"),
                    P.ratio(F.coalesce("_value", F.lit(0)), F.sum("_value").over(every)).alias("share_of_refund_value"))


def reason_mix(canon_roster: DataFrame, min_refunds: int = config.MIN_REFUNDS_FOR_MIX) -> DataFrame:
    """Catch-all share per agent against the unweighted mean of their team's qualifying agents."""
    g = (_rostered(canon_roster).where(F.col("has_refund"))
         .groupBy(F.col("agent_team").alias("team"), "agent_id")
         .agg(F.count(F.lit(1)).alias("n"),
              F.count(F.when(F.col("refund_reason_code") == config.CATCH_ALL_CODE, 1)).alias("_gw"))
         .where(F.col("n") >= min_refunds)
         .withColumn("gw_share", P.ratio("_gw", "n")))
    # Summed in agent-id order so the mean is the same on every run, whatever the row order.
    team = (Window.partitionBy("team").orderBy("agent_id")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (g.withColumn("team_gw_share", F.sum("gw_share").over(team) / F.count(F.lit(1)).over(team))
            .select("team", "agent_id", "n", "gw_share", "team_gw_share",
                    (F.col("gw_share") - F.col("team_gw_share")).alias("gw_delta_vs_team")))


def ticket_volume(canon: DataFrame) -> DataFrame:
    parsed = F.col("created_ts").isNotNull()
    return (canon.agg(F.count(F.lit(1)).alias("tickets"),
                      F.count_distinct(F.when(parsed, F.col("month"))).alias("months"),
                      F.count(F.when(parsed, 1)).alias("_parsed"))
            .select("tickets", "months", P.ratio("_parsed", "months").alias("tickets_per_month")))


def latest_quarter(canon: DataFrame) -> DataFrame:
    q = quarterly_refunds(canon.where(F.col("quarter") != "unknown"))
    return (q.agg(F.max_by(F.struct("quarter", "refund_count", "refund_value"), F.col("quarter")).alias("l"))
            .select("l.quarter", "l.refund_count", "l.refund_value"))


def explore_refunds(refunds: DataFrame, months=(), codes=(), teams=(), tiers=(), agent_names=(),
                    sources=(), channels=()) -> DataFrame:
    """AND of IN-lists; an empty list filters nothing, a null value is never in a list."""
    out = refunds
    for column, values in (("month", months), ("refund_reason_code", codes), ("agent_team", teams),
                           ("agent_tier", tiers), ("agent_name", agent_names), ("source_system", sources),
                           ("order_channel", channels)):
        if values:
            out = out.where(F.coalesce(F.col(column).isin(*values), F.lit(False)))
    return out


def explorer_totals(slice_df: DataFrame) -> DataFrame:
    """Value by month and code, plus an ALL row with the slice's count, value and mean."""
    g = (slice_df.rollup("month", "refund_reason_code")
         .agg(F.count(F.lit(1)).alias("refund_count"), F.sum("amount_norm").alias("_value"),
              F.grouping_id().alias("_gid")))
    return (g.where(F.col("_gid").isin(0, 3))
            .select(F.when(F.col("_gid") == 3, F.lit("ALL")).otherwise(F.col("month")).alias("month"),
                    F.when(F.col("_gid") == 3, F.lit("ALL")).otherwise(F.col("refund_reason_code")).alias("refund_reason_code"),
                    "refund_count", P.zero_money("_value").alias("refund_value"),
                    F.when(F.col("_gid") == 3, P.ratio("_value", "refund_count")).alias("average_refund")))


def team_agents(peer: DataFrame, team: str) -> DataFrame:
    """One team's agents in agent-id order (the position is not a ranking by any measure)."""
    return (peer.where(F.col("team") == team)
            .select("agent_id", "attended", "refund_count", "refund_rate", "z_vs_team",
                    F.row_number().over(Window.orderBy("agent_id")).alias("position")))


def reaggregate_reasons(published: DataFrame, codes) -> DataFrame:
    """Roll published per-code rows up to a chosen code set; the median only for one code."""
    chosen = published.where(F.col("refund_reason_code").isin(*codes))
    label = "|".join(codes)
    return (chosen.agg(F.coalesce(F.sum("refund_count"), F.lit(0)).cast("long").alias("refund_count"),
                       P.zero_money(F.sum("refund_value")).alias("refund_value"),
                       F.sum("pct_of_value").alias("pct_of_value"),
                       F.max("median_refund").alias("_median"))
            .select(F.lit(label).alias("codes"), "refund_count", "refund_value", "pct_of_value",
                    F.coalesce(P.ratio("refund_value", "refund_count"), F.lit(0.0)).alias("average_refund"),
                    (F.col("_median") if len(codes) == 1 else F.lit(None).cast("double")).alias("median_refund")))


# Cross-check SQL (DuckDB) for the refund reports.
def _refund_totals_sql(key: str) -> str:
    from refundlens.plans.canonical import CANONICAL_SQL_CTE
    return "WITH " + CANONICAL_SQL_CTE + f"""
SELECT {key}, CAST(count(*) AS BIGINT) AS refund_count, CAST(sum(amount_norm) AS DECIMAL(22,2)) AS refund_value,
       CAST(sum(amount_norm) AS DOUBLE) / count(*) AS average_refund
FROM refunds GROUP BY {key}"""


MONTHLY_REFUNDS_SQL = _refund_totals_sql("month")
QUARTERLY_REFUNDS_SQL = _refund_totals_sql("quarter")

TICKET_VOLUME_SQL = _refund_totals_sql("month").split("\nSELECT")[0] + """
SELECT CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT CASE WHEN created_ts IS NOT NULL THEN month END) AS BIGINT) AS months,
       CAST(count(created_ts) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN created_ts IS NOT NULL THEN month END), 0)
         AS tickets_per_month
FROM canon"""

LATEST_QUARTER_SQL = _refund_totals_sql("month").split("\nSELECT")[0] + """
SELECT quarter, CAST(count(*) AS BIGINT) AS refund_count, CAST(sum(amount_norm) AS DECIMAL(22,2)) AS refund_value
FROM refunds WHERE quarter <> 'unknown' GROUP BY quarter ORDER BY quarter DESC LIMIT 1"""


def _median(x: str) -> str:
    from refundlens.plans.canonical import median_sql
    return median_sql(x)


def _with(extra: str = "") -> str:
    from refundlens.plans.canonical import CANONICAL_SQL_CTE, ROSTER_SQL_CTE
    return "WITH " + (ROSTER_SQL_CTE if extra == "roster" else CANONICAL_SQL_CTE)


REASON_SUMMARY_SQL = _with() + """,
g AS (
  SELECT refund_reason_code, count(*) AS n, sum(amount_norm) AS v,
         """ + _median("CAST(amount_norm AS DOUBLE)") + """ AS med
  FROM refunds WHERE refund_reason_code IS NOT NULL GROUP BY refund_reason_code
)
SELECT refund_reason_code, CAST(n AS BIGINT) AS refund_count, CAST(v AS DECIMAL(22,2)) AS refund_value,
       CAST(v AS DOUBLE) / n AS average_refund, med AS median_refund,
       100 * (CAST(n AS DOUBLE) / sum(n) OVER ()) AS pct_of_count,
       100 * (CAST(v AS DOUBLE) / CAST(sum(v) OVER () AS DOUBLE)) AS pct_of_value,
       CAST(row_number() OVER (ORDER BY v DESC, refund_reason_code) AS INTEGER) AS report_rank
FROM g"""

REASON_BY_QUARTER_SQL = _with() + """
SELECT quarter,
""" + ",\n".join(
    f"  CAST(COALESCE(sum(CASE WHEN refund_reason_code = '{c}' THEN amount_norm END), 0) AS DECIMAL(22,2)) AS {c.lower().replace('-', '_')}"
    for c in config.REASON_CODES) + """,
  CAST(COALESCE(sum(CASE WHEN refund_reason_code NOT IN (""" + ", ".join(f"'{c}'" for c in config.REASON_CODES) + """)
       THEN amount_norm END), 0) AS DECIMAL(22,2)) AS other
FROM refunds WHERE refund_reason_code IS NOT NULL GROUP BY quarter"""

REASON_BY_MONTH_SQL = _with() + """
SELECT month,
""" + ",\n".join(
    f"  CAST(count(CASE WHEN refund_reason_code = '{c}' THEN 1 END) AS BIGINT) AS {c.lower().replace('-', '_')}_count,\n"
    f"  CAST(COALESCE(sum(CASE WHEN refund_reason_code = '{c}' THEN amount_norm END), 0) AS DECIMAL(22,2)) AS {c.lower().replace('-', '_')}_value"
    for c in config.REASON_CODES) + """,
  CAST(count(CASE WHEN refund_reason_code NOT IN (""" + ", ".join(f"'{c}'" for c in config.REASON_CODES) + """) THEN 1 END) AS BIGINT) AS other_count,
  CAST(COALESCE(sum(CASE WHEN refund_reason_code NOT IN (""" + ", ".join(f"'{c}'" for c in config.REASON_CODES) + """)
       THEN amount_norm END), 0) AS DECIMAL(22,2)) AS other_value
FROM refunds WHERE refund_reason_code IS NOT NULL GROUP BY month"""

REFUND_INCIDENCE_SQL = _with() + """
SELECT p.family, u.care_plus, CAST(count(*) AS BIGINT) AS tickets, CAST(count(c.amount_norm) AS BIGINT) AS refunds,
       CAST(COALESCE(sum(c.amount_norm), 0) AS DECIMAL(22,2)) AS refund_value,
       CAST(count(c.amount_norm) AS DOUBLE) / count(*) AS refund_rate,
       CAST(sum(c.amount_norm) AS DOUBLE) / NULLIF(count(c.amount_norm), 0) AS avg_refund
FROM canon c JOIN products p ON p.sku = c.product_sku JOIN customers u ON u.customer_id = c.customer_id
WHERE c.is_attended AND p.family IS NOT NULL AND u.care_plus IS NOT NULL
GROUP BY p.family, u.care_plus"""

AGENT_PEER_ZSCORE_SQL = _with("roster") + """,
g AS (
  SELECT agent_id, agent_team AS team,
         count(CASE WHEN is_attended THEN 1 END) AS attended,
         count(amount_norm) AS refund_count,
         count(CASE WHEN is_attended AND amount_norm IS NOT NULL THEN 1 END) AS refund_attended
  FROM rostered GROUP BY agent_id, agent_team
),
t AS (
  SELECT *, CAST(refund_attended AS DOUBLE) / NULLIF(attended, 0) AS refund_rate,
         sum(attended) OVER (PARTITION BY team) AS team_att, sum(refund_attended) OVER (PARTITION BY team) AS team_ref
  FROM g
),
z AS (
  SELECT *, CAST(team_ref AS DOUBLE) / NULLIF(team_att, 0) AS team_rate FROM t
),
z2 AS (
  SELECT *, (refund_rate - team_rate) / NULLIF(sqrt(team_rate * (1 - team_rate) / NULLIF(attended, 0)), 0) AS z_vs_team
  FROM z
)
SELECT agent_id, team, CAST(attended AS BIGINT), CAST(refund_count AS BIGINT), CAST(refund_attended AS BIGINT),
       refund_rate, CAST(team_att AS BIGINT), CAST(team_ref AS BIGINT), team_rate, z_vs_team,
       COALESCE(abs(z_vs_team) > 3, false) AS outside_normal_range
FROM z2"""

TEAM_SUMMARY_SQL = _with("roster") + """,
g AS (
  SELECT agent_team AS team, agent_tier AS tier, count(CASE WHEN is_attended THEN 1 END) AS attended,
         count(amount_norm) AS refunds, sum(amount_norm) AS v
  FROM rostered GROUP BY agent_team, agent_tier
)
SELECT team, tier, CAST(attended AS BIGINT), CAST(refunds AS BIGINT),
       CAST(COALESCE(v, 0) AS DECIMAL(22,2)) AS refund_value,
       CAST(refunds AS DOUBLE) / NULLIF(attended, 0) AS refund_rate,
       CAST(v AS DOUBLE) / NULLIF(refunds, 0) AS avg_refund,
       CAST(COALESCE(v, 0) AS DOUBLE) / CAST(sum(v) OVER () AS DOUBLE) AS share_of_refund_value
FROM g"""

REASON_MIX_SQL = _with("roster") + """,
g AS (
  SELECT agent_team AS team, agent_id, count(*) AS n,
         CAST(count(CASE WHEN refund_reason_code = 'GW-OTHER' THEN 1 END) AS DOUBLE) / count(*) AS gw_share
  FROM rostered WHERE amount_norm IS NOT NULL GROUP BY agent_team, agent_id HAVING count(*) >= 15
)
,
tm AS (SELECT team, sum(gw_share ORDER BY agent_id) / count(*) AS team_gw_share FROM g GROUP BY team)
SELECT team, agent_id, CAST(n AS BIGINT), gw_share, team_gw_share, gw_share - team_gw_share AS gw_delta_vs_team
FROM g JOIN tm USING (team)"""

AGENT_MONTHLY_SQL = _with("roster") + """,
codes AS (
  SELECT month, agent_id, agent_team, agent_tier, agent_site, refund_reason_code, count(*) AS k
  FROM rostered WHERE amount_norm IS NOT NULL AND refund_reason_code IS NOT NULL
  GROUP BY ALL
),
top AS (
  SELECT month, agent_id, agent_team, agent_tier, agent_site, refund_reason_code AS top_reason_code
  FROM (SELECT *, row_number() OVER (PARTITION BY month, agent_id, agent_team, agent_tier, agent_site
                                     ORDER BY k DESC, refund_reason_code) AS rn FROM codes) WHERE rn = 1
),
g AS (
  SELECT month, agent_id, agent_team, agent_tier, agent_site,
         count(CASE WHEN is_attended THEN 1 END) AS att, count(amount_norm) AS n, sum(amount_norm) AS v,
         count(CASE WHEN is_attended AND amount_norm IS NOT NULL THEN 1 END) AS n_att
  FROM rostered GROUP BY ALL
)
SELECT g.month, g.agent_id, g.agent_team AS team, g.agent_tier AS tier, g.agent_site AS site,
       CAST(att AS BIGINT) AS resolved_ticket_count, CAST(n AS BIGINT) AS refund_count,
       CAST(COALESCE(v, 0) AS DECIMAL(22,2)) AS refund_value, CAST(n_att AS BIGINT) AS refund_count_attended,
       top.top_reason_code,
       CAST(n_att AS DOUBLE) / NULLIF(att, 0) AS refund_rate,
       CAST(COALESCE(v, 0) AS DOUBLE) / NULLIF(att, 0) AS value_per_resolved_ticket,
       CAST(v AS DOUBLE) / NULLIF(n, 0) AS average_refund
FROM g LEFT JOIN top USING (month, agent_id, agent_team, agent_tier, agent_site)"""

BRIDGE_LONG_SQL = _with() + """
SELECT quarter, 'raw_export_inr' AS measure, CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) AS value
FROM ranked GROUP BY quarter
UNION ALL
SELECT quarter, 'canonical_inr', CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_norm END), 0) AS DECIMAL(22,2))
FROM ranked GROUP BY quarter"""

TEAM_AGENTS_SQL = AGENT_PEER_ZSCORE_SQL.replace("""SELECT agent_id, team, CAST(attended AS BIGINT), CAST(refund_count AS BIGINT), CAST(refund_attended AS BIGINT),
       refund_rate, CAST(team_att AS BIGINT), CAST(team_ref AS BIGINT), team_rate, z_vs_team,
       COALESCE(abs(z_vs_team) > 3, false) AS outside_normal_range
FROM z2""", """SELECT agent_id, CAST(attended AS BIGINT), CAST(refund_count AS BIGINT), refund_rate, z_vs_team,
       CAST(row_number() OVER (ORDER BY agent_id) AS INTEGER) AS position
FROM z2 WHERE team = 'logistics'""")

_EXPLORER_CTE = """,
cand AS (
  SELECT c.ticket_id, o.order_id,
         row_number() OVER (PARTITION BY c.ticket_id ORDER BY o.order_date DESC, o.order_id DESC) AS rn
  FROM canon c JOIN shop_orders o
    ON o.customer_id = c.customer_id AND o.sku = c.product_sku AND o.order_date <= c.created_date
  WHERE c.order_id IS NULL
),
sl AS (
  SELECT c.ticket_id, c.month, c.refund_reason_code, s.team AS agent_team, c.amount_norm
  FROM refunds c LEFT JOIN (SELECT * FROM stint WHERE rn = 1) s USING (ticket_id)
  WHERE c.month IN ('2025-10', '2025-11', '2025-12') AND c.refund_reason_code IN ('GW-OTHER', 'CANCEL')
)"""

EXPLORE_REFUNDS_SQL = _with("roster") + _EXPLORER_CTE + """
SELECT ticket_id, month, refund_reason_code, agent_team, CAST(amount_norm AS DECIMAL(18,2)) AS amount_norm FROM sl"""

EXPLORER_TOTALS_SQL = _with("roster") + _EXPLORER_CTE + """
SELECT month, refund_reason_code, CAST(count(*) AS BIGINT) AS refund_count,
       CAST(sum(amount_norm) AS DECIMAL(22,2)) AS refund_value, CAST(NULL AS DOUBLE) AS average_refund
FROM sl GROUP BY month, refund_reason_code
UNION ALL
SELECT 'ALL', 'ALL', CAST(count(*) AS BIGINT), CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,2)),
       CAST(sum(amount_norm) AS DOUBLE) / NULLIF(count(*), 0)
FROM sl"""

BOARD_KPIS_SQL = AGENT_PEER_ZSCORE_SQL.replace("""SELECT agent_id, team, CAST(attended AS BIGINT), CAST(refund_count AS BIGINT), CAST(refund_attended AS BIGINT),
       refund_rate, CAST(team_att AS BIGINT), CAST(team_ref AS BIGINT), team_rate, z_vs_team,
       COALESCE(abs(z_vs_team) > 3, false) AS outside_normal_range
FROM z2""", """, q AS (SELECT quarter, sum(amount_norm) AS v FROM refunds WHERE quarter <> 'unknown' GROUP BY quarter)
SELECT
  (SELECT CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) FROM typed) AS raw_total,
  (SELECT CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,2)) FROM refunds) AS canonical_total,
  (SELECT CAST(count(*) AS BIGINT) FROM refunds) AS canonical_refunds,
  (SELECT CAST(count(*) AS BIGINT) FROM q) AS quarters,
  (SELECT CAST(sum(CAST(v AS DECIMAL(22,2))) AS DOUBLE) / NULLIF(count(*), 0) FROM q) AS mean_per_quarter,
  (SELECT max(quarter) FROM q) AS latest_quarter,
  (SELECT CAST(v AS DECIMAL(22,2)) FROM q ORDER BY quarter DESC LIMIT 1) AS latest_value,
  (SELECT CAST(count(*) AS BIGINT) FROM z2 WHERE COALESCE(abs(z_vs_team) > 3, false)) AS outlier_agents""")


def _reaggregate_sql(code_sets) -> str:
    parts = []
    for codes in code_sets:
        listed = ", ".join(f"'{c}'" for c in codes)
        median = "max(med)" if len(codes) == 1 else "CAST(NULL AS DOUBLE)"
        parts.append(f"""
SELECT '{"|".join(codes)}' AS codes, CAST(COALESCE(sum(n), 0) AS BIGINT) AS refund_count,
       CAST(COALESCE(sum(refund_value), 0) AS DECIMAL(22,2)) AS refund_value, sum(pct) AS pct_of_value,
       COALESCE(CAST(sum(refund_value) AS DOUBLE) / NULLIF(sum(n), 0), 0.0) AS average_refund, {median} AS median_refund
FROM rs WHERE refund_reason_code IN ({listed})""")
    return _with() + """,
g AS (
  SELECT refund_reason_code, count(*) AS n, sum(amount_norm) AS v,
         """ + _median("CAST(amount_norm AS DOUBLE)") + """ AS med
  FROM refunds WHERE refund_reason_code IS NOT NULL GROUP BY refund_reason_code
),
rs AS (SELECT refund_reason_code, n, CAST(v AS DECIMAL(22,2)) AS refund_value, med,
              100 * (CAST(v AS DOUBLE) / CAST(sum(v) OVER () AS DOUBLE)) AS pct FROM g)
""" + "\nUNION ALL".join(parts)


REAGGREGATE_REASONS_SQL = _reaggregate_sql([("GW-OTHER", "CANCEL"), ("CANCEL",)])


def _incidence_by_channel_sql() -> str:
    from refundlens.plans.controls import _register_sql_cte
    return _register_sql_cte() + """,
ch AS (
  SELECT res.*, o.channel AS order_channel FROM res LEFT JOIN shop_orders o ON o.order_id = res.resolved_order_id
)
SELECT order_channel, CAST(count(*) AS BIGINT) AS tickets, CAST(count(amount_norm) AS BIGINT) AS refunds,
       CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,2)) AS refund_value,
       CAST(count(amount_norm) AS DOUBLE) / count(*) AS refund_rate,
       CAST(sum(amount_norm) AS DOUBLE) / NULLIF(count(amount_norm), 0) AS avg_refund
FROM ch WHERE is_attended AND order_channel IS NOT NULL GROUP BY order_channel"""


REFUND_INCIDENCE_BY_CHANNEL_SQL = _incidence_by_channel_sql()


def agent_value_outliers(canon_roster: DataFrame, limit: float = config.OUTLIER_Z) -> DataFrame:
    """Refund value per attended ticket of each rostered agent against their own team's.

    Each attended ticket contributes its refund amount (0 without a refund).  The
    team's mean and spread per ticket come from exact sums and sums of squares,
    so the figures are one grouped aggregate plus a window over the small per-agent
    result.  z = (agent mean - team mean) / (team sd / sqrt(attended)).
    """
    v = F.when(F.col("has_refund"), F.col("amount_norm")).otherwise(F.lit(0)).cast(P.NORM_TYPE)
    g = (_rostered(canon_roster).where(F.col("is_attended"))
         .withColumn("_v", v)
         .groupBy("agent_id", F.col("agent_team").alias("team"))
         .agg(F.count(F.lit(1)).alias("attended"), F.sum("_v").alias("_s"), F.sum(F.col("_v") * F.col("_v")).alias("_q")))
    team = Window.partitionBy("team")
    g = g.withColumns({"_tn": F.sum("attended").over(team), "_ts": F.sum("_s").over(team), "_tq": F.sum("_q").over(team)})
    team_mean = P.ratio("_ts", "_tn")
    team_var = P.ratio("_tq", "_tn") - team_mean * team_mean
    sd = F.sqrt(F.greatest(team_var, F.lit(0.0)))
    mean = P.ratio("_s", "attended")
    z = F.try_divide(mean - team_mean, F.when(sd > 0, sd / F.sqrt(F.col("attended").cast("double"))))
    return (g.select("agent_id", "team", "attended", P.money("_s").alias("refund_value"),
                     mean.alias("value_per_attended"), team_mean.alias("team_value_per_attended"),
                     sd.alias("team_sd"), z.alias("z_vs_team"))
            .withColumn("outside_normal_range", F.coalesce(F.abs("z_vs_team") > limit, F.lit(False))))


AGENT_VALUE_OUTLIERS_SQL = _with("roster") + """,
g AS (
  SELECT agent_id, agent_team AS team, count(*) AS attended,
         sum(CAST(COALESCE(amount_norm, 0) AS DECIMAL(18,4))) AS s,
         sum(CAST(COALESCE(amount_norm, 0) AS DECIMAL(18,4)) * CAST(COALESCE(amount_norm, 0) AS DECIMAL(18,4))) AS q
  FROM rostered WHERE is_attended GROUP BY agent_id, agent_team
),
t AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY team) AS DOUBLE) / CAST(sum(attended) OVER (PARTITION BY team) AS DOUBLE) AS tm,
         CAST(sum(q) OVER (PARTITION BY team) AS DOUBLE) / CAST(sum(attended) OVER (PARTITION BY team) AS DOUBLE) AS tq
  FROM g
),
u AS (SELECT *, sqrt(greatest(tq - tm * tm, 0.0)) AS sd, CAST(s AS DOUBLE) / CAST(attended AS DOUBLE) AS m FROM t)
SELECT agent_id, team, CAST(attended AS BIGINT), CAST(s AS DECIMAL(22,2)) AS refund_value, m AS value_per_attended,
       tm AS team_value_per_attended, sd AS team_sd,
       (m - tm) / CASE WHEN sd > 0 THEN sd / sqrt(CAST(attended AS DOUBLE)) END AS z_vs_team,
       COALESCE(abs((m - tm) / CASE WHEN sd > 0 THEN sd / sqrt(CAST(attended AS DOUBLE)) END) > 3, false)
         AS outside_normal_range
FROM u"""
