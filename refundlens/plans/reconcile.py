"""Reconciliation: explain the gap between the exported and the canonical refund total.

Every figure is a conditional aggregate over the ranked raw rows (one window
exchange on ``ticket_id``), so raw, duplicate and canonical measures come out
of a single pass with map-side partial aggregation; the per-quarter results
are a few dozen rows.
"""
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions import parsing as P
from refundlens.operators.dedupe import rank_copies
from refundlens.operators.sizing import join_dimension
from refundlens.plans import canonical as C
from refundlens.plans.privacy import FREE_TEXT_COLUMNS
from refundlens.session import written


def _ranked_amounts(tickets: DataFrame) -> DataFrame:
    """Raw rows with amounts, quarter and ``copy_rank`` (1 = kept copy)."""
    return rank_copies(C.typed_tickets(tickets), "ticket_id", C.copy_order())


def _bridge_measures():
    kept = F.col("copy_rank") == 1
    dup = F.col("copy_rank") > 1
    a, n = F.col("amount_raw"), F.col("amount_norm")
    return [
        F.count(a).alias("raw_refund_rows"),
        F.sum(a).alias("_raw_value"),
        F.count(F.when(dup, a)).alias("_dup_rows"),
        F.sum(F.when(dup, a)).alias("_dup_value"),
        F.count(F.when(kept, a)).alias("canonical_refund_rows"),
        F.sum(F.when(kept, n)).alias("_canonical_value"),
        F.sum(F.when(kept, a)).alias("_kept_raw_value"),
    ]


def _bridge_columns(df: DataFrame) -> DataFrame:
    canon = P.zero_money("_canonical_value")
    return (df.withColumns({
        "raw_value": P.zero_money("_raw_value"),
        "duplicate_refund_rows": -F.col("_dup_rows"),
        "duplicates_value": (-P.zero_money("_dup_value")).cast(P.TOTAL_TYPE),
        "canonical_value": canon,
        "scaling_value": (canon - P.zero_money("_kept_raw_value")).cast(P.TOTAL_TYPE),
    }))


def quarterly_bridge(tickets: DataFrame, ranked: DataFrame = None) -> DataFrame:
    """Per quarter: raw -> less duplicates -> less legacy scaling -> canonical.

    ``ranked``: an already ranked export (with ``copy_rank``), to share one ranking."""
    ranked = _ranked_amounts(tickets) if ranked is None else ranked
    agg = ranked.groupBy("quarter").agg(*_bridge_measures())
    return _bridge_columns(agg).select(
        "quarter", "raw_refund_rows", "raw_value", "duplicate_refund_rows", "duplicates_value",
        "scaling_value", "canonical_refund_rows", "canonical_value")


def bridge_with_total(tickets: DataFrame, ranked: DataFrame = None) -> DataFrame:
    """The quarterly bridge with a TOTAL row (a rollup) and a check column that is zero (``ranked``: as in ``quarterly_bridge``)."""
    ranked = _ranked_amounts(tickets) if ranked is None else ranked
    agg = (ranked.rollup("quarter").agg(*_bridge_measures(), F.grouping("quarter").alias("_g"))
           .withColumn("quarter", F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("quarter"))))
    b = _bridge_columns(agg)
    check = (F.col("raw_value") + F.col("duplicates_value") + F.col("scaling_value") - F.col("canonical_value"))
    return b.select(
        "quarter",
        "raw_refund_rows",
        F.col("raw_value").alias("raw_export_inr"),
        F.col("_dup_rows").alias("duplicate_refund_rows_removed"),
        F.col("duplicates_value").alias("less_reimport_duplicates_inr"),
        F.col("scaling_value").alias("less_legacy_paise_scaling_inr"),
        "canonical_refund_rows",
        F.col("canonical_value").alias("canonical_inr"),
        F.round(check, 2).cast(P.TOTAL_TYPE).alias("bridge_check_inr"),
    )


def bridge_long(tickets: DataFrame) -> DataFrame:
    """Quarterly raw and canonical value as (quarter, measure, value) rows."""
    b = quarterly_bridge(tickets).select(
        "quarter", F.col("raw_value").alias("raw_export_inr"), F.col("canonical_value").alias("canonical_inr"))
    return b.unpivot("quarter", ["raw_export_inr", "canonical_inr"], "measure", "value")


def bridge_scale_first(tickets: DataFrame) -> DataFrame:
    """The bridge in the other order: scale every legacy amount, then remove duplicates."""
    dup = F.col("copy_rank") > 1
    kept = F.col("copy_rank") == 1
    a, n = F.col("amount_raw"), F.col("amount_norm")
    agg = (_ranked_amounts(tickets).rollup("quarter")
           .agg(F.sum(a).alias("r"), F.sum(n - a).alias("s"), F.sum(F.when(dup, n)).alias("d"),
                F.sum(F.when(kept, n)).alias("c"), F.grouping("quarter").alias("_g")))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("quarter")).alias("quarter"),
        P.zero_money("r").alias("raw_value"),
        P.zero_money("s").alias("scaling_value"),
        (-P.zero_money("d")).cast(P.TOTAL_TYPE).alias("duplicates_value"),
        P.zero_money("c").alias("canonical_value"),
    )


def source_split(tickets: DataFrame) -> DataFrame:
    """Per source system: raw rows and refunds against the canonical refunds it supplied."""
    kept = F.col("copy_rank") == 1
    a = F.col("amount_raw")
    return (_ranked_amounts(tickets).groupBy("source_system")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(a).alias("refund_rows"),
                 P.zero_money(F.sum(a)).alias("raw_value"),
                 F.count(F.when(kept, a)).alias("canonical_refund_rows"),
                 P.zero_money(F.sum(F.when(kept, F.col("amount_norm")))).alias("canonical_value")))


def _item(name: str, count, value):
    return F.struct(F.lit(name).alias("item"), count.cast("long").alias("refund_count"), value.cast(P.TOTAL_TYPE).alias("refund_value"))


def _bridge_items() -> list:
    """The bridge's value columns as items, each with its refund count."""
    return [_item("raw_value", F.col("raw_refund_rows"), F.col("raw_value")),
            _item("duplicates_value", F.col("duplicate_refund_rows"), F.col("duplicates_value")),
            _item("scaling_value", F.lit(0), F.col("scaling_value")),
            _item("canonical_value", F.col("canonical_refund_rows"), F.col("canonical_value"))]


def _waterfall_steps(total: DataFrame) -> DataFrame:
    """The one row of whole-period bridge columns as five numbered steps."""
    raw, duplicates, scaling, canonical = _bridge_items()
    kept = _item("kept_raw_value", F.col("canonical_refund_rows"), P.zero_money("_kept_raw_value"))
    return (total.select(F.posexplode(F.array(raw, duplicates, kept, scaling, canonical)).alias("step", "row"))
            .select((F.col("step") + 1).alias("step"), "row.*"))


def total_waterfall(tickets: DataFrame) -> DataFrame:
    """Five signed steps from the raw export total to the canonical total."""
    return _waterfall_steps(_bridge_columns(_ranked_amounts(tickets).agg(*_bridge_measures())))


LEDGER_NOTES = {
    "A_total_bridge": "Whole period; duplicates removed first, then legacy paise scaled",
    "B_quarterly_bridge": "Quarter of each row's own created_at",
    "C_source_system_canonical": "Canonical refunds by the system that supplied the kept copy",
    "D_monthly_canonical": "Canonical refunds by creation month",
    "E_quarterly_canonical": "Canonical refunds by creation quarter",
    "F_reason_canonical": "Canonical refunds by recorded reason code",
    "G_agent_canonical": "Canonical refunds by resolving agent",
}


# What the ledger groups refunds by, and all that the bridges and the ledger need of a ranked export.
LEDGER_KEYS = ["source_system", "month", "quarter", "refund_reason_code", "agent_id"]
RANKED_COLUMNS = [*LEDGER_KEYS, "amount_raw", "amount_norm", "copy_rank"]


def reconciliation_ledger(tickets: DataFrame, ranked: DataFrame = None) -> DataFrame:
    """Long ledger: waterfall (A), quarterly bridge (B) and canonical breakdowns (C-G).

    The export is ranked and summed once, for every grouping together; the sums are
    written, and all sections are read from them (``ranked``: as in ``quarterly_bridge``).
    """
    ranked = _ranked_amounts(tickets) if ranked is None else ranked
    groups = written(
        ranked.groupingSets([[k] for k in LEDGER_KEYS], *LEDGER_KEYS)
        .agg(*_bridge_measures(), F.count(F.when(F.col("copy_rank") == 1, 1)).alias("kept_rows"), F.grouping_id().alias("_gid")),
        "ledger-sums")
    # grouping_id bits, most significant first: source, month, quarter, reason, agent.
    source, month, quarter, reason, agent = (F.col("_gid") == gid for gid in (15, 23, 27, 29, 30))
    measures = [c for c in groups.columns if c not in [*LEDGER_KEYS, "kept_rows", "_gid"]]
    whole = groups.where(quarter).agg(*[F.sum(m).alias(m) for m in measures]).fillna(0)
    a = (_waterfall_steps(_bridge_columns(whole))
         .select(F.lit("A_total_bridge").alias("section"), F.lit("all").alias("period"), "item", "refund_count", "refund_value"))
    b = _bridge_columns(groups.where(quarter)).select(
        F.lit("B_quarterly_bridge").alias("section"), F.col("quarter").alias("period"), F.inline(F.array(*_bridge_items())))
    breakdowns = [(source, "C_source_system_canonical", F.lit("all"), F.col("source_system")),
                  (month, "D_monthly_canonical", F.col("month"), F.lit("all reasons")),
                  (quarter, "E_quarterly_canonical", F.col("quarter"), F.lit("all reasons")),
                  (reason, "F_reason_canonical", F.lit("all"), F.col("refund_reason_code")),
                  (agent, "G_agent_canonical", F.lit("all"), F.col("agent_id"))]
    row = F.coalesce(*[F.when(grouped, F.struct(F.lit(section).alias("section"), period.alias("period"), item.alias("item")))
                       for grouped, section, period, item in breakdowns])
    cg = (groups.where("kept_rows > 0")
          .select(row.alias("row"), "_gid", F.col("canonical_refund_rows").alias("refund_count"), P.zero_money("_canonical_value").alias("refund_value"))
          .select("row.*", "_gid", "refund_count", "refund_value")
          .where(~(reason | agent) | ((F.col("refund_count") > 0) & F.col("item").isNotNull())).drop("_gid"))
    notes = F.create_map(*[x for k, v in LEDGER_NOTES.items() for x in (F.lit(k), F.lit(v))])
    return (a.unionByName(b).unionByName(cg)
            .withColumn("refund_count", F.col("refund_count").cast("long"))
            .withColumn("refund_value", F.col("refund_value").cast(P.TOTAL_TYPE))
            .withColumn("note", notes[F.col("section")]))


def scale_pair_evidence(tickets: DataFrame) -> DataFrame:
    """How often the legacy amount is exactly 100 times the helpdesk amount on re-imported ids."""
    t = C.typed_tickets(tickets)
    a = F.col("amount_raw")
    hd = F.col("source_system") == "helpdesk"
    lg = F.col("source_system") == "legacy_fd"
    per_id = (t.groupBy("ticket_id")
              .agg(F.max(hd.cast("int")).alias("has_hd"), F.max(lg.cast("int")).alias("has_lg"),
                   F.min_by(a, F.when(hd & a.isNotNull(), F.col("export_seq"))).alias("hd_amt"),
                   F.min_by(a, F.when(lg & a.isNotNull(), F.col("export_seq"))).alias("lg_amt"))
              .where((F.col("has_hd") == 1) & (F.col("has_lg") == 1)
                     & (F.col("hd_amt").isNotNull() | F.col("lg_amt").isNotNull())))
    exact = F.coalesce(F.col("lg_amt") == F.col("hd_amt") * 100, F.lit(False))
    return (per_id.agg(F.count(F.lit(1)).alias("pairs_with_refund"),
                       F.count(F.when(exact, 1)).alias("pairs_exact_x100"))
            .withColumn("share_exact_x100", P.ratio("pairs_exact_x100", "pairs_with_refund")))


def _median_ratio(rows: DataFrame, amount: str, products: DataFrame) -> DataFrame:
    prices = products.select(F.col("sku").alias("product_sku"), "retail_price_inr")
    r = (join_dimension(rows.where(F.col(amount).isNotNull()), prices, "product_sku", "inner")
         .where(F.col("retail_price_inr") != 0)
         .withColumn("ratio", F.col(amount).cast("double") / F.col("retail_price_inr").cast("double")))
    counted = r.groupBy("source_system", "ratio").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("source_system").agg(F.sum("n").alias("rows_used"), F.percentile("ratio", F.lit(0.5), F.col("n")).alias("median_ratio"))


def scale_ratio_evidence(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """Median raw refund / retail price per source system, before de-duplication."""
    return _median_ratio(C.typed_tickets(tickets), "amount_raw", products)


def legacy_only_ratio(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """Median rupee refund / retail price per source system, on canonical rows."""
    return _median_ratio(C.canonical_rows(tickets), "amount_norm", products)


# Columns that identify a copy rather than describe the ticket; never compared.
COPY_IDENTITY = ("ticket_id", "source_system", "export_batch", "exported_at", "export_seq")


def duplicate_field_diff(tickets: DataFrame) -> DataFrame:
    """Per field, how many dropped copies differ from their kept copy.

    The kept copy's fields reach every copy of its ticket id as one struct,
    taken by a single window function in the same exchange that ranks the
    copies: one shuffle, no self-join.  Free text is compared by its SHA-256
    digest, so the shuffle moves no text.
    """
    compared = [c for c in tickets.columns if c not in COPY_IDENTITY]
    w = Window.partitionBy("ticket_id").orderBy(*C.copy_order())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = F.struct(F.col("source_system").alias("_w_source_system"), *[F.col(c).alias(f"_w_{c}") for c in compared])
    digests = {c: F.sha2(c, 256) for c in FREE_TEXT_COLUMNS if c in compared}
    t = (tickets.select("ticket_id", "source_system", "export_seq", *compared).withColumns(digests)
         .withColumn("_rank", F.row_number().over(w))
         .withColumn("_w", F.first(kept).over(whole))
         .where("_rank > 1")
         .select("source_system", *compared, "_w.*"))

    def differs(c):
        mine, theirs = F.col(c).cast("string"), F.col(f"_w_{c}").cast("string")
        plain = ~mine.eqNullSafe(theirs)
        if c != "refund_amount_inr":
            return plain
        a_mine = P.rupees(P.plain_number(F.col(c)), F.col("source_system"))
        a_theirs = P.rupees(P.plain_number(F.col(f"_w_{c}")), F.col("_w_source_system"))
        both = a_mine.isNotNull() & a_theirs.isNotNull()
        return F.when(both, a_mine != a_theirs).otherwise(plain)

    agg = t.agg(F.count(F.lit(1)).alias("pairs"),
                *[F.count(F.when(differs(c), 1)).alias(c) for c in compared])
    return (agg.unpivot("pairs", compared, "column_name", "differing")
            .select("column_name", "pairs", F.col("differing").cast("long")))


# Cross-check SQL (DuckDB) for the reconciliation queries.
QUARTERLY_BRIDGE_SQL = "WITH " + C.CANONICAL_SQL_CTE + """,
q AS (
  SELECT quarter,
    count(amount_raw) AS raw_refund_rows,
    CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) AS raw_value,
    count(CASE WHEN copy_rank > 1 THEN amount_raw END) AS dup_rows,
    CAST(COALESCE(sum(CASE WHEN copy_rank > 1 THEN amount_raw END), 0) AS DECIMAL(22,2)) AS dup_value,
    count(CASE WHEN copy_rank = 1 THEN amount_raw END) AS canonical_refund_rows,
    CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_norm END), 0) AS DECIMAL(22,2)) AS canonical_value,
    CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_raw END), 0) AS DECIMAL(22,2)) AS kept_raw
  FROM ranked GROUP BY quarter
)
SELECT quarter, CAST(raw_refund_rows AS BIGINT) AS raw_refund_rows, raw_value,
       CAST(-dup_rows AS BIGINT) AS duplicate_refund_rows, CAST(-dup_value AS DECIMAL(22,2)) AS duplicates_value,
       CAST(canonical_value - kept_raw AS DECIMAL(22,2)) AS scaling_value,
       CAST(canonical_refund_rows AS BIGINT) AS canonical_refund_rows, canonical_value
FROM q"""

SOURCE_SPLIT_SQL = "WITH " + C.CANONICAL_SQL_CTE + """
SELECT source_system, CAST(count(*) AS BIGINT) AS rows, CAST(count(amount_raw) AS BIGINT) AS refund_rows,
  CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) AS raw_value,
  CAST(count(CASE WHEN copy_rank = 1 THEN amount_raw END) AS BIGINT) AS canonical_refund_rows,
  CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_norm END), 0) AS DECIMAL(22,2)) AS canonical_value
FROM ranked GROUP BY source_system"""

SCALE_PAIR_EVIDENCE_SQL = "WITH " + C.CANONICAL_SQL_CTE + """,
ids AS (
  SELECT ticket_id,
    max(CASE WHEN source_system = 'helpdesk' THEN 1 ELSE 0 END) AS has_hd,
    max(CASE WHEN source_system = 'legacy_fd' THEN 1 ELSE 0 END) AS has_lg,
    arg_min(amount_raw, CASE WHEN source_system = 'helpdesk' AND amount_raw IS NOT NULL THEN export_seq END) AS hd_amt,
    arg_min(amount_raw, CASE WHEN source_system = 'legacy_fd' AND amount_raw IS NOT NULL THEN export_seq END) AS lg_amt
  FROM typed GROUP BY ticket_id
),
pairs AS (SELECT * FROM ids WHERE has_hd = 1 AND has_lg = 1 AND (hd_amt IS NOT NULL OR lg_amt IS NOT NULL))
SELECT CAST(count(*) AS BIGINT) AS pairs_with_refund,
       CAST(count(CASE WHEN lg_amt = hd_amt * 100 THEN 1 END) AS BIGINT) AS pairs_exact_x100,
       CAST(count(CASE WHEN lg_amt = hd_amt * 100 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS share_exact_x100
FROM pairs"""

BRIDGE_WITH_TOTAL_SQL = "WITH " + C.CANONICAL_SQL_CTE + """,
q AS (
  SELECT COALESCE(quarter, 'TOTAL') AS quarter,
    count(amount_raw) AS raw_refund_rows,
    CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) AS raw_value,
    count(CASE WHEN copy_rank > 1 THEN amount_raw END) AS dup_rows,
    CAST(COALESCE(sum(CASE WHEN copy_rank > 1 THEN amount_raw END), 0) AS DECIMAL(22,2)) AS dup_value,
    count(CASE WHEN copy_rank = 1 THEN amount_raw END) AS canonical_refund_rows,
    CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_norm END), 0) AS DECIMAL(22,2)) AS canonical_value,
    CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_raw END), 0) AS DECIMAL(22,2)) AS kept_raw
  FROM ranked GROUP BY ROLLUP (quarter)
)
SELECT quarter, CAST(raw_refund_rows AS BIGINT) AS raw_refund_rows, raw_value AS raw_export_inr,
       CAST(dup_rows AS BIGINT) AS duplicate_refund_rows_removed,
       CAST(-dup_value AS DECIMAL(22,2)) AS less_reimport_duplicates_inr,
       CAST(canonical_value - kept_raw AS DECIMAL(22,2)) AS less_legacy_paise_scaling_inr,
       CAST(canonical_refund_rows AS BIGINT) AS canonical_refund_rows, canonical_value AS canonical_inr,
       CAST(raw_value - dup_value + (canonical_value - kept_raw) - canonical_value AS DECIMAL(22,2)) AS bridge_check_inr
FROM q"""

BRIDGE_SCALE_FIRST_SQL = "WITH " + C.CANONICAL_SQL_CTE + """
SELECT COALESCE(quarter, 'TOTAL') AS quarter,
  CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) AS raw_value,
  CAST(COALESCE(sum(amount_norm - amount_raw), 0) AS DECIMAL(22,2)) AS scaling_value,
  CAST(-COALESCE(sum(CASE WHEN copy_rank > 1 THEN amount_norm END), 0) AS DECIMAL(22,2)) AS duplicates_value,
  CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_norm END), 0) AS DECIMAL(22,2)) AS canonical_value
FROM ranked GROUP BY ROLLUP (quarter)"""

TOTAL_WATERFALL_SQL = "WITH " + C.CANONICAL_SQL_CTE + """,
g AS (
  SELECT count(amount_raw) AS raw_n, CAST(COALESCE(sum(amount_raw), 0) AS DECIMAL(22,2)) AS raw_v,
         count(CASE WHEN copy_rank > 1 THEN amount_raw END) AS dup_n,
         CAST(COALESCE(sum(CASE WHEN copy_rank > 1 THEN amount_raw END), 0) AS DECIMAL(22,2)) AS dup_v,
         count(CASE WHEN copy_rank = 1 THEN amount_raw END) AS can_n,
         CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_raw END), 0) AS DECIMAL(22,2)) AS kept_v,
         CAST(COALESCE(sum(CASE WHEN copy_rank = 1 THEN amount_norm END), 0) AS DECIMAL(22,2)) AS can_v
  FROM ranked
)
SELECT 1 AS step, 'raw_value' AS item, CAST(raw_n AS BIGINT) AS refund_count,
       raw_v AS refund_value FROM g
UNION ALL SELECT 2, 'duplicates_value', CAST(-dup_n AS BIGINT), CAST(-dup_v AS DECIMAL(22,2)) FROM g
UNION ALL SELECT 3, 'kept_raw_value', CAST(can_n AS BIGINT), kept_v FROM g
UNION ALL SELECT 4, 'scaling_value', CAST(0 AS BIGINT), CAST(can_v - kept_v AS DECIMAL(22,2)) FROM g
UNION ALL SELECT 5, 'canonical_value', CAST(can_n AS BIGINT), can_v FROM g"""

SCALE_RATIO_EVIDENCE_SQL = "WITH " + C.CANONICAL_SQL_CTE + """
SELECT t.source_system, CAST(count(*) AS BIGINT) AS rows_used,
       """ + C.median_sql("CAST(t.amount_raw AS DOUBLE) / CAST(p.retail_price_inr AS DOUBLE)") + """ AS median_ratio
FROM typed t JOIN products p ON p.sku = t.product_sku
WHERE t.amount_raw IS NOT NULL AND p.retail_price_inr <> 0 GROUP BY t.source_system"""

LEGACY_ONLY_RATIO_SQL = "WITH " + C.CANONICAL_SQL_CTE + """
SELECT c.source_system, CAST(count(*) AS BIGINT) AS rows_used,
       """ + C.median_sql("CAST(c.amount_norm AS DOUBLE) / CAST(p.retail_price_inr AS DOUBLE)") + """ AS median_ratio
FROM canon c JOIN products p ON p.sku = c.product_sku
WHERE c.amount_norm IS NOT NULL AND p.retail_price_inr <> 0 GROUP BY c.source_system"""


def _ledger_sql(pseudonymise_agents: bool = False, with_note: bool = True) -> str:
    notes = " ".join(f"WHEN '{k}' THEN '{v.replace(chr(39), chr(39) * 2)}'" for k, v in LEDGER_NOTES.items())
    item = "item"
    if pseudonymise_agents:
        item = ("CASE WHEN section = 'G_agent_canonical' AND item IS NOT NULL AND trim(item) <> '' "
                "THEN 'agent-' || upper(substr(sha256('agent|' || item), 1, 10)) ELSE item END")
    body = "WITH " + C.CANONICAL_SQL_CTE + f""",
qb AS ({QUARTERLY_BRIDGE_SQL.replace("WITH " + C.CANONICAL_SQL_CTE + ",", "WITH ", 1)}),
ledger AS (
  SELECT 'A_total_bridge' AS section, 'all' AS period, item, refund_count, refund_value FROM ({TOTAL_WATERFALL_SQL}) w
  UNION ALL SELECT 'B_quarterly_bridge', quarter, 'raw_value', raw_refund_rows, raw_value FROM qb
  UNION ALL SELECT 'B_quarterly_bridge', quarter, 'duplicates_value', duplicate_refund_rows, duplicates_value FROM qb
  UNION ALL SELECT 'B_quarterly_bridge', quarter, 'scaling_value', 0, scaling_value FROM qb
  UNION ALL SELECT 'B_quarterly_bridge', quarter, 'canonical_value', canonical_refund_rows, canonical_value FROM qb
  UNION ALL SELECT 'C_source_system_canonical', 'all', source_system, count(amount_raw),
                   CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,2)) FROM canon GROUP BY source_system
  UNION ALL SELECT 'D_monthly_canonical', month, 'all reasons', count(amount_raw),
                   CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,2)) FROM canon GROUP BY month
  UNION ALL SELECT 'E_quarterly_canonical', quarter, 'all reasons', count(amount_raw),
                   CAST(COALESCE(sum(amount_norm), 0) AS DECIMAL(22,2)) FROM canon GROUP BY quarter
  UNION ALL SELECT 'F_reason_canonical', 'all', refund_reason_code, count(*), CAST(sum(amount_norm) AS DECIMAL(22,2))
            FROM refunds WHERE refund_reason_code IS NOT NULL GROUP BY refund_reason_code
  UNION ALL SELECT 'G_agent_canonical', 'all', agent_id, count(*), CAST(sum(amount_norm) AS DECIMAL(22,2))
            FROM refunds WHERE agent_id IS NOT NULL GROUP BY agent_id
)
SELECT section, period, {item} AS item, CAST(refund_count AS BIGINT) AS refund_count,
       CAST(refund_value AS DECIMAL(22,2)) AS refund_value"""
    if with_note:
        body += f", CASE section {notes} END AS note"
    return body + "\nFROM ledger"


RECONCILIATION_LEDGER_SQL = _ledger_sql()
ANONYMISE_LEDGER_SQL = _ledger_sql(pseudonymise_agents=True, with_note=False)
