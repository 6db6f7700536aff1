"""Runnable audit queries: each takes a SparkSession and the folder holding the
input tables, reads only the tables it needs and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
:mod:`refundlens.plans`.
"""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.functions import parsing as P
from refundlens.plans import canonical as C
from refundlens.plans import reconcile as R
from refundlens.session import written
from refundlens.sources.tables import load_tables


def _t(spark, root, *names):
    got = load_tables(spark, root, names)
    return [got[n] for n in names]


# --- canonical tickets -------------------------------------------------------------------------

def flag_reimports(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose ticket id was exported by both systems (the migration re-import)."""
    (t,) = _t(spark, root, "tickets")
    return C.ranked_tickets(t).select("ticket_id", "source_system", "export_seq", "in_reimport_pair",
                                      F.col("copies").alias("rows_for_id"))


def dedupe_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticket id: helpdesk copy first, then the earliest export."""
    (t,) = _t(spark, root, "tickets")
    return (C.ranked_tickets(t).where("copy_rank = 1")
            .select("ticket_id", "source_system", "export_seq", "status", "refund_amount_inr", "copies"))


def dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Copies that lost de-duplication, in raw units, with the reason they lost."""
    (t,) = _t(spark, root, "tickets")
    return C.dropped_copies(t).select("ticket_id", "source_system", "export_seq", "amount_raw", "reason")


def split_kept_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row marked kept-system or not, and whether it is the single winner."""
    (t,) = _t(spark, root, "tickets")
    return C.ranked_tickets(t).select(
        "ticket_id", "source_system", "export_seq",
        (F.col("source_system") == F.col("winner_source")).alias("kept_pair"),
        (F.col("copy_rank") == 1).alias("ranked_first"))


def normalise_money(spark: SparkSession, root: str) -> DataFrame:
    """Canonical refund amounts in rupees and whether a ticket carries a refund."""
    (t,) = _t(spark, root, "tickets")
    return C.canonical_rows(t).select("ticket_id", "source_system", "amount_raw",
                                      F.col("scale_divisor").cast("int"), "amount_norm", "has_refund")


def derive_periods(spark: SparkSession, root: str) -> DataFrame:
    """Creation month and quarter of each canonical ticket and whether it was attended."""
    (t,) = _t(spark, root, "tickets")
    return C.canonical_rows(t).select("ticket_id", "month", "quarter", "is_attended")


def join_orders_exact(spark: SparkSession, root: str) -> DataFrame:
    """Quoted order of each canonical ticket with customer / SKU integrity flags."""
    t, o = _t(spark, root, "tickets", "shop_orders")
    return C.exact_order_join(C.canonical_rows(t), o).select(
        "ticket_id", "order_id", "order_join", "order_date", "order_channel",
        "order_cust_mismatch", "order_sku_mismatch")


def join_orders_asof(spark: SparkSession, root: str) -> DataFrame:
    """For tickets without an order id, the latest order of the same customer and SKU."""
    t, o = _t(spark, root, "tickets", "shop_orders")
    missing = C.canonical_rows(t).where(F.col("order_id").isNull())
    found = C.inferred_orders(C.typed_tickets(t).where(F.col("order_id").isNull()), o)
    return (missing.join(found, ["customer_id", "product_sku", "created_date"], "left")
            .select("ticket_id",
                    F.when(F.col("inferred_order_id").isNotNull(), F.lit("fallback_cust_sku"))
                    .otherwise(F.lit("unmatched")).alias("order_join"),
                    F.col("inferred_order_id").alias("resolved_order_id"),
                    F.col("inferred_order_date").alias("order_date")))


def join_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Product and customer attributes of each canonical ticket."""
    t, p, c = _t(spark, root, "tickets", "products", "customers")
    df = C.attach_customers(C.attach_products(C.canonical_rows(t), p), c)
    return df.select("ticket_id", "product_name", "family", "unit_cost_inr", "care_plus", "signup_date")


def join_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster stint valid on each canonical ticket's date, else the latest stint."""
    t, a = _t(spark, root, "tickets", "agents")
    return C.attach_roster(C.canonical_rows(t), a).select(
        "ticket_id", "agent_name", "agent_team", "agent_tier", "agent_site", "roster_match")


# --- reconciliation ----------------------------------------------------------------------------

def quarterly_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: raw export -> less duplicates -> less legacy scaling -> canonical."""
    (t,) = _t(spark, root, "tickets")
    return R.quarterly_bridge(t)


def bridge_with_total(spark: SparkSession, root: str) -> DataFrame:
    """The published bridge with a TOTAL row and a zero check column."""
    (t,) = _t(spark, root, "tickets")
    return R.bridge_with_total(t)


def bridge_long(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly raw and canonical refund value as one row per quarter and measure."""
    (t,) = _t(spark, root, "tickets")
    return R.bridge_long(t)


def bridge_scale_first(spark: SparkSession, root: str) -> DataFrame:
    """The bridge in the other order: legacy amounts scaled first, duplicates removed after."""
    (t,) = _t(spark, root, "tickets")
    return R.bridge_scale_first(t)


def source_split(spark: SparkSession, root: str) -> DataFrame:
    """Raw exported refunds per source system against the canonical refunds that system supplied."""
    (t,) = _t(spark, root, "tickets")
    return R.source_split(t)


def total_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Five signed steps from the raw export total to the canonical refund total."""
    (t,) = _t(spark, root, "tickets")
    return R.total_waterfall(t)


def reconciliation_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The long ledger: waterfall, quarterly bridge and canonical breakdowns by source, month, quarter, reason and agent."""
    (t,) = _t(spark, root, "tickets")
    return R.reconciliation_ledger(t)


def scale_pair_evidence(spark: SparkSession, root: str) -> DataFrame:
    """How often the legacy amount is exactly 100 times the helpdesk amount on re-imported tickets."""
    (t,) = _t(spark, root, "tickets")
    return R.scale_pair_evidence(t)


def scale_ratio_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Median raw refund to retail price per source system: which system stores paise."""
    t, p = _t(spark, root, "tickets", "products")
    return R.scale_ratio_evidence(t, p)


def legacy_only_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Median rupee refund to retail price per source system after normalisation."""
    t, p = _t(spark, root, "tickets", "products")
    return R.legacy_only_ratio(t, p)


def duplicate_field_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per field, how many dropped copies differ from the kept copy of their ticket."""
    (t,) = _t(spark, root, "tickets")
    return R.duplicate_field_diff(t)


# --- shared inputs -------------------------------------------------------------------------------

def _canon_roster(spark, root):
    t, a = _t(spark, root, "tickets", "agents")
    return C.attach_roster(C.canonical_rows(t), a)


def _canon_orders(spark, root, with_products=True, texts=True):
    """Canonical rows with the resolved order (and products for replacement cost).

    The export is read once: the canonical rows are written, and so are the resolved
    orders, which are found from the written keys.  Reports that use the rows
    several times then read the written tables.
    """
    t, o = _t(spark, root, "tickets", "shop_orders")
    canon = C.canonical_rows(t)
    canon = written(canon if texts else canon.drop("customer_message", "agent_notes"), "canonical-rows")
    orders = C.resolve_orders(canon.select(*C.ENRICH_KEYS), o)
    if with_products:
        orders = C.attach_products(orders, *_t(spark, root, "products"))
    return canon.join(written(orders.drop(*[k for k in C.ENRICH_KEYS if k != "ticket_id"]), "resolved-orders"), "ticket_id")


def _register(spark, root, rank=True):
    from refundlens.plans import controls as X
    return X.exception_register(_canon_orders(spark, root), rank=rank)


def _flagged_refunds(spark, root):
    from refundlens.plans import classify as CL
    (t,) = _t(spark, root, "tickets")
    return CL.classify_refunds(C.canonical_rows(t))


# --- refund and agent reports --------------------------------------------------------------------

def monthly_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Canonical refunds per creation month: count, value, average."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.monthly_refunds(C.canonical_rows(t))


def quarterly_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Canonical refunds per creation quarter: count, value, average."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.quarterly_refunds(C.canonical_rows(t))


def reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Canonical refunds per recorded reason code with mean, exact median, shares and a value rank."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.reason_summary(C.canonical_rows(t))


def approx_reason_median(spark: SparkSession, root: str) -> DataFrame:
    """Per reason code, the exact refund count and a sketch-based median for very large inputs."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.approx_reason_median(C.canonical_rows(t))


def reason_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Month by reason-code grid of refund counts and values."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.reason_by_month(C.canonical_rows(t))


def reason_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Quarter by reason-code grid of refund values."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.reason_by_quarter(C.canonical_rows(t))


def refund_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Refund incidence per attended ticket by product family and extended-care status."""
    from refundlens.plans import reports as RP
    t, p, c = _t(spark, root, "tickets", "products", "customers")
    return RP.refund_incidence(C.attach_customers(C.attach_products(C.canonical_rows(t), p), c))


def agent_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and rostered stint: attended tickets, refunds, rates, value per ticket and top reason."""
    from refundlens.plans import reports as RP
    return RP.agent_monthly(_canon_roster(spark, root))


def agent_peer_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Each rostered agent's refund rate against their own team's pooled rate, with a z-score flag."""
    from refundlens.plans import reports as RP
    return RP.agent_peer_zscore(_canon_roster(spark, root)).drop("refund_value")


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refund totals per team and tier with rate, average and share of all refund value."""
    from refundlens.plans import reports as RP
    return RP.team_summary(_canon_roster(spark, root))


def reason_mix(spark: SparkSession, root: str) -> DataFrame:
    """Agents' catch-all share against the plain average of their team's qualifying agents."""
    from refundlens.plans import reports as RP
    return RP.reason_mix(_canon_roster(spark, root))


def ticket_volume(spark: SparkSession, root: str) -> DataFrame:
    """Canonical tickets of every status, the months they span and tickets per month."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.ticket_volume(C.canonical_rows(t))


def latest_quarter(spark: SparkSession, root: str) -> DataFrame:
    """The latest quarter with canonical refunds and its refund value."""
    from refundlens.plans import reports as RP
    (t,) = _t(spark, root, "tickets")
    return RP.latest_quarter(C.canonical_rows(t))


def team_agents(spark: SparkSession, root: str, team: str = "logistics") -> DataFrame:
    """Whole-period figures of one team's agents in agent-id order."""
    from refundlens.plans import reports as RP
    return RP.team_agents(RP.agent_peer_zscore(_canon_roster(spark, root)), team)


def board_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures for the audit board.

    The export is read and ranked once; all figures come from the few columns written then.
    """
    from refundlens.plans import reports as RP
    t, a = _t(spark, root, "tickets", "agents")
    ranked = written(C.ranked_tickets(t).select("ticket_id", "copy_rank", "agent_id", "created_date", "quarter", "amount_raw",
                                                "amount_norm", "has_refund", "is_attended"), "ranked-amounts")
    canon = ranked.where("copy_rank = 1")
    raw = ranked.agg(P.zero_money(F.sum("amount_raw")).alias("raw_total"))
    tot = canon.where("has_refund").agg(P.zero_money(F.sum("amount_norm")).alias("canonical_total"),
                                        F.count(F.lit(1)).alias("canonical_refunds"))
    q = RP.quarterly_refunds(canon).where(F.col("quarter") != "unknown")
    per_q = q.agg(F.count(F.lit(1)).alias("quarters"), F.sum("refund_value").alias("_qv"),
                  F.max_by(F.struct("quarter", "refund_value"), "quarter").alias("_l"))
    out = RP.agent_peer_zscore(C.attach_roster(canon, a)).agg(
        F.count(F.when(F.col("outside_normal_range"), 1)).alias("outlier_agents"))
    from refundlens.operators.rows import side_by_side
    return (side_by_side(raw, tot, per_q, out)
            .select("raw_total", "canonical_total", "canonical_refunds", "quarters",
                    P.ratio("_qv", "quarters").alias("mean_per_quarter"),
                    F.col("_l.quarter").alias("latest_quarter"), F.col("_l.refund_value").alias("latest_value"),
                    "outlier_agents"))


EXPLORER_EXAMPLE = {"months": ["2025-10", "2025-11", "2025-12"], "codes": ["GW-OTHER", "CANCEL"]}


def _explorer_rows(spark, root, **filters):
    from refundlens.plans import reports as RP
    t, o, a = _t(spark, root, "tickets", "shop_orders", "agents")
    refunds = C.attach_roster(C.resolve_orders(C.canonical_refunds(t), o, C.typed_tickets(t)), a)
    return RP.explore_refunds(refunds, **filters)


def explore_refunds(spark: SparkSession, root: str, **filters) -> DataFrame:
    """A refund slice by months, codes, teams, tiers, agents, sources and channels."""
    filters = filters or EXPLORER_EXAMPLE
    return _explorer_rows(spark, root, **filters).select(
        "ticket_id", "month", "refund_reason_code", "agent_team",
        F.col("amount_norm").cast(P.AMOUNT_TYPE).alias("amount_norm"))


def explorer_filter_options(spark: SparkSession, root: str) -> DataFrame:
    """The values that each filter of the refund explorer offers, in order."""
    from refundlens.plans import reports as RP
    return RP.explorer_filter_options(_explorer_rows(spark, root))


def agent_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period refund figures per rostered agent with name, team, tier and site."""
    from refundlens.plans import reports as RP
    t, a = _t(spark, root, "tickets", "agents")
    return RP.agent_totals(C.attach_roster(C.canonical_rows(t), a))


def order_refund_overrun(spark: SparkSession, root: str) -> DataFrame:
    """Orders refunded for more than they cost."""
    from refundlens.plans import controls as X
    t, o = _t(spark, root, "tickets", "shop_orders")
    return X.order_refund_overrun(C.resolve_orders(C.canonical_rows(t), o, C.typed_tickets(t)), o)


def refund_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's change in refund value by ticket volume, refund rate and average refund."""
    from refundlens.plans import history as H
    (t,) = _t(spark, root, "tickets")
    return H.refund_growth_drivers(C.canonical_rows(t))


def refund_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's canonical refunds as they stood after every month's exports."""
    from refundlens.plans import history as H
    (t,) = _t(spark, root, "tickets")
    return H.refund_restatement(C.typed_tickets(t))


def exception_register_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Orders with exceptions, each with all its tickets and their classes."""
    from refundlens.plans import controls as X
    canon = _canon_orders(spark, root)
    return X.exceptions_by_order(canon, X.exception_register(canon, rank=False))


def explorer_totals(spark: SparkSession, root: str, **filters) -> DataFrame:
    """A refund slice's value by month and reason code, plus one ALL row with its count, value and mean."""
    from refundlens.plans import reports as RP
    return RP.explorer_totals(_explorer_rows(spark, root, **(filters or EXPLORER_EXAMPLE)))


# --- text classification -------------------------------------------------------------------------

def infer_topic(spark: SparkSession, root: str) -> DataFrame:
    """Refund topic of each canonical ticket from its note, then its message."""
    from refundlens.plans import classify as CL
    (t,) = _t(spark, root, "tickets")
    return CL.infer_topic(C.canonical_rows(t))


def replacement_signal(spark: SparkSession, root: str) -> DataFrame:
    """Whether each canonical ticket's note declines a replacement, states both remedies, or mentions one."""
    from refundlens.plans import classify as CL
    (t,) = _t(spark, root, "tickets")
    return CL.replacement_signals(C.canonical_rows(t))


def low_info_notes(spark: SparkSession, root: str) -> DataFrame:
    """Canonical tickets whose agent note carries no information."""
    from refundlens.plans import classify as CL
    (t,) = _t(spark, root, "tickets")
    return CL.low_info_notes(C.canonical_rows(t))


def classify_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based text flags on canonical refund tickets."""
    return _flagged_refunds(spark, root).select(
        "ticket_id", "ai_topic", "ai_suggested_codes", "ai_code_matches_text", "ai_gw_specific_reason",
        "ai_code_mismatch", "ai_needs_review")


def reason_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Refunds whose text contradicts the recorded reason code, with the kind of contradiction."""
    f = _flagged_refunds(spark, root).where(F.col("ai_gw_specific_reason") | F.col("ai_code_mismatch"))
    return f.select("ticket_id", "refund_reason_code", "ai_topic",
                    F.when(F.col("ai_gw_specific_reason"), F.lit("gw_specific_reason"))
                    .otherwise(F.lit("code_mismatch")).alias("kind"))


def note_amount_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often a rupee amount typed in the note agrees with the recorded refund."""
    from refundlens.plans import controls as X
    (t,) = _t(spark, root, "tickets")
    return X.note_amount_agreement(C.canonical_rows(t))


# --- exceptions and their cost -------------------------------------------------------------------

def exception_register(spark: SparkSession, root: str) -> DataFrame:
    """Refunds that may break 'refund or replacement, never both', ranked for case work."""
    return _register(spark, root).select(
        "ticket_id", "exception_class", "evidence_source", "order_id_basis", "cross_ticket_partner",
        "repl_cost_inr", "register_rank")


def exception_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exceptions per class (zero when absent) and their total."""
    from refundlens.plans import controls as X
    return X.exception_counts(_register(spark, root, rank=False))


def exception_queue(spark: SparkSession, root: str, classes=("confirmed", "likely"), evidence_source=None) -> DataFrame:
    """Exceptions of chosen classes (and optionally one evidence source) for case work."""
    from refundlens.plans import controls as X
    return X.exception_queue(_register(spark, root, rank=False), classes, evidence_source)


def exception_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Exceptions and replacement cost by agent tier, order-id basis and reason code."""
    from refundlens.plans import controls as X
    (a,) = _t(spark, root, "agents")
    reg = X.exception_register(_canon_orders(spark, root), rank=False)
    return X.exception_breakdown(C.attach_roster(reg, a))


def _figures(spark, root):
    from refundlens.plans import controls as X
    canon = _canon_orders(spark, root)
    return X.business_figures(canon, X.exception_register(canon, rank=False))


def business_case(spark: SparkSession, root: str) -> DataFrame:
    """Run-rate cost of confirmed refund-plus-replacement cases and the avoidable part at the target rate."""
    from refundlens.plans import controls as X
    return X.business_case(_figures(spark, root))


def target_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Avoidable replacement cost per quarter for a range of assumed residual rates."""
    from refundlens.plans import controls as X
    return X.target_sensitivity(_figures(spark, root))


def sensitivity_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest planning saving, and the saving at the target rate."""
    from refundlens.plans import controls as X
    return X.sensitivity_range(X.target_sensitivity(_figures(spark, root)))


def review_workload(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review hours and cost of the exception queue at the stated operating volume."""
    from refundlens.plans import controls as X
    canon = _canon_orders(spark, root)
    return X.review_workload(canon, X.exception_register(canon, rank=False))


def over_cap_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Catch-all refunds strictly above the goodwill cap."""
    from refundlens.plans import controls as X
    (t,) = _t(spark, root, "tickets")
    return X.over_cap_refunds(C.canonical_rows(t))


def cap_review_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Catch-all refunds and those above the cap, with how the text explains the latter."""
    from refundlens.plans import controls as X
    return X.cap_review_metrics(_flagged_refunds(spark, root))


def cap_topic_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Catch-all refunds per text-derived topic, all and above the cap."""
    from refundlens.plans import controls as X
    return X.cap_topic_pivot(_flagged_refunds(spark, root))


def cap_review_table(spark: SparkSession, root: str) -> DataFrame:
    """The cap review as one long table of headline figures, text signals and topic counts."""
    from refundlens.plans import controls as X
    return X.cap_review_table(_flagged_refunds(spark, root))


def sibling_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Other tickets of each canonical ticket's quoted or inferred order."""
    from refundlens.plans import review as RV
    return RV.sibling_lists(_canon_orders(spark, root, with_products=False, texts=False)).select("ticket_id", "other_tickets")


def refund_incidence_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Refund incidence per attended ticket by the channel of the quoted or inferred order."""
    from refundlens.plans import reports as RP
    t, o = _t(spark, root, "tickets", "shop_orders")
    canon = C.resolve_orders(C.canonical_rows(t), o, C.typed_tickets(t))
    return RP.refund_incidence(canon, by=("order_channel",))


def exception_trend(spark: SparkSession, root: str) -> DataFrame:
    """Exceptions and their replacement cost per creation quarter and class, to follow a policy fix over time."""
    from refundlens.plans import controls as X
    return X.exception_trend(_register(spark, root, rank=False))


def agent_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Each rostered agent's refund value per attended ticket against their own team's, with a z-score flag."""
    from refundlens.plans import reports as RP
    return RP.agent_value_outliers(_canon_roster(spark, root))
