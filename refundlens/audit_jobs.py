"""Runnable privacy, quality, review and ingest queries (same calling convention as
:mod:`refundlens.jobs`: a SparkSession and the folder holding the input tables)."""
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens import config
from refundlens import jobs as J
from refundlens.plans import audit as AU
from refundlens.plans import canonical as C
from refundlens.plans import controls as X
from refundlens.plans import learned as L
from refundlens.plans import privacy as PV
from refundlens.plans import quality as Q
from refundlens.plans import reconcile as R
from refundlens.plans import reports as RP
from refundlens.plans import review as RV
from refundlens.session import shared_dir, written
from refundlens.sources import ingest as IN
from refundlens.sources.tables import load_tables

_t = J._t

# The round that a new review sheet belongs to, and how sheets are stored.
NEXT_ROUND = "round_2026q3"
SHEET_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# --- ingest --------------------------------------------------------------------------------------


def ingest_ticket_export(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """The raw export typed (tokens to nulls, strict timestamps, plain decimals), written and read back."""
    (t,) = _t(spark, root, "tickets")
    path = f"{out_dir or shared_dir(spark, 'typed')}/ticket_export"
    IN.write_typed(IN.typed_export(t), path)
    return spark.read.parquet(path).select(*IN.TYPED_COLUMNS)


def load_labels(spark: SparkSession, root: str) -> DataFrame:
    """A filled review sheet with every column as text and one prediction column name."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.as_text_sheet(lab).select("ticket_id", "review_round", "existing_prediction", "human_label",
                                        "reviewer_type", "reviewed_at")


def build_canonical_tickets(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """The full canonical ticket table and the dropped copies, written; returns the canonical table's key columns."""
    canon = AU.write_canonical(load_tables(spark, root, AU.INPUTS), out_dir or shared_dir(spark, "canonical"))
    return canon.select("ticket_id", "source_system", "in_reimport_pair", "amount_norm", "order_join",
                        "resolved_order_id", "agent_team", "roster_match", "quarter", "is_attended")


def join_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys that repeat where a many-to-one join needs them unique."""
    o, p, c = _t(spark, root, "shop_orders", "products", "customers")
    return Q.duplicate_keys({"shop_orders": (o, "order_id"), "products": (p, "sku"), "customers": (c, "customer_id")})


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Canonical tickets per order-match and roster-match outcome, zeros included."""
    t, o, a = _t(spark, root, "tickets", "shop_orders", "agents")
    return Q.join_coverage(C.attach_roster(C.resolve_orders(C.canonical_rows(t), o, C.typed_tickets(t)), a))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and blank strings per column of every input table."""
    names = ["tickets", "shop_orders", "customers", "products", "agents", "review_labels"]
    return Q.null_profile(load_tables(spark, root, names))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals recomputed from the raw strings, independently of the canonical build."""
    (t,) = _t(spark, root, "tickets")
    return Q.control_totals(t)


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The 26 automated checks over the canonical table and its reports.

    The canonical table feeds about eight checks, so the columns they need are
    persisted for the run, and its de-duplication and joins run once.  What the
    register needs of the free text is found before; the text itself is not
    kept.  The job computes its 26
    result rows, releases the cache and returns the rows as a small local
    table, so nothing stays cached after it.
    """
    from pyspark import StorageLevel
    t, o, p, c, a = _t(spark, root, "tickets", "shop_orders", "products", "customers", "agents")
    ranked = C.ranked_tickets(t)
    canon = (X.with_replacement_texts(C.build_canonical(t, o, p, c, a, ranked=ranked))
             .select(*Q.CHECKED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        checks = Q.quality_checks(
            tickets=t, canon=canon, dropped=C.dropped_copies(t, ranked),
            register=X.exception_register(canon, rank=False), reason=RP.reason_summary(canon),
            agent_month=RP.agent_monthly(canon), bridge=R.quarterly_bridge(t, ranked),
            controls=Q.control_totals(t), canon_monthly=RP.monthly_refunds(canon))
        rows = checks.collect()
    finally:
        canon.unpersist()
    return spark.createDataFrame(rows, checks.schema)


# --- privacy -------------------------------------------------------------------------------------

def anonymise_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ticket identifiers replaced by stable, unsalted pseudonyms."""
    canon = J._canon_orders(spark, root, with_products=False, texts=False)
    return PV.anonymise(canon.select("ticket_id", "customer_id", "order_id", "resolved_order_id",
                                     "agent_id", "product_sku"))


def anonymise_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation ledger with the agent ids of its agent section pseudonymised."""
    (t,) = _t(spark, root, "tickets")
    return PV.anonymise_ledger(R.reconciliation_ledger(t)).select(
        "section", "period", "item", "refund_count", "refund_value")


def name_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Agent name tokens to mask in free text, longest first."""
    (a,) = _t(spark, root, "agents")
    return PV.name_dictionary(a)


def redact_text(spark: SparkSession, root: str) -> DataFrame:
    """Messages and notes with customer and agent names, e-mails and phone numbers masked."""
    t, c, a = _t(spark, root, "tickets", "customers", "agents")
    texts = written(C.canonical_rows(t).select("ticket_id", "customer_id", *PV.FREE_TEXT_COLUMNS), "canonical-texts")
    return PV.redact_tickets(texts, c, a).select("ticket_id", *PV.FREE_TEXT_COLUMNS)


def write_public_export(spark: SparkSession, root: str, out_dir: str, labels: DataFrame = None) -> dict:
    """Write the canonical table and all export tables; returns the path of each (scope, name)."""
    tables = load_tables(spark, root, AU.INPUTS)
    return AU.write_exports(AU.write_canonical(tables, out_dir), tables["tickets"], out_dir, labels)


def public_export(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """Write the public and private export tables; returns the public exception register."""
    paths = write_public_export(spark, root, out_dir or shared_dir(spark, "exports"))
    return spark.read.parquet(paths["public", "exception_register"]).select(
        "ticket_id", "customer_id", "order_id", "agent_id", "product_sku", "cross_ticket_partner", "exception_class")


def export_leak_check(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """The written public tables checked for name or free-text columns, and the review summary for ticket ids."""
    t, lab = _t(spark, root, "tickets", "review_labels")
    paths = write_public_export(spark, root, out_dir or shared_dir(spark, "exports"), lab)
    public = {name: spark.read.parquet(path) for (scope, name), path in paths.items() if scope == "public"}
    return PV.export_leak_check(public, "review_summary", t.select("ticket_id"))


# --- review --------------------------------------------------------------------------------------

def _pool(canon, labels):
    """Unreviewed canonical refunds with their predicted stratum, from the canonical rows with orders."""
    register = X.exception_register(canon, rank=False).select("ticket_id", "exception_class")
    return RV.exclude_reviewed(canon.where("has_refund"), labels).join(register, "ticket_id", "left").select(
        "ticket_id", F.coalesce("exception_class", F.lit("not_confirmed")).alias("stratum"))


def exclude_reviewed(spark: SparkSession, root: str) -> DataFrame:
    """Canonical refund tickets no review round has used: the pool for a new sample."""
    t, lab = _t(spark, root, "tickets", "review_labels")
    return RV.exclude_reviewed(C.canonical_refunds(t), lab).select("ticket_id")


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of exactly the quota per predicted class from the unreviewed pool."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.stratified_sample(_pool(J._canon_orders(spark, root), lab)).select("ticket_id", "stratum", "draw_order")


def review_sheet_build(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """A new review sheet, written: seeded stratified sample, sibling context and redacted text."""
    sheet = written(build_review_sheet(spark, root).coalesce(1), "sheet-rows")
    write_review_sheet(sheet, f"{out_dir or shared_dir(spark, 'review')}/sheet")
    return sheet.select("ticket_id", "existing_prediction", "other_tickets_same_order", "customer_message", "agent_notes",
                        "human_label")


def build_review_sheet(spark: SparkSession, root: str, plan: dict = None, seed: int = config.SAMPLE_SEED,
                       review_round: str = NEXT_ROUND) -> DataFrame:
    """Every sheet column, the prediction last.  Only the sampled tickets are joined and redacted."""
    c, a, lab = _t(spark, root, "customers", "agents", "review_labels")
    canon = J._canon_orders(spark, root)
    chosen = written(RV.stratified_sample(_pool(canon, lab), plan, seed), "sample")
    sample = canon.join(chosen, "ticket_id", "inner")
    sample = (sample.join(RV.siblings_of(sample, canon), "ticket_id", "left")
              .withColumn("other_tickets_same_order", F.coalesce("other_tickets", F.lit(""))).drop("other_tickets"))
    sample = PV.redact_tickets(sample, c, a)
    blanks = {k: F.lit("") for k in ("human_label", "human_confidence", "evidence_basis", "evidence_source",
                                     "reasoning", "policy_reference", "correct", "review_notes", "reviewer_type")}
    sheet = sample.withColumns({
        **blanks,
        "review_round": F.lit(review_round),
        "existing_prediction": F.col("stratum"),
        "order_id_basis": X.order_basis(),
        "refund_amount_inr": F.col("amount_norm").cast("decimal(18,2)").cast("string"),
        "other_tickets_same_order": F.coalesce("other_tickets_same_order", F.lit("")),
        "created_at": F.substring(F.col("created_ts").cast("string"), 1, 16),
    })
    return sheet.orderBy("draw_order").select(*RV.SHEET_COLUMNS)


def write_review_sheet(sheet: DataFrame, path: str, force: bool = False) -> None:
    """Write a sheet as CSV; refuse to overwrite an existing one unless forced.  Texts come back unchanged."""
    sheet.coalesce(1).write.mode("overwrite" if force else "errorifexists").options(**SHEET_FORMAT, quoteAll=True).csv(path)


def read_review_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A sheet from ``write_review_sheet``, every column as text and blanks as ''."""
    return RV.as_text_sheet(spark.read.options(**SHEET_FORMAT, multiLine=True).csv(path))


def score_review_round(filled: DataFrame, out_dir: str) -> DataFrame:
    """Write a filled sheet's scores, summary, disagreements and public summary; returns the scored sheet."""
    spark = filled.sparkSession
    RV.with_scores(filled).write.parquet(f"{out_dir}/scored_sheet")
    scored = spark.read.parquet(f"{out_dir}/scored_sheet")
    RV.review_summary(filled).select(*RV.REVIEW_SUMMARY_COLUMNS).write.parquet(f"{out_dir}/review_summary")
    RV.review_disagreements(filled).write.parquet(f"{out_dir}/disagreements")
    RV.public_review_summary(filled).write.parquet(f"{out_dir}/public_review_summary")
    return scored


def review_round_run(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """One review round: draw and write the sheet, read it back, label it from case decisions, score and publish."""
    out_dir = out_dir or shared_dir(spark, "review-round")
    (decisions,) = _t(spark, root, "case_decisions")
    write_review_sheet(build_review_sheet(spark, root), f"{out_dir}/sheet")
    filled = RV.fill_sheet(read_review_sheet(spark, f"{out_dir}/sheet"), decisions)
    return score_review_round(filled, out_dir).select("ticket_id", "review_round", "existing_prediction", "label", "valid", "correct", "status")


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Agreement between reviewers' labels and the predictions per review round."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.review_summary(lab).select(*RV.REVIEW_SUMMARY_COLUMNS)


def wilson_interval(spark: SparkSession, root: str) -> DataFrame:
    """A 95% Wilson score interval for review accuracy per round."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.wilson_interval(lab)


def agreement_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per round and class: predicted, correct and labelled counts, zeros included."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.agreement_by_class(lab)


def review_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Labelled disagreements with a recommended resolution per kind, without ticket text."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.review_disagreements(lab)


def public_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of review aggregates per round with no ticket ids or text."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.public_review_summary(lab)


def review_sheet_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validity checks of the latest review round's sheet."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.review_sheet_checks(lab)


def rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Earlier predictions scored against reviewers' labels per round."""
    (lab,) = _t(spark, root, "review_labels")
    return RV.rule_evaluation(lab)


def review_scoring_run(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """Every sheet row marked correct or not, with the round's status; the scores and all summaries are written."""
    (lab,) = _t(spark, root, "review_labels")
    return score_review_round(lab, out_dir or shared_dir(spark, "review-scores")).select(
        "ticket_id", "review_round", "label", "valid", "correct", "status")


def reaggregate_reasons(spark: SparkSession, root: str, code_sets=(("GW-OTHER", "CANCEL"), ("CANCEL",))) -> DataFrame:
    """Published reason rows rolled up to chosen code sets (one row per set)."""
    (t,) = _t(spark, root, "tickets")
    published = RP.reason_summary(C.canonical_rows(t))
    out = None
    for codes in code_sets:
        part = RP.reaggregate_reasons(published, list(codes))
        out = part if out is None else out.unionByName(part)
    return out


# --- runs that write their outputs to the cluster's shared folder --------------------------------

def learned_exception_classifier(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """A classifier trained on case decisions and reviews that predicts the class of every canonical refund.

    Beside the predictions it writes how far they and the keyword rules agree with the
    decisions on held-out tickets.  The texts are read by the rules once: the fit, the
    scores and the register all take the written features.
    """
    out_dir = out_dir or shared_dir(spark, "learned-classes")
    lab, decisions = _t(spark, root, "review_labels", "case_decisions")
    canon = J._canon_orders(spark, root)
    features = written(L.refund_features(canon.where("has_refund")), "refund-features")
    scored = L.train_and_score(features, L.training_labels(decisions, lab))
    scored.write.parquet(f"{out_dir}/predictions")
    predicted = spark.read.parquet(f"{out_dir}/predictions")
    said = features.select("ticket_id", F.col("replacement_signal").alias("ai_replacement_signal"), "customer_message_mentions_replacement")
    register = X.exception_register(canon.drop(*PV.FREE_TEXT_COLUMNS).join(said, "ticket_id", "left"), rank=False)
    L.holdout_agreement(predicted, register, decisions, lab).write.json(f"{out_dir}/holdout_agreement")
    return predicted


def load_published(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """Write the public export, read four of its report tables back with declared schemas and count their rows."""
    out_dir = out_dir or shared_dir(spark, "exports")
    write_public_export(spark, root, out_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in IN.read_published(spark, f"{out_dir}/public").items()]
    return reduce(DataFrame.unionByName, counts)


def record_manifest(spark: SparkSession, root: str, manifest_path: str) -> None:
    """Write the SHA-256 of every file below ``root`` as a manifest (CSV: file_name, sha256) for later checks."""
    IN.file_digests(spark, root).select("file_name", "sha256").coalesce(1).write.option("header", True).csv(manifest_path)


def verify_manifest(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """SHA-256 of every file below ``root`` against a manifest recorded earlier."""
    manifest = spark.read.schema("file_name string, sha256 string").option("header", True).csv(manifest_path)
    return IN.verify_manifest(IN.file_digests(spark, root), manifest)


def refund_audit_run(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """The whole batch audit, written under ``out_dir``; returns the written tables and row counts."""
    return AU.run_audit(spark, root, out_dir or shared_dir(spark, "audit"))