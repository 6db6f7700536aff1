"""Human review of the exception rules: sampling, sheets, scoring and summaries.

Review sheets are ordinary tables.  Every summary is a grouped aggregate per
review round with ``count_if`` measures; exact repeated rows count once
(``distinct`` before aggregating).  Sampling ranks candidates by a hash of
(seed, ticket id), so the draw depends only on the seed and the ids - never on
partitioning or row order - and a partial top-k limit runs before the shuffle.
"""
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens import config
from refundlens.functions import parsing as P
from refundlens.operators.sizing import namespaced, spread_key

# Recommended resolution per (prediction, label) disagreement.
RESOLUTIONS = {
    ("ambiguous", "not_confirmed"): "Keep production class. Ambiguous cases are excluded from every financial figure, so nothing is overstated. "
                                    "Candidate refinement (NOT applied; n too small and not separable by reason code): do not raise a cross-ticket flag when the refund text describes an unfulfilled order or a payment reversal.",
    ("not_confirmed", "ambiguous"): "Review queue: the rule missed a cross-ticket or text signal. Inspect before changing any rule.",
    ("likely", "confirmed"): "Review the flag/note conflict; do not change the rule from one case.",
    ("confirmed", "likely"): "Downgrade only if fulfilment evidence is missing; the rule is field-based by design.",
    ("likely", "ambiguous"): "Text may be a keyword false positive; add to the failure list.",
    ("not_confirmed", "likely"): "Possible false negative: add the phrasing to the failure list and test on a fresh sample.",
    ("not_confirmed", "confirmed"): "Possible false negative: investigate the missing signal.",
}
DEFAULT_RESOLUTION = "Review case manually."

# Column order of a new review sheet; the prediction is last on purpose (hide it first).
SHEET_COLUMNS = ["ticket_id", "review_round", "refund_amount_inr", "refund_reason_code", "replacement_issued", "agent_id", "created_at",
                 "order_id_basis", "product_name", "other_tickets_same_order", "customer_message", "agent_notes",
                 "human_label", "human_confidence", "evidence_basis", "evidence_source", "reasoning", "policy_reference",
                 "reviewer_type", "correct", "review_notes", "existing_prediction"]

PREDICTION_ALIASES = ("prediction", "ai_or_rule_prediction")


def clean(c) -> Column:
    return F.lower(F.trim(F.coalesce(P.col_of(c), F.lit(""))))


def as_text_sheet(labels: DataFrame) -> DataFrame:
    """Every column as text, null as '', timestamps as yyyy-MM-dd HH:mm:ss; one prediction column name."""
    cols = []
    for f in labels.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            # A plain cast never passes through the session time zone (no daylight-saving shifts).
            c = F.substring(c.cast("string"), 1, 19)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        name = "existing_prediction" if f.name in PREDICTION_ALIASES and "existing_prediction" not in labels.columns else f.name
        cols.append(F.coalesce(c, F.lit("")).alias(name))
    return labels.select(*cols)


def scored_rows(labels: DataFrame, distinct: bool = True) -> DataFrame:
    """Labels with clean ``label`` / ``prediction`` and validity flags."""
    df = labels.distinct() if distinct else labels
    label, pred = clean("human_label"), clean("existing_prediction")
    return df.withColumns({
        "label": label, "prediction": pred,
        "labelled": label != "",
        "valid": label.isin(*config.REVIEW_LABELS),
        "is_correct": label == pred,
        "pos_label": label.isin(*config.POSITIVE_LABELS),
        "pos_pred": pred.isin(*config.POSITIVE_LABELS),
        "rtype": clean("reviewer_type"),
    })


def review_summary(labels: DataFrame, target_n: int = config.REVIEW_TARGET_N) -> DataFrame:
    r = scored_rows(labels)
    v = F.col("valid")
    g = r.groupBy("review_round").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("labelled"), 1)).alias("_labelled"),
        F.count(F.when(v, 1)).alias("valid"),
        F.count(F.when(v & F.col("is_correct"), 1)).alias("correct"),
        F.count(F.when(v & F.col("pos_pred") & F.col("pos_label"), 1)).alias("tp"),
        F.count(F.when(v & F.col("pos_pred") & ~F.col("pos_label"), 1)).alias("fp"),
        F.count(F.when(v & ~F.col("pos_pred") & F.col("pos_label"), 1)).alias("fn"),
        F.count(F.when(v & ~F.col("pos_pred") & ~F.col("pos_label"), 1)).alias("tn"),
        F.count(F.when(v & (F.lower(F.col("human_confidence")) == "low"), 1)).alias("low_confidence"),
        F.bool_and(F.when(v, F.col("rtype") == "ai_assistant")).alias("_all_ai"),
        F.bool_and(F.when(v, F.col("rtype").isin("independent", "author"))).alias("_all_human"),
        F.bool_and(F.when(v, F.col("rtype") == "independent")).alias("_all_independent"),
        F.count(F.when(v & (F.col("label") == "ambiguous"), 1)).alias("_human_ambiguous"),
        F.count(F.when(v & (F.col("prediction") == "ambiguous") & (F.col("label") == "ambiguous"), 1)).alias("_both_ambiguous"),
        F.count(F.when(v & (F.col("prediction") == "ambiguous"), 1)).alias("_pred_ambiguous"),
        *[F.count(F.when(v & (F.col("label") == k), 1)).alias(f"_label_{k}") for k in config.REVIEW_LABELS],
    )
    status = (F.when(F.col("_labelled") == 0, F.lit("pending"))
              .when(F.col("valid") >= target_n, F.lit("complete")).otherwise(F.lit("partial")))
    kind = (F.when(F.coalesce(F.col("_all_ai"), F.lit(True)), F.lit("ai"))
            .when(F.coalesce(F.col("_all_human"), F.lit(True)), F.lit("human")).otherwise(F.lit("mixed")))
    return g.withColumns({
        "status": status,
        "invalid_labels": F.col("_labelled") - F.col("valid"),
        "accuracy": P.ratio("correct", "valid"),
        "reviewer_kind": kind,
        "independent_complete": (status == "complete") & F.coalesce(F.col("_all_independent"), F.lit(True)),
    })


REVIEW_SUMMARY_COLUMNS = ["review_round", "status", "total_rows", "valid", "invalid_labels", "correct", "accuracy",
                          "tp", "fp", "fn", "tn", "low_confidence", "reviewer_kind", "independent_complete"]


def wilson_bounds(k, n, z: float = 1.96):
    """95% Wilson score interval columns (low, high), clamped to [0, 1]; null when n = 0."""
    k, n = P.col_of(k).cast("double"), P.col_of(n).cast("double")
    z2 = z * z
    root = F.sqrt(F.try_divide(k * (n - k), n) + z2 / 4)
    den = F.when(n > 0, n + z2)
    low = F.greatest(F.lit(0.0), (k + z2 / 2 - z * root) / den)
    high = F.least(F.lit(1.0), (k + z2 / 2 + z * root) / den)
    return F.when(n > 0, low), F.when(n > 0, high)


def wilson_interval(labels: DataFrame) -> DataFrame:
    s = review_summary(labels)
    low, high = wilson_bounds("correct", "valid")
    return s.select("review_round", F.col("correct").alias("k"), F.col("valid").alias("n"),
                    low.alias("ci_low"), high.alias("ci_high"))


def agreement_by_class(labels: DataFrame) -> DataFrame:
    """Per round and class, zeros included: predicted, correct and labelled counts."""
    r = scored_rows(labels).where("valid")
    rounds = labels.select("review_round").distinct()
    pred = r.groupBy("review_round", F.col("prediction").alias("class_name")).agg(
        F.count(F.lit(1)).alias("predicted"), F.count(F.when(F.col("is_correct"), 1)).alias("correct"))
    lab = r.groupBy("review_round", F.col("label").alias("class_name")).agg(F.count(F.lit(1)).alias("labelled"))
    grid = rounds.withColumn("class_name", F.explode(F.array(*[F.lit(k) for k in config.REVIEW_LABELS])))
    return (grid.join(pred, ["review_round", "class_name"], "left").join(lab, ["review_round", "class_name"], "left")
            .select("review_round", "class_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                    for c in ("predicted", "correct", "labelled")]))


def review_disagreements(labels: DataFrame) -> DataFrame:
    r = scored_rows(labels).where(F.col("labelled") & (F.col("label") != F.col("prediction")))
    key = F.concat(F.col("prediction"), F.lit(">"), F.col("label"))
    known = F.create_map(*[x for (p, l), text in RESOLUTIONS.items() for x in (F.lit(f"{p}>{l}"), F.lit(text))])
    resolution_key = F.when(key.isin(*[f"{p}>{l}" for p, l in RESOLUTIONS]), key).otherwise(F.lit("default"))
    return r.select("ticket_id", "review_round", "existing_prediction", "human_label",
                    resolution_key.alias("resolution_key"),
                    F.coalesce(known[key], F.lit(DEFAULT_RESOLUTION)).alias("recommended_resolution"),
                    F.col("reasoning").alias("reason_for_disagreement"),
                    F.col("evidence_basis").alias("evidence"))


def public_review_summary(labels: DataFrame) -> DataFrame:
    s = review_summary(labels).where(F.col("valid") > 0)
    return s.select(
        "review_round", F.col("valid").alias("sample_size"), F.col("correct").alias("correct_count"),
        (F.col("valid") - F.col("correct")).alias("incorrect_count"),
        F.col("_human_ambiguous").alias("ambiguous_count"),
        F.round("accuracy", 4).alias("accuracy"),
        F.round(P.ratio(F.col("valid") - F.col("correct"), "valid"), 4).alias("error_rate"),
        F.col("fp").alias("false_positive_count"), F.col("fn").alias("false_negative_count"),
        F.col("_label_confirmed").alias("confirmed_count"), F.col("_label_likely").alias("likely_count"),
        F.concat(F.lit("existing="), F.col("_pred_ambiguous").cast("string"), F.lit(";reviewer="),
                 F.col("_human_ambiguous").cast("string"), F.lit(";both="), F.col("_both_ambiguous").cast("string"))
        .alias("ambiguous_distribution"),
        F.col("_label_not_confirmed").alias("not_confirmed_count"),
        F.when(F.col("reviewer_kind") == "ai", F.lit("ai_assistant")).otherwise(F.col("reviewer_kind")).alias("reviewer_type"))


def rule_evaluation(labels: DataFrame) -> DataFrame:
    r = scored_rows(labels).where("valid")
    exc = F.coalesce(F.col("sample_group").startswith("exc_"), F.lit(False))
    topic, mine = F.col("predicted_topic"), F.col("reviewer_topic")
    answered = F.coalesce(topic != "unknown", F.lit(False))
    same = F.coalesce(topic == mine, F.lit(False))
    g = r.groupBy("review_round").agg(
        F.count(F.when(F.col("pos_pred") & F.col("pos_label"), 1)).alias("tp"),
        F.count(F.when(F.col("pos_pred") & ~F.col("pos_label"), 1)).alias("fp"),
        F.count(F.when(~F.col("pos_pred") & F.col("pos_label"), 1)).alias("fn"),
        F.count(F.when(~F.col("pos_pred") & ~F.col("pos_label"), 1)).alias("tn"),
        F.count(F.when(exc, 1)).alias("exc_rows"),
        F.count(F.when(exc & F.col("is_correct"), 1)).alias("exc_class_correct"),
        F.count(F.when(~exc & F.col("pos_label"), 1)).alias("missed"),
        F.count(F.when(~exc & answered & same, 1)).alias("topic_correct"),
        F.count(F.when(~exc & answered & ~same, 1)).alias("topic_wrong"),
        F.count(F.when(~exc & F.coalesce(topic == "unknown", F.lit(False)), 1)).alias("topic_abstain"))
    return g.select("review_round", "tp", "fp", "fn", "tn",
                    P.ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    P.ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
                    "exc_rows", "exc_class_correct", "missed", "topic_correct", "topic_wrong", "topic_abstain")


def review_sheet_checks(labels: DataFrame, checked_round: str = "round_2026q2") -> DataFrame:
    rnd = labels.where(F.col("review_round") == checked_round)
    earlier = labels.where(F.col("review_round") != checked_round).select("ticket_id").distinct()
    r = scored_rows(rnd, distinct=False)
    conf, rt = clean("human_confidence"), F.col("rtype")
    g = r.agg(
        (F.count(F.lit(1)) - F.count_distinct("ticket_id")).alias("ids_unique"),
        F.count(F.when(F.col("labelled") & ~F.col("valid"), 1)).alias("labels_valid"),
        F.count(F.when((conf != "") & ~conf.isin(*config.CONFIDENCE_LEVELS), 1)).alias("confidence_valid"),
        F.count(F.when((rt != "") & ~rt.isin(*config.REVIEWER_TYPES), 1)).alias("reviewer_type_valid"),
        F.count(F.when(F.col("labelled") & (F.trim(F.coalesce("reasoning", F.lit(""))) == ""), 1)).alias("reasons_filled"),
        F.when(F.count(F.when(F.col("labelled"), 1)) > 0,
               F.when(F.bool_and(F.when(F.col("labelled"), F.col("is_correct"))), 1).otherwise(0))
        .otherwise(0).cast("long").alias("not_all_copied"))
    overlap = (rnd.select("ticket_id").join(earlier, "ticket_id", "left_semi")
               .agg(F.count_distinct("ticket_id").alias("no_overlap")))
    names = ["ids_unique", "no_overlap", "labels_valid", "confidence_valid", "reviewer_type_valid",
             "reasons_filled", "not_all_copied"]
    from refundlens.operators.rows import side_by_side
    return (side_by_side(g, overlap).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names])))
        .withColumn("passed", F.col("violations") == 0))


def with_scores(labels: DataFrame, target_n: int = config.REVIEW_TARGET_N) -> DataFrame:
    """Every input row (repeats kept) with its own columns, label, validity, correct (Yes/No/'') and the round status."""
    r = scored_rows(labels, distinct=False)
    correct = (F.when(~F.col("labelled"), F.lit("")).when(F.col("is_correct"), F.lit("Yes")).otherwise(F.lit("No")))
    status = review_summary(labels, target_n).select("review_round", "status")
    return (r.withColumn("correct", correct)
            .join(status, "review_round", "left")
            .select(*labels.drop("correct").columns, "label", "valid", "correct", "status"))


def score_sheet(labels: DataFrame, target_n: int = config.REVIEW_TARGET_N) -> DataFrame:
    """The scores alone, one row per input row."""
    return with_scores(labels, target_n).select("ticket_id", "review_round", "label", "valid", "correct", "status")


def fill_sheet(sheet: DataFrame, decisions: DataFrame) -> DataFrame:
    """A sheet labelled with each ticket's latest case decision, as stored; '' where there is none."""
    last = (decisions.join(sheet.select("ticket_id").distinct(), "ticket_id", "left_semi").groupBy("ticket_id")
            .agg(F.max(F.struct("decided_at", "decision_id", "decided_class")).alias("_last")))
    return (sheet.join(last, "ticket_id", "left")
            .withColumn("human_label", F.coalesce("_last.decided_class", F.lit(""))).drop("_last"))


# --- sampling ------------------------------------------------------------------------------------

def exclude_reviewed(refunds: DataFrame, labels: DataFrame) -> DataFrame:
    return refunds.join(labels.select("ticket_id").distinct(), "ticket_id", "left_anti")


def draw_key(seed: int, salt: str = "draw") -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:{salt}:"), F.col("ticket_id")), 256)


def stratified_sample(pool: DataFrame, plan: dict = None, seed: int = config.SAMPLE_SEED) -> DataFrame:
    """Exactly min(quota, stratum size) tickets per stratum, then a seeded shuffle (draw_order).

    ``pool`` has ticket_id and stratum.  The rank filter is a literal upper
    bound, so Spark keeps only the top rows of each stratum per task before
    the shuffle; the chosen set is at most the sum of the quotas.
    """
    plan = config.SAMPLE_PLAN if plan is None else plan
    top = max(plan.values())
    quota = F.create_map(*[x for k, v in plan.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("stratum").orderBy(draw_key(seed), F.col("ticket_id"))
    chosen = (pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
              .where(F.col("_r") <= quota[F.col("stratum")]))
    order = Window.orderBy(draw_key(seed, "shuffle"), F.col("ticket_id"))
    return chosen.withColumn("draw_order", F.row_number().over(order).cast("int")).drop("_r")


def _order_entry():
    """A ticket as it is listed for others of its order: its id and 'ID (refund=Y|N, replacement_issued=V)'."""
    return F.struct(F.col("ticket_id").alias("id"),
                    F.concat(F.col("ticket_id"), F.lit(" (refund="), F.when(F.col("has_refund"), F.lit("Y")).otherwise(F.lit("N")),
                             F.lit(", replacement_issued="), F.coalesce("replacement_issued", F.lit("")), F.lit(")")).alias("text"))


def sibling_lists(canon: DataFrame) -> DataFrame:
    """Per ticket, the other tickets of its resolved order.

    Each order's entries are gathered once (sorted by id) and every ticket of
    the order filters itself out; the list itself is the requested output.
    """
    with_order = canon.where(F.col("resolved_order_id").isNotNull())
    groups = with_order.groupBy("resolved_order_id").agg(F.sort_array(F.collect_list(_order_entry())).alias("_entries"))
    groups = groups.withColumn("_g_key", namespaced("resolved_order_id", "o")).drop("resolved_order_id")
    return (canon.withColumn("_c_key", spread_key("resolved_order_id", "ticket_id", "o"))
            .join(groups, F.col("_c_key") == F.col("_g_key"), "left").drop("_c_key", "_g_key")
            .withColumn("other_tickets", F.coalesce(
                F.array_join(F.transform(F.filter("_entries", lambda e: e["id"] != F.col("ticket_id")),
                                         lambda e: e["text"]), "; "), F.lit("")))
            .drop("_entries"))


def siblings_of(sample: DataFrame, canon: DataFrame) -> DataFrame:
    """The same lists for the tickets of a small ``sample`` only; tickets without others have no row."""
    others = canon.select("resolved_order_id", _order_entry().alias("other"))
    return (sample.select("ticket_id", "resolved_order_id").join(others, "resolved_order_id").where("other.id <> ticket_id")
            .groupBy("ticket_id").agg(F.array_join(F.sort_array(F.collect_list("other"))["text"], "; ").alias("other_tickets")))


# Cross-check SQL (DuckDB) for the review summaries; exact repeated rows count once.
_LABELS_SQL_CTE = """
lab AS (SELECT DISTINCT * FROM review_labels),
s AS (
  SELECT *, lower(trim(COALESCE(human_label, ''))) AS label,
         lower(trim(COALESCE(existing_prediction, ''))) AS prediction,
         lower(trim(COALESCE(reviewer_type, ''))) AS rtype
  FROM lab
),
v AS (SELECT *, label IN ('confirmed', 'likely') AS pos_label, prediction IN ('confirmed', 'likely') AS pos_pred
      FROM s WHERE label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed'))
"""

RULE_EVALUATION_SQL = "WITH " + _LABELS_SQL_CTE + """
SELECT review_round,
  CAST(count(CASE WHEN pos_pred AND pos_label THEN 1 END) AS BIGINT) AS tp,
  CAST(count(CASE WHEN pos_pred AND NOT pos_label THEN 1 END) AS BIGINT) AS fp,
  CAST(count(CASE WHEN NOT pos_pred AND pos_label THEN 1 END) AS BIGINT) AS fn,
  CAST(count(CASE WHEN NOT pos_pred AND NOT pos_label THEN 1 END) AS BIGINT) AS tn,
  CAST(count(CASE WHEN pos_pred AND pos_label THEN 1 END) AS DOUBLE)
    / NULLIF(count(CASE WHEN pos_pred THEN 1 END), 0) AS precision,
  CAST(count(CASE WHEN pos_pred AND pos_label THEN 1 END) AS DOUBLE)
    / NULLIF(count(CASE WHEN pos_label THEN 1 END), 0) AS recall,
  CAST(count(CASE WHEN starts_with(sample_group, 'exc_') THEN 1 END) AS BIGINT) AS exc_rows,
  CAST(count(CASE WHEN starts_with(sample_group, 'exc_') AND label = prediction THEN 1 END) AS BIGINT) AS exc_class_correct,
  CAST(count(CASE WHEN NOT COALESCE(starts_with(sample_group, 'exc_'), false) AND pos_label THEN 1 END) AS BIGINT) AS missed,
  CAST(count(CASE WHEN NOT COALESCE(starts_with(sample_group, 'exc_'), false) AND predicted_topic <> 'unknown'
                   AND COALESCE(predicted_topic = reviewer_topic, false) THEN 1 END) AS BIGINT) AS topic_correct,
  CAST(count(CASE WHEN NOT COALESCE(starts_with(sample_group, 'exc_'), false) AND predicted_topic <> 'unknown'
                   AND NOT COALESCE(predicted_topic = reviewer_topic, false) THEN 1 END) AS BIGINT) AS topic_wrong,
  CAST(count(CASE WHEN NOT COALESCE(starts_with(sample_group, 'exc_'), false) AND predicted_topic = 'unknown'
                   THEN 1 END) AS BIGINT) AS topic_abstain
FROM v GROUP BY review_round"""

WILSON_INTERVAL_SQL = "WITH " + _LABELS_SQL_CTE + """,
kn AS (SELECT r.review_round, CAST(count(CASE WHEN v.label = v.prediction THEN 1 END) AS BIGINT) AS k,
              CAST(count(v.label) AS BIGINT) AS n
       FROM (SELECT DISTINCT review_round FROM lab) r LEFT JOIN v USING (review_round) GROUP BY r.review_round),
zz AS (SELECT kn.*, CAST(1.96 AS DOUBLE) AS z, CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE) AS z2 FROM kn)
SELECT review_round, k, n,
  CASE WHEN n > 0 THEN greatest(0.0, ((k + z2 / 2) - z * sqrt(k * (n - k) / n + z2 / 4)) / (n + z2)) END AS ci_low,
  CASE WHEN n > 0 THEN least(1.0, ((k + z2 / 2) + z * sqrt(k * (n - k) / n + z2 / 4)) / (n + z2)) END AS ci_high
FROM zz"""

AGREEMENT_BY_CLASS_SQL = "WITH " + _LABELS_SQL_CTE + """,
classes AS (SELECT * FROM (VALUES ('confirmed'), ('likely'), ('ambiguous'), ('not_confirmed')) t(class_name)),
rounds AS (SELECT DISTINCT review_round FROM review_labels)
SELECT r.review_round, c.class_name,
  CAST((SELECT count(*) FROM v WHERE v.review_round = r.review_round AND v.prediction = c.class_name) AS BIGINT) AS predicted,
  CAST((SELECT count(*) FROM v WHERE v.review_round = r.review_round AND v.prediction = c.class_name
        AND v.label = v.prediction) AS BIGINT) AS correct,
  CAST((SELECT count(*) FROM v WHERE v.review_round = r.review_round AND v.label = c.class_name) AS BIGINT) AS labelled
FROM rounds r CROSS JOIN classes c"""

def _exclude_reviewed_sql() -> str:
    from refundlens.plans.canonical import CANONICAL_SQL_CTE
    return "WITH " + CANONICAL_SQL_CTE + """
SELECT ticket_id FROM refunds WHERE ticket_id NOT IN (SELECT ticket_id FROM review_labels WHERE ticket_id IS NOT NULL)"""


EXCLUDE_REVIEWED_SQL = _exclude_reviewed_sql()


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


REVIEW_SUMMARY_SQL = "WITH " + _LABELS_SQL_CTE + """,
g AS (
  SELECT review_round, count(*) AS total_rows,
    count(CASE WHEN label <> '' THEN 1 END) AS labelled,
    count(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') THEN 1 END) AS valid,
    count(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') AND label = prediction THEN 1 END) AS correct,
    count(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') AND prediction IN ('confirmed', 'likely')
               AND label IN ('confirmed', 'likely') THEN 1 END) AS tp,
    count(CASE WHEN label IN ('ambiguous', 'not_confirmed') AND prediction IN ('confirmed', 'likely') THEN 1 END) AS fp,
    count(CASE WHEN label IN ('confirmed', 'likely') AND prediction NOT IN ('confirmed', 'likely') THEN 1 END) AS fn,
    count(CASE WHEN label IN ('ambiguous', 'not_confirmed') AND prediction NOT IN ('confirmed', 'likely') THEN 1 END) AS tn,
    count(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') AND lower(human_confidence) = 'low'
               THEN 1 END) AS low_confidence,
    bool_and(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') THEN rtype = 'ai_assistant' END) AS all_ai,
    bool_and(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') THEN rtype IN ('independent', 'author') END) AS all_human,
    bool_and(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') THEN rtype = 'independent' END) AS all_indep
  FROM s GROUP BY review_round
)
SELECT review_round,
  CASE WHEN labelled = 0 THEN 'pending' WHEN valid >= 40 THEN 'complete' ELSE 'partial' END AS status,
  CAST(total_rows AS BIGINT), CAST(valid AS BIGINT), CAST(labelled - valid AS BIGINT) AS invalid_labels,
  CAST(correct AS BIGINT), CAST(correct AS DOUBLE) / NULLIF(valid, 0) AS accuracy,
  CAST(tp AS BIGINT), CAST(fp AS BIGINT), CAST(fn AS BIGINT), CAST(tn AS BIGINT), CAST(low_confidence AS BIGINT),
  CASE WHEN COALESCE(all_ai, true) THEN 'ai' WHEN COALESCE(all_human, true) THEN 'human' ELSE 'mixed' END AS reviewer_kind,
  (valid >= 40 AND labelled > 0) AND COALESCE(all_indep, true) AS independent_complete
FROM g"""

REVIEW_DISAGREEMENTS_SQL = "WITH " + _LABELS_SQL_CTE + """
SELECT ticket_id, review_round, existing_prediction, human_label,
  CASE WHEN prediction || '>' || label IN (""" + ", ".join(_sql_text(f"{p}>{l}") for p, l in RESOLUTIONS) + """)
       THEN prediction || '>' || label ELSE 'default' END AS resolution_key,
  CASE prediction || '>' || label
""" + "\n".join(f"    WHEN {_sql_text(f'{p}>{l}')} THEN {_sql_text(t)}" for (p, l), t in RESOLUTIONS.items()) + f"""
    ELSE {_sql_text(DEFAULT_RESOLUTION)} END AS recommended_resolution,
  reasoning AS reason_for_disagreement, evidence_basis AS evidence
FROM s WHERE label <> '' AND label <> prediction"""

PUBLIC_REVIEW_SUMMARY_SQL = "WITH " + _LABELS_SQL_CTE + """
SELECT review_round, CAST(count(*) AS BIGINT) AS sample_size,
  CAST(count(CASE WHEN label = prediction THEN 1 END) AS BIGINT) AS correct_count,
  CAST(count(CASE WHEN label <> prediction THEN 1 END) AS BIGINT) AS incorrect_count,
  CAST(count(CASE WHEN label = 'ambiguous' THEN 1 END) AS BIGINT) AS ambiguous_count,
  round(CAST(count(CASE WHEN label = prediction THEN 1 END) AS DOUBLE) / count(*), 4) AS accuracy,
  round(CAST(count(CASE WHEN label <> prediction THEN 1 END) AS DOUBLE) / count(*), 4) AS error_rate,
  CAST(count(CASE WHEN pos_pred AND NOT pos_label THEN 1 END) AS BIGINT) AS false_positive_count,
  CAST(count(CASE WHEN NOT pos_pred AND pos_label THEN 1 END) AS BIGINT) AS false_negative_count,
  CAST(count(CASE WHEN label = 'confirmed' THEN 1 END) AS BIGINT) AS confirmed_count,
  CAST(count(CASE WHEN label = 'likely' THEN 1 END) AS BIGINT) AS likely_count,
  'existing=' || count(CASE WHEN prediction = 'ambiguous' THEN 1 END) || ';reviewer='
    || count(CASE WHEN label = 'ambiguous' THEN 1 END) || ';both='
    || count(CASE WHEN prediction = 'ambiguous' AND label = 'ambiguous' THEN 1 END) AS ambiguous_distribution,
  CAST(count(CASE WHEN label = 'not_confirmed' THEN 1 END) AS BIGINT) AS not_confirmed_count,
  CASE WHEN bool_and(rtype = 'ai_assistant') THEN 'ai_assistant'
       WHEN bool_and(rtype IN ('independent', 'author')) THEN 'human' ELSE 'mixed' END AS reviewer_type
FROM v GROUP BY review_round"""

REVIEW_SCORING_RUN_SQL = "WITH " + _LABELS_SQL_CTE + """,
st AS (
  SELECT review_round,
    CASE WHEN count(CASE WHEN label <> '' THEN 1 END) = 0 THEN 'pending'
         WHEN count(CASE WHEN label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') THEN 1 END) >= 40
         THEN 'complete' ELSE 'partial' END AS status
  FROM s GROUP BY review_round
),
every AS (
  SELECT ticket_id, review_round, lower(trim(COALESCE(human_label, ''))) AS label,
         lower(trim(COALESCE(existing_prediction, ''))) AS prediction
  FROM review_labels
)
SELECT e.ticket_id, e.review_round, e.label,
  e.label IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed') AS valid,
  CASE WHEN e.label = '' THEN '' WHEN e.label = e.prediction THEN 'Yes' ELSE 'No' END AS correct,
  st.status
FROM every e LEFT JOIN st USING (review_round)"""

REVIEW_SHEET_CHECKS_SQL = """
SELECT check_name, violations, violations = 0 AS passed FROM (
WITH r AS (SELECT *, lower(trim(COALESCE(human_label, ''))) AS label,
                  lower(trim(COALESCE(existing_prediction, ''))) AS prediction,
                  lower(trim(COALESCE(human_confidence, ''))) AS conf,
                  lower(trim(COALESCE(reviewer_type, ''))) AS rtype
           FROM review_labels WHERE review_round = 'round_2026q2'),
earlier AS (SELECT DISTINCT ticket_id FROM review_labels WHERE review_round <> 'round_2026q2')
SELECT 'ids_unique' AS check_name, CAST(count(*) - count(DISTINCT ticket_id) AS BIGINT) AS violations FROM r
UNION ALL SELECT 'no_overlap', CAST(count(DISTINCT ticket_id) AS BIGINT) FROM r WHERE ticket_id IN (SELECT ticket_id FROM earlier)
UNION ALL SELECT 'labels_valid', CAST(count(*) AS BIGINT) FROM r
  WHERE label <> '' AND label NOT IN ('confirmed', 'likely', 'ambiguous', 'not_confirmed')
UNION ALL SELECT 'confidence_valid', CAST(count(*) AS BIGINT) FROM r WHERE conf <> '' AND conf NOT IN ('high', 'medium', 'low')
UNION ALL SELECT 'reviewer_type_valid', CAST(count(*) AS BIGINT) FROM r
  WHERE rtype <> '' AND rtype NOT IN ('independent', 'author', 'ai_assistant')
UNION ALL SELECT 'reasons_filled', CAST(count(*) AS BIGINT) FROM r WHERE label <> '' AND trim(COALESCE(reasoning, '')) = ''
UNION ALL SELECT 'not_all_copied', CAST(CASE WHEN count(*) > 0 AND bool_and(label = prediction) THEN 1 ELSE 0 END AS BIGINT)
  FROM r WHERE label <> ''
)"""

LOAD_LABELS_SQL = """
SELECT COALESCE(ticket_id, '') AS ticket_id, COALESCE(review_round, '') AS review_round,
       COALESCE(existing_prediction, '') AS existing_prediction, COALESCE(human_label, '') AS human_label,
       COALESCE(reviewer_type, '') AS reviewer_type,
       COALESCE(strftime(reviewed_at, '%Y-%m-%d %H:%M:%S'), '') AS reviewed_at
FROM review_labels"""


def _stratified_sample_sql(seed: int = config.SAMPLE_SEED, plan: dict = None) -> str:
    from refundlens.plans.controls import _register_sql_cte
    plan = config.SAMPLE_PLAN if plan is None else plan
    quota = "CASE stratum " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in plan.items()) + " END"
    return _register_sql_cte() + f""",
pool AS (
  SELECT c.ticket_id, COALESCE(e.exception_class, 'not_confirmed') AS stratum
  FROM canon c LEFT JOIN exc e USING (ticket_id)
  WHERE c.amount_raw IS NOT NULL
    AND c.ticket_id NOT IN (SELECT ticket_id FROM review_labels WHERE ticket_id IS NOT NULL)
),
drawn AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY sha256('{seed}:draw:' || ticket_id), ticket_id) AS r
  FROM pool
)
SELECT ticket_id, stratum,
       CAST(row_number() OVER (ORDER BY sha256('{seed}:shuffle:' || ticket_id), ticket_id) AS INTEGER) AS draw_order
FROM drawn WHERE r <= {quota}"""


STRATIFIED_SAMPLE_SQL = _stratified_sample_sql()
