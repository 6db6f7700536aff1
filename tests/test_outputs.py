"""Published tables, the leak check and a new review sheet, against their own definitions."""
import tempfile

from pyspark.sql import functions as F

from refundlens import audit_jobs, jobs
from refundlens.plans import audit
from refundlens.plans import canonical as C
from refundlens.plans import  reconcile, review
from refundlens.sources.tables import load_table, load_tables


def test_published_tables_read_back_with_their_row_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.table_name: r.row_count for r in audit_jobs.load_published(spark, sf001, out_dir=out).collect()}
    direct = {"reason_summary": jobs.reason_summary, "bridge_with_total": jobs.bridge_with_total,
              "agent_peer_zscore": jobs.agent_peer_zscore, "target_sensitivity": jobs.target_sensitivity}
    assert counts == {name: f(spark, sf001).count() for name, f in direct.items()}


def test_every_public_table_passes_the_leak_check(spark, sf001):
    rows = audit_jobs.export_leak_check(spark, sf001).collect()
    assert len(rows) == 9 and all(r.passed for r in rows)


def test_whole_run_writes_private_names_and_public_pseudonyms(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {(r.scope, r.table_name): r["rows"] for r in audit_jobs.refund_audit_run(spark, sf001, out).collect()}
    assert len([k for k in counts if k[0] == "public"]) == 8 and len([k for k in counts if k[0] == "private"]) == 3
    assert "agent_name" in spark.read.parquet(f"{out}/private/agent_monthly_with_names").columns
    agents = {r.agent_id for r in load_table(spark, sf001, "agents").select("agent_id").collect()}
    for name in ("agent_monthly", "agent_peer_zscore", "exception_register"):
        ids = {r.agent_id for r in spark.read.parquet(f"{out}/public/{name}").select("agent_id").distinct().collect()}
        assert ids and not ids & agents


def test_both_tables_of_tickets_come_from_one_ranking(spark, sf001, tmp_path, monkeypatch):
    calls, rank = [], C.ranked_tickets
    monkeypatch.setattr(C, "ranked_tickets", lambda tickets: calls.append(tickets) or rank(tickets))
    tables = load_tables(spark, sf001, audit.INPUTS)
    kept = audit.write_canonical(tables, str(tmp_path))
    dropped = spark.read.parquet(f"{tmp_path}/processed/dropped_copies")
    assert len(calls) == 1 and kept.count() + dropped.count() == tables["tickets"].count()


def test_only_keys_and_order_attributes_are_joined_apart_from_the_texts(spark, sf001, monkeypatch):
    seen = {}
    for name in ("attach_products", "attach_roster", "attach_customers"):
        monkeypatch.setattr(C, name, lambda rows, dim, name=name, f=getattr(C, name): seen.setdefault(name, rows.columns) and f(rows, dim))
    tables = load_tables(spark, sf001, audit.INPUTS)
    C.build_canonical(*(tables[t] for t in ("tickets", "shop_orders", "products", "customers", "agents")))
    assert "order_date" not in seen["attach_customers"]
    assert all({"customer_message", "order_date"} <= set(seen[name]) for name in ("attach_products", "attach_roster"))


def test_exports_do_not_rank_the_tickets_again(spark, sf001, tmp_path, monkeypatch):
    tables = load_tables(spark, sf001, audit.INPUTS)
    bridge = set(jobs.bridge_with_total(spark, sf001).collect())
    canon = audit.write_canonical(tables, str(tmp_path))
    monkeypatch.setattr(reconcile, "_ranked_amounts", None)
    paths = audit.write_exports(canon, tables["tickets"], str(tmp_path))
    assert set(spark.read.parquet(paths["public", "bridge_with_total"]).collect()) == bridge


def test_agent_totals_foot_to_the_monthly_figures(spark, sf001):
    totals = jobs.agent_totals(spark, sf001).agg(F.sum("refund_count"), F.sum("attended"), F.sum("refund_attended")).first()
    monthly = jobs.agent_monthly(spark, sf001).agg(F.sum("refund_count"), F.sum("resolved_ticket_count")).first()
    assert tuple(totals)[:2] == tuple(monthly)


def test_every_listed_filter_value_selects_refunds(spark, sf001):
    options = jobs.explorer_filter_options(spark, sf001).collect()
    for name in {r["filter"] for r in options}:
        values = sorted((r for r in options if r["filter"] == name), key=lambda r: r.position)
        assert [r.position for r in values] == list(range(1, len(values) + 1))
        value = values[-1].value
        assert jobs.explore_refunds(spark, sf001, **{name: [int(value) if name == "tiers" else value]}).count() > 0


def test_review_sheet_quotas_exclusions_and_blank_labels(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sheet = audit_jobs.review_sheet_build(spark, sf001, out).collect()
    stored = audit_jobs.read_review_sheet(spark, f"{out}/sheet")
    assert stored.columns[-1] == "existing_prediction"
    assert {(r.ticket_id, r.agent_notes) for r in stored.collect()} == {(r.ticket_id, r.agent_notes or "") for r in sheet}
    labels = {r.ticket_id for r in load_table(spark, sf001, "review_labels").select("ticket_id").collect()}
    ids = [r.ticket_id for r in sheet]
    assert len(ids) == len(set(ids)) and not (set(ids) & labels)
    assert all(r.human_label == "" for r in sheet)
    pool = audit_jobs._pool(jobs._canon_orders(spark, sf001), load_table(spark, sf001, "review_labels")).groupBy("stratum").count().collect()
    sizes = {r.stratum: r["count"] for r in pool}
    plan = {"confirmed": 10, "likely": 10, "ambiguous": 8, "not_confirmed": 12}
    drawn = {}
    for r in sheet:
        drawn[r.existing_prediction] = drawn.get(r.existing_prediction, 0) + 1
    assert drawn == {k: min(v, sizes.get(k, 0)) for k, v in plan.items() if min(v, sizes.get(k, 0)) > 0}
    refunds = {r.ticket_id for r in C.canonical_refunds(load_table(spark, sf001, "tickets")).select("ticket_id").collect()}
    assert set(ids) <= refunds


def test_scores_and_summaries_of_a_round_are_written(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scored = audit_jobs.review_scoring_run(spark, sf001, out)
    labels = load_table(spark, sf001, "review_labels")
    stored = spark.read.parquet(f"{out}/scored_sheet")
    assert stored.count() == scored.count() == labels.count()
    own = [c for c in labels.columns if c != "correct"]
    assert stored.select(*own).exceptAll(labels.select(*own)).count() == 0
    for name, query in (("review_summary", audit_jobs.review_summary), ("disagreements", audit_jobs.review_disagreements),
                        ("public_review_summary", audit_jobs.public_review_summary)):
        rows, want = spark.read.parquet(f"{out}/{name}"), query(spark, sf001)
        assert rows.columns == want.columns and rows.count() == want.count() > 0 == rows.exceptAll(want).count()


def test_overlap_counts_tickets_not_rows(spark):
    """Labels made up for the test; ticket a stands twice in the checked round and once in an earlier one."""
    rows = [("a", "round_2026q2"), ("a", "round_2026q2"), ("b", "round_2026q2"), ("a", "dev_2025q4")]
    columns = ("sample_group existing_prediction predicted_topic human_label human_confidence reviewer_type reviewer_topic "
               "evidence_basis reasoning").split()
    labels = spark.createDataFrame(rows, "ticket_id string, review_round string").withColumns({c: F.lit("") for c in columns})
    checks = {r.check_name: r.violations for r in review.review_sheet_checks(labels).collect()}
    assert checks["no_overlap"] == checks["ids_unique"] == 1
