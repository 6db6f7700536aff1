"""Plan checks on the batch queries: no Python in the row path, no cartesian products, pruned scans."""
import contextlib
import io

import pytest

from refundlens import audit_jobs, jobs

BATCH = {
    "bridge_with_total": jobs.bridge_with_total,
    "reconciliation_ledger": jobs.reconciliation_ledger,
    "build_canonical_tickets": audit_jobs.build_canonical_tickets,
    "join_orders_asof": jobs.join_orders_asof,
    "exception_register": jobs.exception_register,
    "classify_tickets": jobs.classify_tickets,
    "agent_monthly": jobs.agent_monthly,
    "sibling_tickets": jobs.sibling_tickets,
    "duplicate_field_diff": jobs.duplicate_field_diff,
    "redact_text": audit_jobs.redact_text,
    "stratified_sample": audit_jobs.stratified_sample,
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_text(BATCH[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_bridge_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(jobs.bridge_with_total(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("customer_message" not in s and "agent_notes" not in s for s in scan)


def test_dedupe_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.normalise_money(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [jobs.exception_register, jobs.business_case, jobs.exception_register_by_order, audit_jobs.stratified_sample,
                                   jobs.reconciliation_ledger, jobs.board_kpis, audit_jobs.redact_text])
def test_reports_with_several_passes_do_not_reread_the_export(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert "tickets.parquet" not in plan and "shop_orders.parquet" not in plan
