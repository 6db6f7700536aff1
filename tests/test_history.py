"""Refund totals over time, orders with exceptions and a whole review round, against plain Python."""
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from refundlens import audit_jobs, jobs
from refundlens.plans import canonical as C
from refundlens.plans import history
from refundlens.plans import review as RV
from refundlens.sources.tables import load_table


def test_restatement_equals_a_full_rebuild_of_every_month(spark, sf001):
    tickets = load_table(spark, sf001, "tickets")
    got = {(r.as_of_month, r.quarter): r for r in jobs.refund_restatement(spark, sf001).collect()}
    rows = C.typed_tickets(tickets).select("ticket_id", "source_system", "export_seq", "quarter", "amount_norm",
                                           F.date_format("exported_at", "yyyy-MM").alias("month")).collect()
    seen, before = set(), defaultdict(lambda: (0, Decimal(0)))
    for month in sorted({r.month for r in rows}):
        best = {}
        for r in rows:
            rank = (["helpdesk", "legacy_fd"].index(r.source_system), r.export_seq)
            if r.month <= month and (r.ticket_id not in best or rank < best[r.ticket_id][0]):
                best[r.ticket_id] = (rank, r)
        now = defaultdict(lambda: (0, Decimal(0)))
        for _, r in best.values():
            if r.amount_norm is not None:
                now[r.quarter] = (now[r.quarter][0] + 1, now[r.quarter][1] + r.amount_norm)
        seen |= set(now)
        for q in seen:
            r = got.pop((month, q))
            assert (r.refund_count, r.refund_value) == now[q]
            assert (r.count_change, r.value_change) == (now[q][0] - before[q][0], now[q][1] - before[q][1])
        before = now
    assert not got


def test_growth_effects(spark):
    rows = [("2025Q1", 10), ("2025Q1", None), ("2025Q2", 30), ("2025Q2", 20), ("2025Q4", None), ("2026Q1", 5), ("unknown", 9)]
    canon = spark.createDataFrame([(q, a, True) for q, a in rows], "quarter string, amount int, is_attended boolean")
    got = {r.quarter: r for r in history.refund_growth_drivers(canon.withColumn("amount_norm", F.col("amount").cast("decimal(18,4)"))).collect()}
    assert set(got) == {"2025Q1", "2025Q2", "2025Q4", "2026Q1"}
    second = got["2025Q2"]
    assert (second.value_change, second.volume_effect, second.rate_effect, second.average_effect) == (40, 0, 10, 30)
    assert got["2025Q1"].value_change is None and got["2025Q4"].value_change is None
    assert got["2026Q1"].value_change == 5 and got["2026Q1"].average_effect is None


def test_orders_with_exceptions_hold_the_whole_register(spark, sf001):
    register = {r.ticket_id: r.exception_class for r in jobs.exception_register(spark, sf001).collect()}
    orders = jobs.exception_register_by_order(spark, sf001).collect()
    tickets = [t for o in orders for t in o.tickets]
    assert len({t.ticket_id for t in tickets}) == len(tickets)
    assert {t.ticket_id: t.exception_class for t in tickets if t.exception_class} == register
    assert sum(o.exceptions for o in orders) == len(register)
    for o in orders:
        assert [t.ticket_id for t in o.tickets] == sorted(t.ticket_id for t in o.tickets) and o.lead_ticket_id == o.tickets[0].ticket_id


def test_a_review_round_from_sheet_to_summary(spark, sf001, tmp_path):
    scored = audit_jobs.review_round_run(spark, sf001, str(tmp_path)).collect()
    assert scored and {r.review_round for r in scored} == {audit_jobs.NEXT_ROUND}
    summary = spark.read.parquet(f"{tmp_path}/review_summary").first()
    assert (summary.total_rows, summary.valid) == (len(scored), sum(r.valid for r in scored))
    wrong = spark.read.parquet(f"{tmp_path}/disagreements")
    assert wrong.count() == sum(r.correct == "No" for r in scored) and "agent_notes" not in wrong.columns
    assert "ticket_id" not in spark.read.parquet(f"{tmp_path}/public_review_summary").columns


def test_sheet_texts_come_back_unchanged(spark, tmp_path):
    # Notes made up for this test.
    notes = ['said "no", then\n"yes"', " spaces ", "a,b;c\\", 'ends with \\"', "line\r\nbreak", "", '"']
    sheet = spark.createDataFrame([(str(i), n) for i, n in enumerate(notes)], "ticket_id string, agent_notes string")
    audit_jobs.write_review_sheet(sheet, f"{tmp_path}/sheet")
    assert [r.agent_notes for r in audit_jobs.read_review_sheet(spark, f"{tmp_path}/sheet").orderBy("ticket_id").collect()] == notes


def test_sheets_take_the_latest_decision(spark):
    sheet = spark.createDataFrame([("a", ""), ("b", ""), ("c", "")], "ticket_id string, human_label string")
    decisions = spark.createDataFrame([("a", 1, "2026-01-01", "likely"), ("a", 2, "2026-01-01", " Confirmed"), ("b", 3, "2026-01-01", "likely"),
                                       ("b", 4, "2026-02-01", None)], "ticket_id string, decision_id long, decided_at string, decided_class string")
    assert {r.ticket_id: r.human_label for r in RV.fill_sheet(sheet, decisions).collect()} == {"a": " Confirmed", "b": "", "c": ""}
