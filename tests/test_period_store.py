"""Answers from stored monthly summaries against the refunds themselves."""
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from refundlens import case_jobs
from refundlens.plans import canonical as C
from refundlens.plans import period_store
from refundlens.sources.tables import load_table


def check(answers, refunds):
    """Every span is there, exact in its count and close in the rest."""
    months = sorted({m for m, _, _ in refunds})
    assert {(r.from_month, r.to_month) for r in answers} == {(a, b) for a in months for b in months if a <= b}
    for r in answers:
        inside = [(c, a) for m, c, a in refunds if r.from_month <= m <= r.to_month]
        amounts, people = sorted(a for _, a in inside), len({c for c, _ in inside})
        assert r.refund_count == len(inside) and abs(r.customers - people) <= max(1, 0.05 * people)
        ranks = [k for k, a in enumerate(amounts) if float(a) == r.median_refund]
        middle, near = (len(amounts) - 1) / 2, max(1, 0.01 * len(amounts))
        assert ranks and ranks[0] - near <= middle <= ranks[-1] + near


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_spans_equal_the_refunds(spark, data_dir, folder):
    rows = C.canonical_refunds(load_table(spark, f"{data_dir}/{folder}", "tickets")).where("month <> 'unknown'")
    check(case_jobs.refund_period_store(spark, f"{data_dir}/{folder}").collect(), rows.select("month", "customer_id", "amount_norm").collect())


def test_one_month_is_replaced_alone(spark, tmp_path):
    store = f"{tmp_path}/store"
    rows = [(f"2025-0{1 + k % 4}", f"c{k % 700}", k % 1300 - 5) for k in range(9000)] + [("unknown", "c1", 7)]
    refunds = spark.createDataFrame(rows, "month string, customer_id string, amount int").withColumn("amount_norm", F.col("amount").cast("decimal(18,4)"))
    period_store.write_months(refunds, store)
    before = {(r.from_month, r.to_month): r for r in period_store.spans(spark, store).collect()}
    check(before.values(), rows[:-1])
    changed = refunds.where("month <> '2025-02' OR amount > 900")
    period_store.write_months(changed, store, ["2025-02"])
    after = {(r.from_month, r.to_month): r for r in period_store.spans(spark, store).collect()}
    check(after.values(), [r for r in rows[:-1] if r[0] != "2025-02" or r[2] > 900])
    assert {k for k in after if after[k] != before[k]} == {k for k in after if k[0] <= "2025-02" <= k[1]}
    period_store.write_months(changed.where("month <> '2025-04'"), store, ["2025-04"])
    assert {r.to_month for r in period_store.spans(spark, store).collect()} == {"2025-01", "2025-02", "2025-03"}
    totals = defaultdict(int)
    for month, *_ in rows:
        totals[month] += 1
    assert after["2025-03", "2025-03"].refund_count == totals["2025-03"]
