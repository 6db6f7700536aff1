"""Queries whose result is a tolerance or a law rather than fixed rows."""
from pyspark.sql import functions as F

from refundlens import jobs
from refundlens.plans import canonical as C
from refundlens.sources.tables import load_table


def test_approx_median_is_an_amount_near_the_middle(spark, sf001):
    got = {r.refund_reason_code: (r.refund_count, r.approx_median) for r in jobs.approx_reason_median(spark, sf001).collect()}
    refunds = C.canonical_refunds(load_table(spark, sf001, "tickets")).where(F.col("refund_reason_code").isNotNull())
    amounts = {}
    for r in refunds.select("refund_reason_code", F.col("amount_norm").cast("double").alias("a")).collect():
        amounts.setdefault(r.refund_reason_code, []).append(r.a)
    assert set(got) == set(amounts)
    for code, values in amounts.items():
        values.sort()
        n, med = got[code]
        assert n == len(values)
        assert med in values
        middle = (len(values) + 1) / 2
        tolerance = max(1, 0.01 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == med]
        assert any(abs(rank - middle) <= tolerance + 0.5 for rank in ranks)


def test_bridges_close_and_agree(spark, odd_dir):
    bridge = {r.quarter: r for r in jobs.bridge_with_total(spark, odd_dir).collect()}
    scale_first = {r.quarter: r for r in jobs.bridge_scale_first(spark, odd_dir).collect()}
    assert set(bridge) == set(scale_first)
    for q, r in bridge.items():
        assert r.bridge_check_inr == 0
        s = scale_first[q]
        assert s.raw_value + s.scaling_value + s.duplicates_value == s.canonical_value == r.canonical_inr


def test_reports_foot_to_the_canonical_total(spark, odd_dir):
    total = jobs.quarterly_refunds(spark, odd_dir).agg(F.sum("refund_value")).first()[0]
    monthly = jobs.monthly_refunds(spark, odd_dir).agg(F.sum("refund_value")).first()[0]
    waterfall = {r.step: r.refund_value for r in jobs.total_waterfall(spark, odd_dir).collect()}
    assert total == monthly == waterfall[5]
    assert waterfall[1] + waterfall[2] == waterfall[3] and waterfall[3] + waterfall[4] == waterfall[5]
