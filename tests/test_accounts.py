"""Groups of linked members on long chains and shared keys, and reasons learned for catch-all refunds."""
import numpy as np
from pyspark.sql import functions as F

from refundlens import case_jobs
from refundlens.operators.components import connected
from refundlens.plans import catch_all
from refundlens.plans.canonical import canonical_refunds
from refundlens.sources.tables import load_table


def test_groups_of_chains_stars_and_loners(spark):
    order = np.random.default_rng(4).permutation(60).tolist()
    links = [(f"m{order[k]:03d}", f"k{k + d}") for k in range(60) for d in (0, 1)]  # a chain in random order
    links += [(f"s{k:03d}", "hub") for k in range(40)] + [("alone", "own"), (None, "hub"), ("x", None), ("s001", "hub")]
    got = {r.who: r.lowest for r in connected(spark.createDataFrame(links, "who string, key string"), "who", "key").collect()}
    assert got == {f"m{k:03d}": "m000" for k in range(60)} | {f"s{k:03d}": "s000" for k in range(40)}


def test_reasons_agree_with_properly_coded_refunds(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    rows = case_jobs.catch_all_reasons(spark, root, str(tmp_path / "out")).collect()
    assert {r.part for r in rows} == {"catch_all", "holdout"} and {r.predicted_reason for r in rows} <= set(catch_all.ORDINARY_CODES)
    assert all(0 <= r.score <= 1 for r in rows) and len({r.ticket_id for r in rows}) == len(rows)
    codes = spark.read.json(str(tmp_path / "out/holdout_agreement")).collect()
    assert sum(r.refunds for r in codes) == sum(r.part == "holdout" for r in rows)
    assert sum(r.refunds * r.agreement for r in codes) >= 0.9 * sum(r.refunds for r in codes)
    value = spark.read.json(str(tmp_path / "out/value_by_reason")).agg(F.sum("refunds")).first()[0]
    assert value == sum(r.part == "catch_all" for r in rows)
    assert value == canonical_refunds(load_table(spark, root, "tickets")).where("refund_reason_code = 'GW-OTHER'").count()
