"""Links between the helpdesks, judged by the ids that both know, and the match model on made-up agreement counts."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from refundlens import case_jobs
from refundlens.plans import linkage
from refundlens.sources.tables import load_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_ids_are_linked_to_themselves(spark, data_dir, tmp_path, folder):
    links = case_jobs.cross_system_case_links(spark, f"{data_dir}/{folder}", str(tmp_path / "out"))
    quality = spark.read.json(str(tmp_path / "out/quality")).first()
    assert quality.ids > 1000 and quality.linked_to_themselves >= 0.97 and quality.right_links >= 0.97
    rows = links.collect()
    assert len({r.legacy_ticket_id for r in rows}) == len({r.helpdesk_ticket_id for r in rows}) == len(rows)
    assert all(0.5 <= r.match_probability <= 1 and r.same_id == (r.legacy_ticket_id == r.helpdesk_ticket_id) for r in rows)
    assert all(r.overcount_inr == 0 for r in rows if r.same_id) and any(r.overcount_inr > 0 for r in rows)


def test_renamed_ids_change_no_link(spark, data_dir):
    tickets = load_table(spark, f"{data_dir}/sf0.001", "tickets")
    renamed = tickets.withColumn("ticket_id", F.reverse(F.hex("ticket_id")))

    def links(table):
        return {(r.legacy_ticket_id, r.helpdesk_ticket_id) for r in linkage.case_links(table).collect()}

    assert {tuple(i.encode().hex().upper()[::-1] for i in pair) for pair in links(tickets)} == links(renamed) != set()
    assert linkage.case_links(tickets.where("source_system = 'helpdesk'")).count() == 0


def test_the_model_separates_matches_from_chance_pairs():
    rng = np.random.default_rng(1)
    truth = rng.random(5000) < 0.6
    agree = (rng.random((5000, 5)) < np.where(truth[:, None], 0.93, 0.15)).astype(int)
    agree[rng.random((5000, 5)) < 0.1] = -1
    patterns, which, counts = np.unique(agree, axis=0, return_inverse=True, return_counts=True)
    sure = linkage.match_probabilities(patterns, counts.astype(float))[which.ravel()]
    assert ((sure > 0.5) == truth).mean() > 0.97 and abs(sure.mean() - 0.6) < 0.03
