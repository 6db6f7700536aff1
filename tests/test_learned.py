"""The learned classifier on held-out tickets: never trained on them, and no worse than the rules minus 0.05."""
from pyspark.sql import functions as F

from refundlens import audit_jobs, jobs
from refundlens.plans import learned
from refundlens.sources.tables import load_tables


def test_holdout_agreement(spark, sf001, tmp_path):
    t = load_tables(spark, sf001, ["case_decisions", "review_labels"])
    decisions, labels = t["case_decisions"], t["review_labels"]
    pred = audit_jobs.learned_exception_classifier(spark, sf001, str(tmp_path / "out"))
    assert pred.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert pred.count() == pred.select("ticket_id").distinct().count()
    row = learned.holdout_agreement(pred, jobs._register(spark, sf001, rank=False), decisions, labels).first()
    assert row["tickets"] > 100 and row["model"] >= row["rules"] - 0.05
    assert spark.read.json(str(tmp_path / "out/holdout_agreement")).select(*row.asDict()).first() == row
    held_out = learned.held_out(decisions, labels)
    assert learned.training_labels(decisions, labels).join(held_out, "ticket_id", "left_semi").count() == 0


def test_the_rules_read_the_texts_once(spark, data_dir, tmp_path, monkeypatch, capsys):
    """The model is left out: what it would be given comes from a written table, without a search in texts."""
    def without_model(features, training):
        features.explain()
        return features.select("ticket_id", F.lit("likely").alias("predicted_class"), F.lit(0.5).alias("score"))
    monkeypatch.setattr(learned, "train_and_score", without_model)
    audit_jobs.learned_exception_classifier(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    plan = capsys.readouterr().out
    assert "refund-features" in plan and "RLIKE" not in plan and "Join" not in plan
