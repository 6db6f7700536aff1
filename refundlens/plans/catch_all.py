"""The ordinary reason behind catch-all refunds, learned from refunds that were coded properly."""
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import text as TX
from refundlens.plans.learned import train_and_score

LEARNED_UNTIL = "2026-04-01"
ORDINARY_CODES = tuple(c for c in config.REASON_CODES if c != config.CATCH_ALL_CODE)
FIELDS = ("replacement_flag", "replacement_signal", "topic", "team")


def ticket_features(refunds: DataFrame) -> DataFrame:
    """The ticket's own fields and texts; never its reason code."""
    topic, _ = TX.topic_parts("agent_notes", "customer_message")

    def filled(c):
        value = F.lower(F.trim(c))
        return F.when(value != "", value).otherwise(F.lit("blank"))

    return refunds.select(
        "ticket_id", filled("replacement_issued").alias("replacement_flag"),
        TX.replacement_signal("agent_notes").alias("replacement_signal"), topic.alias("topic"),
        filled("assigned_team").alias("team"),
        F.concat_ws(" ", TX.normalise("agent_notes"), TX.normalise("customer_message")).alias("text"))


def catch_all_reasons(refunds: DataFrame, until: str = LEARNED_UNTIL) -> DataFrame:
    """The likeliest ordinary code of each catch-all refund, and of properly coded refunds since ``until``.

    The latter are the holdout: the model learns from earlier refunds only.
    """
    code, start = F.col("refund_reason_code"), F.lit(until).cast("date")
    ordinary = code.isin(*ORDINARY_CODES)
    training = refunds.where(ordinary & (F.col("created_date") < start)).select("ticket_id", code.alias("label_text"))
    part = F.when(code == config.CATCH_ALL_CODE, F.lit("catch_all")).when(ordinary & (F.col("created_date") >= start), F.lit("holdout"))
    asked = refunds.withColumn("part", part).where("part IS NOT NULL").select("ticket_id", "part")
    return (train_and_score(ticket_features(refunds), training, FIELDS).join(asked, "ticket_id")
            .select("ticket_id", "part", F.col("predicted_class").alias("predicted_reason"), "score"))


def agreement_by_code(predicted: DataFrame, refunds: DataFrame) -> DataFrame:
    """Holdout refunds per recorded code, and the share predicted as recorded."""
    right = F.avg((F.col("predicted_reason") == F.col("refund_reason_code")).cast("double"))
    return (predicted.where("part = 'holdout'").join(refunds.select("ticket_id", "refund_reason_code"), "ticket_id")
            .groupBy("refund_reason_code").agg(F.count(F.lit(1)).alias("refunds"), right.alias("agreement")))


def catch_all_value(predicted: DataFrame, refunds: DataFrame) -> DataFrame:
    """Catch-all refunds and their value per predicted reason."""
    return (predicted.where("part = 'catch_all'").join(refunds.select("ticket_id", "amount_norm"), "ticket_id")
            .groupBy("predicted_reason").agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount_norm").cast("decimal(22,4)").alias("refund_value")))
