"""A learned exception classifier, trained on case decisions, as a swap-in for the keyword rules.

Inputs are the refund's own fields, the signals that the text rules read, and hashed
words of the agent's note and the customer's message; never an earlier prediction or the
rules' class.  Fitting and scoring are Spark ML stages: a distributed aggregation, then
a map over the refunds.
"""
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import text as TX
from refundlens.plans.review import clean

HOLDOUT_ROUND = "holdout_2026q1"
HOLDOUT_FROM = "2026-04-01"
CATEGORICAL = ("replacement_flag", "replacement_signal", "topic", "reason_code", "order_join")


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Each ticket's latest case decision: ticket_id, label (null if it isn't a class) and decided_at."""
    last = decisions.groupBy("ticket_id").agg(F.max(F.struct("decided_at", "decision_id", "decided_class")).alias("d"))
    label = clean("d.decided_class")
    return last.select("ticket_id", F.when(label.isin(*config.REVIEW_LABELS), label).alias("label"), F.col("d.decided_at").alias("decided_at"))


def held_out(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Tickets that no model learns from: decided since HOLDOUT_FROM, or reviewed in the holdout round."""
    late = latest_decisions(decisions).where(F.col("decided_at") >= F.lit(HOLDOUT_FROM).cast("timestamp_ntz"))
    return late.select("ticket_id").union(labels.where(F.col("review_round") == HOLDOUT_ROUND).select("ticket_id")).distinct()


def training_labels(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """ticket_id and label_text of all labelled tickets outside the holdout."""
    reviewed = labels.distinct().select("ticket_id", clean("human_label").alias("label"))
    found = latest_decisions(decisions).select("ticket_id", "label").union(reviewed).where(F.col("label").isin(*config.REVIEW_LABELS))
    return found.withColumnRenamed("label", "label_text").join(held_out(decisions, labels), "ticket_id", "left_anti")


def refund_features(refunds: DataFrame) -> DataFrame:
    """Model inputs per canonical refund with its resolved order, and what else the exception register needs of its texts."""
    topic, _ = TX.topic_parts("agent_notes", "customer_message")

    def filled(c):
        return F.when(F.trim(F.coalesce(c, F.lit(""))) == "", "blank").otherwise(F.upper(F.trim(F.col(c))))

    return refunds.select(
        "ticket_id", filled("replacement_issued").alias("replacement_flag"),
        TX.replacement_signal("agent_notes").alias("replacement_signal"), topic.alias("topic"),
        filled("refund_reason_code").alias("reason_code"), "order_join",
        TX.mentions_replacement("customer_message").alias("customer_message_mentions_replacement"),
        F.concat_ws(" ", TX.normalise("agent_notes"), TX.normalise("customer_message")).alias("text"))


def pipeline(categorical=CATEGORICAL, hash_features: int = 1 << 13, reg: float = 0.01) -> Pipeline:
    """Encoded fields, hashed words and word pairs, and a multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCols=list(categorical), outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern="\\W+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=hash_features, binary=True),
        NGram(inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=hash_features, binary=True),
        VectorAssembler(inputCols=[*[f"{c}_oh" for c in categorical], "word_counts", "pair_counts"], outputCol="features"),
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=reg, family="multinomial"),
    ])


def train_and_score(features: DataFrame, training: DataFrame, categorical=CATEGORICAL) -> DataFrame:
    """Fit on ``training`` (ticket_id, label_text) and score every refund: ticket_id, predicted_class, score."""
    # The fit passes over the training set many times; the cache spares each pass the canonical build.
    train = features.join(training, "ticket_id").persist()
    try:
        model = pipeline(categorical).fit(train)
    finally:
        train.unpersist()
    names = model.stages[-2].labels
    scored = model.transform(features.withColumn("label_text", F.lit(names[0])))
    return (IndexToString(inputCol="prediction", outputCol="predicted_class", labels=names).transform(scored)
            .select("ticket_id", "predicted_class", F.array_max(vector_to_array("probability")).alias("score")))


def holdout_agreement(predicted: DataFrame, register: DataFrame, decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: held-out tickets with a decision, and the share on which the model and the rules agree with it."""
    decided = latest_decisions(decisions).where("label IS NOT NULL").join(held_out(decisions, labels), "ticket_id", "left_semi")
    rules = register.select("ticket_id", F.col("exception_class").alias("rule"))
    return (decided.join(predicted, "ticket_id").join(rules, "ticket_id", "left")
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("model"),
                 F.avg((F.coalesce("rule", F.lit("not_confirmed")) == F.col("label")).cast("double")).alias("rules")))
