"""Streaming canonical tickets: keep the winning copy per ticket id as exports arrive.

Copies of a ticket can arrive in any order and in different micro-batches; a
later copy may beat the current winner (a helpdesk copy arriving after its
legacy twin) or lose to it (a late re-export).  A streaming aggregation keeps
the few facts of each ticket's copies in the state store (checkpointed,
partitioned by key across executors).  From these, each micro-batch gives the
*changes*: a retraction of the old winner's contribution and an insertion of
the new one.

Downstream sinks apply those changes idempotently in ``foreachBatch``: each
micro-batch writes a new version folder named by its batch id, derived from
the previous version, so a batch replayed after a restart overwrites its own
output and nothing is counted twice.

Alerts concern few tickets, so they need no state for every ticket: each micro-batch
stores the narrow facts of its copies, and only tickets with an alert copy among them
are ranked against the copies stored before.
"""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.functions import parsing as P
from refundlens.functions import text as TX
from refundlens.sources.tables import read_if_present

# The facts of a copy that decide which one wins come first, as copies are compared field by field.
COPY_FIELDS = ("priority", "export_seq", "arrived", "quarter", "refund", "amount")
# What a stream of exports must carry for them.
EXPORT_COLUMNS = ("ticket_id", "source_system", "export_seq", "created_at", "refund_amount_inr", "replacement_issued", "agent_notes")


def copy_facts(raw: DataFrame) -> DataFrame:
    """The per-copy facts the winner logic needs (narrow; no free text leaves this step)."""
    amount = P.rupees(P.plain_number("refund_amount_inr"))
    return raw.select(
        "ticket_id", "export_seq",
        P.source_priority().cast("int").alias("priority"),
        P.quarter_of(P.minute_timestamp("created_at")).alias("quarter"),
        amount.isNotNull().cast("int").alias("refund"),
        amount.cast("string").alias("amount"))


def winner_changes(stream: DataFrame) -> DataFrame:
    """Streaming DataFrame of (retract, insert) changes of the winning copy per ticket id.

    ``arrived`` is the time of the micro-batch, the same for all its rows.  A ticket is
    only looked at when copies arrive, so its latest ``arrived`` marks the new ones.
    """
    copies = (copy_facts(stream).withColumn("arrived", F.current_timestamp())
              .groupBy("ticket_id").agg(F.collect_set(F.struct(*COPY_FIELDS)).alias("copies"))
              .withColumn("now", F.array_max("copies.arrived")))
    won = copies.select("ticket_id", "now", F.array_min("copies").alias("new"),
                        F.array_min(F.filter("copies", lambda c: c.arrived < F.col("now"))).alias("old"))
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("copy")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("copy")))
    return (won.where("new.arrived = now").select("ticket_id", F.explode(both).alias("change")).where("change.copy IS NOT NULL")
            .select("ticket_id", "change.sign", "change.copy.*").drop("priority", "arrived"))


TOTAL_TYPE = "decimal(24,4)"
TOTALS_SCHEMA = f"quarter string, refund_count long, refund_value {TOTAL_TYPE}"


def _versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All committed versions of a small versioned table (partition column ``v``)."""
    return read_if_present(spark, table_dir, TOTALS_SCHEMA + ", v long")


def latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The newest version of the running totals, rounded to two decimals."""
    return stored_totals(spark, totals_dir).withColumn("refund_value", F.col("refund_value").cast("decimal(20,2)"))


def stored_totals(spark: SparkSession, totals_dir: str, before: int = None) -> DataFrame:
    """The newest version of the unrounded totals (below ``before`` when given)."""
    hist = _versions(spark, totals_dir)
    if before is not None:
        hist = hist.where(F.col("v") < before)
    last = hist.agg(F.max("v").alias("v"))
    return hist.join(last, "v", "left_semi").drop("v")


def apply_totals(changes: DataFrame, batch_id: int, totals_dir: str) -> None:
    """Fold one micro-batch of changes into the per-quarter running totals (new version per batch)."""
    spark = changes.sparkSession
    base = stored_totals(spark, totals_dir, before=batch_id)
    delta = (changes.where("refund = 1")
             .groupBy("quarter")
             .agg(F.sum("sign").cast("long").alias("refund_count"),
                  F.sum(F.col("sign") * F.col("amount").cast(P.NORM_TYPE)).cast(TOTAL_TYPE).alias("refund_value")))
    new = (base.unionByName(delta).groupBy("quarter")
           .agg(F.sum("refund_count").cast("long").alias("refund_count"),
                F.sum("refund_value").cast(TOTAL_TYPE).alias("refund_value"))
           .where("refund_count <> 0 OR refund_value <> 0"))
    new.coalesce(1).write.mode("overwrite").parquet(f"{totals_dir.rstrip('/')}/v={batch_id}")


ALERT_LOG_SCHEMA = "ticket_id string, batch_id long, sign int, amount string, source_system string, alert int"
ALERT_COPY_SCHEMA = "ticket_id string, priority int, export_seq long, alert struct<amount: string, source_system: string>, v long"


def alert_facts(raw: DataFrame) -> DataFrame:
    """Per copy its place among the ticket's copies, and the alert that it raises if it wins.

    The note is read in a CASE branch: joined by AND, Spark would normalise it for every copy.
    """
    amount = P.rupees(P.plain_number("refund_amount_inr"))
    both = F.when(amount.isNotNull() & (F.col("replacement_issued") == "Y"), TX.replacement_signal("agent_notes") != "declined_or_not_given")
    return raw.select("ticket_id", P.source_priority().cast("int").alias("priority"), "export_seq",
                      F.when(both, F.struct(amount.cast("string").alias("amount"), "source_system")).alias("alert"))


def append_alerts(rows: DataFrame, batch_id: int, log_dir: str, copies_dir: str) -> None:
    """Append the micro-batch's alert insertions and withdrawals to the correction log.

    Log and stored copies are partitioned by batch id.  A replayed batch overwrites its own
    partitions and reads only earlier ones, so the log holds each change once.
    """
    spark = rows.sparkSession
    alert_facts(rows).write.mode("overwrite").parquet(f"{copies_dir}/v={batch_id}")
    copies = spark.read.schema(ALERT_COPY_SCHEMA).parquet(copies_dir).where(F.col("v") <= batch_id)
    touched = (copies.where(F.col("v") == batch_id).select("ticket_id")
               .join(copies.where("alert IS NOT NULL").select("ticket_id").distinct(), "ticket_id", "left_semi").distinct())
    won = (copies.join(touched, "ticket_id", "left_semi").groupBy("ticket_id")
           .agg(F.min(F.struct("priority", "export_seq", "v", "alert")).alias("copy")).select("ticket_id", F.col("copy.alert").alias("new")))
    said = standing(read_if_present(spark, log_dir, ALERT_LOG_SCHEMA).where(F.col("batch_id") < batch_id))
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("alert")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("alert")))
    changes = (won.join(said.select("ticket_id", F.col("last").alias("old")), "ticket_id", "left").where("NOT old <=> new")
               .select("ticket_id", F.explode(both).alias("change")).where("change.alert IS NOT NULL"))
    (changes.select("ticket_id", F.lit(batch_id).cast("long").alias("batch_id"), "change.sign", "change.alert.*", F.lit(1).alias("alert"))
     .write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}"))


def standing(log: DataFrame) -> DataFrame:
    """What the log says last (amount and source) about each ticket with more insertions than withdrawals."""
    latest = log.groupBy("ticket_id").agg(
        F.sum("sign").alias("net"), F.max_by(F.struct("amount", "source_system"), F.struct("batch_id", "sign")).alias("last"))
    return latest.where("net > 0").drop("net")


def current_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Alerts standing after all corrections: insertions minus withdrawals per ticket."""
    return standing(spark.read.schema(ALERT_LOG_SCHEMA).parquet(log_dir)).select(
        "ticket_id", F.col("last.amount").cast(P.NORM_TYPE).alias("amount"), F.col("last.source_system").alias("source_system"))


def run_canonical_stream(spark: SparkSession, source_dir: str, schema, work_dir: str,
                         files_per_trigger: int = 4, totals: bool = True, alerts: bool = True) -> dict:
    """Process every file in ``source_dir`` (available-now trigger) into the running
    totals and the alert log under ``work_dir``; each restarts from its own checkpoint."""
    work = work_dir.rstrip("/")

    def run(rows: DataFrame, sink, checkpoint: str) -> None:
        (rows.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{work}/{checkpoint}")
         .trigger(availableNow=True).start().awaitTermination())

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    if totals:
        run(winner_changes(stream), lambda batch, n: apply_totals(batch, n, f"{work}/totals"), "checkpoint")
    if alerts:
        run(stream, lambda batch, n: append_alerts(batch, n, f"{work}/alerts", f"{work}/alert-copies"), "alerts-checkpoint")
    return {"totals": f"{work}/totals", "alerts": f"{work}/alerts"}
