"""Merge newly arrived export rows into a stored canonical ticket table.

Export files arrive as a file stream; each micro-batch is merged in
``foreachBatch``:

* the rows are written once, as they came, under version ``v = micro-batch id``.
  No stored row is written again, however many ticket ids a later micro-batch touches;
* the new rows and the stored rows of the same ticket ids are ranked by their keys
  alone (helpdesk first, then the lowest export sequence) - the same rule as the
  one-shot build, so the end state equals a full rebuild whatever the arrival order;
* rows that lose, new ones and former winners, are listed in an audit table.  A row
  is a mere repeat if that very row (export batch and sequence number) came in an
  earlier micro-batch.  An export batch may therefore span any number of
  micro-batches, and may arrive twice;
* the names of the export batches go to the ledger last.

Every write of micro-batch ``n`` reads only versions up to ``n``, so a replay
after a crash rewrites the same folders, and a restart skips committed
micro-batches through the streaming checkpoint.  Readers take the versions that
the ledger lists; the canonical table is every stored row that has not lost.
"""
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.plans import canonical as C
from refundlens.sources.tables import read_if_present

ROW_KEY = ["ticket_id", "export_batch", "export_seq"]
LOST_SCHEMA = "v long, row long, repeated boolean, since long"


def merge_batch(rows: DataFrame, batch_id: int, store_dir: str, schema: str) -> None:
    """Merge one micro-batch of raw export rows into the versioned store."""
    spark, base = rows.sparkSession, store_dir.rstrip("/")
    rows.withColumn("row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{base}/rows/v={batch_id}")
    keys = _rows(spark, base, schema, batch_id).select(*ROW_KEY, "source_system", "v", "row")
    new = keys.where(F.col("v") == batch_id)
    past = keys.where(F.col("v") < batch_id).join(new.select("ticket_id").distinct(), "ticket_id", "left_semi")
    _lost(past.unionByName(new), batch_id).write.mode("overwrite").parquet(f"{base}/lost/since={batch_id}")
    new.select("export_batch").distinct().write.mode("overwrite").parquet(f"{base}/ledger/v={batch_id}")


def _lost(keys: DataFrame, batch_id: int) -> DataFrame:
    """The rows that lose with this version: new ones behind their ticket's winner, and winners until now."""
    order = [*C.copy_order(), F.col("v"), F.col("row")]
    is_new = F.col("v") == batch_id
    ranked = keys.withColumns({
        "place": F.row_number().over(Window.partitionBy("ticket_id").orderBy(*order)),
        "place_among_peers": F.row_number().over(Window.partitionBy("ticket_id", is_new).orderBy(*order)),
        "first_v": F.min("v").over(Window.partitionBy(*ROW_KEY)),
    })
    return (ranked.where((F.col("place") > 1) & (is_new | (F.col("place_among_peers") == 1)))
            .select("v", "row", (F.col("first_v") < F.col("v")).alias("repeated")))


def _rows(spark: SparkSession, base: str, schema: str, last: int) -> DataFrame:
    """Every row as it came, up to version ``last``."""
    return read_if_present(spark, f"{base}/rows", schema + ", row long, v long").where(F.col("v") <= last)


def _committed(spark: SparkSession, store_dir: str, schema: str):
    """The stored rows and the list of those that lost, up to the ledger's last version."""
    base = store_dir.rstrip("/")
    last = read_if_present(spark, f"{base}/ledger", "export_batch string, v long").agg(F.coalesce(F.max("v"), F.lit(-1))).first()[0]
    return _rows(spark, base, schema, last), read_if_present(spark, f"{base}/lost", LOST_SCHEMA).where(F.col("since") <= last)


def stored_table(spark: SparkSession, store_dir: str, schema: str) -> DataFrame:
    """The current canonical table: the rows that have not lost."""
    rows, lost = _committed(spark, store_dir, schema)
    return rows.join(lost, ["v", "row"], "left_anti").drop("v", "row")


def dropped_table(spark: SparkSession, store_dir: str, schema: str) -> DataFrame:
    """Every copy that lost, once."""
    rows, lost = _committed(spark, store_dir, schema)
    return rows.join(lost.where("NOT repeated"), ["v", "row"], "left_semi").drop("v", "row")


def run_incremental_merge(spark: SparkSession, source_dir: str, schema, store_dir: str,
                          files_per_trigger: int = 8) -> DataFrame:
    """Merge every export file under ``source_dir`` into the store; returns the stored table."""
    base = store_dir.rstrip("/")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    q = (stream.writeStream
         .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, base, ddl))
         .option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return stored_table(spark, base, ddl)
