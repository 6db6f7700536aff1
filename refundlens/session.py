"""Spark session settings the audit jobs are written for, and shared-folder helpers."""
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the audit's plans: adaptive execution re-plans joins
# from measured sizes and splits skewed partitions (one reseller raises a tenth
# of all tickets); timestamps stay zone-less; ANSI mode stays on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the winning copy per ticket id) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = None, app_name: str = "refundlens", conf: dict = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's checkpoint directory for this run.

    The checkpoint directory is shared storage that survives executor loss; it must be
    configured (``spark.checkpoint.dir``).  Only a session that runs on this machine
    alone may leave it out; it then gets a temporary folder.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="refundlens-"))
    return f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that a lost executor repeats nothing before it."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
