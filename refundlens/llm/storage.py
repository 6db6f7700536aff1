"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later stages read the
table again instead of repeating the work before it.  Its size is known, so Spark
can choose between a broadcast and a shuffle join from fact, and it carries no
partitioning, so adaptive execution can split a hot key in any join that follows.
"""
import tempfile

from pyspark.sql import DataFrame, SparkSession

from refundlens.session import shared_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``.

    Only a session that runs on this machine alone may leave the setting out; it
    then gets a temporary folder.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="refundlens-"))
    return shared_dir(spark, purpose)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
