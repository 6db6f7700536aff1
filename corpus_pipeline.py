"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept, as a written table, so a lost executor
costs at most one stage.  Every stage but the last returns the columns of the documents;
the last one adds ``copy``, which numbers the repetitions of a document in the mix.
"""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.decontaminate import drop_leaks
from refundlens.llm.exact_copies import drop_exact_copies
from refundlens.llm.mixing import mix_sources
from refundlens.llm.near_copies import drop_near_copies
from refundlens.llm.quality import ACCEPTED, fit_quality, score_quality, usable_labels
from refundlens.llm.storage import written
from refundlens.sources.tables import load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    model = fit_quality(docs, usable_labels(load_table(spark, tables_dir, "labels")))
    scored = score_quality(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text"), model)
    return scored.filter(F.col("score") >= ACCEPTED).select("doc.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_leaks(docs, load_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the training mix takes them."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_exact_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
