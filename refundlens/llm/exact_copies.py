"""Exact de-duplication by recipes of content-defined chunks.

A text is cut where its own content says so: at the first sentence or line end
after ``CHUNK_MIN`` characters.  Equal passages therefore give equal chunks in any
document.  Each chunk gets a 64-bit identifier, and the dictionary of distinct
chunks verifies that no identifier stands for two texts.  A document is then its
ordered identifier list, about one percent of its length; only these lists are
compared and moved between machines.
"""
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.storage import written
from refundlens.sources.tables import load_tables

CHUNK_MIN = 1024
CHUNK_MAX = 8192


def chunks(text, least: int = CHUNK_MIN, most: int = CHUNK_MAX):
    """The text cut into an array of consecutive pieces; an empty text has none."""
    pattern = rf"(?s).{{{least},{most - 1}}}?[.!?\n]|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_sha256 and ``parts``, the identifier and check value of every chunk in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks(text), lambda c: F.struct(
            F.xxhash64(c).alias("id"), F.xxhash64(F.sha2(c, 256)).alias("check"))).alias("parts"))


def ambiguous_identifiers(parts: DataFrame) -> DataFrame:
    """Identifiers that more than one distinct chunk carries, from the dictionary of all chunks."""
    return (parts.select(F.explode("parts").alias("part")).select("part.id", "part.check")
            .groupBy("id").agg(F.min("check").alias("low"), F.max("check").alias("high"))
            .filter("low <> high").select("id"))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Every document with the copy of its text that stays.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size, kept
    and text_sha256, one row per row of ``docs``.  A null text counts as empty; other
    columns are ignored.  Rows that repeat a doc_id are one document and stay or go
    together.  A null doc_id stays only if no equal text has an id.  An empty table
    gives an empty result.
    """
    table = written(recipes(docs), "recipes")
    ambiguous = written(ambiguous_identifiers(table), "ambiguous-chunks")
    # A document with an ambiguous identifier is compared by its digest too.
    unsure = (table.select("doc_id", F.explode("parts.id").alias("id"))
              .join(ambiguous, "id", "left_semi").select("doc_id").distinct().withColumn("unsure", F.lit(True)))
    lists = (table.join(unsure, "doc_id", "left")
             .select("doc_id", "text_sha256", F.col("parts.id").alias("recipe"),
                     F.when(F.col("unsure"), F.col("text_sha256")).otherwise("").alias("proof")))
    groups = written(lists.groupBy("recipe", "proof")
                     .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .filter("group_size > 1"), "copy-groups")
    found = lists.join(groups, ["recipe", "proof"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies; all columns stay as they are.

    Rows without a doc_id can't be told apart and all stay.
    """
    dropped = written(find_exact_copies(docs).filter("not kept").select("doc_id"), "dropped-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_exact_copies(load_tables(spark, tables_dir, ["documents"])["documents"])


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
