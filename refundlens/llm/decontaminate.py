"""Benchmark passages in documents, also with other numbers, names and units.

Texts become templates: a number, a unit after a number, and a capitalised word inside
a sentence turn into typed slots.  Windows of five template words are joined by hash.
On each alignment of a document with a benchmark item, a value of the item must always
stand for the same value of the document; otherwise the match is a coincidence of form.
"""
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.llm.known import known, signed
from refundlens.llm.storage import written
from refundlens.llm.words import batches_of, windows, words
from refundlens.sources.tables import load_tables

WINDOW = 5
LITERALS = 3
COVERED = 0.5
# So many windows of an item in a row are a leak, however long the item is.
QUOTED = 50
# Units that may follow a number.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes ounce ounces pound pounds lb lbs
ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years dollar dollars euro euros cent cents rupee rupees percent degrees mph kmh watts volts""".split()
NUMBER, UNIT, NAME = 1, 2, 3


def templates(texts):
    """Template words of all texts: hash, index of the text, slot type (0: a literal word) and original value.

    Neighbouring words that fill slots of one type are one slot, such as "3.5" or a full name.
    """
    found = words(texts)
    slot = np.where(found.digit, NUMBER, np.where(found.capital & ~found.upper & ~found.opens, NAME, 0))
    same = np.concatenate([[False], found.text[1:] == found.text[:-1]])[:len(slot)]
    before = np.concatenate([[0], slot[:-1]])[:len(slot)]
    slot = np.where(same & (before == NUMBER) & np.isin(found.hash, words([" ".join(UNITS)]).hash), UNIT, slot)
    first = np.flatnonzero(~(same & (slot == before) & (slot > 0)))
    value = np.add.reduceat(found.hash, first) if len(first) else found.hash
    return np.where(slot[first] > 0, slot[first].astype(np.uint64), value), found.text[first], slot[first], value


def template_windows(ids, texts, keep) -> pd.DataFrame:
    """Rows (id, hash, place, slots) for the windows that ``keep`` selects from their hashes, texts and literal counts."""
    word, text, slot, value = templates(texts)
    hashes, start = windows(word, text, WINDOW)
    within = np.minimum(start[:, None] + np.arange(WINDOW), max(len(word) - 1, 0))
    belongs = text[within] == text[start][:, None] if len(word) else within.astype(bool)
    filled = belongs & (slot[within] > 0) if len(word) else belongs
    stay = keep(hashes, text[start], (belongs & ~filled).sum(axis=1))
    start, within, filled = start[stay], within[stay], filled[stay]
    begin = np.searchsorted(text, text[start])
    return pd.DataFrame({"id": np.asarray(ids)[text[start]], "hash": signed(hashes[stay]), "place": start - begin,
                         "slots": pd.Series(list(np.where(filled, signed(value)[within], 0)), dtype=object)})


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, coverage and verbatim.

    ``coverage`` is the share of the item's windows found in consistent alignments.  It is at
    least COVERED, or one alignment has QUOTED windows in a row; ``verbatim`` tells whether all slots also hold the item's own values.
    An item of fewer than WINDOW words is found only as the whole text of a document.
    Null and empty texts, and rows without an id, match nothing.  Repeated rows give
    one result.  Other columns are ignored.
    """
    schema = "id long, hash long, place long, slots array<long>"

    def of_items(frames):
        def telling(hashes, text, literals):
            good = literals >= LITERALS
            return good | ~np.isin(text, text[good])

        for frame in frames:
            yield template_windows(frame["id"], frame["text"].tolist(), telling)

    items = written(benchmark.select(F.col("item_id").cast("long").alias("id"), "text").filter("id IS NOT NULL").distinct()
                    .mapInPandas(of_items, schema)
                    .withColumn("rank", F.dense_rank().over(Window.partitionBy("id").orderBy("place"))), "benchmark-windows")
    hashes = known(items.select("hash").distinct(), "hash")

    def of_documents(frames):
        for frame in frames:
            for at, texts in batches_of(frame["text"].tolist()):
                yield template_windows(frame["id"].iloc[at:], texts, lambda h, *_: hashes.has(h))

    found = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id IS NOT NULL")
             .mapInPandas(of_documents, schema).withColumnsRenamed({"id": "doc_id", "slots": "values"}))
    same = F.zip_with("slots", "values", lambda a, b: F.struct(a.alias("item"), b.alias("doc")))
    aligned = (found.join(items.withColumnsRenamed({"id": "item_id", "place": "item_place"}), "hash")
               .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.array_sort(F.collect_set("rank")).alias("ranks"), F.flatten(F.collect_set(same)).alias("pairs")))
    pairs = F.array_distinct(F.filter("pairs", lambda p: p["item"] != 0))
    consistent = (aligned.withColumn("pairs", pairs)
                  .filter(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))))
    quoted = F.expr(f"size(ranks) >= {QUOTED} AND exists(sequence(0, greatest(size(ranks) - {QUOTED}, 0)), "
                    f"i -> get(ranks, i + {QUOTED - 1}) - get(ranks, i) = {QUOTED - 1})")
    covered = consistent.withColumn("quoted", quoted).groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ranks")))).alias("covered"), F.max("quoted").alias("quoted"),
        F.min(F.forall("pairs", lambda p: p["item"] == p["doc"])).alias("verbatim"))
    size = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("place").alias("windows"))
    return (covered.join(size, "item_id").withColumn("coverage", F.col("covered") / F.col("windows"))
            .filter((F.col("coverage") >= COVERED) | F.col("quoted")).select("doc_id", "item_id", "coverage", "verbatim"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = written(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    tables = load_tables(spark, tables_dir, ["documents", "benchmark"])
    return find_leaks(tables["documents"], tables["benchmark"])
