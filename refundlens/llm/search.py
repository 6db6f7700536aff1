"""Ranked lexical search, reversed: the queries are indexed and the documents stream past the index.

A few queries against a huge corpus need no index of the corpus.  The terms of the
queries make up a small inverted index that every task holds.  Each document is read
once and leaves its length and the counts of its indexed terms; corpus statistics come
from these rows.  A second pass over them scores the documents and keeps the best of
each query in a bounded list per task; the lists are merged by rank.
"""
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.llm.storage import written
from refundlens.sources.tables import load_tables

BEST = 10
INDEX_BYTES = 8 << 20  # query text per index; more queries are searched in several goes
PIECE = 1 << 20
CELLS = 1 << 21
NO_ID = (1 << 63) - 1

# Bytes of a term stay, A-Z in lower case; every other byte below 0x80 separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: str) -> Counter:
    """How often each term, as UTF-8, occurs in the whole text.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII.
    """
    counts, at = Counter(), 0
    while at < len(text):
        end = min(len(text), at + PIECE)
        while end < len(text) and (text[end] > "\x7f" or text[end].isalnum()):
            end += 1
        counts.update(text[at:end].encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split())
        at = end
    return counts


class Index:
    """Inverted index of query texts: for each term, the queries that hold it and how often."""

    def __init__(self, texts):
        postings = {}
        for query, text in enumerate(texts):
            for term, times in term_counts(text).items():
                postings.setdefault(term, []).append((query, times))
        self.queries = len(texts)
        self.place = {term: k for k, term in enumerate(postings)}
        self.first = np.cumsum([0, *map(len, postings.values())])
        self.query, self.times = np.array(sum(postings.values(), []), np.int64).reshape(-1, 2).T


def indexed_counts(docs: DataFrame, index: Index) -> DataFrame:
    """Per document with a term: its id, its number of terms, and the counts of its indexed terms."""
    def count(frames):
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                counts = term_counts(text)
                known = [(index.place[t], counts[t]) for t in counts.keys() & index.place.keys()]
                rows.append((doc_id, counts.total(), [k for k, _ in known], [n for _, n in known]))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "times"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return (docs.filter("text IS NOT NULL").select(ids, "text")
            .mapInPandas(count, "doc_id long, length long, terms array<int>, times array<int>").filter("length > 0"))


def term_weights(counts: DataFrame, terms: int, documents: int) -> np.ndarray:
    """Weight of each indexed term by the number of documents that hold it."""
    holds = np.zeros(terms, np.int64)
    rows = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row per indexed term
    holds[rows["term"]] = rows["count"]
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holds], np.int64)


def best_of(query, score, doc_id, k: int):
    """The k best entries of each query: higher scores first, then smaller ids."""
    order = np.lexsort((doc_id, -score, query))
    query, score, doc_id = query[order], score[order], doc_id[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], score[kept], doc_id[kept]


def ranked(counts: DataFrame, index: Index, k: int) -> DataFrame:
    """The k best documents of each query: query, rank, doc_id, score."""
    documents, terms = counts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    weight = term_weights(counts, len(index.place), documents)

    def scores(frame) -> np.ndarray:
        """Score of every document (rows) for every query (columns)."""
        lengths, which = np.unique(frame["length"], return_inverse=True)
        norm = np.array([25 + 75 * int(n) * documents // terms for n in lengths], np.int64)[which]
        held = frame["terms"].str.len().to_numpy(np.int64)
        term, times = (np.concatenate([np.zeros(0, np.int64), *frame[c]]).astype(np.int64) for c in ("terms", "times"))
        row = np.repeat(np.arange(len(frame)), held)
        value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[row]))
        spread = index.first[term + 1] - index.first[term]
        entry = np.arange(spread.sum()) + np.repeat(index.first[term] - np.cumsum(spread) + spread, spread)
        total = np.zeros(len(frame) * index.queries, np.int64)
        np.add.at(total, np.repeat(row, spread) * index.queries + index.query[entry], np.repeat(value, spread) * index.times[entry])
        return total.reshape(len(frame), index.queries)

    def search(frames):
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(index.queries, np.int64)
        step = max(1, CELLS // index.queries)
        for frame in frames:
            for at in range(0, len(frame), step):
                part = frame.iloc[at:at + step]
                found = scores(part)
                if len(part) > k:
                    least = np.maximum(least, np.partition(found, -k, axis=0)[-k])
                row, query = np.nonzero(found >= least)
                new = query, found[row, query], part["doc_id"].to_numpy(np.int64)[row]
                best = best_of(*[np.concatenate(pair) for pair in zip(best, new)], k)
        yield pd.DataFrame(dict(zip(("query", "score", "doc_id"), best)))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (counts.mapInPandas(search, "query int, score long, doc_id long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that match each row of ``queries`` best: its columns, then rank, doc_id and score.

    A score sums the weights of the query's terms, repeats included, damped by their
    frequency in the document and its length.  Equal scores rank by smaller doc_id; a
    document without an id comes last among them.  Only scores above 0 count, so a query
    without a term, or with a null text, has no row.  A null or empty document matches
    nothing.  Rows that repeat a document or a query count as they stand.  Columns of
    ``queries`` named rank, doc_id or score are replaced.
    """
    spark = docs.sparkSession
    texts = queries.filter("text IS NOT NULL").select("text").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(2 * size / INDEX_BYTES)
    found = spark.createDataFrame([], "text string, rank int, doc_id long, score long")
    for part in range(parts):
        chosen = [r.text for r in texts.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()]
        index = Index(chosen)
        if index.place:
            hits = ranked(written(indexed_counts(docs, index), "indexed-counts"), index, k)
            names = spark.createDataFrame(list(enumerate(chosen)), "query int, text string")
            found = found.union(hits.join(names, "query").select("text", "rank", "doc_id", "score"))
    kept = [c for c in queries.columns if c not in ("rank", "doc_id", "score")]
    return queries.select(*[F.col(f"`{c}`") for c in kept]).join(found, "text").select(
        *[F.col(f"`{c}`") for c in kept], "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    tables = load_tables(spark, tables_dir, ["documents", "benchmark"])
    return search_documents(tables["documents"], tables["benchmark"].select("item_id", "text")).drop("text")
