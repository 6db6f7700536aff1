"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets collapse into one class; only its representative
   is compared.
2. MinHash values are cut into bands, and representatives that agree in a band meet in
   a bucket.  Buckets with the same members are compared once.
3. Inside a bucket, MinHash values are compared a few at a time.  After each step a
   pair is dropped when the posterior probability that its similarity reaches the
   threshold falls below a tolerance.  The shingle sets of the remaining pairs are
   compared exactly.
4. A bucket returns a spanning forest and a count of links per document, so its output
   has at most one row per member, however many pairs are alike.

A large bucket is split into blocks; every two blocks meet in a task of their own, so
no pair is lost and no task holds more than two blocks.
"""
import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.llm.groups import complete_groups, components
from refundlens.llm.storage import written
from refundlens.llm.words import batches_of, mix, windows, words
from refundlens.sources.tables import load_tables

SHINGLE = 5
THRESHOLD = 0.8
BANDS = 25
ROWS = 5
TOLERANCE = 1e-6
BLOCK = 1000

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts):
    """For each text, its sorted distinct shingle hashes."""
    sets = []
    for _, part in batches_of(texts):
        found = words(part)
        value, starts = windows(found.hash, found.text, SHINGLE)
        ends = np.searchsorted(found.text[starts], np.arange(len(part) + 1))
        sets += [np.unique(value[a:b]) for a, b in zip(ends, ends[1:])]
    return sets


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values of a set that isn't empty, 32 bits each."""
    least = [np.multiply.outer(shingles[i:i + 2048], _FACTORS).min(axis=0) for i in range(0, len(shingles), 2048)]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32)


@functools.cache
def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` with which a pair stays a candidate.

    With a uniform prior, the posterior of the similarity after m matches in n values is
    Beta(m + 1, n - m + 1).  Its mass above t equals the chance of at most m successes in
    n + 1 trials of probability t.
    """
    chance, trials = 0.0, compared + 1
    for m in range(trials):
        chance += math.comb(trials, m) * threshold ** m * (1 - threshold) ** (trials - m)
        if chance >= tolerance:
            return m
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray):
    """Index pairs whose MinHash values leave the threshold within reach, compared ROWS at a time."""
    a, b = [], []
    for at in range(0, len(left), 64):
        i, j = (x.ravel() for x in np.indices((len(left[at:at + 64]), len(right))))
        i = i + at
        matches = np.zeros(len(i), np.int32)
        for k in range(0, left.shape[1], ROWS):
            matches += (left[i, k:k + ROWS] == right[j, k:k + ROWS]).sum(axis=1, dtype=np.int32)
            stay = matches >= least_matches(k + ROWS)
            i, j, matches = i[stay], j[stay], matches[stay]
        a.append(i)
        b.append(j)
    return np.concatenate(a), np.concatenate(b)


def common_counts(sets: list, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Number of shingles that sets[i] and sets[j] share, for each pair."""
    if len(i) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(i, j)], np.int64)
    # Many pairs in few sets: products of the membership matrix, by columns of shared shingles.
    value, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[column] > 1
    place = np.cumsum(count > 1) - 1
    row, column = row[shared], place[column[shared]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= at) & (column < at + 4096)
        member = np.zeros((len(sets), 4096), np.float32)
        member[row[part], column[part] - at] = 1
        total += member @ member.T
    return total[i, j].astype(np.int64)


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row that links of (i, j) connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_in_blocks(batches):
    """Rows (doc_id, root, links) of each block pair; see the module's steps 3 and 4."""
    for g in complete_groups(batches, ["bucket", "block_a", "block_b"]):
        g = g.drop_duplicates("doc_id", ignore_index=True)
        if len(g) < 2:
            continue
        signature = np.stack([np.frombuffer(s, np.uint32) for s in g["signature"]])
        if g["block_a"][0] == g["block_b"][0]:
            left = right = np.arange(len(g))
        else:
            first = g["block"].to_numpy() == g["block_a"][0]
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
        if not len(left) or not len(right):
            continue
        i, j = likely_pairs(signature[left], signature[right])
        i, j = left[i], right[j]
        if left is right:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        used, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        sets = shingle_sets(g["text"].iloc[used].tolist())
        size = np.array([len(s) for s in sets])
        x, y = at[:len(i)], at[len(i):]
        both = common_counts(sets, x, y)
        alike = both >= THRESHOLD * (size[x] + size[y] - both) - 1e-9
        i, j = i[alike], j[alike]
        # Two documents can meet in several buckets; the first of these counts their link.
        met = np.stack(g["buckets"].to_numpy())
        most = np.iinfo(np.int64).max
        own = np.zeros(len(i), bool)
        for k in range(0, len(i), 50_000):
            p, q = met[i[k:k + 50_000]], met[j[k:k + 50_000]]
            own[k:k + 50_000] = np.where((p == q) & (p != 0), p, most).min(axis=1) == g["bucket"][0]
        copies = g["copies"].to_numpy()
        links = np.bincount(i[own], copies[j[own]], len(g)) + np.bincount(j[own], copies[i[own]], len(g))
        root = _forest(len(g), i, j)
        member = np.union1d(i, j)
        yield pd.DataFrame({"doc_id": g["doc_id"].to_numpy()[member], "root": g["doc_id"].to_numpy()[root[member]],
                            "links": links[member].astype(np.int64)})


def signatures(batches):
    """doc_id, a 128-bit key of the shingle set, and its MinHash values (null if there is no word)."""
    for batch in batches:
        rows = []
        for at, texts in batches_of(batch["text"].tolist()):
            for doc_id, s in zip(batch["doc_id"].iloc[at:], shingle_sets(texts)):
                key = [int(x) for x in (s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64))]
                rows.append((doc_id, *[k - (k >> 63 << 64) for k in key], minhashes(s).tobytes() if len(s) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "key_a", "key_b", "signature"])


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Near-copy classes of all documents: doc_id, class_id, links and class_size.

    ``links`` counts the other documents with a similarity of at least THRESHOLD;
    documents connected by links share a class, named by its smallest doc_id.  A text
    of one to four words is a single shingle.  Texts without a word, null texts included,
    equal nothing and stay alone.  Rows without a doc_id are left out; rows that repeat
    one are a single document.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    signed = written(texts.mapInPandas(signatures, "doc_id long, key_a long, key_b long, signature binary"), "signatures")
    worded = signed.filter("signature IS NOT NULL")
    keyed = worded.select("doc_id", "key_a", "key_b").distinct()
    sets = written(keyed.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies")),
                   "shingle-sets")
    copied = (keyed.join(sets.filter("copies > 1"), ["key_a", "key_b"])
              .select("doc_id", "leader", "copies"))
    copied = written(copied, "equal-sets")
    leaders = (worded.join(copied.filter("doc_id <> leader").select("doc_id"), "doc_id", "left_anti")
               .join(copied.filter("doc_id = leader").select("doc_id", "copies"), "doc_id", "left")
               .select("doc_id", "signature", F.coalesce("copies", F.lit(1)).alias("copies")))
    leaders = written(leaders, "leaders")

    band = F.sequence(F.lit(0), F.lit(BANDS - 1))
    of_band = F.transform(band, lambda k: F.xxhash64(k, F.substring("signature", k * 4 * ROWS + 1, F.lit(4 * ROWS))))
    in_band = leaders.select("doc_id", F.posexplode(of_band).alias("band", "bucket"))
    buckets = (in_band.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum(F.shiftright(F.xxhash64("doc_id"), 20)).alias("x"),
        F.sum(F.shiftright(F.xxhash64("doc_id", F.lit(1)), 20)).alias("y")).filter("size > 1"))
    buckets = written(buckets.groupBy("size", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "size"), "buckets")
    meetings = (in_band.join(buckets, "bucket").groupBy("doc_id")
                .agg(F.collect_set(F.struct("band", "bucket", "size")).alias("met")))
    meetings = written(meetings.join(leaders, "doc_id"), "meetings")
    slots = F.transform(band, lambda k: F.coalesce(F.element_at(F.map_from_entries(
        F.transform("met", lambda m: F.struct(m["band"], m["bucket"]))), k), F.lit(0)))
    blocks = F.ceil(F.col("m.size") / BLOCK)
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = (texts.join(meetings, "doc_id")
            .select("doc_id", "text", "signature", "copies", slots.alias("buckets"), F.explode("met").alias("m"))
            .select("*", "m.bucket", blocks.alias("blocks"))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .withColumn("other", F.explode(other))
            .select("bucket", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
                    "block", "doc_id", "copies", "signature", "buckets", "text"))
    keys = ["bucket", "block_a", "block_b"]
    found = written(rows.repartition(*keys).sortWithinPartitions(*keys)
                    .mapInPandas(links_in_blocks, "doc_id long, root long, links long"), "found-links")

    roots = written(components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
                               .union(copied.select("doc_id", "leader"))), "roots")
    linked = found.groupBy("doc_id").agg(F.sum("links").alias("links")).withColumnRenamed("doc_id", "leader")
    size = written(roots.groupBy("root").agg(F.count("*").alias("class_size")), "class-sizes")
    counted = written(signed.select("doc_id").distinct().join(copied.dropDuplicates(["doc_id"]), "doc_id", "left")
                      .withColumn("leader", F.coalesce("leader", "doc_id")), "documents-with-leader")
    return (counted.join(written(linked, "links-of-leaders"), "leader", "left")
            .join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(size, "root", "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-copy class, the one with the smallest doc_id."""
    dropped = written(find_near_copies(docs).filter("doc_id <> class_id").select("doc_id"), "dropped-near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy classes among all documents."""
    return find_near_copies(load_tables(spark, tables_dir, ["documents"])["documents"])
