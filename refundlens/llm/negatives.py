"""Hard negatives: rows of another label that score close to an anchor's best rows of its own label.

Scores are exact integer inner products.  The components of many candidates are shifted
to be non-negative and packed side by side into one wide integer per dimension, with
fields so wide that no sum can run over.  One multiplication by an anchor's component
then advances the scores of all these candidates, and the fields of the total are their
scores, up to a known shift.

Anchors are handled in blocks of bounded size that every task holds while the candidates
stream past.  Each task keeps the best few rows of each anchor, and these are merged by rank.
"""
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.llm.search import best_of
from refundlens.llm.storage import shared_folder

POSITIVES = 5
NEGATIVES = 10
SHARE = (30, 90)  # a hard negative scores between these percentages of the positive
BLOCK_COMPONENTS = 1 << 21
SLICE = 1 << 13
_MOST = (1 << 63) - 1


def matrix(vectors, dimensions: int) -> np.ndarray:
    """Vectors as rows of equal length; missing components are 0."""
    out = np.zeros((len(vectors), dimensions), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector[:dimensions]
    return out


class Packed:
    """Candidates (rows of an integer matrix) packed for exact inner products with anchors of ``largest`` magnitude."""

    def __init__(self, candidates: np.ndarray, largest: int):
        self.count, dimensions = candidates.shape
        self.shift = int(candidates.min(initial=0))
        fields = candidates.astype(np.uint64) - np.uint64(self.shift % (1 << 64))
        self.sums = [sum(map(int, row)) for row in fields] if int(fields.max(initial=0)) * dimensions > _MOST else fields.sum(axis=1)
        self.lift = largest
        most = 2 * max(1, largest) * int(fields.max(initial=0)) * dimensions
        self.width = max(1, (most.bit_length() + 7) // 8)
        cells = np.zeros((dimensions, self.count, self.width), np.uint8)
        kept = min(8, self.width)
        cells[:, :, :kept] = np.ascontiguousarray(fields.T).astype("<u8").view(np.uint8).reshape(dimensions, self.count, 8)[:, :, :kept]
        self.wide = [int.from_bytes(column.tobytes(), "little") for column in cells]

    def scores(self, anchor) -> np.ndarray:
        """Inner product of every candidate with ``anchor``; beyond 64 bits, the nearest 64-bit number."""
        anchor = [int(x) for x in anchor]
        total = sum((x + self.lift) * wide for x, wide in zip(anchor, self.wide))
        cells = np.frombuffer(total.to_bytes(self.count * self.width, "little"), np.uint8).reshape(self.count, self.width)
        extra = self.shift * sum(anchor)
        if self.width < 8 and abs(extra) < 1 << 62:
            fields = np.zeros((self.count, 8), np.uint8)
            fields[:, :self.width] = cells
            return fields.view("<i8")[:, 0] - self.lift * self.sums.astype(np.int64) + extra
        exact = [int.from_bytes(c.tobytes(), "little") - self.lift * int(s) + extra for c, s in zip(cells, self.sums)]
        return np.array([max(-_MOST, min(_MOST, x)) for x in exact], np.int64)


def best_rows(rows: DataFrame, anchors: pd.DataFrame, wanted, k: int) -> DataFrame:
    """The k best candidates of each search: search, rank, score, vec_id.

    ``wanted(anchor row number, scores, labels, ids)`` yields the searches of an anchor:
    their number and a mask of the rows that they accept.
    """
    dimensions = max(map(len, anchors["vector"]))
    points = matrix(anchors["vector"], dimensions)
    largest = max(abs(int(points.min(initial=0))), int(points.max(initial=0)))

    def search(frames):
        best = [np.zeros(0, np.int64)] * 3
        for frame in frames:
            for at in range(0, len(frame), SLICE):
                part = frame.iloc[at:at + SLICE]
                label, ids = part["label"].to_numpy(), part["vec_id"].to_numpy(np.int64)
                packed = Packed(matrix(part["vector"], dimensions), largest)
                found = [best]
                for n, point in enumerate(points):
                    score = packed.scores(point)
                    for number, accepted in wanted(n, score, label, ids):
                        place = np.flatnonzero(accepted)
                        if len(place) > k:
                            place = place[score[place] >= np.partition(score[place], -k)[-k]]
                        found.append((np.full(len(place), number), score[place], ids[place]))
                best = best_of(*[np.concatenate(column) for column in zip(*found)], k)
        yield pd.DataFrame(dict(zip(("search", "score", "vec_id"), best)))

    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInPandas(search, "search long, score long, vec_id long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def mine_block(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, share) -> DataFrame:
    """Hard negatives of a bounded number of anchors."""
    label, ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy(np.int64)

    def of_same_label(n, score, labels, candidates):
        yield n, (labels == label[n]) & (candidates != ids[n])

    near = best_rows(rows, anchors, of_same_label, positives).toPandas().sort_values(["search", "rank"], ignore_index=True)
    searches = {n: list(zip(group.index, group["score"])) for n, group in near.groupby("search")}

    def of_other_label(n, score, labels, candidates):
        for number, reached in searches.get(n, ()):
            least, most = -(-share[0] * int(reached) // 100), share[1] * int(reached) // 100
            if least <= most:
                yield number, (labels != label[n]) & (score >= least) & (score <= most)

    pairs = rows.sparkSession.createDataFrame(
        [(k, int(ids[r.search]), int(r.vec_id), int(r.score)) for k, r in enumerate(near.itertuples())],
        "search long, anchor_id long, positive_id long, positive_score long")
    found = best_rows(rows, anchors, of_other_label, negatives)
    return pairs.join(found, "search").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                              "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor, positives: int = POSITIVES, negatives: int = NEGATIVES, share=SHARE) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a range of scores.

    ``rows`` has vec_id, label and vector (integers); ``is_anchor`` is a condition on it.
    Rows in which any of these, or a component, is null take no part.  Equal scores rank
    by smaller vec_id.  Rows that repeat an id are candidates of their own, but never
    positives of an anchor with that id.  A vector shorter than the others ends in zeros.
    """
    rows = (rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(~F.exists("vector", F.isnull))
            .select(F.col("vec_id").cast("long"), "label", F.col("vector").cast("array<long>")))
    anchors = rows.filter(is_anchor)
    components = anchors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    blocks = math.ceil(2 * components / BLOCK_COMPONENTS)
    path = shared_folder(rows.sparkSession, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        some = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(some):
            mine_block(rows, some, positives, negatives, share).write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def quantised(embedding):
    """Components as 256ths, rounded down; null where one is missing or not finite."""
    steps = F.transform(embedding, lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, steps)
