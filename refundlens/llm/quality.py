"""Text quality scores from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random vector.  A token's meaning is the sum of its
neighbours' random vectors over all texts; a document is the mean over its
tokens.  Two marks join the tokens, one after a word in capitals and one after a
repeated word.  A network with one hidden layer turns the document's vector into a
probability, whose temperature is fitted on texts that the network has not seen.
"""
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.storage import written
from refundlens.llm.training import best_temperature, held_out, per_label_sample
from refundlens.llm.words import batches_of, words
from refundlens.sources.tables import load_tables

BUCKETS = 1 << 14
SIZE = 64
REACH = 2
TRAINING_DOCUMENTS = 8000
HIDDEN = 32
ACCEPTED = 0.7
CAPITALS, REPEATED = 0, 1


def index_vectors() -> np.ndarray:
    """A vector per token bucket with eight entries of 1 or -1."""
    draw = np.random.default_rng(5)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    place = np.argsort(draw.random((BUCKETS, SIZE)), axis=1)[:, :8]
    np.put_along_axis(out, place, draw.choice([-1, 1], place.shape).astype(np.float32), axis=1)
    return out


def tokens(texts):
    """Token buckets of all texts in order, and the index of each token's text."""
    found = words(texts, symbols=True)
    again = np.concatenate([[False], (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])])[:len(found.hash)]
    bucket = (found.hash % np.uint64(BUCKETS - 2)).astype(np.int32) + 2
    width = 1 + found.upper.astype(np.int64) + again
    place = np.cumsum(width) - width
    out = np.full(int(width.sum()), REPEATED, np.int32)
    out[place] = bucket
    out[place[found.upper] + 1] = CAPITALS
    return out, np.repeat(found.text, width)


def neighbour_sums(frames):
    """Per task: the summed random vectors of each token's neighbours."""
    random = index_vectors()
    total = np.zeros((BUCKETS, SIZE), np.float32)
    for frame in frames:
        for _, texts in batches_of(frame["text"].tolist()):
            token, text = tokens(texts)
            for step in range(1, REACH + 1):
                a, b = token[:-step], token[step:]
                same = text[:-step] == text[step:]
                pair, count = np.unique(a[same].astype(np.int64) * BUCKETS + b[same], return_counts=True)
                a, b = pair // BUCKETS, pair % BUCKETS
                for x, y in ((a, b), (b, a)):
                    order = np.argsort(x, kind="stable")
                    first = np.flatnonzero(np.diff(x[order], prepend=-1))
                    if len(first):
                        total[x[order][first]] += np.add.reduceat(random[y[order]] * count[order, None].astype(np.float32), first)
    used = np.flatnonzero(total.any(axis=1))
    yield pd.DataFrame({"bucket": used, **{f"v{k}": total[used, k].astype(float) for k in range(SIZE)}})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vector per token bucket, learned from the column ``text``."""
    columns = [f"v{k}" for k in range(SIZE)]
    sums = (texts.select("text").mapInPandas(neighbour_sums, "bucket long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    out = np.zeros((BUCKETS, SIZE), np.float32)
    out[sums["bucket"].to_numpy(np.int64)] = sums[columns].to_numpy(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(texts, vectors: np.ndarray) -> np.ndarray:
    """Mean token vector of each text; zeros for a text without tokens."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for at, part in batches_of(texts):
        token, text = tokens(part)
        count = np.bincount(text, minlength=len(part))
        for k in range(0, len(token), 1 << 17):
            t, x = token[k:k + (1 << 17)], text[k:k + (1 << 17)]
            first = np.flatnonzero(np.diff(x, prepend=-1))
            out[at + x[first]] += np.add.reduceat(vectors[t], first)
        out[at:at + len(part)] /= np.maximum(count, 1)[:, None]
    return out


class Network:
    """Two layers: tanh, then the probability of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-4):
        draw = np.random.default_rng(7)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.centre) / self.scale
        parts = [draw.normal(0, SIZE ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps + 1):
            pick = draw.integers(0, len(x), 256)
            inner = np.tanh(x[pick] @ parts[0] + parts[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ parts[2] + parts[3], -30, 30))) - y[pick]) / len(pick)
            back = np.outer(error, parts[2]) * (1 - inner ** 2)
            for k, g in enumerate((x[pick].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True))):
                g = g + decay * parts[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                parts[k] = parts[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        self.parts, self.temperature = parts, 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh((x - self.centre) / self.scale @ self.parts[0] + self.parts[1])
        return inner @ self.parts[2] + self.parts[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS):
    """Word vectors and network from the texts of ``docs`` and ``labels`` (doc_id, label 0 or 1).

    The vectors come from all texts.  The network learns from a sample of about ``documents`` rows, half of each label if there are
    enough.  Only labels are read to draw it, and it is small enough to be sent to
    every task, so the texts stay where they are.  Rows without a label are ignored.
    Without any labelled text, or with one label only, every text gets that share of
    ones (0.5 without any).
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).filter("label IN (0, 1)")
    shares = labels.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if shares[0] is None or shares[1] == shares[2]:
        return None, 0.5 if shares[0] is None else float(shares[0])
    chosen = written(per_label_sample(labels, "label", documents), "quality-labels")
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality-sample")
    vectors = word_vectors(docs)

    def features(frames):
        for frame in frames:
            x = pooled(frame["text"].tolist(), vectors)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "x": list(x)})

    rows = sample.mapInPandas(features, "doc_id long, label int, x array<float>").toPandas().sort_values("doc_id", kind="stable")
    if rows["label"].nunique() < 2:
        return None, float(shares[0])
    x, y = np.stack(rows["x"].to_numpy()).astype(float), rows["label"].to_numpy(float)
    # The sample is balanced; weights by copying would hide it, so the true share comes back as a shift of the log odds.
    check = np.arange(len(y)) % 5 == 4
    network = Network(x[~check], y[~check])
    shift = np.log(shares[0] / (1 - shares[0])) - np.log(y.mean() / (1 - y.mean()))
    two = np.stack([np.zeros(check.sum()), network.logit(x[check])], axis=1)
    network.temperature = best_temperature(two, y[check].astype(int))
    network.parts[3] = network.parts[3] + shift * network.temperature
    return vectors, network


def score_quality(docs: DataFrame, model) -> DataFrame:
    """``docs`` with a column ``score``, the probability that a reader marks the text as good.

    The score depends on the whole text alone.  Null and empty texts get the score of a
    text without tokens.  A column of ``docs`` named score is replaced.
    """
    vectors, network = model
    if vectors is None:
        return docs.withColumn("score", F.lit(network))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(network.score(pooled(text.tolist(), vectors)))

    return docs.withColumn("score", score("text"))


def usable_labels(labels: DataFrame) -> DataFrame:
    """doc_id and label of the documents that models may learn from."""
    return labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    tables = load_tables(spark, tables_dir, ["documents", "labels"])
    docs = tables["documents"].select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, usable_labels(tables["labels"])))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
