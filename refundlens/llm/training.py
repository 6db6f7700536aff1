"""Bounded samples of labelled documents, and what the classifiers share."""
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id="doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def per_label_sample(rows: DataFrame, label: str, total: int) -> DataFrame:
    """About ``total`` rows, shared evenly by the values of ``label``; rare values keep all they have.

    A row is taken when a hash of its doc_id falls below its label's sampling rate, so
    the draw needs one count per label and no sorting.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = total / len(counts)
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, share / n))]), F.col(label))
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) < rate * F.lit(float(1 << 30)))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def best_temperature(scores: np.ndarray, label: np.ndarray) -> float:
    """The divisor of ``scores`` under which the true labels are likeliest."""
    if not len(label):
        return 1.0
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(label)), label] + 1e-12).mean() for t in np.geomspace(0.05, 20, 81)}
    return float(min(loss, key=loss.get))
