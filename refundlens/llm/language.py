"""Language identification by multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed letter sequences of length one to three.
Document frequencies come from all documents that it may learn from.  The model is trained online with
follow-the-regularised-leader, whose L1 part leaves most weights at zero and whose L2
part limits the rest; a temperature fitted on unseen texts calibrates the scores.
"""
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.training import best_temperature, held_out, per_label_sample, softmax
from refundlens.llm.words import codes, mix
from refundlens.sources.tables import load_tables

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
TRAINING_DOCUMENTS = 3000
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def has_letter(text: str) -> bool:
    """Fractions, raised digits and circled numbers are no letters."""
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """Count of each n-gram bucket in the whole text; words are separated by one space."""
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), 1 << 20):
        # Parts overlap by two letters, so that no n-gram is lost between them.
        chars = codes(_NOT_LETTERS.sub(" ", f" {text[max(0, at - 2):at + (1 << 20)]} ".lower())).astype(np.uint64)
        for n in LENGTHS:
            value = np.full(max(len(chars) - n + 1, 0), n, np.uint64)
            for k in range(n):
                value = (value << np.uint64(21)) ^ chars[k:k + len(value)]
            total += np.bincount((mix(value) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return total


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Share of documents that hold each n-gram bucket, over all of ``docs``, as inverse document frequency."""
    def count(frames):
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                if text:
                    total += ngram_counts(text) > 0
                    rows += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(total[found], rows)})

    rows = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    all_rows = rows.loc[rows["bucket"] == -1, "n"].sum()
    holds = np.zeros(BUCKETS)
    known = rows[rows["bucket"] >= 0]
    holds[known["bucket"]] = known["n"]
    return (np.log((1 + all_rows) / (1 + holds)) + 1).astype(np.float32)


def features(text: str, idf: np.ndarray):
    """Non-zero TF-IDF features of a text: buckets and values of length one."""
    count = ngram_counts(text)
    place = np.flatnonzero(count)
    value = np.log1p(count[place]) * idf[place]
    return place, value / max(np.linalg.norm(value), 1e-9)


class Regression:
    """Follow-the-regularised-leader with one step size per weight; weights are solved from its sums when needed."""

    def __init__(self, languages, idf, rate=0.5, smooth=1.0, l1=0.02, l2=0.05):
        self.languages, self.idf = list(languages), idf
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.sum = np.zeros((BUCKETS, len(self.languages)))
        self.squares = np.zeros_like(self.sum)
        self.temperature = 1.0

    def weights(self, place=slice(None)):
        z = self.sum[place]
        pull = (self.smooth + np.sqrt(self.squares[place])) / self.rate + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / pull, 0.0)

    def learn(self, place, value, label: int):
        w = self.weights(place)
        error = softmax((value @ w)[None])[0]
        error[label] -= 1
        slope = value[:, None] * error
        grown = self.squares[place] + slope ** 2
        self.sum[place] += slope - (np.sqrt(grown) - np.sqrt(self.squares[place])) / self.rate * w
        self.squares[place] = grown


def fit_language(labelled: DataFrame, idf: np.ndarray, documents: int = TRAINING_DOCUMENTS, rounds: int = 4):
    """Model from ``labelled`` (doc_id, text, label), or None without any labelled text.

    Learns from a sample of about ``documents`` rows, as many of each language.
    """
    def encode(frames):
        for frame in frames:
            found = [features(t or "", idf) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"],
                                "place": [p.astype(np.int32).tobytes() for p, _ in found],
                                "value": [v.astype(np.float32).tobytes() for _, v in found]})

    sample = per_label_sample(labelled.filter("label IS NOT NULL AND text IS NOT NULL"), "label", documents)
    rows = (sample.select("doc_id", "text", "label").mapInPandas(encode, "doc_id long, label string, place binary, value binary")
            .toPandas().sort_values("doc_id", kind="stable"))
    if not len(rows):
        return None
    model = Regression(sorted(rows["label"].unique()), idf)
    texts = [(np.frombuffer(p, np.int32), np.frombuffer(v, np.float32).astype(float), model.languages.index(y))
             for p, v, y in zip(rows["place"], rows["value"], rows["label"])]
    check, train = texts[4::5], [t for k, t in enumerate(texts) if k % 5 != 4]
    draw = np.random.default_rng(3)
    for _ in range(rounds):
        for k in draw.permutation(len(train)):
            model.learn(*train[k])
    model.final = model.weights().astype(np.float32)
    if check:
        model.temperature = best_temperature(np.stack([v @ model.final[p] for p, v, _ in check]), np.array([y for *_, y in check]))
    del model.sum, model.squares
    return model


def predict_language(docs: DataFrame, model) -> DataFrame:
    """``docs`` with columns lang_pred and score, decided from the whole text alone.

    A null text, or one without a letter, is undetermined with score 0.  So is every
    text when there was nothing to learn from.  Columns of ``docs`` with these names are
    replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        out = []
        for t in text:
            if model is None or not t or not has_letter(t):
                out.append((UNDETERMINED, 0.0))
                continue
            place, value = features(t, model.idf)
            chance = softmax((value @ model.final[place])[None] / model.temperature)[0]
            out.append((model.languages[int(chance.argmax())], float(chance.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], predict("text").alias("guess")).select(*[F.col(f"`{c}`") for c in kept], "guess.*")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = load_tables(spark, tables_dir, ["documents"])["documents"].select("doc_id", "text", "lang")
    known = docs.filter(~held_out()).withColumnRenamed("lang", "label")
    model = fit_language(known, document_frequencies(known))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
