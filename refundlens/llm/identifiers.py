"""Personal identifiers in text: fixed formats first, then formats learned from their surroundings.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed format are
the seeds.  The two words before a seed are a pattern.  Spark scores the graph of
patterns and identifiers in rounds: a pattern is as good as the identifiers it
introduces, measured against everything that follows it anywhere in the corpus, and an
identifier is as good as its best pattern.  Patterns of high confidence then mark
identifiers in looser formats, such as a local phone number after "call me".
"""
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.known import known, signed
from refundlens.llm.storage import written
from refundlens.llm.words import batches_of, mix, words
from refundlens.sources.tables import load_tables

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
SEEDS_NEEDED = 3
CONFIDENT = 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOOSE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGES = "\"'`()[]{}<>,;:!?.*#$%&|="


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """The check digit of card numbers."""
    doubled = "0246813579"
    return sum(int(d) if k % 2 == 0 else int(doubled[int(d)]) for k, d in enumerate(reversed(number))) % 10 == 0


def is_byte(number: str) -> bool:
    """At most 255; leading zeros don't count, however many they are."""
    short = number.lstrip("0")
    return len(short) < 4 and int(short or 0) < 256


def emails(text: str):
    """(start, end) of every address, found from its @ sign."""
    last, at = 0, text.find("@")
    while at >= 0:
        head = text[last:at]
        start = last + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def fixed_formats(text: str):
    """(start, kind, end) of the identifiers in fixed formats, in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(is_byte(p) for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if len(m[0]) > 11 and 12 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def loose_formats(text: str, taken):
    """(start, kind, end) of words that may be identifiers of a kind, outside the spans ``taken``."""
    covered, k = sorted(taken), 0
    for m in _LOOSE.finditer(text):
        word = m[0].strip(_EDGES)
        start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
        end = start + len(word)
        while k < len(covered) and covered[k][2] <= start:
            k += 1
        if not word or any(a < end and start < b for a, _, b in covered[k:k + 4]):
            continue
        if "@" in word[1:-1]:
            yield start, 0, end
        elif not re.search(r"[^0-9().+/-]", word):
            n = len(digits(word))
            if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", word):
                yield start, 1, end
            elif 12 <= n <= 19:
                yield start, 2, end
            elif 7 <= n <= 15:
                yield start, 3, end


def extract(frames):
    """Per document its seeds, and all seeds and loose candidates with pattern and value hashes."""
    for frame in frames:
        rows = []
        texts = [t or "" for t in frame["text"]]
        for at, part in batches_of(texts):
            seeds = [fixed_formats(t) for t in part]
            loose = [list(loose_formats(t, s)) if "@" in t or _DIGIT.search(t) else [] for t, s in zip(part, seeds)]
            some = [k for k in range(len(part)) if seeds[k] or loose[k]]
            found = words([part[k] for k in some])
            edge = np.searchsorted(found.text, np.arange(len(some) + 1))
            pattern = context(found.hash)
            graph = {}
            for n, k in enumerate(some):
                ends, out = found.end[edge[n]:edge[n + 1]], []
                for seed, spans in ((True, seeds[k]), (False, loose[k])):
                    for start, kind, end in spans:
                        w = int(np.searchsorted(ends, start, "right"))
                        if w >= 2:
                            value = words([part[k][start:end]]).hash
                            value = int(signed(mix(np.cumsum(mix(value), dtype=np.uint64))[-1:])[0]) if len(value) else 0
                            out.append((kind, start, end, int(pattern[edge[n] + w - 2]), value, seed))
                graph[k] = out
            rows += [(frame["doc_id"].iloc[at + k], s, graph.get(k, [])) for k, s in enumerate(seeds)]
        yield pd.DataFrame([(d, [{"kind": k, "start": a, "end": b} for a, k, b in s],
                             [dict(zip(("kind", "start", "end", "pattern", "value", "seed"), g)) for g in graph]) for d, s, graph in rows],
                           columns=["doc_id", "seeds", "graph"])


def context(hashes: np.ndarray) -> np.ndarray:
    """Hash of every two neighbouring words."""
    return signed(mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])) if len(hashes) > 1 else np.zeros(0, np.int64)


def pattern_uses(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` occurs in all texts, whatever follows: pattern, uses."""
    wanted = known(patterns.select("pattern").distinct(), "pattern")

    def count(frames):
        for frame in frames:
            for _, part in batches_of([t or "" for t in frame["text"]]):
                found = words(part)
                pair = context(found.hash)[found.text[1:] == found.text[:-1]]
                value, uses = np.unique(pair[wanted.has(pair.view(np.uint64))], return_counts=True)
                yield pd.DataFrame({"pattern": value, "uses": uses})

    return docs.select("text").mapInPandas(count, "pattern long, uses long").groupBy("pattern").agg(F.sum("uses").alias("uses"))


def confident_patterns(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Patterns that introduce identifiers of a kind at least half the time: kind, pattern."""
    edges = (found.select(F.explode("graph").alias("g")).select("g.*").groupBy("kind", "pattern", "value")
             .agg(F.max("seed").alias("seed"), F.count("*").alias("times")))
    edges = written(edges, "identifier-graph")
    rich = edges.filter("seed").groupBy("kind", "pattern").agg(F.count("*").alias("n")).filter(F.col("n") >= SEEDS_NEEDED)
    rich = written(rich, "seeded-patterns")
    uses = written(rich.join(pattern_uses(docs, rich), "pattern").select("kind", "pattern", "uses"), "pattern-uses")
    edges = written(edges.join(uses, ["kind", "pattern"]).withColumn("score", F.col("seed").cast("double")), "scored-graph")
    for _ in range(ROUNDS):
        patterns = edges.groupBy("kind", "pattern").agg((F.sum(F.col("score") * F.col("times")) / F.max("uses")).alias("trust"))
        patterns = written(patterns, "pattern-scores")
        values = (edges.join(patterns, ["kind", "pattern"]).groupBy("kind", "value")
                  .agg(F.greatest(F.max("trust"), F.max(F.col("seed").cast("double"))).alias("score")))
        edges = written(edges.drop("score").join(written(values, "value-scores"), ["kind", "value"]), "scored-graph")
    return written(patterns.filter(F.col("trust") >= CONFIDENT).select("kind", "pattern"), "confident-patterns")


def count_of(spans, kind: int):
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans):
    """kind:start:end of each span, by start and then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers of every document: doc_id, ``seeds`` of fixed format and ``learned`` ones.

    Both are arrays of (kind, start, end): a place in KINDS, and code points with the
    end exclusive.  One row per row of ``docs``; a null text counts as empty.  Rows
    that repeat a doc_id are one document.  Rows without an id get no learned ones.
    """
    spans = "array<struct<kind: int, start: int, end: int>>"
    found = written(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        extract, f"doc_id long, seeds {spans}, graph array<struct<kind: int, start: int, end: int, pattern: long, value: long, seed: boolean>>"),
        "identifiers")
    patterns = confident_patterns(docs, found)
    learned = (found.select("doc_id", F.explode("graph").alias("g")).select("doc_id", "g.*").filter("not seed")
               .join(patterns, ["kind", "pattern"]).groupBy("doc_id")
               .agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned")))
    return (found.select("doc_id", "seeds").join(written(learned, "learned-identifiers"), "doc_id", "left")
            .withColumn("learned", F.coalesce("learned", F.array().cast(spans))))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the fixed-format identifiers, and all identifiers of every document."""
    found = find_identifiers(load_tables(spark, tables_dir, ["documents"])["documents"])
    counts = [count_of("seeds", k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("seeds")), 256).alias("base_sha256"),
                        as_text(F.concat("seeds", "learned")).alias("spans"))
