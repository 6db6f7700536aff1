"""Licence texts and notices, found by the digest of their canonical form.

A document, each of its paragraphs and each of its lines are compared as entire texts.
Texts of LONG words or more are also found inside longer ones, however their lines are broken.
The canonical form is lower case with copyright lines removed, equivalent spellings
unified and everything but letters and digits replaced by single spaces.
"""
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.licence_texts import LICENCES
from refundlens.llm.words import Words, batches_of, wide_windows, words
from refundlens.sources.tables import load_tables

# Shorter notices count only as an entire line, paragraph or document: within a sentence they may be denied or quoted.
LONG = 20
# Spellings that licence comparison treats as equal, in canonical form and in this order.  Both sides of a
# comparison are rewritten alike, so a spelling inside a longer word does no harm.
EQUIVALENT = {
    "licenc": "licens", "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright holder": "copyright owner", "https": "http", "favour": "favor",
    "organisation": "organization", "whilst": "while", "per cent": "percent", "v2": "version 2", "v3": "version 3",
}


def canonical(text: Column) -> Column:
    """Canonical form of a text, with its line breaks kept."""
    return unified(F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(?:copyright\b(?! (?:holder|owner|notice))|all rights reserved)[^\n]*$", ""))


def unified(text: Column) -> Column:
    """Lower-case text with equivalent spellings, single spaces and line breaks; copyright lines stay."""
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for found, kept in EQUIVALENT.items():
        text = F.replace(text, F.lit(found), F.lit(kept))
    return text


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def units(text: Column) -> Column:
    """The document, its paragraphs and its lines as (unit, text) in canonical form."""
    def of(kind, parts):
        return F.transform(parts, lambda t: F.struct(F.lit(kind).alias("unit"), one_line(t).alias("text")))

    paragraphs = F.split(text, r"\n\s*\n")
    lines = F.split(text, "\n")
    return F.concat(of("document", F.array(text)), F.when(F.size(paragraphs) > 1, of("paragraph", paragraphs)).otherwise(F.array()),
                    F.when(F.size(lines) > 1, of("line", lines)).otherwise(F.array()))


def known_digests(texts: DataFrame) -> DataFrame:
    """licence_id and digest of known texts (licence_id, text); of equal texts, the first licence_id counts."""
    return (texts.groupBy(F.sha2(one_line(canonical(F.col("text"))), 256).alias("digest"))
            .agg(F.min("licence_id").alias("licence_id")))


def digest(text: str) -> bytes:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()


def openings(found: Words):
    """Hash of every window of LONG words within one text, and the index of its first word."""
    starts = np.flatnonzero(found.text[LONG - 1:] == found.text[:len(found.text) - LONG + 1]) if len(found.text) >= LONG else np.zeros(0, int)
    return wide_windows(found.hash, starts, LONG), starts


def find_passages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Known texts of LONG words or more anywhere in documents: doc_id, licence_id, unit and times.

    Where a document continues like the first LONG words of known texts, its next words, as
    many as each of them has, are looked up by digest.  A text within a longer one that was found
    does not count, such as a notice that a licence quotes.  Each task holds the digests of the
    known texts, not the texts.
    """
    def words_of(text):
        return F.trim(unified(one_line(F.lower(text))))

    texts = [(r.licence_id, r.text, words([r.text])) for r in
             known.filter("text IS NOT NULL").groupBy(words_of(F.col("text")).alias("text")).agg(F.min("licence_id").alias("licence_id")).collect()]
    sizes, licence_of = {}, {}
    for licence, text, found in texts:
        if len(found.hash) >= LONG:
            sizes.setdefault(int(openings(found)[0][0]), set()).add(len(found.hash))
            licence_of[digest(text)] = licence
    begins = np.array(sorted(sizes), np.uint64)

    def matches(texts):
        """(index of the text, licence) of each passage."""
        found = words(texts)
        values, starts = openings(found)
        reached = {}
        for k in np.flatnonzero(np.isin(values, begins)):
            at, which = starts[k], found.text[starts[k]]
            for size in sorted(sizes[int(values[k])], reverse=True):
                last = at + size - 1
                if last >= len(found.text) or found.text[last] != which or last <= reached.get(which, -1):
                    continue
                licence = licence_of.get(digest(texts[which][found.start[at]:found.end[last]]))
                if licence:
                    reached[which] = last
                    yield which, licence
                    break

    def find(frames):
        for frame in frames:
            rows = [(frame["doc_id"].iloc[first + i], licence, "passage", 1)
                    for first, part in batches_of(list(frame["text"])) for i, licence in matches(part)]
            yield pd.DataFrame(rows, columns=["doc_id", "licence_id", "unit", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.filter("text IS NOT NULL").select("doc_id", words_of(F.col("text")).alias("text"))
            .mapInPandas(find, f"doc_id {kind}, licence_id string, unit string, times long"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences in documents: doc_id, licence_id, unit and times.

    ``unit`` is document, paragraph or line if the licence is all of it.  Texts of LONG words or
    more are also listed as passage, wherever they stand.
    ``known`` has licence_id and text.  A text without letters or digits matches nothing.
    Null texts have no licence.  Repeated rows are counted together.
    """
    parts = (docs.select("doc_id", canonical(F.col("text")).alias("text"))
             .select("doc_id", F.explode(units(F.col("text"))).alias("part")).filter("part.text <> ''"))
    digests = known_digests(known)
    entire = parts.select("doc_id", "part.unit", F.sha2("part.text", 256).alias("digest")).join(digests, "digest")
    return (entire.select("doc_id", "licence_id", "unit", F.lit(1).cast("long").alias("times")).union(find_passages(docs, known))
            .groupBy("doc_id", "licence_id", "unit").agg(F.sum("times").alias("times")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    known = spark.createDataFrame(list(LICENCES), "licence_id string, text string")
    return find_licences(load_tables(spark, tables_dir, ["documents"])["documents"], F.broadcast(known))
