"""Fixity audit of web archives: locate damaged records by comparing Merkle trees of two replicas.

Each record has a digest.  Records in an offset range of an archive file form a node,
whose digest covers their offsets, lengths and digests in order; FAN neighbouring
ranges form a node above, up to one root per file.  The audit compares roots and goes
down only below nodes that differ, so a sound file costs one comparison.
"""
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.storage import written

RANGE = 1 << 20
FAN = 16

_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def warc_records(name: str, data: bytes):
    """(file, offset, stored bytes) of each record in an archive, plain or compressed record by record.

    What follows the last sound record is returned as one record.
    """
    at = 0
    while at < len(data):
        if data[at:at + 2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            try:
                member.decompress(data[at:])
                end = len(data) - len(member.unused_data) if member.eof else len(data)
            except zlib.error:
                end = len(data)
        else:
            head = data.find(b"\r\n\r\n", at)
            length = _LENGTH.search(data, at, head) if head >= 0 else None
            end = min(head + 8 + int(length[1]), len(data)) if length else len(data)
        yield name, at, data[at:end]
        at = end


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archive files in a folder: file (its name), offset and record.

    A task holds one file at a time; Spark reads files of up to 2 GB.
    """
    def split(frames):
        for frame in frames:
            for file, data in zip(frame["path"], frame["content"]):
                rows = []
                for row in warc_records(file.rsplit("/", 1)[-1], data):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=["file", "offset", "record"])
                        rows = []
                yield pd.DataFrame(rows, columns=["file", "offset", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(split, "file string, offset long, record binary")


def record_digests(records: DataFrame) -> DataFrame:
    """file, offset, length and digest of each record; a null record has length 0."""
    record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select("file", "offset", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))


def nodes_above(nodes: DataFrame, place) -> DataFrame:
    """Nodes (file, place, digest) over ordered children (file, place, length, digest)."""
    children = F.array_sort(F.collect_list(F.struct("place", "length", "digest")))
    listed = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["length"], c["digest"])), ",")
    return nodes.groupBy("file", place.alias("above")).agg(F.sha2(listed, 256).alias("digest"), F.sum("length").alias("length")).select(
        "file", F.col("above").alias("place"), "length", "digest")


def tree(records: DataFrame, levels: int):
    """Tables of nodes (file, place, length, digest): the records first, the root of each file last."""
    out = [records.withColumnRenamed("offset", "place")]
    for level in range(levels):
        out.append(written(nodes_above(out[-1], F.floor(F.col("place") / (FAN if level else RANGE))), f"nodes-{level + 1}"))
    return out


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas of an archive (file, offset, record).

    Returns file, offset, left_length, right_length and status: changed, or missing on
    one side (missing_left, missing_right; its length is null).  Rows without a file or
    an offset can't be located and are ignored.  Rows that repeat a record of the same
    content count once; if one replica holds two contents at one offset, they are compared
    as a list.  Two empty replicas have no difference.
    """
    sides = []
    for records in (left, right):
        rows = record_digests(records).filter("file IS NOT NULL AND offset IS NOT NULL").distinct()
        rows = rows.groupBy("file", "offset").agg(F.sum("length").alias("length"),
                                                  F.array_join(F.sort_array(F.collect_set("digest")), "+").alias("digest"))
        sides.append(written(rows, "record-digests"))
    last = max([s.agg(F.max("offset")).first()[0] or 0 for s in sides])
    levels = 1
    while last // RANGE >= FAN ** (levels - 1):
        levels += 1
    trees = [tree(s, levels) for s in sides]
    suspects = None
    for level in range(levels, -1, -1):
        a, b = (t[level] for t in trees)
        if suspects is not None:
            above = F.floor(F.col("place") / (FAN if level else RANGE)).alias("above")
            a, b = (n.select("*", above).join(suspects, ["file", "above"], "left_semi").drop("above") for n in (a, b))
        a, b = (n.select("file", "place", F.col("length").alias(f"{s}_length"), F.col("digest").alias(f"{s}_digest")) for n, s in ((a, "left"), (b, "right")))
        differ = a.join(b, ["file", "place"], "full").filter(~F.col("left_digest").eqNullSafe(F.col("right_digest")))
        if level:
            suspects = written(differ.select("file", F.col("place").alias("above")), f"suspects-{level}")
    status = F.when(F.col("left_digest").isNull(), "missing_left").when(F.col("right_digest").isNull(), "missing_right").otherwise("changed")
    return differ.select("file", F.col("place").alias("offset"), "left_length", "right_length", status.alias("status"))
