"""Checksums against a manifest: a brute-force digest per file, and a changed file is caught."""
import hashlib
import os
import shutil
import tempfile

from refundlens import audit_jobs
from refundlens.sources import ingest


def test_digests_match_and_changes_are_caught(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products.parquet", "agents.parquet"):
        shutil.copyfile(os.path.join(sf001, name), os.path.join(folder, name))
    digests = ingest.file_digests(spark, folder, "*.parquet")
    got = {r.file_name: r.sha256 for r in digests.collect()}
    want = {n: hashlib.sha256(open(os.path.join(folder, n), "rb").read()).hexdigest() for n in os.listdir(folder)}
    assert got == want
    manifest = spark.createDataFrame([("products.parquet", want["products.parquet"]), ("agents.parquet", "0" * 64),
                                      ("gone.parquet", "1" * 64)], "file_name string, sha256 string")
    status = {r.file_name: r.status for r in ingest.verify_manifest(digests, manifest).collect()}
    assert status == {"products.parquet": "ok", "agents.parquet": "changed", "gone.parquet": "missing"}


def test_a_changed_part_file_inside_a_table_folder_is_reported(spark):
    folder, manifest = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/manifest"
    os.makedirs(f"{folder}/tickets")
    for name in ("tickets/part-0.csv", "tickets/part-1.csv", "notes.txt"):
        with open(f"{folder}/{name}", "w") as f:
            f.write(name)
    audit_jobs.record_manifest(spark, folder, manifest)
    with open(f"{folder}/tickets/part-1.csv", "a") as f:
        f.write("changed")
    status = {r.file_name: r.status for r in audit_jobs.verify_manifest(spark, folder, manifest).collect()}
    assert status == {"tickets/part-0.csv": "ok", "tickets/part-1.csv": "changed", "notes.txt": "ok"}
