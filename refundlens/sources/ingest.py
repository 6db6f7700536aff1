"""Typing the raw ticket export, published report tables and input checksums."""
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.functions import parsing as P

TYPED_COLUMNS = ["ticket_id", "source_system", "export_seq", "created_ts", "first_response_ts", "resolved_ts",
                 "amount_raw", "transfers_num", "csat_num", "parse_errors"]

_PARSED = [("created_at", "created_ts", "ts"), ("first_response_at", "first_response_ts", "ts"),
           ("resolved_at", "resolved_ts", "ts"), ("refund_amount_inr", "amount_raw", "amount"),
           ("transfers", "transfers_num", "double"), ("csat_score", "csat_num", "double")]


def _parse(c: Column, kind: str) -> Column:
    if kind == "ts":
        return P.minute_timestamp(c)
    if kind == "amount":
        return P.plain_number(c)
    return P.plain_number(c, "double")


def typed_export(tickets: DataFrame) -> DataFrame:
    """All source columns plus the typed fields and ``parse_errors`` (present but unparseable)."""
    cols, errors = {}, []
    for src, out, kind in _PARSED:
        present = P.null_if_missing(src)
        parsed = _parse(present, kind)
        cols[out] = parsed
        errors.append(F.when(present.isNotNull() & parsed.isNull(), 1).otherwise(0))
    total = errors[0]
    for e in errors[1:]:
        total = total + e
    return tickets.withColumns(cols).withColumn("parse_errors", total.cast("int"))


def write_typed(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


# Declared schemas of the published report tables; reading never infers types.
PUBLISHED_SCHEMAS = {
    "reason_summary": "refund_reason_code string, refund_count bigint, refund_value decimal(22,2), "
                      "average_refund double, median_refund double, pct_of_count double, pct_of_value double, "
                      "report_rank int",
    "bridge_with_total": "quarter string, raw_refund_rows bigint, raw_export_inr decimal(22,2), "
                         "duplicate_refund_rows_removed bigint, less_reimport_duplicates_inr decimal(22,2), "
                         "less_legacy_paise_scaling_inr decimal(22,2), canonical_refund_rows bigint, "
                         "canonical_inr decimal(22,2), bridge_check_inr decimal(22,2)",
    "agent_peer_zscore": "agent_id string, team string, attended bigint, refund_count bigint, refund_attended bigint, "
                         "refund_rate double, team_att bigint, team_ref bigint, team_rate double, z_vs_team double, "
                         "outside_normal_range boolean",
    "target_sensitivity": "scenario string, residual_rate double, confirmed_per_quarter double, "
                          "avoided_per_quarter double, saving_per_quarter double, pct_of_quarterly_refund_value double",
}


def read_published(spark: SparkSession, out_dir: str, names=None) -> dict:
    """Read the published tables back with their declared schemas; one error names every missing table."""
    from refundlens.sources.tables import MissingInputError
    from pyspark.errors import AnalysisException
    out, missing = {}, []
    for name in names or PUBLISHED_SCHEMAS:
        try:
            out[name] = spark.read.schema(PUBLISHED_SCHEMAS[name]).parquet(f"{out_dir.rstrip('/')}/{name}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingInputError(f"missing published table(s) under {out_dir}: {', '.join(missing)}")
    return out


def _stream_digests(batches):
    """SHA-256 of each listed file, read in 8 MB chunks inside the task (no size limit per file)."""
    import hashlib

    from pyarrow import fs
    for pdf in batches:
        digests = []
        for path in pdf["path"]:
            uri = "file://" + path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path
            filesystem, inner = fs.FileSystem.from_uri(uri)
            h = hashlib.sha256()
            with filesystem.open_input_stream(inner) as f:
                while True:
                    chunk = f.read(8 << 20)
                    if not chunk:
                        break
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pdf.assign(sha256=digests)


def file_digests(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """(file_name, bytes, sha256) of every file below ``root``, named by its path from there, hashed by the executors.

    The listing reads no file content; each task streams its files through
    SHA-256, so files of any size are fine and hashing spreads over the cluster.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(root)
               .select("path", "length"))
    hashed = listing.mapInPandas(_stream_digests, "path string, length long, sha256 string")
    folder = re.sub(r"^[a-z0-9]+:/*", "/", root.rstrip("/")) + "/"
    return hashed.select(F.expr("substring(path, position(:folder, path) + length(:folder))".replace(":folder", repr(folder)))
                         .alias("file_name"),
                         F.col("length").alias("bytes"), "sha256")


def verify_manifest(digests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file: ok, changed, missing (listed, not found) or unlisted (found, not listed)."""
    m = manifest.select("file_name", F.col("sha256").alias("expected_sha256"))
    j = digests.join(m, "file_name", "full")
    status = (F.when(F.col("sha256").isNull(), F.lit("missing"))
              .when(F.col("expected_sha256").isNull(), F.lit("unlisted"))
              .when(F.col("sha256") == F.col("expected_sha256"), F.lit("ok")).otherwise(F.lit("changed")))
    return j.select("file_name", "bytes", "expected_sha256", F.col("sha256").alias("actual_sha256"),
                    status.alias("status"), (status == "ok").alias("passed"))


def _typed_export_sql() -> str:
    def present(c):
        return f"CASE WHEN lower(trim({c})) NOT IN ('na', 'n/a', 'null', 'none', '') THEN {c} END"

    def ts(c):
        return (f"CASE WHEN regexp_full_match({present(c)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_CAST({c} AS TIMESTAMP) END")

    def num(c, t):
        return (f"CASE WHEN regexp_full_match(trim({present(c)}), '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN TRY_CAST(trim({c}) AS {t}) END")

    parsed = {"created_ts": ("created_at", ts("created_at")),
              "first_response_ts": ("first_response_at", ts("first_response_at")),
              "resolved_ts": ("resolved_at", ts("resolved_at")),
              "amount_raw": ("refund_amount_inr", num("refund_amount_inr", "DECIMAL(18,2)")),
              "transfers_num": ("transfers", num("transfers", "DOUBLE")),
              "csat_num": ("csat_score", num("csat_score", "DOUBLE"))}
    errors = " + ".join(f"CASE WHEN ({present(src)}) IS NOT NULL AND ({expr}) IS NULL THEN 1 ELSE 0 END"
                        for src, expr in parsed.values())
    cols = ",\n  ".join(f"{expr} AS {name}" for name, (src, expr) in parsed.items())
    return f"""
SELECT ticket_id, source_system, export_seq,
  {cols},
  CAST({errors} AS INTEGER) AS parse_errors
FROM tickets"""


# Cross-check SQL (DuckDB).
INGEST_TICKET_EXPORT_SQL = _typed_export_sql()
