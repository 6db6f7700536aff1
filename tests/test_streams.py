"""Streams over small exports that arrive in several orders, and restarts."""
import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refundlens.functions import text
from refundlens.plans import canonical
from refundlens.sources.tables import load_table
from refundlens.streaming import canonical_stream, incremental
from tests.helpers import spark_rows


def arrivals(tickets, folder, parts, backwards=False):
    """The export as ``parts`` files in the order of export, or the other way round; returns the folder."""
    days = tickets.select(F.min("exported_at"), F.max("exported_at")).first()
    step = (days[1] - days[0]) / parts + datetime.timedelta(seconds=1)
    for k in reversed(range(parts)) if backwards else range(parts):  # files are read in the order in which they were written
        part = tickets.where((F.col("exported_at") >= F.lit(days[0] + k * step)) & (F.col("exported_at") < F.lit(days[0] + (k + 1) * step)))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{k:02d}")
    return folder


def test_the_winning_copies_are_followed_without_python_per_ticket(spark, data_dir, capsys):
    tickets = load_table(spark, f"{data_dir}/odd", "tickets")
    canonical_stream.winner_changes(spark.readStream.schema(tickets.schema).parquet(f"{data_dir}/odd/tickets.parquet")).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_an_alert_of_a_copy_that_loses_later_is_withdrawn_or_corrected(spark, data_dir, tmp_path):
    """Exports made up for the test: each ticket's legacy copy comes first, then a helpdesk copy that beats it."""
    template = load_table(spark, f"{data_dir}/sf0.001", "tickets").limit(1).drop("ticket_id", "export_seq", "source_system", "replacement_issued")
    template = template.withColumns({"refund_amount_inr": F.lit("100"), "agent_notes": F.lit("ok"), "created_at": F.lit("2025-01-05 10:00")})
    got = []
    for k, rows in enumerate([[("a", "legacy_fd", "Y"), ("b", "legacy_fd", "Y"), ("c", "helpdesk", "Y")],
                              [("a", "helpdesk", "N"), ("b", "helpdesk", "Y"), ("c", "legacy_fd", "N")]]):
        copies = spark.createDataFrame([(*r, k) for r in rows], "ticket_id string, source_system string, replacement_issued string, export_seq long")
        table = template.crossJoin(copies)
        table.coalesce(1).write.parquet(f"{tmp_path}/source/{k}")
        paths = canonical_stream.run_canonical_stream(spark, f"{tmp_path}/source/*", table.schema, f"{tmp_path}/work")
        got.append({r.ticket_id: str(r.amount) for r in canonical_stream.current_alerts(spark, paths["alerts"]).collect()})
    assert got == [{"a": "1.0000", "b": "1.0000", "c": "100.0000"}, {"b": "100.0000", "c": "100.0000"}]


def test_alerts_keep_no_state_for_every_ticket(spark, data_dir, tmp_path):
    tickets = load_table(spark, f"{data_dir}/odd", "tickets")
    source = arrivals(tickets, f"{tmp_path}/source", 3, backwards=True)
    paths = canonical_stream.run_canonical_stream(spark, f"{source}/*", tickets.schema, f"{tmp_path}/work", files_per_trigger=1, totals=False)
    won = canonical.canonical_refunds(tickets).where(F.col("replacement_issued") == "Y")
    won = won.where(text.replacement_signal("agent_notes") != "declined_or_not_given").select("ticket_id", "amount_norm", "source_system")
    want = spark_rows(won)
    assert spark_rows(canonical_stream.current_alerts(spark, paths["alerts"])) == want and len(want) > 10
    assert not list(tmp_path.glob("work/*/state"))


def test_stored_rows_are_not_written_again_by_later_batches(spark, data_dir, tmp_path):
    tickets = load_table(spark, f"{data_dir}/sf0.001", "tickets")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tickets.schema.fields)
    for n in range(3):
        incremental.merge_batch(tickets.where(F.col("export_seq") % 3 == n), n, f"{tmp_path}/store", schema)
    files = [pq.ParquetFile(f) for f in tmp_path.rglob("*.parquet")]
    assert sum(f.metadata.num_rows for f in files if "customer_message" in f.schema.names) == tickets.count()


def test_fractions_of_a_paisa_are_kept(spark, data_dir, tmp_path):
    template = load_table(spark, f"{data_dir}/sf0.001", "tickets").limit(1).drop("ticket_id", "export_seq")
    rows = template.withColumns({"source_system": F.lit("legacy_fd"), "refund_amount_inr": F.lit("1234.56"), "replacement_issued": F.lit("Y"),
                                 "agent_notes": F.lit("ok"), "created_at": F.lit("2025-01-05 10:00")})
    rows = rows.crossJoin(spark.range(3).select(F.format_string("T%d", "id").alias("ticket_id"), F.col("id").alias("export_seq")))
    rows.write.parquet(f"{tmp_path}/source")
    paths = canonical_stream.run_canonical_stream(spark, f"{tmp_path}/source", rows.schema, f"{tmp_path}/work")
    assert {str(r.amount) for r in canonical_stream.current_alerts(spark, paths["alerts"]).collect()} == {"12.3456"}
    assert [str(r.refund_value) for r in canonical_stream.latest_totals(spark, paths["totals"]).collect()] == ["37.04"]
