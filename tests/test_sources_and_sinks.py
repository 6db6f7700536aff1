"""Inputs that must fail loudly, and sinks that must not overwrite by accident."""
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from refundlens import audit_jobs
from refundlens.sources.tables import MissingInputError, SchemaError, load_tables, require_columns


def test_one_error_names_every_missing_table(spark, sf001):
    with pytest.raises(MissingInputError) as err:
        load_tables(spark, sf001, ["tickets", "no_such_a", "no_such_b"])
    assert "no_such_a" in str(err.value) and "no_such_b" in str(err.value)


def test_missing_required_column_fails(spark, sf001):
    tickets = load_tables(spark, sf001, ["tickets"])["tickets"].drop("export_seq")
    with pytest.raises(SchemaError):
        require_columns(tickets, "tickets")


def test_csv_export_reads_as_text_with_quoted_newlines(spark):
    # Made-up rows for the test: a quoted note spans two lines and contains a doubled quote.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "tickets.csv"), "w") as f:
        f.write('ticket_id,agent_notes,refund_amount_inr\nTK1,"line one\nline ""two""",NA\nTK2,ok,1299.00\n')
    df = load_tables(spark, folder, ["tickets"], fmt="csv", check=False)["tickets"]
    rows = {r.ticket_id: r for r in df.collect()}
    assert rows["TK1"].agent_notes == 'line one\nline "two"'
    assert rows["TK2"].refund_amount_inr == "1299.00"
    assert dict(df.dtypes)["refund_amount_inr"] == "string"


def test_review_sheet_is_not_overwritten_unless_forced(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sheet")
    sheet = audit_jobs.build_review_sheet(spark, sf001)
    assert sheet.columns[-1] == "existing_prediction"
    audit_jobs.write_review_sheet(sheet, path)
    with pytest.raises(Exception):
        audit_jobs.write_review_sheet(sheet, path)
    audit_jobs.write_review_sheet(sheet, path, force=True)
    back = spark.read.option("header", True).csv(path)
    assert back.count() == sheet.count()
