"""Literal vectors for the text rules, on rows built here (all text is made up for the test)."""
import pytest
from pyspark.sql import functions as F

from refundlens.functions import text as T


def _eval(spark, rows, schema, *cols):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("note,expected", [
    ("Replacement was declined by cx, refund only", "declined_or_not_given"),
    ("both offered, cx opted for refund", "declined_or_not_given"),
    ("refund + replacement both done", "both_remedies_stated"),
    ("refunded and also shipped a rplc", "both_remedies_stated"),
    ("  BOTH  issued\t", "both_remedies_stated"),
    ("will reship tomorrow", "replacement_mentioned"),
    ("checked photos", "none"),
    (None, "none"),
])
def test_replacement_signal(spark, note, expected):
    got = _eval(spark, [(note,)], "n string", T.replacement_signal("n"))
    assert got == [(expected,)]


@pytest.mark.parametrize("note,message,topic,source", [
    ("cx charged twice on card", "where is my parcel", "dup_payment", "notes"),
    ("ok", "courier lost my parcel", "lost_transit", "message"),
    ("small Incident noted", None, "damaged_wrong", "notes"),
    ("Cancel before   shipping", None, "cancel", "notes"),
    (None, None, "unknown", "none"),
    ("goodwill credit as a gesture", "", "goodwill", "notes"),
])
def test_infer_topic(spark, note, message, topic, source):
    t, s = T.topic_parts("n", "m")
    assert _eval(spark, [(note, message)], "n string, m string", t, s) == [(topic, source)]


@pytest.mark.parametrize("note,expected", [
    ("", True), ("  ok.  ", True), ("done (sop 4.2)", True), ("(sop 1.1) (sop 2)", True),
    ("-", True), ("CLOSED!!", True), ("refund issued", False), ("ok, item damaged", False),
])
def test_low_info(spark, note, expected):
    assert _eval(spark, [(note,)], "n string", T.low_info("n")) == [(expected,)]


def test_classification_flags(spark):
    rows = [("damaged_wrong", "none", "GW-OTHER"), ("goodwill", "none", "GW-OTHER"),
            ("cancel", "both_remedies_stated", "CANCEL"), ("unknown", "none", None),
            ("warranty", "none", None)]
    df = spark.createDataFrame(rows, "t string, s string, c string")
    cols = T.classification_columns("t", "s", "c")
    got = [tuple(r) for r in df.select(*[cols[k].alias(k) for k in cols]).collect()]
    assert got == [
        ("DOA-REPL|LOST-TRANSIT", False, True, False, True),
        ("GW-OTHER", True, False, False, False),
        ("CANCEL", True, False, False, True),
        ("", None, False, False, False),
        ("DOA-REPL|WTY-BUYBACK", False, False, True, True),
    ]


def test_note_amounts(spark):
    df = spark.createDataFrame([("refunded Rs. 1299 (450) and rs1200000",), (None,)], "n string")
    got = [r[0] for r in df.select(T.note_amounts("n")).collect()]
    assert got == [[1299, 450, 120000], []]
