"""Result columns of the identifier, mixing and language operators against plain Python."""
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from refundlens.llm import identifiers, language, mixing

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_identifiers(text):
    def luhn(n):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(n))) % 10 == 0

    def sound(kind, found):
        n = re.sub("[^0-9]", "", found)
        return (kind == 0 or kind == 1 and all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in found.split("."))
                or kind == 2 and 12 <= len(n) <= 19 and luhn(n) or kind == 3 and 9 <= len(n) <= 15)

    return sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if sound(k, m[0]))


def test_identifier_columns_equal_plain_patterns(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    # Identifiers made up for the test, some of them with absurdly many digits.
    odd = ["0" * 5000 + ".1.1.1", "1.2.3." + "0" * 5000 + "9", "9" * 5000, None, "", "a@b.c 4111 1111 1111 1111 +1 555 010 9999, 10.0.0.1 x@y.z"]
    docs = docs.union(spark.createDataFrame([(1_000_000 + k, t) for k, t in enumerate(odd)], docs.schema))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = {r.doc_id: r for r in identifiers.personal_data(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        want, row = plain_identifiers(text), rows[doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k, _ in want) for kind in range(4)]
        spans = ",".join(f"{identifiers.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and set(spans.split(",")) - {""} <= set(row.spans.split(","))
    assert [rows[1_000_005][f"n_{k}"] for k in identifiers.KINDS] == [2, 1, 1, 1]


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, again and again, until no source is above its limit."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    want, left = {}, float(sum(sizes.values()))
    while weight:
        share = {s: w * left / sum(weight.values()) for s, w in weight.items()}
        above = [s for s in share if share[s] > most * sizes[s]]
        if not above:
            return want | share
        for s in above:
            want[s] = most * sizes[s]
            left -= want[s]
            del weight[s]
    return want


@pytest.mark.parametrize("sizes", [dict(a=100, b=100, c=100, d=100), dict(a=50, b=20, c=10), dict(a=40), dict(a=10, b=1000, c=1000),
                                   {"a": 5, "b": 5, "c": 5, "d": 5000, None: 5}, dict(a=0, b=0)])
def test_targets_of_equal_sources(spark, sizes):
    rows = [(k, s, 5 if n >= 5 else 0) for s, n in sizes.items() for k in range(max(1, n // 5))]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes)) and sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_held_out_texts_change_no_other_prediction(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    held = language.held_out()
    changed = docs.withColumn("text", F.when(held, F.concat(F.lit("zzz qqq "), F.reverse("text"))).otherwise(F.col("text")))
    changed.write.parquet(f"{tmp_path}/documents.parquet")
    one, two = (sorted(map(tuple, language.document_language(spark, d).filter("not held_out").collect()))
                for d in (f"{data_dir}/sf0.001", str(tmp_path)))
    assert one == two


def test_only_letters_have_a_language():
    assert [language.has_letter(t) for t in ("½ ² ①", "12 _ -", "é", "漢", "")] == [False, False, True, True, False]
