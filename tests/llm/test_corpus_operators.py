"""Corpus operators against brute-force versions, on small rows made up for the tests."""
import collections
import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from refundlens.llm import (decontaminate, exact_copies, fixity, identifiers, language, licences, mixing, near_copies, quality,
                            repeats)
from refundlens.llm.groups import components

SCHEMA = "doc_id long, text string, lang string, source string, score string, copy string, hash string, id string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no ru".split() for b in "lan tor vis mek pon rud sif".split()]


def prose(seed: int, n: int) -> list:
    return list(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, source="web"):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, source, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    base = prose(1, 300)
    texts = [None, "", " ", "word", "word", "no " * 400, " ".join(base), " ".join(base), " ".join(base[:200] + ["new"] + base[201:]),
             "x" * 300_000, "1" * 50_000, "@" * 50_000, "퟿\U0001F600 çé " * 50]
    rows = table(spark, texts)
    return rows.union(rows.filter("doc_id = 6")).union(rows.filter("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))


OPERATORS = {
    "exact copies": exact_copies.find_exact_copies, "near copies": near_copies.find_near_copies,
    "repeats": repeats.find_repeats, "identifiers": identifiers.find_identifiers, "mix": mixing.mix_sources,
    "exact copies dropped": exact_copies.drop_exact_copies, "near copies dropped": near_copies.drop_near_copies,
    "leaks": lambda docs: decontaminate.drop_leaks(docs, docs.limit(0).withColumn("item_id", F.lit(1))),
    "licences": lambda docs: licences.find_licences(docs, docs.sparkSession.createDataFrame([("L", "Word")], "licence_id string, text string")),
    "quality": lambda docs: quality.score_quality(docs, quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")))),
    "language": lambda docs: language.predict_language(docs, language.fit_language(
        docs.select("doc_id", "text", F.lit("aa").alias("label")), language.document_frequencies(docs))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    assert OPERATORS[name](odd).collect() is not None
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_exact_copies_keep_the_largest_id(spark):
    texts = ["a", None, "b", "a", "", "long. " * 2000, "long. " * 2000, "long. " * 1999 + "long! ", "A"]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies.find_exact_copies(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        same = [k for k, u in enumerate(texts) if (u or "") == (t or "")]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest())


def test_an_ambiguous_chunk_identifier_is_noticed(spark):
    parts = spark.createDataFrame([([(1, 10), (2, 20)],), ([(1, 11)],), ([(2, 20)],)], "parts array<struct<id: long, check: long>>")
    assert [r.id for r in exact_copies.ambiguous_identifiers(parts).collect()] == [1]


def test_near_copies_against_all_pairs(spark):
    texts = []
    for group in range(6):
        base = prose(group, 120)
        for copy in range(8):
            edited = list(base)
            for k in np.random.default_rng(100 * group + copy).choice(120, copy, replace=False):
                edited[k] = "changed"
            texts.append(" ".join(edited))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    degree = collections.Counter(itertools.chain(*links))
    got = {r.doc_id: r for r in near_copies.find_near_copies(table(spark, texts)).collect()}
    assert {i: got[i].links for i in got} == {i: degree[i] for i in range(len(texts))}
    assert all(got[i].class_id == got[j].class_id for i, j in links)
    assert len({r.class_id for r in got.values()}) == near_copies_classes(len(texts), links)


def near_copies_classes(n, links):
    root = list(range(n))
    for _ in range(n):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return len(set(root))


def test_large_buckets_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    base = prose(3, 200)
    texts = [" ".join(base[:k] + [f"edit{k}"] + base[k + 1:]) for k in range(0, 200, 10)]
    rows = near_copies.find_near_copies(table(spark, texts)).collect()
    assert {r.class_id for r in rows} == {0} and {r.links for r in rows} == {len(texts) - 1}


def test_pairs_stay_candidates_while_the_threshold_is_likely():
    assert near_copies.least_matches(5) <= 1 and near_copies.least_matches(125) > 70


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)], "a long, b long")
    roots = {r.id: r.root for r in components(links).collect()}
    assert roots == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 130)}}


def test_mix_meets_capped_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), s) for i, s in enumerate(["a"] * 900 + ["b"] * 30 + ["c"] * 200 + [None] * 100)],
                                 "doc_id long, text string, source string")
    sizes = mixing.document_sizes(docs)
    target = {r.source: r for r in mixing.source_targets(sizes).collect()}
    total = sum(r.source_size for r in target.values())
    want, left, weight = {}, total, dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    while True:  # share by weight, again and again, until no source is above its limit
        share = {s: w * left / sum(weight.values()) for s, w in weight.items()}
        above = [s for s in share if share[s] > 3 * target[s].source_size]
        if not above:
            break
        for s in above:
            want[s] = 3 * target[s].source_size
            left -= want[s]
            del weight[s]
    assert {s: pytest.approx(r.target) for s, r in target.items()} == want | share
    mixed = mixing.mix_sources(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert all(abs(r.n - target[r.source].target) <= 0.05 * target[r.source].target + 7 for r in mixed)


def test_reparameterised_questions_are_leaks_and_mixed_up_ones_are_not(spark):
    item = "A train leaves the town at 9 and Anna rides 40 miles to meet Bob before Anna walks 3 miles home with the dog"
    other = item.replace("Anna", "Maria").replace("Bob", "Ivan").replace("40", "75").replace("miles", "km")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    texts = ["Before it. " + item + " and so on", "Before it. " + other, item.replace("Anna walks", "Peter walks"), " ".join(prose(5, 200)), None]
    got = {r.doc_id: (r.item_id, r.verbatim) for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect()}
    assert got == {0: (7, True), 1: (7, False)}


def test_a_long_quote_from_a_longer_item_is_a_leak(spark):
    item = prose(100, 400)
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    texts = [" ".join(prose(101, 50) + item[100:250] + prose(102, 50)), " ".join(prose(103, 50) + item[100:130] + prose(104, 50))]
    got = {r.doc_id: r.coverage for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect()}
    assert got == {0: pytest.approx(146 / 396)}


def test_fixed_formats_equal_plain_patterns():
    text = ("a.b@c.d_e@f.g x@y @@ me@host.org. 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111 1111 1111 4111-1111-1111-1112 "
            "+1 (555) 010-9999, +12 3 0.0.0.0 a@b-c.d-e")
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def sound(kind, found):
        n = re.sub("[^0-9]", "", found)
        return (kind == 0 or kind == 1 and max(map(int, found.split("."))) < 256 or kind == 3 and 9 <= len(n) <= 15
                or kind == 2 and 12 <= len(n) <= 19 and identifiers.passes_luhn(n))

    want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if sound(k, m[0]))
    assert identifiers.fixed_formats(text) == want and len(want) >= 6


def test_patterns_reveal_identifiers_in_looser_formats(spark):
    # Phone numbers made up for the test: with a country code they are seeds, the last one has none.
    texts = [f"{' '.join(prose(k, 20))} call me +1 555 010 {1000 + k} soon" for k in range(12)] + ["please call me 5550107777 now", "room 5550107777 is free"]
    got = {r.doc_id: r.learned for r in identifiers.find_identifiers(table(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[12]] == [(3, 15, 25)] and not got[13]


def test_patterns_recover_hidden_phone_numbers(spark):
    """Phone numbers made up for the test: a third lack the country code, and as many other numbers have no such wording."""
    openings = ["call me", "my mobile", "text us", "ring dad"]
    texts = [f"{' '.join(prose(200 + k, 30))} {openings[k % 4]} {'555' if k % 3 == 0 else '+1 555'}{' ' if k % 3 else ''}010{1000 + k} {' '.join(prose(300 + k, 20))}"
             for k in range(96)] + [f"{' '.join(prose(400 + k, 30))} 555010{2000 + k} {' '.join(prose(500 + k, 20))}" for k in range(32)]
    learned = {r.doc_id for r in identifiers.find_identifiers(table(spark, texts)).filter(F.size("learned") > 0).collect()}
    hidden = {k for k in range(96) if k % 3 == 0}
    assert len(learned & hidden) >= 0.9 * len(hidden) and learned <= hidden


def test_repeats_find_exact_and_edited_passages(spark):
    passage = prose(9, 90)
    edited = passage[:40] + ["other", "words"] + passage[42:]
    texts = [" ".join(prose(20, 80) + passage + prose(21, 50)), " ".join(prose(22, 30) + passage + prose(23, 60)),
             " ".join(edited), " ".join(prose(24, 400)), " ".join(passage[:40])]
    rows = {r.doc_id: r for r in repeats.find_repeats(table(spark, texts)).collect()}
    assert set(rows) == {1, 2} and {r.source_id for r in rows.values()} == {0}
    assert texts[1][rows[1].start:rows[1].end] == texts[0][rows[1].source_start:rows[1].source_end] == " ".join(passage)
    assert rows[2].words == 90 and rows[2].similarity == pytest.approx(88 / 90)


def test_repeats_of_one_word_find_a_source_that_is_long_enough(spark):
    texts = ["no " * 20 + " ".join(prose(30, 60)), "no " * 60, " ".join(prose(31, 20)) + " no" * 300, "no " * 200]
    rows = [r for r in repeats.find_repeats(table(spark, texts)).collect() if r.words >= 50]
    assert {(2, 1), (3, 1), (3, 2)} <= {(r.doc_id, r.source_id) for r in rows}


def test_two_passages_in_one_pair_of_documents(spark):
    one, two = prose(40, 60), prose(41, 60)
    texts = [" ".join(prose(42, 30) + one + prose(43, 100) + two + prose(44, 30)),
             " ".join(prose(45, 20) + one + prose(48, 100) + two + prose(47, 20))]
    rows = repeats.find_repeats(table(spark, texts)).collect()
    assert {texts[1][r.start:r.end] for r in rows} == {texts[0][r.source_start:r.source_end] for r in rows} == {" ".join(one), " ".join(two)}


def test_a_passage_whose_pieces_stand_in_earlier_documents(spark):
    pieces = [prose(60 + k, 40) for k in range(3)]
    whole = sum(pieces, [])
    texts = [" ".join(prose(70 + k, 30) + piece + prose(80 + k, 30)) for k, piece in enumerate(pieces)]
    texts += [" ".join(prose(90 + k, 40) + part + prose(95 + k, 40)) for k, part in enumerate([whole, whole, whole[35:85], pieces[0] + whole[40:50]])]
    rows = repeats.find_repeats(table(spark, texts)).collect()
    assert {(r.doc_id, r.source_id) for r in rows} == {(4, 3), (5, 3), (6, 3)}
    assert {" ".join(whole), " ".join(whole[35:85])} == {texts[r.doc_id][r.start:r.end] for r in rows if r.doc_id < 6}


def test_licences_in_other_spelling_and_layout(spark):
    from refundlens.llm.licence_texts import LICENCES
    mit = dict(reversed(LICENCES))["MIT"]
    texts = ["Copyright (c) 2020 Somebody\n" + mit.upper().replace("\n", " \n "), "Text.\nReleased under the MIT licence!\nMore.", "MIT", None]
    known = spark.createDataFrame(list(LICENCES), "licence_id string, text string")
    got = {(r.doc_id, r.licence_id, r.unit) for r in licences.find_licences(table(spark, texts), known).collect()}
    assert (0, "MIT", "document") in got and (1, "MIT", "line") in got and {d for d, *_ in got} == {0, 1}


def test_long_licences_and_texts_inside_longer_files(spark):
    from refundlens.llm.licence_texts import LICENCES
    full = {name: max((t for n, t in LICENCES if n == name), key=len) for name, _ in LICENCES}
    notice = """# Tool is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os"""
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC"]
    texts = ["Read me first.\n\n" + " ".join(full[name].split()) + "\n\nThe end." for name in names] + [notice, "It is not licensed under CC BY 4.0."]
    known = spark.createDataFrame(list(LICENCES), "licence_id string, text string")
    got = {(r.doc_id, r.licence_id) for r in licences.find_licences(table(spark, texts), known).collect()}
    assert got == {*enumerate(names), (len(names), "GPL-3.0-or-later")}


def test_licence_passages_against_a_search_in_words(spark):
    # Licence texts made up for the test; one begins like another, and one holds a third.
    short, other = prose(301, 25), prose(302, 30)
    texts = {"A": short, "A-long": short + prose(303, 40), "B": prose(304, 20) + other + ["end"], "C": other, "too short": prose(305, 19)}
    known = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()] + [("none", None)], "licence_id string, text string")
    rng = np.random.default_rng(306)
    docs = [sum([prose(int(rng.integers(1 << 30)), int(rng.integers(0, 60))) + texts[k] for k in rng.choice(list(texts), 4)], ["the"]) for _ in range(60)]
    docs += [short[:24], short + short, texts["B"][1:], []]

    def times(doc):
        at = {(i, i + len(w), k) for k, w in texts.items() if len(w) >= licences.LONG for i in range(len(doc)) if doc[i:i + len(w)] == w}
        return collections.Counter(k for i, j, k in at if not any(a <= i and j <= b and (a, b) != (i, j) for a, b, _ in at))

    rows = licences.find_licences(table(spark, [", ".join(d).upper() for d in docs]), known).filter("unit = 'passage'").collect()
    assert {(r.doc_id, r.licence_id): r.times for r in rows} == {(i, k): n for i, d in enumerate(docs) for k, n in times(d).items()}


def test_audit_locates_changed_lost_and_added_records(spark):
    # Records made up for the test; the second replica is damaged on purpose.
    rows = [(f"f{k % 3}", k * 400_000, bytes([k]) * 50) for k in range(90)]
    left = spark.createDataFrame(rows, "file string, offset long, record binary")
    hurt = [(f, o, b"?" if o == 4_000_000 else r) for f, o, r in rows if o != 8_000_000] + [("f9", 0, b"new"), (None, 1, b"")]
    right = spark.createDataFrame(hurt, left.schema)
    got = {(r.file, r.offset, r.status) for r in fixity.audit_replicas(left, right).collect()}
    assert got == {("f1", 4_000_000, "changed"), ("f2", 8_000_000, "missing_right"), ("f9", 0, "missing_left")}
    assert fixity.audit_replicas(left, left).count() == 0 == fixity.audit_replicas(left.limit(0), left.limit(0)).count()


def test_archive_records_are_split_at_their_lengths():
    import gzip
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert [r[1:] for r in fixity.warc_records("a", record + record + b"cut")] == [(0, record), (len(record), record), (2 * len(record), b"cut")]
    packed = gzip.compress(record)
    assert [r[1:] for r in fixity.warc_records("a", packed * 2)] == [(0, packed), (len(packed), packed)]


def test_audit_of_archive_files(spark, tmp_path):
    # Archives made up for the test; one record of the second copy is damaged on purpose.
    import gzip

    def record(k):
        return b"WARC/1.1\r\nContent-Length: 7\r\n\r\npage %02d\r\n\r\n" % k

    sides = []
    for side, hurt in (("one", None), ("two", 11)):
        folder = tmp_path / side
        folder.mkdir()
        plain = [record(k).replace(b"page", b"pagf") if k == hurt else record(k) for k in range(20)]
        (folder / "a.warc").write_bytes(b"".join(plain))
        (folder / "b.warc.gz").write_bytes(b"".join(gzip.compress(record(k), mtime=0) for k in range(20)))
        (folder / "empty.warc").write_bytes(b"")
        sides.append(fixity.read_warc(spark, folder.as_uri()))
    assert sides[0].count() == 40
    assert [tuple(r) for r in fixity.audit_replicas(*sides).collect()] == [("a.warc", 11 * len(record(0)), len(record(0)), len(record(0)), "changed")]


def auc(score, label):
    order = np.argsort(np.argsort(score)) + 1
    ones = label == 1
    return (order[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_words_of_texts_without_a_label_have_vectors(spark):
    docs = table(spark, [" ".join(prose(110 + k, 30)) for k in range(20)] + ["quagga zebra okapi"])
    vectors, _ = quality.fit_quality(docs, docs.filter("doc_id < 20").select("doc_id", (F.col("doc_id") % 2).alias("label")))
    assert vectors[quality.tokens(["quagga zebra okapi"])[0]].any(axis=1).all()


def test_held_out_quality_and_language(spark, sf001):
    scored = quality.text_quality(spark, sf001).filter("held_out").toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").toPandas()
    both = scored.merge(labels, on="doc_id")
    assert auc(both["score"].to_numpy(), both["quality"].to_numpy()) > 0.97
    guess = language.document_language(spark, sf001).filter("held_out")
    known = guess.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_pipeline_keeps_columns_and_every_decision(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*columns, "copy"]
    kept = mixed.select("doc_id", "text").distinct()
    assert kept.count() == kept.select("text").distinct().count() > 0.6 * docs.select("text").distinct().count()
