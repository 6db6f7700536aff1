"""Corpus operators on random rows made up for the tests, compared with plain Python that tries everything."""
import numpy as np
import pandas as pd
import pytest

from refundlens.llm import decontaminate, fixity, repeats

WORDS = [a + b for a in "ba ce di fo gu ka le mi no ru".split() for b in "lan tor vis mek pon rud sif".split()]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(" ".join(t) for t in texts)), "doc_id long, text string")


def runs(words, size):
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_every_repeat_of_fifty_words_is_covered(spark, seed):
    rng = np.random.default_rng(seed)

    def prose(n):
        return list(rng.choice(WORDS, n))

    pool = [prose(int(n)) for n in rng.integers(15, 120, 12)]
    texts = [sum([prose(int(rng.integers(0, 40))) + pool[k] for k in rng.integers(0, len(pool), 4)], []) for _ in range(40)]
    rows = repeats.find_repeats(documents(spark, texts)).collect()
    earlier, repeating = set(), set()
    for doc, words in enumerate(texts):
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        found = [(r.start, r.end) for r in rows if r.doc_id == doc]
        for i, run in enumerate(runs(words, repeats.LEAST_WORDS)):
            if run in earlier:
                repeating.add(doc)
                start, end = ends[i] - len(words[i]), ends[i + repeats.LEAST_WORDS - 1]
                assert any(a < end and start < b for a, b in found), (doc, i)
        earlier.update(runs(words, repeats.LEAST_WORDS))
    assert repeating and repeating <= {r.doc_id for r in rows}
    for r in rows:
        assert r.source_id < r.doc_id and r.words >= repeats.LEAST_WORDS and r.similarity >= repeats.ALIKE


def test_an_edited_passage_is_found_though_pieces_of_it_stand_in_earlier_documents(spark):
    rng = np.random.default_rng(5)
    passage, other = list(rng.choice(WORDS, 80)), [list(rng.choice(WORDS, 30)) for _ in range(4)]
    edited = passage[:40] + ["changed"] + passage[41:]
    texts = [other[0] + passage[:30] + other[1], other[1] + passage[50:] + other[2], other[2] + passage + other[3], other[3][::-1] + edited + other[0][::-1]]
    rows = [r for r in repeats.find_repeats(documents(spark, texts)).collect() if r.doc_id == 3]
    assert [(r.source_id, r.words) for r in rows] == [(2, 80)]


def test_leaks_equal_a_count_of_shared_windows(spark):
    rng = np.random.default_rng(3)
    items = [list(rng.choice(WORDS, n)) for n in (6, 12, 30, 57, 200)]
    texts = []
    for _ in range(80):
        item = items[rng.integers(len(items))]
        a, b = sorted(rng.integers(0, len(item) + 1, 2))
        texts.append(list(rng.choice(WORDS, rng.integers(0, 60))) + item[a:b] + list(rng.choice(WORDS, rng.integers(0, 60))))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    want = {}
    for doc, words in enumerate(texts):
        held = set(runs(words, decontaminate.WINDOW))
        for k, item in enumerate(items):
            hits = [run in held for run in runs(item, decontaminate.WINDOW)]
            quoted = any(all(hits[i:i + decontaminate.QUOTED]) for i in range(len(hits) - decontaminate.QUOTED + 1))
            if np.mean(hits) >= decontaminate.COVERED or quoted:
                want[doc, k] = pytest.approx(np.mean(hits))
    got = {(r.doc_id, r.item_id): r.coverage for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert want and got == want


def test_audit_equals_a_comparison_of_all_records(spark):
    rng = np.random.default_rng(4)
    one = {(f"f{rng.integers(4)}", int(rng.integers(1 << 26))): bytes([k % 256]) * int(rng.integers(1, 9)) for k in range(400)}
    two = {key: (b"hurt" if rng.random() < 0.05 else record) for key, record in one.items() if rng.random() > 0.03}
    two["new", 5] = b""
    sides = [spark.createDataFrame([(*key, record) for key, record in side.items()], "file string, offset long, record binary") for side in (one, two)]
    want = {(*key, len(one[key]) if key in one else None, len(two[key]) if key in two else None)
            for key in one.keys() | two.keys() if one.get(key) != two.get(key)}
    assert {tuple(r)[:4] for r in fixity.audit_replicas(*sides).collect()} == want


def test_whole_windows_read_each_text_once(monkeypatch):
    read, hashes = [], repeats.wide_windows
    monkeypatch.setattr(repeats, "wide_windows", lambda words, *rest: read.append(len(words)) or hashes(words, *rest))
    text = " ".join(f"word{i}" for i in range(80))
    place = list(range(0, 73, 6))
    frame = pd.DataFrame({"doc_id": range(20), "text": [text] * 20, "place": [place] * 20,
                          "source_id": [[0] * len(place)] * 20, "source_place": [place] * 20})
    found = pd.concat(repeats.whole_windows([frame]))
    assert sum(read) == 20 * 80 and len(found) == 20 * 31 and found["hash"].nunique() == 31


def test_words_in_common_against_the_usual_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(0, 90)).astype(np.uint32) for _ in range(2))
        row = [0] * (len(b) + 1)
        for word in a:
            new = [0]
            for j, other in enumerate(b):
                new.append(row[j] + 1 if word == other else max(row[j + 1], new[-1]))
            row = new
        assert repeats.in_common(a, b) == row[-1]
