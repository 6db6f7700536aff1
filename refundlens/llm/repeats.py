"""Passages that documents share, exact or with small edits.

Seeds are runs of SEED words, thinned to the smallest hash in every WINDOW of them, so
equal passages keep equal seeds.  A seed found in several documents is matched with its
first document, and with the other sources that the document's seeds lead to, however common
a passage is.  The first document may hold only a piece of the passage, so where all seeds are
shared, whole windows of LEAST_WORDS words are matched with their first document too.  For each pair of documents, matches in the same order form chains; a
Fenwick tree finds the best chain end before each match, less a cost for the words
between them.  Chains are then aligned word by word and split where the texts differ.
"""
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.known import only_known, signed
from refundlens.llm.storage import written
from refundlens.llm.words import batches_of, mix, wide_windows, windows, words
from refundlens.sources.tables import load_tables

SEED = 8
WINDOW = 12
LEAST_WORDS = 50
ALIKE = 0.8
# Words between the extra seeds of a run of one word; a run of LEAST_WORDS has three.
RUN_STEP = (LEAST_WORDS - SEED) // 2
GAP_COST = 0.1
# A range of words that a chain needs; for the chain's own document also the chain and its range in the source.
RANGE = {"begin": "int", "end": "int", "source_id": "long", "source_begin": "int", "source_end": "int", "x": "array<long>", "y": "array<long>"}

WHOLE = {"hash": "long", "doc_id": "long", "place": "int", "first": "boolean", "usual_id": "long", "usual_place": "int"}
# How far a passage may go on beyond its outermost seeds.
REACH = WINDOW + SEED


def run_seeds(hashes: np.ndarray, text: np.ndarray):
    """Seeds in runs of one word that are long enough for a passage: hash and place.

    All plain seeds of such a run are equal, and the first document that has them may
    hold a shorter run.  These count from the start of the run, so they lead to the first
    document whose run is long enough.
    """
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(text) != 0), [True]]))
    start, length = edge[:-1], np.diff(edge)
    start, length = start[length >= LEAST_WORDS], length[length >= LEAST_WORDS]
    count = (length - SEED) // RUN_STEP + 1
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(start, count) + nth * RUN_STEP
    return mix(hashes[at] + nth.astype(np.uint64) + np.uint64(1)), at


def seeds(frames):
    """hash, doc_id, place (in words), and whether it is the hash's first place in its document."""
    for frame in frames:
        for at, texts in batches_of([t or "" for t in frame["text"]]):
            found = words(texts)
            value, start = windows(found.hash, found.text, SEED)
            text = found.text[start]
            begin = np.searchsorted(found.text, np.arange(len(texts) + 1))
            long = np.diff(begin)[text] >= LEAST_WORDS
            value, start, text = value[long], start[long], text[long]
            if len(value) < WINDOW:
                continue
            view = np.lib.stride_tricks.sliding_window_view(value, WINDOW)
            pick = (np.arange(len(view)) + view.argmin(axis=1))[text[:len(view)] == text[WINDOW - 1:]]
            # The smallest hash never moves back from one window to the next.
            pick = pick[np.diff(pick, prepend=-1) != 0]
            extra, at_run = run_seeds(found.hash, found.text)
            value, start = np.concatenate([value[pick], extra]), np.concatenate([start[pick], at_run])
            text = found.text[start]
            order = np.lexsort((value, text))
            first = np.ones(len(value), bool)
            first[order[1:]] = (np.diff(value[order]) != 0) | (np.diff(text[order]) != 0)
            yield pd.DataFrame({"hash": signed(value), "doc_id": frame["doc_id"].to_numpy()[at + text],
                                "place": (start - begin[text]).astype(np.int32), "first": first})


def whole_windows(frames):
    """Windows of LEAST_WORDS words that another document may hold: all their seeds are shared.

    ``first`` marks a window's first place in its document.  ``usual_id`` and ``usual_place``
    say where its seeds stand first; the place is -1 if they disagree.
    """
    last_seed = LEAST_WORDS - SEED
    for frame in frames:
        for at, texts in batches_of(frame["text"].tolist()):
            found, parts = words(texts), []
            edge = np.searchsorted(found.text, np.arange(len(texts) + 1))
            for k in range(len(texts)):
                place, source, source_place = (np.asarray(frame[c].iloc[at + k], np.int64) for c in ("place", "source_id", "source_place"))
                shift = source_place - place
                apart = np.cumsum(np.diff(place, prepend=place[0]) > WINDOW)
                moved = np.cumsum((np.diff(source, prepend=source[0]) != 0) | (np.diff(shift, prepend=shift[0]) != 0))
                start = np.arange(edge[k + 1] - edge[k] - LEAST_WORDS + 1)
                low, high = np.searchsorted(place, start), np.searchsorted(place, start + last_seed, "right") - 1
                start, low, high = (v[low <= high] for v in (start, low, high))
                full = (place[low] - start < WINDOW) & (start + last_seed - place[high] < WINDOW) & (apart[low] == apart[high])
                start, low, high = start[full], low[full], high[full]
                value = wide_windows(found.hash[edge[k]:edge[k + 1]], start, LEAST_WORDS)
                first = np.zeros(len(value), bool)
                first[np.unique(value, return_index=True)[1]] = True
                parts.append((signed(value), np.full(len(value), frame["doc_id"].iloc[at + k]), start.astype(np.int32), first, source[low],
                              np.where(moved[low] == moved[high], start + shift[low], -1).astype(np.int32)))
            yield pd.DataFrame(dict(zip(WHOLE, map(np.concatenate, zip(*parts)))))


def chains(x: np.ndarray, y: np.ndarray):
    """Index lists of collinear matches, the best first; every match is in one chain at most.

    x and y are sorted by x, then y.  A link costs GAP_COST per word between two matches on either side.
    """
    step, source_step = np.diff(x), np.diff(y)
    in_order = (step > 0).all() and (source_step > 0).all()
    if in_order and ((step + source_step + 1) * GAP_COST < SEED).all():
        # Every link costs less than the next match gains.
        yield list(range(len(x)))
        return
    score, back = in_line(x, y) if in_order else best_links(x, y)
    used = [False] * len(x)
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            yield chain[::-1]


def in_line(x: np.ndarray, y: np.ndarray):
    """``best_links`` of matches that all follow one another: the best link is to the match just before."""
    far = [GAP_COST * float(place) for place in (x + y).tolist()]
    score, back = [float(SEED)], [-1]
    for i in range(1, len(far)):
        gain = score[-1] + far[i - 1] - far[i]
        score.append(SEED + max(gain, 0.0))
        back.append(i - 1 if gain > 0 else -1)
    return score, back


def best_links(x: np.ndarray, y: np.ndarray):
    """For each match the score of the best chain that ends there, and the match before it in that chain (or -1)."""
    rank = (np.searchsorted(np.unique(y), y) + 1).tolist()
    far = [GAP_COST * float(place) for place in (x + y).tolist()]
    x = x.tolist()
    tree = [(-1e18, -1)] * (max(rank) + 1)
    score, back = [0.0] * len(x), [-1] * len(x)
    at = 0
    while at < len(x):
        end = at
        while end < len(x) and x[end] == x[at]:
            k, best = rank[end] - 1, tree[0]
            while k > 0:
                if tree[k] > best:
                    best = tree[k]
                k &= k - 1
            gain = best[0] - far[end]
            score[end] = SEED + max(gain, 0.0)
            back[end] = best[1] if gain > 0 else -1
            end += 1
        for i in range(at, end):
            entry, k = (score[i] + far[i], i), rank[i]
            while k < len(tree):
                if entry > tree[k]:
                    tree[k] = entry
                k += k & -k
        at = end
    return score, back


def with_runs(pair: np.ndarray) -> np.ndarray:
    """Matches (place, source place), also along runs of one repeated seed.

    A text such as "no no no" repeats one seed at every word, yet a seed has one place in
    its source.  The later ones are matched with the words that follow that place;
    the alignment checks them.
    """
    pair = pair[np.lexsort((pair[:, 0], pair[:, 1]))]
    near = (np.diff(pair[:, 1]) == 0) & (np.diff(pair[:, 0]) <= SEED)
    if not near.any():
        return pair[np.lexsort((pair[:, 1], pair[:, 0]))]
    run = np.concatenate([[0], np.cumsum(~near)])
    start = pair[np.searchsorted(run, run), 0]
    more = np.stack([pair[:, 0], pair[:, 1] + pair[:, 0] - start], axis=1)
    return np.unique(np.concatenate([pair, more]), axis=0)


def chained(frames):
    """Chains that may reach LEAST_WORDS, from rows (doc_id, source_id, matches).

    A match is one number: the place in its upper half, the source place in its lower half.
    """
    for frame in frames:
        rows = []
        for doc, source, matches in zip(frame["doc_id"], frame["source_id"], frame["matches"]):
            matches = np.asarray(matches, np.int64)
            if (matches.max() >> 32) - (matches.min() >> 32) + SEED + 2 * REACH < LEAST_WORDS:
                continue
            pair = with_runs(np.stack([matches >> 32, matches & 0xFFFFFFFF], axis=1))
            place = pair[:, 0].tolist()
            for chain in chains(pair[:, 0], pair[:, 1]):
                if place[chain[-1]] - place[chain[0]] + SEED + 2 * REACH >= LEAST_WORDS:
                    x, y = pair[chain, 0], pair[chain, 1]
                    rows.append((doc, source, x, y, max(int(x[0]) - REACH, 0), int(x[-1]) + SEED + REACH,
                                 max(int(y[0]) - REACH, 0), int(y[-1]) + SEED + REACH))
        yield pd.DataFrame(rows, columns=["doc_id", "source_id", "x", "y", "begin", "end", "source_begin", "source_end"])


def packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def slices(frames):
    """The asked word ranges of each document: word hashes, and for each word how far it starts
    after the one before and how long it is (small numbers, which compress well)."""
    for frame in frames:
        rows = []
        for at, texts in batches_of(frame["text"].tolist()):
            found = words(texts)
            edge = np.searchsorted(found.text, np.arange(len(texts) + 1)).tolist()
            short = found.hash.astype(np.uint32)
            places = np.stack([np.diff(found.start, prepend=0), found.end - found.start]).astype(np.int32)
            for k, (doc, ranges) in enumerate(zip(frame["doc_id"].iloc[at:at + len(texts)], frame["ranges"].iloc[at:at + len(texts)])):
                for r in ranges:
                    part = slice(edge[k] + r["begin"], min(edge[k] + r["end"], edge[k + 1]))
                    own = places[:, part].copy()
                    own[0, :1] = found.start[part][:1]
                    rows.append((doc, *[r[c] for c in RANGE], packed(short[part]), packed(own)))
        yield pd.DataFrame(rows, columns=["doc_id", *RANGE, "words", "places"])


def word_hashes(stored: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(stored), np.uint32)


def word_places(stored: bytes) -> np.ndarray:
    """Starts and ends of words from what ``slices`` stores."""
    step, length = np.frombuffer(zlib.decompress(stored), np.int32).reshape(2, -1)
    start = np.cumsum(step)
    return np.stack([start, start + length])


def in_common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.

    One long integer stands for a row of the usual table: a bit is 0 where the length grows.
    """
    if not len(a) or not len(b):
        return 0
    spots, every = {}, (1 << len(b)) - 1
    for i, word in enumerate(b.tolist()):
        spots[word] = spots.get(word, 0) | 1 << i
    row = every
    for word in a.tolist():
        equal = row & spots.get(word, 0)
        row = (row + equal | row - equal) & every
    return len(b) - row.bit_count()


def equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many words agree from the start."""
    n = min(len(a), len(b))
    if not n or a[0] != b[0]:
        return 0
    differ = a[:n] != b[:n]
    first = int(differ.argmax())
    return first if differ[first] else n


def equal_runs(a: np.ndarray, b: np.ndarray, x, y) -> np.ndarray:
    """The chain (x, y) as rows (place in a, place in b, words) of equal words, each as long as it goes."""
    seeds_at = np.arange(SEED)
    sound = (x + SEED <= len(a)) & (y + SEED <= len(b))
    x, y = x[sound], y[sound]
    sound = (a[x[:, None] + seeds_at] == b[y[:, None] + seeds_at]).all(axis=1)
    runs, i, j = [], 0, 0
    for p, q in zip(x[sound].tolist(), y[sound].tolist()):
        taken = max(i - p, j - q, 0)
        if taken < SEED:
            p, q = p + taken, q + taken
            left = equal_run(a[i:p][::-1], b[j:q][::-1])
            right = equal_run(a[p:], b[q:])
            runs.append((p - left, q - left, left + right))
            i, j = p + right, q + right
    return np.array(runs, np.int64).reshape(-1, 3)


def alike_parts(a: np.ndarray, b: np.ndarray, x, y):
    """The parts of a chain that are passages: begin and end in a, begin and end in b, and the share of words in common.

    A chain may lead through text that differs, from one passage to the next.  The longest part that is
    alike comes first, then those before and after it.  A part never ends inside a run of equal words.
    """
    runs = equal_runs(a, b, x, y)
    i, j, n = runs.T
    between = [in_common(a[i[k] + n[k]:i[k + 1]], b[j[k] + n[k]:j[k + 1]]) for k in range(len(runs) - 1)]
    before = np.concatenate([[0], np.cumsum(n[:-1] + np.array(between, np.int64))])
    todo = [(0, len(runs))]
    while todo:
        low, high = todo.pop()
        best, most = None, LEAST_WORDS - 1
        for k in range(low, high):
            if i[high - 1] + n[high - 1] - i[k] <= most:
                break
            length, source_length = (at[k:high] + n[k:high] - at[k] for at in (i, j))
            alike = (before[k:high] + n[k:high] - before[k]) / np.maximum(length, source_length)
            fit = np.flatnonzero((alike >= ALIKE) & (np.minimum(length, source_length) > most))
            if len(fit):
                m = fit[-1]
                best, most = (k, k + m, alike[m]), min(length[m], source_length[m])
        if best:
            k, m, alike = best
            yield i[k], i[m] + n[m], j[k], j[m] + n[m], alike
            todo += [(low, k), (m + 1, high)]


def aligned(frames):
    for frame in frames:
        rows = []
        for r in frame.itertuples(index=False):
            a, b = word_hashes(r.words), word_hashes(r.source_words)
            parts = list(alike_parts(a, b, np.asarray(r.x) - r.begin, np.asarray(r.y) - r.source_begin))
            if not parts:
                continue
            at, source_at = word_places(r.places), word_places(r.source_places)
            for i, end, j, source_end, alike in parts:
                rows.append((r.doc_id, at[0, i], at[1, end - 1], r.source_id, source_at[0, j], source_at[1, source_end - 1], end - i, alike))
        yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "source_id", "source_start", "source_end", "words", "similarity"])


def whole_matches(texts: DataFrame, held: DataFrame) -> DataFrame:
    """Matches (doc_id, source_id, place, source_place) within whole windows that their seeds alone don't lead to.

    ``held`` has the shared seeds of each document with their first places.
    """
    spots = (held.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("place", "source_id", "source_place"))).alias("spots"))
             .filter(f"size(spots) > 2 AND exists(sequence(0, size(spots) - 3), i -> spots[i + 2].place - spots[i].place <= {2 * WINDOW})")
             .select("doc_id", "spots.place", "spots.source_id", "spots.source_place"))
    spots = written(spots, "shared-spots")
    whole = written(only_known(texts, spots, "doc_id").join(spots, "doc_id")
                    .mapInPandas(whole_windows, ", ".join(f"{c} {kind}" for c, kind in WHOLE.items())), "whole-windows")
    shared = (whole.groupBy("hash")
              .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"),
                   F.min_by("place", F.when(F.col("first"), F.col("doc_id"))).alias("source_place"),
                   *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("usual_id", "usual_place")])
              .filter("source_id < last")
              .filter("NOT (min_usual_id = source_id AND max_usual_id = source_id AND min_usual_place = source_place AND max_usual_place = source_place)")
              .select("hash", "source_id", "source_place"))
    steps = F.explode(F.expr(f"sequence(pmod(-place, {REACH}), {LEAST_WORDS - SEED}, {REACH})")).alias("step")
    return (whole.join(written(shared, "shared-windows"), "hash").filter("doc_id <> source_id AND NOT (usual_id = source_id AND usual_place = source_place)")
            .select("doc_id", "source_id", "place", "source_place", steps)
            .selectExpr("doc_id", "source_id", "place + step AS place", "source_place + step AS source_place"))


def later_matches(held: DataFrame) -> DataFrame:
    """Matches (doc_id, source_id, place, source_place) of seeds that a document's sources hold too, but not first.

    A document whose seeds lead to several sources may share an edited passage with one of
    them, though pieces of it stand in still earlier documents.
    """
    seed = held.filter("doc_id <> source_id")
    # Equal seeds have the same first place.
    first_place = F.col("source_id").alias("first_id"), F.col("source_place").alias("first_place")
    sources = seed.groupBy("doc_id").agg(F.collect_set("source_id").alias("sources")).filter("size(sources) > 1")
    asked = (seed.join(sources, "doc_id")
             .select("doc_id", "place", *first_place, F.explode(F.filter("sources", lambda s: s > F.col("source_id"))).alias("source_id")))
    also = seed.filter("first").select(F.col("doc_id").alias("source_id"), *first_place, F.col("place").alias("source_place"))
    return asked.join(also, ["source_id", "first_id", "first_place"]).select("doc_id", "source_id", "place", "source_place")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of at least LEAST_WORDS words that an earlier document holds too.

    Returns doc_id, start, end, source_id, source_start, source_end (code points, end
    exclusive), words and similarity (the share of words in common, at least ALIKE).  The
    source is the document with the smallest doc_id that holds the passage's seeds, or
    LEAST_WORDS words of it in a row; a passage with several such documents is listed with each.  Texts below
    LEAST_WORDS words, null texts and rows without an id have none; rows that repeat a
    doc_id are one document.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    found = written(texts.mapInPandas(seeds, "hash long, doc_id long, place int, first boolean"), "seeds")
    shared = (found.filter("first").groupBy("hash")
              .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), F.min_by("place", "doc_id").alias("source_place"))
              .filter("source_id < last").drop("last"))
    held = written(found.join(written(shared, "shared-seeds"), "hash").select("doc_id", "source_id", "place", "source_place", "first"), "shared-places")
    matches = (held.filter("doc_id <> source_id").select("doc_id", "source_id", "place", "source_place")
               .union(later_matches(held)).union(whole_matches(texts, held)))
    pairs = matches.groupBy("doc_id", "source_id").agg(F.collect_set(F.expr("shiftleft(bigint(place), 32) + source_place")).alias("matches"))
    chain = written(pairs.mapInPandas(chained, "doc_id long, source_id long, x array<long>, y array<long>, begin int, end int, "
                                               "source_begin int, source_end int"), "chains")
    in_source = chain.select(F.col("source_id").alias("doc_id"), F.col("source_begin").alias("begin"), F.col("source_end").alias("end"),
                             *[F.lit(None).cast(kind).alias(c) for c, kind in RANGE.items() if c not in ("begin", "end")])
    ranges = (chain.select("doc_id", *RANGE).union(in_source)
              .groupBy("doc_id").agg(F.collect_set(F.struct(*RANGE)).alias("ranges")))
    ranges = written(ranges, "passage-ranges")
    part = (only_known(texts, ranges, "doc_id").join(ranges, "doc_id")
            .mapInPandas(slices, ", ".join(f"{c} {kind}" for c, kind in {"doc_id": "long", **RANGE, "words": "binary", "places": "binary"}.items())))
    part = written(part, "passages")
    source = part.filter("source_id IS NULL").select(
        F.col("doc_id").alias("source_id"), F.col("begin").alias("source_begin"), F.col("end").alias("source_end"),
        F.col("words").alias("source_words"), F.col("places").alias("source_places"))
    return (part.filter("source_id IS NOT NULL").join(source, ["source_id", "source_begin", "source_end"])
            .mapInPandas(aligned, "doc_id long, start int, end int, source_id long, source_start int, source_end int, "
                                  "words int, similarity double"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that repeat across documents."""
    return find_repeats(load_tables(spark, tables_dir, ["documents"])["documents"])
