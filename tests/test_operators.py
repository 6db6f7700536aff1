"""Operators against brute-force versions on small rows built here, odd rows included."""
import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from refundlens.operators.asof import latest_on_or_before
from refundlens.operators.intervals import pick_stint, stint_arrays
from refundlens.operators.ranking import with_global_rank
from refundlens.plans import review as RV

D = dt.date


def test_asof_matches_brute_force(spark):
    events = [("c1", "s1", D(2025, 1, 1), "o1"), ("c1", "s1", D(2025, 1, 5), "o3"),
              ("c1", "s1", D(2025, 1, 5), "o2"), ("c1", "s2", D(2025, 1, 2), "o4"),
              (None, "s1", D(2025, 1, 1), "o5"), ("c2", "s1", D(2025, 2, 1), "o6")]
    probes = [("c1", "s1", D(2025, 1, 5)), ("c1", "s1", D(2025, 1, 4)), ("c1", "s1", D(2024, 12, 31)),
              ("c1", "s2", None), (None, "s1", D(2025, 3, 1)), ("c2", "s1", D(2025, 2, 1)),
              ("c1", "s1", D(2025, 1, 5))]
    ev = spark.createDataFrame(events, "c string, s string, d date, id string")
    pr = spark.createDataFrame(probes, "c string, s string, pd date")
    got = {(r.c, r.s, r.pd): r.asof_id for r in
           latest_on_or_before(pr, ev, ["c", "s"], "pd", "d", "id").collect()}
    for c, s, pd in set(p for p in probes if p[0] is not None and p[2] is not None):
        cands = [(d, i) for ec, es, d, i in events if ec == c and es == s and d <= pd]
        assert got[(c, s, pd)] == (max(cands)[1] if cands else None)
    assert (None, "s1", D(2025, 3, 1)) not in got


def test_stint_choice(spark):
    dim = spark.createDataFrame([
        ("a1", D(2025, 1, 1), D(2025, 6, 30), "t1"), ("a1", D(2025, 7, 1), None, "t2"),
        ("a2", None, None, "t3"), ("a2", D(2025, 1, 1), None, "t4"),
    ], "k string, f date, t date, team string")
    arr = stint_arrays(dim, "k", "f", "t", [F.coalesce("f", F.lit(D(9999, 12, 31))).desc(), "team"], ["team"])
    facts = spark.createDataFrame([("a1", D(2025, 3, 1)), ("a1", D(2024, 1, 1)), ("a2", D(2025, 2, 1)),
                                   ("a2", None), ("a3", D(2025, 1, 1))], "k string, day date")
    chosen, covered = pick_stint(F.col("stints"), F.col("day"))
    got = [tuple(r) for r in facts.join(arr, "k", "left")
           .select("k", "day", chosen["team"], covered).orderBy("k", "day").collect()]
    assert got == [("a1", D(2024, 1, 1), "t2", False), ("a1", D(2025, 3, 1), "t1", True),
                   ("a2", None, "t3", False), ("a2", D(2025, 2, 1), "t4", True), ("a3", D(2025, 1, 1), None, None)]


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    coarse = {"_g": (F.col("v") / 100).cast("int")}
    ranked = with_global_rank(df.repartition(7), [F.col("v"), F.col("id")], coarse).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 1001))
    by_rank = [(r["v"], r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank)
    again = {(r["id"], r["rank"]) for r in with_global_rank(df.repartition(3), [F.col("v"), F.col("id")], coarse).collect()}
    assert again == {(r["id"], r["rank"]) for r in ranked}


def test_wilson_example(spark):
    low, high = RV.wilson_bounds(F.lit(37), F.lit(40))
    lo, hi = spark.range(1).select(low, high).first()
    assert round(lo, 4) == 0.8014 and round(hi, 4) == 0.9742
    lo0, hi0 = spark.range(1).select(*RV.wilson_bounds(F.lit(0), F.lit(0))).first()
    assert lo0 is None and hi0 is None


def test_sample_is_independent_of_partitioning(spark):
    pool = spark.createDataFrame([(f"TK{i:010d}", ["confirmed", "likely", "ambiguous", "not_confirmed"][i % 4])
                                  for i in range(400)], "ticket_id string, stratum string")
    a = {(r.ticket_id, r.stratum, r.draw_order) for r in RV.stratified_sample(pool).collect()}
    b = {(r.ticket_id, r.stratum, r.draw_order) for r in RV.stratified_sample(pool.repartition(7)).collect()}
    c = {r.ticket_id for r in RV.stratified_sample(pool, seed=7).collect()}
    assert a == b and len(a) == 40
    assert c != {t for t, _, _ in a}
    counts = {k: sum(1 for _, s, _ in a if s == k) for k in ("confirmed", "likely", "ambiguous", "not_confirmed")}
    assert counts == {"confirmed": 10, "likely": 10, "ambiguous": 8, "not_confirmed": 12}


def test_zone_less_times_survive_a_daylight_saving_gap(spark):
    from refundlens.functions import parsing as P
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30",)], "created_at string").select(
            P.minute_timestamp("created_at").alias("ts"))
        row = df.select(P.month_of("ts"), P.quarter_of("ts"), F.col("ts").cast("date")).first()
        assert tuple(row) == ("2026-03", "2026Q1", D(2026, 3, 8))
        sheet = RV.as_text_sheet(df).first()
        assert sheet.ts == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dimension_join_shuffle_path_equals_broadcast_path(spark):
    from refundlens.operators.sizing import join_dimension
    fact = spark.createDataFrame([("t1", "a"), ("t2", None), ("t3", "b"), ("t4", "zz")], "ticket_id string, k string")
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")

    def rows(df):
        return {r.ticket_id: (r.k, r.v) for r in df.select("ticket_id", "k", "v").collect()}

    broadcast = rows(join_dimension(fact, dim, "k", spread="ticket_id"))
    shuffled = rows(join_dimension(fact, dim, "k", max_rows=0, spread="ticket_id"))
    assert broadcast == shuffled == {"t1": ("a", 1), "t2": (None, None), "t3": ("b", 2), "t4": ("zz", None)}


def test_a_dimension_of_many_customers_is_not_broadcast_by_force(spark, capsys):
    from refundlens.operators.sizing import join_dimension
    fact = spark.createDataFrame([("t1", "7")], "ticket_id string, k string")

    def plan(rows):
        join_dimension(fact, spark.range(rows).select(F.col("id").cast("string").alias("k"), "id"), "k", spread="ticket_id").explain("extended")
        return capsys.readouterr().out

    assert "strategy=broadcast" in plan(1_000) and "strategy=broadcast" not in plan(400_000)


def test_a_batch_in_two_halves_and_delivered_again_gives_the_one_shot_table(spark, sf001):
    import tempfile

    from refundlens.plans import canonical
    from refundlens.sources.tables import load_table
    from refundlens.streaming import incremental
    tickets = load_table(spark, sf001.replace("sf0.01", "sf0.001"), "tickets")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tickets.schema.fields)
    one = tickets.withColumn("export_batch", F.lit("only"))
    halves = [one.where(F.col("export_seq") % 2 == k) for k in (1, 0)]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    for n, rows in enumerate([*halves, halves[0]]):
        incremental.merge_batch(rows, n, store, schema)
    key = ["ticket_id", "source_system", "export_seq"]
    stored = incremental.stored_table(spark, store, schema).select(key)
    assert sorted(stored.collect()) == sorted(canonical.canonical_rows(one).select(key).collect())
    assert incremental.dropped_table(spark, store, schema).count() == one.count() - stored.count()


def test_a_timestamp_with_a_trailing_newline_is_no_timestamp(spark):
    from refundlens.functions import parsing
    rows = spark.createDataFrame([("2025-01-02 03:04",), ("2025-01-02 03:04\n",)], "t string")
    assert [r[0] is None for r in rows.select(parsing.minute_timestamp("t")).collect()] == [False, True]
