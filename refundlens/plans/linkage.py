"""Tickets of the two helpdesks that describe one case, found without their ids.

Candidates share customer, product, agent and the minute of the day at which they were
created.  Where one of these is missing on a ticket the others decide, and the texts in place
of the time.  How far the other fields of a pair
agree is counted over all pairs; the agreement of true matches and of chance pairs is then
estimated from these counts by expectation maximisation (the model of Fellegi and Sunter).
Pairs are accepted from the best down, each ticket once.
"""
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import parsing as P
from refundlens.operators.rows import side_by_side
from refundlens.plans.canonical import typed_tickets
from refundlens.session import written

FIELDS = ("order", "amount", "reason", "note", "message", "month")
SHARED_TEXT = 400  # the old system cut messages after 500 characters
BLOCKS = ("sku", "agent", "clock")
LINKED_FROM = 0.5


def ticket_facts(tickets: DataFrame, source: str) -> DataFrame:
    """The first exported copy of each ticket in one system: its id, block keys and fields to compare."""
    own = typed_tickets(tickets).where(F.col("source_system") == source)
    first = own.groupBy("ticket_id").agg(F.min_by(F.struct(
        "customer_id", "product_sku", "agent_id", "created_at", "order_id", "refund_reason_code", "customer_message", "agent_notes", "amount_norm"),
        "export_seq").alias("t")).select("ticket_id", "t.*")

    def text(c, length=None):
        cut = F.trim(c) if length is None else F.substring(F.trim(c), 1, length)
        return F.when(cut != "", F.xxhash64(cut))

    day = F.regexp_extract("created_at", "^([0-9]{4}-[0-9]{2})-", 1)
    slashed = F.regexp_replace(F.regexp_extract("created_at", "^[0-9]{2}/([0-9]{2}/[0-9]{4}) ", 1), "(..)/(....)", "$2-$1")
    clock = F.regexp_extract("created_at", "[ T]([0-9]{2}:[0-9]{2})", 1)
    return first.select(
        "ticket_id", F.col("customer_id").alias("customer"), F.col("product_sku").alias("sku"), F.col("agent_id").alias("agent"), F.when(clock != "", clock).alias("clock"),
        F.upper(F.trim("order_id")).alias("order"), F.col("amount_norm").alias("amount"), F.upper(F.trim("refund_reason_code")).alias("reason"),
        text("agent_notes").alias("note"), text("customer_message", SHARED_TEXT).alias("message"),
        F.coalesce(F.when(day != "", day), F.when(slashed != "", slashed)).alias("month"))


def candidate_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs that agree in all of BLOCKS, and pairs where one of these is missing on either ticket; none twice."""
    def named(side, prefix):
        text = F.when(F.coalesce("note", "message").isNotNull(), F.xxhash64("note", "message"))
        return side.withColumn("text", text).select(*[F.col(c).alias(f"{prefix}_{c}") for c in (*side.columns, "text")])

    def joined(a, b, keys):
        same = F.col("old_customer") == F.col("new_customer")
        for key in keys:
            same = same & (F.col(f"old_{key}") == F.col(f"new_{key}"))
        return a.join(b, same)

    a, b = named(old, "old"), named(new, "new")
    pairs = joined(a, b, BLOCKS)
    for gap in BLOCKS:
        keys = [k for k in BLOCKS if k != gap] + ["text"] * (gap == "clock")
        pairs = (pairs.unionByName(joined(a.where(f"old_{gap} IS NULL"), b, keys))
                 .unionByName(joined(a.where(f"old_{gap} IS NOT NULL"), b.where(f"new_{gap} IS NULL"), keys)))
    agree = [F.coalesce((F.col(f"old_{f}") == F.col(f"new_{f}")).cast("int"), F.lit(-1)).alias(f) for f in FIELDS]
    return pairs.select(
        "old_ticket_id", "new_ticket_id", *agree, "old_amount", "new_amount")


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Probability that pairs of each pattern (1 agrees, 0 differs, -1 missing) describe one case."""
    known, agrees = patterns >= 0, patterns == 1
    match, chance, share = np.full(patterns.shape[1], 0.95), np.full(patterns.shape[1], 0.2), 0.5

    def likelihood(p):
        return np.where(known, np.where(agrees, p, 1 - p), 1.0).prod(axis=1)

    for _ in range(rounds):
        a, b = share * likelihood(match), (1 - share) * likelihood(chance)
        sure = a / (a + b)
        # A few imagined pairs of each kind keep rates away from 0 and 1 in small exports.
        hit, miss = counts * sure, counts * (1 - sure)
        match = (hit @ agrees + 9.5) / (hit @ known + 10)
        chance = (miss @ agrees + 2) / (miss @ known + 10)
        share = (hit.sum() + 1) / (counts.sum() + 2)
    return sure


def one_to_one(pairs: DataFrame, rounds: int = 20) -> DataFrame:
    """Pairs that are the single best choice of both tickets; then the same among the tickets left over.

    Tickets that nothing but their ids tells apart stay unlinked.
    """
    left, links = pairs, None
    for _ in range(rounds):
        best = F.struct(F.col("match_probability"), F.col("agreements"))
        both = left
        for side in ("old_ticket_id", "new_ticket_id"):
            top = left.groupBy(side).agg(F.max(best).alias("top"))
            both = both.join(top, side).where(best == F.col("top")).drop("top")
        single = both
        for side in ("old_ticket_id", "new_ticket_id"):
            single = single.join(both.groupBy(side).count().where("count = 1").drop("count"), side)
        found = written(single.select(*pairs.columns), "case-links")
        if not found.limit(1).count():
            break
        links = found if links is None else links.unionByName(found)
        left = written(left.join(found.select("old_ticket_id"), "old_ticket_id", "left_anti")
                       .join(found.select("new_ticket_id"), "new_ticket_id", "left_anti"), "open-pairs")
    return pairs.limit(0) if links is None else links


def case_links(tickets: DataFrame) -> DataFrame:
    """Linked tickets of the old and the new helpdesk, and the refund that a case under two ids counts twice."""
    old, new = (written(ticket_facts(tickets, s), "ticket-facts") for s in (config.LEGACY_SOURCE, config.PREFERRED_SOURCE))
    pairs = written(candidate_pairs(old, new), "case-pairs")
    patterns = pairs.groupBy(*FIELDS).count().toPandas()  # at most 3 values per field
    if not len(patterns):
        patterns = pd.DataFrame({f: [0] for f in FIELDS} | {"count": [0]})
    patterns["match_probability"] = match_probabilities(patterns[list(FIELDS)].to_numpy(), patterns["count"].to_numpy(float))
    weights = tickets.sparkSession.createDataFrame(patterns.drop(columns="count"))
    agreements = sum((F.col(f) == 1).cast("int") for f in FIELDS)
    scored = (pairs.join(F.broadcast(weights), list(FIELDS)).where(F.col("match_probability") >= LINKED_FROM)
              .select("old_ticket_id", "new_ticket_id", "match_probability", agreements.alias("agreements"), "old_amount", "new_amount"))
    same = F.col("old_ticket_id") == F.col("new_ticket_id")
    twice = F.when(~same & F.col("new_amount").isNotNull(), F.col("old_amount"))
    return one_to_one(written(scored, "scored-pairs")).select(
        F.col("old_ticket_id").alias("legacy_ticket_id"), F.col("new_ticket_id").alias("helpdesk_ticket_id"), "match_probability",
        same.alias("same_id"), F.coalesce(twice, F.lit(0)).cast(P.NORM_TYPE).alias("overcount_inr"))


def link_quality(links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Judged by ids that both systems know: the share linked to themselves, and the share of their links that are right."""
    known = (tickets.where(F.col("source_system").isin(config.LEGACY_SOURCE, config.PREFERRED_SOURCE)).groupBy("ticket_id")
             .agg(F.count_distinct("source_system").alias("systems")).where("systems = 2").select("ticket_id", F.lit(True).alias("known")))
    marked = links
    for side in ("legacy", "helpdesk"):
        marked = marked.join(known.select(F.col("ticket_id").alias(f"{side}_ticket_id"), F.col("known").alias(f"{side}_known")), f"{side}_ticket_id", "left")
    own = F.count(F.when(F.col("same_id"), 1))
    judged = marked.where("legacy_known OR helpdesk_known").agg(own.alias("found"), F.count(F.lit(1)).alias("links"))
    return side_by_side(judged, known.agg(F.count(F.lit(1)).alias("ids"))).select(
        "ids", "links", P.ratio("found", "ids").alias("linked_to_themselves"), P.ratio("found", "links").alias("right_links"))
