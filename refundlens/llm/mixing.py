"""Mixing sources to target weights by repeating and sampling whole documents.

Words are summed per source, each source gets a target, and target / size is its
repetition rate.  A document is emitted floor(rate) times, plus once more when a
number hashed from its id falls below the rate's fraction.  Nothing is drawn at
random, so reruns and retried tasks agree.
"""
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.llm.storage import written
from refundlens.sources.tables import load_tables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_RATE = 3.0
SEEDS = 32


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def extra_copy(doc_id, seed, fraction):
    """1 with probability ``fraction``, decided by a hash of the document's id and the seed."""
    return (F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 52)) / F.lit(float(1 << 52)) < fraction).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``weights`` repeat over the sources in code-point order, a null source last.  The
    targets share the total of all sizes by weight; no target exceeds ``max_rate``
    times its source's size, and what is cut off goes to the others by weight.

    Sources meet their limit in order of limit / weight.  With the first k at their
    limits, the rest share the remainder at one level per unit of weight; the first
    source whose limit lies above that level fixes it; of equal limits, the one that
    comes first.  The table has a row per source, so its windows are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full_at", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    above = F.col("full_at") > F.col("level")
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * max_rate)
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              .withColumn("rest_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("rest") / F.col("rest_weight"))
              .withColumn("level", F.min(F.when(above, F.struct("full_at", "place", "level"))).over(everything)["level"]))
    return shares.select("source", "source_size",
                         F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"))


def mixing_plan(sizes: DataFrame, weights=WEIGHTS, max_rate: float = MAX_RATE, seeds: int = SEEDS) -> DataFrame:
    """Repetition rate and seed of each source, from ``sizes`` (doc_id, source, size).

    Of ``seeds`` seeds, a source uses the one whose draw lands closest to its target;
    a source of a few long documents would otherwise miss it by chance.
    """
    targets = written(source_targets(sizes, weights, max_rate)
                      .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                  .otherwise(F.lit(0.0))), "source-targets")
    fraction = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.col("size") * extra_copy(F.col("doc_id"), F.lit(s), fraction)).alias(f"extra_{s}")
             for s in range(seeds)]
    drawn = of_source(sizes, targets).groupBy("source").agg(F.max("target").alias("wanted"), F.max("source_size").alias("all"),
                                                            F.max("rate").alias("times"), *extra)
    miss = F.array(*[F.struct(F.abs(F.col("all") * F.floor("times") + F.col(f"extra_{s}") - F.col("wanted")).alias("miss"),
                              F.lit(s).alias("seed")) for s in range(seeds)])
    return written(drawn.select("source", F.col("all").alias("source_size"), F.col("wanted").alias("target"),
                                F.col("times").alias("rate"), F.array_min(miss)["seed"].alias("seed")), "mixing-plan")


def of_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row in ``plan``; a null source has a row too."""
    return (rows.alias("doc").join(plan.withColumnRenamed("source", "plan_source").alias("plan"),
                                   F.col("doc.source").eqNullSafe(F.col("plan_source"))).drop("plan_source"))


def copies():
    """How often the mix takes a document."""
    rate = F.col("plan.rate")
    return F.floor(rate) + extra_copy(F.col("doc.doc_id"), F.col("plan.seed"), rate - F.floor(rate))


def document_sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered by an added column ``copy``.

    All columns of ``docs`` stay; a column of theirs named ``copy`` is replaced.  A
    null source is a source of its own.  Documents without a word have no weight in
    the mix and follow their source's rate like the others; a source without any word
    is left out.  An empty table gives an empty mix.
    """
    plan = mixing_plan(document_sizes(docs), weights, max_rate)
    taken = of_source(docs, plan).select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "copy"],
                                         F.explode(F.sequence(F.lit(0), copies())).alias("copy"))
    return taken.filter("copy > 0")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sizes = document_sizes(load_tables(spark, tables_dir, ["documents"])["documents"])
    return of_source(sizes, mixing_plan(sizes)).select(
        "doc.doc_id", "doc.size", "plan.source_size", "plan.target", (F.col("doc.size") * copies()).alias("taken"),
        "doc.source")
