"""The whole batch audit as one run that writes its tables.

The canonical table is built once and written to the output folder,
partitioned by quarter; every report then reads that written table, so the
expensive de-duplication and joins run once and their lineage is cut (an
executor lost later recomputes from the written files, not from the raw
export).  Private tables (names and free text) and public tables
(pseudonymised, no free text) go to separate folders.
"""
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.plans import canonical as C
from refundlens.plans import controls as X
from refundlens.plans import privacy as PV
from refundlens.plans import quality as Q
from refundlens.plans import reconcile as R
from refundlens.plans import reports as RP
from refundlens.plans import review as RV
from refundlens.sources.tables import load_tables

INPUTS = ("tickets", "shop_orders", "products", "customers", "agents")


def write_canonical(tables: dict, out_dir: str, classifier=C.with_text_flags) -> DataFrame:
    """Build, write (partitioned by quarter) and re-read the canonical table; write the dropped copies and all ranked amounts.

    ``classifier`` attaches the text columns (``DataFrame -> DataFrame``); the
    keyword rules are the default and any other classifier can be swapped in.
    """
    t = tables["tickets"]
    Q.assert_unique_keys({"shop_orders": (tables["shop_orders"], "order_id"),
                          "products": (tables["products"], "sku"),
                          "customers": (tables["customers"], "customer_id")})
    # All tables come from one ranking, so the texts are shuffled once.
    ranked = C.ranked_tickets(t).persist()
    try:
        canon = C.build_canonical(t, tables["shop_orders"], tables["products"], tables["customers"], tables["agents"], ranked)
        # Every task writes a file into every quarter: that costs less than to shuffle all texts once more.
        (canon.transform(classifier).write.mode("overwrite").option("compression", "zstd").partitionBy("quarter")
         .parquet(f"{out_dir}/processed/canonical_tickets"))
        (C.dropped_copies(t, ranked).drop("copy_rank", "winner_source")
         .write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/processed/dropped_copies"))
        ranked.select(*R.RANKED_COLUMNS).write.mode("overwrite").option("compression", "zstd").parquet(f"{out_dir}/processed/ranked_amounts")
    finally:
        ranked.unpersist()
    return t.sparkSession.read.parquet(f"{out_dir}/processed/canonical_tickets")


def write_exports(canon: DataFrame, tickets: DataFrame, out_dir: str, labels: DataFrame = None) -> dict:
    """Write three private tables with names and texts, and eight public ones without; returns their paths.

    ``canon`` is the canonical table that ``write_canonical`` wrote to ``out_dir``.  The exception register is computed once:
    the public register and all costs derive from the written private one.  With
    ``labels``, the public review summary is written too.  A public table with a name
    or free-text column is an error.
    """
    spark, paths = canon.sparkSession, {}
    ranked = spark.read.parquet(f"{out_dir}/processed/ranked_amounts")

    def write(scope, name, df):
        paths[scope, name] = f"{out_dir}/{scope}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(paths[scope, name])
        return spark.read.parquet(paths[scope, name])

    register = write("private", "exception_register_with_text", X.exception_register(canon))
    write("private", "agent_monthly_with_names", RP.agent_monthly(canon, names=True))
    write("private", "agent_totals_with_names", RP.agent_totals(canon))
    public = {
        "agent_monthly": RP.agent_monthly(canon),
        "agent_peer_zscore": RP.agent_peer_zscore(canon),
        "reason_summary": RP.reason_summary(canon),
        "reconciliation_ledger": PV.anonymise_ledger(R.reconciliation_ledger(tickets, ranked)),
        "exception_register": PV.public_columns(register),
        "target_sensitivity": X.target_sensitivity(X.business_figures(canon, register)),
        "bridge_with_total": R.bridge_with_total(tickets, ranked),
        "cap_review_table": X.cap_review_table(canon.where("has_refund")),
    }
    if labels is not None:
        public["review_summary"] = RV.public_review_summary(labels)
    for name, df in public.items():
        write("public", name, PV.assert_public(name, PV.anonymise(df)))
    return paths


def run_audit(spark: SparkSession, tables_dir: str, out_dir: str, classifier=C.with_text_flags) -> DataFrame:
    """Run every stage and write every table; returns (table_name, scope, rows) for what was written."""
    out_dir = out_dir.rstrip("/")
    tables = load_tables(spark, tables_dir, INPUTS)
    canon = write_canonical(tables, out_dir, classifier)
    paths = write_exports(canon, tables["tickets"], out_dir)
    business = f"{out_dir}/processed/business_case"
    register = spark.read.parquet(paths["private", "exception_register_with_text"])
    X.business_case(X.business_figures(canon, register)).coalesce(1).write.mode("overwrite").json(business)
    rows = [spark.read.parquet(path).select(F.lit(name).alias("table_name"), F.lit(scope).alias("scope"))
            for (scope, name), path in paths.items()]
    rows.append(spark.read.json(business).select(F.lit("business_case").alias("table_name"), F.lit("processed").alias("scope")))
    return reduce(DataFrame.unionByName, rows).groupBy("table_name", "scope").agg(F.count(F.lit(1)).alias("rows"))
