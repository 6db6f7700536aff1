"""Runnable queries on contacts, orders, rates and linked cases (same calling convention as
:mod:`refundlens.jobs`: a SparkSession and the folder holding the input tables)."""
from pyspark.sql import DataFrame, SparkSession

from refundlens.plans import canonical as C
from refundlens.plans import accounts, catch_all, linkage, order_risk, period_store, rates, register_changes, service
from refundlens.plans import reports as RP
from refundlens.session import shared_dir, written
from refundlens.sources.tables import load_table, load_tables


def _canonical(spark, root):
    return C.canonical_rows(load_table(spark, root, "tickets"))


def _rostered(spark, root):
    return C.attach_roster(_canonical(spark, root), load_table(spark, root, "agents"))


def _refunds_and_orders(spark, root):
    """Canonical refunds with their quoted or inferred order, and the orders."""
    tables = load_tables(spark, root, ["tickets", "shop_orders"])
    refunds = C.canonical_refunds(tables["tickets"]).select(*C.ENRICH_KEYS)
    return C.resolve_orders(refunds, tables["shop_orders"]), tables["shop_orders"]


def repeat_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and refunds that each problem of a customer with a product took."""
    return service.repeat_contacts(_canonical(spark, root))


def team_backlog_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Open tickets of each team at the end of every hour with a change."""
    return service.team_backlog(_rostered(spark, root))


def order_to_refund_time(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders refunded within any number of days, per order quarter."""
    return order_risk.order_to_refund_time(*_refunds_and_orders(spark, root))


def lot_refund_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Production lots refunded more or less often than their products."""
    return order_risk.lot_refund_outliers(*_refunds_and_orders(spark, root))


def reason_rate_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods between the days on which a reason code's refund rate shifted."""
    return rates.reason_rate_shifts(_canonical(spark, root))


def agent_rate_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    """Refund rates of agents, fair to those with few tickets."""
    return rates.agent_rate_shrinkage(RP.agent_peer_zscore(_rostered(spark, root)))


def customer_agent_excess(spark: SparkSession, root: str) -> DataFrame:
    """Customer and agent pairs against their own refund habits."""
    return rates.customer_agent_excess(_canonical(spark, root))


def refund_period_store(spark: SparkSession, root: str, store_dir: str = None) -> DataFrame:
    """Write a summary per month, and answer every span of months from the summaries."""
    store_dir = store_dir or shared_dir(spark, "refund-months")
    period_store.write_months(C.canonical_refunds(load_table(spark, root, "tickets")), store_dir)
    return period_store.spans(spark, store_dir)


def cross_system_case_links(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """Tickets of both helpdesks that describe one case; the links and how good they are get written."""
    out_dir = out_dir or shared_dir(spark, "case-links")
    tickets = load_table(spark, root, "tickets")
    linkage.case_links(tickets).write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")
    linkage.link_quality(links, tickets).write.json(f"{out_dir}/quality")
    return links


def linked_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts that belong to one person, with the refunds paid to that person."""
    tables = load_tables(spark, root, ["customers", "tickets"])
    return accounts.linked_accounts(tables["customers"], C.canonical_refunds(tables["tickets"]))


def catch_all_reasons(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """The ordinary reason behind each catch-all refund; agreement per code and value per reason are written beside it."""
    out_dir = out_dir or shared_dir(spark, "catch-all-reasons")
    refunds = written(C.canonical_refunds(load_table(spark, root, "tickets")), "refunds")
    catch_all.catch_all_reasons(refunds).write.parquet(f"{out_dir}/predictions")
    predicted = spark.read.parquet(f"{out_dir}/predictions")
    catch_all.agreement_by_code(predicted, refunds).write.json(f"{out_dir}/holdout_agreement")
    catch_all.catch_all_value(predicted, refunds).write.json(f"{out_dir}/value_by_reason")
    return predicted


def exception_register_changes(spark: SparkSession, root: str, out_dir: str = None) -> DataFrame:
    """Exceptions that each month's exports raised, reclassified or withdrew; the feed is written, a folder per month."""
    feed = f"{out_dir or shared_dir(spark, 'register-changes')}/feed"
    tables = load_tables(spark, root, ["tickets", "shop_orders"])
    changes = register_changes.register_changes(tables["tickets"], tables["shop_orders"])
    changes.repartition("as_of_month").write.partitionBy("as_of_month").parquet(feed)
    return spark.read.schema(changes.schema).parquet(feed).select(*changes.columns)
