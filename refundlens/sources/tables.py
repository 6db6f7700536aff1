"""Reading the input tables.

Tables live in one folder, one Parquet file (or folder) per table; CSV
exports are read with an all-string schema and the options that keep quoted
newlines and doubled quotes inside one record.  Every read checks the columns
the audit needs by name; extra columns pass through.
"""
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns each input table must carry.
REQUIRED_COLUMNS = {
    "tickets": ["ticket_id", "source_system", "created_at", "first_response_at", "resolved_at", "status",
                "customer_id", "product_sku", "order_id", "agent_id", "assigned_team", "refund_amount_inr",
                "refund_reason_code", "replacement_issued", "transfers", "csat_score", "customer_message",
                "agent_notes", "export_batch", "exported_at", "export_seq"],
    "shop_orders": ["order_id", "customer_id", "sku", "order_date", "channel", "qty", "order_value_inr", "lot_code"],
    "customers": ["customer_id", "name", "care_plus", "signup_date"],
    "products": ["sku", "product_name", "family", "retail_price_inr", "unit_cost_inr"],
    "agents": ["agent_id", "name", "team", "site", "shift", "tier", "from_date", "to_date"],
    "review_labels": ["ticket_id", "review_round", "sample_group", "existing_prediction", "predicted_topic",
                      "human_label", "human_confidence", "reviewer_type", "reviewer_topic", "evidence_basis",
                      "reasoning", "reviewed_at"],
    "case_decisions": ["decision_id", "ticket_id", "decided_class", "decided_at"],
}


class MissingInputError(FileNotFoundError):
    """One or more input tables are absent."""


class SchemaError(ValueError):
    """An input table lacks a required column."""


def require_columns(df: DataFrame, name: str, required=None) -> DataFrame:
    required = REQUIRED_COLUMNS.get(name, []) if required is None else required
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaError(f"table {name} lacks required column(s): {', '.join(missing)}")
    return df


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def _read_one(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    root = root.rstrip("/")
    if fmt == "csv":
        path = f"{root}/{name}.csv"
        header = spark.read.option("header", True).csv(path).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        return (spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("escape", '"').csv(path))
    return spark.read.parquet(f"{root}/{name}.{fmt}")


def load_tables(spark: SparkSession, root: str, names, fmt: str = "parquet", check: bool = True) -> dict:
    """Read the named tables from ``root``; one error names every missing table."""
    out, missing = {}, []
    for name in names:
        try:
            out[name] = _read_one(spark, root, name, fmt)
        except AnalysisException as err:
            if is_missing_path(err):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingInputError(f"missing input table(s) under {root}: {', '.join(missing)}")
    if check:
        for name, df in out.items():
            require_columns(df, name)
    return out


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return load_tables(spark, root, [name], fmt)[name]
