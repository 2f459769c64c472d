"""Declared schemas of the warehouse extracts, logs and exports, and their Parquet scan.

Each table is read with its declared schema, never an inferred one, and a table that lacks
a declared column is refused, since it would read as NULL.  Scans are lazy: the
filters and projections the jobs apply later reach the Parquet reader as pushed filters
and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "businesses": (
        "business_id bigint, email string, verification_status string, "
        "verification_success_at timestamp, verification_first_success_at timestamp, "
        "deleted_at timestamp"
    ),
    "payments": (
        "order_id bigint, business_id bigint, status string, amount_eur decimal(18,2), "
        "created_at timestamp, synced_at timestamp"
    ),
    "users": "user_id bigint, email string, deleted_at timestamp",
    "business_users": "business_id bigint, user_id bigint, roles string",
    "ticket_export": "line_id bigint, export_file string, line string",
    "ticket_routes": (
        "seq bigint, route_file string, ticket_id bigint, business_id bigint, "
        "business_order_count bigint, requester_email string"
    ),
    "analysis_replies": (
        "reply_id bigint, ticket_id bigint, attempt int, replied_at timestamp, "
        "reply string, call_error string"
    ),
    "tagging_replies": (
        "reply_id bigint, ticket_id bigint, attempt int, replied_at timestamp, reply string"
    ),
    "prior_report": (
        "ticket_id string, business_id string, business_type string, "
        "business_order_count string, summary string, raw_discovery_tags string, "
        "category string, subcategory string, user_intent_failed string, error_code string, "
        "system_message string, affected_component string, description string, "
        "resolution string, root_cause_hypothesis string"
    ),
    "taxonomy": "tag_name string, definition string, raw_tags array<string>",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table under `base_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def check_columns(spark: SparkSession, base_dir: str, name: str) -> None:
    """Raise ValueError when the stored table lacks a declared column."""
    found = spark.read.parquet(table_path(base_dir, name)).columns
    missing = [c for c in spark.createDataFrame([], TABLE_SCHEMAS[name]).columns if c not in found]
    if missing:
        raise ValueError(f"table {name} in {base_dir} lacks {', '.join(missing)}")


class Tables:
    """Lazy accessor for the input tables of one folder: `Tables(spark, base).payments`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._checked: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._checked:
            check_columns(self.spark, self.base_dir, name)
            self._checked.add(name)
        return read_table(self.spark, self.base_dir, name)
