"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps jobs stable when files are added with
slightly different physical types, and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "organizations": (
        "organization_id bigint, name string, is_demo boolean, "
        "data_source_connected boolean, created_at timestamp_ntz"
    ),
    "data_sources": (
        "source_id string, organization_id bigint, name string, source_type string, "
        "table_name string, date_column string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "metric_catalog": (
        "metric_id bigint, connection_id string, name string, category string, calculation string, "
        "data_dependencies array<string>, aggregation_period string, visualization_type string, "
        "business_context string, confidence_score double, is_active boolean, created_at timestamp_ntz"
    ),
    "analytics_configs": (
        "config_id bigint, connection_id string, metrics array<bigint>, time_ranges array<string>, "
        "dimensions array<string>, refresh_schedule string, priority_score double, is_active boolean"
    ),
    "daily_facts": (
        "source_id string, organization_id bigint, date date, department string, product string, "
        "location string, revenue double, costs double, units_sold int, customer_satisfaction double, "
        "marketing_spend double, new_customers int, repeat_customers int, website_visits int, "
        "loaded_at timestamp_ntz"
    ),
    "employee_docs": "doc_id string, source_id string, body string, exported_at timestamp_ntz",
    "sheet_rows": "sheet_id string, row_number int, cells array<string>",
    "metric_results": (
        "source_id string, metric_name string, segment string, period string, value string, "
        "resolution string, fetched_at timestamp_ntz"
    ),
    "model_replies": (
        "reply_id bigint, organization_id bigint, source_id string, kind string, reply string, "
        "received_at timestamp_ntz"
    ),
    "articles": (
        "article_id string, organization_id bigint, date date, title string, content string, "
        "category string, context string, time_period string, graph_data string, "
        "suggested_questions array<string>"
    ),
    "feed_requests": (
        "request_id bigint, organization_id bigint, target_date date, period string, "
        "requested_at timestamp_ntz"
    ),
    "interactions": (
        "interaction_id bigint, user_id bigint, organization_id bigint, session_id string, "
        "question string, answer string, asked_at timestamp_ntz"
    ),
    "metric_snapshots": "source_id string, metric_name string, date date, value double, taken_at timestamp_ntz",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}

# Source types whose rows are daily fact rows, compared after trimming and lower-casing.
SQL_SOURCE_TYPES = ("postgresql", "mysql", "snowflake")

# Which table feeds each source type.
FEED_OF_KIND = {
    "postgresql": "daily_facts",
    "mysql": "daily_facts",
    "snowflake": "daily_facts",
    "salesforce": "metric_results",
    "mongodb": "employee_docs",
    "google_sheets": "sheet_rows",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
