"""Header contracts of the raw inputs and a reader that enforces them.

Headers are a fixed contract by name: a missing required column fails the read, a missing
optional column is added as a typed null, and extra columns pass through untouched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.settings import LEAD_FIELDS, POS_HEADERS


@dataclass(frozen=True)
class TableContract:
    name: str
    required: tuple[str, ...]
    optional: tuple[tuple[str, str], ...] = ()  # (column, spark type) added as null when absent


class MissingColumnsError(ValueError):
    pass


_LEAD_REQUIRED = (
    "lead_date_raw", "customer_name", "phone_raw", "message_type", "product_group_raw",
    "chat_page", "source", "interest", "interaction_status", "appointment_date_raw",
)
_LEAD_OPTIONAL = tuple((c, "string") for c in LEAD_FIELDS if c not in _LEAD_REQUIRED) + (
    ("lead_id", "string"), ("revision", "int"), ("batch_id", "string"),
    ("submitted_at", "timestamp_ntz"), ("agent_id", "string"),
)
_POS = tuple(c for _, c in POS_HEADERS)

CONTRACTS: dict[str, TableContract] = {
    "lead_rows": TableContract("lead_rows", ("row_id",) + _LEAD_REQUIRED, _LEAD_OPTIONAL),
    "invoice_lines": TableContract("invoice_lines", ("file_name", "line_no") + _POS),
    "drop_files": TableContract(
        "drop_files", ("file_name", "dropped_at"),
        (("mime_type", "string"), ("size_bytes", "bigint"), ("header_line", "string")),
    ),
    "bookings": TableContract("bookings", ("row_id", "phone_raw", "appointment_date_raw")),
    "ad_spend_raw": TableContract(
        "ad_spend_raw", ("row_id", "month_raw", "channel", "spend_raw"), (("ad_id", "string"),)
    ),
    "chat_contacts": TableContract(
        "chat_contacts", ("row_id", "phone_raw", "customer_name"),
        (("page", "string"), ("contact_date", "string"), ("loaded_on", "string")),
    ),
    "lead_submissions": TableContract(
        "lead_submissions", ("row_id", "agent_id", "lead_id", "sync_status", "revision") + LEAD_FIELDS,
        (
            ("error", "string"), ("close_requested", "string"), ("synced_revision", "int"),
            ("duplicate_reason", "string"), ("batch_id", "string"), ("created_at", "timestamp_ntz"),
            ("updated_at", "timestamp_ntz"), ("submitted_at", "timestamp_ntz"),
            ("imported_at", "timestamp_ntz"), ("base_checksum", "string"),
        ),
    ),
    "lead_commands": TableContract(
        "lead_commands", ("command_id", "lead_id", "agent_id", "command", "issued_at"),
        (("batch_id", "string"), ("customer_name", "string")),
    ),
    "legacy_leads": TableContract(
        "legacy_leads",
        ("row_id", "lead_date_raw", "customer_name", "phone_raw", "message_type", "product_group_raw", "chat_page", "source", "ad_id",
         "interest", "interaction_status", "status_1", "status_2", "customer_info", "appointment_time", "appointment_date_raw",
         "detail_notes", "deal_outcome", "purchased", "consultant"),
        (("mark", "string"), ("status", "string"), ("no_sale_reason", "string"), ("revenue_raw", "string")),
    ),
    "sales_agents": TableContract(
        "sales_agents", ("agent_id", "agent"),
        (("email", "string"), ("file_id", "string"), ("active", "string"),
         ("last_sync", "string"), ("last_error", "string")),
    ),
    "catalog_values": TableContract("catalog_values", ("field", "value")),
    "label_aliases": TableContract("label_aliases", ("wrong", "right")),
    "dq_history": TableContract(
        "dq_history", ("run_at", "check_name", "status"),
        (("value", "string"), ("note", "string"), ("metric", "double")),
    ),
}


def repair_status_columns(df: DataFrame, name: str = "status", third: str = "agent") -> DataFrame:
    """Old lead sheets carry three columns with the same status header. A CSV read names them
    ``status<i>`` by position; the first is dropped, the second is the status, the third the agent."""
    pattern = re.compile(rf"^{re.escape(name)}(\d+)$")
    dupes = sorted((int(m.group(1)), c) for c in df.columns if (m := pattern.match(c)))
    if len(dupes) != 3 or name in df.columns:
        return df
    (_, first), (_, second), (_, last) = dupes
    out = df.drop(first).withColumnRenamed(second, name)
    return out.withColumnRenamed(last, third) if third not in df.columns else out.drop(last)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Check required headers, add missing optional ones as typed nulls, keep extras."""
    if contract.name == "lead_rows":
        df = repair_status_columns(df)
    cols = set(df.columns)
    missing = [c for c in contract.required if c not in cols]
    if missing:
        raise MissingColumnsError(f"{contract.name}: missing required columns {missing}")
    for c, t in contract.optional:
        if c not in cols:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """No rows in these columns. Spark sees from the plan that it is empty and drops joins with it."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).where(F.lit(False))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of a data folder under its header contract."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    contract = CONTRACTS.get(name)
    return conform(df, contract) if contract else df
