"""Customer extracts: column roles, the current-customer view and its stored upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.session import output_dir, read_table
from statlane.sources.versioned import latest_version, write_version

CUSTOMER_TABLE = "bank_customers"

# Export column order of the customer table: positions 3 to 12 are the churn
# features and position 13 is the label.
CUSTOMER_COLUMNS = [
    "line_no", "customer_id", "surname", "credit_score", "geography", "gender", "age",
    "tenure", "balance", "num_products", "has_card", "is_active", "estimated_salary",
    "exited", "extracted_at",
]
FEATURE_COLUMNS = CUSTOMER_COLUMNS[3:13]
LABEL_COLUMN = "exited"
TEXT_COLUMNS = ["surname", "geography", "gender"]


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CUSTOMER_TABLE)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in table order."""
    kinds = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in kinds]


def latest_per_key(df: DataFrame, key: str = "customer_id", order: str = "extracted_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Written as a hash aggregate with ``max_by`` so the map side already
    reduces each key to one candidate before the shuffle; rows sharing key
    and order are identical, so the pick among them does not matter.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col(order)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest extract, all columns unchanged."""
    return latest_per_key(load_customers(spark, source_dir))


def upsert_latest(
    spark: SparkSession, table_dir: str, updates: DataFrame,
    key: str = "customer_id", order: str = "extracted_at",
) -> DataFrame:
    """Merge ``updates`` into the stored table at ``table_dir``, latest row per key winning.

    The merge is commutative and idempotent: an older row never replaces a
    newer one and merging the same rows twice leaves the table unchanged.
    Each merge writes a new complete version, so a failed write never
    damages the readable table.
    """
    current = latest_version(spark, table_dir)
    merged_input = updates if current is None else current.unionByName(updates)
    merged = latest_per_key(merged_input.select(*updates.columns), key, order)
    return write_version(spark, table_dir, merged)


def customer_current_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all monthly extracts into the stored current-customer table.

    The stored table keeps one row per customer; running the job again over
    the same extracts commits an identical version.
    """
    table_dir = output_dir(spark, source_dir, "customer_current")
    extracts = load_customers(spark, source_dir)
    result = upsert_latest(spark, table_dir, extracts)
    return result.select(*CUSTOMER_COLUMNS)
