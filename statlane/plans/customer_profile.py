"""Profile jobs over the customer extracts table.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlane.operators import profile
from statlane.sources.customers import (
    CUSTOMER_COLUMNS, FEATURE_COLUMNS, LABEL_COLUMN, TEXT_COLUMNS, load_customers, numeric_columns,
)


def _numeric(df: DataFrame) -> list[str]:
    return [c for c in numeric_columns(df) if c in CUSTOMER_COLUMNS]


def customer_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    df = load_customers(spark, source_dir)
    return profile.describe(df, _numeric(df))


def column_means(spark: SparkSession, source_dir: str) -> DataFrame:
    df = load_customers(spark, source_dir)
    return profile.column_means(df, _numeric(df))


def column_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    df = load_customers(spark, source_dir)
    return profile.column_skew(df, _numeric(df))


def column_sem(spark: SparkSession, source_dir: str) -> DataFrame:
    df = load_customers(spark, source_dir)
    return profile.column_sem(df, _numeric(df))


def column_min_max(spark: SparkSession, source_dir: str) -> DataFrame:
    df = load_customers(spark, source_dir)
    cols = [c for c in df.columns if c != "extracted_at"]
    return profile.column_min_max(df, cols, TEXT_COLUMNS)


def table_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_info(load_customers(spark, source_dir))


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_shape(load_customers(spark, source_dir))


def customer_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    df = load_customers(spark, source_dir)
    return profile.profile_report(df, _numeric(df))


def credit_score_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.value_counts(load_customers(spark, source_dir), "credit_score")


def balance_approx_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.approx_quartiles(load_customers(spark, source_dir), "balance", rel_error=0.001)


def customer_select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projection by name; only the two columns are read from storage."""
    return load_customers(spark, source_dir).select("age", "credit_score")


def select_by_position(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Columns ``start`` up to (not including) ``stop``, by zero-based position."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[start:stop]])


def customer_select_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    df = select_by_position(load_customers(spark, source_dir), 3, 14)
    assert df.columns == FEATURE_COLUMNS + [LABEL_COLUMN]
    return df


def customer_head(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    """First ``n`` rows in extract order.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps its best
    ``n``), so the window that numbers them only ever sees ``n`` rows.
    """
    df = load_customers(spark, source_dir)
    top = df.select("line_no", "customer_id", "extracted_at", "age", "estimated_salary").orderBy(
        "extracted_at", "line_no", "customer_id"
    ).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("extracted_at", "line_no", "customer_id"))
        .cast("int").alias("rank"),
        "line_no", "customer_id", "extracted_at", "age", "estimated_salary",
    )


RULES = ["missing_feature", "bad_geography", "bad_gender", "unnormalised_category", "bad_flag", "repeated_row"]


def customer_quality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each rule the churn jobs rely on; rows are counted, never dropped."""
    df = load_customers(spark, source_dir)

    def missing(c):
        col = F.col(c)
        if df.schema[c].dataType.simpleString() in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    def norm(c):
        return F.lower(F.trim(F.col(c)))

    def tidy(c):
        n = norm(c)
        return F.concat(F.upper(F.substring(n, 1, 1)), F.substring(n, 2, 1 << 30))

    any_missing = missing(FEATURE_COLUMNS[0])
    for c in FEATURE_COLUMNS[1:]:
        any_missing = any_missing | missing(c)
    flags = ["has_card", "is_active", "exited"]
    bad_flag = F.lit(False)
    for c in flags:
        bad_flag = bad_flag | (F.col(c).isNotNull() & ~F.col(c).isin(0, 1)) | F.col(c).isNull()
    conditions = {
        "missing_feature": any_missing,
        "bad_geography": F.col("geography").isNotNull() & ~norm("geography").isin("ardenia", "belmora", "caldera"),
        "bad_gender": F.col("gender").isNotNull() & ~norm("gender").isin("female", "male"),
        "unnormalised_category": (F.col("geography").isNotNull() & (F.col("geography") != tidy("geography")))
        | (F.col("gender").isNotNull() & (F.col("gender") != tidy("gender"))),
        "bad_flag": bad_flag,
    }
    counts = df.agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    # Two one-row aggregates side by side.
    both = counts.join(F.broadcast(distinct_rows), how="inner")
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failing_rows")) for r in RULES[:-1]]
    rows.append(F.struct(F.lit("repeated_row").alias("rule"), (F.col("_rows") - F.col("_distinct")).alias("failing_rows")))
    return both.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
