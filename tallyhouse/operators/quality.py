"""Data quality checks: profiling, audits and reconciliation across layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, struct
from pyspark.sql.types import StringType

from tallyhouse.functions.dates import calendar_fields
from tallyhouse.functions.labels import PRODUCT
from tallyhouse.functions.money import line_total, total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.silver import DESC_ORDER_COLUMNS, LINE_KEY
from tallyhouse.sources.inputs import LINE_COLUMNS


def profile_transactions(bronze: DataFrame) -> DataFrame:
    """Return one row with the line count, distinct customer count and date range of the cleaned lines."""
    return bronze.selectExpr(
        "count(*) AS line_count",
        "count(DISTINCT customer_id) AS unique_customers",
        "min(invoice_date) AS first_invoice_date",
        "max(invoice_date) AS last_invoice_date",
    )


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named stage."""
    row_count = expr("count(*) AS row_count")
    return union_by_name(
        *(
            df.select(lit(stage).alias("stage"), row_count)
            for stage, df in stages.items()
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile missing values, padding, cardinality and skew for each string or numeric column in one scan.

    Values are counted first, so each check runs once per distinct value and skewed values are
    aggregated map-side before the shuffle.
    """
    stack_args = ", ".join(
        (
            f"'{field.name}', `{field.name}`, CAST(NULL AS double)"
            if isinstance(field.dataType, StringType)
            else f"'{field.name}', CAST(NULL AS string), CAST(`{field.name}` AS double)"
        )
        for field in raw.schema
    )
    value_counts = (
        raw.selectExpr(
            f"stack({len(raw.columns)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(expr("count(*) AS copies"))
    )
    # Include every column in the output even when the input is empty.
    column_names = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(raw.columns)).alias("column_name")
    )
    has_value = "text IS NOT NULL OR (number IS NOT NULL AND NOT isnan(number))"
    return (
        union_by_name(value_counts, column_names)
        .groupBy("column_name")
        .agg(
            total("copies").alias("row_count"),
            total("copies", "text IS NULL AND number IS NULL").alias("null_count"),
            total("copies", "isnan(number)").alias("nan_count"),
            total("copies", "trim(text) = ''").alias("blank_count"),
            total("copies", "trim(text) NOT IN ('', text)").alias("padded_count"),
            expr(f"count_if({has_value}) AS distinct_count"),
            expr(f"max(if({has_value}, copies, 0)) AS top_value_count"),
            expr("max(length(text)) AS max_length"),
        )
    )


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Report the quantity and revenue that silver deduplication keeps and drops for each duplicated line key."""
    versions = (
        bronze.groupBy(*LINE_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .withColumn("value", line_total())
    )
    totals_by_key = versions.groupBy(*LINE_KEY).agg(
        expr("sum(copies) AS line_count"),
        expr("count(*) AS version_count"),
        expr("sum(copies * quantity) AS quantity"),
        expr("sum(copies * value) AS value"),
        F.max(struct(*DESC_ORDER_COLUMNS, "value")).alias("kept"),
    )
    return totals_by_key.where("line_count > 1").selectExpr(
        *LINE_KEY,
        "line_count",
        "version_count",
        "kept.quantity AS kept_quantity",
        "kept.value AS kept_revenue",
        "quantity - kept.quantity AS dropped_quantity",
        "value - kept.value AS dropped_revenue",
    )


def category_audit(silver: DataFrame) -> DataFrame:
    """List the stock codes that the category rules exclude from the product table, with their revenue.

    The built-in prefixes also match real products whose code starts with D, C or M. Charges use
    short mnemonic codes, so ``looks_like_product`` flags codes with three consecutive digits.
    """
    non_products = silver.where(f"product_category != '{PRODUCT}'").groupBy(
        "stock_code", "product_category"
    )
    return non_products.agg(
        expr("count(*) AS line_count"),
        total("total_price").alias("total_revenue"),
        expr("stock_code RLIKE '[0-9]{3}' AS looks_like_product"),
    )


def reconcile_revenue(
    bronze: DataFrame,
    silver: DataFrame,
    timeseries: DataFrame,
    geography: DataFrame,
    days: DataFrame,
) -> DataFrame:
    """Reconcile monthly revenue across the bronze, silver and gold layers and break down the differences."""
    month_key = ("year", "month")
    priced_bronze = bronze.withColumns(
        {"total_price": line_total(), **calendar_fields("invoice_date", *month_key)}
    )
    metrics = union_by_name(
        priced_bronze.groupBy(*month_key).agg(
            total("total_price").alias("bronze_revenue")
        ),
        silver.groupBy(*month_key).agg(
            total("total_price").alias("silver_revenue"),
            total("total_price", f"product_category != '{PRODUCT}'").alias(
                "non_product_revenue"
            ),
        ),
        # Run the distinct count separately to avoid shuffling partial sums for every invoice.
        silver.groupBy(*month_key).agg(
            expr("count(DISTINCT invoice_no) AS true_orders")
        ),
        timeseries.selectExpr(
            *month_key,
            "total_revenue AS timeseries_revenue",
            "total_orders AS reported_orders",
        ),
        geography.selectExpr(*month_key, "total_revenue AS geographic_revenue"),
        days.select(*month_key, "daily_revenue"),
    )
    gold_cols = ("timeseries_revenue", "geographic_revenue", "daily_revenue")
    totals = metrics.groupBy(*month_key).agg(
        *(total(col).alias(col) for col in metrics.columns if col not in month_key)
    )
    return totals.selectExpr(
        *month_key,
        "bronze_revenue",
        "bronze_revenue - silver_revenue AS duplicate_revenue",
        "silver_revenue",
        "non_product_revenue",
        *gold_cols,
        " AND ".join(f"{col} = silver_revenue" for col in gold_cols)
        + " AS is_balanced",
        "true_orders",
        "reported_orders",
    )
