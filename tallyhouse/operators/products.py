"""Product master data with a canonical description per stock code, and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tallyhouse.functions.money import ratio, total
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.silver import filter_product_lines

_CLEAN_DESCRIPTION_SQL = (
    "nullif(upper(regexp_replace(trim(description), ' +', ' ')), '')"
)


def product_master(silver: DataFrame) -> DataFrame:
    """Return one row per stock code with its most frequent description after normalizing case and spacing."""
    product_key = ("stock_code", "product_category")
    aggs = [
        expr("sum(line_count) AS line_count"),
        expr("sum(total_revenue) AS total_revenue"),
        expr("min(first_sold) AS first_sold"),
        expr("max(last_sold) AS last_sold"),
    ]
    lines = silver.where("stock_code IS NOT NULL").selectExpr(
        *product_key,
        "description",
        "1 AS line_count",
        "total_price AS total_revenue",
        "invoice_date AS first_sold",
        "invoice_date AS last_sold",
    )
    # Pre-aggregate so that normalization runs once per distinct description instead of once per line.
    by_description = lines.groupBy(*product_key, "description").agg(*aggs)
    by_clean_name = by_description.groupBy(
        *product_key, expr(f"{_CLEAN_DESCRIPTION_SQL} AS name")
    ).agg(*aggs)
    return by_clean_name.groupBy(*product_key).agg(
        expr("min_by(name, struct(name IS NULL, -line_count, name)) AS description"),
        expr("count(name) AS description_count"),
        *aggs,
    )


def abc_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class from the cumulative revenue share of the products ranked above it."""
    products = (
        filter_product_lines(silver)
        .groupBy("stock_code")
        .agg(total("total_price").alias("revenue"))
    )
    scaled_preceding_revenue = "100 * (running_revenue - revenue)"
    abc_class = f"""
        CASE WHEN {scaled_preceding_revenue} < {a_percent} * overall_revenue THEN 'A'
             WHEN {scaled_preceding_revenue} < {b_percent} * overall_revenue THEN 'B'
             ELSE 'C' END"""
    return with_running_totals(
        products, [desc("revenue"), "stock_code"], amounts=["revenue"]
    ).select(
        "stock_code",
        "revenue",
        col("running_rows").alias("revenue_position"),
        ratio("running_revenue", "overall_revenue").alias("cumulative_share"),
        expr(abc_class).alias("abc_class"),
    )
