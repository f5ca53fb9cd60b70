"""Access to the input tables in a data directory and the layers that queries derive from them on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import marts, rfm
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.silver import (
    LINE_KEY,
    enrich_transactions,
    silver_parts,
    split_duplicate_candidates,
    to_silver,
)
from tallyhouse.plans.layers import write_silver
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.session import apply_scan_defaults
from tallyhouse.sources import inputs
from tallyhouse.sources.scratch import scratch_folder, materialize_parquet
from tallyhouse.sources.warehouse import Warehouse


class Dataset:
    """A directory with one ``<table>.parquet`` file or subdirectory per input table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_scan_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def raw(self) -> DataFrame:
        return inputs.read_lines(self.spark, self.path("invoice_lines"))

    def feed(self) -> DataFrame:
        return inputs.read_feed(self.spark, self.path("invoice_feed"))

    def export_records(self) -> DataFrame:
        return inputs.read_export_records(self.spark, self.path("invoice_csv_records"))

    def category_rules(self) -> DataFrame:
        return inputs.read_category_rules(self.spark, self.path("category_rules"))

    def segment_rules(self) -> DataFrame:
        return inputs.read_segment_rules(self.spark, self.path("segment_rules"))

    def bronze(self) -> DataFrame:
        return clean_transactions(self.raw())

    def enriched(self) -> DataFrame:
        """Return silver without deduplication, avoiding a shuffle when duplicates don't affect the result."""
        return enrich_transactions(self.bronze())

    def silver(self) -> DataFrame:
        return to_silver(self.bronze())

    def silver_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return silver in two parts: already unique lines, which are never shuffled, and deduplicated lines."""
        return silver_parts(
            *map(clean_transactions, split_duplicate_candidates(self.raw()))
        )

    def unsorted_silver(self) -> DataFrame:
        """Return silver for a single-pass consumer. Scans the input three times instead of sorting every line."""
        return union_by_name(*self.silver_parts())

    def lean_raw(self) -> DataFrame:
        """Return raw lines without the description and country columns.

        Deduplication only uses these as tie-breakers between otherwise identical rows, so the other
        silver columns are unaffected, and the widest columns are neither read nor shuffled.
        """
        return self.raw().drop("description", "country")

    def lean_silver(self) -> DataFrame:
        return to_silver(clean_transactions(self.lean_raw()))

    def product_sales(self) -> DataFrame:
        columns = (
            *LINE_KEY,
            "description",
            "product_category",
            "quantity",
            "unit_price",
            "total_price",
        )
        return marts.product_sales(materialize_parquet(self.silver().select(*columns)))

    def scored_customers(self) -> DataFrame:
        return rfm.rfm_scores(rfm.rfm_measures(self.silver()))

    def segmented_customers(self) -> DataFrame:
        return rfm.with_segment(self.scored_customers())

    def warehouse(self, target: str | None) -> Warehouse:
        return Warehouse(self.spark, target or scratch_folder(self.spark, "warehouse"))

    def warehouse_with_silver(self, target: str | None) -> Warehouse:
        warehouse = self.warehouse(target)
        write_silver(warehouse, *self.silver_parts())
        return warehouse

    def refreshed_warehouse(self, target: str | None) -> Warehouse:
        """Build a warehouse with all seven tables, resuming any interrupted build at ``target``."""
        warehouse = self.warehouse(target)
        refresh_warehouse(self.path("invoice_lines"), warehouse, resume=True)
        return warehouse
