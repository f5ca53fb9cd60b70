"""Ingest CSV exports into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.layers import report
from tallyhouse.sources.csv_exports import parse_records, read_records
from tallyhouse.sources.tables import MALFORMED, RAW
from tallyhouse.sources.warehouse import Warehouse


def ingest_exports(
    source_dir: str, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the raw table and the quarantine table for malformed records, and return both.

    The raw table's directory can then be used as the source for a full refresh.
    """
    parsed = parse_records(read_records(warehouse.spark, source_dir)).persist()
    try:
        raw = warehouse.replace(
            RAW, parsed.where("malformed_text IS NULL").drop("malformed_text")
        )
        rejected = parsed.where("malformed_text IS NOT NULL").select(
            "file_name", "malformed_text"
        )
        malformed = warehouse.replace(MALFORMED, rejected)
    finally:
        parsed.unpersist()
    report(warehouse, RAW, well_formed=raw.count(), malformed=malformed.count())
    return raw, malformed
