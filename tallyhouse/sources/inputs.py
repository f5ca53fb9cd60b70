"""Input readers and their fixed schemas. All invoice line columns are nullable."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    format_string,
    hour,
    isnan,
    lit,
    minute,
    month,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources import files

LINE_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "double",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_FIELDS)
LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LINE_FIELDS.items())
FEED_SCHEMA = (
    f"message_id bigint, sent_at timestamp_ntz, {LINE_SCHEMA}, order_channel string"
)
EXPORT_RECORD_SCHEMA = "file_name string, raw_text string"
CATEGORY_RULE_SCHEMA = (
    "rule_id bigint, match_kind string, match_text string, category_name string"
)
SEGMENT_RULE_SCHEMA = "rule_id bigint, score_code string, segment_name string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines from Parquet files whose column names and types match ``LINE_SCHEMA`` exactly."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_source(
    spark: SparkSession, path: str, file_format: str = "parquet", extra_fields: str = ""
) -> DataFrame:
    """Read raw invoice lines written by external systems and conform them to ``LINE_SCHEMA``.

    CSV must have a header and is read by position; if it may contain malformed records, process it
    with ``sources.csv_exports`` first. Parquet, ORC and JSON are read with their source schemas,
    which may differ between files, and converted by ``conform_lines``.

    Args:
        extra_fields: DDL for additional columns to include, such as ``"order_channel string"``.
    """
    if file_format == "csv":
        return spark.read.csv(path, _line_schema(extra_fields), header=True, escape='"')
    if file_format == "json":
        return conform_lines(
            spark.read.json(path, primitivesAsString=True), extra_fields
        )
    source_df = spark.read.load(path, file_format)
    # Ignore part numbers so that files from the same write sort next to each other.
    input_files = sorted(
        map(unquote, source_df.inputFiles()),
        key=lambda file: re.sub(r"part-\d+", "", file),
    )
    if len(input_files) == 1:
        return conform_lines(source_df, extra_fields)
    # basePath preserves the partition columns, but it cannot be a glob pattern.
    options = {"basePath": path} if files.exists(spark, path) else {}

    def load(paths: list[str], schema: StructType | None = None) -> DataFrame:
        return spark.read.load(paths, file_format, schema, mergeSchema=True, **options)

    schema_groups = _group_files_by_schema(input_files, load)
    return union_by_name(
        *(
            conform_lines(load(paths, schema), extra_fields)
            for schema, paths in schema_groups.items()
        )
    )


def conform_lines(df: DataFrame, extra_fields: str = "") -> DataFrame:
    """Conform any DataFrame of raw lines, such as one created from pandas, to ``LINE_SCHEMA``.

    Columns are matched by name, ignoring case and underscores. A missing line column is an error, as
    it would otherwise leave every table empty. NaN becomes null, as does a quantity that is fractional
    or overflows 32 bits. Strings are unchanged, and dates and timestamps are formatted as strings.
    """
    source_fields = {_normalize_column_name(field.name): field for field in df.schema}
    columns = []
    for target_field in _line_schema(extra_fields):
        source_field = source_fields.get(_normalize_column_name(target_field.name))
        if source_field is None and target_field.name in LINE_FIELDS:
            raise ValueError(
                f"the input has no column {target_field.name}, only {', '.join(df.columns)}"
            )
        value = (
            lit(None)
            if source_field is None
            else _nullify_lossy_values(source_field, target_field.dataType)
        )
        columns.append(value.try_cast(target_field.dataType).alias(target_field.name))
    return df.select(*columns)


def _line_schema(extra_fields: str) -> StructType:
    return StructType.fromDDL(
        f"{LINE_SCHEMA}, {extra_fields}" if extra_fields else LINE_SCHEMA
    )


def _nullify_lossy_values(source_field: StructField, target_type: DataType) -> Column:
    """Prepare a column for casting to ``target_type``: format datetimes and null values the cast would distort."""
    value = col(f"`{source_field.name}`")
    if (
        isinstance(source_field.dataType, (DateType, TimestampType, TimestampNTZType))
        and target_type == StringType()
    ):
        datetime_parts = (
            extract(value) for extract in (month, day, year, hour, minute)
        )
        return when(
            value.isNotNull(), format_string("%d/%d/%04d %d:%02d", *datetime_parts)
        )
    double_value = value.try_cast("double")
    if isinstance(target_type, IntegralType) and isinstance(
        source_field.dataType, (FractionalType, StringType)
    ):
        return when(
            double_value % 1 == 0,
            coalesce(value.try_cast(target_type), double_value.try_cast(target_type)),
        )
    return (
        when(~isnan(value), value)
        if isinstance(source_field.dataType, FractionalType)
        else value
    )


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "")


def _group_files_by_schema(
    paths: list[str], load: Callable[[list[str]], DataFrame]
) -> dict[StructType, list[str]]:
    """Group files by merged schema, bisecting on type or column name conflicts. Each merge runs a Spark job."""
    try:
        schema = load(paths).schema
        if len(paths) == 1 or len(
            set(map(_normalize_column_name, schema.names))
        ) == len(schema):
            return {schema: paths}
    except (AnalysisException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    schema_groups = defaultdict(list)
    for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
        for schema, group_paths in _group_files_by_schema(half, load).items():
            schema_groups[schema] += group_paths
    return schema_groups


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read stored feed messages as a batch, with one row per message delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def stream_feed(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from the Parquet files that arrive in ``source_dir``."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(source_dir)


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_RECORD_SCHEMA).parquet(path)


def read_category_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATEGORY_RULE_SCHEMA).parquet(path)


def read_segment_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_RULE_SCHEMA).parquet(path)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path``, without reading their contents."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
