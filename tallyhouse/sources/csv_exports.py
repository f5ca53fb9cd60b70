"""Land and parse CSV exports of invoice lines, which may contain repeated headers and malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, trim, when

from tallyhouse.sources.inputs import LINE_COLUMNS, LINE_FIELDS, LINE_SCHEMA

HEADER = ",".join(LINE_COLUMNS)

_INTEGER_PATTERN = r"(?:[+-]?\d++)?"
_DECIMAL_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++))?"
_FIELD_PATTERNS = {
    "string": r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)',
    "int": f'(?:"{_INTEGER_PATTERN}"|{_INTEGER_PATTERN})',
    "double": f'(?:"{_DECIMAL_PATTERN}"|{_DECIMAL_PATTERN})',
}
_RECORD_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[dtype] for dtype in LINE_FIELDS.values()) + r"\z"
)


def land_records(records: DataFrame, landing_dir: str) -> None:
    """Write ``file_name, raw_text`` rows as text files to a new directory.

    Each export becomes a partition directory with one part file per task, so a very large export
    is never bottlenecked on a single writer.
    """
    records.select("raw_text", "file_name").write.partitionBy("file_name").text(
        landing_dir
    )


def read_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every line in ``landing_dir`` as ``file_name, raw_text``, from plain files or ``land_records`` output."""
    lines = spark.read.text(landing_dir)
    if "file_name" not in lines.columns:
        return lines.selectExpr("_metadata.file_name", "value AS raw_text")
    # Without an explicit schema, partition type inference would read a name such as 007 as a number.
    partitioned_lines = spark.read.schema("raw_text string, file_name string").text(
        landing_dir
    )
    return partitioned_lines.selectExpr(
        "coalesce(file_name, '') AS file_name", "raw_text"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record with the invoice line schema, skipping blank lines and headers.

    A well-formed record has eight fields, and its numeric fields are plain numbers or empty.
    Any other record yields eight nulls and keeps its text in ``malformed_text``. Spark's CSV parser
    is too lenient to validate this alone: it accepts ``1d`` and ``"1,000"`` as numbers.
    """
    raw_text = col("raw_text")
    options = {"escape": '"', "columnNameOfCorruptRecord": "unreadable"}
    fields = when(
        raw_text.rlike(_RECORD_PATTERN),
        from_csv(raw_text, f"{LINE_SCHEMA}, unreadable string", options),
    )
    is_well_formed = "fields IS NOT NULL AND fields.unreadable IS NULL"
    field_exprs = {
        name: f"nullif(fields.{name}, '')" if dtype == "string" else f"fields.{name}"
        for name, dtype in LINE_FIELDS.items()
    }
    return (
        records.where((trim(raw_text) != "") & (raw_text != HEADER))
        .withColumn("fields", fields)
        .selectExpr(
            "file_name",
            *(
                f"if({is_well_formed}, {expr}, NULL) AS {name}"
                for name, expr in field_exprs.items()
            ),
            f"if({is_well_formed}, NULL, raw_text) AS malformed_text",
        )
    )
