"""Exact substring deduplication using a sparse suffix array.

``suffix_sampling`` selects the suffixes where a repeat can begin or end, and ``prefix_doubling`` sorts
them. Among suffixes that still tie at the length threshold, all but the earliest are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    struct,
    udf,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import split_batches
from tallyhouse.llm.prefix_doubling import find_tied_suffixes
from tallyhouse.llm.suffix_sampling import (
    SEGMENTS_PER_SHARD,
    sample_segments,
    find_shared_segments,
)
from tallyhouse.llm.text import text_or_empty
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import interim_tables, materialize_parquet

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)
_TEXT_BYTES_PER_BATCH = 2**21


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, shard_size: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by document id (nulls first), then by offset. Matches may overlap but never
    cross documents, and are computed on the original input. A null text is treated as empty, and a text
    shorter than ``min_bytes`` is unchanged. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per input row with ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans``
        as ``[start, end)`` ranges, and the remaining bytes as ``kept``. A span may end inside a character.
    """
    return _with_repeats(docs, _text_bytes(), min_bytes, shard_size).mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_passages``, preserving all rows and columns of ``docs``.

    A character split by a span boundary is dropped entirely, and a null text becomes empty.
    """

    @udf("string", useArrow=True)
    def strip_repeats(
        text: bytes, starts: list[int] | None, ends: list[int] | None
    ) -> str:
        spans = [] if starts is None else _merge_spans(zip(starts, ends))
        return "".join(
            part.decode(errors="ignore") for part in _slices_outside_spans(spans, text)
        )

    docs_with_repeats = _with_repeats(
        docs, struct("*").alias("row"), min_bytes, SEGMENTS_PER_SHARD
    )
    deduplicated = docs_with_repeats.withColumn(
        "text", strip_repeats(_text_bytes("row.text"), "starts", "ends")
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _text_bytes(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary").alias("text")


def _with_repeats(
    docs: DataFrame, passthrough_col: Column, min_bytes: int, shard_size: int
) -> DataFrame:
    """Select ``passthrough_col`` and left-join the output of ``_find_repeats`` on the document key."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key_cols = (
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    repeats = _find_repeats(
        docs.select(*key_cols, _text_bytes()), min_bytes, shard_size
    )
    return join_null_safe(
        docs.select(*key_cols, passthrough_col),
        repeats.hint("merge"),
        _DOCUMENT_KEY,
        "left",
    )


def _find_repeats(texts: DataFrame, min_bytes: int, shard_size: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of spans that also occur earlier, for each document that has any."""
    spark = texts.sparkSession
    with interim_tables(spark) as checkpoint:
        with interim_tables(spark) as checkpoint_segments:
            sampled = sample_segments(
                checkpoint_segments(find_shared_segments(texts, min_bytes)),
                min_bytes,
                shard_size,
            )
            sampled = checkpoint(
                sampled.withColumn("suffix", monotonically_increasing_id())
            )
        suffixes = sampled.where("prefix IS NOT NULL")
        ties = checkpoint(
            suffixes.drop("prefix").join(
                find_tied_suffixes(suffixes.select("suffix", "prefix"), min_bytes),
                "suffix",
            )
        )
        position = struct(*_DOCUMENT_KEY, "start")
        first_occurrences = ties.groupBy("rank").agg(F.min(position).alias("earliest"))
        duplicates = join_null_safe(ties, first_occurrences, ["rank"]).where(
            position > col("earliest")
        )

        span_cols = [*_DOCUMENT_KEY, "start", "length"]
        spans = duplicates.select(*span_cols).union(
            sampled.where("prefix IS NULL").select(*span_cols)
        )
        aggregations = (
            expr("collect_list(start) AS starts"),
            expr("collect_list(start + length) AS ends"),
        )
        return materialize_parquet(spans.groupBy(*_DOCUMENT_KEY).agg(*aggregations))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        rows = []
        for doc_id, text, starts, ends in zip(
            *batch.select(["doc_id", "text", "starts", "ends"]).to_pydict().values()
        ):
            spans = _merge_spans(zip(starts or [], ends or []))
            rows.append(
                (doc_id, len(text), spans, b"".join(_slices_outside_spans(spans, text)))
            )
        yield pa.record_batch(list(zip(*rows)), schema=_RESULT_SCHEMA)


def _slices_outside_spans(spans: list[tuple[int, int]], text: bytes) -> Iterator[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return (text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2]))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
