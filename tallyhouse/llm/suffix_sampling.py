"""Sample the suffixes to sort for duplicate substring detection, without missing any duplicates.

Sorting all suffixes would shuffle over a hundred bytes per byte of text. Identical windows have the
same minimizer, so it is enough to compare the *segments* around the occurrences of each minimizer:

- A segment whose minimizer is unique in the corpus has no duplicate windows.
- Identical segments are represented by the earliest one, and the rest are full duplicates of it.
- Two different segments share the windows between the two points where they diverge (forks). The first
  and last of these windows cover the whole shared byte range, so only windows at a fork are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, collect_set, expr, greatest, lag, lead

from tallyhouse.llm.batches import flatten_to_bytes, split_batches
from tallyhouse.llm.minimizers import (
    MAX_POSITIONS,
    find_segments,
    count_minimizer_positions,
)
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small

# A minimizer with more segments than this is salted across several shards. Forks cannot be detected
# across shards, so every window of a sharded minimizer is sorted.
SEGMENTS_PER_SHARD = 100_000

_TEXT_BYTES_PER_BATCH = 2**22


def find_shared_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the segments of ``doc_id, text_hash, text`` rows whose minimizer occurs more than once.

    Returns:
        ``doc_id, text_hash, start, minimizer``, the segment's ``bytes``, and ``lead``, the byte offset
        of the minimizer within the segment.
    """

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            segments = find_segments(batch["text"], window_size)
            distinct = np.unique_all(segments.minimizer)
            # Repeats within a batch are already known to be shared. Only the first occurrence is keyed
            # by its minimizer; the rest get their own shuffle keys to avoid skew on frequent minimizers.
            is_later = np.ones(len(segments.row), bool)
            is_later[distinct.indices] = False
            yield pa.record_batch(
                {
                    "minimizer": segments.minimizer,
                    "doc_id": batch["doc_id"].take(segments.row),
                    "place": segments.minimizer_start.astype(np.int32),
                    "is_later": is_later,
                    "recurs": distinct.counts[distinct.inverse_indices] > 1,
                }
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            segments = find_segments(batch["text"], window_size)
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["places"]).to_numpy()
            )
            is_shared = np.isin(
                segments.row << 32 | segments.minimizer_start,
                rows << 32 | batch["places"].flatten().to_numpy(),
            )
            row, start, window_counts, minimizer_start, minimizer = (
                column[is_shared] for column in segments
            )
            data, row_offsets = flatten_to_bytes(batch["text"])
            data, offsets = data.tobytes(), row_offsets[row] + start
            segment_bytes = [
                data[begin:end]
                for begin, end in zip(
                    offsets.tolist(),
                    (offsets + window_counts + window_size - 1).tolist(),
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "text_hash": batch["text_hash"].take(row),
                    "start": start.astype(np.int32),
                    "minimizer": minimizer,
                    "lead": (minimizer_start - start).astype(np.int32),
                    "bytes": pa.array(segment_bytes, pa.binary()),
                }
            )

    occurrences = texts.select("doc_id", "text").mapInArrow(
        extract_minimizers,
        "minimizer long, doc_id long, place int, is_later boolean, recurs boolean",
    )
    shared_positions = (
        occurrences.selectExpr(
            "if(is_later, xxhash64(doc_id, place), minimizer) AS key",
            "doc_id",
            "place",
            "recurs",
        )
        .withColumn("is_shared", expr("recurs OR count(*) OVER (PARTITION BY key) > 1"))
        .where("is_shared")
        .groupBy("doc_id")
        .agg(collect_set("place").alias("places"))
    )
    return join_null_safe(texts, shared_positions.hint("merge"), ["doc_id"]).mapInArrow(
        extract_segments,
        "doc_id long, text_hash long, start int, minimizer long, lead int, bytes binary",
    )


def sample_segments(
    segments: DataFrame, window_size: int, shard_size: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Select the windows to sort for each segment returned by ``find_shared_segments``.

    Returns:
        ``doc_id, text_hash, start, length, prefix``. A row with a ``prefix`` is a suffix to sort by those
        leading bytes. A row with a null ``prefix`` is an exact duplicate of an earlier segment.
    """
    skewed_minimizers = (
        segments.groupBy("minimizer")
        .agg(expr(f"ceil(count(*) / {shard_size}) AS shards"))
        .where("shards > 1")
    )
    distinct_segments = (
        segments.join(broadcast_if_small(skewed_minimizers), "minimizer", "left")
        .withColumn("shard", expr("pmod(xxhash64(doc_id, text_hash, start), shards)"))
        .repartition("minimizer", "shard")
        .groupBy("minimizer", "shard", "lead", "bytes")
        .agg(
            expr("sort_array(collect_set(struct(doc_id, text_hash, start))) AS places")
        )
    )
    suffixes_sql = f"""transform(depths, depth -> struct(
        places[0].doc_id AS doc_id, places[0].text_hash AS text_hash, places[0].start + lead - depth AS start,
        {window_size} AS length, substring(bytes, lead - depth + 1, {window_size}) AS prefix))"""
    duplicates_sql = """transform(slice(places, 2, size(places)), place -> struct(
        place.doc_id AS doc_id, place.text_hash AS text_hash, place.start AS start,
        length(bytes) AS length, binary(NULL) AS prefix))"""
    return _with_fork_depths(distinct_segments, window_size).selectExpr(
        f"inline(concat({suffixes_sql}, {duplicates_sql}))"
    )


def _with_fork_depths(segments: DataFrame, window_size: int) -> DataFrame:
    """Add ``depths``: for each window of a distinct segment at a fork, the number of bytes before the minimizer."""
    max_depth = count_minimizer_positions(window_size) - 1
    shard_window = Window.partitionBy("minimizer", "shard")
    context_sql_by_side = {
        "before": "encode(reverse(decode(substring(bytes, 1, lead), 'ISO-8859-1')), 'ISO-8859-1')",
        "after": f"substring(bytes, lead + {window_size - max_depth} + 1)",
    }
    for side, context_sql in context_sql_by_side.items():
        # Every fork between two strings also occurs between two that are adjacent in sort order.
        ordered_window = shard_window.orderBy("context")
        segments = (
            segments.withColumn("context", expr(context_sql))
            .withColumn("previous", lag("context").over(ordered_window))
            .withColumn(f"fork_{side}", _common_prefix_length("context", "previous"))
            .withColumn(
                f"longest_{side}",
                greatest(f"fork_{side}", lead(f"fork_{side}").over(ordered_window)),
            )
        )
    fork_mask = expr(
        f"coalesce(1L << fork_before, 0) | coalesce(1L << ({max_depth} - fork_after), 0)"
    )
    depths_sql = f"""
        CASE WHEN shard IS NOT NULL THEN sequence(lead + {window_size} - length(bytes), lead)
             WHEN longest_before + longest_after >= {max_depth}
             THEN filter(sequence({max_depth} - longest_after, longest_before), depth -> getbit(forks, depth) = 1)
             ELSE array() END"""
    return segments.withColumn(
        "forks", bit_or(fork_mask).over(shard_window)
    ).withColumn("depths", expr(depths_sql))


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length in bytes using binary search, or null if ``right_col`` is null."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high + 1) // 2
        prefixes_match = (
            f"substring({left_col}, 1, {mid}) = substring({right_col}, 1, {mid})"
        )
        return f"if({prefixes_match}, {build_search_sql(mid, high)}, {build_search_sql(low, mid - 1)})"

    return expr(
        f"if({right_col} IS NULL, NULL, least({build_search_sql(0, MAX_POSITIONS - 1)}, length({left_col})))"
    )
