"""Near-duplicate detection with SimHash, using a covering code for candidate generation.

Each distinct fingerprint is indexed under its ``home`` anchor. It probes every anchor within the covering
radius plus the distance threshold and is compared with the fingerprints indexed there. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, expr
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import split_lowercase_words, split_batches
from tallyhouse.llm.covering import with_anchors
from tallyhouse.llm.documents import document_key, filter_kept_documents
from tallyhouse.llm.text import text_or_empty
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize, materialize_parquet

# To limit skew, the fingerprints of a hot anchor are hashed into tiles of about this size.
TILE_SIZE = 512

# From this many points up, the comparisons saved by a larger code outweigh the extra replication of each point.
_POINTS_FOR_THREE_BLOCKS = 10**9

_SEED = 42
_TEXT_BYTES_PER_BATCH = 2**20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``document, n_rows, fingerprint``, where the fingerprint is the strict bitwise majority of shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates, hashed with XXH64 and seed 42.
    A text shorter than ``shingle_words`` is a single shingle. A null text or one without words has fingerprint 0.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            words, counts = split_lowercase_words(batch["text"])
            words_by_doc = (
                words[end - count : end] for count, end in zip(counts, counts.cumsum())
            )
            fingerprints = [
                (
                    _majority_bits(_hash_shingles(doc_words, shingle_words))
                    if len(doc_words)
                    else 0
                )
                for doc_words in words_by_doc
            ]
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": fingerprints}
            )

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    doc_fingerprints = texts.mapInArrow(
        fingerprint_partition,
        StructType([texts.schema["document"]]).add("fingerprint", "long"),
    )
    return doc_fingerprints.groupBy("document", "fingerprint").agg(
        expr("count(*) AS n_rows")
    )


def find_spanning_edges(
    points: DataFrame,
    max_distance: int = 3,
    blocks: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``item, partner`` edges with the same connectivity as all distinct fingerprint pairs within ``max_distance``.

    The number of matching pairs is quadratic in the size of a near-duplicate group, so each task reduces
    its pairs to spanning forests before emitting them.

    Args:
        blocks: Size of the covering code, which affects performance but not the result. By default
            it is chosen from the number of points.
    """
    blocks = blocks or (2 if points.count() < _POINTS_FOR_THREE_BLOCKS else 3)
    indexed_points = with_anchors(points, 0, blocks)
    tile_counts = indexed_points.groupBy("anchor").agg(
        expr(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    tiles = (
        join_null_safe(indexed_points, tile_counts, ["anchor"])
        .groupBy("anchor", expr("pmod(xxhash64(fingerprint), tiles) AS tile"))
        .agg(collect_list("fingerprint").alias("residents"))
    )
    # Each point explodes into hundreds of rows, which Spark cannot account for when sizing partitions.
    repartitioned = points.repartition(
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
    )
    # Compare each pair only once, at the greater of its two home anchors.
    probes = with_anchors(repartitioned, max_distance, blocks).where("anchor >= home")
    is_match = f"bit_count(other ^ fingerprint) <= {max_distance} AND (anchor > home OR other > fingerprint)"
    candidates = probes.join(materialize(tiles).hint("merge"), "anchor")
    matches = candidates.selectExpr(
        "fingerprint", f"filter(residents, other -> {is_match}) AS near"
    ).where("size(near) > 0")
    return matches.mapInArrow(_build_spanning_forests, "item long, partner long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null and empty texts have fingerprint 0 and are matched like any other. The document with the
    smallest ``doc_id`` (nulls last) identifies the group and is kept. Rows with the same id and text
    count as one document. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``document, doc_id, n_rows``, the signed ``fingerprint``, ``component_id`` and ``kept``.
    """
    doc_fingerprints = materialize_parquet(compute_fingerprints(docs, shingle_words))
    first_doc = expr(
        "min(struct(document.doc_id IS NULL AS is_unnamed, document)) AS first"
    )
    points = materialize(doc_fingerprints.groupBy("fingerprint").agg(first_doc))
    components = connected_components(
        materialize(find_spanning_edges(points.select("fingerprint"), max_distance))
    )
    memberships = points.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    memberships = materialize(
        memberships.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = memberships.groupBy("component").agg(
        expr("min(first).document AS leader")
    )
    canonical_by_fingerprint = join_null_safe(
        memberships.drop("first"), canonical_docs, ["component"]
    )
    return join_null_safe(
        doc_fingerprints, canonical_by_fingerprint, ["fingerprint"]
    ).selectExpr(
        "document",
        "document.doc_id",
        "n_rows",
        "fingerprint",
        "leader.doc_id AS component_id",
        "document = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row of ``docs`` per group from ``find_near_duplicate_groups``, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def _hash_shingles(words: pa.Array, size: int) -> np.ndarray:
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = pc.binary_join_element_wise(
        *(words.slice(offset, count) for offset in range(size)), b" "
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(_SEED)),
        np.uint64,
        count,
    )


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of matches to edges that link each fingerprint to the smallest one in its component."""
    for batch in batches:
        probes = np.repeat(
            batch["fingerprint"].to_numpy(),
            pc.list_value_length(batch["near"]).to_numpy(),
        )
        nodes, edges = np.unique(
            np.stack([probes, batch["near"].flatten().to_numpy()]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"item": nodes[roots][is_non_root], "partner": nodes[is_non_root]}
        )
