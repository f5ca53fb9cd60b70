"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage writes its output as Parquet to shared storage and the next stage reads it back, so losing
an executor recomputes at most part of one stage. With a target directory, the same holds for a job failure.

Null text is treated as empty and dropped by the quality rules. Ids and sources may be null. Either
deduplication stage also removes duplicate rows. The first four stages preserve their input columns,
regardless of name, and all five stages accept an empty table.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, mixing, packing, quality, simhash
from tallyhouse.llm.queries import piece_checksums, read_table, tokenizer_file
from tallyhouse.session import start_session
from tallyhouse.sources.inputs import fingerprint_files
from tallyhouse.sources.scratch import scratch_folder, materialize_parquet_once

# Keep 80% of the tokens, balanced across sources as evenly as possible without reintroducing duplicates.
MIX_TARGET = mixing.MixTarget(budget=0.8, entropy=None, max_epochs=1)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed checks or the rules learned from the labels in ``sf_dir``."""
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.DigestIndex(spark, scratch_folder(spark, "digests"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources until the mix meets ``MIX_TARGET``."""
    return mixing.mix_sources(docs, MIX_TARGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of a 1,024-token sequence. ``packing.assemble_sequences`` concatenates their ids."""
    return piece_checksums(packing.pack_documents(docs, tokenizer_file()), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    If ``target`` is set, stage outputs are persisted there and later runs skip completed stages. If the
    input files, tokenizer or mix target change, the pipeline restarts in a new subdirectory.
    """
    stages_dir = (
        f"{target}/{_input_digest(spark, sf_dir)}"
        if target
        else scratch_folder(spark, "pipeline")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet_once(
            spark, f"{stages_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _input_digest(spark: SparkSession, sf_dir: str) -> str:
    digests = [
        fingerprint_files(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    return hashlib.sha256(
        repr((digests, MIX_TARGET)).encode() + Path(tokenizer_file()).read_bytes()
    ).hexdigest()[:16]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--stages",
        metavar="PATH",
        help="keep each stage's result here, and resume from there",
    )
    args = parser.parse_args(argv)
    packing.assemble_sequences(
        run(start_session(), args.data_dir, args.stages)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
