"""Run one corpus operator from Parquet to Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.llm import (
    exact_dedup,
    language_model,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
)
from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.suffix_dedup import drop_repeated_passages
from tallyhouse.llm.url_filter import drop_blocked
from tallyhouse.session import start_session


def filter_urls(captures: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the captures that a dated URL list did not block when they were fetched."""
    return drop_blocked(captures, captures.sparkSession.read.parquet(args.list))


def extract_text(pages: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Extract the article from each page."""
    return extract_main_text(pages)


def filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn and print quality rules, and keep the documents that pass."""
    learned = quality.learn_quality_rules(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    for rule in learned.rules:
        print(f"reject if {rule}")
    return quality.drop_low_quality(docs, learned)


def score_toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score documents for toxicity, after learning from labels if there are any."""
    if not args.labels:
        return toxicity.score_toxicity(docs)
    return toxicity.score_toxicity(
        docs, toxicity.learn_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    )


def score_fluency(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score documents with an n-gram model of another corpus."""
    model = language_model.train_language_model(
        docs.sparkSession.read.parquet(args.train), args.order
    )
    return language_model.score_documents(docs, model)


def drop_copies(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents whose text is new to a digest index, and add them to it."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.DigestIndex(docs.sparkSession, args.index)
    )


def drop_near_copies(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, max_distance=args.max_distance)


def drop_passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out the passages that occurred before."""
    return drop_repeated_passages(docs, args.min_bytes)


def mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Thin out and repeat documents until the sources' weights are flat enough."""
    return mixing.mix_sources(
        docs, mixing.MixTarget(args.budget, args.entropy, args.max_epochs)
    )


def pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenise documents and pack them into padded sequences."""
    pieces = packing.pack_documents(
        docs, args.tokenizer, packing.HarmonicPacker(args.capacity), args.end_id
    )
    return packing.assemble_sequences(pieces, args.capacity, args.end_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., DataFrame], *required: str, **defaults: float | str
    ) -> None:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("source", help="Parquet file or folder to read")
        subparser.add_argument("output", help="new folder for the result")
        for name in required:
            subparser.add_argument(f"--{name}", required=True, metavar="PATH")
        for name, value in defaults.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=type(value), default=value
            )

    command(filter_urls, "list")
    command(extract_text)
    command(filter_quality, "labels")
    command(score_toxicity, labels="")
    command(score_fluency, "train", order=3)
    command(drop_copies, "index")
    command(drop_near_copies, max_distance=3)
    command(drop_passages, min_bytes=100)
    command(mix, **vars(mixing.MixTarget()))
    command(pack, "tokenizer", capacity=1024, end_id=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = start_session()
    configure_arrow_batch_size(spark)
    args.run(spark.read.parquet(args.source), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
