"""Train an n-gram language model on a corpus and score documents with it.

The model is a distributed table that grows with the corpus and is never collected. During scoring,
each block of documents looks up its distinct n-grams in the model's shards, builds the part of the
backoff automaton that they span, and runs its texts through it. N-grams are shuffled as 64-bit keys,
deduplicated within each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.automaton import BackoffAutomaton, Smoothing
from tallyhouse.llm.batches import find_run_starts, split_batches
from tallyhouse.llm.parcels import (
    Records,
    ShuffleRoute,
    argsort_keys,
    pack_runs,
    select,
    unpack_runs,
)
from tallyhouse.llm.text import text_or_empty
from tallyhouse.llm.token_blocks import BLOCK_SCHEMA, ROOT, TokenBlock
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import interim_tables, materialize_parquet

# These limit memory use and the number of shuffle payloads per task. They do not affect results.
TEXT_BYTES_PER_BLOCK = 2**22
NGRAMS_PER_SHARD = 2**21
BITS_PER_HOP = 9
STATES_PER_RUN = 2**13

# N-grams are shuffled in this many passes to limit peak disk usage. The pass is determined by the first
# word, so an n-gram is always in the same pass as its history.
NUM_PASSES = 6

# For the same reason, blocks are cogrouped with their lookup responses in this many rounds.
TURNS = 3

_COUNT_FIELDS = {"key": np.uint64, "history": np.uint64, "count": np.int32}
_STATE_FIELDS = {"key": np.uint64, "count": np.int64}
# A word that follows a history repeatedly is discounted only once. The resulting savings are summed by history.
_REPEAT_FIELDS = {"history": np.uint64, "saved": np.float64}
_SAVINGS_FIELDS = {"key": np.uint64, "savings": np.float64}
# A request identifies its block and the n-gram's pass and index within it. Responses are keyed by that block.
_REQUEST_FIELDS = {"key": np.uint64, "block": np.uint64, "place": np.int32}
_RESPONSE_FIELDS = {
    "key": np.uint64,
    "place": np.int32,
    "count": np.int64,
    "savings": np.float64,
}

_STATE_RUNS_SCHEMA = "first long, last long, key binary, count binary, history binary, saved binary, tokens long, types long"
_SAVINGS_RUNS_SCHEMA = "first long, last long, key binary, savings binary"
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "n_tokens": "int64",
        "n_known": "int64",
        "base_score": "double",
        "score": "double",
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored as sorted runs.

    Each row of ``runs`` packs the n-grams of one pass (``part``) with keys from ``first`` to ``last``. It holds
    either their ``count`` or their ``savings``; see ``Smoothing.reserve``. Savings are sparse because most
    n-grams occur once and contribute none.
    """

    runs: DataFrame
    smoothing: Smoothing

    @property
    def states(self) -> DataFrame:
        """The ``key`` and ``count`` of every n-gram."""

        def unpack_states(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in (
                batch.slice(row_idx, 1)
                for batch in batches
                for row_idx in range(len(batch))
            ):
                states = unpack_runs(run, _STATE_FIELDS)
                yield pa.record_batch(states | {"key": states["key"].view(np.int64)})

        return self.runs.where("count IS NOT NULL").mapInArrow(
            unpack_states, "key long, count long"
        )


def train_language_model(
    docs: DataFrame, order: int = 3, discount: float = 0.75
) -> LanguageModel:
    """Train a model by counting n-grams in ``docs``, tokenized as ASCII-lowercased words plus an end token.

    Every row is counted, including duplicates. A null or empty text contributes only the end token. A
    ``discount`` below 1 retains every n-gram; larger values prune the rarest.
    """
    if order < 1 or not discount > 0:
        raise ValueError("order must be at least 1, and discount above 0")
    with interim_tables(docs.sparkSession) as materialize:
        blocks = materialize(_build_token_blocks(docs))
        n_ngrams = order * _count_tokens(blocks)
        runs = union_by_name(
            *(
                _train_pass(blocks, order, discount, n_ngrams // NUM_PASSES, pass_id)
                for pass_id in range(NUM_PASSES)
            )
        )
    n_tokens, n_types = runs.selectExpr(
        "coalesce(sum(tokens), 0)", "coalesce(sum(types), 0)"
    ).first()
    return LanguageModel(runs, Smoothing(order, discount, n_tokens, n_types))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document.

    Rows are scored independently, so duplicates are preserved and ids may be null. A null or empty text
    is scored as just the end token. A model trained on no documents scores every text 0. Other columns
    are ignored, and empty input returns no rows.

    Returns:
        A DataFrame with ``doc_id, n_tokens``, ``n_known`` (in-vocabulary token count), ``base_score``
        (unigram log10 probability), ``score`` (log10 probability under the model), and ``perplexity``.
    """
    smoothing = model.smoothing
    with interim_tables(docs.sparkSession) as materialize:
        blocks = materialize(_build_token_blocks(docs))
        n_ngrams = smoothing.order * _count_tokens(blocks)
        # Account for model size too: each task loads its model shard, however few documents are scored.
        request_route = _build_route(
            _REQUEST_FIELDS,
            max(n_ngrams, smoothing.order * smoothing.train_tokens) // NUM_PASSES,
        )
        response_route = _build_route(_RESPONSE_FIELDS, n_ngrams)
        # Responses accumulate on disk, so run the largest passes first.
        pass_sizes = dict(model.runs.groupBy("part").sum("tokens").collect())
        pass_ids = sorted(
            range(NUM_PASSES), key=lambda pass_id: -pass_sizes.get(pass_id, 0)
        )
        responses = union_by_name(
            *(
                materialize(
                    _look_up_ngrams(
                        blocks, model, request_route, response_route, pass_id
                    )
                )
                for pass_id in pass_ids
            )
        )

        def score_blocks(rows: pa.Table, payloads: pa.Table) -> pa.Table:
            known_ngrams = response_route.open(payloads)
            block_keys = known_ngrams.pop("key")
            score_batches = (
                _score(block, select(known_ngrams, block_keys == block_key), smoothing)
                for block_key, block in _iter_keyed_blocks(rows)
            )
            return pa.Table.from_batches(score_batches, _SCORE_SCHEMA)

        n_rounds = min(TURNS, 2**response_route.bits)
        scores = []
        for round_id in range(n_rounds):
            round_blocks = blocks.where(
                response_route.first_hop_of("block") % n_rounds == round_id
            ).withColumn("shard", response_route.shard_of("block"))
            payloads = response_route.deliver(
                responses.where(col("shard") % n_rounds == round_id)
            )
            cogrouped = round_blocks.groupBy("shard").cogroup(payloads.groupBy("shard"))
            scores.append(
                materialize_parquet(
                    cogrouped.applyInArrow(
                        score_blocks, from_arrow_schema(_SCORE_SCHEMA)
                    )
                )
            )
        return union_by_name(*scores).withColumn(
            "perplexity", expr("pow(10, -score / n_tokens)")
        )


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BLOCK):
            block = TokenBlock.of_texts(batch)
            yield block.to_row().append_column("tokens", [len(block.codes)])

    blocks = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, f"{BLOCK_SCHEMA}, tokens long"
    )
    # This hash is one-to-one on 64-bit integers, so block keys are both unique and uniformly distributed.
    return blocks.withColumn("block", xxhash64(monotonically_increasing_id()))


def _iter_keyed_blocks(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.uint64, TokenBlock]]:
    return zip(rows["block"].to_numpy().view(np.uint64), TokenBlock.from_rows(rows))


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.selectExpr("coalesce(sum(tokens), 0)").first()[0]


def _build_route(fields: dict[str, type], n_ngrams: int) -> ShuffleRoute:
    return ShuffleRoute(
        fields,
        (n_ngrams // NGRAMS_PER_SHARD).bit_length(),
        BITS_PER_HOP,
        rising=("key", "place"),
    )


def _first_word_mask(block: TokenBlock, pass_id: int) -> np.ndarray:
    return block.vocabulary.astype(np.uint8) % NUM_PASSES == pass_id


def _build_run_columns(
    records: Records, fields: dict[str, type], starts: np.ndarray
) -> dict:
    """Pack ``records``, which must be sorted by key, into columns of runs beginning at ``starts``."""
    keys = records["key"].view(np.int64)
    return {
        "first": keys[starts],
        "last": keys[np.roll(starts, -1) - 1],
        **pack_runs(records, fields, starts),
    }


def _train_pass(
    blocks: DataFrame, order: int, discount: float, n_ngrams: int, pass_id: int
) -> DataFrame:
    """Compute and materialize the model's counts and savings for one pass."""
    with interim_tables(blocks.sparkSession) as materialize:
        counts = materialize(_count_ngrams(blocks, order, discount, n_ngrams, pass_id))
        return materialize_parquet(
            union_by_name(
                counts.drop(*_REPEAT_FIELDS), _compute_savings(counts, n_ngrams)
            )
        ).withColumn("part", lit(pass_id))


def _count_ngrams(
    blocks: DataFrame, order: int, discount: float, n_ngrams: int, pass_id: int
) -> DataFrame:
    """Return one pass's counts as runs: all unigrams, plus longer n-grams whose count exceeds the discount."""
    route = _build_route(_COUNT_FIELDS, n_ngrams)
    run_length = STATES_PER_RUN

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in TokenBlock.from_rows(batch)
        ):
            word_mask = _first_word_mask(block, pass_id)
            partial_counts = [
                (
                    block.vocabulary[word_mask],
                    np.full(word_mask.sum(), ROOT, np.uint64),
                    block.word_counts()[word_mask],
                )
            ]
            for keys, histories, _ in block.phrases(order, word_mask):
                partial_counts.append((keys, histories, np.ones(len(keys), np.int8)))
            yield route.send(
                _sum_by_key(
                    dict(zip(_COUNT_FIELDS, map(np.concatenate, zip(*partial_counts)))),
                    "count",
                )
            )

    def merge_shard_counts(payloads: pa.Table) -> pa.Table:
        states = _sum_by_key(route.open(payloads), "count")
        if discount >= 1:
            states = select(
                states, (states["count"] > discount) | (states["history"] == ROOT)
            )
        counts = states["count"]
        is_unigram = states["history"] == ROOT
        starts = np.arange(0, len(counts), run_length)
        repeat_indices = np.flatnonzero((counts > 1) & ~is_unigram)
        repeats = {
            "history": states["history"][repeat_indices],
            "saved": counts[repeat_indices] * min(discount, 1) - discount,
        }
        return pa.table(
            _build_run_columns(states, _STATE_FIELDS, starts)
            | pack_runs(repeats, _REPEAT_FIELDS, repeat_indices.searchsorted(starts))
            | {
                "tokens": np.add.reduceat(counts * is_unigram, starts),
                "types": np.add.reduceat(is_unigram, starts),
            }
        )

    payloads = route.deliver(blocks.mapInArrow(count_per_block, route.schema))
    return payloads.groupBy("shard").applyInArrow(
        merge_shard_counts, _STATE_RUNS_SCHEMA
    )


def _compute_savings(counts: DataFrame, n_ngrams: int) -> DataFrame:
    """Sum the discount savings of the repeated n-grams in ``counts`` by history, and return them as runs."""
    # A repeated n-gram occurs at least twice, so size the route for half as many records.
    route = _build_route(_SAVINGS_FIELDS, n_ngrams // 2)
    run_length = STATES_PER_RUN

    def sum_batch_savings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = unpack_runs(batch, _REPEAT_FIELDS)
            yield route.send(
                _sum_by_key(
                    {"key": repeats["history"], "savings": repeats["saved"]}, "savings"
                )
            )

    def merge_shard_savings(payloads: pa.Table) -> pa.Table:
        savings = _sum_by_key(route.open(payloads), "savings")
        return pa.table(
            _build_run_columns(
                savings, _SAVINGS_FIELDS, np.arange(0, len(savings["key"]), run_length)
            )
        )

    payloads = route.deliver(
        counts.select(*_REPEAT_FIELDS).mapInArrow(sum_batch_savings, route.schema)
    )
    return payloads.groupBy("shard").applyInArrow(
        merge_shard_savings, _SAVINGS_RUNS_SCHEMA
    )


def _look_up_ngrams(
    blocks: DataFrame,
    model: LanguageModel,
    request_route: ShuffleRoute,
    response_route: ShuffleRoute,
    pass_id: int,
) -> DataFrame:
    """Look up each block's n-grams for one pass, and return response payloads for those found in the model."""
    order = model.smoothing.order

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_key, block in (
            keyed_block
            for batch in batches
            for keyed_block in _iter_keyed_blocks(batch)
        ):
            word_mask = _first_word_mask(block, pass_id)
            keys = _distinct_keys(
                [
                    block.vocabulary[word_mask],
                    *(keys for keys, _, _ in block.phrases(order, word_mask)),
                ]
            )
            yield request_route.send(
                {
                    "key": keys,
                    "block": np.full(len(keys), block_key),
                    "place": _get_ngram_indices(len(keys), pass_id),
                }
            )

    def build_responses(payloads: pa.Table, runs: pa.Table) -> pa.Table:
        requests = request_route.open(payloads)
        states, history_savings = (
            unpack_runs(runs.select([*fields]).drop_null(), fields)
            for fields in (_STATE_FIELDS, _SAVINGS_FIELDS)
        )
        get_state_indices = pd.Index(states["key"]).get_indexer
        # A run may span multiple shards. The trailing sentinel slot absorbs savings that belong to other shards.
        savings = np.zeros(len(states["key"]) + 1)
        savings[get_state_indices(history_savings["key"])] = history_savings["savings"]
        state_indices = get_state_indices(requests["key"])
        hits = np.flatnonzero(state_indices >= 0)
        hits = hits[np.argsort(requests["block"][hits], kind="stable")]
        ngram_stats = select(
            {"count": states["count"], "savings": savings}, state_indices[hits]
        )
        return pa.table(
            response_route.send(
                {
                    "key": requests["block"][hits],
                    "place": requests["place"][hits],
                    **ngram_stats,
                }
            )
        )

    requests = request_route.deliver(
        blocks.mapInArrow(build_requests, request_route.schema)
    )
    shards = explode(
        sequence(request_route.shard_of("first"), request_route.shard_of("last"))
    ).alias("shard")
    runs = model.runs.where(f"part = {pass_id}").select(
        shards, *(_STATE_FIELDS | _SAVINGS_FIELDS)
    )
    return (
        requests.groupBy("shard")
        .cogroup(runs.groupBy("shard"))
        .applyInArrow(build_responses, response_route.schema)
    )


def _get_ngram_indices(n_ngrams: int, pass_id: int) -> np.ndarray:
    """Return the block-local indices of one pass's distinct n-grams, in key order."""
    return np.arange(pass_id, NUM_PASSES * n_ngrams, NUM_PASSES)


def _build_automaton(
    block: TokenBlock, known_ngrams: Records, smoothing: Smoothing
) -> BackoffAutomaton:
    """Build a block's backoff automaton. Responses omit n-gram keys, so these are recomputed and matched by index."""
    # The last entry of each array is a sentinel slot for unknown n-grams.
    response_lookup = np.full(known_ngrams["place"].max(initial=0) + 2, -1)
    keys = np.empty(len(known_ngrams["place"]) + 1, np.uint64)
    response_lookup[known_ngrams["place"]] = np.arange(len(known_ngrams["place"]))
    state_indices = np.full(smoothing.order * len(block.codes), -1)
    for pass_id in range(NUM_PASSES):
        word_mask = _first_word_mask(block, pass_id)
        ngrams_by_order = [(block.vocabulary[word_mask], np.flatnonzero(word_mask))]
        for row, (request_keys, _, positions) in enumerate(
            block.phrases(smoothing.order, word_mask), 1
        ):
            ngrams_by_order.append((request_keys, row * len(block.codes) + positions))
        request_keys, flat_indices = map(np.concatenate, zip(*ngrams_by_order))
        sort_indices, request_keys = argsort_keys(request_keys)
        starts = find_run_starts(request_keys)
        response_indices = response_lookup.take(
            _get_ngram_indices(len(starts), pass_id), mode="clip"
        )
        keys[response_indices], state_indices[flat_indices[sort_indices]] = (
            request_keys[starts],
            response_indices.repeat(np.diff(starts, append=len(request_keys))),
        )
    reserves = smoothing.reserve(known_ngrams["count"], known_ngrams["savings"])
    return BackoffAutomaton(
        block,
        keys[:-1],
        known_ngrams["count"],
        reserves,
        state_indices.reshape(smoothing.order, -1),
        smoothing,
    )


def _score(
    block: TokenBlock, known_ngrams: Records, smoothing: Smoothing
) -> pa.RecordBatch:
    automaton = _build_automaton(block, known_ngrams, smoothing)
    word_counts = automaton.count_of(block.vocabulary)
    doc_starts = block.openings()

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        values[doc_starts] = 0
        return np.add.reduceat(values, doc_starts)

    n_known = sum_per_document(np.sign(word_counts)[block.codes])
    base_score = sum_per_document(
        np.log10(smoothing.word_probability(word_counts))[block.codes]
    )
    score = sum_per_document(automaton.traverse(block.vocabulary[block.codes]))
    return pa.record_batch(
        [block.doc_ids, block.lengths, n_known, base_score, score], schema=_SCORE_SCHEMA
    )


def _distinct_keys(key_arrays: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate(key_arrays)
    keys.sort()
    return keys[find_run_starts(keys)]


def _sum_by_key(records: Records, *amounts: str) -> Records:
    """Sum the fields named in ``amounts`` by key, returning one record per key in sorted order."""
    sort_indices, keys = argsort_keys(records["key"])
    starts = find_run_starts(keys)
    return {"key": keys[starts]} | {
        name: (
            np.add.reduceat(values[sort_indices], starts)
            if name in amounts
            else values[sort_indices[starts]]
        )
        for name, values in records.items()
        if name != "key"
    }
