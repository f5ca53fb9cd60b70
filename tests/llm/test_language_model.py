from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tallyhouse.llm import language_model
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.parcels import argsort_keys
from tests.comparison import collect_sorted_rows
from tests.costs import shuffles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)

END_TOKEN = None


class ReferenceModel:
    """Reference implementation of interpolated absolute discounting, using its recursive definition."""

    def __init__(self, texts: list[str | None], order: int, discount: float):
        self.order, self.discount = order, discount
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][word] += 1

    def steps(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, word: str | None) -> float:
        counts = self.followers[history]
        if not history:
            return (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        lower_order_prob = self.probability(history[1:], word)
        discount_mass = sum(min(count, self.discount) for count in counts.values())
        return (
            (max(counts[word] - self.discount, 0) + discount_mass * lower_order_prob)
            / counts.total()
            if counts
            else lower_order_prob
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(word in self.followers[()] for _, word in ngrams),
            sum(log10(self.probability((), word)) for _, word in ngrams),
            sum(log10(self.probability(history, word)) for history, word in ngrams),
        )


@pytest.mark.parametrize("order, discount", [(3, 2), (5, 1), (1, 1), (3, 0.75)])
def test_scores_match_reference_across_blocks_shards_and_shuffle_hops(
    spark, monkeypatch, order, discount
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BLOCK", 1_500)
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 1_100)
    monkeypatch.setattr(language_model, "BITS_PER_HOP", 2)
    train_texts = [
        *(generate_text(seed, seed, 9) for seed in range(60)),
        *EDGE_CASE_TEXTS * 3,
        generate_text(1, 5_000, 12),
    ]
    texts = [
        *train_texts,
        *(generate_text(seed, 30, 14).upper() for seed in range(100, 110)),
    ]
    reference = ReferenceModel(train_texts, order, discount)
    for history in list(reference.followers)[:20]:
        assert sum(
            reference.probability(history, word)
            for word in [*reference.followers[()], "unknown"]
        ) == pytest.approx(1)

    model = train_language_model(table(spark, enumerate(train_texts)), order, discount)
    scores = score_documents(table(spark, enumerate(texts)), model)
    actual = sorted(
        collect_sorted_rows(
            scores, "doc_id", "n_tokens", "n_known", "base_score", "score"
        )
    )
    assert actual == [
        pytest.approx((doc_id, *reference.scores(text)), rel=1e-9)
        for doc_id, text in enumerate(texts)
    ]


def test_singleton_ngrams_are_retained_by_default(spark):
    train_texts = ["the cat sat"]
    texts = ["the cat sat", "sat cat the"]
    model = train_language_model(table(spark, enumerate(train_texts)))
    assert model.states.count() == 4 + 4 + 3
    scores = dict(
        collect_sorted_rows(
            score_documents(table(spark, enumerate(texts)), model), "doc_id", "score"
        )
    )
    assert scores[0] > scores[1]
    assert scores == pytest.approx(
        {
            n: ReferenceModel(train_texts, 3, 0.75).scores(text)[-1]
            for n, text in enumerate(texts)
        }
    )


def test_word_order_affects_score_and_every_row_is_scored(spark):
    model = train_language_model(
        with_clashing_columns(table(spark, [(None, "the cat sat on a mat")] * 9))
    )
    docs = table(spark, [(1, "the cat sat"), (1, "the cat sat"), (None, "sat cat the")])
    scores = score_documents(with_clashing_columns(docs), model)
    original, duplicate, reordered = collect_sorted_rows(
        scores, "doc_id", "base_score", "score"
    )
    assert (
        original == duplicate
        and original[1] == pytest.approx(reordered[1])
        and original[2] > reordered[2]
    )


def test_handles_empty_input(spark):
    model = train_language_model(table(spark, []))
    assert collect_sorted_rows(score_documents(table(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert score_documents(table(spark, []), model).isEmpty()


def test_training_does_not_shuffle_one_row_per_ngram(spark):
    docs = table(spark, [(1, " ".join(map(str, range(5_000))))])
    with shuffles(spark) as shuffle_metrics:
        model = train_language_model(docs)
    assert model.states.count() == 5_001 + 5_001 + 5_000
    assert shuffle_metrics.rows < 100


def test_model_stays_packed_on_disk_and_during_scoring(spark):
    docs = table(spark, [(1, " ".join(map(str, range(100_000))))])
    model = train_language_model(docs)
    with shuffles(spark) as shuffle_metrics:
        assert collect_sorted_rows(score_documents(docs, model), "n_known") == [
            (100_001,)
        ]
    assert shuffle_metrics.rows < 200
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in model.states.inputFiles()
        )
        < 7 * 300_002
    )


def test_scores_match_reference_when_state_runs_span_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STATES_PER_RUN", 20)
    train_texts = ["", *(generate_text(seed, 40, 9) for seed in range(5))]
    texts = [*train_texts, None, *(generate_text(seed, 40, 12) for seed in range(20))]
    model = train_language_model(table(spark, enumerate(train_texts)), 4, 0.3)
    reference = ReferenceModel(train_texts, 4, 0.3)
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 50)
    scores = dict(
        collect_sorted_rows(
            score_documents(table(spark, enumerate(texts)), model), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(
        {n: reference.scores(text)[-1] for n, text in enumerate(texts)}, rel=1e-9
    )


def test_argsort_orders_keys_differing_only_in_low_bits():
    keys = np.array([2**63 + 1, 3, 2**63, 1, 3, 0], np.uint64)
    assert [array.tolist() for array in argsort_keys(keys)] == [
        [5, 3, 1, 4, 2, 0],
        sorted(keys.tolist()),
    ]
