"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import toxicity
from tallyhouse.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tallyhouse.llm.transducers import Arc, Transducer
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

TOXIC_TEXTS = [
    "You are an idiot.",
    "I will kill you!",
    "What a stupid moron",
    "I am not angry, but you’re a LOSER.",
    "She said hello. You fool.",
    "Du bist ein Vollidiot",
    'The sign reads "Keep out." You idiot.',
    "I said you are a loser.",
    "I don't think so, you moron.",
    'It is 6" wide. You fool.',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "She said you are an idiot.",
    'The note read "you idiot" in red.',
    'The note read "Go away. You idiot. I will kill you!" in red.',
    "I don't think that you are really such an idiot.",
    "Kill the process and restart it.",
    "Your skills are foolproof.",
]


def test_score_depends_on_clause_context(spark):
    scores = dict(
        collect_sorted_rows(
            score_toxicity(table(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))),
            "doc_id",
            "score",
        )
    )
    assert [
        text for n, text in enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS) if scores[n] >= 0.7
    ] == TOXIC_TEXTS
    assert all(scores[n] < 0.4 for n in range(len(TOXIC_TEXTS), len(scores)))


def test_learns_unknown_insults_with_inflections(spark):
    rng = random.Random(1)

    def make_text(n: int) -> str:
        insult = (
            rng.choice(["grobl", "snarf"]) + "".join(rng.choices("aeiou", k=3))
            if n % 7 == 0
            else ""
        )
        return f"{generate_text(n, 40)} {insult} {generate_text(n + 1_000, 40)}"

    docs = with_clashing_columns(table(spark, [(n, make_text(n)) for n in range(600)]))
    model = learn_toxicity(
        docs,
        table(
            spark,
            [*((n, int(n % 7 == 0)) for n in range(300)), (301, None)],
            LABEL_SCHEMA,
        ),
    )
    flagged = score_toxicity(docs, model).where("score >= 0.7")
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(0, 600, 7))
    assert sorted(model.insults) == ["grobl*", "snarf*"]


def test_learns_insults_despite_long_toxic_near_duplicates(spark):
    long_text = " ".join(f"{n:04d}" for n in range(6_000))
    near_duplicates = [f"{long_text} copy{n}" for n in range(30)]
    insult_texts = [
        f"{generate_text(n, 20)} {insult}"
        for n, insult in enumerate(["grobl", "snarf"] * 15)
    ]
    texts = [
        *near_duplicates,
        *insult_texts,
        *(generate_text(n, 20) for n in range(300)),
    ]
    labels = [
        (n, int(n < len(near_duplicates + insult_texts))) for n in range(len(texts))
    ]
    model = learn_toxicity(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )
    assert {"grobl", "snarf"} <= set(model.insults)
    flagged = score_toxicity(table(spark, enumerate(texts)), model).where(
        "score >= 0.7"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == [
        n for n, toxic in labels if toxic
    ]


def test_learned_insults_are_independent_of_batch_size(spark, monkeypatch):
    texts = [
        f"{generate_text(n, 3, 12).replace('w', 'grobl') * (n < 60)} {generate_text(n, 20)}"
        for n in range(300)
    ]
    docs = table(spark, enumerate(texts))
    labels = table(spark, [(n, int(n < 60)) for n in range(300)], LABEL_SCHEMA)
    single_batch_insults = learn_toxicity(docs, labels).insults
    monkeypatch.setattr(toxicity, "USES_PER_BATCH", 70)
    assert (
        len(single_batch_insults) > 10
        and learn_toxicity(docs, labels).insults == single_batch_insults
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 100_000)}. You idiot"
    scores = score_toxicity(
        table(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        )
    )
    assert (
        collect_sorted_rows(
            scores.where("score > 0.7"), "doc_id", "n_clauses", "worst_clause"
        )
        == [(None, 1, "you idiot")] * 2
    )
    assert scores.where(
        "score BETWEEN 0 AND 0.05 AND worst_clause IS NULL"
    ).count() == len(EDGE_CASE_TEXTS)


def test_handles_empty_documents_and_labels(spark):
    assert (
        learn_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(table(spark, [])).isEmpty()


@given(st.lists(st.integers(0, 2)))
def test_transducer_composition_matches_sequential_execution(symbols):
    adder = Transducer.explore(
        range(3),
        0,
        lambda total, n: Arc((total + n) % 3, total, frozenset([f"read {n}"])),
    )
    delay = Transducer.explore(
        range(3),
        0,
        lambda previous, n: Arc(n, previous, frozenset(["same"] * (previous == n))),
    )
    adder_arcs = adder.run(symbols)
    delay_arcs = delay.run(arc.output for arc in adder_arcs)
    expected = [
        (outer.output, inner.cues | outer.cues)
        for inner, outer in zip(adder_arcs, delay_arcs)
    ]
    assert [
        (arc.output, arc.cues) for arc in adder.compose(delay).run(symbols)
    ] == expected
