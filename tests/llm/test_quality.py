from __future__ import annotations

from collections import Counter

import numpy as np

from tallyhouse.llm.decision_list import (
    Condition,
    DecisionList,
    Examples,
    Rule,
    learn_decision_list,
)
from tallyhouse.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{'a ' * 30}{generate_text(1, 30)}",
        f"{'a ' * 31}{generate_text(1, 30)}",
    ]
    short_texts = [
        "a b\n \n \na b\na b \n\na b\r\nc",
        "a a a",
        "a a a a",
        "<b>#1 & 50% | $*</b>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *short_texts,
        generate_text(1, 60_000, 50),
        *(generate_text(seed, 80, 6) for seed in range(20)),
    ]
    evaluated = evaluate_quality(table(spark, enumerate(texts)), DecisionList())
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_rows(evaluated, "doc_id", *metric_columns, "base_failed")
    assert sorted(actual) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_learned_rules_reject_unlabelled_low_quality_documents(spark):
    # Three synthetic text corruptions, followed by two no-ops.
    transforms = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text.replace("a", "4"),
        str,
        str,
    ]
    docs = table(
        spark, [(n, transforms[n % 5](generate_text(n, 60 + n))) for n in range(200)]
    )
    labels = table(
        spark,
        [*((n, int(n % 5 > 2)) for n in range(100)), (100, None), (None, 0)],
        LABEL_SCHEMA,
    )
    filtered = drop_low_quality(docs, learn_quality_rules(docs, labels, max_labels=90))
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(200) if n % 5 > 2
    ]


def test_pruning_recovers_conjunction_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("xyz", rng.random((3, 3_000))))
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.9)
    rules = learn_decision_list(
        Examples(features, true_labels ^ (rng.random(3_000) < 0.03))
    ).rules
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.99
    )
    assert sum(len(rule.conditions) for rule in rules) <= 6


def test_rejected_by_reports_first_matching_rule(spark):
    rules = DecisionList(
        tuple(
            Rule((Condition(name, ">", 0.5),))
            for name in ("symbols_per_word", "digit_share")
        )
    )
    evaluated = evaluate_quality(
        table(spark, [(1, "#123"), (2, "123"), (3, "abc")]), rules
    )
    reasons = collect_sorted_rows(evaluated, "doc_id", "rejected_by")
    assert reasons == [
        (1, "symbols_per_word > 0.5"),
        (2, "digit_share > 0.5"),
        (3, None),
    ]


def test_drop_preserves_duplicate_rows_null_ids_and_clashing_columns(spark):
    docs = with_clashing_columns(
        table(
            spark,
            [
                (1, generate_text(1, 60)),
                (1, generate_text(1, 60)),
                (None, generate_text(2, 60)),
                (2, None),
            ],
        )
    )
    rules = learn_quality_rules(docs, table(spark, [(1, 1), (1, 1)], LABEL_SCHEMA))
    assert collect_sorted_rows(drop_low_quality(docs, rules)) == collect_sorted_rows(
        docs.where("text IS NOT NULL")
    )


def test_handles_empty_documents_and_labels(spark):
    docs = table(spark, [])
    assert learn_quality_rules(docs, table(spark, [], LABEL_SCHEMA)) == DecisionList()
    assert evaluate_quality(docs, DecisionList()).isEmpty()


def test_metrics_are_computed_once_without_python_udf_or_shuffle(
    spark, data_root, capsys
):
    filtered = drop_low_quality(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")),
        DecisionList(),
    )
    filtered.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("sort_array") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
