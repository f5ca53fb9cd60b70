"""Quality filtering with two fixed checks and a learned decision list of interpretable threshold rules.

Metrics and rules are evaluated as built-in expressions during the scan, with no shuffle or Python UDFs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    concat_ws,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.decision_list import DecisionList, Examples, learn_decision_list
from tallyhouse.llm.documents import sample_labelled_documents
from tallyhouse.llm.text import NOT_SPACE, bind, text_or_empty, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Features available to rules, as (numerator, denominator) counts. A ratio is 0 if its denominator is 0.
_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> DecisionList:
    """Learn rules that reject the documents whose ``labels.quality`` is 0.

    At most ``max_labels`` labelled documents are sampled, and only their features are collected.
    Documents that fail the fixed checks are excluded, since no rule affects their outcome. Null labels
    are ignored. No rules are learned unless both classes are present.
    """
    sample = sample_labelled_documents(
        docs, labels.selectExpr("doc_id", "quality = 0 AS label"), max_labels
    )
    metrics = _compute_text_metrics(sample, "label", "text_hash").where(
        "NOT base_failed"
    )
    rows = sorted(
        metrics.select(
            "text_hash", "label", *_build_feature_columns().values()
        ).collect()
    )
    features = {name: np.array([row[name] for row in rows]) for name in _FEATURES}
    return learn_decision_list(
        Examples(features, np.array([row.label for row in rows], bool))
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Compute quality metrics over each full text and flag whether it passes the filters.

    Rows are evaluated independently, so duplicates are preserved and ids may be null. A null text is
    treated as empty and fails the minimum word count. Other columns are ignored, and empty input
    returns no rows.

    Returns:
        ``doc_id`` and these columns:

        - ``n_words`` and ``word_chars``: counts of words (split on ASCII whitespace) and their code points.
        - ``n_symbols``, ``n_capitals`` and ``n_digits``: counts for each character class.
        - ``n_lines`` and ``n_dup_lines``: counts of non-blank lines and of those that duplicate an earlier one.
        - ``n_repeat_words``: count of words covered by a trigram that occurs at least twice.
        - ``base_failed``: whether there are fewer than 50 words, or over half are in repeated trigrams.
        - ``rejected_by``: the first matching learned rule, or null.
        - ``kept``: whether the text passes both the fixed checks and the learned rules.
    """
    return _apply_quality_rules(_compute_text_metrics(docs, "doc_id"), rules)


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return (
        _apply_quality_rules(
            _compute_text_metrics(docs, struct("*").alias("row")), rules
        )
        .where("kept")
        .select("row.*")
    )


def _compute_text_metrics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    metrics = bind(
        split_words(text),
        lambda words: bind(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )
    # A generator blocks predicate pushdown, so metrics are computed once no matter how many rules use them.
    return docs.select(*passthrough_cols, inline(array(metrics))).withColumn(
        "base_failed",
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by hash makes duplicates adjacent, avoiding quadratic cost."""
    last_start = size(words) - REPEAT_WINDOW
    offsets = range(REPEAT_WINDOW)
    starts = sequence(lit(0), last_start)
    hashes = transform(
        starts, lambda start: xxhash64(*(words[start + offset] for offset in offsets))
    )

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            return array(
                *(
                    ngrams[i - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in offsets
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(1), last_start),
            lambda i: ngrams[i]["hash"] == ngrams[i - 1]["hash"],
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return bind(
        sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start"))),
        count_covered_words,
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: expr(f"{numerator} / greatest({denominator}, 1) AS {name}")
        for name, (numerator, denominator) in _FEATURES.items()
    }


def _apply_quality_rules(metrics: DataFrame, rules: DecisionList) -> DataFrame:
    evaluated = metrics.withColumn(
        "rejected_by", rules.first_match(_build_feature_columns())
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))
