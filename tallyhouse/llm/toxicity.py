"""Toxicity scoring based on the clauses matched by ``abuse_grammar``.

A clause's log-odds is the sum of its cue weights, so "you idiot" scores high, while "you are not an
idiot" and "she called him an idiot" score low. Distinct clause patterns are combined with a noisy-OR.
Labels are used to extend the insult lexicon and to fit the weights, with the defaults as a prior.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    udf,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.abuse_grammar import (
    SUFFIX_WILDCARD,
    WORD_PATTERN,
    AbuseGrammar,
    Pattern,
)
from tallyhouse.llm.documents import sample_labelled_documents
from tallyhouse.llm.text import valid_utf8_text
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import interim_tables, materialize

# Default log-odds contribution of each cue. The background cue is added to every text as an extra clause.
BACKGROUND = "background"
DEFAULT_WEIGHTS = {
    BACKGROUND: -4.0,
    "insult": 0.5,
    "several insults": 1.5,
    "threat": -1.0,
    "violence": -4.5,
    "targeted": 2.5,
    "negated": -4.0,
    "reported": -4.0,
}

STEM_LENGTHS = (4, 5, 6)

# Limits how many candidate insult occurrences are collected to the driver at once. Does not affect results.
USES_PER_BATCH = 2**20

_MIN_OCCURRENCES = 3
_MIN_PRECISION = 0.75
_RESIDUAL_DECAY = 0.7
_MIN_GAIN = 2
_FITTING_STEPS = 400
_PRIOR_STRENGTH = 0.2

_SCORE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("score", pa.float64()),
        ("n_clauses", pa.int64()),
        ("worst_clause", pa.string()),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Additional insults for ``AbuseGrammar`` and the weight of each cue. The defaults need no training."""

    insults: tuple[str, ...] = ()
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)

    def log_odds(self, pattern: Pattern) -> float:
        return sum(self.weights.get(cue, 0.0) for cue in sorted(pattern))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000
) -> ToxicityModel:
    """Train a model on at most ``max_labels`` documents labelled 0 or 1 in ``labels.toxic``.

    Null labels are ignored. Returns the default model if there are no labels.
    """
    with interim_tables(docs.sparkSession) as store:
        sample = store(
            sample_labelled_documents(
                docs, labels.selectExpr("doc_id", "toxic = 1 AS label"), max_labels
            )
        )
        insults = _learn_insults(sample)
        grammar = AbuseGrammar(insults)

        @udf("array<array<string>>", useArrow=True)
        def extract_patterns(text: str) -> list[list[str]]:
            return sorted(
                map(sorted, {pattern for pattern, _ in grammar.matches(text)})
            )

        pattern_counts = sorted(
            sample.groupBy(extract_patterns("text"), "label").count().collect()
        )
    return ToxicityModel(insults, _fit_weights(pattern_counts))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Compute a toxicity score from 0 to 1 over each document's full text.

    Rows are scored independently, so duplicates are preserved and ids may be null. Texts with no matching
    clause, including null and empty texts, get the background rate. Scores are not normalized by length.
    Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id, score``, the match count ``n_clauses``, and the text of the ``worst_clause`` or null.
    """
    grammar = AbuseGrammar(model.insults)

    def score_text(text: str) -> tuple[float, int, str | None]:
        clauses = list(grammar.matches(text))
        log_odds = {
            pattern: model.log_odds(pattern)
            for pattern in [frozenset([BACKGROUND]), *dict(clauses)]
        }
        _, worst_clause = max(
            clauses, key=lambda clause: log_odds[clause[0]], default=(None, None)
        )
        return (
            -np.expm1(-np.logaddexp(0, list(log_odds.values())).sum()),
            len(clauses),
            worst_clause,
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [score_text(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                [batch["doc_id"], *zip(*results)], schema=_SCORE_SCHEMA
            )

    return docs.select("doc_id", valid_utf8_text().alias("text")).mapInArrow(
        score_batches, from_arrow_schema(_SCORE_SCHEMA)
    )


def _learn_insults(sample: DataFrame) -> tuple[str, ...]:
    """Find words and stems that occur mostly in toxic texts. A stem counts once per distinct word form in a text."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
    stems = (
        f"if(length(word) < {length}, NULL, left(word, {length}) || '{SUFFIX_WILDCARD}')"
        for length in STEM_LENGTHS
    )
    occurrences = (
        sample.select("label", "text_hash", explode(words).alias("word"))
        .selectExpr(
            "label", "text_hash", f"explode(array(word, {', '.join(stems)})) AS entry"
        )
        .dropna()
    )
    counts = occurrences.groupBy("entry").agg(
        expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean")
    )
    counts = materialize(counts.where(f"toxic + clean >= {_MIN_OCCURRENCES}"))
    # Log-likelihood ratio against the base rate. The threshold grows with the entry count to correct for multiple testing.
    base_rate = sample.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()[0]
    log_likelihood_ratio = " + ".join(
        f"{count_col} * ln(greatest({count_col}, 1) / (toxic + clean) / {expected_rate}D)"
        for count_col, expected_rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    candidates = counts.where(
        f"toxic / (toxic + clean) >= {max(_MIN_PRECISION, base_rate)}"
    )
    candidates = candidates.where(f"{log_likelihood_ratio} > ln({counts.count()} + 1)")
    toxic_occurrences = occurrences.where("label").join(
        broadcast_if_small(candidates.select("entry")), "entry"
    )
    coverage = materialize(
        toxic_occurrences.groupBy("entry").agg(expr("collect_list(text_hash) AS texts"))
    )
    is_stem = col("entry").endswith(SUFFIX_WILDCARD)
    return (
        *_select_covering_entries(coverage.where(~is_stem)),
        *_select_covering_entries(coverage.where(is_stem)),
    )


def _select_covering_entries(coverage: DataFrame) -> list[str]:
    """Greedily select entries from ``entry, texts`` rows by marginal gain in coverage of the toxic texts.

    Once a few entries cover a cluster of toxic near-duplicates, its other words fall below the minimum gain.

    Spark ranks all entries, and the top batch is collected to the driver. Gains never increase, so the best in
    the batch is the global best until it drops below the batch's cutoff. All entries are then re-ranked.
    """
    selected, cover_counts = [], Counter()
    batch_size = max(
        1,
        USES_PER_BATCH
        // coverage.selectExpr("coalesce(max(size(texts)), 1)").first()[0],
    )

    def compute_gain(
        entry: str, text_hashes: Sequence[int], selected_entries: Sequence[str]
    ) -> float:
        if any(
            _subsumes(entry, other) or _subsumes(other, entry)
            for other in selected_entries
        ):
            return 0.0
        return math.fsum(
            _RESIDUAL_DECAY ** cover_counts[text_hash] for text_hash in text_hashes
        )

    while True:
        gain_udf = udf(
            lambda entry, text_hashes: compute_gain(entry, text_hashes, selected),
            "double",
            useArrow=True,
        )
        scored = coverage.select(
            gain_udf("entry", "texts").alias("gain"),
            F.length("entry").alias("length"),
            "entry",
        )
        top_rows = (
            scored.orderBy(*map(desc, scored.columns)).limit(batch_size).collect()
        )
        candidates = [tuple(row) for row in top_rows if row.gain >= _MIN_GAIN]
        if not candidates:
            return selected
        cutoff = candidates[-1] if len(candidates) == batch_size else (_MIN_GAIN,)
        entries = coverage.sparkSession.createDataFrame(
            pa.table({"entry": [entry for _, _, entry in candidates]})
        )
        hashes_by_entry = dict(coverage.join(broadcast(entries), "entry").collect())
        while candidates:
            _, _, best = max(candidates)
            selected.append(best)
            cover_counts.update(hashes_by_entry[best])
            rescored = (
                (compute_gain(entry, hashes_by_entry[entry], [best]), length, entry)
                for _, length, entry in candidates
            )
            candidates = [candidate for candidate in rescored if candidate >= cutoff]


def _subsumes(entry: str, other: str) -> bool:
    return (
        entry == other
        or entry.endswith(SUFFIX_WILDCARD)
        and other.startswith(entry.removesuffix(SUFFIX_WILDCARD))
    )


def _fit_weights(
    pattern_counts: Sequence[tuple[list[list[str]], bool, int]],
) -> dict[str, float]:
    """Fit maximum a posteriori cue weights with AdaGrad, given ``(patterns, label, text count)`` groups."""
    clauses = [
        (group, cues)
        for group, (patterns, _, _) in enumerate(pattern_counts)
        for cues in [[BACKGROUND], *patterns]
    ]
    if not clauses:
        return dict(DEFAULT_WEIGHTS)
    cue_names, cue_indices = np.unique(
        [cue for _, cues in clauses for cue in cues], return_inverse=True
    )
    clause_indices = np.repeat(
        np.arange(len(clauses)), [len(cues) for _, cues in clauses]
    )
    clause_groups = np.array([group for group, _ in clauses])
    _, is_toxic, text_counts = zip(*pattern_counts)

    prior_weights = np.array([DEFAULT_WEIGHTS.get(name, 0.0) for name in cue_names])
    weights = prior_weights.copy()
    sum_squared_gradients = np.ones(len(cue_names))
    for _ in range(_FITTING_STEPS):
        hazards = np.logaddexp(0, np.bincount(clause_indices, weights[cue_indices]))
        scores = -np.expm1(-np.bincount(clause_groups, hazards))
        clause_gradients = (np.multiply(text_counts, np.divide(is_toxic, scores) - 1))[
            clause_groups
        ] * -np.expm1(-hazards)
        gradients = np.bincount(
            cue_indices, clause_gradients[clause_indices]
        ) - _PRIOR_STRENGTH * (weights - prior_weights)
        sum_squared_gradients += gradients**2
        weights += gradients / np.sqrt(sum_squared_gradients)
    return DEFAULT_WEIGHTS | dict(zip(cue_names.tolist(), weights.tolist()))
