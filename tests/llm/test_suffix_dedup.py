from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.minimizers import find_segments
from tallyhouse.llm.prefix_doubling import find_tied_suffixes
from tallyhouse.llm.suffix_dedup import drop_repeated_passages, remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)


def deduplicate_brute_force(
    rows: list[tuple[int, str | None]], window: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                deduped_bytes,
            )
        )
    return results


def collect_dedup_results(docs, **options) -> list[tuple]:
    rows = (
        remove_repeated_passages(docs, **options).orderBy("doc_id", "n_bytes").collect()
    )
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]


def generate_overlapping_texts(window: int) -> list[str]:
    """Generate texts sharing roughly window-sized substrings, using a small alphabet so matches often branch."""
    rng = random.Random(window)
    texts = ["".join(rng.choices("abé", k=5 * window))]
    for _ in range(150):
        parts = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            parts += [
                source[start : start + rng.randint(window // 2, 2 * window)],
                *rng.choices("ab", k=4),
            ]
        texts.append("".join(parts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "window, shard_size", [(100, 100_000), (100, 5), (37, 100_000), (9, 100_000)]
)
def test_results_match_brute_force_deduplication(
    spark, monkeypatch, window, shard_size
):
    monkeypatch.setattr("tallyhouse.llm.minimizers.WINDOWS_AT_ONCE", 700)
    passage = generate_text(1, 60)
    boundary_texts = [
        passage,
        f"<{passage[: window - 1]}>",
        f"[{passage[1 : window + 1]}]",
        passage[:60],
        passage[60:120],
    ]
    texts = [
        *generate_overlapping_texts(window),
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "z" * 500,
        "xy" * 300,
        generate_text(2, 9_000) + passage + generate_text(2, 9_000),
    ]
    rows = list(enumerate(texts, -3))
    assert collect_dedup_results(
        table(spark, rows), min_bytes=window, shard_size=shard_size
    ) == deduplicate_brute_force(rows, window)


def test_duplicate_rows_get_same_result_and_null_id_sorts_first(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 60)
    docs = with_clashing_columns(
        table(spark, [(1, text_a), (1, text_a), (2, text_b), (None, text_b)])
    )
    assert [
        (doc_id, deduped_bytes.decode())
        for doc_id, _, _, deduped_bytes in collect_dedup_results(docs)
    ] == [
        (None, text_b),
        (1, text_a),
        (1, text_a),
        (2, ""),
    ]


def test_handles_empty_input(spark):
    assert collect_dedup_results(table(spark, [])) == []


def test_ranks_follow_suffix_array_order(spark):
    text = bytes(random.Random(1).choices(b"aaaaaab\xff", k=600))
    prefixes = [text[start : start + 11] for start in range(590)]
    ranks = dict(
        find_tied_suffixes(
            table(spark, enumerate(prefixes), "suffix long, prefix binary"), 11, 2
        ).collect()
    )
    counts = Counter(prefixes)
    assert sorted(ranks) == [
        suffix for suffix, prefix in enumerate(prefixes) if counts[prefix] > 1
    ]
    ranked_prefixes = sorted(
        {(rank, prefixes[suffix]) for suffix, rank in ranks.items()}
    )
    assert [prefix for _, prefix in ranked_prefixes] == sorted(
        prefix for prefix in counts if counts[prefix] > 1
    )
    assert len(ranked_prefixes) == len(set(ranks.values()))


def test_segments_cover_each_window_exactly_once():
    texts = [
        b"",
        b"x" * 99,
        generate_text(1, 12_000).encode(),
        b"",
        b"y" * 100,
        generate_text(2, 40).encode(),
        b"z",
    ]
    segments = find_segments(pa.array(texts), 100)
    windows = [
        (row, start + offset)
        for row, start, count in zip(*segments[:3])
        for offset in range(count)
    ]
    assert windows == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 99)
    ]
    assert len(segments.row) < len(windows) / 25


def test_drop_preserves_columns_and_utf8_character_boundaries(spark):
    # "é" and "è" share their first UTF-8 byte, so the duplicate span ends mid-character.
    unchanged_rows = [(1, "a shared passage é"), (None, "short"), (None, "short")]
    docs = with_clashing_columns(
        table(spark, [*unchanged_rows, (2, "猫:a shared passage è!"), (3, None)])
    )
    expected = with_clashing_columns(
        table(spark, [*unchanged_rows, (2, "猫:!"), (3, "")])
    )
    actual = drop_repeated_passages(docs, min_bytes=12)
    assert (actual.columns, collect_sorted_rows(actual)) == (
        expected.columns,
        collect_sorted_rows(expected),
    )
