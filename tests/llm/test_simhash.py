from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import covering, simhash
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        component_by_node.update(
            dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
        )
    return set(component_by_node.values())


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 3
    ]


def test_groups_match_brute_force_pairwise_comparison(spark):
    variants = [
        f"{generate_text(seed, 400)} {generate_text(edit, edit)}"
        for seed in range(8)
        for edit in range(8)
    ]
    texts = [
        *variants,
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        generate_text(9, 20_000),
        variants[0].upper(),
    ]
    fingerprints = list(map(fingerprint, texts))
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    component_ids = {
        fp: min(map(fingerprints.index, component))
        for component in components
        for fp in component
    }
    assert any(len(component) > 2 for component in components)

    actual = simhash.find_near_duplicate_groups(table(spark, enumerate(texts)))
    assert sorted(
        collect_sorted_rows(actual, "doc_id", "fingerprint", "component_id", "kept")
    ) == [
        (doc_id, fp, component_ids[fp], component_ids[fp] == doc_id)
        for doc_id, fp in enumerate(fingerprints)
    ]


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_spanning_edges_preserve_components_with_small_tiles(spark, blocks):
    rng, fingerprints = random.Random(blocks), set()
    for _ in range(150):
        fp = rng.getrandbits(64)
        for distance in (3, 3, 4, 1, 2, 3):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), distance))
            fingerprints.add(to_signed_int64(fp))
    edges = simhash.find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long"), blocks=blocks, tile_size=1
    )
    assert find_connected_components(
        fingerprints, edges.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    fingerprints = [1 << i | 1 << j for i in range(40) for j in range(i + 1)]
    edges = simhash.find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert (
        len(find_connected_components(fingerprints, edges)) == 1
        and len(edges) < len(find_near_duplicate_pairs(fingerprints)) / 5
    )


def test_anchors_match_codewords_within_covering_radius_plus_max_distance(spark):
    codewords = [0]
    for shift in range(covering.MESSAGE_BITS):
        codewords += [codeword ^ covering.GENERATOR << shift for codeword in codewords]
    fingerprints = random.Random(1).sample(range(2**23), 20)
    anchors_by_fingerprint = defaultdict(list)
    for fp, nearest_anchor, anchor in covering.with_anchors(
        table(spark, zip(fingerprints), "fingerprint long"), 3, 1
    ).collect():
        assert (
            nearest_anchor
            == min(codewords, key=lambda codeword: (codeword ^ fp).bit_count()) >> 11
        )
        anchors_by_fingerprint[fp].append(anchor)
    for fp in fingerprints:
        assert sorted(anchors_by_fingerprint[fp]) == sorted(
            codeword >> 11 for codeword in codewords if (codeword ^ fp).bit_count() <= 6
        )


def test_drop_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (None, generate_text(1, 9)),
        (None, generate_text(2, 9)),
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(table(spark, rows))
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped, "doc_id", "text", "kept") == [
        (*rows[i], "my kept") for i in (0, 4, 3)
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).isEmpty()
