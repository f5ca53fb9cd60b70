from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tallyhouse.llm.queries import tokenizer_file
from tallyhouse.llm.tokens import TokenEncoder
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def make_unsplit_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def test_documents_round_trip_through_pieces_and_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 3 * seed) for seed in range(200)),
    ]
    pieces = pack_documents(
        with_clashing_columns(table(spark, enumerate(texts))), tokenizer_file()
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, pad_id=7).collect()
    }
    documents = defaultdict(list)
    for piece in sorted(pieces.collect()):
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(documents[piece.doc_id, piece.doc_tokens])
            and piece.offset in sequence.offsets
        )
        documents[piece.doc_id, piece.doc_tokens] += unpack_token_ids(sequence.ids)[
            piece.offset : piece.offset + piece.length
        ]

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert documents == {(doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)}
    assert all(
        unpack_token_ids(row.ids)[row.length :] == [7] * (1024 - row.length)
        for row in sequences.values()
    )
    assert (
        sum(row.length for row in sequences.values())
        == sum(map(len, expected))
        > 0.96 * 1024 * len(sequences)
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = pack_documents(
        table(spark, [(1, "a"), (1, "a"), (None, None)]), tokenizer_file()
    )
    assert collect_sorted_rows(pieces, "doc_id", "start", "length") == [
        (1, 0, 2),
        (1, 0, 2),
        (None, 0, 1),
    ]


def test_handles_empty_input(spark):
    assert pack_documents(table(spark, []), tokenizer_file()).isEmpty()


@given(
    st.lists(st.integers(1, 200)),
    st.integers(1, 64),
    st.integers(1, 8),
    st.sampled_from([0, 0.9, 1]),
)
def test_sequence_of_size_class_j_contains_j_pieces_of_that_class(
    lengths, capacity, n_classes, min_fill
):
    sequences = list(
        HarmonicPacker(capacity, n_classes, min_fill).pack(make_unsplit_pieces(lengths))
    )
    for size_class, pieces in sequences:
        assert all(map(len, pieces)) and 0 < sum(map(len, pieces)) <= capacity
        assert (
            size_class == n_classes
            or [capacity // len(piece) for piece in pieces] == [size_class] * size_class
        )
    packed_tokens = sorted(
        (piece.doc_id, token)
        for _, pieces in sequences
        for piece in pieces
        for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_piece_below_min_fill_is_split_once():
    def get_packed_lengths(min_fill: float) -> list[list[int]]:
        return [
            list(map(len, pieces))
            for _, pieces in HarmonicPacker(100, 4, min_fill).pack(
                make_unsplit_pieces([60, 95, 60])
            )
        ]

    assert get_packed_lengths(0) == [[60], [95], [60]]
    assert get_packed_lengths(0.9) == [[95], [50, 50], [10, 10]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 '.1aAé",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(3_000)] + [
        " " * 300_000 + "a",
        "ab" * 10_000,
        "",
    ]
    texts += [
        f"a{chr(code)}'s {chr(code)}'t"
        for code in [*range(0, 0xD800, 7), *range(0xE000, 0x32400, 31)]
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in TokenEncoder(path).encode(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]
