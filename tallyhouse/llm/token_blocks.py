"""Dictionary-encoded blocks of documents and 64-bit hash keys for their n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.batches import split_lowercase_words
from tallyhouse.llm.parcels import pack, unpack

# Key of the empty n-gram context.
ROOT = 0

# End-of-document token, which cannot collide with a word. Also prepended to each document as its initial context.
END_TOKEN = b" "

BLOCK_SCHEMA = "doc_ids array<long>, lengths binary, vocabulary binary, codes binary"


def extend_ngram_keys(context_keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending each word to its context. A unigram's key is its hash."""
    keys = context_keys * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> 32
    keys += word_hashes
    return keys


@dataclass(frozen=True)
class TokenBlock:
    """A block of complete tokenized documents, each with a leading and a trailing end token.

    Attributes:
        lengths: Token count of each document, excluding its leading end token.
        vocabulary: Hash of each distinct token, with the end token last.
        codes: Tokens of all documents, as indices into the vocabulary.
    """

    doc_ids: list[int | None]
    lengths: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch) -> TokenBlock:
        words, counts = split_lowercase_words(batch["text"])
        words = words.dictionary_encode()
        distinct_tokens = [*words.dictionary.to_numpy(False), END_TOKEN]
        doc_boundaries = np.concatenate([counts.cumsum() - counts, counts.cumsum()])
        codes = np.insert(
            words.indices.to_numpy(), doc_boundaries, len(distinct_tokens) - 1
        )
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_tokens),
            np.uint64,
            len(distinct_tokens),
        )
        # Sort by descending frequency, then ascending hash, so that both arrays compress better.
        sort_order = np.append(
            np.lexsort((vocabulary[:-1], -np.bincount(codes)[:-1])),
            len(distinct_tokens) - 1,
        )
        code_mapping = np.empty(len(sort_order), np.int32)
        code_mapping[sort_order] = np.arange(len(sort_order))
        return cls(
            batch["doc_id"].to_pylist(),
            counts + 1,
            vocabulary[sort_order],
            code_mapping.take(codes),
        )

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch | pa.Table) -> Iterator[TokenBlock]:
        for index in range(len(rows)):
            row = rows.slice(index, 1).to_pylist()[0]
            lengths = unpack(row["lengths"], np.int64)
            vocabulary = unpack(row["vocabulary"], np.uint64).cumsum()
            yield cls(
                row["doc_ids"], lengths, vocabulary, unpack(row["codes"], np.int32)
            )

    def to_row(self) -> pa.RecordBatch:
        deltas = np.diff(self.vocabulary, prepend=np.uint64(0))
        packed = {
            "lengths": [pack(self.lengths)],
            "vocabulary": [pack(deltas)],
            "codes": [pack(self.codes)],
        }
        return pa.record_batch(
            {"doc_ids": pa.array([self.doc_ids], pa.list_(pa.int64())), **packed}
        )

    def openings(self) -> np.ndarray:
        """Return the position of each document's leading end token."""
        return np.cumsum(self.lengths + 1) - self.lengths - 1

    def is_end(self, positions: np.ndarray) -> np.ndarray:
        return self.codes[positions] == len(self.vocabulary) - 1

    def word_counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary token, excluding leading end tokens."""
        counts = np.bincount(self.codes)
        counts[-1] = len(self.lengths)
        return counts

    def phrases(
        self, max_order: int, first_word_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the n-grams of each order from 2 to ``max_order``, without crossing document boundaries.

        ``first_word_mask`` selects the vocabulary tokens that may start an n-gram. Each tuple holds the
        keys, context keys and start positions of all occurrences.
        """
        is_start = first_word_mask.take(self.codes)
        is_start[self.openings() + self.lengths] = False
        starts = np.flatnonzero(is_start)
        keys = self.vocabulary.take(self.codes.take(starts))
        for offset in range(1, max_order):
            if offset > 1:
                can_extend = ~self.is_end(starts + (offset - 1))
                starts = starts[can_extend]
                keys = keys[can_extend]
            context_keys = keys
            keys = extend_ngram_keys(
                keys, self.vocabulary.take(self.codes[offset:].take(starts))
            )
            yield keys, context_keys, starts
