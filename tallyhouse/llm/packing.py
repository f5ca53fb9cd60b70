"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, JACM 1985).

A piece longer than ``1 / (j + 1)`` of a sequence and at most ``1 / j`` belongs to size class ``j``, whose
sequences hold exactly ``j`` pieces. Placing a piece requires no search and no state from other
partitions, so each task packs its own documents without shuffling any tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, rpad
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import split_batches
from tallyhouse.llm.text import valid_utf8_text
from tallyhouse.llm.tokens import ID_TYPE, TokenEncoder

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_TEXT_BYTES_PER_BATCH = 2**21
_PIECES_PER_BATCH = 2_000


@dataclass(frozen=True)
class Piece:
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Harmonic bin packer for token sequences.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        classes: Number of size classes. The last class packs all shorter pieces using next-fit.
        min_fill: A piece that would fill less than this fraction of its slot is split to fit the next
            smaller slot, and the remainder is repacked. With 0, only pieces longer than a sequence are split.
    """

    capacity: int = 1024
    classes: int = 12
    min_fill: float = 0.9

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "capacity and classes must be positive, and min_fill between 0 and 1"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` for each completed sequence, keeping one sequence open per class."""
        open_sequences = defaultdict(list)
        next_fit_sequence = open_sequences[self.classes]
        for document in documents:
            for piece in self._pieces(document):
                size_class = self.capacity // len(piece)
                if size_class >= self.classes:
                    yield from self._next_fit(next_fit_sequence, piece)
                    continue
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield size_class, open_sequences.pop(size_class)
        # Repack incomplete sequences into the last class instead of padding them.
        for size_class in range(1, self.classes):
            for piece in open_sequences[size_class]:
                yield from self._next_fit(next_fit_sequence, piece)
        if next_fit_sequence:
            yield self.classes, next_fit_sequence

    def _pieces(self, remainder: Piece) -> Iterator[Piece]:
        while len(remainder):
            length = min(len(remainder), self.capacity)
            size_class = self.capacity // length
            if (
                size_class < self.classes
                and length * size_class < self.min_fill * self.capacity
            ):
                length = self.capacity // (size_class + 1)
            piece, remainder = remainder.cut(length)
            yield piece

    def _next_fit(
        self, sequence: list[Piece], piece: Piece
    ) -> Iterator[tuple[int, list[Piece]]]:
        used_tokens = sum(map(len, sequence))
        if used_tokens + len(piece) > self.capacity:
            if used_tokens < self.min_fill * self.capacity:
                head, piece = piece.cut(self.capacity - used_tokens)
                sequence.append(head)
            yield self.classes, sequence.copy()
            sequence.clear()
        sequence.append(piece)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packer: HarmonicPacker = HarmonicPacker(),
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and assign each token to exactly one piece of one sequence.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences. Every row
    is packed, including duplicates and rows with null ids. Other columns are ignored, and empty input
    returns no rows. Partitions are packed in id order, so a retried task produces the same sequences.

    Returns:
        One row per piece with ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``,
        ``sequence_id`` (not consecutive), its ``offset`` in the sequence, the sequence's ``size_class``,
        and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    encoder = TokenEncoder(tokenizer_file)
    eos_suffix = np.array([eos_id], ID_TYPE)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate([ids, eos_suffix], dtype=ID_TYPE),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_piece_rows(
            packer.pack(tokenise(batches)),
            first_sequence_id=TaskContext.get().partitionId() << 32,
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)

    texts = docs.select("doc_id", valid_utf8_text().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into each sequence's ``length``, piece ``offsets`` and padded ``ids``."""
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    concatenated_ids = expr(
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS length"),
            expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
        )
        .select(
            "sequence_id",
            "length",
            col("parts.offset").alias("offsets"),
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def _iter_piece_rows(
    sequences: Iterable[tuple[int, list[Piece]]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in pieces:
            placement = (sequence_id, offset, size_class)
            yield piece.doc_id, piece.start, len(
                piece
            ), piece.doc_tokens, *placement, piece.ids.tobytes()
            offset += len(piece)
