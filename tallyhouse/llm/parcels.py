"""Shuffle many small numeric records as *parcels*: rows that each hold a compressed batch of records.

Spark's per-row time and space overhead would far exceed the cost of a single record. Records are
stored as parallel arrays and sharded by the leading bits of their unsigned 64-bit ``key``. Each
task's fan-out is capped so that parcels stay large regardless of the shard count; when more shards
are needed, intermediate shuffle stages merge the parcels and partition them further.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallyhouse.llm.batches import find_run_starts

Records = dict[str, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Compress a numeric array by byte plane, which works well for small or sorted values."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(1).compressobj(values.nbytes)
    chunks = []
    # Flush each plane as a separate block so that it gets its own entropy coding.
    for plane in np.ascontiguousarray(planes):
        chunks += stream.compress(plane), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    values = np.empty(planes.shape[::-1], np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.ravel().view(dtype)


def pack_runs(
    records: Records,
    fields: Mapping[str, type],
    starts: np.ndarray,
    delta_fields: Collection[str] = ("key",),
) -> dict[str, pa.Array]:
    """Split each field into runs at ``starts`` and compress them, delta-encoding ``delta_fields`` first."""
    packed = {}
    for name, dtype in fields.items():
        values = records[name].astype(dtype, copy=False)
        if name in delta_fields:
            base_values = values[starts]
            values = np.diff(values, prepend=dtype(0))
            values[starts] = base_values
        packed[name] = pa.array(map(pack, np.split(values, starts)[1:]), pa.binary())
    return packed


def unpack_runs(
    rows: pa.RecordBatch | pa.Table,
    fields: Mapping[str, type],
    delta_fields: Collection[str] = ("key",),
) -> Records:
    records = {}
    for name, dtype in fields.items():
        runs = (unpack(packed.as_py(), dtype) for packed in rows[name])
        if name in delta_fields:
            runs = (run.cumsum(dtype=dtype) for run in runs)
        records[name] = np.concatenate([np.empty(0, dtype), *runs])
    return records


def select(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def argsort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` indices and the sorted keys.

    A plain sort with each key's index in its low bits is much faster, and those bits rarely affect the order of hashes.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    tagged_keys = keys & ~index_mask
    tagged_keys |= np.arange(len(keys), dtype=np.uint64)
    tagged_keys.sort()
    tagged_keys &= index_mask
    order = tagged_keys.view(np.int64)
    keys = keys[order]
    if (keys[1:] >= keys[:-1]).all():
        return order, keys
    exact_order = np.argsort(keys, kind="stable")
    return order[exact_order], keys[exact_order]


def sort_by_key(records: Records) -> Records:
    return select(records, argsort_keys(records["key"])[0])


@dataclass(frozen=True)
class ShuffleRoute:
    """Multi-stage shuffle of records with the given ``fields`` to ``2 ** bits`` shards, ``bits_per_hop`` bits per stage.

    ``rising`` lists the mostly ascending integer fields, which are delta-encoded.
    """

    fields: Mapping[str, type]
    bits: int
    bits_per_hop: int
    rising: Collection[str] = ("key",)

    @property
    def schema(self) -> str:
        return ", ".join(["shard long", *(f"{name} binary" for name in self.fields)])

    def shard_of(self, key: str) -> Column:
        return expr(f"{key} >>> 1 >>> {63 - self.bits}")

    def first_hop_of(self, key: str) -> Column:
        """Return the ``shard`` that a key is assigned to in the first shuffle stage."""
        return expr(f"{key} >>> 1 >>> {63 - min(self.bits, self.bits_per_hop)}")

    def send(self, records: Records, routed_bits: int = 0) -> pa.RecordBatch:
        """Partition records into parcels for the next shuffle stage. The records must be sorted by key."""
        shards = (
            records["key"] >> 1 >> 63 - min(self.bits, routed_bits + self.bits_per_hop)
        ).view(np.int64)
        starts = find_run_starts(shards)
        return pa.record_batch(
            {
                "shard": shards[starts],
                **pack_runs(records, self.fields, starts, self.rising),
            }
        )

    def deliver(self, parcels: DataFrame, routed_bits: int = 0) -> DataFrame:
        """Repartition ``send`` output until ``shard`` is final. Each intermediate group is about one shard in size."""
        routed_bits += self.bits_per_hop
        if routed_bits >= self.bits:
            return parcels

        def repartition_group(group: pa.Table) -> pa.Table:
            return pa.table(self.send(sort_by_key(self.open(group)), routed_bits))

        salted = parcels.withColumn(
            "relay", pmod(xxhash64(*self.fields), lit(2 ** (self.bits - routed_bits)))
        )
        return self.deliver(
            salted.groupBy("shard", "relay").applyInArrow(
                repartition_group, self.schema
            ),
            routed_bits,
        )

    def open(self, parcels: pa.Table) -> Records:
        return unpack_runs(parcels, self.fields, self.rising)
