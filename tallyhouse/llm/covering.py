"""A covering code for 64-bit fingerprints: the product of up to three binary Golay codes.

A fingerprint is split into 23-bit blocks, and an anchor is one Golay codeword per block. The code
is perfect: every block lies within the covering radius of exactly one codeword, and those codewords
form the fingerprint's nearest anchor, ``home``. If another fingerprint is within Hamming distance ``d``,
then by the triangle inequality its blocks exceed the radius around ``home`` by at most ``d`` bits in total.
Replicating it to every anchor within the radius plus ``d`` therefore produces no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

# The binary Golay code: its length, dimension, covering radius and generator polynomial.
BLOCK_BITS = 23
MESSAGE_BITS = 12
RADIUS = 3
GENERATOR = 0b110001110101

_CHECK_BITS = BLOCK_BITS - MESSAGE_BITS


def with_anchors(df: DataFrame, max_distance: int, num_blocks: int) -> DataFrame:
    """Return a ``fingerprint, home, anchor`` row per anchor within the covering radius plus ``max_distance``.

    An anchor is identified by its codewords' message bits. With ``max_distance=3``, one, two and three blocks
    give each fingerprint about 70, 300 and 770 of the 2^12, 2^24 and 2^36 anchors, respectively.
    """
    if num_blocks not in (1, 2, 3):
        raise ValueError("64 bits hold one to three blocks")
    syndrome_df = broadcast(_build_syndrome_table(df.sparkSession, max_distance))
    for block in range(num_blocks):
        bits = f"(shiftrightunsigned(fingerprint, {block * BLOCK_BITS}) & {2**BLOCK_BITS - 1})"
        df = df.withColumns(
            {
                f"syndrome{block}": expr(_syndrome_sql(bits)),
                f"message{block}": expr(f"{bits} >> {_CHECK_BITS}"),
            }
        ).join(
            syndrome_df.toDF(f"syndrome{block}", f"moves{block}"), f"syndrome{block}"
        )

    def build_anchor_sql(mask_template: str) -> str:
        return " | ".join(
            f"((message{n} ^ {mask_template.format(n)}) << {n * MESSAGE_BITS})"
            for n in range(num_blocks)
        )

    df = df.selectExpr(
        "*", f"{build_anchor_sql('moves{}[0][0]')} AS home", f"{max_distance} AS reach"
    )
    for block in range(num_blocks):
        df = (
            df.selectExpr("*", f"explode(sequence(0, reach)) AS excess{block}")
            .selectExpr("*", f"explode(moves{block}[excess{block}]) AS move{block}")
            .withColumn("reach", expr(f"reach - excess{block}"))
        )
    return df.selectExpr(
        "fingerprint", "home", f"{build_anchor_sql('move{}')} AS anchor"
    )


def _compute_syndromes(blocks: np.ndarray) -> np.ndarray:
    """Return each block's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(MESSAGE_BITS)):
        blocks = blocks ^ (blocks >> (shift + _CHECK_BITS) & 1) * (GENERATOR << shift)
    return blocks


def _syndrome_sql(bits: str) -> str:
    """Build the SQL equivalent of ``_compute_syndromes``. The code is linear, so each result bit is a parity check."""
    unit_vectors = 1 << np.arange(BLOCK_BITS)
    parity_masks = [
        unit_vectors[_compute_syndromes(unit_vectors) >> bit & 1 == 1].sum()
        for bit in range(_CHECK_BITS)
    ]
    return " | ".join(
        f"((bit_count({bits} & {mask}) & 1) << {bit})"
        for bit, mask in enumerate(parity_masks)
    )


def _build_syndrome_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build a lookup table from each of the 2,048 syndromes to the message-bit XOR masks of nearby codewords.

    ``moves[e]`` lists the masks for codewords ``e`` bits beyond the radius; ``moves[0]`` gives the nearest codeword.
    """
    weights = np.bitwise_count(np.arange(2**BLOCK_BITS, dtype=np.uint32))
    errors = np.flatnonzero(weights <= RADIUS + max_distance)
    xor_masks = [[[] for _ in range(max_distance + 1)] for _ in range(2**_CHECK_BITS)]
    for error, syndrome in zip(errors.tolist(), _compute_syndromes(errors).tolist()):
        xor_masks[syndrome][max(error.bit_count() - RADIUS, 0)].append(
            error >> _CHECK_BITS
        )
    table = pa.table({"syndrome": range(len(xor_masks)), "moves": xor_masks})
    return spark.createDataFrame(table, "syndrome int, moves array<array<int>>")
