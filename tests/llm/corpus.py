"""Small test corpora. All texts in this folder are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "a\x0bb\x0cc d e\x1cf",
    "ÄÖ Straße İ 猫 🙂🙂 \x00 end",
]

# Column names that the operators use internally.
CLASHING_NAMES = "row document kept digest fingerprint n_rows n_words tokens block score start text_hash label".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioubdkmn")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    column_names = [field.split()[0] for field in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(column_names)
    return spark.createDataFrame(pa.table(columns, column_names), schema).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})
