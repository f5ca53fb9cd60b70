"""Column expressions for text processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    size,
    split,
    transform,
)

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8, which Spark tolerates but Python does not, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(col_name))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, SPACE), "")


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), func)[0]
