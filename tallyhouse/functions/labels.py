"""The built-in product categories and customer segments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

PRODUCT = "Product"
OTHER_SEGMENT = "Others"
UNSCORED_SEGMENT = "Unscored"


class CategoryRule(NamedTuple):
    """Assigns ``category`` to stock codes that start with, or contain, the literal ``text``."""

    kind: Literal["prefix", "contains"]
    text: str
    category: str

    def matches(self, stock_code: Column) -> Column:
        return (
            stock_code.startswith(self.text)
            if self.kind == "prefix"
            else stock_code.contains(self.text)
        )


# Stock codes that represent charges rather than products. The first match wins.
CATEGORY_RULES = (
    CategoryRule("prefix", "POST", "Postage"),
    CategoryRule("prefix", "D", "Discount"),
    CategoryRule("prefix", "C", "Cancelled"),
    CategoryRule("prefix", "M", "Manual"),
    CategoryRule("contains", "BANK", "Bank_Charges"),
)

# RFM scores (one digit each for recency, frequency and monetary value) by customer segment.
SEGMENTS = {
    "Champions": "445 454 455 544 545 552 553 554 555".split(),
    "Loyal_Customers": "335 343 344 345 354 355 434 435 444 543".split(),
    "Potential_Loyalists": "342 351 352 353 451 452 453 531 532 533 541 542 551".split(),
    "New_Customers": "311 312 313 314 321 322 411 412 421 422 511 512".split(),
    "At_Risk": "113 114 115 124 125 144 145 154 155 214 215".split(),
    "Cannot_Lose": "111 112 121 122 123 141 142 143 213 221 222 223 231".split(),
    "Promising": "244 245 254 255 323 324 325 334".split(),
    "Need_Attention": "232 233 234 235 241 242 243 251 252 253".split(),
}

Segments = Mapping[str, Sequence[str]]


def first_match(cases: Iterable[tuple[Column, object]], default: Column) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return default if case_expr is None else case_expr.otherwise(default)


def product_category(rules: Sequence[CategoryRule] = CATEGORY_RULES) -> Column:
    """Map ``stock_code`` to its category. Unmatched and null codes default to ``PRODUCT``."""
    code = col("stock_code")
    return first_match(
        ((rule.matches(code), rule.category) for rule in rules), lit(PRODUCT)
    )


def customer_segment(segments: Segments = SEGMENTS) -> Column:
    """Map ``rfm_score`` to its customer segment."""
    code = col("rfm_score")
    return first_match(
        ((code.isin(*codes), name) for name, codes in segments.items()),
        lit(OTHER_SEGMENT),
    )
