from __future__ import annotations

import pytest

from tallyhouse.operators.rules import categorize_by_rules
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

RULES = [
    (30, "prefix", "AB", "Later"),
    (20, "prefix", "AB", "Prefix"),
    (10, "contains", "Z", "Contains"),
    (40, "contains", "1.3", "Literal"),
    (50, "contains", "🌙x", "Moon"),
    (1, "prefix", "", "Unusable"),
    (2, "suffix", "B", "Unusable"),
    (3, "prefix", "A", None),
]
EXPECTED = [
    ("AB", "Prefix", 20),
    ("AB", "Prefix", 20),
    ("ABZ", "Contains", 10),
    ("XAB", "Product", None),
    ("ab", "Product", None),
    ("123", "Product", None),
    ("01.3", "Literal", 40),
    ("é🌙x", "Moon", 50),
    ("", "Product", None),
    (None, "Product", None),
]


@pytest.fixture
def rules(spark):
    return make_df(spark, RULES, "rule_id", "match_kind", "match_text", "category_name")


@pytest.mark.parametrize("max_inline", [100, 0], ids=["expression", "join"])
def test_valid_rule_with_lowest_id_takes_precedence(spark, rules, max_inline):
    lines_df = make_df(spark, [row[:1] for row in EXPECTED], "stock_code")
    assert collect_sorted_rows(
        categorize_by_rules(lines_df, rules, max_inline)
    ) == sorted(EXPECTED, key=repr)


def test_category_defaults_to_product_without_rules(spark, rules):
    lines_df = make_df(spark, [("AB",)], "stock_code")
    assert collect_sorted_rows(categorize_by_rules(lines_df, rules.limit(0))) == [
        ("AB", "Product", None)
    ]
