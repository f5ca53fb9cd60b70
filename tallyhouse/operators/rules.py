"""Assign product categories and customer segments from user-maintained rule tables.

In both tables, the matching rule with the lowest ``rule_id`` takes precedence and invalid rules are
ignored, so input rows are never duplicated or dropped, whatever the table contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct

from tallyhouse.functions.labels import (
    OTHER_SEGMENT,
    PRODUCT,
    CategoryRule,
    first_match,
)
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small

# Up to this many rules are inlined as a single CASE expression to avoid a shuffle.
MAX_INLINE_RULES = 200


def categorize_by_rules(
    lines: DataFrame, rules: DataFrame, max_inline: int = MAX_INLINE_RULES
) -> DataFrame:
    """Set ``product_category`` from ``rules`` and add the ``rule_id`` of the applied rule.

    A rule matches its literal, case-sensitive ``match_text`` at the start of the stock code
    (``match_kind`` ``prefix``) or anywhere in it (``contains``).
    """
    valid_rules = rules.where(
        "match_kind IN ('prefix', 'contains') AND match_text != '' AND category_name IS NOT NULL"
    )
    rule_rows = valid_rules.take(max_inline + 1)
    matched = (
        _match_inline(lines, rule_rows)
        if len(rule_rows) <= max_inline
        else _match_by_join(lines, valid_rules)
    )
    columns = {
        "product_category": coalesce("_rule.category_name", lit(PRODUCT)),
        "rule_id": col("_rule.rule_id"),
    }
    return matched.withColumns(columns).drop("_rule")


def _match_inline(lines: DataFrame, rules: list[Row]) -> DataFrame:
    stock_code = col("stock_code")
    cases = (
        (
            CategoryRule(rule.match_kind, rule.match_text, rule.category_name).matches(
                stock_code
            ),
            struct(
                lit(rule.rule_id).alias("rule_id"),
                lit(rule.category_name).alias("category_name"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: rule.rule_id)
    )
    null_rule = expr("CAST(NULL AS struct<rule_id: bigint, category_name: string>)")
    return lines.withColumn("_rule", first_match(cases, null_rule))


def _match_by_join(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode distinct stock codes into substrings of each ``match_text`` length and join them to the rules."""
    match_lengths = rules.agg(expr("collect_set(length(match_text))")).scalar()
    substrings = (
        lines.select("stock_code")
        .distinct()
        .withColumn("widths", match_lengths)
        .selectExpr(
            "stock_code",
            "explode(filter(widths, width -> width <= length(stock_code))) AS width",
        )
        .selectExpr(
            "*", "explode(sequence(1, length(stock_code) - width + 1)) AS start"
        )
        .selectExpr(
            "stock_code", "start", "substring(stock_code, start, width) AS match_text"
        )
    )
    deduped_rules = rules.groupBy("match_kind", "match_text").agg(
        expr("min(struct(rule_id, category_name)) AS rule")
    )
    rule_lookup = (
        substrings.join(deduped_rules, "match_text")
        .where("start = 1 OR match_kind = 'contains'")
        .groupBy("stock_code")
        .agg(F.min("rule").alias("_rule"))
    )
    return join_null_safe(
        lines, broadcast_if_small(rule_lookup), ["stock_code"], "left"
    )


def segment_by_rules(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``customer_segment`` from ``rules`` and add the ``rule_id`` of the applied rule."""
    # Safe to broadcast: one row per score code, so at most 125 regardless of the rule table's size.
    rule_lookup = (
        rules.where(r"score_code RLIKE r'\A[1-5]{3}\z' AND segment_name IS NOT NULL")
        .groupBy("score_code")
        .agg(
            expr("min_by(segment_name, rule_id) AS segment_name"),
            expr("min(rule_id) AS rule_id"),
        )
    )
    return (
        scored.join(broadcast(rule_lookup), expr("rfm_score = score_code"), "left")
        .withColumn("customer_segment", coalesce("segment_name", lit(OTHER_SEGMENT)))
        .drop("score_code", "segment_name")
    )
