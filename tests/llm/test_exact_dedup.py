from __future__ import annotations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=3)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        queries.EXACT_DUPLICATES_SQL,
        data_dir,
    )


def test_handles_edge_case_rows(spark, index):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (None, "a"),
        (None, "b"),
        (5, long_text),
        (6, long_text + "!"),
    ]
    actual = find_exact_duplicates(table(spark, rows), index)
    assert set(
        collect_sorted_rows(actual, "doc_id", "keep_id", "kept", "group_size", "n_rows")
    ) == {
        (1, 2, False, 2, 1),
        (2, 2, True, 2, 1),
        (3, 3, True, 2, 2),
        (4, 4, True, 1, 1),
        (5, 5, True, 1, 1),
        (6, 6, True, 1, 1),
        (None, 3, False, 2, 1),
        (None, None, True, 1, 1),
    }


def test_drop_preserves_columns_and_deduplicates_identical_rows(
    spark, index, as_on_a_cluster
):
    docs = with_clashing_columns(
        table(
            spark, [(1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "c"), (3, None)]
        )
    )
    deduped = drop_exact_duplicates(docs, index)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped) == collect_sorted_rows(
        docs.where("doc_id IS DISTINCT FROM 1").distinct()
    )


def test_index_persists_after_drop_table_and_batch_replay_is_idempotent(spark, index):
    find_exact_duplicates(table(spark, [(1, "old"), (2, "old")]), index)
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, index.path)
    for _ in range(2):
        actual = find_exact_duplicates(table(spark, [(7, "old"), (8, "new")]), reopened)
        assert collect_sorted_rows(actual, "doc_id", "keep_id", "kept") == [
            (7, 2, False),
            (8, 8, True),
        ]
    assert reopened.entries().count() == 2
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, index.path, buckets=4)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index, capsys):
    find_exact_duplicates(table(spark, [(1, "a")]), index)
    index.unseen(table(spark, [(b"x",), (b"y",)], "digest binary")).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_empty_input(spark, index):
    assert drop_exact_duplicates(table(spark, []), index).isEmpty()
