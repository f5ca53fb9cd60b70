from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tallyhouse.sources.scratch import materialize_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n < 100)) for n in [*range(20), *range(100, 106)]]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, folder):
    clean = [(n, generate_text(n, 300), "web" if n < 50 else None) for n in range(60)]
    # Synthetic low-quality documents.
    low_quality = [
        (n, generate_text(n, 80).replace(" ", " | "), "web") for n in range(100, 110)
    ]
    edge_cases = [(n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS, 200)]
    duplicates = [
        clean[0],
        (300, clean[1][1], "web"),
        (301, clean[2][1].replace(" ", "  "), "web"),
    ]
    docs = with_clashing_columns(
        table(spark, clean + low_quality + edge_cases + duplicates, SCHEMA)
    )

    columns, id_counts_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_parquet(stage(spark, docs, folder))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert filtered == Counter([*range(60), 0, 300, 301])
    assert exact_deduped == filtered - Counter([0, 1])
    assert near_deduped == exact_deduped - Counter([301])
    assert Counter(range(50, 60)) < mixed < near_deduped and mixed.total() == 48
    assert set(packed) == set(mixed)


def test_failed_run_resumes_unless_input_changed(spark, folder, monkeypatch):
    def pass_through(_, docs, __):
        return docs

    first_stage = Mock(side_effect=pass_through)
    second_stage = Mock(side_effect=RuntimeError("stopped"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    writer = table(spark, [(1, "a", "web")], SCHEMA).write.mode("append")
    output_dir = f"{folder}/stages"
    writer.parquet(f"{folder}/documents.parquet")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, output_dir)

    second_stage.side_effect = pass_through
    assert (
        corpus_pipeline.run(spark, folder, output_dir).count(),
        first_stage.call_count,
    ) == (1, 1)
    writer.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, folder, output_dir).count(),
        first_stage.call_count,
    ) == (2, 2)


def test_handles_empty_input(spark, folder):
    table(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
