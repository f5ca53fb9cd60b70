from __future__ import annotations

from tallyhouse.llm.documents import sample_labelled_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import table

LABEL_SCHEMA = "doc_id long, label boolean"


def test_duplicate_ids_do_not_exceed_max_labels_or_skew_sample(spark):
    docs = table(spark, [(n % 20, f"text {n}") for n in range(600)])
    labels = table(spark, [(n % 20, True) for n in range(600)], LABEL_SCHEMA)
    sample = collect_sorted_rows(
        sample_labelled_documents(docs, labels, max_labels=5), "text"
    )
    assert len(sample) == len({int(text.split()[1]) % 20 for (text,) in sample}) == 5
    assert (
        collect_sorted_rows(
            sample_labelled_documents(docs.repartition(7), labels, max_labels=5), "text"
        )
        == sample
    )


def test_deduplicates_texts_and_resolves_label_conflicts_to_true(spark):
    docs = table(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (None, "d")]
    )
    labels = [
        (1, False),
        (2, True),
        (3, True),
        (3, False),
        (4, False),
        (5, None),
        (None, True),
    ]
    sample = sample_labelled_documents(
        docs, table(spark, labels, LABEL_SCHEMA), max_labels=10
    )
    assert collect_sorted_rows(sample, "text", "label") == [
        ("", False),
        ("a", True),
        ("b", True),
    ]
