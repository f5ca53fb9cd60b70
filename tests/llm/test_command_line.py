from __future__ import annotations

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.queries import tokenizer_file
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import table
from tests.llm.test_url_filter import CAPTURE_SCHEMA, ENTRY_SCHEMA, day


def test_pack_reads_drop_copies_output(spark, tmp_path):
    docs_path, deduped_path, packed_path, index_path = (
        str(tmp_path / name) for name in ("docs", "distinct", "packed", "index")
    )
    table(spark, [(1, "a b c"), (2, "a b c")]).write.parquet(docs_path)
    main(["drop-copies", docs_path, deduped_path, "--index", index_path])
    main(
        [
            "pack",
            deduped_path,
            packed_path,
            "--tokenizer",
            tokenizer_file(),
            "--capacity",
            "8",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(packed_path).selectExpr("length", "offsets", "length(ids)")
    ) == [(4, [0], 32)]


def test_extract_text_reads_filter_urls_output(spark, tmp_path):
    pages_path, entries_path, allowed_path, texts_path = (
        str(tmp_path / name) for name in ("pages", "entries", "allowed", "texts")
    )
    captures = [(1, "a.test", day(1), "<p>one"), (2, "b.test", day(1), "<p>two")]
    table(spark, captures, f"{CAPTURE_SCHEMA}, html string").write.parquet(pages_path)
    table(spark, [("a.test", "block", day(0), None)], ENTRY_SCHEMA).write.parquet(
        entries_path
    )
    main(["filter-urls", pages_path, allowed_path, "--list", entries_path])
    main(["extract-text", allowed_path, texts_path])
    assert collect_sorted_rows(spark.read.parquet(texts_path)) == [(2, "b.test", "two")]
