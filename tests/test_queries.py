"""Compare each catalog query with its SQL definition on sample data that includes edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.queries import reports
from tallyhouse.queries.catalog import QUERIES, has_sql, load_query_sql
from tests.builders import make_line, make_message
from tests.comparison import UNROUNDED_COLUMNS, assert_matches_sql
from tests.odd_rows import EDGE_CASE_TABLES


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    # The summary includes bronze, whose line totals are not rounded.
    unrounded_columns = (
        {"revenue"} if name == "warehouse_full_refresh" else UNROUNDED_COLUMNS
    )
    assert_matches_sql(
        query(spark, data_dir),
        load_query_sql(name),
        data_dir,
        query.__module__ == reports.__name__,
        unrounded_columns,
    )


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_its_sql(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.fixture(scope="module", params=["empty", "one_line"])
def tiny_dir(request, data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp(request.param)
    rows_by_table = (
        {}
        if request.param == "empty"
        else {
            "invoice_lines": [make_line()],
            "invoice_feed": [make_message(1, make_line(price=0))],
        }
    )
    for table_name in EDGE_CASE_TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
