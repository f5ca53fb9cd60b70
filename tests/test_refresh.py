"""End-to-end tests of the batch job through the CLI and the library API."""

from __future__ import annotations

from unittest.mock import Mock

import pandas as pd
import pytest

from tallyhouse.cli import main
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans import layers
from tallyhouse.plans.refresh import (
    REVENUE_COLUMNS,
    refresh_warehouse,
    summarize_warehouse,
)
from tallyhouse.plans.reporting import REPORTS
from tallyhouse.queries.catalog import QUERIES, has_sql, load_query_sql
from tallyhouse.sources.tables import (
    BRONZE,
    CUSTOMERS,
    DAYS,
    GEOGRAPHY,
    SILVER,
    TIMESERIES,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import list_data_files, make_line, write_lines
from tests.comparison import assert_matches_sql, collect_sorted_rows

LINES = [
    make_line("1"),
    make_line("1"),
    make_line("2", when="3/1/2023 9:00", customer=2),
    make_line(None, customer=3),
    make_line(quantity=0),
]


def test_refresh_resumes_after_interruption_and_restarts_when_input_changes(
    spark, warehouse, tmp_path, monkeypatch
):
    source_path = write_lines(tmp_path / "lines.parquet", LINES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layers, "load_days", Mock(side_effect=InterruptedError))
        refresh_warehouse(source_path, warehouse)
    files_before_resume = {
        table: list_data_files(warehouse.path(table))
        for table in (BRONZE, SILVER, CUSTOMERS)
    }

    resumed_warehouse = Warehouse(spark.newSession(), warehouse.location)
    row_counts = refresh_warehouse(source_path, resumed_warehouse, resume=True)

    assert list(row_counts.values()) == [4, 3, 2, 1, 2, 2, 2]
    assert files_before_resume == {
        table: list_data_files(warehouse.path(table)) for table in files_before_resume
    }
    assert resumed_warehouse.properties(CUSTOMERS)["figures"]["invalid_frequency"] == 1
    for table in REVENUE_COLUMNS:
        assert ("created_at" in resumed_warehouse.spark.table(table.name).columns) == (
            table != BRONZE
        )
    partition_dirs = {
        SILVER: "year=2023/month=3",
        DAYS: "year=2023/month=3",
        TIMESERIES: "year=2023",
        GEOGRAPHY: "year=2023",
    }
    for table, partition_dir in partition_dirs.items():
        assert any(
            name.startswith(f"{partition_dir}/part-")
            for name in list_data_files(warehouse.path(table))
        )

    write_lines(
        tmp_path / "lines.parquet", [make_line("9", when="7/7/2025 7:00", price=7.0)]
    )
    refresh_warehouse(source_path, resumed_warehouse, resume=True)
    assert set(
        collect_sorted_rows(
            summarize_warehouse(resumed_warehouse), "row_count", "revenue"
        )
    ) == {(1, 7.0)}


def test_cli_refreshes_merges_backfills_and_reports(spark, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    pd.DataFrame(LINES).to_parquet(tmp_path / "lines.parquet")
    main(
        [
            "refresh",
            str(tmp_path / "lines.parquet"),
            "--conventional-scores",
            *warehouse_args,
        ]
    )
    main(
        [
            "merge",
            write_lines(
                tmp_path / "new.parquet", [make_line("3", customer=4, price=10.0)]
            ),
            *warehouse_args,
        ]
    )
    main(["backfill", "2024-01", *warehouse_args])
    main(["compact", BRONZE.name, *warehouse_args])
    for name in ("executive_summary", "country_totals", "recent_days"):
        main(["report", name, *warehouse_args, "--output", str(tmp_path / name)])
    top_spender_score_sql = (
        f"SELECT max_by(m_score, monetary) AS best FROM {CUSTOMERS.name};"
    )
    main(
        [
            "sql",
            top_spender_score_sql,
            *warehouse_args,
            "--output",
            str(tmp_path / "sql"),
        ]
    )

    assert spark.read.parquet(str(tmp_path / "executive_summary")).first()[:2] == (
        15.0,
        3,
    )
    assert spark.read.parquet(str(tmp_path / "country_totals")).first()[:2] == (
        "Aland",
        17.5,
    )
    assert (
        spark.read.parquet(str(tmp_path / "recent_days")).first().daily_revenue == 15.0
    )
    assert spark.read.parquet(str(tmp_path / "sql")).first().best == 5


def test_cli_lists_and_runs_queries(spark, sample_dir, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "profile_transactions", sample_dir])
    assert "unique_customers" in capsys.readouterr().out
    assert set(REPORTS) <= set(QUERIES)


@pytest.fixture(scope="module")
def sample_warehouse(spark, sample_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh_warehouse(f"{sample_dir}/invoice_lines.parquet", warehouse)
    return warehouse


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_stored_tables_match_their_sql(sample_warehouse, sample_dir, name):
    report_df = cast_decimals_to_double(REPORTS[name](sample_warehouse))
    if has_sql(name):
        assert_matches_sql(report_df, load_query_sql(name), sample_dir)
    else:
        assert report_df.collect()
