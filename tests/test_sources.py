"""Tests for input formats, warehouse tables and scratch storage."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from tallyhouse.plans.ingest import ingest_exports
from tallyhouse.plans.reporting import run_sql_query
from tallyhouse.sources.csv_exports import HEADER
from tallyhouse.sources.inputs import conform_lines, read_source
from tallyhouse.sources.scratch import (
    scratch_folder,
    scratch_root,
    materialize_parquet_once,
)
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import list_data_files, make_df, make_line, make_raw_df
from tests.comparison import assert_same_rows, collect_sorted_rows

SALES = Table("sales", ("year",), stamped=True, keeps_columns=True)


@pytest.fixture
def sales(spark):
    return make_df(spark, [(2023, "a"), (2024, "b"), (2025, "c")], "year", "item")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_round_trip_preserves_lines(spark, tmp_path, file_format):
    lines_df = make_raw_df(
        spark,
        [
            make_line(description='6" MUG, "さくら"'),
            make_line(None, quantity=None, customer=None),
        ],
    )
    lines_df.write.save(str(tmp_path / "lines"), file_format, header=True, escape='"')
    assert_same_rows(read_source(spark, str(tmp_path / "lines"), file_format), lines_df)


def test_normalizes_column_names_and_raises_on_missing_column(spark, tmp_path):
    lines_df = make_raw_df(spark, [make_line()])
    pascal_case_df = lines_df.toDF(
        *(name.title().replace("_", "") for name in lines_df.columns)
    )
    pascal_case_df.selectExpr("'web' AS OrderChannel", "*").write.parquet(
        str(tmp_path / "lines")
    )

    actual_df = read_source(
        spark, str(tmp_path / "lines"), extra_fields="order_channel string, till int"
    )
    assert_same_rows(
        actual_df, lines_df.selectExpr("*", "'web' AS order_channel", "NULL AS till")
    )
    assert_same_rows(
        conform_lines(spark.createDataFrame(pascal_case_df.toPandas())), lines_df
    )
    with pytest.raises(ValueError, match="unit_price"):
        conform_lines(pascal_case_df.drop("UnitPrice"))


def test_reads_directory_with_mixed_file_schemas(spark, tmp_path):
    nan = float("nan")
    exports_dir = tmp_path / "typed exports"
    exports = [
        [make_line("1", quantity=2**31), make_line("2", quantity=-3)],
        [
            make_line("3", quantity=4.0, customer=nan),
            make_line("4", quantity=1.5, price=nan),
            make_line("5", quantity=nan),
        ],
        [
            {
                name.title().replace("_", ""): value
                for name, value in make_line("6", quantity=7).items()
            }
        ],
        [make_line(7) | {"invoice_date": datetime(2024, 1, 15, 10)}],
    ]
    exports_dir.mkdir()
    for file_index, rows in enumerate(exports):
        pq.write_table(
            pa.Table.from_pylist(rows), exports_dir / f"{file_index}.parquet"
        )

    expected = [
        make_line("1", quantity=None),
        make_line("2", quantity=-3),
        make_line("3", quantity=4, customer=None),
    ]
    expected += [
        make_line("4", quantity=None, price=None),
        make_line("5", quantity=None),
        make_line("6", quantity=7),
        make_line("7"),
    ]
    assert_same_rows(read_source(spark, str(exports_dir)), make_raw_df(spark, expected))


def test_ingest_splits_exports_into_raw_and_malformed_records(warehouse, tmp_path):
    # Synthetic exports with one deliberately malformed record.
    description = 'a "long" note, ' * 5000
    escaped_description = description.replace('"', '""')
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "north.csv").write_text(
        f'{HEADER}\r\n1,A,"{escaped_description}",2,1/2/2024 9:05,1.5,7,Aland\r\n\r\n{HEADER}\r\n'
    )
    (exports_dir / "south.csv").write_text("2,B,,two,,,,\n2,B,,,,,,\n")

    raw_df, malformed_df = ingest_exports(str(exports_dir), warehouse)

    assert collect_sorted_rows(raw_df) == [
        ("north.csv", "1", "A", description, 2, "1/2/2024 9:05", 1.5, 7.0, "Aland"),
        ("south.csv", "2", "B", None, None, None, None, None, None),
    ]
    assert collect_sorted_rows(malformed_df) == [("south.csv", "2,B,,two,,,,")]


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    warehouse, sales, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.replace(SALES, sales)
    assert collect_sorted_rows(
        warehouse.replace(SALES, sales.where("year = 2024"))
    ) == [(2024, "b")]


def test_schema_evolution_adds_and_retains_columns(warehouse, sales):
    warehouse.replace(SALES, sales)
    warehouse.replace(SALES, sales.selectExpr("'web' AS channel", "*"))
    stored_df = warehouse.replace(SALES, sales.limit(1))
    assert (stored_df.columns, collect_sorted_rows(stored_df)) == (
        ["year", "item", "channel"],
        [(2023, "a", None)],
    )

    warehouse.append(SALES, sales.where("year = 2024").selectExpr("*", "7 AS till"))
    assert collect_sorted_rows(warehouse.read(SALES)) == [
        (2023, "a", None, None),
        (2024, "b", None, 7),
    ]


def test_empty_table_is_readable_in_new_session(spark, warehouse, sales):
    warehouse.replace(SALES, sales.limit(0))
    stored_df = Warehouse(spark.newSession(), warehouse.location).read(SALES)
    assert (stored_df.dtypes, stored_df.count()) == (sales.dtypes, 0)


def test_read_lists_only_requested_partitions(warehouse, sales):
    warehouse.replace(SALES, sales)
    pruned_df = warehouse.read(SALES, only=[(2024,), (1999,)])
    assert (collect_sorted_rows(pruned_df), len(pruned_df.inputFiles())) == (
        [(2024, "b")],
        1,
    )
    assert collect_sorted_rows(warehouse.read(SALES, only=[])) == []


def test_replace_partitions_overwrites_or_empties_only_target_partitions(
    spark, warehouse, sales
):
    warehouse.replace(SALES, sales)
    untouched_files = {
        name
        for name in list_data_files(warehouse.path(SALES))
        if "2025" in name.split("/")[0]
    }
    updated_df = (
        warehouse.read(SALES)
        .where("year = 2023")
        .selectExpr("year", "upper(item) AS item")
    )

    warehouse.replace_partitions(SALES, updated_df, may_empty=[(2023,), (2024,)])

    assert collect_sorted_rows(spark.sql("SELECT year, item FROM sales")) == [
        (2023, "A"),
        (2025, "c"),
    ]
    assert untouched_files and untouched_files <= list_data_files(warehouse.path(SALES))


def test_recover_completes_interrupted_partition_overwrite(
    spark, warehouse, sales, tmp_path
):
    warehouse.replace(SALES, sales)
    # Simulate a writer killed after deleting a partition but before moving its staged replacement into place.
    table_dir = Path(warehouse.path(SALES).removeprefix("file:"))
    updated_df = sales.where("year < 2025").selectExpr("year", "upper(item) AS item")
    updated_df.write.partitionBy("year").parquet(str(table_dir / ".spark-staging-1"))
    (table_dir / "year=2023").rename(tmp_path / "gone")

    reopened_warehouse = Warehouse(spark.newSession(), warehouse.location)
    with pytest.raises(LookupError):
        reopened_warehouse.read(SALES)
    reopened_warehouse.recover(SALES)
    assert collect_sorted_rows(reopened_warehouse.read(SALES)) == [
        (2023, "A"),
        (2024, "b"),
        (2025, "c"),
    ]
    assert reopened_warehouse.abandoned_folders() == [
        f"{reopened_warehouse.path(SALES)}/.spark-staging-1"
    ]


@pytest.mark.parametrize("table", [SALES, Table("sales")], ids=["partitioned", "whole"])
def test_failed_replace_preserves_previous_table_state(spark, warehouse, sales, table):
    failing_df = spark.range(2023, 2026).selectExpr(
        "id AS year", "if(id = 2025, raise_error('stopped'), 'x') AS item"
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(table, failing_df)
    assert not warehouse.holds(table)
    with pytest.raises(LookupError):
        warehouse.read(table)

    warehouse.replace(table, sales)
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(table, failing_df)
    assert (
        collect_sorted_rows(warehouse.read(table))
        == collect_sorted_rows(spark.sql("SELECT year, item FROM sales"))
        == collect_sorted_rows(sales)
    )
    assert (
        collect_sorted_rows(
            warehouse.replace(table, warehouse.read(table).where("year = 0"))
        )
        == []
    )


def test_sql_query_in_new_session_allows_reads_and_rejects_writes(
    spark, warehouse, sales
):
    warehouse.replace(SALES, sales)
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.location)
    result_df = run_sql_query(
        reopened_warehouse, "SELECT item FROM sales ORDER BY year DESC -- all"
    )
    assert [row.item for row in result_df.collect()] == ["c", "b", "a"]
    with pytest.raises(ParseException):
        run_sql_query(
            reopened_warehouse, "INSERT OVERWRITE sales SELECT * FROM sales LIMIT 0"
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_database_tables_are_visible_to_other_sessions(
    spark, tmp_path, sales, file_format
):
    created_at = datetime(2025, 1, 2, tzinfo=timezone.utc)
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), "shop", file_format, created_at=created_at
    )
    warehouse.replace(SALES, sales.where("year < 2025"))
    warehouse.append(SALES, sales.where("year = 2025"))
    result_df = spark.newSession().sql(
        "SELECT count(*), max(unix_seconds(created_at)) FROM shop.sales"
    )
    assert collect_sorted_rows(result_df) == [(3, created_at.timestamp())]


def test_replace_rejects_managed_table_with_same_name(spark, tmp_path, sales):
    spark.sql("CREATE DATABASE taken")
    sales.write.saveAsTable("taken.sales")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), "taken").replace(SALES, sales.limit(1))
    assert spark.table("taken.sales").count() == 3


def test_writes_reject_existing_non_table_directory(spark, tmp_path, sales):
    unrelated_file = tmp_path / SALES.name / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    for write in (Warehouse.replace, Warehouse.append, Warehouse.replace_partitions):
        with pytest.raises(FileExistsError):
            write(Warehouse(spark, str(tmp_path)), SALES, sales)
    assert unrelated_file.read_text() == "keep me"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "trial")


def test_materialize_once_reuses_only_successful_output(spark, tmp_path, sales):
    with pytest.raises(Exception, match="stopped"):
        materialize_parquet_once(
            spark,
            str(tmp_path),
            lambda: spark.range(1).selectExpr("string(raise_error('stopped')) AS item"),
        )
    compute = Mock(return_value=sales)
    for session in (spark, spark.newSession()):
        assert collect_sorted_rows(
            materialize_parquet_once(session, str(tmp_path), compute)
        ) == collect_sorted_rows(sales)
    compute.assert_called_once()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(session)
