"""Shuffle volume tests: jobs on stored history must not shuffle unchanged invoice lines."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import concat_ws

from tallyhouse import session as sessions
from tallyhouse.operators import joins, marts, rfm, trends
from tallyhouse.operators.silver import split_duplicate_candidates
from tallyhouse.plans import layers, refresh
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.scratch import materialize_parquet
from tallyhouse.sources.tables import BRONZE, SILVER
from tests.builders import make_line, make_silver_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.costs import shuffles

NUM_LINES = 40_000
# Shuffle size of the description column alone if every line is shuffled once.
TEXT_BYTES = NUM_LINES * 256


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build one month of synthetic lines with incompressible descriptions, plus a feed correcting two invoices."""
    data = Dataset(spark, str(tmp_path_factory.mktemp("month")))
    lines_df = spark.range(NUM_LINES, numPartitions=1).selectExpr(
        "string(id div 50) AS invoice_no",
        "string(id % 2000) AS stock_code",
        "sha2(string(id % 2000), 512) || sha2(string(id % 2000 + 2000), 512) AS description",
        "1 AS quantity",
        "'1/15/2024 10:00' AS invoice_date",
        "2.5D AS unit_price",
        "double(id div 200) AS customer_id",
        "'Aland' AS country",
    )
    lines_df.write.parquet(data.path("invoice_lines"))
    corrections_df = lines_df.where("invoice_no IN ('1', '2')").replace(
        1, 2, "quantity"
    )
    metadata_exprs = (
        "monotonically_increasing_id() AS message_id",
        "TIMESTAMP_NTZ '2024-01-16 10:00' AS sent_at",
    )
    corrections_df.selectExpr("*", *metadata_exprs).write.parquet(
        data.path("invoice_feed")
    )
    return data


@pytest.fixture(autouse=True)
def nothing_measures_small(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("words", [1, 2**20], ids=["overfull", "roomy"])
def test_bloom_filter_join_matches_null_safe_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)
    left_df = spark.range(300).selectExpr("int(nullif(id % 100, 7)) AS key", "id")
    right_df = spark.range(40).selectExpr("nullif(id % 30, 3) AS key", "id AS other")
    assert_same_rows(
        joins.join_with_bloom_filter(left_df, right_df, ["key"], how),
        joins.join_null_safe(left_df, right_df, ["key"], how),
    )


@pytest.mark.parametrize(
    "name, times",
    [
        ("layer_schema_evolution", 0),
        ("revenue_reconciliation", 0),
    ],
)
def test_query_stays_within_full_row_shuffle_limit(spark, data, name, times):
    with shuffles(spark) as metrics:
        QUERIES[name](spark, data.data_dir).write.save(format="noop", mode="overwrite")
    assert metrics.size < (times + 0.5) * TEXT_BYTES


@pytest.fixture(scope="module")
def refreshed(data):
    return data.refreshed_warehouse(None)


def test_max_partition_bytes_defaults_to_16m_unless_configured(spark, data):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.unset(conf_key)
    assert Dataset(session, data.data_dir).spark.conf.get(conf_key) == "16m"
    session.conf.set(conf_key, "1g")
    assert Dataset(session, data.data_dir).spark.conf.get(conf_key) == "1g"


def test_product_sales_shuffles_each_line_once(spark, refreshed):
    silver_df = refreshed.read(SILVER).drop("stock_code", "description")
    stock_code_expr = "string(row_number() OVER (PARTITION BY invoice_no ORDER BY quantity)) AS stock_code"
    low_cardinality_df = materialize_parquet(
        silver_df.selectExpr("*", stock_code_expr, "'MUG' AS description")
    )
    with shuffles(spark) as metrics:
        sales_rows = marts.product_sales(low_cardinality_df).collect()
    assert {(row.unique_orders, row.unique_customers) for row in sales_rows} == {
        (800, 200)
    }
    assert metrics.rows < 1.1 * NUM_LINES


def test_invoice_with_multiple_customers_counts_as_one_order(spark):
    lines = [
        make_line("1", customer=1),
        make_line("1", customer=2),
        make_line("2"),
        make_line(None),
        make_line(None, customer=3),
    ]
    (sales_row,) = marts.product_sales(
        make_silver_df(spark, [line | {"description": None} for line in lines])
    ).collect()
    assert (
        sales_row.unique_orders,
        sales_row.unique_customers,
        sales_row.total_transactions,
    ) == (2, 3, 5)


def test_typed_input_refresh_shuffles_full_rows_only_for_product_table(
    spark, data, warehouse
):
    typed_df = data.raw().withColumnsRenamed({"invoice_no": "InvoiceNo"})
    with shuffles(spark) as metrics:
        refresh.refresh_warehouse(
            typed_df.withColumn("quantity", typed_df.quantity.cast("double")), warehouse
        )
    assert metrics.size < 2.5 * TEXT_BYTES


def test_revenue_cube_does_not_shuffle_rows_per_grouping_set(spark, refreshed):
    num_distinct_keys = 800 + 200 + 2_000  # invoices + customers + products
    with shuffles(spark) as metrics:
        assert len(trends.revenue_cube(refreshed.read(SILVER)).collect()) == 8
    assert metrics.rows < 3 * num_distinct_keys


def test_unsorted_silver_equals_silver(spark, sample_dir):
    sample = Dataset(spark, sample_dir)
    assert_same_rows(sample.unsorted_silver(), sample.silver())


def test_customer_totals_counts_distinct_products_without_expand(refreshed, capsys):
    totals_df = rfm.customer_totals(refreshed.read(SILVER))
    totals_df.explain()
    assert "Expand" not in capsys.readouterr().out
    assert set(
        collect_sorted_rows(totals_df, "frequency", "total_items", "unique_products")
    ) == {(4, 200, 200)}


def test_duplicate_detection_shuffles_few_bytes_per_line(spark, data):
    with shuffles(spark) as metrics:
        unique_df, candidates_df = split_duplicate_candidates(data.raw())
    assert unique_df.count() + candidates_df.count() == NUM_LINES
    assert metrics.size < 10 * NUM_LINES


def test_high_cardinality_descriptions_are_stored_compactly(spark, warehouse):
    num_descriptions = 20_000
    ids_df = spark.range(10 * num_descriptions, numPartitions=1)
    descriptions_df = ids_df.selectExpr(
        f"sha2(string(pmod(hash(id), {num_descriptions})), 256) AS description"
    )
    stored_df = warehouse.replace(BRONZE, descriptions_df)
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in stored_df.inputFiles())
        < 64 * num_descriptions
    )


def test_unique_customers_are_counted_without_shuffling_descriptions(spark, refreshed):
    with shuffles(spark) as metrics:
        sales_rows = marts.product_sales(refreshed.read(SILVER)).collect()
    assert {row.unique_customers for row in sales_rows} == {20}
    assert metrics.size < TEXT_BYTES / 5


def test_product_hash_collisions_do_not_affect_customer_counts(spark, monkeypatch):
    monkeypatch.setattr(
        marts, "key_digest", lambda key: joins.key_digest(["product_category"])
    )
    lines = [
        make_line("1", "100", customer=1),
        make_line("2", "100", customer=2),
        make_line("3", "200", customer=3),
    ]
    sales_df = marts.product_sales(
        make_silver_df(spark, [line | {"description": None} for line in lines])
    )
    assert dict(collect_sorted_rows(sales_df, "stock_code", "unique_customers")) == {
        "100": 2,
        "200": 1,
    }


def test_reconciliation_stores_its_layers_compactly(spark, data, tmp_path):
    (month_row,) = QUERIES["revenue_reconciliation"](
        spark, data.data_dir, str(tmp_path)
    ).collect()
    assert month_row.is_balanced
    # Bronze and silver each store one compressed copy of the 2,000 distinct descriptions.
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*.parquet"))
        < 2 * 2_000 * 256
    )


@pytest.mark.parametrize(
    "months, tenths",
    [(3, 1), (40, 7)],
    ids=["few months", "more months than open files"],
)
def test_silver_write_avoids_buffering_all_rows_in_sort(
    spark, warehouse, months, tenths
):
    lines_df = spark.range(10 * NUM_LINES, numPartitions=1).selectExpr(
        "repeat('MUG ', 64) AS description",
        f"int(2020 + id * {months} div {10 * NUM_LINES} div 12) AS year",
        f"int(1 + id * {months} div {10 * NUM_LINES} % 12) AS month",
    )
    with shuffles(spark) as metrics:
        stored_df = warehouse.replace(SILVER, lines_df, rebalance=False)
    assert_same_rows(
        stored_df.groupBy(*lines_df.columns).count(),
        lines_df.groupBy(*lines_df.columns).count(),
    )
    assert metrics.memory < tenths * TEXT_BYTES


@pytest.mark.parametrize(
    "load",
    [
        layers.load_silver,
        layers.load_timeseries,
        layers.load_geography,
        layers.load_days,
    ],
)
def test_layer_loads_limit_rows_per_task(spark, data, monkeypatch, load):
    isolated_dataset = Dataset(spark.newSession(), data.data_dir)
    warehouse = isolated_dataset.warehouse(None)
    layers.load_bronze(
        warehouse,
        isolated_dataset.raw().withColumn(
            "stock_code", concat_ws("-", "stock_code", "invoice_no")
        ),
    )
    layers.load_silver(warehouse)
    isolated_dataset.spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    monkeypatch.setattr(sessions, "NARROW_ROWS_PER_PARTITION", 1_000)
    monkeypatch.setattr(sessions, "NARROW_BYTES_PER_TASK", 2**13)
    with shuffles(spark) as metrics:
        load(warehouse)
    assert metrics.rows >= NUM_LINES
    assert metrics.rows_per_task < 2_000


def test_preferred_config_lasts_until_last_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as slower_job:
        with sessions.preferring(session, {conf_key: 5}):
            slower_job.enter_context(sessions.preferring(session, {conf_key: 5}))
        assert session.conf.get(conf_key) == "5"
    assert conf_key not in session.conf.getAll
    session.conf.set(conf_key, 2)
    with sessions.preferring(session, {conf_key: 5}):
        assert session.conf.get(conf_key) == "2"
    assert session.conf.get(conf_key) == "2"
