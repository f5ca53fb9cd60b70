from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.session import start_session
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import FEED_ARROW_SCHEMA, write_lines
from tests.odd_rows import EDGE_CASE_LINES, EDGE_CASE_TABLES
from tests.simulation import simulate_lines


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR that is compared with SQL",
    )
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run the slow sweeps over all queries",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive"):
        items[:] = [
            item for item in items if item.get_closest_marker("exhaustive") is None
        ]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Disable partition coalescing and broadcast joins so that small inputs are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root, tmp_path_factory, request) -> str:
    """Return a folder of sample tables with the edge-case rows from ``tests.odd_rows`` appended."""
    folder = tmp_path_factory.mktemp("sample")
    for name, rows in EDGE_CASE_TABLES.items():
        table = pq.read_table(
            data_root / request.config.getoption("--scale") / f"{name}.parquet"
        )
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(
    scope="session",
    params=["simulated", pytest.param("sf0.01", marks=pytest.mark.exhaustive)],
)
def shop_dir(request, tmp_path_factory) -> str:
    """Return a dataset folder with enough customers for training: simulated sales plus edge cases, or sample data."""
    if request.param != "simulated":
        return str(request.getfixturevalue("data_root") / request.param)
    folder = tmp_path_factory.mktemp("shop")
    write_lines(folder / "invoice_lines.parquet", simulate_lines() + EDGE_CASE_LINES)
    pq.write_table(FEED_ARROW_SCHEMA.empty_table(), folder / "invoice_feed.parquet")
    return str(folder)
