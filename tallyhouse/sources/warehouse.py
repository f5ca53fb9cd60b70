"""A file-based warehouse whose tables are written with Spark's file writer and queryable by name in SQL."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    current_timestamp,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import preferring
from tallyhouse.sources import files
from tallyhouse.sources.tables import LINE_TABLES, SILVER, Table

LOAD_TIMESTAMP_COLUMN = "created_at"

# Unpartitioned tables use a single dummy partition to get the same overwrite safety as partitioned tables.
_WHOLE_COLUMN, _WHOLE_VALUE = "all_rows", "true"

# Rebalance by partition columns before writing if files would average fewer rows than this.
MIN_ROWS_PER_FILE = 10_000

# One open writer per month lets a task skip sorting by month, which would buffer or spill all of its rows.
# Each writer has its own buffers, so a task that reaches this limit falls back to sorting its remaining rows.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 24}

Partition = tuple[int | date, ...]


def collect_partitions(table: Table, rows: DataFrame) -> set[Partition]:
    """Collect the distinct partitions of ``table`` in ``rows``. Calendar partitioning bounds the result size."""
    return {tuple(row) for row in rows.select(*table.partition_by).distinct().collect()}


def partition_filter(table: Table, partitions: Collection[Partition]) -> Column:
    """Build a predicate for ``partitions`` that Spark can evaluate by partition pruning alone."""
    if not partitions:
        return lit(False)
    literals = (
        ", ".join(
            f"DATE '{value}'" if isinstance(value, date) else str(int(value))
            for value in partition
        )
        for partition in sorted(partitions)
    )
    return expr(
        f"({', '.join(table.partition_by)}) IN ({', '.join(f'({literal})' for literal in literals)})"
    )


def prepare_for_write(
    table: Table, bulk_df: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Union the inputs into a DataFrame that can be written with ``rebalance=False``.

    Runs a count on ``bulk_df`` and skips its shuffle if its tasks would already write large enough files.
    """
    if table.partition_by:
        avg_rows_per_file = (
            bulk_df.groupBy(spark_partition_id(), *table.partition_by)
            .count()
            .agg(avg("count"))
            .first()[0]
        )
        if (avg_rows_per_file or 0) < MIN_ROWS_PER_FILE:
            return _rebalance(table, union_by_name(bulk_df, *extra_dfs))
    return union_by_name(bulk_df, *(_rebalance(table, df) for df in extra_dfs))


def _rebalance(table: Table, rows: DataFrame) -> DataFrame:
    # Rebalancing writes each small partition as one file and splits large partitions across tasks.
    return rows.hint("rebalance", *table.partition_by) if table.partition_by else rows


def _partition_path(table: Table, partition: Partition) -> str:
    return "/".join(
        f"{name}={value}" for name, value in zip(table.partition_by, partition)
    )


def _partition_depth(table: Table) -> int:
    return max(len(table.partition_by), 1)


class Warehouse:
    """Reads and writes the tables under one location. Concurrent writes to a table are not supported.

    Each table has a small JSON metadata file (its "note") containing the schema, a load completion
    flag and properties set by jobs. This lets a new session read the table without a metastore,
    even when the table is empty.

    Overwrites use Spark's dynamic partition overwrite, which writes the rows once to a staging
    folder and commits each partition only after the whole job has succeeded.

    Args:
        location: The root folder, with one subfolder per table.
        database: The catalog database in which tables are registered. If omitted, they are
            registered as session-scoped temporary views.
        file_format: ``parquet`` or ``orc``.
        created_at: A fixed load timestamp to use instead of the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        file_format: str = "parquet",
        created_at: datetime | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = database
        self.file_format = file_format
        self.created_at = created_at
        self._registered: dict[Table, tuple] = {}

    def path(self, table: Table) -> str:
        """Return the table's data path, which any reader can load directly."""
        return (
            self._root(table)
            if table.partition_by
            else f"{self._root(table)}/{_WHOLE_COLUMN}={_WHOLE_VALUE}"
        )

    def tables(self) -> list[Table]:
        """List all tables with a completed load."""
        filenames = sorted(
            files.glob_paths(self.spark, f"{self.location}/_notes", "*.json")
        )
        layouts = (
            self._note(Table(filename.removesuffix(".json")))["table"]
            for filename in filenames
        )
        tables = (
            Table(**layout | {"partition_by": tuple(layout["partition_by"])})
            for layout in layouts
        )
        return list(filter(self.holds, tables))

    def abandoned_folders(self) -> list[str]:
        """List staging folders orphaned by killed writers. Readers ignore them; cleanup is left to the owner."""
        orphaned_folders = files.glob_paths(
            self.spark, self.location, "*/{.spark-staging-*,_temporary}"
        )
        return [f"{self.location}/{folder}" for folder in orphaned_folders]

    def holds(self, table: Table) -> bool:
        """Return whether a load of the table has ever completed."""
        return self._note(table).get("complete", False)

    def columns(self, table: Table) -> list[str]:
        """Return the column names excluding the load timestamp, or an empty list if the table does not exist."""
        fields = self._note(table).get("schema", {}).get("fields", [])
        return [
            field["name"] for field in fields if field["name"] != LOAD_TIMESTAMP_COLUMN
        ]

    def properties(self, table: Table) -> dict:
        return self._note(table).get("properties", {})

    def set_properties(self, table: Table, **properties) -> None:
        """Set JSON-serializable table properties, which persist until the table is replaced."""
        metadata = self._note(table)
        if any(
            metadata["properties"].get(name) != value
            for name, value in properties.items()
        ):
            self._write_note(
                table,
                {**metadata, "properties": {**metadata["properties"], **properties}},
            )

    def read(
        self,
        table: Table,
        only: Collection[Partition] | None = None,
        with_stamp: bool = False,
    ) -> DataFrame:
        """Read the table, preserving the column order it was written with.

        ``only`` selects the partitions to read. Unlike a filter, it avoids listing files in other partitions.
        """
        metadata = self._note(table)
        if not metadata.get("complete") or self._stranded(table):
            raise LookupError(
                f"{self.path(table)} is missing, or its last write has not finished"
            )
        df = self._scan(table, metadata, only)
        return df if with_stamp else df.drop(LOAD_TIMESTAMP_COLUMN)

    def prepare(self, table: Table, like: DataFrame) -> None:
        """Prepare a table for an update: create it with the schema of ``like``, or ``recover`` it."""
        self.recover(table)
        if not self.holds(table):
            self._refuse_foreign_folder(table)
            self._write_note(table, self._new_note(table, self._stamp(table, like)))
        files.make_folder(self.spark, self.path(table))

    def recover(self, table: Table) -> None:
        """Complete any interrupted partition commits. Writers call this before reading the table."""
        for target_path, staged_path in self._stranded(table).items():
            files.move(self.spark, staged_path, target_path)

    def replace(
        self, table: Table, rows: DataFrame, rebalance: bool = True, **properties
    ) -> DataFrame:
        """Overwrite the whole table with ``rows``, which may read from it, and return the stored result.

        If the job fails, the existing rows stay readable, but the table properties are cleared so that later
        jobs do not treat them as up to date. With ``rebalance=False``, each task writes its own files.
        """
        self._refuse_foreign_folder(table)
        self.recover(table)
        rows = self._stamp(table, rows)
        previous_metadata = self._note(table)
        if previous_metadata and table.keeps_columns:
            rows = self._with_stored_columns(rows, previous_metadata)
        metadata = self._new_note(table, rows, **properties)
        self._write_note(
            table,
            {**metadata, "complete": False, **previous_metadata, "properties": {}},
        )
        files.make_folder(self.spark, self.path(table))
        self._overwrite(
            table,
            _rebalance(table, rows) if rebalance else rows,
            metadata,
            may_empty=None if previous_metadata else (),
        )
        self._write_note(table, metadata)
        self.publish(table)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame, rebalance: bool = True) -> None:
        """Append ``rows``, adding new columns to the schema. With ``rebalance=False``, each task writes its own files."""
        self.prepare(table, rows)
        metadata = self._note(table)
        rows = self._stamp(table, rows)
        if not set(rows.columns) <= {
            field["name"] for field in metadata["schema"]["fields"]
        }:
            rows = self._with_stored_columns(rows, metadata)
            metadata["schema"] = rows.schema.toNullable().jsonValue()
            self._write_note(table, metadata)
        self._writer(
            table, _rebalance(table, rows) if rebalance else rows, metadata
        ).mode("append").save(self._root(table))
        self.publish(table)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        may_empty: Collection[Partition] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving other partitions and table properties unchanged.

        ``rows`` may read from the table. Partitions listed in ``may_empty`` are truncated if they receive
        no rows. After an interruption, each partition is either fully overwritten or unchanged.
        With ``rebalance=False``, each task writes its own files.
        """
        self.prepare(table, rows)
        rows = self._stamp(table, rows)
        self._overwrite(
            table,
            _rebalance(table, rows) if rebalance else rows,
            self._note(table),
            may_empty,
        )
        self.publish(table)

    def publish(self, table: Table) -> None:
        """Register a table written by another session for SQL queries. Every write calls this automatically."""
        if table.internal:
            return
        if self.database is None:
            self.read(table, with_stamp=True).createOrReplaceTempView(table.name)
        else:
            self._register(table, self._note(table))

    def attach(self) -> None:
        """Make all stored tables queryable by name in this session."""
        for table in self.tables():
            self.publish(table)

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        metadata: dict,
        may_empty: Collection[Partition] | None,
    ) -> None:
        """Overwrite partitions, then truncate those in ``may_empty`` (all if ``None``) that received no rows.

        A partition received no rows if its old files still exist after the write.
        """
        previous_files = (
            set(self._scan(table, metadata, may_empty).inputFiles())
            if may_empty is None or may_empty
            else set()
        )
        with preferring(
            self.spark, _UNSORTED_WRITE_SETTINGS if table == SILVER else {}
        ):
            self._writer(table, rows, metadata).mode("overwrite").save(
                self._root(table), partitionOverwriteMode="dynamic"
            )
        stale_files = previous_files and previous_files.intersection(
            self._scan(table, metadata, may_empty).inputFiles()
        )
        for folder in {
            "/".join(file.split("/")[-1 - _partition_depth(table) : -1])
            for file in stale_files
        }:
            empty_df = self._no_rows(rows.drop(*table.partition_by).schema)
            empty_df.write.save(
                f"{self._root(table)}/{folder}", metadata["format"], "overwrite"
            )

    def _stranded(self, table: Table) -> dict[str, str]:
        """Map each missing partition path to its fully written but uncommitted staging path."""
        root, pending_moves = self._root(table), {}
        for marker in files.glob_paths(self.spark, root, ".spark-staging-*/_SUCCESS"):
            staging_dir = f"{root}/{marker.removesuffix('/_SUCCESS')}"
            for folder in files.glob_paths(
                self.spark, staging_dir, "/".join(["*=*"] * _partition_depth(table))
            ):
                if not files.exists(self.spark, f"{root}/{folder}"):
                    pending_moves.setdefault(
                        f"{root}/{folder}", f"{staging_dir}/{folder}"
                    )
        return pending_moves

    def _refuse_foreign_folder(self, table: Table) -> None:
        """Raise if the folder exists without metadata: it was created externally and must never be overwritten."""
        if not self._note(table) and files.exists(self.spark, self._root(table)):
            raise FileExistsError(
                f"{self._root(table)} exists but is not a table of this warehouse"
            )

    def _register(self, table: Table, metadata: dict) -> None:
        """Define the table in the catalog if it is new or has changed, then refresh its partitions and file listing."""
        catalog = self.spark.catalog
        qualified_name = f"`{self.database}`.`{table.name}`"
        definition = (metadata["schema"], metadata["format"])
        if self._registered.get(table) != definition:
            self._define(qualified_name, table, *definition)
            self._registered[table] = definition
        if table.partition_by:
            catalog.recoverPartitions(qualified_name)
        catalog.refreshTable(qualified_name)

    def _define(
        self, qualified_name: str, table: Table, schema: dict, file_format: str
    ) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if self.spark.catalog.tableExists(qualified_name):
            # Dropping an external table only removes its catalog entry; dropping a managed table would delete data.
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        columns_ddl = StructType.fromJson(schema).toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        location = self.path(table).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING {file_format} {partition_clause} LOCATION '{location}'"
        )

    def _scan(
        self, table: Table, metadata: dict, only: Collection[Partition] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        root = self.path(table)
        partition_paths = (
            f"{root}/{_partition_path(table, partition)}"
            for partition in set(only or ())
        )
        folders = (
            [root]
            if only is None
            else [
                folder for folder in partition_paths if files.exists(self.spark, folder)
            ]
        )
        if not folders:
            return self._no_rows(schema)
        df = self.spark.read.load(folders, metadata["format"], schema, basePath=root)
        return (
            df.selectExpr(*(f"`{name}`" for name in schema.names))
            if table.partition_by
            else df
        )

    def _stamp(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add the load timestamp to new rows. Rows carried over in a rewrite keep their existing timestamp."""
        if not table.stamped:
            return rows
        now = current_timestamp() if self.created_at is None else lit(self.created_at)
        return rows.withColumn(
            LOAD_TIMESTAMP_COLUMN,
            (
                coalesce(LOAD_TIMESTAMP_COLUMN, now)
                if LOAD_TIMESTAMP_COLUMN in rows.columns
                else now
            ),
        )

    def _with_stored_columns(self, rows: DataFrame, metadata: dict) -> DataFrame:
        return self._no_rows(StructType.fromJson(metadata["schema"])).unionByName(
            rows, allowMissingColumns=True
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        # limit(0) lets the optimizer treat this as an empty relation.
        return self.spark.createDataFrame([], schema).limit(0)

    @staticmethod
    def _writer(table: Table, rows: DataFrame, metadata: dict) -> DataFrameWriter:
        if not table.partition_by:
            rows = rows.withColumn(_WHOLE_COLUMN, lit(_WHOLE_VALUE))
        options = (
            files.get_writer_options(rows.sparkSession, metadata["format"])
            if table in LINE_TABLES
            else files.BLOCK_SIZE_OPTIONS
        )
        writer = rows.write.format(metadata["format"]).options(**options)
        return writer.partitionBy(*table.partition_by or [_WHOLE_COLUMN])

    def _new_note(self, table: Table, rows: DataFrame, **properties) -> dict:
        layout = {
            "table": asdict(table),
            "schema": rows.schema.toNullable().jsonValue(),
            "format": self.file_format,
        }
        return {**layout, "complete": True, "properties": properties}

    def _root(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _note(self, table: Table) -> dict:
        return json.loads(files.read_text(self.spark, self._note_path(table)) or "{}")

    def _write_note(self, table: Table, metadata: dict) -> None:
        files.write_text(
            self.spark, self._note_path(table), json.dumps(metadata, default=str)
        )

    def _note_path(self, table: Table) -> str:
        return f"{self.location}/_notes/{table.name}.json"
