"""A directory of Parquet tables with atomic multi-table transactions.

Overwriting a Parquet directory destroys the table if the write fails, and a load writes several
tables that must stay consistent. Every write therefore goes to a new directory, and a job commits
by adding one small journal file that lists the paths added to and removed from each table::

    <root>/cliente/<unique name>/part-*.parquet
    <root>/venta/<unique name>/anio=2020/part-*.parquet
    <root>/_journal/00000007.json

Readers see the previous table versions until the commit. A journal entry has a label, which lets a
restarted job skip work that is already committed. Data files are never deleted.

Columns with a leading underscore are internal to a job: they are stored and returned by
``written``, but are not part of the table schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Container, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadbay.concurrency import run_concurrently
from loadbay.errors import LoadError, SchemaMismatchError
from loadbay.schemas import OPTIONAL_COLUMNS, PARTITIONED_TABLES
from loadbay.sources.files import Files, path_of
from loadbay.sources.journal import (
    Entry,
    Journal,
    TableVersion,
    Write,
    table_columns,
    writes_to,
)
from loadbay.sources.partitions import may_contain_years, write_by_year
from loadbay.sources.scratch import scratch_scope
from loadbay.sources.tables import empty_table, read_paths, require_columns


@dataclass(frozen=True)
class TableFiles:
    """The files with rows matching a filter, all rows in those files, and the match count."""

    paths: frozenset[str]
    rows: DataFrame
    n_matches: int


class Warehouse:
    """Named tables under one root directory, with optimistic concurrency control.

    Concurrent jobs each use their own instance. A commit is rejected if another job has since
    modified a table that this job read or wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        fs = Files(spark, root)
        self.root = fs.qualify(root)
        self._journal = Journal(fs, f"{self.root}/_journal")
        self._tables_used: set[str] = set()

    def tables(self) -> set[str]:
        """Return the names of all tables."""
        return {
            write.table for entry in self._journal.entries for write in entry.writes
        }

    def has(self, table: str) -> bool:
        """Return whether a table exists."""
        return bool(self.history(table))

    def labels(self) -> list[str]:
        """Return the labels of committed transactions, oldest first."""
        self._journal.refresh()
        return [entry.label for entry in self._journal.entries if entry.label]

    def is_done(self, label: str) -> bool:
        """Return whether a transaction with this label has been committed."""
        return label in self.labels()

    def history(
        self, table: str, before: str | None = None, after: str | None = None
    ) -> list[Write]:
        """Return a table's committed writes, optionally as of just before or after a label."""
        self._tables_used.add(table)
        entries = self._journal.entries
        labels = [entry.label for entry in entries]
        if (label := before or after) and label in labels:
            entries = entries[: labels.index(label) + bool(after)]
        return writes_to(table, entries)

    def read(
        self,
        table: str,
        fallback_schema: Mapping[str, str] | None = None,
        *,
        before: str | None = None,
        after: str | None = None,
        years: Container[int] | None = None,
    ) -> DataFrame:
        """Read a table's current version, or its version before or after a labelled transaction.

        A missing table reads as empty if ``fallback_schema`` is given. ``years`` only prunes
        partitions; it does not filter rows, as files registered by ``adopt`` can contain any year.
        """
        version = TableVersion.after(self.history(table, before, after))
        if version is None:
            if fallback_schema is None:
                raise LoadError(f"no table {table} in {self.root}")
            return empty_table(self.spark, fallback_schema)
        paths = [
            path
            for path in version.paths
            if years is None or may_contain_years(path, years)
        ]
        return read_paths(self.spark, version.columns, paths)

    def written(self, table: str, *labels: str) -> DataFrame:
        """Return the rows written to a table by the transactions with these labels."""
        matching_entries = [
            entry for entry in self._journal.entries if entry.label in labels
        ]
        writes = writes_to(table, matching_entries)
        if not writes:
            return empty_table(self.spark, dict(self.read(table).dtypes))
        paths = [path for write in writes for path in write.added]
        return read_paths(self.spark, writes[-1].columns, paths)

    def gained(self, table: str, since: int) -> DataFrame:
        """Return the rows appended after a table's first ``since`` writes, ignoring rewrites."""
        appends = [write for write in self.history(table)[since:] if not write.dropped]
        paths = [path for write in appends for path in write.added]
        return read_paths(self.spark, dict(self.read(table).dtypes), paths)

    def row_count(self, table: str) -> int:
        """Return the number of rows in a table."""
        return self.read(table).count()

    def highest(self, table: str, column: str, default: Any = None) -> Any:
        """Return a column's maximum, or ``default`` if it is null or the table does not exist."""
        if not self.has(table):
            return default
        max_value = self.read(table).agg(F.max(column)).first()[0]
        return default if max_value is None else max_value

    def files_holding(
        self,
        table: str,
        row_filter: Callable[[DataFrame], DataFrame],
        years: Container[int] | None = None,
    ) -> TableFiles:
        """Find the files with rows matching ``row_filter``, so that an update rewrites only those.

        Collects one path per file to the driver, which is no more than Spark lists to plan the scan.
        """
        df = self.read(table, years=years)
        match_counts = {}
        if df.inputFiles():
            matched_df = row_filter(df.withColumn("_file", col("_metadata.file_path")))
            match_counts = {
                path_of(uri): count
                for uri, count in matched_df.groupBy("_file").count().collect()
            }
        file_rows_df = read_paths(self.spark, dict(df.dtypes), sorted(match_counts))
        return TableFiles(
            frozenset(match_counts), file_rows_df, sum(match_counts.values())
        )

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view in this session."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    @contextmanager
    def transaction(self, label: str | None = None) -> Iterator[Transaction]:
        """Stage writes and commit them atomically, unless the block raises.

        Scratch files are deleted on exit, so only rows written to tables can be used after the block.
        """
        self._journal.refresh()
        start_position = len(self._journal.entries)
        if label and self.is_done(label):
            raise LoadError(f"{label} was already published")
        transaction = Transaction(self)
        with scratch_scope(self.spark):
            yield transaction
        self._journal.publish(
            Entry(label, transaction.writes), start_position, self._tables_used
        )

    def once(self, label: str, job: Callable[..., object], *args: Any) -> None:
        """Run ``job(transaction, *args)`` unless this label has already been committed."""
        if not self.is_done(label):
            with self.transaction(label) as transaction:
                job(transaction, *args)


class Transaction:
    """A set of writes that are staged immediately and committed when the transaction ends.

    Each write returns the staged rows, so that validation and later writes use exactly the data
    that will be committed.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.writes: list[Write] = []

    def read(self, table: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        version = self._version(table)
        if version is None:
            return self.warehouse.read(table)
        return read_paths(self.spark, version.columns, version.paths)

    def adopt(
        self, table: str, path: str, schema: Mapping[str, str] | None = None
    ) -> None:
        """Register existing Parquet data as a table without modifying the source files.

        The data is referenced in place, unless it has its own partition directories; then it is copied.
        """
        fs = Files(self.spark, path)
        paths = [fs.qualify(path)]
        schema = dict(schema or self.spark.read.parquet(path).dtypes)
        if any("=" in name for name in fs.subfolders(path)):
            self.replace(table, read_paths(self.spark, schema, paths).select(*schema))
        else:
            self.writes.append(
                Write(table, schema, paths, dropped=self._paths_of(table))
            )

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows."""
        return self._store(table, rows, dropped=self._paths_of(table), spared=[])

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        by_name: bool = True,
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        """Append rows, creating the table if needed, and remove the ``instead_of`` files from it."""
        version = self._version(table)
        if version is None:
            return self.replace(table, rows)
        optional_cols = OPTIONAL_COLUMNS.get(table, {})
        if not by_name:
            rows = rows.toDF(
                *[name for name in version.columns if name not in optional_cols]
            )
        schema = version.columns | {
            name: dtype for name, dtype in optional_cols.items() if name in rows.columns
        }
        for name in optional_cols.keys() & schema.keys() - set(rows.columns):
            rows = rows.withColumn(name, lit(None).cast(optional_cols[name]))
        require_columns(rows, schema, table)
        extra_cols = {name: dtype for name, dtype in rows.dtypes if name not in schema}
        if unknown_cols := table_columns(extra_cols):
            raise SchemaMismatchError(
                f"{table} has no column {', '.join(unknown_cols)}"
            )
        dropped_paths, retained_files = self._paths_losing(version, instead_of)
        return self._store(
            table, rows.select(*schema, *extra_cols), dropped_paths, retained_files
        )

    def append_each(self, dfs_by_table: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Append to several tables concurrently."""
        tasks = [partial(self.append, table, df) for table, df in dfs_by_table.items()]
        return run_concurrently(self.spark, *tasks)

    def _store(
        self, table: str, rows: DataFrame, dropped: list[str], spared: list[str]
    ) -> DataFrame:
        output_dir = f"{self.warehouse.root}/{table}/{uuid.uuid4().hex}"
        if table in PARTITIONED_TABLES:
            added_paths = write_by_year(rows, output_dir)
        else:
            rows.write.parquet(output_dir)
            added_paths = [output_dir]
        self.writes.append(
            Write(table, dict(rows.dtypes), added_paths, dropped, spared)
        )
        return read_paths(self.spark, dict(rows.dtypes), added_paths)

    def _version(self, table: str) -> TableVersion | None:
        staged_writes = [write for write in self.writes if write.table == table]
        return TableVersion.after(self.warehouse.history(table) + staged_writes)

    def _paths_of(self, table: str) -> list[str]:
        version = self._version(table)
        return version.paths if version else []

    def _paths_losing(
        self, version: TableVersion, replaced_files: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Return the table paths that are or contain a replaced file, and the other files in them."""
        affected_paths = {
            *replaced_files,
            *[file.rpartition("/")[0] for file in replaced_files],
        }
        dropped_paths = [path for path in version.paths if path in affected_paths]
        file_uris = (
            read_paths(self.spark, version.columns, dropped_paths).inputFiles()
            if dropped_paths
            else []
        )
        return dropped_paths, sorted(
            path for path in map(path_of, file_uris) if path not in affected_paths
        )
