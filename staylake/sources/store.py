"""A store of named Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails mid-write, and is not possible when
the plan reads the same table. Instead, every write goes to a new directory, and a small JSON
manifest lists each table's directories. Publishing the next manifest commits the changes.

A table's directories are grouped into labelled partitions, such as months, so a job can read and
overwrite only the ones it needs. Files are never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession

from staylake.sources.files import FileSystemClient
from staylake.sources.scratch import new_scratch_dir

# Partition for rows with a null partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Most stored bytes are hexadecimal keys, which Snappy cannot compress but zstd halves in size.
COMPRESSION = "zstd"


class TableStore:
    """Tables under `root` as of the latest commit. `root` defaults to a new scratch directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        on_commit: Callable[[], object] = lambda: None,
    ):
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "tables")
        self._files = FileSystemClient(spark)
        self._on_commit = on_commit
        self._in_transaction = False
        # Data directories are immutable, so their file listings can be cached.
        self._open = lru_cache(maxsize=64)(self._scan)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, discarding uncommitted changes."""
        commit_files = [
            n for n in self._files.names(f"{self.root}/commits") if n.endswith(".json")
        ]
        self.version = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        manifest = (
            json.loads(self._files.read_text(self._commit(self.version)))
            if commit_files
            else {}
        )
        self._tables = manifest.get("tables", {})
        self.notes = manifest.get("notes", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit table and `notes` changes atomically. Nested transactions join the outer one."""
        if self._in_transaction:
            yield
            return
        original_manifest = self._manifest()
        self._in_transaction = True
        try:
            yield
            if self._manifest() != original_manifest:
                staging_path = f"{self.root}/commits/{uuid.uuid4().hex}.draft"
                self._files.create_text(staging_path, self._manifest())
                self._files.move(staging_path, self._commit(self.version + 1))
                self.version += 1
                self._on_commit()
        except BaseException:
            self.refresh()
            raise
        finally:
            self._in_transaction = False

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def parts(self, table: str) -> list[str]:
        """Return the table's sorted partition labels, or an empty list if it does not exist."""
        return sorted(self._tables[table]["parts"]) if table in self else []

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, ignoring missing partitions."""
        if table not in self:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return self._open(
            self._tables[table]["schema"], *self.folders(table, partitions)
        )

    def read_last_write(self, table: str, partitions: Iterable[str]) -> DataFrame:
        """Read the rows from the latest write to each of the given partitions."""
        latest_dirs = (self.folders(table, [partition])[-1] for partition in partitions)
        return self._open(self._tables[table]["schema"], *latest_dirs)

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """List the data directories of the table or the given partitions, relative to the root."""
        partition_dirs = self._tables[table]["parts"] if table in self else {}
        return [
            d
            for partition in (partition_dirs if partitions is None else partitions)
            for d in partition_dirs.get(partition, [])
        ]

    def size(self, table: str, partitions: Iterable[str]) -> int:
        """Return the total size in bytes of the given partitions."""
        return sum(
            self._files.total_size(f"{self.root}/{d}")
            for d in self.folders(table, partitions)
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._record(table, df, {}, {"all": [self._write(table, df)]})

    def append(self, table: str, df: DataFrame, partition: str) -> None:
        """Append `df` as one partition. A retry with the same label overwrites that partition."""
        self._record(
            table,
            df,
            self._others(table, df, [partition]),
            {partition: [self._write(table, df)]},
        )

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partitions_to_replace: Iterable[str],
        label_only: Sequence[str] = (),
    ) -> list[str]:
        """Drop `partitions_to_replace` and append `df`, partitioned by `partition_expr`.

        Returns the labels of the written partitions. Columns in `label_only` are used only to
        evaluate `partition_expr` and are not stored.
        """
        labelled_df = df.withColumn("part", partition_expr).drop(*label_only)
        df = df.drop(*label_only)
        retained_partitions = self._others(table, df, partitions_to_replace)
        output_dir = self._write(table, labelled_df, "part")
        dir_names = [
            name
            for name in self._files.names(f"{self.root}/{output_dir}")
            if "=" in name
        ]
        added_partitions = {
            name.removeprefix("part="): [f"{output_dir}/{name}"] for name in dir_names
        }
        self._record(table, df, retained_partitions, added_partitions)
        return list(added_partitions)

    def drop(self, table: str) -> None:
        """Remove the table from the manifest if it exists."""
        with self.transaction():
            self._tables.pop(table, None)

    def reset(self) -> None:
        """Remove all tables and notes from the manifest."""
        with self.transaction():
            self._tables, self.notes = {}, {}

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, which a retention job may delete between runs."""
        referenced_dirs = {
            directory.partition("/part=")[0]
            for table_metadata in self._tables.values()
            for directories in table_metadata["parts"].values()
            for directory in directories
        }
        all_dirs = (
            f"tables/{table}/{name}"
            for table in self._files.names(f"{self.root}/tables")
            for name in self._files.names(f"{self.root}/tables/{table}")
        )
        return [
            f"{self.root}/{directory}"
            for directory in all_dirs
            if directory not in referenced_dirs
        ]

    def _commit(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _manifest(self) -> str:
        return json.dumps(
            {"tables": self._tables, "notes": self.notes}, indent=1, sort_keys=True
        )

    def _scan(self, schema: str, *directories: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{d}" for d in directories)
        )

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        output_dir = f"tables/{table}/{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.root}/{output_dir}",
            partitionBy=partition_by,
            compression=COMPRESSION,
        )
        return output_dir

    def _others(
        self, table: str, df: DataFrame, partitions_to_replace: Iterable[str]
    ) -> dict:
        retained_partitions = set(self.parts(table)).difference(partitions_to_replace)
        if retained_partitions and self._tables[table]["schema"] != _to_schema_ddl(df):
            raise ValueError(f"the new rows do not have the columns of table {table}")
        return {
            partition: self._tables[table]["parts"][partition]
            for partition in retained_partitions
        }

    def _record(
        self,
        table: str,
        df: DataFrame,
        retained_partitions: dict,
        added_partitions: dict,
    ) -> None:
        partitions = {
            p: retained_partitions.get(p, []) + added_partitions.get(p, [])
            for p in sorted(retained_partitions | added_partitions)
        }
        with self.transaction():
            self._tables[table] = {"schema": _to_schema_ddl(df), "parts": partitions}


def _to_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
