"""Parquet tables with atomic overwrites and upserts.

Each write goes to a new folder under the table location and is committed by a small manifest file listing the table's
folders. Merges are copy-on-write, so a read is a plain scan. Concurrent writers are not supported.

Spark's overwrite mode is not used, because it deletes the contents of the configured location before writing new data.
Only folders written by the current run are deleted, once two later writes have superseded them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askframe.operators.joins import MaterializedFrame
from askframe.runtime import new_scratch_path
from askframe.sources.catalog import PARTITION_COLUMN, register_table
from askframe.sources.storage import Storage, escape_glob

# Merge metadata columns, hidden by `read`: the tombstone flag and the sequence value that orders a key's changes.
DELETED_COLUMN = "_deleted"
SEQUENCE_COLUMN = "_sequence"

_MARKER_FILE = "_table.json"
_WRITE_FOLDER_PATTERN = re.compile(r"(\d{10})-[0-9a-f]+")


class _PartitionFolder(NamedTuple):
    """A folder holding one partition's live rows or tombstones, relative to the table location."""

    path: str
    part: int
    removals: bool


class _TableState(NamedTuple):
    version: int
    folders: list[_PartitionFolder]
    schema: dict | None
    properties: dict[str, str]

    def writes(self) -> set[str]:
        return {folder.path.partition("/")[0] for folder in self.folders}


class Table:
    """A Parquet table at `location`, also registered as an external table in the session catalog if `name` is set.

    `key` lists the merge key columns; a key may have multiple rows. `part` is an integer SQL expression that partitions
    a large table and must have the same value for all rows of a key. A merge rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        name: str | None = None,
        part: str | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.key = list(key)
        self.name = name
        self.part = part
        self._storage = Storage(spark, self.location)
        self._saved_part = part
        self._own_writes: list[str] = []

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        label: str,
        key: Sequence[str] = (),
        part: str | None = None,
    ) -> Table:
        """Return a table at a new path in the shared scratch directory, without writing anything."""
        return cls(spark, new_scratch_path(spark, label), key, part=part)

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist."""
        return self._state().version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def properties(self) -> dict[str, str]:
        """Return the table properties set by the last `replace` and any later writes."""
        return self._state().properties

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the live rows. If `near` is given, scan only the partitions that its rows belong to."""
        return self._scan(self._state(), near, removals=False).drop(
            DELETED_COLUMN, SEQUENCE_COLUMN
        )

    def read_with_removals(self, near: DataFrame | None = None) -> DataFrame:
        """Like `read`, but include the metadata columns and sequenced tombstones needed to detect stale changes."""
        return self._scan(self._state(), near, removals=True)

    def replace(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Create the table, or overwrite its data, schema and partitioning. Return the rows read back from storage."""
        state = self._state()
        self._saved_part = self.part
        write_id, folders = self._write(state, df)
        self._commit(state, write_id, folders, df.schema, properties or {})
        return self.read()

    def merge(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically delete existing rows whose key is in `df` or `removed`, insert `df` and set `properties`."""
        state = self._state()
        if not self.key:
            raise ValueError(f"the table at {self.location} needs a key for merges")
        unaffected_folders = []
        if state.version:
            if removed is not None:
                deletes = removed.select(
                    *(name for name in removed.columns if name in df.columns)
                )
                df = df.unionByName(
                    deletes.withColumn(DELETED_COLUMN, F.lit(True)),
                    allowMissingColumns=True,
                )
            changes = MaterializedFrame(df, self.key)
            affected_folders = self._near(state, changes.rows)
            unaffected_folders = sorted(set(state.folders) - set(affected_folders))
            existing = self._scan(
                state._replace(folders=affected_folders), None, removals=True
            )
            unchanged = existing.join(
                changes.join_side(changes.rows.select(self.key)), self.key, "left_anti"
            )
            df = unchanged.select(existing.columns).unionByName(
                changes.rows, allowMissingColumns=True
            )
        if DELETED_COLUMN in df.columns:
            df = df.fillna(False, [DELETED_COLUMN])
            df = (
                df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
                if SEQUENCE_COLUMN not in df.columns
                else df
            )
        write_id, folders = self._write(state, df)
        self._commit(
            state,
            write_id,
            unaffected_folders + folders,
            df.schema,
            state.properties | dict(properties or {}),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows matching the table schema, creating the table if needed. A failure may leave a partial append."""
        state = self._state()
        write_id, folders = self._write(state, df)
        partition_paths = {
            folder.part: folder.path for folder in state.folders if not folder.removals
        }
        schema = StructType.fromJson(state.schema) if state.version else df.schema
        new_partitions = [
            folder for folder in folders if folder.part not in partition_paths
        ]
        self._commit(
            state, write_id, state.folders + new_partitions, schema, state.properties
        )
        for folder in set(folders) - set(new_partitions):
            self._storage.move_data_files(
                f"{self.location}/{folder.path}",
                f"{self.location}/{partition_paths[folder.part]}",
            )

    def publish(self) -> None:
        """Register the current version in the catalog if the table has a name. Called automatically on every write."""
        if self.name and (state := self._state()).version:
            root = self._storage.qualified(self.location)
            partition_paths = {
                folder.part: f"{root}/{folder.path}"
                for folder in state.folders
                if not folder.removals
            }
            visible_fields = [
                field
                for field in StructType.fromJson(state.schema)
                if field.name not in (DELETED_COLUMN, SEQUENCE_COLUMN)
            ]
            location, partitions = (
                (root, partition_paths)
                if self._saved_part
                else (partition_paths.get(0, f"{root}/empty"), None)
            )
            register_table(
                self.spark, self.name, StructType(visible_fields), location, partitions
            )

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer references, for a retention job to delete."""
        state = self._state()
        older_writes = {
            write_id for version, write_id in self._writes() if version < state.version
        }
        return sorted(
            f"{self.location}/{write_id}" for write_id in older_writes - state.writes()
        )

    def _writes(self) -> list[tuple[int, str]]:
        matches = filter(
            None,
            map(_WRITE_FOLDER_PATTERN.fullmatch, self._storage.names(self.location)),
        )
        return [(int(match[1]), match[0]) for match in matches]

    def _state(self) -> _TableState:
        for version, write_id in reversed(self._writes()):
            manifest_path = f"{self.location}/{write_id}/{_MARKER_FILE}"
            if self._storage.exists(manifest_path):
                manifest = json.loads(self._storage.read(manifest_path))
                self.key, self._saved_part = (
                    self.key or manifest["key"],
                    manifest["part"],
                )
                folders = [_PartitionFolder(*folder) for folder in manifest["folders"]]
                return _TableState(
                    version, folders, manifest["schema"], manifest["properties"]
                )
        return _TableState(0, [], None, {})

    def _near(self, state: _TableState, df: DataFrame | None) -> list[_PartitionFolder]:
        if df is None or self._saved_part is None:
            return state.folders
        partition_values = {
            row[0] for row in df.selectExpr(self._saved_part).distinct().collect()
        }
        return [folder for folder in state.folders if folder.part in partition_values]

    def _scan(
        self, state: _TableState, near: DataFrame | None, removals: bool
    ) -> DataFrame:
        if not state.version:
            raise FileNotFoundError(f"no table has been saved at {self.location}")
        folders = [
            folder
            for folder in self._near(state, near)
            if removals or not folder.removals
        ]
        reader = self.spark.read.schema(StructType.fromJson(state.schema))
        return reader.parquet(
            *(escape_glob(f"{self.location}/{folder.path}") for folder in folders)
        )

    def _write(
        self, state: _TableState, df: DataFrame
    ) -> tuple[str, list[_PartitionFolder]]:
        write_id = f"{state.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        partition_columns = []
        if self._saved_part:
            df = df.withColumn(PARTITION_COLUMN, F.expr(self._saved_part)).hint(
                "rebalance", PARTITION_COLUMN
            )
            partition_columns.append(PARTITION_COLUMN)
        if DELETED_COLUMN in df.columns:
            df = df.withColumn("_removals", F.col(DELETED_COLUMN).cast("int"))
            partition_columns.append("_removals")
        df.write.parquet(
            f"{self.location}/{write_id}",
            mode="errorifexists",
            partitionBy=partition_columns,
        )
        self._own_writes.append(write_id)

        partition_specs = {write_id: {}}
        for column in partition_columns:
            partition_specs = {
                f"{path}/{name}": spec | {column: int(name.partition("=")[2])}
                for path, spec in partition_specs.items()
                for name in self._storage.names(f"{self.location}/{path}")
                if name.startswith(f"{column}=")
            }
        return write_id, [
            _PartitionFolder(
                path, spec.get(PARTITION_COLUMN, 0), bool(spec.get("_removals"))
            )
            for path, spec in partition_specs.items()
        ]

    def _commit(
        self,
        previous_state: _TableState,
        write_id: str,
        folders: list[_PartitionFolder],
        schema: StructType,
        properties: Mapping[str, str],
    ) -> None:
        new_state = _TableState(
            previous_state.version + 1, folders, schema.jsonValue(), dict(properties)
        )
        manifest = new_state._asdict() | {"key": self.key, "part": self._saved_part}
        self._storage.create(
            f"{self.location}/{write_id}/{_MARKER_FILE}", json.dumps(manifest).encode()
        )
        self.publish()
        for superseded in (
            set(self._own_writes)
            - previous_state.writes()
            - new_state.writes()
            - {write_id}
        ):
            self._storage.remove(f"{self.location}/{superseded}")
            self._own_writes.remove(superseded)
