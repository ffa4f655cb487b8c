"""The set of persisted tables for one document library."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from askframe.operators.chunking import CHUNK_KEY
from askframe.runtime import new_scratch_path
from askframe.sources.tables import Table

# Key columns for each table role.
TABLE_KEYS = {
    "raw_files": ("path",),
    "parsed_documents": ("path",),
    "parse_errors": ("path",),
    "chunks": CHUNK_KEY,
    "split_errors": ("path",),
    "chunked_files": ("path",),
    "index": ("chunk_id",),
    "embedding_errors": ("chunk_id",),
    "answers": ("question_id",),
    "findings": ("path", "field_name"),
    "records": ("path",),
}


@dataclass(frozen=True)
class Workspace:
    """Tables stored at `<location>/<name>`, where the name is the table's role unless overridden in `names`.

    If `database` (or `catalog.database`) is set, each is also registered as the external table `<database>.<name>`. If
    `partitions` > 1, tables are hash-partitioned on their first key column, so only affected partitions are rewritten.
    """

    spark: SparkSession
    location: str
    database: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def __post_init__(self) -> None:
        unknown_roles = set(self.names) - set(TABLE_KEYS)
        if unknown_roles:
            raise ValueError(
                f"unknown table roles {sorted(unknown_roles)}; the roles are {', '.join(TABLE_KEYS)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def publish(self) -> None:
        """Register all persisted tables in the catalog, including those not written in this session."""
        for role in TABLE_KEYS:
            self.table(role).publish()

    def table(self, role: str) -> Table:
        """Return the table for a role in `TABLE_KEYS`, whether or not it exists yet."""
        name = self.names.get(role, role)
        catalog_name = f"{self.database}.{name}" if self.database else None
        partition_expr = (
            f"pmod(xxhash64({TABLE_KEYS[role][0]}), {self.partitions:d})"
            if self.partitions > 1
            else None
        )
        return Table(
            self.spark,
            f"{self.location}/{name}",
            TABLE_KEYS[role],
            catalog_name,
            partition_expr,
        )
