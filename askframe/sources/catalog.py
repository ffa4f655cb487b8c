"""Register Parquet directories in the session catalog as standard external tables that any job can read."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askframe.sources.storage import Storage, escape_glob

# Partition column name for partitioned tables.
PARTITION_COLUMN = "_part"


class ExternalTable:
    """A catalog table with its Parquet files directly under `location`, so other tools can also read it by path.

    It only deletes files it wrote itself, and rejects a location that contains any others. Unlike a versioned
    `Table`, overwrites are not atomic: a concurrent reader may briefly see partial data.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self._storage = Storage(spark, self.location)
        self._own_files: list[str] = []
        self._schema: StructType | None = None

    def require_replaceable(self) -> None:
        """Raise `FileExistsError` if the location contains files that this instance did not write."""
        if set(self._storage.names(self.location)) - set(self._own_files):
            raise FileExistsError(
                f"{self.location} holds files of another run; clear it or choose a new location"
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Stage the new data in full, create the table or overwrite its data and schema, and read it back."""
        self.require_replaceable()
        staging_dir = f"{self.location}-draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir, mode="errorifexists")
        for file_name in self._own_files:
            self._storage.remove(f"{self.location}/{file_name}")
        self._own_files, self._schema = (
            self._storage.move_data_files(staging_dir, self.location),
            df.schema,
        )
        self._storage.remove(staging_dir)
        self.publish()
        return self.read()

    def publish(self) -> None:
        """Register the written data, if any, in the catalog. Called automatically on every write."""
        if self._schema is not None:
            register_table(
                self.spark,
                self.name,
                self._schema,
                self._storage.qualified(self.location),
            )

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(_quote_table_name(self.name))

    def read_folder(self) -> DataFrame:
        """Recursively read all data files under the location, bypassing the catalog."""
        return self.spark.read.parquet(
            escape_glob(self.location), recursiveFileLookup=True
        )


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_paths: Mapping[int, str] | None = None,
) -> None:
    """Create an external table or update its locations. `partition_paths` maps each partition ID to its directory.

    An existing managed table with the same name is rejected, because dropping it would delete its data files.
    """
    table = _quote_table_name(name)
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if spark.catalog.tableExists(table):
        table_type = spark.catalog.getTable(table).tableType
        if table_type != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a {table_type.lower()} table or view; choose another name"
            )
        if partition_paths is None and spark.table(table).dtypes == expected_dtypes:
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_string_literal(location)}"
            )
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")

    partition_clause = (
        "" if partition_paths is None else f"PARTITIONED BY ({PARTITION_COLUMN} BIGINT)"
    )
    schema_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {table} ({schema_ddl}) USING parquet {partition_clause} LOCATION {_quote_string_literal(location)}"
    )
    if partition_paths:
        partition_specs = " ".join(
            f"PARTITION ({PARTITION_COLUMN} = {partition_id}) LOCATION {_quote_string_literal(path)}"
            for partition_id, path in partition_paths.items()
        )
        spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")


def _quote_table_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
