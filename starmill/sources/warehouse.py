"""Named Parquet tables in a single Spark catalog namespace."""

import atexit
import re
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmill.functions.logic import quoted
from starmill.sources.folders import Folder, Version, VersionedFolder
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import (
    estimate_size_bytes,
    register_scope_cleanup,
    create_scratch_folder,
)

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
# Table property marking the catalog entries that a warehouse created and can safely replace.
_LAYOUT_PROPERTY = "starmill.layout"
_SMALL_WRITE_BYTES = 4 * 1024 * 1024


class Warehouse:
    """A catalog namespace and its storage location, both created if they don't exist.

    Storage is the source of truth. A table is registered in the catalog as ``namespace.name``
    whenever it is written or read, so a new session finds existing tables even without a metastore.
    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = _checked(namespace)
        # The catalog and the file writers would resolve a relative path differently.
        self.location = Folder(spark, location).path
        self._folders: dict[str, VersionedFolder] = {}
        self._registered: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION :path",
            {"path": self.location},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse, dropped with the enclosing scratch scope or, without one, on exit."""
        warehouse = cls(
            spark,
            f"starmill_{uuid.uuid4().hex[:12]}",
            create_scratch_folder(spark, "warehouse"),
        )

        def drop_database() -> None:
            if spark.sparkContext._jsc is not None:
                spark.sql(f"DROP DATABASE IF EXISTS {warehouse.namespace} CASCADE")

        # An in-memory catalog is discarded with the application, so it needs no exit hook.
        if (
            not register_scope_cleanup(drop_database)
            and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            atexit.register(drop_database)
        return warehouse

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder that stores a table, an export or a job's progress record."""
        if name not in self._folders:
            self._folders[name] = VersionedFolder(
                self.spark, f"{self.location}/{_checked(name)}"
            )
        return self._folders[name]

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.folder(name).current() is not None

    def tag(self, name: str) -> str | None:
        """Return the tag committed with the table's current version, if any."""
        version = self.folder(name).current()
        return version.facts["tag"] if version else None

    def read(self, name: str) -> DataFrame:
        """Read a table by name, preserving the column order it was written with."""
        version = self.folder(name).current()
        if version is None:
            raise LookupError(f"There is no table {self.namespace}.{name}")
        if "columns" not in version.facts:
            raise LookupError(
                f"{self.namespace}.{name} is an export, a model or a bucketed table, not a plain table"
            )
        if self._registered.get(name) != version.path:
            self._register(name, version)
        table = self.spark.table(self._qualified(name))
        if version.facts["partition_by"]:
            return table.select(*map(quoted, version.facts["columns"]))
        return table

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table.

        The previous version stays readable until the new one is complete. ``tag`` is committed atomically
        with the data, which lets a restarted job tell whether this write already happened.
        """
        write = _create_rebalanced_writer(df, partition_by).mode("append").parquet
        self.folder(name).publish(write, **_layout(df, partition_by), tag=tag)
        return self.read(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        writer = (
            _create_rebalanced_writer(df, partition_by)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path_for(name, df, partition_by))
        return self.refresh(name)

    def clear_partition(self, name: str, column: str, value: object) -> DataFrame:
        """Truncate one partition, which the dynamic overwrite in ``replace_partitions`` cannot do."""
        existing_df = self.read(name)
        self.spark.sql(
            f"INSERT OVERWRITE {self._qualified(name)} PARTITION ({quoted(column)} = :value) TABLE {{no_rows}}",
            {"value": str(value)},
            no_rows=create_literal_df(
                self.spark, [], existing_df.drop(column).schema.toDDL()
            ),
        )
        return self.refresh(name)

    def append(
        self, name: str, df: DataFrame, *, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table."""
        _create_rebalanced_writer(df, partition_by).mode("append").parquet(
            self.path_for(name, df, partition_by)
        )
        return self.refresh(name)

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a batch to an unpartitioned table, overwriting any batch with the same ID."""
        df.write.mode("overwrite").parquet(
            f"{self.path_for(name, df)}/batch-{batch_id:d}"
        )
        return self.refresh(name)

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether ``append_batch`` has committed the batch to the table's current version."""
        version = self.folder(name).current()
        return version is not None and Folder(self.spark, version.path).has(
            f"batch-{batch_id:d}/_SUCCESS"
        )

    def path_for(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        """Return the path to write ``df`` to after validating its layout, creating an empty table if needed."""
        layout = _layout(df, partition_by)
        version = self.folder(name).current() or self.folder(name).publish(
            **layout, tag=None
        )
        stored_layout = {key: version.facts[key] for key in layout}
        if stored_layout != layout:
            raise ValueError(
                f"{self.namespace}.{name} is laid out as {stored_layout}, not as {layout}"
            )
        return version.path

    def refresh(self, name: str) -> DataFrame:
        """Refresh a table's metadata to pick up new files and return the table."""
        version = self.folder(name).current()
        if version and self._registered.get(name) == version.path:
            self._find_files(name, version)
        return self.read(name)

    def _register(self, name: str, version: Version) -> None:
        table = self._qualified(name)
        schema = version.facts["schema"]
        partition_by = version.facts["partition_by"]
        storage = (
            f"PARTITIONED BY ({quoted(partition_by)})"
            if partition_by
            else "OPTIONS (recursiveFileLookup true)"
        )
        definition = f"({schema}) USING parquet {storage}"
        sql_args = {
            "path": version.path,
            "layout": sha256(definition.encode()).hexdigest(),
        }
        if self._layout_in_catalog(table) == sql_args["layout"] and not partition_by:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :path", sql_args)
        else:
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            properties = f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)"
            self.spark.sql(
                f"CREATE TABLE {table} {definition} LOCATION :path {properties}",
                sql_args,
            )
        if partition_by:
            self._find_files(name, version)
        self._registered[name] = version.path

    def _layout_in_catalog(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if _LAYOUT_PROPERTY not in properties:
            raise ValueError(
                f"{table} already exists and doesn't belong to a warehouse"
            )
        return properties[_LAYOUT_PROPERTY]

    def _find_files(self, name: str, version: Version) -> None:
        if version.facts["partition_by"]:
            self.spark.catalog.recoverPartitions(self._qualified(name))
        else:
            self.spark.catalog.refreshTable(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"


def _layout(df: DataFrame, partition_by: str | None) -> dict[str, object]:
    return {
        "columns": df.columns,
        "schema": df.schema.toNullable().toDDL(),
        "partition_by": partition_by,
    }


def _create_rebalanced_writer(
    df: DataFrame, partition_by: str | None
) -> DataFrameWriter:
    """Create a writer that produces few files per partition but splits skewed partitions across tasks."""
    if partition_by is None:
        return df.write
    if estimate_size_bytes(df) > _SMALL_WRITE_BYTES:
        return df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    # Rebalancing would coalesce a small table into one task. Opening files is the main cost, so parallelize it.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, partition_by).write.partitionBy(partition_by)


def _checked(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name
