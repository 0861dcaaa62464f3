"""Read input tables from a data directory, where each is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import layout
from starmill.plans.trips import complete_trips
from starmill.session import run_in_parallel
from starmill.sources.parquet import read_parquet_with_schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, inferring each schema from its Parquet files."""
    return run_in_parallel(
        spark, lambda name: spark.read.parquet(table_path(data_dir, name)), names
    )


def raw_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yellow taxi records."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, "raw_yellow"), layout.RAW_YELLOW
    )


def raw_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw green taxi records."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, "raw_green"), layout.RAW_GREEN
    )


def bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both bronze tables, keyed by name. No schema is enforced because the stored schemas are validated later."""
    return read_tables(spark, data_dir, *layout.BRONZE_TABLES.values())


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete trips from both bronze tables, with monetary amounts at cent precision."""
    return complete_trips(bronze(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows delivered by the loader's syncs, including retries and deletions."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, "synced_trips"), layout.DELIVERY
    )


def sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the exported spreadsheets."""
    return spark.read.parquet(table_path(data_dir, "sheet_lines"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-defined data quality rules, one per row."""
    return spark.read.parquet(table_path(data_dir, "quality_rules"))
