"""Read Parquet input and create small DataFrames from literal values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from starmill.functions.logic import quoted


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet using the column names, order and types in ``schema``.

    Columns stored with a different type, such as a count stored as an integer, are cast. Missing columns
    are omitted rather than filled with nulls, so a step that needs one fails with an error naming it.
    """
    stored_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    present_fields = [field for field in schema if field.name.lower() in stored_types]
    read_schema = StructType(
        [
            StructField(field.name, stored_types[field.name.lower()])
            for field in present_fields
        ]
    )
    casts = {
        field.name: col(quoted(field.name)).cast(field.dataType)
        for field in present_fields
        if field.dataType != read_schema[field.name].dataType
    }
    return spark.read.schema(read_schema).parquet(path).withColumns(casts)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metadata, embedded in the query plan so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
