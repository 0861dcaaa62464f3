"""CSV I/O: lossless export, and loading by column position or header name."""

import re
import uuid
from collections import defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starmill.functions.logic import quoted
from starmill.functions.money import normalize_decimal_separator
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import materialize

# Whitespace is preserved, and quotes inside a quoted cell are escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to NUL, which makes the parser drop a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted cells may span lines; a record or header that doesn't match the schema fails the read.
_STRICT_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# Spark pads part numbers to five digits, so file names sort in partition order only up to this limit.
_MAX_ORDERED_FILES = 100_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Append CSV files with headers to ``path``. Nulls are written as empty cells and empty strings as ``""``."""
    rows.write.mode("append").options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def write_sorted_csv(rows: DataFrame, path: str, order: list[Column]) -> None:
    """Write CSV files that are globally sorted by ``order`` when read in file name order.

    The source partition ID breaks ties, so rows with a skewed sort key are spread across several files.
    """
    order = [*order, col("_source")]
    rows = rows.withColumn("_source", spark_partition_id())
    if (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        sorted_df = rows.repartitionByRange(
            _MAX_ORDERED_FILES, *order
        ).sortWithinPartitions(*order)
    else:
        sorted_df = rows.orderBy(*order)
    write_csv(sorted_df.drop("_source"), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly."""
    # The parser reports an unquoted empty cell as the null marker. Using a marker that never occurs in the
    # data makes such cells null, while quoted empty cells remain empty strings.
    return spark.read.options(
        **_STRICT_READ_OPTIONS, lineSep="\n", nullValue=uuid.uuid4().hex
    ).csv(path, schema)


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType, row_number_column: str
) -> DataFrame:
    """Read a CSV export and add 1-based row numbers, ordered by file name and then by line.

    Each file is read sequentially by a single task, so a row's number is its ID within the task plus
    a per-file offset. Only one summary row per file is collected to the driver; the data isn't shuffled.
    """
    position_columns = {
        "_file": col("_metadata.file_name"),
        "_line": monotonically_increasing_id(),
    }
    # File-to-task assignment depends on the current cluster size, so materialize to keep the IDs stable.
    lines = materialize(read_csv(spark, path, schema).withColumns(position_columns))
    file_stats = lines.groupBy("_file").agg(F.min("_line"), count("*")).collect()
    offsets, next_row_number = [], 1
    for file, first_line_id, line_count in sorted(file_stats):
        offsets.append((file, next_row_number - first_line_id))
        next_row_number += line_count
    return lines.join(
        broadcast(create_literal_df(spark, offsets, "_file string, _shift long")),
        "_file",
    ).select(
        (col("_line") + col("_shift")).alias(row_number_column),
        *map(quoted, schema.names),
    )


def load_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = False
) -> DataFrame:
    """Load the ``schema`` columns using each file's header, ignoring case and order. Empty strings become null.

    A column is null for files that lack it, and omitted if no file has it, so schema validation can still report it as
    missing. A cell that can't be cast to its type fails the load. Large files are split across tasks unless
    ``multi_line`` is set to allow quoted cells to span lines.
    """
    file_groups = _group_files_by_header(spark, path)
    if not file_groups:
        return create_literal_df(spark, [], schema.toDDL())
    group_dfs = [
        load_csv_with_shared_header(spark, files, schema, multi_line=multi_line)
        for files in file_groups
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs
    )
    return combined_df.select(
        *[quoted(name) for name in schema.names if name in combined_df.columns]
    )


def load_csv_with_shared_header(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Load files known to share a header. Like ``load_csv_by_header``, but skips the header discovery scan."""
    raw_df = spark.read.options(**_STRICT_READ_OPTIONS | {"multiLine": multi_line}).csv(
        paths
    )
    source_columns = {
        name.strip(" ").lower(): name for name in reversed(raw_df.columns)
    }
    return raw_df.select(
        *[
            _cast_or_fail(col(quoted(source_columns[field.name])), field)
            for field in schema
            if field.name in source_columns
        ]
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line under ``path`` as ``line_text``, with its ``file``, split offset (``block``) and ID (``place``).

    IDs are consecutive within a split, but are not stable across reads.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files under ``path`` by their first non-blank line. Collects one row per file to the driver."""
    lines = read_text_lines(spark, path).filter(
        (col("block") == 0) & (trim("line_text") != "")
    )
    files_by_header = defaultdict(list)
    for uri, header in sorted(
        lines.groupBy("file").agg(min_by("line_text", "place")).collect()
    ):
        # Spark readers treat paths as glob patterns, so escape special characters.
        files_by_header[header].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)))
    return list(files_by_header.values())


def _cast_or_fail(cell: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return cell.alias(field.name)
    value = (
        normalize_decimal_separator(cell) if field.dataType == DoubleType() else cell
    ).try_cast(field.dataType)
    cast_error = raise_error(concat(lit(f"Unreadable {field.name}: "), cell))
    return when(cell.isNotNull(), coalesce(value, cast_error)).alias(field.name)
