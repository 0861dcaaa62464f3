"""Parse spreadsheet exports stored as a table of lines: ``sheet_id``, ``line_no`` and ``line_text``.

Line 1 of each sheet is its header, which can differ between sheets. Headers are resolved to column
positions once and joined to the lines, so no task has to hold an entire sheet in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starmill.functions.logic import concat_matching_names
from starmill.functions.money import normalize_decimal_separator
from starmill.operators.joins import skew_aware_join
from starmill.sources.delimited import read_text_lines
from starmill.sources.scratch import materialize

HEADER_LINE = 1

# Possessive quantifiers keep both patterns linear-time and avoid stack overflows on long cells.
# A line is well-formed if every quote is part of a cell that is fully enclosed in quotes.
_VALID_LINE_PATTERN = r'\A[^"]*+(?:(?<![^,])(?:"[^"]*+")++(?![^,])[^"]*+)*+\z'
# Captures the next cell of a well-formed line without its enclosing quotes, and consumes the trailing comma.
_NEXT_CELL_PATTERN = r'\G"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'

# Required cell format for each data type. Strings are unconstrained.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_CELL_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:[.,][0-9]++)?",
    "timestamp_ntz": _DATE_PATTERN + _TIME_PATTERN,
    "date": f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?",
}


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as a table of lines, using each file's URI as its ``sheet_id``.

    Large files are split across tasks, so line numbers are offset by the line counts of the preceding splits.
    """
    lines = materialize(read_text_lines(spark, path))
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        HEADER_LINE
        + coalesce(F.sum("lines").over(preceding_window), lit(0))
        - col("first")
    )
    split_stats = lines.groupBy("file", "block").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    return skew_aware_join(
        lines, materialize(split_stats.withColumn("shift", offset)), ["file", "block"]
    ).select(
        col("file").alias("sheet_id"),
        (col("place") + col("shift")).alias("line_no"),
        "line_text",
    )


def parse_headers(
    lines: DataFrame, schema: StructType, required_columns: Sequence[str]
) -> DataFrame:
    """Map each sheet's header to ``schema``, returning one row per sheet that has a header line.

    ``positions`` holds the 1-based position of the first header cell matching each schema column, or 0 if it is
    missing. Matching ignores case and surrounding spaces. A malformed header is treated as having no columns.
    """
    header_names = transform("_cells", lambda cell: lower(trim(cell)))
    headers = _with_cells(lines.filter(col("line_no") == HEADER_LINE)).select(
        "sheet_id",
        isnull("_cells").alias("malformed_header"),
        coalesce(header_names, array()).alias("_names"),
    )
    schema_names = lit(schema.names)
    return materialize(
        headers.select(
            "sheet_id",
            "malformed_header",
            size("_names").alias("width"),
            transform(
                schema_names, lambda name: array_position("_names", name).cast("int")
            ).alias("positions"),
            array_join(
                array_except(lit(sorted(required_columns)), "_names"), ","
            ).alias("missing_columns"),
            size(array_except(array_remove("_names", ""), schema_names)).alias(
                "unknown_columns"
            ),
        )
    )


def parse_lines(lines: DataFrame, headers: DataFrame, schema: StructType) -> DataFrame:
    """Parse every non-header line into the typed columns of ``schema``, plus a ``reason`` column.

    ``reason`` explains why the line was rejected, and is null for valid lines.
    """
    cells = {
        name: get("_cells", get("positions", index) - 1)
        for index, name in enumerate(schema.names)
    }
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    parsed_columns = {
        **{
            field.name: _try_cast_cell(col(f"_{field.name}"), field)
            for field in non_string_fields
        },
        # The higher-order function keeps this step out of whole-stage codegen, which would generate one
        # method for all columns that is too large to JIT-compile and runs three times slower.
        "_texts": transform(
            array(*[cells[name] for name in string_columns]), _unescape_cell
        ),
    }
    cast_failures = {
        field.name: (col(f"_{field.name}") != "") & isnull(field.name)
        for field in non_string_fields
    }
    rejection_reason = (
        when(isnull("width"), "sheet has no header")
        .when(col("malformed_header"), "header is malformed")
        .when(
            col("missing_columns") != "",
            concat(lit("header lacks "), "missing_columns"),
        )
        .when(isnull("_cells"), "line is malformed")
        .when(size("_cells") != col("width"), "cell count differs from the header")
        .when(col("_broken") != "", concat(lit("unreadable "), "_broken"))
    )
    data_lines = _repartition_if_small(lines.filter(col("line_no") != HEADER_LINE))
    return (
        _with_cells(skew_aware_join(data_lines, headers, ["sheet_id"], "left"))
        .withColumns(
            {f"_{field.name}": cells[field.name] for field in non_string_fields}
        )
        .withColumns(parsed_columns)
        .withColumns(
            {name: get("_texts", index) for index, name in enumerate(string_columns)}
        )
        .withColumn("_broken", concat_matching_names(cast_failures))
        .select(*lines.columns, *schema.names, rejection_reason.alias("reason"))
    )


def _repartition_if_small(lines: DataFrame) -> DataFrame:
    """Repartition only inputs with few partitions: lines compress so well that small files can take minutes to parse."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, "sheet_id", "line_no")
        if 2 * lines.rdd.getNumPartitions() <= parallelism
        else lines
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add each line's cells, with inner quotes still doubled; null if the line is malformed."""
    cells = regexp_extract_all(
        concat("line_text", lit(",")), lit(_NEXT_CELL_PATTERN), 1
    )
    return lines.withColumn(
        "_cells", when(col("line_text").rlike(_VALID_LINE_PATTERN), cells)
    )


def _unescape_cell(cell: Column) -> Column:
    return when(cell != "", replace(cell, lit('""'), lit('"')))


def _try_cast_cell(cell: Column, field: StructField) -> Column:
    """Cast a cell to the field's type; null if it is empty, malformed, out of range or an invalid date."""
    type_name = field.dataType.simpleString()
    value = (
        normalize_decimal_separator(cell) if type_name == "double" else cell
    ).try_cast(type_name)
    return when(cell.rlike(rf"\A{_CELL_PATTERNS[type_name]}\z"), value)
