"""Load CSV exports into the bronze tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from starmill.functions.logic import all_of
from starmill.operators.shaping import union_tables, union_with_source_label
from starmill.plans.layout import BRONZE, BRONZE_TABLES, REQUIRED_COLUMNS
from starmill.session import run_in_parallel
from starmill.sources.delimited import load_csv_with_shared_header
from starmill.sources.scratch import materialize
from starmill.sources.sheets import parse_headers, parse_lines, read_sheet_files
from starmill.sources.warehouse import Warehouse

# Table for valid lines whose feed has no dedicated bronze table.
OTHER_FEEDS = "bronze_other"
REJECTED_LINES = "quarantine_sheet_lines"
REJECTED_FILE_LINES = "quarantine_file_lines"

_LINEAGE_COLUMNS = ("sheet_id", "line_no", "feed")


def load_export(path: str, warehouse: Warehouse, table: str) -> DataFrame:
    """Overwrite a bronze table from a CSV export written by this library, which may contain multiline fields."""
    return warehouse.replace(
        table,
        load_csv_with_shared_header(warehouse.spark, path, BRONZE, multi_line=True),
    )


def load_files(
    folders: Mapping[str, str], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite each feed's bronze table from the CSV files in its folder, and return the stored tables.

    Each file is validated against its own header, like a sheet, and all-null lines are also rejected. Multiline
    fields are not supported, so an unbalanced quote corrupts only one line. Rejected lines are quarantined in
    ``REJECTED_FILE_LINES`` with the rejection reason.
    """
    lines_df = union_with_source_label(
        {
            feed: read_sheet_files(warehouse.spark, path)
            for feed, path in folders.items()
        },
        label="feed",
    )
    # Parsing is expensive, so materialize the result once for all output tables.
    parsed_df = materialize(
        parse_lines(lines_df, parse_headers(lines_df, BRONZE, REQUIRED_COLUMNS), BRONZE)
    )
    is_blank = all_of(map(isnull, BRONZE.names))
    checked_df = parsed_df.withColumn(
        "reason", coalesce("reason", when(is_blank, "line has no values"))
    )
    valid_df = checked_df.filter(isnull("reason"))
    rejected_df = checked_df.filter(isnotnull("reason"))
    outputs = {
        BRONZE_TABLES[feed]: valid_df.filter(col("feed") == feed).select(*BRONZE.names)
        for feed in folders
    }
    lineage_columns = ("feed", col("sheet_id").alias("file"), "line_no")
    outputs[REJECTED_FILE_LINES] = rejected_df.select(
        *lineage_columns, "line_text", "reason"
    )
    return run_in_parallel(
        warehouse.spark, lambda table: warehouse.replace(table, outputs[table]), outputs
    )


def load_sheets(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bronze tables with valid lines, quarantine invalid lines, and return the loaded rows.

    An entire sheet is rejected if its header is missing, is malformed or lacks a required column.
    """
    is_valid, feed = isnull("reason"), col("feed")
    parsed_df = parse_lines(
        lines_df, parse_headers(lines_df, BRONZE, REQUIRED_COLUMNS), BRONZE
    )
    # Parsing is expensive, so materialize the result once for all output tables.
    checked_df = materialize(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    valid_df = checked_df.filter(is_valid).select(*_LINEAGE_COLUMNS, *BRONZE.names)
    bronze = {
        table: valid_df.filter(feed == name) for name, table in BRONZE_TABLES.items()
    }
    bronze[OTHER_FEEDS] = valid_df.filter(~feed.isin(*BRONZE_TABLES))
    outputs = {
        **bronze,
        REJECTED_LINES: checked_df.filter(~is_valid).select(
            *_LINEAGE_COLUMNS, "line_text", "reason"
        ),
    }
    stored_tables = run_in_parallel(
        warehouse.spark, lambda table: warehouse.replace(table, outputs[table]), outputs
    )
    return union_tables(stored_tables[table] for table in bronze)


def audit_sheets(lines_df: DataFrame) -> DataFrame:
    """Return one row per sheet with its schema drift and the number of lines a load would accept and reject."""
    headers_df = parse_headers(lines_df, BRONZE, REQUIRED_COLUMNS)
    counts_df = (
        parse_lines(lines_df, headers_df, BRONZE)
        .groupBy("sheet_id")
        .agg(count("*").alias("data_lines"), count("reason").alias("rejected_lines"))
    )
    sheets_df = counts_df.join(headers_df, "sheet_id", "full").fillna(
        {
            "missing_columns": ",".join(sorted(REQUIRED_COLUMNS)),
            "unknown_columns": 0,
            "data_lines": 0,
            "rejected_lines": 0,
        }
    )
    return sheets_df.select(
        "sheet_id",
        when(col("missing_columns") == "", "loaded")
        .otherwise("rejected")
        .alias("status"),
        "missing_columns",
        "unknown_columns",
        "data_lines",
        (col("data_lines") - col("rejected_lines")).alias("loaded_lines"),
        "rejected_lines",
    )
