"""User-defined SQL transforms: a single SELECT over tables bound to named placeholders."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.warehouse import Warehouse

_PLACEHOLDER_OR_BRACE = re.compile(r"\{\{\s*([A-Za-z_]\w*)\s*}}|[{}]")


class UnboundPlaceholderError(LookupError):
    """Raised when a statement references a placeholder with no table bound to it."""


def select(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Plan a Spark SQL query, binding each ``{{ name }}`` placeholder to the table of that name."""
    placeholders = {name for name in _PLACEHOLDER_OR_BRACE.findall(statement) if name}
    if unbound := sorted(placeholders - set(tables)):
        raise UnboundPlaceholderError(f"No table is bound to {', '.join(unbound)}")
    query = statement.strip().removesuffix(";")
    if placeholders:
        # Spark treats single braces as format fields, so escape literal braces by doubling them.
        query = _PLACEHOLDER_OR_BRACE.sub(
            lambda match: f"{{slot_{match[1]}}}" if match[1] else match[0] * 2, query
        )
    # Wrapping in a subquery makes DDL and DML a syntax error, so a table can't be dropped or modified by accident.
    return spark.sql(
        f"SELECT * FROM (\n{query}\n)",
        **{f"slot_{name}": tables[name] for name in placeholders},
    )


def run_transform(
    statement: str,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    output_table: str,
) -> DataFrame:
    """Overwrite ``output_table`` with the statement's result and read it back."""
    return warehouse.replace(output_table, select(warehouse.spark, statement, tables))
