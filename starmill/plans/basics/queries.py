"""Single-step queries: sources and sinks, projections and filters, joins, aggregates, expressions and checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dayofmonth,
    lit,
    month,
    spark_partition_id,
)

from starmill.functions import clock, money
from starmill.functions.logic import all_not_null
from starmill.operators.dimensions import members, with_surrogate_key
from starmill.operators.joins import lookup
from starmill.operators.profiling import compare_schemas, null_rates
from starmill.operators.shaping import (
    align_to_schema,
    union_tables,
    union_with_source_label,
    with_constants,
)
from starmill.operators.sql_slots import select
from starmill.plans import inputs
from starmill.plans.deliveries.daily_tables import BUSIEST_DAY
from starmill.plans.feeds import load, prepare
from starmill.plans.layout import (
    BRONZE_TABLES,
    CHARGES,
    PICKUP,
    RAW_GREEN,
    REQUIRED_COLUMNS,
)
from starmill.plans.refresh import suites
from starmill.plans.star import dimensions
from starmill.plans.trips import (
    CENT_SCALE,
    ROUTE,
    WHOLE_UNIT_SCALE,
    bronze_rows,
    trip_count_and_revenue_aggs,
)
from starmill.plans.vocabulary import AIRPORT_ZONES, PAYMENT_NAME, ZONE_LABELS
from starmill.quality import checks
from starmill.quality.gate import run_gate
from starmill.sources.delimited import read_csv, write_csv
from starmill.sources.parquet import create_literal_df
from starmill.sources.warehouse import Warehouse

BUSY_DAYS = """
WITH days AS (SELECT date, count(*) AS row_count FROM {{ feed }} WHERE date IS NOT NULL GROUP BY date)
SELECT date, row_count
FROM (SELECT *, avg(row_count) OVER (PARTITION BY trunc(date, 'month')) AS monthly_mean FROM days)
WHERE row_count > monthly_mean
"""

CODE_CHECKS = (
    checks.invalid_percent("payment_type", range(7), "=", 0, "Payment code is listed"),
    checks.invalid_percent("store_and_fwd_flag", ["Y", "N"], "=", 0, "Flag is Y or N"),
    checks.invalid_percent("taxi", ["YELLOW", "GREEN"], "=", 0, "Colour is known"),
)


# Sources and sinks


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yellow file with its declared schema."""
    return inputs.raw_yellow(spark, data_dir)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green feed to a table, then read it by its catalog name, as any other client would."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("bronze_green", _read_bronze_green(spark, data_dir))
    return spark.table(f"{warehouse.namespace}.bronze_green")


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green feed to a table, then fully overwrite it with the yellow feed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("feed", _read_bronze_green(spark, data_dir))
    return warehouse.replace("feed", _read_bronze_yellow(spark, data_dir))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw green file as CSV with a header, and read the export back unchanged."""
    export = (
        Warehouse.scratch(spark)
        .folder("export")
        .publish(partial(write_csv, inputs.raw_green(spark, data_dir)))
    )
    return read_csv(spark, export.path, RAW_GREEN)


def load_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared green feed as CSV and load it into a bronze table, matching columns by header name."""
    warehouse = Warehouse.scratch(spark)
    export = prepare.export_feed(
        align_schema(spark, data_dir), warehouse.folder("export")
    )
    return load.load_export(export, warehouse, "bronze_green")


def create_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace, store both feeds in it, and count the rows of each table that the catalog lists."""
    warehouse = Warehouse.scratch(spark)
    for name, feed in inputs.bronze(spark, data_dir).items():
        warehouse.replace(name, feed)
    table_names = [
        table.name for table in spark.catalog.listTables(warehouse.namespace)
    ]
    row_counts = {
        name: warehouse.read(name).agg(count("*").alias("row_count"))
        for name in table_names
    }
    return union_with_source_label(row_counts, label="table_name")


# Projections and filters


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the yellow feed's vendor and zone columns under their silver names; the scan prunes all others."""
    return (
        _read_bronze_yellow(spark, data_dir)
        .select("vendorid", "pulocationid", "dolocationid")
        .toDF("vendor_id", *ROUTE)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw green file's two timestamp columns to match the yellow schema."""
    return inputs.raw_green(spark, data_dir).withColumnsRenamed(
        prepare.GREEN_TIMESTAMP_RENAMES
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add constant columns to the raw green records: the taxi colour and an airport fee of 0."""
    return with_constants(
        inputs.raw_green(spark, data_dir), airport_fee=0.0, taxi="GREEN"
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the raw green records to the yellow feed's schema and column order."""
    return prepare.prepare_green_feed(inputs.raw_green(spark, data_dir))


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yellow records with a pickup time at or after the cutoff."""
    return prepare.filter_since_cutoff(inputs.raw_yellow(spark, data_dir))


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the yellow feed to 18 January 2024."""
    return _read_bronze_yellow(spark, data_dir).filter(col("date") == BUSIEST_DAY)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the yellow feed to rows with a non-null passenger count."""
    return _read_bronze_yellow(spark, data_dir).filter(
        all_not_null(["passenger_count"])
    )


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both feeds in which all 20 required columns are non-null."""
    return union_all(spark, data_dir).filter(all_not_null(REQUIRED_COLUMNS))


def predicate_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the yellow feed to Brooklyn pickups (zones 101 to 200 inclusive)."""
    return _read_bronze_yellow(spark, data_dir).filter(
        col("pulocationid").between(101, 200)
    )


def predicate_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the yellow feed to airport pickups."""
    return _read_bronze_yellow(spark, data_dir).filter(
        col("pulocationid").isin(*AIRPORT_ZONES)
    )


def cte_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a CTE and a subquery to find the yellow feed's days with a row count above their month's daily mean."""
    return select(spark, BUSY_DAYS, {"feed": _read_bronze_yellow(spark, data_dir)})


# Joins


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dimension key for each bronze row's passenger count; a null count gets a null key."""
    feeds = inputs.bronze(spark, data_dir)
    (dim_passenger_count,) = _build_scratch_dimensions(
        spark, feeds, dimensions.DIM_PASSENGER_COUNT
    )
    join_keys = {"passenger_count": "passenger_count"}
    lookup_cols = {"passenger_count_id": "passenger_count_id"}
    return lookup(
        bronze_rows(feeds), dim_passenger_count, join_keys, lookup_cols, "left"
    ).select("dataset", PICKUP, *join_keys, *lookup_cols)


def join_role_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each bronze row's pickup and dropoff boroughs in the role-playing location dimension."""
    feeds = inputs.bronze(spark, data_dir)
    (dim_location,) = _build_scratch_dimensions(spark, feeds, dimensions.DIM_LOCATION)
    df = lookup(
        bronze_rows(feeds),
        dim_location,
        {"pulocationid": "locationid"},
        {"pickup_borough": "borough"},
        "left",
    )
    df = lookup(
        df,
        dim_location,
        {"dolocationid": "locationid"},
        {"dropoff_borough": "borough"},
        "left",
    )
    return df.select(
        "pulocationid", "pickup_borough", "dolocationid", "dropoff_borough"
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by weekday and payment name, using inner joins to two dimensions."""
    feeds = inputs.bronze(spark, data_dir)
    dim_date, dim_payment = _build_scratch_dimensions(
        spark, feeds, dimensions.DIM_DATE, dimensions.DIM_PAYMENT_TYPE
    )
    trips = lookup(
        inputs.trips(spark, data_dir),
        dim_date,
        {"full_date": "full_date"},
        {"dayofweek": "dayofweek"},
    )
    trips = lookup(
        trips, dim_payment, {"payment_type": "payment_type"}, {"payment_name": "name"}
    )
    return trips.groupBy("dayofweek", "payment_name").agg(
        *trip_count_and_revenue_aggs()
    )


# Aggregates, ordering and unions


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the raw yellow store-and-forward flag, including null."""
    return members(
        [inputs.raw_yellow(spark, data_dir)],
        ["store_and_fwd_flag"],
        "flag",
        keep_null=True,
    )


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pickup timestamp of each bronze feed."""
    last_pickup = F.max(PICKUP).alias("last_pickup")
    return union_with_source_label(
        {
            name: feed.agg(last_pickup)
            for name, feed in inputs.bronze(spark, data_dir).items()
        }
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw and bronze feeds."""
    tables = inputs.read_tables(
        spark, data_dir, "raw_yellow", "raw_green", *BRONZE_TABLES.values()
    )
    return union_with_source_label(
        {
            name: table.agg(
                count("*").alias("row_count"),
                lit(len(table.columns)).alias("column_count"),
            )
            for name, table in tables.items()
        }
    )


def schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column types and null rates of the raw yellow (left) and green (right) files."""
    yellow, green = inputs.read_tables(
        spark, data_dir, "raw_yellow", "raw_green"
    ).values()
    comparison = compare_schemas({"left_type": yellow, "right_type": green})
    for side, table in {"left": yellow, "right": green}.items():
        rates = null_rates(table, [], [name.lower() for name in table.columns])
        comparison = lookup(
            comparison,
            rates,
            {"column_name": "column_name"},
            {f"{side}_nulls": "missing_percent"},
            "left",
        )
    return comparison


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to both feeds' distinct pickup times, a dimension nearly as large as the feeds."""
    pickup_times = members(
        inputs.bronze(spark, data_dir).values(), [PICKUP], "pickup_datetime"
    )
    return with_surrogate_key(pickup_times, "pickup_time_id")


def last_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 3,000 rows per day from the bronze yellow feed."""
    return prepare.latest_per_day(_read_bronze_yellow(spark, data_dir))


def last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300,000 rows across both bronze feeds."""
    return prepare.get_latest_trips(union_all(spark, data_dir))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the raw yellow records by ascending pickup time, nulls last."""
    return inputs.raw_yellow(spark, data_dir).orderBy(
        asc_nulls_last(PICKUP), spark_partition_id()
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both bronze feeds, keeping duplicates."""
    yellow, green = inputs.bronze(spark, data_dir).values()
    return union_tables([yellow, align_to_schema(green, yellow.columns)])


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rate codes across both feeds."""
    return members(
        inputs.bronze(spark, data_dir).values(), ["ratecodeid"], "ratecodeid"
    )


def union_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct zones across the pickup and dropoff columns of both feeds."""
    return members(
        inputs.bronze(spark, data_dir).values(),
        ["pulocationid", "dolocationid"],
        "locationid",
    )


# Expressions


def replace_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace decimal commas with decimal points in each yellow fare string."""
    fare = col("fare_amount")
    return _read_bronze_yellow(spark, data_dir).select(
        fare, money.normalize_decimal_separator(fare).alias("pointed")
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each yellow fare string at cent and whole-unit scale; unparseable values become null."""
    fare = col("fare_amount")
    return _read_bronze_yellow(spark, data_dir).select(
        fare,
        money.parse_money(fare, CENT_SCALE).alias("cents"),
        money.parse_money(fare, WHOLE_UNIT_SCALE).alias("whole"),
    )


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight charges and their sum for every complete trip."""
    return inputs.trips(spark, data_dir).select(*CHARGES, "total_amount")


def to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw yellow pickup timestamp with its calendar date."""
    return inputs.raw_yellow(spark, data_dir).select(
        PICKUP, clock.to_calendar_date(col(PICKUP)).alias("date")
    )


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yellow row's date with its month (1-12)."""
    return _read_bronze_yellow(spark, data_dir).select(
        "date", month("date").alias("month")
    )


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yellow row's date with its day of the month."""
    return _read_bronze_yellow(spark, data_dir).select(
        "date", dayofmonth("date").alias("day")
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yellow row's date with its English weekday name."""
    return _read_bronze_yellow(spark, data_dir).select(
        "date", clock.weekday_name(col("date")).alias("dayofweek")
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each yellow row's payment code to its name; unknown and null codes get the default."""
    code = col("payment_type")
    return _read_bronze_yellow(spark, data_dir).select(
        code, PAYMENT_NAME.of(code).alias("name")
    )


def label_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each yellow row's pickup zone to its four labels, using the first matching range for each."""
    zone = col("pulocationid")
    return _read_bronze_yellow(spark, data_dir).select(
        zone, *[rules.of(zone).alias(name) for name, rules in ZONE_LABELS.items()]
    )


# Data quality checks


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of missing required columns and the row count for each raw and bronze feed."""
    tables = inputs.read_tables(
        spark, data_dir, "raw_yellow", "raw_green", *BRONZE_TABLES.values()
    )
    suite = checks.build_suite_for_datasets(
        tables, [checks.required_columns(REQUIRED_COLUMNS)]
    )
    return checks.run_suite(suite, tables, facts=lambda _: {"row_count": count("*")})


def check_missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the yellow feed's null rate is below 10% for passenger count and zero for taxi colour."""
    null_checks = [
        checks.missing_percent("passenger_count", "<", 10),
        checks.missing_percent("taxi", "=", 0),
    ]
    return checks.run_suite(
        {"bronze_yellow": null_checks}, inputs.bronze(spark, data_dir)
    )


def check_invalid_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the percentages of yellow rows with an invalid payment code, flag or taxi colour."""
    return checks.run_suite(
        {"bronze_yellow": CODE_CHECKS}, inputs.bronze(spark, data_dir)
    )


def check_each_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same code checks to both feeds, evaluating each separately."""
    feeds = inputs.bronze(spark, data_dir)
    return checks.run_suite(checks.build_suite_for_datasets(feeds, CODE_CHECKS), feeds)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze suite and the code checks together, in one pass over each feed."""
    feeds = inputs.bronze(spark, data_dir)
    return checks.run_suite(
        checks.merge_suites(
            suites.BRONZE_SUITE, checks.build_suite_for_datasets(feeds, CODE_CHECKS)
        ),
        feeds,
    )


def check_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the code check results of both feeds into one overall result."""
    return checks.verdict(check_each_dataset(spark, data_dir), "check_codes")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension only if the bronze checks pass, and report whether it was written or skipped."""
    warehouse = Warehouse.scratch(spark)
    feeds = inputs.bronze(spark, data_dir)
    status, row_count = "skipped", None
    if run_gate(suites.BRONZE_SCAN, suites.BRONZE_SUITE, feeds, warehouse).passed:
        dim_date = warehouse.replace(
            dimensions.DIM_DATE, dimensions.date_dimension(feeds)
        )
        status, row_count = "written", dim_date.count()
    result_row = (dimensions.DIM_DATE, status, row_count)
    return create_literal_df(
        spark, [result_row], "table_name string, status string, row_count long"
    )


def _read_bronze_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(inputs.table_path(data_dir, BRONZE_TABLES["yellow"]))


def _read_bronze_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(inputs.table_path(data_dir, BRONZE_TABLES["green"]))


def _build_scratch_dimensions(
    spark: SparkSession, feeds: dict[str, DataFrame], *names: str
) -> list[DataFrame]:
    return list(
        dimensions.store_dimensions(feeds, Warehouse.scratch(spark), names).values()
    )
