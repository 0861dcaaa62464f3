"""Normalize the yellow and green feeds to a common schema and export them as CSV."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from starmill.functions.clock import to_calendar_date, timestamp_ntz_literal
from starmill.operators.latest import get_latest_rows
from starmill.operators.shaping import align_to_schema, union_tables, with_constants
from starmill.plans.layout import DROPOFF, FEED, PICKUP, exclude_names
from starmill.plans.trips import with_money_as_text
from starmill.sources.delimited import write_csv, write_sorted_csv
from starmill.sources.folders import VersionedFolder

# Yellow pickups before this timestamp come from incorrect meter clocks.
CUTOFF = datetime(2024, 1, 1)
# Daily cap on the yellow feed, so that a month of trips fits in a spreadsheet.
TRIPS_PER_DAY = 3_000
# Row limit for the subset that analysts use for ad hoc exploration.
EXPLORATION_TRIPS = 300_000

GREEN_TIMESTAMP_RENAMES = {
    "lpep_pickup_datetime": PICKUP,
    "lpep_dropoff_datetime": DROPOFF,
}


def filter_since_cutoff(raw_df: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Keep rows with a pickup time at or after the cutoff. Rows with a null pickup time are dropped."""
    return raw_df.filter(col(PICKUP) >= timestamp_ntz_literal(cutoff))


def prepare_yellow_feed(raw_df: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return yellow records since the cutoff, with pickup date and taxi colour added. Supports streaming."""
    return _normalize_feed(filter_since_cutoff(raw_df, cutoff), "YELLOW")


def prepare_green_feed(raw_df: DataFrame) -> DataFrame:
    """Align all green records to the yellow schema; green taxis charge no airport fee. Supports streaming."""
    return _normalize_feed(
        with_constants(
            raw_df.withColumnsRenamed(GREEN_TIMESTAMP_RENAMES), airport_fee=0.0
        ),
        "GREEN",
    )


def prepare_combined_feed(
    raw_yellow_df: DataFrame, raw_green_df: DataFrame
) -> DataFrame:
    """Prepare and union both feeds without applying the daily cap."""
    return union_tables(
        [prepare_yellow_feed(raw_yellow_df), prepare_green_feed(raw_green_df)]
    )


def latest_per_day(feed_df: DataFrame, trips: int = TRIPS_PER_DAY) -> DataFrame:
    """Return the latest ``trips`` rows per day. Days under the limit keep all their rows."""
    return get_latest_rows(feed_df, PICKUP, trips, per=["date"])


def get_latest_trips(feed_df: DataFrame, trips: int = EXPLORATION_TRIPS) -> DataFrame:
    """Return the latest ``trips`` rows by pickup time."""
    return get_latest_rows(feed_df, PICKUP, trips)


def export_feed(feed_df: DataFrame, target: VersionedFolder) -> str:
    """Publish the feed as CSV, replacing the current export, and return the output path."""
    return target.publish(partial(write_csv, with_money_as_text(feed_df))).path


def export_in_pickup_order(df: DataFrame, target: VersionedFolder) -> str:
    """Replace the export with CSV files sorted by pickup time and then the remaining columns, nulls last."""
    sort_order = [
        asc_nulls_last(name) for name in (PICKUP, *exclude_names(df.columns, PICKUP))
    ]
    return target.publish(partial(write_sorted_csv, df, order=sort_order)).path


def _normalize_feed(df: DataFrame, colour: str) -> DataFrame:
    aligned_df = align_to_schema(df, exclude_names(FEED.names, "date", "taxi"))
    return aligned_df.withColumns(
        {"date": to_calendar_date(col(PICKUP)), "taxi": lit(colour)}
    )
