"""Tests for preparing, exporting and loading feeds."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starmill.operators.shaping import MissingColumnsError
from starmill.plans.feeds import load, overview, prepare
from starmill.plans.layout import BRONZE, FEED, PICKUP, RAW_GREEN, RAW_YELLOW
from starmill.plans.trips import complete_trips
from starmill.sources.delimited import read_csv
from tests.builders import make_bronze_trip, format_csv_line, make_df, make_raw_trip
from tests.comparison import assert_same_rows


def test_cutoff_applies_to_yellow_only_and_has_no_upper_bound(spark):
    pickups = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
    ]
    records = [make_raw_trip(**{PICKUP: pickup}) for pickup in pickups]
    yellow_df = prepare.prepare_yellow_feed(make_df(spark, records, RAW_YELLOW)).select(
        "date", "taxi", "airport_fee"
    )
    green_df = prepare.prepare_green_feed(make_df(spark, records, RAW_GREEN)).select(
        "date", "taxi", "airport_fee"
    )
    assert_same_rows(
        yellow_df, [(pickup.date(), "YELLOW", 1.75) for pickup in pickups[1:]]
    )
    assert_same_rows(green_df, [(pickup.date(), "GREEN", 0) for pickup in pickups])


def test_prepare_raises_on_missing_required_column(spark):
    with pytest.raises(MissingColumnsError, match="mta_tax"):
        prepare.prepare_green_feed(
            make_df(spark, [make_raw_trip()], RAW_GREEN).drop("mta_tax")
        )


def test_export_overwrites_previous_export(spark, warehouse):
    target = warehouse.folder("export")
    for trip_count in (3, 1):
        feed_df = prepare.prepare_green_feed(
            make_df(spark, [make_raw_trip(fare_amount=1e7)] * trip_count, RAW_GREEN)
        )
        prepare.export_feed(feed_df, target)
    assert_same_rows(read_csv(spark, target.current().path, FEED), feed_df)
    (csv_path,) = Path(urlparse(target.current().path).path).glob("*.csv")
    header, line = csv_path.read_text().splitlines()
    assert header == ",".join(FEED.names)
    assert ",10000000," in line


def test_prepared_feed_is_accepted_as_bronze_input(spark):
    records = [
        make_raw_trip(fare_amount=12_345_678.5),
        make_raw_trip(extra=float("nan")),
    ]
    trips_df = complete_trips(
        {"yellow": prepare.prepare_yellow_feed(make_df(spark, records, RAW_YELLOW))},
        scale=0,
    )
    assert_same_rows(trips_df.select("fare_amount"), [(12_345_679,)])


def test_stuck_timestamps_are_distinguished_from_minute_precision_timestamps(spark):
    def make_trips(vendor_id, trips_per_minute):
        pickups = [
            datetime(2024, 1, 5, 9, minute)
            for minute, count in enumerate(trips_per_minute)
            for _ in range(count)
        ]
        return [
            make_raw_trip(**{PICKUP: pickup}, vendorid=vendor_id) for pickup in pickups
        ]

    feed_df = prepare.prepare_yellow_feed(
        make_df(
            spark, make_trips(1, [1, 30, 2]) + make_trips(3, [25, 30, 28]), RAW_YELLOW
        )
    )
    assert_same_rows(
        overview.find_stuck_timestamps(feed_df),
        [("YELLOW", 1, datetime(2024, 1, 5, 9, 1), 30, 1.5)],
    )


def test_every_sheet_line_is_loaded_or_quarantined_with_reason(spark, warehouse):
    header = format_csv_line(BRONZE.names)
    valid_line = format_csv_line(make_bronze_trip().values())
    # These lines are intentionally malformed for this test.
    unparseable_line = format_csv_line(
        make_bronze_trip(vendorid="two", date="2024-02-30").values()
    )
    rejected = [
        (1, 3, "yellow", valid_line + ",", "cell count differs from the header"),
        (1, 4, "yellow", valid_line + '"', "line is malformed"),
        (1, 5, "yellow", unparseable_line, "unreadable date,vendorid"),
        (2, 2, "green", valid_line, "header lacks extra"),
        (3, 2, "green", valid_line, "header is malformed"),
        (4, 2, "green", valid_line, "sheet has no header"),
    ]
    headers = [
        (1, 1, "yellow", header),
        (2, 1, "green", header.replace("extra", "x")),
        (3, 1, "green", '"' + header),
    ]
    accepted = [
        (1, 2, "yellow", valid_line),
        (1, 6, "green", valid_line),
        (1, 7, "blue", valid_line),
    ]
    lines = [*headers, *accepted, *(line[:4] for line in rejected)]
    for _ in range(2):
        load.load_sheets(
            make_df(
                spark,
                lines,
                "sheet_id long, line_no long, feed string, line_text string",
            ),
            warehouse,
        )
    assert_same_rows(warehouse.read(load.REJECTED_LINES), rejected)
    for table, line in zip(
        ("bronze_yellow", "bronze_green", load.OTHER_FEEDS), accepted, strict=True
    ):
        assert_same_rows(
            warehouse.read(table), [(*line[:3], *make_bronze_trip().values())]
        )
