"""Builders for small test tables. All data is synthetic, including the corrupted text."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.plans.layout import (
    BRONZE,
    DELIVERY,
    DROPOFF,
    MONEY_COLUMNS,
    PICKUP,
    RAW_GREEN,
    RAW_YELLOW,
)

_SCHEMAS = {
    "raw_yellow": to_arrow_schema(RAW_YELLOW),
    "raw_green": to_arrow_schema(RAW_GREEN),
    "bronze_yellow": to_arrow_schema(BRONZE),
    "bronze_green": to_arrow_schema(BRONZE),
    "synced_trips": to_arrow_schema(DELIVERY),
    "sheet_lines": pa.schema(
        {
            "sheet_id": pa.int64(),
            "line_no": pa.int64(),
            "feed": pa.string(),
            "line_text": pa.string(),
        }
    ),
    "quality_rules": pa.schema(
        {
            "rule_id": pa.int64(),
            "suite": pa.string(),
            "dataset": pa.string(),
            "metric": pa.string(),
            "column_name": pa.string(),
            "comparison": pa.string(),
            "threshold": pa.float64(),
            "value_list": pa.list_(pa.string()),
            "check_name": pa.string(),
        }
    ),
}

EDGE_CASE_TEXT = [
    *("", " ", "n", "N ", "Ｎ", "é", "e\u0301", "\U0001f695", "\uffee"),
    *('a,"b"', "a\nb", "a\r\nb", "\\", "#", "null"),
]
EDGE_CASE_MONEY = [
    *(
        "",
        " ",
        "-",
        ",",
        "#N/A",
        "NaN",
        "1.234,50",
        "12,5 $",
        "１２,５",
        "1e3",
        "\t1",
        "1\n",
        "1 000",
        "--1",
        "x" * 3000,
    ),
    *(
        " 2,5 ",
        "+,5",
        "7.",
        "-0",
        "2,495",
        "-2,495",
        "0,495",
        "0,4" + "9" * 50,
        "0" * 40 + "7,5",
    ),
    *("999999999999,999", "1000000000000", "-999999999999"),
]
_EDGE_CASE_VALUES = {
    pa.int32(): [-1, 0, 300, 301, 999, 2**31 - 1, -(2**31)],
    pa.int64(): [-1, 7, 2**40, -(2**62)],
    pa.float64(): [
        nan,
        inf,
        -inf,
        -0.0,
        0.0,
        0.5,
        -2.5,
        1e-7,
        12_345_678.5,
        1e12,
        100.0,
        100.5,
    ],
    pa.string(): EDGE_CASE_TEXT,
    pa.date32(): [
        date(1900, 1, 1),
        date(1969, 12, 31),
        date(2011, 12, 30),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ],
    pa.timestamp("us"): [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 1, 1),
        # New York DST transitions: the first local time does not exist, and the second is ambiguous.
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(9000, 6, 1, 12),
    ],
}


def make_bronze_trip(**overrides: object) -> dict:
    """Build a complete yellow trip whose default charges sum to 21.04, or to 22 in whole units."""
    pickup = overrides.get(PICKUP) or datetime(2024, 1, 7, 8, 15)
    return {
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup + timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 42,
        "dolocationid": 137,
        "payment_type": 1,
        "fare_amount": "12,50",
        "extra": "1",
        "mta_tax": "0,5",
        "tip_amount": "2,49",
        "tolls_amount": "0",
        "improvement_surcharge": "0,3",
        "total_amount": "999",
        "congestion_surcharge": "2,5",
        "airport_fee": "1,75",
        "date": pickup.date(),
        "taxi": "YELLOW",
        **overrides,
    }


def make_raw_trip(**overrides: object) -> dict:
    """Build the default trip as a raw meter record, with both the yellow and the green column names."""
    return (
        _to_raw_trip(
            make_bronze_trip(
                **{
                    name: overrides[name]
                    for name in (PICKUP, DROPOFF)
                    if name in overrides
                }
            )
        )
        | overrides
    )


def make_delivery(record_id: int, day: int, **overrides: object) -> dict:
    """Build a delivery record synced on the given day of April 2024."""
    envelope = {
        "record_id": record_id,
        "synced_at": datetime(2024, 4, day),
        "feed": "yellow",
        "is_deleted": False,
    }
    return envelope | make_bronze_trip(**overrides)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples, using Arrow to avoid time zone conversion."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_bronze_feeds(
    spark: SparkSession, yellow: Iterable[Mapping], green: Iterable[Mapping] = ()
) -> dict[str, DataFrame]:
    """Build the yellow and green bronze DataFrames, keyed by table name."""
    return {
        "bronze_yellow": make_df(spark, yellow, BRONZE),
        "bronze_green": make_df(spark, green, BRONZE),
    }


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def format_csv_line(cells: Iterable[object], *, quote_all: bool = False) -> str:
    """Format cells as one CSV line of a spreadsheet export."""
    texts = ["" if cell is None else str(cell) for cell in cells]
    return ",".join(
        (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"')
            else text
        )
        for text in texts
    )


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with frequent ties, duplicates, reversals, nulls and boundary values of each type."""
    rng = random.Random(seed)
    return {
        "raw_yellow": _inject_edge_cases(
            rng, map(_to_raw_trip, _make_valid_trips(rng, 700, "YELLOW")), "raw_yellow"
        ),
        "raw_green": _inject_edge_cases(
            rng, map(_to_raw_trip, _make_valid_trips(rng, 300, "GREEN")), "raw_green"
        ),
        "bronze_yellow": _inject_edge_cases(
            rng, _make_valid_trips(rng, 1500, "YELLOW"), "bronze_yellow"
        ),
        "bronze_green": _inject_edge_cases(
            rng, _make_valid_trips(rng, 500, "GREEN"), "bronze_green"
        ),
        "synced_trips": _make_edge_case_deliveries(rng),
        "sheet_lines": _make_edge_case_sheets(rng),
        "quality_rules": _make_edge_case_rules(rng),
    }


def _to_raw_trip(trip: dict) -> dict:
    amounts = {name: float(trip[name].replace(",", ".")) for name in MONEY_COLUMNS}
    return (
        trip
        | amounts
        | {"lpep_pickup_datetime": trip[PICKUP], "lpep_dropoff_datetime": trip[DROPOFF]}
    )


def _make_valid_trips(rng: random.Random, count: int, taxi: str) -> list[dict]:
    days = [datetime(2024, 1, day) for day in (4, 11, 17, 18, 18, 18, 25, 31)]
    days += [
        datetime(2024, 2, 1),
        datetime(2024, 3, 10),
        datetime(2024, 3, 19),
        datetime(2024, 3, 31),
    ]
    zones = [1, 42, 42, 42, 50, 100, 101, 137, 200, 251]
    trips = []
    while len(trips) < count:
        time_of_day = timedelta(
            minutes=30 * rng.randrange(48), microseconds=rng.choice([0, 0, 1])
        )
        pickup = rng.choice(days) + time_of_day
        minutes = rng.choice(
            [-5, 0, 0.5, 1, 7.25, 12, 30, 30, 60, 180, 180.01, 1440, 3000]
        )
        miles = round(rng.uniform(0.2, 9), 2)
        fare = rng.choice([3 + 2.5 * miles] * 12 + [0, 68, 400])
        trip = make_bronze_trip(
            **{PICKUP: pickup, DROPOFF: pickup + timedelta(minutes=minutes)},
            vendorid=rng.choice([1, 2]),
            passenger_count=float(rng.randrange(8)),
            trip_distance=miles,
            ratecodeid=2.0 if fare == 68 else 1.0,
            pulocationid=rng.choice(zones),
            dolocationid=rng.choice(zones),
            payment_type=rng.choice([0, 1, 1, 1, 2, 4]),
            fare_amount=f"{fare:.2f}".replace(".", rng.choice(".,")),
            tip_amount=rng.choice(["0", "2,49"]),
            total_amount=f"{fare + 8.54:.2f}",
            taxi=taxi,
        )
        reversal = trip | {name: "-" + trip[name] for name in MONEY_COLUMNS}
        trips += rng.choice(
            [[trip]] * 16
            + [[trip, trip], [trip, reversal], [reversal, trip, reversal], [reversal]]
        )
    return trips


def _inject_edge_cases(
    rng: random.Random, rows: Iterable[dict], table: str
) -> list[dict]:
    def fuzz_value(value: object, field: pa.Field) -> object:
        edge_cases = (
            EDGE_CASE_MONEY
            if field.name in MONEY_COLUMNS and field.type == pa.string()
            else _EDGE_CASE_VALUES[field.type]
        )
        return rng.choices([value, None, rng.choice(edge_cases)], weights=[96, 1, 3])[0]

    fuzzed_rows = [
        {
            field.name: fuzz_value(row.get(field.name), field)
            for field in _SCHEMAS[table]
        }
        for row in rows
    ]
    return rng.sample(fuzzed_rows, len(fuzzed_rows)) + rng.sample(
        fuzzed_rows, len(fuzzed_rows) // 20
    )


def _make_edge_case_deliveries(rng: random.Random) -> list[dict]:
    sync_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 12, 3),
        datetime(2024, 4, 2, 1, 0, 0, 1),
    ]
    sync_times += [datetime(2024, 4, 2, 1), datetime(2024, 4, 20, 6)]
    trips = _inject_edge_cases(
        rng, _make_valid_trips(rng, 300, "YELLOW"), "bronze_yellow"
    )
    rows = []
    for record_id, record in enumerate(trips, start=-3):
        feed = rng.choice(["yellow"] * 30 + ["green"] * 10 + ["Green", ""])
        record = record | {"record_id": record_id, "feed": feed}
        for synced_at in sorted(rng.sample(sync_times, rng.choice([1, 1, 2, 3, 5]))):
            updated_columns = rng.sample(BRONZE.names, rng.choice([0, 0, 1, 3]))
            record = record | {
                name: rng.choice(trips)[name] for name in updated_columns
            }
            rows.append(
                record | {"synced_at": synced_at, "is_deleted": rng.random() < 0.15}
            )
    rows.append(
        make_delivery(
            2**62,
            9,
            date=date(2020, 2, 2),
            taxi="BLUE",
            passenger_count=-3.5,
            pulocationid=77,
        )
    )
    rows.append(make_delivery(2**62 + 4096, 10, is_deleted=True))
    rows += rng.sample(rows, 40)
    return rng.sample(rows, len(rows))


def _make_edge_case_sheets(rng: random.Random) -> list[dict]:
    columns = BRONZE.names
    headers = [
        columns,
        [f" {name.upper()} " for name in reversed(columns)],
        [name for name in columns if name != "total_amount"],
        [*columns, "remark", "Remark", "", "VendorID"],
        [name for name in columns if name not in ("extra", "date")],
        ["\t" + columns[0], *columns[1:]],
    ]
    bad_cells = [
        *("two", "1.0", " 1", "+1", "2147483648", "1e3", ",5", "007", "1\n"),
        *("2024-01-07", "2024-02-30", "0000-01-01"),
        *(
            "2024-01-07 08:15:00",
            "2024-01-07 24:00:00",
            "2024-01-07T08:15:00",
            "2024-01-07 08:15:00.1234567",
        ),
    ]
    sheets = {}
    for sheet_id, header in enumerate(headers):
        lines = [format_csv_line(header, quote_all=sheet_id == 2)]
        for trip in _inject_edge_cases(
            rng, _make_valid_trips(rng, 80, "GREEN"), "bronze_green"
        ):
            cells = [
                trip.get(name.strip().lower(), 'note, "x" ' * rng.choice([0, 1, 2500]))
                for name in header
            ]
            if rng.random() < 0.4:
                cells[rng.randrange(len(cells))] = rng.choice(bad_cells)
            line = format_csv_line(cells, quote_all=rng.random() < 0.2)
            lines.append(
                rng.choice(
                    [line] * 20
                    + [line[:40], line + ",", '"' + line, line + '"', " " + line]
                )
            )
        sheets[sheet_id] = [*lines, "", lines[0], "," * (len(header) - 1)]
    sheets |= {
        10: sheets[0][:1],
        11: ['"' + sheets[0][0], *sheets[0][1:4]],
        12: [None, *sheets[0][1:4]],
        13: [""],
    }
    return [
        {
            "sheet_id": sheet_id,
            "line_no": line_no,
            "feed": ("yellow", "green", "Blue")[sheet_id % 3],
            "line_text": text,
        }
        for sheet_id, lines in sheets.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _make_edge_case_rules(rng: random.Random) -> list[dict]:
    datasets = [
        "raw_yellow",
        "RAW_GREEN",
        "Bronze_Yellow",
        "bronze_green",
        "synced_trips",
        " raw_yellow",
        "blue",
    ]
    metrics = [
        "required_columns",
        "missing_percent",
        *["invalid_percent"] * 3,
        "Missing_Percent",
    ]
    columns = ["VendorID", "passenger_count", "payment_type", "TAXI", "mta_tax"]
    columns += ["date", PICKUP, "is_deleted", "a.`b", None]
    values = ["1", "1.0", "+2.", ".5", "0.50", "-0", "1.5"]
    values += [" 3", "1e0", "0,5", "NaN", "YELLOW", "", "taxi", "TAXI", None]
    return [
        {
            "rule_id": rule_id,
            "suite": rng.choice(["intake", "Intake", "*", ""]),
            "dataset": rng.choice(datasets),
            "metric": rng.choice(metrics),
            "column_name": rng.choice(columns),
            "comparison": rng.choice(["<", "<=", "=", ">=", ">", "!=", None]),
            "threshold": rng.choice([0.0, 1.0, 50.0, 100.0, nan, None]),
            "value_list": rng.choice(
                [None, [], *[rng.choices(values, k=6) for _ in range(6)]]
            ),
            "check_name": None,
        }
        for rule_id in range(250)
    ]
