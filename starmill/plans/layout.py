"""Schemas and column names for the trip tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Raw yellow taxi columns, in file order.
_YELLOW_TYPES = {
    "vendorid": IntegerType(),
    PICKUP: TimestampNTZType(),
    DROPOFF: TimestampNTZType(),
    "passenger_count": DoubleType(),
    "trip_distance": DoubleType(),
    "ratecodeid": DoubleType(),
    "store_and_fwd_flag": StringType(),
    "pulocationid": IntegerType(),
    "dolocationid": IntegerType(),
    "payment_type": LongType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
    "congestion_surcharge": DoubleType(),
    "airport_fee": DoubleType(),
}

# Raw green taxi columns, in file order.
_GREEN_TYPES = {
    "vendorid": IntegerType(),
    "lpep_pickup_datetime": TimestampNTZType(),
    "lpep_dropoff_datetime": TimestampNTZType(),
    "store_and_fwd_flag": StringType(),
    "ratecodeid": DoubleType(),
    "pulocationid": IntegerType(),
    "dolocationid": IntegerType(),
    "passenger_count": DoubleType(),
    "trip_distance": DoubleType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "ehail_fee": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
    "payment_type": LongType(),
    "trip_type": DoubleType(),
    "congestion_surcharge": DoubleType(),
}

# The eight charges that sum to a trip's total, in fact table column order.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "improvement_surcharge",
    "airport_fee",
)
MONEY_COLUMNS = (*CHARGES, "total_amount")

_FEED_TYPES = {**_YELLOW_TYPES, "date": DateType(), "taxi": StringType()}
_BRONZE_TYPES = {**_FEED_TYPES, **dict.fromkeys(MONEY_COLUMNS, StringType())}
_DELIVERY_TYPES = {
    "record_id": LongType(),
    "synced_at": TimestampNTZType(),
    "feed": StringType(),
    "is_deleted": BooleanType(),
    **_BRONZE_TYPES,
}


def _build_schema(column_types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def exclude_names(names: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return ``names`` without the excluded ones, preserving order."""
    return tuple(name for name in names if name not in excluded)


RAW_YELLOW = _build_schema(_YELLOW_TYPES)
RAW_GREEN = _build_schema(_GREEN_TYPES)
# Prepared feed: the yellow columns plus pickup date and taxi colour.
FEED = _build_schema(_FEED_TYPES)
# Feed after a spreadsheet round trip, which turns monetary columns into strings.
BRONZE = _build_schema(_BRONZE_TYPES)
# One version of a sheet row, as captured by a loader sync.
DELIVERY = _build_schema(_DELIVERY_TYPES)

# The source total_amount is optional because it is recomputed for the fact table.
REQUIRED_COLUMNS = exclude_names(BRONZE.names, "total_amount")

# Target bronze table for each feed.
BRONZE_TABLES = {"yellow": "bronze_yellow", "green": "bronze_green"}
