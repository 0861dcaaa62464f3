"""Property checks for queries with no exact SQL equivalent, using brute force or held-out trips."""

import math
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starmill.catalog import build_duckdb_sql
from starmill.plans.layout import MONEY_COLUMNS, PICKUP
from tests.comparison import assert_same_rows, collect_rows, run_sql

PropertyCheck = Callable[[pa.Table, str], None]

PROPERTY_CHECKS: dict[str, PropertyCheck] = {}

_PLAUSIBLE_TRIP_FILTER = (
    "micros BETWEEN 60e6 AND 180 * 60e6 AND trip_distance > 0 AND trip_distance <= 100"
)
_HOLDOUT_FILTER = "pickup_datetime >= TIMESTAMP '2024-03-15'"
# Accuracy guarantees apply only with at least this many trips.
_MIN_SAMPLE_SIZE = 1_000


def _guarantee(check: PropertyCheck) -> PropertyCheck:
    PROPERTY_CHECKS[check.__name__] = check
    return check


def _select(data_dir: str, source: str, columns: str, clauses: str = "") -> pa.Table:
    return run_sql(
        f"SELECT {columns} FROM ({build_duckdb_sql(source)}) {clauses}", data_dir
    )


def _build_trip_matrix(
    data_dir: str, where: str = "true"
) -> tuple[list[int], np.ndarray]:
    columns = "pickup_location_id, dropoff_location_id, count(*)"
    routes = collect_rows(
        _select(data_dir, "complete_trips", columns, f"WHERE {where} GROUP BY ALL")
    )
    zones = sorted(
        {zone for origin, destination, _ in routes for zone in (origin, destination)}
    )
    matrix = np.zeros((len(zones), len(zones)))
    for origin, destination, trip_count in routes:
        matrix[zones.index(origin), zones.index(destination)] = trip_count
    return zones, matrix


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


@_guarantee
def approx_column_cardinality(result: pa.Table, data_dir: str) -> None:
    (non_null_counts,) = run_sql(
        "SELECT count(COLUMNS(*)) FROM raw_yellow", data_dir
    ).to_pylist()
    (distinct_counts,) = run_sql(
        "SELECT count(DISTINCT COLUMNS(*)) FROM raw_yellow", data_dir
    ).to_pylist()
    assert_same_rows([row[:2] for row in collect_rows(result)], non_null_counts.items())
    assert all(
        _is_within_tolerance(estimate, distinct_counts[name])
        for name, _, estimate in collect_rows(result)
    )


@_guarantee
def approx_distinct_routes(result: pa.Table, data_dir: str) -> None:
    exact_counts = {}
    for grain, start_expr in {
        "day": "date",
        "month": "date_trunc('month', date)::DATE",
        "all": "min(date)",
    }.items():
        columns = (
            f"{start_expr}, count(*), count(DISTINCT (pulocationid, dolocationid))"
        )
        clauses = "WHERE COLUMNS('^date$|locationid') IS NOT NULL GROUP BY ALL HAVING count(*) > 0"
        for day, trip_count, route_count in collect_rows(
            _select(data_dir, "loaded_rows", columns, clauses)
        ):
            exact_counts[grain, day, trip_count] = route_count
    assert_same_rows([row[:3] for row in collect_rows(result)], exact_counts)
    assert all(
        _is_within_tolerance(row[3], exact_counts[row[:3]])
        for row in collect_rows(result)
    )


@_guarantee
def approx_fare_quantiles(result: pa.Table, data_dir: str) -> None:
    fares = {}
    for table, pickup_col in {
        "raw_yellow": PICKUP,
        "raw_green": "lpep_pickup_datetime",
    }.items():
        sql = f"""SELECT {pickup_col}::DATE, list(fare_amount) FROM {table}
                        WHERE {pickup_col} IS NOT NULL AND isfinite(fare_amount) GROUP BY ALL"""
        fares |= {
            (table, day, len(values)): np.array(values)
            for day, values in collect_rows(run_sql(sql, data_dir))
        }
    assert_same_rows([row[:3] for row in collect_rows(result)], fares)
    for row in collect_rows(result):
        values = fares[row[:3]]
        for probability, quantile in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert quantile in values
            assert (values < quantile).mean() <= probability + 0.005
            assert (values <= quantile).mean() >= probability - 0.005


@_guarantee
def approx_frequent_routes(result: pa.Table, data_dir: str) -> None:
    sql = "SELECT pulocationid, dolocationid FROM raw_yellow WHERE COLUMNS('locationid') IS NOT NULL"
    exact_counts = Counter(collect_rows(run_sql(sql, data_dir)))
    total = exact_counts.total()
    reported_routes = [row[:2] for row in collect_rows(result)]
    assert len(reported_routes) == len(set(reported_routes))
    assert {
        route
        for route, trip_count in exact_counts.items()
        if trip_count >= 0.002 * total
    } <= set(reported_routes)
    for origin, destination, estimate, reported_total in collect_rows(result):
        assert reported_total == total
        assert (
            exact_counts[origin, destination]
            >= 0.001 * total
            >= abs(estimate - exact_counts[origin, destination])
        )


@_guarantee
def sample_trips_per_day(result: pa.Table, data_dir: str) -> None:
    population = _select(data_dir, "filter_since", f"{PICKUP}::DATE AS date, *")
    daily_counts = Counter(population["date"].to_pylist())
    expected_keys = [
        (day, i + 1)
        for day, count in daily_counts.items()
        for i in range(min(count, 200))
    ]
    assert_same_rows([row[:2] for row in collect_rows(result)], expected_keys)

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(repr(row).replace("-0.0", "0.0") for row in collect_rows(table))

    assert to_multiset(result.drop_columns("draw_no")) <= to_multiset(population)
    for predicate in (
        lambda row: row[PICKUP].hour < 12,
        lambda row: row["pulocationid"] == 42,
    ):
        expected = sum(
            min(1, 200 / daily_counts[row["date"]])
            for row in population.to_pylist()
            if predicate(row)
        )
        assert abs(
            sum(map(predicate, result.to_pylist())) - expected
        ) <= 2.5 * math.sqrt(len(expected_keys))


@_guarantee
def zone_rank(result: pa.Table, data_dir: str) -> None:
    zones, trip_matrix = _build_trip_matrix(data_dir)
    out_degrees = trip_matrix.sum(axis=1, keepdims=True)
    teleport_probs = np.ones(len(zones)) / max(len(zones), 1)
    transition_matrix = np.where(
        out_degrees > 0, trip_matrix / np.maximum(out_degrees, 1), teleport_probs
    )
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T, 0.15 * teleport_probs
    )
    assert result.num_rows == len(zones)
    assert dict(collect_rows(result)) == pytest.approx(
        dict(zip(zones, scores, strict=True)), rel=1e-9
    )


@_guarantee
def zone_communities(result: pa.Table, data_dir: str) -> None:
    zones, trip_matrix = _build_trip_matrix(
        data_dir, "pickup_location_id <> dropoff_location_id"
    )
    assert_local_optimum(
        collect_rows(result), zones, trip_matrix + trip_matrix.T, resolution=2
    )


def assert_local_optimum(
    rows: list[tuple], nodes: list[int], weights: np.ndarray, resolution: float
) -> None:
    """Assert that neither moving one node nor merging two communities raises modularity by more than 0.0001."""
    degrees = weights.sum(axis=1)
    total_degree = weights.sum()
    assert [row[:2] for row in sorted(rows)] == list(zip(nodes, degrees, strict=True))
    labels = np.array([row[2] for row in sorted(rows)])
    communities = {label: np.flatnonzero(labels == label) for label in set(labels)}
    assert all(label == nodes[members.min()] for label, members in communities.items())

    def modularity(members: np.ndarray) -> float:
        return (
            weights[np.ix_(members, members)].sum() / total_degree
            - resolution * (degrees[members].sum() / total_degree) ** 2
        )

    for label, members in communities.items():
        other_communities = [
            community
            for other_label, community in communities.items()
            if other_label != label
        ]
        for moved_nodes in [members, *members.reshape(-1, 1)]:
            loss = modularity(members) - modularity(np.setdiff1d(members, moved_nodes))
            for target in [*other_communities, members[:0]]:
                assert (
                    modularity(np.concatenate([target, moved_nodes]))
                    - modularity(target)
                    - loss
                    <= 1e-4
                )


@_guarantee
def zone_clusters(result: pa.Table, data_dir: str) -> None:
    columns = "pickup_location_id, list(hour(pickup_datetime))"
    hours = dict(
        collect_rows(
            _select(
                data_dir,
                "complete_trips",
                columns,
                "GROUP BY ALL HAVING count(*) >= 20",
            )
        )
    )
    profiles = {
        zone: np.bincount(values, minlength=24) / len(values)
        for zone, values in hours.items()
    }
    rows = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in rows],
        [(zone, len(values)) for zone, values in hours.items()],
    )
    members = {
        cluster: [row[0] for row in rows if row[2] == cluster]
        for _, _, cluster, _ in rows
    }
    assert len(members) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )
    centroids = {
        min(zones): np.mean([profiles[zone] for zone in zones], axis=0)
        for zones in members.values()
    }
    for zone, _, cluster, distance in rows:
        distances = {
            label: np.linalg.norm(profiles[zone] - centroid)
            for label, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 0.001


@_guarantee
def fare_model(result: pa.Table, data_dir: str) -> None:
    columns = "taxi, list([1, trip_distance, micros / 60e6, fare_amount::DOUBLE])"
    clauses = f"WHERE ratecode_id = 1 AND fare_amount > 0 AND fare_amount <= 500 AND {_PLAUSIBLE_TRIP_FILTER} GROUP BY ALL"
    expected = []
    for taxi, trips in collect_rows(
        _select(data_dir, "complete_trips", columns, clauses)
    ):
        features = np.array(trips)[:, :3]
        fares = np.array(trips)[:, 3]
        coefficients, _, rank, _ = np.linalg.lstsq(features, fares)
        fit = [
            *map(float, coefficients),
            math.sqrt(np.mean((features @ coefficients - fares) ** 2)),
        ]
        expected.append((taxi, len(trips), *(fit if rank == 3 else [None] * 4)))
    assert_same_rows(collect_rows(result), expected)


@_guarantee
def duration_model(result: pa.Table, data_dir: str) -> None:
    columns = "taxi, pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, micros / 60e6 AS minutes"
    held_out = _select(
        data_dir,
        "complete_trips",
        columns,
        f"WHERE {_PLAUSIBLE_TRIP_FILTER} AND {_HOLDOUT_FILTER}",
    )
    training = _select(
        data_dir,
        "complete_trips",
        columns,
        f"WHERE {_PLAUSIBLE_TRIP_FILTER} AND NOT {_HOLDOUT_FILTER}",
    )
    assert_same_rows([row[:-1] for row in collect_rows(result)], collect_rows(held_out))
    miles, actual, predicted = (column.to_numpy() for column in result.columns[-3:])
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    if min(training.num_rows, held_out.num_rows) >= _MIN_SAMPLE_SIZE:
        baseline_fit = np.polyfit(
            training["trip_distance"].to_numpy(), training["minutes"].to_numpy(), 1
        )
        assert (
            np.abs(predicted - actual).mean()
            <= 0.85 * np.abs(np.polyval(baseline_fit, miles) - actual).mean()
        )


@_guarantee
def tip_model(result: pa.Table, data_dir: str) -> None:
    columns = "taxi, pickup_datetime, pickup_location_id, dropoff_location_id, fare_amount, tip_amount > 0"
    clauses = f"WHERE payment_type = 1 AND fare_amount > 0 AND {_HOLDOUT_FILTER}"
    held_out = _select(data_dir, "complete_trips", columns, clauses)
    assert_same_rows([row[:-1] for row in collect_rows(result)], collect_rows(held_out))
    tipped = result["tipped"].to_numpy()
    probabilities = result["tip_probability"].to_numpy()
    assert np.all((probabilities >= 0) & (probabilities <= 1))
    if held_out.num_rows >= _MIN_SAMPLE_SIZE:
        mean_rank = pd.Series(probabilities).rank()[tipped].mean()
        assert (mean_rank - (tipped.sum() + 1) / 2) / (~tipped).sum() >= 0.66
        assert abs(probabilities.mean() - tipped.mean()) <= 0.05


@_guarantee
def ratecode_imputation(result: pa.Table, data_dir: str) -> None:
    train_filter = (
        f"coalesce(ratecodeid IS NOT NULL AND {PICKUP} < TIMESTAMP '2024-03-15', false)"
    )
    inference_rows = _select(
        data_dir,
        "loaded_rows",
        ", ".join(result.column_names[:-1]),
        f"WHERE NOT {train_filter}",
    )
    code_counts = Counter(
        map(
            repr,
            _select(data_dir, "loaded_rows", "ratecodeid", f"WHERE {train_filter}")[
                0
            ].to_pylist(),
        )
    )
    assert_same_rows(
        [row[:-1] for row in collect_rows(result)], collect_rows(inference_rows)
    )
    assert {repr(row[-1]) for row in collect_rows(result)} <= set(
        code_counts or ["None"]
    )
    labelled = [row[-2:] for row in collect_rows(result) if row[-2] is not None]
    if min(len(labelled), code_counts.total()) >= _MIN_SAMPLE_SIZE:
        ((mode, _),) = code_counts.most_common(1)
        assert 2 * sum(code != imputed for code, imputed in labelled) <= sum(
            repr(code) != mode for code, _ in labelled
        )


@_guarantee
def demand_forecast(result: pa.Table, data_dir: str) -> None:
    columns = "pickup_borough, date_trunc('hour', pickup_datetime)"
    pickup_counts = Counter(collect_rows(_select(data_dir, "star_wide_trips", columns)))
    hours = list(pd.date_range("2024-03-18", periods=2 * 168, freq="h").to_pydatetime())
    expected = [
        (
            borough,
            hour,
            pickup_counts[borough, hour],
            pickup_counts[borough, week_before],
        )
        for borough in {borough for borough, hour in pickup_counts if hour < hours[168]}
        for week_before, hour in zip(hours[:168], hours[168:], strict=True)
    ]
    assert_same_rows([row[:-1] for row in collect_rows(result)], expected)
    actual, last_week, forecast = (column.to_numpy() for column in result.columns[-3:])
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    if actual.sum() >= _MIN_SAMPLE_SIZE:
        assert ((forecast - actual) ** 2).sum() <= 0.9 * (
            (last_week - actual) ** 2
        ).sum()


@_guarantee
def trip_anomaly_scores(result: pa.Table, data_dir: str) -> None:
    trips = _select(data_dir, "complete_trips", ", ".join(result.column_names[:-2]))
    assert_same_rows([row[:-2] for row in collect_rows(result)], collect_rows(trips))
    assert all(
        math.isfinite(score) and (score > 0) == bool(reason)
        for *_, score, reason in collect_rows(result)
    )


@_guarantee
def suggest_quality_rules(result: pa.Table, data_dir: str) -> None:
    rules = result.to_pylist()
    assert len({rule["rule_id"] for rule in rules}) == len(rules)
    assert all(rule["learned_value"] <= rule["threshold"] for rule in rules)
    assert all(
        rule["trial_passed"] == (rule["trial_value"] <= rule["threshold"])
        for rule in rules
    )
    clauses = "WHERE dataset LIKE 'bronze%' AND EXISTS (FROM bronze_yellow)"
    null_rules = [rule for rule in rules if rule["metric"] == "missing_percent"]
    assert_same_rows(
        [
            (rule["dataset"], rule["column_name"], rule["learned_value"])
            for rule in null_rules
        ],
        collect_rows(_select(data_dir, "null_percents", "*", clauses)),
    )


@_guarantee
def load_bronze_csv(result: pa.Table, data_dir: str) -> None:
    parsed_rows = [
        [
            float(value) if value and name in MONEY_COLUMNS else value
            for name, value in row.items()
        ]
        for row in result.to_pylist()
    ]
    columns = "* REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)"
    assert_same_rows(
        parsed_rows, collect_rows(_select(data_dir, "prepare_green", columns))
    )
