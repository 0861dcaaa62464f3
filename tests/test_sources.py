"""Tests for warehouse tables, file readers, CSV exports and scratch storage."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import asc
from pyspark.sql.types import StructType

from starmill.session import run_in_parallel
from starmill.sources.delimited import (
    load_csv_by_header,
    read_csv,
    read_numbered_csv,
    write_csv,
    write_sorted_csv,
)
from starmill.sources.folders import Folder
from starmill.sources.parquet import read_parquet_with_schema
from starmill.sources.scratch import (
    checkpoint,
    materialize,
    scratch_scope,
    get_shared_root,
)
from starmill.sources.sheets import read_sheet_files
from starmill.sources.warehouse import Warehouse
from tests.builders import EDGE_CASE_TEXT, make_df
from tests.comparison import assert_same_rows

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_replace_overwrites_table_data_and_schema(spark, warehouse):
    warehouse.replace("numbers", spark.range(5))
    warehouse.replace("numbers", make_df(spark, [("a",)], "letter string"))
    assert_same_rows(
        spark.sql(f"SELECT letter FROM {warehouse.namespace}.numbers"), [("a",)]
    )


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    for _ in range(3):
        warehouse.replace(
            "numbers", warehouse.read("numbers").selectExpr("id + 1 AS id")
        )
    assert_same_rows(warehouse.read("numbers"), [(3,), (4,)])
    assert len(warehouse.folder("numbers").superseded()) == 1


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(2), tag="good")
    with pytest.raises(SPARK_JOB_ERRORS, match="broken"):
        warehouse.replace(
            "numbers",
            spark.range(99).selectExpr("if(id < 98, id, raise_error('broken')) id"),
            tag="bad",
        )
    assert warehouse.tag("numbers") == "good"
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_uncommitted_files_are_ignored(spark, warehouse):
    spark.range(3).write.parquet(f"{warehouse.location}/numbers/v0000000007-0123abcd")
    assert not warehouse.exists("numbers")
    with pytest.raises(LookupError, match="no table"):
        warehouse.read("numbers")
    assert_same_rows(warehouse.replace("numbers", spark.range(1)), [(0,)])


def test_reopened_warehouse_finds_tables_and_preserves_files_from_previous_run(
    spark, tmp_path
):
    location = str(tmp_path / "it's a folder")
    Warehouse(spark, "first_run", location).replace("numbers", spark.range(2))
    first_run_files = set(Path(location).rglob("*.parquet"))
    reopened_warehouse = Warehouse(spark, "second_run", location)
    assert reopened_warehouse.read("numbers").count() == 2
    for row_count in (3, 4, 5):
        reopened_warehouse.replace("numbers", spark.range(row_count))
    assert first_run_files < set(Path(location).rglob("*.parquet"))


def test_only_specified_partitions_are_overwritten(spark, warehouse):
    schema = "day date, n int"
    stored_df = warehouse.replace(
        "days",
        make_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], schema),
        partition_by="day",
    )
    unchanged_files = {
        path for path in stored_df.inputFiles() if str(TUESDAY) not in path
    }
    stored_df = warehouse.replace_partitions(
        "days", make_df(spark, [(TUESDAY, 9)], schema), "day"
    )
    assert_same_rows(stored_df, [(MONDAY, 1), (TUESDAY, 9), (None, 3)])
    assert len(unchanged_files) == 2 and unchanged_files < set(stored_df.inputFiles())
    assert_same_rows(
        warehouse.clear_partition("days", "day", MONDAY), [(TUESDAY, 9), (None, 3)]
    )


def test_append_batch_is_idempotent(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    for batch_id in (1, 2, 2):
        stored_df = warehouse.append_batch(
            "numbers", spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_same_rows(stored_df, [(0,), (1,), (2,)])


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="laid out as"):
        warehouse.append("numbers", make_df(spark, [("a",)], "id string"))


def test_replace_does_not_drop_table_not_owned_by_warehouse(spark, tmp_path):
    spark.sql("CREATE DATABASE shared")
    spark.range(4).write.saveAsTable("shared.numbers")
    with pytest.raises(ValueError, match="doesn't belong"):
        Warehouse(spark, "shared", str(tmp_path)).replace("numbers", spark.range(1))
    assert spark.table("shared.numbers").count() == 4


@pytest.mark.parametrize("name", ["../up", "Mixed", "", "a b"])
def test_rejects_path_traversal_and_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.exists(name)


def test_discard_child_rejects_directory_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not created by this run"):
        Folder(spark, str(tmp_path)).discard_child("precious")


def test_materialize_writes_to_session_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_uris = run_in_parallel(
            spark,
            lambda row_count: materialize(spark.range(row_count)).inputFiles()[0],
            [1, 2],
        )
        files = [Path(urlparse(uri).path) for uri in scoped_uris.values()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == 3


def test_scratch_scope_cleans_up_namespaces_and_checkpoints(spark):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        warehouse = Warehouse.scratch(spark)
        checkpointed_df = checkpoint(warehouse.replace("numbers", spark.range(3)))
        assert (
            checkpointed_df.count() == 3
            and set(checkpoint_dir.iterdir()) - checkpoints_before
        )
    assert not spark.catalog.databaseExists(warehouse.namespace)
    assert not Path(urlparse(warehouse.location).path).exists()
    assert set(checkpoint_dir.iterdir()) <= checkpoints_before


def test_cluster_requires_shared_storage_directory():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(
            SimpleNamespace(
                sparkContext=fake_context,
                conf={"spark.sql.warehouse.dir": "file:/here"},
            )
        )


def test_parquet_reader_renames_and_casts_without_adding_missing_columns(
    spark, tmp_path
):
    make_df(spark, [(3, 1, 2)], "Riders long, VendorID int, surplus int").write.parquet(
        str(tmp_path / "raw")
    )
    df = read_parquet_with_schema(
        spark,
        str(tmp_path / "raw"),
        StructType.fromDDL("vendorid int, extra double, riders double"),
    )
    assert df.dtypes == [("vendorid", "int"), ("riders", "double")]
    assert_same_rows(df, [(1, 3.0)])


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXT,
        None,
        '"',
        '""',
        ",",
        "\r",
        "\n",
        " a\t",
        "\0",
        "\ufeffa",
        "\\N",
        'a\\"',
        "x" * 30_000,
    ]
    numbers = [nan, inf, -inf, 1e-300, 0.1 + 0.2, None]
    timestamps = [
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]
    rows = [
        (text, numbers[i % 6], timestamps[i % 4], text) for i, text in enumerate(texts)
    ] + [(None,) * 4]
    df = make_df(
        spark, rows, "first string, number double, moment timestamp_ntz, last string"
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), rows)


@pytest.mark.usefixtures("many_partitions")
def test_sorted_csv_follows_filename_order_and_splits_skewed_keys_across_files(
    spark, tmp_path
):
    numbers = [(i * 37) % 200 if i % 2 else 50 for i in range(400)]
    df = (
        make_df(spark, [(number,) for number in numbers], "n int")
        .repartition(8)
        .checkpoint()
    )
    write_sorted_csv(df, str(tmp_path), [asc("n")])
    lines_per_file = [
        path.read_text().split() for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {"n"}
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == sorted(
        numbers
    )
    assert sum("50" in lines for lines in lines_per_file) > 2
    assert_same_rows(
        read_numbered_csv(spark, str(tmp_path), df.schema, "place"),
        enumerate(sorted(numbers), 1),
    )


def test_csv_load_maps_columns_by_header_name(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        b'Remark,MILES ,Fare,Riders\r\nhi,"1,72"," 2,5",1.0\r\n,,"",\r\n'
    )
    schema = StructType.fromDDL("riders double, miles double, fare string, absent int")
    loaded_df = load_csv_by_header(spark, str(tmp_path), schema)
    assert loaded_df.columns == ["riders", "miles", "fare"]
    assert_same_rows(loaded_df, [(1.0, 1.72, " 2,5"), (None, None, None)])


def test_csv_load_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("riders\ntwo\n")
    with pytest.raises(SPARK_JOB_ERRORS, match="Unreadable riders: two"):
        load_csv_by_header(
            spark, str(tmp_path), StructType.fromDDL("riders double")
        ).collect()


def test_csv_load_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "a [1] 100%.csv").write_text("riders,fare\n1,5\n")
    (tmp_path / "b.csv").write_text("FARE,Riders\n6,2\n")
    (tmp_path / "c.csv").write_text("\nfare\n7\n")
    (tmp_path / "empty.csv").touch()
    loaded_df = load_csv_by_header(
        spark, str(tmp_path), StructType.fromDDL("riders int, fare string")
    )
    assert_same_rows(loaded_df, [(1, "5"), (2, "6"), (None, "7")])


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 5000)
    (tmp_path / "large.csv").write_text("\n".join(["n", *map(str, range(2, 5000))]))
    schema = StructType.fromDDL("n int")
    loaded_df = load_csv_by_header(spark, str(tmp_path), schema)
    assert loaded_df.rdd.getNumPartitions() > 3 and loaded_df.count() == 4998
    assert (
        load_csv_by_header(
            spark, str(tmp_path), schema, multi_line=True
        ).rdd.getNumPartitions()
        == 1
    )
    lines_df = read_sheet_files(spark, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(
        lines_df, [(1, "n"), *((number, str(number)) for number in range(2, 5000))]
    )
