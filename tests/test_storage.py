"""Test atomic table commits and the shared scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from cancelmart.operators.upsert import upsert
from cancelmart.plans.extracts import read_extracts, write_extracts
from cancelmart.plans.publish import publish
from cancelmart.storage import MissingTableError, Scratch, Warehouse, files, materialize
from cancelmart.storage.scratch import CHECKPOINT_SETTING, get_checkpoint_folder
from cancelmart.storage.warehouse import MAX_FOLDERS
from tests.support import Stopped, assert_same_rows, stopping_at, values


def test_replace_and_append_keep_earlier_versions_readable(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(spark.range(9, 10))
    assert [values(table.read(run), "id") for run in (1, 2, 3)] == [
        [0, 1],
        [0, 1, 5],
        [9],
    ]
    assert values(table.read_added(2), "id") == [5]


def test_finds_latest_runs_without_listing_old_manifests(spark, warehouse):
    table = warehouse.table("numbers")
    runs = [1, 999, 1000, 2500, 2501]
    manifest = table.write_data(spark.range(2))
    for run in runs:
        table.finish(manifest, run)
    # Simulate a run interrupted just before committing the first manifest in its folder.
    files.create_text(
        spark, f"{warehouse.root}/numbers/runs-00003/00003000.json.0.draft", ""
    )
    assert table.finished_runs() == table.finished_runs(last=9) == runs
    assert table.finished_runs(last=4) == runs[1:]
    with patch.object(files, "names", wraps=files.names) as names_spy:
        assert table.last_run() == 2501
    glob_patterns = [
        call.args[1].rpartition("/numbers/")[2] for call in names_spy.call_args_list
    ]
    assert glob_patterns == ["runs*", "runs-00003/*.json", "runs-00002/*.json"]
    table.append(spark.range(5, 6))
    assert (values(table.read(2502), "id"), values(table.read(999), "id")) == (
        [0, 1, 5],
        [0, 1],
    )


def test_appends_compact_small_folders_without_rewriting_large_folder(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(100, 100_000))
    (large_folder,) = table.receipt().folders
    for i in range(50):
        table.append(spark.range(i, i + 1, numPartitions=1))
        assert len(table.receipt().folders) <= MAX_FOLDERS
    assert table.receipt().folders[0] == large_folder
    assert values(table.read().filter("id < 100"), "id") == list(range(50))
    assert values(table.read_added(MAX_FOLDERS + 1), "id") == [MAX_FOLDERS - 1]


def test_only_overwritten_partitions_are_unused_after_upsert(spark, warehouse):
    table = warehouse.table("states")
    df = spark.range(2).selectExpr("id", "make_date(2024, id + 1, 1) AS month")
    upsert(df, table, "id", "month")
    january_partition, _ = table.receipt().folders
    upsert(df.filter("id = 0"), table, "id", "month")
    assert warehouse.unused_folders(keep_runs=1) == [
        f"{warehouse.root}/{january_partition}"
    ]
    assert warehouse.unused_folders(keep_runs=2) == []


def test_view_includes_partitions_and_later_appends(spark, warehouse):
    table = warehouse.table("partly_partitioned")
    table.finish(table.write_partitions(spark.range(4), col("id") % 2))
    table.append(spark.range(4, 5))
    table.expose("default")
    view_df = spark.table("partly_partitioned")
    assert (view_df.columns, values(view_df, "id")) == (["id"], [0, 1, 2, 3, 4])


def test_extracts_round_trip_values_and_partition_by_manufacturer(spark, warehouse):
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        '""',
        '"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#é😀\t",
        "null",
    ]
    franchiser_ids = ["", "M", "m", "a/b=c", None]
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 6)
    rows = [
        (text, franchiser_id, timestamp)
        for text in texts
        for franchiser_id in franchiser_ids
    ]
    fact_df = spark.createDataFrame(
        rows, "note string, franchiser_id string, time timestamp_ntz"
    )
    extracts = warehouse.table("extracts")
    for _ in range(2):
        write_extracts(fact_df.coalesce(1), extracts)
    assert len(extracts.receipt().folders) == 4
    expected_df = fact_df.dropna(subset="franchiser_id")
    assert_same_rows(read_extracts(extracts).toArrow(), expected_df.toArrow())


def test_repeating_committed_run_is_noop(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1), run=1)
    table.append(spark.range(3), run=1)
    table.replace(spark.range(3), run=1)
    assert values(table.read(), "id") == [0]


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    with stopping_at("numbers"), pytest.raises(Stopped):
        table.append(spark.range(1, 2))
    assert values(table.read(), "id") == [0]
    table.append(spark.range(1, 2))
    assert values(table.read(), "id") == [0, 1]


def test_invalid_reads_and_writes_raise(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(MissingTableError, match="has not been built"):
        table.read()
    table.replace(spark.range(1), run=5)
    with pytest.raises(MissingTableError, match="not written by run 4"):
        table.read(4)
    with pytest.raises(ValueError, match="cannot take run 4"):
        table.replace(spark.range(1), run=4)
    with pytest.raises(ValueError, match="do not have the columns"):
        table.append(spark.range(1).toDF("other"))


def test_control_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "receipt.json")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_readers_see_consistent_snapshot_across_publish(spark, warehouse):
    staging = warehouse.table("staging")
    live = warehouse.table("live")
    staging.replace(spark.range(2))
    publish(staging, live)
    snapshot_df = live.read()

    staging.replace(spark.range(5, 7))
    with stopping_at("live"), pytest.raises(Stopped):
        publish(staging, live)
    assert values(live.read(), "id") == [0, 1]

    publish(staging, live)
    publish(staging, live)
    assert values(live.read(), "id") == [5, 6]
    assert values(snapshot_df, "id") == [0, 1]
    assert sorted(live.read().inputFiles()) == sorted(staging.read().inputFiles())


def test_unused_folders_excludes_folders_referenced_by_any_table(spark, warehouse):
    staging = warehouse.table("staging")
    history = warehouse.table("history")
    staging.replace(spark.range(1))
    publish(staging, warehouse.table("live"))
    for _ in range(2):
        staging.replace(spark.range(1))
        history.append(spark.range(1))
    uncommitted = history.write_data(spark.range(1))
    Path(warehouse.root, "not a table", "data", "foreign").mkdir(parents=True)

    unused = [
        path.removeprefix(f"{warehouse.root}/") for path in warehouse.unused_folders(1)
    ]
    assert unused == uncommitted.folders + staging.receipt(2).folders
    assert len(warehouse.unused_folders(2)) == 1


def test_publish_requires_same_warehouse(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="one warehouse"):
        publish(warehouse.table("staging"), other_warehouse.table("live"))


def test_scratch_deletes_only_its_own_intermediate_files(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.save(spark.range(3))
        scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        materialized_df = materialize(scratch_df)
        assert scratch_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert not scratch_file.exists()
    assert values(materialized_df, "id") == [0, 1, 2]


def test_cluster_requires_configured_checkpoint_folder():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_cluster_session({CHECKPOINT_SETTING: "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_cluster_session({}))
