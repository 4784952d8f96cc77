"""Tests for table storage and how a warehouse overlays writes on its input tables."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources.scratch import new_scratch_path, pin_as_table, temporary_tables
from postpulse.sources.tables import Table
from postpulse.sources.warehouse import Warehouse
from tests.support import NOON, after, final_plan, make_df, collect_sorted, write_tables

NAME_AMOUNT_SCHEMA = schemas.record(name=schemas.TEXT, amount=schemas.INT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), NAME_AMOUNT_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, NAME_AMOUNT_SCHEMA, rows)


def test_create_writes_empty_table_only_if_not_exists(table, pairs):
    assert not table.exists()
    table.create()
    assert (
        table.exists()
        and table.read().schema == NAME_AMOUNT_SCHEMA
        and collect_sorted(table.read()) == []
    )
    table.append(pairs(("a", 1)))
    table.create()
    assert collect_sorted(table.read()) == [("a", 1)]


def test_append_with_batch_id_is_idempotent_even_after_rewrite(table, pairs):
    table.append(pairs(("a", 1)), "first")
    table.append(pairs(("a", 1)), "first")
    table.replace(table.read())
    table.append(pairs(("a", 1)), "first")
    table.append(pairs(("b", 2)), "second")
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]


def test_reads_have_snapshot_isolation(table, pairs):
    table.append(pairs(("a", 1)))
    snapshot_df = table.read()
    table.append(pairs(("b", 2)))
    table.replace(pairs(("c", 3)))
    assert collect_sorted(snapshot_df) == [("a", 1)]


def test_failed_write_is_rolled_back(table, pairs, tmp_path):
    table.replace(pairs(("a", 1)))
    failing_df = table.read().withColumn("amount", F.raise_error("stopped").cast("int"))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["snapshot-000001"]


def test_staged_rows_are_committed_only_on_success(table, pairs):
    with pytest.raises(InterruptedError), table.appending(pairs(("a", 1))):
        raise InterruptedError
    with table.appending(pairs(("b", 2))) as staged_df:
        assert (
            collect_sorted(staged_df) == [("b", 2)]
            and collect_sorted(table.read()) == []
        )
    assert collect_sorted(table.read()) == [("b", 2)]


def test_upsert_treats_null_keys_as_equal(table, pairs):
    table.upsert(pairs((None, 1), ("a", 2)), ["name"])
    table.upsert(pairs((None, None), ("b", 3)), ["name"])
    assert collect_sorted(table.read()) == [(None, None), ("a", 2), ("b", 3)]


def test_update_can_set_null_and_inserts_nothing(table, pairs):
    table.replace(pairs(("a", 1), ("b", 2)))
    table.update(pairs(("a", None), ("c", 3)), "name")
    assert collect_sorted(table.read()) == [("a", None), ("b", 2)]


def test_partition_values_round_trip_as_strings(spark, tmp_path, pairs):
    rows = [("", 1), ("007", 2), ("Zoë/a=b %", 3)]
    table = Table(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, partition_by=["name"])
    table.replace(pairs(*rows))
    assert collect_sorted(table.read()) == rows


def test_writer_prunes_only_its_own_snapshots(
    spark, table, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr("postpulse.sources.tables.KEPT_VERSIONS", 2)
    Table(spark, str(tmp_path), NAME_AMOUNT_SCHEMA).replace(pairs(("earlier run", 0)))
    for amount in range(4):
        table.replace(pairs(("a", amount)))
    assert sorted(int(path.name[-6:]) for path in tmp_path.iterdir()) == [1, 4, 5]


def test_only_changed_partitions_are_rewritten(spark, tmp_path, pairs):
    rows = [("", 1), ("Zoë/a=b %", 2), ("kept", 3)]
    table = Table(
        spark,
        str(tmp_path),
        NAME_AMOUNT_SCHEMA,
        ["name"],
        base=lambda: pairs(("base", 0), ("old", 0)),
    )
    table.append(pairs(*rows))
    table.update(pairs(("", 4), ("Zoë/a=b %", 5), ("base", 6)), "name")
    table.append(pairs(("base", 7)))
    table.upsert(pairs(("", 8), ("new", 9)), ["name"])
    expected = {("", 8), ("Zoë/a=b %", 5), ("base", 6), ("base", 7)}
    expected |= {("kept", 3), ("new", 9), ("old", 0)}
    assert collect_sorted(table.read()) == sorted(expected)
    assert (
        len(list(tmp_path.glob("rewrites-*/version=*/name=*"))) == 5
        and not table.superseded()
    )

    table.replace(table.read())
    assert (
        collect_sorted(table.read()) == sorted(expected)
        and len(table.superseded()) == 4
    )


def test_rewrite_is_pruned_only_when_all_its_partitions_are_superseded(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("postpulse.sources.tables.KEPT_VERSIONS", 2)
    table = Table(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
    table.upsert(pairs(("quiet", 0), ("busy", 0)), ["name"])
    for amount in range(4):
        table.upsert(pairs(("busy", amount)), ["name"])
    assert sorted(path.name[-1] for path in tmp_path.glob("*/version=*")) == [
        "1",
        "4",
        "5",
    ]
    assert collect_sorted(table.read()) == [("busy", 3), ("quiet", 0)]


def test_archive_date_filter_prunes_partitions(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    archive = Warehouse(spark, str(tmp_path), str(tmp_path)).table("post_archive")
    timestamps = enumerate([NOON, after(86_400), None])
    posts = [
        {"archive_id": n, "subject": "ada", "created_at": created_at}
        for n, created_at in timestamps
    ]
    archive.append(make_df(spark, archive.schema, posts))
    archive.update(make_df(spark, "archive_id long, likes int", [(2, 5)]), "archive_id")
    assert collect_sorted(archive.read(), "archive_id", "likes") == [
        (0, None),
        (1, None),
        (2, 5),
    ]
    single_day_df = archive.read("post_date = '2024-04-02'")
    assert collect_sorted(single_day_df, "archive_id") == [(1,)]
    partition_filters = re.findall(
        r"PartitionFilters: (.*), PushedFilters", final_plan(single_day_df)
    )
    assert partition_filters and all(
        "2024-04-02" in filters for filters in partition_filters
    )


def test_warehouse_overlays_writes_on_input_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", labeled_posts=[(1, "plain", 1)])

    def append_and_read_ids(warehouse, example_id):
        df = make_df(spark, schemas.LABELED_POST_SCHEMA, [(example_id, "added", 0)])
        warehouse.table("labeled_posts").append(df)
        return [
            example_id
            for (example_id,) in collect_sorted(
                warehouse.read("labeled_posts"), "example_id"
            )
        ]

    assert append_and_read_ids(
        Warehouse(spark, data_dir, f"file://{data_dir}/"), 2
    ) == [1, 2]
    assert append_and_read_ids(
        Warehouse(spark, data_dir, str(tmp_path / "out")), 3
    ) == [1, 2, 3]
    assert append_and_read_ids(Warehouse(spark, data_dir), 4) == [1, 2, 4]
    assert Warehouse(spark, data_dir).read("labeled_posts").count() == 2


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="lexicon"):
        Warehouse(spark, str(tmp_path)).read("lexicon")


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_path).parent == Path(checkpoint_dir)


def test_only_temporary_tables_are_deleted_on_context_exit(spark, pairs):
    with temporary_tables(spark) as materialize:
        temp_df = materialize(pairs(("a", 1)))
        pinned_df = pin_as_table(pairs(("b", 2)))
        files = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
        assert collect_sorted(temp_df) == [("a", 1)] and all(
            file.exists() for file in files
        )
    assert not any(file.exists() for file in files)
    assert collect_sorted(pinned_df) == [("b", 2)]
