"""Table storage and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import make_df
from tests.compare import assert_same_rows
from timebraid.session import run_concurrently
from timebraid.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from timebraid.sources.tables import AppendTable, VersionedTable

SCHEMA = "key string, value int"


def make_failing_df(spark):
    value = when(col("id") < 7, 1).otherwise(raise_error("lost executor"))
    return spark.range(8).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )


def test_append_is_atomic_and_idempotent_per_part(spark, home):
    table = AppendTable(home, SCHEMA)
    assert_same_rows(table.read(), [])
    with pytest.raises(Exception, match="lost executor"):
        table.append(make_failing_df(spark), "first")
    assert_same_rows(table.read(), [])
    assert (home / "_pending").names() == []
    for part, value in (("first", 1), ("second", 2), ("first", 3)):
        table.append(make_df(spark, [("a", value)], SCHEMA), part)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])


@pytest.mark.parametrize("part", ["", "_hidden", "../outside", "a/b", "12:00"])
def test_append_rejects_invalid_part_name(spark, home, part):
    with pytest.raises(ValueError, match="part"):
        AppendTable(home, SCHEMA).append(make_df(spark, [], SCHEMA), part)


def test_upsert_overwrites_by_key_and_ignores_repeated_version(spark, home):
    table = VersionedTable(home, SCHEMA, key=["key"])
    table.upsert(make_df(spark, [("a", 1), ("b", 1)], SCHEMA), 3)
    table.upsert(make_df(spark, [("b", None), ("c", 2)], SCHEMA), 5)
    table.upsert(make_df(spark, [("a", 9)], SCHEMA), 5)
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 2)])
    assert_same_rows(table.read(before=5), [("a", 1), ("b", 1)])
    assert_same_rows(table.read(before=3), [])
    assert_same_rows(table.read(only=lambda df: df.where("key = 'b'")), [("b", None)])


def test_failed_write_preserves_previous_version(spark, home):
    table = VersionedTable(home, SCHEMA)
    table.replace(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(make_failing_df(spark))
    assert_same_rows(table.read(), [("a", 1)])


def test_upserts_store_only_deltas_until_compaction(spark, home):
    VersionedTable(home, SCHEMA, key=["key"]).upsert(
        make_df(spark, [("first", 0), (None, 0)], SCHEMA)
    )
    table = VersionedTable(home, SCHEMA, key=["key"])
    for n in range(1, 9):
        table.upsert(make_df(spark, [(f"k{n % 2}", n), (None, n)], SCHEMA))
        if n % 3 == 0:
            table.compact()
    assert_same_rows(table.read(), [("first", 0), ("k0", 8), ("k1", 7), (None, 8)])
    # Cleanup of superseded versions skips the one created by another writer.
    version_row_counts = [
        (int(name.partition(".")[0]), (home / name).read(SCHEMA).count())
        for name in home.names()
    ]
    assert version_row_counts == [
        (0, 2),
        (3, 4),
        (4, 2),
        (5, 2),
        (6, 4),
        (6, 2),
        (7, 2),
        (8, 2),
    ]


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "test")),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
    assert unscoped_folder.path.startswith(get_shared_folder(spark).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
