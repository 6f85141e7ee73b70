"""Tests for TableStore guarantees and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.sources.location import Location
from starsift.sources.store import FOLDERS_PER_MERGE, TableStore
from starsift.sources.versions import HINT_FILE
from starsift.workspace import create_scratch_folder, get_shared_folder
from tests.support import assert_same_rows, create_dataframe, to_tuples

SCHEMA = "name string, n int"


def test_publish_replaces_table_without_affecting_existing_readers(spark, store):
    snapshot_df = store.publish("counts", create_dataframe(spark, SCHEMA, [("a", 1)]))
    store.publish("counts", create_dataframe(spark, "other double", [(2.5,)]))
    assert to_tuples(snapshot_df) == [("a", 1)]
    assert to_tuples(store.read("counts")) == [(2.5,)]
    assert [Path(path).name for path in store.superseded()] == ["v0000000001"]


def test_new_session_reads_tables_by_name(spark, store):
    store.publish_all({"one": spark.range(3), "two": spark.range(2, 5)})
    reopened_store = TableStore(spark.newSession(), store.root.path)
    assert reopened_store.tables() == ["one", "two"]
    assert to_tuples(reopened_store.sql("SELECT id FROM one JOIN two USING (id)")) == [
        (2,)
    ]


def test_failed_write_is_not_visible_to_readers(spark, store):
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 90).isNull()
    )
    store.publish("kept", spark.range(1))
    for name in ("kept", "new"):
        with pytest.raises(Exception, match="is not true"):
            store.publish(name, failing_df)
    assert store.tables() == ["kept"] and to_tuples(store.read("kept")) == [(0,)]
    assert store.publish("new", spark.range(2)).count() == 2


def test_uncommitted_files_are_not_visible_to_readers(spark, store):
    store.append("numbers", spark.range(1))
    spark.range(5, 9).write.parquet(f"{store.root.path}/numbers/v0000000002")
    assert to_tuples(store.read("numbers")) == [(0,)] and store.superseded() == []
    store.append("numbers", spark.range(1, 2))
    assert_same_rows(store.read("numbers"), [(0,), (1,)])
    assert [Path(path).name for path in store.superseded()] == ["v0000000002"]


def test_writes_are_idempotent_per_batch_id(spark, store):
    for batch_id, n in [(0, 1), (1, 2), (1, 3)]:
        store.append(
            "log", create_dataframe(spark, SCHEMA, [("a", n)]), batch_id=batch_id
        )
        store.upsert(
            "latest",
            create_dataframe(spark, SCHEMA, [("a", n)]),
            ["name"],
            batch_id=batch_id,
        )
    assert_same_rows(store.read("log"), [("a", 1), ("a", 2)])
    assert to_tuples(store.read("latest")) == [("a", 2)]


def test_upserts_insert_update_and_delete_across_compaction(spark, store):
    expected = {}
    for step in range(FOLDERS_PER_MERGE + 3):
        changes = {
            None: step,
            f"k{step % 4}": step,
            f"k{(step + 2) % 4}": -1,
            f"u{step}": None,
        }
        store.upsert(
            "t",
            create_dataframe(spark, SCHEMA, changes.items()),
            ["name"],
            delete=F.col("n") < 0,
        )
        expected = {name: n for name, n in (expected | changes).items() if n != -1}
        if step % 3 == 0:
            assert_same_rows(store.read("t"), expected.items())
    assert len(store.superseded()) == FOLDERS_PER_MERGE + 1


def test_appends_use_tiered_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("starsift.sources.store.FOLDERS_PER_MERGE", 3)
    for batch_id in range(9 + 3 + 2):
        store.append(
            "log",
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id=batch_id,
        )
    assert list(store.state("log").tiers.values()) == [2, 1, 0, 0]
    assert_same_rows(store.read("log"), spark.range(14))


def test_small_upserts_never_rewrite_a_large_table(spark, store, monkeypatch):
    monkeypatch.setattr("starsift.sources.store.FOLDERS_PER_MERGE", 2)
    store.upsert(
        "t", spark.range(5000).selectExpr("md5(string(id)) name", "int(id) n"), ["n"]
    )
    for step in range(5):
        changes_df = create_dataframe(
            spark, SCHEMA, [(None, step + 1), (f"step {step}", 0)]
        )
        store.upsert("t", changes_df, ["n"], delete=F.isnull("name"))
    assert (
        store.state("t").rows == ["v0000000001"] and len(store.state("t").changes) == 2
    )
    assert to_tuples(store.read("t").where("n <= 5")) == [("step 4", 0)]


def test_overwrites_only_partitions_present_in_input(spark, store):
    for rows in ([("a", 1), ("b", 12), ("c", 13)], [("d", 14), ("e", 25)]):
        store.replace_partitions(
            "t", create_dataframe(spark, SCHEMA, rows), F.expr("n div 10")
        )
    assert_same_rows(store.read("t"), [("a", 1), ("d", 14), ("e", 25)])
    assert_same_rows(store.read("t", partitions={0, 2, 3}), [("a", 1), ("e", 25)])
    assert store.superseded() == []


@pytest.mark.parametrize(("hint", "listings"), [("v0000000001", 0), ("v000", 1)])
def test_valid_version_hint_avoids_directory_listing(
    spark, store, monkeypatch, hint, listings
):
    for row_count in (1, 2, 3):
        store.publish("t", spark.range(row_count))
    (store.root / "t" / HINT_FILE).write_text(hint)
    list_dir, calls = Location.children, []
    monkeypatch.setattr(
        Location, "children", lambda folder: calls.append(1) or list_dir(folder)
    )
    assert store.read("t").count() == 3 and len(calls) == listings


def test_create_initializes_empty_table_and_is_idempotent(spark, store):
    store.create("t", SCHEMA)
    assert store.read("t").dtypes == [("name", "string"), ("n", "int")]
    assert store.read("t").isEmpty()
    store.append("t", create_dataframe(spark, SCHEMA, [("a", 1)]))
    store.create("t", SCHEMA)
    assert store.read("t").count() == 1


def test_rejects_invalid_operations(spark, store):
    df = create_dataframe(spark, SCHEMA, [("a", 1)])
    store.upsert("t", df, ["name"])
    with pytest.raises(LookupError, match="no table 'absent'"):
        store.read("absent")
    with pytest.raises(ValueError, match="not a valid table name"):
        store.publish("../outside", df)
    with pytest.raises(ValueError, match="has the columns"):
        store.upsert("t", df.drop("n"), ["name"])
    with pytest.raises(ValueError, match="is kept by"):
        store.upsert("t", df, ["n"])
    with pytest.raises(ValueError, match="upsert into it"):
        store.append("t", df)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
