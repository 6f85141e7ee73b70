"""Test that rendezvous hashing respects shard weights and minimizes row reassignment."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.llm import jobs
from starsift.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpora import collect_by_id, read_texts
from tests.support import assert_same_rows, create_dataframe, settings, to_tuples


def count_shard_moves(
    spark, old_weights: list[float], new_weights: list[float]
) -> Counter:
    shard_columns = [
        rendezvous_shard("id", weights) for weights in (old_weights, new_weights)
    ]
    return Counter(to_tuples(spark.range(60_000).select(*shard_columns)))


def test_job_assigns_contiguous_slots_to_all_documents(spark, corpus_dir):
    rows = collect_by_id(jobs.shard_assignments(spark, corpus_dir))
    texts = read_texts(corpus_dir)
    slots_by_shard = defaultdict(list)
    assert set(rows) == set(texts)
    for doc_id, row in rows.items():
        assert row["size"] == len((texts[doc_id] or "").encode()) + 8
        assert 0 <= row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_moves_only_its_weighted_share(spark):
    move_counts = count_shard_moves(spark, [1, 2, 5], [1, 2, 5, 2])
    expected = {
        (0, 0): 6000,
        (1, 1): 12_000,
        (2, 2): 30_000,
        (0, 3): 1500,
        (1, 3): 3000,
        (2, 3): 7500,
    }
    assert move_counts == pytest.approx(expected, rel=0.08)


def test_removing_shard_reassigns_only_its_rows(spark):
    assert set(count_shard_moves(spark, [1, 1, 1], [1, 0, 1])) == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


def test_hot_key_slot_assignment_is_parallel_and_deterministic(spark):
    def collect_assignments(num_partitions: int) -> list[tuple]:
        conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(spark, conf):
            sharded_df = assign_shards(
                spark.range(20_000), [8, 1, 1], F.expr("id % 3"), record="id"
            )
            return to_tuples(sharded_df.select("*", F.spark_partition_id()))

    many_partition_rows = collect_assignments(40)
    few_partition_rows = collect_assignments(3)
    assert max(Counter(row[-1] for row in many_partition_rows).values()) < 20_000 / 8
    assert_same_rows(
        [row[:-1] for row in many_partition_rows],
        [row[:-1] for row in few_partition_rows],
    )


def test_duplicate_null_keys_share_a_shard(spark):
    sharded_df = assign_shards(
        create_dataframe(spark, "doc_id long", [(None,), (None,), (None,)]), [1] * 5
    )
    assert sorted(to_tuples(sharded_df.select("slot"))) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard("id", weights)


def test_output_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), [1, 1], "id"), str(tmp_path / "out"), 100
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and slots[0] % 100 == 0
        for slots in slots_per_file
    )
