import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orgweave.llm import jobs, sharding
from tests.helpers import configured, get_final_plan, read_table
from tests.llm.corpora import with_extra_columns, documents, make_edge_case_rows


def smallest_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, num_shards)


def assert_optimal(rows, num_shards):
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        text = (row.text or "").encode()
        assert row.size == len(text) + 16 and 0 <= row.shard < num_shards
        group_sizes[hashlib.sha256(text).digest()] += row.size
        shards_by_group[hashlib.sha256(text).digest()].add(row.shard)
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    ordered_shards = [
        shard for key in sorted(group_sizes) for shard in shards_by_group[key]
    ]
    assert len(ordered_shards) == len(group_sizes) and ordered_shards == sorted(
        ordered_shards
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == smallest_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], num_shards
    )
    return shard_sizes


@pytest.mark.parametrize("shards, page_groups", [(1, 256), (5, 2), (12, 8), (12, 256)])
def test_minimizes_largest_shard_size(spark, shards, page_groups):
    rng = random.Random(shards)
    texts = [f"{i} " + "é" * int(rng.lognormvariate(4, 1.2)) for i in range(120)]
    docs_df = documents(spark, enumerate(texts + rng.choices(texts[:10], k=40)))
    rows = sharding.assign_shards(docs_df, shards, page_groups).collect()
    assert sorted(row.doc_id for row in rows) == list(range(160))
    assert len(assert_optimal(rows, shards)) == shards


def test_handles_edge_case_rows_and_more_shards_than_groups(spark):
    docs_df = with_extra_columns(
        documents(spark, make_edge_case_rows()), "size shard cell rows"
    )
    sharded_df = sharding.assign_shards(docs_df, 40)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    rows = sharded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert_optimal(rows, 40)
    assert sharding.assign_shards(docs_df.limit(0), 3).isEmpty()


def test_skewed_group_gets_slots_across_tasks_without_python_udfs(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = sharding.assign_shards(docs_df, 6).withColumn(
            "task", F.spark_partition_id()
        )
        assert not [
            keyword
            for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
            if keyword in get_final_plan(sharded_df)
        ]
        rows = sharded_df.collect()
    assert max(Counter(row.task for row in rows).values()) < 5_000
    assert sorted(row.slot for row in rows if row.text == "copy") == list(range(10_000))


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        documents(spark, ((doc_id, f"text {doc_id:02d}") for doc_id in range(30))),
        3,
        str(tmp_path / "out"),
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / "out" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(10))


def test_job_reports_document_metadata_and_uses_all_shards(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table(sample_dir, "documents")
    }
    rows = jobs.shard_assignments(spark, sample_dir).collect()
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(40))
