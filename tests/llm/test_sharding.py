import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import xxhash

from garrigue.llm.queries import shard_manifest
from garrigue.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import load_input_rows, with_clashing_columns
from tests.support import create_df, setting, collect_tuples

DDL = "doc_id bigint, source string, text string"
SOURCES = ["hot"] * 400 + ["mid"] * 150 + ["small"] * 33 + [None] * 20
ROWS = [(doc_id, source, f"text {doc_id}") for doc_id, source in enumerate(SOURCES)]


def seeded_hash(value, seed):
    seed_hash = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    return xxhash.xxh64_intdigest(value, seed_hash)


def reference_shard_assignments(rows, n_shards, seed):
    ids_by_source = defaultdict(list)
    for doc_id, source, _ in rows:
        ids_by_source["" if source is None else f"+{source}"].append(doc_id)
    relative_ranks = []
    for source, ids in ids_by_source.items():
        ids.sort(
            key=lambda doc_id: seeded_hash(doc_id.to_bytes(8, "little"), seed) ^ 2**63
        )
        offset = (seeded_hash(source.encode(), seed) >> 11) / 2**53
        relative_ranks += [
            ((rank + offset) / len(ids), doc_id) for rank, doc_id in enumerate(ids)
        ]
    shard_sizes, assignments = Counter(), []
    for position, (_, doc_id) in enumerate(sorted(relative_ranks)):
        shard = position * n_shards // len(rows)
        assignments.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    return sorted(assignments)


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == sorted(
        (shard, n) for shard in sizes for n in range(sizes[shard])
    )
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_assignments_match_reference_regardless_of_partitioning(spark):
    for n_partitions, seed in ((1, 42), (7, 42), (7, 5)):
        with setting(spark, "spark.sql.shuffle.partitions", n_partitions):
            sharded_df = assign_shards(
                create_df(spark, DDL, ROWS).repartition(n_partitions), 7, seed=seed
            )
            assert collect_tuples(
                sharded_df, "doc_id", "shard", "slot"
            ) == reference_shard_assignments(ROWS, 7, seed)


def test_each_shard_preserves_source_distribution(spark, data_dir):
    input_rows = load_input_rows(data_dir, "documents", "doc_id", "text", "source")
    manifest = shard_manifest(spark, data_dir).collect()
    assert {(row.doc_id, row.size, row.text_crc32) for row in manifest} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text, _ in input_rows
    }
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in manifest], 8)
    row_counts = Counter((row.source, row.shard) for row in manifest)
    for source, total in Counter(source for *_, source in input_rows).items():
        assert all(
            abs(row_counts[source, shard] - total / 8) <= 3 for shard in range(8)
        )


def test_distributes_single_row_sources_across_shards(spark):
    rows = [
        (doc_id, "big" if doc_id < 800 else f"own {doc_id}", "")
        for doc_id in range(1000)
    ]
    singletons_df = assign_shards(create_df(spark, DDL, rows), 4).where(
        "source != 'big'"
    )
    assert all(
        30 <= count <= 70
        for _, count in collect_tuples(singletons_df.groupBy("shard").count())
    )


def test_preserves_edge_case_rows_and_colliding_columns(spark):
    rows = (
        [(None, None, None)] * 3
        + [(1, "", "")] * 2
        + [(1, "", "x" * 10**6), (2, "a", None)]
    )
    input_df = with_clashing_columns(
        create_df(spark, DDL, rows), "row", "key", "count", "band", "shard"
    )
    sharded_df = assign_shards(input_df, 3)
    assert collect_tuples(sharded_df.drop("shard", "slot")) == collect_tuples(
        input_df.drop("shard")
    )
    assert_balanced_and_contiguous(collect_tuples(sharded_df, "shard", "slot"), 3)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    sharded_df = assign_shards(create_df(spark, DDL, ROWS[:3]), 8)
    assert_balanced_and_contiguous(collect_tuples(sharded_df, "shard", "slot"), 8)
    assert assign_shards(create_df(spark, DDL, []), 8).isEmpty()


def test_output_files_are_sorted_by_slot(spark, out_dir):
    sharded_df = assign_shards(create_df(spark, DDL, ROWS), 3)
    write_shards(sharded_df, out_dir)
    assert collect_tuples(
        spark.read.parquet(out_dir), *sharded_df.columns
    ) == collect_tuples(sharded_df)
    for file in Path(out_dir).glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
