import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from garrigue.llm.queries import simhash_components
from garrigue.llm.simhash import (
    SimHashSettings,
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from garrigue.operators.components import connected_components
from tests.llm.corpus import (
    documents,
    load_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    hash_bits = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
    ) & 1
    return sum(
        1 << bit
        for bit, count in enumerate(hash_bits.sum(0))
        if 2 * count > len(hashes)
    )


def reference_connected_components(fingerprints, radius=3):
    """Map each ID to the smallest ID in its component, using all-pairs Hamming distances."""
    ids = sorted(fingerprints)
    values = np.array([fingerprints[i] % 2**64 for i in ids], np.uint64)
    components = {}
    for root in range(len(ids)):
        stack = [root]
        while stack:
            if ids[node := stack.pop()] not in components:
                components[ids[node]] = ids[root]
                stack.extend(
                    np.flatnonzero(np.bitwise_count(values ^ values[node]) <= radius)
                )
    return components


@pytest.mark.parametrize(
    "radius, bits", [(0, -1), (2, -1), (3, -1), (3, 0xF0F00001), (4, 0xFFFFF)]
)
def test_masks_cover_all_bit_flip_combinations(radius, bits):
    masks = covering_masks(radius, bits)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask and not mask & ~bits for mask in masks
    )
    for flipped in combinations([1 << p for p in range(64) if bits >> p & 1], radius):
        assert any(not mask & sum(flipped) for mask in masks)


def test_simhash_components_matches_brute_force(spark, data_dir):
    input_rows = load_input_rows(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in input_rows}
    components = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_tuples(simhash_components(spark, data_dir)) == expected


@pytest.mark.parametrize("bucket_limit", [8, 5000])
def test_links_dense_cluster_and_chain_exactly_regardless_of_bucket_limit(
    spark, bucket_limit
):
    rng = random.Random(5)
    cluster = {-(2**63) + (rng.getrandbits(22) << 9) for _ in range(900)}
    chain = {(1 << 3 * step) - 1 for step in range(21)}
    fingerprints = dict(
        enumerate(rng.sample(sorted(cluster | chain), len(cluster | chain)))
    )
    nodes_df = create_df(spark, "node bigint, fingerprint bigint", fingerprints.items())
    edges_df = link_fingerprints(nodes_df, SimHashSettings(bucket_limit=bucket_limit))
    actual = {
        **{node: node for node in fingerprints},
        **dict(connected_components(edges_df).collect()),
    }
    assert actual == reference_connected_components(fingerprints)
    assert 100 < len(set(actual.values())) < 850


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(150_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "É é",
        "é é",
        "a b c\x0bd",
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), (5, "É é"), (4, "ONE"), (None, "One"), (None, None)]
    input_df = with_clashing_columns(
        documents(spark, rows), "id", "row", "words", "fingerprint", "h"
    )
    groups = near_duplicate_groups(input_df).orderBy("doc_id").collect()
    assert [row.fingerprint % 2**64 for row in groups] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in groups] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 8]
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")] == [
        None,
        None,
        0,
        3,
        5,
        6,
        7,
        8,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
