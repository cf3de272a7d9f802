"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

See Pagh, "Locality-sensitive hashing without false negatives" (2016). Each bit position is assigned
a non-zero vector of ``radius + 1`` bits, and each such vector ``v`` defines a mask of the positions
whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal
to all of them, so two fingerprints within the Hamming radius collide under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.llm.batches import flat, list_lengths, lengths_to_offsets
from garrigue.operators.components import connected_components, union_edges
from garrigue.session import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle length (``shingle_words``) and maximum Hamming distance for a match (``radius``).

    ``bucket_limit`` caps the number of fingerprints compared pairwise in one bucket. It affects the
    plan but not the result: oversized buckets are rehashed on the bits that still vary within them.
    """

    shingle_words: int = 3
    radius: int = 3
    bucket_limit: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_limit < 2**self.radius
        ):
            raise ValueError(
                "Need shingle_words >= 1, radius >= 0 and bucket_limit >= 2**radius."
            )


def near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the 64-bit ``fingerprint``, ``component_id`` and ``n_rows`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component. The full text is
    hashed, with only A-Z lowercased. A text shorter than one shingle forms a single shingle; null
    or blank text gets fingerprint 0 and is matched like any other. Rows with the same id pool their
    shingles into one document, so duplicating a row changes only ``n_rows``. Rows with a null id
    are ignored.
    """
    fingerprints = materialize(
        _compute_fingerprints(documents, settings.shingle_words, id_column, text_column)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(link_fingerprints(nodes, settings))
    labels = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each group to its first row by id, then text. Rows with a null id are kept."""
    groups = near_duplicate_groups(documents, settings, id_column, text_column)
    duplicates = groups.where("doc_id != component_id OR n_rows > 1")
    duplicates = materialize(
        duplicates.selectExpr("doc_id AS id", "doc_id = component_id AS stays_once")
    )
    rows = documents.select(
        F.col(quoted(id_column)).alias("id"),
        F.struct(*map(quoted, documents.columns)).alias("row"),
    )
    repeated_id_rows = rows.join(duplicates.where("stays_once"), "id", "left_semi")
    sort_key = F.struct(F.col("row")[text_column], F.to_json("row"))
    deduplicated = repeated_id_rows.groupBy("id").agg(
        F.min_by("row", sort_key).alias("row")
    )
    return (
        rows.join(duplicates, "id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def covering_masks(radius: int, bits: int = -1) -> list[int]:
    """Return signed submasks of ``bits`` such that any ``radius`` bits are unset in some mask."""
    positions = [position for position in range(64) if bits >> position & 1]
    # Sort unit vectors first so that no mask is empty given more than ``radius`` positions.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    masks = [
        sum(((u & v).bit_count() & 1) << p for p, u in zip(positions, cycle(vectors)))
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges ``(a, b)`` between ``(node, fingerprint)`` rows with distinct fingerprints.

    Only a spanning forest of each bucket is emitted, which gives the same connected components as
    all pairs within the radius. Each rehashing round roughly halves a bucket's varying bits.
    """
    radius = settings.radius
    limit = settings.bucket_limit

    @F.arrow_udf("array<bigint>")
    def compute_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [covering_masks(radius, bits) for bits in varying_bits.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    all_masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in covering_masks(radius))
    )
    members = nodes.withColumns({"bucket": F.lit(0), "masks": all_masks})
    candidate_dfs = []
    while True:
        members = members.withColumn("mask", F.explode("masks")).selectExpr(
            "node",
            "fingerprint",
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.expr("count(*) AS size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        collisions = materialize(bucket_stats.where("size > 1"))
        candidate_dfs.append(
            members.join(collisions.where(f"size <= {limit}"), "bucket", "left_semi")
        )
        oversized = collisions.where(f"size > {limit}")
        if oversized.isEmpty():
            break
        refined_masks = oversized.select(
            "bucket", compute_masks("varying").alias("masks")
        )
        members = materialize(members.join(refined_masks, "bucket"))

    buckets = reduce(DataFrame.unionByName, candidate_dfs).groupBy("bucket")
    bucket_members = buckets.agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("members")
    )
    return bucket_members.select("members.node", "members.fingerprint").mapInArrow(
        lambda batches: _find_spanning_edges(batches, radius), "a bigint, b bigint"
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = flat(batch["fingerprint"]).view(np.uint64)
        nodes, node_indices = np.unique(flat(batch["node"]), return_inverse=True)
        sizes = list_lengths(batch["node"])
        bucket_end = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        roots = np.arange(len(nodes))
        left = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= radius
            ]
            roots = union_edges(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    text = F.translate(
        F.coalesce(quoted(text_column), F.lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    words = documents.select(
        F.col(quoted(id_column)).cast("bigint").alias("doc_id"),
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
    ).where("doc_id IS NOT NULL")
    start_expr = f"explode(sequence(1, greatest(size(words) - {shingle_words - 1}, 1)))"
    shingles = words.withColumn("start", F.expr(start_expr)).selectExpr(
        "doc_id",
        "start",
        f"if(size(words) > 0, xxhash64(concat_ws(' ', slice(words, start, {shingle_words}))), NULL) AS h",
    )
    # Pack two counters into each sum: bit i in the low 32 bits and bit i + 32 in the high 32 bits.
    packed_sums = (
        f"sum(shiftrightunsigned(h, {i}) & {2**32 + 1}) AS sum_{i}" for i in range(32)
    )
    totals = "count_if(start = 1) AS n_rows", "count(h) AS n"
    votes = shingles.groupBy("doc_id").agg(*map(F.expr, (*totals, *packed_sums)))
    bit_counts = (
        f"shiftright(sum_{bit % 32}, {bit & 32}) & {2**32 - 1}" for bit in range(64)
    )
    bits = (
        f"if(2 * ({count}) > n, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    )
    fingerprint = (
        f"aggregate(array({', '.join(bits)}), 0L, (found, bit) -> found | bit)"
    )
    return votes.selectExpr("doc_id", f"{fingerprint} AS fingerprint", "n_rows")
