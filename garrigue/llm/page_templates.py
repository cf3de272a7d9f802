"""Extract the main text of web pages by inferring each host's template.

See Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). Tokens generated by
the same part of a template occur equally often on every page, so they are grouped into equivalence
classes by their occurrence vectors over the host's pages. Each vector is represented as a sum of
hashes, which Spark partially aggregates, so no single task has to hold all of a host's pages. Each
page receives only the classes of its own tokens. Classes that are ordered and properly nested form
its template, and the remaining text blocks are its slots. The article is selected from the slots.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import to_columns
from garrigue.llm.batches import split_by_bytes
from garrigue.llm.page_slots import extract_article_blocks, content_fingerprint
from garrigue.llm.page_tokens import Page, PageParser, is_tag
from garrigue.operators.skew import skew_aware_join
from garrigue.session import materialize

# Maximum number of class tokens to broadcast. Above this, tokens and pages are shuffled.
BROADCAST_TOKENS = 1_000_000

_HOST_PATTERN = r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^:/?#]+)"
_BATCH_BYTES = 2 << 20
# A class member: three columns that identify and rank the class, the token's position, and the token.
_MEMBER_COLUMNS = "support", "size", "head", "place", "token"


def deduce_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Return one row per ``host`` and token equivalence class in ``pages(page_id, url, html)``.

    Each class lists its ``tokens`` in their typical order. Its ``support`` is the number of pages it
    occurs on, which must be at least ``min_pages`` regardless of the host's size.
    """
    tokens = _with_host(pages).select("host", "page_id", _page_tokens())
    vectors = tokens.groupBy("host", "token").agg(
        *to_columns(
            "count(*) AS support",
            "sum(hash(page_id, times)) AS vector",
            "sum(first) AS place",
        )
    )
    return (
        vectors.where(f"support >= {min_pages} AND host IS NOT NULL")
        .groupBy("host", "support", "vector")
        .agg(F.expr("sort_array(collect_list(struct(place, token))).token AS tokens"))
        .drop("vector")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages(page_id, url, html)``.

    The text consists of the article's blocks in document order, separated by blank lines, with HTML
    entities decoded and whitespace collapsed. Templates are inferred from ``pages`` if not provided.
    No rows are dropped or truncated; null pages, empty pages and pages without an article yield an
    empty string. Pages with no host, or whose host has too few pages to infer a template, are
    extracted using their markup alone.
    """
    if templates is None:
        # Coalesce to avoid a tiny file per shuffle partition: there are far fewer classes than tokens.
        n_cores = pages.sparkSession.sparkContext.defaultParallelism
        templates = materialize(deduce_templates(pages).coalesce(n_cores))
    members = templates.selectExpr(
        "host",
        "support",
        "size(tokens) AS size",
        "tokens[0] AS head",
        "posexplode(tokens) AS (place, token)",
    )
    extract = (
        _extract_with_broadcast
        if members.count() <= BROADCAST_TOKENS
        else _extract_with_join
    )
    return extract(_with_host(pages), members)


def _extract_with_broadcast(pages: DataFrame, members: DataFrame) -> DataFrame:
    """Extract text using a map-side lookup of each page's tokens in the broadcast class members."""
    lookup = (
        members.selectExpr("xxhash64(host) ^ token AS key", *_MEMBER_COLUMNS)
        .toArrow()
        .sort_by("key")
    )
    broadcast_lookup = pages.sparkSession.sparkContext.broadcast(
        np.array(lookup.columns, np.int64)
    )

    def extract_page(page: Page, host_hash: int) -> str:
        keys = broadcast_lookup.value[0]
        fields = broadcast_lookup.value[1:]
        page_keys = np.array([*{*page.tokens, content_fingerprint(page)}]) ^ host_hash
        starts, ends = (
            np.searchsorted(keys, page_keys, side) for side in ("left", "right")
        )
        return _extract_page_text(page, fields[:, starts[starts < ends]].T.tolist())

    @F.arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parser = PageParser()
        for htmls, host_hashes in batches:
            for chunk in split_by_bytes(htmls, _BATCH_BYTES):
                pairs = zip(htmls[chunk].tolist(), host_hashes[chunk].tolist())
                yield pa.array(
                    [
                        extract_page(parser.read(html), host_hash)
                        for html, host_hash in pairs
                    ]
                )

    return pages.select(
        "page_id", "url", extract_text("html", F.xxhash64("host")).alias("text")
    )


def _extract_with_join(pages: DataFrame, members: DataFrame) -> DataFrame:
    """Extract text by joining page tokens to class members and aggregating the matches per page."""

    @F.arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parser = PageParser()
        for htmls, member_lists in batches:
            for chunk in split_by_bytes(htmls, _BATCH_BYTES):
                pairs = zip(htmls[chunk].tolist(), member_lists[chunk].tolist())
                yield pa.array(
                    [
                        _extract_page_text(parser.read(html), page_members or [])
                        for html, page_members in pairs
                    ]
                )

    pages = pages.withColumn("page", F.xxhash64("page_id", "url", "html"))
    tokens = pages.select("host", "page", _page_tokens()).select(
        "host", "page", "token"
    )
    members_by_page = (
        skew_aware_join(tokens, members, ["host", "token"], "inner")
        .groupBy("host", "page")
        .agg(F.collect_set(F.array(*_MEMBER_COLUMNS)).alias("held"))
    )
    joined = skew_aware_join(pages, members_by_page, ["host", "page"])
    return joined.select("page_id", "url", extract_text("html", "held").alias("text"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    return pages.select("page_id", "url", "html", host.alias("host"))


def _page_tokens() -> Column:
    """Explode ``html`` into one row per distinct ``token``, with its count and first-occurrence rank."""

    @F.arrow_udf("array<struct<token: bigint, times: int, first: int>>")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = PageParser()
        fields = [("token", pa.int64()), ("times", pa.int32()), ("first", pa.int32())]
        for batch in batches:
            for chunk in split_by_bytes(batch, _BATCH_BYTES):
                token_counts = [
                    _count_token_occurrences(parser.read(html))
                    for html in batch[chunk].tolist()
                ]
                yield pa.array(token_counts, pa.list_(pa.struct(fields)))

    return F.inline(count_tokens("html"))


def _count_token_occurrences(page: Page) -> list[tuple[int, int, int]]:
    ranked_counts = enumerate(
        Counter([*page.tokens, content_fingerprint(page)]).items()
    )
    return [(token, count, rank) for rank, (token, count) in ranked_counts]


def select_nested_classes(
    tokens: Sequence[int], classes: Sequence[Sequence[int]]
) -> list[Sequence[int]]:
    """Return the equivalence classes that are valid for a page's tokens and so form its template.

    A class is valid if its tokens occur as complete, in-order repetitions and it is properly nested
    with every preceding valid class.
    """
    token_positions = defaultdict(list)
    for position, token in enumerate(tokens):
        token_positions[token].append(position)
    valid = []
    for members in classes:
        if (
            members[0] not in token_positions
            or len({len(token_positions.get(token, ())) for token in members}) > 1
        ):
            continue
        positions = [
            position
            for run in zip(*(token_positions[token] for token in members))
            for position in run
        ]
        if positions == sorted(positions) and all(
            _is_nested_within(positions, len(members), other)
            or _is_nested_within(other, len(other_members), positions)
            for other_members, other in valid
        ):
            valid.append((members, positions))
    return [members for members, _ in valid]


def _is_nested_within(inner: list[int], run_length: int, outer: list[int]) -> bool:
    """Check whether each run of the inner class lies within one gap between the outer class's tokens."""
    runs = zip(inner[::run_length], inner[run_length - 1 :: run_length])
    return all(
        bisect_left(outer, first) == bisect_left(outer, last) for first, last in runs
    )


def _find_complete_classes(page_members: list[list[int]]) -> Iterator[list[int]]:
    """Yield the classes whose members all occur on the page, in descending order of support."""
    for (_, size, _), members in groupby(
        sorted(page_members, reverse=True), lambda member: member[:3]
    ):
        if len(tokens := [member[-1] for member in members]) == size:
            yield tokens[::-1]


def _extract_page_text(page: Page, page_members: list[list[int]]) -> str:
    # A class with no tags, or found only on duplicates of this page, is recurring content, not template.
    fingerprint = content_fingerprint(page)
    classes = _find_complete_classes(page_members)
    eligible = [
        members
        for members in classes
        if any(map(is_tag, members)) and fingerprint not in members
    ]
    template = set().union(*select_nested_classes(page.tokens, eligible))
    blocks = extract_article_blocks(
        page, template, recurring={member[-1] for member in page_members}
    )
    return "\n\n".join(block.text for block in blocks)
