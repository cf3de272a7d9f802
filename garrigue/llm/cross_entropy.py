"""Rank documents by cross-entropy difference between a target and a background bigram model.

See Moore and Lewis, "Intelligent selection of language model training data" (2010). Both models
have the same vocabulary, order and smoothing:

    P(w | v) = (count(v, w) + prior * P(w)) / (count(v) + prior)

where P(w) is the add-one smoothed unigram probability. The numbers of distinct words and bigrams
grow with the corpus, so both are keyed by 64-bit hashes and sharded. Each document batch sends its
local word counts to the matching shards and receives the corpus-wide counts, then does the same for
bigrams. Counts are pre-aggregated per batch, so frequent words and bigrams do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from garrigue.functions.expressions import quoted
from garrigue.llm.batches import (
    TokenizedTexts,
    to_list_array,
    split_by_bytes,
    lengths_to_offsets,
    find_run_starts,
)
from garrigue.session import materialize, get_shuffle_partitions

# Maximum number of target document ids for a broadcast join.
BROADCAST_IDS = 8_000_000

_BYTES_PER_TOKEN = 6

# Document boundary and out-of-vocabulary tokens. The leading space sets them apart from real words.
_BORDER, _UNKNOWN = (
    np.uint64(xxh3_64_intdigest(name)) for name in (b" end", b" unknown")
)
# An odd multiplier that makes the bigram hash depend on word order.
_CONTEXT_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)

_MODEL_NAMES = ("target", "background")
_SUM_COLUMNS = (
    "n_known",
    "target",
    "background",
    "unknown_target",
    "unknown_background",
)
_BATCH_SCHEMA = (
    "doc_id array<bigint>, n_tokens bigint, texts binary, codes binary, words binary"
)
_MESSAGE_SCHEMA = "shard int, batch bigint, counts binary"
_WORD_RESPONSE_SCHEMA = ", ".join(
    [_MESSAGE_SCHEMA, *(f"{name} bigint" for name in _SUM_COLUMNS)]
)
_LOSS_SCHEMA = "doc_id bigint, n_tokens int, target_loss double, background_loss double"


@dataclass(frozen=True)
class BigramSettings:
    """Settings shared by the target and background models.

    A word is in the vocabulary if it occurs at least ``min_count`` times across all rows, target or
    not, regardless of corpus size. All other words map to a single unknown token, from which each
    model learns its out-of-vocabulary rate. ``batch_tokens`` controls memory usage and does not
    affect the result.
    """

    min_count: int = 2
    prior: float = 1000.0
    batch_tokens: int = 1_000_000


def cross_entropy_difference(
    documents: DataFrame,
    target_column: str,
    settings: BigramSettings = BigramSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The background model is trained on all rows, and the target model on rows where
    ``target_column`` is true. Losses are in nats per token. The score is the target loss minus the
    background loss, so lower means more similar to the target. Each row is scored with its own
    bigrams excluded from the counts (leave-one-out), so memorisation does not favour target rows.

    Tokens are the lowercased words of the full text plus an end token, so null or empty text has
    one token. Duplicate rows and rows with null ids are counted and scored like any other. If there
    are no target rows, the target model is uniform over the vocabulary.
    """
    spark = documents.sparkSession
    input_df = documents.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id",
        f"{quoted(text_column)} AS text",
        f"coalesce({quoted(target_column)}, false) AS in_target",
    )
    encoded_df = input_df.mapInArrow(
        lambda batches: _encode_batches(batches, settings.batch_tokens), _BATCH_SCHEMA
    )
    batches_df = materialize(
        encoded_df.withColumn("batch", F.monotonically_increasing_id())
    )
    n_tokens = batches_df.agg(F.sum("n_tokens")).first()[0] or 0
    n_shards = max(n_tokens // settings.batch_tokens, get_shuffle_partitions(spark))

    word_counts_df = materialize(
        batches_df.select("batch", "words")
        .mapInArrow(
            lambda batches: _build_word_requests(batches, n_shards), _MESSAGE_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            lambda requests: _build_word_responses(requests, settings.min_count),
            _WORD_RESPONSE_SCHEMA,
        )
    )
    n_known, *sums = (
        total or 0 for total in word_counts_df.agg(*map(F.sum, _SUM_COLUMNS)).first()
    )
    models = _BigramModels(
        settings, n_shards, n_known + 1, *np.reshape(sums, (2, 2, 1))
    )

    by_batch, word_counts_df = batches_df.groupBy("batch"), word_counts_df.drop(
        *_SUM_COLUMNS
    )
    requests_df = by_batch.cogroup(word_counts_df.groupBy("batch")).applyInArrow(
        lambda batch, responses: models.requests(batch, responses), _MESSAGE_SCHEMA
    )
    bigram_counts_df = requests_df.groupBy("shard").applyInArrow(
        lambda requests: _aggregate_shard_requests(requests)[0], _MESSAGE_SCHEMA
    )
    responses_df = word_counts_df.withColumn("order", F.lit(1)).union(
        bigram_counts_df.withColumn("order", F.lit(2))
    )
    cogrouped = by_batch.cogroup(responses_df.groupBy("batch"))
    losses_df = cogrouped.applyInArrow(
        lambda batch, responses: models.losses(batch, responses), _LOSS_SCHEMA
    )
    return losses_df.withColumn("score", F.expr("target_loss - background_loss"))


def mark_target(documents: DataFrame, target_ids_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``in_target`` (true for target ids, otherwise null)."""
    targets_df = materialize(
        target_ids_df.selectExpr("doc_id", "true AS in_target").distinct()
    )
    texts_df = documents.select("doc_id", "text")
    if targets_df.count() <= BROADCAST_IDS:
        return texts_df.join(F.broadcast(targets_df), "doc_id", "left")
    return texts_df.join(targets_df, "doc_id", "left")


@dataclass(frozen=True)
class _BigramModels:
    """Global statistics for both models, sent to every task to count bigrams and compute losses.

    ``size`` is the vocabulary size. ``totals`` and ``unknown`` hold the total and out-of-vocabulary
    token counts, with one row per model.
    """

    settings: BigramSettings
    n_shards: int
    size: int
    totals: np.ndarray
    unknown: np.ndarray

    def requests(self, batch: pa.Table, responses: pa.Table) -> pa.Table:
        """Build shard requests with the batch's bigram counts, given its word count responses."""
        lengths, in_target = _decompress_matrix(batch["texts"][0])
        _, keys, _ = self._tokens(batch, responses)
        unique_keys, background_counts = np.unique(keys, return_counts=True)
        target_keys, occurrences = np.unique(
            keys[np.repeat(in_target > 0, lengths)], return_counts=True
        )
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(unique_keys, target_keys)] = occurrences
        counts = np.stack(
            [unique_keys.view(np.int64), target_counts, background_counts]
        )
        return pa.table(
            _build_shard_requests(batch["batch"][0].as_py(), counts, self.n_shards)
        )

    def losses(self, batch: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each document's mean per-token loss under both models."""
        lengths, in_target = _decompress_matrix(batch["texts"][0])
        word_idx, keys, word_counts = self._tokens(
            batch, responses.filter(pc.field("order") == 1)
        )
        bigram_counts = _merge_responses(responses.filter(pc.field("order") == 2))
        unigram_probs = (word_counts + 1) / (self.totals + self.size)
        prior = self.settings.prior
        context_idx = np.roll(word_idx, 1)
        doc_idx = np.repeat(np.arange(len(lengths)), lengths)
        bigram_idx = np.unique(keys, return_inverse=True)[1]
        doc_bigram_counts = _count_occurrences_by_owner(doc_idx, bigram_idx)
        doc_context_counts = _count_occurrences_by_owner(doc_idx, context_idx)
        result = {
            "doc_id": batch["doc_id"][0].values,
            "n_tokens": lengths.astype(np.int32),
        }
        for model_idx, in_training_set in enumerate([(in_target > 0)[doc_idx], True]):
            n_bigram = (
                bigram_counts[model_idx][bigram_idx]
                - in_training_set * doc_bigram_counts
            )
            n_context = (
                word_counts[model_idx][context_idx]
                - in_training_set * doc_context_counts
            )
            probs = (n_bigram + prior * unigram_probs[model_idx][word_idx]) / (
                n_context + prior
            )
            result[f"{_MODEL_NAMES[model_idx]}_loss"] = (
                np.bincount(doc_idx, -np.log(probs)) / lengths
            )
        return pa.table(result)

    def _tokens(self, batch: pa.Table, responses: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each token's word index and bigram hash, and both models' counts by word index."""
        (codes,), counts = _decompress_matrix(batch["codes"][0]), _merge_responses(
            responses
        )
        hashes = np.append(
            _decompress_matrix(batch["words"][0])[0].view(np.uint64), _UNKNOWN
        )
        is_known = _is_in_vocabulary(hashes[:-1], counts, self.settings.min_count)
        word_idx = np.where(is_known[codes], codes, len(hashes) - 1)
        # Every text ends in a boundary token, so wrapping around gives the first token its context.
        keys = (
            np.roll(hashes[word_idx], 1) * _CONTEXT_HASH_MULTIPLIER + hashes[word_idx]
        )
        return word_idx, keys, np.hstack([counts, self.unknown])


def _encode_batches(
    batches: Iterable[pa.RecordBatch], batch_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_bytes(batch["text"], _BYTES_PER_TOKEN * batch_tokens):
            yield _encode_batch(batch[row_slice])


def _encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch as one row: sorted word hashes with counts (``words``) and token ``codes``."""
    words = _words(batch["text"])
    in_target = batch["in_target"].to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.spellings.cast("binary").tolist()), np.uint64
    )
    unique_hashes, code_lookup = np.unique(
        np.append(word_hashes, _BORDER), return_inverse=True
    )
    codes = np.insert(code_lookup[words.codes], words.offsets[1:], code_lookup[-1])
    lengths = np.diff(words.offsets) + 1
    target_counts = np.bincount(
        codes[np.repeat(in_target, lengths)], minlength=len(unique_hashes)
    )
    return pa.record_batch(
        {
            "doc_id": to_list_array([0, len(batch)], batch["doc_id"]),
            "n_tokens": [len(codes)],
            "texts": [_compress_matrix(np.stack([lengths, in_target]))],
            "codes": [_compress_matrix(codes[None])],
            "words": [
                _compress_matrix(
                    np.stack(
                        [
                            unique_hashes.view(np.int64),
                            target_counts,
                            np.bincount(codes),
                        ]
                    )
                )
            ],
        }
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    raw_tokens = TokenizedTexts.split(texts)
    return raw_tokens.respelt(
        pc.utf8_trim(pc.utf8_lower(raw_tokens.spellings), punctuation)
    )


def _is_in_vocabulary(
    hashes: np.ndarray, counts: np.ndarray, min_count: int
) -> np.ndarray:
    return (counts[1] >= min_count) | (hashes == _BORDER)


def _build_word_requests(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_id, words in zip(batch["batch"].tolist(), batch["words"]):
            yield _build_shard_requests(batch_id, _decompress_matrix(words), n_shards)


def _build_word_responses(requests: pa.Table, min_count: int) -> pa.Table:
    """Build a shard's word count responses, with its ``_SUM_COLUMNS`` totals in the first row."""
    responses, hashes, totals = _aggregate_shard_requests(requests)
    is_known = _is_in_vocabulary(hashes, totals, min_count)
    sums = is_known.sum(), *totals.sum(axis=1), *totals[:, ~is_known].sum(axis=1)
    for name, total in zip(_SUM_COLUMNS, sums):
        responses = responses.append_column(
            name, [np.pad([total], (0, len(responses) - 1))]
        )
    return responses


def _build_shard_requests(
    batch_id: int, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into one request row per shard."""
    shard_ids = (counts[0].view(np.uint64) >> 32) * n_shards >> 32
    starts = find_run_starts(shard_ids)
    payloads = [_compress_matrix(chunk) for chunk in np.hsplit(counts, starts[1:])]
    columns = [
        shard_ids[starts].astype(np.int32),
        np.full(len(starts), batch_id),
        payloads,
    ]
    return pa.record_batch(columns, ["shard", "batch", "counts"])


def _aggregate_shard_requests(
    requests: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sum a shard's counts by hash; return the responses, the distinct hashes and their totals."""
    matrices = [_decompress_matrix(payload) for payload in requests["counts"]]
    hashes, *counts = np.hstack(matrices)
    encoded = pa.array(hashes).dictionary_encode()
    hash_idx = encoded.indices.to_numpy()
    totals = np.stack([np.bincount(hash_idx, weights) for weights in counts]).astype(
        np.int64
    )
    indices_by_request = np.split(
        hash_idx, lengths_to_offsets([matrix.shape[1] for matrix in matrices])[1:-1]
    )
    payloads = pa.array(
        [_compress_matrix(totals.take(idx, axis=1)) for idx in indices_by_request]
    )
    responses = requests.select(["shard", "batch"]).append_column("counts", payloads)
    return responses, encoded.dictionary.to_numpy().view(np.uint64), totals


def _merge_responses(responses: pa.Table) -> np.ndarray:
    """Concatenate both models' totals from the shard responses, in the batch's request order."""
    return np.hstack(
        [
            _decompress_matrix(payload)
            for payload in responses.sort_by("shard")["counts"]
        ]
    )


def _count_occurrences_by_owner(
    doc_idx: np.ndarray, item_idx: np.ndarray
) -> np.ndarray:
    _, inverse, counts = np.unique(
        doc_idx << 32 | item_idx, return_inverse=True, return_counts=True
    )
    return counts.astype(np.int32)[inverse]


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix with zstd, grouping bytes by significance since most are zero."""
    byte_view = (
        np.ascontiguousarray(matrix, "<i8").view(np.uint8).reshape(*matrix.shape, 8)
    )
    body = pa.compress(byte_view.swapaxes(1, 2).copy().data, "zstd", asbytes=True)
    return np.array(matrix.shape, "<i4").tobytes() + body


def _decompress_matrix(payload: pa.BinaryScalar) -> np.ndarray:
    data = payload.as_buffer()
    n_rows, n_cols = np.frombuffer(data, "<i4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(data[8:], 8 * n_rows * n_cols, "zstd"), np.uint8
    )
    return np.stack(planes.reshape(n_rows, 8, n_cols).swapaxes(0, 1), axis=2).view(
        "<i8"
    )[..., 0]
