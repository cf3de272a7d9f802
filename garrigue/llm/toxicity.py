"""Toxicity scoring for deobfuscated text.

A single slur makes a text toxic regardless of its length, so the classifier is a noisy-OR over
lexical features: whole words and prefixes that occur at least once, or repeatedly, in the decoded
text. Features are learnt from labels alone. All high-confidence features are selected first, then
more are added greedily to cover the toxic examples that no selected feature matches yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from garrigue.functions.expressions import to_columns, quoted
from garrigue.llm.batches import (
    TokenizedTexts,
    split_by_bytes,
    find_run_starts,
    use_small_batches,
)
from garrigue.llm.deobfuscation import Decoder, fit_character_model
from garrigue.operators.skew import skew_aware_join
from garrigue.session import materialize, scratch_space

_STEM_LENGTHS, _LEAST_USES = range(4, 9), (1, 3)
# Minimum log-likelihood ratio to select a feature, over all examples and over uncovered examples
# respectively. The thresholds account for testing many thousands of candidates.
_SURE_EVIDENCE, _NEW_EVIDENCE = 15.0, 7.0
# Texts whose sizes differ by less than this factor may be near-duplicates.
_SIZE_STEP = 1.1
# Expected fraction of texts with a truly toxic feature that are mislabelled as clean.
_LABEL_NOISE = 0.03

LexicalFeature = tuple[str, int]
_FEATURE_TYPE = pa.struct([("form", pa.string()), ("least", pa.int64())])


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, per-feature toxicity probabilities and base rate when none matches.

    Each key of ``cues`` is a word form and its minimum number of occurrences. A form with a
    trailing space matches a whole word; any other form matches a prefix.
    """

    log_chances: np.ndarray
    cues: dict[LexicalFeature, float]
    base_rate: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the character model on all documents and the features on ``labels(doc_id, toxic)``.

    At most ``max_examples`` labelled ids are sampled by hash. Labels with a null id or value are
    ignored, an id with conflicting labels is treated as toxic, and identical texts are
    deduplicated. With no examples, the model has no features and scores every text 0.
    """
    log_probs = fit_character_model(documents, text_column)
    with scratch_space(documents.sparkSession):
        examples = materialize(
            _sample_training_examples(
                documents, labels, max_examples, id_column, text_column
            )
        )
        candidates = _build_candidate_features(examples, Decoder(log_probs))
        features, n_uncovered = _select_features(examples, candidates)
        n_clean = examples.where("NOT toxic").count()
    # Smooth the base rate to stay below 0.5, so a text is never rejected without a feature match.
    return ToxicityModel(
        log_probs, features, n_uncovered / (2 * n_uncovered + n_clean + 1)
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full text. Null and empty texts get the base rate."""
    return df.withColumn(
        "score", _build_score_column(df.sparkSession, model, text_column)
    )


def drop_toxic(
    df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    return df.where(
        _build_score_column(df.sparkSession, model, text_column) < threshold
    )


def _build_score_column(
    spark: SparkSession, model: ToxicityModel, text_column: str
) -> Column:
    use_small_batches(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_model.value
        decoder = Decoder(model.log_chances)
        features = pa.array(list(model.cues), _FEATURE_TYPE)
        log_clean_probs = np.log1p(-np.array(list(model.cues.values())))
        for batch in batches:
            for chunk in split_by_bytes(batch):
                tokens = decoder.restore(batch[chunk], rivals=True)
                text_idx, feature_idx = _match_features(tokens, features)
                clean_probs = np.exp(
                    np.bincount(text_idx, log_clean_probs[feature_idx], tokens.n_texts)
                )
                yield pa.array(1 - (1 - model.base_rate) * clean_probs)

    return score(quoted(text_column))


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("bool_or(boolean(toxic)) AS toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.selectExpr(
        f"{quoted(id_column)} AS doc_id", f"coalesce({quoted(text_column)}, '') AS text"
    )
    by_text = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("text")
    deduplicated = by_text.agg(F.expr("2 * count_if(toxic) >= count(*) AS toxic"))
    size_expr = "bigint(octet_length(text)) + 1 AS size"
    return deduplicated.selectExpr(
        "*", size_expr, "monotonically_increasing_id() AS example"
    )


def _build_candidate_features(examples: DataFrame, decoder: Decoder) -> DataFrame:
    """Return one row per toxic example and matching candidate feature, with its class counts."""
    broadcast_decoder = examples.sparkSession.sparkContext.broadcast(decoder)

    def decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[TokenizedTexts, pa.RecordBatch]]:
        for batch in batches:
            for chunk in split_by_bytes(batch["text"]):
                yield broadcast_decoder.value.restore(
                    batch["text"][chunk], rivals=True
                ), batch[chunk]

    counts = examples.mapInArrow(
        lambda batches: (
            batch for pair in decode(batches) for batch in _count_features(*pair)
        ),
        "form string, least bigint, toxic bigint, clean bigint",
    )
    candidates = (
        counts.groupBy("form", "least")
        .agg(*to_columns("sum(toxic) AS toxic", "sum(clean) AS clean"))
        .where("toxic >= greatest(clean, 2)")
    )
    example_features = examples.where("toxic").mapInArrow(
        lambda batches: (
            batch for pair in decode(batches) for batch in _list_features(*pair)
        ),
        "form string, least bigint, example bigint, size bigint",
    )
    size_class = F.rint(F.log("size") / math.log(_SIZE_STEP)).cast("bigint")
    joined = skew_aware_join(
        example_features, materialize(candidates), ["form", "least"], "inner"
    )
    result = materialize(joined.withColumn("size_class", size_class))
    broadcast_decoder.destroy()
    return result


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then one array per prefix length (null where a word is too short)."""
    yield pc.binary_join_element_wise(vocabulary, " ", "")
    for length in _STEM_LENGTHS:
        is_long_enough = pc.greater_equal(pc.utf8_length(vocabulary), length)
        yield pc.if_else(
            is_long_enough, pc.utf8_slice_codeunits(vocabulary, 0, length), None
        )


def _count_items_per_text(
    text_idx: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, item) pairs and their counts, ignoring item -1."""
    keys = np.sort((text_idx << 32 | item_idx)[item_idx >= 0])
    starts = find_run_starts(keys)
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFF_FFFF,
        np.diff(starts, append=len(keys)),
    )


def _match_features(
    tokens: TokenizedTexts, features: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (text index, feature index) pairs of all matches."""
    forms = pa.concat_arrays(list(_iter_word_forms(tokens.spellings)))
    min_counts = features.field("least").to_numpy()
    form_groups = (
        pc.if_else(min_counts == count, features.field("form"), None)
        for count in _LEAST_USES
    )
    matches = [
        pc.index_in(forms, group, skip_nulls=True).fill_null(-1).to_numpy()
        for group in form_groups
    ]
    feature_lookup = np.reshape(
        matches, (len(matches) * (1 + len(_STEM_LENGTHS)), len(tokens.spellings))
    )
    matched_tokens = tokens.where((feature_lookup >= 0).any(axis=0)[tokens.codes])
    text_idx, feature_idx, counts = _count_items_per_text(
        matched_tokens.owners, feature_lookup[:, matched_tokens.codes]
    )
    return (
        text_idx[counts >= min_counts[feature_idx]],
        feature_idx[counts >= min_counts[feature_idx]],
    )


def _count_features(
    tokens: TokenizedTexts, examples: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    token_to_text = tokens.owners
    for encoded in map(pc.dictionary_encode, _iter_word_forms(tokens.spellings)):
        text_idx, form_idx, counts = _count_items_per_text(
            token_to_text, encoded.indices.fill_null(-1).to_numpy()[tokens.codes]
        )
        for min_count in _LEAST_USES:
            n_toxic, n_clean = (
                np.bincount(
                    form_idx[(counts >= min_count) & mask[text_idx]],
                    minlength=len(encoded.dictionary),
                )
                for mask in (is_toxic, ~is_toxic)
            )
            columns = [
                encoded.dictionary,
                np.full(len(n_toxic), min_count),
                n_toxic,
                n_clean,
            ]
            class_counts = pa.record_batch(columns, ["form", "least", "toxic", "clean"])
            yield class_counts.filter(n_toxic + n_clean > 0)


def _list_features(
    tokens: TokenizedTexts, examples: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    token_to_text = tokens.owners
    metadata = examples.select(["example", "size"])
    for encoded in map(pc.dictionary_encode, _iter_word_forms(tokens.spellings)):
        text_idx, form_idx, counts = _count_items_per_text(
            token_to_text, encoded.indices.fill_null(-1).to_numpy()[tokens.codes]
        )
        for min_count in _LEAST_USES:
            is_match = counts >= min_count
            feature_columns = [
                encoded.dictionary.take(form_idx[is_match]),
                np.full(is_match.sum(), min_count),
            ]
            columns = [*feature_columns, *metadata.take(text_idx[is_match]).columns]
            yield pa.record_batch(columns, ["form", "least", "example", "size"])


def _select_features(
    examples: DataFrame, candidates: DataFrame
) -> tuple[dict[LexicalFeature, float], int]:
    """Return the selected features' precisions and the number of uncovered toxic examples.

    A truly toxic feature is equally likely in short and long toxic texts, whereas other words occur
    in proportion to text size. A feature's evidence is the log-likelihood ratio of the two cases.
    """
    selected = {}
    sort_keys = to_columns(
        "clean - toxic", "least", "endswith(form, ' ')", "-length(form)", "form"
    )

    def drop_covered(df: DataFrame) -> DataFrame:
        feature_keys = [f"{min_count} {form}" for form, min_count in selected]
        covered = candidates.where(
            F.concat_ws(" ", "least", "form").isin(feature_keys)
        ).select("example")
        return df.join(F.broadcast(covered.distinct()), "example", "left_anti")

    def compute_evidence(matches: DataFrame) -> DataFrame:
        n_toxic, total_size = (
            drop_covered(examples).selectExpr("count_if(toxic)", "sum(size)").first()
        )
        size_per_toxic = (1 + (total_size or 0)) / max(n_toxic, 1)
        log_ratio = F.count("*") * math.log(size_per_toxic) - F.sum(
            "size_class"
        ) * math.log(_SIZE_STEP)
        evidence = log_ratio + F.col("clean") * math.log(_LABEL_NOISE)
        by_feature = matches.groupBy("form", "least", "toxic", "clean")
        return by_feature.agg(F.count("*").alias("n_texts"), evidence.alias("evidence"))

    def add_feature(feature: Row, n_toxic: int) -> None:
        selected[feature.form, feature.least] = (n_toxic + 0.5) / (
            n_toxic + feature.clean + 1
        )

    def find_next_feature() -> Row | None:
        eligible = compute_evidence(drop_covered(candidates)).where(
            F.col("evidence") >= _NEW_EVIDENCE
        )
        return eligible.orderBy(F.desc("evidence"), *sort_keys).first()

    # Count each size class once. Otherwise, every harmless word in a heavily duplicated toxic text
    # would look like a high-confidence feature.
    scored = compute_evidence(candidates.drop("example", "size").distinct())
    for feature in (
        scored.where(F.col("evidence") >= _SURE_EVIDENCE)
        .orderBy(*sort_keys)
        .toLocalIterator()
    ):
        if not any(
            _is_redundant_feature((feature.form, feature.least), existing)
            for existing in selected
        ):
            add_feature(feature, feature.toxic)
    while feature := find_next_feature():
        add_feature(feature, feature.n_texts)
    return selected, drop_covered(examples).where("toxic").count()


def _is_redundant_feature(feature: LexicalFeature, existing: LexicalFeature) -> bool:
    return (
        feature[0].startswith(existing[0]) or existing[0].startswith(feature[0])
    ) and feature[1] >= existing[1]
