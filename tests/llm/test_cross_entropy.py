import math
from collections import Counter
from string import punctuation

import numpy as np
import pytest

from garrigue.llm import cross_entropy
from garrigue.llm.cross_entropy import (
    BigramSettings,
    cross_entropy_difference,
    mark_target,
)
from garrigue.llm.queries import quality_likeness
from tests.llm.corpus import (
    documents,
    load_input_rows,
    generate_text,
    generate_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

DDL = "doc_id bigint, text string, good boolean"


def reference_losses(rows, settings=BigramSettings()):
    """Compute each row's token count and mean target and background losses in pure Python."""
    texts = [(text or "").lower().split() for _, text, _ in rows]
    texts = [
        [stripped for word in text if (stripped := word.strip(punctuation))]
        for text in texts
    ]
    word_counts = Counter(word for text in texts for word in text)
    vocabulary = {
        word for word in word_counts if word_counts[word] >= settings.min_count
    } | {" end", " unknown"}
    texts = [
        [word if word in vocabulary else " unknown" for word in text] for text in texts
    ]
    bigrams = [Counter(zip([" end", *text], [*text, " end"])) for text in texts]
    sums = [[len(text) + 1, 0, 0] for text in texts]
    for model_index, train_mask in enumerate(
        [[bool(row[2]) for row in rows], [True] * len(rows)], 1
    ):
        bigram_counts = Counter()
        unigram_counts = Counter()
        for doc_bigrams, text, in_train in zip(bigrams, texts, train_mask):
            if in_train:
                bigram_counts.update(doc_bigrams)
                unigram_counts.update([*text, " end"])
        total = unigram_counts.total() + len(vocabulary)
        for row_sums, doc_bigrams, text, in_train in zip(
            sums, bigrams, texts, train_mask
        ):
            doc_unigrams = Counter([*text, " end"])
            for (v, w), count in doc_bigrams.items():
                numerator = (
                    bigram_counts[v, w]
                    - in_train * count
                    + settings.prior * (unigram_counts[w] + 1) / total
                )
                denominator = (
                    unigram_counts[v] - in_train * doc_unigrams[v] + settings.prior
                )
                row_sums[model_index] -= count * math.log(numerator / denominator)
    return [
        (row[0], n, a / n, b / n, (a - b) / n) for row, (n, a, b) in zip(rows, sums)
    ]


def assert_losses_match(scored_df, expected):
    expected = sorted(expected, key=lambda row: (row[0] is not None, row))
    np.testing.assert_allclose(
        *np.array([collect_tuples(scored_df), expected], float), atol=1e-9, rtol=0
    )


def test_quality_likeness_matches_reference_losses(spark, data_dir):
    labels = dict(load_input_rows(data_dir, "labels", "doc_id", "quality"))
    input_rows = load_input_rows(data_dir, "documents", "doc_id", "text")
    expected = reference_losses(
        [(doc_id, text, labels.get(doc_id)) for doc_id, text in input_rows]
    )
    assert_losses_match(quality_likeness(spark, data_dir), expected)


def test_unlabelled_in_domain_documents_score_lowest(spark):
    shared_words = generate_words(40, 1)
    vocabularies = [shared_words + generate_words(60, seed) for seed in (2, 3, 4)]
    rows = [
        (i, generate_text(120, i, vocabularies[i % 3]), i % 6 == 0) for i in range(150)
    ]
    scored_df = cross_entropy_difference(create_df(spark, DDL, rows), "good")
    assert {
        doc_id % 3 for _, doc_id in collect_tuples(scored_df, "score", "doc_id")[:50]
    } == {0}


def test_distinguishes_background_only_words_from_rare_target_words(spark):
    rows = [(i, f"{generate_text(20, i)} rare{i}", True) for i in range(40)]
    rows += [
        (i, f"{generate_text(10, i)} {'casino ' * 10}", False) for i in range(40, 80)
    ]
    rows += [(80, "casino", False), (81, "rare7", False)]
    scored_df = cross_entropy_difference(create_df(spark, DDL, rows), "good")
    scores = dict(collect_tuples(scored_df, "doc_id", "score"))
    assert scores[80] > 1 > 0 > scores[81]


def test_bigram_skew_and_small_batches_do_not_affect_scores(spark):
    rows = [(i, "of the " * 40 + generate_text(60, i), i % 2 == 0) for i in range(120)]
    input_df = create_df(spark, DDL, rows)
    settings = BigramSettings(min_count=17, batch_tokens=300)
    small_batch_df = cross_entropy_difference(input_df.repartition(9), "good", settings)
    assert_losses_match(small_batch_df, reference_losses(rows, settings))
    baseline_df = cross_entropy_difference(
        input_df, "good", BigramSettings(min_count=17)
    )
    assert collect_tuples(small_batch_df) == collect_tuples(baseline_df)


@pytest.mark.parametrize("any_target", [True, None])
def test_handles_edge_case_rows_and_column_name_collisions(spark, any_target):
    texts = [
        None,
        "",
        " ... ",
        "One, two. ONE two!",
        generate_text(200_000, 1),
        "é É 🔥",
    ]
    rows = [(i, text, any_target if i % 2 else False) for i, text in enumerate(texts)]
    rows += [rows[3], (5, "same id", None), (None, generate_text(900, 2), any_target)]
    input_df = with_clashing_columns(
        create_df(spark, DDL, rows), "in_target", "score", "shard", "word"
    )
    assert_losses_match(
        cross_entropy_difference(input_df.repartition(9), "good"),
        reference_losses(rows),
    )


def test_handles_empty_input(spark):
    assert cross_entropy_difference(create_df(spark, DDL, []), "good").isEmpty()


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_marks_target_documents_with_and_without_broadcast(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(cross_entropy, "BROADCAST_IDS", broadcast_ids)
    target_ids_df = create_df(spark, "doc_id bigint", [(1,), (1,), (None,)])
    marked_df = mark_target(documents(spark, "ab"), target_ids_df)
    assert collect_tuples(marked_df) == [(0, "a", None), (1, "b", True)]
