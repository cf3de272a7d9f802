import random
import zlib
from itertools import product

import numpy as np
import pytest

from garrigue.llm import deobfuscation
from garrigue.llm.deobfuscation import Decoder, deobfuscate
from garrigue.llm.queries import toxicity_scores
from garrigue.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    load_input_rows,
    generate_text,
    generate_words,
    with_clashing_columns,
)
from tests.support import create_df, load_table, collect_tuples, write_tables

INSULTS = "idiot", "stupid", "moron", "loser"
# Synthetic obfuscated inputs mapped to their expected deobfuscated text.
OBFUSCATIONS = {
    "You 1d10t!": "you idiot",
    "$tup1d": "stupid",
    "s t u p i d": "stupid",
    "m.o.r.o.n": "moron",
    "looooseeer": "loser",
    "stuupid": "stupid",
    "l 0 5 3 r": "loser",
    "id\u200biot": "idiot",
    "m\u043er\u043en": "moron",
    "ＳＴＵＰＩＤ": "stupid",
    "st*pid-l0ser": "stupid loser",
}


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic texts (20% toxic) plus many near-duplicates of one toxic text."""
    texts = [
        generate_text(30, i) + (f" {INSULTS[i % 4]}" if i % 5 == 0 else "")
        for i in range(500)
    ]
    texts += [
        f"harmless companion {INSULTS[0]} {generate_text(3, i)}" for i in range(150)
    ]
    label_rows = [
        (i, int(any(word in text for word in INSULTS))) for i, text in enumerate(texts)
    ]
    return fit_toxicity(documents(spark, texts), labels(spark, label_rows))


def test_selects_only_insults_as_cues(model):
    assert sorted(model.cues) == [(word, 1) for word in sorted(INSULTS)]


def test_cue_can_require_repeated_occurrences(spark):
    texts = [
        generate_text(30, i) + " vermin" * (4 if i % 5 == 0 else i % 2)
        for i in range(300)
    ]
    docs_df = documents(spark, texts)
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)]
    fitted_model = fit_toxicity(docs_df, labels(spark, label_rows))
    assert (
        list(fitted_model.cues) == [("vermin", 3)]
        and drop_toxic(docs_df, fitted_model).count() == 240
    )


def test_rare_cue_is_not_masked_by_benign_words_in_near_duplicates(spark):
    # Synthetic texts: the rare insult only appears after a quote of the duplicated passage.
    passage = generate_words(300, 77)
    texts = [f"{' '.join(passage)} idiot {generate_text(2, i)}" for i in range(40)]
    texts += [f"{generate_text(5 + 3 * i, i)} idiot" for i in range(20)]
    texts += [f"{' '.join(passage)} {'ba ' * 100 * i} scoundrel" for i in range(10)]
    label_rows = [(i, int(i < len(texts))) for i in range(len(texts) + 610)]
    texts += [f"{' '.join(passage)} {generate_text(2, i)}" for i in range(10)]
    texts += [f"{generate_text(600, i)} ba ba ba" for i in range(600)]
    fitted_model = fit_toxicity(documents(spark, texts), labels(spark, label_rows))
    assert sorted(fitted_model.cues) == [("idiot", 1), ("scoundre", 1)]


def test_obfuscated_insults_are_restored_and_scored(spark, model):
    obfuscated_df = documents(spark, OBFUSCATIONS)
    assert (
        dict(
            collect_tuples(
                deobfuscate(obfuscated_df, model.log_chances), "text", "restored"
            )
        )
        == OBFUSCATIONS
    )
    assert min(collect_tuples(score_toxicity(obfuscated_df, model), "score")) > (0.9,)


def test_distinguishes_letter_substitutions_from_numbers_and_punctuation(spark):
    # Synthetic texts and obfuscations.
    insults = "ass", "clown", "idiot"
    texts = [
        generate_text(30, i) + (f" {insults[i % 3]}" if i % 4 == 0 else "")
        for i in range(480)
    ]
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(480)])
    fitted_model = fit_toxicity(documents(spark, texts), labels_df)
    expected = {"@$$": "ass", "!diot": "idiot", "(lown": "clown", "(idiot 12)": "idiot"}
    expected |= {
        "*idiot*": "idiot",
        "i d i o t!": "idiot",
        "1970 | $100 (3.5) *** !": "",
    }
    expected |= {"*clown idiot*": "clown idiot", "4+5": ""}
    restored_df = deobfuscate(documents(spark, expected), fitted_model.log_chances)
    assert dict(collect_tuples(restored_df, "text", "restored")) == expected
    filtered_df = drop_toxic(
        documents(spark, [*expected, "!clown", "(ass", "*idiot"]), fitted_model
    )
    assert [expected[text] for (text,) in collect_tuples(filtered_df, "text")] == [
        "",
        "",
    ]


def test_viterbi_matches_exhaustive_search(model):
    def log_prob(words):
        total = 0.0
        for word in words.split():
            symbols = [0, 0, 0, *map(deobfuscation._symbol, word), 0]
            ngrams = zip(symbols, symbols[1:], symbols[2:], symbols[3:])
            total += sum(
                model.log_chances.reshape((28,) * 4)[ngram] for ngram in ngrams
            )
        return total

    rng = random.Random(2)
    for _ in range(60):
        token = "".join(rng.choices("10$.mordi l*", k=6))
        best_scores = {}
        for path in product(*deobfuscation._build_lattice(token)):
            words = " ".join("".join(candidate for candidate, _ in path).split())
            best_scores[words] = max(
                best_scores.get(words, -np.inf),
                log_prob(words) - sum(cost for _, cost in path),
            )
        assert best_scores[Decoder(model.log_chances).decode(token)] == pytest.approx(
            max(best_scores.values())
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    long_text = generate_text(300_000, 1)
    edge_cases = [None, "", " 12 | 3.5 % ", "हिन्दी 日本語", long_text, "x-" * 20_000]
    clean_rows = [*enumerate(edge_cases), (None, "ba")]
    toxic_rows = [
        (4, f"{long_text} m0r0n"),
        (None, "idiot"),
        (7, "loser"),
        (7, "loser"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, clean_rows * 2 + toxic_rows), "score", "toxic"
    )
    expected_df = with_clashing_columns(
        documents(spark, clean_rows * 2), "score", "toxic"
    )
    assert collect_tuples(drop_toxic(docs_df, model)) == collect_tuples(expected_df)
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(score_toxicity(docs_df, model), "score")
    )


@pytest.mark.parametrize(
    "known", [[], [(0, 1), (0, 0), (1, None), (None, 1), (2, 1), (9, 0)]]
)
@pytest.mark.parametrize("texts", [[], [None, "", "idiot", "idiot"]])
def test_insufficient_training_data_yields_no_cues(spark, texts, known):
    docs_df = with_clashing_columns(documents(spark, texts), "toxic", "size")
    fitted_model = fit_toxicity(docs_df, labels(spark, known))
    assert fitted_model.cues == {} and drop_toxic(docs_df, fitted_model).count() == len(
        texts
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, large_data_dir):
    true_labels = dict(load_input_rows(large_data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_data_dir).collect()
    assert len(rows) == load_table(large_data_dir, "documents").num_rows
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    label_table = load_table(data_dir, "labels")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 5 == 0
        for doc_id in label_table["doc_id"].to_pylist()
    ]
    toxic = label_table["toxic"].to_numpy() ^ held_out
    flipped_labels = label_table.drop_columns("toxic").append_column("toxic", [toxic])
    flipped_dir = write_tables(
        tmp_path, documents=load_table(data_dir, "documents"), labels=flipped_labels
    )
    assert collect_tuples(toxicity_scores(spark, flipped_dir)) == collect_tuples(
        toxicity_scores(spark, data_dir)
    )
