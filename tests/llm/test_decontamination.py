import pytest

from garrigue.llm import decontamination
from garrigue.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from garrigue.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    load_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

# Synthetic benchmark questions.
QUESTION = (
    "{a} walks {x} {unit} to the market and buys {y} ripe apples. On the way home {again} meets "
    "{b} and hands over half of the apples. How many apples does {a} still carry after {x} {unit}?"
)
ORIGINAL = dict(a="Alice", again="Alice", b="Bob", x="3", y="12", unit="miles")
CHANGED = dict(a="Zoë", again="Zoë", b="Kwame", x="seven", y="1,204.5", unit="km")
ARITHMETIC_QUESTION = "What is 12 + 7 - 3 * 41 + 5 - 66 + 19 * 8?"
BENCHMARK_ITEMS = [
    (1, QUESTION.format(**ORIGINAL)),
    (2, ARITHMETIC_QUESTION),
    (3, "Name the largest moon of Saturn"),
    (4, "Why?"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def embed_in_random_text(passage, seed=0):
    return f"{generate_text(40, seed)}. {passage} {generate_text(40, seed + 1)}"


CASES = {
    "verbatim": QUESTION.format(**ORIGINAL),
    "upper case": QUESTION.format(**ORIGINAL).upper(),
    "title case": QUESTION.format(**ORIGINAL).title(),
    "other punctuation": QUESTION.format(**ORIGINAL)
    .replace(" ", " |\n ")
    .replace(".", "!!"),
    "other values": QUESTION.format(**CHANGED),
    "other numbers in lower case": QUESTION.format(
        **{**ORIGINAL, "x": "9", "y": "40"}
    ).lower(),
    "inserted words": QUESTION.format(**CHANGED).replace(
        "way home", "long and dusty way home"
    ),
    "first half": " ".join(QUESTION.format(**ORIGINAL).split()[:15]),
    "one name refilled in two ways": QUESTION.format(**{**CHANGED, "again": "Yuki"}),
    "two names merged": QUESTION.format(**{**CHANGED, "b": "Zoë"}),
    "a phrase": " ".join(QUESTION.format(**ORIGINAL).split()[:9]),
    "the sum": ARITHMETIC_QUESTION,
    "another row of numbers": "What is 1 2 3 4 5 6 7 8 9 10 11 12 13",
    "short item": "Name the largest moon of Jupiter",
    "everyday phrase": "Why? Why?",
}


@pytest.fixture(scope="module")
def found(spark):
    texts = [
        embed_in_random_text(passage, seed)
        for seed, passage in enumerate(CASES.values())
    ]
    matches_df = find_contamination(documents(spark, texts), benchmark(spark))
    assert_no_python_udfs(matches_df)
    return {list(CASES)[row.doc_id]: row for row in matches_df.collect()}


@pytest.mark.parametrize(
    "case", ["verbatim", "upper case", "title case", "other punctuation"]
)
def test_detects_copies_regardless_of_case_and_punctuation(found, case):
    assert (found[case].item_id, found[case].coverage, found[case].reparameterised) == (
        1,
        1,
        False,
    )


@pytest.mark.parametrize(
    "case", ["other values", "other numbers in lower case", "inserted words"]
)
def test_detects_reparameterised_questions(found, case):
    assert (found[case].item_id, found[case].coverage, found[case].reparameterised) == (
        1,
        1,
        True,
    )


def test_detects_partial_copies_arithmetic_and_short_items(found):
    assert found["first half"].matched_tokens == 15
    assert (found["the sum"].item_id, found["short item"].item_id) == (2, 3)


@pytest.mark.parametrize(
    "case",
    [
        "one name refilled in two ways",
        "two names merged",
        "a phrase",
        "another row of numbers",
        "everyday phrase",
    ],
)
def test_ignores_inconsistent_slots_and_coincidental_overlaps(found, case):
    assert case not in found


def test_detects_reparameterised_questions_that_are_mostly_slots(spark):
    # Synthetic questions and tables.
    weight_template = (
        "{} has {} kg, {} has {} kg and Bob has {} kg. How many kg in all?"
    )
    numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 30))) for start in (1, 101)
    )
    templates = "Find the mean of {}", "{} have which sum in total?", "Sort {}"
    items = [
        weight_template.format("Tom", 3, "Ann", 5, 7),
        ARITHMETIC_QUESTION,
        *(template.format(numbers) for template in templates),
    ]
    copies = [
        weight_template.format("Kim", 4, "Ida", 6, 9),
        "What is 15 + 2 - 9 * 30 + 4 - 71 + 11 * 6?",
        *(template.format(other_numbers) for template in templates),
    ]
    non_matches = [
        weight_template.format("Kim", 4, "Kim", 6, 9),
        "What is 15 / 2 / 9 + 30 * 4 * 71 - 11 - 6?",
        f"Rain by week of {other_numbers} have",
    ]
    docs_df = documents(
        spark, [embed_in_random_text(text) for text in copies + non_matches]
    )
    matches_df = find_contamination(docs_df, benchmark(spark, list(enumerate(items))))
    rows = collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "reparameterised"
    )
    assert rows == [(i, i, 1.0, True) for i in range(len(items))]


def test_matches_slot_values_with_more_or_fewer_words(spark):
    # Synthetic question.
    template = (
        "If {0} now gives all of the pens to {1} and asks for {2} of them back, will {0} then "
        "have more pens left than {1} has in the end?"
    )
    short_text = template.format("Tom", "Ann", 3)
    long_text = template.format("Mary Jane", "Li Wei", 40)
    spelled_out_text = template.format(
        "Jean-Luc Martin", "Ana Maria Costa", "two hundred forty-one"
    )
    same_name_text = template.format("Mary Jane", "Mary Jane", 40)
    docs_df = documents(
        spark,
        [
            embed_in_random_text(text)
            for text in (short_text, long_text, same_name_text)
        ],
    )
    matches_df = find_contamination(
        docs_df, benchmark(spark, [(1, short_text), (2, spelled_out_text)])
    )
    rows = collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "reparameterised"
    )
    # Using one name for two slots gives a partial match, but not a valid reparameterisation.
    assert [row for row in rows if row[2] >= MatchSettings().min_share] == [
        (0, 1, 1.0, False),
        (0, 2, 1.0, True),
        (1, 1, 1.0, True),
        (1, 2, 1.0, True),
    ]


def test_detects_short_question_with_variable_length_slots(spark):
    # Synthetic question.
    template = "Did {} pay {} dollars for the {} red pens that {} sold?"
    slot_values = [
        ("Tom", "twenty-five", "thirty-one", "Ann"),
        ("Ana Maria Costa", "two hundred and six", "3 million", "Li"),
        ("Kim", "forty one", 4, "Jean-Luc\nMartin"),
        ("Mary Jane", "twenty-five", "thirty-one", "Mary Jane"),
    ]
    docs_df = documents(
        spark,
        [embed_in_random_text(template.format(*values)) for values in slot_values],
    )
    matches_df = find_contamination(
        docs_df, benchmark(spark, [(1, template.format("Tom", 5, 3, "Ann"))])
    )
    rows = collect_tuples(matches_df, "doc_id", "coverage", "reparameterised")
    assert rows == [(doc_id, 1.0, True) for doc_id in range(3)]


def test_benchmark_leaks_matches_substring_search(spark, data_dir):
    texts = [
        (i, text.upper())
        for i, text in load_input_rows(data_dir, "documents", "doc_id", "text")
    ]
    items = load_input_rows(data_dir, "benchmark", "item_id", "text")
    expected = sorted(
        (i, item_id)
        for item_id, passage in items
        for i, t in texts
        if passage.upper() in t
    )
    assert (
        expected
        and collect_tuples(benchmark_leaks(spark, data_dir), "doc_id", "item_id")
        == expected
    )


@pytest.mark.parametrize("broadcast_hashes", [0, 1000])
def test_handles_edge_case_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast_hashes)
    leaked_text = CASES["other values"]
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "no leak"),
        (3, "same id"),
        (4, "1," * 50_000),
    ] * 2
    long_text = f"{generate_text(150_000, 1)} {leaked_text}"
    contaminated_rows = [
        (None, leaked_text),
        (3, leaked_text),
        (5, f"{leaked_text} " * 300),
        (6, long_text),
    ]
    clashing_columns = "id", "words", "hash", "text_hash", "item_id", "position"
    docs_df = with_clashing_columns(
        documents(spark, clean_rows + contaminated_rows + contaminated_rows[:2]),
        *clashing_columns,
    )
    benchmark_df = with_clashing_columns(
        benchmark(spark, BENCHMARK_ITEMS * 2 + [(None, None), (7, "")]), "doc_id"
    )
    actual = collect_tuples(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id", "coverage"
    )
    assert actual == [(doc_id, 1, 1.0) for doc_id, _ in contaminated_rows]
    expected_df = with_clashing_columns(documents(spark, clean_rows), *clashing_columns)
    assert collect_tuples(drop_contaminated(docs_df, benchmark_df)) == collect_tuples(
        expected_df
    )


def test_fully_matches_very_long_item_with_longer_name_substituted(spark):
    template = f"{generate_text(5_000, 1)} {{0}} {generate_text(5_000, 2)} {{0}} left"
    docs_df = documents(spark, [template.format("Mary Jane")])
    items = [(1, template.format("Tom"))]
    matches_df = find_contamination(docs_df, benchmark(spark, items))
    assert collect_tuples(
        matches_df, "matched_tokens", "coverage", "reparameterised"
    ) == [(10_005, 1.0, True)]


def test_handles_empty_input(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [ARITHMETIC_QUESTION]), benchmark(spark, [])
        ).count()
        == 1
    )
