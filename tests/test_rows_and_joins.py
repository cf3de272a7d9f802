import random

from garrigue.operators.rows import (
    first_known,
    get_last_row_per_key,
    ranked_counts,
    repeat_rows,
    top_counts,
)
from garrigue.operators.skew import (
    HOT_KEY_ROWS_CONF_KEY,
    skew_aware_join,
    find_hot_keys,
    salted_full_join,
)
from tests.support import assert_same_rows, create_df, setting, collect_tuples


def test_only_keys_above_skew_threshold_are_hot(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id % 50) AS key")
    assert find_hot_keys(df, ["key"]) is None
    with setting(spark, HOT_KEY_ROWS_CONF_KEY, 5):
        hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.n_rows == 300
    assert collect_tuples(df.where(hot_keys.condition).distinct()) == [(-1,)]


def test_salted_full_join_preserves_duplicates_and_unmatched_rows(spark, either_path):
    rng = random.Random(5)
    left_keys = ["both"] * 60 + [None] * 70 + ["left"] * 80 + ["a", "b", "b"]
    right_keys = ["both"] * 25 + [None] * 10 + ["b", "c"]
    left = create_df(
        spark, "key string, x int", [(key, rng.randrange(3)) for key in left_keys]
    )
    right = create_df(
        spark, "key string, y int", [(key, rng.randrange(3)) for key in right_keys]
    )
    assert_same_rows(
        salted_full_join(left, right, ["key"]), left.join(right, "key", "full")
    )
    assert_same_rows(
        salted_full_join(right, left, ["key"]), left.join(right, "key", "full")
    )


def test_skew_aware_join_lets_aqe_split_hot_key_when_joining_an_aggregate(
    spark, capsys
):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 10 < 9, 0, id) AS key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_first_known_coalesces_across_rows_but_last_row_does_not(spark):
    rows = [
        (1, 3, "c", None),
        (1, 1, "a", None),
        (1, 2, None, 2.0),
        (2, None, None, None),
    ]
    df = create_df(spark, "key int, arrival int, text string, number double", rows)
    columns = ["text", "number"]
    null_row = (2, None, None)
    assert collect_tuples(first_known(df, ["key"], "arrival", columns)) == [
        (1, "a", 2.0),
        null_row,
    ]
    assert collect_tuples(get_last_row_per_key(df, ["key"], ["arrival"], columns)) == [
        (1, "c", None),
        null_row,
    ]


def test_repeat_rows_numbers_every_copy(spark):
    counts = {"none": 0, "one": 1, "exact": 4096, "many": 10_000}
    repeated_df = repeat_rows(
        create_df(spark, "name string, n bigint", counts.items()), "n", "copy_no"
    )
    expected = [
        (name, copy_no) for name, n in counts.items() for copy_no in range(1, n + 1)
    ]
    assert collect_tuples(repeated_df, "name", "copy_no") == sorted(expected)


def test_rankings_break_ties_by_value(spark, either_path):
    df = create_df(
        spark, "cause string", [(cause,) for cause in [*"bbbaaBBéd", "", None]]
    )
    expected_ranks = [(1, "b"), (2, "B"), (3, "a"), (4, ""), (5, "d"), (6, "é")]
    assert (
        collect_tuples(ranked_counts(df, "cause"), "rank_no", "cause") == expected_ranks
    )
    top_rows = collect_tuples(
        top_counts(df, "cause", 2), "rank_no", "cause", "total", "top_total"
    )
    assert top_rows == [(1, "b", 10, 5), (2, "B", 10, 5)]
