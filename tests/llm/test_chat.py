import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from garrigue.llm.chat import (
    ChatTemplate,
    audit_examples,
    audit_prefix_targets,
    expand_prefix_targets,
)
from garrigue.llm.queries import chat_audit, read_corpus
from tests.llm.corpus import (
    assert_no_python_udfs,
    load_input_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

DDL = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"

# All chat turns in this file are synthetic test data.
CHAT = [
    (1, 2, "assistant", "Héllo 🔥"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi"),
    (1, 3, "user", "Say </s>"),
    (1, 4, "assistant", "</s>"),
    (1, 5, "user", "Bye"),
    (2, 0, "user", "Anyone?"),
]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    digests = set()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.add((conv_id, len(turns), turns_sha, len(loss_text), loss_sha))
    return digests


def test_each_reply_is_the_only_loss_target_of_its_example(spark):
    examples_df = expand_prefix_targets(create_df(spark, DDL, CHAT))
    assert_no_python_udfs(examples_df)
    first, second = examples_df.orderBy("n_turns").collect()
    context = "<s>system<|says|>Be brief.</s><s>user<|says|>Hi</s><s>assistant<|says|>"
    assert first.text == f"{context}Héllo 🔥</s>"
    assert (first.loss_start, first.loss_end) == (len(context), len(context) + 7)
    assert (
        second.text
        == rf"{first.text}<s>user<|says|>Say <\/s></s><s>assistant<|says|><\/s></s>"
    )
    assert second.text[second.loss_start : second.loss_end] == r"<\/s>"


def test_keep_unanswered_retains_turns_with_empty_loss_span(spark):
    conversations_df = expand_prefix_targets(
        create_df(spark, DDL, CHAT), keep_unanswered=True
    ).where("is_whole")
    loss_chars = F.expr("loss_end - loss_start")
    assert collect_tuples(conversations_df, "conv_id", "n_turns", loss_chars) == [
        (1, 6, 0),
        (2, 1, 0),
    ]


def test_chat_audit_matches_reference_digests(spark, data_dir):
    audit_df = chat_audit(read_corpus(spark, data_dir, "conversations"))
    rows = load_input_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    assert set(collect_tuples(audit_df, *DIGEST_COLUMNS)) == reference_digests(rows)


def test_escapes_control_strings_in_text_and_role(spark):
    template, rng = ChatTemplate(), random.Random(3)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "s>",
        "/s>",
        "\\/",
        "\n",
        "$1",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(400)]
    rows = [
        (i // 4, i, "assistant" if i % 2 else texts[-i], text)
        for i, text in enumerate(texts)
    ]
    assert set(
        collect_tuples(chat_audit(create_df(spark, DDL, rows)), *DIGEST_COLUMNS)
    ) == reference_digests(rows)
    for n_turns, text in collect_tuples(
        expand_prefix_targets(create_df(spark, DDL, rows)), "n_turns", "text"
    ):
        assert [text.count(control) for control in template.controls] == [
            n_turns
        ] * 3 + [0] * 3


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    null_rows = [
        (None, 0, "assistant", "a"),
        (3, None, None, None),
        (3, 0, "assistant", None),
    ]
    tied_rows = [
        (4, 0, "user", "b"),
        (4, 0, "assistant", "c"),
        (4, 0, "assistant", "c"),
    ]
    rows = [
        *CHAT,
        *null_rows,
        *tied_rows,
        (5, 0, "assistant", "long " * 400_000),
        (5, 1, "assistant", ""),
    ]
    turns_df = with_clashing_columns(
        create_df(spark, DDL, rows), "turns", "n_turns", "part", "bytes"
    )
    assert set(
        collect_tuples(chat_audit(turns_df), *DIGEST_COLUMNS)
    ) == reference_digests(rows)
    assert chat_audit(create_df(spark, DDL, [])).isEmpty()


def test_splits_long_conversation_across_partitions_without_changing_results(spark):
    rows = [
        (9, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(120)
    ]
    turns_df = create_df(spark, DDL, rows + CHAT)
    split_df = expand_prefix_targets(turns_df, task_bytes=10_000)
    assert collect_tuples(split_df) == collect_tuples(expand_prefix_targets(turns_df))
    conv_partitions = (
        split_df.select("conv_id", F.spark_partition_id()).distinct().collect()
    )
    assert sum(conv_id == 9 for conv_id, _ in conv_partitions) > 1


def test_audit_shuffles_short_conversations_only_once(spark):
    rows = [
        (9, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(120)
    ]
    turns_df = create_df(spark, DDL, rows + CHAT)
    audit_df = audit_prefix_targets(turns_df, task_bytes=10_000)
    expected_df = audit_examples(expand_prefix_targets(turns_df, keep_unanswered=True))
    assert sorted(audit_df.collect()) == sorted(expected_df.collect())
    plan = (
        audit_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    # One shuffle groups the turns; two more repartition the long conversation and regroup it.
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


@pytest.mark.parametrize("marker", ["<", "<a<b>", "<s>x", "<\\>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(role_end=marker)
