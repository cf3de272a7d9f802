"""Build chat fine-tuning examples: one per assistant turn, with all earlier turns as context.

Uses only built-in Spark functions. A conversation must fit in one row, because its last example
contains every turn. The total size of its examples is quadratic in its length, so long
conversations are expanded across multiple tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garrigue.session import get_shuffle_partitions

# Estimated output size in bytes above which a conversation is split across multiple tasks.
TASK_BYTES = 16 << 20

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped to prevent control token injection: backslashes are doubled, and a
    backslash is inserted after the first character of each marker or ``reserved`` string.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            is_prefix = sum(other.startswith(token) for other in self.controls) > 1
            if (
                len(token) < 2
                or _ESCAPE in token
                or first_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{token!r} cannot be told from text or other control strings."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for token in self.controls:
            text = F.replace(text, F.lit(token), F.lit(token[0] + _ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(?s){re.escape(_ESCAPE)}(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = F.substring_index(turn, self.turn_end, 1)
            role, text = (
                F.substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_start)), "")
        return F.transform(turns, parse_turn)


def expand_prefix_targets(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Build one training example per reply in ``turns_df`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, the example's ``n_turns`` and formatted ``text``, its loss span in code
    points (``loss_start`` inclusive, ``loss_end`` exclusive), and ``is_whole``, which is true if it
    covers the full conversation. With ``keep_unanswered``, a conversation that does not end in a
    reply gets a final example with an empty loss span, so that no turn is dropped.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Turns are ordered by ``turn`` (nulls first), role and text; duplicate rows are
    kept as separate turns. Text is never truncated. A conversation is split across tasks when its
    examples exceed ``task_bytes``.
    """
    short_df, long_df = _split_conversations_by_size(
        turns_df, template, target_role, task_bytes
    )
    return _build_examples(
        short_df.unionByName(long_df), template, target_role, keep_unanswered
    )


def audit_prefix_targets(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Expand ``turns_df``, including unanswered turns, and run ``audit_examples`` on the result.

    Only examples from long conversations are shuffled. Those from short conversations are already
    co-located, and are audited separately because a union would hide that from the planner.
    """
    short_audit_df, long_audit_df = (
        audit_examples(
            _build_examples(df, template, target_role, keep_unanswered=True), template
        )
        for df in _split_conversations_by_size(
            turns_df, template, target_role, task_bytes
        )
    )
    return short_audit_df.unionByName(long_audit_df)


def _split_conversations_by_size(
    turns_df: DataFrame, template: ChatTemplate, target_role: str, task_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return short conversations as one row each, and long ones replicated ``n_parts`` times."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if(role == target_role).alias("replies"),
        F.sum(F.octet_length(text) + len("".join(template.controls))).alias("bytes"),
    )
    n_partitions = get_shuffle_partitions(turns_df.sparkSession)
    n_replies = F.col("replies")
    n_parts = F.least(
        F.ceil(F.col("bytes") / task_bytes * n_replies), n_replies, F.lit(n_partitions)
    )
    conversations_df = conversations_df.select(
        "conv_id", "turns", n_parts.alias("n_parts")
    )
    short_df = conversations_df.where("n_parts <= 1").withColumns(
        {"n_parts": F.lit(1), "part": F.lit(0)}
    )
    long_df = (
        conversations_df.where("n_parts > 1")
        .withColumn("part", F.expr("explode(sequence(0, n_parts - 1))"))
        .repartition(n_partitions, "conv_id", "part")
    )
    return short_df, long_df


def _build_examples(
    parts_df: DataFrame, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> DataFrame:
    def is_reply(pos: Column) -> Column:
        return F.element_at("turns", pos)["role"] == target_role

    def format_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        text = template.escape(turn["text"])
        turn_start, role_end, turn_end = map(F.lit, template.controls[:3])
        return F.concat(turn_start, role, role_end, text, turn_end)

    prefix_ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda pos: is_reply(pos) | (F.lit(keep_unanswered) & (pos == F.size("turns"))),
    )
    assigned_ends = F.filter(
        prefix_ends, lambda _, index: index % F.col("n_parts") == F.col("part")
    )
    n_turns = F.col("n_turns")
    reply = template.escape(F.element_at("turns", n_turns)["text"])
    examples_df = (
        parts_df.withColumn("written", F.transform("turns", format_turn))
        .withColumn("n_turns", F.explode(assigned_ends))
        .select(
            "conv_id",
            "n_turns",
            F.array_join(F.slice("written", 1, n_turns), "").alias("text"),
            F.when(is_reply(n_turns), F.length(reply)).otherwise(0).alias("loss_chars"),
            (n_turns == F.size("turns")).alias("is_whole"),
        )
        .withColumn("loss_end", F.length("text") - len(template.turn_end))
    )
    return examples_df.selectExpr(
        "conv_id",
        "n_turns",
        "text",
        "loss_end - loss_chars AS loss_start",
        "loss_end",
        "is_whole",
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples alone, to verify formatting is lossless.

    Returns one row per ``conv_id``. ``n_turns`` and ``turns_sha256`` (over role, newline, text,
    newline for each turn) come from the full-conversation example, and are null if there is none.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped loss spans, concatenated in order.
    ``formatted_chars`` is the total length of the conversation's ``n_examples`` examples.
    """
    loss_text = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    parsed_df = examples_df.select(
        "conv_id",
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("loss"),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    transcript = (
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.expr("bigint(max(array_size(turns))) AS n_turns"),
        F.expr(f"max(sha2({transcript}, 256)) AS turns_sha256"),
        F.expr("array_join(sort_array(collect_list(loss)).text, '') AS loss"),
        F.expr("sum(chars) AS formatted_chars"),
        F.expr("count(*) AS n_examples"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )
