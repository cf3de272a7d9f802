"""Incremental secret scanning over every version of every file.

Each text is a blob identified by its SHA-256. A persistent ledger records which rule versions each
blob has been scanned with, and their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, so unchanged files, duplicates and unchanged rules trigger no rescan. The
ledger stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.session import materialize
from garrigue.sources.output import Table


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The secret is capture group ``secret_group``, which
    must end the match. Matches whose secret is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition. Any edit changes it and triggers a rescan of all blobs."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("bearer", r"Bearer ([A-Za-z0-9._~+/-]{20,}=*)", secret_group=1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", secret_group=1),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
)


def scan_secrets(
    df: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Update ``ledger`` and add each row's content hash (``blob``) and ``findings``.

    A finding contains the rule's ``kind`` and the match's ``start``, ``secret_start`` and exclusive
    ``end``, as 0-based code point offsets. Findings are sorted by start, then by rule order.
    Texts are scanned in full; null text is treated as empty and has no findings. All rows are kept,
    including duplicates and rows with a null path.
    """
    update_ledger(df, ledger, rules, path_columns, text_column)
    findings_df = _with_findings(
        df.drop("blob", "findings"), ledger, rules, text_column
    )
    return findings_df.select("row.*", "blob", "findings")


def redact_secrets(
    df: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets that ``scan_secrets`` finds with ``mask``, keeping all rows and columns.

    Overlapping secrets are replaced by a single mask. Null texts stay null.
    """
    update_ledger(df, ledger, rules, path_columns, text_column)
    redacted = _redact_text(F.col("row")[text_column], F.col("findings"), mask)
    findings_df = _with_findings(df, ledger, rules, text_column)
    row = F.col("row").withField(quoted(text_column), redacted)
    return findings_df.withColumn("row", row).select("row.*")


def update_ledger(
    df: DataFrame,
    ledger: Table,
    rules: Sequence[Rule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> int:
    """Scan each blob with the rules not yet applied to it, and return the number of blobs scanned.

    New entries are appended atomically, so a failed run leaves the ledger unchanged.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("Give at least one rule, and each only once.")
    blobs = df.select(
        _content_hash(text_column).alias("blob"),
        F.xxhash64(*map(quoted, path_columns)).alias("holder"),
        F.col(quoted(text_column)).alias("text"),
    )
    # Pick one representative path ("holder") per blob to scan. Aggregating only the hashes avoids
    # the skew of shuffling every copy of a heavily duplicated text to one task.
    representatives = blobs.groupBy("blob").agg(F.min("holder").alias("holder"))
    pending_rules = F.lit([rule.version for rule in rules])
    if ledger.exists():
        scan_history = (
            ledger.read()
            .groupBy("blob")
            .agg(F.expr("flatten(collect_list(rules)) AS met"))
        )
        representatives = representatives.join(scan_history, "blob", "left")
        pending_rules = F.array_except(pending_rules, F.coalesce("met", F.array()))
    pending_df = representatives.select(
        "blob", "holder", pending_rules.alias("rules")
    ).where("size(rules) > 0")
    pending_df = materialize(pending_df)
    if not ledger.exists() and pending_df.count() == df.count():
        # An initial scan of deduplicated input has nothing to skip, so avoid shuffling the text.
        blobs_to_scan = blobs.withColumn("rules", pending_rules)
    else:
        blobs_to_scan = blobs.join(pending_df, ["blob", "holder"]).dropDuplicates(
            ["blob", "holder"]
        )
    return ledger.append(_scan_blobs(blobs_to_scan, rules))


def _with_findings(
    df: DataFrame, ledger: Table, rules: Sequence[Rule], text_column: str
) -> DataFrame:
    rule_index = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    kind = F.element_at(F.lit([rule.kind for rule in rules]), rule_index)
    finding = F.struct(kind.alias("kind"), "start", "secret_start", "end")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", rule_index, finding.alias("finding")))
    )
    active_findings = (
        ledger.read().select("blob", F.inline("findings")).where(rule_index > 0)
    )
    findings_df = materialize(
        active_findings.groupBy("blob").agg(
            sorted_findings["finding"].alias("findings")
        )
    )
    row = F.struct(*map(quoted, df.columns)).alias("row")
    joined_df = df.select(row, _content_hash(text_column).alias("blob")).join(
        findings_df, "blob", "left"
    )
    return joined_df.withColumn("findings", F.coalesce("findings", F.array()))


def _redact_text(text: Column, findings: Column, mask: str) -> Column:
    # With starts and ends sorted independently, the non-secret text lies between each end and the
    # next start, provided that start comes after the end.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings["end"]), 0).alias("start"),
        F.array_append(F.sort_array(findings["secret_start"]), F.length(text)).alias(
            "end"
        ),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(findings))
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = F.substring(utf32, 4 * gap.start + 1, 4 * (gap.end - gap.start))
        return F.decode(
            F.concat(F.lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32"
        )

    # A substring is O(length) in fixed-width UTF-32; in UTF-8 it would scan all preceding text.
    redacted = F.transform(
        F.array(F.encode(text, "UTF-32")),
        lambda utf32: F.array_join(
            F.transform(valid_gaps, lambda gap: extract_gap(utf32, gap)), mask
        ),
    )
    return F.when(F.size(findings) > 0, redacted[0]).otherwise(text)


def _content_hash(text_column: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(quoted(text_column), F.lit("")), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs into ledger entries. End offsets are a running sum of gap and match lengths."""
    lengths_df = blobs.select(
        "blob", "holder", "rules", F.concat(*map(_match_lengths, rules)).alias("all")
    )
    matches = lengths_df.select(
        "blob", "holder", "rules", F.posexplode_outer("all").alias("number", "match")
    ).select("blob", "holder", "rules", "number", "match.*")
    window = Window.partitionBy("blob", "holder", "rule").orderBy("number")
    offsets_df = matches.withColumn(
        "end", F.sum(F.expr("gap + length")).over(window).cast("int")
    )
    finding = (
        "struct(rule, end - length AS start, end - secret_length AS secret_start, end)"
    )
    entries = offsets_df.groupBy("blob", "holder", "rules").agg(
        F.expr(f"collect_list({finding}) FILTER (WHERE is_long_enough) AS findings")
    )
    return entries.drop("holder")


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match, its secret and the gap before it, for a pending rule."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def compute_lengths(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part.gap).alias("gap"),
            F.length(part.whole).alias("length"),
            F.length(part.secret).alias("secret_length"),
            (F.length(part.secret) >= rule.min_length).alias("is_long_enough"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), compute_lengths
    )
    should_extract = F.array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return F.when(should_extract, matches).otherwise(F.array())
