"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Documents and benchmark items are converted to templates: lowercase tokens, with typed placeholders
in the slots (numbers, names and units). Sliding windows over the templates are joined on their
hash. Matches with the same offset between document and item form an alignment, whose slot
substitutions must be consistent. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.session import materialize

_OPERATOR_CHARS = "-+*/^=<>×÷−"
_NUMERAL = r"\p{N}++(?:[.,]\p{N}++)*+"
_OPERATOR = rf"[\s()]*+[{_OPERATOR_CHARS}](?=[\s(-]*+\p{{N}})"
# Matches a word, or a number with its separators and any operator linking it to the next number.
# All other characters are treated as delimiters.
_TOKEN = rf"[\p{{L}}\p{{M}}]++|(?=[0-9]){_NUMERAL}(?:{_OPERATOR})?|{_NUMERAL}"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"

_WORD, _NUMBER, _NAME, _UNIT = range(4)
# Window forms: all slots masked, all slots except names masked, and verbatim. The second form
# handles copies in a different case, where either no tokens or all tokens look like names.
_FORMS = _TEMPLATE, _RECASED, _LITERAL = range(3)

# English number words, and units of measure, time and currency.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles acre acres
    hectare hectares mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb
    lbs pound pounds ml l liter liters litre litres cup cups pint pints gallon gallons second
    seconds minute minutes hour hours day days week weeks month months year years mph kph degree
    degrees celsius fahrenheit percent cent cents dollar dollars euro euros yen rupee rupees
""".split()
# Common sentence-initial words, which must not be merged into a following name.
_SENTENCE_STARTERS = """
    After Although An And Are As At Because Before But By Can Could Did Do Does Each Every For From
    Had Has Have How If In Is Later Now On Once Should Since So Suppose The Then To Today Was Were
    What When Where Which While Who Why With Would Yesterday
""".split()

# Like _TOKEN, but consecutive names or numbers are merged into one token. A blank line ends a run.
_SPACE = r"(?: *+\r?\n *+| ++)"
_END = r"(?![\p{L}\p{M}])"
_NAME_PART = r"\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
_NUMBER_WORD_PATTERN = (
    "(?i:(?="
    + "".join(f"[{''.join(sorted({*chars}))}]" for chars in zip(*NUMBER_WORDS))
    + ")"
    f"(?:{'|'.join(NUMBER_WORDS)})){_END}"
)
_NUMBER_PART = rf"(?:-|(?<=hundred|thousand) and |{_SPACE}){_NUMBER_WORD_PATTERN}|{_SPACE}(?=[0-9]){_NUMERAL}"
_MERGED_TOKEN = (
    rf"(?=\p{{Lu}})(?!(?:{'|'.join(_SENTENCE_STARTERS)}){_END}|{_NUMBER_WORD_PATTERN})"
    rf"{_NAME_PART}(?:(?:-|{_SPACE}){_NAME_PART})*+|{_NUMBER_WORD_PATTERN}(?:{_NUMBER_PART})*+"
    rf"|(?=[0-9]){_NUMERAL}(?:{_NUMBER_PART})*+(?:{_OPERATOR})?|{_TOKEN}"
)

# Maximum number of 8-byte window hashes to broadcast. Above this, all windows are shuffled.
BROADCAST_HASHES = 8_000_000


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens,
    or a fraction ``min_share`` of them. Items shorter than a window must match in full. Items with
    fewer than ``shortest_item`` tokens are treated as common phrases and never match.

    A window that consists mostly of slots and has substituted values could match any table or
    headline. It only counts if its operators match the item's and its alignment preserves at least
    half a window of the item's words. If the alignment covers ``min_share`` of the item, operators
    count as words. If it covers the whole item with names unchanged, there is no minimum word count.

    Texts are compared twice: word by word, and with consecutive names or numbers merged into one
    token, so that a slot value can be replaced by any number of words.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    shortest_item: int = 5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item ``(item_id, text)``.

    The output columns are ``doc_id``, ``item_id``, ``matched_tokens`` (counted in the document),
    ``coverage`` (the fraction of the item matched), ``reparameterised`` (whether any slot value was
    substituted) and ``text_hash`` (which distinguishes documents with duplicate or null ids). Case,
    whitespace and punctuation are ignored, and texts are never truncated. Null and empty texts
    never match, and duplicate rows or passages are counted once.
    """
    items = _prepare_benchmark_items(benchmark, settings)
    reach = _max_consecutive_slots(items)
    index = materialize(_hash_item_windows(items, reach))
    n_hashes, widths = index.selectExpr(
        "count(*)", "collect_set(size(original))"
    ).first()
    windows = _build_windows(
        _build_templates(documents, id_column, text_column), widths or [settings.window]
    )
    forms = F.when(F.expr("2 * n_slots <= width"), F.lit([_TEMPLATE])).otherwise(
        F.lit([*_FORMS])
    )
    windows = _hash_windows(windows, forms, reach).select(
        F.col("id").alias("doc_id"),
        "text_hash",
        "position",
        "hash",
        _slice_window("words").alias("filled"),
    )
    if n_hashes <= BROADCAST_HASHES:
        windows = windows.join(
            F.broadcast(index.select("hash").distinct()), "hash", "left_semi"
        )

    pair_keys = "doc_id", "text_hash", "item_id", "item_hash"
    group_keys = *pair_keys, "merged", "item_tokens"
    consistent_windows = _filter_consistent_windows(
        windows.join(index, "hash"), group_keys, settings.min_share
    )
    metrics = F.struct("matched_tokens", "coverage", "reparameterised")
    rank_key = F.expr("struct(coverage = 1, NOT merged)")
    matches = (
        consistent_windows.select("*", F.inline("covered"))
        .groupBy(*group_keys)
        .agg(
            F.expr("size(collect_set(token)) AS n_covered"),
            F.expr("size(collect_set(struct(token, part))) AS matched_tokens"),
            F.expr("bool_or(reparameterised) AS reparameterised"),
        )
        .withColumn("coverage", F.expr("n_covered / item_tokens"))
        .where(
            f"n_covered >= {settings.min_tokens} OR coverage >= {settings.min_share}"
        )
        .groupBy(*pair_keys)
        .agg(F.max_by(metrics, rank_key).alias("best"))
    )
    return matches.select("doc_id", "item_id", "best.*", "text_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``documents`` flagged by ``find_contamination``, leaving the rest unchanged."""
    matches = find_contamination(documents, benchmark, settings, id_column, text_column)
    contaminated = materialize(matches.select("doc_id", "text_hash").distinct())
    same_id = documents[quoted(id_column)].eqNullSafe(contaminated["doc_id"])
    same_text = F.xxhash64(documents[quoted(text_column)]) == contaminated["text_hash"]
    return documents.join(contaminated, same_id & same_text, "left_anti")


def _build_templates(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Tokenize into parallel arrays: lowercase ``words``, ``kinds``, ``signs`` and two templates.

    Each text produces two rows: one tokenized word by word, and one with multi-word slots ``merged``.
    """
    text = F.col(quoted(text_column))
    variants = df.select(
        F.col(quoted(id_column)).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("merged", F.explode(F.lit([False, True])))
    word_tokens, merged_tokens = (
        F.regexp_extract_all("text", F.lit(pattern), 0)
        for pattern in (_TOKEN, _MERGED_TOKEN)
    )
    tokenized = variants.withColumn(
        "tokens", F.when(F.col("merged"), merged_tokens).otherwise(word_tokens)
    )
    return (
        tokenized.withColumn("words", F.transform("tokens", _normalize_token))
        .withColumn("signs", F.transform("tokens", _operator_code))
        .withColumn("kinds", F.zip_with("tokens", "words", _classify_token))
        .withColumn("template", _with_placeholders(_NUMBER, _NAME, _UNIT))
        .withColumn("recased", _with_placeholders(_NUMBER, _UNIT))
    )


def _normalize_token(token: Column) -> Column:
    """Lowercase a token, strip its operator and separate its words with single spaces."""
    is_plain = (token > ":") & ~(
        token.contains(" ") | token.contains("-") | token.contains("\n")
    )
    cleaned = F.rtrim(F.regexp_replace(token, rf"[{_OPERATOR_CHARS}\s()]+", " "))
    return F.lower(F.when(is_plain, token).otherwise(cleaned))


def _operator_code(token: Column) -> Column:
    """Return the integer code of a token's trailing operator, or 0 if it has none."""
    return F.when(
        token < ":", F.position(F.right(token, F.lit(1)), F.lit(_OPERATOR_CHARS))
    ).otherwise(0)


def _classify_token(token: Column, word: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    is_compound_number = word.contains(" ") & F.substring_index(word, " ", 1).isin(
        NUMBER_WORDS
    )
    return (
        F.when(starts_with_digit | is_compound_number, _NUMBER)
        .when(
            word.isin(NUMBER_WORDS + UNITS),
            F.when(word.isin(UNITS), _UNIT).otherwise(_NUMBER),
        )
        .when((token != word) & token.rlike(_CAPITALISED), _NAME)
        .otherwise(_WORD)
    )


def _with_placeholders(*slot_kinds: int) -> Column:
    def mask_token(word: Column, kind: Column) -> Column:
        placeholder = F.elt(kind, F.lit("<number>"), F.lit("<name>"), F.lit("<unit>"))
        return (
            F.when(kind == _WORD, word)
            .when(kind.isin(*slot_kinds), placeholder)
            .otherwise(word)
        )

    return F.zip_with("words", "kinds", mask_token)


def _build_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    return _explode_window_positions(
        templates.withColumn("width", F.explode(F.lit(sorted(widths))))
    )


def _explode_window_positions(templates: DataFrame) -> DataFrame:
    starts = "sequence(1, greatest(size(words) - width + 1, 1))"
    windows = templates.withColumn("position", F.expr(f"explode({starts})"))
    windows = windows.withColumn(
        "slot_kinds", F.array_remove(_slice_window("kinds"), _WORD)
    )
    return windows.withColumn("n_slots", F.size("slot_kinds"))


def _slice_window(tokens: Column | str) -> Column:
    return F.slice(tokens, F.col("position"), F.col("width"))


def _slice_window_operators() -> Column:
    return F.slice("signs", F.col("position"), F.col("width") - 1)


def _hash_windows(windows: DataFrame, forms: Column, reach: int) -> DataFrame:
    """Explode each window into its ``forms`` and compute the ``hash`` join key for each.

    ``is_firm`` marks forms in which at least half of the tokens are unmasked. Other forms include
    their operators in the hash. A form with no words or operators would match every table, so it is
    anchored to the nearest word on each side, which is at most ``reach`` tokens away in any item.
    The anchor's ``offset`` is null if there is no such word. Forms and sides are exploded into rows
    because a column for each makes Spark's generated code exceed the JVM method size limit.
    """
    form = F.col("form")
    side = F.col("side")
    start = F.col("position")
    n_placeholders = (
        F.when(form == _TEMPLATE, F.col("n_slots"))
        .when(form == _RECASED, F.size(F.array_remove("slot_kinds", _NAME)))
        .otherwise(0)
    )
    has_anchor = F.expr("n_open < width") | (F.array_max(_slice_window_operators()) > 0)
    kinds_before = F.slice(
        "kinds", F.greatest(start - reach, F.lit(1)), F.least(start - 1, F.lit(reach))
    )
    kinds_after = F.slice("kinds", start + F.col("width"), F.lit(reach))
    word_distance, name_distance = (
        F.nullifzero(F.array_position("beside", kind)) for kind in (_WORD, _NAME)
    )
    distance = F.least(word_distance, F.when(form == _RECASED, name_distance)).cast(
        "int"
    )
    form_tokens = (
        F.when(form == _TEMPLATE, F.col("template"))
        .when(form == _RECASED, F.col("recased"))
        .otherwise(F.col("words"))
    )
    operators = F.when(~F.col("is_firm"), _slice_window_operators())
    anchor = F.get("words", F.expr("position + offset + if(side < 0, -1, width - 2)"))
    return (
        windows.withColumn("form", F.explode(forms))
        .withColumn("n_open", n_placeholders)
        .withColumn(
            "side", F.explode(F.when(has_anchor, F.lit([0])).otherwise(F.lit([-1, 1])))
        )
        .withColumn("is_firm", F.expr("2 * n_open <= width"))
        .withColumn(
            "beside",
            F.when(side < 0, F.reverse(kinds_before)).when(side > 0, kinds_after),
        )
        .withColumn("offset", F.when(side == 0, 0).otherwise(side * distance))
        .withColumn("anchor", F.when(side != 0, anchor))
        .withColumn(
            "hash",
            F.xxhash64(
                "merged", _slice_window(form_tokens), operators, "offset", "anchor"
            ),
        )
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    distinct_items = benchmark.select("item_id", "text").distinct()
    keyed_items = distinct_items.selectExpr(
        "struct(item_id, xxhash64(text) AS item_hash) AS item", "text"
    )
    return (
        _build_templates(keyed_items, "item", "text")
        .where(F.size("words") >= max(settings.shortest_item, 1))
        .withColumn("width", F.least(F.size("words"), F.lit(settings.window)))
    )


def _max_consecutive_slots(items: DataFrame) -> int:
    slot_runs = f"split(array_join(cast(kinds AS array<string>), ''), '{_WORD}')"
    max_run_length = items.selectExpr(
        f"max(array_max(transform({slot_runs}, run -> length(run))))"
    )
    return max_run_length.first()[0] or 0


def _hash_item_windows(items: DataFrame, reach: int) -> DataFrame:
    """Build the benchmark index, with one row for each hash an item's window can match on."""
    # Avoid per-window lambdas: they make Spark buffer a copy of the item for each window.
    windows = _hash_windows(
        _explode_window_positions(items), F.lit([*_FORMS]), reach
    ).where("offset IS NOT NULL")
    return windows.select(
        "id.*",
        "merged",
        F.size("words").alias("item_tokens"),
        F.col("position").alias("start"),
        _slice_window("kinds").alias("kind"),
        _slice_window("words").alias("original"),
        _slice_window_operators().alias("sign"),
        "is_firm",
        "hash",
    ).distinct()


def _filter_consistent_windows(
    hits: DataFrame, group_keys: tuple[str, ...], min_share: float
) -> DataFrame:
    """Return the item tokens ``covered`` by verbatim or consistently substituted windows.

    An alignment is consistent if every occurrence of a value in the item has the same replacement
    and distinct names remain distinct. Each ``token`` is listed once per matching document word
    (``part``).
    """

    def count_tokens_sql(column: str, condition: str) -> str:
        positions = f"transform({column}, (one, i) -> if({condition}, start + i, NULL))"
        return f"size(array_distinct(flatten(collect_set(array_compact({positions})))))"

    slots = f"filter(arrays_zip(kind, original, filled), s -> s.kind != {_WORD})"
    is_unchanged_word = f"one IN ({_WORD}, {_NAME}) AND original[i] = get(filled, i)"
    word_counts = (
        "transform(filled, one -> length(one) - length(replace(one, ' ')) + 1)"
    )
    hits = hits.withColumn("span", F.expr(f"struct(start, {word_counts} AS lengths)"))
    alignments = hits.groupBy(*group_keys, F.expr("position - start AS shift")).agg(
        F.expr("max(size(original)) AS width"),
        F.expr("collect_set(span) AS met"),
        F.expr("collect_set(if(is_firm, span, NULL)) AS firm"),
        F.expr("collect_set(if(original = filled, span, NULL)) AS verbatim"),
        F.expr(f"array_distinct(flatten(collect_set({slots}))) AS slots"),
        F.expr(f"{count_tokens_sql('kind', is_unchanged_word)} AS n_words"),
        F.expr(f"{count_tokens_sql('sign', 'one > 0')} AS n_signs"),
    )

    def all_distinct_sql(values: str) -> str:
        return f"size({values}) = size(array_distinct({values}))"

    substitutions_consistent = all_distinct_sql(
        "arrays_zip(slots.kind, slots.original)"
    )
    names_distinct = all_distinct_sql(f"filter(slots, s -> s.kind = {_NAME}).filled")
    names_unchanged = f"forall(slots, s -> s.kind != {_NAME} OR s.original = s.filled)"
    coverage = "(size(met) + width - 1) / item_tokens"
    has_anchors = f"2 * (n_words + if({coverage} >= {min_share}, n_signs, 0)) >= width"
    token_parts = "transform(sequence(1, n), part -> named_struct('token', span.start + i, 'part', part))"
    span_parts = f"flatten(transform(span.lengths, (n, i) -> {token_parts}))"
    return alignments.selectExpr(
        "*",
        f"{substitutions_consistent} AND {names_distinct} AS consistent",
        f"if({has_anchors} OR {coverage} = 1 AND {names_unchanged}, met, firm) AS spans",
    ).selectExpr(
        *group_keys,
        "consistent AND size(spans) > size(verbatim) AS reparameterised",
        f"flatten(transform(if(consistent, spans, verbatim), span -> {span_parts})) AS covered",
    )
