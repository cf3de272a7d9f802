"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each token is expanded into a lattice in which every character has a few candidate decodings, each
with a channel cost. The Viterbi algorithm finds the most likely decoding given these costs and a
character language model fitted on the corpus. A token of plain letters has a single path and is
left unchanged.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.llm.batches import (
    TokenizedTexts,
    to_list_array,
    split_by_bytes,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    use_small_batches,
)

# Leetspeak digits and symbols, mapped to the letters they commonly replace.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic and Greek letters, mapped to the Latin letters they resemble.
HOMOGLYPHS = dict(zip("аеіјорсѕухαιον", "aeijopcsyxaiov"))
# Punctuation that surrounds words in normal text.
PUNCTUATION = "!\"#%&'()*,-./:;<=>?[\\]^_`{}~«»‘’“”„…–—¡¿"
_NON_LEET_PUNCTUATION = "".join(char for char in PUNCTUATION if char not in LEET)

# Channel model: each cost is the negative log probability of a way of writing a character.
_DISGUISE_COST, _LEET_AS_SIGN_COST = 1.0, 6.0
# Cost of a digit in a number, and the extra cost of decoding ordinary punctuation as a letter.
_DIGIT_COST, _ORDINARY_AS_LETTER_COST = 2.0, 3.0
# Ordinary leading punctuation, such as a paired bracket or asterisk, or a currency or plus sign.
_LEADING_PUNCTUATION = re.compile(
    r"(?:[(*]++(?=.*\)$)|[$€+](?=[\d.,]+\W*$)|[\"'‘“«\[])*"
)
# Costs of decoding a symbol as a word break or deleting it, in regular and in spelt-out tokens.
_SIGN_COSTS = {" ": 1.0, "": 2.0}
_SPELT_OUT_SIGN_COSTS = {" ": 4.0, "": 0.0}
# Costs of decoding a run of one letter as 1 to 3 letters, keyed by run length (capped at 3).
_RUN_COSTS = {1: (0.0,), 2: (5.0, 0.0), 3: (2.0, 2.0, 6.0)}
# A double letter may be collapsed if an adjacent character's log probability is below this value.
_LOW_LOG_PROB_THRESHOLD = np.log(1e-4)

# The 4-gram model's alphabet is a word boundary, a-z, and one symbol for all other letters.
_ORDER, _BORDER, _OTHER, _SYMBOLS = 4, 0, 27, 28
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)

_Candidates = tuple[tuple[str, float], ...]


def fit_character_model(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Fit a Witten-Bell character model on all alphabetic words and return its log probabilities.

    The model's size depends only on the alphabet, so it is safe to collect and broadcast. If the
    corpus has no words, the distribution is uniform.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(F.col(quoted(text_column)).alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "gram int, count bigint")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return _smoothed_log_probs(counts)


def deobfuscate(
    df: DataFrame, log_probs: np.ndarray, text_column: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the full text deobfuscated, lowercased and single-spaced.

    Numbers and punctuation are dropped. Null texts and texts without words become empty strings.
    """
    use_small_batches(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(log_probs)

    @F.arrow_udf("string")
    def restore_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(broadcast_model.value)
        for batch in batches:
            for chunk in split_by_bytes(batch):
                yield decoder.restore(batch[chunk]).joined()

    return df.withColumn("restored", restore_text(quoted(text_column)))


class Decoder:
    """Viterbi decoder that deobfuscates text using a character model's log probabilities."""

    def __init__(self, log_probs: np.ndarray):
        self._log_chances = log_probs

    def restore(self, texts: pa.Array, rivals: bool = False) -> TokenizedTexts:
        """Tokenize and deobfuscate the texts.

        With ``rivals``, a word whose leading or trailing symbol was decoded as a letter is followed
        by an alternative decoding without that symbol. The model has no word vocabulary, so it
        cannot always distinguish cases like "!diot" from cases like "!stupid".
        """
        tokens = _merge_spaced_letters(_tokenize_with_edge_symbols(texts))
        vocabulary = tokens.spellings
        has_letters, needs_decoding, is_elongated = self._screen(vocabulary)
        decode = self._decode_with_rival if rivals else self.decode
        raw_tokens = vocabulary.filter(needs_decoding)
        is_elongated = is_elongated[needs_decoding]
        decoded = pa.array(
            map(decode, raw_tokens.tolist(), is_elongated.tolist()), pa.string()
        )
        # As in plain words, keep a double letter unless it is improbable in its decoded context.
        needs_retry = self._screen(decoded)[2] & ~is_elongated
        retried = pa.array(
            [decode(token, True) for token in raw_tokens.filter(needs_retry).tolist()],
            pa.string(),
        )
        decoded = pc.replace_with_mask(decoded, needs_retry, retried)
        words = pc.if_else(has_letters, vocabulary, "")
        return tokens.respelt(pc.replace_with_mask(words, needs_decoding, decoded))

    def decode(self, token: str, may_collapse_doubles: bool = True) -> str:
        """Return the most likely decoding of a token, which may be zero, one or several words."""
        log_probs = memoryview(self._log_chances)
        lattice = list(_build_lattice(token, may_collapse_doubles))
        # Scores never increase, so paths scoring below the empty decoding can be pruned.
        min_score = -sum(map(_deletion_cost, lattice))
        # Map each context to its best score so far and its decoded text as a linked list.
        paths = {_BORDER: (0.0, None)}
        for candidates in (*lattice, [(" ", 0.0)]):
            next_paths = {}
            for candidate, cost in candidates:
                symbols = list(map(_symbol, candidate))
                for context, (score, backpointer) in paths.items():
                    score -= cost
                    for symbol in symbols:
                        if ngram := context * _SYMBOLS + symbol:
                            score += log_probs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else _BORDER
                    if score >= min_score and (
                        context not in next_paths or score > next_paths[context][0]
                    ):
                        next_paths[context] = score, (candidate, backpointer)
            paths = next_paths
        backtrace, (_, backpointer) = [], paths[_BORDER]
        while backpointer:
            candidate, backpointer = backpointer
            backtrace.append(candidate)
        return " ".join("".join(reversed(backtrace)).split())

    def _decode_with_rival(self, token: str, may_collapse_doubles: bool) -> str:
        decoded = self.decode(token, may_collapse_doubles)
        stripped = token.strip(PUNCTUATION)
        if not decoded or stripped in (token, decoded):
            return decoded
        words = set(decoded.split())
        alternative = self.decode(stripped, may_collapse_doubles)
        return " ".join(
            [decoded, *(word for word in alternative.split() if word not in words)]
        )

    def _screen(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for tokens that have letters, need decoding, and have unlikely letter repeats."""
        code_points, ngrams, token_indices = _extract_ngrams(tokens)
        symbols = ngrams % _SYMBOLS

        def any_per_token(mask: np.ndarray) -> np.ndarray:
            return np.bincount(token_indices[mask], minlength=len(tokens)) > 0

        is_letter = symbols != _BORDER
        is_repeat = is_letter & (code_points == np.roll(code_points, 1))
        is_unlikely = self._log_chances[ngrams] < _LOW_LOG_PROB_THRESHOLD
        is_elongated = is_repeat & (
            np.roll(is_repeat, 1) | is_unlikely | np.roll(is_unlikely, -1)
        )
        is_homoglyph = np.isin(code_points, list(map(ord, HOMOGLYPHS)))
        has_letters = any_per_token(is_letter)
        has_non_letters = any_per_token(~is_letter & (code_points != ord("\n")))
        has_mixed_scripts = any_per_token(is_homoglyph) & any_per_token(
            is_letter & (symbols != _OTHER)
        )
        has_leet = any_per_token(np.isin(code_points, list(map(ord, LEET))))
        needs_decoding = (
            has_leet
            | has_letters & has_non_letters
            | has_mixed_scripts
            | any_per_token(is_elongated)
        )
        return has_letters, needs_decoding, any_per_token(is_elongated)


def _build_lattice(
    token: str, may_collapse_doubles: bool = True
) -> Iterator[_Candidates]:
    """Yield the candidate decodings and their costs for each run of identical characters."""
    runs = [(character, len(list(run))) for character, run in groupby(token)]
    start = _LEADING_PUNCTUATION.match(token).end()
    end = len(token.rstrip(PUNCTUATION)) if len(runs) > 1 else 0
    is_spelt_out = not any((a + b).isalnum() for (a, _), (b, _) in pairwise(runs))
    may_be_number = " " not in token and not any(map(str.isalpha, token))
    position = 0
    for character, length in runs:
        is_ordinary = not start <= position < end
        candidates = _get_run_candidates(
            character, min(length, 3), is_ordinary, is_spelt_out, may_be_number
        )
        if length == 2 and not may_collapse_doubles:
            candidates = tuple(
                candidate for candidate in candidates if len(candidate[0].strip()) != 1
            )
        yield candidates
        position += length


@cache
def _get_run_candidates(
    character: str,
    length: int,
    is_ordinary: bool,
    is_spelt_out: bool,
    may_be_number: bool,
) -> _Candidates:
    replacements = LEET.get(character) or HOMOGLYPHS.get(character, "")
    letter_costs = dict.fromkeys(
        replacements, _DISGUISE_COST + is_ordinary * _ORDINARY_AS_LETTER_COST
    )
    if _symbol(character) != _BORDER:
        letter_costs[character], candidates = 0.0, []
    elif is_ordinary or may_be_number and not replacements:
        candidates = [("", 0.0)]
    elif may_be_number:
        is_arithmetic = character.isdigit() or character in "+*("
        candidates = [
            (" ", _DIGIT_COST if is_arithmetic else length * _LEET_AS_SIGN_COST)
        ]
    else:
        separator_costs = _SPELT_OUT_SIGN_COSTS if is_spelt_out else _SIGN_COSTS
        penalty = _LEET_AS_SIGN_COST if replacements else 0.0
        candidates = [
            (separator, cost + penalty) for separator, cost in separator_costs.items()
        ]
    for letter, cost in letter_costs.items():
        for count, run_cost in enumerate(_RUN_COSTS[length], 1):
            candidates.append((letter * count, cost + run_cost))
    return tuple(candidates)


@cache
def _deletion_cost(readings: _Candidates) -> float:
    return min(
        (cost for candidate, cost in readings if not candidate.strip()), default=np.inf
    )


@cache
def _symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _BORDER
    return (
        ascii_lowercase.find(unicodedata.normalize("NFD", character)[0]) + 1 or _OTHER
    )


def _normalize_and_split(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace, then NFKC-normalize and lowercase the tokens."""
    tokens = TokenizedTexts.split(texts)
    normalized = [
        unicodedata.normalize("NFKC", token) for token in tokens.spellings.tolist()
    ]
    return TokenizedTexts(
        pc.utf8_lower(pa.array(normalized, pa.string())), tokens.codes, tokens.offsets
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts and strip leading and trailing punctuation from each token."""
    tokens = _normalize_and_split(texts)
    return tokens.respelt(pc.utf8_trim(tokens.spellings, PUNCTUATION))


def _tokenize_with_edge_symbols(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, keeping leading and trailing symbols that could be leetspeak."""
    tokens = _normalize_and_split(texts)
    stripped = pc.utf8_trim(tokens.spellings, _NON_LEET_PUNCTUATION)
    codes = tokens.codes.copy()
    for opening, closing in ((r"\(", r"\)"), (r"^\*", r"\*\W*$")):
        matched_positions = _find_matched_openings(tokens, opening, closing)
        unique_codes, inverse = np.unique(codes[matched_positions], return_inverse=True)
        codes[matched_positions] = len(stripped) + inverse
        # Append a closing bracket so that the lattice treats the opening symbol as paired.
        stripped = pa.concat_arrays(
            [
                stripped,
                pc.binary_join_element_wise(stripped.take(unique_codes), ")", ""),
            ]
        )
    return TokenizedTexts(stripped, codes, tokens.offsets).respelt(stripped)


def _find_matched_openings(
    tokens: TokenizedTexts, opening: str, closing: str
) -> np.ndarray:
    """Return positions of tokens whose ``opening`` pattern has a matching ``closing`` in the same text."""
    counts = [
        pc.count_substring_regex(tokens.spellings, pattern)
        for pattern in (opening, closing)
    ]
    positions = np.flatnonzero((pc.add(*counts).to_numpy() > 0)[tokens.codes])
    opens, closes = (count.to_numpy()[tokens.codes[positions]] for count in counts)
    # Offset each text's nesting depth so that it cannot close delimiters from earlier texts.
    text_indices = np.searchsorted(tokens.offsets, positions, "right")
    depth = np.cumsum(opens - closes) + text_indices * closes.sum()
    suffix_min_depth = np.minimum.accumulate(depth[::-1])[::-1]
    return positions[(opens > 0) & (suffix_min_depth < depth + closes)]


def _merge_spaced_letters(tokens: TokenizedTexts) -> TokenizedTexts:
    """Merge runs of three or more single-character tokens so that the decoder can drop the spaces."""
    forms = tokens.spellings, pc.utf8_trim(tokens.spellings, PUNCTUATION)
    is_single_char = np.any(
        [pc.utf8_length(form).to_numpy() == 1 for form in forms], axis=0
    )[tokens.codes]
    continues_run = np.zeros(len(is_single_char) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[tokens.offsets] = False
    starts = np.flatnonzero(is_single_char & ~continues_run[:-1])
    lengths = np.flatnonzero(is_single_char & ~continues_run[1:]) + 1 - starts
    starts = starts[lengths >= 3]
    lengths = lengths[lengths >= 3]
    run_tokens = tokens.spellings.take(tokens.codes[concat_ranges(starts, lengths)])
    merged = pc.binary_join(
        to_list_array(lengths_to_offsets(lengths), run_tokens), " "
    ).dictionary_encode()
    codes = tokens.codes.copy()
    keep_mask = np.ones(len(is_single_char), bool)
    codes[starts] = len(tokens.spellings) + merged.indices.to_numpy()
    keep_mask[concat_ranges(starts + 1, lengths - 1)] = False
    vocabulary = pa.concat_arrays([tokens.spellings, merged.dictionary])
    return TokenizedTexts(vocabulary, codes, tokens.offsets).where(keep_mask)


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code point, n-gram and word index of each character and end-of-word marker."""
    code_points = to_code_points(pc.binary_join_element_wise(words, "\n", ""))
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.int32)
    symbol_lookup[unique_code_points] = [
        _symbol(chr(code_point)) for code_point in unique_code_points
    ]
    symbols = ngrams = symbol_lookup[code_points]
    for _ in range(_ORDER - 1):
        ngrams = symbols + _SYMBOLS * np.roll(ngrams * (symbols != _BORDER), 1)
    lengths = pc.utf8_length(words).to_numpy() + 1
    return (
        code_points,
        ngrams,
        np.repeat(np.arange(len(words), dtype=np.int32), lengths),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER)
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            tokens = _tokens(batch["text"][chunk])
            is_alpha = pc.utf8_is_alpha(tokens.spellings).to_numpy(zero_copy_only=False)
            word_counts = np.bincount(tokens.codes, minlength=len(is_alpha)) * is_alpha
            _, ngrams, word_indices = _extract_ngrams(tokens.spellings)
            counts += np.bincount(ngrams, word_counts[word_indices], len(counts))
    seen = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": seen.astype(np.int32), "count": counts[seen].astype(np.int64)}
    )


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    counts = counts.reshape((_SYMBOLS,) * _ORDER)
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(_ORDER - order)))
        n_types = np.maximum(np.count_nonzero(order_counts, axis=-1, keepdims=True), 1)
        probs = (order_counts + n_types * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return np.log(probs).astype(np.float32).ravel()
