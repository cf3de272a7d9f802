"""Parse and normalise numbers, codes and names stored as strings."""

from __future__ import annotations

import html
import unicodedata
from collections.abc import Mapping

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from garrigue.columns import CORSICA_CODE, CORSICA_DEPARTMENTS
from garrigue.functions.expressions import literal, to_sql_literals


def is_plain_decimal(text: str) -> str:
    """Match digits with an optional sign, comma or dot fraction, and surrounding spaces."""
    return rf"({text} RLIKE r'\A *+[+-]?+[0-9]++(?:[.,][0-9]++)?+ *+\z')"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal as a double; return null otherwise, even for ``NaN`` and ``1e3``."""
    return f"if({is_plain_decimal(text)}, double(replace({text}, ',', '.')), NULL)"


@F.arrow_udf(DoubleType())
def plain_decimals(texts: pa.Array) -> pa.Array:
    """Vectorised ``parse_decimal`` that parses each distinct string in a batch only once."""
    encoded = texts.dictionary_encode()
    is_valid = pc.match_substring_regex(
        encoded.dictionary, r"\A *[+-]?[0-9]+(?:[.,][0-9]+)? *\z"
    )
    trimmed = pc.ascii_trim(pc.if_else(is_valid, encoded.dictionary, None), " ")
    return (
        pc.replace_substring(trimmed, ",", ".").cast(pa.float64()).take(encoded.indices)
    )


def parse_unsigned_integer(text: str, data_type: str) -> str:
    """Cast a digits-only string to ``data_type``; return null for other input or on overflow."""
    return rf"if({text} RLIKE r'\A[0-9]++\z', try_cast({text} AS {data_type}), NULL)"


def normalize_station_id(text: str) -> str:
    """Zero-pad a seven- or eight-digit station id to eight digits; return null for other input."""
    return rf"if({text} RLIKE r'\A[0-9]{{7,8}}\z', lpad({text}, 8, '0'), NULL)"


def extract_commune_code(station_id: str) -> str:
    """Extract the five-digit commune code prefix from a station id."""
    return f"left({station_id}, 5)"


def normalize_department_code(text: str) -> str:
    """Zero-pad a one-character department code. Longer codes are never truncated."""
    return f"if(length({text}) = 1, concat('0', {text}), {text})"


def to_weather_department(code: str) -> str:
    """Map a department code to the one used in weather data, which has one code for Corsica."""
    return f"if({code} IN ({to_sql_literals(CORSICA_DEPARTMENTS)}), {literal(CORSICA_CODE)}, {code})"


def title_case(text: str) -> str:
    """Title-case text with any non-letter as a word boundary; ``initcap`` only splits on spaces."""
    words = rf"regexp_extract_all({text}, r'\p{{L}}+|\P{{L}}', 0)"
    capitalised = "concat(upper(left(word, 1)), lower(substr(word, 2)))"
    return f"array_join(transform({words}, word -> {capitalised}), '')"


def label_by_keyword(text: str, labels: Mapping[str, str], default: str) -> str:
    """Return the label of the first listed keyword found (case-insensitive), or ``default``."""
    branches = " ".join(
        f"WHEN contains(lower({text}), {literal(keyword.lower())}) THEN {literal(label)}"
        for keyword, label in labels.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def map_with_default(text: str, mapping: Mapping[str, str], default: str) -> str:
    """Look up the text in ``mapping``, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(val)}" for key, val in mapping.items()
    )
    return f"CASE {text} {branches} ELSE {literal(default)} END"


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Apply NFD and drop combining marks. Uses a UDF because Spark has no Unicode normalisation."""

    def strip_accents(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            ch for ch in decomposed if not unicodedata.category(ch).startswith("M")
        )

    return names.map(strip_accents, na_action="ignore")


@F.pandas_udf(StringType())
def html_text(pieces: pd.Series) -> pd.Series:
    """Decode HTML entities, then trim whitespace, including non-breaking spaces."""
    return pieces.map(
        lambda fragment: html.unescape(fragment).strip(), na_action="ignore"
    )
