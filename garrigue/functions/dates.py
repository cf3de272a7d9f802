"""Strict date and time parsing that ignores the session's time zone, locale and parser policy."""

from __future__ import annotations

from garrigue.functions.expressions import to_sql_literals

# English month labels for charts.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date; return null for other formats and invalid dates."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return rf"if({text} RLIKE r'\A(?!0000)[0-9]{{8}}\z', try_cast({iso_date} AS date), NULL)"


def date_from_parts(year: str, month: str, day: str) -> str:
    """Build a date from its parts; return null if any part is null or the date is invalid."""
    iso_date = f"concat(lpad(string({year}), 4, '0'), '-', string({month}), '-', string({day}))"
    return f"if({year} BETWEEN 1 AND 9999, try_cast({iso_date} AS date), NULL)"


def parse_day_first_date(text: str) -> str:
    """Parse a leading ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date; return null on failure."""
    iso_date = rf"regexp_replace({text}, r'\A(\d\d?)/(\d\d?)/(\d{{4}})', '$3-$2-$1')"
    return f"try_cast({iso_date} AS date)"


def alert_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm`` as ``timestamp_ntz``, else null."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z' THEN {text}
        WHEN {text} RLIKE r'\A\d\d/\d\d/(?!0000)\d{{4}} \d\d:\d\d\z'
            THEN concat({iso_date}, substr({text}, 11), ':00')
    END AS timestamp_ntz)"""


def month_name(month: str) -> str:
    """Return the three-letter English abbreviation for a 1-based month number."""
    return f"element_at(array({to_sql_literals(MONTH_NAMES)}), {month})"
