"""SQL expressions for strict date and timestamp handling, always in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date

# ISO 8601 component patterns. Spark's own casts also accept padded, year-only and time-only strings.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def parse_date(text: str) -> str:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return rf"IF({text} RLIKE r'^{_DATE_PATTERN}\z', try_cast({text} AS DATE), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a basic or extended ISO 8601 timestamp; null if invalid. Time fields default to zero, the zone to UTC."""
    common_pattern = (
        rf"r'^{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z'"
    )
    general_pattern = rf"r'^(\d{{4}})(-?)(\d\d)\2(\d\d)(?:[T ]{_TIME_PATTERN}({_TIMEZONE_PATTERN})?)?\z'"

    def extract(group: int, default: str = "") -> str:
        extracted = f"regexp_extract({text}, {general_pattern}, {group})"
        return (
            f"regexp_replace({extracted}, '^$', '{default}')" if default else extracted
        )

    ymd = f"{extract(1)}, '-', {extract(3)}, '-', {extract(4)}"
    hms = f"{extract(5, '00')}, ':', {extract(6, '00')}, ':', replace({extract(7, '00')}, ',', '.')"
    return (
        f"try_cast(CASE WHEN {text} RLIKE {common_pattern} THEN {text} "
        f"WHEN {text} RLIKE {general_pattern} THEN concat({ymd}, 'T', {hms}, {extract(8, 'Z')}) END AS TIMESTAMP)"
    )


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return f"TIMESTAMP '{day.isoformat()}T00:00:00Z'"


def to_utc_timestamp_ntz(timestamp: str) -> str:
    """Convert ``timestamp`` to a TIMESTAMP_NTZ holding its UTC date and time."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"CAST({to_utc_timestamp_ntz(timestamp)} AS DATE)"


def utc_month(timestamp: str) -> str:
    """Return the UTC month of ``timestamp`` as YYYY-MM."""
    return f"substring_index(CAST({utc_date(timestamp)} AS STRING), '-', 2)"


def format_iso_timestamp(timestamp_ntz: str) -> str:
    """Format a TIMESTAMP_NTZ as ISO 8601, with six fractional digits, or none if the fraction is zero."""
    text = f"replace(CAST({timestamp_ntz} AS STRING), ' ', 'T')"
    return (
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )
