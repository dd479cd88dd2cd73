"""DuckDB expressions for the value formats, used in the reference SQL that tests compare against."""

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
_ZONE = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"

FULL_EMAIL_PATTERN = (
    r"[^@\t-\r\x{85}\p{Z}]+@[^@\t-\r\x{85}\p{Z}]+\.[^@\t-\r\x{85}\p{Z}]+"
)
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def as_date(expr: str) -> str:
    """Build SQL that parses a date string, returning null if invalid."""
    is_date = f"regexp_full_match({expr}, '{_DATE}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_date} THEN TRY_CAST({expr} AS DATE) END"


def as_money(expr: str) -> str:
    """Build SQL that parses a numeric string and rounds it to cents, returning null if invalid."""
    is_number = f"regexp_full_match({expr}, '{NUMBER_PATTERN}')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({expr} AS DECIMAL(18, 2)) END"


def is_timestamp(expr: str) -> str:
    """Build SQL that checks whether a string is a valid timestamp."""
    matches_format = f"regexp_full_match({expr}, '{_DATE}([T ]{_TIME}({_ZONE})?)?')"
    return f"({matches_format} AND {as_date(f'left({expr}, 10)')} IS NOT NULL)"
