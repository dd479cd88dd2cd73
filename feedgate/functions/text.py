"""String helpers for trimming, case folding, email validation and file name sanitization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in `trim` only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))

# Possessive quantifiers keep both patterns linear-time on very long values.
FULL_EMAIL_PATTERN = r"(?U)\A[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\z"
EMBEDDED_EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9-]++\.[A-Za-z]{2}"


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the string."""
    return F.lower(trimmed(text))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def cleaned(text: Column | str) -> Column:
    """Trim the string, returning null if it is blank."""
    return null_if_empty(trimmed(text))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only strings. Never returns null."""
    return F.coalesce(trimmed(text) == "", F.lit(True))


def trim_control_chars(text: Column | str) -> Column:
    """Trim ASCII control characters and spaces from both ends, preserving non-ASCII whitespace."""
    return F.btrim(text, F.lit(CONTROLS_AND_SPACE))


def is_full_email(text: Column) -> Column:
    """Return true for `name@host.suffix`, where no part is empty or contains `@` or whitespace."""
    return text.rlike(FULL_EMAIL_PATTERN)


def has_inner_at_sign(text: Column) -> Column:
    """Return true if the string contains `@`, but not at either end (lenient email check)."""
    return text.contains("@") & ~text.startswith("@") & ~text.endswith("@")


def contains_email(text: Column) -> Column:
    """Return true if free text contains an email-like substring."""
    return text.contains("@") & text.rlike(EMBEDDED_EMAIL_PATTERN)


def safe_file_name(name: Column) -> Column:
    """Return the name if it is a portable path segment, else its hash plus a sanitized suffix."""
    sanitized_suffix = F.right(F.regexp_replace(name, r"[^\w.-]", "_"), F.lit(100))
    fallback_name = F.concat_ws("-", F.md5(name), sanitized_suffix)
    return F.when(name.rlike(r"\A\w[\w .-]{0,199}\z"), name).otherwise(fallback_name)
