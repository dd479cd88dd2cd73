"""Column expressions for parsing and formatting RFC 4180 CSV.

Spark's CSV reader silently repairs malformed quoting. Validation must report it, so input text is
split with these regexes instead. All are possessive and run in linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_VALID_FIELD = rf'(?>{_OPEN_QUOTE}"|(?!"){_UNQUOTED})'
_ANY_FIELD = rf'(?:{_OPEN_QUOTE}"?+)?+{_UNQUOTED}'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_ANY_RECORD = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    records = F.regexp_extract_all(text, F.lit(_ANY_RECORD), 1)
    return F.array_remove(F.when(text.contains('"'), records).otherwise(lines), "")


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_VALID_FIELD}),"), 1
    )
    is_plain = ~record.contains('"') & ~record.contains("\n")
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(_VALID_RECORD), quoted_fields
    )


def get_csv_value(fields: Column, index: Column | int) -> Column:
    """Return the unquoted `split_csv_fields` value at a 0-based index, or null if out of bounds."""
    return _unquote_field(F.get(fields, index))


def parse_csv_values(record: Column) -> Column:
    """Parse a record into unquoted values. Return null if quoting is malformed."""
    fields = split_csv_fields(record)
    return F.when(record.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        fields
    )


def ends_within_quotes(text: Column, in_first_record: bool = False) -> Column:
    """Return true if text starting at a record boundary ends inside a quoted field."""
    separator = "," if in_first_record else r"(?:,|\r?\n)"
    return text.contains('"') & text.rlike(
        rf"\A(?:{_ANY_FIELD}{separator})*+{_OPEN_QUOTE}\z"
    )


def format_csv_record(*values: Column) -> Column:
    """Format strings as a CSV record with minimal quoting. Nulls become empty fields."""
    return F.concat_ws(
        ",", *(_format_csv_field(F.coalesce(value, F.lit(""))) for value in values)
    )


def _unquote_field(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    unquoted = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _format_csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)
