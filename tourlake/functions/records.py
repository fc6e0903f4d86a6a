"""Parsing for the CSV delivery format: file names, charsets and field splitting.

An opening quote is only recognized at the start of a field. The field is quoted if the next unescaped quote
(one not preceded by a backslash) ends a field; it may then contain separators and line feeds. Any other
quote is treated as a literal, so an unmatched quote affects only its own line.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tourlake.functions.charsets import LATIN_1, UTF_8, decode_as
from tourlake.functions.months import MONTH_PATTERN
from tourlake.functions.text import column

SEPARATOR = ";"

FILE_NAME_PATTERN = rf"([A-Za-z]+)_({MONTH_PATTERN}[0-9]{{2}})\.csv"
# Matches the content of a quoted field, up to the first quote not preceded by a backslash.
_QUOTED_TEXT = r'(?:[^"]|(?<=\\)")*+'
_FIELD = rf'("{_QUOTED_TEXT}"|[^;]*+);'
_QUOTE_WRAPPED = r'(?s)\A"(.*)"(?!.)'
_CLOSING_QUOTE = rf'{_QUOTED_TEXT}"(?=;|\r?\n|\r?\Z)'
_FIRST_RECORD = re.compile(rf'(?:(?<![^;])"{_CLOSING_QUOTE}|(?<=[^;])"|[^"\n])*+')
_LAST_FIELD = rf'"{_QUOTED_TEXT}(?:"\r?)?\z'
_UP_TO_OPEN_FIELD = rf'(?:(?!{_LAST_FIELD}){_FIELD})*+"{_QUOTED_TEXT}\z'
_WELL_QUOTED_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^;"]*+)'


def parse_file_name(file_name: str) -> tuple[str, date] | None:
    """Parse ``<dataset>_<yyyyMMdd>.csv`` into (dataset, ingestion date), or return None if it is invalid."""
    match = re.fullmatch(FILE_NAME_PATTERN, file_name)
    try:
        return (match[1], date.fromisoformat(match[2])) if match else None
    except ValueError:
        return None


def build_file_name(dataset: str, ingestion_date: date) -> str:
    """Build the landing file name for a dataset and ingestion date."""
    return f"{dataset}_{ingestion_date:%Y%m%d}.csv"


def extract_first_record(text: str) -> str | None:
    """Return the text up to the first unquoted line feed, or None if it has an unterminated quoted field."""
    record = _FIRST_RECORD.match(text)[0]
    return None if text.startswith('"', len(record)) else record


def split_header(record: str) -> tuple[str, ...]:
    """Split a header record into unquoted fields."""
    return tuple(
        field[1:-1].replace('\\"', '"') if re.match(_QUOTE_WRAPPED, field) else field
        for field in re.findall(_FIELD, record + SEPARATOR)
    )


def extract_dataset(file_name: Column | str) -> Column:
    """Extract the dataset from a well-formed file name."""
    return regexp_extract(file_name, rf"\A{FILE_NAME_PATTERN}\z", 1)


def extract_ingestion_date(file_name: Column | str) -> Column:
    """Extract the ingestion date from a file name, or return null if the name is malformed."""
    date_str = regexp_extract(file_name, rf"\A{FILE_NAME_PATTERN}\z", 2)
    return regexp_replace(date_str, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def decode(raw: Column | str, charset: Column | str) -> Column:
    """Decode as ISO-8859-1 if ``charset`` specifies it, else as UTF-8, replacing invalid bytes with U+FFFD."""
    raw = column(raw)
    return when(column(charset) == LATIN_1, decode_as(raw, LATIN_1)).otherwise(
        decode_as(raw, UTF_8)
    )


def field_count(record: Column | str) -> Column:
    """Count the fields in a record. Only the few records that contain quotes need regex parsing."""
    parsed_count = regexp_count(concat(record, lit(SEPARATOR)), lit(_FIELD))
    separator_count = octet_length(record) - octet_length(
        replace(record, lit(SEPARATOR))
    )
    return when(column(record).contains('"'), parsed_count).otherwise(
        separator_count + 1
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unquoted = replace(
            regexp_extract(field, _QUOTE_WRAPPED, 1), lit('\\"'), lit('"')
        )
        return when(field.rlike(_QUOTE_WRAPPED), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(SEPARATOR)), lit(_FIELD))
    return transform(fields, unquote)


def leading_fields(record: Column, count: int) -> Column:
    """Return an array starting with the first ``count`` unquoted fields. It may contain extra elements."""
    return when(record.contains('"'), split_fields(record)).otherwise(
        split(record, SEPARATOR, count + 1)
    )


def is_well_quoted(line: Column) -> Column:
    """Return true if every quote either encloses a whole field or is escaped inside a quoted field."""
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{_WELL_QUOTED_FIELD};)*+{_WELL_QUOTED_FIELD}\z"
    )


def get_quote_flags(line: Column) -> dict[str, Column]:
    """Return three flags describing how a line changes the quote state of a multiline record.

    ``opens``: parsed as the start of a record, the line ends inside a quoted field.
    ``voids``: parsed as a continuation, it has a misplaced quote, so the open field is invalid and the
    line starts a new record instead.
    ``stays``: parsed as a continuation, it ends inside a quoted field.
    """
    has_quote = line.contains('"')
    opens_field = has_quote & line.rlike(rf"\A{_UP_TO_OPEN_FIELD}")
    invalidates_field = has_quote & line.rlike(rf'\A{_QUOTED_TEXT}"(?!;|\r?\z)')
    stays_in_field = (
        ~has_quote
        | line.rlike(rf'\A{_QUOTED_TEXT}(?:\z|";{_UP_TO_OPEN_FIELD})')
        | invalidates_field & opens_field
    )
    return {"opens": opens_field, "voids": invalidates_field, "stays": stays_in_field}
