"""Rules for mapping source file headers to column names."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

from tourlake.names import RAW_REVENUE

HeaderRule = Callable[[str], bool]

# (pattern, replacement) pairs, applied in order after trimming a header and before lowercasing it.
_NORMALIZATION = (
    (r"[()]", ""),
    (r"[ .:/-]+", "_"),
    ("ä", "ae"),
    ("ö", "oe"),
    ("ü", "ue"),
    ("ß", "ss"),
)


class HeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a delivery."""


def make_contains_rule(
    *substrings: str, fold: Callable[[str], str] = str
) -> HeaderRule:
    """Build a rule that matches headers containing any of ``substrings`` after normalization with ``fold``."""
    return lambda header: any(substring in fold(header) for substring in substrings)


def _to_lower_alphanumeric(header: str) -> str:
    return re.sub("[^a-z0-9]", "", header.lower())


# Rules for detecting the revenue header, in priority order. They match substrings because
# decoding with the wrong charset corrupts the umlaut in the full header.
RAW_REVENUE_RULES = (
    make_contains_rule("(Tsd. EUR)"),
    make_contains_rule("erl", fold=str.lower),
)
GARBLED_REVENUE_RULES = (
    make_contains_rule("(Tsd. EUR)"),
    make_contains_rule("erl", "umsatz", fold=_to_lower_alphanumeric),
)
NORMALIZED_REVENUE_RULES = (
    make_contains_rule("tsd_eur"),
    make_contains_rule("erloeswert"),
)


def normalize_header(header: str) -> str:
    """A header in snake case: ``Erlöswert (Tsd. EUR)`` becomes ``erloeswert_tsd_eur``."""
    name = header.strip(" ")
    for pattern, replacement in _NORMALIZATION:
        name = re.sub(pattern, replacement, name)
    return name.lower()


def normalized(header: Column) -> Column:
    """Apply the ``normalize_header`` rules to a column of header values."""
    name = trim(header)
    for pattern, replacement in _NORMALIZATION:
        name = regexp_replace(name, pattern, replacement)
    return lower(name)


def find_header(headers: Sequence[str], rules: Iterable[HeaderRule]) -> int | None:
    """Try each rule in order and return the index of the first matching header, or None."""
    matches = (
        index for rule in rules for index, header in enumerate(headers) if rule(header)
    )
    return next(matches, None)


def rename_first_match(
    headers: Sequence[str], target: str, rules: Iterable[HeaderRule]
) -> list[str]:
    """Rename the first header matched by ``rules`` to ``target``, unless ``target`` already exists."""
    match_index = None if target in headers else find_header(headers, rules)
    return [
        target if index == match_index else header
        for index, header in enumerate(headers)
    ]


def to_bronze_headers(headers: Sequence[str]) -> list[str]:
    """Standardize the revenue header for bronze, leaving the other source headers unchanged."""
    return rename_first_match(headers, RAW_REVENUE, RAW_REVENUE_RULES)


def sanitize_column_names(
    headers: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return non-empty, case-insensitively unique column names for Parquet and JSON output."""
    used_names = {name.lower() for name in reserved}
    names = []
    for index, header in enumerate(headers):
        name = header or f"_c{index}"
        while name.lower() in used_names:
            name = f"{name}_{index}"
        used_names.add(name.lower())
        names.append(name)
    return names
