"""Feed definitions: silver schemas and bronze-to-silver transformations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tourlake import names
from tourlake.functions.charsets import LATIN_1
from tourlake.functions.headers import (
    GARBLED_REVENUE_RULES,
    NORMALIZED_REVENUE_RULES,
    HeaderError,
    to_bronze_headers,
    find_header,
    normalize_header,
    rename_first_match,
)
from tourlake.functions.numbers import is_plain_number
from tourlake.functions.text import is_blank
from tourlake.names import INGESTION_DATE, INPUT_FILE, RAW_PASSENGERS, RAW_REVENUE
from tourlake.operators.cleaning import (
    blank_to_null,
    parse_decimals,
    parse_doubles,
    trim_strings,
)
from tourlake.operators.columns import conform_columns, resolve_garbled_column
from tourlake.operators.quality import any_null, count_defects
from tourlake.sources.landing import Encodings, get_source_headers

_DECIMAL_MEASURES = {
    RAW_PASSENGERS: names.PASSENGERS_TYPE,
    RAW_REVENUE: names.REVENUE_TYPE,
}


@dataclass(frozen=True)
class Feed:
    """Configuration for a dataset with a silver table. To add a feed, register an instance in ``FEEDS``.

    Attributes:
        dataset: Dataset name, used for both its source files and its tables.
        labels: Bronze columns that precede the two month columns and the two measures.
        name_headers: Maps source headers to bronze column names.
        silver_columns: Ordered mapping from each silver column to its bronze source column.
        trim: Whether to trim leading and trailing spaces from strings.
        floating: Whether the measures are doubles rather than decimals.
        keys: Required key columns. A row missing any of them counts as defective.
        strict: Whether to convert blank keys to null and flag measures that are not plain numbers.
        encoding: Source file encoding, unless overridden for a run. Defaults to UTF-8.
    """

    dataset: str
    labels: tuple[str, ...]
    name_headers: Callable[[Sequence[str]], list[str]]
    silver_columns: Mapping[str, str]
    trim: bool = True
    floating: bool = False
    keys: tuple[str, ...] = ()
    strict: bool = False
    encoding: str | None = None

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        """The source columns that every delivery must have exactly once."""
        month_columns = (names.RAW_BOOKING_MONTH, names.RAW_TRAVEL_MONTH)
        return (*self.labels, *month_columns, RAW_PASSENGERS, RAW_REVENUE)

    @property
    def bronze_schema(self) -> StructType:
        """The bronze schema: source columns plus lineage columns."""
        string_fields = [
            StructField(name, StringType())
            for name in (*self.bronze_columns, INPUT_FILE)
        ]
        return StructType([*string_fields, StructField(INGESTION_DATE, DateType())])

    @property
    def silver_schema(self) -> StructType:
        """The schema of the silver table."""
        measure_types = (
            dict.fromkeys(_DECIMAL_MEASURES, DoubleType())
            if self.floating
            else _DECIMAL_MEASURES
        )
        types = {**measure_types, INGESTION_DATE: DateType()}
        return StructType(
            [
                StructField(name, types.get(raw_name, StringType()))
                for name, raw_name in self.silver_columns.items()
            ]
        )

    def unmet_needs(self, headers: Sequence[str]) -> list[str]:
        """Return the required columns that are missing or duplicated in ``headers``."""
        mapped_columns = self.name_headers(headers)
        return [name for name in self.bronze_columns if mapped_columns.count(name) != 1]

    def select_columns(self, snapshot: DataFrame) -> DataFrame:
        """Select a snapshot's required columns by header, keeping lineage and dropping extra columns."""
        header_by_column = get_source_headers(snapshot)
        headers = list(header_by_column.values())
        if invalid_columns := self.unmet_needs(headers):
            raise HeaderError(
                f"{self.dataset} needs exactly one column each for: {', '.join(invalid_columns)}"
            )
        source_columns = dict(zip(self.name_headers(headers), header_by_column))
        column_mapping = {name: source_columns[name] for name in self.bronze_columns}
        return conform_columns(
            snapshot,
            {**column_mapping, **_identity_mapping(INPUT_FILE, INGESTION_DATE)},
        )

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Convert each bronze row to a typed silver row. Raises if the revenue column is missing."""
        df = resolve_garbled_column(bronze)
        if self.trim:
            df = trim_strings(df)
        if self.strict:
            df = blank_to_null(df, self.keys)
        parse = parse_doubles if self.floating else parse_decimals
        return conform_columns(parse(df, _DECIMAL_MEASURES), self.silver_columns)

    def defects(self) -> dict[str, Column]:
        """Return the defect predicates for bronze rows, keyed by metric name. Defects never fail a load."""
        if self.strict:
            return {
                "null_key_cols": reduce(or_, map(is_blank, self.keys)),
                "bad_personen": ~is_plain_number(RAW_PASSENGERS),
                "bad_revenue": ~is_plain_number(RAW_REVENUE),
            }
        return {"null_key_cols": any_null(self.keys)} if self.keys else {}

    def is_defective(self) -> Column:
        """Return a predicate matching bronze rows with at least one defect."""
        return reduce(or_, self.defects().values())

    def quality_metrics(self, bronze: DataFrame) -> DataFrame:
        """Compute ``row_count`` and defect counts per ingestion date."""
        return count_defects(bronze, self.defects(), [INGESTION_DATE])


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {name: name for name in columns}


# The tour-operator headers other than revenue. They must match exactly, ignoring case.
_OPERATOR_HEADERS = (
    "Reiseveranstalter (Konzern-Ebene)",
    "Reiseveranstalter (Marken-Ebene)",
    "Buchungsmonate",
    "Reisemonate",
    "Personenanzahl",
)


def _map_operator_headers(headers: Sequence[str]) -> list[str]:
    column_by_header = {
        header.lower(): normalize_header(header) for header in _OPERATOR_HEADERS
    }
    revenue_index = find_header(headers, GARBLED_REVENUE_RULES)
    return [
        (
            RAW_REVENUE
            if index == revenue_index
            else column_by_header.get(header.lower(), "")
        )
        for index, header in enumerate(headers)
    ]


def normalized_bronze_headers(headers: Sequence[str]) -> list[str]:
    """Normalize source headers to snake case, using the canonical bronze name for revenue."""
    return [normalize_header(header) for header in to_bronze_headers(headers)]


def _map_channel_headers(headers: Sequence[str]) -> list[str]:
    return rename_first_match(
        normalized_bronze_headers(headers), RAW_REVENUE, NORMALIZED_REVENUE_RULES
    )


_MONTHS = {
    names.BOOKING_MONTH: names.RAW_BOOKING_MONTH,
    names.TRAVEL_MONTH: names.RAW_TRAVEL_MONTH,
}
_MEASURES = {names.PASSENGERS: RAW_PASSENGERS, names.REVENUE: RAW_REVENUE}
_ROUTE_LABELS = (names.ROUTE_OPERATOR, names.ORIGIN, names.DESTINATION)

TOUR_OPERATORS = Feed(
    dataset="Reiseveranstalter",
    labels=(names.RAW_GROUP, names.RAW_BRAND),
    name_headers=_map_operator_headers,
    silver_columns={
        names.GROUP: names.RAW_GROUP,
        names.BRAND: names.RAW_BRAND,
        **_MONTHS,
        **_identity_mapping(INPUT_FILE),
        **_MEASURES,
        **_identity_mapping(INGESTION_DATE),
    },
    trim=False,
    encoding=LATIN_1,
)

AIRPORT_ROUTES = Feed(
    dataset="Airports",
    labels=_ROUTE_LABELS,
    name_headers=normalized_bronze_headers,
    silver_columns={
        **_identity_mapping(*_ROUTE_LABELS, *_MONTHS.values(), INPUT_FILE),
        names.ROUTE_PASSENGERS: RAW_PASSENGERS,
        names.REVENUE: RAW_REVENUE,
        **_identity_mapping(INGESTION_DATE),
    },
    floating=True,
    keys=(names.ORIGIN, names.DESTINATION),
    strict=True,
)

SALES_CHANNELS = Feed(
    dataset="Vertriebskanal",
    labels=names.CHANNEL_LABELS,
    name_headers=_map_channel_headers,
    silver_columns={
        **_identity_mapping(*names.CHANNEL_LABELS),
        **_MONTHS,
        **_MEASURES,
        **_identity_mapping(INPUT_FILE, INGESTION_DATE),
    },
    keys=(names.CHANNEL, names.AIRLINE),
)

FEEDS = {
    feed.dataset: feed for feed in (TOUR_OPERATORS, AIRPORT_ROUTES, SALES_CHANNELS)
}


def with_feed_encodings(encodings: Encodings) -> Encodings:
    """Return the given encodings, falling back to each feed's default where none is specified."""
    if isinstance(encodings, str) and encodings.strip(" "):
        return encodings
    defaults = {dataset: feed.encoding for dataset, feed in FEEDS.items()}
    return defaults | dict(encodings) if isinstance(encodings, Mapping) else defaults
