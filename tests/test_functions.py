"""Tests for the number, month, header, record and key helpers."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from tests.compare import assert_rows_equal
from tourlake.functions import headers, months, numbers, records
from tourlake.functions.keys import fingerprint, surrogate_key
from tourlake.names import RAW_REVENUE
from tourlake.session import create_local_dataframe, settings

# (input text, parsed passenger count, parsed double, whether the text matches the expected number format)
NUMBER_TEXTS = [
    ("12,34", Decimal("12.34"), 12.34, True),
    ("123.456", Decimal("123.46"), 123.456, True),
    (" -7,5 ", Decimal("-7.5"), -7.5, True),
    (",5", Decimal("0.5"), 0.5, True),
    ("-1,005", Decimal("-1.01"), -1.005, True),
    ("99999999999999999", None, 1e17, True),
    ("5,", Decimal(5), 5.0, False),
    ("1e3", Decimal(1000), 1000.0, False),
    ("4\n", Decimal(4), 4.0, False),
    ("NaN", None, float("nan"), False),
    ("1.234,56", None, None, False),
    ("3,5-", None, None, False),
    ("keine", None, None, False),
    ("1E2147483647", None, float("inf"), False),
    ("1e99999999999", None, float("inf"), False),
    ("1e-999999999", Decimal(0), 0.0, False),
    ("", None, None, False),
    (None, None, None, False),
]


@pytest.mark.parametrize("ansi", [True, False])
def test_number_parsing_never_raises(spark, ansi):
    df = create_local_dataframe(spark, (row[:1] for row in NUMBER_TEXTS), "text string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = df.select(
            "text",
            numbers.parse_passengers("text"),
            numbers.to_number("text", DoubleType()),
            numbers.is_plain_number("text"),
        )
        assert_rows_equal(parsed_df, NUMBER_TEXTS)


def test_is_plain_number_rejects_non_ascii_digits(spark):
    assert (
        not spark.range(1)
        .select(numbers.is_plain_number(lit("\N{ARABIC-INDIC DIGIT FOUR}")))
        .first()[0]
    )


def test_only_valid_months_have_month_index(spark):
    valid = ["190001", "202412", "202501", "209912"]
    invalid = [
        None,
        "",
        "189912",
        "210001",
        "202400",
        "202413",
        " 202401",
        "202401\n",
        "2024-1",
    ]
    df = create_local_dataframe(
        spark, ((text,) for text in valid + invalid), "text string"
    )
    month_index = months.to_month_index("text")
    assert_rows_equal(
        df.select(month_index, months.format_month_index(month_index)),
        [(months.parse_month_index(text), text) for text in valid]
        + [(None, None)] * len(invalid),
    )
    assert months.parse_month_index("202501") - months.parse_month_index("202412") == 1


def test_utc_date_ignores_session_time_zone(spark):
    instants = [
        datetime(2024, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    df = create_local_dataframe(
        spark, ((instant,) for instant in instants), "at timestamp"
    )
    assert_rows_equal(
        df.select(months.utc_date("at")), [(instant.date(),) for instant in instants]
    )


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Erlöswert (Tsd. EUR)", "erloeswert_tsd_eur"),
        ("Reiseveranstalter (X/Trad.)", "reiseveranstalter_x_trad_"),
        ("  Größe: Fläche - Tür ", "groesse_flaeche_tuer"),
        ("Übernachtungen", "übernachtungen"),
    ],
)
def test_headers_are_normalized_to_snake_case(spark, header, name):
    assert headers.normalize_header(header) == name
    assert spark.range(1).select(headers.normalized(lit(header))).first()[0] == name


@pytest.mark.parametrize(
    ("delivered", "stored"),
    [
        # The garbled umlaut is intentional mojibake.
        (["Niederlande", "ErlÃ¶swert (Tsd. EUR)"], ["Niederlande", RAW_REVENUE]),
        (["Erlös brutto", "Erlös netto"], [RAW_REVENUE, "Erlös netto"]),
        (["Erlös", RAW_REVENUE], ["Erlös", RAW_REVENUE]),
        (["Umsatz"], ["Umsatz"]),
    ],
)
def test_bronze_headers_use_stable_revenue_column_name(delivered, stored):
    assert headers.to_bronze_headers(delivered) == stored


@given(st.lists(st.text("aA_c012", max_size=3), max_size=8))
def test_sanitized_column_names_are_non_empty_and_unique(raw_names):
    names = headers.sanitize_column_names(raw_names, reserved=["a"])
    assert all(names)
    assert len({"a", *map(str.lower, names)}) == len(raw_names) + 1


@given(st.lists(st.text('a; \n"', max_size=5), min_size=1, max_size=5))
def test_quoted_header_is_extracted_and_split(fields):
    record = ";".join('"' + field.replace('"', '\\"') + '"' for field in fields)
    assert records.extract_first_record(f"{record}\nnext;record\n") == record
    assert records.split_header(record) == tuple(fields)


def test_records_split_outside_quotes_only(spark):
    expected = [
        ("a;b", 2, ["a", "b"]),
        ("a;b;", 3, ["a", "b", ""]),
        ('"a;\nb"; c ', 2, ["a;\nb", " c "]),
        ('"\\";\\"";""', 2, ['";"', ""]),
    ]
    df = create_local_dataframe(spark, (row[:1] for row in expected), "text string")
    assert_rows_equal(
        df.select("text", records.field_count("text"), records.split_fields("text")),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "day"),
    [
        ("Airports_20240229.csv", date(2024, 2, 29)),
        ("Airports_20250229.csv", None),
        ("Airports_21000101.csv", None),
        ("Airports_20240229.CSV", None),
        ("Air ports_20240229.csv", None),
    ],
)
def test_ingestion_date_is_parsed_only_from_valid_file_names(spark, name, day):
    assert records.parse_file_name(name) == (day and ("Airports", day))
    assert (
        spark.range(1).select(records.extract_ingestion_date(lit(name))).first()[0]
        == day
    )


def test_keys_distinguish_null_from_string_values(spark):
    df = create_local_dataframe(
        spark,
        [(None, "a"), ("a", None), ("", "a"), ("null", "a")],
        "a string, b string",
    )
    assert df.select(fingerprint("a", "b")).distinct().count() == 4
    assert df.select(surrogate_key("a").alias("key")).dropna().distinct().count() == 4
