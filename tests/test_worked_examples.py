"""Test report queries on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, StructType

from tests.builders import APR, CHANNEL_HEADER, FEB, JAN, MAR, MEASURE_HEADERS
from tests.compare import assert_rows_equal
from tests.hostile_tables import write_tables
from tourlake.queries import bookings, business, ingestion, quality, warehouse
from tourlake.sources.inputs import SCHEMAS

# This timestamp falls in February in the session time zone.
START = datetime(2025, 1, 31, 23, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables, converting numbers to Decimal per the schema."""

    def cast_decimals(name, row):
        decimal_flags = (
            isinstance(field.dataType, DecimalType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
        return [
            Decimal(value) if is_decimal and value is not None else value
            for value, is_decimal in zip(row, decimal_flags)
        ]

    def run_job(job, **tables):
        tables = {
            name: [cast_decimals(name, row) for row in rows]
            for name, rows in tables.items()
        }
        return job(spark, write_tables(tmp_path, tables))

    return run_job


def make_silver_row(
    booked="202401", revenue=1, travel="202407", people=1, channel="Web", day=JAN
):
    return channel, "Paket", "Air", booked, travel, people, revenue, "a.csv", day


def bronze(
    *dimensions, booked="202401", travel="202407", people="1", revenue="1", day=JAN
):
    return *dimensions, booked, travel, people, revenue, "a.csv", day


def event(
    event_id,
    booking_id,
    event_type="booked",
    hours=0,
    revenue=10,
    agency=None,
    travel=date(2025, 7, 1),
):
    event_time = START + timedelta(hours=hours)
    return (
        event_id,
        booking_id,
        event_type,
        event_time,
        event_time,
        agency,
        "Web",
        "Paket",
        "Air",
        None,
        travel,
        1,
        revenue,
    )


def make_agency_row(entry_id, agency, valid_from=JAN, head_office=None, name="Sonne"):
    return entry_id, agency, name, head_office, "Laden", valid_from


def make_archive_row(
    delivery_id, header, name="Vertriebskanal_20250109.csv", charset="UTF-8"
):
    return delivery_id, name, START, charset, header and header.encode(charset)


def test_cancellation_trend(run):
    rows = [make_silver_row(revenue=value) for value in (10, 10, -30, None)]
    rows += [
        make_silver_row(revenue=-5, channel=None),
        make_silver_row("202402", None),
        make_silver_row("202413", 99),
    ]
    assert_rows_equal(
        run(business.cancellation_trend, channel_history=rows),
        [
            ("Web", "202401", 20, 30, -10, 1, 1.5),
            (None, "202401", 0, 5, -5, 1, None),
            ("Web", "202402", 0, 0, 0, 0, None),
        ],
    )


def test_seasonality_index(run):
    totals = [
        ("202307", 10),
        ("202307", 20),
        ("202407", 50),
        ("202401", -20),
        ("202402", None),
        ("x", 9),
    ]
    rows = [
        make_silver_row(revenue=revenue, travel=travel) for travel, revenue in totals
    ]
    assert_rows_equal(
        run(business.seasonality_index, channel_history=rows),
        [
            ("Paket", "Air", 7, 2, 40.0, 20.0, 2.0),
            ("Paket", "Air", 1, 1, -20.0, 20.0, -1.0),
        ],
    )


def test_channel_cube(run):
    rows = [
        make_silver_row(revenue=6, people=2),
        make_silver_row(revenue=None, people=1, channel=None),
        make_silver_row("2024"),
    ]
    expected = []
    for level, dimensions in enumerate(
        [("Paket", "Air"), ("Paket", None), (None, "Air"), (None, None)]
    ):
        expected += [
            (2024, level, "Web", *dimensions, 1, 2, 6, 3.0),
            (2024, level, None, *dimensions, 1, 1, None, None),
            (2024, level + 4, None, *dimensions, 2, 3, 6, 2.0),
        ]
    assert_rows_equal(run(business.channel_cube, channel_history=rows), expected)


def test_booking_pace(run):
    rows = [
        make_silver_row("202302", 8, "202307"),
        make_silver_row("202401", 3),
        make_silver_row("202403", 9),
        make_silver_row("202408", -2),
    ]
    assert_rows_equal(
        run(
            business.booking_pace,
            channel_history=[*rows, make_silver_row("202405", None)],
        ),
        [
            ("Air", "202307", "202302", 5, 8, 8, None, None),
            ("Air", "202407", "202401", 6, 3, 3, None, None),
            ("Air", "202407", "202403", 4, 9, 12, 8, 1.5),
            ("Air", "202407", "202408", -1, -2, 10, 8, 1.25),
        ],
    )


def test_price_volume_bridge(run):
    months = [
        ("202312", 10, 3),
        ("202401", 20, 6),
        ("202401", 99, 0),
        ("202402", 17, 3),
        ("202404", 1, 1),
    ]
    rows = [
        make_silver_row(month, revenue, people=passengers)
        for month, revenue, passengers in months
    ]
    assert_rows_equal(
        run(business.price_volume_bridge, channel_history=rows),
        [
            ("Web", "Paket", "202401", 6, 20, 10, 10.0, 0.0),
            ("Web", "Paket", "202402", 3, 17, -3, -10.0, 7.0),
        ],
    )


def test_channel_concentration(run):
    revenues = {"Web": 80, "Laden": 10, "App": 5, None: 5, "Storno": -7}
    rows = [
        make_silver_row(revenue=revenue, channel=channel)
        for channel, revenue in revenues.items()
    ]
    assert_rows_equal(
        run(business.channel_concentration, channel_history=rows),
        [
            (2024, "Web", 80, 0.8, 0.8, "A"),
            (2024, "Laden", 10, 0.1, 0.9, "B"),
            (2024, None, 5, 0.05, 0.95, "B"),
            (2024, "App", 5, 0.05, 1.0, "C"),
        ],
    )


def test_booking_lead_times(run):
    passengers_by_month = {
        "202407": 5,
        "202405": 4,
        "202401": 1,
        "202408": 7,
        "202301": 0,
    }
    rows = [
        make_silver_row(month, people=count)
        for month, count in passengers_by_month.items()
    ]
    assert_rows_equal(
        run(business.booking_lead_times, channel_history=rows),
        [("Paket", "202407", 10, 1.4, 0, 2)],
    )


def test_operator_market_share(run):
    rows = [
        bronze(" Nord ", "A", revenue="1,9995", people="k.A."),
        bronze("Nord", "A", revenue="2", people="k.A."),
        bronze("Nord", "B", revenue="4"),
        bronze("Nord", "C", revenue="1.000,5"),
        bronze(None, "", revenue="2"),
        bronze(None, None, revenue="-2"),
    ]
    assert_rows_equal(
        run(business.operator_market_share, operator_feed=rows),
        [
            ("202407", "Nord", "A", None, 4, 0.5, 0.5, 1),
            ("202407", "Nord", "B", 1, 4, 0.5, 0.5, 1),
            ("202407", None, "", 1, 2, None, 0.25, 3),
            ("202407", None, None, 1, -2, None, -0.25, 4),
        ],
    )


def test_enrich_route_regions(run):
    rows = [bronze(" ", " AAA", "AAA ", revenue="x")] * 2 + [bronze("X", " ", "aaa")]
    date_fields = "202401", "202407", JAN
    assert_rows_equal(
        run(
            business.enrich_route_regions,
            route_feed=rows,
            airports=[("AAA", "Au", "DE", None, "EUR")],
        ),
        [("", "AAA", "AAA", *date_fields, 1, None, "DE", "Au", "DE", None, True)] * 2
        + [("X", None, "aaa", *date_fields, 1, 1, None, None, None, None, False)],
    )


def test_convert_revenue_currency(run):
    currencies = {"AAA": "TAL", "BBB": "EUR", "CCC": None}
    airports = [
        (code, "Au", "XX", None, currency) for code, currency in currencies.items()
    ]
    month_end = date(2024, 1, 31)
    rates = [
        ("TAL", month_end, 3),
        ("TAL", date(2024, 3, 5), None),
        ("TAL", date(2024, 4, 1), 9),
    ]
    rows = [
        bronze("X", "Y", code, revenue="2") for code in (" AAA", "BBB", "CCC", "DDD")
    ]
    rows += [bronze("X", "Y", "AAA", booked=month) for month in ("202312", "202403")]
    tables = {
        "route_feed": rows,
        "airports": airports,
        "fx_rates": [*rates, ("EUR", month_end, 5)],
    }
    assert_rows_equal(
        run(business.convert_revenue_currency, **tables),
        [
            ("AAA", "202312", "TAL", 1, None, None, None),
            ("AAA", "202401", "TAL", 2, month_end, 3, 6.0),
            ("AAA", "202403", "TAL", 1, month_end, 3, 3.0),
            ("BBB", "202401", "EUR", 2, None, 1, 2.0),
            ("CCC", "202401", None, 2, None, None, None),
        ],
    )


def test_top_route_movers(run):
    rows = [
        bronze("X", "AAA", destination, booked="202402")
        for destination in "ABCDEFGHIJK"
    ]
    rows += [
        bronze("X", "OLD", "A", revenue="4"),
        bronze("X", "AAA", "A", booked="202404"),
    ]
    assert_rows_equal(
        run(business.top_route_movers, route_feed=rows),
        [
            ("202402", "up", rank, "AAA", destination, 1, 0, 1)
            for rank, destination in enumerate("ABCDEFGHIJ", 1)
        ]
        + [("202402", "down", 1, "OLD", "A", 0, 4, -4)],
    )


def test_reconcile_feeds(run):
    tables = {
        "operator_feed": [
            bronze("N", "A", revenue="-8"),
            bronze("N", "A", booked=" 202402"),
        ],
        "route_feed": [bronze("X", "A", "B", revenue="NaN")],
        "channel_feed": [bronze("Web", "Paket", "Air", revenue="2")] * 2,
    }
    assert_rows_equal(
        run(business.reconcile_feeds, **tables),
        [
            ("202401", "202407", -8, None, 4, 2, 12, 1.5),
            ("202402", "202407", 1, None, None, 1, None, None),
        ],
    )


def test_delivery_monitor(run):
    deliveries = [
        (JAN, "202412"),
        (JAN, " 202411"),
        (MAR, "x"),
        (MAR, "202501"),
        (MAR, "202502"),
    ]
    rows = [bronze("X", "A", "B", booked=month, day=day) for day, month in deliveries]
    assert_rows_equal(
        run(business.delivery_monitor, route_feed=rows),
        [
            ("Airports", "202501", 2, False, 1, None),
            ("Airports", "202502", 0, True, 0, 0.0),
            ("Airports", "202503", 3, False, 1, 3.0),
        ],
    )


def test_roll_up_bookings(run):
    events = [
        event(1, 1),
        event(1, 1),
        event(2, 1),
        event(3, 1, "cancelled", hours=1, revenue=-10),
    ]
    assert_rows_equal(
        run(
            bookings.roll_up_bookings,
            booking_events=[*events, event(4, 2, revenue=None, travel=None)],
        ),
        [
            ("Web", "Paket", "Air", "202501", "202507", 2, 20, 2, 1),
            ("Web", "Paket", "Air", "202502", "202507", 1, -10, 1, 1),
            ("Web", "Paket", "Air", "202501", None, 1, None, 1, 1),
        ],
    )


def test_duplicate_bookings(run):
    resent = [event(1, 1)] * 3
    double_entries = [event(3, 2, revenue=None), event(2, 2, revenue=None)]
    conflicting = [event(4, 3, hours=1), event(5, 3, revenue=None)]
    changed = [event(6, 4), event(7, 4, "changed")]
    assert_rows_equal(
        run(
            bookings.duplicate_bookings,
            booking_events=resent + double_entries + conflicting + changed,
        ),
        [
            (1, 3, 1, "resent", 1, 20),
            (2, 2, 2, "double_entry", 2, 0),
            (3, 2, 2, "conflict", 5, 10),
        ],
    )


def test_cancellation_cohorts(run):
    events = [event(booking_id, booking_id) for booking_id in range(6)] + [
        event(9, 0, hours=900)
    ]
    for booking_id, hours in enumerate([0, 7 * 24, 7 * 24 + 1, 90 * 24 + 1, -1]):
        events += [event(10 + booking_id, booking_id, "cancelled", hours)] * 2
    assert_rows_equal(
        run(
            bookings.cancellation_cohorts,
            booking_events=[*events, event(20, 99, "cancelled")],
        ),
        [("202501", None, 6, 2, 3, 3, 4, 4 / 6)],
    )


def test_enrich_booking_source(run):
    day = START.date()
    agency_rows = [
        make_agency_row(9, 1),
        make_agency_row(2, 1, day),
        make_agency_row(3, 1, day, name=None),
        make_agency_row(4, 1, FEB),
        make_agency_row(5, 2, FEB),
    ]
    events = [
        event(1, 1, agency=1),
        event(1, 1, agency=1),
        event(2, 2, agency=2),
        event(3, 3),
    ]
    assert_rows_equal(
        run(
            bookings.enrich_booking_source,
            booking_events=events,
            agency_feed=[*agency_rows, make_agency_row(6, None)],
        ),
        [
            (1, 1, day, 1, 10, 3, None, "Laden"),
            (2, 2, day, 2, 10, None, None, None),
            (3, 3, day, None, 10, None, None, None),
        ],
    )


def test_agency_chain_rollup(run):
    hierarchy = [(1, 77), (2, 1), (3, 1), (3, 2), (4, 4), (5, 4), (None, 1)]
    agency_rows = [
        make_agency_row(entry_id, agency, head_office=parent)
        for entry_id, (agency, parent) in enumerate(hierarchy)
    ]
    events = [
        event(agency_id, agency_id, agency=agency_id) for agency_id in (3, 3, 1, 5, 77)
    ]
    assert_rows_equal(
        run(
            bookings.agency_chain_rollup, agency_feed=agency_rows, booking_events=events
        ),
        [(1, 1, 0, 10, 20), (2, 1, 1, 0, 20), (3, 1, 2, 10, 20)]
        + [(4, None, None, 0, None), (5, None, None, 10, None)],
    )


def test_figure_versions(run):
    reports = [(JAN, 2, 1), (JAN, 2, 1), (FEB, 4, 2), (MAR, None, 2), (APR, None, 2)]
    rows = [
        make_silver_row(revenue=revenue, people=passengers, day=day, channel=None)
        for day, revenue, passengers in reports
    ]
    key = None, "Paket", "Air", "202401", "202407"
    assert_rows_equal(
        run(warehouse.figure_versions, channel_history=rows),
        [(*key, 1, 2, 4, JAN, MAR), (*key, 2, 2, None, MAR, None)],
    )


def test_figures_as_of(run):
    rows = [
        make_silver_row(revenue=5),
        make_silver_row(revenue=5),
        make_silver_row(revenue=1, channel="App"),
    ]
    rows += [make_silver_row(None, 7, day=FEB), make_silver_row(revenue=None, day=MAR)]
    assert_rows_equal(
        run(warehouse.figures_as_of, channel_history=rows),
        [
            (JAN, "202401", 2, 11, 11),
            (FEB, "202401", 2, 11, 0),
            (MAR, "202401", 2, 1, -10),
        ]
        + [(FEB, None, 1, 7, 7), (MAR, None, 1, 7, 0)],
    )


def test_schema_drift(run):
    files = [
        make_archive_row(1, CHANNEL_HEADER, charset="ISO-8859-1"),
        make_archive_row(
            2, f"Produkttyp;;Vertriebskanal; PRODUKTTYP;Nächte;{MEASURE_HEADERS}"
        ),
        make_archive_row(3, None),
        make_archive_row(4, CHANNEL_HEADER, name="vertriebskanal_20250109.csv"),
    ]
    assert_rows_equal(
        run(ingestion.schema_drift, deliveries=files),
        [
            (1, "Vertriebskanal", [], [], [], False, True),
            (
                2,
                "Vertriebskanal",
                ["fluggesellschaft"],
                ["", "naechte"],
                ["produkttyp"],
                True,
                False,
            ),
        ],
    )


def test_diff_corrected_deliveries(run):
    files = [
        make_archive_row(1, "a", charset="ISO-8859-1"),
        make_archive_row(2, None),
        make_archive_row(3, "b"),
    ]
    records = [(1, text.encode("latin-1")) for text in ("ä", "x", "x")]
    records += [(3, text.encode()) for text in ("x ", "x", "ä", "")]
    indexed_records = [(index, *record) for index, record in enumerate(records)]
    assert_rows_equal(
        run(
            ingestion.diff_corrected_deliveries,
            deliveries=files,
            delivery_records=indexed_records,
        ),
        [(3, "x", 1, files[0][1], 2, 1), (3, "x ", 1, files[0][1], 0, 1)],
    )


def test_profile_columns(run):
    rows = [bronze(None, origin, "B") for origin in ("ää", "ää", "z", "z", " ", None)]
    assert_rows_equal(
        run(quality.profile_columns, route_feed=rows).filter("null_rows > 0"),
        [
            (JAN, "reiseveranstalter_x_trad_", 6, 6, 0, 0, None, None, None, 0),
            (JAN, "abflughafen", 6, 1, 1, 3, 1, 2, "z", 2),
        ],
    )


def test_duplicate_keys(run):
    rows = [
        make_silver_row(None),
        make_silver_row(None),
        make_silver_row(None, None, day=MAR),
        make_silver_row(""),
        make_silver_row(),
    ]
    assert_rows_equal(
        run(quality.duplicate_keys, channel_history=rows),
        [("Web", "Paket", "Air", None, "202407", 3, 2, 2, JAN, MAR)],
    )


def test_check_rules(run):
    rows = [
        make_silver_row("202407", -1, channel="ä" * 60),
        make_silver_row("202408", None, channel="ä" * 61),
        make_silver_row("202499", people=None, channel=None),
        make_silver_row(" 202401", channel=" "),
    ]
    failures = {
        "keys_filled": 2,
        "text_length": 1,
        "months_valid": 2,
        "travel_not_before_booking": 1,
        "measures_filled": 2,
        "passengers_not_negative": 0,
    }
    assert_rows_equal(
        run(quality.check_rules, channel_history=rows),
        [
            (JAN, rule, 4, failed_count, failed_count / 4, not failed_count)
            for rule, failed_count in failures.items()
        ],
    )


def test_link_route_operators(run):
    brands = [
        ("B", "Süd"),
        (" A ", "SÜD!"),
        (" ", "SÃ¼d"),
        *[(None, "Süd Tours")] * 3,
        ("C", "Süd Flug"),
    ]
    operators = ["süd-tours X", " Süd Flug", " Süd Flug", "Südsee", None]
    routes = [bronze(name, "A", "B", revenue=name and "2") for name in operators]
    assert_rows_equal(
        run(
            quality.link_route_operators,
            route_feed=routes,
            operator_feed=[bronze(*row) for row in brands],
        ),
        [
            ("süd-tours X", "süd tours", None, 1, 2),
            (" Süd Flug", "süd", "A", 2, 4),
            ("Südsee", None, None, 1, 2),
            (None, None, None, 1, None),
        ],
    )


def test_check_references(run):
    tables = {
        "route_feed": [
            bronze("Süd", " AAA", "aaa"),
            bronze("Nord", " ", "aaa "),
            bronze(None, None, "AAA"),
        ],
        "operator_feed": [bronze("G", " Süd")] * 2,
        "airports": [
            ("AAA", "Au", "DE", None, "EUR"),
            ("BBB", "Be", "XX", None, "TAL"),
        ],
        "booking_events": [
            event(1, 1, agency=7),
            event(1, 1, agency=7),
            event(2, 2, agency=1),
            event(3, 3),
        ],
        "agency_feed": [
            make_agency_row(1, 1, head_office=1),
            make_agency_row(2, None, head_office=8),
        ],
    }
    assert_rows_equal(
        run(quality.check_references, **tables),
        [
            ("zielflughafen", "aaa", 2, 3),
            ("reiseveranstalter_x_trad_", "Nord", 1, 2),
            ("agenturnummer", "7", 2, 3),
            ("zentrale", "8", 1, 2),
            ("waehrung", "TAL", 1, 2),
        ],
    )
