"""Generate small input tables covering the edge cases their formats allow.

All data is synthetic, including the mojibake and malformed text. Values are sampled from small
pools so that ties, duplicates and nulls occur in every combination.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import CHANNEL_HEADER, OPERATOR_HEADER, ROUTE_HEADER
from tourlake.functions.charsets import BYTE_ORDER_MARK
from tourlake.sources.inputs import SCHEMAS

EDGE_CASE_LABELS = [
    *(None, "", "  ", "null", "UNKNOWN", "Straße", "STRASSE"),
    *(
        " Süd",
        "SÜD",
        "SÃ¼d",
        "Su\N{COMBINING DIAERESIS}d",
        "Süd\t",
        "Süd\N{NO-BREAK SPACE}",
    ),
    *("\N{REPLACEMENT CHARACTER}", "\N{PALM TREE}", "\N{PALM TREE}" * 61, "x" * 2100),
    *("a;b", 'say "hi"', "two\nlines", "\nthree;\n\nlines;"),
]
EDGE_CASE_MONTHS = [
    *(
        None,
        "",
        " ",
        " 202401",
        "202401\n",
        "202413",
        "000000",
        "189912",
        "190001",
        "209912",
        "2024",
    ),
    *("offen", "other", "a/b=%20", "März", "__HIVE_DEFAULT_PARTITION__", "9" * 400),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0,0",
        " 7, ",
        ",25",
        "+3",
        "2e1",
        "-2,5E-1",
        "\t4\n",
        "4\n",
        "1,0005",
        "-1,005",
    ),
    *("2.418,75", "3,5-", "k.A.", "NaN", "Infinity", "-", "1 000"),
    *("99999999999999999", "999999999999999,999", "-999999999999999,999"),
]
EDGE_CASE_FILE_NAMES = [
    *(
        "A_20260230.csv",
        "A_21000101.csv",
        "A_20260101.CSV",
        "A_20260101.csv\n",
        "Ä_20260101.csv",
    ),
    *("_a/../b*:.csv", "A_20260101.csv.gz", ""),
]
MONTHS = [f"{year}{month:02d}" for year in (2022, 2023, 2024) for month in (1, 2, 12)]
DAYS = [
    date(2023, 11, 9),
    date(2024, 1, 9),
    date(2024, 1, 31),
    date(2024, 9, 9),
    date(2025, 6, 30),
]
LATER_DAYS = [*DAYS[1::3], date(2025, 7, 1), date(2025, 9, 9)]
AIRPORTS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]

COLLIDING_HEADER = CHANNEL_HEADER + ";input_file;;NÄCHTE;Nächte;nächte"
QUOTED_HEADER = BYTE_ORDER_MARK + '"x;\n\\"y";' + CHANNEL_HEADER + ";a.b;`c`"
# Archived files as (name, declared charset, actual charset, header, record count).
FILES = [
    ("Vertriebskanal_20260109.csv", "UTF-8", "utf-8", CHANNEL_HEADER, 60),
    ("Vertriebskanal_20260109.csv", "ISO-8859-1", "latin-1", CHANNEL_HEADER, 60),
    ("Vertriebskanal_20260209.csv", "iso-8859-1", "latin-1", COLLIDING_HEADER, 30),
    ("Vertriebskanal_20260309.csv", None, "utf-8", QUOTED_HEADER, 30),
    ("Vertriebskanal_20260409.csv", "UTF-8", "utf-8", CHANNEL_HEADER, 0),
    (
        "Vertriebskanal_20260509.csv",
        "UTF-8",
        "utf-8",
        CHANNEL_HEADER + "; produkttyp",
        10,
    ),
    (
        "Reiseveranstalter_20260109.csv",
        "UTF-8",
        "utf-8",
        "Umsatz;" + OPERATOR_HEADER.upper(),
        30,
    ),
    ("Reiseveranstalter_20260209.csv", "UTF-8", "utf-8", OPERATOR_HEADER, 30),
    ("Reiseveranstalter_20260209.csv", "UTF-8", "utf-8", " " + OPERATOR_HEADER, 30),
    (
        "Airports_20260109.csv",
        "ISO-8859-1",
        "utf-8",
        ROUTE_HEADER + ";erloeswert_tsd_eur_raw",
        40,
    ),
    ("Airports_20260109.csv", "UTF-8", "utf-8", "", 5),
    ("Airports_20260109.csv", "UTF-8", "utf-8", None, 5),
    (
        "Agenturen_20260109.csv",
        "UTF-8",
        "utf-8",
        "AGENTURNAME;Agenturname; Agenturnummer",
        20,
    ),
    ("Agenturen_20260209.csv", "UTF-8", "utf-8", "_corrupt_record", 20),
    ("Agenturen_20260309.csv", "UTF-8", "utf-8", "Agenturnummer;Agenturname", 0),
    *((name, None, "latin-1", "a;b", 3) for name in EDGE_CASE_FILE_NAMES),
]


class TableGenerator:
    """Generates reproducible random input tables from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases, edge_case_rate=0.25):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def label(self):
        return self.pick(["Nord", "Süd"], EDGE_CASE_LABELS)

    def airport(self):
        return self.pick(
            AIRPORTS, [None, "", " ", " AAA ", "aaa", "ZZZ", "AAA\t"], 0.15
        )

    def month(self):
        return self.pick(MONTHS, EDGE_CASE_MONTHS, 0.15)

    def number_text(self):
        return self.pick(
            [f"{self.random.randint(-5, 30)},5", "10"], EDGE_CASE_NUMBERS, 0.04
        )

    def amount(self):
        typical_values = [Decimal(self.random.randint(100, 4000)) / 100, Decimal(10)]
        return self.pick(
            typical_values,
            [None, Decimal(0), Decimal(-10), Decimal("0.01"), Decimal(90_000)],
        )

    def raw_figure(self, *labels):
        return [
            *labels,
            self.month(),
            self.month(),
            self.number_text(),
            self.number_text(),
        ]

    def numbered(self, rows):
        """Prepend a unique random ID to each row."""
        ids = self.random.sample(range(-999, 10**12), len(rows))
        return [[row_id, *row] for row_id, row in zip(ids, rows)]

    def with_lineage(self, rows, dates):
        dated_rows = [
            [*row, self.pick(["a.csv"], [" b.csv ", ""]), self.random.choice(dates)]
            for row in rows
        ]
        return (
            dated_rows
            + self.random.sample(dated_rows, len(dated_rows) // 10)
            + dated_rows[:1] * 40
        )

    def feed(self, dates, *label_factories):
        random_rows = [
            self.raw_figure(*(make_label() for make_label in label_factories))
            for _ in range(600)
        ]
        edge_case_rows = [
            [*row[:-2], text, text] for row, text in zip(random_rows, EDGE_CASE_NUMBERS)
        ]
        return self.with_lineage(random_rows + edge_case_rows, dates)

    def history(self):
        def make_key():
            return [
                self.label(),
                self.label(),
                self.label(),
                self.month(),
                self.month(),
            ]

        rows = [[*make_key(), self.amount(), self.amount()] for _ in range(1500)]
        max_revenue = Decimal("999999999999999.999")
        for month, revenue in zip(MONTHS, (max_revenue, -max_revenue)):
            rows.append(["Big", "Big", "Big", month, "202401", Decimal(1), revenue])
        return self.with_lineage(rows, DAYS)

    def event(self):
        def pick_offset(*day_offsets):
            return timedelta(
                days=self.random.choice(day_offsets), microseconds=self.pick([0], [1])
            )

        event_time = datetime(2024, 12, 31, 23, 30, tzinfo=UTC) + pick_offset(
            -40, 0, 7, 30, 90, 91, 120
        )
        return [
            self.pick(range(200), [7]),
            self.pick(
                ["booked", "booked", "changed", "cancelled"],
                ["Booked", "", "cancelled "],
                0.1,
            ),
            event_time,
            event_time + pick_offset(-1, 0, 1, 40),
            self.pick(range(70), [None, 3]),
            *(self.label() for _ in range(4)),
            self.pick(
                [date(2025, 7, 1), date(2025, 12, 31)], [None, date(2020, 2, 29)]
            ),
            self.amount(),
            self.amount(),
        ]

    def events(self):
        events = self.numbered([self.event() for _ in range(700)])
        return [event for event in events for _ in range(self.pick([1], [2, 3]))]

    def agencies(self):
        def make_row():
            agency_id = self.pick(range(30), [None, 3])
            head_office_id = self.pick(range(35), [None])
            return [
                agency_id,
                self.label(),
                head_office_id,
                self.pick(["App"], [None, ""]),
            ]

        dates = [
            date(2024, 1, 1),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 1, 7),
            date(2025, 4, 1),
        ]
        random_rows = [make_row() for _ in range(200)]
        repeated_rows = [
            [31, name, None, "App"]
            for name in self.random.choices(["A", " A", "B"], k=30)
        ]
        chain_rows = [
            [agency, "Chain", agency - 1 if agency > 40 else None, None]
            for agency in range(40, 65)
        ]
        return self.numbered(
            [
                [*row, self.random.choice(dates)]
                for row in random_rows + repeated_rows + chain_rows
            ]
        )

    def airports(self):
        currencies = dict(
            zip([*AIRPORTS[:-1], ""], ["USD", "EUR", None, "XXX", "USD", "USD"])
        )
        return [
            [code, f"{code} Field", "Land", self.label(), currency]
            for code, currency in currencies.items()
        ]

    def rates(self):
        dates = [
            date(2022, 1, 31),
            date(2022, 2, 1),
            date(2023, 12, 29),
            date(2024, 2, 29),
        ]
        quotes = [Decimal("1.234567"), Decimal(30), Decimal(0)]
        return [
            [currency, day, self.pick(quotes, [None])]
            for currency in ("USD", "usd", "EUR")
            for day in dates
        ]

    def record(self, num_columns):
        fields = self.raw_figure(*(self.label() for _ in range(9)))
        num_fields = self.pick(
            [num_columns], [num_columns + 1, max(num_columns - 1, 1), 1], 0.1
        )
        return ";".join(map(self.field, fields[-num_fields:]))

    def field(self, value):
        must_quote = any(character in (value or "") for character in ';"\n')
        quoted = '"' + (value or "").replace('"', '\\"') + '"'
        return quoted if must_quote or self.random.random() < 0.1 else value or ""

    def archive(self):
        arrived_at = datetime(2026, 2, 9, 23, 59, tzinfo=UTC)
        deliveries, records = [], [(999, b"in;no;file")]
        for delivery_id, (
            name,
            declared_charset,
            actual_charset,
            header,
            num_records,
        ) in enumerate(FILES, -2):
            header_bytes = None if header is None else header.encode(actual_charset)
            deliveries.append(
                [delivery_id, name, arrived_at, declared_charset, header_bytes]
            )
            repeated_header = (header or "").removeprefix(BYTE_ORDER_MARK)
            num_columns = repeated_header.replace("x;", "").count(";") + 1
            texts = [self.record(num_columns) for _ in range(num_records)]
            texts += ["", "", " ", repeated_header, *texts[:3]] if num_records else []
            records += [
                (delivery_id, text.encode(actual_charset, "replace")) for text in texts
            ]
        return deliveries, self.numbered(records)

    def tables(self) -> dict[str, list]:
        deliveries, records = self.archive()
        return {
            "deliveries": deliveries,
            "delivery_records": records,
            "operator_feed": self.feed(DAYS, self.label, self.label),
            "route_feed": self.feed(LATER_DAYS, self.label, self.airport, self.airport),
            "channel_feed": self.feed(LATER_DAYS, self.label, self.label, self.label),
            "channel_history": self.history(),
            "booking_events": self.events(),
            "agency_feed": self.agencies(),
            "airports": self.airports(),
            "fx_rates": self.rates(),
        }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(output_dir)
