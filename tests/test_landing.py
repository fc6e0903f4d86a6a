"""Reading landed CSV files. Their broken records and garbled text are made up for the tests."""

import random
from pathlib import Path

import pytest

from tests.builders import CHANNEL_HEADER, JAN, write_landing_file, largest_task_share
from tests.compare import assert_rows_equal
from tests.hostile_tables import TableGenerator
from tourlake.functions.charsets import BYTE_ORDER_MARK, LATIN_1
from tourlake.plans.bronze import ingest_deliveries, read_quarantines
from tourlake.session import settings
from tourlake.sources import landing

NAME = "Orte_20250109.csv"
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": 20_000}


@pytest.fixture(params=["128MB", "20KB"], ids=["one task", "many tasks"])
def any_tasks(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def read(spark, lake, encoding=None):
    return landing.read_delivery(spark, lake.landing, "Orte", JAN, encoding)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_reads_fields_as_strings_and_keeps_raw_malformed_records(spark, lake, line_end):
    records = [
        " a ;007;1,5",
        'b;;""',
        '"c;\nd";"\\"e\\"";f\\g',
        "",
        "short;1",
        "long;1;2;3",
        "#h;1;2",
    ]
    write_landing_file(lake, NAME, "k;v;w", *records, line_end=line_end)
    assert_rows_equal(
        read(spark, lake),
        [
            (" a ", "007", "1,5", None),
            ("b", None, None, None),
            ("c;\nd", '"e"', "f\\g", None),
            ("short", "1", None, "short;1"),
            ("long", "1", "2", "long;1;2;3"),
            ("#h", "1", "2", None),
        ],
    )


@pytest.mark.usefixtures("any_tasks")
def test_random_fields_round_trip(spark, lake):
    rng = random.Random(1)
    quote = TableGenerator(seed=1).field
    characters = (
        'a1 #\'\\\t\r\0\x1a\x85ä;;\n""\N{LINE SEPARATOR}\N{PALM TREE}' + BYTE_ORDER_MARK
    )

    def generate_value() -> str | None:
        # The CSV dialect cannot represent a quoted field that ends in a backslash.
        return "".join(rng.choices(characters, k=rng.randrange(7))).rstrip("\\") or None

    rows = [
        (generate_value(), generate_value(), generate_value()) for _ in range(20_000)
    ]
    write_landing_file(
        lake, NAME, "k;v;w", *(";".join(map(quote, row)) for row in rows)
    )
    assert_rows_equal(read(spark, lake), [(*row, None) for row in rows])


@pytest.mark.parametrize("block_bytes", [41, 1 << 27])
def test_unbalanced_quotes_do_not_affect_other_records_at_any_split_size(
    spark, lake, block_bytes
):
    expected = {
        '1;5" disk;"a\nb"': ("1", '5" disk', "a\nb", None),
        "plain;1;2": ("plain", "1", "2", None),
        '2;"never closed': ("2", '"never closed', None, '2;"never closed'),
        "plain;3;4": ("plain", "3", "4", None),
        '3;"c;d";e': ("3", "c;d", "e", None),
        '4;"f\nplain;1;2\n\nplain;5;6\ng";"h\ni"': (
            "4",
            "f\nplain;1;2\n\nplain;5;6\ng",
            "h\ni",
            None,
        ),
        "k;v;w": ("k", "v", "w", None),
        f'5;"{"j\n" * 50}";k': ("5", "j\n" * 50, "k", None),
        '6;"open to the end': ("6", '"open to the end', None, '6;"open to the end'),
        "plain;7;8": ("plain", "7", "8", None),
    }
    write_landing_file(lake, NAME, "k;v;w", *expected)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        [delivery] = landing.scan_deliveries(
            spark, landing.list_deliveries(spark, lake.landing)
        )
    assert delivery.contents[:2] == (8, 2)
    assert_rows_equal(landing.read_records(spark, delivery), list(expected.values()))


def test_quarantine_preserves_oversized_records_and_trailing_carriage_return(
    spark, lake
):
    records = [f' {"x;" * 50_000}"{"y" * 1_500_000}\n"; ', ";" * 600_000, "1;2\r"]
    write_landing_file(lake, NAME, "k;v;w", "", *records, "a;b;c")
    assert ingest_deliveries(
        spark, lake, landing.list_deliveries(spark, lake.landing)
    ) == [(1, 3)]
    assert_rows_equal(
        read_quarantines(spark, lake).select("raw_record"),
        [(record,) for record in records],
    )


def test_long_multiline_header_is_not_truncated(spark, lake):
    long_name = "n\n" * 1_000_000
    write_landing_file(lake, NAME, f'k;"{long_name}"', "a;1")
    assert ingest_deliveries(
        spark, lake, landing.list_deliveries(spark, lake.landing)
    ) == [(1, 0)]
    assert landing.find_delivery(spark, lake.landing, "Orte", JAN).headers == (
        "k",
        long_name,
    )


@pytest.mark.parametrize(
    ("written", "declared", "expected"),
    [
        ("utf-8", None, "Köln"),
        ("latin-1", LATIN_1, "Köln"),
        ("latin-1", None, "K\N{REPLACEMENT CHARACTER}ln"),
        ("utf-8", LATIN_1, "KÃ¶ln"),
        ("utf-16-le", "UTF-16LE", "Köln"),
        ("utf-16", "UTF-16", "Köln"),
        ("utf-32-be", "utf_32_be", "Köln"),
        ("cp850", "IBM850", "Köln"),
    ],
)
def test_decodes_header_and_records_with_declared_charset(
    spark, lake, written, declared, expected
):
    write_landing_file(lake, NAME, "Köln;n", "Köln;1", charset=written)
    assert read(spark, lake, declared).first()[expected] == expected


def test_strips_byte_order_mark_from_header(spark, lake):
    write_landing_file(lake, NAME, f"{BYTE_ORDER_MARK}k;v", "a;1")
    assert read(spark, lake).columns[:2] == ["k", "v"]


def test_missing_file_raises_file_not_found(spark, lake):
    with pytest.raises(FileNotFoundError, match=NAME):
        read(spark, lake)


def test_reads_part_file_directory_as_single_file(spark, lake):
    Path(lake.landing, NAME).mkdir()
    write_landing_file(lake, f"{NAME}/part-2", "k;v", "a;1")
    write_landing_file(lake, f"{NAME}/part-10", "b;2", "k;v")
    write_landing_file(lake, f"{NAME}/_SUCCESS")
    assert_rows_equal(
        read(spark, lake), [("a", "1", None), ("b", "2", None), ("k", "v", None)]
    )


@pytest.mark.parametrize(
    ("line_end", "charset"), [("\n", "UTF-8"), ("\r\n", "UTF-8"), ("\n", "UTF-16LE")]
)
def test_parallel_read_of_large_file_matches_single_task_read(
    spark, lake, line_end, charset
):
    generator = TableGenerator(seed=7)
    records = [generator.record(7) for _ in range(1_500)]
    write_landing_file(
        lake, NAME, CHANNEL_HEADER, *records, line_end=line_end, charset=charset
    )
    single_task_rows = read(spark, lake, charset).collect()
    assert len(single_task_rows) == sum(map(bool, records))
    with settings(spark, SMALL_PARTITION_CONF):
        multi_task_df = read(spark, lake, charset)
        assert largest_task_share(multi_task_df) < 1 / 3
        assert_rows_equal(multi_task_df, single_task_rows)


def test_plain_lines_are_not_copied_to_scratch_space(spark, lake, tmp_path):
    rng = random.Random(2)
    source = write_landing_file(
        lake,
        NAME,
        "k;v",
        '"a\nb";1',
        *(f"{rng.random()};{rng.random()}" for _ in range(50_000)),
    )
    landing.scan_deliveries(
        spark, landing.list_deliveries(spark, lake.landing), str(tmp_path / "work")
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("work/*/part-*"))
        < source.stat().st_size / 50
    )


def test_large_file_copy_is_byte_identical_and_readable(spark, lake, tmp_path):
    generator = TableGenerator(seed=8)
    prefixes = ["", BYTE_ORDER_MARK + "x;"]
    source = write_landing_file(
        lake,
        NAME,
        CHANNEL_HEADER,
        *(prefixes[n % 2] + generator.record(7) for n in range(1_500)),
    )
    source.write_bytes(
        BYTE_ORDER_MARK.encode() + source.read_bytes() + b"no line end \xff"
    )
    with settings(spark, SMALL_PARTITION_CONF):
        landing.copy_delivery(
            spark,
            landing.find_delivery(spark, lake.landing, "Orte", JAN),
            str(tmp_path),
        )
    parts = sorted(Path(tmp_path, NAME).iterdir())
    assert (
        len(parts) > 3
        and b"".join(part.read_bytes() for part in parts) == source.read_bytes()
    )
    assert_rows_equal(
        landing.read_delivery(spark, str(tmp_path), "Orte", JAN), read(spark, lake)
    )
