"""Building small deliveries and tables. All names and figures are made up for the tests."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from tourlake.names import BOOKING_MONTH, CHANNEL, REVENUE, REVENUE_TYPE
from tourlake.session import create_local_dataframe
from tourlake.sources.inputs import SCHEMAS
from tourlake.sources.lake import Lake
from tourlake.sources.scratch import materialize

JAN, FEB, MAR, APR = (date(2025, month, 9) for month in (1, 2, 3, 4))

MEASURE_HEADERS = "Buchungsmonate;Reisemonate;Personenanzahl;Erlöswert (Tsd. EUR)"
CHANNEL_HEADER = f"Vertriebskanal;Produkttyp;Fluggesellschaft;{MEASURE_HEADERS}"
OPERATOR_HEADER = f"Reiseveranstalter (Konzern-Ebene);Reiseveranstalter (Marken-Ebene);{MEASURE_HEADERS}"
ROUTE_HEADER = (
    f"Reiseveranstalter (X/Trad.);Abflughafen;Zielflughafen;{MEASURE_HEADERS}"
)


def write_landing_file(
    lake: Lake, name: str, *lines: str, charset: str = "utf-8", line_end: str = "\n"
) -> Path:
    """Write the lines to a file in the landing directory and return its path."""
    path = Path(lake.landing, name)
    path.write_bytes("".join(line + line_end for line in lines).encode(charset))
    return path


def make_sales_row(
    booking_month,
    revenue,
    delivery_date=JAN,
    channel="Web",
    travel="202507",
    passengers=1,
) -> tuple:
    """Build a sales-channel row in the silver table's column order."""
    return (
        channel,
        "Paket",
        "Air",
        booking_month,
        travel,
        passengers,
        revenue,
        f"{delivery_date}.csv",
        delivery_date,
    )


def _convert_measures(rows, convert) -> list[tuple]:
    return [
        (
            *row[:5],
            *(None if value is None else convert(str(value)) for value in row[5:7]),
            *row[7:],
        )
        for row in rows
    ]


def make_silver_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a silver sales-channel DataFrame with decimal measures."""
    return create_local_dataframe(
        spark, _convert_measures(rows, Decimal), SCHEMAS["channel_history"]
    )


def make_series_df(spark: SparkSession, num_rows: int, hot_rows: int = 0) -> DataFrame:
    """Materialize ``num_rows`` sales-channel rows, with revenue increasing by 1 per row.

    The first ``hot_rows`` rows share one hot key. The rest form series of up to ten rows.
    """
    row_id = col("id")
    varying_cols = {
        CHANNEL: when(row_id >= hot_rows, floor(row_id / 10).cast("string")),
        BOOKING_MONTH: when(row_id >= hot_rows, (202401 + row_id % 10).cast("string")),
        REVENUE: row_id.cast(REVENUE_TYPE),
    }
    field_defaults = zip(
        StructType.fromDDL(SCHEMAS["channel_history"]), make_sales_row(None, None)
    )
    constant_cols = {
        field.name: lit(value).cast(field.dataType) for field, value in field_defaults
    }
    return materialize(
        spark.range(num_rows).withColumns(constant_cols | varying_cols).drop("id")
    )


def make_bronze_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a bronze sales-channel DataFrame with string measures."""
    return create_local_dataframe(
        spark, _convert_measures(rows, str), SCHEMAS["channel_feed"]
    )


def list_data_files(directory: str | Path) -> set[tuple[Path, int]]:
    """Recursively list the data files in a directory with their modification times."""
    return {(path, path.stat().st_mtime_ns) for path in Path(directory).rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return round(largest_task_share(df) * df.count())


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = (
        df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()
