"""Map spelling variants of a label to one standard form."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)

from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize


def _repair_encoding(text: Column) -> Column:
    """Repair UTF-8 text misdecoded once as ISO-8859-1, then normalize to NFC, which Spark has no built-in for."""

    def repair(label: str) -> str:
        try:
            label = label.encode("latin-1").decode("utf-8")
        except UnicodeError:
            pass
        return unicodedata.normalize("NFC", label)

    @pandas_udf("string")
    def repair_udf(labels: pd.Series) -> pd.Series:
        return labels.map(repair, na_action="ignore")

    return repair_udf(text)


def clean_label(text: Column) -> Column:
    """Repair the encoding, collapse non-alphanumeric runs to single spaces and trim. Empty results become null."""
    return nullif(
        trim(regexp_replace(_repair_encoding(text), r"[^\p{L}\p{Nd}]+", " ")), lit("")
    )


def build_label_mapping(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each distinct ``raw_value`` in ``columns`` to its ``cleaned`` and ``standard`` forms.

    Among cleaned forms that differ only in case, the most frequent becomes the standard. The Python UDF
    processes distinct values rather than every row.
    """
    variants = materialize(
        df.unpivot([], list(columns), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("cleaned", clean_label(col("raw_value")))
        .withColumn("folded", lower("cleaned"))
    )
    standard_labels = (
        variants.groupBy("column_name", "folded", "cleaned")
        .agg((-F.sum("row_count")).alias("rarity"))
        .groupBy("column_name", "folded")
        .agg(F.min(struct("rarity", "cleaned"))["cleaned"].alias("standard"))
    )
    return join_lookup(variants, standard_labels, ["column_name", "folded"]).drop(
        "folded"
    )


def standardize_labels(
    df: DataFrame, label_mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace labels with their standard forms from ``label_mapping``, preserving all rows."""
    standardized_df = df
    for name in columns:
        lookup = label_mapping.where(col("column_name") == name).select(
            col("raw_value").alias(name), "standard"
        )
        joined_df = join_lookup(standardized_df, lookup, [name], "left", probe=df)
        standardized_df = joined_df.withColumn(name, col("standard")).drop("standard")
    return standardized_df
