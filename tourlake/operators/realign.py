"""Realign malformed records that have missing or extra fields at a single position."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    least,
    lit,
    log,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tourlake.functions.numbers import null_to_zero
from tourlake.functions.records import SEPARATOR, split_fields
from tourlake.names import INPUT_FILE
from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize

RECORD_KEY = (INPUT_FILE, "raw_record")

# Additive smoothing for unseen values: the pseudocount per distinct column value with the same pattern.
_UNSEEN_SMOOTHING = 1e-3


def realign_records(
    malformed_df: DataFrame, valid_df: DataFrame, min_odds: float = 5.0
) -> DataFrame:
    """Infer the field alignment of each distinct malformed record from the valid rows of its file.

    Both DataFrames have ``input_file`` and ``field_values`` of the header's length, and ``malformed_df``
    also has ``raw_record``. Each position where fields may be missing or split is scored by the frequency
    of the remaining fields in their resulting columns. The best alignment is accepted only if it is at
    least ``min_odds`` times as likely as any other, because a wrong figure is worse than a missing one.

    ``outcome`` is the repair type, or ``ambiguous`` or ``unrecoverable`` with null ``field_values``.
    Records with at most half or at least twice the expected fields are assumed to be non-data, such as footers.
    """
    records = materialize(
        malformed_df.select(*RECORD_KEY, size("field_values").alias("width"))
        .distinct()
        .withColumn("fields", split_fields("raw_record"))
        .withColumn("lacking", col("width") - size("fields"))
    )
    is_repair_candidate = F.abs("lacking") < least("width", size("fields"))
    field_scores = (
        _score_fields(records.filter(is_repair_candidate), valid_df)
        .groupBy(*RECORD_KEY, "fields", "lacking")
        .agg(sort_array(collect_list(struct("place", "moved", "score"))).alias("fits"))
    )
    alignments = field_scores.select(
        *RECORD_KEY, sort_array(_candidate_alignments(), asc=False).alias("readings")
    )
    best = get("readings", 0)
    is_ambiguous = exists(
        "readings",
        lambda other: (other["values"] != best["values"])
        & (other["score"] > best["score"] - math.log(min_odds)),
    )
    outcome = (
        when(best.isNull(), "unrecoverable")
        .when(is_ambiguous, "ambiguous")
        .otherwise(best["repair"])
    )
    values = when(
        ~is_ambiguous, transform(best["values"], lambda value: nullif(value, lit("")))
    )
    evaluated_df = alignments.select(
        *RECORD_KEY, outcome.alias("outcome"), values.alias("field_values")
    )
    unrecoverable_df = records.filter(~is_repair_candidate).select(
        *RECORD_KEY, lit("unrecoverable").alias("outcome")
    )
    return evaluated_df.unionByName(unrecoverable_df, allowMissingColumns=True)


def _value_pattern(value: Column) -> Column:
    """Return a value's format pattern: ``0,99`` for ``-12,34``, ``999999`` for a month, ``a`` for a name."""
    pattern = regexp_replace(
        regexp_replace(value, "[0-9]", "9"), r"\A-?9{1,5}(?!9)", "0"
    )
    return when(value.rlike(r"\A\p{Lu}+\z"), "A").otherwise(
        regexp_replace(pattern, r"\p{L}[\p{L} ]*", "a")
    )


def _mask_amount(value: Column) -> Column:
    """Mask the digits of amounts (``12,34`` to ``99,99``), which rarely repeat and so are counted by format."""
    is_amount = value.contains(",") | value.contains(".")
    return when(is_amount, translate(value, "012345678", "9" * 9)).otherwise(
        coalesce(value, lit(""))
    )


def _score_fields(records: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Compute the log likelihood of each field in both its original and its shifted column."""
    column_key = [INPUT_FILE, "column"]
    value = col("value")
    value_counts = materialize(
        valid_df.select(INPUT_FILE, posexplode("field_values").alias("column", "value"))
        .groupBy(*column_key, _mask_amount(value).alias("value"))
        .agg(count("*").alias("times"))
        .withColumn("shape", _value_pattern(value))
    )
    pattern_counts = value_counts.groupBy(*column_key, "shape").agg(
        count("*").alias("alike")
    )
    fields = (
        records.select("*", posexplode("fields").alias("place", "value"))
        .withColumns({"value": _mask_amount(value), "shape": _value_pattern(value)})
        .withColumn("moved", explode(lit([False, True])))
        .withColumn("column", col("place") + col("moved").cast("int") * col("lacking"))
    )
    joined_df = join_lookup(fields, pattern_counts, [*column_key, "shape"], "left")
    joined_df = join_lookup(
        joined_df,
        value_counts.drop("shape"),
        [*column_key, "value"],
        "left",
        probe=fields,
    )
    return joined_df.withColumn(
        "score",
        log(
            null_to_zero("times")
            + _UNSEEN_SMOOTHING * (null_to_zero("alike") + _UNSEEN_SMOOTHING)
        ),
    )


def _candidate_alignments() -> Column:
    """Return all candidate alignments of a record as an array of ``(score, repair, values)``."""
    fields = col("fields")
    field_count = size("fields")
    missing_count = col("lacking")

    def build_alignment(
        repair: str, prefix_length: Column, shift_start: Column, values: Column
    ) -> Column:
        scored_fields = F.filter(
            "fits",
            lambda field: when(field["moved"], field["place"] >= shift_start).otherwise(
                field["place"] < prefix_length
            ),
        )
        score = aggregate(scored_fields["score"], lit(0.0), lambda acc, x: acc + x)
        return struct(
            score.alias("score"), lit(repair).alias("repair"), values.alias("values")
        )

    def splice(
        prefix_length: Column, replacement: Column, suffix_start: Column
    ) -> Column:
        return concat(
            F.slice(fields, 1, prefix_length),
            replacement,
            F.slice(fields, suffix_start + 1, field_count),
        )

    def insert_missing_fields(position: Column) -> Column:
        padding = array_repeat(lit(""), missing_count)
        return build_alignment(
            "inserted_missing_field",
            position,
            position,
            splice(position, padding, position),
        )

    def repair_extra_fields(position: Column) -> Column:
        parts = F.slice(fields, position, 1 - missing_count)
        suffix_start = position - missing_count
        joined = splice(position - 1, array(array_join(parts, SEPARATOR)), suffix_start)
        return when(
            (suffix_start == field_count)
            & forall(
                F.slice(fields, position + 1, -missing_count), lambda part: part == ""
            ),
            build_alignment(
                "dropped_trailing_separator",
                position,
                field_count,
                F.slice(fields, 1, position),
            ),
        ).when(
            forall(parts, lambda part: part.rlike(r"\p{L}")),
            build_alignment("joined_split_field", position, suffix_start, joined),
        )

    missing_field_repairs = transform(
        sequence(lit(0), field_count), insert_missing_fields
    )
    extra_field_repairs = array_compact(
        transform(sequence(lit(1), field_count + missing_count), repair_extra_fields)
    )
    return when(missing_count > 0, missing_field_repairs).otherwise(extra_field_repairs)
