"""Null-safe joins with skew handling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tourlake.functions.keys import fingerprint
from tourlake.operators.skew import find_hot_keys, is_hot
from tourlake.session import fits_broadcast

_SALT_COLUMN = "_salt"
_NUM_SALTS = 1_024
# Caps the Bloom filter's broadcast size. Additional keys raise the false positive rate instead.
SIEVE_ROWS = 1 << 20


class BloomSplit(NamedTuple):
    """Rows whose key may be in a Bloom filter (``caught``) or is definitely absent (``others``)."""

    caught: DataFrame
    others: DataFrame


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match, keeping the left key columns.

    Composite keys with several string columns are slow to sort, so their hash is compared first.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    string_keys = [
        key
        for key in keys
        if left.schema[key].dataType == right.schema[key].dataType == StringType()
    ]
    if len(string_keys) > 2:
        conditions.insert(
            0,
            xxhash64(*string_keys)
            == xxhash64(*(right_aliases[key] for key in string_keys)),
        )
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe join to a lookup table with at most one row per key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys are salted
    to spread their rows across tasks, and only their lookup rows are replicated. The salt is derived
    from the input partition ID, so a retried task routes every row as the failed attempt did.

    Pass ``probe`` to detect hot keys on an upstream DataFrame that is cheaper to scan than ``df``.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(df if probe is None else probe, keys)
    if not hot_keys:
        return null_safe_join(df, lookup, keys, how)
    num_salts = when(is_hot(keys, hot_keys), _NUM_SALTS).otherwise(1)
    salted_df = df.withColumn(_SALT_COLUMN, pmod(spark_partition_id(), num_salts))
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, salted_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter row index and a 64-bit mask of its two bit positions."""
    key_hash = fingerprint(*keys)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in positions
    )
    return pmod(shiftright(key_hash, 12), lit(SIEVE_ROWS)), first_bit.bitwiseOR(
        second_bit
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys in ``df`` for ``split_by_bloom_filter``.

    Its size is bounded, so it can be broadcast regardless of key cardinality.
    """
    row_index, bitmask = _bloom_filter_position(keys)
    return df.groupBy(row_index.alias("_sieve_row")).agg(
        bit_or(bitmask).alias("_sieve_bits")
    )


def split_by_bloom_filter(
    df: DataFrame,
    bloom_filter: DataFrame,
    keys: Sequence[str],
    key_predicate: Column | None = None,
) -> BloomSplit:
    """Split rows using a filter from ``build_bloom_filter``, without a shuffle.

    Key types must match those used to build the filter. Matching is null-safe and can produce false
    positives but no false negatives. ``key_predicate`` reduces false positives and must be true for
    every key in the filter.
    """
    row_index, bitmask = _bloom_filter_position(keys)
    might_contain = (row_index == col("_sieve_row")) & (
        col("_sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    if key_predicate is not None:
        might_contain &= key_predicate
    return BloomSplit(
        *(
            df.join(broadcast(bloom_filter), might_contain, how)
            for how in ("left_semi", "left_anti")
        )
    )


def enrich(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a lookup table with unique keys. All rows are preserved, and null keys never match."""
    return join_lookup(df, lookup.dropna(subset=list(on)), on, "left")
