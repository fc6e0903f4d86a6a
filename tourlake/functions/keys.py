"""Null-safe hash functions that treat null as a distinct value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, sha2, substring, xxhash64

from tourlake.functions.text import column


def fingerprint(*columns: Column | str) -> Column:
    """Return a null-safe 64-bit hash of the columns.

    Spark's hashes skip nulls, so ``(null, "a")`` and ``("a", null)`` would collide without the
    null flags.
    """
    values = [column(name) for name in columns]
    return xxhash64(*values, *(value.isNull() for value in values))


def surrogate_key(natural_key: Column | str) -> Column:
    """Hash the natural key into a 128-bit surrogate key, so fact tables can derive it without a join."""
    hash_input = coalesce(concat(lit("="), column(natural_key)), lit("null"))
    return substring(sha2(hash_input, 256), 1, 32)
