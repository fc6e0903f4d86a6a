"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, nullif, struct

from tourlake.llm.tasks import text_or_empty
from tourlake.session import fits_broadcast, settings
from tourlake.sources.scratch import new_scratch_path, temporary_folder

# Composite key that identifies and orders documents: the id (nulls last), then a hash of the text. Rows
# with the same id and text are treated as one document and get the same result.
DOCUMENT_KEY_COLUMNS = ("doc", "edition")

# Materializes a DataFrame for the lifetime of its workspace.
Materializer = Callable[[DataFrame], DataFrame]

_NULL_ID_SENTINEL = 2**63 - 1
_MATERIALIZE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, so that it survives executor loss.

    The upstream shuffle files are no longer needed after the write, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table", folder)
    with settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer that works like ``stored``, but whose tables are deleted when the context exits."""
    with temporary_folder(spark, label) as folder:
        yield lambda df: stored(df, folder)


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    text_hash = F.hash(coalesce("text", lit("")), doc_id.isNull())
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("doc"),
        text_hash.alias("edition"),
    ]


def key_to_doc_id(key_col: Column) -> Column:
    """Convert the ``doc`` key column back to a nullable ``doc_id``."""
    return nullif(key_col, lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and a non-null ``text`` column."""
    return docs.select(*document_key(), text_or_empty("text").alias("text"))


def look_up(
    rows: DataFrame, table: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with a shuffle hash join, which avoids sorting a large or wide ``rows``.

    ``table`` must be materialized, with one narrow row per key. It grows with the corpus and takes many
    times its compressed size in memory, so it is never broadcast. Both sides are shuffled directly into
    the join, which is the plan shape AQE needs to split a skewed key across tasks.
    """
    return rows.join(table.hint("shuffle_hash"), on, how)


def look_up_few(
    rows: DataFrame, table: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a small materialized table, falling back to ``look_up`` above the session's threshold."""
    return (
        rows.join(broadcast(table), on, how)
        if fits_broadcast(table)
        else look_up(rows, table, on, how)
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings`` on the document key, nesting the original columns in a ``row`` struct.

    The struct prevents name collisions between the caller's columns and intermediate columns.
    """
    return look_up(
        docs.select(*document_key(), struct("*").alias("row")),
        findings,
        list(DOCUMENT_KEY_COLUMNS),
        "left",
    )


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_cols``, replacing any fields with the same name."""
    row_cols = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    base_cols = {
        name: column
        for name, column in row_cols.items()
        if name in new_cols or name.lower() not in new_cols
    }
    return df.select(
        *(column.alias(name) for name, column in (base_cols | new_cols).items())
    )


def filter_duplicate_keys(rows: DataFrame, materialize: Materializer) -> DataFrame:
    """Keep the materialized ``rows`` whose ``key`` occurs more than once. Most keys are unique and are dropped."""
    duplicate_keys = materialize(
        rows.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    return look_up(rows, duplicate_keys, "key", "left_semi")


def with_first_occurrence(
    rows: DataFrame, key: str, order_cols: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Add an ``earliest`` struct to the materialized ``rows``, holding the minimum of ``order_cols`` per key.

    A group of n rows therefore produces n pairs rather than n squared.
    """
    first_occurrences = materialize(
        rows.groupBy(key).agg(F.min(struct(*order_cols)).alias("earliest"))
    )
    return look_up(rows, first_occurrences, key)
