"""Versioned tables with atomic commits on plain Parquet."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tourlake.operators.columns import union_by_name
from tourlake.operators.joins import (
    BloomSplit,
    build_bloom_filter,
    null_safe_join,
    split_by_bloom_filter,
)
from tourlake.sources import files
from tourlake.sources.tables import read_schema, write_schema


class _Version(NamedTuple):
    """A single write covering versions ``since`` through ``number``. A full snapshot has ``since`` 0."""

    number: int
    since: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "_Version":
        number, since, attempt = name.split("-")
        return cls(int(number), int(since), attempt)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.since:010d}-{self.attempt}"

    @property
    def span(self) -> int:
        return self.number - self.since


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each version to a new folder and commits it with an empty marker file.

    A failed job leaves an uncommitted folder that readers ignore. Files are never overwritten or
    deleted, so readers need no lock. Only one writer at a time is supported.

    ``scope`` is a subset of the key columns, such as a period, in which an upsert typically touches few
    values. Existing rows with other values bypass the merge join and are not shuffled.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    fold_after: int = 8
    scope: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.fold_after < 2:
            raise ValueError("it takes at least two upserts to fold")
        if not set(self.scope) <= set(self.keys):
            raise ValueError("the scope must be among the keys")

    def exists(self) -> bool:
        """Return True if at least one version has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        versions = self._current()
        if not versions:
            raise FileNotFoundError(f"no version of {self.path} has been published")
        return self._combine(versions)

    def publish(self, df: DataFrame) -> None:
        """Replace the whole table with a new snapshot."""
        self._write(df, since=0)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows for new keys and replace all rows for existing keys, writing only ``df``.

        To keep reads cheap, every ``fold_after`` upserts are compacted into one version, and those
        versions are compacted in the same way. Over n upserts, a row is rewritten about log n times.
        """
        self._write(df)
        latest_versions = self._current()[-self.fold_after :]
        while (
            len(latest_versions) == self.fold_after
            and latest_versions[0].span == latest_versions[-1].span
        ):
            self._write(self._combine(latest_versions), since=latest_versions[0].since)
            latest_versions = self._current()[-self.fold_after :]

    def divide(self, stored: DataFrame, changes: DataFrame) -> BloomSplit:
        """Split ``stored`` by a Bloom filter on ``scope`` into rows that may match ``changes`` and the rest."""
        if not self.scope:
            return BloomSplit(stored, stored.limit(0))
        scope_cols = [
            col(name).try_cast(stored.schema[name].dataType).alias(name)
            for name in self.scope
        ]
        return split_by_bloom_filter(
            stored,
            build_bloom_filter(changes.select(*scope_cols), self.scope),
            self.scope,
        )

    def _current(self) -> list[_Version]:
        """List the committed versions that have not been superseded, oldest first."""
        current: list[_Version] = []
        for marker in files.list_folder(self.spark, f"{self.path}/_published"):
            version = _Version.parse(marker.name)
            current = [
                *(earlier for earlier in current if earlier.number < version.since),
                version,
            ]
        return current

    def _combine(self, versions: Sequence[_Version]) -> DataFrame:
        """Merge versions, taking each key's rows from the latest version that contains the key."""
        paths = [f"{self.path}/{version.name}" for version in versions]
        base, *upserts = (
            self.spark.read.schema(read_schema(self.spark, path)).parquet(path)
            for path in paths
        )
        if not upserts:
            return base
        changes = union_by_name(
            df.withColumn("_turn", lit(index)) for index, df in enumerate(upserts)
        )
        candidates, unmatched = self.divide(base, changes)
        unchanged = null_safe_join(
            candidates, changes.select(*self.keys), self.keys, "left_anti"
        ).unionByName(unmatched)
        if len(upserts) > 1:
            latest_index = F.max("_turn").over(Window.partitionBy(*self.keys))
            changes = changes.withColumn("_last", latest_index).filter(
                col("_turn") == col("_last")
            )
        return unchanged.unionByName(changes.select(*base.columns))

    def _write(self, df: DataFrame, since: int | None = None) -> None:
        number = max((version.number + 1 for version in self._current()), default=0)
        version = _Version(number, number if since is None else since, uuid.uuid4().hex)
        folder = f"{self.path}/{version.name}"
        df.write.parquet(folder)
        write_schema(df, folder)
        files.write_file(self.spark, f"{self.path}/_published/{version.name}")
