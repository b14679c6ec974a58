"""Parquet tables with atomic batch commits.

Each batch is written to its own folder and becomes visible only once a small commit file references it.
A failed job therefore leaves the last committed version readable, a replayed batch is detected by its
batch number, and no files are ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from groundsill.storage import Folder
from groundsill.workspace import (
    SMALL_ARROW_BATCH_SETTINGS,
    validate_output_folder,
    default_settings,
    new_folder_uri,
)

_COMMITS_DIR = "_commits"

# Number of commits with equal batch counts to compact into one. The base commit may be huge and is never compacted.
FOLDED_TOGETHER = 8


def resolve_output_folder(
    spark: SparkSession, output: str | None, label: str, **demands: bool
) -> Folder:
    """Return the ``output`` folder, or a new one in the shared folder, checked by :func:`validate_output_folder`."""
    return validate_output_folder(
        spark, Folder(output or new_folder_uri(spark, label)), **demands
    )


class _Commit(NamedTuple):
    first: int
    last: int
    name: str


class BatchTable:
    """A single-writer table that supports replace and append. ``options`` are passed to the Parquet writer."""

    def __init__(
        self, spark: SparkSession, uri: str, partition_by: Sequence[str] = (), **options
    ):
        self.spark, self.folder = spark, Folder(uri)
        self._partition_by = list(partition_by)
        self._options = options

    def _commits(self, as_of: int | None = None) -> list[_Commit]:
        """Return the active commits: those not superseded by a commit with a wider batch range."""
        all_commits = [
            _Commit(*map(int, name.split("-")[:2]), name)
            for name in self.folder.names(_COMMITS_DIR)
        ]
        commits = []
        for commit in sorted(
            all_commits, key=lambda commit: (commit.first, -commit.last)
        ):
            if (as_of is None or commit.last <= as_of) and (
                not commits or commit.first > commits[-1].last
            ):
                commits.append(commit)
        return commits

    def last_batch(self) -> int:
        """Return the latest batch number, or -1 if nothing has been committed."""
        return max((commit.last for commit in self._commits()), default=-1)

    def _commit(self, df: DataFrame, first: int, last: int) -> None:
        name = f"{first:012d}-{last:012d}-{uuid.uuid4().hex[:12]}"
        with default_settings(df.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            df.write.options(**self._options).parquet(
                self.folder.child(name), partitionBy=self._partition_by or None
            )
        self.folder.put(f"{_COMMITS_DIR}/{name}", [df.schema.json().encode()])

    def _load(self, commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self.folder.get(f"{_COMMITS_DIR}/{commit.name}"))
        )
        return self.spark.read.schema(schema).parquet(self.folder.child(commit.name))

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._load, commits))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self._commit(df, 0, self.last_batch() + 1)
        return self.read()

    def add(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` as ``batch`` (by default the next one). No-op if the table has already reached that batch."""
        last = self.last_batch()
        if (batch := last + 1 if batch is None else batch) <= last:
            return
        self._commit(df, batch, batch)
        while (
            len(recent_commits := self._commits()[1:][-FOLDED_TOGETHER:])
            == FOLDED_TOGETHER
        ):
            if (
                recent_commits[0].last - recent_commits[0].first
                > recent_commits[-1].last - recent_commits[-1].first
            ):
                break
            self._commit(
                self._combine(recent_commits).hint("rebalance", *self._partition_by),
                recent_commits[0].first,
                batch,
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot after batch ``as_of``."""
        commits = self._commits(as_of)
        if not commits:
            raise FileNotFoundError(f"no table has been committed at {self.folder.uri}")
        return self._combine(commits)

    def added_in(self, batch: int) -> DataFrame:
        """Return the rows added by ``batch``."""
        names = [
            name
            for name in self.folder.names(_COMMITS_DIR)
            if name.startswith(f"{batch:012d}-{batch:012d}-")
        ]
        return self._load(_Commit(batch, batch, names[0]))


class KeyedTable(BatchTable):
    """A table with upsert semantics: added rows replace all earlier rows with the same key.

    Upserts use merge-on-read, so the large base batch is not rewritten and write cost scales with the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, uri, partition_by, **options)
        self.key = list(key)

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        base, *deltas = commits
        if not deltas:
            return self._load(base)
        changes = reduce(
            DataFrame.unionByName,
            (self._load(c).withColumn("_batch", lit(c.last)) for c in deltas),
        )
        unchanged = self._load(base).join(
            changes.select(*self.key), self.key, "left_anti"
        )
        if len(deltas) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(desc("_batch"))
            changes = changes.withColumn("_age", rank().over(newest_first)).filter(
                "_age = 1"
            )
        return changes.drop("_batch", "_age").unionByName(unchanged)


def write_table(
    df: DataFrame,
    folder: Folder,
    name: str,
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Write ``df`` as table ``name`` in a job's output folder and return the stored rows."""
    return BatchTable(
        df.sparkSession, folder.child(name), partition_by, **options
    ).replace(df)
