"""Plain Parquet output tables that support idempotent reruns and replays.

Each write adds a commit, a numbered subdirectory, using an atomic rename. A micro-batch commit
includes the batch's tag in its name, so replaying that batch is a no-op. Nothing is overwritten or
deleted; the current rows are resolved at read time (merge-on-read). Each table supports only one
writer at a time, so a running stream caches a table's commit list after its first write to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, substring_index
from pyspark.sql.types import StructType

from pointrail.sources.folders import AppendOnlyFolder

_COMMIT_NAME = "commit={last:010d}-{first}-{tag}"
_COMMIT_PATTERN = r"(commit=(\d{10})-(\d+)-([\w-]+))"

_RowFilter = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A commit directory covering table versions ``first`` through ``last``."""

    name: str
    last: int
    first: int
    tag: str


class Table:
    """An append-only table, or an upsert table if ``key`` is given.

    An upsert replaces all existing rows for the keys it writes. Keyed tables use tiered compaction:
    every ``fan_in`` commits in a tier are merged into one commit in the next. Read and write
    amplification therefore grow only logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        fan_in: int = 16,
    ):
        self.spark = spark
        self.folder = AppendOnlyFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.fan_in = fan_in
        self._left_by_run: dict[str, list[_Commit]] = {}

    def has_commits(self, before: str | None = None) -> bool:
        """Return whether any commit exists, optionally prior to the commit tagged ``before``."""
        return bool(_get_active_commits(self._commits(), before))

    def read(
        self, before: str | None = None, key_filter: _RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to the commit tagged ``before``.

        ``key_filter`` selects rows by key before upserts are resolved, so only those are shuffled.
        """
        return self._current_rows(
            _get_active_commits(self._commits(), before), key_filter
        )

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        """Append or upsert ``df``, unless a commit with this ``tag`` already exists."""
        self._commit(df, tag, replaces=False)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        self._commit(df, tag, replaces=True)

    def written_by(self, tag: str) -> DataFrame:
        """Read the rows of the commit tagged ``tag``."""
        return self._scan([commit for commit in self._commits() if commit.tag == tag])

    def highest(self, column: str, before: str | None = None) -> int | None:
        """Return the maximum of a column that increases across commits, such as an id.

        Reads the latest non-empty commit instead of scanning the whole table.
        """
        for commit in reversed(_get_active_commits(self._commits(), before)):
            max_value = self._scan([commit]).agg(F.max(column)).first()[0]
            if max_value is not None:
                return max_value
        return None

    def superseded_folders(self) -> list[str]:
        """List commit paths no longer needed by new readers or replays, for a retention job."""
        commits = self._commits()
        retained = {
            *_get_active_commits(commits, None),
            *_get_active_commits(commits[:-1], None),
        }
        return [self._path(commit) for commit in commits if commit not in retained]

    def _commit(self, df: DataFrame, tag: str | None, replaces: bool) -> None:
        commits = self._commits()
        if any(commit.tag == tag for commit in commits):
            return
        version = commits[-1].last + 1 if commits else 0
        commits = _get_active_commits(commits, None)
        if self.key and version and not replaces:
            commits += self._merge_before(version, commits)
        first_version = 0 if replaces else version
        commits.append(
            self._add(
                conform_to_schema(df, self.schema),
                first_version,
                version,
                tag or "untagged",
            )
        )
        run_id = _get_stream_run_id(self.spark)
        self._left_by_run = {run_id: commits} if run_id else {}

    def _merge_before(
        self, version: int, active_commits: list[_Commit]
    ) -> list[_Commit]:
        span = 1
        while version % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = [
            commit for commit in active_commits if commit.last >= version - span
        ]
        if len(to_compact) <= 1:
            return []
        return [
            self._add(
                self._current_rows(to_compact),
                to_compact[0].first,
                to_compact[-1].last,
                "merged",
            )
        ]

    def _add(
        self, df: DataFrame, first_version: int, last_version: int, tag: str
    ) -> _Commit:
        name = _COMMIT_NAME.format(first=first_version, last=last_version, tag=tag)
        with self.folder.adding(name) as staging_path:
            self._save(df, staging_path)
        return _Commit(name, last_version, first_version, tag)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _commits(self) -> list[_Commit]:
        if cached_commits := self._left_by_run.get(_get_stream_run_id(self.spark)):
            return cached_commits
        matches = self.folder.find("commit=*", _COMMIT_PATTERN)
        commits = (
            _Commit(name, int(last), int(first), tag)
            for name, last, first, tag in matches
        )
        return sorted(commits, key=lambda commit: (commit.last, -commit.first))

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder.path}/{commit.name}"

    def _current_rows(
        self, commits: Sequence[_Commit], key_filter: _RowFilter | None = None
    ) -> DataFrame:
        df, key_filter = self._scan(commits), key_filter or (lambda df: df)
        if not self.key or len(commits) <= 1:
            return key_filter(df) if commits else df
        version = substring(
            substring_index("_metadata.file_path", "commit=", -1), 1, 10
        )
        return (
            key_filter(df.withColumn("_commit", version.cast("long")))
            .withColumn("_newest", F.max("_commit").over(Window.partitionBy(*self.key)))
            .filter(col("_commit") == col("_newest"))
            .drop("_commit", "_newest")
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, commits))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *(f"cast(`{f.name}` as {f.dataType.simpleString()}) `{f.name}`" for f in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so it can prune joins and unions with it."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def _get_stream_run_id(spark: SparkSession) -> str | None:
    """Return the stream's run id, which changes on every restart, or None outside a micro-batch."""
    get_property = spark.sparkContext.getLocalProperty
    return get_property("sql.streaming.queryId") and get_property("spark.jobGroup.id")


def _get_active_commits(
    commits: Sequence[_Commit], before: str | None
) -> list[_Commit]:
    """Return the non-superseded commits, considering only those prior to the tag ``before``."""
    active_commits: list[_Commit] = []
    for commit in commits:
        if commit.tag == before:
            break
        while active_commits and active_commits[-1].last >= commit.first:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits
