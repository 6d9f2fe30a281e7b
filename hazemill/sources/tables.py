"""Merge-on-read Parquet tables that support append, upsert and replace using immutable files.

Plain Parquet has no transactions: an interrupted overwrite loses rows, and an interrupted append
exposes a partial batch. Here every commit is an ordinary Spark write to a new numbered directory,
which becomes visible only once Spark has written its ``_SUCCESS`` marker::

    health_risk/commit=00000001-replace-3.1/month=202503/part-....parquet
    health_risk/commit=00000002-upsert-4.1/month=202503/part-....parquet

Write cost is therefore proportional to the change, failed writes are invisible, and a DataFrame keeps
the snapshot it was read from. A table supports one writer at a time and any number of readers.

Each row records the version that wrote it, which is preserved when small commits are merged or the
table is compacted, so incremental consumers never need a directory that has been rewritten.
Files are never deleted; ``obsolete_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hazemill.functions.text import city_key
from hazemill.functions.times import utc_date
from hazemill.session import apply_job_settings
from hazemill.sources.days import DateRanges, month_number
from hazemill.sources.files import resolve_hadoop_path, empty_dataframe
from hazemill.sources.schemas import BOOLEAN, DATE, INT, TEXT, schema, types_of

_APPEND = "append"
_UPSERT = "upsert"
_REPLACE = "replace"
_COMPACT = "compact"
_SNAPSHOT_COMMIT_KINDS = (_REPLACE, _COMPACT)

# Number of similarly sized commits merged into one, which keeps the number of live directories logarithmic.
_MERGED_AT_ONCE = 16
# Row metadata: whether it is a tombstone, whether it supersedes earlier rows with its key, and its commit version.
_METADATA_COLUMN_TYPES = {"removed": BOOLEAN, "revises": BOOLEAN, "written": INT}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, its unique key, and the optional key column used to partition it by month.

    A time-partitioned table with a ``city`` column also stores the lowercased name for predicate pushdown,
    and may be partitioned further into ``city_buckets``. With ``remembers_removals``, deleted rows are
    retained as tombstones for downstream consumers.
    """

    schema: StructType
    key: Sequence[str]
    time_column: str | None = None
    city_buckets: int = 0
    remembers_removals: bool = False

    def day(self) -> Column:
        """Return the UTC date of the time column."""
        return col(self.time_column) if self._is_daily() else utc_date(self.time_column)

    def within(self, days: DateRanges) -> Column:
        """Return a predicate on the untransformed time column, so Parquet can skip whole row groups."""
        return (
            days.holds_date(self.time_column)
            if self._is_daily()
            else days.holds_instant(self.time_column)
        )

    def _is_daily(self) -> bool:
        return self.schema[self.time_column].dataType == DATE


@dataclass(frozen=True)
class _Commit:
    number: int
    kind: str
    mark: str
    # Number of preceding versions that a merged commit replaces.
    covers: int = 0

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}-{self.kind}{f'.{self.covers}' if self.covers else ''}-{self.mark}"

    @property
    def generation(self) -> int:
        """The compaction level: how many times this commit's rows have been merged."""
        return int(math.log(self.covers + 1, _MERGED_AT_ONCE))

    @classmethod
    def of_folder(cls, name: str) -> _Commit:
        version, kind, mark = name.removeprefix("commit=").split("-", 2)
        kind, _, covers = kind.partition(".")
        return cls(int(version), kind, mark, int(covers or 0))


class Table:
    """A versioned table at ``path``. ``history`` supplies its initial rows, which are read in place.

    Each write takes an optional ``mark``: a short progress marker, such as a batch ID.
    It is committed atomically with the rows, so a restarted job can safely resume from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        history: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._history = history

    def version(self) -> int:
        """Return the version of the latest commit, or 0 if there is none."""
        return next((commit.number for commit in self._newest_first()), 0)

    def mark(self) -> str:
        """Return the progress marker of the latest commit, or an empty string if there is none."""
        return next((commit.mark for commit in self._newest_first()), "")

    def read(
        self, days: DateRanges | None = None, cities: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``days`` and ``cities`` (case-insensitive) filter rows and prune the scan."""
        return (
            self._current(days, cities)
            .filter("NOT removed")
            .drop(*_METADATA_COLUMN_TYPES)
        )

    def written_since(self, version: int) -> DataFrame:
        """Return all rows inserted or updated after ``version``, including retained tombstones."""
        return (
            self._scan(self._commits_after(version))
            .filter(f"written > {version}")
            .drop(*_METADATA_COLUMN_TYPES)
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the changes after ``version`` as a pair: rows that are still current, and retained tombstones."""
        commits = self._commits_after(version)
        current_df = self._without_superseded(self._scan(commits), commits).filter(
            "NOT removed"
        )
        tombstones_df = self._scan(
            [commit for commit in commits if commit.kind != _APPEND]
        ).filter("removed")
        return tuple(
            df.filter(f"written > {version}").drop(*_METADATA_COLUMN_TYPES)
            for df in (current_df, tombstones_df)
        )

    def last_written(self) -> DataFrame:
        """Return the rows of the latest commit: the last write plus any that were merged with it."""
        return self._scan(list(islice(self._newest_first(), 1))).drop(
            *_METADATA_COLUMN_TYPES
        )

    def append(self, rows: DataFrame, mark: str = "") -> None:
        """Append ``rows``, whose keys must not already exist in the table."""
        self._write(self._typed(rows), _APPEND, mark)
        self._merge_small_writes()

    def replace(self, rows: DataFrame, mark: str = "") -> None:
        """Overwrite the whole table with ``rows``."""
        self._write(self._typed(rows), _REPLACE, mark)

    def upsert(
        self, rows: DataFrame, removed: DataFrame | None = None, mark: str = ""
    ) -> None:
        """Atomically delete the keys in ``removed`` and upsert ``rows`` by key."""
        changes_df = self._typed(rows)
        if removed is not None:
            changes_df = changes_df.union(self._typed(removed, fill=True, removed=True))
        self._write(changes_df.withColumn("revises", lit(True)), _UPSERT, mark)
        self._merge_small_writes()

    def compact(self) -> None:
        """Rewrite the whole table, including the rows from ``history``, as a single commit."""
        df = self._current().withColumn("revises", lit(False))
        self._write(
            df if self.layout.remembers_removals else df.filter("NOT removed"),
            _COMPACT,
            self.mark(),
        )

    def obsolete_folders(self) -> list[str]:
        """List the directories of failed and superseded commits, which new reads no longer need."""
        live_commits = set(self._live_commits())
        version = self.version()
        obsolete = (
            commit
            for commit in self._started()
            if commit.number < version and commit not in live_commits
        )
        return sorted(f"{self.path}/{commit.folder}" for commit in obsolete)

    def _current(
        self, days: DateRanges | None = None, cities: Sequence[str] | None = None
    ) -> DataFrame:
        commits = self._live_commits()
        dfs = [self._scan(commits, days, cities)]
        if self._history and not any(
            commit.kind in _SNAPSHOT_COMMIT_KINDS for commit in commits
        ):
            history_df = (
                self._history().filter(self.layout.within(days))
                if days
                else self._history()
            )
            dfs.append(self._typed(history_df, fill=True).withColumn("written", lit(0)))
        df = reduce(DataFrame.union, dfs)
        if cities is not None:
            df = df.filter(city_key().isin(_city_key_literals(cities)))
        return self._without_superseded(df, commits, days, cities)

    def _without_superseded(
        self,
        rows: DataFrame,
        commits: list[_Commit],
        days: DateRanges | None = None,
        cities: Sequence[str] | None = None,
    ) -> DataFrame:
        """Drop rows superseded by a later upsert of the same key in ``commits``."""
        if not (upserts := [commit for commit in commits if commit.kind == _UPSERT]):
            return rows
        updates_df = self._scan(
            upserts, days, cities if "city" in self.layout.key else None
        ).filter("revises")
        updates_df = updates_df.selectExpr(
            *[f"{name} AS later_{name}" for name in (*self.layout.key, "written")]
        )
        join_conditions = [
            *(f"{name} = later_{name}" for name in self.layout.key),
            "later_written > written",
        ]
        if self.layout.remembers_removals:
            join_conditions.append("NOT removed")
        return rows.join(updates_df, expr(" AND ".join(join_conditions)), "left_anti")

    def _merge_small_writes(self) -> None:
        """Merge the latest commits while enough of them share a compaction level.

        Run a full compaction instead if they include an upsert and contain more rows than the table.
        """
        while True:
            commits = [
                commit
                for commit in self._live_commits()
                if commit.kind not in _SNAPSHOT_COMMIT_KINDS
            ][:_MERGED_AT_ONCE]
            if (
                len(commits) < _MERGED_AT_ONCE
                or commits[-1].generation > commits[0].generation
            ):
                return
            df = self._scan(commits)
            kind = (
                _UPSERT
                if any(commit.kind == _UPSERT for commit in commits)
                else _APPEND
            )
            if kind == _UPSERT and df.count() > self.read().count():
                self.compact()
            else:
                self._write(
                    self._without_superseded(df, commits),
                    kind,
                    commits[0].mark,
                    commits[-1].number - commits[-1].covers,
                )

    def _typed(
        self, rows: DataFrame, fill: bool = False, removed: bool = False
    ) -> DataFrame:
        """Conform ``rows`` to the table schema and add metadata columns. With ``fill``, missing columns are null."""
        missing_columns = (
            set(self.layout.schema.names) - set(rows.columns) if fill else set()
        )
        casts = [
            f"CAST({'NULL' if name in missing_columns else name} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in types_of(self.layout.schema).items()
        ]
        return rows.selectExpr(
            *casts, f"{removed} AS removed", "false AS revises", "int(NULL) AS written"
        )

    def _write(
        self, rows: DataFrame, kind: str, mark: str, merged_from: int | None = None
    ) -> None:
        version = next((previous.number for previous in self._started()), 0) + 1
        commit = _Commit(version, kind, mark, covers=version - (merged_from or version))
        rows = rows.withColumn("written", coalesce("written", lit(version)))
        partition_columns = []
        if self.layout.time_column:
            rows, partition_columns = self._laid_out(rows)
        elif merged_from or kind == _COMPACT:
            rows = rows.orderBy(*self.layout.key)
        with apply_job_settings(rows.sparkSession):
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                f"{self.path}/{commit.folder}", partitionBy=partition_columns or None
            )

    def _laid_out(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Repartition and sort ``rows`` for data skipping, and return them with the partition column names."""
        rows = rows.withColumn("_day", self.layout.day()).withColumn(
            "month", month_number("_day")
        )
        partition_columns = ["month"]
        sort_columns = ["_day"]
        if "city" in self.layout.schema.names:
            rows = rows.withColumn("city_key", city_key())
            sort_columns = ["_day", "city_key"]
        if self.layout.city_buckets:
            rows = rows.withColumn("bucket", self._bucket(col("city_key")))
            partition_columns = ["month", "bucket"]
            sort_columns = ["city_key", "_day"]
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        return (
            rows.hint("rebalance", *partition_columns)
            .sortWithinPartitions(*partition_columns, *sort_columns)
            .drop("_day"),
            partition_columns,
        )

    def _bucket(self, key: Column) -> Column:
        return pmod(xxhash64(key), self.layout.city_buckets).cast("int")

    def _scan(
        self,
        commits: Sequence[_Commit],
        days: DateRanges | None = None,
        cities: Sequence[str] | None = None,
    ) -> DataFrame:
        column_types = types_of(self.layout.schema) | _METADATA_COLUMN_TYPES
        if not commits:
            return empty_dataframe(self.spark, schema(**column_types))
        reader = self.spark.read.schema(
            schema(**column_types, city_key=TEXT, commit=TEXT, month=INT, bucket=INT)
        )
        df = reader.option("basePath", self.path).parquet(
            *[f"{self.path}/{commit.folder}" for commit in commits]
        )
        if days is not None:
            df = df.filter(days.touches_month("month") & self.layout.within(days))
        if cities is not None:
            city_keys = _city_key_literals(cities)
            df = df.filter(col("city_key").isin(city_keys) | isnull("city_key"))
            if self.layout.city_buckets:
                df = df.filter(
                    col("bucket").isin([self._bucket(key) for key in city_keys])
                )
        # Files from release 0.1 lack ``city_key`` and these two columns; derive the two from the directory name.
        revises_expr = f"coalesce(revises, commit LIKE '%-{_UPSERT}-%') AS revises"
        written_expr = "coalesce(written, int(left(commit, 8))) AS written"
        return df.selectExpr(
            *self.layout.schema.names, "removed", revises_expr, written_expr
        )

    def _commits_after(self, version: int) -> list[_Commit]:
        return list(
            takewhile(lambda commit: commit.number > version, self._live_commits())
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the successful commits not replaced by a merge, back to and including the latest full snapshot."""
        live_commits = []
        for commit in self._newest_first():
            live_commits.append(commit)
            if commit.kind in _SNAPSHOT_COMMIT_KINDS:
                break
        return live_commits

    def _newest_first(self) -> Iterator[_Commit]:
        """Yield successful commits, newest first. Commits replaced by a merge are skipped without being opened."""
        file_system, table_path = resolve_hadoop_path(self.spark, self.path)
        upper_bound = math.inf
        for commit in self._started():
            if commit.number < upper_bound and file_system.exists(
                table_path.suffix(f"/{commit.folder}/_SUCCESS")
            ):
                upper_bound = commit.number - commit.covers
                yield commit

    def _started(self) -> Iterator[_Commit]:
        file_system, pattern = resolve_hadoop_path(self.spark, f"{self.path}/commit=*")
        statuses = reversed(file_system.globStatus(pattern) or [])
        return (_Commit.of_folder(status.getPath().getName()) for status in statuses)


def _city_key_literals(cities: Sequence[str]) -> list[Column]:
    return [city_key(lit(city)) for city in cities]
