"""Merge-on-read Parquet tables with upserts, for jobs that may be interrupted at any point.

Every write goes to a new ``commit=...`` folder and is visible only once Spark has marked it complete.
Data files are never overwritten, so write cost is proportional to the changes, readers never see a
partial write, and an interrupted job leaves the table unchanged. Reads return the latest row per key.
Each table supports one writer at a time. A manifest avoids listing the table folder, which holds
every commit ever written.
"""

import json
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    isnull,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from loadloom.functions.clock import epoch_day
from loadloom.operators.lookup import LookupTable, PeriodBitmap
from loadloom.operators.ordering import top_n_per_group
from loadloom.series import all_not_null
from loadloom.session import create_local_df
from loadloom.sources import files

# Partition date for rows with a null timestamp; sorts after all other dates.
NULL_DATE_SENTINEL = date.max
# When a read would have to merge more commits than this, the newer ones are compacted into one.
MAX_COMMITS = 16

_MONTH_PARTITION_COL = "stored_month"
_DELETED_COL = "_deleted"
_MAY_MATCH_COL = "_may_match"


@dataclass(frozen=True)
class Selection:
    """A key filter that matches rows against ``lookup`` and prunes partitions to ``months``.

    ``derived`` computes the lookup's join keys that the table does not store.
    """

    lookup: LookupTable
    months: Sequence[str] | None
    derived: Mapping[str, Column]

    @classmethod
    def of(
        cls,
        wanted: DataFrame,
        join_keys: Sequence[str],
        *date_cols: Column,
        **derived: Column,
    ) -> "Selection":
        """Select the keys in ``wanted``, reading only the month partitions that ``date_cols`` fall in."""
        month_aggs = {
            f"months_{index}": concat_ws(" ", collect_set(_month_partition(date_col)))
            for index, date_col in enumerate(date_cols)
        }
        lookup = LookupTable(wanted, join_keys, **month_aggs)
        months = " ".join(lookup.facts[name] for name in month_aggs).split()
        return cls(lookup, sorted(set(months)) if date_cols else None, derived)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the selected keys and add the lookup's columns."""
        return self.lookup.join(rows.withColumns(dict(self.derived)))


@dataclass(frozen=True)
class _Commit:
    """A completed commit folder covering the writes numbered ``first`` to ``last``."""

    folder: str
    last: int
    first: int

    @classmethod
    def named(cls, folder: str) -> "_Commit":
        last, first, _ = folder.removeprefix("commit=").split("-")
        return cls(folder, int(last), int(first))


@dataclass(frozen=True)
class StoredTable:
    """A table with the columns in ``schema``, stored as a folder of commits.

    Without ``keys`` the table is append-only. With ``dated_by``, a column that never changes for
    a key, files are partitioned by month so that reads can prune most of them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    dated_by: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def next_number(self) -> int:
        """Return the commit number that follows the last completed write."""
        return max((commit.last + 1 for commit in self._commits()), default=0)

    def read(
        self, selection: Selection | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit number ``before``.

        With ``selection``, other keys are filtered out before any shuffle and the selection's columns are added.
        """
        commits = self._commits(before)
        if selection is None and self.keys and len(commits) > 1:
            df = self._not_overruled(commits)
        else:
            df = self._newest(commits, selection)
        lookup_cols = (
            [
                name
                for name in selection.lookup.table.columns
                if name not in self.columns
            ]
            if selection
            else []
        )
        return df.filter(~col(_DELETED_COL)).select(*self.columns, *lookup_cols)

    def upsert(
        self, rows: DataFrame, number: int | None = None, delete: Column | None = None
    ) -> None:
        """Upsert ``rows``, deleting the keys for which ``delete`` is true.

        ``rows`` must have at most one row per key. Missing columns are written as null.
        An already committed ``number`` is skipped, which makes batch replays idempotent.
        """
        next_number = self.next_number()
        number = next_number if number is None else number
        if number >= next_number:
            self._save(
                rows.withColumn(_DELETED_COL, lit(False) if delete is None else delete),
                number,
                number,
            )
            self._fold()

    def replace(
        self,
        old: DataFrame,
        new: DataFrame,
        number: int | None = None,
        added: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences.

        Rows whose keys are known not to be stored can be passed as ``added`` to skip the comparison.
        """
        value_struct = struct(*[name for name in self.columns if name not in self.keys])
        old_df = old.select(*self.keys, value_struct.alias("old"))
        new_df = new.select(*self.keys, value_struct.alias("new"))
        diff_df = old_df.join(new_df, list(self.keys), "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        changes_df = diff_df.select(
            *self.keys, coalesce("new", "old").alias("row"), isnull("new").alias("gone")
        )
        changes_df = changes_df.select(*self.keys, "row.*", "gone")
        if added is not None:
            changes_df = changes_df.unionByName(
                added.select(*self.columns, lit(False).alias("gone"))
            )
        self.upsert(changes_df, number, delete=col("gone"))

    def overwrite(self, rows: DataFrame, number: int) -> None:
        """Overwrite the table with ``rows``, unless ``number`` is already committed."""
        if number >= self.next_number():
            self._save(rows.withColumn(_DELETED_COL, lit(False)), 0, number)

    def _commits(self, before: float = math.inf) -> list[_Commit]:
        """Return the fewest commits that cover all writes numbered below ``before``, oldest first."""
        try:
            commits = [
                _Commit.named(folder)
                for folder in json.loads(
                    files.read_text(self.spark, self._manifest) or ""
                )
            ]
        except json.JSONDecodeError:
            commits = []
        if not commits or before < max(commit.last for commit in commits):
            commits = map(
                _Commit.named, files.complete_subfolders(self.spark, self.path)
            )
        return _get_required_commits(commits, before)

    @property
    def _manifest(self) -> str:
        """Path of the manifest, which lists the current and previous snapshots' commits and is empty during a write."""
        return f"{self.path}/_manifest.json"

    def _fold(self) -> None:
        """Compact the commits once there are more than ``MAX_COMMITS``.

        Leading commits that cover more writes than all later ones combined are skipped, so a row is
        rewritten only O(log n) times.
        """
        commits = self._commits()
        if len(commits) > MAX_COMMITS:
            last = commits[-1].last
            while (
                len(commits) > 2
                and commits[0].last - commits[0].first >= last - commits[0].last
            ):
                commits = commits[1:]
            self._save(self._newest(commits), commits[0].first, last)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = f"{self.schema}, {_DELETED_COL} boolean, commit string" + (
            f", {_MONTH_PARTITION_COL} string" if self.dated_by else ""
        )
        if not commits:
            return create_local_df(self.spark, [], schema)
        commit_paths = [
            f"{files.escape_glob(self.path)}/{commit.folder}" for commit in commits
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_paths)
        )

    def _not_overruled(self, commits: Sequence[_Commit]) -> DataFrame:
        """Return the rows not superseded by a later commit. Only the keys of the last commit are shuffled."""
        later_keys_df = (
            self._scan(commits[1:]).select(*self.keys, "commit").alias("later")
        )
        key_conditions = [
            col(f"earlier.{key}") == col(f"later.{key}") for key in self.keys
        ]
        join_conditions = [*key_conditions, col("earlier.commit") < col("later.commit")]
        candidates_df, unaffected_df = self._by_days_of(
            later_keys_df, self._scan(commits[:-1])
        )
        current_df = candidates_df.alias("earlier").join(
            later_keys_df, join_conditions, "left_anti"
        )
        return current_df.unionByName(unaffected_df).unionByName(
            self._scan(commits[-1:])
        )

    def _newest(
        self, commits: Sequence[_Commit], selection: Selection | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        if selection and self.dated_by and selection.months is not None:
            df = df.filter(col(_MONTH_PARTITION_COL).isin(list(selection.months)))
        scanned_df = df
        if selection:
            if not selection.lookup.is_small and set(selection.lookup.on) == set(
                self.keys
            ):
                df, _ = self._by_days_of(selection.lookup.table, df)
            df = selection.pick(df)
        if self.keys and len(commits) > 1:
            later_df = scanned_df.filter(
                col("commit") != commits[0].folder.removeprefix("commit=")
            )
            candidates_df, unaffected_df = self._by_days_of(later_df, df)
            df = (
                top_n_per_group(candidates_df, self.keys, [desc("commit")], 1, "_age")
                .drop("_age")
                .unionByName(unaffected_df)
            )
        return df

    def _by_days_of(
        self, keys_df: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows``, without shuffling them, into those whose key may be in ``keys_df`` and the rest.

        If the time is part of the key, a row cannot match unless ``keys_df`` has a key for the same series and day.
        """
        if self.dated_by in self.keys:
            series_keys = [key for key in self.keys if key != self.dated_by]
            day_bitmap = PeriodBitmap(
                keys_df,
                series_keys,
                epoch_day(col(self.dated_by)),
                **{_MAY_MATCH_COL: lit(True)},
            )
            if day_bitmap.lookup.is_small:
                flagged_df = day_bitmap.add_to(rows)
                may_match = col(_MAY_MATCH_COL) | ~all_not_null(self.keys)
                return flagged_df.filter(may_match).drop(
                    _MAY_MATCH_COL
                ), flagged_df.filter(~may_match).drop(_MAY_MATCH_COL)
        return rows, rows.limit(0)

    def _save(self, rows: DataFrame, first: int, last: int) -> None:
        rows = rows.to(StructType.fromDDL(f"{self.schema}, {_DELETED_COL} boolean"))
        writer = rows.write
        if self.dated_by:
            # Rebalancing yields few files per month while still splitting oversized partitions.
            partitioned_df = rows.withColumn(
                _MONTH_PARTITION_COL, _month_partition(col(self.dated_by))
            ).hint("rebalance", _MONTH_PARTITION_COL)
            if self.dated_by in self.keys:
                # Series sorted by time compress better, both on disk and in downstream shuffles.
                partitioned_df = partitioned_df.sortWithinPartitions(
                    _MONTH_PARTITION_COL, *self.keys
                )
            writer = partitioned_df.write.partitionBy(_MONTH_PARTITION_COL).option(
                "compression", "zstd"
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        folder = f"commit={last:010d}-{first:010d}-{uuid.uuid4().hex[:8]}"
        previous_folders = [commit.folder for commit in self._commits(before=last)]
        files.write_text(self.spark, self._manifest, "")
        writer.parquet(f"{self.path}/{folder}")
        files.write_text(
            self.spark, self._manifest, json.dumps([*previous_folders, folder])
        )


class TableStore:
    """Base class for jobs that store their tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def declare(
        self,
        name: str,
        schema: str,
        keys: tuple[str, ...] = (),
        dated_by: str | None = None,
    ) -> StoredTable:
        """Return the table in the subfolder ``name``, which need not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys, dated_by)


def _get_required_commits(commits: Iterable[_Commit], before: float) -> list[_Commit]:
    required_commits = []
    for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
        if commit.last < before:
            required_commits.insert(0, commit)
            before = commit.first
    return required_commits


def _month_partition(time: Column) -> Column:
    return substring_index(
        coalesce(time.cast("date"), lit(NULL_DATE_SENTINEL)).cast("string"), "-", 2
    )
