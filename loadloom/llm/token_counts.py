"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas."""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from loadloom.llm.tokenizing import tokenizer_version, with_token_count
from loadloom.session import create_local_df
from loadloom.sources import files

# Number of commits between compactions of the deltas. This is part of the storage format.
_COMMITS_PER_BALANCE = 64

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_DOCUMENT_KEYS = ["doc_id", *_GROUP_KEYS]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``n_tokens`` per row. Null text counts as 0."""
    counts = with_token_count(
        docs.select("doc_id", "source", "lang", "text"), tokenizer_path
    )
    return counts.withColumn("tokenizer", lit(tokenizer_version(tokenizer_path))).drop(
        "text"
    )


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a directory and updated incrementally, without recounting documents outside a batch.

    Each batch writes its deltas, then the previous totals plus those deltas, and is committed once
    the second write completes. Every attempt writes to new directories, so an interrupted attempt has no
    effect and is safe to retry. Concurrent writers are not supported.

    Periodically, a commit also compacts all deltas into a snapshot with one row per document, so that
    looking up the current counts does not get slower with every batch.
    """

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group. A null source or language is a valid group key."""
        return self._read("totals", self._commits()[-1:], _TOTALS_SCHEMA)

    def apply(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Retract the documents whose ``doc_id`` is in ``deleted``, then upsert ``counts``.

        ``counts`` has the schema of ``count_tokens``. Its rows replace those stored for the same ID and tokenizer
        version, even if the source or language has changed. Duplicate IDs within a batch are all counted, and
        a row with a null ID can never be updated. Returns the result of ``commit``.
        """
        existing = self._booked(self._commits())
        deltas = [existing.limit(0)]
        if deleted is not None:
            deleted_ids = deleted.select("doc_id").distinct()
            deltas.append(_build_retractions(existing, deleted_ids))
            existing = existing.join(deleted_ids, "doc_id", "anti")
        if counts is not None:
            deltas.append(
                counts.select(
                    "doc_id", *_GROUP_KEYS, lit(1).alias("n_docs"), "n_tokens"
                )
            )
            deltas.append(
                _build_retractions(
                    existing, counts.select("doc_id", "tokenizer").distinct()
                )
            )
        return self.commit(batch_id, reduce(DataFrame.unionByName, deltas))

    def commit(self, batch_id: int, deltas: DataFrame) -> bool:
        """Commit signed ``n_docs`` and ``n_tokens`` deltas, e.g. from a change data feed with old and new values.

        Idempotent: returns False without writing anything if ``batch_id`` is already committed.
        """
        commits = self._commits()
        if any(commit_name.split("_")[1] == f"{batch_id:d}" for commit_name in commits):
            return False
        commit_name = f"{len(commits):012d}_{batch_id:d}_{uuid.uuid4().hex}"
        typed_deltas = deltas.select(
            *[
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(_DELTAS_SCHEMA)
            ]
        )
        _sum_deltas(typed_deltas, _DOCUMENT_KEYS).sortWithinPartitions(
            "doc_id"
        ).write.parquet(f"{self.path}/deltas/{commit_name}")
        written_deltas = self._read("deltas", [commit_name], _DELTAS_SCHEMA)
        if (len(commits) + 1) % _COMMITS_PER_BALANCE == 0:
            snapshot = _sum_deltas(
                self._booked(commits).union(written_deltas), _DOCUMENT_KEYS
            )
            snapshot.sortWithinPartitions("doc_id").write.parquet(
                f"{self.path}/balances/{commit_name}"
            )
        previous_totals = self._read("totals", commits[-1:], _TOTALS_SCHEMA)
        _sum_deltas(
            previous_totals.union(written_deltas.drop("doc_id")), _GROUP_KEYS
        ).write.parquet(f"{self.path}/totals/{commit_name}")
        return True

    def _commits(self) -> list[str]:
        return files.complete_subfolders(self.spark, f"{self.path}/totals")

    def _booked(self, commits: list[str]) -> DataFrame:
        """Return the latest ``balances`` snapshot and all later deltas, which sum to each document's current counts."""
        n_compacted = len(commits) - len(commits) % _COMMITS_PER_BALANCE
        snapshot = self._read("balances", commits[:n_compacted][-1:], _DELTAS_SCHEMA)
        return snapshot.union(
            self._read("deltas", commits[n_compacted:], _DELTAS_SCHEMA)
        )

    def _read(self, table: str, commits: list[str], schema: str) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], schema)
        paths = [
            files.escape_glob(f"{self.path}/{table}/{commit_name}")
            for commit_name in commits
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def _build_retractions(existing: DataFrame, keys: DataFrame) -> DataFrame:
    """Return deltas that cancel the existing rows for ``keys``. The ID range filter enables file skipping."""
    min_id, max_id = keys.agg(F.min("doc_id"), F.max("doc_id")).first()
    matched = existing.filter(col("doc_id").between(min_id, max_id)).join(
        keys, keys.columns, "semi"
    )
    return matched.withColumns({"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")})


def _sum_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), zeroifnull(F.sum("n_tokens")).alias("n_tokens")
    )
    return sums.filter("n_docs != 0 OR n_tokens != 0")
