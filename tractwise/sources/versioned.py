"""Versioned Parquet tables that stay readable if a writer fails mid-write.

Each commit writes a new folder and then creates an empty commit marker. Readers only use committed
folders, so commits are atomic, and the cost of an upsert scales with the size of its changes. Files
are never deleted; ``superseded`` lists the folders that a retention job may expire.
"""

import uuid
from collections.abc import Sequence
from enum import StrEnum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.operators.joins import LookupTable
from tractwise.sources import filesystem

# Upserts are compacted above this threshold to keep reads fast.
MAX_PENDING_UPSERTS = 16


class _CommitKind(StrEnum):
    REPLACE = auto()
    APPEND = auto()
    UPSERT = auto()
    COMBINED = auto()


class _Commit(NamedTuple):
    version: int
    kind: _CommitKind
    name: str


class VersionedTable:
    """A single-writer table that supports upserts if it has a ``key``, and appends otherwise.

    Writers may supply their own commit versions, such as a streaming batch ID. Writing an existing
    version again is a no-op, so retries are idempotent.

    Large tables can be hash-partitioned by key into ``buckets`` for efficient key lookups. All
    readers and writers must use the same bucket count.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = (), buckets: int = 1
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.buckets = buckets
        # Cache the schemas this instance writes to avoid a schema inference job on every read.
        self._schemas: dict[_CommitKind, StructType] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, counting only versions below ``before`` if given."""
        return bool(self._steps(before))

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``only`` restricts the result to the given values of the first key column. Other rows are
        filtered out before any shuffle, and other buckets are pruned.
        """
        base, upserts = self._live_steps(before)
        if not base:
            raise FileNotFoundError(f"Nothing has been saved at {self.path} yet")
        buckets = None
        if only is not None and self.buckets > 1:
            buckets = only.select(F.collect_set(self._bucket())).first()[0]
        dfs = [self._load(commits, buckets) for commits in (base, upserts) if commits]
        if only is not None:
            dfs = list(map(LookupTable(only, self.key[0]).matching, dfs))
        return self._apply(*dfs) if upserts else dfs[0]

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, _CommitKind.REPLACE, self._or_next(version))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without a key."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends")
        self._commit(rows, _CommitKind.APPEND, self._or_next(version))

    def upsert(
        self, rows: DataFrame, version: int | None = None, delete: Column | None = None
    ) -> None:
        """Upsert each row, replacing all rows with its key, or delete them if ``delete`` holds."""
        if not self.key:
            raise ValueError("Only a table with a key takes upserts")
        version = self._or_next(version)
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        changes_df = rows.withColumns(
            {"_version": F.lit(version).cast("bigint"), "_deleted": is_deleted}
        )
        base, upserts = self._live_steps(version)
        if not base:
            self.replace(rows.filter(~is_deleted), version)
        elif len(upserts) < MAX_PENDING_UPSERTS:
            self._commit(changes_df, _CommitKind.UPSERT, version)
        else:
            self._combine(
                base,
                [*upserts, self._write(changes_df, _CommitKind.UPSERT, version)],
                version,
            )

    def superseded(self) -> list[str]:
        """List the folders no longer needed by readers or by a retry of the latest commit."""
        latest_version = self._or_next(None) - 1
        base, upserts = self._live_steps(before=latest_version)
        obsolete_commits = set(self._steps(latest_version, folder="data")).difference(
            base, upserts
        )
        return [self._folder(commit) for commit in sorted(obsolete_commits)]

    def _combine(
        self, base: list[_Commit], upserts: list[_Commit], version: int
    ) -> None:
        """Compact upserts into one commit, rewriting the base only once they reach its size."""
        changes_df = self._load(upserts)
        if self._size(upserts) < self._size(base):
            self._commit(self._latest(changes_df), _CommitKind.COMBINED, version)
        else:
            self.replace(self._apply(self._load(base), changes_df), version)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        ranked_df = changes_df.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age")

    def _apply(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        # Both sides are plain scans, so adaptive query execution can split skewed partitions.
        unchanged_df = rows.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        upserted_df = (
            self._latest(changes_df).filter("NOT _deleted").drop("_version", "_deleted")
        )
        return upserted_df.unionByName(unchanged_df)

    def _steps(
        self, before: int | None = None, folder: str = "complete"
    ) -> list[_Commit]:
        commits = []
        for name in filesystem.list_names(self.spark, f"{self.path}/{folder}"):
            version, kind, _ = name.split("-")
            if before is None or int(version) < before:
                commits.append(_Commit(int(version), _CommitKind(kind), name))
        return commits

    def _live_steps(self, before: int | None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the snapshot's base commits and the upsert commits to apply to them."""
        base, upserts = [], []
        for commit in self._steps(before):
            match commit.kind:
                case _CommitKind.REPLACE:
                    base, upserts = [commit], []
                case _CommitKind.APPEND:
                    base.append(commit)
                case _CommitKind.UPSERT:
                    upserts.append(commit)
                case _CommitKind.COMBINED:
                    upserts = [commit]
        return base, upserts

    def _or_next(self, version: int | None) -> int:
        if version is not None:
            return version
        return max((commit.version + 1 for commit in self._steps()), default=0)

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/data/{commit.name}"

    def _size(self, steps: list[_Commit]) -> int:
        return sum(
            filesystem.size(self.spark, self._folder(commit)) for commit in steps
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key[0]).cast("string")), F.lit(self.buckets)
        )

    def _is_bucketed(self, commit: _Commit) -> bool:
        return self.buckets > 1 and commit.kind in (
            _CommitKind.REPLACE,
            _CommitKind.COMBINED,
        )

    def _load(
        self, steps: list[_Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        if self._is_bucketed(steps[0]) and steps[1:]:
            return self._load(steps[:1], buckets).unionByName(self._load(steps[1:]))
        schema = self._schemas.get(steps[-1].kind)
        reader = self.spark.read
        df = (reader.schema(schema) if schema else reader).parquet(
            *map(self._folder, steps)
        )
        can_prune = buckets is not None and self._is_bucketed(steps[0])
        return (df.filter(F.col("_bucket").isin(buckets)) if can_prune else df).drop(
            "_bucket"
        )

    def _write(self, rows: DataFrame, kind: _CommitKind, version: int) -> _Commit:
        commit = _Commit(version, kind, f"{version:012d}-{kind}-{uuid.uuid4().hex}")
        if self._is_bucketed(commit):
            bucketed_df = rows.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.partitionBy("_bucket").parquet(self._folder(commit))
            # Write an empty file to preserve the schema even if there are no rows.
            rows.limit(0).write.parquet(f"{self._folder(commit)}/_bucket=-1")
        else:
            rows.write.parquet(self._folder(commit))
        self._schemas[kind] = rows.schema
        return commit

    def _commit(self, rows: DataFrame, kind: _CommitKind, version: int) -> None:
        if any(commit.version == version for commit in self._steps()):
            # A replayed micro-batch must still run, or Spark's state store would miss its updates.
            rows.write.format("noop").mode("append").save()
            return
        commit = self._write(rows, kind, version)
        filesystem.create_file(self.spark, f"{self.path}/complete/{commit.name}")
