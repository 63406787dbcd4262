"""Output tables with atomic writes."""

import json
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.runtime import CountedFrame, materialize_with_count
from hireloom.sources.folders import Folder

_COMMIT_DIR_RE = re.compile(r"(\d{8})-(full|added)(?:-from-(\d{8}))?")
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}
_FOLDERS_PER_MERGE = 6


class _Commit(NamedTuple):
    """A commit directory containing the rows of commits ``first`` through ``number``."""

    name: str
    first: int
    number: int
    full: bool


class OutputTable:
    """A Parquet or JSON Lines table that stores each write in a numbered commit directory.

    Spark's overwrite mode deletes the old data before the new data exists, and an interrupted append can
    leave partial output. Here a commit is visible only once it has a ``_SUCCESS`` marker, and the
    table consists of the last complete ``full`` commit plus the ``added`` commits after it. Nothing is ever
    deleted. Assumes a single writer at a time.

    ``base`` provides the table's initial rows, which are read in place and never copied.
    If ``key`` is set, appends are upserts: a new row replaces the previously written row with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        file_format: str = "parquet",
        base: DataFrame | None = None,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format
        self._base = base
        self._key = list(key)

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "OutputTable | None":
        """Open the table at ``path`` with its latest commit's format and key, or return ``None`` if it has no commits."""
        table = cls(spark, path)
        if not (commits := table._current()):
            return None
        if (metadata_file := f"_{commits[-1].name}") in table._folder.names():
            file_format, key, schema = json.loads(
                table._folder.read_bytes(metadata_file)
            ).values()
            return cls(
                spark,
                path,
                StructType.fromJson(schema),
                file_format=file_format,
                key=key,
            )
        return table

    def replace(self, df: DataFrame) -> CountedFrame:
        """Overwrite the table with ``df`` and return the written rows and their count."""
        return self._write(df, "full")

    def append(self, df: DataFrame) -> CountedFrame:
        """Append ``df`` to the table and return the written rows and their count.

        Columns outside the table's schema, such as lineage columns, are also stored.
        """
        return self._write(df, "added")

    def append_batch(self, df: DataFrame) -> int:
        """Append a micro-batch and return its row count. An empty batch creates no commit.

        The latest commits are compacted into one whenever they cover similar numbers of batches. After n
        batches the table therefore has O(log n) active commits, and each row has been written O(log n) times.
        """
        batch = materialize_with_count(df)
        if batch.rows:
            self.append(batch.frame)
        while (
            batch.rows
            and len(recent_commits := self._added()[-_FOLDERS_PER_MERGE:])
            == _FOLDERS_PER_MERGE
        ):
            if recent_commits[0].number - recent_commits[0].first > 2 * (
                recent_commits[-1].number - recent_commits[-1].first
            ):
                break
            self._write(
                self._scan(recent_commits, None, mergeSchema=True),
                f"added-from-{recent_commits[0].first:08d}",
            )
        return batch.rows

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commits = self._current()
        df = self._scan(commits, self._schema)
        if self._base is None or (commits and commits[0].full):
            return df
        return self._base.select(*df.columns).unionByName(df)

    def written(self, schema: StructType | None = None) -> DataFrame:
        """Return the current rows excluding ``base``, optionally with a wider schema."""
        return self._scan(self._current(), schema or self._schema)

    def current_paths(self) -> list[str]:
        """Return the active commit directories for external readers. All other commits can be expired."""
        return [self._path(commit.name) for commit in self._current()]

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def _writes(self) -> list[_Commit]:
        """List all attempted commits, including those that left only a metadata file."""
        names = sorted({name.removeprefix("_") for name in self._folder.names()})
        matches = filter(None, map(_COMMIT_DIR_RE.fullmatch, names))
        return [
            _Commit(
                match[0], int(match[3] or match[1]), int(match[1]), match[2] == "full"
            )
            for match in matches
        ]

    def _current(self) -> list[_Commit]:
        active_commits = []
        for commit in reversed(self._writes()):
            if (
                not active_commits or commit.number < active_commits[-1].first
            ) and self._folder.is_complete(commit.name):
                active_commits.append(commit)
                if commit.full:
                    break
        return active_commits[::-1]

    def _added(self) -> list[_Commit]:
        return [commit for commit in self._current() if not commit.full]

    def _load(
        self, names: Sequence[str], schema: StructType | None, **options
    ) -> DataFrame:
        paths = [self._path(name) for name in names]
        return self._spark.read.load(
            paths, self._format, schema, mode="FAILFAST", **options
        )

    def _scan(
        self, commits: list[_Commit], schema: StructType | None, **options
    ) -> DataFrame:
        if self._key and len(commits) > 1:
            commit_dfs = (
                self._load([commit.name], schema).withColumn(
                    "_write", F.lit(commit.number)
                )
                for commit in commits
            )
            recency_rank = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc("_write"))
            )
            return (
                reduce(DataFrame.unionByName, commit_dfs)
                .withColumn("_write", recency_rank)
                .filter("_write = 1")
                .drop("_write")
            )
        if commits:
            return self._load([commit.name for commit in commits], schema, **options)
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}.")
        return self._spark.createDataFrame([], schema).limit(0)

    def _write(self, df: DataFrame, commit_type: str) -> CountedFrame:
        commit_name = f"{max((commit.number for commit in self._writes()), default=0) + 1:08d}-{commit_type}"
        if self._key or self._format != "parquet":
            # The data files alone do not tell readers the format, key and schema, so write a sidecar metadata file.
            metadata = {
                "format": self._format,
                "key": self._key,
                "schema": df.schema.jsonValue(),
            }
            self._folder.write_bytes(f"_{commit_name}", json.dumps(metadata).encode())
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(1) AS rows"))
        observed_df.write.options(**_WRITE_OPTIONS).save(
            self._path(commit_name), format=self._format
        )
        return CountedFrame(
            self._load([commit_name], df.schema), observation.get["rows"]
        )
