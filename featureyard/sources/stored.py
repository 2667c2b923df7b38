"""Tables published by jobs, stored as plain Spark output directories.

Each write goes to a new numbered directory and is committed only once its marker file exists. Readers never see
a partial write, an interrupted run leaves the previous state readable, and nothing is overwritten or deleted.
A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureyard.operators.keyed import latest_groups_by_table, upsert_groups
from featureyard.sources.bucketed import Bucketed
from featureyard.sources.files import Folder
from featureyard.sources.layouts import (
    PARQUET,
    Layout,
    get_bucket_count,
    deserialize_layout,
    serialize_layout,
    choose_layout,
)

# Maximum number of commits in a table's current snapshot, which bounds read amplification.
MAX_UPDATES = 16

_MARKER_FILE = "_table.json"
_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(whole|part|from\d{8})(?:-(.+))?")


class _Commit(NamedTuple):
    name: str
    number: int
    kind: str
    label: str | None

    @property
    def stands_from(self) -> int:
        """The number of the earliest commit that this commit covers."""
        return (
            {"whole": 0, "part": self.number}[self.kind]
            if self.kind.isalpha()
            else int(self.kind[-8:])
        )


class StoredTable:
    """A table made up of the latest full commit under ``path`` and the incremental commits after it.

    Without a ``key``, incremental commits append rows. With one, they replace all earlier rows for the keys they
    contain, so an update writes only what changed. Empty updates are not committed. The marker file records the
    schema, key and layout, so only writers need to specify them. An update rewrites a keyed table that has
    outgrown its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: Layout = PARQUET,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.layout = layout

    def exists(self) -> bool:
        return any(map(self._is_complete, self._writes()))

    def has(self, label: str) -> bool:
        """Return whether a write with this label was ever committed."""
        return any(
            commit.label == label and self._is_complete(commit)
            for commit in self._writes()
        )

    def paths(self) -> list[str]:
        """Return the directories in the current snapshot, oldest first."""
        return [self.folder / commit.name for commit in self._current()]

    def read(self, for_keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Given ``for_keys``, a bucketed table may prune rows with other keys."""
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.path}"
            )
        return self._combined(paths, for_keys)

    def _combined(
        self, paths: Sequence[str], for_keys: DataFrame | None = None
    ) -> DataFrame:
        base_marker, latest_marker = (
            Folder(self.spark, paths[i]).read_json(_MARKER_FILE) for i in (0, -1)
        )
        schema = StructType.fromJson(latest_marker["schema"])
        key = latest_marker["key"]
        layout = deserialize_layout(base_marker)
        if isinstance(layout, Bucketed):
            return layout.read_updated(self.spark, paths, schema.toNullable(), for_keys)
        if not key or len(paths) == 1:
            return layout.read(self.spark, paths, schema)
        base_df, *update_dfs = (
            layout.read(self.spark, [path], schema) for path in paths
        )
        return upsert_groups(base_df, latest_groups_by_table(update_dfs, key), key)

    def publish(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``, unless ``label`` is already committed. Return the stored table."""
        self._write(df, "whole", label)
        return self.read()

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Append or upsert ``df``, unless ``label`` is already committed. Create the table if it does not exist."""
        self._write(df, "part", label)
        commits = self._current()
        base_layout = deserialize_layout(
            self.folder.read_json(f"{commits[0].name}/{_MARKER_FILE}")
        )
        if get_bucket_count(self._whole_layout(commits)) > get_bucket_count(
            base_layout
        ):
            self.compact()
        elif len(commits) > MAX_UPDATES:
            self._merge_newest(commits)

    def compact(self) -> None:
        """Rewrite the table as a single full commit without changing its rows."""
        self._write(self.read(), "whole", None)

    def _merge_newest(self, commits: Sequence[_Commit]) -> None:
        """Compact the latest commits into one. Include an older commit only if they total at least half its size."""
        sizes, start = [self.folder.size(commit.name) for commit in commits], len(
            commits
        ) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = self._combined(
            [self.folder / commit.name for commit in commits[start:]]
        )
        self._write(
            merged_df,
            f"from{commits[start].stands_from:08d}" if start else "whole",
            None,
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label is not None and not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        if label is not None and self.has(label):
            return
        commit_number = max((commit.number for commit in self._writes()), default=0) + 1
        path = self.folder / (
            f"{commit_number:08d}-{kind}" + (f"-{label}" if label else "")
        )
        is_update = kind != "whole" and self.exists()
        layout = self.layout if is_update else self._whole_layout(self._current())
        layout.write(df, path)

        if (
            is_update
            and kind == "part"
            and layout.read(self.spark, [path], df.schema).isEmpty()
        ):
            return
        marker = {
            "schema": df.schema.jsonValue(),
            "key": self.key,
            **serialize_layout(layout),
        }
        Folder(self.spark, path).write_json(_MARKER_FILE, marker)

    def _whole_layout(self, commits: Sequence[_Commit]) -> Layout:
        return choose_layout(
            self.spark,
            self.layout,
            self.key,
            lambda: sum(self.folder.size(commit.name) for commit in commits),
        )

    def _writes(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return self.folder.has(f"{commit.name}/{_MARKER_FILE}")

    def _current(self) -> list[_Commit]:
        commits = []
        for commit in reversed(self._writes()):
            if (
                not commits or commit.number < commits[0].stands_from
            ) and self._is_complete(commit):
                commits.insert(0, commit)
        return commits
