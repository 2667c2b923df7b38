"""Named, versioned feature tables with a primary key, and views that separate features from labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.operators.joins import with_match, without_match
from featureyard.operators.keyed import latest_per_key, filter_newer_rows
from featureyard.sources.files import Folder
from featureyard.sources.stored import StoredTable


class UnknownView(LookupError):
    """No feature view exists with the requested name and version."""


@dataclass(frozen=True)
class FeatureGroup:
    """A table with one row per key.

    Upserts keep the row with the greatest ``newest_by`` values, regardless of arrival order. Without ``newest_by``,
    the latest load takes precedence. If the non-key columns are ``counts``, reads exclude keys whose counts are all 0.
    """

    name: str
    version: int
    table: StoredTable
    newest_by: Sequence[str]
    counts: Sequence[str] = ()

    def upsert(self, df: DataFrame) -> None:
        """Write only new or changed rows. This operation is idempotent."""
        key = self.table.key
        changes = latest_per_key(df, key, self.newest_by or df.columns)
        if self.table.exists() and self.newest_by:
            changes = filter_newer_rows(
                changes, self.table.read(df), key, self.newest_by
            )
        elif self.table.exists():
            changes = without_match(
                changes, with_match(self.table.read(df), df, key), changes.columns
            )
        self.table.add(changes)

    def add_to_counts(self, deltas: DataFrame, label: str) -> None:
        """Add signed ``deltas`` (one row per key) to ``counts``, once per ``label``. Only changed keys are written."""
        key = self.table.key
        changes = deltas.filter(self._any_count())
        combined = with_match(self.table.read(changes), changes, key).unionByName(
            changes
        )
        self.table.add(
            combined.groupBy(*key).agg(
                *[F.sum(name).alias(name) for name in self.counts]
            ),
            label,
        )

    def read(self) -> DataFrame:
        return (
            self.table.read().filter(self._any_count())
            if self.counts
            else self.table.read()
        )

    def _any_count(self) -> Column:
        return F.expr(" OR ".join(f"`{name}` != 0" for name in self.counts))


@dataclass(frozen=True)
class FeatureView:
    """A view of a feature group for training and scoring. Reads delegate to the group and include later upserts."""

    group: FeatureGroup
    labels: Sequence[str]

    def training_data(self) -> DataFrame:
        """Return features and labels."""
        return self.group.read()

    def batch_data(self) -> DataFrame:
        """Return features only, to prevent label leakage during scoring."""
        return self.group.read().drop(*self.labels)


class FeatureStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def group(
        self,
        name: str,
        version: int,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        counts: Sequence[str] = (),
    ) -> FeatureGroup:
        """Get or create a feature group."""
        subdir = f"groups/{name}/v{version}"
        counts_config = {"counts": list(counts)} if counts else {}
        self._define(
            subdir, {"key": list(key), "newest_by": list(newest_by), **counts_config}
        )
        return FeatureGroup(
            name,
            version,
            StoredTable(self.folder.spark, self.folder / subdir, key),
            newest_by,
            counts,
        )

    def view(
        self, name: str, version: int, group: FeatureGroup, labels: Sequence[str]
    ) -> FeatureView:
        """Get or create a feature view."""
        definition = {
            "group": group.name,
            "group_version": group.version,
            "labels": list(labels),
        }
        self._define(f"views/{name}/v{version}", definition)
        return FeatureView(group, labels)

    def has_view(self, name: str, version: int) -> bool:
        return self.folder.has(f"views/{name}/v{version}/definition.json")

    def stored_view(self, name: str, version: int) -> FeatureView:
        """Load a feature view from its stored definition."""
        if not self.has_view(name, version):
            raise UnknownView(
                f"There is no version {version} of a feature view named {name!r} in {self.folder.path}"
            )
        view = self.folder.read_json(f"views/{name}/v{version}/definition.json")
        group = self.folder.read_json(
            f"groups/{view['group']}/v{view['group_version']}/definition.json"
        )
        return FeatureView(
            self.group(view["group"], view["group_version"], **group), view["labels"]
        )

    def _define(self, subdir: str, definition: dict) -> None:
        file = f"{subdir}/definition.json"
        if not self.folder.has(file):
            self.folder.write_json(file, definition)
        elif (stored := self.folder.read_json(file)) != definition:
            raise ValueError(
                f"{subdir} is defined as {stored}; give {definition} a new version"
            )
