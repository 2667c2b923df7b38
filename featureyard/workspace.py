"""The shared directory where jobs publish tables, features, models and reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from featureyard.session import get_shared_dir
from featureyard.sources.feature_store import FeatureStore
from featureyard.sources.files import Folder
from featureyard.sources.layouts import PARQUET, Layout
from featureyard.sources.registry import ModelRegistry
from featureyard.sources.stored import StoredTable

log = logging.getLogger("featureyard")


class Workspace:
    """Opens ``root``, or a new folder under ``spark.checkpoint.dir`` if there is none."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or f"{get_shared_dir(spark)}/workspace-{uuid.uuid4().hex}"
        self.features = FeatureStore(spark, f"{self.root}/features")
        self.models = ModelRegistry(spark, f"{self.root}/models")

    def table(
        self, name: str, key: Sequence[str] = (), layout: Layout = PARQUET
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/tables/{name}", key, layout)

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def report(self, name: str, **metrics: Any) -> None:
        """Log a run's metrics and save them alongside those of earlier runs."""
        log.info("%s: %s", name, metrics)
        self._reports(name).write_json(
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json", metrics
        )

    def last_report(self, name: str) -> dict[str, Any]:
        reports_dir = self._reports(name)
        return reports_dir.read_json(
            max(file for file in reports_dir.names() if file.endswith(".json"))
        )

    def _reports(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/reports/{name}")
