"""Registry of fitted models by name and version, with their metrics, settings and schemas."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, Protocol, Self

from pyspark.sql import SparkSession

from featureyard.sources.files import Folder

_MODEL_CARD_FILE = "card.json"


class UnknownModel(LookupError):
    """No model is registered with the requested name or version."""


class Model(Protocol):
    input_schema: str
    output_schema: str

    def save(self, folder: Folder) -> None: ...

    @classmethod
    def load(cls, folder: Folder) -> Self: ...


class ModelRegistry:
    """Stores immutable model versions, numbered from 1. The model card is written last and commits the version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self, name: str) -> list[int]:
        return [
            version
            for version in self._started(name)
            if self._folder(name, version).has(_MODEL_CARD_FILE)
        ]

    def register(
        self,
        name: str,
        model: Model,
        metrics: Mapping[str, Any],
        settings: Mapping[str, Any] | None = None,
    ) -> int:
        """Save ``model`` as the next version of ``name``, and return that version."""
        version = max(self._started(name), default=0) + 1
        folder = self._folder(name, version)
        model.save(folder)
        card = {
            "name": name,
            "version": version,
            "kind": type(model).__name__,
            "metrics": dict(metrics),
            "settings": dict(settings or {}),
            "input_schema": model.input_schema,
            "output_schema": model.output_schema,
        }
        folder.write_json(_MODEL_CARD_FILE, card)
        return version

    def card(self, name: str, version: int | None = None) -> dict[str, Any]:
        """Return the model card for a version, defaulting to the latest."""
        versions = self.versions(name)
        if not versions:
            raise UnknownModel(f"No model named {name!r} is registered in {self.path}")
        if version is not None and version not in versions:
            raise UnknownModel(
                f"Model {name!r} has no version {version}, only {versions}"
            )
        return self._folder(name, version or versions[-1]).read_json(_MODEL_CARD_FILE)

    def load[M: Model](
        self, model_class: type[M], name: str, version: int | None = None
    ) -> M:
        """Load a model version, defaulting to the latest."""
        return model_class.load(self.saved(model_class, name, version))

    def saved(
        self, model_class: type[Model], name: str, version: int | None = None
    ) -> Folder:
        """Return a model version's directory, for tasks that load the model themselves."""
        card = self.card(name, version)
        if card["kind"] != model_class.__name__:
            raise TypeError(
                f"Version {card['version']} of {name!r} is a {card['kind']}, not a {model_class.__name__}"
            )
        return self._folder(name, card["version"])

    def _folder(self, name: str, version: int) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}/v{version}")

    def _started(self, name: str) -> list[int]:
        entries = Folder(self.spark, f"{self.path}/{name}").names()
        return sorted(
            int(entry[1:])
            for entry in entries
            if entry[0] == "v" and entry[1:].isdigit()
        )
