"""Versioned model storage: a model is saved under ``<root>/<name>/<version>``
together with the feature lookups it was trained with.

Versions count up in save order.  Each save appends one row to the name's
version log (a small Parquet table), so finding the latest version is a read
of that log, not a listing of folders.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureLookup:
    """How a model finds its features: a feature table joined on its keys.

    ``as_of`` is the day that ages were counted to in training.
    """

    table: str
    keys: tuple[str, ...]
    features: tuple[str, ...]
    label: str | None = None
    as_of: str | None = None

    def to_json(self) -> str:
        return json.dumps({"table": self.table, "keys": list(self.keys), "features": list(self.features),
                           "label": self.label, "as_of": self.as_of})

    @staticmethod
    def from_json(text: str) -> "FeatureLookup":
        d = json.loads(text)
        return FeatureLookup(d["table"], tuple(d["keys"]), tuple(d["features"]), d.get("label"), d.get("as_of"))


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def versions(self, name: str):
        """The version log of ``name``: version, label, lookup spec."""
        try:
            return self.spark.read.option("recursiveFileLookup", True).parquet(self._log_path(name))
        except AnalysisException:
            return None

    def latest_version(self, name: str) -> int | None:
        log = self.versions(name)
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def has_version(self, name: str, version: int) -> bool:
        log = self.versions(name)
        return log is not None and log.filter(F.col("version") == version).limit(1).count() > 0

    def save(self, model: PipelineModel, name: str, lookup: FeatureLookup, label: str = "") -> int:
        """Save ``model`` as the next free version of ``name``; returns the version.

        A version that another save has taken meanwhile is never overwritten.
        """
        version = (self.latest_version(name) or 0) + 1
        while True:
            try:
                model.write().save(f"{self.root}/{name}/{version}")
                break
            except Exception as error:
                if "already exists" not in str(error):
                    raise
                version += 1
        row = self.spark.createDataFrame([(version, label, lookup.to_json())],
                                         "version int, label string, lookup string")
        # A folder for each row: writes to one folder at once remove each other's unfinished files.
        row.write.mode("append").parquet(f"{self._log_path(name)}/{version}")
        return version

    def load(self, name: str, version: int | None = None) -> tuple[PipelineModel, FeatureLookup, int]:
        """A pinned version, or the highest one, with its lookup spec."""
        log = self.versions(name)
        if log is None:
            raise LookupError(f"no model named {name!r}")
        v = version if version is not None else log.agg(F.max("version")).first()[0]
        entry = log.filter(F.col("version") == v).first()
        if entry is None:
            raise LookupError(f"model {name!r} has no version {v}")
        return PipelineModel.load(f"{self.root}/{name}/{v}"), FeatureLookup.from_json(entry["lookup"]), v
