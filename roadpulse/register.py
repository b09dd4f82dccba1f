"""Models on shared storage: numbered versions, and which of them is current."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import exists

ENTRY = "change int, version int, trained_until timestamp"


class ModelRegister:
    """Versions of one model under a folder that every process can reach.

    A version is saved once and never changes.  Another process finds the current one by
    the newest entry of a small log, to which :meth:`register` and :meth:`make_current`
    add.  One process at a time may write; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def entries(self) -> DataFrame:
        """The log: which version became current at each change."""
        if not exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).json(f"{self.path}/log")

    def _add(self, version: int, trained_until) -> None:
        change = (self.entries().agg(F.max("change")).first()[0] or 0) + 1
        entry = self.spark.createDataFrame([(change, version, trained_until)], ENTRY).drop("change").coalesce(1)
        entry.write.json(f"{self.path}/log/change={change}")

    def register(self, model: PipelineModel | None, trained_until=None) -> int:
        """Save ``model`` as the next version, make it current and return its number.

        Without rows to learn from there is no model; the version then scores nothing.
        """
        version = (self.entries().agg(F.max("version")).first()[0] or 0) + 1
        # A process that died while saving left a version that no entry names.
        while exists(self.spark, self.model_path(version)):
            version += 1
        if model is not None:
            model.write().save(self.model_path(version))
        self._add(version, trained_until)
        return version

    def make_current(self, version: int) -> None:
        """Go back, or forward, to a registered version."""
        known = self.entries().where(F.col("version") == version).first()
        if known is None:
            raise ValueError(f"no version {version} under {self.path}")
        self._add(version, known.trained_until)

    def current(self) -> int | None:
        """Number of the current version; None before the first."""
        return self.entries().agg(F.max_by("version", "change")).first()[0]

    def model_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def load(self, version: int | None = None) -> PipelineModel | None:
        """A version, or the current one; None if it has no model."""
        version = self.current() if version is None else version
        path = self.model_path(version) if version else None
        return PipelineModel.load(path) if path and exists(self.spark, path) else None
