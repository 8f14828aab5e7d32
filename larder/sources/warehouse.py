"""Output storage for table layers, validation reports and saved models under one root folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from larder.sources import files
from larder.sources.journal import Journal
from larder.sources.table import Table
from larder.workspace import run_concurrently, new_folder, shared_folder

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
QUARANTINE = "quarantine"
REPORTS = "reports"
ML = "ml"
RESULTS = "results"
LAYERS = (BRONZE, SILVER, GOLD, QUARANTINE, REPORTS, ML, RESULTS)


@dataclass(frozen=True)
class Warehouse:
    """Stores tables at `<root>/<layer>/<name>` and models at `<root>/models/<name>`."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output: str | None) -> Warehouse:
        """Open the warehouse at `output`, or a new empty one in the application's shared folder."""
        return cls(spark, output or new_folder(spark, "warehouse"))

    @classmethod
    def for_inputs(
        cls, spark: SparkSession, fingerprint: str, output: str | None
    ) -> Warehouse:
        """Open the warehouse at `output`, or this application's default for the input fingerprint.

        This lets dependent jobs share tables. Changed inputs get a new default warehouse.
        """
        return cls(spark, output or f"{shared_folder(spark)}/warehouse-{fingerprint}")

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(layer, name).read()

    def table_names(self, layer: str) -> list[str]:
        """List the tables in a layer that have a committed version."""
        names = files.list_names(self.spark, f"{self.root}/{layer}")
        return [name for name in names if self.table(layer, name).exists()]

    def stale(
        self, layer: str, names: Iterable[str], lineage: Mapping[str, Any]
    ) -> list[str]:
        """List the named tables that are missing or were not last built from `lineage`."""
        return [
            n for n in names if self.table(layer, n).last_note("made_from") != lineage
        ]

    def versions(self, layer: str, names: Collection[str]) -> dict[str, int]:
        """Return the latest version number of each named table, for lineage tracking."""
        return {name: self.table(layer, name).latest().number for name in names}

    def store(self, layer: str, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite a table, creating its layer if missing, and read the new version back."""
        table = self.table(layer, name)
        version = table.overwrite(df, **notes)
        log.info("Stored %s.%s: %d rows", layer, name, version.metrics["written_rows"])
        return table.read(version.number)

    def store_all(
        self, layer: str, tables: Mapping[str, DataFrame], **notes: Any
    ) -> list[DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [
            partial(self.store, layer, name, df, **notes) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, writes)

    def derive(
        self,
        layer: str,
        name: str,
        lineage: Mapping[str, Any],
        build: Callable[[], DataFrame],
    ) -> DataFrame:
        """Read a derived table, rebuilding it first if it is missing or its lineage has changed."""
        if self.stale(layer, [name], lineage):
            return self.store(layer, name, build(), made_from=lineage)
        return self.read(layer, name)

    def stored_rows(self, layer: str, name: str) -> int:
        """Return the row count recorded when an overwritten table was read back."""
        return self.table(layer, name).latest().metrics["written_rows"]

    def verify(self, layer: str, expected_counts: Mapping[str, int]) -> None:
        """Raise unless each overwritten table matches its independently computed row count."""
        for name, expected in expected_counts.items():
            actual = self.stored_rows(layer, name)
            if actual != expected:
                raise RuntimeError(
                    f"{layer}.{name} holds {actual} rows instead of {expected}"
                )

    def publish(self, layer: str) -> list[str]:
        """Publish the layer's latest table versions as catalog views `<layer>_db.<table>`.

        The views stay pinned to those versions until the next call. Tables that span several
        folders after upserts or appends are skipped; access them with `read`.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}_db")
        views = []
        for name in self.table_names(layer):
            folder, *other_folders = self.table(layer, name).folders()
            if not other_folders:
                view = f"{layer}_db.{name}"
                source = folder.replace("`", "``")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{source}`"
                )
                views.append(view)
        return views

    def save_model(self, name: str, model: PipelineModel) -> str:
        """Save a new model version, keeping earlier versions, and return its location."""
        location = f"{self.root}/models/{name}/model-{uuid.uuid4().hex}"
        model.save(location)
        self._model_journal(name).append({"location": location})
        return location

    def model_location(self, name: str) -> str | None:
        """Return the location of the model's latest committed version, or None if there is none."""
        entry = self._model_journal(name).latest()
        return entry["location"] if entry else None

    def _model_journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/models/{name}/versions")
