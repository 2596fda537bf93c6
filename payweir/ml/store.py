"""Save and load models by name or version."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweir.ml.scoring import get_feature_columns
from payweir.operators.features import MODEL_FEATURES
from payweir.sources.batch_tables import AppendTable
from payweir.workspace import (
    write_text_atomically,
    glob_paths,
    resolve_output_dir,
    read_text,
)


class ModelStore:
    """A directory of pipelines in MLlib's native format, each saved with its feature order.

    The store is append-only. Models are written to a new directory and committed by a numbered
    manifest. Each instance is pinned to the manifest it loaded, so it never mixes models from two
    training runs, even during a concurrent write. Older generations must be removed manually.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        _, self._places = self._latest_manifest()
        self._open_bundle: str | None = None
        self._staged: dict[str, str] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._staged or name in self._places

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None) -> "ModelStore":
        """Open the model store in a job's output directory."""
        return cls(spark, f"{resolve_output_dir(spark, output_dir)}/models")

    @contextmanager
    def bundle(self) -> Iterator[None]:
        """Atomically commit everything saved in the block, or nothing if the block fails.

        Models that are not replaced remain in the store. Nested blocks join the outer transaction.
        """
        if self._open_bundle:
            yield
            return
        self._open_bundle = f"bundle-{uuid.uuid4().hex}"
        try:
            yield
            generation, model_paths = self._latest_manifest()
            manifest_path = f"{self.folder}/manifest-{generation + 1}.json"
            write_text_atomically(
                self.spark,
                manifest_path,
                json.dumps(model_paths | self._staged, indent=2),
            )
            self._places = model_paths | self._staged
        finally:
            self._open_bundle, self._staged = None, {}

    def new_path(self, name: str) -> str:
        """Stage a model or related table in the open :meth:`bundle` and return its output path."""
        if not self._open_bundle:
            raise RuntimeError("Open a bundle first.")
        self._staged[name] = f"{self._open_bundle}/{name}"
        return self.path(name)

    def path(self, name: str) -> str:
        if name not in self:
            raise FileNotFoundError(
                f"No model called {name} is saved in {self.folder}."
            )
        return f"{self.folder}/{self._staged.get(name) or self._places[name]}"

    def save(self, name: str, model: PipelineModel) -> None:
        with self.bundle():
            model.save(self.new_path(name))

    def load(
        self, name: str, features: Sequence[str] = MODEL_FEATURES
    ) -> PipelineModel:
        """Load a model, raising an error if it is missing or was fitted on different features."""
        path = self.path(name)
        model = PipelineModel.load(path)
        if get_feature_columns(model) != list(features):
            raise ValueError(
                f"The model at {path} was fitted on {get_feature_columns(model)}."
            )
        return model

    def tree_nodes(self, name: str) -> DataFrame:
        """Return a saved tree ensemble's nodes in MLlib's schema: ``treeID`` and ``nodeData``."""
        path = self.path(name)
        if glob_paths(self.spark, f"{path}/stages/*/trees"):
            return PipelineModel.load(path).stages[-1].nodes()
        return self.spark.read.parquet(f"{path}/stages/*/data")

    def _latest_manifest(self) -> tuple[int, dict[str, str]]:
        """Return the latest generation number and its mapping of model names to relative paths."""
        paths = glob_paths(self.spark, f"{self.folder}/manifest-*.json")
        paths_by_generation = {
            int(path.removesuffix(".json").rpartition("-")[2]): path for path in paths
        }
        if not paths_by_generation:
            return 0, {}
        return max(paths_by_generation), json.loads(
            read_text(self.spark, paths_by_generation[max(paths_by_generation)])
        )


class VersionedModelStore:
    """Stores successive versions of one model, each with its metrics.

    Metrics are written last and commit the version, so an interrupted retraining leaves the
    previous version as the latest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._open_store = partial(ModelStore, spark, folder)
        self._metrics = AppendTable(spark, f"{folder}/metrics")

    def __len__(self) -> int:
        return self._metrics.next_batch()

    def add(self, model: PipelineModel, metrics_df: DataFrame) -> int:
        version = len(self)
        self._open_store().save(f"version-{version}", model)
        self._metrics.append(version, metrics_df.withColumn("version", F.lit(version)))
        return version

    def latest(self) -> PipelineModel:
        return self.load(len(self) - 1)

    def load(self, version: int) -> PipelineModel:
        return self._open_store().load(f"version-{version}")

    def metrics(self) -> DataFrame:
        return self._metrics.read()
