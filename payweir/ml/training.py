"""Orchestrate a training run, computing the models' shared inputs lazily and only once."""

from collections.abc import Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from payweir.ml import classifiers
from payweir.ml.dataset import ClassCounts
from payweir.ml.isolation import IsolationForest
from payweir.ml.oversampling import smote
from payweir.ml.scaling import QuartileScaler, QuartileScalerModel
from payweir.ml.settings import DEFAULT_SETTINGS, ModelSettings
from payweir.ml.store import ModelStore
from payweir.operators.features import MODEL_FEATURES
from payweir.operators.risk import DEFAULT_POLICY, RiskPolicy
from payweir.workspace import run_concurrently, run_stages

CLASSIFIERS = ("logistic", "forest", "boosting", "weighted_boosting")


def get_risk_model_names(policy: RiskPolicy = DEFAULT_POLICY) -> tuple[str, str]:
    """Return the names of the classifier and anomaly detector used for a policy's risk score."""
    return policy.classifier, "isolation"


class TrainingRun:
    """Oversamples, scales and fits models on the 'train' split of a materialized model matrix."""

    def __init__(
        self,
        matrix_df: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
        features: Sequence[str] = MODEL_FEATURES,
    ):
        self.matrix = matrix_df
        self.settings = settings
        self.features = features
        self.train = matrix_df.where("split_name = 'train'")
        self.test = matrix_df.where("split_name = 'test'")
        self._balancing, self._scaling = Lock(), Lock()

    @property
    def balanced(self) -> DataFrame:
        with self._balancing:
            return self._balanced

    @property
    def scaler(self) -> QuartileScalerModel:
        with self._scaling:
            return self._scaler

    @cached_property
    def _balanced(self) -> DataFrame:
        num_neighbours = self.settings.smote_neighbours
        seed = self.settings.seed
        return run_stages(
            self.train, [lambda df: smote(df, self.features, num_neighbours, seed)]
        )

    @cached_property
    def _scaler(self) -> QuartileScalerModel:
        return QuartileScaler(self.features).fit(self.balanced)

    def fit(self, name: str) -> PipelineModel:
        """Fit one of :data:`CLASSIFIERS`, the 'isolation' detector or the standalone 'scaler'.

        'plain_isolation' is the detector fitted without oversampling or scaling.
        """
        match name:
            case "logistic":
                return classifiers.fit_logistic(
                    self.balanced, self.scaler, self.settings
                )
            case "forest":
                return classifiers.fit_forest(
                    self.balanced, self.settings, self.features
                )
            case "boosting":
                return classifiers.fit_boosting(
                    self.balanced, self.settings, self.features
                )
            case "weighted_boosting":
                fraud_weight = ClassCounts.of(self.train).positive_weight
                return classifiers.fit_weighted_boosting(
                    self.balanced, fraud_weight, self.settings, self.features
                )
            case "isolation":
                scaled_df = self.scaler.transform(self.balanced)
                forest = self._isolation_forest("txn_id", "copy_no").fit(scaled_df)
                return PipelineModel([self.scaler, forest])
            case "plain_isolation":
                return PipelineModel([self._isolation_forest("txn_id").fit(self.train)])
            case "scaler":
                return PipelineModel([self.scaler])
        raise ValueError(f"Unknown model: {name}")

    def _isolation_forest(self, *id_columns: str) -> IsolationForest:
        """Build the unfitted anomaly detector. Labels are used only to set ``contamination``."""
        return IsolationForest(
            inputCols=list(self.features),
            idCols=list(id_columns),
            numTrees=self.settings.isolation_trees,
            sampleRows=self.settings.isolation_sample_rows,
            contamination=ClassCounts.of(self.matrix).contamination,
            seed=self.settings.seed,
        )

    def fit_and_save(
        self, names: Sequence[str], store: ModelStore
    ) -> dict[str, PipelineModel]:
        """Fit models concurrently, save them as one bundle, and return the reloaded models.

        Boosting runs a long series of small jobs, leaving spare capacity for the scaler and the
        other models, so each model waits only for its own inputs. Scoring with the reloaded models
        ensures that reported results match the saved models.
        """

        def fit_and_reload(name: str) -> PipelineModel:
            store.save(name, self.fit(name))
            return store.load(name, self.features)

        steps = {name: partial(fit_and_reload, name) for name in names}
        with store.bundle():
            return run_concurrently(self.matrix.sparkSession, steps)
