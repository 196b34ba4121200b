"""A ``pyspark.ml`` estimator and model that wrap the five tree learners for use in a Pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from sigsift.operators.scoring import score_with_model
from sigsift.operators.transforms import declare_param
from sigsift.schema import FEATURES
from sigsift.sources.models import load_model, save_model
from sigsift.trees.fitting import fit_model
from sigsift.trees.model import TreeModel
from sigsift.trees.params import TreeParams


class TreeClassifier(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fit a learner on events with ``event_id`` and ``is_signal``. Events with missing feature values are kept.

    ``inputCols`` defaults to the standard features present in the input, so this stage can follow feature pruning.
    """

    learner = declare_param("learner", "name of the learner")
    settings = declare_param(
        "settings", "parameters that differ from the learner's defaults"
    )
    rawScores = declare_param(
        "rawScores", "score a booster in log-odds instead of probabilities"
    )

    def __init__(
        self,
        learner: str = "boosted_depthwise",
        settings: Mapping | None = None,
        inputCols: Sequence[str] = (),
        rawScores: bool = False,
    ):
        super().__init__()
        self._set(
            learner=learner,
            settings=dict(settings or {}),
            inputCols=list(inputCols),
            rawScores=rawScores,
        )

    def _fit(self, dataset: DataFrame) -> "TreeClassifierModel":
        params = TreeParams.for_learner(
            self.getOrDefault(self.learner), self.getOrDefault(self.settings)
        )
        features = self.getInputCols() or [
            name for name in FEATURES if name in dataset.columns
        ]
        return TreeClassifierModel(
            fit_model(dataset, params, features), self.getOrDefault(self.rawScores)
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.trees, path, "trees")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "TreeClassifierModel":
        stage = super().load(path)
        stage.trees = load_model(self.sparkSession, path, "trees")
        return stage


class TreeClassifierModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``score`` and ``prediction`` columns. ``trees`` exposes the underlying ``TreeModel`` for other operators."""

    rawScores = declare_param(
        "rawScores", "score a booster in log-odds instead of probabilities"
    )

    def __init__(self, trees: TreeModel | None = None, rawScores: bool = False):
        super().__init__()
        self.trees = trees
        self._set(rawScores=rawScores)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_with_model(dataset, self.trees, self.getOrDefault(self.rawScores))

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)
