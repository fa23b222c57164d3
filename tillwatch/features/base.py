"""Base class for fitted feature models, which are `pyspark.ml` pipeline stages."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tillwatch.operators.fitted import FittedStatistics


class FeatureModel(Model, MLReadable, MLWritable):
    """Adds a model's features to transactions using statistics fitted on the training data.

    A row's features depend only on that row and the fitted statistics.
    """

    def __init__(self, fitted: FittedStatistics):
        super().__init__()
        self.fitted = fitted

    def transform_training(self, dataset: DataFrame) -> DataFrame:
        """Transform the same data that the statistics were fitted on."""
        return self.transform(dataset)

    def write(self) -> MLWriter:
        """Return the writer used by `save`."""
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by `load`."""
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: FeatureModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.fitted.save(self.sparkSession, f"{path}/statistics")


class _Reader(MLReader):
    def __init__(self, kind: type[FeatureModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FeatureModel:
        return self.kind(FittedStatistics.load(self.sparkSession, f"{path}/statistics"))
