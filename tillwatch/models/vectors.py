"""Pipeline stages that turn named feature columns into the vectors that MLlib expects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, posexplode, transform, when

from tillwatch.operators.moments import compute_group_moments
from tillwatch.schema import quoted

FEATURES_COL = "features"
SCALED_FEATURES_COL = "scaled_features"

# MLlib rejects missing values. This sentinel is lower than any real value, so a tree can still
# split off the rows with missing values.
MISSING_SENTINEL = -1e30


class FeatureVector(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Assembles the input columns, in order, into `FEATURES_COL`, replacing nulls with `MISSING_SENTINEL`.

    This stage is saved with the model, so scoring always uses the same feature order as training.
    """

    @classmethod
    def of(cls, feature_cols: Sequence[str]) -> FeatureVector:
        """Create the transformer for the given columns."""
        return cls()._set(inputCols=list(feature_cols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        values_sql = ", ".join(
            f"coalesce(double({quoted(name)}), {MISSING_SENTINEL}D)"
            for name in input_cols
        )
        vector = array_to_vector(expr(f"array({values_sql})"))
        numeric_attrs = [
            {"idx": index, "name": name} for index, name in enumerate(input_cols)
        ]
        metadata = {
            "ml_attr": {
                "num_attrs": len(input_cols),
                "attrs": {"numeric": numeric_attrs},
            }
        }
        return dataset.select("*", vector.alias(FEATURES_COL, metadata=metadata))


class Standardizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds `SCALED_FEATURES_COL` with the z-score of each feature. Missing values become 0."""

    centres = Param(
        Params._dummy(), "centres", "subtracted first", TypeConverters.toListFloat
    )
    factors = Param(
        Params._dummy(), "factors", "multiplied second", TypeConverters.toListFloat
    )

    @classmethod
    def of(cls, train_df: DataFrame) -> Standardizer:
        """Create the transformer from training data statistics. Constant features are scaled to 0."""
        exploded_df = train_df.select(posexplode(vector_to_array(col(FEATURES_COL))))
        moments = sorted(
            compute_group_moments(
                exploded_df, ["pos"], nullif("col", lit(MISSING_SENTINEL))
            ).collect()
        )
        return cls()._set(
            centres=[row.mean or 0.0 for row in moments],
            factors=[1 / row.std if row.std else 0.0 for row in moments],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means, scale_factors = (
            lit(self.getOrDefault(param)) for param in (self.centres, self.factors)
        )

        def standardize(value: Column, index: Column) -> Column:
            return when(value == MISSING_SENTINEL, 0.0).otherwise(
                (value - means[index]) * scale_factors[index]
            )

        scaled = transform(vector_to_array(col(FEATURES_COL)), standardize)
        return dataset.withColumn(SCALED_FEATURES_COL, array_to_vector(scaled))
