"""L2-regularized linear models over numeric and hashed categorical features.

Feature hashing needs no vocabulary, so it handles unseen codes and keeps the model size fixed.
The penalty is a fixed prior that does not scale with the data: rare codes are shrunk toward the
average and gain weight as they are observed more often.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.warehouse import Draft, Snapshot

ESTIMATE = "estimate"
MODELS = "models"

_HASH_BUCKETS = 2**14
_PRIOR_PRECISION = 5.0
_SOLVER = {"maxIter": 40, "tol": 1e-5, "standardization": False}


@dataclass(frozen=True)
class LinearModel:
    """A named model: logistic regression if ``is_binary``, otherwise linear regression."""

    name: str
    is_binary: bool
    numbers: Mapping[str, Column]
    categories: Sequence[str]

    def fit(self, draft: Draft, training_df: DataFrame, label: Column) -> int:
        """Fit on ``training_df``, save the model with the draft, and return the row count."""
        examples = training_df.select(
            *self._inputs(), label.cast("double").alias("label")
        )
        row_count = examples.count()
        path = None
        if row_count:
            estimator_cls = LogisticRegression if self.is_binary else LinearRegression
            hasher = FeatureHasher(
                inputCols=examples.columns[:-1],
                outputCol="features",
                numFeatures=_HASH_BUCKETS,
            )
            stages = [
                hasher,
                estimator_cls(regParam=_PRIOR_PRECISION / row_count, **_SOLVER),
            ]
            path = f"_models/{self.name}/{uuid4().hex}"
            Pipeline(stages=stages).fit(examples).save(f"{draft.warehouse.root}/{path}")
        draft.properties.setdefault(MODELS, {})[self.name] = path
        return row_count

    def score(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Add the saved model's ``estimate``; with no training rows, 0.5 if binary, else 0."""
        path = snapshot.properties[MODELS][self.name]
        if path is None:
            return df.withColumn(ESTIMATE, F.lit(0.5 if self.is_binary else 0.0))
        model = PipelineModel.load(f"{snapshot.warehouse.root}/{path}")
        estimate = (
            vector_to_array("probability")[1] if self.is_binary else F.col("prediction")
        )
        scored = model.transform(df.select("*", *self._inputs()))
        return scored.select(*df.columns, estimate.alias(ESTIMATE))

    def _inputs(self) -> list[Column]:
        """Build the feature columns, flagging missing numerics because the hasher skips nulls."""
        features = [
            F.col(name).cast("string").alias(f"is_{name}") for name in self.categories
        ]
        for name, value in self.numbers.items():
            features.append(value.cast("double").alias(f"x_{name}"))
            features.append(F.when(F.isnull(value), "missing").alias(f"no_{name}"))
        return features
