"""A persisted logistic regression classifier over hashed features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, map_from_arrays, size

from duewatch.storage.scratch import materialize, scratch_scope
from duewatch.storage.versions import VersionLog

_HASHED_FEATURES = 1 << 14
_MAX_ITERATIONS = 30
# L2 regularization strength relative to the summed loss, not the mean loss. It shrinks rare feature
# values toward the average, and its effect diminishes as a value gains training examples.
_REGULARIZATION = 2.0


class Classifier:
    """Predicts a string label from feature columns. Each fit commits a new version to `versions`.

    Feature hashing needs no vocabulary, so the model size is fixed and null or unseen feature
    values carry no weight.
    """

    def __init__(
        self, versions: VersionLog, features: Sequence[str], label: str
    ) -> None:
        self._versions = versions
        self._features = list(features)
        self._label = label

    def fit(self, df: DataFrame) -> None:
        """Fit and save a model. Empty input produces a model with no classes."""
        with scratch_scope():
            training_df = materialize(
                df.select(*self._features, self._label), "training"
            )
            num_rows = training_df.count()
            model = Pipeline(stages=self._stages(num_rows) if num_rows else []).fit(
                training_df
            )
        version = self._versions.begin("fit")
        model.save(version.path)
        self._versions.commit(version)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `chances`, a map from class to probability, and `likeliest`, the predicted class."""
        model = PipelineModel.load(self._versions.newest().path)
        if not model.stages:
            class_probabilities = create_map().cast("map<string,double>")
            predicted_class = lit(None).cast("string")
        else:
            classes = lit(list(model.stages[0].labels))
            probabilities = F.slice(
                vector_to_array(col("probability")), 1, size(classes)
            )
            class_probabilities = map_from_arrays(classes, probabilities)
            predicted_class = classes[col("prediction").cast("int")]
        return model.transform(df).select(
            *df.columns,
            class_probabilities.alias("chances"),
            predicted_class.alias("likeliest")
        )

    def _stages(self, num_rows: int) -> list:
        return [
            StringIndexer(
                inputCol=self._label, outputCol="label", stringOrderType="alphabetAsc"
            ),
            FeatureHasher(
                inputCols=self._features,
                outputCol="features",
                numFeatures=_HASHED_FEATURES,
            ),
            LogisticRegression(
                regParam=_REGULARIZATION / num_rows,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
                tol=1e-4,
            ),
        ]
