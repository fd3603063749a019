"""Logistic regression with features defined as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.runtime.scratch import materialize_if_large


def save_classifier(
    df: DataFrame, features: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a classifier for the boolean ``label_col`` on all rows and overwrite ``path`` with it."""
    examples = df.selectExpr(
        f"array({', '.join(features)}) features", f"double({label_col}) label"
    )
    # One all-zero example per class acts as a weak prior and allows fitting on a tiny corpus.
    prior_examples = df.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(features)})", "double(id)"
    )
    examples = materialize_if_large(examples, "examples").union(prior_examples)
    # Training stops when the loss converges, well before maxIter is reached.
    classifier = LogisticRegression(maxIter=10_000, tol=1e-5, regParam=0.001).fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    classifier.write().overwrite().save(path)


def with_score(
    df: DataFrame, classifier: LogisticRegressionModel, features: Sequence[str]
) -> DataFrame:
    """Add a ``score`` column with the positive-class probability, rounded to six decimals."""
    df = df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(features)})"))
    )
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return classifier.transform(df).withColumn("score", score)
