"""Classify articles by entity type using their text and links."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.text import tokenize
from linkcorpus.learning.holdout import IS_HELD_OUT
from linkcorpus.runtime.scratch import ScratchTable

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 17
_SMOOTHING = 0.1

# Add an empty term to every article so that those without text or links still have a feature.
_TERMS = f"""
    concat(array(''), {tokenize("lower(coalesce(text, ''))")},
           array_compact(coalesce(links.target, array()))) AS _terms"""


def train_type_model(labelled: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit and save a naive Bayes model on articles with ``text, links, entity_type``.

    Returns ``None`` if the input is empty. Use ``PipelineModel.load`` to reload the model for
    :func:`predict_types`. Features are computed once and materialized, so the number of training
    tasks scales with their size in bytes.
    """
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", binary=True, numFeatures=_NUM_FEATURES
    )
    features = hashing_tf.transform(labelled.selectExpr("entity_type", _TERMS)).drop(
        "_terms"
    )
    with ScratchTable("type-features") as table:
        examples = table.save(features, count=F.count("*"))
        if table.metrics["count"] == 0:
            return None
        indexer = StringIndexer(
            inputCol="entity_type", outputCol="_label", stringOrderType="alphabetAsc"
        ).fit(examples)
        naive_bayes = NaiveBayes(
            featuresCol="_features", labelCol="_label", smoothing=_SMOOTHING
        )
        classifier = naive_bayes.fit(indexer.transform(examples))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    model = PipelineModel([hashing_tf, classifier, decoder])
    model.write().overwrite().save(model_path)
    return model


def predict_types(articles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_type`` to articles with ``text`` and ``links``, without a shuffle."""
    predictions = model.transform(articles.selectExpr("*", _TERMS))
    return predictions.select(*articles.columns, "predicted_type")


def classify_articles(
    articles: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, then return each article's prediction and its label, if any.

    If there are no training labels, no model is trained and the predictions are null.
    """
    training = articles.join(labels.filter(f"NOT {IS_HELD_OUT}"), "article_id")
    model = train_type_model(training, model_path)
    if model is None:
        predictions = articles.selectExpr(
            "article_id", "string(NULL) AS predicted_type"
        )
    else:
        predictions = predict_types(articles, model)
    return predictions.join(labels, "article_id", "left").selectExpr(
        "article_id", "entity_type", f"{IS_HELD_OUT} AS held_out", "predicted_type"
    )
