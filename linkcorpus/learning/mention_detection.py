"""Mention detection: predict which dictionary phrases in a text an editor would link."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.functions.text import tokenize
from linkcorpus.learning.holdout import IS_HELD_OUT
from linkcorpus.learning.logistic import save_classifier, with_score
from linkcorpus.operators.phrases import linked_phrases, find_phrase_occurrences
from linkcorpus.runtime.scratch import materialize, write_and_read
from linkcorpus.runtime.skew import skew_join
from linkcorpus.schemas import DEFAULT_PREFIX

_FEATURES = (
    "ln((linked_count + 0.5) / (seen_count - linked_count + 0.5))",
    "ln(linked_count)",
    "ln(token_count)",
    "ln(occurrence_count)",
    "log1p(free_count)",
    "double(free_count > 0)",
    "double(first_place = 0)",
    "double(in_title)",
)


def compute_phrase_stats(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute occurrence statistics, with one row per article and dictionary phrase in its text.

    An occurrence is *free* unless it is nested inside an occurrence of a longer phrase.
    """
    max_previous_stop = """
        max(place + token_count) OVER (PARTITION BY article_id ORDER BY place, token_count DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    titles = articles.selectExpr(
        "article_id", f"concat_ws(' ', {tokenize('title')}) AS title"
    )
    return (
        find_phrase_occurrences(articles, dictionary.select("phrase"))
        .selectExpr(
            "*", f"coalesce({max_previous_stop}, 0) < place + token_count AS is_free"
        )
        .groupBy("article_id", "phrase", "token_count")
        .agg(
            F.expr("count(*) AS occurrence_count"),
            F.expr("count_if(is_free) AS free_count"),
            F.expr("min(place) AS first_place"),
        )
        .join(titles, "article_id")
        .withColumn(
            "in_title", F.expr("contains(' ' || title || ' ', ' ' || phrase || ' ')")
        )
        .drop("title")
    )


@dataclass(frozen=True)
class MentionDetector:
    """A trained mention detection model: link counts for each ``phrase`` and a classifier."""

    phrases: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MentionDetector":
        """Load a model saved by :func:`detect_mentions`."""
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(spark.read.parquet(f"{path}/phrases"), classifier)

    def predict(self, articles: DataFrame) -> DataFrame:
        """Score each known phrase in ``articles`` (``article_id, title, text``) from 0 to 1."""
        scored = self.score(compute_phrase_stats(articles, self.phrases))
        return scored.select("article_id", "phrase", "score")

    def score(self, phrase_stats: DataFrame) -> DataFrame:
        """Add a ``score`` column to the output of :func:`compute_phrase_stats`."""
        return with_score(
            skew_join(phrase_stats, self.phrases, "phrase"), self.classifier, _FEATURES
        )


def _train(phrase_stats: DataFrame, linked_df: DataFrame, path: str) -> None:
    """Fit a model on the training articles' phrase statistics and linked phrases, and save it."""
    phrases = write_and_read(
        linked_df.selectExpr("phrase", "true AS is_linked")
        .union(phrase_stats.filter("NOT is_linked").select("phrase", "is_linked"))
        .groupBy("phrase")
        .agg(
            F.expr("count_if(is_linked) AS linked_count"),
            F.expr("count(*) AS seen_count"),
        ),
        f"{path}/phrases",
    )
    # Exclude each example's own article from the counts, as for unseen text, to avoid leakage.
    examples = (
        skew_join(phrase_stats, phrases, "phrase")
        .withColumn("linked_count", F.expr("linked_count - int(is_linked)"))
        .withColumn("seen_count", F.expr("seen_count - 1"))
        .filter("linked_count > 0")
    )
    save_classifier(examples, _FEATURES, "is_linked", f"{path}/classifier")


def detect_mentions(
    articles: DataFrame, model_path: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Train and save a model, then return the score and true label per article and known phrase."""
    linked_df = materialize(linked_phrases(articles, prefix), "linked-phrases")
    is_training = f"NOT {IS_HELD_OUT}"
    phrase_stats = materialize(
        compute_phrase_stats(
            articles, linked_df.filter(is_training).select("phrase").distinct()
        )
        .join(
            linked_df.selectExpr("*", "true AS is_linked"),
            ["article_id", "phrase"],
            "left",
        )
        .fillna(False, "is_linked"),
        "sightings",
    )
    _train(phrase_stats.filter(is_training), linked_df.filter(is_training), model_path)
    model = MentionDetector.load(articles.sparkSession, model_path)
    return model.score(phrase_stats).selectExpr(
        "article_id", "phrase", f"{IS_HELD_OUT} AS held_out", "is_linked", "score"
    )
