"""End-to-end entity linking: find names in plain text, select those to link and resolve targets.

A *name* is an anchor from a training article, or the title or a redirect of any article. The name
dictionary grows with the wiki, so it is matched to the texts with a join. A classifier scores each
occurrence from how often editors link the name and how it occurs within its article. Ambiguous
names are resolved to a page using their context words.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.functions.sql import let, literal, scan_left
from linkcorpus.functions.text import excerpt, split_text_blocks, tokenize
from linkcorpus.functions.titles import page_title, page_url
from linkcorpus.learning.disambiguation import Disambiguator, store_passages
from linkcorpus.learning.holdout import IS_HELD_OUT
from linkcorpus.learning.logistic import save_classifier, with_score
from linkcorpus.operators.mentions import mentions
from linkcorpus.operators.phrases import find_phrase_occurrences
from linkcorpus.runtime.scratch import materialize, write_and_read
from linkcorpus.runtime.session import settings
from linkcorpus.runtime.skew import lookup_join, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX

_BEFORE_FIRST_TOKEN = r"\A[^\p{L}\p{N}]*+"
_TOKEN_AND_GAP = r"[\p{L}\p{N}]++[^\p{L}\p{N}]*+"
_QUALIFIER = r"_\([^()]*+\)\z|,_.*+"

_COUNTS = {"linked_count": "count_if(is_linked)", "free_count": "count_if(is_free)"}

# Avoids reshuffling rows already partitioned by article when joining on article and span.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_FEATURES = (
    "ln((linked_count + 0.5) / (greatest(free_count - linked_count, 0) + 0.5))",
    "log1p(linked_count)",
    "double(linked_count = 0)",
    "double(is_title)",
    "ln(token_count)",
    "double(is_free)",
    "double(repeat_no = 1)",
    "double(start = 0)",
    "double(is_own)",
)


def _build_phrase_dictionary(
    examples: DataFrame, titles: DataFrame, redirects: DataFrame, prefix: str
) -> DataFrame:
    """Map each ``phrase`` to its highest-weighted surface form (``anchor``) and ``entity``."""
    pages = titles.selectExpr(
        f"{page_url('title', prefix)} AS entity", "title"
    ).distinct()
    redirect_titles = redirects.selectExpr(
        "destination AS entity", page_title("source", prefix)
    )
    unqualified_titles = pages.withColumn(
        "title", F.regexp_replace("title", _QUALIFIER, "")
    )
    # A single link outweighs a title, which outweighs a redirect or a title without its qualifier.
    title_anchors = (
        pages.selectExpr("*", "4 AS weight")
        .union(
            skew_join(redirect_titles, pages.select("entity"), "entity").selectExpr(
                "*", "2"
            )
        )
        .union(unqualified_titles.selectExpr("*", "1"))
        .selectExpr("replace(title, '_', ' ') AS anchor", "entity", "weight")
    )
    return (
        title_anchors.union(examples.selectExpr("anchor", "entity", "8"))
        .groupBy("anchor", "entity")
        .agg(F.expr("sum(weight) AS weight"), F.expr("any(weight < 8) AS is_title"))
        .groupBy(F.expr(f"concat_ws(' ', {tokenize('anchor')}) AS phrase"))
        .agg(
            F.expr("max((weight, anchor, entity)) AS best"),
            F.expr("any(is_title) AS is_title"),
        )
        .filter("phrase != ''")
        .select("phrase", "best.anchor", "best.entity", "is_title")
    )


def _find_occurrences(articles: DataFrame, names: DataFrame, prefix: str) -> DataFrame:
    """Find the span of each name occurrence. It is *free* unless nested inside a longer one."""

    def first_token_offset(text: str) -> str:
        return f"length(regexp_extract({text}, {literal(_BEFORE_FIRST_TOKEN)}, 0))"

    token_starts = let(
        {"pieces": f"regexp_extract_all(text, {literal(_TOKEN_AND_GAP)}, 0)"},
        scan_left(
            "pieces",
            first_token_offset("text"),
            lambda offset, segment: f"{offset} + length({segment})",
        ),
    )
    start = f"starts[use.place] - {first_token_offset('use.anchor')}"
    span = let(
        {"start": start, "stop": "start + length(use.anchor)"},
        f"""IF(start >= 0 AND {excerpt('blocks', 'start', 'stop')} = use.anchor,
               named_struct('start', start, 'stop', stop, 'use', use), NULL)""",
    )
    spans = let(
        {"starts": token_starts, "blocks": split_text_blocks("text")},
        f"transform(uses, use -> {span})",
    )
    window_spec = "PARTITION BY article_id ORDER BY start, stop DESC"
    max_previous_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        find_phrase_occurrences(articles, names.select("phrase", "anchor", "entity"))
        .groupBy("article_id")
        .agg(F.expr("collect_list((place, token_count, anchor, entity)) AS uses"))
        .join(articles.select("article_id", "title", "text"), "article_id")
        .selectExpr("article_id", "title", f"inline_outer({spans})")
        .filter("start IS NOT NULL")
        .selectExpr(
            *("article_id", "start", "stop", "use.anchor", "use.token_count"),
            f"use.entity = {page_url('title', prefix)} AS is_own",
            f"row_number() OVER ({window_spec}) AS pos",
            f"nvl({max_previous_stop}, 0) < stop AS is_free",
            "row_number() OVER (PARTITION BY article_id, use.entity ORDER BY start, stop DESC)"
            " AS repeat_no",
        )
    )


def _labelled(occurrences: DataFrame, examples: DataFrame) -> DataFrame:
    """Materialize the occurrences with an ``is_linked`` label and per-article counts by name."""
    join_keys = ["article_id", "start", "stop"]
    linked_spans = (
        examples.selectExpr(*join_keys, "true AS is_linked")
        .repartition("article_id")
        .distinct()
    )
    per_article_counts = [
        f"{sql} OVER (PARTITION BY article_id, anchor) AS own_{name}"
        for name, sql in _COUNTS.items()
    ]
    occurrences = (
        occurrences.join(linked_spans, join_keys, "left")
        .fillna(False, "is_linked")
        .selectExpr("*", *per_article_counts)
    )
    with settings(occurrences.sparkSession, _CO_PARTITION_CONF):
        return materialize(occurrences, "labelled-uses")


@dataclass(frozen=True)
class Wikifier:
    """A trained entity linker: ``names`` with their counts, a classifier and a disambiguator."""

    names: DataFrame
    classifier: LogisticRegressionModel
    disambiguator: Disambiguator
    prefix: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, prefix: str = DEFAULT_PREFIX
    ) -> "Wikifier":
        """Load a model saved by :func:`wikify_articles`."""
        names = spark.read.parquet(f"{path}/names")
        disambiguator = Disambiguator.load(spark, path)
        return cls(
            names,
            LogisticRegressionModel.load(f"{path}/classifier"),
            disambiguator,
            prefix,
        )

    def link(self, articles: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Add non-null predicted ``links`` to ``articles`` (``article_id, title, text``)."""
        occurrences = materialize(
            _find_occurrences(articles, self.names, self.prefix), "name-uses"
        )
        return self.link_uses(
            articles, occurrences, store_passages(articles), min_score
        )

    def link_uses(
        self,
        articles: DataFrame,
        occurrences: DataFrame,
        passages: DataFrame,
        min_score: float = 0.4,
    ) -> DataFrame:
        """Predict links as in :meth:`link`, from precomputed occurrences and passages.

        When links overlap, the first is kept.
        """
        preceding_rows = "ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        selected_spans = materialize(
            with_score(
                lookup_join(occurrences, self.names, "anchor"),
                self.classifier,
                _FEATURES,
            )
            .filter(f"score >= {min_score}")
            .selectExpr(
                "*",
                f"max(stop) OVER (PARTITION BY article_id {preceding_rows}) AS taken",
            )
            .filter("start >= nvl(taken, 0)")
            .select("article_id", "pos", "start", "stop", "anchor", "entity"),
            "chosen-uses",
        )
        join_keys = ["article_id", "pos"]
        predictions = self.disambiguator.predict(selected_spans, passages).select(
            *join_keys, "predicted_entity"
        )
        link_struct = "(nvl(predicted_entity, entity) AS target, start, stop)"
        links = (
            selected_spans.join(predictions, join_keys, "left")
            .groupBy("article_id")
            .agg(
                F.expr(
                    f"sort_array(collect_list((pos, {link_struct} AS link))).link AS links"
                )
            )
        )
        linked_articles = articles.drop("links").join(links, "article_id", "left")
        return linked_articles.withColumn("links", F.expr("nvl(links, array())"))


def _train(occurrences: DataFrame, names: DataFrame, path: str) -> None:
    """Save the names with their counts, and a classifier fitted on the training occurrences."""
    totals = occurrences.groupBy("anchor").agg(
        *(F.expr(sql).alias(name) for name, sql in _COUNTS.items())
    )
    names = write_and_read(
        names.join(totals, "anchor", "left").fillna(0), f"{path}/names"
    )
    # Exclude each example's own article from the counts, as for unseen text, to avoid leakage.
    leave_one_out_counts = {name: F.expr(f"{name} - own_{name}") for name in _COUNTS}
    candidates = lookup_join(occurrences, names, "anchor").withColumns(
        leave_one_out_counts
    )
    examples = candidates.filter("linked_count > 0 OR is_title")
    save_classifier(examples, _FEATURES, "is_linked", f"{path}/classifier")


def wikify_articles(
    articles: DataFrame,
    redirects: DataFrame,
    model_path: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Train and save a :class:`Wikifier`, then predict all articles' links from their text."""
    is_training = f"NOT {IS_HELD_OUT}"
    examples = materialize(
        mentions(articles.filter(is_training), redirects, prefix), "mentions"
    )
    names = materialize(
        _build_phrase_dictionary(examples, articles, redirects, prefix), "names"
    )
    occurrences = _labelled(_find_occurrences(articles, names, prefix), examples)
    passages = store_passages(articles)
    _train(occurrences.filter(is_training), names, model_path)
    Disambiguator.train(examples, passages, model_path, prefix)
    model = Wikifier.load(articles.sparkSession, model_path, prefix)
    linked_articles = model.link_uses(
        articles.select("article_id", "title"), occurrences, passages
    )
    return linked_articles.selectExpr(
        "article_id", "title", f"{IS_HELD_OUT} AS held_out", "links"
    )
