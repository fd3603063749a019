"""Disambiguate anchors by predicting their target page from the context words.

The model is naive Bayes over the words of the surrounding passage, smoothed towards the corpus
background distribution. With this smoothing a word only contributes to senses it co-occurred
with, so the model is sparse, and prediction never joins a mention to all of its candidate senses.

The words of a passage, and the word weights of a sense, are shuffled as a single row. They are
only exploded in the task that aggregates them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from linkcorpus.functions.text import excerpt, split_text_blocks, tokenize
from linkcorpus.functions.titles import page_url
from linkcorpus.learning.holdout import IS_HELD_OUT
from linkcorpus.learning.kernels import best_senses
from linkcorpus.operators.mentions import mentions
from linkcorpus.runtime.scratch import materialize, materialize_if_large, write_and_read
from linkcorpus.runtime.sizes import estimate_task_count
from linkcorpus.runtime.skew import HotKeys, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX

_PASSAGE_LENGTH = 1000
_PASSAGE_MARGIN = 250

# Weight of a sense's own word frequencies relative to the background distribution.
_SENSE_ODDS = 0.3

# Performance tuning only; these do not affect the model or its predictions.
_ROWS_PER_TASK = 8000
_MAX_BROADCAST_WORDS = 250_000
_NUM_STOP_WORDS = 300


def store_passages(articles: DataFrame) -> DataFrame:
    """Split texts into overlapping passages and materialize their distinct lower-case ``words``.

    Training and prediction both read this table, so a corpus is tokenised once.
    """
    passage = excerpt(
        "blocks",
        f"greatest(passage * {_PASSAGE_LENGTH} - {_PASSAGE_MARGIN}, 0)",
        f"(passage + 1) * {_PASSAGE_LENGTH} + {_PASSAGE_MARGIN}",
    )
    passage_numbers = f"sequence(0, int(length(text) div {_PASSAGE_LENGTH})) AS numbers"
    words = f"array_distinct({tokenize(f'lower({passage})')}) AS words"
    return materialize(
        articles.selectExpr(
            "article_id",
            "title",
            f"{split_text_blocks('text')} AS blocks",
            passage_numbers,
        )
        .selectExpr(
            "article_id", "title", "blocks", "explode_outer(numbers) AS passage"
        )
        .selectExpr("article_id", "title", "passage", words),
        "passages",
    ).filter("passage IS NOT NULL")


def _explode_passage_words(passages: DataFrame) -> DataFrame:
    """Explode passages to one row per word. The ``portion`` values of a passage sum to 1."""
    portion = "try_divide(1, size(words)) AS portion"
    return passages.selectExpr(
        "article_id", "passage", portion, "explode(words) AS word"
    )


def _compute_word_stats(passages: DataFrame, max_word_share: float) -> DataFrame:
    """Compute each word's passage count (``passages``) and background frequency (``usual``).

    ``usual`` is null for words that occur in only one passage or in more than ``max_word_share``
    of all passages.
    """
    passage_count = passages.count()
    is_informative = F.col("passages").between(2, max_word_share * passage_count)
    background_freq = F.when(is_informative, F.col("portions") / passage_count)
    return (
        _explode_passage_words(passages)
        .groupBy("word")
        .agg(F.expr("count(*) AS passages"), F.expr("sum(portion) AS portions"))
        .select("word", "passages", background_freq.alias("usual"))
    )


def _assign_passages(spans: DataFrame) -> DataFrame:
    return spans.withColumn(
        "passage", F.expr(f"int(start div {_PASSAGE_LENGTH})")
    ).drop("start")


def _pack_passages(passages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the non-empty passages with their ``word_count`` and space-separated ``words``.

    The most frequent out-of-vocabulary words are dropped as stop words, since they never get a
    weight.
    """
    oov_counts = (
        _explode_passage_words(passages)
        .groupBy("word")
        .count()
        .join(vocabulary, "word", "left_anti")
    )
    stop_words = " ".join(
        row.word for row in oov_counts.orderBy(F.desc("count")).take(_NUM_STOP_WORDS)
    )
    words = F.concat_ws(" ", F.array_except("words", F.split(F.lit(stop_words), " ")))
    return passages.filter("size(words) > 0").select(
        "article_id",
        "passage",
        F.size("words").alias("word_count"),
        words.alias("words"),
    )


def _join_passage_words(df: DataFrame, packed_passages: DataFrame) -> DataFrame:
    """Join each row to the words of its passage."""
    # The planner badly underestimates the size of the stored words and would broadcast them.
    return packed_passages.join(
        df.hint("shuffle_hash"), ["article_id", "passage"]
    ).drop("passage")


def _collect_sense_weights(word_weights: DataFrame) -> DataFrame:
    """Aggregate ``word, weight`` rows into ``words`` and ``weights`` arrays for each sense."""
    return (
        word_weights.groupBy("anchor", "entity", "prior")
        .agg(F.expr("collect_list((word, weight)) AS clues"))
        .selectExpr(
            "anchor",
            "entity",
            "prior",
            "clues.word AS words",
            "clues.weight AS weights",
        )
    )


def _compute_context_weights(
    contexts: DataFrame,
    packed_passages: DataFrame,
    word_stats: DataFrame,
    min_weight: float,
) -> DataFrame:
    """Compute the weights of each sense's context words.

    Most senses have all their contexts in one partition, where frequent words are looked up with
    a broadcast join. Only the sums for rare words, and for senses salted into several ``pieces``,
    are shuffled.
    """
    frequent_words = word_stats.orderBy(F.desc("passages"), "word").limit(
        _MAX_BROADCAST_WORDS
    )
    frequent_words = materialize(
        frequent_words.selectExpr("word", "usual"), "frequent-words"
    )
    contexts = materialize(contexts, "contexts")
    num_tasks = estimate_task_count(
        contexts.sparkSession, contexts.count(), _ROWS_PER_TASK
    )
    sense_cols = ("anchor", "entity", "sense_uses")

    def explode_context_words(df: DataFrame, *salt_cols: Column) -> DataFrame:
        return (
            _join_passage_words(df, packed_passages)
            .repartition(num_tasks, "anchor", "entity", *salt_cols)
            .selectExpr(*sense_cols, "share * (1 / word_count) AS portion", "words")
            .selectExpr(
                *sense_cols, "portion", "explode_outer(split(words, ' ')) AS word"
            )
        )

    def compute_weights(word_sums: DataFrame) -> DataFrame:
        weight = f"float(log1p({_SENSE_ODDS} * portions / (sense_uses + 1) / usual)) AS weight"
        word_weights = word_sums.selectExpr(
            "anchor", "entity", "ln(sense_uses) AS prior", "word", weight
        )
        return _collect_sense_weights(word_weights.filter(f"weight >= {min_weight}"))

    unsalted = explode_context_words(contexts.filter("pieces = 1"))
    salted = explode_context_words(
        contexts.filter("pieces > 1"), F.expr("pmod(xxhash64(article_id), pieces)")
    )
    portion_sum = F.expr("sum(portion) AS portions")
    broadcast_matches = unsalted.join(
        F.broadcast(frequent_words.filter("usual IS NOT NULL")), "word"
    )
    # This join has no hot keys: a word is either rare or has one row for each of a few senses.
    remaining_sums = (
        unsalted.join(F.broadcast(frequent_words), "word", "left_anti")
        .unionByName(salted)
        .groupBy(*sense_cols, "word")
        .agg(portion_sum)
        .join(word_stats.filter("usual IS NOT NULL"), "word")
    )
    return compute_weights(
        broadcast_matches.groupBy(*sense_cols, "word", "usual").agg(portion_sum)
    ).union(compute_weights(remaining_sums))


def _score_mentions(
    mentions_df: DataFrame, packed_passages: DataFrame, sense_weights: DataFrame
) -> DataFrame:
    """Cogroup mentions and sense weights by anchor and return each mention's top-scoring senses.

    If an anchor has too many mentions or senses for one task, both sides are salted and
    replicated so that every pair of buckets is scored in some task.
    """
    size_exprs = {"place_parts": "count(*)", "sense_parts": "max(sense_count)"}
    skewed_anchors = mentions_df.groupBy("anchor").agg(
        *(
            F.expr(f"ceil({size} / {_ROWS_PER_TASK}) AS {name}")
            for name, size in size_exprs.items()
        )
    )
    skewed_anchors = materialize(
        skewed_anchors.filter("place_parts * sense_parts > 1"), "crowded-anchors"
    )
    num_tasks = estimate_task_count(
        mentions_df.sparkSession,
        mentions_df.count() + sense_weights.count(),
        _ROWS_PER_TASK,
    )

    def salt_and_group(
        df: DataFrame, hash_key: str, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        return (
            df.join(F.broadcast(skewed_anchors), "anchor", "left")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({hash_key}), nvl({salt_col}s, 1)) AS {salt_col}",
                f"explode(sequence(0L, nvl({other_salt_col}s, 1) - 1)) AS {other_salt_col}",
            )
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64(anchor, place_part, sense_part), {num_tasks}) AS task",
            )
            .repartition(num_tasks, "task")
            .groupBy("task")
        )

    mention_contexts = _join_passage_words(mentions_df, packed_passages).drop(
        "sense_count", "word_count"
    )
    candidates = sense_weights.withColumn("words", F.concat_ws(" ", "words"))
    output_template = mention_contexts.selectExpr(
        "article_id", "pos", "string(NULL) AS entity", "double(NULL) AS score"
    )
    return (
        salt_and_group(mention_contexts, "article_id, pos", "place_part", "sense_part")
        .cogroup(salt_and_group(candidates, "entity", "sense_part", "place_part"))
        .applyInArrow(best_senses, output_template.schema)
    )


@dataclass(frozen=True)
class Disambiguator:
    """A trained anchor disambiguation model.

    ``anchors`` holds each ambiguous ``anchor`` with its most common sense, ``baseline_entity``,
    and that sense's ``prior``. ``clues`` holds one or two rows per ``anchor`` and ``entity``, with
    context ``words`` from the ``vocabulary`` and the ``weights`` they add to the sense's ``prior``.
    """

    anchors: DataFrame
    vocabulary: DataFrame
    clues: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Disambiguator":
        """Load a model saved by :meth:`train`, or a legacy model with one row per word weight."""
        table_names = ("anchors", "vocabulary", "clues")
        anchors, vocabulary, weights = (
            spark.read.parquet(f"{path}/{name}") for name in table_names
        )
        return cls(
            anchors,
            vocabulary,
            _collect_sense_weights(weights) if "word" in weights.columns else weights,
        )

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        passages: DataFrame,
        path: str,
        prefix: str = DEFAULT_PREFIX,
        max_word_share: float = 0.1,
        min_weight: float = 0.5,
    ) -> "Disambiguator":
        """Train on mentions (``article_id, start, anchor, entity``) and save the model to ``path``.

        The passages (see :func:`store_passages`) of all articles with a sense's title together
        count as one extra example of that sense. Words in more than ``max_word_share`` of all
        passages are treated as uninformative. Weights that add less than ``min_weight`` to the log
        odds of their sense are pruned. Set these to 1 and 0 respectively to disable both filters.
        """
        senses = examples.groupBy("anchor", "entity").agg(
            F.expr("count(*) AS sense_uses")
        )
        anchors = write_and_read(
            senses.groupBy("anchor")
            .agg(
                F.expr("min_by(entity, (-sense_uses, entity)) AS baseline_entity"),
                F.expr("ln(max(sense_uses)) AS prior"),
                F.expr("count(*) AS sense_count"),
            )
            .filter("sense_count > 1"),
            f"{path}/anchors",
        )
        word_stats = materialize(
            _compute_word_stats(passages, max_word_share), "word-counts"
        )
        informative_words = word_stats.filter("usual IS NOT NULL").drop("passages")
        vocabulary = write_and_read(informative_words, f"{path}/vocabulary")

        senses = materialize(
            skew_join(senses, anchors.select("anchor"), "anchor"), "senses"
        )
        entity_passages = passages.selectExpr(
            f"{page_url('title', prefix)} AS entity", "article_id", "passage"
        )
        passage_shares = entity_passages.groupBy("entity").agg(
            F.expr("1 / count(*) AS share")
        )
        mention_passages = _assign_passages(
            examples.selectExpr(
                "anchor", "entity", "article_id", "start", "1D AS share"
            )
        )
        contexts = HotKeys(mention_passages, "anchor", "entity").join(
            mention_passages, senses
        )
        contexts = contexts.unionByName(
            skew_join(
                entity_passages, skew_join(senses, passage_shares, "entity"), "entity"
            )
        )
        contexts = contexts.withColumn(
            "pieces", F.ceil(F.col("sense_uses") / _ROWS_PER_TASK)
        )
        sense_weights = _compute_context_weights(
            contexts, _pack_passages(passages, vocabulary), word_stats, min_weight
        )
        return cls(anchors, vocabulary, write_and_read(sense_weights, f"{path}/clues"))

    def predict(self, spans: DataFrame, passages: DataFrame) -> DataFrame:
        """Add ``baseline_entity`` and ``predicted_entity`` to the spans with an ambiguous anchor.

        ``spans`` must have ``article_id, pos, start, anchor``, with ``pos`` unique per article.
        """
        ambiguous = materialize_if_large(
            skew_join(spans, self.anchors, "anchor"), "ambiguous-spans"
        )
        mentions_df = _assign_passages(
            ambiguous.select("article_id", "pos", "start", "anchor", "sense_count")
        )
        # A sense with no matching words scores only its prior, and no prior exceeds the baseline's.
        fallback = ambiguous.select("article_id", "pos", "baseline_entity", "prior")
        predictions = (
            _score_mentions(
                mentions_df, _pack_passages(passages, self.vocabulary), self.clues
            )
            .union(fallback)
            .groupBy("article_id", "pos")
            .agg(
                F.expr("min_by(entity, (-round(score, 9), entity)) AS predicted_entity")
            )
        )
        return ambiguous.drop("prior", "sense_count").join(
            predictions, ["article_id", "pos"]
        )


def disambiguate_anchors(
    articles: DataFrame,
    redirects: DataFrame,
    model_path: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Train and save a model, then return each ambiguous mention's predicted and true entity."""
    mentions_df = materialize(mentions(articles, redirects, prefix), "mentions")
    passages = store_passages(articles)
    model = Disambiguator.train(
        mentions_df.filter(f"NOT {IS_HELD_OUT}"), passages, model_path, prefix
    )
    return model.predict(mentions_df, passages).selectExpr(
        "article_id",
        "pos",
        "anchor",
        "entity",
        f"{IS_HELD_OUT} AS held_out",
        "baseline_entity",
        "predicted_entity",
    )
