"""Find all occurrences of anchor phrases in the corpus, linked or not.

A *phrase* is a sequence of tokens joined by single spaces. The phrase dictionary grows with
the wiki, so it is joined to the texts rather than loaded into a task's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.text import tokenize
from linkcorpus.operators.mentions import unresolved_mentions
from linkcorpus.runtime.scratch import materialize, materialize_if_large
from linkcorpus.runtime.skew import lookup_join, skew_join
from linkcorpus.schemas import DEFAULT_PREFIX

_BLOOM_FILTER_SLOTS = 1 << 19


def linked_phrases(articles: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return one row per ``article_id`` and ``phrase`` used as a mention anchor in that article."""
    return (
        unresolved_mentions(articles, prefix)
        .selectExpr("article_id", f"concat_ws(' ', {tokenize('anchor')}) AS phrase")
        .distinct()
        .filter("phrase != ''")
    )


def _bloom_filter_by_prefix(
    positions: DataFrame, prefix_hashes: DataFrame
) -> DataFrame:
    """Drop most positions whose ``opening`` is not in ``prefix_hashes``, without shuffling them.

    Uses a broadcast Bloom filter of bounded size, in which each hash sets three bits of one slot.
    """
    slot_expr = f"opening & {_BLOOM_FILTER_SLOTS - 1} AS slot"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(opening, {n}) & 63))" for n in (32, 40, 48)
    )
    bloom_filter = prefix_hashes.groupBy(F.expr(slot_expr)).agg(
        F.expr(f"bit_or({mask_expr}) AS bits")
    )
    return (
        positions.selectExpr("*", slot_expr)
        .join(F.broadcast(materialize_if_large(bloom_filter, "opening-filter")), "slot")
        .filter(f"({mask_expr}) & ~bits = 0")
        .select(*positions.columns)
    )


def find_phrase_occurrences(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find every occurrence of a dictionary ``phrase``, of any length, in the articles' texts.

    Returns ``article_id``, the first token's position (``place``), the ``token_count`` and the
    columns of the dictionary, which must have one row per phrase.

    Enumerating all n-grams of a text would be quadratic. Instead each position is looked up by
    the hashes of its one- and two-token prefixes to get candidate phrase lengths. Only those
    candidates are built as strings and joined to the dictionary.
    """
    tokenized = articles.selectExpr("article_id", f"{tokenize('text')} AS tokens")
    prefix_hashes = (
        dictionary.selectExpr("split(phrase, ' ') AS tokens")
        .selectExpr(
            "xxhash64(tokens[0], get(tokens, 1)) AS opening",
            "size(tokens) AS token_count",
        )
        .distinct()
    )
    positions = tokenized.selectExpr(
        "*", "posexplode_outer(tokens) AS (place, token)"
    ).selectExpr(
        "article_id",
        "place",
        """explode(array(xxhash64(token), xxhash64(token, coalesce(get(tokens, place + 1), ''))))
           AS opening""",
    )
    candidate_spans = (
        skew_join(
            _bloom_filter_by_prefix(positions, prefix_hashes), prefix_hashes, "opening"
        )
        .groupBy("article_id")
        .agg(F.expr("collect_list((place, token_count)) AS tries"))
    )
    # Raw text is much smaller than its token array, so tokenize again after the shuffle.
    candidate_phrases = (
        articles.select("article_id", "text")
        .join(candidate_spans, "article_id")
        .selectExpr("article_id", f"{tokenize('text')} AS tokens", "tries")
        .selectExpr("article_id", "tokens", "inline(tries)")
        .filter("place + token_count <= size(tokens)")
        .selectExpr(
            "article_id",
            "place",
            "token_count",
            "concat_ws(' ', slice(tokens, place + 1, token_count)) AS phrase",
        )
    )
    return lookup_join(
        materialize(candidate_phrases, "phrase-tries"), dictionary, "phrase"
    )


def anchor_link_probability(
    articles: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """For each anchor phrase, compute the fraction of articles containing it that link it."""
    linked = materialize(linked_phrases(articles, prefix), "linked-phrases")
    occurrences = find_phrase_occurrences(articles, linked.select("phrase").distinct())
    return (
        linked.selectExpr("article_id", "phrase", "true AS is_linked")
        .union(occurrences.selectExpr("article_id", "phrase", "false"))
        .groupBy("article_id", "phrase")
        .agg(F.expr("bool_or(is_linked) AS is_linked"))
        .groupBy("phrase")
        .agg(
            F.expr("count_if(is_linked) AS linked_count"),
            F.expr("count(*) AS seen_count"),
        )
        .selectExpr("*", "linked_count / seen_count AS link_probability")
    )
