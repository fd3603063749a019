"""Queries on anchor text: target entities, link probability and surrounding context."""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.operators import mentions, phrases, repeat_mentions, search, sketches
from linkcorpus.queries.tables import LINKS_CTE, REDIRECT_LOOKUP_CTE, PREFIX, table
from linkcorpus.runtime.scratch import scratch_path
from linkcorpus.runtime.sizes import spread

_MENTIONS_CTE = f"""{LINKS_CTE}, {REDIRECT_LOOKUP_CTE},
mentions AS (
    SELECT links.*, coalesce(destination, target) AS entity
    FROM links LEFT JOIN lookup ON target = source
    WHERE starts_with(target, '{PREFIX}') AND anchor IS NOT NULL)"""


def _load_articles_and_redirects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return spread(table(spark, data_dir, "articles")), table(
        spark, data_dir, "redirects"
    )


ANCHOR_TARGET_COUNTS_SQL = f"""
WITH {_MENTIONS_CTE}
SELECT anchor, entity, count(*) AS link_count, count(DISTINCT article_id) AS article_count,
       count(*) / sum(count(*)) OVER (PARTITION BY anchor) AS commonness,
       (row_number() OVER (PARTITION BY anchor ORDER BY count(*) DESC, entity))::INT AS entity_rank
FROM mentions GROUP BY anchor, entity"""


def anchor_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links per anchor and target page, giving the commonness prior for entity linking."""
    return mentions.anchor_target_counts(
        *_load_articles_and_redirects(spark, data_dir), PREFIX
    )


ENTITY_ALIASES_SQL = f"""
WITH {_MENTIONS_CTE},
titles AS (SELECT DISTINCT title, '{PREFIX}' || title AS url FROM articles),
names AS (
    SELECT title, replace(title, '_', ' ') AS alias, 'title' AS kind FROM titles
    UNION ALL
    SELECT title, replace(source[{len(PREFIX) + 1}:], '_', ' '), 'redirect'
    FROM titles JOIN redirects ON destination = url
    UNION ALL
    SELECT titles.title, anchor, 'anchor' FROM titles JOIN mentions ON entity = url)
SELECT title, alias, bool_or(kind = 'title') AS is_title, bool_or(kind = 'redirect') AS is_redirect,
       count(*) FILTER (kind = 'anchor') AS anchor_count
FROM names GROUP BY title, alias"""


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's aliases from its title, redirects and inbound anchor text."""
    return mentions.entity_aliases(
        *_load_articles_and_redirects(spark, data_dir), PREFIX
    )


MENTION_CONTEXTS_SQL = rf"""
WITH {_MENTIONS_CTE}
SELECT article_id, pos, entity, anchor,
       string_split(right(left(text, start), 100), e'\n')[-1] AS left_context,
       string_split(substring(text, stop + 1, 100), e'\n')[1] AS right_context
FROM mentions"""


def mention_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each internal link with its target entity and its left and right context."""
    return mentions.mention_contexts(
        *_load_articles_and_redirects(spark, data_dir), PREFIX
    )


# DuckDB lowercases per character, so handle Unicode's special cases: dotted I and final sigma.
_LOWERCASE_WORD_EXPR = r"""
lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)),
                     '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'))"""

ENTITY_CONTEXT_TERMS_SQL = rf"""
WITH terms AS (
    SELECT entity, {_LOWERCASE_WORD_EXPR} AS term, count(*) AS term_count
    FROM (SELECT entity, unnest(regexp_extract_all(left_context, '[\pL\pN]+')
                                || regexp_extract_all(right_context, '[\pL\pN]+')) AS word
          FROM ({MENTION_CONTEXTS_SQL}))
    GROUP BY ALL),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS entity_count,
           term_count * ln((SELECT count(DISTINCT entity) FROM terms) / entity_count) AS score
    FROM terms)
SELECT entity,
       (row_number() OVER (PARTITION BY entity ORDER BY round(score, 9) DESC, term))::INT
           AS term_rank,
       term, term_count, entity_count, score
FROM scored QUALIFY term_rank <= 10"""


def entity_context_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten context terms for each entity, ranked by TF-IDF."""
    return mentions.entity_context_terms(
        *_load_articles_and_redirects(spark, data_dir), PREFIX
    )


LINK_PROBABILITY_SQL = rf"""
WITH {LINKS_CTE},
linked AS (
    SELECT DISTINCT article_id,
           array_to_string(regexp_extract_all(anchor, '[\pL\pN]+'), ' ') AS phrase
    FROM links WHERE starts_with(target, '{PREFIX}') AND phrase <> ''),
texts AS (
    SELECT article_id, array_to_string(regexp_extract_all(text, '[\pL\pN]+'), ' ') AS words
    FROM articles),
seen AS (
    SELECT article_id, phrase
    FROM (SELECT *, unnest(list_distinct(string_split(words, ' '))) AS word FROM texts)
    JOIN (SELECT DISTINCT phrase FROM linked) ON word = split_part(phrase, ' ', 1)
    WHERE contains(' ' || words || ' ', ' ' || phrase || ' ')
    UNION FROM linked)
SELECT phrase, linked_count, seen_count, linked_count / seen_count AS link_probability
FROM (SELECT phrase, count(*) AS linked_count FROM linked GROUP BY 1)
JOIN (SELECT phrase, count(*) AS seen_count FROM seen GROUP BY 1) USING (phrase)"""


def anchor_link_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anchor phrase, compute the fraction of articles containing it that link it."""
    return phrases.anchor_link_probability(
        spread(table(spark, data_dir, "articles")), PREFIX
    )


def approx_frequent_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for anchors that account for at least 0.1% of all mentions."""
    return sketches.approx_frequent_anchors(table(spark, data_dir, "articles"), PREFIX)


def link_repeat_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlinked mentions of each article's own anchors and title, and resolve their targets."""
    return repeat_mentions.link_repeat_mentions(
        *_load_articles_and_redirects(spark, data_dir), PREFIX
    )


SEARCH_INDEX_SQL = rf"""
WITH {_MENTIONS_CTE},
uses AS (
    SELECT article_id, unnest(words) AS word, (generate_subscripts(words, 1) - 1)::INT AS place
    FROM (SELECT article_id, regexp_extract_all(text, '[\pL\pN]+') AS words FROM articles)
    UNION ALL
    SELECT articles.article_id, unnest(regexp_extract_all(anchor, '[\pL\pN]+')), NULL
    FROM mentions JOIN articles ON entity = '{PREFIX}' || articles.title),
postings AS (
    SELECT {_LOWERCASE_WORD_EXPR} AS term, article_id, count(*) AS f, count(place) AS text_count,
           coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS positions
    FROM uses GROUP BY term, article_id),
totals AS (SELECT count(*) AS n, (SELECT count(*) FROM uses) / n AS mean_length FROM articles)
SELECT term, article_id, text_count, f - text_count AS anchor_count, positions,
       count(*) OVER (PARTITION BY term) AS article_count,
       ln(1 + (n - article_count + 0.5) / (article_count + 0.5)) * 2.2 * f
       / (f + 1.2 * (0.25 + 0.75 * sum(f) OVER (PARTITION BY article_id) / mean_length)) AS weight
FROM postings, totals"""


def search_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write and return a full-text index of article text and inbound anchor text."""
    path = path or scratch_path(spark, "search-index")
    return search.write_search_index(
        *_load_articles_and_redirects(spark, data_dir), path, PREFIX
    )
