"""Queries that run each operator on its full input table, called as ``query(spark, data_dir)``.

The SQL constants are equivalent DuckDB queries for the operators that can be expressed in SQL.
"""

import warnings
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.decontamination import find_benchmark_leaks
from linkcorpus.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from linkcorpus.llm.fragments import tokenizer_path
from linkcorpus.llm.html_extraction import (
    extract_main_text,
    learn_weights,
    self_labelled_pages,
)
from linkcorpus.llm.jaccard_join import JaccardSettings, near_duplicate_groups
from linkcorpus.llm.pii import replace_personal_data
from linkcorpus.llm.quality import fit_quality, score_quality
from linkcorpus.llm.ranked_search import BM25Scoring, rank_documents
from linkcorpus.llm.sentence_pieces import encode_pieces
from linkcorpus.llm.substring_dedup import remove_repeated_passages
from linkcorpus.llm.tables import IS_HELD_OUT, table, read_training_labels
from linkcorpus.llm.token_counts import count_tokens
from linkcorpus.llm.token_files import read_token_files, write_token_files
from linkcorpus.llm.toxicity import fit_toxicity, score_toxicity
from linkcorpus.runtime.scratch import scratch_path

SURROGATE_KEY_SETTING = "spark.linkcorpus.surrogate.secret"


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    model_file = tokenizer_path("piece_bpe_32k.model")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model_file, n_best=4, verify=True).selectExpr(
        "doc_id", "size(ids) AS n_pieces", "ids", "score", "alternatives", "round_trip"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256"),
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM texts"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a text hash."""
    deduplicated = remove_repeated_passages(
        table(spark, data_dir, "documents"), window_words=13
    )
    single_spaced = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans.

    Set ``spark.linkcorpus.surrogate.secret`` to a secret key. The fallback key is public, so anyone
    could check a guessed value against its surrogates; use it only for sample data.
    """
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so a public key is used", stacklevel=2
        )
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    docs = replace_personal_data(docs, (secret or "sample data only").encode())
    return docs.selectExpr("doc_id", "text", "size(replaced) AS n_replaced", "replaced")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    settings = JaccardSettings(shingle_words=3, threshold=0.9)
    return near_duplicate_groups(table(spark, data_dir, "documents"), settings)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS run
    FROM (SELECT doc_id, len(list) AS size, unnest(list) AS word,
                 generate_subscripts(list, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(size - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst FROM sized one JOIN sized other USING (run)
    GROUP BY src, dst, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON reached = src)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, learn_weights(self_labelled_pages(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and which items it matches."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_leaks(
        docs, table(spark, data_dir, "benchmark"), min_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) AS sources(is_item, id, text)),
runs AS (
    SELECT is_item, id, size, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, len(list) AS size, unnest(list) AS word,
                 generate_subscripts(list, 1) AS place FROM texts)),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(size, 10)),
found AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM (SELECT id, place, width, run[1:width] AS run
          FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON len(run) >= width
          WHERE NOT is_item) JOIN windows USING (run)),
leaks AS (
    SELECT id, count(DISTINCT hit) AS hits, list_sort(list(DISTINCT item)) AS items
    FROM found GROUP BY id)
SELECT id AS doc_id, len(list) AS n_words, coalesce(hits, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN leaks USING (id) WHERE NOT is_item"""


def _compute_checksums(ids: Ragged) -> pa.Array:
    rows = (ids[row].astype("<i4", copy=False) for row in range(len(ids)))
    return pa.array(map(zlib.crc32, rows), pa.int64())


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarize each one."""
    path = scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(
        spark, path, _compute_checksums, "bigint"
    ).withColumnRenamed("ids", "ids_crc32")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed 2,048 tokens."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    docs = table(spark, data_dir, "documents")
    items = table(spark, data_dir, "benchmark")
    return rank_documents(
        docs, items, count=50, scoring=BM25Scoring(saturation=20, length_percent=50)
    )


BEST_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) AS sources(is_item, id, text)),
uses AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY id, term),
lengths AS (
    SELECT doc_id, count(*) OVER () AS n_docs,
           50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM uses GROUP BY doc_id),
impacts AS (
    SELECT doc_id, term, 1000000000 * tf // (1000 * tf + 20 * m) AS share,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w
    FROM uses JOIN lengths USING (doc_id)),
scores AS (
    SELECT item_id, doc_id, sum(w::BIGINT * share)::BIGINT AS score
    FROM impacts JOIN (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) USING (term)
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a model trained without the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir)), threshold=0.3
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )
