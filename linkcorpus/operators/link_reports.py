"""Link target reports: popular pages, backlinks, missing pages and external hosts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.functions.titles import (
    is_page_url,
    page_title,
    page_url,
    strip_fragment,
)
from linkcorpus.operators.redirects import follow_redirects
from linkcorpus.runtime.scratch import materialize_if_large
from linkcorpus.runtime.skew import add_group_row_numbers
from linkcorpus.schemas import DEFAULT_PREFIX


def target_link_counts(
    link_rows: DataFrame, redirects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compute each wiki page's inbound link count and share of internal links, after redirects."""
    links = link_rows.selectExpr("title", "target", "target AS written")
    counts = materialize_if_large(
        follow_redirects(links, redirects)
        .filter(is_page_url("target", prefix))
        .groupBy("target")
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("count(DISTINCT title) AS title_count"),
            F.expr("count_if(target != written) AS redirected_count"),
        ),
        "target-counts",
    )
    total = counts.agg(F.sum("link_count")).scalar()
    return counts.withColumn("link_share", F.col("link_count") / total)


def article_target_counts(
    articles: DataFrame, redirects: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Count the inbound links and distinct linking articles per wiki page, after redirects."""
    links = articles.selectExpr("article_id", "explode(links.target) AS target")
    return (
        follow_redirects(links.filter("target IS NOT NULL"), redirects)
        .filter(is_page_url("target", prefix))
        .groupBy("target")
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("count(DISTINCT article_id) AS article_count"),
        )
    )


def backlink_index(
    link_rows: DataFrame,
    redirects: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    block_size: int = 500,
) -> DataFrame:
    """List the sorted titles that link to each wiki page, in numbered blocks for pagination."""
    backlinks = (
        follow_redirects(link_rows.select("title", "target"), redirects)
        .filter(is_page_url("target", prefix))
        .distinct()
    )
    return (
        add_group_row_numbers(backlinks, "target", ["title"], "place")
        .groupBy("target", F.expr(f"int((place - 1) div {block_size}) AS block_no"))
        .agg(F.expr("sort_array(collect_list(title)) AS titles"))
    )


def wanted_pages(
    articles: DataFrame,
    redirects: DataFrame,
    namespaces: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """List the article titles that are linked to but are neither an article nor a redirect."""
    target_without_fragment = F.expr(strip_fragment("target"))
    target_counts = (
        articles.selectExpr("article_id", "title", "explode(links.target) AS target")
        .filter("target IS NOT NULL")
        .withColumn("target", target_without_fragment)
        .transform(follow_redirects, redirects)
        .withColumn("target", target_without_fragment)
        .filter(is_page_url("target", prefix))
        .groupBy("target")
        .agg(
            F.expr("count(*) AS link_count"),
            F.expr("count(DISTINCT article_id) AS article_count"),
            F.expr("min(title) AS first_title"),
        )
    )
    existing_targets = articles.selectExpr(
        f"{page_url('title', prefix)} AS target"
    ).union(redirects.select("source"))
    # Safe to collect into one row: a wiki has only a few dozen namespaces, regardless of size.
    other_namespaces = namespaces.filter("ns_name != ''").selectExpr(
        "collect_set(ns_name || ':')"
    )
    return (
        target_counts.join(existing_targets, "target", "left_anti")
        .withColumn("wanted_title", F.expr(page_title("target", prefix)))
        .withColumn("other_namespaces", other_namespaces.scalar())
        .filter("wanted_title != ''")
        .filter("NOT exists(other_namespaces, name -> startswith(wanted_title, name))")
        .select("wanted_title", "link_count", "article_count", "first_title")
    )


def external_link_hosts(
    link_rows: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Count external links by host, with each host's most linked URL."""
    host_expr = "regexp_extract(target, '^[^/?#:]*', 0)"
    links = (
        link_rows.filter(f"NOT {is_page_url('target', prefix)}")
        .selectExpr(
            "title",
            "target",
            f"translate({host_expr}, '{ascii_uppercase}', '{ascii_lowercase}') AS host",
        )
        .filter("host != ''")
    )
    title_counts = links.groupBy("host").agg(
        F.expr("count(DISTINCT title) AS title_count")
    )
    address_stats = (
        links.groupBy("host", "target")
        .count()
        .groupBy("host")
        .agg(
            F.expr("sum(count) AS link_count"),
            F.expr("count(*) AS address_count"),
            F.expr("min_by(target, (-count, target)) AS top_address"),
        )
    )
    return address_stats.join(title_counts, "host").select(
        "host", "link_count", "title_count", "address_count", "top_address"
    )
