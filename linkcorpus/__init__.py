"""Convert MediaWiki dumps to a plain-text corpus with link spans using Apache Spark."""

from linkcorpus.operators.cleaning import clean_wikitext
from linkcorpus.operators.links import explode_links
from linkcorpus.operators.pages import build_articles, select_articles, select_redirects
from linkcorpus.operators.redirects import apply_redirects
from linkcorpus.plans.conversion import process_dump, process_exports
from linkcorpus.sources.corpus import read_articles, write_articles
from linkcorpus.sources.dump import scan_dump, scan_shards

__all__ = [
    "apply_redirects",
    "build_articles",
    "clean_wikitext",
    "explode_links",
    "process_dump",
    "process_exports",
    "read_articles",
    "scan_dump",
    "scan_shards",
    "select_articles",
    "select_redirects",
    "write_articles",
]
