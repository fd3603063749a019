"""Run all history jobs in a separate process with a small JVM heap."""

import sys

from linkcorpus import read_articles
from linkcorpus.operators.authorship import read_first_uses, text_authorship
from linkcorpus.operators.revisions import find_reverts, page_revisions
from linkcorpus.plans.conversion import process_history
from linkcorpus.runtime.session import build_session
from linkcorpus.sources.history import read_revisions
from tests.support.slow_history import NEW_YEAR


def main():
    """Print each job's output row count for the dump passed on the command line."""
    dump_path, output_path = sys.argv[1:]
    spark = build_session(
        "local[4]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "1g",
            "spark.sql.shuffle.partitions": "4",
        },
    )
    revisions = read_revisions(spark, dump_path)
    process_history(spark, dump_path, output_path, NEW_YEAR)
    authorship = text_authorship(read_first_uses(spark, dump_path))
    articles = read_articles(spark, output_path)
    for df in (
        page_revisions(revisions),
        find_reverts(revisions),
        articles,
        authorship,
    ):
        print(len(df.collect()))
