"""Test full-history dump processing against a pure-Python reference, using synthetic histories."""

import bz2
import random
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from linkcorpus import cli, read_articles
from linkcorpus.operators.authorship import read_first_uses, text_authorship
from linkcorpus.operators.revisions import find_reverts, page_revisions
from linkcorpus.plans.conversion import HISTORICAL_ARTICLE_SCHEMA
from linkcorpus.queries.tables import PREFIX
from linkcorpus.runtime.session import settings
from linkcorpus.sources.history import reduce_history, read_revisions
from tests.support import slow_history
from tests.support.comparing import assert_same_rows

TEXTS = [
    *(
        "",
        "<text/>",
        "<text></text>",
        '<text deleted="deleted"/>',
        '<text bytes="2"> \r\n</text>',
    ),
    "<text>a &amp;amp; [[P 1]] 😀 <![CDATA[<text>]]></text>",
    "<text>[[P 2]] [[P 3|c]]</text>",
    "<text>P 2\n\nP\n3_c 4² a amp P 1 p 2</text>",
    *("<text>c</text>", "<text>3, c</text>", "<text>P 1</text>"),
    "<text> #redirect :\n[[:p 4|x]]</text>",
]
AUTHORS = [
    "<contributor><username> A b</username><id>7</id></contributor>",
    "<contributor><username> </username><id>8</id></contributor>",
    "<contributor><ip>192.0.2.1</ip></contributor>",
    '<contributor deleted="deleted"/>',
]
HEADER = "<title>A b</title><ns>0</ns><id>1</id>"


def revision_xml(rev_id, text):
    timestamp_xml = "<timestamp>2022-01-01T00:00:00Z</timestamp>"
    return f"<revision><id>{rev_id}</id>{timestamp_xml}<text>{text}</text></revision>"


def make_dump(pages):
    return f"<mediawiki>{''.join(pages)}</mediawiki>".encode()


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    rng = random.Random(0)

    def make_random_revision(rev_id):
        timestamp = slow_history.NEW_YEAR + timedelta(days=rng.randint(-300, 30))
        text = (
            rng.choice(TEXTS)
            if rev_id < 99_000
            else f"<text>{rng.randrange(3000)}</text>"
        )
        header = (
            f"<id>{rev_id}</id><timestamp>{timestamp:%Y-%m-%dT%H:%M:%SZ}</timestamp>"
        )
        return f"<revision>{header}{rng.choice(AUTHORS)}{text}</revision>"

    pages = []
    for page_id, num_revisions in [*((n, n % 12) for n in range(60)), (99, 1200)]:
        history = [
            make_random_revision(1000 * page_id + n) for n in range(num_revisions)
        ]
        header = f"<title>P {page_id % 9}</title><ns>{int(page_id == 7)}</ns><id>{page_id}</id>"
        pages += [
            f"<page>{header}{''.join(part)}</page>"
            for part in (history[:8], history[4:])
        ]
    dump_dir = tmp_path_factory.mktemp("history")
    (dump_dir / "_a.xml").write_bytes(make_dump(pages[1::2]))
    (dump_dir / "b.xml.bz2").write_bytes(bz2.compress(make_dump(pages[::2])))
    return str(dump_dir), slow_history.histories(pages)


@pytest.fixture(params=["128m", "1999"], ids=["whole files", "tiny splits"])
def split_size(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.parametrize(
    "operator", [page_revisions, find_reverts], ids=lambda f: f.__name__
)
def test_revisions_and_reverts(spark, dump, as_if_large, split_size, operator):
    path, histories = dump
    expected = getattr(slow_history, operator.__name__)(histories)
    assert_same_rows(operator(read_revisions(spark, path)), expected)


def test_process_history_builds_point_in_time_snapshot(
    spark, dump, split_size, tmp_path
):
    path, histories = dump
    cli.main(
        ["process-history", path, "2023-01-01", f"{tmp_path}/out", "--prefix", PREFIX]
    )
    assert_same_rows(
        read_articles(spark, f"{tmp_path}/out", HISTORICAL_ARTICLE_SCHEMA),
        slow_history.corpus_as_of(histories),
    )


def test_words_are_attributed_to_their_first_author(
    spark, dump, as_if_large, split_size
):
    path, histories = dump
    authorship_df = text_authorship(read_first_uses(spark, path))
    assert_same_rows(authorship_df, slow_history.text_authorship(histories))


def test_moved_and_restored_passages_keep_their_author(spark, tmp_path):
    rng = random.Random(1)
    versions = [[f"w{n % 700}" for n in range(2000)]]
    for edit_no in range(300):
        words = list(rng.choice(versions[-4:]))
        start = rng.randrange(len(words))
        insert_at = rng.randrange(len(words))
        passage, words[start : start + 9] = words[start : start + 9], []
        words[insert_at:insert_at] = rng.choice(
            [passage, [f"new{edit_no}"] * 9, [*passage, "\n"]]
        )
        versions.append(words)
    revisions = [revision_xml(n, " ".join(words)) for n, words in enumerate(versions)]
    pages = [f"<page>{HEADER}{''.join(reversed(revisions))}</page>"]
    (tmp_path / "dump.xml").write_bytes(make_dump(pages))
    expected = list(slow_history.text_authorship(slow_history.histories(pages)))
    assert len(expected) > 10
    assert_same_rows(text_authorship(read_first_uses(spark, str(tmp_path))), expected)


def test_large_page_is_split_across_tasks(spark, dump):
    def count_revisions(revisions):
        yield {"size": sum(1 for _ in revisions)}

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        partial_counts = (
            reduce_history(spark, dump[0], count_revisions, "size int")
            .filter("page_id = 99")
            .collect()
        )
    assert (
        sum(row.size for row in partial_counts) == 1204
        and max(row.size for row in partial_counts) < 100
    )


def test_ignores_revisions_outside_page_elements(spark, tmp_path):
    orphan_revisions = [revision_xml(n, "x" * 300) for n in (1, 2, 3)]
    long_revisions = [revision_xml(n, "x" * 1000) for n in (4, 5)]
    parts = [
        "<revision>?</revision>",
        *orphan_revisions,
        "<page>",
        HEADER,
        *long_revisions,
        "<upload/></page>",
        *orphan_revisions,
    ]
    (tmp_path / "dump.xml").write_bytes(make_dump(parts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        revisions_df = read_revisions(spark, str(tmp_path))
    assert_same_rows(revisions_df.select("title", "rev_id"), [("A_b", 4), ("A_b", 5)])


@pytest.mark.parametrize(
    "content",
    [
        f"<page>{HEADER}{revision_xml(1, 'a & b')}</page>",
        f"<page>{HEADER}{revision_xml('one', 'a')}</page>",
        f"<page>{HEADER}{revision_xml(1, 'a')}<open></page>",
        f"<page>{HEADER}{revision_xml(1, 'a')}",
        f"<page>{HEADER}{revision_xml(1, 'a')}<page>{HEADER}{revision_xml(2, 'a')}</page>",
        f"<page>{HEADER}",
        f"<page><title>A</title>{revision_xml(1, 'a')}</page>",
        f"<page><id>2</id></page><page>{HEADER}{revision_xml(1, 'a')}</page>",
    ],
    ids=[
        "text",
        "id",
        "after",
        "cut off",
        "unclosed",
        "stump",
        "header",
        "without revisions",
    ],
)
def test_malformed_page_fails_the_job(spark, tmp_path, content):
    (tmp_path / "dump.xml").write_text(f"<mediawiki>{content}")
    with pytest.raises(Exception, match="(malformed|incomplete) page"):
        read_revisions(spark, str(tmp_path))


def test_processes_150_mb_page_with_small_heap(tmp_path):
    lines = [" ".join(f"w{line}x{word}" for word in range(75)) for line in range(100)]
    with open(tmp_path / "dump.xml", "w") as file:
        file.write(f"<mediawiki><page>{HEADER}")
        for rev_id in range(3000):
            file.write(
                revision_xml(rev_id, "\n".join([*lines, f"state {rev_id % 2000}"]))
            )
        file.write("</page></mediawiki>")
    script = "from tests.support.long_history import main; main()"
    command = [sys.executable, "-c", script, f"{tmp_path}/dump.xml", f"{tmp_path}/out"]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=600
    )
    assert output.split()[-4:] == [b"3000", b"2999", b"1", b"2"]
