"""End-to-end tests for the jobs that build corpus and page tables, using synthetic dump files."""

import bz2
import gzip
import json
import random
import re
from itertools import batched, product
from os.path import getsize

import pytest

from linkcorpus import cli, process_dump, read_articles, scan_dump, scan_shards
from linkcorpus.operators.audits import pair_page_summaries
from linkcorpus.plans.comparison import compare_dumps
from linkcorpus.plans.dump_audit import audit_dump_files
from linkcorpus.plans.loading import load_dump_pages, read_loaded_pages
from linkcorpus.runtime.session import settings
from linkcorpus.schemas import DEFAULT_PREFIX
from linkcorpus.sources.dump_files import inspect_files, list_dump_files
from tests.support.comparing import assert_same_rows
from tests.support.sessions import physical_plan
from tests.support.tables import page_xml

PAGES = [
    page_xml(1, "Alpha", wikitext="[[beta]] [[Old name|old]] [[Older name|older]]"),
    page_xml(2, "Beta", wikitext="No links."),
    page_xml(3, "Old name", redirect="beta"),
    page_xml(4, "Older name", redirect="Old name"),
    page_xml(5, "Talk:Alpha", ns="1", wikitext="[[Alpha]]"),
    page_xml(6, "Empty", wikitext=""),
    page_xml(7, "Project:Short", ns="4", redirect="Project:Long"),
    page_xml(
        8,
        "Gamma ray",
        wikitext="[[Project:Short|p]] [[Old name#S|s]] [[Loop]] [[Nowhere]]",
    ),
    page_xml(9, "Loop", redirect="Loop"),
]

UNRESOLVED_LINKS = [("W/Old_name#S", 2, 3), ("W/Loop", 4, 8), ("W/Nowhere", 9, 16)]
ARTICLE_WITHOUT_LINKS = ("Beta", "No links.", [])
UNRESOLVED_ARTICLES = [
    (
        "Alpha",
        "beta old older",
        [("W/Beta", 0, 4), ("W/Old_name", 5, 8), ("W/Older_name", 9, 14)],
    ),
    ("Gamma_ray", "p s Loop Nowhere", [("W/Project:Short", 0, 1), *UNRESOLVED_LINKS]),
    ARTICLE_WITHOUT_LINKS,
]
REDIRECTED_ARTICLES = [
    (
        "Alpha",
        "beta old older",
        [("W/Beta", 0, 4), ("W/Beta", 5, 8), ("W/Old_name", 9, 14)],
    ),
    ("Gamma_ray", "p s Loop Nowhere", [("W/Project:Long", 0, 1), *UNRESOLVED_LINKS]),
]


def write_dump(path, pages, format_xml=str):
    body = "".join(f"  {page}\n" for page in pages)
    content = format_xml(f"<mediawiki>\n  <siteinfo/>\n{body}</mediawiki>\n").encode()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(bz2.compress(content, 1) if path.suffix == ".bz2" else content)
    return str(path)


def shard_name(number, first_id, last_id, date="latest"):
    return f"enwiki-{date}-pages-articles{number}.xml-p{first_id:09}p{last_id:09}.bz2"


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], REDIRECTED_ARTICLES),
        (["--keep-linkless"], [*REDIRECTED_ARTICLES, ARTICLE_WITHOUT_LINKS]),
        (["--no-redirect"], UNRESOLVED_ARTICLES),
    ],
)
def test_process_dump_writes_gzip_json_lines(spark, tmp_path, options, expected):
    dump = write_dump(tmp_path / "dump.xml.bz2", PAGES)
    output = tmp_path / "out"
    output.mkdir()
    (output / "part-earlier.json.gz").write_bytes(gzip.compress(b"{}"))
    cli.main(["process-dump", dump, str(output), "--prefix", "W/", *options])

    lines = b"".join(
        gzip.decompress(part.read_bytes()) for part in output.glob("part-*")
    )
    records = [json.loads(line) for line in lines.splitlines()]
    assert all(list(record) == ["title", "text", "links"] for record in records)
    assert all(
        list(link) == ["target", "start", "stop"]
        for r in records
        for link in r["links"]
    )
    assert_same_rows(records, expected)


@pytest.mark.parametrize(
    "restyle",
    [
        lambda xml: xml.replace("\n", "\r\n"),
        lambda xml: "".join(map(str.strip, xml.split("\n"))),
    ],
    ids=["crlf", "one line"],
)
def test_output_is_independent_of_xml_formatting(spark, tmp_path, as_if_large, restyle):
    dump = write_dump(tmp_path / "dump.xml", PAGES, restyle)
    process_dump(spark, dump, f"{tmp_path}/out", prefix="W/")
    assert_same_rows(read_articles(spark, f"{tmp_path}/out"), REDIRECTED_ARTICLES)


def test_duplicate_titles_share_links_and_duplicate_redirects_fan_out(spark, tmp_path):
    articles = [page_xml(1, "A", wikitext="[[R]]"), page_xml(2, "A", wikitext="none")]
    redirects = [page_xml(3, "R", redirect="y"), page_xml(4, "R", redirect="x")]
    process_dump(
        spark,
        write_dump(tmp_path / "dump.xml", articles + redirects),
        f"{tmp_path}/out",
    )
    links = [(DEFAULT_PREFIX + "X", 0, 1), (DEFAULT_PREFIX + "Y", 0, 1)]
    expected = [("A", "R", links), ("A", "none", links)]
    assert_same_rows(read_articles(spark, f"{tmp_path}/out"), expected)


@pytest.mark.parametrize("redirect_links", [True, False])
def test_malformed_page_fails_job_and_preserves_existing_corpus(
    spark, tmp_path, redirect_links
):
    dump = write_dump(
        tmp_path / "dump.xml", [*PAGES, "<page><title>A & B</title></page>"]
    )
    process_dump(
        spark,
        write_dump(tmp_path / "sound.xml", PAGES),
        f"{tmp_path}/old",
        False,
        prefix="W/",
    )
    for output in ("new", "old"):
        with pytest.raises(Exception, match="malformed page"):
            process_dump(spark, dump, f"{tmp_path}/{output}", redirect_links)
    assert_same_rows(read_articles(spark, f"{tmp_path}/old"), UNRESOLVED_ARTICLES)


def test_empty_input_overwrites_corpus_only_with_allow_empty(spark, tmp_path):
    dump_dir = f"{tmp_path}/dump"
    output = f"{tmp_path}/out"
    write_dump(tmp_path / "dump" / shard_name(1, 1, 9), PAGES)
    process_dump(spark, dump_dir, output, False, prefix="W/", date="latest")
    with pytest.raises(FileNotFoundError, match="no enwiki shards for 20990101"):
        process_dump(spark, dump_dir, output, date="20990101")
    with pytest.raises(FileNotFoundError, match="no articles"):
        process_dump(spark, write_dump(tmp_path / "empty.xml", []), output)
    assert_same_rows(read_articles(spark, output), UNRESOLVED_ARTICLES)
    process_dump(spark, dump_dir, output, date="20990101", allow_empty=True)
    assert read_articles(spark, output).isEmpty()


def test_scan_reads_files_with_hidden_or_special_names(spark, tmp_path):
    names = [
        "a.xml",
        "b[1].xml",
        "c.crc",
        "a.xml.crc",
        "_b.xml",
        ".É +%41.xml",
        "_d.xml.bz2",
    ]
    names += ["_metadata", "_k=v.xml", "e.xml._COPYING_", "at 10:00.xml", "11:00.bz2"]
    for name in names:
        write_dump(tmp_path / name, PAGES)
    (tmp_path / "_SUCCESS").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_same_rows(scan_dump(spark, str(tmp_path)), product(names, PAGES))
    for name in ("_b.xml", "b[1].xml", "at 10:00.xml"):
        assert_same_rows(scan_dump(spark, f"{tmp_path}/{name}"), product([name], PAGES))
    assert_same_rows(scan_dump(spark, f"{tmp_path}/*.crc"), product(names[2:4], PAGES))


def test_compression_codec_is_detected_from_content(spark, tmp_path):
    xml_bytes = f"<mediawiki>{''.join(PAGES)}</mediawiki>".encode()
    contents = {
        "second copy.xml.bz2.1": bz2.compress(xml_bytes),
        "unpacked.xml.bz2": xml_bytes,
        "repacked.xml.bz2": gzip.compress(xml_bytes),
        "packed.xml": bz2.compress(xml_bytes),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_same_rows(scan_dump(spark, str(tmp_path)), product(contents, PAGES))


def test_bzip2_end_of_stream_is_detected_at_any_bit_offset(spark, tmp_path):
    for size in range(200):
        compressed = bz2.compress(random.Random(size).randbytes(size))
        (tmp_path / f"{size} whole").write_bytes(compressed + bytes(size % 3))
        (tmp_path / f"{size} cut").write_bytes(compressed[:-7])
    files = inspect_files(spark, list_dump_files(spark, str(tmp_path)))
    assert len(files) == 400
    assert all(file[1:] == (".bz2", file.path.endswith("cut")) for file in files)


def test_scan_skips_only_sidecar_checksum_files(spark, tmp_path):
    for name in ("a.xml", ".a.xml.crc", ".alone.crc"):
        write_dump(tmp_path / name, PAGES[:1])
    # RawLocalFileSystem lists checksum files like an object store; the default one hides them.
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with settings(spark, raw_fs_conf):
        scanned = scan_dump(spark, str(tmp_path))
        assert_same_rows(scanned, product(["a.xml", ".alone.crc"], PAGES[:1]))


def test_scan_planning_does_not_read_files_on_driver(spark, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    for index in range(40):
        write_dump(tmp_path / f"{index}.xml", PAGES)
    bytes_before = get_bytes_read()
    scanned = scan_dump(spark, str(tmp_path))
    assert get_bytes_read() == bytes_before
    assert scanned.count() == 40 * len(PAGES) and get_bytes_read() > bytes_before
    assert not re.search("Exchange|Arrow|Python|Union", physical_plan(scanned))


def test_pages_are_delimited_only_by_closing_tag(spark, tmp_path):
    pages = [
        f"<page><title>T</title><revision><text>{text}</text></revision></page>"
        for text in ("<![CDATA[<page>]]>", "&lt;/page>", "a/page>b")
    ]
    assert_same_rows(
        scan_dump(spark, write_dump(tmp_path / "a", pages)), product("a", pages)
    )


def test_inspect_files_uses_safe_defaults_when_tail_is_unreadable(spark, tmp_path):
    dump = write_dump(tmp_path / "a.xml", PAGES)
    sizes = dict.fromkeys(
        [f"file:{dump}", f"other:{dump}", "other:/b.bz2"], getsize(dump)
    )
    assert {path: file_info for path, *file_info in inspect_files(spark, sizes)} == {
        f"file:{dump}": ["", False],
        f"other:{dump}": ["", True],
        "other:/b.bz2": [".bz2", False],
    }


@pytest.mark.parametrize(
    "stump", ["<page><title>Cut</title><ns>0</ns><id>1</id>", "<page>\n <ti"]
)
def test_truncated_last_page_is_malformed(spark, tmp_path, stump):
    (tmp_path / "dump.xml").write_text(f"<mediawiki>{PAGES[0]}\n{stump}")
    scanned = scan_dump(spark, f"{tmp_path}/dump.xml").select("page_xml")
    assert_same_rows(scanned, [(PAGES[0],), (stump,)])
    with pytest.raises(Exception, match="malformed page"):
        process_dump(spark, f"{tmp_path}/dump.xml", f"{tmp_path}/out")


@pytest.fixture
def broken_download(tmp_path):
    """Return a directory with a single truncated shard, and the shard's original pages."""
    pages = [
        page_xml(n, "T", wikitext=random.Random(n).randbytes(99).hex())
        for n in range(999)
    ]
    dump = tmp_path / "dump" / shard_name(1, 0, 998)
    write_dump(dump, pages)
    dump.write_bytes(dump.read_bytes()[:-5_000])
    return str(dump.parent), pages


def test_scan_fails_on_truncated_bzip2_file(spark, tmp_path, broken_download):
    dump_dir, _ = broken_download
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_shards(spark, dump_dir).count()
    with pytest.raises(SystemExit, match=f"cut off: .*{shard_name(1, 0, 998)}"):
        cli.main(["process-dump", dump_dir, f"{tmp_path}/out"])


def test_scan_fails_on_zero_filled_file(spark, tmp_path):
    (tmp_path / "dump.xml.bz2").write_bytes(bytes(10_000))
    with pytest.raises(EOFError, match="dump.xml.bz2"):
        scan_dump(spark, str(tmp_path))


@pytest.mark.parametrize("split_bytes", ["20011", "128m"])
def test_salvage_recovers_complete_blocks_from_truncated_file(
    spark, broken_download, split_bytes
):
    dump_dir, pages = broken_download
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        recovered = [
            row.page_xml for row in scan_dump(spark, dump_dir, salvage=True).collect()
        ]
        report = audit_dump_files(spark, dump_dir).collect()
    num_valid = len(recovered) - 1
    assert num_valid > 600 and sorted(recovered) == sorted(
        [*pages[:num_valid], "<page>"]
    )
    assert_same_rows(
        report, [(shard_name(1, 0, 998), num_valid + 1, 1, 0, num_valid - 1, 0, 0)]
    )


def test_audit_reports_every_file_without_failing(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    write_dump(dump_dir / "a.xml.bz2", PAGES[:4] + PAGES[:1] * 2)
    write_dump(dump_dir / "_b.xml", [*PAGES[2:], "<page>A & B</page>", "<page></page>"])
    write_dump(dump_dir / "feed.xml", [])
    (dump_dir / "cut.xml").write_text(
        f"<mediawiki>{PAGES[8]}{PAGES[0].removesuffix('</page>')}"
    )
    cli.main(["audit-dump", str(dump_dir), f"{tmp_path}/out"])
    expected = [
        ("a.xml.bz2", 6, 0, 1, 4, 2, 2),
        ("_b.xml", 9, 2, 3, 9, 0, 3),
        ("feed.xml", 0, 0, None, None, 0, 0),
        ("cut.xml", 2, 1, 9, 9, 0, 1),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_rejects_output_directory_containing_input_dump(spark, tmp_path):
    with pytest.raises(ValueError, match="inside"):
        process_dump(spark, write_dump(tmp_path / "dump.xml", PAGES), str(tmp_path))
    assert (tmp_path / "dump.xml").exists()


def test_unknown_date_preserves_existing_output(spark, tmp_path):
    write_dump(tmp_path / "dump" / shard_name(1, 1, 9), PAGES)
    existing_part = tmp_path / "out" / "part-earlier"
    write_dump(existing_part, [])
    with pytest.raises(SystemExit, match="no enwiki shards for 20990101"):
        cli.main(
            [
                "process-dump",
                f"{tmp_path}/dump",
                f"{tmp_path}/out",
                "--date",
                "20990101",
            ]
        )
    assert existing_part.exists()


@pytest.mark.parametrize("name", ["a dump+1%.xml", "dump.xml.bz2"])
@pytest.mark.parametrize("split_bytes", [9_973, 70_001])
def test_pages_are_read_exactly_once_across_splits(spark, tmp_path, name, split_bytes):
    rng = random.Random(0)
    pages = [
        page_xml(n, "é😀", wikitext=rng.randbytes(n % 300).hex()) for n in range(2000)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        scanned = scan_dump(spark, write_dump(tmp_path / name, pages))
        assert scanned.rdd.getNumPartitions() > 3
        assert_same_rows(scanned, [(name, page) for page in pages])


@pytest.mark.parametrize("split_bytes", [101, 997, 20_011])
def test_multistream_bzip2_file_is_splittable(spark, tmp_path, split_bytes):
    pages = [page_xml(n, f"Page {n}", wikitext="é" * (n % 40)) for n in range(600)]
    streams = (bz2.compress("\n".join(batch).encode()) for batch in batched(pages, 5))
    (tmp_path / "multistream.xml.bz2").write_bytes(b"".join(streams))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert_same_rows(scan_dump(spark, str(tmp_path)).select("page_xml"), zip(pages))


def test_scan_shards_filters_by_date_and_wiki(spark, tmp_path):
    matching = [shard_name(1, 1, 5), shard_name("", 6, 9)]
    excluded = [
        shard_name(1, 1, 5, "20240401"),
        shard_name("-multistream1", 1, 5),
        shard_name(1, 1, 5) + "-rss.xml",
        shard_name(1, 1, 5).replace("enwiki", "dewiki"),
        "enwiki-latest-pages-articles.xml.bz2",
    ]
    for name in matching + excluded:
        write_dump(tmp_path / name, PAGES[:1])
    assert_same_rows(
        scan_shards(spark, str(tmp_path)), [(name, PAGES[0]) for name in matching]
    )
    assert_same_rows(
        scan_shards(spark, str(tmp_path), "20240401"), [(excluded[0], PAGES[0])]
    )
    assert_same_rows(
        scan_shards(spark, str(tmp_path), wiki="dewiki"), [(excluded[3], PAGES[0])]
    )
    assert scan_shards(spark, str(tmp_path), "19990101").isEmpty()


def test_load_resumes_after_failure(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    table_dir = tmp_path / "table"
    first = shard_name(1, 1, 3, "20240401")
    second = shard_name(2, 5, 9)
    empty = shard_name(3, 10, 11)
    write_dump(dump_dir / first, PAGES[:4])
    write_dump(dump_dir / second, [*PAGES[4:], "<page></page>"])
    write_dump(dump_dir / empty, [])
    with pytest.raises(Exception, match="incomplete page"):
        load_dump_pages(spark, str(dump_dir), str(table_dir), shards_per_commit=1)

    uncommitted_partition = f"{table_dir}/pages/dump_date=latest/file_name={second}"
    spark.range(5, 7).toDF("page_id").write.parquet(uncommitted_partition)
    write_dump(dump_dir / first, ["<page>finished, so never read again</page>"])
    write_dump(dump_dir / second, PAGES[4:] + PAGES[-1:])
    expected = [
        (first, "20240401", 1, 3, 4, 2, 2, 1),
        (second, "latest", 5, 9, 6, 1, 3, 0),
        (empty, "latest", 10, 11, 0, 0, 0, 0),
    ]
    cli.main(["load-dump", str(dump_dir), str(table_dir)])
    assert_same_rows(load_dump_pages(spark, str(dump_dir), str(table_dir)), expected)
    loaded = read_loaded_pages(spark, str(table_dir)).select("page_id")
    assert_same_rows(loaded, [(page_id,) for page_id in [*range(1, 10), 9]])


def test_compare_dumps_reports_page_level_changes(spark, tmp_path):
    old = [(1, "Same", None, "a"), (2, "Gone", None, "ab")]
    new = [(1, "Same", None, "a"), (6, "Made", None, "😀")]
    old += [(3, "Old", None, "a"), (4, "R", None, "a")]
    new += [(3, "New", "X", None), (4, "R", "X", None)]
    old += [(5, "E", None, "a"), (7, "Twice", None, "b"), (7, "Twice", "X", None)]
    new += [(5, "E", None, "a😀"), (7, "Twice", None, "b"), (7, "Twice", None, "c")]
    dump_dir = tmp_path / "dump"
    for date, pages in (("20240401", old), ("latest", new)):
        xml = [
            page_xml(n, title, "0", redirect, text)
            for n, title, redirect, text in pages
        ]
        write_dump(dump_dir / shard_name(1, 1, 9, date), xml)
    expected = [
        (2, "removed", "Gone", None, -2),
        (3, "renamed", "Old", "New", -1),
        (4, "redirected", "R", "R", -1),
        (5, "edited", "E", "E", 1),
        (6, "added", None, "Made", 1),
    ]
    assert_same_rows(
        compare_dumps(spark, str(dump_dir), "20240401", "latest"), expected
    )
    cli.main(["diff-dumps", str(dump_dir), "20240401", "latest", f"{tmp_path}/out"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_compare_dumps_shuffles_digests_instead_of_text(spark, awkward_dir):
    pages = spark.read.parquet(f"{awkward_dir}/wiki_pages.parquet")
    versions = pages.selectExpr(
        "page_id", "ns = '0' AS is_new", "(title, redirect, wikitext) AS page"
    )
    plan = physical_plan(pair_page_summaries(versions))
    downstream_plan, _, summary_plan = plan.partition("Project")
    assert "Exchange" in downstream_plan and "wikitext" not in downstream_plan
    assert (
        "sha2(" in summary_plan
        and "Exchange" not in summary_plan
        and "Sort" not in summary_plan
    )
