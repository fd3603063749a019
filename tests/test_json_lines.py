"""Test validation of stored JSON lines. The invalid lines are synthetic test data."""

from linkcorpus.sources.corpus import validate_json_lines
from tests.support.comparing import assert_same_rows


def make_json_line(*spans, title='"T"', target='"u"'):
    links = ", ".join(
        f'{{"target": {target}, "start": {start}, "stop": {stop}}}'
        for start, stop in spans
    )
    return f'{{"title": {title}, "text": "a\\ud83d\\ude00c", "links": [{links}]}}'


def line_with_extra_fields(fields):
    return f"{make_json_line((0, 1))[:-1]}, {fields}}}"


DUPLICATE_KEYS = '"x": 1, "x": 2'

LINES = {
    "ok": [
        line_with_extra_fields(DUPLICATE_KEYS),
        line_with_extra_fields('"x": {"a": 1, "a": "]}"}'),
        line_with_extra_fields(f'"x": {"[" * 1_100}{"]" * 1_100}'),
        line_with_extra_fields('"x": {' * 50_000 + "}" * 50_000),
        line_with_extra_fields(f'"x": {"9" * 5_000}'),
        make_json_line(),
        f" {make_json_line((0, 3))}\r\n",
        make_json_line((1, 3), (0, 1)),
        '{"links": [], "extra": [1e999, {"a": null}], "text": "", "\\u0074itle": ""}',
    ],
    "malformed": [
        line_with_extra_fields(f'"x": {"[" * 1_100}1 2{"]" * 1_100}'),
        line_with_extra_fields(f'"x": {"[" * 1_100}{"]" * 1_099}}}'),
        line_with_extra_fields(f'{DUPLICATE_KEYS}, "y": Infinity'),
        line_with_extra_fields(DUPLICATE_KEYS) + "{}",
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{",
            f"[{make_json_line()}]",
            make_json_line()[:-1],
        ),
        *(
            make_json_line() + suffix
            for suffix in (
                " x",
                make_json_line(),
                f",{make_json_line()}",
                "]",
                ",1]",
                "}",
                ",",
            )
        ),
        make_json_line(title="'T'"),
        make_json_line(title='"a\tb"'),
        make_json_line(("01", 2)),
        make_json_line(("NaN", 2)),
    ],
    "bad_schema": [
        line_with_extra_fields('"title": 7'),
        *(
            line_with_extra_fields(make_json_line((0, stop))[1:-1])
            for stop in ("true", "1.0", 2**31)
        ),
        "{}",
        '{"title": "T", "text": "t"}',
        '{"Title": "T", "text": "t", "links": []}',
        *(
            make_json_line().replace("[]", links)
            for links in ("null", '"[]"', "{}", "[null]", "[1]", "[[]]")
        ),
        *(make_json_line(title=title) for title in ("null", "1", "true", '["T"]')),
        *(
            make_json_line((0, stop))
            for stop in ('"1"', "1.0", "1e0", "true", "null", 2**31, 10**30)
        ),
        make_json_line((0, 1), target="7"),
    ],
    "bad_span": [
        line_with_extra_fields('"text": ""'),
        *(
            make_json_line(span)
            for span in [(-1, 1), (1, 1), (2, 1), (0, 4), (0, 2**31 - 1)]
        ),
        make_json_line((0, 2), (1, 3)),
        make_json_line((0, 1), (2, 3), (0, 1)),
    ],
}


def test_each_line_gets_first_applicable_status(spark):
    expected = [(text, status) for status, texts in LINES.items() for text in texts]
    lines_df = spark.createDataFrame([row[:1] for row in expected], "json_line string")
    validated_rows = validate_json_lines(lines_df).collect()
    assert_same_rows([row[:2] for row in validated_rows], expected)
    assert all(
        (value is None) == (row.status != "ok")
        for row in validated_rows
        for value in row[2:]
    )


def test_duplicate_key_uses_last_value(spark):
    lines_df = spark.createDataFrame(
        [(line_with_extra_fields('"title": "U"'),)], "json_line string"
    )
    validated_df = validate_json_lines(lines_df).drop("json_line")
    assert_same_rows(validated_df, [("ok", "U", "a😀c", [("u", 0, 1)])])


def test_very_long_text_is_valid(spark):
    record_expr = """concat('{"title": "T", "links": [], "text": "', repeat('a', int(id)), '"}')"""
    lines_df = spark.range(21_000_000, 21_000_001, numPartitions=1).selectExpr(
        f"{record_expr} AS json_line"
    )
    validated_df = validate_json_lines(lines_df).selectExpr("status", "length(text)")
    assert_same_rows(validated_df, [("ok", 21_000_000)])
