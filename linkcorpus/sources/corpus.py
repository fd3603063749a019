"""Write, read and validate a corpus stored as JSON lines of ``title, text, links``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcorpus.functions.sql import identifier, let
from linkcorpus.functions.text import is_valid_span
from linkcorpus.operators.pages import article_records
from linkcorpus.schemas import LINKS, RECORD
from linkcorpus.sources.json_fallback import read_records

OK = "ok"
MALFORMED = "malformed"
BAD_SCHEMA = "bad_schema"
BAD_SPAN = "bad_span"

_RECORD_TYPE = f"struct<title: string, text: string, links: {LINKS}>"
_KEEP_NULL_KEYS = {"ignoreNullFields": "false"}


def to_json_lines(articles: DataFrame) -> DataFrame:
    """Serialise each article as one line of JSON in column ``value``, for any text sink."""
    record = F.struct("title", "text", "links")
    return article_records(articles).select(
        F.to_json(record, _KEEP_NULL_KEYS).alias("value")
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write all columns as gzip JSON-lines files, including null fields."""
    df.write.options(**_KEEP_NULL_KEYS).json(path, mode=mode, compression="gzip")


def write_articles(articles: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a corpus as gzip JSON lines, overwriting the output directory by default."""
    write_json_lines(article_records(articles), path, mode)


def read_articles(spark: SparkSession, path: str, schema: str = RECORD) -> DataFrame:
    """Read a published corpus. A malformed line fails the job; see :func:`validate_json_lines`."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _has_type(value: str, key: str, type_pattern: str) -> str:
    return f"(schema_of_variant(variant_get({value}, '$.{key}')) LIKE '{type_pattern}')"


def _is_int32(value: str, key: str) -> str:
    in_range = f"try_variant_get({value}, '$.{key}', 'int') IS NOT NULL"
    return f"{_has_type(value, key, 'BIGINT')} AND {in_range}"


def _parse_json_object(line: str) -> str:
    """Build SQL that parses the line as a variant if it is exactly one JSON object, else null.

    Spark's parser stops after the first value, so the line is wrapped in an array and followed
    by a sentinel. Any trailing content makes the sentinel check fail.
    """
    return let(
        {"pair": f"try_parse_json(concat('[', {line}, ',', xxhash64({line}), ']'))"},
        f"""IF({line} RLIKE '^[ \\t\\r\\n]*+[{{]'
               AND try_variant_get(pair, '$[1]', 'bigint') = xxhash64({line}),
               variant_get(pair, '$[0]'), NULL)""",
    )


def _to_typed_record(json: str) -> str:
    """Build SQL that casts the object to a record if all fields have the right type, else null."""
    is_link = " AND ".join(
        [
            _has_type("link", "target", "STRING"),
            _is_int32("link", "start"),
            _is_int32("link", "stop"),
        ]
    )
    return f"""
        IF({_has_type(json, "title", "STRING")} AND {_has_type(json, "text", "STRING")}
           AND forall(try_variant_get({json}, '$.links', 'array<variant>'), link -> {is_link}),
           try_cast({json} AS {_RECORD_TYPE}), NULL)"""


def _has_valid_spans(record: str) -> str:
    return let(
        {
            "text_length": f"length({record}.text)",
            "spans": f"sort_array(transform({record}.links, link -> (link.start, link.stop)))",
        },
        f"""
        forall(spans, span -> {is_valid_span("span.start", "span.stop", "text_length")})
        AND size(filter(spans, (span, i) -> get(spans, i + 1).start < span.stop)) = 0""",
    )


def validate_json_lines(lines: DataFrame, column: str = "json_line") -> DataFrame:
    """Validate a column of JSON lines and add ``status, title, text, links``.

    The status is the first that applies: *malformed* (not one JSON object), *bad_schema* (a key
    is missing, null or of the wrong type), *bad_span* (a span is empty, out of bounds or overlaps
    another) or *ok*. The parsed fields are null unless the status is ok. For duplicate keys, the
    last value is used.

    Lines are parsed in the JVM; only rejected lines fall back to a Python parser that does not
    have the same limits.
    """
    line = identifier(column)
    jvm_parse_expr = let(
        {"json": _parse_json_object(line)},
        f"(json IS NOT NULL AS is_object, {_to_typed_record('json')} AS record)",
    )
    fallback_udf = F.arrow_udf(
        read_records, f"is_object boolean, record {_RECORD_TYPE}"
    )
    validation_expr = let(
        {
            "reading": "coalesce(_second, _first)",
            "verdict": f"""
                CASE WHEN NOT reading.is_object THEN '{MALFORMED}'
                     WHEN reading.record IS NULL THEN '{BAD_SCHEMA}'
                     WHEN {_has_valid_spans("reading.record")} THEN '{OK}'
                     ELSE '{BAD_SPAN}' END""",
            "kept": f"IF(verdict = '{OK}', reading.record, NULL)",
        },
        "struct(verdict AS status, kept.title AS title, kept.text AS text, kept.links AS links)",
    )
    return (
        lines.selectExpr("*", f"explode(array({jvm_parse_expr})) AS _first")
        .withColumn(
            "_second", fallback_udf(F.expr(f"IF(_first.is_object, NULL, {line})"))
        )
        .selectExpr("*", f"inline(array({validation_expr}))")
        .drop("_first", "_second")
    )
