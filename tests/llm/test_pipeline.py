"""End-to-end tests for the document-to-token-ID pipeline on a synthetic corpus."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from linkcorpus.llm.fragments import tokenizer_path
from linkcorpus.runtime.scratch import materialize
from tests.llm.support import prose, split_words
from tests.support.comparing import assert_same_rows

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
}
QUESTION = "Which of the seven hills of the old city is the highest one?"


def write_tables(data_dir, **rows_by_table):
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_toxic_text(seed):
    words = split_words(prose(seed, 60)) + ["nitwit", "blockhead", "nitwit"]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [(n, prose(n, 120)) for n in range(200)]
    clean += [
        (200, prose(200, 100_000)),
        (None, "no id"),
        (201, " "),
        (5, "an id used twice"),
    ]
    dropped_by_stage = {
        "toxicity": [(n, make_toxic_text(n)) for n in range(300, 360)],
        "exact_dedup": [
            clean[0],
            (400, clean[1][1].strip()),
            (401, None),
            (402, ""),
            (None, None),
        ],
        "jaccard_join": [(500, clean[2][1] + "more"), (501, clean[200][1][5000:])],
        "decontamination": [(600, prose(600, 50) + QUESTION.upper())],
        "sentence_pieces": [],
    }
    rows = clean + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    labels = [(n, 0) for n in range(150)] + [(n, 1) for n in range(300, 340)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION), (2, None)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    conflicting_cols = dict.fromkeys(
        ["predicted", "document_key", "key", "n_hit", "ids"], F.lit(1)
    )
    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(SCHEMAS["documents"])
        assert_same_rows(docs_df.select("doc_id", "text"), rows)
        docs_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_cols), data_dir), name
        )
        for row in dropped_by_stage[name]:
            rows.remove(row)

    processor = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    assert_same_rows(
        [(row.doc_id, processor.decode(row.ids)) for row in docs_df.collect()], clean
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_and_blank_text(spark, tmp_path, name):
    rows = [(1, None), (2, ""), (3, " \n"), (None, None), (4, "a few words")]
    labels = [(1, 1), (4, 0)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION)]
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    expected = [rows[2], rows[4]] if name == "exact_dedup" else rows
    assert_same_rows(
        result_df.select("doc_id", "lang"), [(doc_id, None) for doc_id, _ in expected]
    )
    if name == "sentence_pieces":
        assert_same_rows(
            result_df.filter("size(ids) = 0").select("doc_id"), zip([1, 2, None])
        )


def test_interrupted_run_resumes_from_checkpoint(spark, tmp_path, monkeypatch):
    clean = [(n, prose(n, 120)) for n in range(150)]
    rows = [*clean, (200, clean[0][1]), (201, clean[1][1] + "more"), (202, QUESTION)]
    rows += [(n, make_toxic_text(n)) for n in range(300, 340)]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in rows]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION)]
    )

    def failing_stage(spark, docs_df, data_dir):
        raise InterruptedError

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    processor = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    output_rows = pq.read_table(tmp_path / "out" / "5_sentence_pieces").to_pylist()
    assert_same_rows(
        [(row["doc_id"], processor.decode(row["ids"])) for row in output_rows], clean
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
