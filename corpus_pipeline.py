"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return only the columns
of ``documents``. A row is never dropped solely because a column is null, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from linkcorpus.llm.decontamination import find_benchmark_leaks
from linkcorpus.llm.exact_dedup import drop_exact_duplicates
from linkcorpus.llm.fragments import tokenizer_path
from linkcorpus.llm.jaccard_join import JaccardSettings, drop_near_duplicates
from linkcorpus.llm.sentence_pieces import encode_pieces
from linkcorpus.llm.tables import prefer_small_batches, table, read_training_labels
from linkcorpus.llm.toxicity import fit_toxicity, score_toxicity
from linkcorpus.runtime.files import exists
from linkcorpus.runtime.scratch import scratch_path, scratch_scope, write_and_read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    prefer_small_batches(docs.sparkSession)
    return docs.select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and drop flagged rows. Null and empty texts are kept."""
    docs = _documents(docs)
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return score_toxicity(docs, model).filter("predicted = 0").select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest ID.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Texts without words are never matched and are kept, one row per ID.
    """
    return drop_near_duplicates(
        _documents(docs), JaccardSettings(shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or an entire shorter item.

    The whole document is dropped because the answer to a leaked question often appears nearby.
    Null and empty texts are kept.
    """
    leaks = find_benchmark_leaks(_documents(docs), table(spark, sf_dir, "benchmark"))
    return leaks.filter("n_hit = 0").select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its four best segmentations. Null or empty text has no token IDs."""
    model_file = tokenizer_path("piece_bpe_32k.model")
    return encode_pieces(_documents(docs), model_file, n_best=4).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's output as Parquet.

    Each stage writes to a subdirectory of ``output_dir``, and a rerun with the same directory
    resumes after the last completed stage. If it is omitted, outputs last until the session ends.
    """
    base_dir = output_dir or scratch_path(spark, "pipeline")
    paths = [
        f"{base_dir}/{number}_{name}" for number, (name, _) in enumerate(STAGES, 1)
    ]
    completed = (
        number
        for number, path in enumerate(paths, 1)
        if exists(spark, f"{path}/_SUCCESS")
    )
    last_completed = max(completed, default=0)
    docs = (
        spark.read.parquet(paths[last_completed - 1])
        if last_completed
        else table(spark, sf_dir, "documents")
    )
    for path, (_, stage) in zip(paths[last_completed:], STAGES[last_completed:]):
        with scratch_scope(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), path)
    return docs
