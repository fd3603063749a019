"""Run this package's Arrow functions in Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkcorpus.llm.arrays import lengths_to_offsets, mark_run_starts, to_struct_array
from linkcorpus.llm.rows import unique_column_name
from linkcorpus.runtime.files import hadoop_path
from linkcorpus.runtime.scratch import app_scratch_path

CHUNK_SIZE = 2 << 20

_shipped_to: set[str] = set()


def _sources(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(resources.files("linkcorpus"), "linkcorpus"):
            archive.writestr(name, source)
    path = app_scratch_path(spark, "library") + ".zip"
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


@lru_cache(maxsize=1)
def kept_in_worker[T](build: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``build(*arguments)``, cached across a worker's tasks until another value evicts it.

    Workers outlive jobs, so a separate cache for each operator would accumulate memory.
    """
    return build(*arguments)


def chunk_slices(column: pa.Array, size: int = CHUNK_SIZE) -> list[slice]:
    """Return row slices of about ``size`` bytes or list elements each, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(mark_run_starts(row_offsets // size)).tolist(),
        len(column),
    ]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of one column, to bound memory usage."""
    for batch in batches:
        for chunk in chunk_slices(batch[column], size):
            yield batch[chunk]


def map_batches(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Ship this package to the executors, then apply ``function`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def with_computed_columns(
    df: DataFrame, input_cols: Sequence[str], compute: Callable[..., dict], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``input_cols``.

    Existing columns with the same names are replaced. Only the input columns leave the JVM, and
    the first one determines the chunk boundaries.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    output_cols = return_type.names

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0)):
                computed = compute(*batch[chunk].flatten())
                yield to_struct_array(**{name: computed[name] for name in output_cols})

    # Mark the UDF nondeterministic so the optimizer does not repeat it in a filter on its result.
    compute_udf = F.arrow_udf(compute_chunks, return_type).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    df = df.withColumn(result_col, compute_udf(F.struct(*input_cols)))
    return df.drop(*output_cols).select("*", f"{result_col}.*").drop(result_col)
