"""Helpers for running vectorised Python on executors in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import hourmill
from hourmill.llm.expressions import null_to_empty, expand_struct
from hourmill.llm.texts import Texts
from hourmill.sources.folders import create_scratch_folder

SLICE_BYTES = 1 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(hourmill.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit already distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "library")
    folder.create_file(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path_of(f"{folder.name}.zip"))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of up to ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets, start = Texts.of(texts).offsets, 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column using :func:`slice_by_bytes`."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], threshold: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``threshold``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= threshold:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def add_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``metrics_fn`` to slices of ``text`` and add the columns declared in ``schema_ddl``.

    Only ``text`` is sent to Python, with nulls as empty strings. Existing columns with the same
    names are overwritten.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield pa.record_batch(
                    list(metrics_fn(texts[row_slice])), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    udf = F.arrow_udf(measure_batches, schema).asNondeterministic()
    return expand_struct(docs, udf(F.make_valid_utf8(null_to_empty("text"))))
