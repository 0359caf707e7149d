"""Run Python functions on Arrow batches inside Spark tasks, in chunks small enough to fit in the CPU cache."""

import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.words import run_starts

PIECE_BYTES = 1 << 18
_ROW_BYTES = 64

Columns = Sequence[Sequence]


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors once, unless it was loaded from an archive Spark already distributed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-code.zip"
    )
    archive.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(os.fspath(archive))


def split_batch(texts: pa.Array, chunk_bytes: int = PIECE_BYTES) -> list[slice]:
    """Return slices that split a batch at row boundaries into chunks of about ``chunk_bytes`` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(int) + _ROW_BYTES)
    return [
        slice(start, end)
        for start, end in pairwise(
            [*run_starts(end_offsets // chunk_bytes), len(texts)]
        )
    ]


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise a worker retains its peak allocation across later jobs."""
    pa.default_memory_pool().release_unused()


def iter_rows(batch: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns as row tuples."""
    return zip(*[batch[name].to_pylist() for name in columns], strict=True)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema`` as lists or arrays."""
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to small batches of rows. The ``text`` column must not contain nulls."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in split_batch(batch["text"])
        )

    return map_partitions(df, process_chunks, schema)
