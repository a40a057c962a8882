"""Runs Python work on whole texts in Arrow batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.session import ship_package
from moodline.sources.tables import spread, table_path

TEXT = "_moodline_text"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of texts, spread over the cluster if its files are fewer than the cores."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names.

    The driver reads the file and broadcasts it, so executors need no copy.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def by_size(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about ``limit`` bytes, one row at least."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    outputs: Sequence[T.StructField],
    setup: Callable[[], Callable[[list[str]], list]],
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Columns ``keep`` of every row and, after them, what ``setup()(texts)`` returns for it.

    ``setup`` runs once per task; the function it returns takes the texts of a
    slice (a null text is ``""``) and returns one Arrow array or list per field
    of ``outputs``.  An output replaces a kept column of the same name.
    """
    ship_package(df.sparkSession)
    fields = list(outputs)
    kept = [c for c in keep if c not in {f.name for f in fields}]
    source = df.select(*[F.col(c) for c in kept], F.col(text).cast("string").alias(TEXT))
    schema = T.StructType([source.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for batch in batches:
            for part in by_size(batch, TEXT, chunk_bytes):
                texts = ["" if x is None else x for x in part.column(TEXT).to_pylist()]
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(texts)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], schema.names)

    return source.mapInArrow(run, schema)


def lists(values: Sequence[Sequence[int]], kind: pa.DataType) -> pa.ListArray:
    """An Arrow array of lists from Python sequences of numbers."""
    ends = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=ends[1:])
    flat = np.fromiter((x for v in values for x in v), dtype=kind.to_pandas_dtype(), count=int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
