"""Class logits from a user-supplied neural network (an ONNX graph), in batches.

The graph takes ``input_ids`` and ``attention_mask`` (int64, batch x length)
and returns ``logits`` (batch x classes).  Rows arrive as unpadded id arrays
(see ``moodline.operators.encode``); each Arrow batch is cut into groups of
``batch_size`` rows and every group is padded to its own longest row, as
dynamic padding does.  The graph file is shipped to executors with
``addFile`` and each Python worker opens it once, single-threaded so that
Spark's task slots stay the unit of parallelism.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.session import ship_package

_SESSIONS: dict[str, object] = {}


def _session(name: str):
    """The worker's inference session for a shipped graph, opened on first use."""
    sess = _SESSIONS.get(name)
    if sess is None:
        import onnxruntime as ort

        opts = ort.SessionOptions()
        opts.intra_op_num_threads = 1
        opts.inter_op_num_threads = 1
        sess = ort.InferenceSession(SparkFiles.get(name), opts, providers=["CPUExecutionProvider"])
        _SESSIONS[name] = sess
    return sess


def run_graph(sess, ids: list, pad_id: int) -> np.ndarray:
    """Logits for one group of id arrays, padded to the group's longest row."""
    longest = max(len(x) for x in ids)
    arr = np.full((len(ids), longest), pad_id, dtype=np.int64)
    mask = np.zeros((len(ids), longest), dtype=np.int64)
    for i, x in enumerate(ids):
        arr[i, : len(x)] = x
        mask[i, : len(x)] = 1
    (out,) = sess.run(["logits"], {"input_ids": arr, "attention_mask": mask})
    return np.asarray(out, dtype=np.float64)


def neural_logits(
    df: DataFrame, graph_path: str, ids: str = "input_ids", pad_id: int = 0, batch_size: int = 32, out: str = "logits"
) -> DataFrame:
    """Add ``out`` = the network's logits for every row's id array (null ids give null)."""
    spark = df.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(graph_path)
    name = os.path.basename(graph_path)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sess = _session(name)
        for series in batches:
            result: list = [None] * len(series)
            present = [i for i, x in enumerate(series) if x is not None]
            for start in range(0, len(present), batch_size):
                group = present[start : start + batch_size]
                z = run_graph(sess, [np.asarray(series.iloc[i], dtype=np.int64) for i in group], pad_id)
                for j, i in enumerate(group):
                    result[i] = z[j].tolist()
            yield pd.Series(result, dtype=object)

    col: Column = F.col(ids)
    return df.withColumn(out, logits(col))
