"""Shared helpers: checkpoints, broadcast values and packed arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarn.operators.common import spread
from tarn.session import checkpoint_root, configure

_ZSTD = pa.Codec("zstd", compression_level=1)


def prepare(df: DataFrame) -> DataFrame:
    """``df`` over at least as many tasks as there are cores, its package known to the executors."""
    configure(df.sparkSession)
    return spread(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the folder of ``spark.checkpoint.dir``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def partitions(spark: SparkSession, size: int, each: int) -> int:
    """So many partitions that each holds about ``each`` of ``size``, and no core is idle."""
    return max(spark.sparkContext.defaultParallelism, -(-size // each))


def pack(values: np.ndarray) -> bytes:
    """An integer array, compressed; bytes of equal weight lie together, which compresses small numbers well."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + _ZSTD.compress(raw, asbytes=True)


def unpack(packed: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    raw = np.frombuffer(_ZSTD.decompress(packed[8:], size, asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()
