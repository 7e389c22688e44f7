"""Shared tokenizer utilities: vocabulary files and the token id format.

A sequence of ids is stored as one binary value of little-endian unsigned 32-bit integers. Spark can slice,
concatenate and checksum it natively, and a data loader can read it with `numpy.frombuffer(value, ID_DTYPE)`.
"""

import os
import struct
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length, substring

ID_DTYPE = np.dtype("<u4")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file as bytes to ship with tasks. Paths without a URI scheme are read locally."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_DTYPE.itemsize).cast("bigint")


def slice_ids(ids: Column | str, start: Column, length: Column) -> Column:
    """Return `length` ids starting at the zero-based index `start`."""
    return substring(
        ids,
        (start * ID_DTYPE.itemsize + 1).cast("int"),
        (length * ID_DTYPE.itemsize).cast("int"),
    )
