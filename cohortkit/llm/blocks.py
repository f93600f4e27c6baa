"""Rows in blocks that meet by bucket.

An index gives each row a bucket and keeps rows of one bucket in blocks of
bounded size. Queries go to the buckets that they want to look at, in blocks
of their own, so a search compares two blocks at a time. A bucket of any size
is spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

# Vectors of a block; other rows lie in blocks as large as Arrow's batches.
BLOCK_VECTORS = 2048


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def sample(vectors: DataFrame, size: int) -> tuple[DataFrame, int, np.ndarray, list]:
    """Those of ``vectors(id, vector, ...)`` that can be compared, their number, and a sample with the rows behind it.

    Vectors of a length that fewer vectors have than another are left out,
    as there is no distance between them and the others. The sample holds up
    to ``size`` rows, chosen by the hash of their ids.
    """
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors, 0, np.zeros((0, 1)), []
    vectors = vectors.where(F.size("vector") == lengths["length"])
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(size).collect()
    return vectors, lengths["count"], np.array([r["vector"] for r in rows], float).reshape(len(rows), -1), rows


def _pack(rows: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring rows of a partition with the same keys as one row: arrays of their values, and a matrix of doubles."""
    fields = [rows.schema[k] if k in keys else
              StructField(k, BinaryType() if k == "vector" else ArrayType(rows.schema[k].dataType)) for k in rows.columns]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            new = np.arange(len(batch)) % (BLOCK_VECTORS if "vector" in batch.schema.names else len(batch)) == 0
            for key in keys:
                values = batch[key].to_numpy(zero_copy_only=False)
                new[1:] |= values[1:] != values[:-1]
            starts = np.flatnonzero(new)
            edges = pa.array(np.append(starts, len(batch)), pa.int32())
            columns = []
            for name in batch.schema.names:
                if name in keys:
                    columns.append(batch[name].take(pa.array(starts)))
                elif name == "vector":
                    matrix = batch[name].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(float)
                    columns.append(pa.array([part.tobytes() for part in np.split(matrix, starts[1:])], pa.binary()))
                else:
                    columns.append(pa.ListArray.from_arrays(edges, batch[name]))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.sortWithinPartitions(*keys).mapInArrow(blocks, StructType(fields))


def pack_index(rows: DataFrame) -> DataFrame:
    """``rows(id, bucket, ...)`` in blocks: one row per block, with the partition it lies in as ``place``.

    Partitions are ranges of buckets and hashed ids, so a large bucket fills
    several of them.
    """
    ranges = rows.repartitionByRange("bucket", F.xxhash64("id"))
    return _pack(ranges.withColumn("place", F.spark_partition_id()), "place", "bucket")


def meet(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of ``index`` beside the blocks of ``queries(bucket, ...)`` that look into its bucket.

    Columns of queries get the prefix ``q_``. Queries for buckets that don't
    exist fall away.
    """
    places = index.select("place", "bucket").distinct()
    asked = _pack(queries.join(places, "bucket").repartition("place", "bucket"), "place", "bucket")
    renamed = asked.withColumnsRenamed({c: f"q_{c}" for c in queries.columns if c != "bucket"})
    return index.join(renamed, ["place", "bucket"])


def matrix(values: bytes, rows: int) -> np.ndarray:
    """The matrix of a block with so many rows."""
    return np.frombuffer(values).reshape(rows, -1)


def first_of_each(groups: np.ndarray, order: tuple[np.ndarray, ...], top: int) -> np.ndarray:
    """Places of the first ``top`` elements of each group, sorted by the keys of ``order``, the weightiest first."""
    placed = np.lexsort((*order[::-1], groups))
    starts = np.flatnonzero(np.diff(groups[placed], prepend=-1))
    rank = np.arange(len(placed)) - np.repeat(starts, np.diff(np.append(starts, len(placed))))
    return placed[rank < top]
