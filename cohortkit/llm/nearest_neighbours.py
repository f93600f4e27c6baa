"""Nearest vectors by multiprobe p-stable hashing.

Random projections cut the space into slots, and a vector's slots in a few
projections make its bucket. The distance between two projections is normal,
as wide as the distance between the vectors, which gives the chance that a
neighbour lies in any bucket near the query's own. Queries first look into
their own bucket of each table. The distances found there tell how many other
buckets they have to visit, the likeliest first, to find their neighbours with
a given chance. So dense regions take few probes and sparse ones many, with
the same recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.blocks import first_of_each, is_finite, matrix, meet, pack_index, sample
from cohortkit.llm.graphs import materialize
from cohortkit.sources.tables import load_table

TOP = 10
SEED = 42
TABLES = 2
# The chance to visit the bucket of a neighbour in one table at least.
SUCCESS = 0.97
# Vectors that widths and numbers of projections are fitted on.
SAMPLE_ROWS = 2048
# Vectors in the bucket of an average one.
BUCKET_VECTORS = 4096
# Slots are so many standard deviations of the projections wide.
WIDTH = 1.5
MAX_PROJECTIONS = 24

_HITS_DDL = "query_id long, vec_id long, score double"
_normal = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), otypes=[float])


@dataclass
class _Hashes:
    """The tables' projections (tables x projections x length), their offsets, slot widths, and multipliers of slots."""

    directions: np.ndarray
    offsets: np.ndarray
    widths: np.ndarray
    multipliers: np.ndarray

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie in each projection (vectors x tables x projections), in slot widths."""
        return np.einsum("vd,tpd->vtp", vectors, self.directions, optimize=True) / self.widths + self.offsets

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        slots = np.floor(self.places(vectors)).astype(np.int64)
        return (slots * self.multipliers).sum(2) + np.arange(TABLES)

    def probes(self, vector: np.ndarray, reach: float) -> np.ndarray:
        """The buckets to visit for neighbours at a distance of ``reach``, the likeliest first, without the vector's own."""
        enough = 1 - (1 - SUCCESS) ** (1 / TABLES)
        found = []
        for table, places in enumerate(self.places(vector[None])[0]):
            chances, buckets = np.ones(1), np.full(1, table)
            for place, width, multiplier in zip(places, self.widths[table], self.multipliers[table]):
                spread = reach / width
                slots = np.arange(math.floor(place - 4 * spread), math.floor(place + 4 * spread) + 1)
                edges = _normal((np.append(slots, slots[-1] + 1) - place) / max(spread, 1e-9))
                chances = np.outer(chances, np.diff(edges)).ravel()
                buckets = np.add.outer(buckets, slots * multiplier).ravel()
                # the least likely buckets are dropped as long as they hardly matter together
                order = np.argsort(-chances, kind="stable")
                order = order[:1 + np.searchsorted(np.cumsum(chances[order]), chances.sum() * (1 - 0.01 / len(places)))]
                chances, buckets = chances[order], buckets[order]
            found.append(buckets[:1 + np.searchsorted(np.cumsum(chances), enough)])
        return np.setdiff1d(np.concatenate(found), self.buckets(vector[None])[0])


def _fit(vectors: np.ndarray, count: int) -> _Hashes:
    """Projections for ``count`` vectors like the sampled ones: as many as it takes to fill buckets evenly."""
    pick = np.random.default_rng(SEED)
    directions = pick.standard_normal((TABLES, MAX_PROJECTIONS, vectors.shape[1]))
    offsets = pick.random((TABLES, MAX_PROJECTIONS))
    multipliers = pick.integers(-2 ** 62, 2 ** 62, (TABLES, MAX_PROJECTIONS)) * 2 + 1
    projected = np.einsum("vd,tpd->vtp", vectors, directions, optimize=True)
    widths = WIDTH * projected.std(0) if len(vectors) else np.ones((TABLES, MAX_PROJECTIONS))
    widths[widths == 0] = 1
    together, n = count, 0
    while together > BUCKET_VECTORS and n < MAX_PROJECTIONS:
        slots = np.floor(projected[:, 0, n] / widths[0, n] + offsets[0, n])
        together *= np.square(np.unique(slots, return_counts=True)[1] / len(slots)).sum()
        n += 1
    return _Hashes(directions[:, :n], offsets[:, :n], widths[:, :n], multipliers[:, :n])


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def _buckets(hashes: _Hashes, vector: Column) -> Column:
    @F.arrow_udf("array<long>")
    def own(vectors: pa.Array) -> pa.Array:
        return pa.array(list(hashes.buckets(_rows(vectors))), pa.list_(pa.int64()))

    return own(vector)


def _probes(hashes: _Hashes, vector: Column, reach: Column) -> Column:
    @F.arrow_udf("array<long>")
    def others(vectors: pa.Array, reaches: pa.Array) -> pa.Array:
        return pa.array([hashes.probes(v, r) for v, r in zip(_rows(vectors), reaches.to_numpy())], pa.list_(pa.int64()))

    return others(vector, reach)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The nearest ``top`` vectors of a block for each query: places of both, and distances."""
    squares = (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1)
    rough = squares - 2 * queries @ vectors.T
    rough[query_ids[:, None] == ids] = np.inf
    last = np.partition(rough, top - 1, axis=1)[:, top - 1:top] if len(ids) > top else np.inf
    query, near = np.nonzero((rough <= last + 1e-9 * squares) & (rough < np.inf))
    # products only rule vectors out; the rest get their exact distances, a bounded number at a time
    step = max(1, 4_000_000 // vectors.shape[1])
    exact = np.concatenate([np.zeros(0), *(np.sqrt(((queries[query[i:i + step]] - vectors[near[i:i + step]]) ** 2).sum(1))
                                           for i in range(0, len(query), step))])
    best = first_of_each(query, (exact, ids[near]), top)
    return query[best], near[best], exact[best]


def _search(index: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """(query_id, vec_id, score): the nearest vectors in the buckets that each of ``queries(query_id, bucket, vector)`` visits."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                query_ids, ids = (batch[c][block].values.to_numpy() for c in ("q_query_id", "id"))
                asked, vectors = (matrix(batch[c][block].as_py(), len(n)) for c, n in (("q_vector", query_ids), ("vector", ids)))
                query, near, score = _nearest(asked, query_ids, vectors, ids, top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[near]), pa.array(score)], ["query_id", "vec_id", "score"])

    return meet(index, queries).select("id", "vector", "q_query_id", "q_vector").mapInArrow(search, _HITS_DDL)


def _best(hits: DataFrame, top: int) -> DataFrame:
    """The nearest ``top`` different vectors of each query, ranked. Both tables may have found a vector."""
    found = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= top)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, top: int = TOP, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the nearest ``top`` of ``vectors`` for each of ``queries``.

    ``score`` is the Euclidean distance; equal ones are ranked by id. A
    query doesn't find rows with its own id. Vectors that are null, zero or
    hold null or non-finite components take no part, nor do those without
    an id or of another length than most. Every other vector is indexed. Of
    repeated ids the nearest vector counts; queries that share an id are
    searched for together. Other columns are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    candidates, count, sampled, _ = sample(usable(vectors), SAMPLE_ROWS)
    hashes = _fit(sampled, count)
    index = materialize(pack_index(candidates.select("id", "vector", F.explode(_buckets(hashes, F.col("vector"))).alias("bucket"))))

    asked = usable(queries).where(F.size("vector") == sampled.shape[1]).withColumnRenamed("id", "query_id")
    near = materialize(_search(index, asked.select("query_id", "vector", F.explode(_buckets(hashes, F.col("vector"))).alias("bucket")), top))
    # a query that found too few has to look everywhere that vectors lie
    farthest = 2 * float(np.sqrt((sampled ** 2).sum(1).max(initial=0)))
    reach = _best(near, top).groupBy("query_id").agg(F.when(F.count("*") == top, F.max("score")).alias("reach"))
    probes = asked.join(reach, "query_id", "left").select("query_id", "vector", F.explode(
        _probes(hashes, F.col("vector"), F.coalesce("reach", F.lit(farthest)))).alias("bucket"))
    return _best(near.union(_search(index, probes, top)), top)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of each embedding whose id is divisible by 100."""
    vectors = load_table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
