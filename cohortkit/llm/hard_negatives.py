"""Hard negatives: vectors of another label that score almost as high as a positive.

Scores are inner products. With one more component, all candidates get the
same norm; they then lie on a sphere, where the inner product falls with the
angle to the anchor. A cover tree over these angles splits the candidates by
pivots first and into ever smaller caps within each block. The covering angle
of a node bounds the scores below it, so a search passes by nodes that lie
outside its windows of scores or can't reach the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.blocks import first_of_each, is_finite, matrix, meet, pack_index, sample
from cohortkit.llm.graphs import materialize
from cohortkit.sources.tables import load_table

POSITIVES = 5
NEGATIVES = 5
# Negatives score at least so many hundredths of the positive's score.
LEAST_PERCENT = 80

# Pivots at the top of the tree, and the vectors that they are chosen from.
PIVOTS = 32
SAMPLE_ROWS = 2048
LEAF_ROWS = 32
# Rows whose scores are computed at a time, for all anchors of a block.
ROWS_AT_A_TIME = 512

_INDEX_DDL = ("place int, bucket long, id array<long>, label array<long>, vector binary, parents array<int>, "
              "starts array<int>, stops array<int>, covers array<double>")
_HITS_DDL = "anchor_id long, number int, vec_id long, score double"


def _on_sphere(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors of a norm up to ``norm`` with one more component, scaled to length 1."""
    missing = np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, missing]) / norm


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _bounds(cosines: np.ndarray, covers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that a node can hold for each anchor, with an allowance for rounding.

    Takes the cosine of the angle between each anchor and node, to which the
    node's covering angle is added and from which it is subtracted.
    """
    cosines = np.clip(cosines, -1, 1)
    along, across = cosines * np.cos(covers), np.sqrt(1 - cosines ** 2) * np.sin(covers)
    least = np.where(cosines <= -np.cos(covers), -1, along - across)
    greatest = np.where(cosines >= np.cos(covers), 1, along + across)
    return (least - 1e-6) * lengths[:, None], (greatest + 1e-6) * lengths[:, None]


def _choose_pivots(points: np.ndarray) -> np.ndarray:
    """Points far from each other: each next one is the farthest from those before."""
    chosen = points[:1]
    nearest = points @ chosen.T
    while len(chosen) < min(PIVOTS, len(points)) and nearest.min() < 1 - 1e-9:
        chosen = np.vstack([chosen, points[nearest.argmin()]])
        nearest = np.maximum(nearest, (points @ chosen[-1])[:, None])
    return chosen


def _grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A cover tree over points of the sphere: their order, and (parent, start, stop, covering angle) of every node.

    A node is a range of points around the first of them. Its children
    cover it by caps of half its own covering angle, around points that lie
    farther apart than that. Parents come before their children.
    """
    cosines = points @ points.T
    order, nodes = [], []
    waiting = [(-1, np.arange(len(points)))]
    while waiting:
        parent, members = waiting.pop()
        cover = float(_angle(cosines[members[0], members].min()))
        node = len(nodes)
        nodes.append([parent, len(order), len(order) + len(members), cover])
        if len(members) <= LEAF_ROWS or cover < 1e-6:
            order.extend(members)
            continue
        near = np.cos(cover / 2)
        caps = []
        while len(members):
            covered = cosines[members[0], members] >= near
            covered[0] = True
            caps.append((node, members[covered]))
            members = members[~covered]
        # depth first, in order, so that every node stays one range
        waiting.extend(reversed(caps))
    return np.array(order), np.array(nodes)


def _plant(norm: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block of vectors in the order of its cover tree."""
    for batch in batches:
        for block in range(len(batch)):
            ids, labels = (batch[c][block].values.to_numpy() for c in ("id", "label"))
            vectors = matrix(batch["vector"][block].as_py(), len(ids))
            order, nodes = _grow(_on_sphere(vectors, norm))
            columns = {"place": batch["place"][block].as_py(), "bucket": batch["bucket"][block].as_py(), "id": ids[order],
                       "label": labels[order], "vector": vectors[order].tobytes(), "parents": nodes[:, 0].astype("i4"),
                       "starts": nodes[:, 1].astype("i4"), "stops": nodes[:, 2].astype("i4"), "covers": nodes[:, 3]}
            yield pa.RecordBatch.from_pydict({name: [value] for name, value in columns.items()},
                                             pa.schema([("place", pa.int32()), ("bucket", pa.int64()), ("id", pa.list_(pa.int64())),
                                                        ("label", pa.list_(pa.int64())), ("vector", pa.binary()),
                                                        *((c, pa.list_(pa.int32())) for c in ("parents", "starts", "stops")),
                                                        ("covers", pa.list_(pa.float64()))]))


class _Tree:
    """A block of the index."""

    def __init__(self, row: dict, norm: float):
        self.ids, self.labels = np.array(row["id"]), np.array(row["label"])
        self.vectors, self.norm = matrix(row["vector"], len(self.ids)), norm
        self.parents, self.starts, self.stops = (np.array(row[c]) for c in ("parents", "starts", "stops"))
        self.covers = np.array(row["covers"])
        self.is_leaf = np.ones(len(self.parents), bool)
        self.is_leaf[self.parents[1:]] = False

    def _leaves(self, anchors: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaves that may hold scores from ``low`` to ``high``, best first, and their greatest scores for each anchor."""
        level, kept, most = np.array([0]), [], []
        wanted = np.ones((len(anchors), 1), bool)
        while len(level):
            centres = self.vectors[self.starts[level]]
            least, greatest = _bounds(anchors @ centres.T / np.maximum(lengths, 1e-300)[:, None], self.covers[level], lengths)
            wanted = wanted & (greatest >= low[:, None]) & (least <= high[:, None])
            some, leaf = wanted.any(0), self.is_leaf[level]
            kept.append(level[some & leaf])
            most.append(np.where(wanted, greatest, -np.inf)[:, some & leaf])
            inner = np.flatnonzero(some & ~leaf)
            children = np.flatnonzero(np.isin(self.parents, level[inner]))
            wanted = wanted[:, inner[np.searchsorted(level[inner], self.parents[children])]]
            level = children
        leaves, most = np.concatenate(kept), np.hstack(most)
        order = np.argsort(-most.max(0, initial=-np.inf))
        return leaves[order], most[:, order]

    def search(self, anchor_ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, same: bool, lows: np.ndarray,
               highs: np.ndarray, top: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each column of ``lows`` and ``highs``, the best ``top`` rows between them: anchors, rows, scores.

        The rows have the label of their anchor, or another one.
        """
        lengths = np.sqrt((anchors ** 2).sum(1)) * self.norm
        leaves, most = self._leaves(anchors, lengths, lows.min(1), highs.max(1))
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))] * lows.shape[1]
        lows, ends = lows.copy(), np.cumsum(self.stops[leaves] - self.starts[leaves])
        done = 0
        while done < len(leaves):
            upto = np.searchsorted(ends, (ends[done - 1] if done else 0) + ROWS_AT_A_TIME) + 1
            # leaves that can't reach what their anchors found before are passed by
            part = leaves[done:upto][(most[:, done:upto] >= lows.min(1)[:, None]).any(0)]
            done = upto
            if not len(part):
                continue
            rows = np.concatenate([np.arange(self.starts[leaf], self.stops[leaf]) for leaf in part])
            scores = anchors @ self.vectors[rows].T
            scores[((labels[:, None] == self.labels[rows]) != same) | (anchor_ids[:, None] == self.ids[rows])] = np.nan
            for number, (low, high) in enumerate(zip(lows.T, highs.T)):
                fits = (scores >= low[:, None]) & (scores <= high[:, None])
                if np.count_nonzero(fits) > 8 * top * len(anchors):
                    least = np.partition(np.where(fits, scores, -np.inf), -top, axis=1)[:, -top, None]
                    fits &= scores >= least
                anchor, row = np.nonzero(fits)
                if not len(anchor):
                    continue
                anchor, row, score = map(np.concatenate, zip(found[number], (anchor, rows[row], scores[anchor, row])))
                best = first_of_each(anchor, (-score, self.ids[row]), top)
                found[number] = anchor, row, score = anchor[best], row[best], score[best]
                last = np.flatnonzero(np.diff(anchor, append=-1))
                full = last[np.bincount(anchor)[anchor[last]] == top]
                low[anchor[full]] = np.maximum(low[anchor[full]], score[full])
        return found


def _search(index: DataFrame, anchors: DataFrame, norm: float, same: bool, top: int) -> DataFrame:
    """(anchor_id, number, vec_id, score): the best rows of each block in each window of the anchors that look into it.

    ``anchors(anchor_id, label, vector, lows, highs, bucket)`` hold one or
    more windows of scores; ``number`` counts them from 0.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                tree, anchor_ids, labels = _Tree(row, norm), np.array(row["q_anchor_id"]), np.array(row["q_label"])
                vectors = matrix(row["q_vector"], len(anchor_ids))
                # windows that an anchor has fewer of stay empty
                lows, highs = (np.array(list(zip_longest(*row[c], fillvalue=fill))).T for c, fill in (("q_lows", np.inf), ("q_highs", -np.inf)))
                for number, (anchor, near, score) in enumerate(tree.search(anchor_ids, labels, vectors, same, lows, highs, top)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor_ids[anchor]), pa.array(np.full(len(anchor), number, "i4")), pa.array(tree.ids[near]),
                         pa.array(score)], ["anchor_id", "number", "vec_id", "score"])

    return meet(index, anchors).drop("place", "bucket").mapInArrow(search, _HITS_DDL)


def _best(hits: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= top)


def _nearest_pivot(pivots: np.ndarray, norm: float, vector: Column) -> Column:
    """The pivot that a vector belongs to, and the angle between them."""
    @F.arrow_udf("struct<pivot: long, angle: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        points = _on_sphere(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1), norm)
        cosines = points @ pivots.T
        pivot = cosines.argmax(1)
        return pa.StructArray.from_arrays([pa.array(pivot), pa.array(_angle(cosines[np.arange(len(pivot)), pivot]))], ["pivot", "angle"])

    return nearest(vector)


def _pivots_within(pivots: np.ndarray, covers: np.ndarray, norm: float, vector: Column, lows: Column, highs: Column) -> Column:
    """The pivots that may have scores within any window of an anchor."""
    @F.arrow_udf("array<long>")
    def within(vectors: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        anchors = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        lengths = np.sqrt((anchors ** 2).sum(1)) * norm
        least, greatest = _bounds(anchors @ pivots[:, :-1].T * norm / np.maximum(lengths, 1e-300)[:, None], covers, lengths)
        found = [np.flatnonzero(((greatest[i] >= np.array(low)[:, None]) & (least[i] <= np.array(high)[:, None])).any(0))
                 for i, (low, high) in enumerate(zip(lows.to_pylist(), highs.to_pylist()))]
        return pa.array(found, pa.list_(pa.int64()))

    return within(vector, lows, highs)


def hard_negatives(anchors: DataFrame, candidates: DataFrame, id_col: str = "vec_id", vector_col: str = "vector",
                   label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the five other candidates of its label with
    the highest inner products. For each of them come the five best
    candidates of other labels that score from 80 % of the positive to as
    much as the positive. Equal scores are ordered by id. Fewer are returned
    where there are no more, none for positives below zero.

    Vectors hold whole numbers, small enough for their products' sums to
    stay below 2^53; the scores are exact. Rows with a null id or label,
    with null vectors, null or non-finite components, or vectors of another
    length than most take no part. A candidate that is repeated counts each
    time; an anchor that is repeated counts once. Other columns are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where("id is not null and label is not null").where(is_finite(F.col("vector")))

    rows, _, sampled, _ = sample(usable(candidates), SAMPLE_ROWS)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    norm = max(rows.agg(F.max(length)).first()[0] or 0, 1) * (1 + 1e-9)
    pivots = _choose_pivots(_on_sphere(sampled, norm)) if len(sampled) else np.eye(1, sampled.shape[1] + 1)
    placed = rows.withColumn("near", _nearest_pivot(pivots, norm, F.col("vector")))
    index = materialize(pack_index(placed.select("id", "label", "vector", F.col("near.pivot").alias("bucket")))
                        .mapInArrow(lambda batches: _plant(norm, batches), _INDEX_DDL))
    covers = np.zeros(len(pivots))
    for pivot, cover in placed.groupBy("near.pivot").agg(F.max("near.angle")).collect():
        covers[pivot] = cover

    def best(asked: DataFrame, same: bool, top: int) -> DataFrame:
        """The best rows in each window: the anchor's own pivot gives first scores that the others have to reach."""
        own = asked.withColumn("bucket", _nearest_pivot(pivots, norm, F.col("vector"))["pivot"])
        first = materialize(_best(_search(index, own, norm, same, top), top))
        reached = first.where(F.col("rank") == top).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("number", "score"))).alias("reached"))
        others = own.join(reached, "anchor_id", "left").withColumn("lows", F.transform(
            "lows", lambda low, number: F.greatest(low, F.col("reached")[number.cast("int")]))).drop("reached")
        others = others.withColumn("pivots", _pivots_within(pivots, covers, norm, F.col("vector"), F.col("lows"), F.col("highs")))
        others = others.select("anchor_id", "label", "vector", "lows", "highs", "bucket", F.explode("pivots").alias("other"))
        others = others.where("other <> bucket").drop("bucket").withColumnRenamed("other", "bucket")
        return _best(first.drop("rank").union(_search(index, others, norm, same, top)), top)

    asked = usable(anchors).where(F.size("vector") == sampled.shape[1]).dropDuplicates(["id"]).withColumnRenamed("id", "anchor_id")
    everything = asked.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    positives = materialize(best(everything, True, POSITIVES).select(
        "anchor_id", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # windows in the order of the positives; scores are whole numbers, so the lower limit can be rounded up
    scores = F.array_sort(F.collect_list("positive_score"), lambda a, b: F.signum(b - a).cast("int"))
    windows = positives.groupBy("anchor_id").agg(scores.alias("highs")).withColumn(
        "lows", F.transform("highs", lambda high: F.ceil(high * LEAST_PERCENT / 100).cast("double")))
    negatives = best(asked.join(windows, "anchor_id").select("anchor_id", "label", "vector", "lows", "highs"), False, NEGATIVES)
    return negatives.join(positives, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("positive_score").cast("long"),
        F.col("score").cast("long").alias("negative_score"))


def mine_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of each embedding whose id is divisible by 100, where one in seven labels is wrong.

    Components are rounded down to 256ths.
    """
    vectors = load_table(spark, root, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        # null and non-finite components stay as they are, and take their rows out
        F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double"))).alias("vector"))
    return hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
