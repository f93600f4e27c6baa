"""Toxicity scores from a factorization machine over hashed words.

Beside a weight per word the model learns a small vector per word; the
product of two words' vectors adds to the score when both occur. So a pair
such as an insult and the name of a group can count for more than its
words do alone.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

# Words are hashed into this many features.
FEATURES = 1 << 20
# Labelled documents that a model is fitted on at most; further ones are left out by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
# How surprising a feature's share of toxic documents must be (log-likelihood ratio), for it to be learned by itself.
# Chance reaches this in about one of 10,000 features.
MIN_SURPRISE = 15.0
# All other features that so many texts have are learned for what they say together.
MIN_TEXTS = 5
# Gradients below these don't keep a single weight or a vector of factors from shrinking to zero.
SHRINK_WEIGHT, SHRINK_FACTORS = 0.05, 0.02
REJECT_FROM = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def _hashed_words(text: str | None) -> list[int]:
    """The features of a text's distinct words."""
    return list({zlib.crc32(word.encode()) % FEATURES for word in set(_WORD.findall((text or "").lower()))})


@dataclass
class FactorizationMachine:
    """Scores sets of features by single weights and by products of factor vectors."""

    bias: float
    slot: np.ndarray  # of each feature: its row in weights and factors; the last row is for unlearned features
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """Log-odds of each row of slots."""
        counts = np.array([len(r) for r in rows], np.int64)
        total = np.zeros(len(rows))
        if counts.sum():
            flat, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), counts)
            total = np.bincount(of, self.weights[flat], len(rows))
            for factor in self.factors.T:
                v = factor[flat]
                total += (np.bincount(of, v, len(rows)) ** 2 - np.bincount(of, v * v, len(rows))) / 2
        return self.bias + total

    def slots(self, features: list[int]) -> np.ndarray:
        """Slots of the learned ones among ``features``."""
        found = self.slot[np.array(features, np.int64)]
        return found[found < len(self.weights) - 1]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text to be toxic."""
        return 1 / (1 + np.exp(-np.clip(self.margins([self.slots(_hashed_words(t)) for t in texts]), -30, 30)))


def _telling_features(rows: list[list[int]], y: np.ndarray) -> np.ndarray:
    """The features that occur in toxic documents significantly more or less often than in others."""
    flat = np.concatenate([np.array(r, np.int64) for r in rows])
    toxic = np.bincount(flat, np.repeat(y, [len(r) for r in rows]), FEATURES)
    seen = np.bincount(flat, minlength=FEATURES)
    surprise = np.zeros(FEATURES)
    for count, total in ((toxic, y.sum()), (seen - toxic, len(y) - y.sum())):
        for part, whole in ((count, seen), (total - count, len(y) - seen)):
            expected = np.maximum(whole * total / len(y), 1e-12)
            surprise += 2 * part * np.log(np.maximum(part, 1e-12) / expected)
    return np.flatnonzero(surprise >= MIN_SURPRISE)


def _learn(rows: list[list[int]], y: np.ndarray, used: np.ndarray, known: np.ndarray, steps: int, shrink: tuple[float, float],
           n_factors: int = 4, batch: int = 256, rate: float = 0.1, seed: int = 7) -> FactorizationMachine:
    """Fit a machine over the features ``used`` by AdaGrad, to be added to the log-odds ``known`` before.

    After each step weights and vectors of factors are shortened by
    ``shrink``; those without a steady signal become zero and are left out.
    """
    slot = np.full(FEATURES, len(used), np.int32)
    slot[used] = np.arange(len(used))
    random = np.random.default_rng(seed)
    machine = FactorizationMachine(0.0, slot, np.zeros(len(used) + 1), random.normal(0, 0.03, (len(used) + 1, n_factors)))
    machine.factors[-1] = 0
    data = [machine.slots(r) for r in rows]
    past = np.full((len(used) + 1, 1 + n_factors), 1e-4)
    for _ in range(-(-steps * batch // len(data))):
        order = random.permutation(len(data))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            part = [data[i] for i in chosen]
            flat = np.concatenate(part)
            if not len(flat):
                continue
            of = np.repeat(np.arange(len(part)), [len(r) for r in part])
            error = 1 / (1 + np.exp(-np.clip(known[chosen] + machine.margins(part), -30, 30))) - y[chosen]
            machine.bias -= rate * error.mean()
            touched, at = np.unique(flat, return_inverse=True)
            changes = [np.bincount(at, error[of])]
            for factor in machine.factors.T:
                v = factor[flat]
                changes.append(np.bincount(at, error[of] * (np.bincount(of, v, len(part))[of] - v)))
            change = np.stack(changes, 1) / np.sqrt(len(part))
            past[touched] += change ** 2
            step = rate / np.sqrt(past[touched])
            weights = machine.weights[touched] - step[:, 0] * change[:, 0]
            factors = machine.factors[touched] - step[:, 1:] * change[:, 1:]
            sizes = np.maximum(np.sqrt((factors ** 2).sum(1)), 1e-12)
            machine.weights[touched] = np.sign(weights) * np.maximum(np.abs(weights) - step[:, 0] * shrink[0], 0)
            machine.factors[touched] = factors * np.maximum(1 - step[:, 1:].mean(1) * shrink[1] / sizes, 0)[:, None]
    return machine


def _together(some: FactorizationMachine, other: FactorizationMachine) -> FactorizationMachine:
    """One machine that gives the sum of two machines' log-odds, without features that add nothing."""
    def table(machine: FactorizationMachine) -> np.ndarray:
        return np.column_stack([machine.weights, machine.factors])[machine.slot[used]]

    used = np.arange(FEATURES)
    used = used[table(some).any(1) | table(other).any(1)]
    one, two = table(some), table(other)
    slot = np.full(FEATURES, len(used), np.int32)
    slot[used] = np.arange(len(used))
    last = lambda values: np.concatenate([values, np.zeros((1, *values.shape[1:]))])
    return FactorizationMachine(some.bias + other.bias, slot, last(one[:, 0] + two[:, 0]), last(np.hstack([one[:, 1:], two[:, 1:]])))


def fit_machine(rows: list[list[int]], labels: list[int], steps: int = 1600, further_steps: int = 300) -> FactorizationMachine:
    """Fit a machine on sets of features and 0/1 labels.

    Features that tell the classes apart by themselves are learned first.
    What they leave unexplained is then learned from all frequent features,
    so pairs of words that are neutral alone count too, while the many words
    that say nothing shrink to zero and don't add up in long texts. The
    numbers of steps don't depend on the number of rows.
    Without rows of both classes the machine scores every text alike.
    """
    y = np.array(labels, float)
    share = np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return FactorizationMachine(base, np.zeros(FEATURES, np.int32), np.zeros(1), np.zeros((1, 4)))
    alone = _learn(rows, y, _telling_features(rows, y), np.full(len(y), base), steps, (0, 0))
    alone.bias += base
    texts = np.bincount(np.concatenate([np.array(r, np.int64) for r in rows]), minlength=FEATURES)
    explained = alone.margins([alone.slots(r) for r in rows])
    return _together(alone, _learn(rows, y, np.flatnonzero(texts >= MIN_TEXTS), explained, further_steps, (SHRINK_WEIGHT, SHRINK_FACTORS)))


def train_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text",
                   max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit a machine on ``labels(doc_id, toxic)`` and the texts in ``docs(doc_id, ...)``.

    Of more than ``max_rows`` labelled documents, those with the smallest
    hashes of their ids are taken. Rows with a null id or label are ignored.
    Texts that share an id are each learned, with the labels of that id, up
    to ``max_rows`` altogether.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    hashed = F.arrow_udf(lambda t: pa.array([_hashed_words(x) for x in t.to_pylist()], pa.list_(pa.int32())),
                         "array<int>")
    rows = texts.limit(max_rows).select("doc_id", "toxic", hashed("text").alias("features")).toPandas().sort_values("doc_id")
    return fit_machine(list(rows.features), list(rows.toxic))


def toxicity(text: Column, machine: FactorizationMachine) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null and wordless texts get the model's base rate."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on_documents(spark: SparkSession, root: str) -> FactorizationMachine:
    """The machine fitted on the labelled documents that aren't held out."""
    labels = load_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return train_toxicity(load_table(spark, root, "documents"), labels)


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``REJECT_FROM`` or more."""
    scored = docs.select(F.struct(*docs.columns).alias("doc"), toxicity(F.col(text_col), machine).alias("score"))
    return scored.where(F.col("score") < REJECT_FROM).select("doc.*")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    machine = train_on_documents(spark, root)
    scored = load_table(spark, root, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
