"""Spelling variants: words that differ from others by one character.

Words stand in a trie by their length and then by how often they hold one
group of letters after the other. An inserted, deleted or replaced character
changes these counts by one surplus and one deficit at most. So a search
follows only branches within that budget, and compares characters in the
leaves. The top of the trie is split over the cluster: words meet by their
counts of the first few letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.blocks import first_of_each, meet, pack_index
from cohortkit.llm.graphs import materialize
from cohortkit.sources.tables import load_table

MIN_LETTERS = 6
MIN_COUNT = 5
# A form occurs at least so many times as often as its variant.
FORM_RATIO = 5

# Each letter is a group of its own, frequent ones first; all other characters share a few more.
LETTERS = "eaiontrsludcmphgbfvyqwkjxz"
OTHER_GROUPS = 6
# Ranges of the trie with so few words are leaves.
LEAF_WORDS = 128
# Words with equal counts of the first letters, on average.
BRANCH_WORDS = 10_000
# Counts of the first letters are digits of one number; greater counts count as the last digit.
_DIGIT = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NEAR_DDL = "word string, n_near long, form_n long, form string"


def _group_counts(words: np.ndarray) -> np.ndarray:
    """How often each word holds each group of letters, after its length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    groups = len(LETTERS) + letters % OTHER_GROUPS
    for i, letter in enumerate(LETTERS):
        groups[letters == ord(letter)] = i
    width = len(LETTERS) + OTHER_GROUPS
    places = np.repeat(np.arange(len(words)) * width, lengths) + groups
    counts = np.bincount(places, minlength=len(words) * width).reshape(len(words), width)
    return np.column_stack([lengths, counts]).astype(np.int32)


def _letters(words: np.ndarray) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _halves(letters: np.ndarray, half: int) -> np.ndarray:
    """Numbers for the first and for the last ``half`` characters of each word, equal for equal ones."""
    weights = (2 * np.arange(half, dtype=np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([letters[:, :half] @ weights, letters[:, letters.shape[1] - half:] @ weights])


def _one_apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows differ by one replaced character, or by one inserted where the lengths differ by one."""
    if some.shape[1] == others.shape[1]:
        return (some != others).sum(1) == 1
    short, long = sorted((some, others), key=lambda letters: letters.shape[1])
    # the start and the end that both have in common cover the shorter word
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= short.shape[1]


class _Trie:
    """Words in the order of their group counts: each node is a range of them."""

    def __init__(self, words: np.ndarray):
        counts = _group_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        self.words, self.counts = words[self.order], counts[self.order]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs of a query and a word that differ by one character."""
        asked = _group_counts(queries)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start, stop, length in self._children(0, len(self.words), 0):
            words = _letters(self.words[start:stop])
            for surplus, deficit in ((1, 1), (1, 0), (0, 1)):
                some = np.flatnonzero(length - asked[:, 0] == surplus - deficit)
                if not len(some):
                    continue
                letters = _letters(queries[some])
                half = min(words.shape[1], letters.shape[1]) // 2
                for query, word in self._candidates(start, stop, asked[some], (surplus, deficit), _halves(letters, half), _halves(words, half)):
                    # a bounded number of characters at a time
                    for i in range(0, len(query), step := 1 + 4_000_000 // words.shape[1]):
                        q, w = query[i:i + step], word[i:i + step]
                        near = _one_apart(letters[q], words[w])
                        found.append((some[q[near]], w[near] + start))
        query, word = map(np.concatenate, zip(*found))
        return query, self.order[word]

    def _candidates(self, start: int, stop: int, asked: np.ndarray, budget: tuple[int, int],
                    query_halves: np.ndarray, word_halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a word of a range that lie within the budget and have one half in common.

        Depth first; each node is searched for all queries that can still
        spend the surplus and deficit left to them.
        """
        waiting = [(start, stop, 1, np.arange(len(asked)), np.full(len(asked), budget[0]), np.full(len(asked), budget[1]))]
        while waiting:
            first, last, level, some, surplus, deficit = waiting.pop()
            if last - first <= LEAF_WORDS or level == self.counts.shape[1]:
                in_leaf = word_halves[:, first - start:last - start]
                for i in range(0, len(some), step := 1 + 4_000_000 // (last - first)):
                    own = query_halves[:, some[i:i + step], None]
                    query, word = np.nonzero((own[0] == in_leaf[0]) | (own[1] == in_leaf[1]))
                    yield some[query + i], word + first - start
                continue
            for a, b, count in self._children(first, last, level):
                more = count - asked[some, level]
                left, owed = surplus - np.maximum(more, 0), deficit + np.minimum(more, 0)
                fits = np.flatnonzero((left >= 0) & (owed >= 0))
                if len(fits):
                    waiting.append((a, b, level + 1, some[fits], left[fits], owed[fits]))

    def _children(self, start: int, stop: int, level: int) -> Iterator[tuple[int, int, int]]:
        """The ranges of a node's children, with their counts at this level."""
        values = self.counts[start:stop, level]
        edges = [start, *(np.flatnonzero(values[1:] != values[:-1]) + start + 1).tolist(), stop]
        return ((a, b, self.counts[a, level]) for a, b in zip(edges, edges[1:]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each query of a block, the number of near words in the block beside it, and the most frequent one."""
    held = trie = None
    for batch in batches:
        for block in range(len(batch)):
            words, queries = (np.array(batch[c][block].values, object) for c in ("id", "q_word"))
            if held is None or len(held) != len(words) or (held != words).any():
                held, trie = words, _Trie(words)
            query, word = trie.near(queries)
            n = batch["n"][block].values.to_numpy()[word]
            best = first_of_each(query, (-n, np.argsort(np.argsort(words))[word]), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[query[best]], pa.string()), pa.array(np.bincount(query)[query[best]], pa.int64()),
                 pa.array(n[best], pa.int64()), pa.array(words[word[best]], pa.string())],
                ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each of ``words(word, n)`` that differs from others by one character.

    ``n_near`` counts these others; ``form`` is the one with the greatest
    ``n``, of several the first by code points. Each word stands once in
    ``words``, and none is null or empty.
    """
    depth = max(1, math.ceil(math.log(max(words.count(), 1) / BRANCH_WORDS, 4)))
    digits = [_DIGIT ** i for i in range(min(depth, 8))]
    bucket = sum(F.least(F.length("word") - F.length(F.replace("word", F.lit(letter))), F.lit(_DIGIT - 1)).cast("long") * digit
                 for letter, digit in zip(LETTERS, digits))
    index = materialize(pack_index(words.select(F.col("word").alias("id"), "n", bucket.alias("bucket"))))
    steps = [0, *digits, *(-d for d in digits), *(a - b for a in digits for b in digits if a != b)]
    queries = words.select("word", F.explode(F.array(*(bucket + step for step in steps))).alias("bucket"))
    return (meet(index, queries).select("id", "n", "q_word").mapInArrow(_search, _NEAR_DDL)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.col1")).alias("form_n"), "best.form"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words(word, n)``.

    A word's form is the most frequent word that differs from it by one
    character, if that is at least five times as frequent; else it is null.
    Following the forms leads to the root, the word itself if it has none.
    Rows without a word, and empty words, are left out; the counts of
    repeated words are added up, with null as 0.
    """
    words = materialize(words.where("word <> ''").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")))
    near = words.join(near_words(words), "word", "left")
    is_variant = F.col("form_n") >= FORM_RATIO * F.col("n")
    known = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                    F.when(is_variant, F.col("form")).alias("form"),
                                    F.when(is_variant, F.col("form_n")).alias("form_n")))
    links = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # each step doubles the distance that is looked ahead; counts grow along forms, so there are few
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if links.where("next is not null").isEmpty():
            break
        links = links.drop("next")
    return known.join(links.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(docs: DataFrame, noise: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n) of all words of ``docs``: runs of Latin letters, with A-Z lower-cased.

    ``noise`` spoils one of so many pairs of a document and a word by leaving
    out one character, chosen by checksum, as a trial of misspelt text.
    Null texts have no words.
    """
    lowered = F.translate(text_col, _UPPER, _LOWER)
    words = docs.select(F.col(id_col).cast("string").alias("id"),
                        F.explode(F.regexp_extract_all(lowered, F.lit("([a-zÀ-ÿ]+)"))).alias("word"))
    if noise:
        checksum = F.crc32(F.concat_ws(":", "id", "word").cast("binary"))
        place = (checksum % F.length("word")).cast("int")
        words = words.withColumn("word", F.when(
            checksum % noise == 0, F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word"))))
            .otherwise(F.col("word")))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def group_document_words(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the frequent words of all documents, one in 199 of them spoilt."""
    words = count_words(load_table(spark, root, "documents"), noise=199)
    return spelling_variants(words.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))
