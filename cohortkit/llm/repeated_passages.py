"""Removing passages that a corpus has held before, word for word.

Every run of consecutive words of a given length is compared with all others
by its hash, over the whole corpus. The first place of each run stays; words
covered by later places go. Runs travel packed, thousands to a row, and are
dealt out by their hashes, so a passage that stands in every document is
spread over as many groups as it has runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

WINDOW_WORDS = 20
# Words that are hashed at a time.
WORDS_AT_A_TIME = 1_000_000

_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HASHES_DDL = "lane long, hashes binary, docs binary, places binary"
_PLACES_DDL = "lane long, docs binary, places binary"
_KEPT_DDL = "doc_id long, n_words long, n_removed long, kept string"
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _run_hashes(texts: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of ``size`` words within one of the texts."""
    lengths = np.array([len(t) for t in texts])
    known = _WordHashes()
    words = np.array([known[w] for t in texts for w in t], np.uint64)
    n = max(0, len(words) - size + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(size):
        hashes = hashes * _FACTOR + words[i:i + n]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes ^= hashes >> np.uint64(32)
    text = np.repeat(np.arange(len(texts)), lengths)[:n]
    place = np.arange(n) - (np.cumsum(lengths) - lengths)[text]
    inside = place + size <= lengths[text]
    return hashes[inside], text[inside], place[inside]


def _by_lane(lane: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns cut into one packed row for each lane."""
    order = np.argsort(lane, kind="stable")
    lanes, starts = np.unique(lane[order], return_index=True)
    for number, part in zip(lanes.tolist(), np.split(order, starts[1:])):
        yield number, *(_packed(c[part]) for c in columns)


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the alike ones are then compressed well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def _unpacked(table: pa.Table, column: str, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(row, np.uint8).reshape(size, -1).T for row in table[column].to_pylist()]
    return np.concatenate([np.zeros((0, size), np.uint8), *parts]).view(kind).ravel()


def _lane_of(docs: np.ndarray, lanes: int) -> np.ndarray:
    """The lanes that Spark's xxhash64 deals the documents to."""
    ids, at = np.unique(docs, return_inverse=True)
    hashes = np.array([xxhash.xxh64_intdigest(i, 42) for i in map(bytes, ids.astype("<i8").view("V8"))], np.uint64)
    return (hashes.view(np.int64) % lanes)[at]


def _first_and_later(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of each hash's first place, and of all places that come later."""
    order = np.lexsort((places, docs, hashes))
    hashes, docs, places = hashes[order], docs[order], places[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1])))
    of = np.repeat(first, np.diff(np.append(first, len(hashes))))
    # a document that is listed twice doesn't repeat itself
    return order[first], order[(docs != docs[of]) | (places != places[of])]


def _run_rows(batches: Iterator[pa.RecordBatch], size: int, lanes: int) -> Iterator[pa.RecordBatch]:
    """The runs of the texts, packed by lane.

    Of the places of one hash that are read together only the first has to
    be compared with others, and goes to the hash's lane. The rest are known
    to come later. They go without hashes, by their documents, so a run that
    stands everywhere doesn't fill one lane.
    """
    for batch in batches:
        ids, split, waiting = [], [], 0
        for number, (doc, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns)), 1):
            ids.append(doc)
            split.append(text.split())
            waiting += len(split[-1])
            if waiting >= WORDS_AT_A_TIME or number == len(batch):
                hashes, which, places = _run_hashes(split, size)
                docs, places = np.array(ids, "<i8")[which], places.astype("<i4")
                first, later = _first_and_later(hashes, docs, places)
                first.sort()
                later.sort()
                rows = [*_by_lane((hashes[first] % np.uint64(lanes)).astype(np.int32), hashes[first] // np.uint64(lanes),
                                  docs[first], places[first])]
                known = _by_lane(_lane_of(docs[later], lanes), docs[later], places[later])
                yield _rows([*rows, *((lane, None, d, p) for lane, d, p in known)], ["lane", "hashes", "docs", "places"])
                ids, split, waiting = [], [], 0


def _later_places(table: pa.Table, lanes: int) -> pa.Table:
    """The places in one lane that are known to come later or whose hash has an earlier place, packed by their documents' lanes."""
    compared = table.filter(table["hashes"].is_valid())
    known = table.filter(table["hashes"].is_null())
    docs, places = _unpacked(compared, "docs", "<i8"), _unpacked(compared, "places", "<i4")
    _, later = _first_and_later(_unpacked(compared, "hashes", "<u8"), docs, places)
    docs = np.concatenate((docs[later], _unpacked(known, "docs", "<i8")))
    places = np.concatenate((places[later], _unpacked(known, "places", "<i4")))
    return pa.Table.from_batches([_rows([*_by_lane(_lane_of(docs, lanes), docs, places)], ["lane", "docs", "places"])])


def _without_repeats(texts: pa.Table, repeats: pa.Table, size: int) -> pa.Table:
    docs, places = _unpacked(repeats, "docs", "<i8"), _unpacked(repeats, "places", "<i4")
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    rows = []
    for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
        words = (text or b"").split()
        own = places[slice(*np.searchsorted(docs, [doc, doc + 1]))] if doc is not None else places[:0]
        kept = words
        if len(own):
            edges = np.bincount(own, minlength=len(words) + 1) - np.bincount(own + size, minlength=len(words) + 1)
            kept = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
        rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _KEPT.types)], schema=_KEPT)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``, whose ids are whole numbers.

    Words are what stands between ASCII white space. A word is removed if it
    lies in a run of ``window_words`` words that also begins earlier: in a
    document with a smaller id, or before in the same one. ``kept`` has the
    other words, joined by spaces. Null texts have no words. Rows without an
    id keep all their words and take none from others; rows with the same id
    count as one document. Runs are told apart by 64-bit hashes.
    """
    lanes = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.Table.from_batches([_rows([], ["lane", "docs", "places"])])
        for batch in batches:
            if len(batch):
                yield from _without_repeats(pa.Table.from_batches([batch]), none, window_words).to_batches()

    named = texts.where("doc_id is not null")
    runs = named.where("text is not null").mapInArrow(lambda b: _run_rows(b, window_words, lanes), _HASHES_DDL)
    repeats = runs.groupBy("lane").applyInArrow(lambda table: _later_places(table, lanes), _PLACES_DDL)
    lane = F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).alias("lane")
    cleaned = named.groupBy(lane).cogroup(repeats.groupBy("lane")).applyInArrow(
        lambda left, right: _without_repeats(left, right, window_words), _KEPT_DDL)
    return cleaned.unionByName(texts.where("doc_id is null").mapInArrow(untouched, _KEPT_DDL))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words and more that stand earlier in the corpus."""
    cleaned = drop_repeated_passages(load_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
