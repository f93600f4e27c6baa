"""Byte-level BPE: texts to token ids and back.

A text is split into pieces by a pattern, and each piece is encoded on its
own. Python workers encode each distinct piece once, in DuckDB: a recursive
query joins a piece's neighbouring tokens to the table of merges and
contracts the leftmost pair of the lowest rank, until none is left. Decoding
joins ids to the bytes they stand for and puts them together in order.
"""

from __future__ import annotations

import base64
import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# What separates pieces in the vocabularies read here.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words that a worker remembers beyond those in use, and bytes or ids that it works on at a time.
REMEMBERED = 300_000
BYTES_AT_A_TIME = 4_000_000
IDS_AT_A_TIME = 1_000_000
# After so long without texts a worker lets go of its vocabulary and words.
IDLE_SECONDS = 10.0

_IS_SPACE = np.isin(np.arange(256), np.frombuffer(b"\t\n\v\f\r\x1c\x1d\x1e\x1f ", np.uint8))

# Two ids, or an id and a place, are packed into one number: first * 2^32 + second.
ENCODE_SQL = """
WITH RECURSIVE pieces(part, ids, open) USING KEY (part) AS (
    SELECT part, ids, true FROM parts
  UNION ALL
    SELECT part,
        CASE WHEN best IS NULL THEN ids
            ELSE ids[:(best & 4294967295) - 1] || [best >> 32] || ids[(best & 4294967295) + 2:] END,
        best IS NOT NULL
    FROM (SELECT part, ids FROM pieces WHERE open)
    LEFT JOIN (
        SELECT part, min(merged << 32 | place) AS best
        FROM (SELECT part, unnest(ids[:-2]) AS id, unnest(ids[2:]) AS next, generate_subscripts(ids[2:], 1) AS place
              FROM pieces WHERE open)
        JOIN merges ON pair = id << 32 | next
        GROUP BY part) USING (part)
)
SELECT part, ids AS answer FROM pieces WHERE NOT open ORDER BY part
"""

DECODE_SQL = """
SELECT part, unhex(array_to_string(list(hex ORDER BY place), '')) AS answer
FROM (SELECT part, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM parts) JOIN vocabulary USING (id)
GROUP BY part
ORDER BY part
"""


class BytePairs:
    """One vocabulary in DuckDB, with the ids of the words and pieces encoded so far."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = sorted(self.ids, key=self.ids.get)
        merges = [(self.ids[t[:i]] << 32 | self.ids[t[i:]], self.ids[t]) for t in tokens for i in range(1, len(t))
                  if t[:i] in self.ids and t[i:] in self.ids]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pair, merged = zip(*merges) if merges else ((), ())
        self._table("merges", pair=pa.array(pair, pa.int64()), merged=pa.array(merged, pa.int64()))
        self._table("vocabulary", id=pa.array(map(self.ids.get, tokens), pa.int64()), hex=[t.hex() for t in tokens])
        self.byte_ids = np.array([self.ids.get(bytes([b]), -1) for b in range(256)])
        self.pattern = regex.compile(PATTERN)
        self.encoded: dict[bytes, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _answers(self, sql: str, ids: np.ndarray, sizes: list[int]) -> pa.Array:
        """What ``sql`` makes of consecutive parts of ``ids``, in their order."""
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids, pa.int64()))
        self._table("parts", part=pa.array(range(len(sizes)), pa.int64()), ids=lists)
        return self.db.sql(sql).to_arrow_table()["answer"].combine_chunks()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, four bytes each."""
        data = [p.encode() for p in pieces]
        found = self._answers(ENCODE_SQL, self.byte_ids[np.frombuffer(b"".join(data), np.uint8)], [*map(len, data)])
        ids = found.flatten().to_numpy().astype("<i4").tobytes()
        ends = (np.cumsum(found.value_lengths().to_numpy()) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The ids of each text."""
        ids, sizes = [np.zeros(0, np.int32)], []
        for some in _shares([(t or "").encode() for t in texts], len, BYTES_AT_A_TIME):
            words, number, first = _words(some)
            if new := [w for w in words if w not in self.encoded]:
                split = [self.pattern.findall(w.decode()) for w in new]
                pieces = [*set().union(*split)]
                known = dict(zip(pieces, self._encode_pieces(pieces)))
                self.encoded |= {w: b"".join(map(known.__getitem__, p)) for w, p in zip(new, split)}
            found = [self.encoded[w] for w in words]
            lengths = np.array([len(f) // 4 for f in found], np.int64)
            each = lengths[number]
            ends = np.append(0, np.cumsum(each))
            starts = (np.cumsum(lengths) - lengths)[number]
            ids.append(np.frombuffer(b"".join(found), "<i4")[np.repeat(starts - ends[:-1], each) + np.arange(ends[-1])])
            sizes += np.diff(ends[first]).tolist()
            if len(self.encoded) > REMEMBERED:  # common words are in use all the time
                self.encoded = dict(zip(words, found))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids)))

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for."""
        texts = []
        for some in _shares(rows.to_numpy(zero_copy_only=False), lambda ids: 0 if ids is None else len(ids),
                            IDS_AT_A_TIME):
            some = [np.zeros(0, np.int64) if ids is None else ids for ids in some]
            answers = self._answers(DECODE_SQL, np.concatenate(some), [*map(len, some)]).to_pylist() \
                if any(map(len, some)) else []
            left = iter(answers)
            texts += [next(left) if len(ids) else b"" for ids in some]
        return pa.array(texts, pa.binary())


def _words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Different words of the texts, the number of each word in order, and each text's first place in that order.

    Texts are cut where white space begins, which the pattern never reaches
    across, so the words can be encoded apart. White space outside ASCII ends
    with a byte that letters have too; no cut is made behind what may be one.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    edges = np.cumsum([0, *map(len, texts)])
    space = _IS_SPACE[data]
    cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    before = np.stack([data[np.maximum(cut - i, 0)] for i in (1, 2, 3)])
    wide = (before[0] >= 0x80) & ((before[1] == 0xC2) | np.isin(before[2], (0xE1, 0xE2, 0xE3)))
    bounds = np.zeros(len(data) + 1, bool)
    bounds[cut[~wide]] = bounds[edges] = True
    places = np.flatnonzero(bounds)
    parts = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype("<i4")), pa.py_buffer(data)])
    words = parts.dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(places, edges)


def _shares(items: list, size: Callable, limit: int) -> Iterator[list]:
    """Consecutive items, together about as large as the limit."""
    some, total = [], 0
    for item in items:
        some.append(item)
        total += size(item)
        if total >= limit:
            yield some
            some, total = [], 0
    if some:
        yield some


# The vocabulary that this Python worker used last, by its file's content, and the timer that lets go of it.
_latest: dict[bytes, BytePairs] = {}
_timers: list[threading.Timer] = []


@contextmanager
def _byte_pairs(ranks: bytes) -> Iterator[BytePairs]:
    """A vocabulary, kept for the next batch or task.

    Workers live on after a job, and what they know takes hundreds of
    megabytes, so it is let go when no text comes for a while.
    """
    while _timers:
        _timers.pop().cancel()
    pairs = _latest.get(ranks) or BytePairs(ranks)
    _latest.clear()
    _latest[ranks] = pairs
    try:
        yield pairs
    finally:
        _timers.append(threading.Timer(IDLE_SECONDS, _latest.clear))
        _timers[-1].daemon = True
        _timers[-1].start()


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """A vocabulary file of base64 tokens and ranks; without a path the multilingual one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    if "://" not in path and not path.startswith("file:"):
        path = f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def encode(text: Column, ranks: bytes) -> Column:
    """A text's token ids, without special tokens. A null or empty text has none."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        with _byte_pairs(shared.value) as pairs:
            return pairs.encode(texts.to_pylist())

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; they may end inside a character. Null ids give no bytes."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text(rows: pa.Array) -> pa.Array:
        with _byte_pairs(shared.value) as pairs:
            return pairs.decode(rows)

    return text(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """A text's token ids and the bytes they decode to, as a struct (ids, decoded), in one pass over the text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        with _byte_pairs(shared.value) as pairs:
            ids = pairs.encode(texts.to_pylist())
            return pa.StructArray.from_arrays([ids, pairs.decode(ids)], ["ids", "decoded"])

    return both(text)


def tokenize_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and checksums of its ids and bytes."""
    tokens = round_trip(F.col("text"), read_ranks(spark, ranks_path))
    return load_table(spark, root, "documents").select("doc_id", tokens.alias("tokens")).select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
