"""Finding passages of benchmark items in documents.

One Aho-Corasick automaton holds every window of consecutive benchmark
words, so a text is scanned once however many items there are. Texts are
compared as words of digits, a-z and non-ASCII characters, with A-Z
lower-cased; what is found is mapped back to places in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

WINDOW_WORDS = 10
# Characters of windows in one automaton, which takes up to 40 bytes for each; further windows go to further automata.
BLOCK_CHARS = 5_000_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPACED = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in range(256)).lower()

_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
_FOUND_DDL = "n_words long, n_hit long, items array<string>, spans array<struct<start:int, end:int>>"

# The latest automaton of this Python worker, by its block's name.
_latest: dict[str, ahocorasick.Automaton] = {}


def _words(text: bytes) -> list[bytes]:
    return text.translate(_SPACED).split()


def _windows(text: bytes, size: int) -> Iterator[tuple[str, int]]:
    """An item's windows, as one character per byte with a space at both ends, and their lengths in words."""
    words = _words(text)
    for start in range(max(1, len(words) - size + 1) if words else 0):
        window = words[start:start + size]
        yield f" {b' '.join(window).decode('latin-1')} ", len(window)


def _blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> list[Broadcast]:
    """The items' windows with the ids that have them, in broadcast blocks of bounded size."""
    context, blocks, windows, chars = items.sparkSession.sparkContext, [], {}, 0
    rows = items.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        for window, n_words in _windows(bytes(row.text), size):
            if window not in windows:
                windows[window] = (n_words, set())
                chars += len(window)
            windows[window][1].add(row.item)
        if chars > BLOCK_CHARS:
            blocks.append(context.broadcast((uuid.uuid4().hex, windows)))
            windows, chars = {}, 0
    return [*blocks, context.broadcast((uuid.uuid4().hex, windows))] if windows else blocks


def _automaton(block: Broadcast) -> ahocorasick.Automaton:
    name, windows = block.value
    if name not in _latest:
        _latest.clear()
        automaton = ahocorasick.Automaton()
        for window, (n_words, ids) in windows.items():
            automaton.add_word(window, (len(window), n_words, ids))
        automaton.make_automaton()
        _latest[name] = automaton
    return _latest[name]


def _original_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as character ranges of the original text."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    places = [m.span() for m in _WORD.finditer(text)]
    chars = lambda end: len(text[:end].decode(errors="replace"))
    return [{"start": chars(places[a][0]), "end": chars(places[b - 1][1])} for a, b in edges.reshape(-1, 2)]


def _scan(texts: list[bytes | None], blocks: list[Broadcast]) -> list[dict]:
    split = [_words(t or b"") for t in texts]
    joined = [f" {b' '.join(words).decode('latin-1')} " for words in split]
    hits: dict[int, np.ndarray] = {}
    items: dict[int, set] = {}
    for block in blocks:
        automaton = _automaton(block)
        for row, text in enumerate(joined):
            starts = None
            for end, (length, n_words, ids) in automaton.iter(text):
                if starts is None:
                    starts = np.cumsum([0] + [len(w) + 1 for w in split[row]])
                    hits.setdefault(row, np.zeros(len(split[row]), np.int8))
                first = int(np.searchsorted(starts, end - length + 1))
                hits[row][first:first + n_words] = 1
                items.setdefault(row, set()).update(ids)
    return [{"n_words": len(words), "n_hit": int(hits[row].sum()) if row in hits else 0,
             "items": sorted(x for x in items.get(row, ()) if x is not None),
             "spans": _original_spans(texts[row], hits[row]) if row in hits else []}
            for row, words in enumerate(split)]


def benchmark_passages(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                       window_words: int = WINDOW_WORDS) -> Column:
    """What ``text`` shares with the benchmark ``items``, as a struct.

    A window is ``window_words`` consecutive words of an item, or a whole
    shorter item. ``n_words`` counts the text's words, ``n_hit`` those inside
    any occurrence of a window; ``items`` are the ids (as text, sorted) with
    occurring windows, ``spans`` the character ranges of the original text.
    Null and wordless texts have no words and no hits; items without words
    or text match nothing; repeated items count once.
    """
    blocks = _blocks(items, id_col, text_col, window_words)

    @F.arrow_udf(_FOUND_DDL)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts.to_pylist(), blocks), _FOUND)

    return found(text.cast("binary"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    marked = docs.select(F.struct(*docs.columns).alias("doc"),
                         benchmark_passages(F.col(text_col), items).alias("found"))
    return marked.where("found.n_hit = 0").select("doc.*")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found = benchmark_passages(F.col("text"), load_table(spark, root, "benchmark"))
    scanned = load_table(spark, root, "documents").select("doc_id", found.alias("found"))
    return scanned.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.items", "found.spans")
