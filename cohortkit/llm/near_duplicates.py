"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form groups.
The links come from an inverted index over the fingerprints' eight bytes:
two fingerprints that differ in ``b`` bits share at least ``8 - b`` bytes
in place, so only pairs that meet often enough in the index are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.graphs import connected_components, materialize
from cohortkit.sources.tables import load_table

SEED = 42
BYTES = 8
# Bytes that make up one key of the index: three of them leave few unrelated fingerprints together.
KEY_BYTES = 3
# Longer posting lists are split by further bytes that a pair must share anyway.
LONG_LIST = 1000

_BIT_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_SLOT = np.arange(BYTES) * 256


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    # how often each byte value stands in each place gives the count of every bit
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, BYTES) + _SLOT).ravel(), minlength=BYTES * 256)
    ones = seen.reshape(BYTES, 256) @ _BIT_OF_BYTE
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text as a bigint.

    A-Z are lower-cased and words are split at ASCII white space. Repeated
    shingles count each time; a text with fewer words is one shingle. A bit
    is set if more than half of the shingle hashes (XXH64, seed 42) have it.
    A null or wordless text gives 0.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return fingerprints(text.cast("binary"))


def _postings(fingerprints: DataFrame, n_places: int, key_bytes: int) -> DataFrame:
    """The index: each fingerprint under every choice of ``key_bytes`` of its first ``n_places`` bytes."""
    masks = [sum(0xFF << 8 * place for place in chosen) for chosen in combinations(range(n_places), key_bytes)]
    signed = [F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long") for mask in masks]
    return (fingerprints.select("fingerprint", F.explode(F.array(*signed)).alias("mask"))
            .select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("held")))


def _meeting(postings: DataFrame, max_bits: int) -> DataFrame:
    """Pairs that meet in the index, share enough bytes in place and differ in few enough bits."""
    other = postings.withColumnRenamed("fingerprint", "b")
    differing = F.col("fingerprint").bitwiseXOR(F.col("b"))
    shared = sum((differing.bitwiseAND(F.lit((0xFF << 8 * i) - ((1 << 64) if i == 7 else 0)).cast("long")) == 0)
                 .cast("int") for i in range(BYTES))
    return (postings.join(other, ["mask", "held"]).where(F.col("fingerprint") < F.col("b"))
            .where((shared >= BYTES - max_bits) & (F.bit_count(differing) <= max_bits))
            .select(F.col("fingerprint").alias("a"), "b"))


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Every pair (a, b), a < b, of distinct values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    Of any ``max_bits + KEY_BYTES`` bytes such a pair shares ``KEY_BYTES``,
    so it meets under one of the keys made from them. A long posting list is
    split again by bytes outside its key, of which the pair must share the
    rest of its guaranteed ``8 - max_bits``. No pair is lost either way.
    """
    if not 0 <= max_bits <= BYTES - KEY_BYTES:
        raise ValueError(f"max_bits must lie between 0 and {BYTES - KEY_BYTES}")
    known = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    postings = _postings(known, max_bits + KEY_BYTES, KEY_BYTES)
    lists = postings.groupBy("mask", "held").agg(F.count("*").alias("length"))
    long_lists = materialize(lists.where(F.col("length") > LONG_LIST).select("mask", "held"))
    found = _meeting(postings.join(long_lists, ["mask", "held"], "left_anti"), max_bits)
    crowded = postings.join(long_lists, ["mask", "held"]).select("fingerprint").distinct()
    return found.union(_meeting(_postings(crowded, BYTES, BYTES - max_bits), max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits, the row's own included. Equal
    fingerprints are grouped before any pair is formed, so exact copies add
    no pairs. Rows without an id take part in no group and get a null
    component; repeated rows each come back; other columns are ignored.
    """
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    linked = connected_components(similar_fingerprints(first, max_bits))
    members = first.join(linked, first.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    extra = groups.where("component_id < doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(load_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
