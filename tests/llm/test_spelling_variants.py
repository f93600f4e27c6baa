"""Spelling variants against edit distances of all pairs, on words made up here."""

import random
import zlib
import re
from collections import Counter

import pytest

from cohortkit.llm import spelling_variants
from cohortkit.llm.spelling_variants import count_words, near_words


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_hand(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form is not None and counts[form] < 5 * n:
            form = None
        found[word] = (form, n, len(near), counts[form] if form else None)
    rows = {}
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, *rest)
    return rows


@pytest.mark.parametrize("branch_words", [10_000, 5])
def test_variants_equal_distances_of_all_pairs(spark, monkeypatch, branch_words):
    # small leaves and branches, so that searches go deep
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 3)
    monkeypatch.setattr(spelling_variants, "BRANCH_WORDS", branch_words)
    pick = random.Random(5)
    words = {"".join(pick.choices("aeinß", k=pick.randint(1, 5))) for _ in range(250)}
    words |= {"a" * 3000, "a" * 3001, "a" * 2999 + "b", "ÿ", "日本語", "日本", "e\U0001f600n", "e\U0001f601n"}
    counts = {word: pick.choice([0, 1, 5, 26, 130, 700]) for word in sorted(words)}
    rows = [(word, n, "x") for word, n in counts.items()]
    rows += [("a" * 3000, 4, "x"), ("ÿ", None, "x"), (None, 9, "x"), ("", 9, "x")]
    counts["a" * 3000] += 4
    table = spark.createDataFrame(rows, "word string, n long, form string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(table).collect()}
    assert got == _by_hand(counts)


def test_no_words(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert near_words(nothing).isEmpty()
    assert spelling_variants.spelling_variants(nothing).isEmpty()
    assert count_words(spark.createDataFrame([(1, None), (2, ""), (3, "12 ?")], "doc_id long, text string")).isEmpty()


def test_counting_spoilt_words(spark):
    pick = random.Random(2)
    docs = [(i, " ".join("".join(pick.choices("abÀÿÉZ", k=pick.randint(1, 9))) for _ in range(60)) + "\t1a×b") for i in range(40)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for noise in (None, 7):
        expected = Counter()
        for doc, text in docs:
            for word in re.findall("[A-Za-zÀ-ÿ]+", text):
                word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
                checksum = zlib.crc32(f"{doc}:{word}".encode())
                if noise and checksum % noise == 0:
                    place = checksum % len(word)
                    word = word[:place] + word[place + 1:]
                expected[word] += 1
        assert {r.word: r.n for r in count_words(table, noise).collect()} == expected
