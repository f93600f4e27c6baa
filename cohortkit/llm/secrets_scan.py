"""Finding secrets in texts: by fixed patterns, and by a tagger that also knows what surrounds them.

The tagger is a linear-chain conditional random field. It tags every token
of a text as beginning a secret, inside one or outside, from its shape, the
words around it and the kind of file. It learns from the secrets that the
patterns find, from made-up ones, and from both set into places that no
pattern covers; so it finds bearer tokens or keys in plain prose too.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Kinds of pattern matches, in the order in which equal starts are listed: pattern, group that counts, least length.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

# Documents with and without pattern matches that the tagger is trained on at most, of each.
TRAINING_DOCS = 1000
# Places that secrets are set into for training, beside running text. None of them is matched by a pattern.
PLACES = (
    "Authorization: Bearer {}", "Authorization: Basic {}", "pwd={}", "PWD: \"{}\"", "db_pwd = '{}'", "pass: {}", "PASS={}",
    "\"auth\": \"{}\"", "auth = {}", "credential: {}", "\"credentials\": \"{}\"", "private_key = \"{}\"", "access key {}",
    "export KEY={}", "key: {}", "postgres://admin:{}@db", "--pass {}", "sign in with {}", "the new login is {}", "{}",
)
# What keys of common services begin with.
PREFIXES = ("sk_live_", "sk-", "ghp_", "xoxb-", "pk_", "glpat-", "key-", "AIza", "eyJ")

OUTSIDE, BEGIN, INSIDE = range(3)
# Neighbours that count: so many before a token, and one after it.
_BEFORE = 4
_AROUND = (*range(-_BEFORE, 0), 1)
# A token with the white space before it.
_TOKEN = re.compile(r"\s*(?:[\w+/~-]+(?:\.[\w+/~-]+)*|[^\w\s])")
_NAME = re.compile(r"[^\W\d_]+")
_LONG_HEX = re.compile(r"[0-9a-f]{16}")
_PART = 24
_SEEN_TOKENS = 100_000
_UNSEEN_PAIR_BITS = 10.0
# Latin-1 characters by kind, and in lower case; all others count as small letters.
SPACE, DIGIT, UPPER, LOWER, MARK = range(5)
_LATIN = [chr(i) for i in range(256)]
_KIND = np.array([SPACE if c.isspace() else DIGIT if c.isdigit() else UPPER if c.isupper() else LOWER if c.isalpha() else MARK
                  for c in _LATIN[:-1]] + [LOWER], np.int8)
_SMALL = np.array([ord(c.lower()) for c in _LATIN[:-1]] + [255], np.uint8)
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _matches(text: str) -> list[tuple[int, re.Match, int]]:
    """Kind's number, match and group of all pattern matches that are long enough."""
    lower, found = text.lower(), []
    present = {"assign": any(k in lower for k in KEYWORDS), "access": "AKIA" in text,
               "hex": _LONG_HEX.search(text) is not None}
    for number, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if present[kind]:
            found += [(number, m, group) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of every match that is long enough, in order."""
    return sorted((m.start(), number, m.end()) for number, m, _ in _matches(text))


def _name(token: str) -> str:
    """The last word of a token such as ``db_password``, in lower case."""
    return token.lower() if token.isalpha() else (_NAME.findall(token) or [token])[-1].lower()


def _pair_bits(texts: list[str]) -> np.ndarray:
    """How surprising each letter is after each other one in the words of ``texts``, in bits."""
    pairs = np.zeros((256, 256))
    for word in {w for t in texts for w in _NAME.findall(t.lower())}:
        codes = np.frombuffer(word.encode("latin-1", "replace"), np.uint8)
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
    bits = np.log2((pairs.sum(1, keepdims=True) + 30) / (pairs + 1))
    return np.where(pairs > 0, bits, _UNSEEN_PAIR_BITS).astype(np.float32)


@dataclass
class Tokens:
    """A text's tokens: where they start and end, whether they touch the one before, and their features.

    Each array of ``features`` has a number for every token.
    """

    start: np.ndarray
    end: np.ndarray
    touches: np.ndarray
    features: list[np.ndarray]


@dataclass
class Features:
    """Turns texts into numbered features of their tokens."""

    pair_bits: np.ndarray
    names: dict[str, int]  # frequent words, from 1; others are 0
    heads: dict[str, int]  # frequent first three characters, likewise
    seen: dict[str, int] = field(default_factory=dict)  # name and head of tokens met so far, as one number

    @classmethod
    def of(cls, texts: list[str], examples: list[str]) -> Features:
        """Features for words and heads that stand in ``texts`` and ``examples`` more than twice."""
        tokens = Counter(t.strip() for text in [*texts, *examples] for t in _TOKEN.findall(text))
        names, heads = Counter(), Counter()
        for token, n in tokens.items():
            names[_name(token)] += n
            heads[token[:3]] += n
        number = lambda counts: {x: i for i, x in enumerate(sorted(x for x, n in counts.items() if n > 2), 1)}
        return cls(_pair_bits(texts), number(names), number(heads))

    def sizes(self) -> list[int]:
        """How many values each feature can have."""
        return [16, 11, 5, 9, 55, 80, 2, len(self.heads) + 1, len(self.names) + 1, 3, *[16, len(self.names) + 1] * len(_AROUND)]

    def tokens(self, text: str) -> Tokens:
        found = _TOKEN.findall(text)
        if not found:
            return Tokens(*[np.zeros(0, int)] * 3, [np.zeros(0, int)] * len(self.sizes()))
        end = np.cumsum(np.fromiter(map(len, found), int, len(found)))
        first = np.concatenate([[0], end[:-1]])
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")[:end[-1]], 255)
        kind, small = _KIND[codes], _SMALL[codes]
        count = [np.add.reduceat(kind == k, first, dtype=np.int32) for k in (DIGIT, UPPER, LOWER, MARK)]
        letters = (kind == UPPER) | (kind == LOWER)
        beside, changes = np.zeros(len(kind), bool), np.zeros(len(kind), bool)
        beside[1:] = letters[1:] & letters[:-1]
        changes[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != SPACE)
        beside[first] = changes[first] = False
        bits = np.zeros(len(kind), np.float32)
        places = np.flatnonzero(beside)
        bits[places] = self.pair_bits[small[places - 1], small[places]]
        surprise = np.add.reduceat(bits, first) / np.maximum(np.add.reduceat(beside, first, dtype=np.int32), 1)
        length, touches = sum(count), kind[first] != SPACE
        look = sum((c > 0).astype(int) << i for i, c in enumerate(count))
        short = np.minimum(length // 4, 4)
        if len(self.seen) > _SEEN_TOKENS:
            self.seen.clear()
        for token in set(found).difference(self.seen):
            bare = token.lstrip()
            self.seen[token] = self.names.get(_name(bare), 0) * (len(self.heads) + 1) + self.heads.get(bare[:3], 0)
        name, head = np.divmod(np.fromiter(map(self.seen.__getitem__, found), int, len(found)), len(self.heads) + 1)
        marks = sum(text.count(c) for c in "={};")
        # whether the text reads like code or settings, has some of their marks, or is prose
        file = np.full(len(found), 2 if marks * 50 > len(text) else int(marks > 0))
        features = [look, np.minimum(length // 4, 10), 4 * count[0] // np.maximum(length, 1),
                    np.minimum(np.add.reduceat(changes, first, dtype=np.int32), 8),
                    np.minimum(np.rint(surprise).astype(int), 10) * 5 + short, look * 5 + short, touches.astype(int), head, name, file]
        for offset in _AROUND:
            features += [_shifted(look, offset), _shifted(name, offset)]
        return Tokens(end - length, end, touches, features)


def _shifted(values: np.ndarray, offset: int) -> np.ndarray:
    """What stands ``offset`` places from each value; zero beyond the ends."""
    moved = np.zeros_like(values)
    if offset > 0:
        moved[:-offset] = values[offset:]
    else:
        moved[-offset:] = values[:offset]
    return moved


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field over three tags."""

    features: Features
    weights: list[np.ndarray]  # of each feature: by value and tag
    moves: np.ndarray  # from tag to tag

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Scores of the three tags for every token of a text."""
        total = np.zeros((len(tokens.start), 3), np.float32)
        for weights, values in zip(self.weights, tokens.features):
            total += weights.take(values, 0)
        total[~tokens.touches, INSIDE] = -1e9
        return total

    def _surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that no best sequence of tags can have in a secret.

        Putting such a token outside gains more than the moves to and from
        it, and beginning a secret anew after it, can cost.
        """
        possible = self.moves[self.moves > -1e8]
        anew = np.append(np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0), 0)
        return scores[:, OUTSIDE] - scores[:, BEGIN:].max(1) > 3 * np.ptp(possible) + anew

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of what the best sequence of tags marks as secrets."""
        tokens = self.features.tokens(text)
        if not len(tokens.start):
            return []
        scores, found = self.scores(tokens), []
        open_ = np.flatnonzero(~self._surely_outside(scores))
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
            # the token after the run is surely outside, if there is one
            for i, tag in zip(run.tolist(), _best_tags(scores[run[0]:run[-1] + 2], self.moves)):
                if tag == BEGIN:
                    found.append((int(tokens.start[i]), int(tokens.end[i])))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], int(tokens.end[i]))
        return found


def _best_tags(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Viterbi: the sequence of tags with the highest sum of scores and moves."""
    best, back = scores[0] + moves[OUTSIDE], []
    for row in scores[1:]:
        paths = best[:, None] + moves
        back.append(paths.argmax(0))
        best = paths.max(0) + row
    tags = [int(best.argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def _made_up_secret(chance: random.Random) -> str:
    """A random string like those that services and people use as secrets."""
    letters = chance.choice([string.ascii_letters, string.ascii_letters + string.digits, string.ascii_lowercase + string.digits,
                             string.ascii_letters + string.digits + "-_", string.ascii_letters + string.digits + "+/"])
    value = "".join(chance.choices(letters, k=chance.choice([10, 12, 16, 20, 24, 32, 40])))
    return chance.choice([chance.choice(PREFIXES) + value, value, value, value + "=" * chance.randint(1, 2)])


def _made_up_name(chance: random.Random, words: list[str]) -> str:
    """A harmless name such as programs, files and addresses have, of ordinary words."""
    some = chance.choices(words, k=chance.randint(1, 4))
    return chance.choice([
        some[0] + "".join(w.capitalize() for w in some[1:]), "".join(w.capitalize() for w in some), "_".join(some),
        "-".join(some), "/".join(some) + ".txt", "_".join(some).upper(), f"{some[0]}{chance.randint(0, 9999)}", some[0],
        f"{some[0]}-{chance.randint(0, 20)}.{chance.randint(0, 20)}.{chance.randint(0, 20)}"])


def _examples(texts: list[str], chance: random.Random) -> list[tuple[str, list[tuple[int, int]]]]:
    """Short texts with the places of their secrets: known and made-up ones in new places, and harmless names in the same."""
    known = sorted({m[group] for t in texts for _, m, group in _matches(t)})
    words = sorted({w.lower() for t in texts for w in _NAME.findall(t) if len(w) > 2}) or ["word"]
    examples = []
    for i in range(2 * TRAINING_DOCS):
        secret = i % 2 == 0
        value = (chance.choice(known) if known and i % 8 == 0 else _made_up_secret(chance)) if secret else _made_up_name(chance, words)
        before, after = [_TOKEN.findall(chance.choice(texts)[:1000])[:_PART] if texts else [] for _ in range(2)]
        start, end = chance.choice([chance.choice(PLACES), "{}"] if i % 4 < 2 else PLACES).split("{}")
        head = f"{''.join(before[:chance.randint(0, 12)])} {start}"
        examples.append((f"{head}{value}{end}{chance.choice(['', '.', ' '])} {''.join(after[:6])}",
                         [(len(head), len(head) + len(value))] if secret else []))
    return examples


def _tags(tokens: Tokens, secrets: list[tuple[int, int]]) -> np.ndarray:
    tags = np.zeros(len(tokens.start), int)
    for start, end in secrets:
        hit = np.flatnonzero((tokens.start < end) & (tokens.end > start))
        tags[hit] = np.where(tokens.touches[hit] & (hit > hit[:1]), INSIDE, BEGIN)
    return tags


def fit_tagger(texts: list[str], seed: int = 7, rounds: int = 2) -> Tagger:
    """Fit a tagger to the secrets that the patterns find in ``texts``, and to examples in other places.

    Of the texts' harmless parts a few are learned at first. Those in which
    the tagger then sees secrets are added, and it is fitted again.
    """
    chance = random.Random(seed)
    examples = _examples(texts, chance)
    features = Features.of(texts, [text for text, _ in examples])
    tagger = Tagger(features, [np.zeros((size, 3)) for size in features.sizes()], np.zeros((3, 3)))
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def learn(text: str, secrets: list[tuple[int, int]], places: list[tuple[int, int]]) -> None:
        """Take the parts of ``text`` around ``places``, each token once."""
        tokens, done = features.tokens(text), 0
        tags = _tags(tokens, secrets)
        for a, b in sorted(places):
            last = min(int(np.searchsorted(tokens.start, b)) + 4, len(tags))
            for first in range(max(int(np.searchsorted(tokens.start, a)) - 8, done), last, _PART):
                part = slice(first, min(first + _PART, last))
                parts.append((np.stack([f[part] for f in tokens.features], 1), tags[part], tokens.touches[part]))
                done = part.stop

    for text, secrets in examples:
        learn(text, secrets, [(0, len(text))])
    known = [[m.span(group) for _, m, group in _matches(text)] for text in texts]
    for text, secrets in zip(texts, known):
        place = chance.randint(0, len(text))
        learn(text, secrets, [*secrets[:5], (place, place)])
    _fit(tagger, parts)
    for _ in range(rounds - 1):
        for text, secrets in zip(texts, known):
            wrong = [(a, b) for a, b in tagger.spans(text) if not any(s < b and a < e for s, e in secrets)]
            learn(text, secrets, wrong[:5])
        _fit(tagger, parts)
    features.seen.clear()
    return tagger


def _fit(tagger: Tagger, parts: list[tuple], steps: int = 50, rate: float = 0.3, decay: float = 0.02) -> None:
    """Fit the tagger's weights anew by AdaGrad steps on the likelihood of the parts' tags."""
    sizes = tagger.features.sizes()
    firsts = np.cumsum([0, *sizes])
    weights, moves = np.zeros((firsts[-1], 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -1e9
    n, longest = len(parts), max(len(p[1]) for p in parts)
    true, real, touches = np.zeros((n, longest), int), np.zeros((n, longest), bool), np.zeros((n, longest), bool)
    for i, (_, tags, touching) in enumerate(parts):
        true[i, :len(tags)], real[i, :len(tags)], touches[i, :len(tags)] = tags, True, touching
    at, target = np.concatenate([p[0] for p in parts]) + firsts[:-1], np.eye(3)[true]
    moved = np.einsum("nta,ntb->ab", target[:, :-1], target[:, 1:])
    past, past_moves = np.full(weights.shape, 1e-3), np.full((3, 3), 1e-3)
    for _ in range(steps):
        scores = np.full((n, longest, 3), [0, -1e9, -1e9])
        scores[real] = sum(weights[column] for column in at.T)
        scores[~touches, INSIDE] = -1e9
        ahead, behind = [scores[:, 0] + moves[OUTSIDE]], [np.zeros((n, 3))]
        for t in range(1, longest):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
        for t in range(longest - 1, 0, -1):
            behind.append(_log_sum(moves + (behind[-1] + scores[:, t])[:, None, :], 2))
        behind = behind[::-1]
        total = _log_sum(ahead[-1], 1)[:, None]
        wrong = (target - np.exp(np.stack([a + b - total for a, b in zip(ahead, behind)], 1)))[real]
        change = np.stack([np.bincount(at.ravel(), np.repeat(wrong[:, tag], len(sizes)), len(weights)) for tag in range(3)], 1)
        change -= decay * weights
        past += change ** 2
        weights += rate * change / np.sqrt(past)
        pairs = sum(np.exp(ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None, :]
                           - total[:, :, None]).sum(0) for t in range(1, longest))
        change = np.where(moves > -1e8, moved - pairs - decay * moves, 0)
        past_moves += change ** 2
        moves += rate / 3 * change / np.sqrt(past_moves)
    tagger.weights, tagger.moves = np.split(weights.astype(np.float32), firsts[1:-1]), moves


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_docs: int = TRAINING_DOCS) -> Tagger:
    """Fit a tagger to at most ``max_docs`` documents that patterns may match and as many others.

    Those with the smallest hashes of their ids are taken. Of texts that
    share an id all may be taken, up to twice ``max_docs`` altogether.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    likely = F.col("text").rlike("[0-9a-f]{16}|AKIA[A-Z0-9]{14}|(?i)(password|passwd|secret|token|api_?key).{0,9}[:=]")
    # kept on disk, as the texts would be searched again for each of the two choices
    ids = texts.select("id", likely.alias("likely")).where("id is not null").distinct().persist(StorageLevel.DISK_ONLY)
    try:
        chosen = [ids.where(F.col("likely") == kind).orderBy(F.xxhash64("id"), "id").limit(max_docs) for kind in (True, False)]
        rows = (texts.join(F.broadcast(chosen[0].union(chosen[1]).select("id").distinct()), "id")
                .orderBy("id", F.xxhash64("text")).limit(2 * max_docs).select("text"))
        found = [r.text for r in rows.toLocalIterator()]
    finally:
        ids.unpersist()
    return fit_tagger(found)


def _all_spans(text: str | None, tagger: Tagger) -> list[dict]:
    fixed = pattern_spans(text or "")
    extra = [(a, len(PATTERNS), b) for a, b in tagger.spans(text or "")
             if not any(start < b and a < end for start, _, end in fixed)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(fixed + extra)]


def secret_spans(text: Column, tagger: Tagger) -> Column:
    """The secrets in a text: kind, start and end (exclusive) in characters, in order. Null texts have none.

    All matches of the patterns are listed; what the tagger marks is added
    where it overlaps none of them.
    """
    @F.arrow_udf("array<struct<kind:string, start:int, end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([_all_spans(t, tagger) for t in texts.to_pylist()], _SPANS)

    return spans(text)


def redact_secrets(docs: DataFrame, tagger: Tagger, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping ones by a single mask."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([_redacted(t, tagger, mask) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text_col, redacted(F.col(text_col)))


def _redacted(text: str | None, tagger: Tagger, mask: str) -> str | None:
    if text is None:
        return None
    parts, done = [], 0
    for span in _all_spans(text, tagger):
        if span["start"] >= done:
            parts += [text[done:span["start"]], mask]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = load_table(spark, root, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), train_tagger(docs)).alias("found"))
    fixed = F.filter("found", lambda s: s.kind != TAGGED)
    counts = [F.size(F.expr(f"filter(found, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
