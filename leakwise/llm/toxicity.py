"""Toxicity scores that see through disguised spelling.

Leetspeak, spaced-out letters and stretched letters are treated as a noisy
channel: every suspicious piece becomes a lattice of the characters it may
stand for, and a Viterbi search picks the reading that a character model of
the whole corpus finds likeliest.  The restored words join the plain ones, and
a sparse logistic model on word beginnings scores them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that the classifier is fitted on.
FIT_ROWS = 20_000
#: A word beginning is considered if so many toxic documents of the sample have it.
LEAST_DOCUMENTS = 4
MOST_CANDIDATES = 50_000
MOST_FEATURES = 2000
BEGINNINGS = (4, 5, 6)
SHORT_WORD = 8
#: Longer disguised pieces are read anew each time.
LONG_PIECE = 40

#: What a character may stand for in disguised spelling.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log-probability that a writer swaps a letter, or stretches or parts a word.
SWAP = math.log(0.2)
NOISE = math.log(0.1)

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: 32 character classes: 0 for gaps, letters, then bytes outside ASCII by range.
_CLASS = np.array([b - 96 if 97 <= b <= 122 else 27 + (b - 128) // 32 if b >= 128 else 0 for b in range(256)], np.int64)
_SWAPPED = re.compile(rb"[0-9@$!|+][a-z]|[a-z][0-9@$!|+]|([a-z])\1\1")
_DOUBLED = re.compile(rb"([a-z]|[\xc0-\xff][\x80-\xbf]+)\1")
_REPEATED = re.compile(r"(.)\1+")
#: Three or more single characters with gaps between them.
_SPACED = re.compile(rb"(?<![a-z0-9\x80-\xff])[a-z0-9@$!|+](?:[\s._*/-]+[a-z0-9@$!|+]){2,}(?![a-z0-9\x80-\xff])")
#: A run of one character, also across gaps, or a gap.
_RUN = re.compile(r"([^\W_]|[@$!|+])(?:\1|((?:[^\w@$!|+]|_)+)\1)*|(?:[^\w@$!|+]|_)+")
_GAP = re.compile(rb"\s")


def count_character_runs(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of all runs of four character classes over the whole corpus.

    The result has 32**4 entries however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(32**4, np.int64)
        for batch in batches:
            for body in batch.column(0).to_pylist():
                c = _CLASS[np.frombuffer(b"   " + (body or b"").translate(_LOWER) + b" ", np.uint8)]
                runs = ((c[:-3] << 15) | (c[1:-2] << 10) | (c[2:-1] << 5) | c[3:])
                if len(runs) > 100_000:
                    total += np.bincount(runs, minlength=32**4)
                else:
                    np.add.at(total, runs, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"run": pa.array(seen), "n": pa.array(total[seen])})

    counted = (
        docs.select(F.col(text).cast("binary"))
        .mapInArrow(count, "run bigint, n bigint")
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total = np.zeros(32**4)
    total[np.asarray(counted["run"])] = np.asarray(counted["n"])
    return total


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of the last class of each run after the other three,
    with shorter contexts mixed in."""
    p = np.full(32, 1 / 32)
    for order in range(1, 5):
        n = counts.reshape(-1, 32**order).sum(axis=0).reshape(-1, 32)
        back = np.tile(p.reshape(-1, 32), (max(1, len(n) // max(1, p.size // 32)), 1))
        p = (n + 5 * back) / (n.sum(axis=1, keepdims=True) + 5)
    return np.log(p).reshape(-1).astype(np.float32)


@lru_cache(maxsize=10_000)
def _readings(char: str, length: int, parted: bool, doubled: bool) -> list[tuple[str, list[int], float]]:
    """What a run of one character may stand for: text, classes and cost.

    ``parted`` runs have gaps between their characters; an empty ``char`` is
    a gap of its own.  A length of 4 stands for all longer ones.  With
    ``doubled``, two equal characters may stand for one.
    """
    one = [(char, 0.0)] if char.isalpha() else []
    one += [(c, SWAP) for c in LEET.get(char, "")]
    if not one:
        found = [("", 0.0), (" ", 0.0)]
    elif length == 1:
        found = one
    else:
        found = [(c, cost + NOISE) for c, cost in one] if length > 2 or doubled else []
        stretched = NOISE if length > 2 else 0.0
        gaps = ("", " ") if parted else ("",)
        found += [(c + gap + d, p + q + stretched) for c, p in one for d, q in one for gap in gaps]
        if parted and length > 2:
            longer = NOISE if length > 3 else 0.0
            found += [(text, cost + longer) for c, cost in one for text in (f"{c}{c} {c}", f"{c} {c}{c}")]
    if char == "!":
        found = [*found, (" ", 0.0)]
    return [(text, _CLASS[list(text.encode())].tolist() if text else [], cost) for text, cost in found]


def decode(piece: str, model: np.ndarray, doubled: bool = False) -> str:
    """The likeliest plain spelling of a disguised piece of text.

    Every gap stands for nothing or for the end of a word, and with
    ``doubled`` two equal letters may stand for one.  Time grows with the
    length of the piece.
    """
    likely = memoryview(model)
    lattice = [
        _readings(run[1] or "", min(4, run[0].count(run[1] or run[0])), bool(run[2]), doubled)
        for run in _RUN.finditer(piece)
    ]
    # The best way to each context of three characters, linked backwards.
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for readings in [*lattice, [(" ", [0], 0.0)]]:
        following: dict[int, tuple[float, tuple | None]] = {}
        for context, (score, way) in best.items():
            for text, classes, cost in readings:
                state, value = context, score + cost
                for kind in classes:
                    run = (state << 5) | kind
                    value += likely[run]
                    state = run & 0x7FFF
                if state not in following or value > following[state][0]:
                    following[state] = (value, (way, text))
        best = following
    way, texts = max(best.values(), key=lambda found: found[0])[1], []
    while way:
        way, text = way
        texts.append(text)
    return "".join(reversed(texts)).strip()


def restored_words(text: bytes | None, reading) -> set[bytes]:
    """Distinct lower-case words of a text, disguised ones also restored.

    ``reading`` gives the plain spelling of a suspicious piece.  Words with
    doubled letters are often right as they are, so both spellings count.
    """
    if not text:
        return set()
    words = set(text.translate(_LETTERS).split())
    low = text.translate(_LOWER)
    end = 0
    for found in _SWAPPED.finditer(low):
        if found.start() < end:
            continue
        start = max(end, *(low.rfind(gap, end, found.start()) + 1 for gap in (b" ", b"\n", b"\t")))
        stop = _GAP.search(low, found.end())
        end = stop.start() if stop else len(low)
        words.update(reading(low[start:end].strip(b".,;:?*%&#\"'()")).split())
    for found in _SPACED.finditer(low):
        words.update(reading(found[0]).split())
    for word in [w for w in words if _DOUBLED.search(w)]:
        words.update(reading(word, True).split())
    return words


def _reader(model: np.ndarray, features: Iterable[bytes] | None = None):
    """Cached plain spellings; with ``features``, words with doubled letters
    are only read if they may begin like one of these."""
    heads = {_REPEATED.sub(r"\1", f.rstrip(b"$").decode("utf-8", "ignore"))[:4] for f in features or ()}

    def read(piece: bytes, doubled: bool = False) -> bytes:
        text = piece.decode("utf-8", "ignore")
        if doubled and features is not None and text.isalpha():
            # All readings of a word are the same without repeated letters.
            once = _REPEATED.sub(r"\1", text)
            if not any(once[:n] in heads for n in range(1, 5)):
                return b""
        return decode(text, model, doubled).encode()

    cached = lru_cache(maxsize=100_000)(read)

    def reading(piece: bytes, doubled: bool = False) -> bytes:
        # Long pieces hardly come again and would fill the memory.
        return (cached if len(piece) <= LONG_PIECE else read)(piece, doubled)

    return reading


def word_features(word: bytes) -> list[bytes]:
    """A word's beginnings, and the word itself if it is short."""
    own = [word[:n] for n in BEGINNINGS if len(word) >= n]
    return [*own, word + b"$"] if 3 <= len(word) <= SHORT_WORD else own


@dataclass(frozen=True)
class ToxicityModel:
    """Character model, feature weights and the score of a text without any."""

    characters: np.ndarray
    weights: dict[bytes, float]
    bias: float


def fit_sparse_logistic(
    rows: list[np.ndarray], y: np.ndarray, width: int, penalty: float = 3e-4, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features; an absolute penalty leaves
    only the features that explain something the others don't."""
    lengths = np.array([len(r) for r in rows])
    at = np.repeat(np.arange(len(rows)), lengths)
    column = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    n, share = len(y), np.clip(y.mean(), 1e-6, 1 - 1e-6)
    w, bias, t = np.zeros(width), math.log(share / (1 - share)), 1.0
    # A row's features move together, so its length bounds the curvature.
    curve = np.maximum(np.bincount(column, lengths[at], width), 1) / n / 4
    ahead = w
    for _ in range(steps):
        score = bias + np.bincount(at, ahead[column], n)
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - y
        step = ahead - np.bincount(column, error[at], width) / n / curve
        following = np.sign(step) * np.maximum(np.abs(step) - penalty / curve, 0)
        bias -= 2 * error.mean()
        later = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead = following + (t - 1) / later * (following - w)
        w, t = following, later
    return w, bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows: int = FIT_ROWS,
) -> ToxicityModel:
    """Learn from at most about ``rows`` of the ``labels`` given.

    The character model reads every document.  Null labels are left out;
    without any toxic example every text gets the share of toxic labels.
    """
    characters = character_model(count_character_runs(docs, text))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(characters)
    known = labels.filter(F.col(label).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic")
    )
    part = min(1.0, rows / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000)

    def features(texts: pa.Array) -> pa.Array:
        reading = _reader(shared.value)
        return pa.array(
            [list({f for w in restored_words(t, reading) for f in word_features(w)}) for t in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("body")).join(
        F.broadcast(sample), "id"
    )
    toxic = texts.filter("toxic = 1").select(F.explode(F.arrow_udf(features, "array<binary>")("body")).alias("f"))
    candidates = (
        toxic.groupBy("f").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_DOCUMENTS)
        .orderBy(F.desc("n"), "f").limit(MOST_CANDIDATES).toArrow()["f"].to_pylist()
    )
    wanted = spark.sparkContext.broadcast({f: i for i, f in enumerate(candidates)})

    def incidence(texts: pa.Array) -> pa.Array:
        ids = wanted.value
        reading = _reader(shared.value, ids)
        return pa.array(
            [
                np.array(sorted({ids[f] for w in restored_words(t, reading) for f in word_features(w) if f in ids}), np.int32).tobytes()
                for t in texts.to_pylist()
            ],
            pa.binary(),
        )

    found = texts.select("toxic", F.arrow_udf(incidence, "binary")("body").alias("x")).toArrow()
    y = np.asarray(found["toxic"]).astype(float) if len(found) else np.zeros(1)
    held = [np.frombuffer(x, np.int32) for x in found["x"].to_pylist()] if len(found) else [np.zeros(0, np.int32)]
    chosen = _associated(held, y, len(candidates))
    place = np.full(len(candidates) + 1, -1)
    place[chosen] = np.arange(len(chosen))
    w, bias = fit_sparse_logistic([p[p >= 0] for p in (place[r] for r in held)], y, len(chosen))
    return ToxicityModel(characters, {candidates[c]: float(v) for c, v in zip(chosen, w) if v}, float(bias))


def _associated(rows: list[np.ndarray], y: np.ndarray, width: int) -> np.ndarray:
    """Features at least twice as common in toxic rows, the surest first."""
    if not width:
        return np.zeros(0, np.int64)
    both = sum(np.bincount(r, minlength=width) for r in rows)
    bad = sum(np.bincount(r, minlength=width) for r, t in zip(rows, y) if t)
    rate = max(y.mean(), 1e-9)
    share = np.clip(bad / np.maximum(both, 1), 1e-9, 1 - 1e-9)
    gain = bad * np.log(share / rate) + (both - bad) * np.log((1 - share) / max(1 - rate, 1e-9))
    order = np.argsort(-gain, kind="stable")
    return order[share[order] >= 2 * rate][:MOST_FEATURES]


def toxicity(model: ToxicityModel, docs: DataFrame, text: str = "text") -> Column:
    """Score from 0 to 1 of a text column; higher is likelier toxic.

    Every word of the text counts; null and empty texts get the score of a
    text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        reading, weights = _reader(known.characters, known.weights), known.weights
        heads = {f.rstrip(b"$")[:3] for f in weights}
        scores = []
        for body in texts.to_pylist():
            hits = {f for w in restored_words(body, reading) if w[:3] in heads for f in word_features(w) if f in weights}
            scores.append(known.bias + sum(weights[f] for f in sorted(hits)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(scores, float), -50, 50))))

    return F.arrow_udf(score, "double")(F.col(text).cast("binary"))
