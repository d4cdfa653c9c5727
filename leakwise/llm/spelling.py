"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter makes them
equal.  Such words have almost the same letters, so they lie close together
when each word is a point whose coordinates are its letter counts: words of one
length differ by one letter more and one less, words of neighbouring lengths by
one letter more.  K-d trees over these points, one for each length, find them:
a branch is left out if its box lies further away.  What is found is compared
letter by letter.

The upper part of each tree is laid out on a sample and deals the words into
cells of bounded size.  A word belongs to one cell and visits all others whose
boxes are in reach, so cells are searched apart from each other and no near
pair is missed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.worktables import WorkTables

#: Letters of the Latin alphabets in ISO 8859-1, with the two signs among them.
LETTERS = "A-Za-zÀ-ÿ"
#: A task hands on its word counts when it holds so many different words.
HELD_WORDS = 500_000
#: The cells are laid out on about so many words, however many there are.
SAMPLE_WORDS = 50_000
CELL_WORDS = 10_000
LEAF_WORDS = 64
#: Letters are counted in so many classes.  An edit changes a class count by no
#: more than it changes the letter's own, so nothing near seems far.
CLASSES = 32
_COMPARED_LETTERS = 1 << 24


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of all words of a length and frequency.

    A word is a longest run of Latin letters; A-Z count as a-z.  Null texts have none.
    """
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                # Lowering bytes leaves letters outside A-Z as they are.
                seen.update(run.findall((value.as_py() or b"").lower().decode()))
                if len(seen) >= HELD_WORDS:
                    yield handed_on(seen)
                    seen.clear()
        yield handed_on(seen)

    def handed_on(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"]
        )

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def letter_matrix(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one row a word."""
    length = len(words[0]) if words else 0
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Each word's letter counts by class.  Counts beyond 127 count as 127,
    which brings words closer together, never further apart."""
    counts = np.zeros((len(letters), CLASSES), np.int64)
    for column in letters.T:
        counts[np.arange(len(letters)), column % CLASSES] += 1
    return np.minimum(counts, 127).astype(np.int8)


def letter_parity(letters: np.ndarray) -> np.ndarray:
    """One bit for each of 64 letter classes: whether its count is odd."""
    bits = np.left_shift(np.uint64(1), (letters % 64).astype(np.uint64))
    return np.bitwise_xor.reduce(bits, axis=1)


def in_reach(points: np.ndarray, low: np.ndarray, high: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Which points get into the box by adding ``more`` letters and taking away
    ``fewer`` at most."""
    lacking = np.maximum(low.astype(np.int16) - points, 0).sum(axis=1)
    beyond = np.maximum(points - high.astype(np.int16), 0).sum(axis=1)
    return (lacking <= more) & (beyond <= fewer)


def halves(points: np.ndarray) -> tuple[int, int] | None:
    """The class and count that part the points most evenly: those with the
    count or fewer, and those with more; None if all points are equal."""
    spread = points.max(axis=0) - points.min(axis=0)
    if not spread.any():
        return None
    at = int(np.where(spread > 0, points.astype(np.float32).var(axis=0), -1).argmax())
    values = points[:, at]
    cut = int(np.median(values))
    return at, cut if cut < values.max() else cut - 1


def near_candidates(
    homes: np.ndarray, guests: np.ndarray, parity: tuple[np.ndarray, np.ndarray], more: int, fewer: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (guest, home) of rows whose letters may be one edit apart.

    One descent of a k-d tree over the homes carries all guests along.
    """
    home_odd, guest_odd = parity
    branches = [(np.arange(len(homes)), np.arange(len(guests)))] if len(homes) else []
    while branches:
        own, others = branches.pop()
        points = homes[own]
        others = others[in_reach(guests[others], points.min(axis=0), points.max(axis=0), more, fewer)]
        if not len(others):
            continue
        cut = halves(points) if len(own) > LEAF_WORDS else None
        if cut:
            low = points[:, cut[0]] <= cut[1]
            branches += [(own[low], others), (own[~low], others)]
            continue
        block = max(1, (1 << 22) // len(own))
        for start in range(0, len(others), block):
            part = others[start : start + block]
            guest, home = np.nonzero(np.bitwise_count(guest_odd[part, None] ^ home_odd[None, own]) <= 2)
            yield part[guest], own[home]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, whether ``a`` becomes ``b`` by replacing one letter, or by
    deleting one if its rows are one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= b.shape[1]


def near_pairs(homes: list[str], guests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (guest, home) of positions whose words are one edit apart.

    All homes have one length, and all guests have that length or one letter more.
    """
    if not homes or not guests:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    home, guest = letter_matrix(homes), letter_matrix(guests)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    pairs = near_candidates(
        letter_counts(home),
        letter_counts(guest),
        (letter_parity(home), letter_parity(guest)),
        more=int(home.shape[1] == guest.shape[1]),
        fewer=1,
    )
    block = max(1, _COMPARED_LETTERS // home.shape[1])
    for g, h in pairs:
        for i in range(0, len(g), block):
            part = slice(i, i + block)
            apart = one_edit_apart(guest[g[part]], home[h[part]])
            found.append((g[part][apart], h[part][apart]))
    return tuple(np.concatenate(x) for x in zip(*found))


def lay_out_cells(sample: list[str], share: float, cell_words: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Boxes (low, high) of the cells for each word length in the sample.

    ``share`` is the sample's part of all words; cells are cut until they
    should hold ``cell_words`` words.  The boxes of a length fill the whole space.
    """
    lengths = defaultdict(list)
    for word in sample:
        lengths[len(word)].append(word)
    cells = {}
    for length, words in lengths.items():
        low, high = np.zeros(CLASSES, np.int8), np.full(CLASSES, 127, np.int8)
        branches, boxes = [(letter_counts(letter_matrix(words)), low, high)], []
        while branches:
            points, low, high = branches.pop()
            cut = halves(points) if len(points) > max(1, share * cell_words) else None
            if cut is None:
                boxes.append((low, high))
                continue
            below, above = high.copy(), low.copy()
            below[cut[0]], above[cut[0]] = cut[1], cut[1] + 1
            side = points[:, cut[0]] <= cut[1]
            branches += [(points[side], low, below), (points[~side], above, high)]
        cells[length] = tuple(np.array(x) for x in zip(*boxes))
    return cells


_ROUTES = pa.schema([("length", pa.int32()), ("cell", pa.int32()), ("word", pa.string()), ("n", pa.int64()), ("home", pa.bool_())])
_ROUTES_SQL = "length int, cell int, word string, n bigint, home boolean"
_WHOLE = np.zeros((1, CLASSES), np.int8), np.full((1, CLASSES), 127, np.int8)


def _router(cells):
    """Sends each word to its own cell and, as a guest, to those in reach."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boxes = cells.value
        for batch in batches:
            words, counts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                points = letter_counts(letter_matrix(words[own].tolist()))
                for other in (length, length - 1):
                    for cell, (low, high) in enumerate(zip(*boxes.get(other, _WHOLE))):
                        near = in_reach(points, low, high, int(other == length), 1)
                        home = in_reach(points[near], low, high, 0, 0) & (other == length)
                        at, n = own[near], int(near.sum())
                        if n:
                            yield pa.RecordBatch.from_arrays(
                                [
                                    pa.array(np.full(n, other), pa.int32()),
                                    pa.array(np.full(n, cell), pa.int32()),
                                    pa.array(words[at], pa.string()),
                                    pa.array(counts[at], pa.int64()),
                                    pa.array(home),
                                ],
                                schema=_ROUTES,
                            )

    return route


def _search_cell(rows: pa.Table) -> pa.Table:
    """The near words of a cell's words, each pair told from both sides."""
    rows = rows.sort_by("word")
    words, counts = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    home, length = rows["home"].to_numpy(), rows["length"][0].as_py()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    own = np.flatnonzero(home)
    pairs = []
    for guests in (np.flatnonzero(lengths == length), np.flatnonzero(lengths > length)):
        g, h = near_pairs(words[own].tolist(), words[guests].tolist())
        g, h = guests[g], own[h]
        # Words of one length meet twice, each as the other's guest.
        once = (g < h) | (lengths[g] > length)
        pairs += [(g[once], h[once]), (h[once], g[once])]
    word, near = (np.concatenate(x) for x in zip(*pairs))
    return pa.table(
        [pa.array(words[word], pa.string()), pa.array(words[near], pa.string()), pa.array(counts[near], pa.int64())],
        names=["word", "near", "near_n"],
    )


def spelling_variants(
    words: DataFrame, *, factor: int = 2, sample_words: int = SAMPLE_WORDS, cell_words: int = CELL_WORDS
) -> DataFrame:
    """Lead every word to the commoner spelling that it is a variant of.

    ``words`` has (word, n), each word once; null words are left out.  Returns ``word``,
    ``form`` (its commonest near word, the first in code-point order among
    equals, if that is ``factor`` times as common at least, else null),
    ``root`` (where following the forms ends; the word itself without a form),
    ``n``, ``n_near`` (number of near words) and ``form_n``.  ``factor`` must be
    above 1, or forms could run in circles.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    spark = words.sparkSession
    work = WorkTables(spark, "spelling")
    words = work.write(words.select("word", "n").filter("word is not null"), "words")
    total = words.count()
    share = min(1.0, sample_words / max(1, total))
    sample = [r["word"] for r in words.sample(share, seed=1).select("word").collect()]
    cells = spark.sparkContext.broadcast(lay_out_cells(sample, share, cell_words))
    near = (
        words.mapInArrow(_router(cells), _ROUTES_SQL)
        .groupBy("length", "cell")
        .applyInArrow(_search_cell, "word string, near string, near_n bigint")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("top"))
    )
    common = -F.col("top.rarity") >= factor * F.col("n")
    formed = work.write(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("top.near")).alias("form"),
            F.when(common, -F.col("top.rarity")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(work, formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(work: WorkTables, forms: DataFrame) -> DataFrame:
    """(word, root) with the end of each chain of forms.

    Every pass doubles the steps taken, and counts grow along a chain, so a few
    passes do for any corpus.
    """
    step = 0
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.write(
            forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
            f"roots{step}",
        )
        forms, step = moved.select("word", "root"), step + 1
        if moved.filter("next is not null").isEmpty():
            return forms
