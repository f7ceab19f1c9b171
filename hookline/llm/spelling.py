"""Group spelling variants: frequent words and the rare ones an edit away from them.

Words are points that count their letters. One edit changes the counts by two
in sum at most, so a word's neighbours lie in a small ball around it. For each
pair of lengths, a k-d tree over these points cuts the words into cells, and a
word visits only those cells that its ball reaches. Inside a cell a finer tree
prunes again. The order of the letters is checked for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.llm.storage import stored

LEAST_LETTERS, LEAST_COUNT = 6, 5
LEAST_RATIO = 5  # a form is this many times as frequent as its variant
LETTERS = 32  # coordinates; letters whose codes differ by 32 share one
BALL = 2  # L1 distance of the counts of words that are one edit apart
SAMPLE = 100_000  # words that a tree of cells is fitted on, at most
CELL, LEAF = 20_000, 1_000  # words in a cell, and in a leaf of the tree inside it
BLOCK = 256  # visitors compared with a leaf at once

VISITS = "length int, cell long, word string, n long, home boolean"
FOUND = "word string, n long, n_near long, near_n long, near string"


def latin_words(text: Column) -> Column:
    """Runs of Latin letters up to U+00FF, with only A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, "[^a-zÀ-ÿ]+"), "")


def letters_of(words: list[str], length: int) -> np.ndarray:
    """One row of letter codes for each word of the given length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each coordinate's letters occur in each row."""
    rows = np.arange(len(letters))[:, None] * LETTERS
    return np.bincount((rows + letters % LETTERS).ravel(), minlength=len(letters) * LETTERS).reshape(-1, LETTERS).astype(np.int16)


class CountTree:
    """A k-d tree over letter counts, with leaves of about ``leaf`` points.

    ``scale`` is how many points each one given stands for. Points that agree in
    all counts can't be parted and share a leaf of any size.
    """

    def __init__(self, points: np.ndarray, leaf: int, scale: float = 1.0):
        self.leaves = 0
        self.root = self._split(points, leaf / scale)

    def _split(self, points: np.ndarray, leaf: float):
        if len(points) > max(leaf, 1):
            axis = int(points.var(axis=0).argmax())
            least, most = int(points[:, axis].min()), int(points[:, axis].max())
            if least < most:
                cut = min(int(np.median(points[:, axis])), most - 1)
                low = points[:, axis] <= cut
                return axis, cut, self._split(points[low], leaf), self._split(points[~low], leaf)
        self.leaves += 1
        return self.leaves - 1

    def visits(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the points whose ball reaches its box; radius 0 gives a point's own leaf."""
        todo = [(self.root, np.arange(len(points)), np.zeros(points.shape, np.int16))]
        while todo:
            node, at, gaps = todo.pop()
            if not isinstance(node, tuple):
                yield node, at
                continue
            axis, cut, low, high = node
            counts = points[at, axis]
            for child, gap in ((low, counts - cut), (high, cut + 1 - counts)):
                wider = gaps.copy()
                wider[:, axis] = np.maximum(wider[:, axis], gap)
                near = wider.sum(axis=1) <= radius
                if near.any():
                    todo.append((child, at[near], wider[near]))


def _packed(counts: np.ndarray) -> np.ndarray:
    """Counts up to two as runs of ones in 64 bits: differing bits never exceed the L1 distance."""
    ones = np.minimum(counts, 2).astype(np.uint64)
    return ((ones + (ones > 1)) << (np.arange(LETTERS, dtype=np.uint64) * np.uint64(2))).sum(axis=1, dtype=np.uint64)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters of ``a`` becomes that of ``b`` by one edit; ``b`` is as long or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= a.shape[1]


def near_pairs(visitors: np.ndarray, homes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all visitors and homes that are one edit apart, given as rows of letters."""
    counts, points = letter_counts(visitors), letter_counts(homes)
    keys, boxed = _packed(counts), _packed(points)
    tree = CountTree(points, LEAF)
    members = dict(tree.visits(points, 0))
    for leaf, guests in tree.visits(counts, BALL):
        inside = members[leaf]
        for at in range(0, len(guests), BLOCK):
            block = guests[at : at + BLOCK]
            i, j = np.nonzero(np.bitwise_count(keys[block][:, None] ^ boxed[inside]) <= BALL)
            i, j = block[i], inside[j]
            kept = one_edit_apart(visitors[i], homes[j])
            yield i[kept], j[kept]


def _deal(trees: dict[int, tuple[CountTree, dict[int, int]]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once in its own cell and once in every cell that its ball reaches.

    A cell that stays too large is cut into slices; a word has one of them as its
    home and visits all.
    """
    for batch in batches:
        words, n = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes).tolist():
            group = np.flatnonzero(sizes == size)
            counts = letter_counts(letters_of(words[group].tolist(), size))
            for length, radius in ((size, 0), (size, BALL), (size + 1, BALL)):
                if length not in trees:
                    continue
                tree, slices = trees[length]
                for leaf, at in tree.visits(counts, radius):
                    cut = slices.get(leaf, 1)
                    slot = np.array([crc32(w.encode()) % cut for w in words[group[at]]]) if radius == 0 and cut > 1 else None
                    for k in range(cut):
                        rows = group[at] if slot is None else group[at[slot == k]]
                        cells = np.full(len(rows), leaf * (1 << 20) + k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), length, np.int32)), pa.array(cells), pa.array(words[rows], pa.string()), pa.array(n[rows]), pa.array(np.full(len(rows), radius == 0))],
                            ["length", "cell", "word", "n", "home"],
                        )


def _best(words: np.ndarray, n: np.ndarray, at: np.ndarray, near: np.ndarray) -> pa.Table:
    """For each word in ``at``, how many neighbours it has here and the most frequent one. Words are sorted."""
    order = np.lexsort((near, -n[near], at))
    at, near = at[order], near[order]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    best = near[first]
    columns = [(words[at[first]], pa.string()), (n[at[first]], pa.int64()), (np.diff(np.append(first, len(at))), pa.int64()), (n[best], pa.int64()), (words[best], pa.string())]
    return pa.table([pa.array(c, t) for c, t in columns], ["word", "n", "n_near", "near_n", "near"])


def _search(key: tuple, cell: pa.Table) -> pa.Table:
    """Neighbours between the words of a cell and its visitors, seen from both sides."""
    length, cell = key[0].as_py(), cell.sort_by("word")
    home = cell["home"].to_numpy(zero_copy_only=False)
    words, n = cell["word"].to_numpy(zero_copy_only=False), cell["n"].to_numpy()
    sizes = np.array([len(w) for w in words])
    homes, none = np.flatnonzero(home), np.empty(0, np.int64)
    results = [_best(words, n, none, none)]
    for size in (length - 1, length):
        guests = np.flatnonzero(~home & (sizes == size))
        if len(guests) and len(homes):
            found = [(none, none), *near_pairs(letters_of(words[guests].tolist(), size), letters_of(words[homes].tolist(), length))]
            a, b = (np.concatenate(side) for side in zip(*found))
            results.append(_best(words, n, guests[a], homes[b]))
            if size < length:  # words of equal length visit each other
                results.append(_best(words, n, homes[b], guests[a]))
    return pa.concat_tables(results)


def fit_cells(words: DataFrame, cell: int = CELL, sample: int = SAMPLE) -> dict[int, tuple[CountTree, dict[int, int]]]:
    """A tree of cells for each word length, and into how many slices its oversized cells go.

    Trees are fitted on a sample of at most about ``sample`` words. Every word gets
    its place in them afterwards; the slices come from counting all words.
    """
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, sample / max(1, sum(sizes.values())))
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").toPandas()["word"]
    trees = {}
    for length, count in sizes.items():
        some = [w for w in picked if len(w) == length]
        trees[length] = (CountTree(letter_counts(letters_of(some, length)), cell, count / max(1, len(some))), {})
    placed = words.mapInArrow(partial(_deal, trees), VISITS).where("home").groupBy("length", "cell").count().where(F.col("count") > 2 * cell)
    for r in placed.collect():
        trees[r["length"]][1][r["cell"] >> 20] = -(-r["count"] // cell)
    return trees


def near_words(words: DataFrame, cell: int = CELL) -> DataFrame:
    """``word, n_near, near, near_n`` for words with neighbours: their number and the most frequent one."""
    trees = fit_cells(words, cell)
    cells = words.mapInArrow(partial(_deal, trees), VISITS)
    found = cells.groupBy("length", "cell").applyInArrow(_search, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def follow_forms(links: DataFrame) -> DataFrame:
    """``word, root``: where each of ``links(word, form)`` leads in the end.

    Each step leads to a word at least twice as frequent, so paths are short.
    """
    links = stored(links)
    paths = links.select("word", F.col("form").alias("root"))
    while True:
        further = paths.join(links.select(F.col("word").alias("root"), F.col("form").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        paths = further.drop("moved")
        if further.where("moved").isEmpty():
            return paths


def spelling_variants(words: DataFrame, least_count: int = LEAST_COUNT, ratio: int = LEAST_RATIO, cell: int = CELL) -> DataFrame:
    """Link each word to the much more frequent word that it is probably a variant of.

    Takes one row per occurrence, in column ``word``: Latin letters up to U+00FF,
    as :func:`latin_words` gives them. Other columns are ignored; null, short and
    rare words are left out. Returns ``word, form, root, n, n_near, form_n``: of
    ``n`` occurrences; ``n_near`` words are one inserted, deleted or replaced
    letter away. The ``form`` is the most frequent of them (of equals the first in
    code-point order) if it is at least ``ratio`` times as frequent, else null.
    ``root`` is where the forms lead. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_count))
    near = words.join(near_words(words, cell), "word", "left")
    formed = F.col("near_n") >= ratio * F.col("n")
    forms = stored(near.select("word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n")))
    roots = follow_forms(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
