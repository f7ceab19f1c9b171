"""Find benchmark items that stand in documents, also slightly edited.

Texts are compared as words in lower case without edge punctuation. Shared
word triples show where an item-sized window may stand. The CGK random walk
copies a window to a longer string whose Hamming distance follows the edit
distance; windows that agree with the item on one of many small samples of
positions are then measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.words import WordHashes, windows_of

SEED = 3
EDITS = 0.2  # of an item's words
# At three edits in 15 words a sample of 3 positions agrees one time in six or more;
# 16 walks with 8 samples each then miss less than one window in a million.
WALKS, SAMPLES, POSITIONS = 16, 8, 3
ITEM_WORDS = 2_000_000  # searched for at once; more items take more passes

FOUND = "doc_id long, item_id long, start long, edits long"


class PlainHashes(WordHashes):
    """Hashes of words without case and edge punctuation."""

    def __missing__(self, word: bytes) -> int:
        plain = word.decode(errors="replace").lower().strip(".,;:!?\"'()[]{}<>#*$%&|-")
        value = self[word] = xxhash.xxh3_64_intdigest(plain.encode())
        return value


def most_edits(length: int) -> int:
    """Edits allowed for an item; items of under 10 words must match exactly."""
    return int(length * EDITS) if length >= 10 else 0


def walk(words: np.ndarray, lengths: np.ndarray, number: int) -> np.ndarray:
    """CGK embedding of each row: repeat the current word or step on, by a random bit of word and time.

    ``words`` has a column of zeros after the longest row; a walk past a row's
    end stays at a zero.
    """
    steps = 3 * int(lengths.max(initial=0))
    factors = np.random.default_rng(number).integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
    row, at = np.arange(len(words)), np.zeros(len(words), np.int64)
    out = np.empty((len(words), steps), np.uint64)
    for j, f in enumerate(factors):
        symbol = words[row, at]
        out[:, j] = symbol
        at = np.minimum(at + ((symbol * f) >> np.uint64(63)).astype(np.int64), lengths)
    return out


def samples_agree(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each pair of rows falls into one bucket of the bit-sampling hash at least once."""
    near = np.zeros(len(left), bool)
    for number in range(WALKS):
        same = walk(left, lengths, number) == walk(right, lengths, number)
        spots = np.random.default_rng(1000 + number).random((SAMPLES, POSITIONS))
        at = (spots[None] * 2 * lengths[:, None, None]).astype(np.int64)
        near |= same[np.arange(len(left))[:, None, None], at].all(2).any(1)
    return near


def edit_distance_within(item: list[int], text: list[int]) -> int:
    """Fewest word edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def _search(items: list[tuple[int, str]]):
    """Arrow function that finds ``items`` in a batch of documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PlainHashes()
        item_words = [table.of((text or "").encode().split()) for _, text in items]
        ids = np.array([i for i, _ in items], np.int64)
        lengths = np.array([len(w) for w in item_words], np.int64)
        edits = np.array([most_edits(n) for n in lengths.tolist()], np.int64)
        # Each edit breaks at most SEED of an item's triples.
        needed = np.maximum(lengths - SEED + 1 - SEED * edits, 1)
        padded = np.zeros((len(items), int(lengths.max(initial=0)) + 1), np.uint64)
        for i, w in enumerate(item_words):
            padded[i, : len(w)] = w
        grams, counts = windows_of(item_words, SEED)
        order = np.argsort(grams)
        grams, of = grams[order], np.repeat(np.arange(len(items)), counts)[order]
        offset = (np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts))[order]
        seen = np.zeros(1 << 22, bool)
        seen[grams >> np.uint64(42)] = True
        for batch in batches:
            table = PlainHashes() if len(table) > 2_000_000 else table
            texts = [table.of((t or b"").split()) for t in batch["text"].cast(pa.binary()).to_pylist()]
            windows, sizes = windows_of(texts, SEED)
            hits = np.flatnonzero(seen[windows >> np.uint64(42)])
            low, high = np.searchsorted(grams, windows[hits], "left"), np.searchsorted(grams, windows[hits], "right")
            times = high - low
            nth = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
            place = np.repeat(hits, times)
            doc = np.searchsorted(np.cumsum(sizes), place, "right")
            item = of[nth]
            start = place - (np.cumsum(sizes) - sizes)[doc] - offset[nth]
            # Triples of one occurrence start near the same place, off by the edits between them.
            sort = np.lexsort((start, item, doc))
            doc, item, start = doc[sort], item[sort], start[sort]
            group = np.cumsum((np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)) * (1 << 40) + start
            enough = np.searchsorted(group, group + 2 * edits[item], "right") - np.arange(len(group)) >= needed[item]
            # Every start within reach of such a place is a window to try.
            tried = {}
            for k in np.flatnonzero(enough).tolist():
                for s in range(int(start[k]), int(start[k]) + 2 * int(edits[item[k]]) + 1):
                    tried[int(doc[k]), int(item[k]), s] = None
            rows: dict[tuple[int, int], tuple[int, int]] = {}
            if tried:
                d, i, s = np.array(list(tried)).T
                left = np.zeros((len(d), padded.shape[1]), np.uint64)
                for r, (x, y, z) in enumerate(tried):
                    part = texts[x][max(z, 0) : max(z, 0) + lengths[y]]
                    left[r, : len(part)] = part
                near = samples_agree(left, padded[i], lengths[i])
                for x, y, z in np.stack([d, i, s], 1)[near].tolist():
                    best = rows.get((x, y), (edits[y] + 1, 0))
                    if best[0] == 0:
                        continue
                    spare = int(edits[y])
                    part = texts[x][max(z - spare, 0) : max(z, 0) + lengths[y] + spare]
                    exact = np.array_equal(texts[x][max(z, 0) : max(z, 0) + lengths[y]], item_words[y])
                    distance = 0 if exact else edit_distance_within(item_words[y].tolist(), part.tolist())
                    if distance < best[0]:
                        rows[x, y] = (distance, max(z, 0))
            docs = batch["doc_id"].take(pa.array([x for x, _ in rows], pa.int64()))
            found = [docs, pa.array([int(ids[y]) for _, y in rows], pa.int64()), pa.array([int(v[1]) for v in rows.values()], pa.int64()), pa.array([int(v[0]) for v in rows.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "item_id", "start", "edits"])

    return search


def _without(items: list[tuple[int, str]]):
    """Arrow function that lets only documents without any of ``items`` through."""
    search = _search(items)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def numbered() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                waiting.append(batch)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch["text"]], ["doc_id", "text"])

        # The search answers each batch before it asks for the next one.
        for found in search(numbered()):
            batch = waiting.pop()
            clean = np.ones(len(batch), bool)
            clean[found["doc_id"].to_numpy()] = False
            yield batch.filter(pa.array(clean))

    return keep


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ITEM_WORDS words, each small enough for a task."""
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.size(F.split("text", r"\s+"))), F.lit(0))).first()[0]
    passes = math.ceil(size / ITEM_WORDS) or 1
    for k in range(passes):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, with place and number of word edits.

    Takes ``doc_id, text`` and ``item_id, text`` (other columns are ignored) and
    returns one row ``doc_id, item_id, start, edits`` for each document and item
    that meet, for the occurrence with fewest edits. Up to a fifth of an item's
    words may be edited; items of under ten words must stand there as they are,
    and items of under three words are not searched for. Null and empty texts
    hold nothing, repeated rows are reported each, and either table may be empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.unionByName, [docs.mapInArrow(_search(block), FOUND) for block in _item_blocks(items)])


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay.

    Documents without a text stay, and ids play no part. Either table may be empty.
    """
    for block in _item_blocks(items):
        docs = docs.mapInArrow(_without(block), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
