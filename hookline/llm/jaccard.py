"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Equal shingle sets collapse first. Banded minimum hashes then bring together
sets that may be similar; what they connect forms a cluster. Inside a cluster
every set is compared with the cluster's first one. Only those that aren't
similar to it go on: a tree over count vectors (shingles counted by hash group)
bounds their overlap with all others of the cluster, and the pairs that
survive are verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.components import connected_components
from hookline.llm.storage import small_side, stored
from hookline.llm.words import WordHashes, windows_of

SHINGLE = 5
# Similar pairs at exactly 0.8 share none of 44 bands of 4 rows once in 10 ** 10.
BANDS, ROWS = 44, 4
GROUPS = 128  # coordinates of a count vector
LEAF = 32  # points below one node of the tree
PIECE, SLICE = 500, 4000  # sets on either side of one comparison task

SKETCH = "doc_id long, n_shingles long, low long, high long, bands array<long>"
SETS = "rep long, cluster long, shingles binary"


def shingle_sets(texts: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, A-Z taken as a-z.

    A text of fewer than SHINGLE words has its whole word sequence as the only
    shingle; one without words has none.
    """
    table = WordHashes()
    hashed = [table.of((t or b"").lower().split()) for t in texts.cast(pa.binary()).to_pylist()]
    grams, counts = windows_of(hashed, SHINGLE)
    sets = np.split(grams, np.cumsum(counts)[:-1]) if len(counts) else []
    whole = lambda h: windows_of([h], len(h))[0] ^ np.uint64(len(h))
    return [np.unique(g) if len(h) >= SHINGLE else whole(h) if len(h) else g for g, h in zip(sets, hashed)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and band keys of each document's set."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    mix = rng.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        sets = shingle_sets(batch["text"])
        keys = np.zeros((len(sets), BANDS), np.uint64)
        for i, s in enumerate(sets):
            least = np.full(BANDS * ROWS, ~np.uint64(0))
            for at in range(0, len(s), 2048):
                np.minimum(least, (s[at : at + 2048, None] * factors).min(0), out=least)
            keys[i] = ((least.reshape(BANDS, ROWS) >> np.uint64(7)) * mix).sum(1) + np.arange(BANDS, dtype=np.uint64)
        low = [int(s.sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0 for s in sets]
        high = [int((s * (s >> np.uint64(31) | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0 for s in sets]
        bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), bands], ["doc_id", "n_shingles", "low", "high", "bands"])


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["rep"], batch["cluster"], sets], ["rep", "cluster", "shingles"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, by exact count."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * 100 >= percent * (len(a) + len(b) - both)


def _against_first(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["shingles"].to_pylist(), batch["first"].to_pylist())
            linked = [similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch["rep"], batch["cluster"], pa.array(linked)], ["rep", "cluster", "linked"])

    return compare


class CountTree:
    """Points are sets as counts by hash group; nodes hold the largest count of each group below them.

    The overlap of two sets is at most the sum of their smaller counts. For a
    node, its largest counts bound the overlap with everything below.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
        self.sizes = self.points.sum(1)
        # Neighbours in size and in their heaviest group share a leaf.
        self.order = np.lexsort((self.points.argmax(1), self.sizes))
        edges = np.arange(0, len(sets), LEAF)
        self.tops = np.maximum.reduceat(self.points[self.order], edges)
        self.least = self.sizes[self.order][edges]

    def may_reach(self, i: int, percent: int, open_to: np.ndarray) -> np.ndarray:
        """Points in ``open_to`` whose bound allows the similarity with point ``i``."""
        # An overlap o of sets a and b reaches it when o * (100 + percent) >= percent * (a + b).
        fits = lambda bound, size: bound * (100 + percent) >= percent * (self.sizes[i] + size)
        nodes = np.flatnonzero(fits(np.minimum(self.tops, self.points[i]).sum(1), self.least))
        below = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = self.order[below[below < len(self.order)]]
        found = found[open_to[found]]
        return found[fits(np.minimum(self.points[found], self.points[i]).sum(1), self.sizes[found])]


def _link_rest(percent: int):
    """Links of a piece of sets with a slice of their cluster, enough to connect what is similar."""

    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("asked", "descending"), ("rep", "ascending")])
        reps = table["rep"].to_numpy()
        asked = int(np.sum(table["asked"].to_numpy(zero_copy_only=False)))
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        # Sets linked with the cluster's first one are one component already.
        group = np.where(table["linked"].to_numpy(zero_copy_only=False), -1, np.arange(len(reps)))
        tree, a, b = CountTree(sets), [], []
        for i in range(asked):
            for j in tree.may_reach(i, percent, group != group[i]).tolist():
                if group[i] != group[j] and similar(sets[i], sets[j], percent):
                    group[group == group[j]] = group[i]
                    a.append(int(reps[i]))
                    b.append(int(reps[j]))
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return link


def similarity_links(docs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between distinct sets that connect all sets of the given similarity."""
    keys = reps.select("rep", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last").select("key", "hub")
    near = keys.join(hubs, "key").where("rep > hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    # Few documents are in a cluster; as long as their list is small, no other text is moved.
    clusters = small_side(stored(connected_components(near)))
    members = docs.select("doc_id", "text").join(clusters, F.col("doc_id") == F.col("node"))
    sets = stored(members.select(F.col("doc_id").alias("rep"), F.col("component").alias("cluster"), "text").mapInArrow(_to_sets, SETS))

    first = sets.where("rep = cluster").select("cluster", F.col("shingles").alias("first"))
    checked = stored(sets.join(first, "cluster").select("rep", "cluster", "shingles", "first").mapInArrow(_against_first(percent), "rep long, cluster long, linked boolean"))
    to_first = checked.where("linked and rep <> cluster").select(F.col("rep").alias("a"), F.col("cluster").alias("b"))

    # What isn't similar to the first set is compared with its whole cluster, piece by slice.
    sizes = checked.groupBy("cluster").agg(F.count("*").alias("all"), F.count_if(~F.col("linked")).alias("rest")).where("rest > 0")
    pieces, slices = F.ceil(F.col("rest") / PIECE), F.ceil(F.col("all") / SLICE)
    open_sets = sets.join(checked, ["rep", "cluster"]).join(sizes.select("cluster", pieces.alias("pieces"), slices.alias("slices")), "cluster")
    spread = F.xxhash64("rep")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    ask = open_sets.where("not linked").withColumn("piece", F.pmod(spread, "pieces")).withColumn("slice", every("slices")).withColumn("asked", F.lit(True))
    told = open_sets.withColumn("slice", F.pmod(spread, "slices")).withColumn("piece", every("pieces")).withColumn("asked", F.lit(False))
    # A set that is asked about in its own task isn't listed twice.
    told = told.where(F.col("linked") | (F.pmod(spread, "pieces") != F.col("piece")))
    rest = ask.unionByName(told).groupBy("cluster", "piece", "slice").applyInArrow(_link_rest(percent), "a long, b long")
    return to_first.unionByName(rest)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id,
    n_shingles, component_id``: the smallest id reachable over links. Texts
    without words, or null, have no shingles and stay alone. Repeated rows of
    one id are kept and share their group. Rows without an id are left out, as
    nothing could refer to them. An empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketch, SKETCH))
    equal = ["n_shingles", "low", "high"]
    full = sketches.where("n_shingles > 0")
    classes = stored(full.groupBy(*equal).agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands")))
    groups = connected_components(similarity_links(docs, classes, percent))
    named = classes.drop("bands").join(groups, F.col("rep") == F.col("node"), "left")
    named = named.select(*equal, F.coalesce("component", "rep").alias("component_id"))
    return sketches.drop("bands").join(named, equal, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; all columns stay."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
