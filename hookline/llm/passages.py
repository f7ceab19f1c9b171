"""Remove passages that an earlier document already holds.

Documents are dealt into shards of a few megabytes. Each shard sends the
64-bit hashes of its distinct word windows to buckets, which answer with one
bit for each: does an earlier document of another shard hold it? So a window
that millions of documents share costs one entry a shard, and answers are tiny.
The shard then compiles its recurring passages into Aho-Corasick automata and
streams its documents through them to find every occurrence.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.words import WordHashes, windows_of

SHARD_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20  # of text; some two million windows
PHRASE_BYTES = 1 << 20  # in one automaton
LAST_ID = (1 << 63) - 1  # stands for a null doc_id: after every other
KEY_BYTES = 6  # of a hash; its bucket adds the rest

SENT = "bucket long, shard long, docs binary, counts binary, keys binary"
ANSWERED = "shard long, bucket long, earlier binary"
KEPT = "doc_id long, n_words long, n_removed long, text string"


class _Shard:
    """Words and distinct windows of one shard's documents, in order of their ids."""

    def __init__(self, table: pa.Table, width: int, buckets: int):
        table = table.sort_by("doc_id")
        self.ids = table["doc_id"].to_numpy()
        self.words = [(t or b"").split() for t in table["text"].cast(pa.binary()).to_pylist()]
        self.hashes = WordHashes()
        every, self.lengths = windows_of([self.hashes.of(w) for w in self.words], width)
        self.owner = np.repeat(np.arange(len(self.words)), self.lengths)
        _, first, self.which = np.unique(every, return_index=True, return_inverse=True)
        # Windows in order of bucket, then of first occurrence; both passes derive the same order.
        self.bucket = (every[first] >> np.uint64(8 * KEY_BYTES)) % np.uint64(buckets)
        self.order = np.lexsort((first, self.bucket))
        self.first, self.keys = first, every[first]


def _send(width: int, buckets: int):
    def send(key: tuple, table: pa.Table) -> pa.Table:
        s = _Shard(table, width, buckets)
        rows = []
        bucket = s.bucket[s.order]
        ends = np.flatnonzero(np.diff(bucket, append=np.uint64(buckets))) + 1
        for a, b in zip([0, *ends[:-1]], ends):
            part = s.order[a:b]
            docs, counts = np.unique(s.owner[s.first[part]], return_counts=True)
            keys = s.keys[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            rows.append((int(bucket[a]), key[0].as_py(), s.ids[docs].astype(np.int64).tobytes(), counts.astype(np.int32).tobytes(), keys.tobytes()))
        names = ["bucket", "shard", "docs", "counts", "keys"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[i] for r in rows], kinds[i]) for i in range(5)], names)

    return send


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """For each sent window: does a document with a smaller id, of another shard, hold it?"""
    sizes, keys, docs = [], [], []
    for d, c, k in zip(*(table[n].to_pylist() for n in ("docs", "counts", "keys"))):
        raw = np.frombuffer(k, np.uint8).reshape(-1, KEY_BYTES)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :KEY_BYTES] = raw
        keys.append(wide.view("<u8").ravel())
        docs.append(np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.int32)))
        sizes.append(len(raw))
    keys, docs = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least = np.minimum.reduceat(docs[order], starts)
    earlier = np.empty(len(keys), bool)
    earlier[order] = np.repeat(least, np.diff(starts, append=len(keys))) < docs[order]
    bits = [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum(sizes)[:-1])]
    return pa.table([table["shard"], table["bucket"], pa.array(bits, pa.binary())], ["shard", "bucket", "earlier"])


def _phrases(starts: np.ndarray, stride: int) -> np.ndarray:
    """Where to cut phrases so that each window, begun at ``starts``, holds a whole one.

    Windows that follow each other form a passage. Cutting it every ``stride``
    words into phrases of ``stride`` words does it, as a window is at least
    ``2 * stride - 1`` words long.
    """
    opens = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    spans = np.diff(opens, append=len(starts)) + stride - 1
    count = -(-spans // stride)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(starts[opens], count) + nth * stride


def _locate(width: int, buckets: int):
    stride = (width + 1) // 2

    def locate(docs: pa.Table, answers: pa.Table) -> pa.Table:
        s = _Shard(docs, width, buckets)
        earlier = np.zeros(len(s.keys), bool)
        bounds = np.searchsorted(s.bucket[s.order], np.arange(buckets + 1, dtype=np.uint64))
        for b, bits in zip(answers["bucket"].to_pylist(), answers["earlier"].to_pylist()):
            part = s.order[bounds[b] : bounds[b + 1]]
            earlier[part] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(part))
        # To go: windows that an earlier document holds, elsewhere or in this shard.
        gone = earlier[s.which] | (s.ids[s.owner[s.first]][s.which] < s.ids[s.owner]) if len(s.which) else earlier
        per_doc = np.split(gone, np.cumsum(s.lengths)[:-1]) if len(s.lengths) else []
        recurring = np.zeros(len(s.keys), bool)
        recurring[s.which[gone]] = True
        base = np.cumsum(s.lengths) - s.lengths
        dictionary: list[dict[bytes, None]] = [{}]
        size = 0
        firsts = np.sort(s.first[recurring])
        for doc in np.unique(s.owner[firsts]).tolist():
            mine = firsts[np.searchsorted(firsts, base[doc]) : np.searchsorted(firsts, base[doc] + s.lengths[doc])]
            w = s.words[doc]
            for p in _phrases(mine - base[doc], stride).tolist():
                phrase = b" %b " % b" ".join(w[p : p + stride])
                dictionary[-1][phrase] = None
                size += len(phrase)
                if size > PHRASE_BYTES:
                    dictionary.append({})
                    size = 0
        hits = [np.zeros(len(g) + width, bool) for g in per_doc]
        texts = {i: (b" %b " % b" ".join(s.words[i])).decode() for i, g in enumerate(per_doc) if g.any()}
        for phrases in dictionary:
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for phrase in phrases:
                automaton.add_word(phrase.decode())
            automaton.make_automaton()
            for i, text in texts.items() if phrases else ():
                ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
                if not len(ends):
                    continue
                spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
                hits[i][np.searchsorted(spaces, ends) - stride] = True
        kept, removed = [], []
        for w, g, hit in zip(s.words, per_doc, hits):
            # A window is an occurrence if a phrase stands in it and it's one of those to go.
            seen = np.concatenate([[0], np.cumsum(hit)])
            at = np.flatnonzero(g & (seen[width - stride + 1 :][: len(g)] > seen[: len(g)]))
            mask = np.zeros(len(w) + 1, np.int32)
            mask[at] += 1
            mask[at + width] -= 1
            out = np.cumsum(mask[:-1]) > 0
            removed.append(int(out.sum()))
            kept.append(b" ".join([x for x, drop in zip(w, out.tolist()) if not drop] if removed[-1] else w))
        ids = pa.array(s.ids, pa.int64(), mask=s.ids == LAST_ID)
        return pa.table([ids, pa.array([len(w) for w in s.words], pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return locate


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Each document without the words of passages that an earlier document holds.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id,
    n_words, n_removed, text``, with the kept words joined by one space. A word
    goes if it lies in ``width`` consecutive words that also stand in a document
    with a smaller id, judged on the input. Documents with fewer words, null
    and empty texts lose nothing. Rows with equal ids count as one document; a
    null id comes after all others. An empty table gives an empty result.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards, buckets = math.ceil(size / SHARD_BYTES) + 1, math.ceil(size / BUCKET_BYTES) + 1
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    dealt = docs.select(ids.alias("doc_id"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    sent = dealt.groupBy("shard").applyInArrow(_send(width, buckets), SENT)
    answers = sent.groupBy("bucket").applyInArrow(_answer, ANSWERED)
    return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(_locate(width, buckets), KEPT)


def distinct_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table without repeated passages, with a digest of each kept text."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
