"""Token counts by section of a document, from one encoding of the whole text.

Encoding sections apart would count tokens that the whole text never has, as
merges reach over section borders. So each text is encoded once, and its tokens
go to the sections that their character spans fall into. A token that crosses a
border belongs to the section that holds its first character.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

COUNTED = "doc_id long, n_tokens long, sections array<struct<start:long,end:long,n_tokens:long>>"
BATCH_CHARACTERS = 1 << 20


def _section_counts(encoding, starts: np.ndarray, length: int) -> list[int]:
    """Tokens that begin in each section; ``starts`` has the first character of each."""
    total = len(encoding)
    firsts = [0]
    for at in starts[1:].tolist():
        token = None
        # A character without a token of its own leaves the border to the next one that has one.
        while at < length and (token := encoding.char_to_token(at)) is None:
            at += 1
        if token is None:
            firsts.append(total)
            continue
        crosses = encoding.token_to_chars(token)[0] < at
        while token > firsts[-1] and not crosses and encoding.token_to_chars(token - 1)[0] >= at:
            token -= 1
        firsts.append(max(token + crosses, firsts[-1]))
    return np.diff(firsts, append=total).tolist()


def _count(folder: str, name: str, separator: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            rows, at = [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= BATCH_CHARACTERS):
                    size += len(texts[end])
                    end += 1
                for text, encoding in zip(texts[at:end], tokenizer.encode_batch(texts[at:end], add_special_tokens=False)):
                    lengths = [len(x) + len(separator) for x in text.split(separator)]
                    ends = np.minimum(np.cumsum(lengths), len(text))
                    starts = np.append(0, ends[:-1])
                    counts = _section_counts(encoding, starts, len(text))
                    rows.append((len(encoding), [{"start": a, "end": b, "n_tokens": c} for a, b, c in zip(starts.tolist(), ends.tolist(), counts)]))
                at = end
            section = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], section)], ["doc_id", "n_tokens", "sections"])

    return count


def count_tokens(docs: DataFrame, folder: str | None = None, name: str = "byte_bpe_50k.json", separator: str = "\n") -> DataFrame:
    """Tokens of each document and of its sections.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id,
    n_tokens, sections`` with ``start, end, n_tokens`` for each section.
    Sections end after each ``separator``; their counts add up to ``n_tokens``.
    ``folder`` holds the tokenizer file ``name`` on every executor; by default
    it is the one that TOKENIZER_DIR names there. Null and empty texts have one
    empty section and no tokens. Repeated rows are counted each; an empty table
    gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_count(folder, name, separator), COUNTED)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table by line."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
