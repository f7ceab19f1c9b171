"""Term extraction for the TF-IDF blocks: normalise, tokenise, n-grams, counts.

A string is lower-cased, decomposed with Unicode NFKD and stripped of
combining marks, then split into tokens: maximal runs of two or more word
characters (Python's Unicode word class). Terms are the tokens and every pair
of consecutive tokens joined by a space.

Spark has no NFKD function, and exploding every term of a message into a row
of its own costs far more than the counting. So small Python functions read
Arrow batches of text inside the tasks and return counts; Spark adds them up.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

_WORD_RUN = re.compile(r"\w\w+")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]+")

HELD_TERMS = 300_000  # distinct terms that a task counts before it passes their counts on
SLICE_ROWS = 256


def _decompose(run: re.Match) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", run[0]) if not unicodedata.combining(c))


def tokenize_py(value: str | None) -> list[str]:
    """Tokens of one string, by the rule in the module docstring."""
    if not value:
        return []
    lowered = value.lower()
    # ASCII characters decompose to themselves and never reorder with their neighbours.
    return _WORD_RUN.findall(lowered if lowered.isascii() else _NOT_ASCII.sub(_decompose, lowered))


def terms_py(value: str | None) -> list[str]:
    """Unigrams then bigrams of one string."""
    tokens = tokenize_py(value)
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


@arrow_udf(T.ArrayType(T.StringType()))
def _tokenize(values: pa.Array) -> pa.Array:
    return pa.array([tokenize_py(v) for v in values.to_pylist()], pa.list_(pa.string()))


def with_tokens(df: DataFrame, source: str, out: str) -> DataFrame:
    """Append ``out``: the ``array<string>`` tokens of ``source`` (null reads as '')."""
    return df.withColumn(out, _tokenize(F.make_valid_utf8(source)))


def _texts(df: DataFrame, keys: list[str], blocks: dict[str, str]) -> DataFrame:
    return df.select(*keys, *[F.make_valid_utf8(column).alias(f"__{block}") for block, column in blocks.items()])


def _schema(df: DataFrame, keys: list[str], *counts: str) -> T.StructType:
    names = [T.StructField(name, T.StringType()) for name in ("block", "term")]
    return T.StructType([*[df.schema[k] for k in keys], *names, *[T.StructField(name, T.LongType()) for name in counts]])


def count_terms(df: DataFrame, blocks: dict[str, str], by: str | None = None) -> DataFrame:
    """Partial counts ``block, term, df, total`` of the terms in each block's text column.

    A term has several rows, whose sums are its document frequency and its number
    of occurrences. With ``by``, rows are counted apart for each value of that column.
    """
    keys = [by] if by else []
    schema = _schema(df, keys, "df", "total")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, occurrences = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (group, block), totals in occurrences.items():
                found, n = documents[group, block], len(totals)
                columns = [pa.array([block] * n, pa.string()), pa.array(totals, pa.string()), pa.array([found[t] for t in totals], pa.int64()), pa.array(totals.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*[pa.array([group] * n, pa.string()) for _ in keys], *columns], schema.names)
            documents.clear()
            occurrences.clear()

        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                groups = part[by].to_pylist() if by else [None] * len(part)
                for block in blocks:
                    for group, value in zip(groups, part[f"__{block}"].to_pylist()):
                        terms = terms_py(value)
                        occurrences[group, block].update(terms)
                        documents[group, block].update(set(terms))
                if sum(map(len, occurrences.values())) > HELD_TERMS:
                    yield from counted()
        yield from counted()

    return _texts(df, keys, blocks).mapInArrow(count, schema)


def count_row_terms(df: DataFrame, blocks: dict[str, str], key: str) -> DataFrame:
    """``key, block, term, tf``: how often each term occurs in each row."""
    schema = _schema(df, [key], "tf")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                for block in blocks:
                    counts = [Counter(terms_py(v)) for v in part[f"__{block}"].to_pylist()]
                    rows = pa.array([i for i, c in enumerate(counts) for _ in range(len(c))], pa.int64())
                    terms = pa.array([t for c in counts for t in c], pa.string())
                    tf = pa.array([n for c in counts for n in c.values()], pa.int64())
                    yield pa.RecordBatch.from_arrays([part[key].take(rows), pa.array([block] * len(rows), pa.string()), terms, tf], schema.names)

    return _texts(df, [key], blocks).mapInArrow(count, schema)
