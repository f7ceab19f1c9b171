"""Corpus jobs against the same rules written as DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from hookline.plans import queries as q
from hookline.plans.corpus_sql import CORPUS_SQL, MODEL_SQL


def _rows(values):
    out = []
    for row in values:
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) else (round(v, 9) if isinstance(v, float) else v) for v in row))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(CORPUS_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, small, name, scale):
    root = small if scale == "sf0.01" else os.path.join(os.path.dirname(small), "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW mail_corpus AS SELECT * FROM read_parquet('{root}/mail_corpus.parquet')")
    want = con.execute(CORPUS_SQL[name]).fetchall()
    got = getattr(q, name)(spark, root).collect()
    assert _rows(map(tuple, got)) == _rows(want)


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_jobs_match_duckdb(spark, small, name, scale):
    from hookline.plans import training

    root = small if scale == "sf0.01" else os.path.join(os.path.dirname(small), "odd")
    con = duckdb.connect()
    for table in ("mail_corpus", "model_weights", "model_folds"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    want = con.execute(MODEL_SQL[name]).fetchall()
    job = getattr(q, name, None) or getattr(training, f"{name}_job")
    got = job(spark, root).collect()
    assert _rows(map(tuple, got)) == _rows(want)
