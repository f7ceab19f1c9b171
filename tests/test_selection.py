"""Term prefilter, training on other sources and regularisation strength."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hookline.operators.evaluation import roc_auc
from hookline.operators.features import BLOCKS, block_term_stats, fit_vocabularies, frequent_cells, frequent_term_stats
from hookline.plans import queries as q

COLUMNS = {block: column for block, (column, _, _) in BLOCKS.items()}
LEAST = {block: least for block, (_, least, _) in BLOCKS.items()}


@pytest.fixture(scope="module")
def train(spark, tiny):
    return q.prepare_corpus(spark, tiny).where("split = 'train'").cache()


@pytest.mark.parametrize("cells", [None, 50])
def test_frequent_terms_are_all_found(spark, train, cells):
    """Also when the sketch is so small that most cells look frequent."""
    every = block_term_stats(train, COLUMNS)
    wanted = every.where("df >= if(block = 'body', 5, 3)")
    got = frequent_term_stats(train, COLUMNS, LEAST, cells)
    assert sorted(map(tuple, got.select("block", "term", "df", "total").collect())) == sorted(map(tuple, wanted.select("block", "term", "df", "total").collect()))
    assert fit_vocabularies(train, BLOCKS, got) == fit_vocabularies(train, BLOCKS)


def test_sketch_stops_rare_terms(spark, train):
    cells = 1 << 20
    heavy = frequent_cells(train, COLUMNS, LEAST, cells).where("row = 0")
    rare = block_term_stats(train, COLUMNS).where("df < if(block = 'body', 5, 3)").withColumn("cell", F.pmod(F.xxhash64(F.lit(0), "block", "term"), F.lit(cells)))
    assert rare.join(heavy, ["block", "cell"], "left_semi").count() * 20 < rare.count()
