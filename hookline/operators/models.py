"""Linear models over the feature space: weights, margins, calibrated probabilities.

A model is one or more folds, each a weight per feature name, an intercept
and a sigmoid calibrator ``p = 1 / (1 + exp(slope * margin + offset))``. The
model's probability is the mean of its folds' probabilities. Weights are
aligned to the fitted feature catalogue once on the driver (they are
model-sized, at most one value per catalogue feature and fold) and enter the
plan as constant arrays, so scoring is a projection with no join and no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.vocabulary import SIGNAL_NAMES
from hookline.operators.features import FeatureSpace, catalog_frame, const_array

INTERCEPT = "__intercept__"
SLOPE = "__slope__"
OFFSET = "__offset__"


@dataclass
class FoldModel:
    fold: int
    intercept: float
    slope: float
    offset: float
    weights: list[float]


@dataclass
class LinearModel:
    name: str
    folds: list[FoldModel]

    @property
    def avg_weights(self) -> list[float]:
        k = len(self.folds)
        width = len(self.folds[0].weights)
        return [sum(f.weights[i] for f in self.folds) / k for i in range(width)]


def fold_average_weights(weights: DataFrame, folds: DataFrame) -> DataFrame:
    """Per model and feature: sum of fold weights over the model's fold count.

    A fold that lacks the feature contributes 0; ``n_folds`` counts the folds
    listing it.
    """
    k = folds.groupBy("model").agg(F.countDistinct("fold").alias("k"))
    per = weights.groupBy("model", "feature").agg(
        F.sum("weight").alias("total"), F.countDistinct("fold").alias("n_folds")
    )
    return per.join(F.broadcast(k), "model").select(
        "model", "feature", (F.col("total") / F.col("k")).alias("avg_weight"), "n_folds"
    )


def align_models(weights: DataFrame, folds: DataFrame, space: FeatureSpace) -> dict[str, LinearModel]:
    """Dense weight arrays per model and fold over the fitted catalogue.

    Weight rows naming no catalogue feature are ignored; catalogue features
    without a weight count 0. Only models listed in ``folds`` are built.
    """
    spark = weights.sparkSession
    catalog = catalog_frame(spark, space).select("feature_idx", F.col("name").alias("feature"))
    aligned = weights.join(F.broadcast(catalog), "feature").select("model", "fold", "feature_idx", "weight")
    width = space.width
    dense: dict[tuple[str, int], list[float]] = {}
    for row in aligned.collect():
        key = (row["model"], int(row["fold"]))
        dense.setdefault(key, [0.0] * width)[int(row["feature_idx"])] = float(row["weight"])
    models: dict[str, LinearModel] = {}
    for row in folds.orderBy("model", "fold").collect():
        fold = FoldModel(
            fold=int(row["fold"]),
            intercept=float(row["intercept"]),
            slope=float(row["slope"]),
            offset=float(row["offset"]),
            weights=dense.get((row["model"], int(row["fold"])), [0.0] * width),
        )
        models.setdefault(row["model"], LinearModel(row["model"], [])).folds.append(fold)
    return models


def dot(weights: list[float], idx: str = "fx_idx", val: str = "fx_val") -> Column:
    """Sparse-dense dot product of the row's feature arrays with a weight array."""
    w = const_array(weights, "double")
    return F.aggregate(
        F.zip_with(F.col(idx), F.col(val), lambda i, v: F.element_at(w, i + 1) * v), F.lit(0.0), lambda a, x: a + x
    )


def sigmoid_prob(margin: Column, slope: float, offset: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(slope) * margin + F.lit(offset)))


def with_fold_margins(df: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """Append one margin column per model and fold, each computed exactly once.

    The margins leave the projection through a one-row ``inline`` (a
    Generate), so later expressions read them as plain columns and the
    optimizer cannot copy the dot products into every place that uses them.
    """
    margins = [
        (F.lit(f.intercept) + dot(f.weights)).alias(_margin_col(name, f.fold))
        for name, m in sorted(models.items())
        for f in m.folds
    ]
    return df.select("*", F.inline(F.array(F.struct(*margins))))


def _margin_col(model: str, fold: int) -> str:
    return f"__margin_{model}_{fold}"


def model_scores(model: LinearModel) -> Column:
    """``struct<margin, probability, prediction>`` from the model's fold-margin columns."""
    k = float(len(model.folds))
    cols = [F.col(_margin_col(model.name, f.fold)) for f in model.folds]
    margin = sum(cols[1:], cols[0]) / F.lit(k)
    probs = [sigmoid_prob(c, f.slope, f.offset) for c, f in zip(cols, model.folds)]
    probability = sum(probs[1:], probs[0]) / F.lit(k)
    return F.struct(
        margin.alias("margin"),
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
    )


def score_all_models(df: DataFrame, models: dict[str, LinearModel], keys: list[str]) -> DataFrame:
    """One row per input row and model: ``model``, ``margin``, ``probability``, ``prediction``."""
    staged = with_fold_margins(df.select(*keys, "fx_idx", "fx_val"), models)
    per_model = F.array(
        *[
            F.struct(F.lit(name).alias("model"), model_scores(m).alias("s"))
            for name, m in sorted(models.items())
        ]
    )
    out = staged.select(*keys, F.explode(per_model).alias("x"))
    return out.select(*keys, "x.model", "x.s.margin", "x.s.probability", "x.s.prediction")


def signal_weights(model: LinearModel, space: FeatureSpace) -> list[float]:
    """Fold-averaged weights of the 22 signals."""
    avg = model.avg_weights
    start = len(space.body) + len(space.subject)
    return avg[start : start + len(SIGNAL_NAMES)]


def model_table_rows(model: LinearModel, space: FeatureSpace) -> list[tuple[int, str, float]]:
    """A model as ``(fold, name, weight)`` rows: every feature plus intercept and calibration."""
    names = space.names
    rows: list[tuple[int, str, float]] = []
    for f in model.folds:
        rows.extend((f.fold, names[i], float(w)) for i, w in enumerate(f.weights))
        rows.append((f.fold, INTERCEPT, float(f.intercept)))
        rows.append((f.fold, SLOPE, float(f.slope)))
        rows.append((f.fold, OFFSET, float(f.offset)))
    return rows


def model_from_table(name: str, rows: list, space: FeatureSpace) -> LinearModel:
    """Inverse of :func:`model_table_rows`."""
    index = {n: i for i, n in enumerate(space.names)}
    folds: dict[int, FoldModel] = {}
    for fold, feature, weight in rows:
        f = folds.setdefault(int(fold), FoldModel(int(fold), 0.0, -1.0, 0.0, [0.0] * space.width))
        if feature == INTERCEPT:
            f.intercept = float(weight)
        elif feature == SLOPE:
            f.slope = float(weight)
        elif feature == OFFSET:
            f.offset = float(weight)
        elif feature in index:
            f.weights[index[feature]] = float(weight)
    return LinearModel(name, [folds[k] for k in sorted(folds)])
