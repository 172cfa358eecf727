"""Hyper-parameter search for the boosted trees, scored by stratified k-fold ROC AUC.

The first ``n_initial`` trials are seeded random draws. After that, a Gaussian process is fitted to the scores so far,
and of a seeded pool of random settings the one with the highest expected improvement is tried next. The log holds one
row for each trial, so this runs on the driver; all fitting and scoring runs on Spark, on rows that are binned once.

After every trial the whole log is written anew beside the last one, which stays readable until then. A rerun with the
same log folder goes on after the last finished trial, and within a trial after its last finished step. At the end the
best settings are fitted on all training rows.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.functions.ranking import roc_auc
from riskroll.operators.trees import TreeSettings
from riskroll.plans.boosting import TREES, scores, train, tree_row
from riskroll.plans.matrix import feature_matrix, matrix_tables
from riskroll.plans.modeling import N_FOLDS, BinnedRows, binned_rows, run_path
from riskroll.sources.files import finished, publish
from riskroll.sources.sinks import write_trial_log
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import LABEL

log = logging.getLogger("riskroll.search")

# Search space: name -> (low, high, prior); integer dimensions have the prior "int".
SPACE = {
    "learning_rate": (0.01, 1.0, "log-uniform"),
    "num_leaves": (16, 128, "int"),
    "max_depth": (2, 9, "int"),
    "min_child_weight": (0.01, 100.0, "log-uniform"),
    "min_child_samples": (1, 50, "int"),
    "subsample": (0.01, 1.0, "uniform"),
    "subsample_freq": (0, 10, "int"),
    "colsample_bytree": (0.01, 1.0, "uniform"),
    "random_state": (2000, 3000, "int"),
    "reg_lambda": (1e-6, 0.2, "log-uniform"),
    "reg_alpha": (1e-6, 0.2, "log-uniform"),
    "scale_pos_weight": (1e-6, 1e4, "log-uniform"),
    "min_split_gain": (1e-5, 0.1, "log-uniform"),
}
SEARCH_SEED = 2018
POOL = 2000  # random settings that each guided trial is chosen from
TRIAL_COLUMNS = [*SPACE, "mean_test_score"]


@dataclass(frozen=True)
class SearchBudget:
    n_iter: int = 100
    n_initial: int = 30
    n_estimators: int = 3500
    folds: int = N_FOLDS


def _unit(seed: int, trial: int, dim: int) -> float:
    """A seeded uniform draw in [0, 1) for (trial, dimension)."""
    rng = np.random.default_rng([seed, trial, dim])
    return float(rng.random())


def _from_unit(name: str, u: float):
    lo, hi, prior = SPACE[name]
    if prior == "int":
        return int(lo + min(math.floor(u * (hi - lo + 1)), hi - lo))
    if prior == "log-uniform":
        return float(math.exp(math.log(lo) + u * math.log(hi / lo)))
    return float(lo + u * (hi - lo))


def _to_unit(name: str, x) -> float:
    lo, hi, prior = SPACE[name]
    if prior == "int":
        return (x - lo + 0.5) / (hi - lo + 1)
    if prior == "log-uniform":
        return (math.log(x) - math.log(lo)) / math.log(hi / lo)
    return (x - lo) / (hi - lo)


def random_settings(seed: int, trial: int) -> dict:
    return {name: _from_unit(name, _unit(seed, trial, d)) for d, name in enumerate(SPACE)}


def expected_improvement(tried: np.ndarray, results: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """How much each point of ``pool`` is expected to raise the best result, under a Gaussian process.

    Points lie in the unit cube. The process has a Matern 5/2 kernel; its length scale and noise are those, of a small
    grid, under which the results are likeliest.
    """
    level, spread = results.mean(), results.std() or 1.0
    y = (results - level) / spread

    def kernel(a: np.ndarray, b: np.ndarray, scale: float) -> np.ndarray:
        r = np.sqrt(5 * np.maximum(((a[:, None] - b[None]) ** 2).sum(2), 0)) / scale
        return (1 + r + r * r / 3) * np.exp(-r)

    fits = []
    for scale in (0.1, 0.2, 0.4, 0.8, 1.6, 3.2):
        for noise in (1e-4, 1e-2, 1e-1):
            root = np.linalg.cholesky(kernel(tried, tried, scale) + noise * np.eye(len(y)))
            solved = np.linalg.solve(root, y)
            fits.append((-0.5 * solved @ solved - np.log(np.diag(root)).sum(), scale, root, solved))
    _, scale, root, solved = max(fits, key=lambda f: f[0])
    across = np.linalg.solve(root, kernel(tried, pool, scale))
    mean, deviation = across.T @ solved, np.sqrt(np.maximum(1 - (across**2).sum(0), 1e-12))
    z = (mean - y.max()) / deviation
    below = 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))
    return spread * deviation * (z * below + np.exp(-z * z / 2) / math.sqrt(2 * math.pi))


def propose(trials: list[dict], seed: int, trial: int) -> dict:
    """The settings to try next, after the results in ``trials``; one without a score teaches nothing."""
    scored = [t for t in trials if t["mean_test_score"] is not None]
    pool = [random_settings(seed + 1, trial * POOL + j) for j in range(POOL)]
    if len(scored) < 2:
        return pool[0]

    def points(rows: list[dict]) -> np.ndarray:
        return np.array([[_to_unit(name, row[name]) for name in SPACE] for row in rows])

    results = np.array([t["mean_test_score"] for t in scored])
    return pool[int(expected_improvement(points(scored), results, points(pool)).argmax())]


def tree_settings(settings: dict) -> TreeSettings:
    """A trial's settings by the names that the trees use."""
    return TreeSettings(
        learning_rate=settings["learning_rate"], max_depth=settings["max_depth"], num_leaves=settings["num_leaves"],
        reg_alpha=settings["reg_alpha"], reg_lambda=settings["reg_lambda"], min_split_gain=settings["min_split_gain"],
        min_child_weight=settings["min_child_weight"], min_child_samples=settings["min_child_samples"],
        subsample=settings["subsample"], subsample_freq=settings["subsample_freq"], colsample=settings["colsample_bytree"],
        scale_pos_weight=settings["scale_pos_weight"], seed=settings["random_state"],
    )


def fold_aucs(spark: SparkSession, binned: BinnedRows, labels: DataFrame, s: TreeSettings, n_trees: int, path: str) -> dict[int, float | None]:
    """The validation AUC of each fold's model after all its trees."""
    folds = sorted(binned.sizes)
    trees, _ = train(spark, binned.boosting(folds, s), n_trees, None, path)
    held_out = scores(binned.train, trees, {f: binned.start(f) for f in folds}, s.max_depth, CURR, own_fold=True)
    found = roc_auc(held_out.join(labels, CURR), LABEL, "score", ["fold"]).collect()
    return dict.fromkeys(folds) | {r["fold"]: r["auc"] for r in found}


def hyperparameter_search(
    spark: SparkSession, matrix: DataFrame, log_dir: str, budget: SearchBudget = SearchBudget(), seed: int = SEARCH_SEED
) -> DataFrame:
    """Run (or resume) the search; returns the trial log with ranks."""
    binned = binned_rows(spark, matrix, f"{log_dir}/rows", budget.folds)
    labels = spark.read.parquet(f"{log_dir}/rows/rows").select(CURR, F.col("label").alias(LABEL))
    trials = read_trials(spark, log_dir, budget.n_iter)
    for trial in range(len(trials), budget.n_iter):
        settings = random_settings(seed, trial) if trial < budget.n_initial else propose(trials, seed, trial)
        aucs = fold_aucs(spark, binned, labels, tree_settings(settings), budget.n_estimators, f"{log_dir}/trial={trial}")
        measured = [(auc, binned.sizes[f][0]) for f, auc in aucs.items() if auc is not None]
        mean = sum(a * n for a, n in measured) / sum(n for _, n in measured) if measured else None
        trials.append({"trial": trial, **settings, "fold_auc": [aucs[f] for f in sorted(aucs)], "mean_test_score": mean})
        _write_log(spark, trials, log_dir)
    finished_log = spark.read.parquet(_log_path(log_dir, len(trials)))
    best = best_trial(finished_log).first()["best_settings"].asDict()
    model, path = budget.folds, f"{log_dir}/best_model"
    trees, _ = train(spark, binned.boosting([model], tree_settings(best)), budget.n_estimators, None, f"{path}-steps")
    publish(spark.createDataFrame([tree_row(model, i, t) for i, t in enumerate(trees[model])], TREES).coalesce(1), path)
    return ranked_trials(finished_log)


def _log_path(log_dir: str, n_trials: int) -> str:
    return f"{log_dir}/log/trials={n_trials}"


def read_trials(spark: SparkSession, log_dir: str, most: int) -> list[dict]:
    """The trials of the longest log that was written to its end; none if there is no log yet."""
    for n in range(most, 0, -1):
        if finished(spark, _log_path(log_dir, n)):
            return [r.asDict() for r in spark.read.parquet(_log_path(log_dir, n)).orderBy("trial").collect()]
    return []


def _write_log(spark: SparkSession, trials: list[dict], log_dir: str) -> None:
    types = {"int": "int"}
    columns = ", ".join(f"{name} {types.get(prior, 'double')}" for name, (_, _, prior) in SPACE.items())
    names = ["trial", *SPACE, "fold_auc", "mean_test_score"]
    table = spark.createDataFrame([tuple(t[n] for n in names) for t in trials], f"trial int, {columns}, fold_auc array<double>, mean_test_score double")
    publish(table.coalesce(1), _log_path(log_dir, len(trials)))
    write_trial_log(ranked_trials(spark.read.parquet(_log_path(log_dir, len(trials)))), log_dir, "boosted_trees")
    best = best_trial(table).first()
    log.info("trials %d, best AUC %s, settings %s", best["n_trials"], best["best_score"], best["best_settings"].asDict())


def best_trial(trials: DataFrame) -> DataFrame:
    """One row: number of trials, best score rounded to 4 places, and the best trial's settings.

    Ties on the score go to the earlier trial.
    """
    settings = F.struct(*[F.col(c) for c in SPACE])
    order = F.struct(F.col("mean_test_score"), -F.col("trial"))
    return trials.agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.round(F.max("mean_test_score"), 4).alias("best_score"),
        F.max_by(settings, order).alias("best_settings"),
    )


def ranked_trials(trials: DataFrame) -> DataFrame:
    order = Window.orderBy(F.desc_nulls_last("mean_test_score"))
    return trials.select("trial", *TRIAL_COLUMNS, F.rank().over(order).cast("int").alias("rank_test_score"))


def hyperparameter_search_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole search, with its full number of trees; see the README on how long it takes."""
    matrix = feature_matrix(matrix_tables(spark, base_dir))
    return hyperparameter_search(spark, matrix, run_path(spark, base_dir, "search", SearchBudget()), SearchBudget())
