"""The chance that a run fails, from its application, scenario and hour.

The model is additive in log-odds: the overall failure rate plus, for each
feature, how much that feature's smoothed failure rate departs from it (a
naive-Bayes style combination). Fitting is one grouped count per feature
over the training runs, so it scales with the data like any aggregation,
and the fitted tables hold one row per application, scenario or hour, small
enough to broadcast when scoring.

Runs are split into training and held-out sets by a hash of test_id, so
the split is the same at any partitioning.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaosledger.operators.analytics import sample_draw
from chaosledger.plans.store import checkpointed

FEATURES = ("app_id", "scenario_id", "test_hour")

# Pseudo-runs at the overall rate added to every group, which pulls rates of
# small groups toward the overall rate.
PRIOR_RUNS = 20.0

# Share of runs kept out of training to measure the model.
HELD_OUT = 0.2


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


@dataclass
class RiskModel:
    """Fitted log-odds: the base and one table per feature."""

    base_logit: float
    tables: dict


def with_features(runs: DataFrame) -> DataFrame:
    """Runs with the model's inputs and the label."""
    return runs.select("*", F.hour("start_time").alias("test_hour"),
                       (F.col("status") == "failed").cast("int").alias("_failed"))


def split(runs: DataFrame, seed: int = 11, held_out: float = 0.2):
    """(training, held-out) runs, split by a hash of test_id."""
    u = sample_draw(seed)
    return runs.filter(u >= held_out), runs.filter(u < held_out)


def fit(train: DataFrame) -> RiskModel:
    """Smoothed per-feature log-odds over training runs.

    The runs are counted once per combination of features; the totals and
    all tables are sums of these few counts, saved to the checkpoint folder.
    """
    cells = checkpointed(train.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_failed").alias("f")))
    totals = cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                       F.coalesce(F.sum("f"), F.lit(0)).alias("f")).first()
    rate = (totals["f"] + 1.0) / (totals["n"] + 2.0)
    base = math.log(rate / (1 - rate))
    tables = {}
    for feature in FEATURES:
        g = cells.groupBy(feature).agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
        p = (F.col("f") + F.lit(PRIOR_RUNS * rate)) / (F.col("n") + F.lit(PRIOR_RUNS))
        tables[feature] = g.select(feature, (_logit(p) - F.lit(base)).alias(f"_w_{feature}"))
    return RiskModel(base_logit=base, tables=tables)


def score(model: RiskModel, runs: DataFrame) -> DataFrame:
    """Runs with p_fail; a feature value unseen in training adds nothing."""
    out = runs
    z = F.lit(model.base_logit)
    for feature, table in model.tables.items():
        out = out.join(table, feature, "left")
        z = z + F.coalesce(F.col(f"_w_{feature}"), F.lit(0.0))
    return out.withColumn("p_fail", 1 / (1 + F.exp(-z))).drop(
        *[f"_w_{f}" for f in model.tables])


def log_loss(scored: DataFrame, p: str = "p_fail") -> DataFrame:
    """Mean log loss of p against the label, and the runs it covers."""
    q = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(F.col("_failed") * F.log(q) + (1 - F.col("_failed")) * F.log(1 - q))
    return scored.agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("runs"))


def failure_risk_model(runs: DataFrame, seed: int = 11) -> DataFrame:
    """Fit on training runs and score every run; `held_out` marks the runs
    the model did not see. Columns: test_id, app_id, scenario_id,
    start_time, test_hour, status, held_out, p_fail."""
    feats = with_features(runs)
    train, _ = split(feats, seed, HELD_OUT)
    model = fit(train)
    held = sample_draw(seed) < HELD_OUT
    scored = score(model, feats.withColumn("held_out", held))
    return scored.select("test_id", "app_id", "scenario_id", "start_time", "test_hour",
                         "status", "held_out", "p_fail")


def daily_risk(scored: DataFrame) -> DataFrame:
    """Per start date and application: expected failures under the model
    next to the failures seen, and how unusual the day is as a z-score of
    the difference (a sum of independent Bernoulli draws)."""
    agg = scored.groupBy(F.to_date("start_time").alias("test_date"), "app_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.sum("p_fail").alias("expected_failures"),
        F.sum(F.col("p_fail") * (1 - F.col("p_fail"))).alias("_variance"))
    return agg.select(
        "test_date", "app_id", "runs", "failed_runs", "expected_failures",
        ((F.col("failed_runs") - F.col("expected_failures")) / F.sqrt("_variance"))
        .alias("surprise"))
