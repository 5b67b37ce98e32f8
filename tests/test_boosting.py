import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from gridcast import config
from gridcast.functions import boosting
from gridcast.operators import models


def test_constant_features_give_single_leaves():
    x, y = np.full((5, 2), 3.0), np.array([1.0, 2.0, 3.0, 4.0, 5.0])
    base, nodes = boosting.fit(x, y, seed=1, n_trees=3, max_depth=2, learning_rate=0.1, subsample=1.0, colsample=1.0, max_bins=8)
    assert base == 3.0
    assert [(tree, node, feature) for tree, node, feature, *_ in nodes] == [(k, 0, -1) for k in range(3)]


def test_trees_learn_and_the_stored_nodes_give_the_same_values():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = np.where(x[:, 0] > 0, 5.0, -5.0) * x[:, 1] + rng.normal(0, 0.1, 3000)
    base, nodes = boosting.fit(x[:2500], y[:2500], seed=1, n_trees=150, max_depth=4, learning_rate=0.1,
                               subsample=0.9, colsample=1.0, max_bins=64)
    table = pd.DataFrame(nodes, columns=["tree", "node", "feature_index", "threshold", "left", "right", "value", "gain"])
    error = np.abs(boosting.predict(base, table, x[2500:]) - y[2500:]).mean()
    assert error < 0.15 * np.abs(y[2500:] - y[:2500].mean()).mean()


def test_a_feature_takes_as_many_histogram_cells_as_it_has_values():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=500), *[rng.integers(0, 2, 500) for _ in range(40)]]).astype(float)
    tracemalloc.start()
    try:
        boosting.fit(x, x @ np.arange(41) + rng.random(500), seed=1, n_trees=2, max_depth=7, learning_rate=0.1,
                     subsample=0.9, colsample=1.0, max_bins=256)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 5_000_000


def leaf_values(table, row):
    """The value of the leaf that a row reaches in each tree, found node by node."""
    for _, nodes in table.groupby("tree"):
        nodes = nodes.set_index("node")
        at = nodes.loc[0]
        while at["feature_index"] >= 0:
            at = nodes.loc[at["left"] if row[int(at["feature_index"])] <= at["threshold"] else at["right"]]
        yield at["value"]


@pytest.mark.parametrize("depth", [1, 5, 6, 7])
def test_every_row_gets_the_leaves_that_its_splits_lead_to(depth):
    rng = np.random.default_rng(depth)
    x = rng.normal(size=(600, 3)).round(1)
    base, nodes = boosting.fit(x, x[:, 0] * x[:, 1] + rng.random(600), seed=1, n_trees=4, max_depth=depth, learning_rate=0.5,
                               subsample=0.9, colsample=1.0, max_bins=32)
    table = pd.DataFrame(nodes, columns=["tree", "node", "feature_index", "threshold", "left", "right", "value", "gain"])
    rows = np.vstack([x[:40], [[np.nan, 0.1, 0.1], [0.1, np.nan, np.nan]]])
    assert np.allclose(boosting.predict(base, table, rows), [base + sum(leaf_values(table, r)) for r in rows], rtol=0, atol=1e-12)


def test_memory_for_scoring_does_not_grow_with_rows_times_trees():
    n_trees, n_rows = 250, 20_000
    table = pd.DataFrame([(t, *node) for t in range(n_trees) for node in ((0, 0, t / n_trees, 1, 2, 0.0), (1, -1, 0.0, -1, -1, 0.0), (2, -1, 0.0, -1, -1, 1.0))],
                         columns=["tree", "node", "feature_index", "threshold", "left", "right", "value"])
    x = np.linspace(0.001, 0.999, n_rows)[:, None]
    tracemalloc.start()
    try:
        found = boosting.predict(0.0, table, x)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.tolist() == [float((value > np.arange(n_trees) / n_trees).sum()) for value in x[:, 0]]
    assert peak < n_trees * n_rows * 4


def test_a_site_without_training_rows_is_forecast_with_its_current_values(spark):
    start = datetime(2025, 1, 1)
    rows = [("a", start + timedelta(minutes=15 * k), "train" if k < 40 else "test", *(float((k * j) % 7) for j in range(1, 25)))
            for k in range(50)] + [("b", start, "test", *(float(j) for j in range(1, 25)))]
    names = ["site_id", "ts", "split", *config.ALL_FEATURES, config.TARGET_PV, config.TARGET_EV]
    features = spark.createDataFrame(rows, names)
    trees = models.gbt_fit(features, seeds=(1, 2), params={"n_trees": 3}).persist()
    found = [models.gbt_forecast(features, trees), models.ridge_forecast(features)]
    for forecasts, seeds in zip(found, (2, 1)):
        got = forecasts.toPandas()
        assert len(got) == 11 * seeds and not got[["predicted_pv", "predicted_ev"]].isna().any(axis=None)
        lone = got[got["site_id"] == "b"].iloc[0]
        current = dict(zip(names, rows[-1]))
        assert (lone.predicted_pv, lone.predicted_ev) == (current[config.PV_COLUMN], current[config.DEMAND_COLUMN])
