"""Forecasts of sequence models that the caller supplies, such as trained networks.

Nothing is trained here. A model is a function from standardised windows to standardised
values: it takes an array of shape (windows, steps, channels) and returns one number per
window. It runs on the executors in batches, so a loaded network is used for many windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gridcast import config
from gridcast.session import join_register

KEYS = ("site_id",)

SequenceModel = Callable[[np.ndarray], np.ndarray]


def last_steps_network(channel: str, channels=config.BASE_FEATURES) -> SequenceModel:
    """A small fixed network to try the scoring with: 0.6 and 0.3 of the last two steps of a channel,
    and 0.1 of its rise over the window through a rectifier."""
    at = list(channels).index(channel)

    def predict(windows: np.ndarray) -> np.ndarray:
        s = windows[:, :, at]
        return 0.6 * s[:, -1] + 0.3 * s[:, -2] + 0.1 * np.maximum(0, s[:, -1] - s[:, 0])
    return predict


def window_scaling(windows: DataFrame, n_channels: int, keys=KEYS, fraction: float = config.VALIDATION_FRACTION) -> DataFrame:
    """Per site, mean and population std of every channel and target over the training windows, without
    the last max(1, floor(fraction * n)) of them, which are kept for validation.

    A step counts once for every window that holds it. A std of 0 becomes 1. Sites without such
    windows have no row.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    held_back = F.greatest(F.lit(1), F.floor(n * F.lit(fraction)))
    fit = windows.where("split = 'train'").withColumn("_keep", F.row_number().over(newest) > held_back).where("_keep")

    def scale(column) -> list:
        std = F.stddev_pop(column)
        return [F.avg(column), F.when(std == 0, 1.0).otherwise(std)]

    targets = fit.groupBy(*keys).agg(*[F.struct(*[c.alias(n) for c, n in zip(scale(f"target_{t}"), ("mean", "std"))]).alias(f"_{t}") for t in config.TARGETS])
    steps = fit.select(*keys, F.explode("seq").alias("step"))
    stats = [scale(F.get("step", F.lit(i))) for i in range(n_channels)]
    channels = steps.groupBy(*keys).agg(F.array(*[m for m, _ in stats]).alias("_means"), F.array(*[s for _, s in stats]).alias("_stds"))
    return channels.join(targets, list(keys))


def score_sequences(windows: DataFrame, models: Mapping[str, SequenceModel], channels=config.BASE_FEATURES,
                    length: int = config.SEQUENCE_LENGTH, keys=KEYS, batch_size: int = 4096) -> DataFrame:
    """Forecasts of the test windows in watts: one row per window, at the time of its last step.

    ``models`` has a model for each target ('pv' and 'ev'). A channel without values at a site is
    passed as 0, its mean. Sites without training windows to scale by have no rows. ``windows`` is
    read twice; pass a stored table.
    """
    size = len(channels)
    scaled = join_register(windows.where("split = 'test'"), window_scaling(windows, size, keys), list(keys))
    z = F.transform("seq", lambda step: F.transform(F.arrays_zip(step.alias("x"), F.col("_means").alias("m"), F.col("_stds").alias("s")),
                                                    lambda c: F.coalesce((c["x"] - c["m"]) / c["s"], F.lit(0.0))))
    scaled = scaled.withColumn("_input", F.flatten(z))
    predicted = {}
    for target in config.TARGETS:
        udf = predict_batch_udf(lambda model=models[target]: lambda windows: np.asarray(model(windows), dtype=float),
                                return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[length, size]])
        predicted[target] = (udf("_input") * F.col(f"_{target}.std") + F.col(f"_{target}.mean")).alias(f"predicted_{target}")
    return scaled.select(*keys, "ts", *predicted.values(), F.col("target_pv").alias("actual_pv"), F.col("target_ev").alias("actual_ev"))
