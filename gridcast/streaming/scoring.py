"""Throttling decisions on a live stream from saved boosted-tree models.

The models are loaded once when the stream starts and never trained. Every micro-batch of
new intervals is scored with the same code as a batch forecast and written to a folder of
its own, so a micro-batch that runs again after a restart replaces what it wrote before and
each decision stands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast import config
from gridcast.functions import decision
from gridcast.operators import models
from gridcast.plans import model_store
from gridcast.streaming.features import DECISION_COLUMNS


def model_decisions(features: DataFrame, trees: DataFrame, grid_limit: float = config.STRICT_GRID_LIMIT_W) -> DataFrame:
    """The decision for every row of ``features`` at a site that has models in ``trees`` (one seed and
    feature set). Missing weather values go the way that the trees send them."""
    known = features.join(trees.select("site_id").distinct(), "site_id", "left_semi")
    needed = trees.join(known.select("site_id").distinct(), "site_id", "left_semi")  # few sites have news at a time
    predicted = models.gbt_predict(known, needed).select("site_id", "ts", "predicted_pv", "predicted_ev")
    rows = known.select("site_id", "ts", F.col(config.CONNECTED_COLUMN).alias("evs_connected")).join(predicted, ["site_id", "ts"])
    decided = decision.decide(rows.withColumn("grid_limit_w", F.lit(float(grid_limit))))
    return decided.withColumn("evs_connected", F.col("vehicles")).select(*DECISION_COLUMNS)


def start_model_decisions(features: DataFrame, model_path: str, decision_path: str, checkpoint: str,
                          grid_limit: float = config.STRICT_GRID_LIMIT_W) -> StreamingQuery:
    """Score each new interval of the feature stream with the models saved at ``model_path``."""
    trees = model_store.load_models(features.sparkSession, model_path).persist()

    def store(batch: DataFrame, number: int) -> None:
        model_decisions(batch, trees, grid_limit).write.mode("overwrite").parquet(f"{decision_path}/batch={number}")

    return features.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).start()


def read_decisions(spark: SparkSession, decision_path: str) -> DataFrame:
    return spark.read.parquet(decision_path).select(*DECISION_COLUMNS)
