"""Saved boosted-tree models in the shared folder.

Models are node tables (see ``gridcast.operators.models``) stored under a key
made of the input tables' file listing (paths, sizes, modification times), the
feature lists and the training parameters, partitioned by feature set and seed. A job asks for
the (seed, feature set) models it needs; missing ones are fitted in one
distributed job and published once they are whole, present ones are read back. Saving and loading
are plain Parquet writes and reads, so any later job (the replay, a report)
scores with exactly the saved trees.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import models
from gridcast.session import exists, file_system, shared_dir
from gridcast.sources import tables


def input_fingerprint(spark: SparkSession, data_dir: str, names=("telemetry_raw", "sites")) -> str:
    """Hash of the file listing of the named input tables."""
    entries = []
    for name in names:
        fs, hpath = file_system(spark, tables.table_path(data_dir, name))
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            entries.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    return hashlib.sha1(json.dumps(sorted(entries)).encode()).hexdigest()[:16]


def store_path(spark: SparkSession, data_dir: str, params=None) -> str:
    prm = dict(config.GBT_PARAMS, **(params or {}))
    key = hashlib.sha1((input_fingerprint(spark, data_dir) + json.dumps([prm, models.FEATURE_SETS], sort_keys=True, default=list))
                       .encode()).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/gridcast/models/{key}"


def _part(path: str, feature_set: str, seed: int) -> str:
    return f"{path}/feature_set={feature_set}/seed={seed}"


def _publish(spark: SparkSession, trees: DataFrame, path: str, parts: list[tuple[str, int]]) -> None:
    """Fit into a folder of this run's own, then move each finished part to its place, so that a
    part that can be seen is whole. If another job has put it there meanwhile, that one stays."""
    private = f"{path}-{uuid.uuid4().hex[:12]}"
    trees.write.partitionBy("feature_set", "seed").parquet(private)
    for part in parts:
        fs, source = file_system(spark, _part(private, *part))
        _, target = file_system(spark, _part(path, *part))
        fs.mkdirs(target.getParent())
        if not fs.exists(source):  # no site had rows to train on
            fs.mkdirs(target)
        elif not fs.exists(target):
            fs.rename(source, target)


def boosted_models(spark: SparkSession, data_dir: str, features: DataFrame, seeds=config.SEEDS,
                   feature_sets=("full",), params=None) -> DataFrame:
    """The node tables of the requested models, fitting only the missing ones."""
    path = store_path(spark, data_dir, params)
    missing = [(fs, s) for fs in feature_sets for s in seeds if not exists(spark, _part(path, fs, s))]
    if missing:
        for fs in sorted({m[0] for m in missing}):
            todo = tuple(s for f, s in missing if f == fs)
            trees = models.gbt_fit(features, seeds=todo, feature_sets=(fs,), params=params)
            _publish(spark, trees, path, [(fs, s) for s in todo])
    stored = spark.read.schema(models.TREE_SCHEMA).parquet(path)
    stored = stored.where(F.col("feature_set").isin(list(feature_sets)) & F.col("seed").isin(list(seeds)))
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in models.TREE_SCHEMA.fields])


def save_models(trees: DataFrame, path: str) -> None:
    trees.write.mode("overwrite").partitionBy("feature_set", "seed").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in models.TREE_SCHEMA.fields])
