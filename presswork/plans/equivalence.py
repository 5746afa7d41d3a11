"""Batch-split invariance: two overlapping loads in turn equal one load of their union."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from presswork.plans.compare import compare_warehouses
from presswork.plans.load import load_batch
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse


def load_equivalence(spark: SparkSession, first: DataFrame, second: DataFrame, seed: str | None = None,
                     seed_prefix: str = "wh_", profile: str = "daily",
                     load_ts: dt.datetime | None = None) -> DataFrame:
    """Load ``first`` then ``second`` into one warehouse and their union into another; compare them.

    Tables are compared on natural keys (generated ids depend on batch
    order). ``second`` should not hold documents fetched before the ones in
    ``first`` that it shares ids with, as for consecutive polls. Every
    ``only_left``/``only_right`` count is 0 when loading is batch-invariant.
    """
    load_ts = load_ts or dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    in_turn = Warehouse(spark, scratch_path(spark, "warehouse"), seed=seed, seed_prefix=seed_prefix)
    load_batch(first, in_turn, profile, load_ts=load_ts)
    load_batch(second, in_turn, profile, load_ts=load_ts)
    at_once = Warehouse(spark, scratch_path(spark, "warehouse"), seed=seed, seed_prefix=seed_prefix)
    load_batch(first.unionByName(second), at_once, profile, load_ts=load_ts)
    return compare_warehouses(in_turn, at_once)
