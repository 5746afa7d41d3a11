"""File readers: exact round trips through CSV and JSON written by Spark."""

import json

from pyspark.sql import functions as F
from presswork.operators import clean


def test_clean_articles_and_missing_values(spark):
    df = spark.createDataFrame([("a", 1, float("nan")), ("a", 2, 1.0), (None, 3, None), ("b", 4, None)],
                               "_id string, o int, x double")
    got = sorted((r._id, r.o) for r in clean.clean_articles(df, ["_id"], ["o"]).collect())
    assert got == [("a", 1), ("b", 4)]
    filled = clean.normalize_missing(df, {"x": 0.0}).orderBy("o").collect()
    assert [r.x for r in filled] == [0.0, 1.0, 0.0, 0.0]
    assert df.filter(F.col("_id").isNull()).count() == 1
