"""The section classifier: an MLlib pipeline that predicts an article's section.

Features are the hashed TF-IDF of the abstract and lead paragraph, scaled to
unit L1 norm, plus the one-hot news desk; the model is multinomial Naive
Bayes, which trains in one distributed pass (per-class feature sums) and
handles any number of classes. Without the scaling an article's hundreds of
word counts would drown its single desk indicator, although the desk is by
far the stronger signal of its section.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["abstract", "lead_paragraph", "news_desk"]
NUM_FEATURES = 1 << 16


def train_section_model(df: DataFrame, target: str = "section_name", num_features: int = NUM_FEATURES,
                        smoothing: float = 1.0) -> PipelineModel | None:
    """Fit the classifier on ``df``; rows without a target are skipped. None when nothing is left.

    The returned model maps any row with the feature columns to
    ``predicted_section_name`` and a ``probability`` vector whose order is
    ``model_classes(model)``.
    """
    labelled = df.filter(F.col(target).isNotNull()).persist()
    try:
        if labelled.isEmpty():
            return None
        return _fit(labelled, target, num_features, smoothing)
    finally:
        labelled.unpersist()


def _fit(labelled: DataFrame, target: str, num_features: int, smoothing: float) -> PipelineModel:
    # Each estimator below makes its own pass over the rows, which the caller keeps persisted.
    labels = StringIndexer(inputCol=target, outputCol="_label", stringOrderType="alphabetAsc").fit(labelled)
    prepared = labels.transform(labelled)
    stages = [
        SQLTransformer(statement=(
            "SELECT *, concat_ws(' ', coalesce(abstract, ''), coalesce(lead_paragraph, '')) AS _text, "
            # The encoder names a feature after its desk, and a name can't be empty.
            "concat('desk ', coalesce(news_desk, '')) AS _desk FROM __THIS__")),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="\\W+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf_raw"),
        Normalizer(inputCol="_tfidf_raw", outputCol="_tfidf", p=1.0),
        StringIndexer(inputCol="_desk", outputCol="_desk_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="_desk_idx", outputCol="_desk_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["_tfidf", "_desk_vec"], outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw", modelType="multinomial",
                   smoothing=smoothing),
    ]
    fitted = Pipeline(stages=stages).fit(prepared)
    to_name = IndexToString(inputCol="_prediction", outputCol="predicted_section_name", labels=labels.labels)
    return PipelineModel(stages=[*fitted.stages, to_name])


def model_classes(model: PipelineModel) -> list[str]:
    """The class names, in the order of the probability vector."""
    return list(model.stages[-1].getLabels())


def predict_sections(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """``df`` plus ``predicted_section_name``, ``probabilities`` (class -> probability) and ``probability``.

    ``probability`` is the winning class's probability rounded to three
    places. A row that cannot be scored keeps NULLs.
    """
    cols = df.columns
    if model is None:
        return df.select(*cols, F.lit(None).cast("string").alias("predicted_section_name"),
                         F.lit(None).cast("map<string,double>").alias("probabilities"),
                         F.lit(None).cast("double").alias("probability"))
    classes = F.array(*[F.lit(c) for c in model_classes(model)])
    scored = model.transform(df).withColumn("_p", vector_to_array("_probability"))
    usable = ~F.exists("_p", lambda x: F.isnan(x))
    return scored.select(
        *cols,
        F.when(usable, F.col("predicted_section_name")).alias("predicted_section_name"),
        F.when(usable, F.map_from_arrays(classes, F.col("_p"))).alias("probabilities"),
        F.when(usable, F.round(F.array_max("_p"), 3)).alias("probability"),
    )


def class_metrics(scored: DataFrame, target: str = "section_name") -> DataFrame:
    """Per true class: rows, correct and incorrect predictions, and recall as a percentage; most correct first."""
    correct = F.coalesce(F.col("predicted_section_name") == F.col(target), F.lit(False))
    return most_correct_first(
        scored.groupBy(F.col(target).alias("group_name"))
        .agg(F.count(F.lit(1)).alias("actual_count"),
             F.sum(F.when(correct, 1).otherwise(0)).cast("long").alias("correct_predictions"))
        .select("group_name", "actual_count", "correct_predictions",
                (F.col("actual_count") - F.col("correct_predictions")).alias("incorrect_predictions"),
                F.round(F.col("correct_predictions") * 100.0 / F.col("actual_count"), 2).alias("accuracy")))


def most_correct_first(metrics: DataFrame) -> DataFrame:
    """Class metrics in their reading order."""
    return metrics.orderBy(F.desc("correct_predictions"), F.asc_nulls_last("group_name"))


def holdout_split(df: DataFrame, test_share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split (about 1 in ``test_share`` rows to test).

    Rows with the same abstract and lead paragraph hash alike, so a text
    repeated across articles never sits on both sides.
    """
    bucket = F.pmod(F.xxhash64("abstract", "lead_paragraph"), F.lit(test_share))
    return df.filter(bucket != 0), df.filter(bucket == 0)


def holdout_check(df: DataFrame, target: str = "section_name", test_share: int = 5) -> DataFrame:
    """Train on most rows, score the held-out rows, and compare with always guessing the largest class."""
    train, test = holdout_split(df, test_share)
    model = train_section_model(train, target)
    scored = predict_sections(model, test)
    classes = model_classes(model) if model is not None else []
    hit = F.coalesce(F.col("predicted_section_name") == F.col(target), F.lit(False))
    per_class = scored.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    majority = (per_class.filter(F.col(target).isin(classes)).agg(F.max("n")).first()[0]
                if classes else None)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.coalesce(F.sum(F.when(hit, 1).otherwise(0)), F.lit(0)).cast("long").alias("correct")) \
        .select("test_rows", "correct",
                F.try_divide(F.col("correct").cast("double"), F.col("test_rows")).alias("accuracy"),
                F.try_divide(F.lit(majority).cast("double"), F.col("test_rows")).alias("majority_share"))
