"""Classifier metrics are exact on fixed predictions; the model beats the majority class on held-out rows."""

from presswork import jobs
from presswork.operators import model


def test_class_metrics_exact(spark):
    scored = spark.createDataFrame(
        [("a", "World", "World"), ("b", "World", "World"), ("c", "World", None), ("d", "Arts", "World")],
        "abstract string, section_name string, predicted_section_name string")
    rows = {r.group_name: r for r in model.class_metrics(scored).collect()}
    w = rows["World"]
    assert (w.actual_count, w.correct_predictions, w.incorrect_predictions, w.accuracy) == (3, 2, 1, 66.67)
    assert rows["Arts"].accuracy == 0.0


def test_predictions_are_probability_maps(spark, sf01):
    rows = jobs.classification_input(spark, sf01)
    fitted = model.train_section_model(rows)
    scored = model.predict_sections(fitted, rows).limit(50).collect()
    classes = set(model.model_classes(fitted))
    for r in scored:
        assert set(r.probabilities) == classes
        assert abs(sum(r.probabilities.values()) - 1) < 1e-6
        assert r.predicted_section_name == max(r.probabilities, key=r.probabilities.get)
        assert r.probability == round(r.probabilities[r.predicted_section_name], 3)


def test_holdout_beats_majority_class(spark, sf01):
    row = model.holdout_check(jobs.classification_input(spark, sf01)).first()
    assert row.test_rows > 0
    assert row.accuracy > row.majority_share


def test_empty_input_gives_empty_results(spark, sf001):
    assert jobs.classify_sections(spark, sf001).count() == 0
    assert jobs.predict_sections(spark, sf001).count() == 0
