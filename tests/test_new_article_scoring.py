"""Sections suggested by a saved model. The stored articles and documents are the test data's own."""

from pyspark.sql import functions as F

from presswork import jobs


def test_a_saved_model_scores_alike_and_beats_the_largest_section(spark, sf001):
    path = jobs.train_section_model(spark, sf001, min_row=5).first().model_path
    first = jobs.score_new_articles(spark, sf001, path).collect()
    assert sorted(first) == sorted(jobs.score_new_articles(spark, sf001, path).collect())
    assert len(first) == jobs.new_articles(spark, sf001).count()
    classes = {r.predicted_section_name for r in first}
    seen = [r for r in first if r.section_name in classes]
    hits = sum(r.section_name == r.predicted_section_name for r in seen)
    largest = max(sum(r.section_name == c for r in seen) for c in classes)
    assert hits > largest and all(0 <= r.probability <= 1 for r in first)


def test_class_metrics_put_the_most_correct_first(spark, sf001):
    rows = jobs.classify_sections(spark, sf001, min_row=5).collect()
    correct = [r.correct_predictions for r in rows]
    assert len(rows) > 1 and correct == sorted(correct, reverse=True)
    total = jobs.classification_input(spark, sf001, min_row=5).filter(F.col("section_name").isNotNull()).count()
    assert sum(r.actual_count for r in rows if r.group_name is not None) == total
