"""Classification job: train on the classifier input, score it, and store results and metrics."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from presswork.operators import model as section_model
from presswork.operators import reports
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse


def classification_input(wh: Warehouse, min_row: int = 500) -> DataFrame:
    return reports.classification_input(wh.table("section"), wh.table("fact_article"), wh.table("article"), min_row)


def train(wh: Warehouse, min_row: int = 500, model_path: str | None = None, rows: DataFrame | None = None):
    """Fit the section model on the classifier input and save it; returns (model, path)."""
    rows = rows if rows is not None else classification_input(wh, min_row)
    fitted = section_model.train_section_model(rows)
    # Every training run saves to a new folder; an existing path is never overwritten.
    path = model_path or f"{wh.root}/_models/section_model/{uuid.uuid4().hex[:12]}"
    if fitted is not None:
        fitted.write().save(path)
    return fitted, path


def classify_sections(wh: Warehouse, min_row: int = 500) -> DataFrame:
    """Train, score the training rows, and store the model, per-row results and per-class metrics.

    Stored as ``section_predictions`` (with ``predicted_section_name`` and
    ``probability``) and ``section_metrics``; returns the metrics.
    """
    # The input is a multi-join with a window; checkpoint it once (to the shared
    # checkpoint folder) so training passes and scoring do not recompute it.
    rows = checkpointed(classification_input(wh, min_row))
    fitted, _ = train(wh, min_row, rows=rows)
    scored = section_model.predict_sections(fitted, rows)
    wh.replace("section_predictions", scored.drop("probabilities"))
    wh.replace("section_metrics", section_model.class_metrics(wh.table("section_predictions")))
    return section_model.most_correct_first(wh.table("section_metrics"))


def score(docs: DataFrame, wh: Warehouse, model_path: str | None) -> DataFrame:
    """``docs`` with the sections that the saved model suggests; no training.

    Stored as ``new_article_sections``, with the hits and misses of each
    section as fetched in ``new_article_metrics``. Without a model every
    suggestion is NULL.
    """
    model = PipelineModel.load(model_path) if model_path else None
    wh.replace("new_article_sections", section_model.predict_sections(model, docs).drop("probabilities"))
    scored = wh.table("new_article_sections")
    wh.replace("new_article_metrics", section_model.class_metrics(scored))
    return scored
