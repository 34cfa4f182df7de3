"""Report a model's evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

from gapfolio.sources import files

log = logging.getLogger(__name__)

MODEL = "model"
PREDICTIONS = "predictions"
SCORES = "scores"


def report_scores(scores: DataFrame, output_dir: str) -> dict[str, float | None]:
    """Write a single-row DataFrame of metrics under ``output_dir``, log it and return it as a dict."""
    metrics = files.store(scores, f"{output_dir}/{SCORES}").first().asDict()
    log.info("Held-out scores in %s: %s", output_dir, metrics)
    return metrics
