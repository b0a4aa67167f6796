"""Train/test split settings and storage for model evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.model import Table
from starloom.operators.reshape import to_long
from starloom.sources.warehouse import Warehouse

# Time-based split: train on postings before this date and test on postings from this date onward.
FIRST_TEST_DAY = date(2023, 10, 1)
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

MODEL_SCORES = Table(
    "model_scores",
    {"model": "string", "release": "bigint", "metric": "string", "value": "double"},
)

_log = logging.getLogger(__name__)


def report_scores(warehouse: Warehouse, model_name: str, scores: DataFrame) -> None:
    """Unpivot the single-row ``scores`` into metric rows, append them to the model scores table and log them."""
    metrics = to_long(
        scores.select(*[col(name).cast("double") for name in scores.columns]),
        "metric",
        "value",
    )
    with warehouse.transaction() as draft:
        run_metadata = {"model": lit(model_name), "release": lit(draft.number)}
        stored_metrics = draft.append(MODEL_SCORES, metrics.withColumns(run_metadata))
    _log.info(
        "%s: %s", model_name, dict(stored_metrics.select("metric", "value").collect())
    )
