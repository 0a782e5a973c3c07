"""Helpers for training, saving and loading models and recording their metrics.

Each trained model is saved to its own directory and registered in `<name>_model` with its holdout metrics.
"""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, map_from_arrays

from roomtide.schemas import Table
from roomtide.sources.store import TableStore

log = logging.getLogger(__name__)


def model_scores_table(name: str) -> Table:
    """Define the table with one row per metric of the latest training run. Older table versions hold earlier runs."""
    return Table(
        f"{name}_model", {"model_dir": "string", "metric": "string", "value": "double"}
    )


def fit(stages: list, train_df: DataFrame) -> PipelineModel | None:
    """Fit the pipeline, or return None if there is no training data (e.g. the collector has only just started)."""
    return None if train_df.isEmpty() else Pipeline(stages=stages).fit(train_df)


def publish_model(
    store: TableStore,
    name: str,
    model: PipelineModel | None,
    metrics: dict[str, float | None],
) -> None:
    """Save a model and register it as current. A metric is None if it could not be computed from the holdout set."""
    model_dir = None
    if model:
        model_dir = f"{store.root}/models/{name}-{uuid.uuid4().hex}"
        model.save(model_dir)
    log.info("%s model saved to %s with %s", name, model_dir, metrics)
    values = array(*(lit(value).cast("double") for value in metrics.values()))
    metrics_df = store.spark.tvf.explode(
        map_from_arrays(lit(list(metrics)), values)
    ).toDF("metric", "value")
    store.replace(
        model_scores_table(name), metrics_df.withColumn("model_dir", lit(model_dir))
    )


def load(store: TableStore, name: str) -> PipelineModel | None:
    """Load the current model, or return None if none has been saved in this store."""
    row = store.read(model_scores_table(name)).first()
    return PipelineModel.load(row.model_dir) if row and row.model_dir else None
