"""Stores trained models and their evaluation metrics in the warehouse."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cancelmart.storage import Receipt, Warehouse

log = logging.getLogger(__name__)


def save_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel | None,
    run_id: int | None = None,
) -> None:
    """Save a new model version. A `model` of None records that there was no training data."""
    folders = []
    if model:
        folders.append(f"{name}/data/{uuid4().hex}")
        model.save(f"{warehouse.root}/{folders[0]}")
    warehouse.table(name).finish(Receipt(folders, schema={}), run_id)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest model version, or return None if it had no training data."""
    folders = warehouse.table(name).receipt().folders
    return PipelineModel.load(f"{warehouse.root}/{folders[0]}") if folders else None


def report_quality(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Write a model's single row of evaluation metrics to table `<name>_quality` and log it."""
    table = warehouse.table(f"{name}_quality")
    table.replace(metrics)
    log.info("%s: %s", name, table.read().first().asDict())
