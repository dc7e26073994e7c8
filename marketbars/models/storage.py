"""Persistence for trained models."""

from datetime import UTC, datetime

from pyspark.ml.util import MLWritable


def save_model(model: MLWritable, output_dir: str) -> str:
    """Save a model to a timestamped path under `output_dir/model`, keeping earlier versions, and return the path."""
    path = f"{output_dir}/model/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(path)
    return path
