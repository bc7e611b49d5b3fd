"""Evaluates models using a time-based train/test split."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into training rows created before ``cutoff`` and test rows created at or after it."""
    is_train = F.col("api_timestamp") < cutoff
    return df.filter(is_train), df.filter(~is_train)


def accuracy(predictions: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row with the prediction count and accuracy."""
    is_correct = F.col(actual).eqNullSafe(F.col(predicted))
    return predictions.agg(
        F.count("*").alias("n_rows"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def squared_error(predictions: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row with the prediction count and mean squared error, ignoring rows where either value is null."""
    error = F.col(predicted) - F.col(actual)
    return predictions.agg(
        F.count(error).alias("n_rows"), F.avg(error * error).alias("mean_squared_error")
    )
