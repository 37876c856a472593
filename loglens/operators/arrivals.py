"""Split a backlog into chronological batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import to_epoch_us


def split_by_time(df: DataFrame, ts: Column, parts: int) -> list[DataFrame]:
    """Split ``df`` by timestamp into ``parts`` batches of similar size, oldest first. ``ts`` must not be null."""
    epoch_us = to_epoch_us(ts)
    probabilities = [part / parts for part in range(1, parts)]
    boundaries = df.select(epoch_us.alias("time")).approxQuantile(
        "time", probabilities, 0.01
    )
    batch_index = sum(
        ((epoch_us > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.filter(batch_index == part) for part in range(parts)]
