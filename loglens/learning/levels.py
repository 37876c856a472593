"""Predict a log level for records that lack a standard one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.tokens import extract_message_words
from loglens.learning.classifier import classify
from loglens.operators.lines import deduplicate_records
from loglens.settings import LEVELS


def predict_levels(records: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return a ``predicted_level``, based only on the message, for each record outside the training set.

    This covers records without a standard level and holdout records, whose id is a multiple of
    ``hold_out_every``. Holdout records include their ``actual_level`` for model evaluation.
    """
    level = F.when(F.col("level").isin(*LEVELS), F.col("level"))
    tokenized = deduplicate_records(
        records,
        level.alias("label"),
        extract_message_words(F.col("message")).alias("terms"),
    )
    is_train = F.col("label").isNotNull() & (F.col("record_id") % hold_out_every != 0)
    return classify(
        tokenized.filter(is_train), tokenized.filter(~is_train), "level"
    ).select(
        "record_id",
        F.col("label").alias("actual_level"),
        F.coalesce("level", F.lit("INFO")).alias("predicted_level"),
    )
