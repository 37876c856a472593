"""Stratified log sampling, with weights for estimating the full counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.draws import integer_below, random_bits
from loglens.operators.lines import deduplicate_records
from loglens.settings import SEED

LEVEL_WEIGHTS = {"ERROR": 1, "WARN": 10}


def sample_by_level(
    records: DataFrame,
    weights: Mapping[str, int] = LEVEL_WEIGHTS,
    default_weight: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Sample each level at a rate of ``1 / weight``, so that summed weights estimate the full counts.

    Selection is based on a hash of the record id, so duplicates are kept or dropped together and only
    the sample needs to be deduplicated.
    """
    weight_cases = (
        F.when(F.col("level") == level, weight) for level, weight in weights.items()
    )
    weighted = records.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(default_weight)).cast("long")
    )
    sampled = weighted.filter(
        integer_below(random_bits(seed, "sample", "record_id"), F.col("weight")) == 0
    )
    return deduplicate_records(sampled, "ts", "level", "message", "weight")
