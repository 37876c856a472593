"""Deterministic pseudo-random values derived by hashing a seed and a row key.

Unlike ``rand``, they are unaffected by row order, partitioning and task retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.columns import div
from loglens.settings import LevelRanges, PatternTemplate, validate_level_ranges

_FIRST_PRINTABLE = 33
_PRINTABLE_COUNT = 94


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudo-random bits per key. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def uniform(bits: Column) -> Column:
    """Map random bits to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(bits, 11) / float(2**53)


def integer_below(bits: Column, upper_bound: Column | int) -> Column:
    """Map random bits to an integer in [0, ``upper_bound``)."""
    return F.pmod(bits, F.lit(upper_bound))


def level_for_draw(sample: Column, ranges: LevelRanges) -> Column:
    """Return the level of the lowest inclusive range that contains ``sample``, or INFO if none does."""
    choices = [
        F.when(sample.between(low, high), level)
        for low, high, level in validate_level_ranges(ranges)
    ]
    return F.coalesce(*choices, F.lit("INFO"))


def random_printable_text(bits: Column, length: Column) -> Column:
    """Generate ``length`` random ASCII characters with codes 33 to 126. The result is always a single token.

    A Spark higher-order function would interpret a lambda per character, which is many times slower than this
    vectorized SplitMix64 (Steele et al., "Fast Splittable Pseudorandom Number Generators", 2014).
    """

    @F.arrow_udf("string")
    def generate_text(seeds: pa.Array, lengths: pa.Array) -> pa.Array:
        sizes = lengths.to_numpy()
        offsets = np.concatenate(([0], sizes.cumsum()))
        positions = np.arange(offsets[-1]) - offsets[:-1].repeat(sizes)
        state = seeds.to_numpy().view(np.uint64).repeat(sizes) + positions.view(
            np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        codes = (((state >> 32) * _PRINTABLE_COUNT) >> 32).astype(
            np.uint8
        ) + _FIRST_PRINTABLE
        texts = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(offsets), pa.py_buffer(codes)
        )
        return texts.cast(pa.string())

    return generate_text(bits, length.cast("long"))


def random_pattern_instance(bits: Column, template: PatternTemplate) -> Column:
    """Generate a string matching ``template``, with a uniformly sampled number of units."""

    def sample_unit(position: Column) -> Column:
        def sample_char(index: int, charset: str) -> Column:
            char_index = integer_below(
                F.xxhash64(bits, position, F.lit(index)), len(charset)
            )
            return F.substring(F.lit(charset), char_index.cast("int") + 1, 1)

        alternatives = [
            F.concat(*(sample_char(*entry) for entry in enumerate(charsets)))
            for charsets in template.units
        ]
        return F.elt(
            integer_below(F.xxhash64(bits, position), len(alternatives)).cast("int")
            + 1,
            *alternatives,
        )

    n_units = (
        integer_below(bits, template.max_units - template.min_units + 1)
        + template.min_units
    )
    return F.array_join(F.transform(F.sequence(F.lit(1), n_units), sample_unit), "")


def insert_in_middle(text: Column, insertion: Column) -> Column:
    """Insert ``insertion`` at the midpoint of ``text``, measured in code points. A null leaves ``text`` unchanged."""
    midpoint = (div(F.length(text), 2) + 1).cast("int")
    return F.coalesce(F.overlay(text, insertion, midpoint, 0), text)
