"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

The documents of a source are shuffled by a seed and laid end to end, once per allowed epoch, and that tape is
cut into blocks. The blocks of the mix are seats. A source claims its k-th seat with the quotient
``target / (2k - 1)``, and the highest quotients win. The shards take the seats in that same order, so each has a
whole quota of every source and is a likeness of the whole mix. A seeded draw then picks the block for each seat.
Sources, seats and blocks all stay tables, so none of their numbers is limited by one machine.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import div
from loglens.llm.arrays import lengths_to_offsets
from loglens.llm.crowds import split_skewed_groups
from loglens.llm.texts import (
    Fields,
    TextBlock,
    passthrough_columns,
    restore_passthrough_columns,
    map_text_blocks,
)
from loglens.operators.ordering import OrderedGroups, with_position
from loglens.operators.skew import join_lookup
from loglens.sources.scratch import materialize_scratch_table

MAX_BLOCK_WORDS = 2048
# Smaller blocks are used to give the least target this many, as long as the mix has no more than the second number.
_BLOCKS_PER_TARGET = 100
_AFFORDABLE_BLOCKS = 500_000
_CLAIMS_PER_ROW = 2**16
# Repeated rows share a ticket and lie side by side on the tape as one *lot*, but never more than this many.
ROWS_PER_BATCH = 64
# Tickets have 64 random bits, so a source's tape is laid out in 4,096 even stretches.
_TICKET_BLOCK_BITS = 52
# A prime above any number of blocks, so that multiplying by it permutes them.
_STRIDE = 2**61 - 1

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``budget`` times the words of the corpus, and takes no word more than ``max_epochs`` times.

    Without ``block_words``, blocks have ``LARGEST_BLOCK_WORDS``, or fewer where that is too coarse for a source.
    """

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int | None = None
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        block_words = 1 if self.block_words is None else self.block_words
        if (
            self.budget < 0
            or min(self.max_epochs, block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and epochs, blocks and shards need at least 1"
            )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and what the mix takes of it.

    ``pieces`` lists (shard, seat, first_word, n_words), and ``taken`` sums their words. ``weights`` map sources to
    weights, 0 for the others, or are dealt out in turn to the sources in code point order, null last. A source's
    target is its share of the budget. What it cannot supply in ``max_epochs`` is shared among the others by weight.

    A null source is a source of its own. A null or wordless text has size 0 and no pieces, and a long one spans
    many blocks. Repeated rows are separate documents, and ids may be null. Equal quotients go to the earlier
    source. The result depends only on the rows and the seed. Every row stays, columns with the added names are
    replaced, and an empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    sized = docs.select(
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.xxhash64(F.lit(settings.seed), "doc_id", text).alias("ticket"),
        map_text_blocks(lambda block: {"size": block.words.counts}, "size long", text)[
            "size"
        ].alias("size"),
        *passthrough_columns(docs),
    )
    lots = _build_batches(sized)
    crowded = lots.filter(F.col("n_rows") > ROWS_PER_BATCH).select("origin", "ticket")
    if not crowded.isEmpty():
        sized = split_skewed_groups(sized, crowded, ROWS_PER_BATCH).withColumn(
            "ticket", F.xxhash64("ticket", "part")
        )
        lots = _build_batches(sized)
    sources = _compute_source_targets(lots, weights, settings)
    total, least = sources.agg(F.sum("target"), F.min(F.nullifzero("target"))).first()
    block_words = settings.block_words or _choose_block_words(total or 0, least or 0)
    seats = apportion(
        sources, round((total or 0) / block_words), block_words, settings.max_epochs
    )

    tapes = OrderedGroups.by_number(
        lots.drop("n_rows"), ["origin"], "ticket", _TICKET_BLOCK_BITS
    )
    placed = join_lookup(
        tapes.with_total_before("offset", F.col("words")), sources, "origin"
    )
    cuts = _compute_batch_slices(
        placed,
        _select_blocks(seats, block_words, settings),
        block_words,
        settings.max_epochs,
    )
    rows = _with_pieces(
        sized.join(cuts.hint("merge"), ["origin", "ticket"]), settings.blocks_per_shard
    )
    return restore_passthrough_columns(
        rows, "size", "source_size", "target", "taken", "pieces"
    )


def extract_mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per piece of ``mix_sources``, with ``text`` cut to the piece's words."""

    def cut(block: TextBlock, pieces: pa.ListArray) -> Fields:
        words = block.words
        owners = pieces.value_parent_indices().to_numpy()
        _, _, first_word, n_words = (
            column.to_numpy() for column in pieces.flatten().flatten()
        )
        first = words.offsets[owners] + first_word
        # A piece at either end of its text keeps the white space there, so a whole text stays as it is.
        starts = np.where(first_word == 0, block.offsets[owners], words.starts[first])
        is_last = first_word + n_words == words.counts[owners]
        ends = np.where(
            is_last, block.offsets[owners + 1], words.ends[first + n_words - 1]
        )
        texts = [
            block.data[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        offsets = lengths_to_offsets(pieces.value_lengths().to_numpy())
        return {
            "texts": pa.ListArray.from_arrays(offsets, pa.array(texts, pa.binary()))
        }

    texts = map_text_blocks(
        cut, "texts array<binary>", F.col("text").cast("string"), F.col("pieces")
    )["texts"]
    pieces = F.zip_with(
        "pieces",
        texts,
        lambda piece, text: piece.withField("text", text.cast("string")),
    )
    exploded = mixed.select(*passthrough_columns(mixed), F.inline(pieces))
    return restore_passthrough_columns(
        exploded, "text", "shard", "seat", "first_word", "n_words"
    ).drop("pieces")


def apportion(
    sources: DataFrame, n_seats: int, block_words: int, max_epochs: int
) -> DataFrame:
    """The winning claims of ``sources`` (rank, source_size, target): each one's ``claim`` and ``seat``, from 0."""
    capacity = div(F.col("source_size") * max_epochs, block_words)
    # No source claims more than it can supply, or more than twice its target to make up for others' rounding.
    n_claims = F.least(capacity, F.ceil(F.col("target") / block_words) * 2)
    firsts = F.sequence(F.lit(0), n_claims - 1, F.lit(_CLAIMS_PER_ROW))
    chunks = sources.filter(n_claims > 0).select(
        "rank", "source_size", "target", F.explode(firsts).alias("first")
    )
    numbers = F.sequence(
        "first", F.least(F.col("first") + _CLAIMS_PER_ROW, n_claims) - 1
    )
    claims = (
        chunks.repartition(n_seats // _CLAIMS_PER_ROW + 1)
        .withColumn("claim", F.explode(numbers))
        .drop("first")
    )
    ranked = with_position(
        claims, [F.desc(F.col("target") / (2 * F.col("claim") + 1)), "rank"]
    )
    seats = ranked.select(
        "rank", "source_size", "claim", (F.col("position") - 1).alias("seat")
    )
    return seats.filter(F.col("seat") < n_seats)


def _build_batches(sized: DataFrame) -> DataFrame:
    lots = sized.groupBy("origin", "ticket").agg(
        F.sum("size").alias("words"), F.count("*").alias("n_rows")
    )
    return materialize_scratch_table(lots, "mix-lots")


def _compute_source_targets(
    lots: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Each source's ``rank``, ``source_size`` and ``target``: its weight times a level, or all that it can supply."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError(
            "needs at least one weight, and none that is negative or infinite"
        )
    sizes = lots.groupBy("origin").agg(F.sum("words").alias("source_size"))
    ranked = with_position(
        sizes, [F.asc_nulls_last("origin.source")]
    ).withColumnRenamed("position", "rank")
    if isinstance(weights, Mapping):
        listed = [((source,), float(weight)) for source, weight in weights.items()]
        table = lots.sparkSession.createDataFrame(
            listed, "origin struct<source string>, weight double"
        )
        weighted = ranked.join(table, "origin", "left").fillna({"weight": 0.0})
    else:
        turn = ((F.col("rank") - 1) % len(values)).cast("int")
        weighted = ranked.withColumn("weight", F.lit([*map(float, values)])[turn])
    sources = materialize_scratch_table(weighted, "mix-sources")

    supply = F.col("source_size") * settings.max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_full = (supply <= weight * level) & (weight > 0)
        left = F.sum("source_size") * settings.budget - F.sum(
            F.when(is_full, supply).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(left, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn(
                "target", F.least(weight * level, supply.cast("double"))
            )
        level = raised


def _choose_block_words(total: float, least_target: float) -> int:
    wanted = max(least_target / _BLOCKS_PER_TARGET, total / _AFFORDABLE_BLOCKS, 1)
    return min(int(wanted), MAX_BLOCK_WORDS)


def _select_blocks(
    seats: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Give each seat a ``block`` of its source's tape: epoch by epoch, in a seeded order within the epoch."""

    def first_block(epoch: Column) -> Column:
        return div(epoch * F.col("source_size") + block_words - 1, block_words)

    epoch = div(F.col("claim") * block_words, F.col("source_size"))
    first = first_block(epoch)
    n_blocks = (
        F.least(
            first_block(epoch + 1),
            div(F.col("source_size") * settings.max_epochs, block_words),
        )
        - first
    )
    start = F.xxhash64(F.lit(settings.seed), "rank", epoch)
    drawn = (F.col("claim") - first).cast("decimal(18, 0)") * _STRIDE + start
    return seats.select(
        "rank", "seat", (first + F.pmod(drawn, n_blocks).cast("long")).alias("block")
    )


def _find_overlapping_blocks(
    lots: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """One row for each ``block`` that a lot reaches into in any epoch, with the word ``at`` which the lot starts."""
    laps = lots.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    laps = laps.withColumn(
        "at", F.col("epoch") * F.col("source_size") + F.col("offset")
    )
    blocks = F.sequence(
        div(F.col("at"), block_words),
        div(F.col("at") + F.col("words") - 1, block_words),
    )
    # Any number of wordless lots can lie at one place. Each gets a negative block of its own, which no seat has.
    nowhere = F.array(F.col("ticket").bitwiseOR(-(2**63)))
    return laps.withColumn(
        "block", F.explode(F.when(F.col("words") > 0, blocks).otherwise(nowhere))
    )


def _compute_batch_slices(
    lots: DataFrame, seats: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """For each lot, the ``cuts`` (seat, start, end) that the chosen blocks make, in words from the lot's start."""
    touched = _find_overlapping_blocks(lots, block_words, max_epochs)
    start = F.col("block") * block_words - F.col("at")
    cut = F.when(
        F.col("seat").isNotNull(),
        F.struct("seat", start.alias("start"), (start + block_words).alias("end")),
    )
    # The seats grew out of a small table, so the optimizer would take them for small enough to broadcast.
    by_lot = touched.join(seats.hint("merge"), ["rank", "block"], "left").groupBy(
        "origin", "ticket"
    )
    of_source = (F.first(name).alias(name) for name in ("source_size", "target"))
    return by_lot.agg(*of_source, F.sort_array(F.collect_list(cut)).alias("cuts"))


def _with_pieces(rows: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Share each lot's cuts among its rows, which lie one after the other, as ``pieces`` and their sum ``taken``."""

    def own_part(cut: Column) -> Column:
        first = F.greatest(cut["start"] - F.col("skipped"), F.lit(0))
        return F.struct(
            div(cut["seat"], blocks_per_shard).alias("shard"),
            cut["seat"].alias("seat"),
            first.alias("first_word"),
            (F.least(cut["end"] - F.col("skipped"), "size") - first).alias("n_words"),
        )

    copy = F.row_number().over(Window.partitionBy("origin", "ticket").orderBy("size"))
    rows = rows.withColumn("skipped", (copy - 1) * F.col("size"))
    rows = rows.withColumn(
        "pieces",
        F.filter(F.transform("cuts", own_part), lambda piece: piece["n_words"] > 0),
    )
    return rows.withColumn(
        "taken",
        F.aggregate("pieces.n_words", F.lit(0).cast("long"), lambda a, b: a + b),
    )
