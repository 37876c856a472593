"""Log template mining without hand-written rules for detecting variables.

The constant tokens of a logging statement appear in all of its lines, while each variable value appears in only
some. Sorting a message's tokens by descending frequency therefore puts the constants first, and the first node
with a high branching factor marks the start of the variables. This is the idea behind the frequent
template tree (Zhang et al., "Syslog Processing for Switch Failure Diagnosis and Prediction in
Datacenter Networks", 2017). Here a word is a token keyed by its position and the message length, and branching is
measured by perplexity, so that a few corrupted lines do not count as alternatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.layout import extract_message
from loglens.functions.tokens import WILDCARD
from loglens.operators.lines import LINE_KEY, deduplicate_lines
from loglens.operators.ordering import with_position
from loglens.operators.skew import join_lookup, with_group_totals
from loglens.sources.scratch import checkpoint, materialize_scratch_table


def learn_templates(
    lines: DataFrame, min_support: int = 3, max_perplexity: float = 5.0
) -> DataFrame:
    """Split the message of each distinct line into its ``template`` and its ``variables``.

    Substituting the variables for the template's wildcards, in order, reconstructs the message.

    Args:
        lines: DataFrame with columns source_file, line_no and line.
        min_support: minimum number of lines that must share tokens for those tokens to count as constants.
        max_perplexity: maximum number of equally likely tokens that can follow a constant prefix and still count
            as constants of different statements, rather than values of one variable.
    """
    messages = materialize_scratch_table(
        deduplicate_lines(lines, extract_message(F.col("line")).alias("message")),
        "messages",
    )
    tokenized = messages.withColumns(
        {"message_id": F.xxhash64("message"), "tokens": F.split("message", " ")}
    )
    ranked = materialize_scratch_table(
        _rank_words(tokenized, min_support).withColumn(
            "shape_id", F.xxhash64("words.rank")
        ),
        "shapes",
    )
    shapes = checkpoint(
        ranked.groupBy("shape_id", F.col("words.rank").alias("shape")).agg(
            F.sum("n").alias("n")
        )
    )
    with_cutoffs = join_lookup(
        ranked,
        checkpoint(_find_last_fixed_ranks(shapes, min_support, max_perplexity)),
        "shape_id",
    )
    fixed_positions = F.filter(
        "words", lambda word: word["rank"] <= F.col("last_fixed")
    )["place"].alias("fixed_places")
    annotated = join_lookup(
        tokenized,
        checkpoint(with_cutoffs.select("message_id", fixed_positions)),
        "message_id",
        "left",
    )

    def is_fixed(position: Column) -> Column:
        return F.coalesce(F.array_contains("fixed_places", position), F.lit(False))

    masked = F.transform(
        "tokens",
        lambda token, position: F.when(is_fixed(position), token).otherwise(WILDCARD),
    )
    variables = F.filter("tokens", lambda _, position: ~is_fixed(position))
    return annotated.select(
        *LINE_KEY,
        F.array_join(masked, " ").alias("template"),
        variables.alias("variables")
    )


def _rank_words(tokenized: DataFrame, min_support: int) -> DataFrame:
    """Return each distinct message's line count ``n`` and the rank and position of its frequent ``words``."""

    def hash_token(token: Column, position: Column) -> Column:
        return F.when(token != WILDCARD, F.xxhash64(F.size("tokens"), position, token))

    message_counts = tokenized.groupBy("message_id", "message").agg(
        F.count("*").alias("n")
    )
    hashed = message_counts.withColumn("tokens", F.split("message", " ")).withColumn(
        "words", F.transform("tokens", hash_token)
    )
    materialized = materialize_scratch_table(
        hashed.select("message_id", "n", "words"), "words"
    )
    words = materialized.select(
        "message_id", "n", F.posexplode("words").alias("place", "word")
    ).dropna()
    frequent_words = (
        words.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_support)
    )
    ranks = with_position(frequent_words, [F.desc("n"), "word"]).select(
        "word", F.col("position").alias("rank")
    )
    by_message = join_lookup(words, checkpoint(ranks), "word").groupBy(
        "message_id", "n"
    )
    return by_message.agg(
        F.sort_array(F.collect_list(F.struct("rank", "place"))).alias("words")
    )


def _find_last_fixed_ranks(
    shapes: DataFrame, min_support: int, max_perplexity: float
) -> DataFrame:
    """For each ``shape_id``, return the rank of the last word before support gets too low or perplexity too high."""
    rank_window = Window.partitionBy("shape_id").orderBy("rank")
    prefixes = shapes.select("shape_id", "n", F.explode("shape").alias("rank"))
    prefixes = prefixes.withColumn(
        "path", F.bit_xor(F.xxhash64("rank")).over(rank_window)
    )
    prefixes = checkpoint(
        with_group_totals(prefixes, ["path"], "shape_id", weight=(F.sum, "n"))
    )

    # Lines that share a prefix branch on their next word; a line with no more frequent words is its own branch.
    surprisal = F.col("n") * F.log(
        F.col("weight") / F.coalesce(F.lead("weight").over(rank_window), F.lit(1))
    )
    branch_stats = with_group_totals(
        prefixes.withColumn("surprise", surprisal),
        ["path"],
        "shape_id",
        total=(F.sum, "surprise"),
    )
    parent_perplexity = F.lag(
        F.exp(F.col("total") / F.col("weight")), default=1.0
    ).over(rank_window)
    return (
        branch_stats.withColumn(
            "holds",
            (F.col("weight") >= min_support) & (parent_perplexity <= max_perplexity),
        )
        .withColumn("is_fixed", F.min("holds").over(rank_window))
        .filter("is_fixed")
        .groupBy("shape_id")
        .agg(F.max("rank").alias("last_fixed"))
    )
