"""Group log messages by template, template family and shared pattern instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import is_error
from loglens.functions.tokens import message_template, pattern_instances
from loglens.operators.graphs import connected_components
from loglens.operators.lines import deduplicate_records, match_pattern
from loglens.operators.skew import with_group_totals
from loglens.settings import DESIGNATED_PATTERN
from loglens.sources.scratch import materialize_scratch_table


def message_templates(records: DataFrame) -> DataFrame:
    """Return record and error counts, first and last timestamps, and the lowest record id per ``template``."""
    return (
        _extract_templates(records, "ts", "level")
        .groupBy("template")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_error()).alias("n_errors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("record_id").alias("example_id"),
        )
    )


def group_template_families(records: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Cluster templates connected by single-token substitutions, naming each family after its minimum template.

    To avoid pairwise comparisons, each template gets one blocking key per token: a 128-bit hash of all the
    other tokens and their positions. Templates that share a key are linked to the one with the lowest node id.
    """
    counts = (
        _extract_templates(records).groupBy("template").agg(F.count("*").alias("n"))
    )
    eligible = counts.filter(F.size(F.split("template", " ")) >= min_tokens)
    templates = materialize_scratch_table(
        eligible.withColumn("node", F.unhex(F.sha2("template", 256))), "templates"
    )

    edges = with_group_totals(
        _build_leave_one_out_keys(templates),
        ["place", "key_0", "key_1"],
        "node",
        least=(F.min, "node"),
    )
    components = connected_components(edges.select("node", "least"))
    members = templates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    aggregations = {
        "family": (F.min, "template"),
        "n_templates": (F.sum, F.lit(1)),
        "n_records": (F.sum, "n"),
    }
    families = with_group_totals(members, ["component"], "node", **aggregations)
    return families.select("template", "family", "n_templates", "n_records")


def find_recurring_instances(
    records: DataFrame, pattern: str = DESIGNATED_PATTERN
) -> DataFrame:
    """Return record, error and host counts and the time range of each ``instance`` found in multiple records."""
    instances = records.withColumn(
        "instance", F.explode(pattern_instances(F.col("message"), pattern))
    )
    return (
        deduplicate_records(instances, "instance", "level", "host", "ts")
        .groupBy("instance")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_error()).alias("n_errors"),
            F.count_distinct("host").alias("n_hosts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("n_records") > 1)
    )


def group_linked_instances(
    records: DataFrame, pattern: str = DESIGNATED_PATTERN
) -> DataFrame:
    """Group pattern instances into connected components, linking those that occur in the same message.

    Linking each instance to the first one in its message gives the same components as linking every pair.
    """
    matches = match_pattern(records, pattern, "message")
    edges = matches.select(
        F.get("instances", 0).alias("first"), F.explode("instances").alias("other")
    )
    groups = with_group_totals(
        connected_components(edges), ["component"], "node", n_others=(F.sum, F.lit(1))
    )
    return groups.selectExpr(
        "explode(array(node, component)) AS instance",
        "component AS group_id",
        "n_others + 1 AS group_size",
    ).distinct()


def _extract_templates(records: DataFrame, *columns: str) -> DataFrame:
    with_message = records.filter(F.col("message").isNotNull())
    return deduplicate_records(
        with_message, message_template(F.col("message")).alias("template"), *columns
    )


def _build_leave_one_out_keys(templates: DataFrame) -> DataFrame:
    """Build two differently salted keys per token position, each the XOR of the template's other token hashes."""
    tokens = F.split("template", " ")

    def leave_one_out_hashes(salt: int):
        hashes = F.transform(
            tokens, lambda token, position: F.xxhash64(F.lit(salt), position, token)
        )
        return F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda acc, token_hash: acc.bitwiseXOR(token_hash),
            lambda acc: F.transform(
                hashes, lambda token_hash: acc.bitwiseXOR(token_hash)
            ),
        ).alias(f"key_{salt}")

    keys = F.posexplode(
        F.arrays_zip(leave_one_out_hashes(0), leave_one_out_hashes(1))
    ).alias("place", "keys")
    return templates.select("node", keys).select("node", "place", "keys.*")
