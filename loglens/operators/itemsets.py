"""Frequent itemset mining with a maximum itemset size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.skew import join_lookup
from loglens.sources.scratch import checkpoint


def find_frequent_itemsets(
    items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
) -> DataFrame:
    """Find the itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    Takes one row per basket and item, and returns each itemset's sorted ``items`` and its ``n_baskets``.
    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one item at a time, and a candidate is generated
    only if all of its subsets are frequent. Spark's FP-growth has no size limit and would enumerate every
    subset of a busy host's large baskets. Infrequent items are dropped before baskets are built, and
    identical baskets are processed once.
    """
    frequent_items = (
        items.groupBy(item_col).count().filter(F.col("count") >= min_baskets)
    )
    basket_items = (
        join_lookup(items, checkpoint(frequent_items), item_col, "semi")
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list(item_col)).alias("rest"))
    )
    baskets = checkpoint(
        basket_items.filter(F.size("rest") > 1).groupBy("rest").count()
    )

    itemsets_by_size = []
    prefixes = _extend_itemsets(baskets.withColumn("items", F.slice("rest", 1, 0)))
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        counts = candidates.groupBy("items").agg(F.sum("count").alias("n_baskets"))
        frequent = counts.filter(F.col("n_baskets") >= min_baskets)
        if size < max_size:
            frequent = checkpoint(frequent)
            extensible = join_lookup(
                candidates,
                checkpoint(_find_candidate_extensions(frequent, size)),
                "items",
            )
            prefixes = extensible.withColumn(
                "rest", F.array_intersect("rest", "allowed")
            )
        itemsets_by_size.append(frequent)
    return reduce(DataFrame.union, itemsets_by_size)


def _find_candidate_extensions(frequent: DataFrame, size: int) -> DataFrame:
    """Return the ``allowed`` extensions of each frequent itemset of the given ``size``.

    An item is allowed if it sorts after the itemset's members and substituting it for any one of them
    gives another frequent itemset.
    """
    suffixes_by_prefix = frequent.groupBy(
        F.slice("items", 1, size - 1).alias("subset")
    ).agg(F.collect_list(F.element_at("items", size)).alias("followers"))
    subsets = frequent.select("items", F.explode("items").alias("left_out"))
    suffix_lists = (
        subsets.withColumn("subset", F.array_remove("items", F.col("left_out")))
        .join(suffixes_by_prefix, "subset")
        .groupBy("items")
        .agg(F.collect_list("followers").alias("lists"))
        .filter(F.size("lists") == size)
    )
    allowed = F.aggregate("lists", F.col("lists")[0], F.array_intersect).alias(
        "allowed"
    )
    return suffix_lists.select("items", allowed).filter(F.size("allowed") > 0)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each remaining basket item, keeping the items after it as ``rest``."""
    return itemsets.select("*", F.posexplode("rest").alias("place", "next")).select(
        F.array_append("items", F.col("next")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "count",
    )
