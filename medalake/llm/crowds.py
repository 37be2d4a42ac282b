"""Resolve most candidate pairs in a hot MinHash bucket without pairwise comparison.

Hot buckets have two causes, each with an exact, linear-time shortcut.

- **Near-duplicates of one text.** Jaccard distance is a metric, so texts within half the maximum
  distance of a *pivot* all match each other and form a *clique*. The pivot is the set of n-grams
  found in most texts of a block, which reconstructs the original even if it is not in the corpus.
- **Distinct texts that share a passage.** A text with too many n-grams that occur in no other
  hot-bucket text cannot reach the threshold with any of them, so it is *isolated* (``LONER``).

The ``standing`` column holds a node's classification. It only determines which pairs still need
comparing, so a poor pivot increases runtime but never loses a match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.workspace import materialize

# All other ``standing`` values are negative and identify a clique by the hash of its pivot.
UNCROWDED, UNSETTLED, LONER = 0, 1, 2

_SIGN_BIT = -(2**63)


def same_clique(ours: Column, theirs: Column) -> Column:
    """Return whether two nodes' ``standing`` values guarantee a match."""
    return (ours == theirs) & (ours < 0)


def known_apart(ours: Column, theirs: Column) -> Column:
    """Return whether two nodes' ``standing`` values rule out a match."""
    return (F.greatest(ours, theirs) == LONER) & (F.least(ours, theirs) != UNCROWDED)


def _assign_salts(materialized_df: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each node a salt (``lane``), using ``ceil(sum(load))`` salt values per group."""
    salt_counts_df = materialize(
        materialized_df.groupBy(keys).agg(F.ceil(F.sum("load")).alias("lanes"))
    )
    salted_df = skew_join(materialized_df, salt_counts_df, keys).withColumn(
        "lane", F.pmod(F.xxhash64("node"), "lanes")
    )
    return salted_df.drop("lanes")


def _compute_pivots(hot_nodes_df: DataFrame, ngram_set: Column) -> DataFrame:
    """Compute each ``home`` bucket's pivot and clique id from the majority n-grams of salt 0."""
    sample_df = _assign_salts(
        hot_nodes_df.select("node", "home", "load", "text"), ["home"]
    ).filter("lane = 0")
    return (
        sample_df.withColumn("voters", F.count("*").over(Window.partitionBy("home")))
        .select("home", "voters", F.explode_outer(ngram_set).alias("gram"))
        .groupBy("home", "voters", "gram")
        .count()
        .filter(2 * F.col("count") > F.col("voters"))
        .groupBy("home")
        .agg(F.sort_array(F.collect_list("gram")).alias("pivot"))
        .withColumn("standing", F.xxhash64("pivot").bitwiseOR(_SIGN_BIT))
    )


def _find_clique_members(
    hot_nodes_df: DataFrame, ngram_set: Column, threshold: float
) -> DataFrame:
    """Find nodes within half the maximum Jaccard distance of their ``home`` bucket's pivot."""
    ngrams_df = hot_nodes_df.select("node", "home", "grams", ngram_set.alias("own"))
    pivots_df = materialize(_compute_pivots(hot_nodes_df, ngram_set))
    min_similarity = (1 + threshold) / 2
    overlap = F.size(F.array_intersect("own", "pivot"))
    return (
        skew_join(ngrams_df, pivots_df, ["home"], hot=HotKeys(hot_nodes_df, ["home"]))
        .filter(
            overlap * (1 + min_similarity)
            > (F.col("grams") + F.size("pivot")) * min_similarity
        )
        .select("node", "standing")
    )


def _find_isolated_nodes(
    hot_nodes_df: DataFrame, ngram_set: Column, threshold: float
) -> DataFrame:
    """Find nodes whose n-gram overlap with all other hot nodes combined is below the threshold."""
    return (
        hot_nodes_df.select("node", F.explode_outer(ngram_set).alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("owners"), F.min("node").alias("node"))
        .filter("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
        .join(hot_nodes_df.select("node", "grams"), "node")
        .filter((F.col("grams") - F.col("unshared")) / F.col("grams") < threshold)
        .select("node", F.lit(LONER).alias("standing"))
    )


def classify_hot_bucket_nodes(
    hot_nodes_df: DataFrame, ngram_set: Column, threshold: float
) -> DataFrame:
    """Add a classification (``standing``) and salt (``lane``) to each node and drop its ``text``.

    The input must be materialized and include ``node``, ``home`` (bucket), ``grams`` (n-gram count)
    and ``load`` (fraction of a block the node fills). ``ngram_set`` evaluates to a text's distinct
    n-grams. Nodes with the same ``home``, ``standing`` and ``lane`` fill about one block.
    """
    resolved_df = _find_clique_members(hot_nodes_df, ngram_set, threshold).union(
        _find_isolated_nodes(hot_nodes_df, ngram_set, threshold)
    )
    # An isolated node that is its own pivot is also a singleton clique, which resolves no pairs.
    resolved_df = materialize(
        resolved_df.groupBy("node").agg(F.max("standing").alias("standing"))
    )
    classified_df = (
        hot_nodes_df.drop("text")
        .join(resolved_df, "node", "left")
        .fillna(UNSETTLED, "standing")
    )
    return materialize(_assign_salts(materialize(classified_df), ["home", "standing"]))


def build_clique_edges(nodes_df: DataFrame) -> DataFrame:
    """Link each member ``a`` to its clique's minimum node ``b``, summing the others' ``copies``."""
    members_df = nodes_df.filter("standing < 0").select("node", "standing", "copies")
    cliques_df = members_df.groupBy("standing").agg(
        F.min("node").alias("b"), F.sum("copies").alias("n")
    )
    return skew_join(members_df, materialize(cliques_df), ["standing"]).select(
        F.col("node").alias("a"), "b", (F.col("n") - F.col("copies")).alias("links")
    )
