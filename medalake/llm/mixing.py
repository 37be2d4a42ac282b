"""Mix sources to target weights with Efraimidis-Spirakis sampling, using built-in Spark functions.

Each source's target is filled with full epochs first. The remainder is a weighted sample without
replacement: each document gets an exponentially distributed key divided by its quality, and
documents are selected in key order until their sizes add up to the remainder.

The prefix sum is computed over narrow key buckets first, and then over the documents of the one
bucket where the budget runs out. This avoids sorting a large source in a single task. The result is
one cutoff key per source, which is applied to the documents in their existing partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalake.llm.rows import WORD_PATTERN, null_to_empty, packed, uniform, unpack_rows
from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.workspace import materialize

# With this many buckets per doubling of the key, no bucket holds more than 1/2000 of a source.
_BUCKETS_PER_OCTAVE = 512

_MIN_QUALITY = 1e-9


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return F.get(
        F.lit([float(weight) for weight in weights]), (rank - 1) % len(weights)
    )


def prose_quality() -> Column:
    """Score text quality: 1 for plain prose, halved for every 5% that is markup or symbols."""
    symbol_count = F.regexp_count(null_to_empty(), F.lit(r"[!#$%&*<=>@\\^_{|}~]"))
    return F.pow(
        0.5, 20 * symbol_count / F.greatest(F.length(null_to_empty()), F.lit(1))
    )


def _compute_source_targets(
    sample_keys: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and remaining word budget (``remain``).

    Targets are allocated by water-filling: each is the source's weight times a common level, capped
    at its limit. Sources saturate in order of limit per weight. Assuming that any prefix of them is
    saturated never overestimates the level, so the true level is the maximum over all prefixes.
    """
    size = F.col("source_size")
    limit = F.col("limit")
    has_weight = F.col("weight") > 0
    global_window = Window.partitionBy()
    order = [F.try_divide(limit, "weight"), F.col("source")]
    prefix_window = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = Window.orderBy(*(key.desc() for key in order)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = share * F.sum(size).over(global_window) - F.zeroifnull(
        F.sum(limit).over(prefix_window)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", size)))
    return (
        sample_keys.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
        )
        .withColumn(
            "limit", F.when(has_weight, size * float(max_epochs)).otherwise(0.0)
        )
        .withColumn(
            "level", F.try_divide(remaining_budget, F.sum("weight").over(suffix_window))
        )
        .withColumn(
            "target",
            F.least(limit, F.col("weight") * F.max("level").over(global_window)),
        )
        .select("source", size, "target", epochs.alias("epochs"))
        .withColumn("remain", F.col("target") - F.col("epochs") * size)
    )


def _compute_cutoffs(sample_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's last key at which the cumulative size is closest to its remainder."""
    words, remainder = F.col("words"), F.col("remain")
    sample_keys = sample_keys.withColumn(
        "range", F.floor(F.log2("key") * _BUCKETS_PER_OCTAVE)
    )

    def sum_preceding_words(order_col: str) -> Column:
        return (
            F.sum(words).over(Window.partitionBy("source").orderBy(order_col)) - words
        )

    bucket_totals = sample_keys.groupBy("source", "range").agg(
        F.sum("size").alias("words")
    )
    cutoff_buckets = (
        bucket_totals.withColumn("before", sum_preceding_words("range"))
        .join(
            targets.select(F.col("source").alias("of"), remainder),
            F.expr("source <=> of"),
        )
        .select("source", "range", words, (remainder - F.col("before")).alias("remain"))
        .filter((remainder > 0) & (remainder <= words))
    )
    cutoff_buckets = materialize(cutoff_buckets.drop("words"))
    return (
        skew_join(sample_keys, cutoff_buckets, ["source", "range"], null_safe=True)
        .groupBy("source", "range", "remain", "key")
        .agg(F.sum("size").alias("words"))
        .withColumn("fits", sum_preceding_words("key") + words / 2 <= remainder)
        .groupBy("source", F.col("range").alias("last_range"))
        .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"))
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
    only: Sequence[str] = (),
) -> DataFrame:
    """Compute how often each document appears in a mix of ``share`` times the corpus word count.

    ``weight`` is an expression over one row per source, with ``source`` and ``source_size``. Each
    source is capped at ``max_epochs`` epochs; its excess is redistributed to the others by weight.
    ``quality`` is an expression over the documents and defaults to `prose_quality`.

    Every input row is returned with its ``size`` in words, its source's ``source_size`` and
    ``target``, its number of ``copies`` in the mix, and their total word count as ``taken``. These
    overwrite input columns of the same name; other columns pass through. A source misses its target
    by at most half a document. The result depends only on the rows and the seed.

    If ``only`` lists the input columns to return, they are materialized with the sampling keys, so
    the texts are scanned once instead of twice.

    Null is treated as a regular source. A null or empty text has size 0, and long texts are never
    truncated. A source without a positive weight contributes nothing, and a document without a
    positive quality is sampled last. Rows with the same id and text share a key and are selected or
    skipped together. Empty input produces empty output.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and at least one epoch must be allowed."
        )
    quality = (prose_quality() if quality is None else quality).cast("double")
    quality = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
    key = -F.log(uniform(F.lit(seed), "doc_id", null_to_empty())) / F.least(
        quality, F.lit(1e200)
    )
    size = F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    keyed_docs = packed(docs, "source", size.alias("size"), key.alias("key"))
    if only:
        projection = F.struct(*(F.col("row")[name].alias(name) for name in only))
        keyed_docs = materialize(keyed_docs.withColumn("row", projection))

    sample_keys = (
        keyed_docs.drop("row") if only else materialize(keyed_docs.drop("row"))
    )
    targets = materialize(
        _compute_source_targets(sample_keys, weight, share, max_epochs)
    )
    cutoffs = _compute_cutoffs(sample_keys, targets).withColumnRenamed("source", "of")
    plan = materialize(
        targets.join(cutoffs, F.expr("source <=> of"), "left").drop("of")
    )

    is_sampled = (
        F.floor(F.log2("key") * _BUCKETS_PER_OCTAVE) < F.col("last_range")
    ) | (F.col("key") <= F.col("last_key"))
    mixed = (
        skew_join(
            keyed_docs,
            plan,
            ["source"],
            hot=HotKeys(sample_keys, ["source"]),
            null_safe=True,
        )
        .withColumn("copies", F.col("epochs") + F.when(is_sampled, 1).otherwise(0))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return unpack_rows(mixed, "size", "source_size", "target", "copies", "taken")


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode each document into one row for each of its ``copies``, numbered by ``epoch``."""
    epochs = F.when(
        F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))
    )
    return mixed.withColumn("epoch", F.explode(epochs))
