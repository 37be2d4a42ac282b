"""Jaccard similarity self-join of documents on word n-grams, using MinHash LSH.

1. Compute a MinHash signature for each text and split it into bands. Texts with identical n-gram
   sets are deduplicated into one weighted node, so duplicates add no further cost.
2. Shuffle on the band hashes to find the buckets that nodes share.
3. Avoid enumerating the pairs in a bucket. Each node is assigned to one size-bounded *block* with
   other nodes from its largest bucket, and two blocks that share a bucket form a *tile*. A cluster
   of near-duplicates usually fits in one block, so its texts are shuffled once, not once per band.
4. A bucket that spans several blocks is hot. `crowds` uses the full n-gram sets to prove most of
   its pairs similar or dissimilar in linear time, and only the remaining pairs go into tiles.
5. Each task verifies a tile's pairs on their full n-gram sets with one matrix product and returns
   one row per node. Connected components then merges these into clusters.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medalake.llm import crowds
from medalake.llm.bloom import BloomFilter
from medalake.llm.rows import DOC_KEY, key_columns, null_to_empty, packed, unpack_rows
from medalake.llm.words import extend_hash, hash_words, map_slices, sequence_hashes
from medalake.operators.components import connected_components
from medalake.operators.joins import skew_join
from medalake.workspace import materialize, release

# More permutations allow longer bands, giving fewer false-positive candidates at the same recall.
_NUM_PERMUTATIONS = 288

# Number of n-grams permuted, or used as incidence matrix columns, per batch.
_NGRAM_BATCH_SIZE = 2048

# The block list of a very large cluster is split across rows, each covering this many salts.
_SALTS_PER_LIST = 1024

_SIGNATURE_TYPE = pa.struct(
    {"gram_set": pa.binary(), "grams": pa.int64(), "bands": pa.list_(pa.int64())}
)


def choose_banding(threshold: float, recall: float) -> tuple[int, int]:
    """Return the band count and rows per band that achieve ``recall`` for a pair at the threshold.

    Bands are as long as the permutation budget allows. More similar pairs collide more often.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")

    def required_bands(rows: int) -> int:
        miss_prob = 1 - threshold**rows
        return math.ceil(math.log1p(-recall) / math.log(miss_prob)) if miss_prob else 1

    rows = 1
    while (rows + 1) * required_bands(rows + 1) <= _NUM_PERMUTATIONS:
        rows += 1
    return required_bands(rows), rows


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets using incidence matrices."""
    set_ids = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    is_repeat = np.append(False, ngrams[order[1:]] == ngrams[order[:-1]])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    counts = np.zeros((len(left), len(right)))
    for offset in range(0, columns.max(initial=-1) + 1, _NGRAM_BATCH_SIZE):
        start, stop = np.searchsorted(columns, [offset, offset + _NGRAM_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[stop - 1] - offset + 1), np.float32)
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return, for each node in a tile, the lowest node index in its connected component."""
    roots = np.arange(size)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose n-gram sets (n = ``words``) meet the Jaccard similarity threshold.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``. A block holds about ``block_texts`` texts or ``block_grams`` n-grams, which bounds
    memory use per task.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    block_texts: int = 512
    block_grams: int = 1_000_000

    def gram_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit n-gram hashes. A short text is one n-gram."""
        words = hash_words(texts)
        ngrams = words.grams(self.words)
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= self.words:
                text_ngrams = np.sort(ngrams[start : start + count - self.words + 1])
                yield text_ngrams[np.append(True, text_ngrams[1:] != text_ngrams[:-1])]
            else:
                yield sequence_hashes(words.codes, np.full(min(count, 1), start), count)

    def gram_lists(self, texts: pa.Array) -> pa.Array:
        """Return `gram_sets` as an Arrow list array."""
        sets = [ngrams.view(np.int64) for ngrams in self.gram_sets(texts)]
        return pa.array(sets, pa.list_(pa.int64()))

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's n-gram set digest, set size and MinHash band hashes."""
        bands, rows = choose_banding(self.threshold, self.recall)
        seeds = [
            xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(bands * rows)
        ]
        multipliers = np.array(seeds, np.uint32)[:, None]
        sets = list(self.gram_sets(texts))
        minhashes = np.full((len(sets), bands * rows), 2**32 - 1, np.uint32)
        for signature, ngrams in zip(minhashes, sets):
            high_bits = (ngrams >> np.uint64(32)).astype(np.uint32)
            for offset in range(0, len(high_bits), _NGRAM_BATCH_SIZE):
                permuted = multipliers * high_bits[offset : offset + _NGRAM_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        band_hashes = np.tile(np.arange(bands, dtype=np.uint64), len(sets))
        for row in minhashes.reshape(-1, rows).T:
            band_hashes = extend_hash(band_hashes, row)
        columns = [
            pa.array([xxhash.xxh3_128_digest(ngrams) for ngrams in sets], pa.binary()),
            pa.array(map(len, sets), pa.int64()),
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * bands, band_hashes.view(np.int64)
            ),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_SIGNATURE_TYPE))

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarity of the matching pairs assigned to a tile."""
        block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        sets = list(self.gram_sets(tile["text"].combine_chunks()))
        sizes = np.array([len(ngrams) for ngrams in sets])
        intersections = _intersection_sizes(sets, left, right)
        jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
        is_match = jaccard >= self.threshold
        a, b = np.nonzero(np.triu(is_match, 1) if low[0] == high[0] else is_match)
        return left[a], right[b], jaccard[a, b]

    def pairs_in(self, tile: pa.Table) -> pa.Table:
        """Return a tile's matching document pairs with their Jaccard similarity."""
        (a, b, jaccard), ids = self._verify(tile), tile["doc_id"]
        return pa.table(
            {"doc_id": ids.take(a), "other_id": ids.take(b), "jaccard": jaccard}
        )

    def links_in(self, tile: pa.Table) -> pa.Table:
        """Return each matched node in a tile with its component root and similar-document count."""
        (a, b, _), nodes, copies = (
            self._verify(tile),
            tile["node"],
            tile["copies"].to_numpy(),
        )
        degrees = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        roots = nodes.take(_find_component_roots(len(tile), a, b))
        return pa.table(
            {"a": nodes, "b": roots, "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)


def _compute_signatures(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures and one node per n-gram set, identified by its first row."""
    signature_udf = F.arrow_udf(
        lambda v: map_slices(similarity.signatures, v), from_arrow_type(_SIGNATURE_TYPE)
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    signatures = docs.select(
        "doc_id", *key_columns(), signature_udf(null_to_empty()).alias("signature")
    )
    signatures = materialize(
        signatures.select("doc_id", *DOC_KEY, "signature.*", row_no)
    )
    order = [
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        *DOC_KEY,
        F.col("row_no").alias("node"),
    ]
    nodes = (
        signatures.where("grams > 0")
        .groupBy("gram_set")
        .agg(
            F.min(F.struct(*order, "grams", "bands")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    return signatures, materialize(nodes.select("gram_set", "copies", "first.*"))


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto materialized nodes. A Bloom filter avoids shuffling most other texts."""
    _, texts = BloomFilter(nodes, DOC_KEY).split(
        docs.select(*key_columns(), null_to_empty().alias("text"))
    )
    return texts.dropDuplicates(DOC_KEY).join(nodes, DOC_KEY)


def _find_candidates(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return nodes that share ``buckets``, with the largest as ``home`` and whether it is hot."""
    load = F.greatest(
        F.lit(1 / similarity.block_texts), F.col("grams") / similarity.block_grams
    )
    nodes = nodes.select(
        "node", "doc_id", *DOC_KEY, "copies", "grams", "bands", load.alias("load")
    )
    members = nodes.select("node", "load", F.explode("bands").alias("home"))
    buckets = members.groupBy("home")
    buckets = buckets.agg(F.count("*").alias("n"), (F.sum("load") > 1).alias("crowded"))
    largest_bucket = F.max(F.struct("n", "home", "crowded")).alias("largest")
    node_buckets = (
        skew_join(members.drop("load"), materialize(buckets.where("n > 1")), ["home"])
        .groupBy("node")
        .agg(largest_bucket, F.collect_set("home").alias("buckets"))
        .select("node", "largest.home", "largest.crowded", "buckets")
    )
    return materialize(nodes.drop("bands").join(node_buckets, "node"))


def _place(
    docs: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Assign each candidate a `crowds` category (``standing``), salt (``lane``) and ``block``."""
    candidates = _find_candidates(nodes, similarity)
    single_block_cols = {"standing": F.lit(crowds.UNCROWDED), "lane": F.lit(0)}
    assignments = candidates.where("NOT crowded").withColumns(single_block_cols)
    hot_nodes = candidates.where("crowded")
    if not hot_nodes.isEmpty():
        hot_nodes = materialize(_join_texts(hot_nodes, docs))
        ngram_udf = F.arrow_udf(
            lambda v: map_slices(similarity.gram_lists, v), "array<bigint>"
        )
        assignments = assignments.unionByName(
            crowds.classify_hot_bucket_nodes(
                hot_nodes, ngram_udf("text"), similarity.threshold
            )
        )
        release(hot_nodes)
    return assignments.withColumn("block", F.xxhash64("home", "standing", "lane"))


def _partners(
    assignments: DataFrame, *skip_predicates: Callable[[Column, Column], Column]
) -> DataFrame:
    """List the blocks each node shares a bucket with, pruning pairs based on their categories."""
    members = assignments.withColumn("bucket", F.explode("buckets"))
    salt_group = F.floor(F.col("lane") / _SALTS_PER_LIST).alias("part")
    block_lists = members.groupBy(
        "bucket", F.col("standing").alias("theirs"), salt_group
    )
    block_lists = block_lists.agg(F.collect_set("block").alias("blocks"))
    comparisons = (
        members.select("bucket", "standing").distinct().join(block_lists, "bucket")
    )
    for should_skip in skip_predicates:
        comparisons = comparisons.where(
            ~should_skip(F.col("standing"), F.col("theirs"))
        )
    join_keys = ["bucket", "standing"]
    partners = (
        skew_join(
            members.select("node", *join_keys),
            materialize(comparisons.drop("theirs")),
            join_keys,
        )
        .groupBy("node", "part")
        .agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("partners"))
        .drop("part")
    )
    nodes = assignments.select("node", "doc_id", *DOC_KEY, "copies", "block")
    return materialize(nodes.join(partners, "node"))


def _tiles(docs: DataFrame, partners: DataFrame) -> GroupedData:
    """Group nodes and their texts into tiles so that each candidate pair is in exactly one."""
    return (
        _join_texts(partners, docs)
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop(*DOC_KEY, "partners", "partner")
        .groupBy("low", "high")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each similar pair once, as ``doc_id``, ``other_id`` and ``jaccard``.

    Documents with identical n-gram sets are represented by the one with the smallest id. See
    `cluster_documents` for how texts are compared.
    """
    id_type = docs.select("doc_id").dtypes[0][1]
    assignments = _place(docs, _compute_signatures(docs, similarity)[1], similarity)
    tiles = _tiles(docs, _partners(assignments, crowds.known_apart))
    schema = f"doc_id {id_type}, other_id {id_type}, jaccard double"
    return tiles.applyInArrow(lambda tile: similarity.pairs_in(tile), schema)


def _assign_clusters(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    signatures, nodes = _compute_signatures(docs, similarity)
    assignments = _place(docs, nodes, similarity)
    tiles = _tiles(docs, _partners(assignments, crowds.known_apart, crowds.same_clique))
    edges = tiles.applyInArrow(
        lambda tile: similarity.links_in(tile), "a long, b long, links long"
    )
    edges = materialize(edges.unionByName(crowds.build_clique_edges(assignments)))
    degrees = (
        edges.select(F.col("a").alias("node"), "links")
        .union(nodes.where("copies > 1").select("node", F.col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    sort_key = F.struct("unnamed", "doc_id", *DOC_KEY, "node").alias("first")
    matched_nodes = nodes.select("gram_set", "node", "copies", sort_key).join(
        degrees, "node"
    )
    matched_nodes = materialize(connected_components(matched_nodes, "node", edges))
    clusters = matched_nodes.groupBy("group_id")
    clusters = clusters.agg(F.min("first").alias("first"), F.sum("copies").alias("n"))
    matched_nodes = skew_join(
        matched_nodes.drop("first"), materialize(clusters), ["group_id"]
    )
    return skew_join(signatures, matched_nodes, ["gram_set"], "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (F.coalesce("first.node", "row_no") == F.col("row_no")).alias("kept"),
        *DOC_KEY,
    )


def cluster_documents(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``kept`` for every row.

    ``n_links`` counts the other rows similar to a row, including its duplicates. A cluster is a
    connected component of the similarity graph. Its ``class_id`` is its smallest document id (nulls
    last), and only that row is marked ``kept``.

    Words are split on ASCII whitespace and compared without normalization or truncation. A text
    with too few words is a single n-gram; a null or empty text has none and matches nothing.
    Repeated rows count as duplicates. Other input columns are ignored. Empty input produces empty
    output.
    """
    return _assign_clusters(docs, similarity).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that `cluster_documents` keeps, with all their columns.

    Only rows whose key may belong to a dropped row are shuffled. A key that is both dropped and
    kept identifies exact duplicates of one row, and a single copy is retained.
    """
    keep_flags = materialize(
        _assign_clusters(docs, similarity)
        .where("class_size > 1")
        .select(*DOC_KEY, "kept")
    )
    dropped_keys_filter = BloomFilter(keep_flags.where("NOT kept"), DOC_KEY)
    passthrough, candidates = dropped_keys_filter.split(packed(docs, *key_columns()))
    keep_by_key = keep_flags.groupBy(DOC_KEY).agg(F.max("kept").alias("kept"))
    retained = materialize(
        candidates.join(keep_by_key, DOC_KEY, "left").where("kept IS NOT FALSE")
    )
    deduplicated = retained.where("kept").dropDuplicates(DOC_KEY)
    parts = (
        df.select("row")
        for df in (passthrough, retained.where("kept IS NULL"), deduplicated)
    )
    return unpack_rows(reduce(DataFrame.union, parts))
