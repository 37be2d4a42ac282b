import random
from itertools import combinations

import pytest

from medalake.llm import jaccard as join
from medalake.llm.jaccard import (
    JaccardSimilarity,
    choose_banding,
    drop_near_duplicates,
    cluster_documents,
    find_similar_pairs,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    passed_through,
    prose,
    text,
    with_clashing_columns,
)


def generate_near_duplicates():
    """Apply small edits to a few base texts so similarities fall on both sides of the threshold."""
    rng = random.Random(5)
    texts = [prose("footer", 60) + prose(i, 90) for i in range(12)]
    for i in range(130):
        variant = list(rng.choice(texts[:3] + texts[10:]))
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(len(variant))] = f"edit{i}"
        texts.append(variant)
    return texts


def brute_force_similar_pairs(texts):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in texts
    ]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        num_shared = len(left & right)
        if (
            texts[a]
            and (jaccard := num_shared / (len(left) + len(right) - num_shared)) >= 0.8
        ):
            yield a, b, jaccard


def brute_force_clusters(texts):
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b, _ in brute_force_similar_pairs(texts):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, label, degrees[i], labels.count(label), i == label)
        for i, label in enumerate(labels)
    ]


def test_clusters_and_degrees_match_brute_force(spark):
    result = cluster_documents(documents(spark, map(text, generate_near_duplicates())))
    assert_same_rows(result, brute_force_clusters(generate_near_duplicates()))


def test_clusters_spanning_many_tiles_count_each_edge_once(spark, huge):
    result = cluster_documents(
        documents(spark, map(text, generate_near_duplicates())),
        JaccardSimilarity(block_texts=4),
    )
    assert_same_rows(result, brute_force_clusters(generate_near_duplicates()))


def apply_random_edits(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}.{i}"
    return edited


def test_large_buckets_of_mixed_similarity_count_each_edge_once(spark):
    base_words = prose("story", 200)
    passage = prose("passage", 120)
    texts = [
        apply_random_edits(base_words, i, num_edits)
        for i, num_edits in enumerate([1, 1, 2, 2, 3, 4, 6, 12] * 12)
    ]
    texts += [passage + prose(i, i) for i in range(60)]
    texts += [base_words + prose(i, 3 * i) for i in range(25)]
    texts += texts[::7]
    result = cluster_documents(
        documents(spark, map(text, texts)), JaccardSimilarity(block_texts=16)
    )
    assert_same_rows(result, brute_force_clusters(texts))


def test_cliques_and_singletons_skip_pairwise_comparison(spark, monkeypatch):
    base_words = prose("story", 200)
    passage = prose("passage", 150)
    fanouts = []
    original_tiles = join._tiles
    texts = [apply_random_edits(base_words, i, 1) for i in range(1500)]
    texts += [passage + prose(i, 50) for i in range(1500)]

    def tiles_spy(docs, partners):
        fanouts.extend(len(row.partners) for row in partners.collect())
        return original_tiles(docs, partners)

    monkeypatch.setattr(join, "_tiles", tiles_spy)
    result = cluster_documents(
        documents(spark, map(text, texts)), JaccardSimilarity(block_texts=16)
    )
    assert_same_rows(
        result,
        [(i, 0, 1499, 1500, i == 0) for i in range(1500)]
        + [(i, i, 0, 1, True) for i in range(1500, 3000)],
    )
    # An all-pairs comparison would replicate each near-duplicate to about 100 tiles.
    assert sum(fanouts) < 3 * len(texts)


def test_pairs_are_listed_once_with_their_similarity(spark):
    texts = [
        list(words) for words in dict.fromkeys(map(tuple, generate_near_duplicates()))
    ]
    pairs = find_similar_pairs(
        documents(spark, map(text, texts)), JaccardSimilarity(block_grams=2000)
    )
    pairs = [(min(a, b), max(a, b), jaccard) for a, b, jaccard in pairs.collect()]
    assert_same_rows(pairs, list(brute_force_similar_pairs(texts)))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.5)]
)
def test_banding_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, rows = choose_banding(threshold, recall)
    assert (
        (1 - threshold**rows) ** bands
        <= 1 - recall
        < (1 - threshold**rows) ** (bands - 1)
    )


def test_edge_case_rows(spark):
    long_words = prose("long", 200_000)
    boundary_words = prose("edge", 14)
    rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (3, "two words"),
        (None, "two\nwords "),
    ]
    rows += [
        (4, text(long_words)),
        (5, text(long_words[9:])),
        (6, text(long_words[:100_000])),
    ]
    rows += [
        (7, text(boundary_words)),
        (8, text(boundary_words[:12])),
        (9, text(boundary_words[3:])),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_same_rows(
        cluster_documents(docs),
        [(3, 3, 2, 3, True), (3, 3, 2, 3, False), (None, 3, 2, 3, False)]
        + [
            (4, 4, 1, 2, True),
            (5, 4, 1, 2, False),
            (7, 7, 1, 2, True),
            (8, 7, 1, 2, False),
        ]
        + [(doc_id, doc_id, 0, 1, True) for doc_id in (1, 2, 6, 9)],
    )
    deduped = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduped) == [1, 2, 3, 4, 6, 7, 9]
    assert all(map(passed_through, deduped))


def test_empty_input(spark):
    assert cluster_documents(documents(spark, [])).collect() == []
