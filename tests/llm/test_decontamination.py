import random
from itertools import combinations

import pytest

from medalake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
    overlaps,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    passed_through,
    prose,
    text,
    with_clashing_columns,
)

BENCHMARK_ITEM = prose("item", 40)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def find_contaminated_docs(spark, texts, items):
    result = find_contamination(documents(spark, texts), benchmark(spark, items))
    return {row.doc_id: row.overlaps for row in result.collect() if row.contaminated}


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        text(["x" if i in positions else BENCHMARK_ITEM[9 + i] for i in range(13)])
        for positions in substitutions
    ]
    assert find_contaminated_docs(
        spark, texts, [text(BENCHMARK_ITEM)]
    ) == dict.fromkeys(range(78), "0:0:13")


def test_small_vocabulary_overlaps_match_brute_force(spark, any_size):
    rng = random.Random(1)
    texts = [prose(i, rng.randrange(60), 3) for i in range(120)]
    items = [prose(-i, 25, 3) for i in range(1, 8)]

    def brute_force_overlaps(words):
        spans = []
        for item_id, item in enumerate(items):
            starts = [
                doc_start
                for doc_start in range(len(words) - 12)
                for item_start in range(len(item) - 12)
                if sum(words[doc_start + i] != item[item_start + i] for i in range(13))
                <= 2
            ]
            spans += [(min(starts), max(starts) + 13, item_id)] if starts else []
        return ",".join(
            f"{item_id}:{start}:{end}" for start, end, item_id in sorted(spans)
        )

    expected = {
        i: brute_force_overlaps(words)
        for i, words in enumerate(texts)
        if brute_force_overlaps(words)
    }
    assert 10 < len(expected) < 100
    assert find_contaminated_docs(spark, map(text, texts), map(text, items)) == expected


def test_short_items_require_full_match(spark):
    short_item = prose("short", 9)
    too_short_item = prose("tiny", 7)
    texts = [
        text(["a"], short_item, ["b"]),
        text(short_item[:8], ["other"]),
        text(too_short_item),
    ]
    assert find_contaminated_docs(
        spark, texts, [text(short_item), text(too_short_item)]
    ) == {0: "0:1:10"}


def test_splitting_benchmark_into_blocks_preserves_overlaps(spark):
    docs = documents(spark, [text(BENCHMARK_ITEM[5:30]), "clean"])
    items = benchmark(spark, [text(BENCHMARK_ITEM)])
    result = overlaps(docs, items, seeds_per_block=30)
    assert_same_rows(result.select("item_id", "start", "end"), [(0, 0, 25)])


def test_flags_every_document_containing_a_frequent_passage(spark, huge):
    texts = [
        text(prose(i, 3), BENCHMARK_ITEM[:13] if i % 2 else []) for i in range(400)
    ]
    assert find_contaminated_docs(
        spark, texts, [text(BENCHMARK_ITEM)]
    ) == dict.fromkeys(range(1, 400, 2), "0:3:16")


def test_reports_every_item_sharing_a_passage(spark, any_size):
    questions = [prose(f"question {i}", 10) for i in range(3)]
    items = benchmark(
        spark,
        [
            (i, text(BENCHMARK_ITEM, question))
            for i, question in zip([None, 1, 2], questions)
        ],
    )
    docs = documents(
        spark, [text(BENCHMARK_ITEM[10:25]), text(BENCHMARK_ITEM, questions[2])]
    )
    assert_same_rows(
        find_contamination(docs, items),
        [
            (0, True, 3, "null:0:15,1:0:15,2:0:15"),
            (1, True, 3, "null:0:42,1:0:42,2:0:50"),
        ],
    )


def test_edge_case_rows(spark):
    noisy_text = "!! |\n".join(BENCHMARK_ITEM).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, noisy_text),
        (3, noisy_text),
        (3, "clean"),
        (None, text(BENCHMARK_ITEM)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, text(prose(4, 200_000), BENCHMARK_ITEM))])
    )
    items = with_clashing_columns(
        benchmark(spark, [None, "", text(BENCHMARK_ITEM), text(BENCHMARK_ITEM)])
    )
    assert_same_rows(
        find_contamination(docs, items),
        [(clean_id, False, 0, "") for clean_id in (1, 2, 3)]
        + [
            (contaminated_id, True, 2, "2:0:40,3:0:40")
            for contaminated_id in (3, 3, None)
        ]
        + [(4, True, 2, "2:200000:200040,3:200000:200040")],
    )
    clean_rows = drop_contaminated(docs, items).collect()
    assert {row.text for row in clean_rows} == {None, "", "clean"} and all(
        map(passed_through, clean_rows)
    )


def test_empty_inputs(spark):
    assert (
        find_contaminated_docs(spark, [text(BENCHMARK_ITEM)], [])
        == find_contaminated_docs(spark, [], [text(BENCHMARK_ITEM)])
        == {}
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits between"):
        OverlapRule(masks=("111111",))
