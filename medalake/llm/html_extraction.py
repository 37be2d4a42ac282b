"""Extract the main text of web pages using content paths learned per host.

Scoring a page in isolation is unreliable: its article may be shorter than a nearby comment or
disclaimer. Pages on a host share templates, so each page votes for the generalised tag-and-class
path of its top-scoring container. Spark aggregates the votes per host, and each page is extracted
using the best learned path it contains. Only the votes are shuffled, plus the pages with a path
override when the overrides are too large to broadcast.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medalake.llm.bloom import BloomFilter
from medalake.llm.html_page import Page, get_element_paths
from medalake.llm.rows import null_to_empty, packed, unpack_rows
from medalake.llm.words import map_slices
from medalake.operators.joins import skew_join
from medalake.operators.skew import can_broadcast
from medalake.workspace import materialize, release

# A host may have several templates, so select every path with enough votes and vote share.
_MIN_VOTES = 2
_MIN_SUPPORT = 0.25

# ``path`` is set for positive votes and null for negative votes. ``is_own`` is true when the path
# selects only the page's own top-scoring container.
_VOTE_FIELDS = {
    "path_hash": pa.int64(),
    "content": pa.int64(),
    "path": pa.string(),
    "is_own": pa.bool_(),
}
_VOTE_LIST_TYPE = pa.list_(pa.struct(_VOTE_FIELDS))

# Two pages share a key only if both url and html match.
_PAGE_KEY = ["url_hash", "html_hash"]


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
    return F.lower(F.regexp_extract(null_to_empty("url"), host_pattern, 1)).alias(
        "host"
    )


def _page_key_columns() -> list[Column]:
    return [
        F.xxhash64(null_to_empty(name)).alias(f"{name}_hash")
        for name in ("url", "html")
    ]


def _compute_page_votes(page: Page) -> list[tuple]:
    """Return positive votes for the top container's paths and negative votes for the others'.

    A generalised path matching both the top container and a differently numbered one gets both.
    """
    best = page.ranked_containers()[0]
    container_hashes = page.path_hashes()
    best_hashes = container_hashes.get(best, ())
    negative_votes = Counter()
    for container, path_hashes in container_hashes.items():
        if path_hashes != best_hashes:
            for path_hash in set(path_hashes):
                negative_votes[path_hash] += container.text_hash
    return [
        (path_hash, best.text_hash % 2**63, path, page.at_path(path) == [best])
        for path_hash, path in dict(zip(best_hashes, get_element_paths(best))).items()
    ] + [
        (path_hash, text_hash % 2**63, None, False)
        for path_hash, text_hash in negative_votes.items()
    ]


def _compute_batch_votes(markups: pa.Array) -> pa.Array:
    tag_cache = {}
    return pa.array(
        [
            _compute_page_votes(Page(markup, tag_cache))
            for markup in markups.to_pylist()
        ],
        _VOTE_LIST_TYPE,
    )


def _extract_texts(markups: pa.Array, paths: pa.Array) -> pa.Array:
    texts, tag_cache = [], {}
    for markup, path in zip(markups.to_pylist(), paths.to_pylist()):
        page = Page(markup, tag_cache)
        texts.append(
            page.text_in(page.at_path(path) if path else page.ranked_containers()[:1])
        )
    return pa.array(texts, pa.string())


def _explode_votes(pages: DataFrame) -> DataFrame:
    """Return one row per vote, with the source page's ``host`` and key."""
    votes_udf = F.arrow_udf(
        lambda markups: map_slices(_compute_batch_votes, markups),
        from_arrow_type(_VOTE_LIST_TYPE),
    )
    return (
        pages.where(_extract_host() != "")
        .select(
            _extract_host(),
            *_page_key_columns(),
            votes_udf(null_to_empty("html")).alias("ballot"),
        )
        .select("host", *_PAGE_KEY, F.inline_outer("ballot"))
        .where(F.col("path_hash").isNotNull())
    )


def _select_top_paths(votes: DataFrame) -> DataFrame:
    path = F.max("path").alias("path")
    num_positive = F.count("path")
    return (
        votes.groupBy("host", "path_hash", "content")
        .agg(path)
        .groupBy("host", "path_hash")
        .agg(
            path,
            num_positive.alias("votes"),
            (num_positive / (F.count("*") + 1)).alias("share"),
        )
        .where((F.col("votes") >= _MIN_VOTES) & (F.col("share") >= _MIN_SUPPORT))
        .select("host", "path", "share", "path_hash")
    )


def _find_path_overrides(votes: DataFrame, content_paths: DataFrame) -> DataFrame:
    """Return the best learned ``path`` per page key, unless it selects only the top container."""
    page_paths = votes.select(*_PAGE_KEY, "host", "path_hash", "is_own")
    return (
        skew_join(page_paths, content_paths, ["host", "path_hash"])
        .groupBy(*_PAGE_KEY)
        .agg(F.min(F.struct(-F.col("share"), "path", "is_own")).alias("choice"))
        .where(~F.col("choice.is_own"))
        .select(*_PAGE_KEY, "choice.path")
    )


def _join_path_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Left join the override ``path`` onto each page, avoiding a shuffle of unaffected pages."""
    if can_broadcast(overrides):
        return rows.join(overrides, _PAGE_KEY, "left")
    unmatched, candidates = BloomFilter(overrides, _PAGE_KEY).split(rows)
    joined = skew_join(candidates, overrides, _PAGE_KEY, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def learn_content_paths(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` and learned ``path``, with its ``share`` and ``path_hash``.

    The share measures how often a path ranks first on the pages that contain it, so one template's
    article path is not outranked by a path that holds the article only in another template. Votes
    are deduplicated by the text at each path, so neither site-wide notices nor repeatedly crawled
    pages inflate the counts.
    """
    return _select_top_paths(_explode_votes(pages))


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Add the extracted article as a ``text`` column to pages with ``url`` and ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by blank lines. ``content_paths`` may be the saved output of
    `learn_content_paths` from an earlier crawl.

    Each page is extracted using the highest-share path it contains among those learned for its
    host. Ties go to the first path in code point order.

    A page with no host or no matching path falls back to its own top-scoring container. Null or
    empty html, or a page without an article, yields empty text. There is no limit on page length or
    depth, and duplicate rows get identical results. An existing ``text`` column is overwritten;
    other columns pass through. Empty input returns an empty DataFrame.
    """
    votes = materialize(_explode_votes(pages))
    content_paths = (
        materialize(_select_top_paths(votes))
        if content_paths is None
        else content_paths
    )
    overrides = materialize(_find_path_overrides(votes, content_paths))
    release(votes)
    extract_udf = F.arrow_udf(
        lambda *arrays: map_slices(_extract_texts, *arrays), "string"
    )
    rows = _join_path_overrides(packed(pages, *_page_key_columns()), overrides)
    return unpack_rows(
        rows.withColumn("text", extract_udf(null_to_empty("row.html"), "path")), "text"
    )
