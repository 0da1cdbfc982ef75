"""Main text extraction for web pages, based on site template removal.

Each element's subtree is hashed, Spark counts how many pages of a host contain each hash, and
recurring subtrees are removed. This detects boilerplate regardless of its markup. Counting misses
content that changes on every page, such as comments and rotating ads, as well as the template of a
single-page host, so elements that the markup itself declares as boilerplate are also removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.article import find_declared_boilerplate, main_text
from deskwatch.llm.frames import (
    map_texts,
    materialize,
    spare_name,
    text_key,
    text_udf,
    with_struct_fields,
)
from deskwatch.llm.html_tree import Page
from deskwatch.operators.joins import null_safe_join

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_EXTRACTION_RESULT_TYPE = "struct<text: string, n_template_blocks: long>"


def _host_hash(url: str) -> Column:
    """Hash the URL's host, ignoring case and port. Return null if the URL has no host."""
    host = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    return F.when(host != "", F.shiftrightunsigned(F.xxhash64(host), 1))


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Return ``site``, ``key``, a ``content`` hash and subtree ``digests`` for each non-empty page with a host."""

    def hash_batch(htmls: pa.Array, sites: pa.Array, keys: pa.Array) -> dict:
        content_hashes, digests = [], []
        for page in map(Page, htmls.to_pylist(), sites.to_pylist()):
            boilerplate = find_declared_boilerplate(page)
            content = "\n".join(
                block.text for block in page.blocks if block.element not in boilerplate
            )
            content_hashes.append(xxhash.xxh3_64_intdigest(content) >> 1)
            digests.append(
                sorted({element.digest for element in page.elements[1:]} - {None})
            )
        return {
            "site": sites,
            "key": keys,
            "content": content_hashes,
            "digests": pa.array(digests, pa.list_(pa.int64())),
        }

    valid_pages = pages.where(F.col("site").isNotNull() & (F.col("html") != ""))
    return map_texts(
        valid_pages,
        hash_batch,
        "site long, key binary, content long, digests array<long>",
    )


def _find_templates(
    subtrees: DataFrame, min_pages: int, site_share: float
) -> DataFrame:
    """Return the ``digest`` and ``site_wide`` flag of every recurring subtree."""
    distinct_pages = subtrees.groupBy("site", "content").agg(
        F.min("digests").alias("digests")
    )
    digest_counts = (
        distinct_pages.select("site", F.explode("digests").alias("digest"))
        .groupBy("site", "digest")
        .count()
    )
    page_counts = distinct_pages.groupBy("site").agg(F.count("*").alias("pages"))
    recurring_df = null_safe_join(
        digest_counts.where(F.col("count") >= min_pages), page_counts, ["site"]
    )
    is_site_wide = F.col("count") >= site_share * F.col("pages")
    return materialize(
        recurring_df.select("digest", is_site_wide.alias("site_wide")), "templates"
    )


def _to_struct_array(results: list[tuple[str, int]]) -> pa.Array:
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
    )


def _extract_by_broadcast(
    pages: DataFrame, templates: DataFrame, html: str, site: Column
) -> DataFrame:
    template_table = templates.toArrow().sort_by("digest")
    broadcast_templates = pages.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in template_table.columns]
    )

    def extract_page(page: Page) -> tuple[str, int]:
        digests, site_wide = broadcast_templates.value
        page_digests = np.array(
            [element.digest for element in page.elements if element.digest is not None],
            np.int64,
        )
        candidate_indices = np.searchsorted(digests, page_digests)
        candidate_indices = candidate_indices[candidate_indices < len(digests)]
        return main_text(
            page,
            dict(
                zip(
                    digests[candidate_indices].tolist(),
                    site_wide[candidate_indices].tolist(),
                )
            ),
        )

    def extract_batch(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        return _to_struct_array(
            list(
                map(
                    extract_page,
                    map(Page, htmls.to_pylist(), sites.fill_null(0).to_pylist()),
                )
            )
        )

    return with_struct_fields(
        pages, text_udf(lambda: extract_batch, _EXTRACTION_RESULT_TYPE)(html, site)
    )


def _extract_by_join(
    pages: DataFrame, matches_df: DataFrame, html: str, site: Column, page_key: Column
) -> DataFrame:
    def extract_batch(htmls: pa.Array, sites: pa.Array, matches: pa.Array) -> pa.Array:
        parsed_pages = map(Page, htmls.to_pylist(), sites.fill_null(0).to_pylist())
        templates = (
            {match["digest"]: match["site_wide"] for match in page_matches or ()}
            for page_matches in matches.to_pylist()
        )
        return _to_struct_array(list(map(main_text, parsed_pages, templates)))

    key_col, matches_col = map(spare_name, ("key", "found"))
    matches_by_page = (
        matches_df.groupBy("key")
        .agg(F.collect_set(F.struct("digest", "site_wide")))
        .toDF(key_col, matches_col)
    )
    joined_df = null_safe_join(
        pages.withColumn(key_col, page_key), matches_by_page, [key_col], "left"
    )
    return with_struct_fields(
        joined_df,
        text_udf(lambda: extract_batch, _EXTRACTION_RESULT_TYPE)(
            html, site, matches_col
        ),
    ).drop(key_col, matches_col)


def extract_main_text(
    pages: DataFrame,
    *,
    html: str = "html",
    url: str = "url",
    min_pages: int = 4,
    site_share: float = 0.6,
    most_broadcast: int = 2_000_000,
) -> DataFrame:
    """Add ``text`` (newline-joined article blocks) and ``n_template_blocks`` (the number of recurring blocks removed).

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A subtree is recurring if it appears on at least ``min_pages`` pages of a host, and site-wide if
    those also make up at least ``site_share`` of the host's pages. Up to ``most_broadcast`` recurring
    subtrees (9 bytes each) are broadcast to avoid shuffling the HTML; above that, a join is used
    and gives the same result.

    Null or empty HTML produces empty text. A page whose URL is null or has no host belongs to no
    site and is cleaned based on its markup alone. Duplicate rows and mirrors of a page count once,
    so they don't cause its article to be treated as a template. The input is read twice, so it must
    be deterministic.
    """
    site = _host_hash(url)
    page_key = text_key(F.concat_ws(" ", site, html))
    subtrees = materialize(
        _hash_subtrees(pages.select(html, site, page_key).toDF("html", "site", "key")),
        "subtrees",
    )
    templates = _find_templates(subtrees, min_pages, site_share)
    if templates.count() <= most_broadcast:
        return _extract_by_broadcast(pages, templates, html, site)
    matches_df = subtrees.select("key", F.explode("digests").alias("digest")).join(
        templates, "digest"
    )
    return _extract_by_join(pages, matches_df, html, site, page_key)
