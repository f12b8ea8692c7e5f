"""Extract the main text of web pages by removing site boilerplate.

Every block element's subtree is hashed, and the hashes are counted over each host's distinct
pages. A host's template consists of subtrees found on most of its pages, plus those that rotate
through a DOM slot with little other content, such as adverts and section menus. Boilerplate too
rare to detect by frequency, such as reader comments or a small host's layout, is removed by markup.

Pages are parsed twice so that the aggregation shuffles only hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.llm.frames import broadcast_if_small
from bidhouse.llm.html_tree import PROSE_TAGS, Page
from bidhouse.llm.tasks import Batches, Outputs, map_batches, iter_text_slices
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, replace_materialized


@dataclass(frozen=True)
class TemplateThresholds:
    """Template detection thresholds. A subtree must appear on at least `min_pages` of a host's pages.

    It is fixed if its page frequency reaches `share`. It is rotating if its page frequency reaches
    `rotating_share` and at least `share` of its slot's content recurs. Paragraphs and elements of a
    marked-up article never count as rotating, since articles can legitimately share a line. The two
    ratios bound a host's template to a multiple of its average page size, regardless of page count.
    """

    min_pages: int = 5
    share: float = 0.8
    rotating_share: float = 0.005


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per `host` that has a template, with its subtree hashes in `template`."""
    pages_with_host = pages.select(
        _extract_host(), F.xxhash64("html").alias("page"), "html"
    ).dropna()
    subtrees_type = "array<struct<slot: long, subtree: long, may_rotate: boolean>>"
    hashed_pages = map_batches(
        pages_with_host,
        _hash_subtrees,
        f"host string, page long, subtrees {subtrees_type}",
    )
    distinct_pages = materialize(hashed_pages.dropDuplicates(["host", "page"]))

    occurrences = F.col("uses")
    host_pages = F.col("host_pages")
    subtree_counts = (
        distinct_pages.select("host", F.inline("subtrees"))
        .groupBy("host", "slot", "subtree", "may_rotate")
        .agg(F.count("*").alias("uses"))
    )
    slot_counts = subtree_counts.groupBy("host", "slot").agg(
        F.sum(occurrences).alias("filled"),
        F.sum(F.when(occurrences > 1, occurrences)).alias("recurring"),
    )
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates = skew_join(
        subtree_counts.filter(occurrences >= thresholds.min_pages),
        slot_counts,
        ["host", "slot"],
    )

    is_fixed = occurrences >= thresholds.share * host_pages
    is_rotating = (
        F.col("may_rotate")
        & (occurrences >= thresholds.rotating_share * host_pages)
        & (F.col("recurring") >= thresholds.share * F.greatest("filled", host_pages))
    )
    template_subtrees = skew_join(candidates, page_counts, ["host"]).filter(
        is_fixed | is_rotating
    )
    templates = template_subtrees.groupBy("host").agg(
        F.collect_set("subtree").alias("template")
    )
    return replace_materialized(distinct_pages, templates)


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    use_markup: bool = True,
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text`, `n_chars`, and the number of blocks removed
    by template matching (`n_template_blocks`) and then by markup (`n_markup_blocks`).

    The text contains all remaining blocks, one per line, with character references decoded and
    whitespace collapsed. Null HTML and pages without text yield an empty string. A page whose URL
    is null or has no host has no template. Duplicate pages count once per host, and a marked-up
    article is preserved if it would otherwise be removed entirely. Null and duplicate ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    row_bytes = 8 * F.size("template") + F.octet_length("host")
    templates = broadcast_if_small(detect_site_templates(pages, thresholds), row_bytes)
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), "url", "html", _extract_host()
    )
    schema = "page_id long, url string, text string, n_chars long"
    return map_batches(
        skew_join(pages_with_host, templates, ["host"], "left"),
        partial(_extract_text_batches, use_markup),
        f"{schema}, n_template_blocks long, n_markup_blocks long",
    )


def _extract_host() -> Column:
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    return F.nullif(host, F.lit("")).alias("host")


def _parse_pages(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Iterator[Page]]]:
    for batch in batches:
        for rows in (batch[row_slice] for row_slice in iter_text_slices(batch["html"])):
            sources = rows["html"].fill_null("").cast(pa.binary()).to_pylist()
            yield rows, (
                Page(source.decode("utf-8-sig", "replace")) for source in sources
            )


def _hash_subtrees(batches: Batches) -> Outputs:
    def get_subtree_hashes(page: Page) -> list[tuple]:
        article_nodes = page.within(page.articles())
        return list(
            {
                (
                    node.slot,
                    node.subtree,
                    node.tag not in PROSE_TAGS and node not in article_nodes,
                )
                for node in page.subtrees()
            }
        )

    for rows, parsed_pages in _parse_pages(batches):
        yield rows["host"], rows["page"], [
            get_subtree_hashes(page) for page in parsed_pages
        ]


def _extract_text_batches(use_markup: bool, batches: Batches) -> Outputs:
    def extract_text(page: Page, template: frozenset[int]) -> tuple:
        template_nodes = page.within(
            {node for node in page.subtrees() if node.subtree in template}
        )
        non_article_nodes = page.outside_article() if use_markup else set()
        blocks = page.blocks(template_nodes | non_article_nodes)
        if not blocks:
            template_nodes -= page.within(page.articles())
            blocks = page.blocks(template_nodes | non_article_nodes)
        text = "\n".join(blocks)
        return (
            text,
            len(text),
            page.count_blocks(template_nodes),
            page.count_blocks(non_article_nodes - template_nodes),
        )

    for rows, parsed_pages in _parse_pages(batches):
        hosts = rows["host"].to_pylist()
        templates = {
            host: frozenset(
                hashes.values.to_numpy().tolist() if hashes.is_valid else ()
            )
            for host, hashes in dict(zip(hosts, rows["template"])).items()
        }
        results = [
            extract_text(page, templates[host])
            for page, host in zip(parsed_pages, hosts)
        ]
        yield rows["page_id"], rows["url"], *zip(*results)
