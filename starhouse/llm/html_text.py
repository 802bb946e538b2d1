"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into hashed subtrees (see ``html_blocks``). Spark counts how many pages per host
contain each subtree, and subtrees found on a large fraction are removed from all of that host's pages.
Frequency counts miss boilerplate that varies between pages, such as ads and user comments, so that is
detected from its markup instead.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from starhouse.llm.arrays import slice_by_bytes
from starhouse.llm.html_blocks import extract_content_blocks
from starhouse.llm.tasks import Batches, map_batches, store
from starhouse.operators.joins import join_lookup

_BATCH_BYTES = 2**22
_BLOCK_TYPE = pa.struct(
    {"text": pa.string(), "subtree": pa.int64(), "in_article": pa.bool_()}
)
_PAGE_SCHEMA = "id long, url string, blocks array<struct<text: string, subtree: long, in_article: boolean>>"


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.5,
    min_share_in_article: float = 0.8,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL and ``text`` for each input row, with the site template and boilerplate removed.

    A subtree is part of the template if it appears on at least ``min_pages`` of a host's distinct pages
    and on at least ``min_share`` of them. Inside an ``article`` element, ``min_share_in_article`` applies
    instead, since articles may quote the same passage. HTML entities are decoded, whitespace within a
    block is collapsed, and blocks are joined in document order with a blank line between them.

    Null or empty HTML yields empty text. Template removal is skipped if the URL is null or has no host.
    Duplicate rows and pages are counted once for template detection, but each produces an output row.
    Null ids are passed through. Empty input returns no rows.
    """
    html = coalesce(html_column, lit("")).alias("html")
    input_df = pages.select(
        col(id_column).cast("long").alias("id"), col(url_column).alias("url"), html
    )
    parsed = store(
        map_batches(input_df, _parse_pages, _PAGE_SCHEMA).withColumn(
            "host", extract_host("url")
        )
    )

    def is_content(block: Column) -> Column:
        return ~coalesce(array_contains("template", block.subtree), lit(False))

    templates = _detect_templates(parsed, min_pages, min_share, min_share_in_article)
    text = array_join(F.filter("blocks", is_content).getField("text"), "\n\n")
    return join_lookup(parsed, templates, "host").select(
        col("id").alias(id_column), col("url").alias(url_column), text.alias("text")
    )


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase hostname, or null if it has none."""
    return nullif(
        lower(regexp_extract(url, r"^(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)),
        lit(""),
    )


def _parse_pages(batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_bytes(batch["html"], _BATCH_BYTES):
            blocks = pa.array(
                [
                    extract_content_blocks(html)
                    for html in batch["html"][rows].to_pylist()
                ],
                pa.list_(_BLOCK_TYPE),
            )
            yield batch[rows].drop_columns("html").append_column("blocks", blocks)


def _detect_templates(
    parsed: DataFrame, min_pages: int, min_share: float, min_share_in_article: float
) -> DataFrame:
    """Return the ``template`` subtrees per ``host``, at most 1 / ``min_share`` times as many as on its average page."""
    subtrees = array_distinct(arrays_zip("blocks.subtree", "blocks.in_article"))
    distinct_pages = (
        parsed.filter(col("host").isNotNull())
        .select("host", subtrees.alias("subtrees"))
        .distinct()
    )
    distinct_pages = store(distinct_pages)
    subtree_counts = (
        distinct_pages.select("host", inline("subtrees"))
        .groupBy("host", "subtree", "in_article")
        .count()
    )
    page_counts = (
        distinct_pages.groupBy("host")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    required_share = when(col("in_article"), min_share_in_article).otherwise(min_share)
    candidates = join_lookup(
        subtree_counts.filter(col("count") >= min_pages),
        page_counts,
        "host",
        keys_like=distinct_pages,
    )
    template_subtrees = candidates.filter(col("count") >= required_share * col("pages"))
    return template_subtrees.groupBy("host").agg(
        collect_list("subtree").alias("template")
    )
