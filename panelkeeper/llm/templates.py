"""Extract the main text of web pages by removing boilerplate shared across a site's pages."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    length,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelkeeper.llm.arrays import split_batches
from panelkeeper.llm.html_blocks import parse_page
from panelkeeper.llm.tables import (
    cast_to_long,
    lookup,
    null_to_empty,
    releases_tables,
    stored,
)

_SUBTREE_FIELDS = {
    "hash": pa.int64(),
    "first": pa.int32(),
    "last": pa.int32(),
    "declared": pa.bool_(),
    "placed": pa.int64(),
    "parity": pa.int64(),
}
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(pa.struct(_SUBTREE_FIELDS)),
        "page_parity": pa.int64(),
    }
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]+)"
)
# Pages are near-duplicates if they have blocks of at least this length and all such blocks match.
_PARAGRAPH_CHARS = 100
# Pages are also near-duplicates if they share more than this fraction of their declared article.
_DUPLICATE_OVERLAP_RATIO = 2 / 3


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's distinct pages on which a template must appear."""

    pages: int
    share: float

    def is_reached(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.pages) & (pages >= host_pages * self.share)


LOOSE_RECURRENCE = RecurrenceThreshold(pages=3, share=0.2)
STRICT_RECURRENCE = RecurrenceThreshold(pages=5, share=0.9)


@releases_tables
def extract_main_text(
    pages: DataFrame,
    recurrence: RecurrenceThreshold = LOOSE_RECURRENCE,
    recurrence_in_article: RecurrenceThreshold = STRICT_RECURRENCE,
    pages_in_same_place: int = 20,
) -> DataFrame:
    """Extract the main text of ``html``, returning ``page_id``, ``url``, ``text`` and ``template_blocks``.

    Each subtree of block elements is hashed by its tags and text and counted per host, and
    recurring subtrees are removed. A stricter threshold applies inside an element that the page
    declares as its article, because articles often quote the same passages. Outside the article, a
    subtree is also removed if it appears at the same path on ``pages_in_same_place`` of the host's
    pages, regardless of their share, because large hosts rotate their templates. Boilerplate that
    frequency cannot detect, such as a rare advert or the menu of a single-page host, is removed if
    the markup labels it as such, but a label never removes the element containing the main text.
    The remaining blocks are joined with newlines, with character references decoded and whitespace
    collapsed. ``template_blocks`` is the number of blocks removed as templates.

    Null html yields empty text, and long pages are not truncated. Pages whose url is null or has no
    host have no template. Duplicate pages do not turn their article into a template: pages that
    differ only in short lines are counted once, and a declared article that mostly recurs is kept
    intact. Each duplicate still gets its own output row, null ids are passed through, empty input
    yields no rows, and other columns are ignored.
    """
    input_df = pages.select(
        cast_to_long("page_id"), col("url").cast("string"), null_to_empty("html")
    )
    hostname = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    # Treat each page without a host as its own site, which also avoids skew on an empty host key.
    host_key = when(hostname != "", xxhash64(hostname)).otherwise(
        xxhash64("page_id", "content")
    )
    parsed_df = input_df.mapInArrow(
        _parse_pages, from_arrow_schema(_PARSED_PAGE_SCHEMA)
    )
    paragraphs = F.filter("blocks", lambda block: length(block) >= _PARAGRAPH_CHARS)
    content_hash = xxhash64(
        when(size(paragraphs) > 0, paragraphs).otherwise(col("blocks"))
    )
    parsed_df = parsed_df.withColumn("content", content_hash).withColumn(
        "host", host_key
    )
    # Materialise the layout hash, or codegen rehashes the whole page for each exploded subtree.
    parsed_df = stored(
        parsed_df.withColumn("layout", xxhash64("host", "content", "subtrees"))
    )
    distinct_pages_df = _versions(parsed_df)
    templates_df = _find_site_templates(
        distinct_pages_df, recurrence, recurrence_in_article
    )
    spans_df = _find_positional_templates(
        parsed_df, distinct_pages_df, pages_in_same_place
    )

    def is_template(subtree: Column) -> Column:
        template_hashes = when(subtree["declared"], col("in_article")).otherwise(
            col("elsewhere")
        )
        return array_contains(template_hashes, subtree["hash"])

    def to_span(subtree: Column) -> Column:
        return struct(subtree["first"].alias("first"), subtree["last"].alias("last"))

    def count_chars(blocks_col: str) -> Column:
        return length(array_join(blocks_col, ""))

    is_near_duplicate = array_contains("recurring.declared", True) & (
        count_chars("left") < (1 - _DUPLICATE_OVERLAP_RATIO) * count_chars("blocks")
    )
    num_hashes = size("elsewhere") + size("in_article")
    deleted_spans = flatten(
        array_compact(array(transform("recurring", to_span), "spans"))
    )
    parsed_df = lookup(parsed_df, spans_df, "layout", "page_id", "left", size("spans"))
    return (
        lookup(parsed_df, templates_df, "host", "page_id", "left", num_hashes)
        .withColumn("recurring", F.filter("subtrees", is_template))
        .withColumn("deleted", deleted_spans)
        .withColumn("left", _get_uncovered_blocks(col("blocks"), col("deleted")))
        .withColumn(
            "left", when(is_near_duplicate, col("blocks")).otherwise(col("left"))
        )
        .select(
            "page_id",
            "url",
            array_join("left", "\n").alias("text"),
            (size("blocks") - size("left")).alias("template_blocks"),
        )
    )


def _versions(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate each host's pages by content, returning their subtree hashes and copy counts."""
    distinct_pages_df = parsed_df.groupBy("host", "content").agg(
        F.min(array_distinct("subtrees.hash")).alias("hashes"),
        F.min(array_compact("subtrees.placed")).alias("placed"),
        count("*").alias("copies"),
    )
    return stored(distinct_pages_df)


def _find_positional_templates(
    parsed_df: DataFrame, distinct_pages_df: DataFrame, min_pages: int
) -> DataFrame:
    """For each ``layout``, return the outermost ``spans`` of subtrees that recur at the same path.

    The number of such subtrees grows with the host, so they are joined as individual rows rather
    than as one array per host. Rotating templates make duplicate pages look distinct, so candidates
    are recounted over the pages that are still distinct once the candidates are removed.
    """
    join_key = xxhash64("host", "placed").alias("key")
    counts = distinct_pages_df.withColumn("placed", explode("placed")).groupBy(join_key)
    counts = counts.agg(count("*").alias("pages"), F.sum("copies").alias("uses"))
    candidates_df = stored(counts.where(col("pages") >= min_pages).drop("pages"))

    subtrees_df = (
        parsed_df.select("page_id", "host", "layout", "page_parity", inline("subtrees"))
        .where(~col("declared"))
        .select("page_id", "layout", "page_parity", join_key, "first", "last", "parity")
    )
    hit = struct("key", struct("first", "last", "parity").alias("span"))
    removed_spans = _get_outermost_spans(col("hits.span"))
    residual_hash = aggregate(
        removed_spans, "page_parity", lambda acc, span: acc.bitwiseXOR(span["parity"])
    )
    num_copies = ceil(col("rows") / size("hits"))
    hits_df = stored(
        lookup(subtrees_df, candidates_df, "key", "page_id")
        .groupBy("layout", "page_parity")
        .agg(collect_set(hit).alias("hits"), count("*").alias("rows"))
        .select(
            "layout", "hits", residual_hash.alias("rest"), num_copies.alias("copies")
        )
    ).select("layout", "rest", "copies", inline("hits"))

    counts = hits_df.groupBy("key")
    counts = counts.agg(
        count_distinct("rest").alias("pages"), F.sum("copies").alias("uses")
    )
    recurring_df = stored(counts.where(col("pages") >= min_pages).drop("pages"))
    spans = collect_set(struct("span.first", "span.last")).alias("spans")
    return stored(
        lookup(hits_df, recurring_df, "key", "layout")
        .groupBy("layout")
        .agg(spans, F.max("copies").alias("uses"))
        .withColumn("spans", _get_outermost_spans(col("spans")))
    )


def _get_outermost_spans(spans: Column) -> Column:
    """Return the distinct ``spans`` of one tree that are not nested in another span.

    When sorted in document order, the span at index ``n`` is outermost if ``n`` spans end before
    it starts.
    """

    def with_sort_key(span: Column) -> Column:
        return struct(span["first"], -span["last"], span.alias("span"))

    def keep_if_outermost(span: Column, previous_end: Column) -> Column:
        return when(previous_end < span["first"], span)

    sorted_spans = sort_array(transform(spans, with_sort_key))["span"]
    previous_ends = array_prepend(sort_array(spans["last"]), -1)
    return array_compact(zip_with(sorted_spans, previous_ends, keep_if_outermost))


def _get_uncovered_blocks(blocks: Column, spans: Column) -> Column:
    """Return the ``blocks`` not covered by any of the ``spans``, preserving order."""
    covered = transform(
        _get_outermost_spans(spans), lambda span: sequence(span["first"], span["last"])
    )
    uncovered = array_except(transform(blocks, lambda _, i: i), flatten(covered))
    return when(size(spans) > 0, transform(uncovered, lambda i: blocks[i])).otherwise(
        blocks
    )


def _find_site_templates(
    distinct_pages_df: DataFrame,
    threshold: RecurrenceThreshold,
    article_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return each host's recurring subtree hashes.

    Their number is bounded by the host's average hashes per page divided by the minimum share.
    """
    hosts_df = distinct_pages_df.groupBy("host").agg(
        count("*").alias("host_pages"), F.sum("copies").alias("host_rows")
    )
    has_min_pages = col("pages") >= min(threshold.pages, article_threshold.pages)
    counts = distinct_pages_df.select("host", explode("hashes").alias("hash")).groupBy(
        "host", "hash"
    )
    counts = counts.agg(count("*").alias("pages")).where(has_min_pages)
    counts = lookup(
        counts, stored(hosts_df).withColumn("uses", col("host_pages")), "host", "hash"
    )
    meets_threshold = threshold.is_reached(col("pages"), col("host_pages"))
    meets_article_threshold = article_threshold.is_reached(
        col("pages"), col("host_pages")
    )
    recurring_df = counts.where(meets_threshold | meets_article_threshold)
    templates_df = recurring_df.groupBy("host").agg(
        collect_list(when(meets_threshold, col("hash"))).alias("elsewhere"),
        collect_list(when(meets_article_threshold, col("hash"))).alias("in_article"),
        F.max("host_rows").alias("uses"),
    )
    return stored(templates_df)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2**21, "html"):
        rows = [row | parse_page(row["html"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, _PARSED_PAGE_SCHEMA)
