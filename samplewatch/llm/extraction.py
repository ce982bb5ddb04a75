"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, SIGMOD 2003).

1. A token's occurrence vector holds its count on each page of its host. Tokens that a template
   generates together have equal vectors. Frequent tokens are grouped into equivalence classes.
2. The classes are validated on all pages for consistent order and nesting. Valid classes nest to form
   the host's template. An invalid class is split into its elements, which are valid by construction.
3. Content not generated by the template fills its slots. The article consists of one container's slots.

Menus and ads vary between pages, so they fill slots too. They are always excluded from the article
if the markup identifies them as boilerplate or they contain only links.

Vectors are compared by an order-independent hash aggregate, so no task has to hold all of a host's pages.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from samplewatch.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    to_ragged_bytes,
    chunk_rows_by_size,
)
from samplewatch.llm.columns import map_texts
from samplewatch.llm.html_tokens import TEXT, Page, tokenize
from samplewatch.llm.page_template import Template, enclosing_elements
from samplewatch.llm.urls import extract_host
from samplewatch.operators.skew import join_lookup
from samplewatch.sources.scratch import materialize, temporary_tables

# Minimum support for a frequent class, as a count and as a fraction of a host's distinct pages.
# The fraction also limits a template's size to 1 / MIN_SHARE times the average page's token count.
MIN_PAGES = 4
MIN_SHARE = 0.3
# Fraction of its pages on which a class may be out of order or badly nested, to tolerate malformed HTML.
SUPPORT_TOLERANCE = 0.1

_PAGES_PER_BATCH = 256

_COUNTS_TYPE = pa.list_(pa.int32())
_SKELETON_TYPE = pa.struct(
    {
        "keys": pa.list_(pa.int64()),
        "kinds": pa.list_(pa.int8()),
        "prose": _COUNTS_TYPE,
        "times": _COUNTS_TYPE,
    }
)
_OCCURRENCE_FIELDS = {
    "key": "int64",
    "class": "int32",
    "element": "int64",
    "position": "int32",
    "slot": "int64",
    "prose": "double",
    "times": "int32",
    "invalid": "bool",
}
_OCCURRENCES_TYPE = pa.list_(pa.struct(_OCCURRENCE_FIELDS))
_BLOCKS_TYPE = pa.list_(
    pa.struct({"slot": "int64", "text": "string", "in_article": "bool"})
)


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer templates from pages (``url``, ``html``) and return a materialized table of ``host`` and ``classes``.

    Each class has its ``tokens``, the parent class's ``slot`` that contains it (null at the top level),
    a ``repeats`` flag, and the mean ``prose`` in each token's element. Pages that differ only in
    boilerplate are deduplicated, so a copied article isn't mistaken for template text. Hosts with too
    few pages are omitted, and pages whose URL has no host are ignored.
    """
    with temporary_tables(pages.sparkSession) as materialize_result:
        skeletons = materialize(_distinct_skeletons(pages))
        candidates = materialize(_equivalence_classes(skeletons, min_pages, min_share))
        return materialize_result(
            _validate_classes(join_lookup(skeletons, candidates, ["host"]))
        )


def extract(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, the ``blocks`` that fill its slots, and the article ``text``.

    Each block has a ``slot``, its ``text`` and an ``in_article`` flag. Character references are
    decoded, and whitespace within a block is collapsed. The article text joins the article's blocks in
    page order with blank lines, and is empty if there are none or the HTML is null.

    If the host has no template or the URL is null, extraction falls back to the page's own structure.
    Ties between containers go to the first. There is one output row per input row, even for null or
    duplicate ids. Other columns are ignored.
    """
    with_host = pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        F.col("html").cast("binary"),
    )
    blocks = F.arrow_udf(_fill_slots, from_arrow_type(_BLOCKS_TYPE))(
        "host", "classes", "html"
    )
    with_blocks = join_lookup(with_host, templates, ["host"], "left").select(
        "page_id", "url", blocks.alias("blocks")
    )
    article = F.filter("blocks", lambda block: block["in_article"])
    return with_blocks.withColumn("text", F.array_join(article["text"], "\n\n"))


def _distinct_skeletons(pages: DataFrame) -> DataFrame:
    """Reduce pages to skeletons (tokens without their text) and deduplicate them within each host."""
    with_host = pages.select(extract_host(F.col("url")).alias("host"), "html").where(
        F.isnotnull("host")
    )
    parsed = with_host.select(
        "host",
        map_texts(
            _build_skeletons, F.col("html"), from_arrow_type(_SKELETON_TYPE)
        ).alias("skeleton"),
    )
    content_hash = F.xxhash64(
        F.zip_with(
            "skeleton.keys", "skeleton.prose", lambda key, prose: F.when(prose > 0, key)
        )
    )
    return parsed.groupBy("host", content_hash.alias("page")).agg(
        F.min("skeleton").alias("skeleton")
    )


def _equivalence_classes(
    skeletons: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Find each host's frequent equivalence classes. Text-only classes are recurring data and are dropped."""
    tokens = F.posexplode(F.arrays_zip("keys", "kinds", "times")).alias(
        "position", "token"
    )
    vectors = (
        skeletons.select("host", "page", "skeleton.*")
        .select("host", "page", tokens)
        .where(F.col("token.times") > 0)
        .groupBy("host", F.col("token.keys").alias("key"))
        .agg(
            F.bit_xor(F.xxhash64("page", "token.times")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("position").alias("position"),
            F.bool_or(F.col("token.kinds") != TEXT).alias("is_markup"),
        )
        .where(F.col("pages") >= min_pages)
    )
    return (
        join_lookup(vectors, materialize(skeletons.groupBy("host").count()), ["host"])
        .where(F.col("pages") >= min_share * F.col("count"))
        .groupBy("host", "vector")
        .agg(
            _in_page_order("key").alias("tokens"),
            F.bool_or("is_markup").alias("has_markup"),
        )
        .where("has_markup")
        .groupBy("host")
        .agg(F.collect_list(F.struct("tokens")).alias("classes"))
    )


def _validate_classes(pages: DataFrame) -> DataFrame:
    """Check the nesting of candidate classes on every page, split invalid ones, and compute slot statistics."""
    occurrences = F.arrow_udf(
        _find_token_occurrences, from_arrow_type(_OCCURRENCES_TYPE)
    )("host", "classes", "skeleton")
    is_valid = F.avg(F.col("invalid").cast("int")) <= SUPPORT_TOLERANCE
    tokens = (
        pages.select("host", F.inline_outer(occurrences))
        .groupBy("host", "key")
        .agg(
            F.when(is_valid, F.min("class")).otherwise(F.min("element")).alias("class"),
            F.sum("position").alias("position"),
            F.min("slot").alias("slot"),
            F.round(F.avg("prose"), 3).alias("prose"),
            F.max("times").alias("times"),
        )
    )
    class_struct = F.struct(
        _in_page_order("key").alias("tokens"),
        F.min_by("slot", "position").alias("slot"),
        (F.max("times") > 1).alias("repeats"),
        _in_page_order("prose").alias("prose"),
    )
    classes = (
        tokens.where(F.isnotnull("class"))
        .groupBy("host", "class")
        .agg(class_struct.alias("described"))
    )
    return classes.groupBy("host").agg(
        F.sort_array(F.collect_list("described")).alias("classes")
    )


def _in_page_order(col_name: str) -> Column:
    """Collect a column in page order. A class's tokens share the same pages, so summed first positions order them."""
    return F.sort_array(
        F.collect_list(F.struct("position", "key", F.col(col_name).alias("value")))
    )["value"]


def _build_skeletons(html_docs: Ragged) -> pa.Array:
    """Tokenize each page into a skeleton. ``times`` holds a token's count at its first occurrence and 0 elsewhere."""
    rows = []
    for html in html_docs:
        page = tokenize(html.tobytes().decode(errors="replace"))
        token_counts = Counter(page.keys)
        rows.append(
            (
                page.keys,
                page.kinds,
                page.prose,
                [token_counts.pop(key, 0) for key in page.keys],
            )
        )
    return pa.array(rows, _SKELETON_TYPE)


def _build_templates(hosts: pa.Array, classes: pa.Array) -> list[Template]:
    """Return the template for each row, building it only once per host."""
    hosts = hosts.to_pylist()
    by_host = {
        host: Template(classes[row].as_py())
        for host, row in dict(zip(hosts, range(len(hosts)))).items()
    }
    return [by_host[host] for host in hosts]


def _find_token_occurrences(
    hosts: pa.Array, classes: pa.Array, skeletons: pa.Array
) -> pa.Array:
    parts = []
    for start in range(0, len(hosts), _PAGES_PER_BATCH):
        batch_slice = slice(start, start + _PAGES_PER_BATCH)
        fields = (
            field.to_numpy(zero_copy_only=False)
            for field in skeletons[batch_slice].flatten()
        )
        columns = ([row.tolist() for row in field] for field in fields)
        rows = zip(_build_templates(hosts[batch_slice], classes[batch_slice]), *columns)
        occurrences = [
            _page_occurrences(template, Page(*page_fields), token_counts)
            for template, *page_fields, token_counts in rows
        ]
        parts.append(pa.array(occurrences, _OCCURRENCES_TYPE))
    return pa.concat_arrays(parts)


def _page_occurrences(
    template: Template, page: Page, token_counts: list[int]
) -> list[tuple]:
    """Return one record per candidate token on a page. ``element`` is null unless it is in the token's class."""
    (slots, invalid_classes), token_locations = template.nest(page), template.places
    prose_by_index = template.prose_held(page, template.holders(page))
    occurrences = []
    for index, (key, element) in enumerate(zip(page.keys, enclosing_elements(page))):
        if token_counts[index] and key in token_locations:
            class_id = token_locations[key][0]
            class_element = (
                element
                if element in token_locations
                and token_locations[element][0] == class_id
                else None
            )
            stats = (
                slots[index],
                prose_by_index.get(index, 0),
                token_counts[index],
                class_id in invalid_classes,
            )
            occurrences.append((key, class_id, class_element, index, *stats))
    return occurrences


def _fill_slots(hosts: pa.Array, classes: pa.Array, html_docs: pa.Array) -> pa.Array:
    html_docs, parts = to_ragged_bytes(html_docs), []
    for start, stop in chunk_rows_by_size(html_docs.offsets, CHUNK_BYTES):
        rows = zip(
            _build_templates(hosts[start:stop], classes[start:stop]),
            html_docs.between(start, stop),
        )
        blocks = [
            list(_extract_blocks(template, html.tobytes().decode(errors="replace")))
            for template, html in rows
        ]
        parts.append(pa.array(blocks, _BLOCKS_TYPE))
    return pa.concat_arrays(parts)


def _extract_blocks(
    template: Template, html: str
) -> Iterator[tuple[int | None, str, bool]]:
    page = tokenize(html)
    (slots, _), article = template.nest(page), template.article(page)
    for index, text in page.texts.items():
        if index in article or page.keys[index] not in template.places:
            yield slots[index], text, index in article
