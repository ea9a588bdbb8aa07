"""Main-text extraction by inferring each host's page template (based on Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page. Tokens with the same occurrence vector over
a host's pages form an *equivalence class*. A class is *valid* if its tokens are consistently ordered and properly
nested within the other classes. The valid classes form the template, and the text between their tokens fills its
*slots*.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.execution import (
    skew_join,
    map_batches,
    map_slices,
    repartition_if_small,
    stored,
)
from tillhouse.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    parse_html,
)
from tillhouse.operators.joins import lookup_join

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Below 1 so that a few pages with malformed markup do not invalidate a class.
MIN_AGREEMENT = 0.9
# A host may have several layouts, so any slot with at least this fraction of the top prose score is an article slot.
COMPETING_SLOT_SHARE = 0.25
# The equivalent threshold within a fixed set of containers of the same kind, such as a page's columns.
COMPETING_COLUMN_SHARE = 0.5
MENU_LINK_SHARE = 2 / 3

Template = Mapping[int, float]
"""Maps each token in a host's valid classes to its prose score, or to 0 if it does not open an article slot."""

_TOKEN_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in ("token", "slot", "prose", "kind")),
        ("new", pa.bool_()),
    ]
)
_ORDER_TYPE = pa.struct(
    [
        ("host", pa.string()),
        ("class", pa.int64()),
        ("order", pa.int64()),
        ("pages", pa.int64()),
    ]
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each page's article text from its host's highest-scoring slot, excluding template boilerplate.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default. A page with no host
    template, or that does not match it, falls back to its container with the most prose. Scripts, styles, link
    lists, containers with a boilerplate caption, and elements marked up as navigation, ads, forms or comments are
    always excluded. Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order.

    Returns ``page_id``, ``url``, ``text`` and ``by_template`` for every input row, including duplicates and null ids.
    Other input columns are ignored. Null or empty ``html`` yields an empty string, long pages are not truncated, and
    a null ``url`` has no host. Ties go to the first slot. Empty input yields an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates
    host_pages = repartition_if_small(
        pages.select(
            F.col("page_id").cast("long"), "url", _host(), text_or_empty("html")
        )
    )
    joined = lookup_join(host_pages, templates, ["host"])
    return map_slices(
        joined,
        "html",
        _extract,
        "page_id long, url string, text string, by_template boolean",
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Infer one ``template`` per ``host`` from tokens found on at least ``min_pages`` and ``min_share`` of its pages.

    Each occurrence vector is represented by its dot product with a pseudo-random vector. Spark partially aggregates
    this sum before the shuffle, so no single task has to collect all pages of a host. A template has at most
    ``1 / min_share`` times as many tokens as an average page.
    """
    host_pages = pages.select(
        _host(), F.hash("page_id", "url", "html").alias("draw"), text_or_empty("html")
    )
    schema = "host string, draw int, tokens array<struct<token long, slot long, prose long, kind long, new boolean>>"
    tokenized = stored(
        map_slices(
            repartition_if_small(host_pages.filter(F.col("host").isNotNull())),
            "html",
            _tokenize,
            schema,
        )
    )
    host_counts = stored(tokenized.groupBy("host").count())
    token_stats = stored(
        tokenized.select("host", "draw", F.inline("tokens"))
        .groupBy("host", "token", "slot", "kind")
        .agg(
            F.count_if("new").alias("pages"),
            F.count("*").alias("uses"),
            F.sum("prose").alias("prose"),
            F.sum("draw").alias("vector"),
        )
    )
    frequent_tokens = skew_join(
        token_stats.filter(F.col("pages") >= min_pages), host_counts, ["host"]
    )
    # Exclude text-only classes: co-occurring text, such as a copied article's paragraphs, is not part of a template.
    has_markup = F.bool_or(F.col("slot").isNull()).over(
        Window.partitionBy("host", "class")
    )
    classes = stored(
        frequent_tokens.filter(F.col("pages") >= min_share * F.col("count"))
        .withColumn("class", F.xxhash64("vector", "pages", "uses"))
        .withColumn("has_markup", has_markup)
        .filter("has_markup")
    )
    template_tokens = stored(
        classes.join(_valid_classes(tokenized, classes), ["host", "class"], "left_semi")
    )
    template = F.map_from_entries(F.collect_list(F.struct("token", "score"))).alias(
        "template"
    )
    return stored(
        _score_slots(template_tokens, token_stats).groupBy("host").agg(template)
    )


def class_orders(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> dict[int, int | None]:
    """Map each class on a page to a hash of its token order, or to None if it is invalid on that page.

    A valid class repeats its tokens in the same order and is properly nested: a repetition that starts between two
    tokens of another class must also end between them.
    """
    known_tokens = [token for token in tokens if token in class_by_token]
    tokens_by_class = defaultdict(list)
    for token in known_tokens:
        tokens_by_class[class_by_token[token]].append(token)
    orders = {
        class_id: tuple(dict.fromkeys(seq)) for class_id, seq in tokens_by_class.items()
    }
    invalid = {
        class_id
        for class_id, seq in tokens_by_class.items()
        if tuple(seq) != orders[class_id] * (len(seq) // len(orders[class_id]))
    }
    open_classes = []
    positions = dict.fromkeys(tokens_by_class, 0)
    for class_id in map(class_by_token.get, known_tokens):
        if class_id in invalid:
            continue
        if not positions[class_id]:
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            invalid.add(open_classes.pop())
        positions[class_id] = (positions[class_id] + 1) % len(orders[class_id])
        if not positions[class_id]:
            open_classes.pop()
    return {
        class_id: None if class_id in invalid else hash(order)
        for class_id, order in orders.items()
    }


def main_text(page: Page, template: Template) -> str:
    """Return the text of the top-scoring slot, expanded to its enclosing article element, with its headline."""
    containers = [element for element in page.elements if element.tag in CONTAINER_TAGS]
    best = max(containers, key=lambda element: template.get(element.role, 0))
    slots = [
        element
        for element in containers
        if element.kind == best.kind and template.get(element.role, 1)
    ]
    regions = [element.article or element for element in slots or [best]]
    start, end = regions[0].first, regions[-1].end
    captioned = _captioned_block_indices(page, template, slots or [best])
    blocks = [
        block
        for i, block in enumerate(page.blocks[start:end], start)
        if i not in captioned or _is_headline(block)
    ]
    if blocks and regions[0].tag != "article" and not any(map(_is_headline, blocks)):
        blocks = list(filter(_is_headline, page.blocks[:start]))[-1:] + blocks

    excess_link_chars: dict[int, float] = defaultdict(float)
    for block in blocks:
        if block.element.tag != "p" and block.element.tag not in HEADING_TAGS:
            excess_link_chars[
                block.element.kind
            ] += block.link_chars - MENU_LINK_SHARE * len(block.text)
    content = (
        block
        for block in blocks
        if block.token not in template and excess_link_chars[block.element.kind] <= 0
    )
    return " ".join(block.text for block in content)


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1"


def _captioned_block_indices(
    page: Page, template: Template, slots: Sequence[Element]
) -> set[int]:
    """Return the indices of blocks in containers that start with template text and contain no article slot."""
    slot_starts = [slot.first for slot in slots]
    captioned = set()
    for element in page.elements:
        if (
            element.tag in CONTAINER_TAGS
            and element.first < element.end
            and element.first not in captioned
        ):
            next_slot = slots[
                min(bisect_left(slot_starts, element.first), len(slots) - 1)
            ]
            contains_slot = (
                element.first <= next_slot.first and next_slot.end <= element.end
            )
            if page.blocks[element.first].token in template and not contains_slot:
                captioned.update(range(element.first, element.end))
    return captioned


def _host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit("")).alias(
        "host"
    )


def _valid_classes(tokenized: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the (``host``, ``class``) pairs that are valid, with the same token order, on nearly all their pages."""
    class_by_token = F.map_from_entries(
        F.collect_list(F.struct("token", "class"))
    ).alias("class_of")
    classes_by_host = stored(classes.groupBy("host", "count").agg(class_by_token))
    sequences = skew_join(
        tokenized.select("host", "draw", "tokens.token"), classes_by_host, ["host"]
    )
    schema = "host string, class long, order long, pages long"
    order_counts = map_batches(
        sequences, lambda batches: map(_count_orders, batches), schema
    )
    top_order_count = F.max(F.when(F.col("order").isNotNull(), F.col("pages")))
    return (
        order_counts.groupBy("host", "class", "order")
        .agg(F.sum("pages").alias("pages"))
        .groupBy("host", "class")
        .agg((top_order_count >= MIN_AGREEMENT * F.sum("pages")).alias("is_valid"))
        .filter("is_valid")
    )


def _score_slots(template_tokens: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Assign each template token the ``score`` of the slot it opens.

    The score is the amount of variable prose per page in slots of the same kind, penalized if they repeat within a
    page, as comments do. A slot whose prose is mostly constant across pages is not an article slot. Slots of one kind
    that span several classes are treated as a list and scored together. If they share a single class, they are
    treated as layout columns, and those with little prose are excluded.
    """

    def sum_prose_by_slot(df: DataFrame, alias: str) -> DataFrame:
        text_tokens = df.filter(F.col("slot").isNotNull())
        return text_tokens.groupBy("host", F.col("slot").alias("token")).agg(
            F.sum("prose").alias(alias)
        )

    kind_window = Window.partitionBy("host", "kind")
    variable_prose = F.col("all_prose") - F.coalesce("fixed_prose", F.lit(0))
    avg_prose = F.when(
        2 * variable_prose > F.col("all_prose"), variable_prose / F.col("uses")
    )
    is_list = F.min("class").over(kind_window) != F.max("class").over(kind_window)
    is_eligible = avg_prose >= F.when(is_list, 0).otherwise(
        COMPETING_COLUMN_SHARE * F.max(avg_prose).over(kind_window)
    )
    prose, uses = (
        F.sum(F.when(F.col("counts"), metric)).over(kind_window)
        for metric in (variable_prose, F.col("uses"))
    )
    score = F.when(
        F.col("counts"), prose / F.sqrt(F.max("pages").over(kind_window)) / F.sqrt(uses)
    )
    is_article_slot = F.col("score") >= COMPETING_SLOT_SHARE * F.max("score").over(
        Window.partitionBy("host")
    )
    return (
        template_tokens.join(
            sum_prose_by_slot(token_stats, "all_prose"), ["host", "token"], "left"
        )
        .join(
            sum_prose_by_slot(template_tokens, "fixed_prose"), ["host", "token"], "left"
        )
        .repartition("host")
        .withColumn("counts", is_eligible)
        .withColumn("score", score)
        .select(
            "host",
            "token",
            F.when(is_article_slot, F.col("score")).otherwise(0.0).alias("score"),
        )
    )


def _single_page_template(page: Page) -> Template:
    kind_by_role = {element.role: element.kind for element in page.elements}
    prose_by_kind: Counter[int] = Counter()
    for token in page.tokens:
        if token.slot is not None:
            prose_by_kind[kind_by_role[token.slot]] += token.prose
    kind_counts = Counter(element.kind for element in page.elements)
    return {
        role: prose_by_kind[kind] / kind_counts[kind] ** 0.5
        for role, kind in kind_by_role.items()
    }


def _tokenize(pages: pa.RecordBatch) -> pa.RecordBatch:
    def tokenize_page(html: str) -> Iterator[tuple]:
        seen = set()
        for token in parse_html(html).tokens:
            yield *token, token.token not in seen
            seen.add(token.token)

    tokens = pa.array(
        [list(tokenize_page(html)) for html in pages["html"].to_pylist()],
        pa.list_(_TOKEN_TYPE),
    )
    return pages.select(["host", "draw"]).append_column("tokens", tokens)


def _count_orders(pages: pa.RecordBatch) -> pa.RecordBatch:
    counts = Counter(
        (host, class_id, order)
        for (host, class_by_token), tokens in zip(
            _maps_by_host(pages, "class_of"), pages["token"]
        )
        for class_id, order in class_orders(
            tokens.values.to_numpy().tolist(), class_by_token
        ).items()
    )
    return pa.RecordBatch.from_struct_array(
        pa.array([(*key, count) for key, count in counts.items()], _ORDER_TYPE)
    )


def _extract(pages: pa.RecordBatch) -> pa.RecordBatch:
    texts, by_template = [], []
    for (_, template), html in zip(
        _maps_by_host(pages, "template"), pages["html"].to_pylist()
    ):
        page = parse_html(html)
        by_template.append(any(template.get(element.role) for element in page.elements))
        texts.append(
            main_text(
                page, template if by_template[-1] else _single_page_template(page)
            )
        )
    extracted = {
        "text": pa.array(texts, pa.string()),
        "by_template": pa.array(by_template, pa.bool_()),
    }
    return pa.record_batch(
        {"page_id": pages["page_id"], "url": pages["url"], **extracted}
    )


def _maps_by_host(pages: pa.RecordBatch, column: str) -> Iterator[tuple[str, dict]]:
    """Yield each page's host and its map ``column`` as a dict, converting each host's map once per batch."""
    cache: dict[str, dict] = {}
    for row_index, host in enumerate(pages["host"].to_pylist()):
        if host not in cache:
            cache[host] = dict(pages[column][row_index].as_py() or ())
        yield host, cache[host]
