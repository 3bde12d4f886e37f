"""Extract the main text of web pages by inferring each host's template.

A token's *occurrence vector* holds its count on each page of a host. Tokens that a template renders
together have equal vectors and form an *equivalence class*. A frequent class is valid on a page if
its tokens appear in order and its occurrences nest properly with those of the other classes. The
valid classes make up the template, and the text between their tokens fills its *slots*. The article
is the slot content of the innermost template element that contains most of the slot text on the
pages where it occurs, so each of a host's layouts is evaluated against its own pages.

Ads, menus and comments can vary between pages just as the article does, so slots that the markup
identifies as boilerplate are excluded as well.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from tarn.llm.markup import CONTAINERS, Element, Page
from tarn.llm.tasks import Batches, map_batches, broadcast_resource, materialize
from tarn.operators.joins import broadcast_if_small, lookup_join

# Minimum support, in distinct pages, for a class to be frequent, regardless of the host's size.
MIN_PAGES = 2

# Minimum support, in distinct pages, for text to be treated as part of the template.
MIN_TEXT_PAGES = 5

MAX_BROADCAST_BYTES = 32 << 20


def host_of(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def _html() -> Column:
    return coalesce(F.col("html").cast("string"), lit("")).alias("html")


def _with_host_and_digest(pages: DataFrame) -> DataFrame:
    """Add `host` and `page`, a content hash shared by duplicate pages on the same host."""
    with_host = pages.select(
        "page_id", "url", _html(), host_of(F.col("url")).alias("host")
    )
    return with_host.withColumn("page", xxhash64("host", "html"))


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return (host, page, html) per distinct page with a host. Only duplicates need a shuffle."""
    hashed = (
        _with_host_and_digest(pages)
        .dropna(subset="host")
        .select("host", "page", "html")
    )
    duplicate_keys = broadcast_if_small(
        materialize(hashed.groupBy("page").count().where("count > 1"))
    )
    deduplicated = hashed.join(duplicate_keys, "page", "left_semi").dropDuplicates(
        ["page"]
    )
    return hashed.join(duplicate_keys, "page", "left_anti").unionByName(deduplicated)


def _token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per distinct (page, token), with the token's count and first position."""

    def count_tokens(batches: Batches) -> Iterator[tuple]:
        for batch in filter(len, batches):
            records = []
            for row_index, html in enumerate(batch["html"].to_pylist()):
                page, by_token = Page(html), {}
                for position, (token_id, element, text, _) in enumerate(page.tokens):
                    if token_id not in by_token:
                        sizes = element.size, element.own_size, page.root.size
                        by_token[token_id] = [
                            row_index,
                            token_id,
                            not text,
                            position,
                            *sizes,
                            0,
                        ]
                    by_token[token_id][-1] += 1
                records += by_token.values()
            indices, token_ids, is_tag, *stats = np.array(records, np.int64).T
            yield batch["host"].take(indices), batch["page"].take(
                indices
            ), token_ids, is_tag > 0, *stats

    schema = """host string, page long, token long, is_tag boolean, position long, size long,
        own_size long, page_size long, n long"""
    return map_batches(_deduplicate_pages(pages), count_tokens, schema)


def infer_templates(
    pages: DataFrame, *, min_text_pages: int = MIN_TEXT_PAGES
) -> DataFrame:
    """Return (host, token, member) for each token in a host's frequent equivalence classes.

    All pages of a host are used. Occurrence vectors are never materialized: each is represented by
    the sum of its entries' hashes, which tasks can aggregate independently. Tokens are collected
    only per class, and a class never has more tokens than a single page.
    """
    size_cols = ("size", "own_size", "page_size")
    frequent_tokens = (
        _token_occurrences(pages)
        .groupBy("host", "token", "is_tag")
        .agg(
            count("*").alias("support"),
            F.sum("n").alias("total"),
            F.sum(F.hash("page", "n")).alias("vector"),
            F.sum("position").alias("position"),
            array(*(expr(f"sum({col}) DIV count(*)") for col in size_cols)).alias(
                "means"
            ),
        )
        .where(
            F.col("support")
            >= when(F.col("is_tag"), MIN_PAGES).otherwise(min_text_pages)
        )
    )
    sorted_tokens = array_sort(collect_list(struct("position", "token", "means")))
    classes = (
        frequent_tokens.groupBy("host", "support", "total", "vector")
        .agg(sorted_tokens.alias("tokens"), F.max("is_tag").alias("tagged"))
        .where("tagged")
    )

    def build_member(entry: Column, rank: Column) -> Column:
        occurs_once = (F.col("total") == F.col("support")).cast("long")
        class_fields = array(
            F.col("tokens")[0]["token"], rank, F.size("tokens"), "support", occurs_once
        )
        member = concat(class_fields, entry["means"])
        return struct(entry["token"].alias("token"), member.alias("member"))

    return materialize(
        classes.select("host", inline(transform("tokens", build_member)))
    )


class _ClassMember(NamedTuple):
    """A token's equivalence class, identified by the class's first token, and its rank within it.

    Element and page sizes are averaged over the `support` pages that contain the token.
    """

    group: int
    rank: int
    group_size: int
    support: int
    once: int
    mean_size: int
    mean_own_size: int
    mean_page_size: int


def _class_priority(member: _ClassMember) -> tuple[int, int, int]:
    return member.support, member.once, member.group


def _find_invalid_class(members: list[_ClassMember]) -> int | None:
    """Return an out-of-order class, the lower-priority of two misnested classes, or None."""
    expected_rank, stack = defaultdict(int), []
    for member in members:
        class_id, rank, class_size = member[:3]
        if rank != expected_rank[class_id]:
            return class_id
        expected_rank[class_id] = (rank + 1) % class_size
        if rank == 0:
            stack.append(member)
        elif stack[-1].group != class_id:
            return min(member, stack[-1], key=_class_priority).group
        if rank == class_size - 1:
            stack.pop()
    return stack[-1].group if stack else None


def _layout_classes(page: Page, template: dict[int, _ClassMember]) -> set[int]:
    """Return the classes with non-nested containers, which indicate a layout, not a single block."""
    first_containers, layouts = {}, set()
    for element in page.elements:
        if (
            element.name in CONTAINERS
            and (member := template.get(element.start))
            and member.once
        ):
            if not first_containers.setdefault(member.group, element).holds(element):
                layouts.add(member.group)
    return layouts


def _fit_template(
    page: Page, members: dict[int, _ClassMember]
) -> dict[int, _ClassMember]:
    """Return the members of the classes that are valid on this page, keyed by token position.

    Layout classes only need to be in order, since their tags interleave with tags shared with
    other layouts.
    """
    matched = {
        pos: members[token.id]
        for pos, token in enumerate(page.tokens)
        if token.id in members
    }
    interleaved = {}
    while (invalid_class := _find_invalid_class(list(matched.values()))) is not None:
        removed = {
            pos: matched.pop(pos)
            for pos in list(matched)
            if matched[pos].group == invalid_class
        }
        if _find_invalid_class(list(removed.values())) is None and _layout_classes(
            page, removed
        ):
            interleaved |= removed
    return matched | interleaved


def _template_text_positions(
    page: Page, template: dict[int, _ClassMember], layouts: set[int]
) -> set[int]:
    """Return positions of static text, which always occurs with a layout or enclosing container."""

    def is_class_container(element: Element, class_id: int) -> bool:
        is_container = element.name in CONTAINERS or element is page.root
        return (
            is_container
            and element.start in template
            and template[element.start].group == class_id
        )

    by_class = defaultdict(list)
    for pos, member in template.items():
        token, class_id = page.tokens[pos], member.group
        if token.text and not token.element.is_furniture:
            if class_id in layouts or any(
                is_class_container(e, class_id) for e in token.element.lineage()
            ):
                by_class[class_id].append(pos)

    static_positions, static_size = set(), 0
    for positions in sorted(
        by_class.values(), key=lambda p: _class_priority(template[p[0]]), reverse=True
    ):
        size = static_size + sum(page.tokens[pos].size for pos in positions)
        # If most text is static, the pages are duplicates of one article, not template instances.
        if 2 * size <= template[positions[0]].mean_page_size:
            static_positions.update(positions)
            static_size = size
    return static_positions


def _find_main_slot(
    page: Page,
    template: dict[int, _ClassMember],
    layouts: set[int],
    static_positions: set[int],
) -> Element:
    """Return the innermost template element that contains most of the slot text on its pages."""
    static_cumsum = [
        0,
        *accumulate(
            token.size * (pos in static_positions)
            for pos, token in enumerate(page.tokens)
        ),
    ]

    def has_most_slot_text(element: Element) -> bool:
        member = template.get(element.start)
        if not (member and member.once):
            return False
        slot_size = member.mean_size - (
            static_cumsum[element.stop] - static_cumsum[element.start]
        )
        return 2 * slot_size > member.mean_page_size - static_cumsum[-1] > 0

    def get_support(element: Element) -> int:
        return template[element.start].support

    def is_body_text(element: Element) -> bool:
        member = template.get(element.start)
        return (
            bool(member and element.own_size)
            and 2 * member.mean_own_size > member.mean_size
        )

    main = page.root
    candidates = [
        e
        for e in page.elements
        if e.name in CONTAINERS and e.size and has_most_slot_text(e)
    ]
    # A long block found on only some pages, inside or next to the article, must not replace it.
    for element in sorted(candidates, key=get_support, reverse=True):
        is_layout = template[element.start].group in layouts
        if main.holds(element):
            is_optional_block = is_body_text(main) and get_support(
                element
            ) < get_support(main)
            if not is_optional_block or (is_layout and main is page.root):
                main = element
        elif (
            is_layout
            and get_support(element) < get_support(main)
            and element.size > main.size
        ):
            main = element
    return main


def _adjust_to_landmarks(
    page: Page, main: Element, headline: Element | None
) -> Element:
    """Widen or narrow the main slot to the <article> or <main> that marks the content, if any."""
    if main.in_article:
        return next(element for element in main.lineage() if element.name == "article")
    for name in ("article", "main"):
        for element in page.elements:
            if element.name == name and element.size:
                has_most_text = main.holds(element) and 2 * element.size > main.size
                if has_most_text or (
                    headline and element.holds(headline) and not element.holds(main)
                ):
                    return element
    return main


def _extract_page_text(page: Page, members: dict[int, _ClassMember]) -> str:
    template = _fit_template(page, members)
    layouts = _layout_classes(page, template)
    static_positions = _template_text_positions(page, template, layouts)
    slot_tokens = [
        token
        for pos, token in enumerate(page.tokens)
        if token.text and pos not in static_positions and not token.element.is_furniture
    ]
    headline = next(
        (t.element for t in slot_tokens if t.element.name == "h1" and t.size), None
    )
    main = _adjust_to_landmarks(
        page, _find_main_slot(page, template, layouts, static_positions), headline
    )
    return "\n".join(
        text
        for _, element, text, size in slot_tokens
        if main.holds(element) or (element is headline and not main.in_article)
        # Outside an <article>, treat link-only blocks as navigation.
        if size or element.in_article
    )


def _extract_by_broadcast(
    pages: DataFrame, templates: DataFrame, schema: str
) -> DataFrame:
    """Extract text by looking up each page's tokens in a sorted broadcast copy of all templates."""
    key = xxhash64("host").bitwiseXOR(F.col("token")).alias("key")
    table = templates.select(key, "member").toArrow().sort_by("key")
    member_values = table["member"].combine_chunks().flatten().to_numpy()
    arrays = table["key"].to_numpy(), member_values.reshape(
        -1, len(_ClassMember._fields)
    )
    get_lookup = broadcast_resource(pages.sparkSession, arrays, tuple)

    def lookup_members(page: Page, host_hash: int) -> dict[int, _ClassMember]:
        keys, members = get_lookup()
        token_ids = np.array(list({token.id for token in page.tokens}), np.int64)
        indices = keys.searchsorted(token_ids ^ host_hash)
        matched = indices < keys.searchsorted(token_ids ^ host_hash, "right")
        return dict(
            zip(
                token_ids[matched].tolist(),
                map(_ClassMember._make, members[indices[matched]].tolist()),
            )
        )

    def extract_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            parsed = zip(
                map(Page, batch["html"].to_pylist()), batch["host"].to_pylist()
            )
            texts = [
                _extract_page_text(page, lookup_members(page, host_hash))
                for page, host_hash in parsed
            ]
            yield batch["page_id"], batch["url"], texts

    keyed_pages = _with_host_and_digest(pages).select(
        "page_id", "url", "html", xxhash64("host").alias("host")
    )
    return map_batches(keyed_pages, extract_batches, schema)


def _extract_by_join(pages: DataFrame, templates: DataFrame, schema: str) -> DataFrame:
    """Extract text by joining each page to only the template tokens it contains."""
    matched = lookup_join(_token_occurrences(pages), templates, ["host", "token"])
    by_page = matched.groupBy("page").agg(
        collect_list(struct("token", "member")).alias("found")
    )

    def extract_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            texts = []
            for html, tokens in zip(batch["html"].to_pylist(), batch["found"]):
                members = {
                    entry["token"]: _ClassMember(*entry["member"])
                    for entry in tokens.as_py() or []
                }
                texts.append(_extract_page_text(Page(html), members))
            yield batch["page_id"], batch["url"], texts

    return map_batches(
        lookup_join(
            _with_host_and_digest(pages), materialize(by_page), ["page"], "left"
        ),
        extract_batches,
        schema,
    )


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row and return (page_id, url, text).

    The text has one line per block. Character references are decoded, and whitespace and <br>
    within a block collapse to one space. Null or empty html yields an empty string. A page with no
    template (a null URL, or the only page of its host) falls back to its <article> or <main>, or
    else to all non-boilerplate text. Duplicate pages count once and get the same text. Other
    columns are ignored.

    Pages are not shuffled as long as the materialized `templates` are small enough to broadcast.
    """
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    if templates.count() * 8 * (1 + len(_ClassMember._fields)) <= MAX_BROADCAST_BYTES:
        return _extract_by_broadcast(pages, templates, schema)
    return _extract_by_join(pages, templates, schema)
