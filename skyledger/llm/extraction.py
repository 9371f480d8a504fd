"""Main text extraction from web pages using per-host wrapper induction.

Pages are parsed once. Slot statistics are aggregated by host and layout, so inference processes
each distinct layout once. The wrapper identifies which slots contain template text or menus, and
where the variable text is concentrated. The selected slots are then joined back to the pages.

Hosts with many layouts use a tree reduction: layouts are merged in groups (`family`), and the
resulting wrappers are merged level by level until one remains. Slot roles are classified from
host-wide statistics and propagated back down to the layouts.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.arrays import slice_texts
from skyledger.llm.documents import fingerprint
from skyledger.llm.markup import BOILERPLATE_WORDS, HEADINGS, Page, parse_page
from skyledger.llm.urls import url_host
from skyledger.llm.wrappers import (
    TEXT,
    Filling,
    Pattern,
    parse_layout_pattern,
    merge_by_code,
)
from skyledger.operators.skew import join_lookup, materialise_and_join_lookup
from skyledger.storage import materialize

_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = frozenset("div section main form center table tbody tr td".split())
_TABLE_TAGS = frozenset("thead tr th td".split())
# A slot is a menu if links make up at least this fraction of its text.
_MENU_LINK_DENSITY = 0.8
# Template text must be identical on at least this many pages and at least half of the host's pages.
_MIN_TEMPLATE_PAGES = 4
# Weight of template text relative to variable text when scoring article candidates.
_TEMPLATE_WEIGHT = 0.1
# Content is minor if its weight is below this fraction of the content it is compared with.
_MINOR_CONTENT_RATIO = 0.25
# Slot roles. The last two are bit flags and can be combined.
_VARYING, _MENU, _TEMPLATE = 0, 1, 2

_INT64_LIST_TYPE = pa.list_(pa.int64())
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "blocks": pa.list_(pa.string()),
        "slots": _INT64_LIST_TYPE,
        "characters": _INT64_LIST_TYPE,
        "linked": _INT64_LIST_TYPE,
        "digests": _INT64_LIST_TYPE,
    }
)
_SUM_FIELDS = ("pages", "characters", "linked")
_SLOT_STATS_TYPE = pa.list_(
    pa.struct({name: pa.int64() for name in ("slot", *_SUM_FIELDS, "constant")})
)
# One row per member of a merge group. A group is identified by its first member's `layout_id`.
_MERGED_LAYOUT_SCHEMA = pa.schema(
    {
        "layout_id": pa.binary(),
        "layout": pa.string(),
        "fillings": _SLOT_STATS_TYPE,
        "family_id": pa.binary(),
        # Maps each of the member's slots to its slot in the group's wrapper.
        "places": _INT64_LIST_TYPE,
        # Set only when the group covers the entire host.
        "roles": _INT64_LIST_TYPE,
        "mostly_varies": pa.bool_(),
        # Set only on the first member.
        "wrapper": pa.struct(
            {
                "host": pa.string(),
                "families": pa.int64(),
                "pages": pa.int64(),
                "layout": pa.string(),
                "fillings": _SLOT_STATS_TYPE,
            }
        ),
    }
)
_SELECTED_SLOTS_SCHEMA = pa.schema({"layout_id": pa.binary(), "wanted": pa.binary()})


def extract_main_text(pages: DataFrame, layouts_per_wrapper: int = 200) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each page's `html`, one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed.
    One wrapper is inferred per host. `layouts_per_wrapper` is the approximate maximum number of
    layouts or partial wrappers per merge group; it distributes the work without affecting results.

    HTML that is null, empty or has no text gives an empty string. HTML length and depth are not
    limited. Pages whose URL is null or has no host are treated as a single host. Duplicate rows are
    preserved, and ids are only passed through. Ties between articles resolve to the first. Empty
    input gives an empty result, and extra columns are ignored, regardless of their names.
    """
    parsed_pages = _read(pages)
    layouts = _propagate_roles(_infer_wrapper_levels(parsed_pages, layouts_per_wrapper))
    slot_masks = materialize(
        layouts.mapInArrow(_select_slots, from_arrow_schema(_SELECTED_SLOTS_SCHEMA))
    )
    # A mask has one byte per slot, so a long one counts as several rows towards the broadcast limit.
    lookup_size = slot_masks.agg(
        zeroifnull(F.sum(1 + floor(length("wanted") / 64)))
    ).first()[0]
    selected_blocks = F.filter(
        "blocks",
        lambda _, i: substring("wanted", (get("slots", i) + 1).cast("int"), 1) == b"1",
    )
    joined = join_lookup(parsed_pages, slot_masks, lookup_size, ["layout_id"], "left")
    return joined.select(
        "page_id", "url", array_join(selected_blocks, "\n").alias("text")
    )


def infer_host_wrappers(pages: DataFrame, layouts_per_wrapper: int = 200) -> DataFrame:
    """Return each `host` with its inferred extraction `wrapper`, for inspection."""
    all_levels = reduce(
        DataFrame.union, _infer_wrapper_levels(_read(pages), layouts_per_wrapper)
    )
    host_wrappers = all_levels.where(col("wrapper.families") == 1)
    return host_wrappers.select("wrapper.host", col("wrapper.layout").alias("wrapper"))


def _read(pages: DataFrame) -> DataFrame:
    """Parse each page and materialise its layout, text blocks and per-slot statistics."""
    raw_pages = pages.select("page_id", "url", "html")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["html"]):
                rows = [
                    _summarise_page(parse_page(html))
                    for html in batch["html"][chunk].to_pylist()
                ]
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*rows), _PARSED_PAGE_SCHEMA.types)
                ]
                id_columns = batch["page_id"][chunk], batch["url"][chunk]
                yield pa.record_batch(
                    [*id_columns, *columns],
                    ["page_id", "url", *_PARSED_PAGE_SCHEMA.names],
                )

    schema = raw_pages.drop("html").schema
    for field in from_arrow_schema(_PARSED_PAGE_SCHEMA):
        schema = schema.add(field)
    parsed_pages = raw_pages.mapInArrow(parse_batches, schema).withColumn(
        "host", url_host("url")
    )
    layout_id = fingerprint(concat_ws("/", "host", "layout"))
    return materialize(
        parsed_pages.withColumn("layout_id", layout_id), compression="zstd"
    )


def _summarise_page(page: Page) -> tuple:
    n_slots = page.layout.count(TEXT)
    char_counts = [0] * n_slots
    link_char_counts = [0] * n_slots
    digests = [0] * n_slots
    for block, slot, link_chars in zip(page.blocks, page.slots, page.linked):
        char_counts[slot] += len(block)
        link_char_counts[slot] += link_chars
        digests[slot] = crc32(block.encode(), digests[slot])
    return page.layout, page.blocks, page.slots, char_counts, link_char_counts, digests


def _infer_wrapper_levels(
    parsed_pages: DataFrame, layouts_per_wrapper: int
) -> list[DataFrame]:
    """Merge each host's layouts into one wrapper. Return the merge tree's levels, bottom-up."""
    members = _aggregate_layouts(parsed_pages, layouts_per_wrapper)
    levels = []
    # Group counts are powers of two, so each group corresponds to a subtree in `merge_by_code`.
    fan_in = max(2, 1 << (layouts_per_wrapper.bit_length() - 1))
    while not (levels and members.isEmpty()):
        level = materialize(
            members.withColumn("code", xxhash64("layout_id"))
            .withColumn("family", pmod("code", "families"))
            .groupBy("host", "family")
            .applyInArrow(_merge_layout_group, from_arrow_schema(_MERGED_LAYOUT_SCHEMA))
        )
        levels.append(level)
        members = (
            level.where(col("wrapper.families") > 1)
            .select("layout_id", "wrapper.*")
            .withColumn("families", ceil(col("families") / fan_in))
        )
    return levels


def _aggregate_layouts(parsed_pages: DataFrame, layouts_per_wrapper: int) -> DataFrame:
    """Return each layout containing text, with its slot statistics and its host's group count."""
    exploded_slots = posexplode(arrays_zip("characters", "linked", "digests")).alias(
        "slot", "own"
    )
    is_constant = F.min("own.digests") == F.max("own.digests")
    stats_struct = struct("slot", "pages", "characters", "linked", "constant")
    slot_stats = (
        parsed_pages.select("layout_id", exploded_slots)
        .groupBy("layout_id", "slot")
        .agg(
            count("*").alias("pages"),
            F.sum("own.characters").alias("characters"),
            F.sum("own.linked").alias("linked"),
            when(is_constant, F.min("own.digests")).alias("constant"),
        )
        .groupBy("layout_id")
        .agg(sort_array(collect_list(stats_struct)).alias("fillings"))
    )
    layouts = materialize(parsed_pages.select("host", "layout_id", "layout").distinct())
    exponent = greatest(ceil(log2(count("*") / layouts_per_wrapper)), lit(0))
    group_counts = layouts.groupBy("host").agg(
        F.pow(2, exponent).cast("long").alias("families")
    )
    return (
        materialise_and_join_lookup(layouts, group_counts, ["host"], "inner")
        .join(slot_stats, "layout_id")
        .withColumn("pages", col("fillings")[0]["pages"])
    )


def _build_member_pattern(member: dict, index: int = 0) -> Pattern:
    return parse_layout_pattern(
        member["layout"], (Filling(index, **stats) for stats in member["fillings"])
    )


def _merge_layout_group(family: pa.Table) -> pa.Table:
    """Merge a group of layouts or partial wrappers, mapping each slot to its merged position."""
    members = sorted(family.to_pylist(), key=lambda member: member["layout_id"])
    wrapper = merge_by_code(
        [
            (member["code"], _build_member_pattern(member, i))
            for i, member in enumerate(members)
        ]
    )
    first = members[0]
    page_count = sum(member["pages"] for member in members)
    merged_stats = []
    for member in members:
        member.update(
            family_id=first["layout_id"], places=[0] * len(member["fillings"])
        )
    for slot_index, slot in enumerate(wrapper.slots()):
        slot_stats = list(slot.fillings())
        totals = {
            name: sum(getattr(stats, name) for stats in slot_stats)
            for name in _SUM_FIELDS
        }
        merged_stats.append({"slot": slot_index, **totals, "constant": slot.constant})
        for stats in slot_stats:
            members[stats.layout]["places"][stats.slot] = slot_index
    if first["families"] == 1:
        roles, mostly_varies = _classify_slots(merged_stats, page_count)
        for member in members:
            member.update(
                roles=[roles[i] for i in member["places"]], mostly_varies=mostly_varies
            )
    serialised_layout = "".join(map(str, wrapper.children))
    first["wrapper"] = first | {
        "pages": page_count,
        "layout": serialised_layout,
        "fillings": merged_stats,
    }
    return pa.Table.from_pylist(members, _MERGED_LAYOUT_SCHEMA)


def _classify_slots(slots: Sequence[dict], pages: int) -> tuple[list[int], bool]:
    """Return a host's slot roles and whether it has more variable text than template text."""
    roles, variable_chars, template_chars = [], 0, 0
    for slot in slots:
        is_menu = slot["linked"] >= _MENU_LINK_DENSITY * slot["characters"]
        is_template = slot["constant"] is not None and slot["pages"] >= max(
            _MIN_TEMPLATE_PAGES, pages / 2
        )
        roles.append(_MENU * is_menu | _TEMPLATE * is_template)
        if is_template:
            template_chars += slot["characters"]
        elif not is_menu:
            variable_chars += slot["characters"]
    return roles, variable_chars > template_chars


def _propagate_roles(levels: Sequence[DataFrame]) -> DataFrame:
    """Return each layout with its slot roles, propagated down from the host-level wrapper."""
    layout_cols = ["layout_id", "layout", "fillings"]
    role_cols = ["roles", "mostly_varies"]
    classified = levels[-1].select(*layout_cols, *role_cols)
    for level in reversed(levels[:-1]):
        parent_roles = classified.select(
            col("layout_id").alias("family_id"), *role_cols
        )
        roles = transform(
            "places", lambda parent_slot: get("roles", parent_slot.cast("int"))
        )
        classified = (
            level.where(col("roles").isNull())
            .drop(*role_cols)
            .join(parent_roles.hint("merge"), "family_id")
            .select(*layout_cols, roles.alias("roles"), "mostly_varies")
            .union(
                level.where(col("roles").isNotNull()).select(*layout_cols, *role_cols)
            )
        )
    return classified


def _select_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each layout's `wanted` mask: 1 for slots containing main text, otherwise 0."""
    for batch in batches:
        for chunk in slice_texts(batch["layout"]):
            layouts = batch[chunk].to_pylist()
            for layout in layouts:
                finder = _ArticleFinder(layout["roles"], layout["mostly_varies"])
                selected = finder.article_slots(_build_member_pattern(layout))
                layout["wanted"] = bytes(
                    b"01"[slot in selected] for slot in range(len(layout["roles"]))
                )
            yield pa.RecordBatch.from_pylist(layouts, _SELECTED_SLOTS_SCHEMA)


class _ContentSummary(NamedTuple):
    """A pattern's tags, slot roles, total and template character counts, and headline flag."""

    tags: set[str]
    roles: set[int]
    characters: int
    fixed: int
    has_headline: bool


class _ArticleFinder:
    """Locates the article in a layout using the slot roles inferred from the wrapper."""

    def __init__(self, roles: Sequence[int], mostly_varies: bool):
        self._roles = roles
        self._mostly_varies = mostly_varies
        self._contents: dict[Pattern, _ContentSummary] = {}

    def article_slots(self, layout: Pattern) -> set[int]:
        """Return the indices of the slots that contain the main text."""
        self._sum_up(layout)
        page = self._without_furniture(layout)
        self._sum_up(page)
        article_element = self._declared_article(page)
        main = max(
            _find_outermost_elements(page, {"main"}), key=self._weight, default=page
        )
        article = article_element or self._narrow_down(main)

        selected = _collect_slot_stats(article)
        template_slots = {
            stats for stats in selected if self._roles[stats.slot] & _TEMPLATE
        }
        if self._mostly_varies and not article_element:
            selected -= template_slots
        # If most of the text is template text, the pages are duplicates of one article, so keep it.
        elif 2 * _count_characters(template_slots) < _count_characters(selected):
            selected -= template_slots - _collect_slot_stats(
                *_find_outermost_elements(article, HEADINGS)
            )
        if selected and not any(_find_outermost_elements(article, {"h1"})):
            headlines = _collect_slot_stats(*_find_outermost_elements(page, {"h1"}))
            selected |= {
                stats for stats in headlines if self._roles[stats.slot] == _VARYING
            }
        return {stats.slot for stats in selected}

    def _sum_up(self, root: Pattern) -> None:
        """Cache each pattern's content summary bottom-up, so the cost is independent of depth."""
        for pattern in reversed(list(root.walk())):
            summaries = [self._contents[child] for child in pattern.children]
            for stats in pattern.sources:
                role = self._roles[stats.slot]
                n_chars = stats.characters
                summaries.append(
                    _ContentSummary(
                        set(),
                        {role},
                        n_chars,
                        n_chars if role & _TEMPLATE else 0,
                        False,
                    )
                )
            tag = _tag(pattern)
            roles = set().union(*(summary.roles for summary in summaries))
            self._contents[pattern] = _ContentSummary(
                {tag}.union(*(summary.tags for summary in summaries)),
                roles,
                sum(summary.characters for summary in summaries),
                sum(summary.fixed for summary in summaries),
                (
                    _VARYING in roles
                    if tag == "h1"
                    else any(summary.has_headline for summary in summaries)
                ),
            )

    def _declared_article(self, page: Pattern) -> Pattern | None:
        """Return the page's best `article` element, or None if there is none or it is a teaser."""
        articles = list(_find_outermost_elements(page, {"article"}))
        with_headline = [
            article
            for article in articles
            if any(_find_outermost_elements(article, {"h1"}))
        ]
        best = max(with_headline or articles, key=self._weight, default=None)
        is_teaser = (
            best
            and not with_headline
            and 0 < self._weight(best) < _MINOR_CONTENT_RATIO * self._weight(page)
        )
        return None if is_teaser else best

    def _varying(self, pattern: Pattern) -> bool:
        return _VARYING in self._contents[pattern].roles

    def _headline(self, pattern: Pattern) -> bool:
        return self._contents[pattern].has_headline

    def _without_furniture(self, layout: Pattern) -> Pattern:
        retained_children, stack = {}, [(layout, False)]
        while stack:
            pattern, in_article = stack.pop()
            if pattern.label == TEXT or _tag(pattern) in HEADINGS:
                continue
            in_article = in_article or _tag(pattern) == "article"
            retained_children[pattern] = [
                child
                for child in pattern.children
                if not _is_boilerplate(child, self._contents[child].tags, in_article)
                and not self._is_menu(child, in_article)
            ]
            stack += ((child, in_article) for child in retained_children[pattern])
        pruned = {}
        for pattern in reversed(retained_children):
            children = tuple(
                pruned.get(child, child) for child in retained_children[pattern]
            )
            pruned[pattern] = Pattern(
                pattern.label, children, repeated=pattern.repeated
            )
        return pruned[layout]

    def _is_menu(self, pattern: Pattern, in_article: bool) -> bool:
        if _tag(pattern) == "article" or (
            in_article and _tag(pattern) in {"p", *HEADINGS, TEXT}
        ):
            return False
        return bool(roles := self._contents[pattern].roles) and all(
            role & _MENU for role in roles
        )

    def _weight(self, pattern: Pattern) -> float:
        summary = self._contents[pattern]
        return summary.characters - (1 - _TEMPLATE_WEIGHT) * summary.fixed

    def _narrow_down(self, region: Pattern) -> Pattern:
        """Descend into the article's container, stopping if the text continues in a sibling.

        Prefer a child with the headline and enough text; otherwise use the one with most of the text.
        """
        while region.children:
            best = max(region.children, key=self._weight)
            min_weight = _MINOR_CONTENT_RATIO * self._weight(best)
            with_headline = [
                c
                for c in region.children
                if self._headline(c) and self._weight(c) >= min_weight
            ]
            best = max(with_headline, key=self._weight, default=best)
            siblings = (
                c for c in region.children if c is not best and self._varying(c)
            )
            if (
                _tag(best) not in _CONTAINER_TAGS
                or best.repeated
                or (not with_headline and 2 * self._weight(best) < self._weight(region))
                or any(_is_continuation(sibling, best) for sibling in siblings)
            ):
                break
            region = best
        return region


def _tag(pattern: Pattern) -> str:
    return pattern.label.partition(".")[0]


def _find_outermost_elements(pattern: Pattern, tags: set[str]) -> Iterator[Pattern]:
    """Yield the outermost elements whose tag is in `tags`."""
    stack = [pattern]
    while stack:
        if _tag(element := stack.pop()) in tags:
            yield element
        else:
            stack += reversed(element.children)


def _collect_slot_stats(*patterns: Pattern) -> set[Filling]:
    return {stats for pattern in patterns for stats in pattern.fillings()}


def _count_characters(slot_stats: set[Filling]) -> int:
    return sum(stats.characters for stats in slot_stats)


def _is_boilerplate(pattern: Pattern, subtree_tags: set[str], in_article: bool) -> bool:
    """Return whether an element's markup identifies it as boilerplate."""
    tag, *keywords = pattern.label.split(".")
    if tag == "header" or (
        "header" in keywords and not (in_article and tag in _TABLE_TAGS)
    ):
        return not (in_article and subtree_tags & HEADINGS)
    if tag not in _BOILERPLATE_TAGS and BOILERPLATE_WORDS.isdisjoint(keywords):
        return False
    # A form, or a container with a name such as 'sidebar-left', may still wrap the entire page.
    has_article_content = {"h1", "p"} <= subtree_tags
    may_wrap_page = (
        tag in ("div", "section", "form", "article", "main") and not in_article
    )
    return not (may_wrap_page and (has_article_content or "main" in subtree_tags))


def _is_continuation(sibling: Pattern, container: Pattern) -> bool:
    """Return whether a sibling is body text or another container of the same type."""
    if _tag(sibling) not in _CONTAINER_TAGS:
        return _tag(sibling) not in ("h1", "article")
    has_specific_label = container.label not in ("div", "td", "tr")
    return sibling.label == container.label and (
        has_specific_label or sibling.opening == container.opening
    )
