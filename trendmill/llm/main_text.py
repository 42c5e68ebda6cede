"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by the fraction that is link text.
Paragraphs are dense and appear as siblings, so the core of an article is the element whose children
have the highest density sum. The minimum density on the path from the body to that core is the
page's threshold: other article sections must meet it, and link lists below it are dropped.

Density alone can't distinguish a long comment or notice from an article, so elements marked up as
boilerplate are never selected. They still count toward the density of their ancestors.
"""

import math
import re
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm.frames import map_shards
from trendmill.llm.html_tree import BLOCK_TAGS, HEADINGS, Page

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo recommended related replies share
    sidebar social sponsor sponsored subscribe""".split()
)

# Minimum density sum of an additional article section, as a fraction of the core's.
PART_SHARE = 0.2

_PROSE_TAGS = frozenset([*HEADINGS, "blockquote", "dl", "ol", "p", "pre", "ul"])
_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ATTRIBUTE_VALUES = re.compile(r"""=\s*(?:"[^"]*"?|'[^']*'?|\S*)""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Names such as `has-sidebar` or `tag-social` describe an element's contents or topic, not its role.
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


def with_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main `text` from each page's `html`, and add its code point count as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null, empty and boilerplate-only pages produce empty text.
    Pages are parsed in full, however long, deeply nested or malformed. Ties in density sum go to
    the first element. Duplicate rows produce identical output. No shuffle is needed.
    """

    def extract_shard(sources: pa.Array) -> pa.Array:
        return pa.array(map(main_text, sources.to_pylist()), pa.string())

    extracted_df = pages.withColumn("text", map_shards(extract_shard, "string", "html"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(source: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    is_content = _content_mask(DensityStats(page))
    runs = (run for run in page.runs if is_content[run.element])
    blocks = (
        "".join(run.text for run in group)
        for _, group in groupby(runs, attrgetter("block"))
    )
    return "\n\n".join(" ".join(words) for words in map(str.split, blocks) if words)


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as links dominate."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    text_to_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    return (
        chars
        / tags
        * math.log(text_to_link_ratio)
        / math.log1p(math.log1p(link_penalty / math.e))
    )


class DensityStats:
    """Per-element counts, `density` and `density_sum` for a page.

    Only blocks and links count as tags, so inline formatting does not lower a paragraph's density.
    Text directly inside an element, alongside its block children, counts as one extra child.
    """

    def __init__(self, page: Page):
        self.page, tags = page, page.tags
        is_link = [tag == "a" for tag in tags]
        is_block = [tag in BLOCK_TAGS for tag in tags]
        in_link = self.within(is_link)
        direct_chars = [0] * len(tags)
        for run in page.runs:
            direct_chars[run.element] += len(run.text.strip())
        direct_link_chars = [count * flag for count, flag in zip(direct_chars, in_link)]
        is_counted = [link or block for link, block in zip(is_link, is_block)]

        self.chars, self.link_chars = self.totals(direct_chars), self.totals(
            direct_link_chars
        )
        subtree_counts = zip(
            self.chars, self.link_chars, self.totals(is_counted), self.totals(is_link)
        )
        link_ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        self.density = [
            composite_density(*counts, link_ratio) for counts in subtree_counts
        ]
        self.titles = self.totals([tag == "h1" for tag in tags])
        self.is_furniture = self.within(self._declared_furniture())

        self.density_sum = [0.0] * len(tags)
        for child in range(1, len(tags)):
            if is_block[child] and not self.is_furniture[child]:
                self.density_sum[page.parents[child]] += self.density[child]
        inline_counts = (
            self.totals(values, apart=is_block)
            for values in (direct_chars, direct_link_chars, is_link)
        )
        for element, (chars, link_chars, links) in enumerate(zip(*inline_counts)):
            if self.density_sum[element]:
                inline_density = composite_density(
                    chars, link_chars, links + 1, links, link_ratio
                )
                self.density_sum[element] += inline_density

    def totals(self, values: list[int], apart: list[bool] | None = None) -> list[int]:
        """Sum `values` over each subtree. Elements flagged in `apart` don't roll up to ancestors."""
        totals, parents = list(values), self.page.parents
        for element in range(len(totals) - 1, 0, -1):
            if not (apart and apart[element]):
                totals[parents[element]] += totals[element]
        return totals

    def within(self, flags: list[bool]) -> list[bool]:
        """Return a mask of the flagged elements and their descendants."""
        inherited = list(flags)
        for element, parent in enumerate(self.page.parents):
            inherited[element] |= inherited[parent]
        return inherited

    def _declared_furniture(self) -> list[bool]:
        """Flag elements that are hidden or marked up as boilerplate.

        An element containing `<main>`, or a non-header containing the page's title and most of its
        text, is treated as a layout wrapper regardless of its name.
        """
        tags = self.page.tags
        in_article = self.within([tag in ("article", "main") for tag in tags])
        main_counts = self.totals([tag == "main" for tag in tags])
        is_boilerplate = []
        for element, (tag, attributes) in enumerate(zip(tags, self.page.attributes)):
            words = _extract_attribute_words(attributes)
            is_article_part = in_article[element] or words & {
                "article",
                "entry",
                "post",
            }
            is_header = "header" in (tag, *words) and not is_article_part
            has_marker = (
                is_header or tag in BOILERPLATE_TAGS or bool(words & BOILERPLATE_WORDS)
            )
            wraps_content = (
                self.titles[element] and 2 * self.chars[element] > self.chars[0]
            )
            is_layout = main_counts[element] or (wraps_content and not is_header)
            is_boilerplate.append(
                _is_hidden(attributes) or (has_marker and not is_layout)
            )
        return is_boilerplate


def _extract_attribute_words(attributes: str) -> set[str]:
    names = (
        name
        for value in _NAME_ATTRIBUTES.findall(attributes)
        for name in value.lstrip("\"'").split()
    )
    filtered_names = " ".join(
        name for name in names if not name.startswith(_QUALIFIER_PREFIXES)
    )
    return set(map(str.lower, _WORDS.findall(filtered_names)))


def _is_hidden(attributes: str) -> bool:
    names = _ATTRIBUTE_VALUES.sub(" ", attributes).lower().split()
    return "hidden" in names or _HIDDEN_STYLE.search(attributes) is not None


def _content_mask(stats: DensityStats) -> list[bool]:
    """Return a mask of the elements that contain main text."""
    tags = stats.page.tags
    parents = stats.page.parents
    density = stats.density
    densest = _find_densest_elements(stats)
    path = [densest[0]]
    while path[-1]:
        path.append(parents[path[-1]])
    threshold = min(density[element] for element in path)

    root = next(
        (element for element in path if tags[element] in ("article", "main")), 0
    )
    sections = (
        {root} if tags[root] == "article" else _parts(stats, densest, root, threshold)
    )
    is_link_list = [
        tag in _CONTAINER_TAGS
        and element_density < threshold
        and 2 * link_chars > chars
        for tag, element_density, link_chars, chars in zip(
            tags, density, stats.link_chars, stats.chars
        )
    ]
    selected = stats.within([element in sections for element in range(len(tags))])
    dropped = map(max, stats.within(is_link_list), stats.is_furniture)
    return [
        is_selected and not is_dropped
        for is_selected, is_dropped in zip(selected, dropped)
    ]


def _find_densest_elements(stats: DensityStats) -> list[int]:
    """Return the element with the highest density sum in each element's subtree.

    Dense text inside `<main>`, or inside an `<article>` with a title, takes precedence.
    """
    tags = stats.page.tags
    parents = stats.page.parents
    in_main_content = stats.within(
        [
            tag == "main" or (tag == "article" and n > 0)
            for tag, n in zip(tags, stats.titles)
        ]
    )
    scores = [
        (flag and total > 0, total)
        for flag, total in zip(in_main_content, stats.density_sum)
    ]
    densest = list(range(len(tags)))
    for element in range(len(tags) - 1, 0, -1):
        candidates = sorted((densest[parents[element]], densest[element]))
        densest[parents[element]] = max(candidates, key=scores.__getitem__)
    return densest


def _parts(
    stats: DensityStats, densest: list[int], root: int, threshold: float
) -> set[int]:
    """Select the densest elements of subtrees meeting the threshold, sibling prose and the title."""
    tags = stats.page.tags
    parents = stats.page.parents
    density_sums = stats.density_sum
    candidates = {root}
    for element in range(root + 1, len(tags)):
        if parents[element] in candidates and stats.density[element] >= threshold:
            candidates.add(element)
    min_sum = PART_SHARE * density_sums[densest[root]]
    sections = {
        densest[element]
        for element in candidates
        if density_sums[densest[element]] >= min_sum
    }
    containers = {parents[section] for section in sections - {root}} - {0}
    siblings = {
        i
        for i, tag in enumerate(tags)
        if tag in _PROSE_TAGS and parents[i] in containers
    }
    preceding = range(root, min(sections))
    titles = [i for i in preceding if tags[i] == "h1" and not stats.is_furniture[i]]
    has_title = any(stats.titles[element] for element in sections | siblings)
    return sections | siblings | set([] if has_title else titles[-1:])
