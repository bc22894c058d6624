"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with empty lines for menus and layout container
boundaries. The sliding-window sum of line lengths rises sharply where the article begins and drops where it
ends. Pages are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.frames import limit_arrow_batch_size, text_or_empty

# Matches comments, non-content elements, declarations and tags. If unclosed, the match extends to the end of input.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMING = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""(?:^|\s)hidden(?:=|\s*$|\s+\w+=)|aria-hidden=["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)

# HTML tags grouped by purpose, and the keywords that mark boilerplate in class, id and role attributes.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOXES = frozenset("article body div main td".split())
_PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_FURNITURE = frozenset("aside button dialog footer header menu nav select svg".split())
_BLOCKS = (_BOXES | _PROSE | _FURNITURE - {"button", "select", "svg"}) | frozenset(
    "address br caption center dd details dl dt figcaption figure form hr li ol section summary table th tr ul".split()
)
_FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Qualifiers that only describe the position or container of boilerplate, as in "site-footer" or "commentList".
_PLACING_NAMES = frozenset(
    """area articles bar block body bottom box button buttons column container form global inner item items left link
    links list main page panel post posts primary right section site slot stories thread top unit wrap
    wrapper""".split()
)
_MAX_LINK_SHARE = 0.5


@dataclass
class _Element:
    """An open HTML element and the state it inherits from its ancestors."""

    tag: str
    first_line: int = 0
    hidden: bool = False
    form: bool = False
    link: bool = False
    prose: bool = False
    title: bool = False
    article: int | None = None
    in_story: bool = False

    def child(self, tag: str, attributes: str, line: int) -> _Element:
        """Create a child element. ``<article>`` and ``<main>`` reset ``form``, as some sites wrap whole pages in one."""
        starts_article = tag in ("article", "main")
        return _Element(
            tag,
            line,
            hidden=self.hidden
            or _is_boilerplate(tag, attributes, self.article is not None),
            form=tag == "form" or self.form and not starts_article,
            link=self.link or tag == "a",
            prose=self.prose or tag in _PROSE,
            title=self.title or tag == "h1",
            article=line if starts_article else self.article,
            in_story=self.in_story or tag == "article",
        )


class _Line(NamedTuple):
    """The text of one block, left empty for link-heavy blocks such as menus.

    ``article`` is the index of the first line of the enclosing ``<article>`` or ``<main>`` element.
    ``in_story`` is true if the block is inside an ``<article>`` element.
    """

    text: str = ""
    article: int | None = None
    title: bool = False
    in_story: bool = False


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    markers = {tag} & _FURNITURE
    # Match whole names only: "has-sidebar" and "category-social" describe wrappers that may contain anything.
    for name in re.findall(r"[\w-]+", " ".join(_NAMING.findall(attributes))):
        for words in (
            re.findall("[a-z]+", name.lower()),
            re.findall("[A-Z]?[a-z]+", name),
        ):
            if (
                keywords := set(map(str.lower, words)) - _PLACING_NAMES
            ) <= _FURNITURE_NAMES:
                markers |= keywords
    # Keep headers inside an article, since they contain its title.
    return bool(markers - {"header"} if in_article else markers) or bool(
        _HIDDEN.search(attributes)
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing, name, attributes) per tag, then a synthetic ``br`` to flush trailing text."""
    offset = 0
    for match in _MARKUP.finditer(page):
        yield page[offset : match.start()], bool(match[2]), (
            match[3] or ""
        ).lower(), match[4] or ""
        offset = match.end()
    yield page[offset:], False, "br", ""


def _strip_markup(page: str) -> tuple[list[_Line], list[range]]:
    """Return the page's lines and the line range of each multi-block layout container, innermost first."""
    lines = []
    containers = []
    text_buffer = []
    link_chars = 0
    stack, open_tags = [_Element("")], Counter()
    for text, is_closing, tag, attributes in _tokenize_html(page):
        current = stack[-1]
        if text and not (current.hidden or current.form):
            text_buffer.append(html.unescape(text))
            link_chars += len(text_buffer[-1].strip()) * current.link
        if tag in _BLOCKS:
            if line := " ".join("".join(text_buffer).split()):
                is_menu = link_chars > _MAX_LINK_SHARE * len(line) and not current.prose
                lines.append(
                    _Line(
                        "" if is_menu else line,
                        current.article,
                        current.title,
                        current.in_story,
                    )
                )
            text_buffer, link_chars = [], 0
        tag_to_close = (
            tag
            if is_closing or tag in ("a", "p")
            else "p" if tag in _BLOCKS - _VOID else ""
        )
        while open_tags[tag_to_close]:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.tag in _BOXES and (
                element.tag == "article" or len(lines) - element.first_line > 1
            ):
                containers.append(range(element.first_line, len(lines)))
            if element.tag == tag_to_close:
                break
        if (
            tag
            and not is_closing
            and tag not in _VOID
            and not (attributes.endswith("/") and tag != "a")
        ):
            stack.append(stack[-1].child(tag, attributes, len(lines)))
            open_tags[tag] += 1
    return lines, containers + [
        range(element.first_line, len(lines))
        for element in stack[::-1]
        if element.tag in _BOXES
    ]


class _Region(NamedTuple):
    """A span of text from ``start`` to ``stop`` between two gaps, with its maximum window sum as ``peak``."""

    start: int
    stop: int
    peak: int


def _regions(lengths: list[int], window: int) -> list[_Region]:
    """Split the lines into regions wherever the rolling sum of ``window`` line lengths drops to zero."""
    prefix_sums = [0, *accumulate(lengths + [0] * window)]
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths) + 1)
    ]
    regions, start = [], None
    for i, window_sum in enumerate(window_sums):
        if start is None and window_sum and lengths[i]:
            start = i
        elif start is not None and not window_sum:
            regions.append(_Region(start, i, max(window_sums[start:i])))
            start = None
    return regions


def _find_line_regions(
    lines: list[_Line], containers: list[range], window: int
) -> list[_Region]:
    """Return the text regions as line index ranges. A container boundary counts as ``window`` empty lines."""
    boundaries = {
        index for container in containers for index in (container.start, container.stop)
    }
    lengths, line_indices = [], []
    for index, line in enumerate(lines):
        prev_article = lines[index - 1].article if index else None
        gap = (
            window
            if line.article != prev_article
            or index in boundaries
            and line.article is None
            else 0
        )
        lengths += [0] * gap + [len(line.text)]
        line_indices += [index] * (gap + 1)
    return [
        _Region(line_indices[start], line_indices[stop - 1] + 1, peak)
        for start, stop, peak in _regions(lengths, window)
    ]


def _find_enclosing_container(
    region: _Region, lines: list[_Line], containers: list[range]
) -> range | None:
    """Return the line range of the ``<article>``, ``<main>`` or titled container enclosing a region, if any."""
    if (article_start := lines[region.start].article) is not None:
        return range(
            article_start,
            1
            + max(
                index
                for index, line in enumerate(lines)
                if line.article == article_start
            ),
        )
    if any(line.title for line in lines[region.start : region.stop]):
        return range(region.start, region.stop)
    enclosing = (
        container
        for container in containers
        if region.start in container and region.stop - 1 in container
    )
    return next(
        (container for container in enclosing if lines[container.start].title), None
    )


def extract_page_text(page: str, window: int = 3, surge: int = 80) -> str:
    """Extract a page's main text, one block per line: the longest dense region and its adjacent continuations.

    A region is dense if its peak window sum reaches ``surge``; if none does, the highest peak is used as the
    threshold. Regions inside ``<article>`` or ``<main>`` take priority over all others.
    """
    lines, containers = _strip_markup(page)
    if not (regions := _find_line_regions(lines, containers, window)):
        return ""
    candidates = [
        region for region in regions if lines[region.start].article is not None
    ] or regions
    min_peak = min(surge, max(region.peak for region in candidates))
    dense_regions = (region for region in candidates if region.peak >= min_peak)
    main_region = max(
        dense_regions,
        key=lambda region: sum(
            len(line.text) for line in lines[region.start : region.stop]
        ),
    )
    container = _find_enclosing_container(main_region, lines, containers)

    def is_continuation(region: _Region, gap: int) -> bool:
        """Check whether a neighboring region, ``gap`` lines away, continues the main text.

        Short gaps within the enclosing container are ignored. Otherwise the region must be dense and, after a
        long run of links, also be inside an ``<article>``.
        """
        if container is None:
            return region.peak >= surge and gap < window
        return region.start in container and (
            gap <= 2 * window or region.peak >= surge and lines[region.start].in_story
        )

    first = last = regions.index(main_region)
    while first > 0 and is_continuation(
        regions[first - 1], regions[first].start - regions[first - 1].stop
    ):
        first -= 1
    while last + 1 < len(regions) and is_continuation(
        regions[last + 1], regions[last + 1].start - regions[last].stop
    ):
        last += 1
    return "\n".join(
        line.text
        for line in lines[regions[first].start : regions[last].stop]
        if line.text
    )


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``, using its full ``html``.

    ``window`` is the sliding window size in lines, and ``surge`` is the number of characters a window needs to
    count as body text. HTML entities are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Ties between regions go to the first. Null, empty and text-free pages give
    an empty string, and malformed HTML is parsed on a best-effort basis. Ids and URLs pass through unchanged,
    including nulls and duplicates; other columns are ignored. Empty input returns no rows.
    """
    if window < 1 or surge < 1:
        raise ValueError("window and surge must be positive")

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), window, surge) for page in batch],
            pa.string(),
        )

    limit_arrow_batch_size(pages.sparkSession)
    extracted = pages.select(
        "page_id", "url", extract_text_udf(text_or_empty("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
