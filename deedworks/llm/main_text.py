"""Main text extraction from web pages using composite text density.

Articles have many characters per tag and few links, while menus are the opposite. Each element gets a density from
those counts, and the element with the highest sum of child densities is the main content node. The minimum density on
the path from that node to the body is the page's threshold: siblings along the path must reach it to be included, and
link lists inside the article are removed unless they exceed it.

Density alone cannot distinguish notices or reader comments from article text. Elements that the markup or a caption
identifies as such boilerplate are therefore counted as link text and never returned.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise, takewhile
from math import e, log

from pyspark.sql import DataFrame

from deedworks.functions.expressions import project
from deedworks.llm.support.dom import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
    parse_html,
)
from deedworks.llm.support.tasks import make_text_udf

# Boilerplate markers: tag names, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe
""".split())

# Captions that introduce a comment section or an advert.
COMMENTS_CAPTION = re.compile(
    r"(?:\d+ |reader )?comments?(?: \(\d+\))?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
)
ADVERT_CAPTION = re.compile("ad|advert|advertisement|sponsored|sponsored content")

_MAX_CAPTION_CHARS = 30
_MAX_ADVERT_CHARS = 400
_HEADER_WORDS = {"banner", "header", "masthead"}
# Classes like "has-sidebar", "tag-social" or "post-header" describe an article's layout, topic or own header.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:(?:has|no|with|tag|category)[-_]\S*|(?:article|entry|post)[-_]+header)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Lower bound on a page's link text ratio; below it, density would barely depend on text length.
_MIN_LINK_RATIO = 0.1
_LINK_LIST_RATIO = 0.8
# Weight of a subtree that the markup or headline marks as content, and the minimum length of a lead paragraph.
_DECLARED_CONTENT_WEIGHT = 3
_MIN_LEAD_PARAGRAPH_CHARS = 80
# An ancestor below this fraction of the main content node's density is a layout wrapper, not part of the article.
_LAYOUT_WRAPPER_RATIO = 1 / 3


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate``, along with all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_non_link_chars(element: Element) -> int:
    return element.chars - element.link_chars


def _declares_content(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _find_comment_and_ad_containers(page: Page) -> set[Element]:
    """Return containers that start with a comments heading, and small containers labelled as adverts."""
    # A caption may be split across inline elements, as in <h3><b>3</b> comments</h3>.
    enclosing_block = {}
    block_texts = defaultdict(list)
    for element in page.elements:
        enclosing_block[element] = (
            element
            if element.tag in PARAGRAPH_TAGS
            else enclosing_block.get(element.parent)
        )
    for element, text in filter(None, page.pieces):
        if (
            enclosing_block[element]
            and 0 < enclosing_block[element].chars <= _MAX_CAPTION_CHARS
        ):
            block_texts[enclosing_block[element]].append(text)

    def has_boilerplate_caption(container: Element) -> bool:
        first_child = next((child for child in container.children if child.chars), None)
        if first_child not in block_texts:
            return False
        caption = " ".join("".join(block_texts[first_child]).lower().split()).strip(
            " -:"
        )
        if ADVERT_CAPTION.fullmatch(caption):
            return container.chars <= _MAX_ADVERT_CHARS
        return first_child.tag in HEADING_TAGS and bool(
            COMMENTS_CAPTION.fullmatch(caption)
        )

    containers = (
        element
        for element in page.elements[1:]
        if element.tag in CONTAINER_TAGS and not _declares_content(element)
    )
    return set(filter(has_boilerplate_caption, containers))


def _find_boilerplate(page: Page, declared_content: set[Element]) -> set[Element]:
    comments_and_ads = _find_comment_and_ad_containers(page)
    h1_or_main_ancestors = set()
    for element in reversed(page.elements):
        if element in h1_or_main_ancestors or element.tag in ("h1", "main"):
            h1_or_main_ancestors.update((element, element.parent))

    def is_boilerplate(element: Element) -> bool:
        attrs = element.attributes
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style") or "")
        ):
            return True
        if element not in h1_or_main_ancestors and (
            element in comments_and_ads or attrs.get("itemprop") == "comment"
        ):
            return True
        # Ignore heading ids, which are usually generated from the heading text.
        class_and_id = f"{attrs.get('class') or ''} {'' if element.tag in HEADING_TAGS else attrs.get('id') or ''}"
        markers = BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", class_and_id)))
        )
        markers |= BOILERPLATE_TAGS & {element.tag} | BOILERPLATE_ROLES & {
            attrs.get("role")
        }
        if not markers or element not in h1_or_main_ancestors:
            return bool(markers)
        # An element containing a headline may be the article's own header, or a wrapper named after another child.
        if element.tag == "header":
            return element not in declared_content
        wraps_page = 2 * _count_non_link_chars(element) > _count_non_link_chars(
            page.elements[0]
        )
        wraps_text = (
            element.tag not in BOILERPLATE_TAGS
            and _count_non_link_chars(element) >= 2 * _MIN_LEAD_PARAGRAPH_CHARS
        )
        return not (
            wraps_page
            or (element in declared_content if markers & _HEADER_WORDS else wraps_text)
        )

    return _select_subtrees(page, is_boilerplate)


def compute_composite_densities(
    page: Page, boilerplate: set[Element]
) -> dict[Element, float]:
    """Return each element's characters per tag, penalised for link content relative to the whole page."""
    link_counts = {
        element: [element.link_chars, element.link_tags] for element in page.elements
    }
    for element in reversed(page.elements[1:]):
        if element in boilerplate:
            link_counts[element] = [element.chars, element.tags]
        link_counts[element.parent][0] += link_counts[element][0] - element.link_chars
        link_counts[element.parent][1] += link_counts[element][1] - element.link_tags
    body = page.elements[0]
    page_link_ratio = max(link_counts[body][0] / max(body.chars, 1), _MIN_LINK_RATIO)

    def compute_density(
        chars: int, tags: int, link_chars: int, link_tags: int
    ) -> float:
        if chars == link_chars:
            return 0.0
        base = log(
            chars / (chars - link_chars) * link_chars + page_link_ratio * chars + e
        )
        return (
            chars
            / tags
            * log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
        )

    return {
        element: compute_density(element.chars, max(element.tags, 1), *counts)
        for element, counts in link_counts.items()
    }


def _find_lead_container(content: list[Element]) -> Element | None:
    """Return the smallest container with both the lead paragraph after the first headline and some other text."""
    headline_index = next(
        (index for index, element in enumerate(content) if element.tag == "h1"),
        len(content),
    )
    paragraphs = (element for element in content[headline_index:] if element.tag == "p")
    lead_paragraph = next(
        (
            element
            for element in paragraphs
            if _count_non_link_chars(element) >= _MIN_LEAD_PARAGRAPH_CHARS
        ),
        None,
    )
    containers = (
        element
        for element in _path_to_body(lead_paragraph)
        if element.tag in CONTAINER_TAGS and element.parent
    )
    return next(
        (element for element in containers if element.chars > lead_paragraph.chars),
        None,
    )


def _has_similar_markup(sibling: Element, node: Element) -> bool:
    """Return whether two elements have the same tag and class. Only ``section`` elements match without a class."""
    css_class = node.attributes.get("class")
    return (sibling.tag, sibling.attributes.get("class")) == (
        node.tag,
        css_class,
    ) and bool(css_class or node.tag == "section")


def _is_body_text(sibling: Element, node: Element) -> bool:
    """Return whether ``sibling`` is body text. Single-paragraph containers count only if the article uses them too."""
    if sibling.tag not in CONTAINER_TAGS:
        return sibling.tag != "tr"
    return sum(child.tag == "p" for child in sibling.children) >= min(
        len(node.children), 2
    )


def _select_article_subtrees(
    path: list[Element], density: dict[Element, float], threshold: float
) -> set[Element]:
    """Return the article's subtree roots: the main content node ``path[0]`` and the elements that continue it."""
    if article := next((element for element in path if element.tag == "article"), None):
        return {article}
    roots = {path[0]}
    for node, parent in pairwise(path):
        in_article = (
            parent.parent
            and density[parent] >= _LAYOUT_WRAPPER_RATIO * density[path[0]]
        )
        for sibling in parent.children:
            is_continuation = sibling.tag in HEADING_TAGS or (
                density[sibling] >= threshold and _is_body_text(sibling, node)
            )
            if sibling is not node and (
                _has_similar_markup(sibling, node) or (in_article and is_continuation)
            ):
                roots.add(sibling)
    return roots


def _find_headline(content: list[Element], article: set[Element]) -> Element | None:
    """Return the last headline before the article, or None if the article already contains one."""
    if any(element.tag == "h1" for element in article):
        return None
    preceding = reversed(
        list(takewhile(lambda element: element not in article, content))
    )
    return next(
        (
            element
            for element in preceding
            if element.tag == "h1" and _count_non_link_chars(element)
        ),
        None,
    )


def parse_main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    page = parse_html(html)
    declared_content = _select_subtrees(page, _declares_content)
    boilerplate = _find_boilerplate(page, declared_content)
    density = compute_composite_densities(page, boilerplate)
    content = [element for element in page.elements if element not in boilerplate]
    lead_container = _find_lead_container(content)

    def density_sum(element: Element) -> float:
        weight = _DECLARED_CONTENT_WEIGHT ** (
            (element in declared_content) + (element is lead_container)
        )
        return weight * sum(density[child] for child in element.children)

    path = list(
        _path_to_body(
            max(
                (
                    element
                    for element in reversed(content)
                    if element.tag in CONTAINER_TAGS
                ),
                key=density_sum,
            )
        )
    )
    threshold = min(density[element] for element in path)
    article = (
        _select_subtrees(
            page, _select_article_subtrees(path, density, threshold).__contains__
        )
        - boilerplate
    )

    def is_link_list(element: Element) -> bool:
        mostly_links = element.link_chars > _LINK_LIST_RATIO * element.chars
        is_block = element.tag == "p" or (
            element.tag in CONTAINER_TAGS and element.parent in article
        )
        return is_block and mostly_links and density[element] <= threshold

    selected = (
        _select_subtrees(
            page, {*article, _find_headline(content, article)}.__contains__
        )
        - boilerplate
        - _select_subtrees(page, is_link_list)
    )
    blocks = (
        fragments for has_text, fragments in groupby(page.pieces, bool) if has_text
    )
    texts = (
        " ".join(
            "".join(text for element, text in fragments if element in selected).split()
        )
        for fragments in blocks
    )
    return "\n\n".join(filter(None, texts))


def _extract_batch(pages: list[bytes]) -> dict:
    return {"text": [parse_main_text(page.decode(errors="replace")) for page in pages]}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` for each row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. Pages are processed in full, however long, deeply nested or malformed. A null or empty page, or one
    without an article, yields an empty string. If subtrees tie, the last one is chosen. Rows are processed
    independently, so ids and URLs may be null or duplicated. Other columns are ignored, and empty input produces empty
    output.
    """
    result_col = make_text_udf(pages.sparkSession, _extract_batch, "text string")(
        "html"
    ).alias("found")
    extracted = pages.select("page_id", "url", result_col)
    return project(
        extracted,
        "page_id",
        "url",
        "found.text",
        n_chars="CAST(length(found.text) AS BIGINT)",
    )
