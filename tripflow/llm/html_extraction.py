"""Extract the main text of web pages by scoring their DOM elements."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Element, Page
from tripflow.llm.text import text_bytes

# Tags, ARIA roles, and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer footer header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Prefixes of modifier classes such as "has-sidebar", which do not identify the element's role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Elements treated as menus when their link density is high.
GROUPING_TAGS = frozenset("div dl ol section table ul".split())

# Fraction of a paragraph's score propagated to each ancestor container, innermost first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
# Score multipliers for ``article`` elements and for paragraphs in the headline's container.
ARTICLE_FACTOR, HEADLINE_FACTOR = 3, 2
# Score thresholds for including a sibling: a fraction of the best container's score, and a minimum.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.6

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each row's ``html``, without boilerplate.

    Paragraphs are scored by length and comma count. Scores propagate to ancestor containers and are
    discounted by each container's link density. The top-scoring container is kept, along with
    siblings that continue the article. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined with a single space.

    Rows are processed independently with no shuffle, and ids are ignored. Null, empty and
    boilerplate-only pages produce an empty string. Ties go to the first container.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(source.as_py().decode(errors="replace"))
            for source in sources
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(text_bytes("html")))


def extract_page_text(source: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    blocks = _get_content_blocks(page, _find_boilerplate(page))
    char_counts = _sum_by_subtree(
        page, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _sum_by_subtree(
        page, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        element: min(link_chars[element] / n, 1)
        for element, n in char_counts.items()
        if n
    }
    scores, direct_scores = _score_containers(blocks, link_density)
    best = max(page.elements, key=scores.__getitem__)
    if not scores[best]:
        return ""

    # Use direct scores so separate comments in a thread cannot add up to the sibling threshold.
    threshold = max(SIBLING_POINTS, SIBLING_SHARE * direct_scores[best])
    high_score_counts = _sum_by_subtree(
        page, ((node, 1) for node, score in direct_scores.items() if score >= threshold)
    )
    prose_counts = _sum_by_subtree(
        page, ((block.element, 1) for block in blocks if _is_prose(block))
    )
    article_root = _find_article_root(best, char_counts)
    siblings = [
        node
        for node in page.elements
        if node.parent is article_root.parent and node in link_density
    ]

    def is_continuation(sibling: Element) -> bool:
        if article_root.tag in ("article", "main") and sibling.tag != article_root.tag:
            return False
        is_compatible = sibling.tag not in CONTAINER_TAGS or _have_same_tag_and_class(
            sibling, article_root
        )
        has_content = bool(
            high_score_counts[sibling] or (is_compatible and prose_counts[sibling])
        )
        return has_content and link_density[sibling] < PROSE_LINK_DENSITY

    selected, next_sibling = {article_root}, None
    for sibling in reversed(siblings):
        should_include = (
            (next_sibling in selected)
            if sibling.tag in HEADING_TAGS
            else is_continuation(sibling)
        )
        if should_include:
            selected.add(sibling)
        next_sibling = sibling
    for element in page.elements:
        is_menu = (
            element.tag in GROUPING_TAGS
            and link_density.get(element, 0) > MENU_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return " ".join(block.text for block in blocks if block.element in selected)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose direct text is boilerplate, based on their markup."""
    run_lengths = (
        (element, len(text.strip())) for block in page.blocks for element, text in block
    )
    char_counts = _sum_by_subtree(page, run_lengths)
    content_markers = _sum_by_subtree(
        page, ((node, 1) for node in page.elements if node.tag in ("h1", "main"))
    )
    boilerplate = set()
    in_article = set()
    header_boilerplate = set()
    for element in page.elements[1:]:
        keywords = _get_boilerplate_words(element)
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_wrapper = (
            content_markers[element]
            and 2 * char_counts[element] > char_counts[page.elements[0]]
        )
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        if element.parent in boilerplate or _is_never_content(element):
            boilerplate.add(element)
        elif element in in_article and (
            keywords == {"header"} or element.parent in header_boilerplate
        ):
            if element.tag not in HEADING_TAGS:
                header_boilerplate.add(element)
        elif element.tag == "header" or (keywords and not is_wrapper):
            boilerplate.add(element)
    return boilerplate | header_boilerplate


def _get_boilerplate_words(element: Element) -> set[str]:
    """Return the boilerplate keywords in an element's tag, classes and id."""
    keywords = {element.tag} & {"form", "header"}
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
        if words and words[0] not in MODIFIER_WORDS:
            keywords.update(BOILERPLATE_WORDS.intersection(words))
    return keywords


def _is_never_content(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


def _get_content_blocks(page: Page, boilerplate: set[Element]) -> list[_Block]:
    blocks = []
    for all_runs in filter(None, page.blocks):
        runs = [run for run in all_runs if run[0] not in boilerplate]
        if text := " ".join("".join(text for _, text in runs).split()):
            link_chars = sum(
                len(text.strip()) for element, text in runs if element.in_link
            )
            blocks.append(_Block(runs[0][0].block, text, link_chars))
    return blocks


def _sum_by_subtree(page: Page, values: Iterable[tuple[Element, int]]) -> Counter:
    """Sum the values of each element and all of its descendants."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _score_containers(
    blocks: list[_Block], link_density: dict[Element, float]
) -> tuple[Counter, Counter]:
    """Return each container's total score and its direct score, excluding nested containers."""
    scores, direct_scores = Counter(), Counter()
    for element, text, _ in blocks:
        length_score = min(len(text) / FULL_PARAGRAPH_CHARS, 1) + min(
            len(text) // 100, 3
        )
        for weight, container in zip(
            ANCESTOR_WEIGHTS, _iter_ancestor_containers(element)
        ):
            score = (
                (length_score + text.count(","))
                * weight
                * (1 - link_density[container])
            )
            scores[container] += score * (
                ARTICLE_FACTOR if container.tag == "article" else 1
            )
            direct_scores[container] += score if weight == 1 else 0
    for container in {
        block.element.container for block in blocks if block.element.tag == "h1"
    }:
        scores[container] += (HEADLINE_FACTOR - 1) * direct_scores[container]
    return scores, direct_scores


def _iter_ancestor_containers(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element.container
        element = element.container.parent


def _find_article_root(best: Element, char_counts: Counter) -> Element:
    """Return the ``article`` enclosing ``best``, or else its outermost wrapper adding no text."""
    for container in _iter_ancestor_containers(best):
        if container.tag == "article":
            return container
    while best.parent is not None and char_counts[best.parent] == char_counts[best]:
        best = best.parent
    return best


def _is_prose(block: _Block) -> bool:
    is_sentence = len(block.text) > 80 or block.text.endswith((".", "!", "?"))
    return (
        is_sentence
        and block.element.tag not in CONTAINER_TAGS
        and "©" not in block.text
    )


def _have_same_tag_and_class(left: Element, right: Element) -> bool:
    css_class = left.attributes.get("class")
    is_distinctive = css_class is not None or left.tag == "section"
    return is_distinctive and (left.tag, css_class) == (
        right.tag,
        right.attributes.get("class"),
    )
