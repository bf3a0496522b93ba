"""Main-content extraction from web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and the scores are propagated to their ancestors.
Each container's score is discounted by its link density. The highest-scoring container is kept,
along with any siblings that belong to the same article.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from waypost.llm.batches import Batches, slice_batches
from waypost.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    parse_page,
)
from waypost.llm.words import null_to_empty

# Tags, and words in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|advert\w*|alert|banner|breadcrumbs?|comments?|commentlist|complementary|consent|"
    r"contentinfo|cookies?|dialog|discussion|disqus|foot|footer|gdpr|masthead|menu\w*|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|recommended|"
    r"related|replies|reply|respond|search|share|sharing|side|sidebar|signup|social|sponsor\w*|"
    r"subscribe|toolbar|topbar|widgets?"
)
# Headings that start a boilerplate section, regardless of its attributes.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |no |readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)|"
    r"\d+ (?:comment|repl(?:y|ies)|responses?)|(?:add|leave|post|write) a (?:comment|reply)|"
    r"(?:more|popular|recent|related) (?:articles|posts|stories)|you (?:may|might) also like)"
    r"[\s\d:()]*",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar", "tag-cookies" or "comments-open" don't indicate an element's role.
_QUALIFIER_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*"
    r"|(?<!\S)[a-z]+[-_](?:open|closed|enabled|disabled|free)(?!\S)"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Fraction of a paragraph's score propagated to each ancestor, starting with the parent.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_ARTICLE_BONUS = 25
_SIBLING_SHARE = 0.2
_SIBLING_POINTS = 10
_SIBLING_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7
_SLICE_BYTES = 1 << 22


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within and between blocks is
    collapsed to a single space. If containers tie on score, the first is selected.

    Null, empty and boilerplate-only pages produce an empty text. There is no limit on page length
    or nesting depth. Each input row produces one output row, even if its id or URL is null or
    duplicated.
    """
    html = make_valid_utf8(null_to_empty("html")).alias("text")
    pages = pages.select("page_id", "url", html)
    return pages.mapInArrow(_extract_text_batches, pages.schema)


def main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    elements, blocks = parse_page(html)
    boilerplate = _find_boilerplate_by_heading(blocks)
    for element in elements[1:]:
        if element.parent in boilerplate or _is_boilerplate(element, elements[0]):
            boilerplate.add(element)
    _subtract_boilerplate_counts(elements, boilerplate)

    paragraphs = []
    for block in blocks:
        raw_text = "".join(
            text for inner, text in block.pieces if inner not in boilerplate
        )
        text = " ".join(raw_text.split())
        if text and not _is_byline(block.element, text):
            paragraphs.append((block.element, text))
    if not paragraphs:
        return ""

    scores = _score_containers(paragraphs)
    best = _select_best_container(
        scores, {_get_container(element) for element, _ in paragraphs}
    )
    article_elements = {best}
    for element in elements[1:]:
        if element.parent in article_elements:
            if not _is_link_list(element):
                article_elements.add(element)
        elif element.parent is best.parent and _is_article_sibling(
            element, best, scores
        ):
            article_elements.add(element)
    return " ".join(text for element, text in paragraphs if element in article_elements)


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = pa.array(map(main_text, batch["text"].to_pylist()), batch["text"].type)
        yield batch.drop_columns("text").append_column("text", texts)


def _parse_attributes(element: Element) -> dict[str, str]:
    pairs = _ATTRIBUTE_PATTERN.findall(element.attributes)
    return {name.lower(): value.strip("\"'") for name, value in pairs}


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {
        part.lower()
        for part in _NAME_PART_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    }


def _find_boilerplate_by_heading(blocks: list[TextBlock]) -> set[Element]:
    """Find the innermost containers whose text begins with a heading such as "3 comments"."""
    visited, candidates = set(), set()
    for block in blocks:
        text = "".join(text for _, text in block.pieces).strip()
        element, newly_visited = block.element, []
        while text and element.parent and element not in visited:
            visited.add(element)
            newly_visited.append(element)
            element = element.parent
        if (
            block.element.tag in HEADING_TAGS
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
        ):
            candidates.update(
                [
                    node
                    for node in newly_visited
                    if node.n_chars > block.element.n_chars
                ][:1]
            )
    return {
        node
        for node in candidates
        if not (node.holds_title or node.tag in ("article", "main"))
    }


def _is_boilerplate(element: Element, root: Element) -> bool:
    if element.holds_main:
        return False
    if element.tag in _BOILERPLATE_TAGS:
        return True
    words = {element.tag}
    if element.attributes:
        attributes = _parse_attributes(element)
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
            return True
        # Heading ids tend to repeat the heading text, and classes in code blocks name token types.
        if element.tag not in HEADING_TAGS and not (
            element.in_code and element.tag == "span"
        ):
            words |= _extract_name_words(attributes)
    if "header" in words and not element.in_article:
        return True
    wraps_page = element.holds_title and 2 * element.n_chars > root.n_chars
    return not wraps_page and (
        "form" in words or any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, words))
    )


def _is_byline(element: Element, text: str) -> bool:
    """Check for short text in an article header, where only headings and full paragraphs are kept."""
    return (
        element.in_header
        and element.tag not in HEADING_TAGS
        and len(text) < _SIBLING_CHARS
    )


def _subtract_boilerplate_counts(
    elements: list[Element], boilerplate: set[Element]
) -> None:
    """Subtract boilerplate text from the character counts of its enclosing elements, in place."""
    removed_counts = defaultdict(lambda: (0, 0))
    for element in reversed(elements):
        n_chars, n_link_chars = (
            (element.n_chars, element.n_link_chars)
            if element in boilerplate
            else removed_counts[element]
        )
        element.n_chars -= n_chars
        element.n_link_chars -= n_link_chars
        parent_counts = removed_counts[element.parent]
        removed_counts[element.parent] = (
            parent_counts[0] + n_chars,
            parent_counts[1] + n_link_chars,
        )


def _link_density(element: Element) -> float:
    return element.n_link_chars / max(element.n_chars, 1)


def _is_link_list(element: Element) -> bool:
    """Check whether an element is a list-like container made up mostly of links.

    A link-only paragraph counts as article content unless it is a direct child of the page root.
    """
    is_list = (
        element.tag in ("div", "ol", "section", "table", "ul")
        or not element.parent.parent
    )
    return is_list and _link_density(element) > _MENU_LINK_DENSITY


def _get_container(element: Element) -> Element:
    return element.parent if element.tag in PARAGRAPH_TAGS else element


def _score_containers(paragraphs: list[tuple[Element, str]]) -> dict[Element, float]:
    """Score each container as a weighted sum of its descendant paragraphs' scores."""
    scores = defaultdict(float)
    for element, text in paragraphs:
        score = 1 + sum(map(text.count, ",，、،")) + min(len(text) // 100, 3)
        score *= min(1, len(text) / _MIN_PARAGRAPH_CHARS)
        ancestor = _get_container(element)
        for weight in _ANCESTOR_WEIGHTS:
            scores[ancestor] += score * weight
            if (ancestor := ancestor.parent) is None:
                break
    return scores


def _select_best_container(
    scores: dict[Element, float], text_containers: set[Element]
) -> Element:
    """Return the highest-scoring container, or an ancestor if it is only part of an article.

    Names such as "content" add a bonus, which is reduced for wrappers with no direct paragraphs.
    """

    def get_adjusted_score(element: Element) -> float:
        words = _extract_name_words(_parse_attributes(element))
        has_article_hint = element.tag in (
            "article",
            "main",
        ) or not _ARTICLE_WORDS.isdisjoint(words)
        factor = 2 if element in text_containers or element.tag == "article" else 0.5
        bonus = min(_ARTICLE_BONUS, factor * scores[element]) * has_article_hint
        return (scores[element] + bonus) * (1 - _link_density(element))

    best = ancestor = max(scores, key=get_adjusted_score)
    while ancestor.in_article and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    fragment_tags = ("blockquote", "dl", "figure", "li", "ol", "ul")
    while best.parent and (
        best.tag in fragment_tags or best.parent.n_chars == best.n_chars
    ):
        best = best.parent
    return best


def _is_article_sibling(
    sibling: Element, best: Element, scores: dict[Element, float]
) -> bool:
    """Check whether a sibling of the best container belongs to the same article."""
    if _link_density(sibling) > _PROSE_LINK_DENSITY:
        return False
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return sibling.tag == "h1"
    if sibling.tag in PARAGRAPH_TAGS:
        return sibling.tag in HEADING_TAGS or sibling.n_chars >= _SIBLING_CHARS
    best_class = _parse_attributes(best).get("class")
    if (
        sibling.tag == best.tag != "article"
        and _parse_attributes(sibling).get("class") == best_class
    ):
        if best_class or best.tag == "section":
            return True
    sibling_score = scores.get(sibling, 0) * (1 - _link_density(sibling))
    return sibling_score >= max(_SIBLING_POINTS, _SIBLING_SHARE * scores.get(best, 0))
