"""Main text extraction from web pages using DOM tree scoring.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring container
is selected, along with any siblings that continue the article.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from loadloom.llm.frames import string_or_empty, with_computed_columns
from loadloom.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login masthead menu "
    "menubar modal nav navbar navigation newsletter notice notification pager pagination paywall popup promo promotion "
    "recommended related search share sharing side sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar topbar trending widget widgets".split()
)
# Tags, roles and words that indicate article content.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Class names that describe a page's layout or topic rather than the element, such as "has-sidebar".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
# Matches the words in names such as "post-body", "postBody" or "ad2", but not in generated names such as "c3ad91".
_WORD_PATTERN = re.compile(
    r"(?:(?<![A-Za-z0-9])(?:[a-z]+|[A-Z]{2,})|(?<![0-9])[A-Z][a-z]+)(?=[A-Z]|\d{0,2}(?![A-Za-z0-9]))"
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for a container with an article-like name, and for one that contains or follows the headline.
_ARTICLE_FACTOR, _HEADLINE_FACTOR = 1.5, 2
_MAX_BYLINE_LENGTH = 80
_SIBLING_SHARE, _SIBLING_POINTS = 0.3, 10
_PROSE_LINKS, _MENU_LINKS = 0.25, 0.75
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add ``text`` by applying ``html_to_main_text`` to each row's full ``html``, without a shuffle. Null yields empty text."""

    def extract_batch(column: pa.Array) -> list:
        return [
            pa.array(
                [html_to_main_text(html) for html in column.to_pylist()], pa.string()
            )
        ]

    return with_computed_columns(
        pages_df, string_or_empty("html"), extract_batch, "text string"
    )


def html_to_main_text(html: str) -> str:
    """Return the article's text blocks, including headings, in document order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Returns an empty string
    if no article is found.
    """
    page = Page(html)
    name_words = {element: _extract_name_words(element) for element in page.elements}
    paragraphs = _extract_paragraphs(page, _find_boilerplate(page, name_words))
    if not paragraphs:
        return ""
    stats = _compute_element_stats(page, paragraphs)
    scores = {
        element: element_stats.points
        * (1 - element_stats.link_density)
        * (_ARTICLE_FACTOR if name_words[element] & _ARTICLE_WORDS else 1)
        for element, element_stats in stats.items()
    }
    if headline_container := _find_headline_container(stats):
        scores[headline_container] *= _HEADLINE_FACTOR
    selected = _expand_to_siblings(
        _prefer_article_over_comments(
            _expand_to_article(max(scores, key=scores.get), stats), stats
        ),
        stats,
    )
    for element in page.elements:
        if (
            element.parent in selected
            and element in stats
            and not _is_menu(element, stats[element])
        ):
            selected.add(element)
    if any(_is_menu(element, stats[element]) for element in selected):
        return ""
    return "\n\n".join(text for owner, text, _ in paragraphs if owner in selected)


@dataclass
class _ElementStats:
    """Text statistics and scores for an element, including its descendants."""

    paragraphs: int = 0
    characters: int = 0
    linked: int = 0
    links: int = 0
    points: float = 0
    # The score from the element's own paragraphs, and the maximum such score of any container in its subtree.
    own_points: float = 0
    peak: float = 0

    @property
    def link_density(self) -> float:
        return min(self.linked / self.characters, 1)

    @property
    def prose_peak(self) -> float:
        return self.peak * (1 - self.link_density)


def _extract_name_words(element: Element) -> set[str]:
    words = {element.tag} & {"article", "main"}
    if element.attributes and element.tag not in HEADING_TAGS:
        attribute_text = " ".join(
            element.attributes.get(name) or ""
            for name in ("class", "id", "role", "itemprop")
        )
        words.update(
            word.lower()
            for word in _WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
            )
        )
    return words


def _find_boilerplate(page: Page, name_words: dict[Element, set[str]]) -> set[Element]:
    """Return the elements whose tags or attributes mark them as boilerplate, and their descendants.

    Headings in an article's own header are kept, as are article wrappers with boilerplate-like names.
    """
    flagged = {
        element
        for element, words in name_words.items()
        if element.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS
    }
    flagged -= {
        element
        for element in _find_article_wrappers(page, flagged)
        if not name_words[element] & _COMMENT_WORDS
    }
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in page.elements:
        if element.parent in in_article or name_words[element] & _ARTICLE_WORDS:
            in_article.add(element)
        is_header = ({element.tag} | name_words[element]) & (
            _BOILERPLATE_WORDS | _BOILERPLATE_TAGS
        ) == {"header"}
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif is_header and element in in_article:
            in_article_header.add(element)
        elif element in flagged or is_header:
            boilerplate.add(element)
        elif element.parent in in_article_header and element.tag not in HEADING_TAGS:
            in_article_header.add(element)
    return boilerplate | in_article_header


def _find_article_wrappers(page: Page, flagged: set[Element]) -> set[Element]:
    """Return the ancestors of the first ``main``, ``h1`` or ``article`` that contain most of the page's non-link text.

    Returns an empty set if no ancestor is ``flagged``.
    """
    landmark = next(
        (
            element
            for element in page.elements
            if element.tag in ("main", "h1", "article")
        ),
        None,
    )
    ancestors = set()
    while landmark := landmark and landmark.parent:
        ancestors.add(landmark)
    if not ancestors & flagged:
        return set()
    text_lengths = Counter()
    for block in page.blocks:
        for element, text in block.parts:
            text_lengths[element] += 0 if element.in_link else len(text.strip())
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
    return {
        element
        for element in ancestors
        if element.tag != "header"
        and 2 * text_lengths[element] > text_lengths[page.elements[0]]
    }


def _extract_paragraphs(
    page: Page, boilerplate: set[Element]
) -> list[tuple[Element, str, list[int]]]:
    """Return the owner element, text and link text lengths of each block, excluding boilerplate."""
    paragraphs = []
    for block in page.blocks:
        parts = [
            (element, text)
            for element, text in block.parts
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in parts).split()):
            paragraphs.append(
                (
                    block.owner,
                    text,
                    [len(text.strip()) for element, text in parts if element.in_link],
                )
            )
    return paragraphs


def _compute_element_stats(
    page: Page, paragraphs: list[tuple[Element, str, list[int]]]
) -> dict[Element, _ElementStats]:
    """Compute statistics for each element that contains text, in document order."""
    stats = defaultdict(_ElementStats)
    for owner, text, link_lengths in paragraphs:
        _accumulate_stats(
            stats[owner],
            _ElementStats(1, len(text), sum(link_lengths), len(link_lengths)),
        )
    for element in reversed(page.elements[1:]):
        if element in stats:
            _accumulate_stats(stats[element.parent], stats[element])
    for owner, text, _ in paragraphs:
        comma_count = text.count(",") + text.count("\uff0c")
        score = min(len(text) / 25, 1) + comma_count + min(len(text) / 100, 3)
        container = (
            owner.parent if owner.parent and stats[owner].paragraphs == 1 else owner
        )
        stats[container].peak = stats[container].own_points = (
            stats[container].own_points + score
        )
        for weight in _ANCESTOR_WEIGHTS:
            stats[container].points += score * weight
            if not (container := container.parent):
                break
    text_elements = [element for element in page.elements if element in stats]
    for element in reversed(text_elements[1:]):
        stats[element.parent].peak = max(
            stats[element.parent].peak, stats[element].peak
        )
    return {element: stats[element] for element in text_elements}


def _accumulate_stats(total: _ElementStats, other: _ElementStats) -> None:
    total.paragraphs += other.paragraphs
    total.characters += other.characters
    total.linked += other.linked
    total.links += other.links


def _find_headline_container(stats: dict[Element, _ElementStats]) -> Element | None:
    """Return the parent of the longest ``h1`` if paragraphs follow it there, otherwise its next sibling container."""
    headlines = [element for element in stats if element.tag == "h1"]
    if not headlines:
        return None
    headline = max(headlines, key=lambda element: stats[element].characters)
    siblings = [element for element in stats if element.parent is headline.parent]
    for element in siblings[siblings.index(headline) + 1 :]:
        if stats[element].peak or stats[element].characters > _MAX_BYLINE_LENGTH:
            return element if stats[element].peak else headline.parent
    return None


def _expand_to_article(best: Element, stats: dict[Element, _ElementStats]) -> Element:
    """Return the ``article`` element enclosing the best container, or else the outermost element with the same text.

    Lists, tables and block quotes are only fragments of an article, so their container is used instead.
    """
    article = best
    while article and article.tag != "article":
        article = article.parent
    while not article and best.parent:
        is_fragment = best.tag in (
            "blockquote",
            "dl",
            "li",
            "ol",
            "table",
            "tbody",
            "tr",
            "ul",
        )
        if not is_fragment and stats[best.parent].characters > stats[best].characters:
            break
        best = best.parent
    return article or best


def _prefer_article_over_comments(
    best: Element, stats: dict[Element, _ElementStats]
) -> Element:
    """Prefer a larger preceding sibling if ``best`` scores through many small containers, as comment sections do."""
    if best.tag == "article" or stats[best].own_points >= stats[best].peak:
        return best
    preceding = takewhile(lambda element: element is not best, stats)
    siblings = [element for element in preceding if element.parent is best.parent]
    return max([best, *siblings], key=lambda element: stats[element].prose_peak)


def _expand_to_siblings(
    best: Element, stats: dict[Element, _ElementStats]
) -> set[Element]:
    """Select the best container and similar siblings, plus prose and high-scoring siblings unless it is an ``article``.

    A sibling is scored by its best single container, so long lists of comments or teasers do not accumulate a high score.
    """
    selected = {best}
    min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * stats[best].peak)
    tag_and_class = best.tag, best.attributes.get("class")
    for element, element_stats in stats.items():
        if (
            element.parent is not best.parent
            or element_stats.link_density > _PROSE_LINKS
        ):
            continue
        is_similar = (element.tag, element.attributes.get("class")) == tag_and_class
        has_high_score = element_stats.prose_peak >= min_score
        if best.tag == "article":
            is_continuation = is_similar and has_high_score
        else:
            is_prose = element.tag in _PARAGRAPH_TAGS or element.tag == "header"
            is_fragment = (
                tag_and_class[1]
                or best.tag == "section"
                or element_stats.paragraphs == stats[best].paragraphs == 1
            )
            is_continuation = has_high_score or is_prose or (is_similar and is_fragment)
        if is_continuation:
            selected.add(element)
    return selected


def _is_menu(element: Element, element_stats: _ElementStats) -> bool:
    return (
        element_stats.links > 1
        and element_stats.link_density > _MENU_LINKS
        and element.tag not in _PARAGRAPH_TAGS
    )
