"""Select the wrapper slots that contain a page's article text."""

import re
from collections import Counter
from collections.abc import Iterator

from featureloom.llm.html_blocks import PROSE_TAGS, TEXT, Block
from featureloom.llm.wrappers import Term, Wrapper, once_per_term

_TAG = re.compile(r"[^.>]*")
_ARTICLE_PARTS = PROSE_TAGS | {TEXT, "section", "table", "td", "th", "tr"}
_PARAGRAPHS = PROSE_TAGS - {"li", "ol", "ul"}
# Fraction of the prose a container must exceed to be selected as the article: with the title,
# without the title, and without the title when a sibling has the same label.
_SHARE_WITH_TITLE = 0.25
_SHARE = 0.5
_SHARE_AMONG_LIKE = 0.75


def extract_article_text(wrapper: Wrapper, page: Block) -> str:
    """Return the text of the article's slots, joined by spaces."""
    term, block = _find_article(wrapper.fitted_to(page).root, page)
    return " ".join(_iter_slot_texts(term, block, in_prose=False))


def _find_article(term: Term, block: Block) -> tuple[Term, Block]:
    """Descend while one container has the title or most of the site's prose at this level."""
    pairs = _align_children(term, block)
    if block.tag == "article" or not pairs:
        return term, block
    weights = _compute_prose_weights(term, pairs)
    title_indices = [index for index, pair in enumerate(pairs) if _has_title(*pair)]
    best_index = max(title_indices or range(len(pairs)), key=weights.__getitem__)
    child_term, child = pairs[best_index]
    has_similar_sibling = (
        sum(sibling.label == child.label for sibling in block.children) > 1
    )
    threshold = (
        _SHARE_WITH_TITLE
        if len(title_indices) == 1
        else _SHARE_AMONG_LIKE if has_similar_sibling else _SHARE
    )
    has_direct_prose = block.tag != "body" and any(
        weight and sibling.tag in _PARAGRAPHS
        for weight, sibling in zip(weights, block.children)
    )
    contains_article = weights[best_index] > threshold * sum(weights) and (
        title_indices or not has_direct_prose
    )
    return (
        _find_article(child_term, child)
        if child.is_container and contains_article
        else (term, block)
    )


def _iter_slot_texts(term: Term, block: Block, in_prose: bool) -> Iterator[str]:
    """Yield the text under `block`, skipping boilerplate, navigation links and appended lists."""
    for child_term, child in _align_children(term, block):
        if child.text:
            is_menu = not in_prose and 2 * child_term.link_chars > child_term.chars
            if not (child_term.is_template_text or is_menu):
                yield child.text
        elif child.tag == "h1" and block.tag != "body":
            # Unlike the site name, an article title is kept even if other articles share it.
            yield from child.texts()
        elif not _is_appended_list(child_term, term):
            yield from _iter_slot_texts(
                child_term, child, in_prose or child.tag in _PARAGRAPHS
            )


def _align_children(term: Term, block: Block) -> list[tuple[Term, Block]]:
    return [
        (term.terms[index], child)
        for index, child in zip(term.places(block), block.children)
    ]


def _compute_prose_weights(
    parent: Term, pairs: list[tuple[Term, Block]]
) -> list[float]:
    """Distribute each term's mean prose length across its blocks in proportion to their lengths.

    The mean is taken over the term's own matches, so rare and common layouts are weighted equally.
    """
    lengths = [1 + sum(map(len, block.texts())) for _, block in pairs]
    term_totals = Counter()
    term_means = {}
    for (term, _), length in zip(pairs, lengths):
        term_totals[id(term)] += length
        if id(term) not in term_means:
            term_means[id(term)] = _prose_contribution(term, parent) / min(
                term.seen, parent.seen
            )
    return [
        term_means[id(term)] * n / term_totals[id(term)]
        for (term, _), n in zip(pairs, lengths)
    ]


@once_per_term
def _count_prose_chars(term: Term) -> float:
    """Count the non-template, non-link characters across all matches of `term`."""
    if term.label == TEXT:
        return 0 if term.is_template_text else term.chars - term.link_chars
    return sum(_prose_contribution(child_term, term) for child_term in term.terms)


def _prose_contribution(term: Term, parent: Term) -> float:
    """Return the prose length `term` adds to its parent. A record list counts as one record."""
    return _count_prose_chars(term) * (
        min(parent.seen / term.seen, 1) if _is_record(term) else 1
    )


def _is_record(term: Term) -> bool:
    """Return whether `term` is an item in a list of similar records, such as comments or teasers."""
    is_list = term.repeated and term.number == 0
    return is_list and len(term.terms) > 1 and _get_tag(term) not in _ARTICLE_PARTS


def _is_appended_list(term: Term, parent: Term) -> bool:
    """Return whether records follow the paragraphs on every page and are not article sections."""
    if (
        not _is_record(term)
        or term.continues
        or _get_tag(term.terms[0]) in ("h2", "h3")
    ):
        return False
    return (term.label, term.number) in _find_trailing_terms(parent)


@once_per_term
def _find_trailing_terms(parent: Term) -> set[tuple[str, int]]:
    """Return (label, number) for each term from the last paragraph onward, if paragraphs repeat."""
    paragraph_indices = [
        index for index, term in enumerate(parent.terms) if _get_tag(term) == "p"
    ]
    if not any(parent.terms[index].repeated for index in paragraph_indices):
        return set()
    return {(term.label, term.number) for term in parent.terms[paragraph_indices[-1] :]}


def _has_title(term: Term, block: Block) -> bool:
    if block.tag == "h1":
        return _count_prose_chars(term) > 0
    return block.is_container and any(
        _has_title(*pair) for pair in _align_children(term, block)
    )


def _get_tag(term: Term) -> str:
    return _TAG.match(term.label)[0]
