"""Boilerplate removal and main-content extraction for parsed HTML pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import dropwhile, takewhile

from deskwatch.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element, Page

_LIST_TAGS = frozenset("dl ol ul".split())
_MENU_LINK_DENSITY = 0.6
_MIN_PROSE_CHARS = 80
_BYLINE_CHARS = 50
# Weight of the text in a likely article candidate, relative to text in a less likely one.
_TITLE_PROXIMITY_BOOST = 5


def _collect_subtrees(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    collected = set(roots)
    for element in page.elements if collected else ():
        if element.parent in collected:
            collected.add(element)
    return collected


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return ``elements`` and all their ancestors."""
    collected = set()
    for element in elements:
        while element and element not in collected:
            collected.add(element)
            element = element.parent
    return collected


def _subtree_char_counts(page: Page, blocks: list[Block]) -> dict[Element, int]:
    """Count the characters of ``blocks`` in each element's subtree. The ``None`` key holds the total."""
    char_counts = defaultdict(int)
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def _is_prose(block: Block) -> bool:
    return (
        len(block.text) >= _MIN_PROSE_CHARS and block.link_share <= _MENU_LINK_DENSITY
    )


def _find_article_wrappers(
    page: Page, ambiguous: set[Element], blocks: list[Block]
) -> set[Element]:
    """Return the ambiguous elements that contain the title, unless content outside all of them could be the article."""
    if (title := _find_title(blocks)) is None:
        return set()
    ambiguous_subtrees = _collect_subtrees(page, ambiguous)
    outside_blocks = [
        block for block in blocks if block.element not in ambiguous_subtrees
    ]
    has_body = any(
        block.element.in_article or _is_prose(block) for block in outside_blocks
    )
    if title.element.tag == "h1":
        has_other_candidate = has_body and any(
            block.element.tag == "h1" for block in outside_blocks
        )
    else:
        has_other_candidate = has_body or not title.element.in_article
    return (
        set()
        if has_other_candidate
        else ambiguous & _collect_ancestors([title.element])
    )


def find_declared_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked up as boilerplate, except wrappers around the main content or article title."""
    landmarks = (
        element
        for element in page.elements
        if element.kind == "main" or (element.tag == "h1" and element.in_article)
    )
    wrappers = _collect_ancestors(landmark.parent for landmark in landmarks)
    boilerplate = _collect_subtrees(
        page,
        {element for element in page.elements if element.kind == "furniture"}
        - wrappers,
    )
    if (
        ambiguous := {
            element for element in page.elements if element.kind == "doubtful"
        }
        - wrappers
        - boilerplate
    ):
        ambiguous -= _find_article_wrappers(
            page,
            ambiguous,
            [block for block in page.blocks if block.element not in boilerplate],
        )
    return boilerplate | _collect_subtrees(page, ambiguous)


def _find_title(blocks: list[Block]) -> Block | None:
    """Return the first top-ranked heading. Links and one- or two-word headings rank last, as likely site names."""

    def rank(block: Block) -> tuple[bool, str]:
        return (
            block.link_share > _MENU_LINK_DENSITY or block.text.count(" ") < 2,
            block.element.tag,
        )

    return min(
        (block for block in blocks if block.element.tag in ("h1", "h2")),
        key=rank,
        default=None,
    )


def _find_declared_article(
    page: Page, blocks: list[Block], title: Block | None
) -> Element | None:
    """Return the element marked up as the article, falling back to the main content. Short teasers are ignored."""
    char_counts = _subtree_char_counts(page, blocks)
    title_ancestors = _collect_ancestors(
        [title.element] if title and title.element.tag == "h1" else []
    )
    candidates = [
        element for element in page.elements if element.kind in ("article", "main")
    ]
    candidates = [
        element
        for element in candidates
        if element in title_ancestors
        or _TITLE_PROXIMITY_BOOST * char_counts[element] > char_counts[None]
    ]
    return max(
        candidates,
        key=lambda element: (
            element in title_ancestors,
            element.kind == "article",
            char_counts[element],
        ),
        default=None,
    )


def _find_block_containers(blocks: list[Block]) -> list[Element]:
    """Return, for each block, the element that contains it as a paragraph, line or list item."""
    block_counts = Counter(block.element for block in blocks)
    containers = []
    for container in (block.element for block in blocks):
        if container.parent and block_counts[container] == 1:
            container = container.parent
        while container.tag in PARAGRAPH_TAGS or container.tag in _LIST_TAGS:
            container = container.parent
        containers.append(container)
    return containers


def _infer_article(
    page: Page, blocks: list[Block], title: Block | None
) -> set[Element]:
    """Return the group of same-named siblings with the most prose, plus the elements from the title up to it.

    Paragraphs that follow the title are boosted. Any other group with multiple containers, such as
    a comment thread, is penalized.
    """
    sibling_groups = defaultdict(list)
    for block, container in zip(blocks, _find_block_containers(blocks)):
        is_named = container.names or container.tag == "section"
        sibling_groups[
            (
                (container.parent, container.tag, container.names)
                if is_named
                else container
            )
        ].append((block, container))
    blocks_from_title = blocks[blocks.index(title) :] if title else []
    lead_blocks = [
        block for block in blocks_from_title[1:] if len(block.text) >= _MIN_PROSE_CHARS
    ][:2]

    def score_group(group: list[tuple[Block, Element]]) -> float:
        prose_chars = sum(
            len(block.text) * max(1 - block.link_share, 0) for block, _ in group
        )
        if (
            group_leads := [block for block, _ in group if block in lead_blocks]
        ) and group_leads[0] is lead_blocks[0]:
            return (
                prose_chars * _TITLE_PROXIMITY_BOOST
                if len(group_leads) > 1
                else prose_chars
            )
        return (
            prose_chars / _TITLE_PROXIMITY_BOOST
            if len({container for _, container in group}) > 1
            else prose_chars
        )

    article = _collect_subtrees(
        page,
        (container for _, container in max(sibling_groups.values(), key=score_group)),
    )
    intro_blocks = list(
        takewhile(lambda block: block.element not in article, blocks_from_title)
    )
    return (
        article
        if len(intro_blocks) == len(blocks_from_title)
        else article | {block.element for block in intro_blocks}
    )


def _find_comment_threads(
    page: Page, blocks: list[Block], title: Block | None
) -> set[Element]:
    """Find reader comments that cannot be identified by element names.

    They are same-named siblings that each start with a byline and follow the element containing
    the title and the first prose block.
    """
    lead_block = (
        next(filter(_is_prose, blocks[blocks.index(title) + 1 :]), None)
        if title in blocks
        else None
    )
    if lead_block is None:
        return set()
    article_root = lead_block.element
    title_ancestors = _collect_ancestors([title.element])
    while article_root not in title_ancestors:
        article_root = article_root.parent
    article = _collect_subtrees(page, [article_root])
    char_counts = _subtree_char_counts(page, blocks)
    first_blocks = {}
    sibling_groups = defaultdict(list)
    for block in blocks[blocks.index(lead_block) :]:
        element = block.element
        while not (
            element in article or element in title_ancestors or element in first_blocks
        ):
            first_blocks[element] = block
            sibling_groups[element.parent, element.tag, element.names].append(element)
            element = element.parent

    def looks_like_comment(post: Element) -> bool:
        first_block = first_blocks[post]
        is_byline = first_block.element.tag not in HEADING_TAGS and len(
            first_block.text
        ) <= min(_BYLINE_CHARS, char_counts[post] / 2)
        return is_byline and bool(post.names) and post.tag in ("div", "li")

    threads = (
        posts
        for posts in sibling_groups.values()
        if len(posts) > 1 and all(map(looks_like_comment, posts))
    )
    return _collect_subtrees(page, (post for posts in threads for post in posts))


def _drop_orphan_headings(
    page: Page, blocks: list[Block], title: Block | None
) -> list[Block]:
    """Drop trailing headings whose parent element has had all its other text removed."""
    if not blocks or blocks[-1].element.tag not in HEADING_TAGS:
        return blocks
    chars_before = _subtree_char_counts(page, page.blocks)
    chars_after = _subtree_char_counts(page, blocks)

    def is_orphan(block: Block) -> bool:
        parent = block.element.parent
        return (
            block.element.tag in HEADING_TAGS
            and block is not title
            and chars_before[parent] > chars_after[parent] == len(block.text)
        )

    return list(dropwhile(is_orphan, reversed(blocks)))[::-1]


def main_text(page: Page, template: Mapping[int, bool]) -> tuple[str, int]:
    """Return the article text and the number of recurring blocks removed.

    ``template`` maps each recurring subtree's digest to whether it is site-wide. Site-wide subtrees are
    always removed. Within the article, other recurring subtrees are removed only if they are small,
    named containers, because articles can legitimately quote each other.
    """
    recurring_roots = {
        element for element in page.elements if element.digest in template
    }
    recurring = _collect_subtrees(page, recurring_roots)
    site_wide = _collect_subtrees(
        page, (root for root in recurring_roots if template[root.digest])
    )
    boilerplate = site_wide | find_declared_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    title = _find_title(blocks)
    # If the title also recurs, the page is a republished copy, so recurrence does not indicate boilerplate.
    unique_blocks = (
        []
        if title and title.element in recurring
        else [block for block in blocks if block.element not in recurring]
    )
    if declared_article := _find_declared_article(page, blocks, title):
        article = _collect_subtrees(page, [declared_article])
        if declared_article.kind == "main":
            article -= _find_comment_threads(
                page, [block for block in blocks if block.element in article], title
            )
    else:
        article = (
            _infer_article(page, unique_blocks or blocks, title) if blocks else set()
        )
        if unique_blocks and page.elements[0] in article:
            article -= recurring
    blocks = [block for block in blocks if block.element in article]
    char_counts = _subtree_char_counts(page, blocks)
    widget_roots = (
        root
        for root in recurring_roots
        if root.names
        and root.tag not in PARAGRAPH_TAGS
        and 2 * char_counts[root] < char_counts[None]
    )
    content_elements = article - boilerplate - _collect_subtrees(page, widget_roots)

    def is_menu(block: Block) -> bool:
        return block.link_share > _MENU_LINK_DENSITY and block.element.tag not in (
            PARAGRAPH_TAGS if declared_article else HEADING_TAGS
        )

    blocks = [
        block
        for block in blocks
        if block.element in content_elements and not is_menu(block)
    ]
    text = "\n".join(block.text for block in _drop_orphan_headings(page, blocks, title))
    return text, sum(
        block.element in recurring and block.element not in content_elements
        for block in page.blocks
    )
