"""Feature extraction for HTML elements and tokens. Feature weights are learned from labelled pages.

Each element or token is represented as a tuple of low-cardinality categorical features.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator

from tillscope.llm.html_tokens import HEADINGS, Element, Page, Token

FeatureTuple = tuple[str, ...]

# Tags and class/id/role keywords that suggest boilerplate. TOPICAL_WORDS are ambiguous: they may also name a topic.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary contentinfo footer gdpr
    masthead menu modal nav navbar newsletter pager pagination popup promo replies reply sidebar signup sponsored
    subscribe toolbar topbar widget""".split()
)
TOPICAL_WORDS = frozenset(
    """alert banner consent cookie cookies copyright dialog discussion foot navigation notice related share sharing
    social sponsor""".split()
)
# Keywords that suggest main content.
CONTENT_WORDS = frozenset("article body content entry main post story".split())
BLOCK_KINDS = {
    "p": "paragraph",
    "li": "item",
    "blockquote": "quote",
    **dict.fromkeys(HEADINGS, "heading"),
}
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8
BOILERPLATE_PLACEHOLDER = "furniture"


def _get_boilerplate_cue(element: Element) -> str | None:
    """Return the strongest cue that an element is boilerplate, or None if there is none."""
    hints = (
        element.hints
        if element.block != "pre" and element.name not in ("html", "body")
        else {}
    )
    if element.name in BOILERPLATE_TAGS or hints.get("hidden") == "style":
        return "tag"
    if (
        element.links >= MENU_LINKS
        and element.link_words >= MENU_LINK_SHARE * element.words
        and element.block != "p"
    ):
        return "links"
    if not BOILERPLATE_WORDS.isdisjoint(hints):
        return "word"
    if source_attributes := {hints[word] for word in TOPICAL_WORDS.intersection(hints)}:
        return "topic in id" if source_attributes == {"id"} else "topic"
    if element.name == "header" or "header" in hints:
        return "header"
    return "form" if element.name == "form" else None


def _count_non_link_words(element: Element) -> int:
    return element.words - element.link_words


def _get_content_marker(element: Element) -> str:
    if element.article is element:
        return "main" if "main" in (element.name, *element.hints) else "article"
    return "plain" if CONTENT_WORDS.isdisjoint(element.hints) else "named"


def find_boilerplate_candidates(page: Page) -> dict[Element, FeatureTuple]:
    """Map each candidate boilerplate element, such as a menu, advert or comment section, to its features."""
    cues = {
        element: cue
        for element in page.elements[1:]
        if (cue := _get_boilerplate_cue(element))
    }
    unflagged = {page.elements[0]}
    for element in page.elements[1:]:
        if element.parent in unflagged and element not in cues:
            unflagged.add(element)
    unflagged_word_count = sum(
        token.words for token in page.tokens if token.element in unflagged
    )
    unflagged_content_score = max(
        2 * (element.article is element) + (element.name == "h1")
        for element in unflagged
    )

    def extract_element_features(element: Element) -> Iterator[object]:
        yield cues[element]
        yield (
            "section"
            if element.name in ("section", "h2", "h3") or element.block in ("h2", "h3")
            else "box"
        )
        yield _get_content_marker(element)
        yield element.has_article
        yield element.heading
        yield (
            _get_content_marker(element.parent.article)
            if element.parent.article
            else _get_content_marker(element.parent.container)
        )
        yield bisect(
            (0.3, 0.6, 0.9),
            _count_non_link_words(element)
            / max(_count_non_link_words(page.elements[0]), 1),
        )
        yield bisect((1, 15, 60), unflagged_word_count)
        yield unflagged_content_score

    return {
        element: tuple(map(str, extract_element_features(element))) for element in cues
    }


def mask_boilerplate(
    page: Page, is_boilerplate: Callable[[Element], bool]
) -> list[Token]:
    """Return the page's tokens with each run of boilerplate replaced by one `BOILERPLATE_PLACEHOLDER` tag."""
    boilerplate_roots = {}
    for element in page.elements[1:]:
        if root := boilerplate_roots.get(element.parent) or (
            is_boilerplate(element) and element
        ):
            boilerplate_roots[element] = root
    tokens = []
    for token in page.tokens:
        if token.element not in boilerplate_roots:
            tokens.append(token)
        elif not tokens or tokens[-1].tag != BOILERPLATE_PLACEHOLDER:
            tokens.append(
                Token(
                    token.position,
                    boilerplate_roots[token.element].parent,
                    BOILERPLATE_PLACEHOLDER,
                )
            )
    return tokens


def _count_container_words(tokens: list[Token]) -> Counter:
    """Count the non-link words in each container's own text, summed over siblings with the same hints."""
    direct_counts = Counter()
    unwrapped_counts = Counter()
    group_counts = Counter()
    for token in tokens:
        if token.words and not token.element.in_link:
            container = token.element.container
            direct_counts[container] += token.words
            # A container whose text is not wrapped in a paragraph may itself act as a paragraph of its parent.
            if (
                token.element.block == container.name
                and container.parent
                and not container.hints
            ):
                unwrapped_counts[container.parent.container] += token.words
    group_keys = {
        container: (
            (container.parent, *container.hints) if container.hints else container
        )
        for container in direct_counts
    }
    for container, key in group_keys.items():
        group_counts[key] += direct_counts[container]
    return (
        Counter({container: group_counts[key] for container, key in group_keys.items()})
        + unwrapped_counts
    )


def extract_token_features(tokens: list[Token]) -> list[FeatureTuple]:
    """Return each token's features: its type and how its container relates to the page's text, title and markup."""
    container_words = _count_container_words(tokens)
    article_words = Counter()
    heading_flags = Counter()
    for token in tokens:
        if token.words and not token.element.in_link:
            article_words[token.element.article] += token.words
            heading_flags[token.element.container] |= {"h1": 2, "h2": 1}.get(
                token.element.block, 0
            )
    del article_words[None]
    largest_container = max(container_words, key=container_words.get, default=None)
    title_container = max(
        (node for node in heading_flags if heading_flags[node] >= 2),
        key=_count_non_link_words,
        default=None,
    )
    named_container = max(
        (node for node in container_words if _get_content_marker(node) == "named"),
        key=container_words.get,
        default=None,
    )
    main_article = max(
        article_words,
        key=lambda node: (
            node is title_container,
            _get_content_marker(node) == "article",
            article_words[node],
        ),
        default=None,
    )

    def get_size_bucket(word_count: int) -> int:
        return bisect(
            (0.001, 0.15, 0.5, 0.999),
            word_count / max(container_words[largest_container], 1),
        )

    def get_relation(container: Element, reference: Element | None) -> str:
        if reference is None or reference is container:
            return "itself" if reference else "none"
        if reference.holds(container):
            return "inside" if reference.name != "body" else "in its page"
        if container.holds(reference):
            return "parent" if reference.parent.container is container else "around"
        return "apart"

    def extract_container_features(container: Element) -> Iterator[object]:
        yield "page" if container.name == "body" else _get_content_marker(container)
        yield get_size_bucket(container_words[container])
        yield min(heading_flags[container], 2)
        yield from (
            get_relation(container, reference)
            for reference in (
                largest_container,
                title_container,
                named_container,
                main_article,
            )
        )
        yield main_article and (
            _get_content_marker(main_article),
            bool(title_container and main_article.holds(title_container)),
            get_size_bucket(article_words[main_article]) > 2,
        )

    container_features = {
        node: tuple(map(str, extract_container_features(node)))
        for node in {token.element.container for token in tokens}
    }
    title_start = next(
        (
            token.position
            for token in tokens
            if token.tag == "h1" and token.element.container is title_container
        ),
        0,
    )
    text_positions = (
        token.position
        for token in tokens
        if token.words and largest_container and largest_container.holds(token.element)
    )
    text_end = max(text_positions, default=0)

    def build_feature_tuple(token: Token) -> FeatureTuple:
        element = token.element
        container = token.element.container
        token_kind = "tag" if token.tag else "link" if element.in_link else "words"
        block_kind = (
            "loose"
            if element.block == container.name
            else BLOCK_KINDS.get(element.block, "other")
        )
        block_kind = "edge" if token.tag.lstrip("/") == container.name else block_kind
        region = (
            "before the title"
            if token.position < title_start
            else "after the text" * (token.position > text_end)
        )
        return token_kind, block_kind, region, *container_features[container]

    return list(map(build_feature_tuple, tokens))
