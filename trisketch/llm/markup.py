"""Parse an HTML page into containers, their normalised paths, and the text blocks they contain."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor extracted as text.
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
# Elements without content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that form a text block within their container.
_LEAF_TAGS = set(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li p pre summary
    tbody tfoot th thead tr""".split()
)
# Elements that can contain the main content.
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav ol section table td ul".split()
)
_BLOCK_TAGS = _LEAF_TAGS | _CONTAINER_TAGS
# Open elements that a start tag implicitly closes when their end tags are omitted.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "dd": _TERMS,
    "dt": _TERMS,
    "li": {"li"},
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
# Elements, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words indicating that a class name describes the page's layout or topic, not the element itself.
_STATE_WORDS = set("category has layout no tag with without".split())
# Words indicating that a header belongs to the article.
_ARTICLE_WORDS = set("article entry post story".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(_RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{1000,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PATH_STEPS = 8
_BOOST = 3
_MIN_WRAPPED_ARTICLE_LENGTH = 200


class Container:
    """An element that can contain the main content.

    ``score`` is the length of its own text and that of its lists, excluding links and titles, plus half the scores
    of its other children. Ranking multiplies it by ``boost``, which is higher for article elements and for
    containers that directly hold a title. ``is_furniture`` flags boilerplate.
    """

    def __init__(
        self, parent: "Container | None", tag: str, path_step: str, is_boilerplate: bool
    ):
        self.parent = parent
        self.tag = tag
        self.is_furniture = is_boilerplate
        self.steps = (
            (*parent.steps[1 - _PATH_STEPS :], path_step) if parent else (path_step,)
        )
        self.score = self.n_chars = self.title_chars = self.link_chars = (
            self.n_links
        ) = 0
        self.boost = _BOOST if tag == "article" else 1
        # Unlike the statistics above, these two include boilerplate descendants.
        self.prose_chars, self.has_title = 0, False

    @property
    def path(self) -> str:
        """Tags and classes, outermost first. Omits positions, ids and digits, which vary between pages."""
        return "/".join(self.steps)

    def ancestry(self) -> Iterator["Container"]:
        container = self
        while container:
            yield container
            container = container.parent


class _OpenElement(NamedTuple):
    """An unclosed element. ``block_depth`` is the stack depth of its innermost block, which may be itself."""

    tag: str
    container: Container
    is_muted: bool
    block_depth: int


class Outline:
    """A lenient single-pass HTML parser that infers missing end tags and ignores unmatched ones."""

    def __init__(self, html: str):
        self.containers = [Container(None, "body", "body", False)]
        self._blocks: list[tuple[Container, str, int, bool]] = []
        self._open = [_OpenElement("body", self.containers[0], False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._landmark: Container | None = None
        position = 0
        for token in _TOKEN.finditer(html):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position = token.end()
            _, closing, tag, attributes = token.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()
        self._measure()

    def best_container(self) -> Container | None:
        """Return the top-scoring container, expanded to include its article or title, or None if there is no text."""
        best = max(
            self.containers, key=lambda container: container.score * container.boost
        )
        if not best.score:
            return None
        best = next(
            (ancestor for ancestor in best.ancestry() if ancestor.tag == "article"),
            best,
        )
        for ancestor in best.ancestry():
            if (
                ancestor.n_chars - ancestor.title_chars
                > best.n_chars - best.title_chars
                or not ancestor.parent
            ):
                break
            if ancestor.title_chars:
                return ancestor
        return best

    def text_at(self, path: str) -> str:
        """Return the text inside all containers matching ``path``, in document order and excluding boilerplate."""
        selected = set()
        for container in self.containers:
            if not container.is_furniture and (
                container.parent in selected or container.path == path
            ):
                selected.add(container)
        return "\n".join(
            text for container, text, _, _ in self._blocks if container in selected
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while (
                tag in _IMPLIED_END_TAGS
                and (open_tag := self._open[self._open[-1].block_depth].tag)
                in _IMPLIED_END_TAGS[tag]
            ):
                self._end(open_tag)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end("a")
            if "href" not in attributes.lower():
                return
            self._open[-1].container.n_links += 1
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            return
        _, container, skip_text, block_depth = self._open[-1]
        path_step, is_boilerplate = _classify_element(
            tag, attributes, bool(self._depths["article"] or self._depths["main"])
        )
        if tag in _CONTAINER_TAGS:
            container = Container(container, tag, path_step, is_boilerplate)
            self.containers.append(container)
        else:
            skip_text = skip_text or is_boilerplate
        if not self._landmark and (
            tag == "main" or (tag == "h1" and container.tag == "article")
        ):
            self._landmark = container
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                container,
                skip_text,
                len(self._open) if tag in _BLOCK_TAGS else block_depth,
            )
        )

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            depth = self._depths[tag].pop()
            while len(self._open) > depth and (
                tag in _BLOCK_TAGS or self._open[-1].block_depth < depth
            ):
                depths = self._depths[self._open.pop().tag]
                if depths and depths[-1] == len(self._open):
                    depths.pop()

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].is_muted:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            if self._depths["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_title = bool(self._depths["h1"])
                self._blocks.append(
                    (
                        self._open[-1].container,
                        text,
                        min(self._link_chars, len(text)),
                        is_title,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _measure(self) -> None:
        """Finalise the boilerplate flags and aggregate the remaining containers' text statistics bottom-up."""
        for container, text, link_chars, is_title in self._blocks:
            container.n_chars += len(text)
            container.link_chars += link_chars
            container.title_chars += len(text) * is_title
            container.score += 1 if is_title else len(text) - link_chars
            container.prose_chars += (len(text) - link_chars) * (not is_title)
            if is_title and container.parent:
                container.has_title, container.boost = True, _BOOST
        self._spare_wrappers()
        for child in reversed(self.containers[1:]):
            child.is_furniture |= (
                child.n_links >= 3
                and child.link_chars + child.n_links > 0.8 * child.n_chars
            )
            if not child.is_furniture:
                child.parent.score += (
                    child.score if child.tag in ("ol", "ul") else child.score / 2
                )
                for stat in ("n_chars", "title_chars", "link_chars", "n_links"):
                    setattr(
                        child.parent,
                        stat,
                        getattr(child.parent, stat) + getattr(child, stat),
                    )
        for child in self.containers[1:]:
            if child.is_furniture or child.parent.is_furniture:
                child.is_furniture, child.score = True, 0

    def _spare_wrappers(self) -> None:
        """Clear the boilerplate flag on containers that wrap the main element, or a title and most of the prose."""
        for child in reversed(self.containers[1:]):
            child.parent.prose_chars += child.prose_chars
            child.parent.has_title |= child.has_title
        prose_threshold = max(
            self.containers[0].prose_chars / 2, _MIN_WRAPPED_ARTICLE_LENGTH
        )
        if self._landmark and not self._landmark.is_furniture:
            wrappers = self._landmark.ancestry()
        else:
            wrappers = (
                node
                for node in self.containers
                if node.has_title and node.prose_chars > prose_threshold
            )
        for wrapper in wrappers:
            wrapper.is_furniture = False


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's path step and whether it is boilerplate. Article headers count as content."""
    has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and in_article
    )
    if not attributes:
        return tag, has_boilerplate_tag
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, has_boilerplate_name = _parse_class_and_id(
        attrs.get("class", ""), attrs.get("id", ""), in_article
    )
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return (
        tag + classes,
        has_boilerplate_tag
        or has_boilerplate_name
        or bool(hidden)
        or attrs.get("role") in _BOILERPLATE_ROLES,
    )


@lru_cache(4096)
def _parse_class_and_id(
    classes: str, element_id: str, in_article: bool
) -> tuple[str, bool]:
    words_by_name = {
        name: {word.lower() for word in _NAME_WORD.findall(name)}
        for name in (*classes.split(), element_id)
    }
    relevant_names = {
        name: words for name, words in words_by_name.items() if not words & _STATE_WORDS
    }
    normalised_classes = sorted(
        {re.sub(r"\d+", "", name) for name in classes.split() if name in relevant_names}
    )
    is_boilerplate = any(
        words & _BOILERPLATE_WORDS
        or ("header" in words and not in_article and not words & _ARTICLE_WORDS)
        for words in relevant_names.values()
    )
    return "".join(f".{name}" for name in normalised_classes), is_boilerplate
