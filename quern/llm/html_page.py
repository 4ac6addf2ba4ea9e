"""Parse a web page into scored text containers. Parsing is linear-time, non-recursive and accepts any markup."""

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import xxhash

from quern.operators.arrays import pickle_module_by_value

# Matches comments, elements with non-prose content, tags, and declarations.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
          | (script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</\1[^>]*+>?|\Z)
          | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
          | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Modifier classes (which describe a page's state or topic rather than an element's role) and layout grid classes.
_MODIFIER = re.compile(
    r"(?:^|[-_])(?:has|is|no|not|with|without)[-_]|^(?:tag|category|lang|status|format)[-_]"
)
_GRID = re.compile(r"col|span|grid")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_LIST_TAGS = frozenset("dl ol table ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _LIST_TAGS
    | _HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dialog dt fieldset figcaption figure hgroup hr legend li menu p pre
    summary tbody tfoot th thead tr""".split()
    )
)
# Maps each tag with an optional end tag to (siblings it implicitly closes, ancestors that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_HEADER_WORDS = frozenset(
    "banner header logo masthead menu nav navbar navigation topbar".split()
)
_BOILERPLATE_WORDS = _HEADER_WORDS | frozenset(
    """ad ads adsbygoogle adv advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion disqus foot footer gdpr login modal newsletter notice pager
    pagination paywall popup promo recommended related replies reply respond share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Scores are halved when propagated to the parent, and doubled in an <article> or right after the page title.
DECAY = 0.5
EMPHASIS = 2.0
LEAD_CHARS = 80
MENU_LINKS = 3
MENU_LINK_SHARE = 0.8


@dataclass(slots=True, eq=False)
class Container:
    """An element that groups text. ``path`` is the hash of its normalised tag-class path from the body."""

    parent: "Container | None"
    step: str
    path: int
    is_chrome: bool = False
    may_be_wrapper: bool = False
    is_article: bool = False
    is_header: bool = False
    in_content: bool = False
    can_win: bool = True
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    def is_dropped(self) -> bool:
        return self.is_chrome or (
            self.links >= MENU_LINKS and self.link_chars > MENU_LINK_SHARE * self.chars
        )

    def readable_path(self) -> str:
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return ">".join(reversed(steps))


def _child_container(
    parent: Container, tag: str, attributes: dict[str, str]
) -> Container | None:
    """Create a container for an element, or return None if its text belongs to the parent container."""
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _MODIFIER.search(name)
    ]
    ids = attributes.get("id", "").split()
    words = {
        word.lower() for name in classes + ids for word in _NAME_WORDS.findall(name)
    }
    role = attributes.get("role")
    hidden = "hidden" in attributes or _INVISIBLE.search(attributes.get("style", ""))
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or bool(hidden)
    )
    maybe_boilerplate = tag == "form" or (
        tag != "main"
        and tag not in _HEADING_TAGS
        and not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    if not (
        is_boilerplate
        or maybe_boilerplate
        or tag in _CONTAINER_TAGS
        or tag in _LIST_TAGS
    ):
        return None
    names = {
        name if _GRID.match(name) else re.sub("[0-9]+", "#", name)
        for name in classes or ids
    }
    step = ".".join([tag, *sorted(names)]).lower()
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    return Container(
        parent,
        step,
        xxhash.xxh64_intdigest(step.encode(), parent.path) >> 1,
        is_chrome=is_boilerplate or maybe_boilerplate,
        may_be_wrapper=maybe_boilerplate
        and not is_boilerplate
        and words.isdisjoint(_HEADER_WORDS),
        is_article=is_article,
        is_header=not hidden and (tag == "header" or "header" in words),
        in_content=parent.in_content or is_article or "main" in (tag, role),
        # Treat a bare <div> as a paragraph until a block element opens inside it.
        can_win=tag in _CONTAINER_TAGS and step != "div",
    )


class Page:
    """A parsed HTML page, holding its containers and text."""

    def __init__(self, source: str) -> None:
        body = Container(None, "body", 0)
        self._containers, self._pieces = [body], []
        self._open: list[tuple[str, Container, int]] = [("body", body, 0)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._suspects: list[tuple[int, Container]] = []
        self._has_title, self._lead = False, None
        parts = iter(_MARKUP.split(source.removeprefix("\ufeff")))
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if tag in _BLOCK_TAGS or tag == "br":
                    self._pieces.append((body, " "))
                if not closing:
                    self._start(tag, attributes)
                elif (
                    tag in _BLOCK_TAGS
                    or tag in _BOILERPLATE_TAGS
                    or self._depths[tag][-1] > self._open[-1][2]
                ):
                    self._close(self._depths[tag][-1])
            if text:
                self._add_text(text)
        self._candidates = self._score()

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its descendants. Depth 0 means the tag is not open."""
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()
        while self._suspects and self._suspects[-1][0] >= len(self._open):
            self._suspects.pop()

    def _start(self, tag: str, source: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = (
                max(self._depths[name][-1] for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            self._close(sibling_depth if sibling_depth > scope_depth else 0)
        if tag in _VOID_TAGS or (source.endswith("/") and tag != "a"):
            return
        depth, (_, container, block_depth) = len(self._open), self._open[-1]
        container.can_win |= tag in _BLOCK_TAGS and container.step == "div"
        container.links += tag == "a"
        if tag in ("h1", "main"):
            # Suspected boilerplate that contains the title or main content is a page wrapper, despite its name.
            self._has_title = True
            while self._suspects:
                self._suspects.pop()[1].is_chrome = False
        if tag in _HEADING_TAGS and container.is_header and container.in_content:
            container = container.parent
        attributes = {
            name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
        }
        is_plain = not attributes and not (
            tag in _CONTAINER_TAGS or tag in _LIST_TAGS or tag in _BOILERPLATE_TAGS
        )
        if not is_plain and (child := _child_container(container, tag, attributes)):
            self._containers.append(container := child)
            if child.may_be_wrapper:
                self._suspects.append((depth, child))
        self._depths[tag].append(depth)
        self._open.append(
            (tag, container, depth if tag in _BLOCK_TAGS else block_depth)
        )

    def _add_text(self, text: str) -> None:
        container = self._open[-1][1]
        num_chars = len(text.strip())
        self._pieces.append(
            (
                container,
                html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text,
            )
        )
        container.chars += num_chars
        if self._depths["a"][-1]:
            container.link_chars += num_chars
            return
        container.score += num_chars
        if self._has_title and not self._lead and num_chars >= LEAD_CHARS:
            self._lead = (
                None if container.is_chrome or self._depths["h1"][-1] else container
            )

    def _score(self) -> list[Container]:
        """Propagate scores up the tree and return the main-content candidates."""
        if self._lead:
            self._lead.score *= EMPHASIS
        for container in reversed(self._containers[1:]):
            parent = container.parent
            if not container.is_dropped():
                parent.score += container.score * (
                    DECAY if container.can_win and not parent.is_article else 1
                )
                parent.chars += container.chars
                parent.link_chars += container.link_chars
                parent.links += container.links
            container.score *= EMPHASIS if container.is_article else 1
        retained = self._below([self._containers[0]])
        return [
            container
            for container in self._containers
            if container.can_win and container in retained
        ]

    def _below(self, roots: Sequence[Container]) -> set[Container]:
        """Return ``roots`` and their descendants, skipping boilerplate and menu subtrees."""
        retained = set(roots)
        retained.update(
            c for c in self._containers if c.parent in retained and not c.is_dropped()
        )
        return retained

    def best(self, paths: Sequence[int] = ()) -> Container:
        """Return the top-scoring candidate on the first matching path, falling back to the top-scoring overall."""
        for path in paths:
            if matches := [
                container for container in self._candidates if container.path == path
            ]:
                return max(matches, key=lambda container: container.score)
        return max(self._candidates, key=lambda container: container.score)

    def text(self, main: Container) -> str:
        """Return the text of ``main``. Sections and named containers with the same path count as one article."""
        is_multipart = not main.is_article and (
            "." in main.step or main.step == "section"
        )
        retained = self._below(
            [c for c in self._candidates if c.path == main.path]
            if is_multipart
            else [main]
        )
        return " ".join(
            "".join(
                text if container in retained else " "
                for container, text in self._pieces
            ).split()
        )


pickle_module_by_value(__name__)
