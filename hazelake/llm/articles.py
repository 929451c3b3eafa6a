"""The main text of web pages, found by scoring the tree of elements.

Each paragraph earns points for its length and commas. It passes them to its
parent, half of them to the grandparent, a third to the next ancestor and so on;
links in a container discount what it gathers. From the container with most points
the article reaches up through the enclosing ones, as long as these add text with
few links; so short sections and headings stay with the long ones.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold the article's own text.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea input iframe object svg canvas dialog menu".split()
)
# Words in class or id names that mark what surrounds an article.
_MARKS = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|comment-?list|cookies?|consent|disqus|footer|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|signup|social"
    r"|sponsor(?:ed)?|subscribe|toolbar|widget)"
)
BOILERPLATE = re.compile(rf"(?:^|[\s_-]){_MARKS}(?:$|[\s_-])", re.IGNORECASE)
# Names of such words alone, or with words for parts of a page. Other names, such as
# `social-impact`, may as well come from the heading of a section.
_PARTS = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|header|icons?|inner|items?|left|links?|lists?|media|page|panel|posts?"
    r"|right|section|site|slot|stories|title|top|unit|wrap|wrapper|\w*\d\w*)"
)
PLAINLY = re.compile(rf"(?:{_PARTS}[_-]+)*{_MARKS}(?:[_-]+(?:{_MARKS}|{_PARTS}))*", re.IGNORECASE)
# Of these, the ones that name what readers wrote, which may be longer than the article.
DISCUSSION = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Text itself rather than a container of it: no name marks these.
TEXTUAL = HEADINGS | INLINE | frozenset("p pre blockquote li dt dd td th figure figcaption".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "names", "doubtful", "points", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, names: str = ""):
        self.tag, self.parent, self.dropped, self.names = tag, parent, dropped, names
        self.parts: list[Node | str] = []
        self.doubtful = False  # marked by a name that a section of the article may have too
        self.points, self.length, self.linked = 0.0, 0, 0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.marked: list[Node] = []  # seem to surround the article, but may enclose it
        self.bodies: list[Node] = []
        self.ended = False

    def close(self) -> None:
        self.ended = True
        super().close()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """An unclosed comment runs to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ended else end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:  # a new block ends an open paragraph
            self._close("p", INLINE)
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag, INLINE | {"p"})
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        inside = self._within("article", "main")
        dropped = (tag in DROPPED and tag != "form") or (tag == "header" and not inside) or "hidden" in named
        node = Node(tag, self.at, dropped, names)
        if tag in ("article", "main"):
            self.bodies.append(node)
        elif not dropped and (tag == "form" or named.get("role") in ROLES):
            self.marked.append(node)
        elif not dropped and tag not in TEXTUAL and BOILERPLATE.search(names):
            # Within an article, ids are often made from headings; classes are not.
            plain = (named.get("class") if inside else names) or ""
            node.doubtful = not any(map(PLAINLY.fullmatch, plain.split()))
            self.marked.append(node)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, None)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _within(self, *tags: str) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def _close(self, tag: str, through: frozenset[str] | None) -> None:
        """Leave the nearest open element of this kind, if only elements of `through` (or any) are open in it."""
        node = self.at
        while node.parent and node.tag != tag and (through is None or node.tag in through):
            node = node.parent
        if node.parent and node.tag == tag:
            self.at = node.parent


def _blocks(top: Node) -> list[tuple[Node, str, int]]:
    """Blocks of text under a node in page order: their element, text and characters within links."""
    out: list[tuple[Node, str, int]] = []
    pieces: list[str] = []
    state = [0]

    def flush(owner: Node) -> None:
        if text := " ".join("".join(pieces).split()):
            out.append((owner, text, min(state[0], len(text))))
        pieces.clear()
        state[0] = 0

    steps: list[tuple[Node, Node | str | None, bool, Node]] = [(top, None, False, top)]
    while steps:  # a stack of own, as pages may nest deeper than Python's calls
        node, part, linked, owner = steps.pop()
        if isinstance(part, str):
            pieces.append(part)
            state[0] += len(part) if linked else 0
        elif part is node:  # the end of a block
            flush(node)
        elif node.dropped and node is not top:
            pieces.append(" ")
        elif node.tag == "br":
            pieces.append(" ")
        else:
            block = node.tag not in INLINE
            if block:
                flush(owner)
                owner = node
                steps.append((node, node, False, node))
            linked = linked or node.tag == "a"
            steps.extend(
                (node, x, linked, owner) if isinstance(x, str) else (x, None, linked, owner) for x in reversed(node.parts)
            )
    return out


def _drop_marked(tree: _Tree) -> None:
    """Drop the marked elements but those that enclose the article.

    These hold the longest article or main element, or most of the paragraphs in
    it or, without one, in the page. A discussion must hold all of them. Where the
    mark is doubtful, the element goes only if a third of its text is links, if it has
    a form, or if it is a discussion that ends the article.
    """
    if not tree.marked:
        return
    held: dict[int, int] = {}
    text_of: dict[int, list[int]] = {}
    forms = set()
    for node in tree.marked:
        above = node if node.tag == "form" else None
        while above:
            forms.add(id(above))
            above = above.parent
    paragraphs, last = [], None
    for owner, text, linked in _blocks(tree.root):
        above = last = owner
        while above:
            sums = text_of.setdefault(id(above), [0, 0])
            sums[0] += len(text)
            sums[1] += linked
            above = above.parent
        if owner.tag == "p" or len(text) > 80:
            above, size = owner, len(text) - linked
            paragraphs.append((owner, size))
            while above:
                held[id(above)] = held.get(id(above), 0) + size
                above = above.parent
    scope, spared = tree.root, set()
    for tag in ("main", "article"):
        bodies = [x for x in tree.bodies if x.tag == tag and held.get(id(x)) and not BOILERPLATE.search(x.names)]
        if bodies:
            above = scope = max(bodies, key=lambda x: held[id(x)])
            while above:
                spared.add(id(above))
                above = above.parent
    within: dict[int, int] = {}
    for owner, size in paragraphs:
        path = []
        while owner and owner is not scope:
            path.append(id(owner))
            owner = owner.parent
        if owner:
            for x in path:
                within[x] = within.get(x, 0) + size
    whole = held.get(id(scope), 0)
    ending = set()  # elements that hold the last text of the article, or of the page
    for owner, _, _ in _blocks(scope):
        last = owner
    while last:
        ending.add(id(last))
        last = last.parent
    for node in tree.marked:
        if node.doubtful:
            length, links = text_of.get(id(node), (0, 0))
            ends = DISCUSSION.search(node.names) and id(node) in ending
            if not (3 * links > length or id(node) in forms or ends):
                continue
        own = within.get(id(node), 0)
        most = own == whole if DISCUSSION.search(node.names) else 2 * own > whole
        node.dropped = id(node) not in spared and not (own and most)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_marked(tree)
    blocks = _blocks(tree.root)
    scored: dict[int, Node] = {}
    for owner, text, linked in blocks:
        points = 1 + text.count(",") + len(text) / 100
        node, distance = (owner if owner.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre") else owner.parent), 1
        above = owner
        while above:
            above.length += len(text)
            above.linked += linked
            above = above.parent
        while node:
            node.points += points / distance
            scored[id(node)] = node
            node, distance = node.parent, distance + 1
    if not scored:
        return ""

    def merit(node: Node) -> float:
        weight = {"article": 3, "main": 2}.get(node.tag, 1)
        return weight * node.points * (1 - node.linked / max(node.length, 1))

    top = max(scored.values(), key=merit)
    best = merit(top)
    least = best / 5
    above = top
    while above:  # nothing of an article element is left out
        top = above if above.tag == "article" else top
        above = above.parent
    kept, own = {id(top)}, set()  # elements kept whole, and those whose own text is kept
    whole = top.tag in ("article", "main")
    in_main = False
    above = top.parent
    while above:
        in_main = in_main or above.tag == "main"
        above = above.parent
    while top.parent:
        parent, added = top.parent, 0
        for x in parent.parts:
            if not isinstance(x, Node) or x is top or x.dropped or not x.length:
                continue
            reads = 4 * x.linked < x.length
            if whole:  # beside a whole article only its headings and others of its size belong to it, not teasers
                further = x.tag == "article" and not BOILERPLATE.search(x.names) and 2 * merit(x) >= best
                fits = reads and (x.tag in HEADINGS or further)
            else:
                fits = reads or (x.tag == top.tag and merit(x) >= least)
            if fits:
                kept.add(id(x))
                added += x.length
        rest = parent.length - top.length - added
        if not whole:
            own.add(id(parent))
        if rest > added and not (in_main and not whole):
            break
        top = parent
        whole = whole or top.tag == "main"

    def inside(node: Node | None) -> bool:
        if id(node) in own:
            return True
        while node and id(node) not in kept:
            node = node.parent
        return node is not None

    return "\n".join(text for owner, text, _ in blocks if inside(owner))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with `text`, the main text, and `n_chars`, its code points (replacing columns of these names).

    Null and empty pages, and pages without an article, give an empty text.
    """

    def run(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    rest = [c for c in pages.columns if c not in ("text", "n_chars")]
    text = F.pandas_udf(run, "string")(F.col(html_col))
    return pages.select(*rest, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
