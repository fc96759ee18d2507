"""HTML pages as small trees of block elements, and their alignment.

A tree keeps block elements and runs of text; inline markup melts into the text.
Neighbours that repeat (list items, paragraphs, elements of one class) fold into
one node, so pages of one layout have nearly the same tree whatever their length.
"""

from __future__ import annotations

import html
import json
import re
from dataclasses import dataclass, field
from functools import lru_cache

# Comments, declarations and tags; quoted attribute values may hold ">".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAMED = re.compile(r"\b(?:class|id|role)\b", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not markup or never shown.
SKIPPED = frozenset("iframe noscript script select style svg template textarea title".split())
# An opening tag ends these elements, looked for up to the nearest of the others.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}

# Elements around the main text, by tag, ARIA role, and words of class and id.
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar".split()
)
PAGE_HEADERS = frozenset("header masthead".split())
MAIN_TAGS = frozenset(["article", "main"])
# Elements that fold with a like neighbour even without a class.
ITEMS = frozenset("#text article blockquote dd dt h2 h3 h4 h5 h6 li p pre td th tr".split())


@dataclass(slots=True)
class Node:
    """``texts`` holds (place in the page, text, characters in links)."""

    label: str
    count: int = 1
    children: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str, int]] = field(default_factory=list)


def _matched(a: Node, b: Node) -> int:
    """Simple tree matching: how many nodes an ordered matching can pair."""
    if a.label != b.label:
        return 0
    return 1 + (_table(a.children, b.children)[-1][-1] if a.children and b.children else 0)


def _table(xs: list[Node], ys: list[Node]) -> list[list[int]]:
    best = [[0] * (len(ys) + 1)]
    for x in xs:
        row = [0]
        for j, y in enumerate(ys):
            row.append(max(best[-1][j + 1], row[j], best[-1][j] + _matched(x, y)))
        best.append(row)
    return best


def align(xs: list[Node], ys: list[Node]) -> list[tuple[int, int]]:
    """Positions of the siblings that the best matching of two lists pairs."""
    if len(xs) == len(ys) and all(x.label == y.label for x, y in zip(xs, ys, strict=True)) and len({x.label for x in xs}) == len(xs):
        return [(i, i) for i in range(len(xs))]
    best, pairs = _table(xs, ys), []
    i, j = len(xs), len(ys)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def merge(into: Node, other: Node) -> None:
    """Add ``other``, a node with the same label; what has no partner goes beside its neighbours."""
    into.count += other.count
    into.texts += other.texts
    if not into.children:
        into.children = other.children
        return
    if not other.children:
        return
    partner = {j: i for i, j in align(into.children, other.children)}
    merged, at = [], 0
    for j, child in enumerate(other.children):
        if j in partner:
            merged += into.children[at : partner[j] + 1]
            at = partner[j] + 1
            merge(merged[-1], child)
        else:
            merged.append(child)
    into.children = merged + into.children[at:]


def _append(parent: Node, child: Node) -> None:
    """Add a finished child; it folds with a like neighbour."""
    last = parent.children[-1] if parent.children else None
    if last is not None and last.label == child.label and (child.label in ITEMS or "." in child.label):
        count = last.count
        merge(last, child)
        last.count = count
    else:
        parent.children.append(child)


@lru_cache(maxsize=20_000)
def _describe(tag: str, attributes: str, inner: bool) -> tuple[str, bool]:
    """An element's label, and whether it and its content are beside the main text."""
    named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    kind = named.get("class", "").lower()
    first = _WORD.findall(kind.split()[0]) if kind.split() else []
    words = _WORD.findall(f"{kind} {named.get('id', '').lower()}")
    header = tag == "header" or (words and words[-1] in PAGE_HEADERS and len(words) < 3)
    aside = tag in ASIDE_TAGS or named.get("role", "").lower() in ASIDE_ROLES or not ASIDE_WORDS.isdisjoint(words) or (header and not inner)
    return (f"{tag}.{'-'.join(first)}" if first else tag), aside and tag not in ("body", "main")


def parse_page(source: str) -> Node:
    """The tree of a page.  Unclosed and wrongly nested elements are mended as browsers do."""
    root = Node("page")
    # Open elements: tag, node of the block or None for inline ones, beside the main text, inside an article.
    stack: list[tuple[str, Node | None, bool, bool]] = [("", root, False, False)]
    blocks = [root]
    run: list[str] = []
    links = place = at = 0

    def end_run() -> None:
        nonlocal links, place
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                _append(blocks[-1], Node("#text", texts=[(place, text, links)]))
                place += 1
            run.clear()
        links = 0

    def pop() -> None:
        _, node, _, _ = stack.pop()
        if node is not None:
            end_run()
            blocks.pop()
            _append(blocks[-1], node)

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1][2]:
            run.append(text)
            if any(open_tag == "a" for open_tag, *_ in stack[-3:]):
                links += len(text)

    while True:
        found = _MARKUP.search(source, at)
        add(source[at : found.start() if found else None])
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    while len(stack) > i:
                        pop()
                    break
                if tag not in BLOCKS and stack[i][1] is not None:
                    break
        elif tag == "br":
            add(" ")
        elif tag in SKIPPED:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif tag in VOID:
            if tag == "hr":
                end_run()
        else:
            block = tag in BLOCKS
            ended, within = ENDS.get(tag, (frozenset(["p"]), BLOCKS - {"p"}) if block else (frozenset(), frozenset()))
            if ended:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ended:
                        while len(stack) > i:
                            pop()
                        break
                    if stack[i][0] in within:
                        break
            _, _, aside, inner = stack[-1]
            label, beside = _describe(tag, found[3] if "=" in found[3] and _NAMED.search(found[3]) else "", inner)
            if block:
                end_run()
                blocks.append(Node(label))
            stack.append((tag, blocks[-1] if block else None, aside or beside, inner or tag in MAIN_TAGS))
    while len(stack) > 1:
        pop()
    end_run()
    return root


def pack(node: Node) -> str:
    """A tree without its texts, as a string."""

    def plain(x: Node) -> list:
        return [x.label, x.count, [plain(c) for c in x.children]]

    return json.dumps(plain(node), separators=(",", ":"))


def unpack(packed: str) -> Node:
    """The tree that :func:`pack` wrote."""

    def full(label: str, count: int, children: list) -> Node:
        return Node(label, count, [full(*c) for c in children])

    return full(*json.loads(packed))


def nodes_in_order(node: Node) -> list[Node]:
    out = [node]
    for child in node.children:
        out += nodes_in_order(child)
    return out


def slots(wrapper: Node, page: Node) -> list[int]:
    """For each node of ``page``, in order, its partner's number in ``wrapper``.

    A node without a partner has the number of the nearest one above that has.
    """
    number = {id(node): i for i, node in enumerate(nodes_in_order(wrapper))}
    out: list[int] = []

    def visit(above: Node, node: Node, paired: bool) -> None:
        out.append(number[id(above)])
        partner = {j: above.children[i] for i, j in align(above.children, node.children)} if paired else {}
        for j, child in enumerate(node.children):
            visit(partner.get(j, above), child, j in partner)

    visit(wrapper, page, wrapper.label == page.label)
    return out
