"""Reading web pages: the text blocks of a page and the tree of containers that hold them.

Follows the parts of the HTML rules that decide where text belongs: raw text of
scripts, implied end tags, stray and missing end tags, and pages that are cut off.
"""
import functools
import html
import re

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
CONTAINER = frozenset("""html body main article section div header footer nav aside form fieldset table tbody thead tfoot tr td th ul ol
    dl menu details dialog figure center search""".split())
BLOCK = CONTAINER | frozenset("""head p h1 h2 h3 h4 h5 h6 hgroup li dt dd pre blockquote address hr caption figcaption summary legend
    option optgroup dir""".split())
# An element of the first kind ends an open one of the second, unless one of the third stands between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in ENDS.items()}
P_ENDS = frozenset(["p"]), frozenset("td th caption button object table".split())

# What is never a page's own text, by element, by role, and by the words of its class or id.
ASIDE_TAGS = RAW | frozenset("head nav footer aside form fieldset menu search button select option template noscript object svg canvas audio video dialog".split())
ASIDE_ROLES = frozenset("navigation contentinfo complementary search form alert dialog alertdialog menu menubar toolbar".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb
    breadcrumbs pagination sidebar footer cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription comment
    comments reply replies respond disqus share sharing social related recommended login signup form widget widgets""".split())
HEADER_WORDS = frozenset("header masthead banner topbar".split())
PLACE_WORDS = frozenset("""box area section wrap wrapper container block list item slot unit bar top bottom left right site page global primary secondary
    inner outer links link post posts id the""".split())

MAIN, SIDE, HEAD = 1, 2, 3
DEEPEST = 200

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@functools.lru_cache(4096)
def role(tag: str, attributes: str) -> int:
    """MAIN for the element of the main text, SIDE for what surrounds it, HEAD for a header (of the page or of an article), else 0."""
    if tag in ASIDE_TAGS:
        return SIDE
    if tag in ("html", "body"):
        return 0
    found = MAIN if tag in ("main", "article") else HEAD if tag == "header" else 0
    for name, *values in _NAMES.findall(attributes):
        for value in "".join(values).split():
            if name.lower() == "role" and value.lower() in ASIDE_ROLES:
                return SIDE
            if name.lower() == "role" and value.lower() == "main" or name.lower() == "itemprop" and value == "articleBody":
                found = MAIN
            if name.lower() in ("class", "id"):
                words = {w.lower() for w in _WORDS.findall(value)} - PLACE_WORDS
                if words and words <= ASIDE_WORDS:
                    return SIDE
                if words & HEADER_WORDS and words <= HEADER_WORDS | ASIDE_WORDS:
                    found = found or HEAD
    return found


class Page:
    """``blocks``: (container number, text) of the main text in page order.  ``tree``: (parent number, tag) of each container.

    The main text lies in the page's main or article elements, or anywhere in a page
    without them.  Containers of one tag under one parent are one, repeated, so the tree
    of a page with thousands of sections is small.
    """

    def __init__(self, source: str):
        self.tree, self.known = [(-1, "")], {}
        self.stack = [("", 0, False, 0, 0)]  # tag, container, inside the main element, side elements around it, depth
        self.found, self.words = [], []
        self.read(source)
        self.end_block()
        main = [b for b in self.found if b[2]]
        self.blocks = [(node, text) for node, text, _ in main or self.found]

    def end_block(self):
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.found.append((self.stack[-1][1], text, self.stack[-1][2]))
            self.words = []

    def add(self, text: str):
        if text and not self.stack[-1][3]:
            self.words.append(html.unescape(text) if "&" in text else text)

    def read(self, source: str):
        at, last = 0, source.rfind(">") + 1
        while at < last:
            mark = _MARKUP.search(source, at, last)
            if not mark:
                break
            self.add(source[at:mark.start()])
            at = mark.end()
            if mark[2]:
                tag = mark[2].lower()
                if mark[1]:
                    self.close(tag)
                else:
                    self.open(tag, mark[3])
                    if tag in RAW:
                        end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(source, at)
                        at = end.start() if end else len(source)
        rest = source[at:]
        if "<" in rest:  # a tag or comment that is cut off
            rest = re.split(r"<(?=[a-zA-Z/!?])", rest, maxsplit=1)[0]
        self.add(rest)

    def open(self, tag: str, attributes: str):
        if tag in BLOCK:
            self.end_block()
            self.end_implied(*P_ENDS)
            if tag in ENDS:
                self.end_implied(*ENDS[tag])
        if tag in VOID:
            if tag == "br":
                self.add(" ")
            return
        _, node, main, side, depth = self.stack[-1]
        kind = role(tag, attributes)
        if tag in CONTAINER and depth < DEEPEST:
            node, depth = self.container(node, tag), depth + 1
        self.stack.append((tag, node, main or kind == MAIN, side or kind == SIDE or kind == HEAD and not main, depth))

    def container(self, parent: int, tag: str) -> int:
        if (parent, tag) not in self.known:
            self.known[parent, tag] = len(self.tree)
            self.tree.append((parent, tag))
        return self.known[parent, tag]

    def end_implied(self, tags, limits):
        for k in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[k][0]
            if tag in tags:
                del self.stack[k:]
                return
            if tag in limits or tag in CONTAINER and tag not in tags:
                return

    def close(self, tag: str):
        """End the innermost element of this tag.  The end of an inline element leaves open blocks alone."""
        if tag in BLOCK:
            self.end_block()
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                return
            if tag not in BLOCK and self.stack[k][0] in BLOCK:
                return
