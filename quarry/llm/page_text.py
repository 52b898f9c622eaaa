"""Main text of web pages, with the furniture of each site removed.

Every element is hashed with all that it holds. Spark counts on how many different pages of a
host each hash occurs; an element that recurs on many of them belongs to the site's template and
is deleted with all its content, in articles as well as around them. Paragraphs, headings and
whatever holds a good part of a page's prose never count as template. Copies of a page, also with
another title, date or menu, count as one page. Elements whose tag or name says that they are not
part of the article (menus, adverts, comments and the like) go as well, so single pages are
cleaned too.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records
from quarry.session import cut_lineage

#: An element is a template part if it occurs on at least this share of a host's pages, and on
#: at least LEAST_PAGES. The share bounds a host's list: ten times the elements of a page.
TEMPLATE_SHARE = 0.1
LEAST_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption address summary".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var".split())
_NEVER = frozenset("nav header footer aside form button dialog head menu title object canvas audio video".split())
#: Names of furniture. They count alone and among words that say only how a part is laid out.
_FURNITURE = frozenset("ad ads advert adverts advertisement sponsored promo banner cookie cookies consent gdpr notice newsletter popup "
                       "modal nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer masthead share "
                       "sharing social pagination search complementary contentinfo".split())
#: Of these, the names that also count after any other word, as in "google-ad" or "left-sidebar".
_MAIN_WORDS = frozenset("ad ads advert adverts advertisement breadcrumb breadcrumbs footer menu nav navbar navigation newsletter notice "
                        "pagination sidebar comment comments".split())
_COMMENTS = frozenset("comment comments disqus replies".split())
_LINKED = frozenset("related recommended teaser teasers".split())
_NOT_THE_TEXT = _FURNITURE | _LINKED
_LAYOUT = frozenset("area author bar block body bottom box button buttons container content form icons inner items left links list "
                    "message meta right section slot text thread top unit wrap wrapper".split())
#: Words that make a name tell of the elements around or the subject: "has-sidebar", "category-social".
_ABOUT = frozenset("category format has hide is no show tag topic type with without".split())
_SITE_HEADERS = frozenset(["header", "site-header", "main-header", "top-header"])
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p", "blockquote", "pre"}
#: Characters from which text outside paragraphs and headings counts as prose rather than a label.
LONG_TEXT = 40
#: An element in an article is counted for the template if it holds at most one in so many characters of the page's prose.
SMALL_PART = 5


class Element:
    """An element of a page; ``parts`` are its texts and elements in order."""

    __slots__ = ("tag", "names", "parts", "digest", "prose", "furniture")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.parts, self.digest, self.prose, self.furniture = tag, names, [], 0, 0, False


def parse(page: str) -> Element:
    """The element tree of a page; missing end tags are supplied, stray ones ignored."""
    root = Element("")
    path, at = [root], 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            path[-1].parts.append(page[at:m.start()])
        at = m.end()
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if m["end"]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == tag:
                    del path[depth:]
                    break
                if tag in _INLINE and path[depth].tag not in _INLINE:
                    break
            continue
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(m["attrs"])) if m["attrs"] else ""
        if tag not in _INLINE and tag not in _VOID:
            # A new block ends an open paragraph, and an item ends the item before it.
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == "p" or (path[depth].tag == tag and tag in _PROSE):
                    del path[depth:]
                    break
                if path[depth].tag not in _INLINE:
                    break
        element = Element(tag, names)
        path[-1].parts.append(element)
        if tag not in _VOID and not (m["attrs"] or "").endswith("/"):
            path.append(element)
    path[-1].parts.append(page[at:])
    return root


def elements(root: Element) -> list[Element]:
    """All elements below ``root``, each after its ancestors."""
    found = [root]
    for element in found:
        found += [p for p in element.parts if type(p) is Element]
    return found


def hash_subtrees(root: Element) -> None:
    """Set the digest of each element from its tag, names, text and elements; 0 without text."""
    for element in reversed(elements(root)):
        own = [p if type(p) is str else str(p.digest) for p in element.parts]
        filled = any(p.strip() if type(p) is str else p.digest for p in element.parts)
        text = "\0".join([element.tag, element.names, *own]).encode("utf-8", "replace")
        element.digest = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True) if filled else 0


def _named(element: Element, kinds: frozenset[str]) -> bool:
    """Whether one of the element's names says that it is of these kinds."""
    for name in element.names.split():
        parts = [p.lower() for p in _NAME_PART.findall(name)]
        if not kinds.isdisjoint(parts) and _ABOUT.isdisjoint(parts):
            if all(p in kinds or p in _LAYOUT or p in _FURNITURE for p in parts):
                return True
            while parts[-1] in _LAYOUT:
                parts.pop()
            if parts[-1] in kinds and parts[-1] in _MAIN_WORDS:
                return True
    return False


def weigh(root: Element) -> None:
    """Set the characters of prose in each element: paragraphs, headings and long texts, without links."""
    loose: dict[Element, int] = {}
    for element in reversed(elements(root)):
        text = prose = 0
        for p in element.parts:
            if type(p) is str:
                text += len(p.strip())
            else:
                text += loose.pop(p, 0)
                prose += p.prose
        if element.tag in _INLINE:
            loose[element] = 0 if element.tag == "a" else text
        elif element.tag in _PARAGRAPHS or text >= LONG_TEXT:
            prose += text
        element.prose = 0 if element.tag in _NEVER and element.tag != "form" else prose


def holds_most(element: Element, root: Element) -> bool:
    """Whether at least half of the page's prose lies in the element."""
    return 0 < root.prose <= 2 * element.prose


def mark_furniture(root: Element) -> None:
    """Mark what is not part of the article by its tag or names.

    Articles are furniture only if they are comments or lead to other articles. Comments and
    notices can be longer than the article. So an element around most of the page's prose is
    spared in spite of its name only where nothing else can be the main text: in an article if
    only headings would be left, outside if the page has no article. Comments outside an article
    need both. Of an article's own header the headings stay.
    """
    weigh(root)
    held, in_article = [], set()
    for element in elements(root):
        inside = element in in_article
        if inside or element.tag == "article":
            in_article.update(p for p in element.parts if type(p) is Element)
        if inside and element.tag == "header":
            element.parts = list(topmost(element, _HEADINGS))
            element.furniture = not element.parts
        elif element.tag in _NEVER:
            element.furniture = element.tag != "form" or not holds_most(element, root)
        elif element.names and element.tag not in ("html", "body", "main"):
            article = element.tag == "article"
            comments = _named(element, _COMMENTS)
            if article and not comments:
                element.furniture = _named(element, _LINKED) and not holds_most(element, root)
            elif comments or _named(element, _NOT_THE_TEXT) or (
                    not inside and not _SITE_HEADERS.isdisjoint(element.names.lower().split())):
                element.furniture = True
                if holds_most(element, root):
                    held.append((element, inside, comments))
    if held:
        articles = list(topmost(root, ("article",)))
        bare = all(e.tag in _HEADINGS for a in articles or [root] for e in prose_elements(a))
        for element, inside, comments in held:
            element.furniture = not (bare if inside else not articles and (bare or not comments))


def topmost(root: Element, tags: Collection[str]) -> Iterator[Element]:
    """The outermost elements of these tags below ``root`` and outside furniture, in page order."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag in tags:
            yield element
        else:
            stack += [p for p in reversed(element.parts) if type(p) is Element and not p.furniture]


def shown_prose(element: Element) -> int:
    """The characters of prose in an element outside furniture."""
    shown, queue = element.prose, [element]
    for inner in queue:
        for p in inner.parts:
            if type(p) is Element:
                if p.furniture:
                    shown -= p.prose
                else:
                    queue.append(p)
    return shown


def prose_elements(root: Element) -> Iterator[Element]:
    """The elements outside furniture that hold prose of their own, not only in inner elements."""
    queue = [root]
    for element in queue:
        inner = [p for p in element.parts if type(p) is Element]
        if element.prose > sum(p.prose for p in inner):
            yield element
        queue += [p for p in inner if not p.furniture]


def content_roots(root: Element) -> list[Element]:
    """The page's articles, or else its main part, if most of its prose lies there; or the whole page."""
    shown = shown_prose(root)
    for tag in ("article", "main"):
        roots = list(topmost(root, (tag,)))
        if roots and 2 * sum(map(shown_prose, roots)) >= shown:
            return roots
    return [root]


def site_parts(root: Element) -> list[Element]:
    """The elements that can be parts of the site's template, with their digests set.

    Paragraphs, headings and the like are the page's own, as are elements around most of the
    page's prose and, in articles, around more than a small part of it.
    """
    found, queue = [], [(root, 2)]
    for element, part in queue:
        for p in element.parts:
            if type(p) is Element and not p.furniture and p.tag not in _INLINE and p.tag not in _PROSE and p.tag not in _VOID:
                inside = SMALL_PART if p.tag == "article" else part
                queue.append((p, inside))
                if p.tag not in ("article", "main") and (not p.prose or p.prose * inside < root.prose):
                    found.append(p)
    if found:
        hash_subtrees(root)
    return [e for e in found if e.digest]


def mark_template(root: Element, template: Collection[int]) -> None:
    """Mark the elements of the site's template as furniture, unless nothing else has prose."""
    hash_subtrees(root)
    marked = [e for e in elements(root) if e.digest in template and not e.furniture]
    for element in marked:
        element.furniture = True
    if root.prose and not shown_prose(root):
        for element in marked:
            element.furniture = not holds_most(element, root)


def blocks(element: Element) -> Iterator[str]:
    """The text blocks below an element in page order, without furniture."""
    inside = [iter([element])]
    text: list[str] = []
    while inside:
        part = next(inside[-1], None)
        if part is None:
            inside.pop()
        elif part == "\0":
            if joined := " ".join(html.unescape("".join(text)).split()):
                yield joined
            text = []
        elif type(part) is str:
            text.append(part)
        elif part.tag in _VOID:
            text.append(" ")
        elif part is element or not part.furniture:
            inside.append(iter(part.parts if part.tag in _INLINE else ["\0", *part.parts, "\0"]))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article of a page as blocks joined by an empty line; '' for null or without text."""
    if not page:
        return ""
    root = parse(page.replace("\0", " "))
    mark_furniture(root)
    if template:
        mark_template(root, template)
    return "\n\n".join(b for r in content_roots(root) for b in blocks(r))


def copy_keys(root: Element) -> list[int]:
    """Three numbers of which copies of a page share at least two: those of its longest texts.

    Titles, dates and menus are short, and one changed paragraph changes one number. One long
    notice that a site repeats on all pages does not make them copies of each other.
    """
    texts = [next(blocks(e), "") for e in prose_elements(root)] or [b for r in content_roots(root) for b in blocks(r)]
    keys = [hash_of(b) for b in sorted(set(texts), key=lambda b: (-len(b), b))[:3]]
    return keys + [hash_of(texts)] * (3 - len(keys))


def site_templates(df: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """For each host the digests of elements that recur on many of its pages.

    Copies of a page count once, so they make none of its text a template: pages are told apart
    by three keys each, and the middle one of the three counts holds.
    """
    def make():
        def apply(hosts, pages):
            seen = set()
            for host, page in zip(hosts, pages):
                if host is None or not page:
                    continue
                root = parse(page.replace("\0", " "))
                mark_furniture(root)
                found = [0, *(e.digest for e in site_parts(root))]
                seen.update((host, n, key, digest) for n, key in enumerate(copy_keys(root)) for digest in found)
            return seen
        return apply

    found = map_records(df, [host_col, html_col], make, "host string, n int, content long, element long")
    counted = found.distinct().groupBy("host", "element", "n").agg(F.count(F.lit(1)).alias("pages"))
    counted = counted.groupBy("host", "element").agg(F.sort_array(F.collect_list("pages"))[1].alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    counted = cut_lineage(counted, "elements")
    total = counted.where("element = 0").select("host", F.col("pages").alias("total"))
    return (counted.where("element != 0").join(total, "host").where(F.col("pages") >= F.col("total") * TEMPLATE_SHARE)
            .groupBy("host").agg(F.collect_list("element").alias("template")))


def hash_of(value: str | list[str]) -> int:
    return int.from_bytes(hashlib.blake2b(repr(value).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def extract_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the id, the URL, ``text`` and ``n_chars``.

    Null and empty pages, and pages without text, give ''. Pages without a URL belong to no
    host and lose only what their own elements' tags and names give away.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                      F.when(host != "", host).alias("host"))
    templates = cut_lineage(site_templates(pages), "templates")

    def make():
        held: dict[tuple, frozenset] = {}

        def apply(ids, urls, htmls, parts):
            for key, url, page, template in zip(ids, urls, htmls, parts):
                listed = tuple(template or ())
                text = main_text(page, held.setdefault(listed, frozenset(listed)))
                yield key, url, text, len(text)
        return apply

    return map_records(pages.join(templates, "host", "left"), ["id", "url", "html", "template"], make,
                       f"`{id_col}` {id_type}, `{url_col}` string, text string, n_chars long")
