"""Main text of web pages by a site style tree.

The pages of one host are merged into one tree, whose nodes are the element
paths that they share. A node whose text hardly changes from page to page has
low content entropy; one whose elements are always the same has low presentation
entropy. Branches with little of both are the site's frame and are removed from
every page. Copies of a page count once, as they say nothing of the frame. Elements that say what they are (navigation, forms, adverts and
the like) go as well, which also covers hosts with one or two pages. A class, id or role
alone removes no article and nothing that holds one or most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from urllib.parse import urlsplit

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import attach, map_batches, read_table, stored, text_or_empty, type_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^"'<>]|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)
# Elements without readable text. They end at their closing tag; without one, only the opening tag counts for nothing.
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("template", "noscript", "select", "svg", "object")}
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br input link meta source".split())
# An opening tag of the key ends an open element of the values.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
FRAME_TAGS = frozenset("nav footer aside form menu dialog button head".split())
FRAME_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                        "contentinfo cookie cookies disqus footer login menu nav navbar navigation newsletter notice popup "
                        "promo related search share sharing sidebar signup social sponsor sponsored subscribe".split())
DOUBT = 0.25  # unseen texts of a node, all different, that are reckoned with; they matter on hosts with few pages
LOW = 0.15
DEPTH = 100  # elements nested deeper are filed under the one at this depth


def blocks(page: str) -> list[tuple[str, str]]:
    """Blocks of text in page order, each with the path of its elements; frame elements are marked by '!'."""
    stack: list[tuple[str, int, bool]] = []  # tag and number of the element, whether it is or lies in an article
    opened: Counter = Counter()  # tags in the stack
    elements: list[tuple[int, str, bool, bool]] = [(-1, "", False, False)]  # parent, name, whether its tag or its names mark a frame
    holds: set[int] = set()  # elements with an article or main element in them
    found: list[tuple[int, str]] = []
    parts: list[str] = []

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((stack[-1][1] if stack else 0, text))
        parts.clear()

    at, unclosed = 0, set()
    for m in MARKUP.finditer(page):
        if m.start() < at:
            continue
        parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in HIDDEN:
            # only svg can close itself
            if not m[2] and not (tag == "svg" and m[4].endswith("/")) and tag not in unclosed:
                if end := HIDDEN[tag].search(page, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
            continue
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if m[2]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if stack and stack[-1][0] == "p":
            opened[stack.pop()[0]] -= 1
        while stack and stack[-1][0] in ENDS.get(tag, ()):
            opened[stack.pop()[0]] -= 1
        if tag == "hr":
            continue
        names = sorted({w for n in NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(n).lower()) if w}) if m[4] else []
        inside = bool(stack) and stack[-1][2]
        if tag in ("article", "main"):
            for _, k, _ in reversed(stack):
                if k in holds:
                    break
                holds.add(k)
        elements.append((stack[-1][1] if stack else 0, ".".join([tag, *names]), tag in FRAME_TAGS or tag == "header" and not inside,
                         tag not in ("html", "body", "main", "article") and not FRAME_NAMES.isdisjoint(names)))
        stack.append((tag, len(elements) - 1, inside or tag in ("article", "main")))
        opened[tag] += 1
    parts.append(page[at:])
    end_block()

    size = [0] * len(elements)  # characters in each element, without those in frames by tag
    framed = [False] * len(elements)
    for k, (parent, _, by_tag, _) in enumerate(elements[1:], 1):
        framed[k] = by_tag or framed[parent]
    for k, text in found:
        size[k] += 0 if framed[k] else len(text)
    for k in range(len(elements) - 1, 0, -1):
        size[elements[k][0]] += size[k]
    paths, depth = [""], [0]
    for k, (parent, name, by_tag, by_name) in enumerate(elements[1:], 1):
        frame = by_tag or by_name and k not in holds and 2 * size[k] <= size[0]
        depth.append(depth[parent] + 1)
        paths.append(f"{paths[parent]}/{'!' * frame}{name}" if depth[k] <= DEPTH else paths[parent] + "/!" * (frame and "!" not in paths[parent]))
    return [(paths[k], text) for k, text in found]


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def style_tree(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (host, path, importance) for every node of each host's tree.

    A node's importance is the share of the greatest possible entropy: nine
    tenths that of the texts at and below it, weighted by their length, one tenth
    that of the elements directly in it.
    """
    def start():
        def count(urls, texts):
            seen: Counter = Counter()
            pages = set()
            for url, page in zip(urls.to_pylist(), texts, strict=True):
                host, below = host_of(url), {}
                own = [(path, text) for path, text in blocks(page.as_py()) if "!" not in path]
                key = xxhash.xxh64_intdigest("\n".join(x for block in own for x in block)) >> 1
                if (host, key) in pages:
                    continue
                pages.add((host, key))
                for path, text in own:
                    seen[host, key, path, "text", xxhash.xxh64_intdigest(text) >> 1, len(text)] += 1
                    parent, _, name = path.rpartition("/")
                    below.setdefault(parent, set()).add(name)
                for path, names in below.items():
                    seen[host, key, path, "elements", xxhash.xxh64_intdigest(" ".join(sorted(names))) >> 1, 0] += 1
            return [*(zip(*seen, strict=True) if seen else [[]] * 6), list(seen.values())]
        return count

    seen = map_batches(pages.select(url_col, text_or_empty(html_col).alias(html_col)), start,
                       "host string, page long, path string, kind string, value long, length long, n long")
    seen = seen.groupBy("host", "page", "path", "kind", "value").agg(F.max("n").alias("n"), F.max("length").alias("length"))
    values = seen.groupBy("host", "path", "kind", "value").agg(F.sum("n").alias("n"), F.max("length").alias("length"))
    nodes = values.groupBy("host", "path", "kind").agg(
        F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"), F.sum(F.col("n") * F.col("length")).alias("length"))
    share = 1 - F.col("n_log_n") / ((F.col("all") + DOUBT) * F.log(F.col("all") + DOUBT))
    nodes = nodes.withColumn("entropy", share)
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.greatest(F.size(steps), F.lit(2))), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    return (nodes.select("host", "kind", "entropy", "length", F.explode(F.when(F.col("kind") == "text", above).otherwise(F.array("path"))).alias("path"))
            .groupBy("host", "path").agg(
                F.try_divide(F.sum(F.expr("if(kind = 'text', entropy * length, 0)")), F.sum("length")).alias("content"),
                F.max(F.expr("if(kind = 'elements', entropy, 0)")).alias("presentation"))
            .select("host", "path", (0.9 * F.coalesce("content", F.lit(1.0)) + 0.1 * F.col("presentation")).alias("importance")))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (id, url, text, n_chars), one for each row of pages.

    text has the blocks of the page outside removed branches, joined by an empty
    line. A null or empty page gives an empty text; pages without a readable url
    form a host of their own; rows with a null or repeated id are extracted like
    any other.
    """
    low = style_tree(pages, url_col, html_col).filter(F.col("importance") < LOW)
    low = stored(low.groupBy("host").agg(F.collect_list("path").alias("low")))

    def hosts():
        return lambda ids, urls, texts: [ids, urls, texts, [host_of(u) for u in urls.to_pylist()]]

    id_type, url_type = type_of(pages, id_col), type_of(pages, url_col)
    rows = pages.select(id_col, url_col, text_or_empty(html_col).alias("html"))
    rows = map_batches(rows, hosts, f"id {id_type}, url {url_type}, html string, host string")

    def start():
        def texts(ids, urls, pages, low):
            out = []
            for page, gone in zip(pages, low.to_pylist(), strict=True):
                gone = tuple(gone or ())
                out.append("\n\n".join(text for path, text in blocks(page.as_py())
                                       if "!" not in path and not any(path == g or path.startswith(g + "/") for g in gone)))
            return [ids, urls, out, [len(x) for x in out]]
        return texts

    return map_batches(attach(rows, low, "host").select("id", "url", "html", "low"), start,
                       f"`{id_col}` {id_type}, `{url_col}` {url_type}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, folder, "pages"))
