"""Main text of web pages by a style tree of each site.

The pages of a host are laid over each other: elements with the same place and styling become one
node of the site's tree. What a node is worth is measured in bits and pooled over the host's pages: the
entropy of its content, the entropy of its presentation (how many blocks it has on a page), and
what its kind tells. Menus, adverts, forms and the like start with less than any content can make
up for; headings and paragraphs of an article with more, as copies of an article and fixed section titles are
text too. Nodes worth less than a bit are removed from every page; the rest is its text.

Entropy says little about a node seen on few pages, so it counts more with every page, and a
page alone on its host is judged by the kinds of its nodes only.
"""

from __future__ import annotations

import re
import zlib
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.llm.tables import read, slices
from shopharvest.session import write_once

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S,
)
_STYLE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements whose content is not text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "select", "object"}
# Of these, the ones that may close themselves (<svg/>); without any end they hide nothing after them.
_DRAWN = {"svg", "math"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Opening one of these ends an open element of the same group.
_ENDS = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
# Inside an article or main part these hold its text, however often it repeats.
_TEXT = set("article main h1 h2 h3 h4 h5 h6 p li dt dd td th caption figcaption blockquote pre".split())
_SERVES_PAGE = {"nav", "footer", "aside", "button", "menu", "dialog", "head"}
_SERVICE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager pagination popup"
    " promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " complementary contentinfo alert".split()
)


def page_blocks(html: str) -> list[tuple[int, bool, bool, str]]:
    """Blocks of text in page order: style node, whether its kind belongs to the text, whether it
    does so even if it repeats, and text.

    A style node is a hash of the tags and styling from the top of the page. If the page has an
    article or a main part, only blocks inside it belong to the text.

    Forms and elements styled with a service word serve the page, unless they wrap its main part:
    sites also name whole pages ``has-sidebar`` or ``comments-open``.
    """
    # Tag, node, useful, inside (1 a main part, 2 an article), and the innermost service element.
    stack: list[tuple[str, int, bool, int, int]] = [("", 0, True, 0, 0)]
    services: list[tuple[int, frozenset[str]]] = [(0, frozenset())]  # the next one around it, and its words
    parts: dict[str, list[int]] = {"main": [], "inner": [], "article": [], "h1": []}  # service elements around them
    blocks, pieces = [], []
    at, size = 0, len(html)
    unclosed: set[str] = set()

    def end_block():
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            tag, node, useful, inside, around = stack[-1]
            blocks.append((node, useful, around, inside > 0, inside > 0 and tag in _TEXT, text))
        pieces.clear()

    while at < size:
        found = _TOKEN.search(html, at)
        if not found:
            pieces.append(html[at:])
            break
        pieces.append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["close"]:
            if tag not in _INLINE:
                end_block()
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif len(stack) > 1 and stack[-1][0] == tag:
                end_block()
                stack.pop()
            continue
        attrs = found["attrs"]
        if tag in _RAW:
            if tag in _DRAWN and (attrs.endswith("/") or tag in unclosed):
                continue
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in _DRAWN:
                unclosed.add(tag)
            else:
                at = size
            continue
        styles = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _STYLE.finditer(attrs)} if attrs.strip("/ ") else {}
        service = tag in _SERVES_PAGE or "hidden" in styles
        words = {w.lower() for v in styles.values() for w in _WORD.findall(v)}
        words &= _SERVICE_WORDS if stack[-1][3] else _SERVICE_WORDS | {"header"}
        if tag == "form":
            words.add(tag)
        if tag in _INLINE and not service and not words:
            continue
        if tag in _EMPTY:
            if tag in ("br", "hr"):
                pieces.append("\n")
            continue
        end_block()
        if tag not in _INLINE:
            closes = ("p", "head") if tag not in _ENDS else (*_ENDS_WITH[tag], "p")
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in closes:
                    del stack[depth:]
                    break
                if stack[depth][0] in ("ul", "ol", "dl", "table", "article", "section", "div"):
                    break
        _, node, useful, inside, around = stack[-1]
        useful = useful and not service and (tag != "header" or inside > 0)
        if tag in ("article", "main"):
            # A comment in the main part can be an article too.
            if useful and inside < 2 and not (inside and words):
                parts["inner" if inside and tag == "article" else tag].append(around)
            inside = max(inside, 2 if tag == "article" else 1)
        elif tag == "h1" and useful:
            parts[tag].append(around)
        if words and tag not in ("html", "body", "article", "main"):
            services.append((around, frozenset(words)))
            around = len(services) - 1
        node = zlib.crc32(f"{tag} {styles.get('class', '')}".encode("utf-8", "replace"), node)
        stack.append((tag, node, useful, inside, around))
    end_block()
    wrappers = _wrappers(services, parts)
    blocks = [(node, useful and around in wrappers, inside, firm, text) for node, useful, around, inside, firm, text in blocks]
    article = any(inside and useful for _, useful, inside, _, _ in blocks)
    return [(node, useful and inside >= article, firm, text) for node, useful, inside, firm, text in blocks]


def _wrappers(services: list[tuple[int, frozenset[str]]], parts: dict[str, list[int]]) -> set[int]:
    """Service elements that wrap the main part of the page, and 0 for none.

    The main part and the articles in it count, else all articles, else the first heading of the
    page. If some articles stand free, those in service elements are related ones and the like.
    Otherwise the first article shows which words the site gives to wrappers.
    """
    wrappers = {0}
    for places in (parts["main"], parts["inner"]) if parts["main"] else (parts["article"] or parts["h1"][:1],):
        if 0 in places:
            continue
        for place in places:
            if services[place][1] == services[places[0]][1]:
                while place not in wrappers:
                    wrappers.add(place)
                    place = services[place][0]
    return wrappers


_ENDS_WITH = {tag: tuple(t for t, g in _ENDS.items() if g == group) for tag, group in _ENDS.items()}


# Bits that a node's kind adds: text of an article, and what serves the page.
FIRM, SERVICE = 2.0, -40.0
# Bits that entropy is taken for before anything is seen, and the number of pages that this weighs.
EXPECTED, EXPECTED_PAGES = 4.0, 2


def node_importance(pages: DataFrame) -> DataFrame:
    """Bits that each style node of each ``site`` is worth, and whether any page takes it for text or not."""

    def contents(batches):
        for batch in slices(batches, "html"):
            rows = []
            for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
                nodes: dict[int, list] = {}
                for node, useful, firm, text in page_blocks(html or ""):
                    seen = nodes.setdefault(node, [0, 0, False, False])
                    seen[0] = zlib.crc32(text.encode("utf-8", "replace"), seen[0])
                    seen[1] += 1
                    seen[2] |= useful
                    seen[3] |= useful and firm
                rows += [(site, node, *seen) for node, seen in nodes.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["site", "node", "content", "blocks", "useful", "firm"])

    seen = pages.mapInArrow(contents, "site string, node long, content long, blocks long, useful boolean, firm boolean")
    kind = F.when(F.col("firm"), FIRM).when(F.col("useful"), 0.0).otherwise(SERVICE)
    values = F.explode(F.array(F.struct(F.lit("content").alias("of"), F.col("content").alias("value")), F.struct(F.lit("blocks").alias("of"), F.col("blocks").alias("value"))))
    equal = seen.select("site", "node", "useful", kind.alias("kind"), values.alias("v")).groupBy("site", "node", "v")
    equal = equal.agg(F.count("*").alias("n"), F.sum("kind").alias("kind"), F.min("useful").alias("always"), F.max("useful").alias("ever"))
    # The entropy of values with counts n of N is log N - sum(n log n) / N; both kinds of value have the same N.
    totals = equal.groupBy("site", "node").agg(
        (F.sum("n") / 2).alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("within"), (F.sum("kind") / F.sum("n")).alias("kind"),
        F.min("always").alias("always"), F.max("ever").alias("ever"),
    )
    entropy = 2 * F.log2("pages") - F.col("within") / F.col("pages")
    expected = (F.col("pages") * entropy + EXPECTED_PAGES * EXPECTED) / (F.col("pages") + EXPECTED_PAGES)
    return totals.select("site", "node", (expected + F.col("kind")).alias("bits"), "always", "ever")


def changed_nodes(importance: DataFrame, least: float = 1.0) -> DataFrame:
    """Per ``site``, the nodes to remove and to keep against what some page alone would say.

    A node stays if it is worth ``least`` bits, or as much as the best of its site, so a site of equal pages
    keeps its text.
    """
    best = importance.groupBy("site").agg(F.max("bits").alias("best"))
    judged = importance.join(best, "site").withColumn("stays", F.col("bits") >= F.least(F.lit(least), "best"))
    differs = judged.where(F.when(F.col("stays"), ~F.col("always")).otherwise(F.col("ever")))
    removed, kept = F.when(~F.col("stays"), F.col("node")), F.when(F.col("stays"), F.col("node"))
    return differs.groupBy("site").agg(F.collect_list(removed).alias("removed"), F.collect_list(kept).alias("kept"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page; all rows and other columns are kept.

    Null or empty html gives an empty text, as does a page that holds nothing but menus and the
    like. Pages without a host in their url form one site of their own each. An input column named
    like the result is replaced.
    """
    pages = pages.drop(text, "_site")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]+)", 1))
    named = pages.withColumn("_site", F.when(host != "", host))
    importance = node_importance(named.where("_site is not null").select(F.col("_site").alias("site"), F.col(html).alias("html")))
    # Written first, so that Spark knows its size and sends it to the pages if it is small.
    changed = write_once(changed_nodes(importance).withColumnRenamed("site", "_site"), "site-nodes")
    schema, columns = T.StructType([*pages.schema.fields, T.StructField(text, T.StringType())]), pages.columns

    def extract(batches):
        for batch in slices(batches, html):
            texts = []
            for page, *nodes in zip(*(batch.column(c).to_pylist() for c in (html, "_removed", "_kept"))):
                removed, kept = (set(some or ()) for some in nodes)
                blocks = [text for node, useful, _, text in page_blocks(page or "") if node in kept or (useful and node not in removed)]
                texts.append(" ".join(blocks))
            own = [batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string())], names=schema.names)

    changed = changed.withColumnsRenamed({"removed": "_removed", "kept": "_kept"})
    return named.join(changed, "_site", "left").select(*pages.columns, "_removed", "_kept").mapInArrow(extract, schema)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
