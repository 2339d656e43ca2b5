"""Markup extraction: the one Python stage of the batch jobs.

Each captured page is parsed once, inside ``mapInArrow`` (Arrow batches, no per-row
serialization), with the standard library's HTML parser. The output is generic and keeps
document order and positions, so every extraction rule downstream is a Spark Column
expression over it:

``tables``   one entry per ``<table>`` in document order, with its ancestors (``anchors``:
             tag, id, class from the root down to its parent), the enclosing table/row/cell
             for nested tables, and its rows. A row belongs to its nearest table; it records
             its section (``thead``/``tbody``/``tfoot`` when that section is a child of the
             table, ``table`` when the row is a direct child, else ``other``) and its cells
             (``td``/``th`` children). A cell lists every descendant node in document order:
             elements as ``(path, attrs, null)`` and text nodes as ``(path of the parent,
             null, text)``. ``path`` is relative to the cell, ``''`` for the cell itself, with
             1-based positions among same-tag siblings (``table[1]/tr[2]/td[7]``), which is
             exactly the position an XPath step like ``td[7]`` means.
``elements`` every element in document order with its parent, the index of its last
             descendant (so ancestry is an interval test), attributes and direct text pieces.

The tree builder follows the HTML recovery rules that matter for back-office pages: void
elements, implied ends of ``td``/``th``/``tr``/sections/``li``/``p``/``option``, and
unmatched end tags ignored. It never inserts ``tbody``. Entities are decoded, so ``&nbsp;``
becomes U+00A0 and a double-escaped ``&amp;nbsp;`` becomes the literal ``&nbsp;``.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html import parser as _stdlib_parser
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the tasks (pickled by value), so executors run the parser
# without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
SECTION_TAGS = ("thead", "tbody", "tfoot")
# Opening one of these closes an open element of the listed tags, unless a boundary comes first.
_IMPLIED = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "option": ({"option"}, {"select"}),
    "p": ({"p"}, {"div", "td", "th", "table", "li", "form", "body", "ul", "ol"}),
}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.stack = [self.root]
        self._joinable = False

    def _close_implied(self, tag):
        rule = _IMPLIED.get(tag)
        if rule is None:
            return
        closes, bounds = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in closes:
                del self.stack[i:]
                return
            if t in bounds:
                return

    def _open(self, tag, attrs, push):
        self._close_implied(tag)
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        node = _Node(tag, amap, self.stack[-1])
        self.stack[-1].children.append(node)
        if push and tag not in VOID_TAGS:
            self.stack.append(node)
        self._joinable = False

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, tag not in VOID_TAGS)

    def handle_endtag(self, tag):
        self._joinable = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if self._joinable and children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)
        self._joinable = True

    def handle_comment(self, data):
        self._joinable = False

    def handle_decl(self, decl):
        self._joinable = False

    def handle_pi(self, data):
        self._joinable = False


# Tag and attribute rules of the standard library parser, so the fast path below reads a
# tag exactly as the full parser would (absent in a Python version: always the full parser).
_START_TAG_END = getattr(_stdlib_parser, "locatestarttagend_tolerant", None)
_TAG_NAME = getattr(_stdlib_parser, "tagfind_tolerant", None)
_ATTRIBUTE = getattr(_stdlib_parser, "attrfind_tolerant", None)
_END_TAG = re.compile(r"</\s*([a-zA-Z][-.a-zA-Z0-9:_]*)\s*>")
# A start tag whose attributes are all separated by ASCII spaces and either bare or quoted
# without ``&``, ``<`` or ``>`` inside: read in one match, with the same result as the rules
# above (names lower-cased, quotes removed, nothing to decode).
_SIMPLE_START = re.compile(
    r"<([a-zA-Z][a-zA-Z0-9]*)"
    r"((?:[ \t\n\r\f]+[a-zA-Z_:][-a-zA-Z0-9_:.]*(?:=(?:\"[^\"&<>]*\"|'[^'&<>]*'))?)*)"
    r"[ \t\n\r\f]*/?>"
)
_SIMPLE_ATTRIBUTE = re.compile(r"[ \t\n\r\f]+([-a-zA-Z0-9_:.]+)(?:=(\"[^\"]*\"|'[^']*'))?")
_PLAIN_COMMENT = re.compile(r"<!--(?:[^-]|-(?!-))*-->")
# Elements whose content is raw or escapable text rather than markup. Their rules differ
# between parser versions, so the fast path takes them only when the content holds neither
# ``<`` nor ``&`` (then every version reads the same text) and a plain end tag follows.
_RAW_TEXT_TAGS = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())


def _after_start_tag(builder: _TreeBuilder, html: str, tag: str, end: int) -> int:
    """Position after a start tag ending at ``end``; a raw-text element's content and end tag
    are consumed too. -1 when that content needs the full parser."""
    if tag not in _RAW_TEXT_TAGS:
        return end
    close = html.find("</", end)
    m = _END_TAG.match(html, close) if close >= 0 else None
    content = html[end:close]
    if m is None or m.group(1).lower() != tag or "<" in content or "&" in content:
        return -1
    if content:
        builder.handle_data(content)
    builder.handle_endtag(tag)
    return m.end()


def _fast_feed(builder: _TreeBuilder, html: str) -> bool:
    """Tokenize plain markup straight into ``builder``; False when the page needs the full parser.

    Plain markup is text, start tags, end tags of the form ``</name>``, comments without
    ``--`` inside, a doctype, and raw-text elements (``script``, ``title``...) whose content
    holds neither ``<`` nor ``&``. Text is entity-decoded per run between tags, as the full
    parser does. Anything else (raw-text elements holding ``<`` or ``&``, a ``<`` that opens
    no tag, processing instructions, malformed tags) returns False, and the caller parses the page again with
    the full parser, so both paths always build the same tree.
    """
    if _START_TAG_END is None or _TAG_NAME is None or _ATTRIBUTE is None:
        return False
    pos, n = 0, len(html)
    while pos < n:
        lt = html.find("<", pos)
        if lt < 0:
            lt = n
        if lt > pos:
            builder.handle_data(unescape(html[pos:lt]))
        if lt == n:
            break
        nxt = html[lt + 1:lt + 2]
        simple = _SIMPLE_START.match(html, lt) if nxt.isascii() and nxt.isalpha() else None
        if simple is not None:
            tag = simple.group(1).lower()
            if tag == "plaintext":
                return False
            attrs = [(a.lower(), v[1:-1] if v else None) for a, v in _SIMPLE_ATTRIBUTE.findall(simple.group(2))]
            builder.handle_starttag(tag, attrs)
            pos = _after_start_tag(builder, html, tag, simple.end())
            if pos < 0:
                return False
        elif nxt.isascii() and nxt.isalpha():
            j = _START_TAG_END.match(html, lt).end()
            if html.startswith(">", j):
                end = j + 1
            elif html.startswith("/>", j):
                end = j + 2
            else:
                return False
            name = _TAG_NAME.match(html, lt + 1)
            tag = name.group(1).lower()
            if tag == "plaintext":
                return False
            attrs, k = [], name.end()
            while k < end:
                m = _ATTRIBUTE.match(html, k, end)
                if not m:
                    break
                attr, rest, value = m.group(1, 2, 3)
                if not rest:
                    value = None
                elif value[:1] == "'" == value[-1:] or value[:1] == '"' == value[-1:]:
                    value = value[1:-1]
                if value:
                    value = unescape(value)
                attrs.append((attr.lower(), value))
                k = m.end()
            if html[k:end].strip() not in (">", "/>"):
                return False
            builder.handle_starttag(tag, attrs)
            pos = _after_start_tag(builder, html, tag, end)
            if pos < 0:
                return False
        elif nxt == "/":
            m = _END_TAG.match(html, lt)
            if not m:
                return False
            builder.handle_endtag(m.group(1).lower())
            pos = m.end()
        elif html.startswith("<!--", lt):
            m = _PLAIN_COMMENT.match(html, lt)
            if not m:
                return False
            builder.handle_comment(None)
            pos = m.end()
        elif html[lt:lt + 9].lower() == "<!doctype":
            gt = html.find(">", lt + 9)
            if gt < 0:
                return False
            builder.handle_decl(None)
            pos = gt + 1
        else:
            return False
    return True


def parse_tree(html: str) -> _Node:
    """The page's element tree: plain markup by the fast tokenizer, the rest by the full parser."""
    builder = _TreeBuilder()
    if _fast_feed(builder, html):
        return builder.root
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_tree_full(html: str) -> _Node:
    """The page's element tree built by the standard library parser alone."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _cell_entries(cell: _Node) -> list:
    """Texts and elements below a cell in document order, each with its path."""
    out = []
    open_nodes = [(iter(cell.children), "", {})]
    while open_nodes:
        children, path, counts = open_nodes[-1]
        child = next(children, None)
        if child is None:
            open_nodes.pop()
        elif isinstance(child, str):
            out.append({"path": path, "attrs": None, "text": child})
        else:
            counts[child.tag] = counts.get(child.tag, 0) + 1
            cpath = f"{child.tag}[{counts[child.tag]}]"
            if path:
                cpath = f"{path}/{cpath}"
            out.append({"path": cpath, "attrs": list(child.attrs.items()), "text": None})
            open_nodes.append((iter(child.children), cpath, {}))
    return out


def flatten(root: _Node, with_tables: bool = True, with_elements: bool = True) -> tuple[list, list]:
    """Tables with rows and cells, and the flat element list, of one parsed page.

    Either output can be skipped (it is then returned empty); element indexes still count
    every element, so ``idx``, ``parent`` and ``end`` do not depend on what is built.
    """
    elements = []
    tables = []
    count = 0
    # table node id -> table record; cell node id -> (table_no, row index, cell index)
    table_of = {}
    cell_of = {}

    # Elements whose children are being visited: node, its index and record, table and cell around.
    open_nodes = [(root, iter(root.children), -1, None, None, None)]
    ancestors = []
    while open_nodes:
        node, children, parent_idx, node_rec, table_ctx, cell_ctx = open_nodes[-1]
        for child in children:
            if isinstance(child, str):
                continue
            idx = count
            count += 1
            rec = None
            if with_elements:
                texts = [c for c in child.children if isinstance(c, str)]
                rec = {"idx": idx, "parent": parent_idx, "end": idx, "tag": child.tag,
                       "attrs": list(child.attrs.items()), "texts": texts}
                elements.append(rec)
            tag = child.tag
            next_table, next_cell = table_ctx, cell_ctx
            if not with_tables:
                pass
            elif tag == "table":
                tno = len(tables)
                parent_table = table_ctx["table_no"] if table_ctx is not None else None
                prow = pcell = None
                direct = False
                if cell_ctx is not None and parent_table is not None and cell_ctx[0] == parent_table:
                    prow, pcell = cell_ctx[1], cell_ctx[2]
                    direct = node is cell_ctx[3]
                trec = {"table_no": tno, "parent_table": parent_table, "parent_row": prow,
                        "parent_cell": pcell, "direct": direct,
                        "anchors": [{"tag": a.tag, "id": a.attrs.get("id"), "cls": a.attrs.get("class")}
                                    for a in ancestors],
                        "id": child.attrs.get("id"), "cls": child.attrs.get("class"), "rows": []}
                tables.append(trec)
                table_of[id(child)] = trec
                next_table, next_cell = trec, None
            elif tag == "tr" and table_ctx is not None:
                par = child.parent
                if par is not None and table_of.get(id(par)) is table_ctx:
                    section, section_id = "table", None
                elif (par is not None and par.tag in SECTION_TAGS and par.parent is not None
                      and table_of.get(id(par.parent)) is table_ctx):
                    section, section_id = par.tag, par.attrs.get("id")
                else:
                    section, section_id = "other", None
                row_idx = len(table_ctx["rows"])
                cells = []
                for c in child.children:
                    if isinstance(c, str) or c.tag not in ("td", "th"):
                        continue
                    cell_of[id(c)] = (table_ctx["table_no"], row_idx, len(cells), c)
                    cells.append({"tag": c.tag, "entries": _cell_entries(c)})
                table_ctx["rows"].append({"section": section, "section_id": section_id,
                                          "cells": cells})
            elif tag in ("td", "th") and id(child) in cell_of:
                next_cell = cell_of[id(child)]
            ancestors.append(child)
            open_nodes.append((child, iter(child.children), idx, rec, next_table, next_cell))
            break
        else:
            open_nodes.pop()
            if node_rec is not None:
                node_rec["end"] = count - 1
            if ancestors:
                ancestors.pop()
    return tables, elements


ENTRY = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text", T.StringType()),
    ]
)
CELL = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("entries", T.ArrayType(ENTRY))]
)
ROW = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)
ANCHOR = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("id", T.StringType()), T.StructField("cls", T.StringType())]
)
TABLE = T.StructType(
    [
        T.StructField("table_no", T.IntegerType()),
        T.StructField("parent_table", T.IntegerType()),
        T.StructField("parent_row", T.IntegerType()),
        T.StructField("parent_cell", T.IntegerType()),
        T.StructField("direct", T.BooleanType()),
        T.StructField("anchors", T.ArrayType(ANCHOR)),
        T.StructField("id", T.StringType()),
        T.StructField("cls", T.StringType()),
        T.StructField("rows", T.ArrayType(ROW)),
    ]
)
ELEMENT = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ]
)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported type {dt}")


_TABLES_ARROW = pa.list_(_arrow_type(TABLE))
_ELEMENTS_ARROW = pa.list_(_arrow_type(ELEMENT))


# Output slices are cut at this many pages or this much html, whichever comes first, so the
# parsed form of a slice (several times its html) stays small in the Python worker.
SLICE_PAGES = 256
SLICE_HTML_BYTES = 8 << 20


def _slices(html_column: pa.Array):
    """(offset, length) slices of a batch bounded by SLICE_PAGES and SLICE_HTML_BYTES."""
    sizes = pc.fill_null(pc.binary_length(html_column.cast(pa.large_binary())), 0).to_pylist()
    start, used = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (i - start >= SLICE_PAGES or used + size > SLICE_HTML_BYTES):
            yield start, i - start
            start, used = i, 0
        used += size
    if start < len(sizes):
        yield start, len(sizes) - start


def _batch_parser(with_tables: bool, with_elements: bool):
    """The ``mapInArrow`` function producing the requested outputs, one bounded slice at a time."""

    def parse_slice(batch: pa.RecordBatch, html_idx: int) -> pa.RecordBatch:
        tables_out, elements_out = [], []
        for html in batch.column(html_idx).to_pylist():
            if html is None:
                tables_out.append(None)
                elements_out.append(None)
                continue
            tables, elements = flatten(parse_tree(html), with_tables, with_elements)
            tables_out.append(tables)
            elements_out.append(elements)
        keep = [i for i in range(batch.num_columns) if i != html_idx]
        arrays = [batch.column(i) for i in keep]
        names = [batch.schema.names[i] for i in keep]
        if with_tables:
            arrays.append(pa.array(tables_out, type=_TABLES_ARROW))
            names.append("tables")
        if with_elements:
            arrays.append(pa.array(elements_out, type=_ELEMENTS_ARROW))
            names.append("elements")
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def parse_batches(batches):
        for batch in batches:
            html_idx = batch.schema.get_field_index("html")
            for offset, length in _slices(batch.column(html_idx)):
                yield parse_slice(batch.slice(offset, length), html_idx)

    return parse_batches


def _spread_small_input(pages: DataFrame) -> DataFrame:
    """Give the parser at least one task per core.

    A large input is read in many splits already and is left as it is, so its html never
    crosses a shuffle. Only an input with fewer splits than cores (a few files or row
    groups, hence small) is spread round-robin so the Python work runs in parallel.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def parse_pages(pages: DataFrame, tables: bool = True, elements: bool = True) -> DataFrame:
    """Parse the ``html`` column of every page into ``tables`` and/or ``elements``.

    All other input columns pass through unchanged; ``html`` is dropped. A null ``html``
    gives null outputs. Select only the columns you need before calling, and ask only for
    the outputs you read: the Python stage is opaque to column pruning, so an output nobody
    reads would still be built, shipped and decoded for every page.
    """
    if not (tables or elements):
        raise ValueError("ask for tables, elements or both")
    pages = _spread_small_input(pages)
    fields = [f for f in pages.schema.fields if f.name != "html"]
    if tables:
        fields.append(T.StructField("tables", T.ArrayType(TABLE)))
    if elements:
        fields.append(T.StructField("elements", T.ArrayType(ELEMENT)))
    return pages.mapInArrow(_batch_parser(tables, elements), T.StructType(fields))
