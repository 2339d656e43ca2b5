"""Column expressions over parsed pages (see ``markup``): selecting tables, rows and cells.

Each helper returns a Column built from Spark's array functions, so selection runs inside
the JVM without another Python stage. Paths inside a cell are matched with anchored regular
expressions whose steps mirror XPath child steps: ``step('a')`` is ``a[<any position>]``
and ``step('td', 1)`` is the first ``td`` child.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def step(tag: str, pos: int | None = None) -> str:
    """One child step of a cell path as a regular expression fragment."""
    return rf"{tag}\[{pos}\]" if pos is not None else rf"{tag}\[[0-9]+\]"


def child_path(*steps: str) -> str:
    """Pattern of the nodes reached by exactly these child steps from the cell."""
    return "^" + "/".join(steps) + "$"


def subtree_path(*steps: str) -> str:
    """Pattern of the node reached by these steps and everything below it."""
    return "^" + "/".join(steps) + "(/.*)?$"


DIRECT = "^$"
ANY = "^.*$"


def _anchor_match(a: Column, tag: str, id_: str | None, cls: str | None) -> Column:
    cond = a["tag"] == F.lit(tag)
    if id_ is not None:
        cond = cond & (a["id"] == F.lit(id_))
    if cls is not None:
        cond = cond & (a["cls"] == F.lit(cls))
    return cond


def tables_within(tables: Column, tag: str, id_: str | None = None, cls: str | None = None,
                  parent_only: bool = False) -> Column:
    """Tables having an ancestor (or, with ``parent_only``, a parent) matching tag/id/class."""

    def keep(t: Column) -> Column:
        if parent_only:
            parent = F.get(t["anchors"], F.size(t["anchors"]) - 1)
            return F.coalesce(_anchor_match(parent, tag, id_, cls), F.lit(False))
        return F.exists(t["anchors"], lambda a: F.coalesce(_anchor_match(a, tag, id_, cls), F.lit(False)))

    return F.filter(tables, keep)


def tables_by_id(tables: Column, id_: str) -> Column:
    return F.filter(tables, lambda t: F.coalesce(t["id"] == F.lit(id_), F.lit(False)))


def rows_in(tables: Column, section: str) -> Column:
    """Rows of the given section (``tbody``, ``thead``, ``table`` ...) of all tables, in order."""
    return F.flatten(F.transform(tables, lambda t: F.filter(t["rows"], lambda r: r["section"] == F.lit(section))))


def rows_with_section_id(tables: Column, section: str, section_id: str) -> Column:
    return F.flatten(
        F.transform(
            tables,
            lambda t: F.filter(
                t["rows"],
                lambda r: (r["section"] == F.lit(section)) & F.coalesce(r["section_id"] == F.lit(section_id), F.lit(False)),
            ),
        )
    )


def td_cells(row: Column) -> Column:
    """The ``td`` children of a row (what an XPath ``td`` step selects)."""
    return F.filter(row["cells"], lambda c: c["tag"] == F.lit("td"))


def th_cells(row: Column) -> Column:
    return F.filter(row["cells"], lambda c: c["tag"] == F.lit("th"))


def texts(cell: Column, pattern: str = DIRECT) -> Column:
    """Text nodes of a cell whose parent path matches ``pattern``, in document order."""
    return F.transform(
        F.filter(cell["entries"], lambda e: e["text"].isNotNull() & e["path"].rlike(pattern)),
        lambda e: e["text"],
    )


def all_texts(cell: Column) -> Column:
    """Every descendant text node of a cell, in document order."""
    return F.transform(F.filter(cell["entries"], lambda e: e["text"].isNotNull()), lambda e: e["text"])


def attr_values(cell: Column, pattern: str, attr: str) -> Column:
    """Values of attribute ``attr`` on the elements at ``pattern``, in document order."""
    return F.transform(
        F.filter(
            cell["entries"],
            lambda e: e["attrs"].isNotNull() & e["path"].rlike(pattern) & F.map_contains_key(e["attrs"], F.lit(attr)),
        ),
        lambda e: e["attrs"][attr],
    )


def first(arr: Column) -> Column:
    """First element, null when the array is empty or null."""
    return F.get(arr, 0)


def last(arr: Column) -> Column:
    return F.get(arr, F.size(arr) - 1)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    An expression that stands inside a function over an array is otherwise worked out again for every
    element, also when it was a column of its own before, since Spark merges such steps.
    """
    return F.get(F.transform(F.array(value), use), 0)


# ---- element list helpers -------------------------------------------------------------


def elements_where(elements: Column, tag: str | None = None, **attrs: str) -> Column:
    """Elements of a page with the given tag and exact attribute values, in document order."""

    def keep(e: Column) -> Column:
        cond = F.lit(True)
        if tag is not None:
            cond = cond & (e["tag"] == F.lit(tag))
        for k, v in attrs.items():
            cond = cond & F.coalesce(e["attrs"][k] == F.lit(v), F.lit(False))
        return cond

    return F.filter(elements, keep)


def has_ancestor(elements: Column, node: Column, tag: str, **attrs: str) -> Column:
    """Whether ``node`` has an ancestor element with the given tag and attribute values."""

    def match(u: Column) -> Column:
        cond = (u["tag"] == F.lit(tag)) & (u["idx"] < node["idx"]) & (u["end"] >= node["idx"])
        for k, v in attrs.items():
            cond = cond & F.coalesce(u["attrs"][k] == F.lit(v), F.lit(False))
        return cond

    return F.exists(elements, match)


def element_at_index(elements: Column, idx: Column) -> Column:
    """The element with document index ``idx`` (elements are stored in index order)."""
    return F.get(elements, idx)
