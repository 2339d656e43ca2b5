"""The page parser: recovery rules, paths relative to cells, and nesting links."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shopharvest.operators.markup import flatten, parse_tree, parse_tree_full


def test_implied_ends_and_no_tbody_insertion():
    html = "<table><tr><td>a<td>b<tr><td>c</table>"
    tables, _ = flatten(parse_tree(html))
    (t,) = tables
    assert [r["section"] for r in t["rows"]] == ["table", "table"]
    assert [[c["entries"][0]["text"] for c in r["cells"]] for r in t["rows"]] == [["a", "b"], ["c"]]


def test_cell_paths_and_nested_tables():
    html = ("<table><tbody><tr><td><table><tr><td><a onclick='x'>C1</a></td></tr></table></td></tr></tbody></table>")
    tables, elements = flatten(parse_tree(html))
    outer, inner = tables
    entries = outer["rows"][0]["cells"][0]["entries"]
    assert ("table[1]/tr[1]/td[1]/a[1]", "C1") in [(e["path"], e["text"]) for e in entries if e["text"]]
    assert inner["parent_table"] == 0 and inner["parent_row"] == 0 and inner["parent_cell"] == 0 and inner["direct"]
    assert outer["rows"][0]["section"] == "tbody"
    assert [e["tag"] for e in elements][:2] == ["table", "tbody"]


def test_entities_and_text_nodes():
    html = "<table><thead><tr><th>入职<br>日期</th><th></th><th>&amp;nbsp;x&nbsp;</th></tr></thead></table>"
    (t,), _ = flatten(parse_tree(html))
    texts = [[e["text"] for e in c["entries"] if e["text"] is not None] for c in t["rows"][0]["cells"]]
    assert texts == [["入职", "日期"], [], ["&nbsp;x "]]


def test_unclosed_and_stray_tags_do_not_break_parsing():
    html = "<div><p>one<p>two</span></div><ul><li>a<li>b</ul><!-- c --><table><tr><td>x</td></tr>"
    tables, elements = flatten(parse_tree(html))
    assert len(tables) == 1
    assert [e["tag"] for e in elements].count("li") == 2
    lis = [e for e in elements if e["tag"] == "li"]
    assert lis[0]["parent"] == lis[1]["parent"]


def test_outputs_can_be_built_alone():
    html = ("<div id='m'><table><tr><td><table><tr><td><a href='#x'>C1</a></td></tr></table></td>"
            "<td>y</td></tr></table><ul class='tab-nav'><li><a href='#tab7'>t</a></li></ul></div>")
    tables, elements = flatten(parse_tree(html))
    only_tables, none = flatten(parse_tree(html), with_elements=False)
    none2, only_elements = flatten(parse_tree(html), with_tables=False)
    assert only_tables == tables and only_elements == elements
    assert none == [] and none2 == []


ODD_MARKUP = [
    "<TABLE ID=t><TR><TD CLASS='a b'>x&amp;y&nbsp;</TD></TR></TABLE>",
    "<a href=/x?a=1&amp;b=2 onclick=\"go('?id=1&shopid=2')\">t</a>",
    "<input disabled value=&quot;v&quot;><br/><img src='a.png' />",
    "<p>a < b and c<3 <!-- note -- here --> <!---> d</p>",
    "<script>if (a < b) { x = '</div>'; }</script><div>after</div>",
    "<style>td { color: red; }</style><title>A &amp; B</title>",
    "<textarea><b>not a tag</b></textarea><xmp>&lt;</xmp>",
    "<?xml version='1.0'?><![CDATA[x<y]]><!DOCTYPE html><div>z</div>",
    "<div a=\"1\" a=\"2\" b='x>y'>q</div></ div></><div/>text",
    "<td>unclosed<td>cells<tr><li>one<li>two</span></div>&#x4e2d;&#20013;&copy",
    "<div\n  class = \"x\"\tid='y'>multi\nline</div>",
    "<a href='x' /b>odd close</a><b title=\"a\"title='b'>no space</b>",
    "tail text &amp",
    "",
]


def _same_tree(html):
    assert flatten(parse_tree(html)) == flatten(parse_tree_full(html))


def test_fast_tokenizer_matches_full_parser_on_odd_markup():
    for html in ODD_MARKUP:
        _same_tree(html)


_PIECES = st.sampled_from([
    "<div>", "</div>", "<td class='c'>", "<TD>", "</td>", "<tr>", "</tr>", "<table id=t>", "</table>",
    "<a href=\"?id=1&amp;shopid=2\">", "</a>", "<br/>", "<input value=x>", "<span title=\"a>b\">",
    "<script>", "</script>", "<title>", "</title>", "<!-- c -->", "<!-- a--b -->", "<!DOCTYPE html>",
    "<?pi?>", "< ", "</ >", "<", ">", "&", "&amp;", "&nbsp;", "&#20013;", "&bogus;", "text", " ",
    "　", "\n", "'", "\"", "=", "/",
])


@settings(max_examples=300, deadline=None)
@given(st.lists(_PIECES, max_size=40).map("".join))
def test_fast_tokenizer_matches_full_parser_on_random_markup(html):
    _same_tree(html)


def test_parsed_output_leaves_in_bounded_slices(monkeypatch):
    import pyarrow as pa

    from shopharvest.operators import markup

    monkeypatch.setattr(markup, "SLICE_PAGES", 3)
    monkeypatch.setattr(markup, "SLICE_HTML_BYTES", 10)
    html = pa.array(["<b>x</b>", None, "<i>longer</i>", "<a>", "<p>", "t", "u", None])
    assert list(markup._slices(html)) == [(0, 2), (2, 1), (3, 3), (6, 2)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), html], names=["page_id", "html"])
    out = list(markup._batch_parser(True, False)([batch]))
    assert [b.num_rows for b in out] == [2, 1, 3, 2]
    assert out[0].schema.names == ["page_id", "tables"]
    assert pa.Table.from_batches(out).column("page_id").to_pylist() == list(range(8))
    assert pa.Table.from_batches(out).column("tables").to_pylist()[1] is None


def test_fast_path_hands_unusual_pages_to_the_full_parser():
    from shopharvest.operators.markup import _TreeBuilder, _fast_feed

    plain = [
        "<!DOCTYPE html><title>会员</title><script src='a.js'></script><div id=x>a&amp;b</div><!-- c -->",
        "<div x=\"1\"y>tight attributes</ div>",
    ]
    unusual = [
        "<script>if (a < b) {}</script>", "<p>a < b</p>", "<?pi?>", "<!-- a--b -->", "<![CDATA[x]]>", "</>",
        "<textarea><b>x</b></textarea>",
    ]
    assert all(_fast_feed(_TreeBuilder(), html) for html in plain)
    assert not any(_fast_feed(_TreeBuilder(), html) for html in unusual)
    for html in plain + unusual:
        _same_tree(html)
