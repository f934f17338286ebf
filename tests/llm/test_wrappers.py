import random
import re

import pytest

from tessera.llm import wrappers
from tessera.llm.wrappers import Page, align, extract_text

TABLE = "page_id long, url string, html string, text string"


def page(k, extra=""):
    return (f'<!doctype html><html><head><title>t{k}</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="page menu-open">'
            f'<nav><ul><li><a>one{k}<li><a>two</a></ul></nav><div class="top-banner">buy {k}</div>{extra}'
            f'<article><header><h1>Title&nbsp;{k} &amp; more</h1></header><div class="byline">All words by our staff</div><p><b>Bold {k}<br>line<p>Next\n  <i>pa</i>rt {k}'
            f'<table><tr><td>x{k}<td>y</table><div class="comments"><p>first!</p></div></article><aside>aside</aside><footer>&copy; {k}</footer></body></html>')


def want(k):
    return f"Title {k} & more\nBold {k} line\nNext part {k}\nx{k}\ny"


def test_constant_slots_are_template(spark):
    rows = [(k, f"https://A.example.com:80/{k}?x", page(k, "<section>extra</section>" * (k % 2)), None) for k in range(12)]
    rows += [(50, "http://single.example.com", page(50), None), (51, None, page(51), "x"), (52, "http://a.example.com/", None, None), (53, "http://a.example.com/", "", None),
             (54, "http://user@a.example.com/", "just &lt;text&gt; here", None), (None, "http://a.example.com/1", page(1), None), (3, rows[3][1], rows[3][2], None)]
    got = {(r.page_id, r.url): r.text for r in extract_text(spark.createDataFrame(rows, TABLE)).collect()}
    assert len(extract_text(spark.createDataFrame(rows, TABLE)).collect()) == len(rows)
    without_y = lambda k: want(k)
    for k in range(12):
        assert got[k, rows[k][1]] == without_y(k)
    with_byline = want(50).replace("more\n", "more\nAll words by our staff\n")
    assert got[50, rows[12][1]] == with_byline and got[51, None] == with_byline.replace("50", "51")
    assert got[52, rows[14][1]] == "" and got[53, rows[15][1]] == "" and got[54, rows[16][1]] == "just <text> here"


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], TABLE)).collect() == []


@pytest.mark.parametrize("source", ["<", "<p", "<p>a</b></p></p>b", "<script>x", "<!-- a", "<a href='x>'>b</a>", "</div>" * 5, "<div>" * 3000 + "deep", "a" * 10**6])
def test_broken_pages(source):
    assert "script" not in Page(source).main_text(set())


def test_attributes():
    source = "<div data-id='comments'><p title=it's>It's one</p><p title = 'a > b'>two</p><p lang=en id=comments>three</p></div>"
    assert Page(source).main_text(set()) == "It's one\ntwo"


def test_alignment_keeps_order_and_skips_what_is_new():
    reference, other = Page("<main><h1>a</h1><p>b</p></main><footer>c</footer>"), Page("<div class=x>new</div><main><h1>a</h1><ul><li>q</ul><p>b</p></main><footer>c</footer>")
    places = align(other.tree(), reference.tree())
    pairs = {other.labels[k]: reference.labels[p] if p >= 0 else None for k, p in enumerate(places)}
    assert pairs == {"#": "#", "div.x": None, "main": "main", "h1": "h1", "ul": None, "li": None, "p": "p", "footer": "footer"}


@pytest.mark.parametrize("source, text", [
    ("<div class='content social-science'><p>Body text</p></div>", "Body text"),
    ("<h1>Markets</h1><div class='post share-price'><p>Shares rose</p></div>", "Markets\nShares rose"),
    ("<nav>Menu</nav><form id=aspnetForm><h1>Title</h1><p>The story</p><div class=comments>first!</div></form>", "Title\nThe story"),
    ("<div class=story><h1>A long story</h1><p>It goes on and on</p></div><article>A teaser</article>", "A long story\nIt goes on and on\nA teaser"),
    ("<div class='user-comments'>first!</div><div class=story>Story</div>", "Story")])
def test_names_alone_do_not_remove_the_article(source, text):
    assert Page(source).main_text(set()) == text


def plain_matching(one, other, a=0, b=0):
    """Simple tree matching as it is defined: pairs of nodes with equal labels, those with equal texts first."""
    labels, texts, below = one
    other_labels, other_texts, other_below = other
    if labels[a] != other_labels[b]:
        return 0
    xs, ys = below[a], other_below[b]
    table = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + plain_matching(one, other, x, y))
    return 1 + (len(labels) + 1) * (texts[a] == other_texts[b] != "") + table[-1][-1]


def test_alignment_is_as_good_as_plain_tree_matching():
    rng = random.Random(3)

    def tree(depth=0):
        inner = "".join(tree(depth + 1) for _ in range(rng.randrange(4))) if depth < 3 else ""
        return f"<{(name := rng.choice(['div', 'section', 'p']))}>{rng.choice(['x', 'y', 'z', ''])}{inner}</{name}>"
    for _ in range(150):
        trees = [Page("".join(tree() for _ in range(3))).tree() for _ in range(2)]
        one, other = map(wrappers._read, trees)
        pairs = [(a, b) for a, b in enumerate(align(*trees)) if b >= 0]
        assert all(one[0][a] == other[0][b] for a, b in pairs)
        assert len(pairs) + (len(one[0]) + 1) * sum(one[1][a] == other[1][b] != "" for a, b in pairs) == plain_matching(one, other)


@pytest.mark.parametrize("few, at_once", [(0, 1), (1, 5), (4, 1 << 24)])
def test_ways_to_save_time_and_memory_keep_alignments_as_good(monkeypatch, few, at_once):
    monkeypatch.setattr(wrappers, "FEW_PLACES", few)
    monkeypatch.setattr(wrappers, "MOVES_AT_ONCE", at_once)
    test_alignment_is_as_good_as_plain_tree_matching()


@pytest.mark.parametrize("rows", [20, 2000])
def test_rows_of_any_length_are_aligned_by_what_fits_best(rows):
    cells = [f"<tr><td>name {i}<td>{'ab'[i % 2]}</tr>" for i in range(rows)]
    reference = Page("<table><caption>old</caption>" + "".join(cells) + "</table>")
    other = Page("<table><tr><td>new</tr>" + "".join(cells) + "<tr><td>more</tr></table>")
    texts, other_texts = dict(reference.blocks), dict(other.blocks)
    places = align(other.tree(), reference.tree())
    assert [texts.get(places[k]) for k in other_texts] == [None, *[t for i in range(rows) for t in (f"name {i}", "ab"[i % 2])], None]


def test_long_rows_of_siblings_are_aligned_in_order():
    pages = [Page("<div>" + "".join(f"<{'p' if i % 3 else 'h2'}>{k} {i}" for i in range(5000)) + "</div><footer>end</footer>").tree() for k in range(2)]
    assert align(*pages) == list(range(len(pages[0].split("\n"))))


def texts_of(spark, sources):
    rows = [(k, f"http://site.example.com/{k}", source, None) for k, source in enumerate(sources)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, TABLE)).orderBy("page_id").collect()]


def test_copies_of_an_article_are_not_template(spark):
    copy = lambda k: f"<nav>menu {k}</nav><div class=ad>buy {k}</div><div class=story><h1>One title</h1><p>One story</p></div>"
    assert texts_of(spark, [copy(k) for k in range(6)]) == ["One title\nOne story"] * 6
    # a table on several copies, and on few of the host's pages
    others = [f"<div class=story><h1>Title {k}</h1><p>Story {k}</p></div>" for k in range(8)]
    table = "<div class=story><h1>One title</h1><p>One story</p><table><tr><td>Figures</table></div>"
    some = [f"<div class=story><h1>Own title {k}</h1><p>Own story {k}</p><table><tr><td>Figures</table></div>" for k in range(4)]
    assert texts_of(spark, others + [table] * 5 + some)[8:] == ["One title\nOne story\nFigures"] * 5 + [f"Own title {k}\nOwn story {k}\nFigures" for k in range(4)]


def test_a_deviating_page_leaves_the_template(spark):
    pages = [f"<div class=by>All by our staff</div><div class=story>Story {k}</div>" for k in range(9)]
    odd = "<div class=by>By a guest</div><div class=story>Story of a guest</div>" + "<section><p>more</p></section>" * 9
    got = texts_of(spark, [*pages, odd])
    assert got[:9] == [f"Story {k}" for k in range(9)] and got[9].startswith("By a guest\nStory of a guest\nmore")


def test_constant_siblings_without_classes_are_template(spark):
    page = lambda k: f"<div>Home and news</div><div>{''.join(f'<p>Part {i} of {k}</p>' for i in range(k % 4 + 1))}<p>Write to us</p></div><div>All rights reserved</div>"
    assert texts_of(spark, [page(k) for k in range(8)]) == ["\n".join(f"Part {i} of {k}" for i in range(k % 4 + 1)) for k in range(8)]


def test_all_names_of_an_element_count():
    source = "<div class='block col grid item sidebar'>links</div><div class='block col grid item story'>Story</div>"
    assert Page(source).main_text(set()) == "Story"
    page = Page(source)
    assert page.labels[1] != page.labels[2]


def test_template_at_the_end_of_a_long_page(spark):
    page = lambda k: "".join(f"<div class='part {'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i // 100]}'>{k} {i}</div>" for i in range(450)) + "<div class=end>All rights reserved</div>"
    assert texts_of(spark, [page(k) for k in range(5)]) == ["\n".join(f"{k} {i}" for i in range(450)) for k in range(5)]


def test_deep_pages_are_aligned():
    deep = Page("<div>" * 3000 + "deep"), Page("<div>" * 3000 + "other")
    assert align(deep[0].tree(), deep[1].tree()) == list(range(3001))


def test_each_layout_has_its_own_template(spark):
    news = [f"<div class=news><p>All by our staff</p><p>News of day {k}, at some length</p></div>" for k in range(6)]
    forum = [f"<div class=forum><p>Forum rules apply</p><p>Question {k}, at some length</p></div>" for k in range(6)]
    assert texts_of(spark, news + forum) == [f"News of day {k}, at some length" for k in range(6)] + [f"Question {k}, at some length" for k in range(6)]


def test_lists_of_links_are_template_whatever_they_say(spark):
    page = lambda k: (f"<div>{''.join(f'<a href=/{i}>Part {k} {i}</a> ' for i in range(k % 3 + 2))}</div>"
                      f"<div><p>A story about number {k} that goes on for a while, <a href=/>with a link</a> in it.</p><p>And on {k}.</p></div>")
    assert texts_of(spark, [page(k) for k in range(8)]) == [f"A story about number {k} that goes on for a while, with a link in it.\nAnd on {k}." for k in range(8)]
