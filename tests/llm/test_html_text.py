import pytest

from epiframe.llm.html_text import main_text, page_blocks, suffix_keys, uncovered

FURNISHED = (
    "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Top</header>"
    "<nav><ul><li>Menu</li></ul></nav><!-- <p>no</p> --><div class='ad'>Buy</div><div id=cookie-notice>We use cookies</div>"
    "<article><header><h1>Head&amp;line</h1></header><p><b>One \n two<br>three<p>caf&eacute; &#8364; 1 &lt; 2"
    "<form><input>Search</form><aside>Aside</aside><section class='comments'><p>First!</p></section></article>"
    "<footer>&copy; x</footer></body></html>"
)


def texts(spark, rows):
    table = spark.createDataFrame([(k, u, h, 1) for k, (u, h) in enumerate(rows)], "page_id long, url string, html string, text int")
    return [r.text for r in main_text(table).orderBy("page_id").collect()]


def test_markup_names_the_article(spark):
    assert texts(spark, [("http://h/1", FURNISHED), ("http://h/2", None), (None, ""), (None, "plain & simple")]) == [
        "Head&line\n\nOne two three\n\ncafé € 1 < 2", "", "", "plain & simple",
    ]


@pytest.mark.parametrize(
    "body, want",
    [
        ("<p>a<p class=notice>n<p>b<p>c", "a b c"),
        ("<p class=notice>n<b>m<div>b</div><p>c", "b c"),
        ("<ul><li>a<li class=share>n<ul><li>m</ul>m<li>b</ul>c", "a b c"),
        ("<dl><dt class=ad>n<dd>b</dl>", "b"),
        ("<table><tr><td class=ad>n<td>b<tr class=ad><td>n<td>m<tr><td>c</table>d", "b c d"),
        ("<div><p class=ad>n</div>b", "b"),
        ("<div class=ad><div>n</div><p>m<p>m</div>b", "b"),
        ("a <span class=ad>n</span> b", "a b"),
        ("<div class=ad>n</article><article>b", "b"),
    ],
)
def test_furniture_ends_where_html_ends_it(body, want):
    text, _, named = page_blocks(f"<body><article>{body}</article></body>")
    assert named and " ".join(text) == want


def test_repeated_passages_go_from_pages_without_landmarks(spark):
    shared = "this notice stands on every single page of the whole site"
    own = [" ".join(f"word{k}x{j}" for j in range(40)) for k in range(3)]
    page = lambda k: f"<div>{shared}</div><div>{own[k]}</div><p>{shared} {k}</p>"
    rows = [("http://h/a", page(0)), ("http://h/b", page(1)), ("http://h/c", page(1)), ("http://other/", page(2))]
    got = texts(spark, rows)
    assert got[0] == f"{own[0]}\n\n0"
    assert got[1] == got[2] == f"{own[1]}\n\n1"
    assert got[3] == f"{shared}\n\n{own[2]}\n\n{shared} 2"


def test_notices_go_from_named_articles_and_copied_passages_stay(spark):
    notice = "this notice stands in every single article of the whole site"
    words = lambda name, n: " ".join(f"{name}x{j}" for j in range(n))
    page = lambda *blocks: "<article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>"
    own = [[words(f"a{k}", 40), words(f"b{k}", 12)] for k in range(6)]
    # Near copies of one article: each has another word at its end.
    copies = [[words("c", 60) + f" end{k}", words("d", 12)] for k in range(20)]
    rows = [("http://h/a", page(a, notice, b)) for a, b in own] + [("http://h/c", page(*blocks)) for blocks in copies]
    assert texts(spark, [*rows, ("http://other/", page(own[0][0], notice))]) == [
        *["\n\n".join(blocks) for blocks in [*own, *copies]], f"{own[0][0]}\n\n{notice}",
    ]


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_suffix_cover_equals_search_for_repeated_substrings(depth):
    a, b = "x a b c d y a b z".split(), "q a b c d a b".split()
    theirs = set(suffix_keys(b, depth))
    starts = [k for k, key in enumerate(suffix_keys(a, depth)) if key in theirs]
    runs = {tuple(b[i : i + n]) for n in range(depth, 8) for i in range(len(b) - n + 1)}
    covered = {i + d for n in range(depth, 8) for i in range(len(a) - n + 1) if tuple(a[i : i + n]) in runs for d in range(n)}
    want = " ".join(t for k, t in enumerate(a) if k not in covered)
    assert uncovered([" ".join(a)], starts, depth) == ([want] if want else [])


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
