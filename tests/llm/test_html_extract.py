"""Main text of pages made up for the test."""

from promiseflow.llm import html_extract as H

MENU = '<nav><ul><li><a href="/a">Menu {0}</a></li><li>More</li></ul></nav><div class="ad">Buy {0}</div>'
PAGE = ('<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>' + MENU
        + '<!-- x --><article><h1>Head &amp; more</h1>{1}<aside>side</aside><div class="comments"><p>me too</p></div>'
        + '<form><p>mail</p></form></article><footer>&copy; {0}</footer>')


def test_article_of_each_page(spark):
    bodies = ["<p><b>One   two<br>three<p>four</p>", "<p>x</p>\n<ul><li>a<li>b</ul>", "", "<p>1 &lt; 2 &am", "<p>a</p>" * 500]
    wanted = ["One two three\nfour", "x\na\nb", "", "1 < 2 &am", "\n".join("a" * 500)]
    rows = [(i, "http://h.example/x" if i else None, PAGE.format(i, b), "old") for i, b in enumerate(bodies)]
    rows += [(98, "http://h.example/", None, None), (99, "http://h.example/", "", "")]
    out = {r.page_id: r for r in H.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for i, text in enumerate(wanted):
        assert out[i].text == "\n".join(filter(None, ["Head & more", text])), i
        assert out[i].n_chars == len(out[i].text)
    assert out[98].text == out[99].text == ""


def test_page_without_article_element():
    page = '<body><div id="menu">m</div><div class="post-content"><p>a<p>b</div><div class="sidebar">s</div></body>'
    assert H.main_text(page, H.article_slots(H.page_wrapper(page))) == "a\nb"
    plain = "<p>just <i>text</i></p>tail"
    assert H.main_text(plain, H.article_slots(H.page_wrapper(plain))) == "just text\ntail"


def test_pages_of_one_host_with_different_containers(spark):
    bodies = ["<article><p>a</p></article><main><p>x</p></main>", "<main><p>b</p></main><p>x</p>", '<div class="content"><p>c</p></div>', "<p>d</p>"]
    rows = [(i, url, f"<body><nav>menu</nav>{b}</body>") for i, b in enumerate(bodies) for url in ("http://h.example/x", None)]
    out = H.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in out) == list("aabbccdd")


def test_mismatches_become_optional_and_repeated_groups():
    a, b = (H.page_wrapper(f"<body><div>{x}</div></body>") for x in ("<h1>t</h1><p>a</p>", "<p>a</p><p>b</p><table></table>"))
    assert H.expression(H.align(a, b)) == "(body(div(h1(#)? p(#)+ table()?)))"
    assert H.align(H.align(a, b), a) == H.align(a, b)


def test_long_and_broken_pages_end(spark):
    pages = ["<div>" * 900 + "x", "<" * 50000, "<p " * 20000, "<!--" * 20000, "a" * 500000, "</p>" * 20000]
    rows = [(i, "http://odd.example", p) for i, p in enumerate(pages)]
    out = H.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert out.count() == len(pages)
    assert H.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_text_of_a_host_goes(spark):
    page = '<body><div class="{}">Welcome to our paper</div><div class="{}"><p>Story {}</p><h2>More</h2><p>end</p></div><div class="{}">Printed in Town</div></body>'
    rows = [(i, f"http://{host}.example/{i}", page.format(a, b, i, c), "kept", "too")
            for host, a, b, c in (("named", "top", "content", "bottom"), ("plain", "x", "y", "z")) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string").repartition(5)
    out = H.extract_main_text(pages).collect()
    assert {(r.page_id, r.text, r.host, r.wrapper) for r in out} == {(i, f"Story {i}\nMore\nend", "kept", "too") for i in range(30)}
    # A page alone can't tell its template: the pages of the host decide.
    alone = rows[-1][2]
    assert H.main_text(alone, H.article_slots(H.page_wrapper(alone))) == "Welcome to our paper\nStory 29\nMore\nend\nPrinted in Town"


def test_copies_of_one_page_are_no_template(spark):
    rows = [(i, "http://h.example/", "<div class=a>one</div><p>two</p>") for i in range(20)]
    assert {r.text for r in H.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {"one\ntwo"}


def test_inline_adverts_go():
    page = '<article><p>a <span class="ad">buy <b>now</b></span>b <a class="shadow">c</a> <i class=sponsored>x</p><p>d</p></article>'
    assert H.main_text(page, H.article_slots(H.page_wrapper(page))) == "a b c\nd"
