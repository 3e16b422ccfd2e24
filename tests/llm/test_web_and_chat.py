"""Page texts, URL filtering and chat formatting, on made-up pages and turns."""

from functools import reduce

from pyspark.sql import functions as F

from periodshift.llm import chat_format, html_text, url_filter
from periodshift.llm.url_filter import Rule

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">Accept</div>
<article><h1>Head &amp; tail</h1><p>One <b>bold</b>\n word<br>next<p>Two &lt;3<script>var a = "</p>";</script>
<form><p>Your name</p></form><aside>Side</aside><section class="comments"><p>First!</p></section></article>
<footer>&copy; Site</footer></body>"""


def test_main_text_of_one_page():
    assert html_text.main_text(PAGE) == "Head & tail\nOne bold word next\nTwo <3"
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_repeats_fold_and_differences_become_slots():
    pages = ["<ul><li>a</li><li>b</li></ul><p>same</p>", "<ul><li>a</li></ul><hr><p>same</p>"]
    wrapper = html_text.align(*map(html_text.page_wrapper, pages))
    assert "same" in html_text.written(wrapper) and ")?" in html_text.written(wrapper)


def test_the_slots_of_the_hosts_wrapper_give_the_text_in_page_order():
    pages = [f"<nav>Menu</nav><article><h1>T{i}</h1>" + "".join(f"<p>a{j}" for j in range(i)) + "</article><p>Site"
             for i in range(4)]
    wrapper = html_text.outline(reduce(html_text.align, map(html_text.page_wrapper, pages)))
    assert html_text.written(wrapper) == "<nav>#</nav><article><h1>#(<p>)?(#)?((<p>#)+)?</article><p>#"
    assert [html_text.main_text(p, wrapper) for p in pages] == ["T0", "T1\na0", "T2\na0\na1", "T3\na0\na1\na2"]
    # A page that the wrapper does not describe still gives all of its article.
    assert html_text.main_text("<main><table><tr><td>x<td>x</table></main>", wrapper) == "x\nx"


def test_template_text_is_left_out_where_no_article_is_marked(spark):
    rows = [(i, "http://a.b/x", f"<body><div>All rights reserved</div><p>Story {i}</p></body>", 1) for i in range(12)]
    rows += [(90, None, None, 1), (91, "no address", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found == {i: f"Story {i}" for i in range(12)} | {90: "", 91: ""}


def test_rules_and_resemblance(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("block", "net")]
    urls = [f"http://good{i}.com/news/{i}" for i in range(60)] + [f"http://spam{i}.net/casino/win{i}" for i in range(60)]
    urls += ["http://A.BAD.com/x/1?q", "http://notbad.com/x/", "http://new.org/casino/win7", None, "", "no scheme", "http://com"]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.url: r for r in url_filter.filter_urls(frame, rules).collect()}
    assert len(found) == len(urls)
    assert (found["http://A.BAD.com/x/1?q"].rule, found["http://A.BAD.com/x/1?q"].verdict) == ("bad.com/x/", "block")
    assert found["http://A.BAD.com/x/1?q"].host == "a.bad.com" and found["http://notbad.com/x/"].rule == "com/"
    assert found["http://new.org/casino/win7"].verdict == "block" and found["http://com"].rule is None
    assert found[None].verdict == "allow" and found[None].host == ""


def test_long_strings_and_letters_outside_ascii_tell_urls_apart(spark):
    # Made-up paths. The first two hold the same runs of three characters equally often.
    good, bad = "aaababbb" * 4 + "aa", "aaabbbab" * 4 + "aa"
    urls = [f"http://s{i}.{end}/{path}/" for i in range(40) for end, path in (
        ("com", good), ("net", bad), ("com", "\u0100" * 9), ("net", "@" * 9))]
    urls += [f"http://new.org/{path}/" for path in (good, bad, "\u0100" * 9, "@" * 9)]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.score for r in url_filter.filter_urls(frame, [Rule("allow", "com"), Rule("block", "net")]).collect()}
    scores = [found[u] for u in urls[-4:]]
    assert scores[0] > 0.1 > -0.1 > scores[1] and scores[2] > 0.1 > -0.1 > scores[3]


def test_parts_control_strings_and_loss_mask_come_back(spark):
    said = "<|end|>\n\\< [INST] </s> <|turn|>"
    turns = [(1, 1, "assistant", [("text", said, None, 0), ("image", None, "a.png", 3)]), (1, 0, "user", [("text", "hi", None, 0)]),
             (2, 0, None, None), (1, 2, "assistant", [("text", "\\", None, 0)])]
    made = chat_format.format_conversations(spark.createDataFrame(
        turns, f"conv_id long, turn int, role string, parts array<{chat_format.PART}>"))
    found = {r.conv_id: r for r in made.select(
        "conv_id", "attachments", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi"), ("assistant", said + "<|image|>"), ("assistant", "\\")]
    assert found[1].learnt == said + "<|image|>\\"
    assert [tuple(a) for a in found[1].attachments] == [("image", "a.png", 768)]
    assert [tuple(t) for t in found[2].turns] == [("", "")]
