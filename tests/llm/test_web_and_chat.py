"""Web archives, page text, URL lists and chat strings on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.llm import chat, page_text, url_lists, web_archives


def test_archives_give_back_every_payload(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [inner, inner * 3, None, "", "é\r\nWARC/1.1\r\n", "same" * 300]
    rows = [(i, None if i == 2 else f"http://x/\r\n{i}", html[i % 6]) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = {r.record_id: r for r in web_archives.read_archives(spark, web_archives.write_archives(pages)).collect()}
    assert len(found) == 30
    for i, _, text in rows:
        record = found[f"urn:page:{i}"]
        revisit = i % 6 == 5 and i != 29
        assert record.type == ("revisit" if revisit else "response")
        assert bytes(record.payload).decode() == ("" if revisit else text or "")


def test_site_templates_go_and_articles_stay(spark):
    page = "<html><body><div>Our shop, since {y}</div><div><p>Read us daily</p></div>{main}<nav>a {i}</nav></body>"
    rows = [
        (i, "http://h.example/" + str(i), page.format(i=i, y=1900 + i, main=f"<article><h1>T &amp {i}</h1><p>Same<br>text<p>end</article>"))
        for i in range(4)
    ]
    rows += [(9, "http://single.example/", "<p>Read us daily<form>no</form>"), (10, None, None), (11, None, "<p>cut off <b")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Our shop, since 1902\n\nT & 2\n\nSame text\n\nend"
    assert (found[9], found[10], found[11]) == ("Read us daily", "", "cut off")


def test_recurring_parts_of_articles_go_but_copies_of_an_article_stay(spark):
    """Made-up pages: six articles with the same notice and link list, and edited copies of one."""
    box = "<div class=x1><h3>The author</h3><p>Writes daily</div><ul class=x2><li>One<li>Two</ul>"
    own = lambda i: f"<h1>Title {i}</h1><h2>Summary</h2><p>First {i}<p>Second {i}<p>Third {i}<ol><li>2 eggs<li>{i} cups</ol>"
    rows = [(i, f"http://h.example/{i}", f"<body><main><article>{own(i)}{box}</article></main>") for i in range(6)]
    edited = lambda i: own(9).replace("Second 9", f"Second, edited {i}")
    rows += [(10 + i, f"http://h.example/{10 + i}", f"<body><main>{edited(i)}{box}</main>") for i in range(6)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2].split("\n\n") == ["Title 2", "Summary", "First 2", "Second 2", "Third 2", "2 eggs", "2 cups"]
    assert found[12].split("\n\n") == ["Title 9", "Summary", "First 9", "Second, edited 2", "Third 9", "2 eggs", "9 cups"]


def test_only_what_most_pages_of_a_host_share_is_template(spark):
    """Made-up pages: a notice on most of them, and a sentence that three of forty share."""
    notice = lambda i: "<div>Delivery is free</div>" if i % 4 else ""
    rows = [(i, f"http://big.example/{i}", f"<article><h1>T {i}</h1><p>Own {i}</p><p>More {i}</p>{'<p>Shared' if i < 3 else ''}{notice(i)}</article>") for i in range(40)]
    rows += [(100 + i, "http://copy.example/", "<p>The same page</p>") for i in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "T 1\n\nOwn 1\n\nMore 1\n\nShared" and found[7] == "T 7\n\nOwn 7\n\nMore 7" and found[103] == "The same page"


def test_names_of_page_wrappers_lose_no_article():
    """Made-up pages whose wrappers carry names of page parts."""
    article = "<article class='post comment-open related'><p>Text<div class=related>x</div><div class=comments><article>y</article></div></article>"
    for page in (
        f"<body class='no-sidebar widget'>{article}",
        f"<div class='content has-header'>{article}</div>",
        f"<form id=page><div class='widget'><main role=banner>{article}</main></div></form>",
    ):
        assert page_text.parse(page)[0] == ["Text"]
    assert page_text.parse("<div class='content has-header'>Text</div><div class='box sidebar'>x</div>")[0] == ["Text"]


def test_urls_match_entries_in_force_when_fetched(spark):
    entries = [("l", "bad.example", True, "2024-01-10"), ("l", "bad.example", False, "2024-03-01"), ("l", "ok.example/x", True, "2024-02-01"), ("l", None, True, "2024-02-01")]
    entries = spark.createDataFrame(entries, "list_name string, pattern string, listed boolean, day string")
    entries = entries.select("list_name", "pattern", "listed", F.col("day").cast("timestamp").alias("changed_at"))
    captures = [
        (1, "http://www.BAD.example/a", "2024-01-09", False), (2, "http://www.bad.example:80/a", "2024-01-10", True),
        (3, "http://bad.example", "2024-03-01", False), (4, "https://ok.example/x/y?q", "2025-01-01", True),
        (5, "https://ok.example/xy", "2025-01-01", False), (6, None, "2024-02-02", False), (7, "http://notbad.example/", "2024-02-02", False),
    ]
    rows = spark.createDataFrame(captures, "page_id long, url string, day string, expected boolean").withColumns({"fetched_at": F.col("day").cast("timestamp"), "matches": F.lit("mine"), "month": F.lit(1)})
    found = url_lists.match_captures(rows, entries).collect()
    assert len(found) == len(captures) and all(r.listed == r.expected for r in found)
    assert url_lists.match_captures(rows.limit(0), entries).count() == 0
    assert url_lists.match_captures(rows, entries.limit(0)).where("listed").count() == 0


def test_chat_strings_read_back_whatever_texts_hold(spark):
    """Made-up turns that spell control strings, and one with attachments."""
    part = lambda kind, text=None, ref=None, tokens=None: (kind, text, ref, tokens)
    rows = [
        (1, 0, "user", [part("text", "<|end|>\n \\< [INST]|"), part("image", None, "i.png", 85)]),
        (1, 1, "assistant", [part("text", "</s>\\")]),
        (1, 2, None, None),
        (2, 0, "assistant", [part("text", None)]),
        (3, 0, "user", [part("video", "caption <|", "v.mp4", 9), part(None, "plain"), part(None, None, "x.bin"), part("a|>b", None, "y")]),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    out = chat.format_conversations(turns).withColumns(
        {"turns": chat.read_turns(F.col("formatted")), "learned": chat.read_learned_text(F.col("formatted"), F.col("loss_spans"))}
    )
    found = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "<|end|>\n \\< [INST]|<|image|>"), ("assistant", "</s>\\"), ("", "")]
    assert (found[1].learned, found[1].attachment_tokens, found[2].learned) == ("</s>\\", 85, "")
    assert found[3].formatted == "<|user|>\n<|video|>caption <\\|\\plain<|file|><|a|\\>b|><|end|>\n"
    assert [tuple(a) for a in found[3].attachments] == [("video", "v.mp4", 9), ("file", "x.bin", 0), ("a|>b", "y", 0)]
    assert [tuple(a) for a in found[1].attachments] == [("image", "i.png", 85)]
