from starmart.llm.line_dedup import drop_site_lines, visible_text


def test_common_lines_go(spark):
    rows = [(i, "a", f"menu\nown {i}\n\n  menu \nshared {i % 5}") for i in range(20)]
    rows += [(20 + i, None, f"menu {i}\nfoot") for i in range(6)] + [(30, "b", "menu\nfoot"), (31, "a", None), (32, "a", "")]
    pages = spark.createDataFrame(rows, "id long, source string, text string").selectExpr("*", "1 as line", "2 as site")
    left = drop_site_lines(pages, ratio=0.3)
    assert left.columns == pages.columns
    texts = {r["id"]: r["text"] for r in left.collect()}
    assert texts == {i: f"own {i}\n\nshared {i % 5}" for i in range(20)} | {20 + i: f"menu {i}" for i in range(6)} | {30: "menu\nfoot", 31: None, 32: ""}
    assert drop_site_lines(pages.where("false")).count() == 0


def test_odd_documents(odd_documents):
    assert sorted(r["doc_id"] for r in drop_site_lines(odd_documents).collect()) == sorted(r["doc_id"] for r in odd_documents.collect())


def test_visible_text(spark):
    html = "<head><title>t</title><style>p{}</style></head><body><!-- x --><ul><li>A</li><li>B &amp;lt; C</li></ul><p>one<br>two <b>bold</b></p><script>var a='<p>';</script></body>"
    frame = spark.createDataFrame([(html,), (None,)], "html string")
    assert [r[0] for r in frame.select(visible_text(frame["html"])).collect()] == ["A\nB &lt; C\none\ntwo bold", None]
