from treelift.llm.site_style_tree import UNSEEN, main_text, page_blocks

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}


def test_blocks_follow_the_markup():
    html = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><p>a<b>b</b>  c<br>d<p>e &amp; f&nbsp;g<ul><li>h<li>i</ul>'
            '<!-- no --><article><header><h1>j</h1></header>k<span class="ad">l</span>m</article>')
    assert [(block.text, block.role) for block in page_blocks(html)] == [
        ("T", UNSEEN), ('var t="</p>";', UNSEEN), ("ab c d", 0), ("e & f g", 0), ("h", 0), ("i", 0), ("j", 1), ("k", 1), ("l", -1), ("m", 1)]
    assert page_blocks(None) == page_blocks("") == []


def test_article_without_its_surroundings(spark):
    # Pages made up for this test.
    page = ('<html><head><title>no</title><style>p{{}}</style></head><body class="has-sidebar"><header>no</header><nav><a href="/">no</a></nav>'
            '<div class="cookie-notice">no</div><div class="ad">no {0}</div><main><h1>Title {0}</h1><p>Body&nbsp;&eacute;\n  {0}.<form>no</form><p>Shared line.</p>'
            '<section id="comments"><p>no</p></section></main><aside>no</aside><footer>&copy; no {0}</footer></body></html>')
    rows = [(i, "http://site.example/x", page.format(i)) for i in range(8)] + [(100, None, None), (101, "u", ""), (102, "u", "plain <b>text"), (103, "http://one.example", page.format("z"))]
    found = texts(spark, rows)
    assert found == {i: f"Title {i} Body é {i}. Shared line." for i in range(8)} | {100: "", 101: "", 102: "plain text", 103: "Title z Body é z. Shared line."}


def test_template_branches_are_found_by_entropy(spark):
    page = "<body><div>Welcome to our site</div><div class=c><p>Story {0} of the day</p><p>More about {0}</p></div><div>All rights reserved</div></body>"
    rows = [(i, f"http://HOST.example/{i}", page.format(i)) for i in range(20)]
    rows += [(i, "http://other.example/", page.format(i)) for i in (50,)]
    found = texts(spark, rows)
    assert all(found[i] == f"Story {i} of the day More about {i}" for i in range(20))
    assert found[50] == "Welcome to our site Story 50 of the day More about 50 All rights reserved"


def test_equal_pages_are_not_a_template(spark):
    rows = [(i, "http://copies.example/", "<body><div><p>The same story.</p></div></body>") for i in range(9)]
    assert set(texts(spark, rows).values()) == {"The same story."}
    assert texts(spark, []) == {}


def test_branches_marked_by_id_role_or_hidden_are_cut(spark):
    # Pages made up for this test; all paragraphs have the same element path.
    page = ("<article><div id=body><p>Story {0}</p></div><div id=comments><p>no {0}</p></div><div role=navigation><p>no</p></div>"
            "<div hidden><p>no {0}</p></div><div><p>End {0}</p></div></article>")
    rows = [(i, "http://site.example/", page.format(i)) for i in range(3)] + [(9, "http://one.example/", page.replace("article", "section").format(9))]
    assert texts(spark, rows) == {i: f"Story {i} End {i}" for i in (0, 1, 2, 9)}


def test_copies_with_other_menus_are_not_a_template(spark):
    # Pages made up for this test.
    page = "<body><nav>Menu {0}</nav><div class=ad>Offer {0}</div><div><p>{1}</p><p>The end of {1}.</p></div></body>"
    rows = [(i, f"http://two.example/{i}", page.format(i, "One story")) for i in range(2)]
    rows += [(i, f"http://many.example/{i}", page.format(i, "One story" if i < 18 else f"Story {i}")) for i in range(10, 20)]
    assert texts(spark, rows) == {i: "{0} The end of {0}.".format("One story" if i < 18 else f"Story {i}") for i in (0, 1, *range(10, 20))}


def test_the_tree_alone_finds_the_article(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    alone, marked = main_text(pages, read_purposes=False), main_text(pages)
    same = alone.withColumnRenamed("text", "found").join(marked, "page_id").where("found = text").count()
    assert same >= 0.95 * pages.count()


def test_headings_and_large_branches_beside_the_main_one_stay(spark):
    # Pages made up for this test; no element says what it is for.
    page = ("<body><div class=x><a href=/>Home {0}</a> <a href=/n>News {0}</a></div><h1>Title {0}</h1><div class=y><p>" + "Story {0} goes on. " * 20 + "</p><p>End {0}.</p></div>"
            "<div class=z><p>" + "Part two of {0}. " * 8 + "</p></div><div class='w w-{0}'>Tiny offer {0}</div></body>")
    found = texts(spark, [(i, "http://plain.example/", page.format(i)) for i in range(100, 112)])
    assert found == {i: f"Title {i} " + f"Story {i} goes on. " * 20 + f"End {i}. " + (f"Part two of {i}. " * 8).strip() for i in range(100, 112)}


def test_repeated_ids_and_long_pages(spark):
    rows = [(1, "http://a.example/", "<article><p>" + "word " * 200_000 + "</article>")] * 2 + [(1, "http://a.example/", "<article>other</article>")]
    frame = main_text(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert sorted(r.n_chars for r in frame.collect()) == [5, 999_999, 999_999]
