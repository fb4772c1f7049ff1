import hashlib
import time
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.llm import html_text, warc
from sensorflow.session import scratch_path

#: Made-up pages.
BODY = ("<nav><li>Home</li><li>News</li></nav><div class='ad'>Buy now</div><article><h1>Title &amp; co</h1><p>First <b>bold"
        "</b>\n line.<br>more<p>Second &lt;x&gt;</article><section id=comments>I agree</section><footer>&copy; us</footer>")
PLAIN = "<body><div>Home</div><div>News</div><div>{}</div><script>if (a<b) x()</script><!-- <p>no --><div>Imprint</div>"
PAGES = [
    (0, "http://a.example.com/x/1", BODY), (1, "http://a.example.com/x/2", BODY), (2, None, None), (3, "no url", ""),
    (4, "http://b.example.com/x/1", PLAIN.format("Own text one")), (5, "http://b.example.com/x/2?q", PLAIN.format("Own text two")),
    (6, "http://c.example.com/\n", "lone < text" + " y" * 800), (7, "http://d.example.com/é", "lone < text" + " y" * 800),
]
SCHEMA = "page_id long, url string, html string"


def test_main_texts(spark):
    rows = html_text.extract(spark.createDataFrame(PAGES, SCHEMA).repartition(3)).collect()
    texts = {row.page_id: row.text for row in rows}
    assert len(rows) == len(PAGES) and all(row.n_chars == len(row.text) for row in rows)
    assert texts[0] == texts[1] == "Title & co\nFirst bold line. more\nSecond <x>"
    assert texts[2] == texts[3] == ""
    assert (texts[4], texts[5]) == ("Own text one", "Own text two")
    assert texts[6] == PAGES[6][2]
    assert html_text.extract(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_lines_decide_beside_an_article_element(spark):
    page = "<div>Home</div><div>{}</div><article>Teaser</article><div>Imprint</div>"
    pages = [(n, f"http://a.example.com/{n}", page.format(f"Own text {n}")) for n in (1, 2)]
    texts = {row.page_id: row.text for row in html_text.extract(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert texts == {1: "Own text 1\nTeaser", 2: "Own text 2\nTeaser"}


def test_class_names_of_wrappers_lose_no_article():
    article = "<article class='category-social'><p>Text</p><div id=comments><article>I agree</article></div></article>"
    for page in ("<body class='has-sidebar'>{}</body>", "<body class='sidebar'><main class='widget'>{}</main></body>",
                 "<div class='no-sidebar comments-open'>{}</div>", "<div class='widget'><div>Menu</div>{}</div>"):
        assert html_text.main_text(page.format(article), []) == "Text"
    assert html_text.main_text("<div class='page has-sidebar'><div>Text</div><div class='left sidebar'>Menu</div></div>", []) == "Text"
    assert html_text.main_text("<aside><article>Teaser</article></aside><div class='sidebar-left'>Menu</div>", []) == ""


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=12), st.lists(st.integers(0, 5), max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(one, other):
    longest = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
    found = html_text.shared(one, other)
    rest = iter(other)
    assert len(found) == longest[-1][-1] and found == sorted(set(found))
    assert all(one[at] in rest for at in found)


def test_halved_alignments_are_as_long(monkeypatch):
    monkeypatch.setattr(html_text, "MOST_BITS", 4)
    monkeypatch.setattr(html_text, "FREQUENT", 2)
    test_shared_lines_are_a_longest_common_subsequence()


def test_long_pages_are_aligned_in_little_memory():
    one = [number if number % 3 else -number for number in range(100_000)]
    other = [number if number % 5 else -number - 100_000 for number in range(100_000)]
    tracemalloc.start()
    began = time.time()
    found = html_text.shared(one, other)
    assert tracemalloc.get_traced_memory()[1] < 200e6 and time.time() - began < 120
    tracemalloc.stop()
    assert found == [number for number in range(100_000) if number % 3 and number % 5]


def test_pages_with_one_id_and_other_columns(spark):
    # made-up pages that share an id, with columns named like those of the result
    pages = [(7, f"http://a.example.com/{n}", f"<div>Home</div><div>{n}</div>", "x", 1, 2) for n in ("One", "Two")]
    found = html_text.extract(spark.createDataFrame(pages, SCHEMA + ", text string, shared int, page int"))
    assert sorted(row.text for row in found.collect()) == ["One", "Two"]
    archives = warc.write(spark.createDataFrame(pages, SCHEMA + ", key string, digest int, payload int"), scratch_path(spark, "archives"))
    assert archives.count() >= 1


def test_archives_by_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "KEYS_PER_BLOCK", 2)
    pages = spark.createDataFrame(PAGES + PAGES[:1] * 5, SCHEMA)
    archives = warc.write(pages.coalesce(1), scratch_path(spark, "archives"))
    keys = pages.select(warc.url_key(pages.url).alias("key"), "page_id")
    rows = sorted(map(tuple, warc.look_up(keys, archives).collect()), key=str)
    refers = {6: 7}
    expected = sorted(((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if page_id in refers else "response",
                        refers.get(page_id)) for page_id, _, page in PAGES + PAGES[:1] * 5 for data in [(page or "").encode()]), key=str)
    assert rows == expected
    empty = warc.write(pages.limit(0), scratch_path(spark, "archives"))
    assert warc.look_up(keys.limit(0), empty).count() == 0


def test_line_feeds_in_urls_keep_the_index_in_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "KEYS_PER_BLOCK", 1)
    pages = spark.createDataFrame([(1, "http://x/a\n1", "one"), (2, "http://x/a!", "two")], SCHEMA)
    archives = warc.write(pages.coalesce(1), scratch_path(spark, "archives"))
    found = warc.look_up(pages.select(warc.url_key(pages.url).alias("key"), "page_id"), archives)
    assert {row.page_id for row in found.collect()} == {1, 2}


def test_keys_reverse_the_host(spark):
    url = spark.createDataFrame([("https://www.Example.com:80/a?b#c",)], "url string")
    assert url.select(warc.url_key(url.url)).first()[0] == "com:80,example,www)/a?b"
