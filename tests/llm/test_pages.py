import base64
import hashlib
import time

import pytest

from cargobloom.llm import main_text, warc

# Made-up pages for the test.
TEMPLATE = (
    '<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site name</header><nav><ul><li><a>Home</a></li></ul></nav>'
    '<div class="cookie-notice">We use cookies.</div><aside>Side.</aside>{}<form><button>Go</button></form><footer>&copy; us</footer></body></html>'
)


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Head &amp; line</h1><p><b>First, one.<br><p>Second\n  two.</p><p>x</p></article>", "Head & line\nFirst, one.\nSecond two.\nx"),
    ('<div id="content"><h2>T</h2><p>A long paragraph, with text.</p><div class="comments"><p>Reader, says a lot of things here.</p></div></div>', "T\nA long paragraph, with text."),
    ("<div><h2>A</h2><p>The first part, which is longer, holds most of the text.</p></div><div><h2>B</h2><p>The second, shorter part.</p></div>",
     "A\nThe first part, which is longer, holds most of the text.\nB\nThe second, shorter part."),
    ('<article class="post category-social social"><p>Some text, here.</p></article>', "Some text, here."),
    ('<div class="content no-sidebar"><p>Some text, here.</p></div>', "Some text, here."),
    ('<form><div class="page social"><h1>T</h1><p>Some text, here.</p><div class="comments"><p>Reader, says a lot.</p></div></div></form>', "T\nSome text, here."),
    ("<main><ul><li>one<li>two</ul><p>Some text, here.</main>", "one\ntwo\nSome text, here."),
])
def test_main_text(body, text):
    assert main_text.main_text(TEMPLATE.format(body)) == text
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("html, text", [
    ("<div>a" * 20_000, "\n".join("a" * 20_000)),
    ("<p><table>" + "<ul>" * 20_000 + "x", "x"),
    ("<b><p>" + "<i>" * 20_000 + "</b>" * 20_000 + "x", "x"),
    ("<div class=menu>" * 10_000 + "<h1>x</h1>" * 10_000, "\n".join("x" * 10_000)),
])
def test_deep_pages_take_linear_time(html, text):
    start = time.process_time()
    assert main_text.main_text(html) == text
    assert time.process_time() - start < 5  # minutes, if each tag looked at all open elements


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a", "same é"), (2, "http://b", "same é"), (9, "http://c", "x\r\n\r\nWARC/1.1\r\n"), (1, None, None), (3, "http://d", ""), (None, "http://e", "same é"), (9, "http://c", "x\r\n\r\nWARC/1.1\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    rows = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "warc"))).collect()
    got = {r.record_id.split(":")[2]: r for r in rows}
    assert len(rows) == 6 and all(r.request and r.metadata for r in rows)
    for page_id, _, html in pages:
        r, payload = got[str(page_id) if page_id else "none"].response, (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload is None or bytes(r.payload) == payload
    assert {k: (r.response.refers_to or "::").split(":")[2] for k, r in got.items()} == {"5": "2", "2": "", "9": "", "1": "", "3": "1", "none": "2"}
