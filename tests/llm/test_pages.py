"""Main texts and web archives, on pages made up for these tests."""

import hashlib
import tracemalloc

import pytest

from auditlake.llm.html_text import extract_main_text, main_text
from auditlake.llm.warc import END, SEPARATOR, chunked, dechunked, page_records, read_archives, write_archives
from auditlake.session import new_workspace

PARAGRAPHS = ["Rain fell on the harbour, and the boats stayed in.", "By noon, the wind had turned; nobody left.", "Yes."]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


def test_article_without_the_rest_of_the_page():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
    <header><p>Site name, and more.</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
    <article><h1>The &quot;harbour&quot;</h1>{ARTICLE}<p>Fish &amp;   chips<br>cost &pound;5.<p>Unclosed <b>bold</b> end.</article>
    <aside>Also read, today: this.</aside><div id="comments"><p>First, as ever! Great, great article.</p></div><footer>&copy; Us</footer></body></html>"""
    assert main_text(page).split("\n") == ['The "harbour"', *PARAGRAPHS, "Fish & chips cost £5.", "Unclosed bold end."]


def test_plain_containers_are_told_apart_by_their_text():
    links = "".join(f"<li><a href='{i}'>Topic {i}</a></li>" for i in range(12))
    page = f"<body><div><ul>{links}</ul></div><div><h2>Harbour</h2>{ARTICLE}</div></body>"
    assert main_text(page).split("\n") == ["Harbour", *PARAGRAPHS]


@pytest.mark.parametrize("wrapper", ["<form id='aspnetForm'>{}</form>", "<div class='page has-sidebar'>{}</div>", "<form><div class='widget'>{}</div></form>"])
def test_a_name_does_not_hide_most_of_the_page(wrapper):
    inner = f"<div class='sidebar'><p>Also read, today: this.</p></div><div><h2>Harbour</h2>{ARTICLE}</div>"
    assert main_text(f"<body>{wrapper.format(inner)}<footer>&copy; Us</footer></body>").split("\n") == ["Harbour", *PARAGRAPHS]


def test_long_comments_beside_an_article_are_left_out():
    comments = "<p>First, as ever! Great, great article; more, please.</p>" * 9
    assert main_text(f"<form><article>{ARTICLE}</article><div id='comments'>{comments}</div></form>").split("\n") == PARAGRAPHS


def test_texts_of_low_score_stay_out_without_a_telling_name():
    table = "<table><tr><td>Boats</td><td>12</td></tr></table>"
    page = f"<body><div class='top'>Issue 7</div><h1>Harbour</h1>{ARTICLE}<div class='note'>Photo</div><h2>Later</h2>{ARTICLE}{table}<div class='legal'>All rights reserved</div></body>"
    assert main_text(page).split("\n") == ["Harbour", *PARAGRAPHS, "Later", *PARAGRAPHS, "Boats", "12"]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_short_paragraphs_around_a_long_body_stay(tag):
    body = " ".join(PARAGRAPHS * 20)
    page = f"<body><{tag}><p>It rained.</p><div>{body}</div><p>It stopped.</p></{tag}><p>&copy; Us</p></body>"
    assert main_text(page).split("\n") == ["It rained.", body, "It stopped."]
    rows = "".join(f"<tr><td>{body}</td></tr>" for _ in range(3))
    page = f"<body><{tag}><p>It rained.</p><table>{rows}</table><p>It stopped.</p></{tag}></body>"
    assert main_text(page).split("\n") == ["It rained.", body, body, body, "It stopped."]


@pytest.mark.parametrize("page", ["", "   ", "<html></html>", "<script>x", "<!-- never closed", "<div class='ad'>Buy!</div>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


@pytest.mark.parametrize("opening, closing", [("<div>", "</div>"), ("<div>", "</section>"), ("<div class='sidebar'>", ""), ("<div>x y ", "</div>")])
def test_deeply_nested_pages_need_little_memory(opening, closing):
    page = f"<body>{opening * 100_000}{ARTICLE}{closing * 100_000}</body>"
    tracemalloc.start()
    try:
        assert main_text(page).endswith("\n".join(PARAGRAPHS))
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
    finally:
        tracemalloc.stop()


def test_frames_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "x"), (None, None, "y")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "x", "a"), (None, "y", "")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_chunks_round_trip():
    for payload in (b"", b"a", b"x" * 20_000, b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3):
        assert dechunked(chunked(payload)) == payload
        assert b"WARC/1.1\r\n" not in chunked(payload)
    with pytest.raises(ValueError):
        dechunked(b"a\r\nshort")


def test_archives_round_trip(spark):
    html = ["<p>short</p>", "<p>long</p>" * 200, "é中" * 40_000, "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4000, None, ""]
    rows = [(i, f"http://x.example/{i}", html[i % 6], 0) for i in range(30)] + [(None, None, "no number", 0), (None, "u\nv", html[1], 0)]
    path = f"{new_workspace(spark, 'test-archives')}/warc"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3), path, "2026-01-01T00:00:00Z")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        records = read_archives(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(records) == len(rows)
    responses = {}
    for r in records:
        if r.kind == "response":
            assert r.fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(r.payload).hexdigest()
            responses[r.fields["Page-ID"]] = r.payload.decode()
    for page_id, _, text, _ in rows:
        if page_id is not None and (len((text or "").encode()) < 1000 or page_id >= 24):
            assert responses[str(page_id)] == (text or "")
    revisits = [r for r in records if r.kind == "revisit"]
    assert len(revisits) == 3 * 4 + 1 and all(int(r.fields["Refers-To-Page-ID"]) >= 24 and r.payload is None for r in revisits)


def test_repeated_long_pages_round_trip(spark):
    rows = [(1, "u", "x" * 50_000, 0)] * 3 + [(None, "u", "y" * 50_000, 0)] * 2
    path = f"{new_workspace(spark, 'test-repeats')}/warc"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(2), path, "2026-01-01T00:00:00Z")
    records = read_archives(spark, path).collect()
    assert len({r.record_id for r in records}) == 5
    assert sorted(r.payload[:1] for r in records if r.kind == "response") == [b"x"] * 3 + [b"y"] * 2


def test_records_may_end_anywhere_in_a_read_buffer(spark, tmp_path):
    buffer, record = 1 << 16, lambda i, url: page_records(i, url, b"x" * 20_000, "0", None, "2026-01-01T00:00:00Z")[0] + END.encode()
    for shift in range(-2, 20):
        first = record(0, "") + record(1, "")
        padding = buffer - shift - len(first + record(2, "")) + len(END)
        (tmp_path / f"{shift + 2}.warc").write_bytes(first + record(2, "u" * padding) + record(3, "v"))
    found = read_archives(spark, str(tmp_path)).groupBy("fields.Page-ID").count().collect()
    assert sorted(map(tuple, found)) == [(str(i), 22) for i in range(4)]


def test_blocks_may_hold_separators(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + SEPARATOR * 3 + b"a" + SEPARATOR.strip()
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: %d\r\n\r\n" % len(block) + block + END.encode()
    (tmp_path / "made-up.warc").write_bytes(record * 3)
    assert [bytes(r.payload) for r in read_archives(spark, str(tmp_path)).collect()] == [block.partition(b"\r\n\r\n")[2]] * 3
