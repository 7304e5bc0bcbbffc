"""Archives, page texts and chat formats. Pages and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import json

import zstandard

from consentlake.llm import chat_layouts, page_wrappers, warc_bundles


def test_archives(spark, tmp_path):
    long = "<p>é</p>" * 500
    pages = [(1, "http://a/1\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (6, "u", "z" * 2_000_000), (1, "again", long)]
    folder = str(tmp_path / "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc_bundles.write_archives(frame, folder)
    found = warc_bundles.read_archives(spark, folder, index).collect()
    expected = []
    for page, _, html in pages:
        payload = (html or "").encode()
        refers = 2 if html == long and page != 2 else None
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers, None if refers else payload))
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload))) for r in found)
    # any Zstandard reader gets all records in a row
    raw = b"".join(zstandard.ZstdDecompressor().stream_reader(path.open("rb"), read_across_frames=True).read() for path in (tmp_path / "archives").glob("*.zst"))
    assert raw.count(b"WARC/1.1\r\n") == len(pages)
    assert warc_bundles.write_archives(frame.limit(0), folder).count() == 0


def _page(body: str, menu: str) -> str:
    return f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body><header><a>{menu}</a></header>
    <nav><ul><li>{menu}</li><li>b</li></ul></nav><div class="cookie-notice">We use</div>{body}<aside><p>More</p></aside>
    <form><p>Mail</p><input></form><div id="comments"><p>Nice {menu}</p></div><footer>&copy; us</footer></body></html>"""


def test_page_texts(spark):
    article = '<article><h1>Head &amp; tail</h1><p>One <b>t</b>wo\n three<br>four<p>five &lt;x&gt;<div class="ad">Buy</div><ul><li>six<li>seven</ul></article>'
    text = "Head & tail\nOne two three four\nfive <x>\nsix\nseven"
    plain = "<div><p>Only {n}</p><p>text {n}</p></div><div><p>Same everywhere</p></div>"
    rows = [(n, f"https://a.example/{n}", _page(article, f"m{n}")) for n in range(150)]
    rows += [(200 + n, f"//B.example:80/{n}", _page(plain.format(n=n), "m")) for n in range(3)] + [(300, None, None), (301, "x", "no marks"), (302, "x", "<p>unclosed <b"), (0, rows[0][1], rows[0][2])]
    found = page_wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {row.page_id: row.text for row in found}
    assert len(found) == len(rows) and all(texts[n] == text for n in range(150))
    assert texts[201].startswith("Only 1\ntext 1") and texts[300] == "" and texts[301] == "no marks"


def _texts(spark, bodies: list[str]) -> list[str]:
    rows = [(n, f"https://c.example/{n}", f"<html><body>{body}</body></html>") for n, body in enumerate(bodies)]
    found = page_wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row.text for row in sorted(found)]


def test_templates_of_one_host(spark):
    bodies = [f"<p>Slogan</p><article><p>Story {n}</p></article><p>Visit {n}</p>" for n in range(3)]
    bodies += [f"<p>Slogan</p><main><p>Guide {n}</p></main>" for n in range(3)] + ["<p>Slogan</p><div><h1>About</h1><pre>us</pre></div>", "<h2>Slogan</h2>", "<h2>Slogan</h2><nav>a</nav>"]
    texts = _texts(spark, bodies)
    assert texts[:6] == ["Story 0", "Story 1", "Story 2", "Guide 0", "Guide 1", "Guide 2"]
    assert texts[6].endswith("About\nus") and texts[7:] == ["Slogan", "Slogan"]


def test_class_names_that_tell_a_state(spark):
    texts = _texts(spark, [
        '<div class="layout has-sidebar"><article><p>One</p></article></div>', '<article class="post comments-open"><p>Two</p></article>',
        '<main class="no-sidebar"><p>Three</p></main>', '<article><p>Four</p><div class="discussion"><p>I agree</p></div></article>',
        '<div class="widget"><main><p>Five</p></main></div>', '<article><p>Six</p><div class="site-footer">us</div><article class="comment">Hm</article></article>',
    ])
    assert texts == ["One", "Two", "Three", "Four", "Five", "Six"]


def test_text_that_all_articles_of_a_host_share(spark):
    bodies = [f"<article><h1>Head {n}</h1><p>Story {n}</p><div><p>Get our letter</p></div></article>" for n in range(6)]
    assert _texts(spark, bodies) == [f"Head {n}\nStory {n}" for n in range(6)]
    # Two pages are too few to tell, and a page that has nothing else keeps it.
    assert _texts(spark, bodies[:2]) == [f"Head {n}\nStory {n}\nGet our letter" for n in range(2)]
    assert _texts(spark, [*bodies, "<article><div><p>Get our letter</p></div></article>"])[6] == "Get our letter"


def test_texts_that_begin_alike_are_not_the_hosts_own(spark):
    introduction = "Every page of this host opens with the same long sentence before it comes to what is its own. "
    texts = _texts(spark, [f"<h1>Head {n}</h1><p>{introduction}Part {n}</p><div>Imprint</div>" for n in range(3)])
    assert texts == [f"Head {n}\n{introduction}Part {n}" for n in range(3)]


def test_copies_of_a_page_are_folded_once(spark, monkeypatch):
    streams = [("a", page_wrappers._dump([page_wrappers.Node(path="p", text=str(max(n, 400)))])) for n in range(500)]
    groups = []
    monkeypatch.setattr(page_wrappers, "stored", lambda frame: groups.append(frame) or frame.cache())
    wrappers = page_wrappers.infer_wrappers(spark.createDataFrame(streams, "host string, stream string")).collect()
    assert groups[0].count() == 100 and [page_wrappers._load(row.wrapper)[0].text for row in wrappers] == [None]


def test_wrappers_have_optional_and_repeated_parts():
    stream = lambda paths: page_wrappers.fold([page_wrappers.Node(path=path, text=str(n)) for n, path in enumerate(paths.split())])
    wrapper = page_wrappers.align(stream("h p p p a b a b f"), stream("h x p a b a b a b f"))
    assert [(node.key, node.optional, node.repeated) for node in wrapper] == [("h", False, False), ("x", True, False), ("p", False, True), ("(a b)", False, True), ("f", False, False)]


HARD = r"\### user: </turn> \\ #### \: </turn>" + "\n### assistant: "


def test_formats_give_back_their_turns():
    turns = [("user", HARD), ("assistant", HARD), ("ro:le\\", ""), ("", "\n"), ("assistant", "")]
    formatted, mask = chat_layouts.format_turns(turns)
    assert chat_layouts.read_turns(formatted) == turns
    assert [chat_layouts.unescape(formatted[a:b]) for a, b in mask] == [HARD, ""]


def test_layouts(spark):
    turns = [("user", "q"), ("assistant", "a")]
    records = [
        {"id": 7, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a", "at": {"day": 1}}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"}, {"instruction": "q", "input": "", "output": "a"}, {"unknown": 1}, [],
    ]
    rows = [(n, json.dumps(record)) for n, record in enumerate(records)] + [(6, "{broken"), (7, None)]
    formatted = chat_layouts.format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    found = {row.conv_id: row.turns and [(t.role, t.text) for t in row.turns] for row in chat_layouts.read_formatted(formatted).collect()}
    assert found == {**dict.fromkeys(range(4), turns), **dict.fromkeys(range(4, 8))}


def test_rows_by_turn(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 0, None, "c"), (2, 0, "user", HARD), (1, 1, "assistant", "b"), (3, 0, "human", "d")]
    records = chat_layouts.records_from_rows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {row.conv_id: ([(t.role, t.text) for t in row.turns], row.loss_text) for row in chat_layouts.read_formatted(chat_layouts.format_records(records)).collect()}
    assert found == {1: ([("", "c"), ("user", ""), ("assistant", "b"), ("assistant", "b")], "bb"), 2: ([("user", HARD)], ""), 3: ([("human", "d")], "")}
