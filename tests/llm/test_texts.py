"""Text operators on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import textwrap
import unicodedata

import pytest

from contrail.llm import chat, decontaminate, htmltext, license_texts, licenses

# Made-up chat turns, some of which quote control strings of chat templates.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "<|end|> <\\|end|> </s>"), (1, 2, "assistant", "[INST] a\\"), (1, 3, "user", None),
    (1, 4, "assistant", "<|role|>b<\\\\s>"), (2, 0, "user", "no reply"), (3, 0, "assistant", ""), (3, 0, None, "x"),
]


def test_chat_examples_round_trip(spark):
    rows = spark.createDataFrame([(*turn, 0) for turn in TURNS], "conv_id long, turn long, role string, text string, example int")
    made = chat.examples(rows)
    assert [(r.conv_id, r.example) for r in made.orderBy("conv_id", "example").collect()] == [(1, 3), (1, 5), (2, 1), (3, 2)]
    assert all(r.text.count("<|role|>") == r.example and "</s>" not in r.text for r in made.collect())
    for row in chat.digests(made).collect():
        own = sorted(((t, r or "", x or "") for c, t, r, x in TURNS if c == row.conv_id))
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat.digests(chat.examples(rows.limit(0))).count() == 0


def distance(pattern, text):
    """Edit distance of the part of text nearest to pattern, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        row, before = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_full_table():
    text = "the quick brown fox jumps over the lazy dog"
    for pattern in ("quick", "qick brwn", "foxes jump", "zzz", "the lazy cat sat", "g"):
        assert decontaminate.closest(pattern, text)[0] == distance(pattern, text)


def test_benchmark_items_are_found_with_edits(spark):
    item = "Which of these seven rivers reaches the northern sea before the great harbour?"
    near = item.replace("seven", "sevn").replace("great", "graet").upper()
    docs = [(1, f"intro, {item} outro"), (2, f"x {near}"), (3, item[: len(item) // 2]), (4, None), (5, ""), (6, f"{item} {item}")]
    found = decontaminate.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "yes"), (10, item)], "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.errors) for r in found) == [(1, 7, 0), (1, 10, 0), (2, 7, 3), (2, 10, 3), (6, 7, 0), (6, 10, 0)]
    assert not any(r.is_short for r in found)
    place = next(r for r in found if r.doc_id == 1)
    assert docs[0][1][place.start : place.end] == item.rstrip("?")


def test_benchmark_items_with_combining_marks(spark):
    hindi = "भारत की राजधानी का नाम क्या है और वह किस नदी के किनारे बसी हुई है?"
    accents = unicodedata.normalize("NFD", "Où l'élève a-t-il été emmené après la fête de l'été dernier?")
    docs = spark.createDataFrame([(1, f"x {hindi} y"), (2, accents), (3, hindi[:30])], "doc_id long, text string")
    items = spark.createDataFrame([(7, hindi), (8, accents)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.errors) for r in decontaminate.find_items(docs, items).collect()) == [(1, 7, 0), (2, 8, 0)]


def test_short_benchmark_items(spark):
    chinese, russian = "中国的首都是哪座城市？", "Где он живёт?"
    docs = [(1, f"问题{chinese}北京"), (2, "中国的首都是哪个城市？"), (3, f"Да. {russian} Там."), (4, "Нигде он живёт"), (5, "Нигде он живёт. Где он живёт?"), (6, "yes")]
    items = spark.createDataFrame([(7, chinese), (8, russian + " Там"), (9, "yes"), (10, russian)], "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.errors, r.is_short) for r in found) == [
        (1, 7, 0, False), (3, 8, 0, False), (3, 10, 0, True), (5, 10, 0, True), (6, 9, 0, True)
    ]
    assert decontaminate.is_apart("где он", 0, 3) and not decontaminate.is_apart("нигде он", 2, 8)
    searcher = decontaminate.Searcher([("где он живёт", 0)])
    assert list(searcher.search("нигде он живёт где он живёт")) == [(0, 0, 15, 27)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_no_benchmark_items(spark, adaptive):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for rows in ([], [(1, "?!"), (2, None)]):
            assert decontaminate.find_items(docs, spark.createDataFrame(rows, "item_id long, text string")).collect() == []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_all_benchmark_items_against_all_texts(spark):
    """Made-up items of many lengths, put into texts with none to many edits."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcde", k=draw.randint(2, 6))) for _ in range(60)]
    items = [(n, " ".join(draw.choices(words, k=k))) for n, k in enumerate([1, 2, 2, 3, 8, 9, 12, 15, 20, 30, 40, 40])]
    items = [(n, text) for n, text in items if not 20 <= len(text) < 24]
    docs = []
    for n in range(60):
        part = list(draw.choice(items)[1])
        for _ in range(draw.randint(0, 8) if n % 3 else 0):
            part[draw.randrange(len(part))] = draw.choice(["", "a", "b", "xy"])
        docs.append((n, " ".join(draw.choices(words, k=9)) + " " + "".join(part) + " " + " ".join(draw.choices(words, k=9))))
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = set()
    for doc_id, text in docs:
        text = decontaminate.plain(text)
        for item_id, item in items:
            if f" {item} " in f" {text} " if len(item) < 24 else distance(item, text) <= int(0.05 * len(item)):
                want.add((doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 40


def test_license_notices(spark):
    notice = licenses.TEMPLATES[0][1]
    docs = [(1, f"text\n  {notice.upper()}\n"), (2, "the licensed guide"), (3, None), (4, ""), (1, f"text\n  {notice.upper()}\n"),
            (5, notice.replace("Version 2.0", "Version 2.0 only"))]
    found = licenses.scan(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int")).collect()
    assert sorted((r.doc_id, r.line, r.license, round(r.dice, 2)) for r in found) == [(1, 2, "Apache-2.0", 1.0), (5, 1, "Apache-2.0", 0.93)]


def test_license_notices_across_and_within_lines(spark):
    bsd = "/* Use of this source code is governed by a BSD-style\n * license that can be found in the LICENSE file. */"
    docs = [
        (1, f"Copyright The Authors.\n{bsd}\nint main;"),
        (2, "My parser, a small tool for CSV files, is released under the MIT License."),
        (3, "Title\n\n" + "\n".join(textwrap.wrap(license_texts.MIT, 60))),
        (4, "Code is released under the MIT License, and all of the pictures are licensed under CC BY 4.0 as far as we know."),
        (5, "This work is licensed under the GNU General Public License,\nversion 3."),
        (6, "A licence to sail is released by the harbour under the usual terms."),
    ]
    found = licenses.scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license, round(r.dice, 2)) for r in found) == [
        (1, 2, "BSD-3-Clause", 1.0), (2, 1, "MIT", 1.0), (3, 3, "MIT", 1.0), (4, 1, "CC-BY-4.0", 1.0), (4, 1, "MIT", 1.0),
        (5, 1, "GPL-3.0-only", 1.0),
    ]


def test_page_layout():
    page = """<title>no</title><style>p{}</style><h1>Head</h1><p>One <b>two<p>three&amp;<br>four
    <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>x<td>long<tr><th>wide cell<th>y</table>
    <div style="display: none">no<p>no</div><!-- no --><pre>  a
   b</pre><script>"<p>no</p>"</script>end"""
    assert htmltext.visible_text(page).split("\n") == [
        "Head", "", "One two", "", "three&", "four", "", "- a", "- b", "", "  1. c", "", "x         | long", "wide cell | y", "",
        "  a", "   b", "", "end",
    ]


def lines_of(page):
    return htmltext.visible_text(page).split("\n")


def test_line_breaks_add_up():
    assert lines_of("first<br><br>second<br>third<br>") == ["first", "", "second", "third"]
    assert lines_of("<br><div>a<br></div><div>b</div><br> <br>c") == ["a", "b", "", "", "c"]


def test_cells_keep_lines_and_columns():
    page = "<table><tr><td><h2>Title</h2><p>One.<p>Two.<ul><li>a<li>b</ul><td>side<br>bar<tr><td>x<td>y</table>"
    assert lines_of(page) == ["Title | side", "      | bar", "One.  |", "", "Two.  |", "", "- a   |", "- b   |", "x     | y"]
    spans = "<table><tr><td rowspan=2>tall<td colspan=2>wide<td>z<tr><td>b<td>c<td>d<tr><td>e<td rowspan=0>f<td>g<tr><td>h<td>i</table>"
    assert lines_of(spans) == ["tall | wide |   | z", "     | b    | c | d", "e    | f    | g", "h    |      | i"]
    assert lines_of("<table><tr><td><table><tr><td>in<td>ner</table><p>below</table>") == ["in | ner", "", "below"]


def test_tables_do_not_grow_without_bound():
    """Made-up pages whose spans and tall cells would cover billions of places."""
    tall = "<table><tr>" + "<td rowspan=0 colspan=1000>x" * 20000 + "<tr><td>y" * 20000 + "</table>"
    lines = "<table><tr>" + "<td>x" * 20000 + "<td>" + "y<br>" * 20000 + "</table>"
    for page in (tall, lines):
        text = htmltext.visible_text(page)
        assert text.count("x") == text.count("y") == 20000 and len(text) < 20 * len(page)


def test_visibility_rules():
    assert lines_of("a<p style='color:red; DISPLAY:\tnone !important'>no</p>b") == ["ab"]
    assert lines_of("<div style=visibility:hidden>no<p style='visibility: visible'>yes</p>no</div>") == ["yes"]
    assert lines_of("<div style=display:none>no<p style=visibility:visible>no</p></div>x") == ["x"]
    assert lines_of("<table><tr><td style=visibility:hidden>no<td>b<tr><td>c<td>d</table>") == ["  | b", "c | d"]


def test_numbered_lists():
    assert lines_of("<ol start=5><li>a<li>b<li value=9>c<li>d</ol><ol start=x><li>e</ol>") == ["5. a", "6. b", "9. c", "10. d", "", "1. e"]


def test_blocks_in_preformatted_text():
    listing = "<pre>run:\n<ol>\n<li>if a:</li>\n<li>    b  c</li></ol>then\n\n  <b>x</b>\n<table><tr><td>1<td>  y</table></pre>end"
    assert htmltext.visible_text(listing).split("\n") == [
        "run:", "", "1. if a:", "2.     b  c", "", "then", "", "  x", "", "1 |   y", "", "end",
    ]
    assert htmltext.visible_text("<pre><div>a</div><div> b</div>\n<div>c</div></pre>") == "a\n b\nc"
    assert htmltext.visible_text("<pre>never closed<p>text<ul><li>one</ul><table><td>two</table>") == "never closed\n\ntext\n\n- one\n\ntwo"


def test_head_without_end_tag():
    head = "<html><head>\n<meta charset=utf-8><title>T</title><style>p{}</style>\n"
    for body in ("<body><p>Hello", "<p>Hello", "Hello", "<img src=a>Hello", "</head><body>Hello", "<html><body>Hello", "<script>no</script>Hello"):
        assert htmltext.visible_text(head + body) == "Hello"
    assert htmltext.visible_text(head) == ""


def test_odd_pages(spark):
    for odd in ("", "<", "<a", "</p></p>", "<td>x", "<table><td>x", "<p a='", "<b>" * 3000 + "x", "<ul>" * 500 + "<li>x", "<script>"):
        htmltext.visible_text(odd)
    rows = spark.createDataFrame([(1, None, "old"), (2, "<p>x", "old")], "page_id long, html string, text string")
    assert sorted(map(tuple, htmltext.render(rows).collect())) == [(1, None), (2, "x")]
