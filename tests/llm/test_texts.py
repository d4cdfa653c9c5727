"""Operators on single texts: passages, grades, toxicity, pages and chats."""

from __future__ import annotations

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from leakwise.llm import chat_format as chat
from leakwise.llm import toxicity as tox
from leakwise.llm.decontamination import find_contamination, is_contaminated
from leakwise.llm.html_extraction import Page, extract_text
from leakwise.llm.quality import fit_ordinal, fit_quality, rate
from leakwise.llm.warc import utc_text
from pyspark.sql import functions as F


def test_contamination_marks_every_window_and_only_those(spark):
    item = [f"q{i}" for i in range(20)]
    texts = {
        1: "intro " + " ".join(item[3:16]) + " outro",
        2: " ".join(item[3:15]),
        3: "Short, ITEM! " + "x " * 37,
        4: None,
        5: "",
        6: " ".join(item) + " y" * 400,
        7: "solo",
    }
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id int, text string, contamination string")
    bench = spark.createDataFrame(
        [(10, " ".join(item)), (9, "short item"), (9, "short item"), (8, None), (7, "..."), (6, "Solo")], "item_id int, text string"
    )
    for block_words in (200_000, 20):
        found = find_contamination(docs, bench, block_words=block_words).withColumn("bad", is_contaminated())
        got = {r["doc_id"]: (r["contamination"]["n_words"], r["contamination"]["n_hit"], r["contamination"]["items"], r["bad"]) for r in found.collect()}
        assert got == {
            1: (15, 13, ["10"], True), 2: (12, 0, [], False), 3: (39, 2, ["9"], True), 4: (0, 0, [], False),
            5: (0, 0, [], False), 6: (420, 20, ["10"], False), 7: (1, 1, ["6"], True),
        }


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1500, 4))
    y = np.digitize(x[:, 0] + 0.3 * rng.standard_normal(1500), [-1, 0.5]).astype(float)
    model = fit_ordinal(x[:1000], y[:1000])
    assert list(model.thresholds) == sorted(model.thresholds)
    reach = model.at_least(x[1000:] @ model.weights + model.offset)
    assert (reach.sum(axis=1).round() == y[1000:]).mean() > 0.8


def test_quality_separates_held_out_noise(spark):
    rng = np.random.default_rng(1)
    words = "the river runs past old mills and quiet fields where people work until evening".split()
    texts, grades = [], []
    for i in range(600):
        plain = rng.choice(words, 60)
        kinds = [plain, plain, [f"{w.upper()}!!" for w in plain], [plain[0]] * 60]
        texts.append(" ".join(kinds[i % 4]))
        grades.append(int(i % 4 < 2))
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id int, text string")
    learned = [(i, g) for i, g in enumerate(grades) if i % 3]
    ratings = spark.createDataFrame([*learned, (0, None)], "doc_id int, quality int")
    model = fit_quality(docs, ratings)
    got = {r["doc_id"]: r["r"]["tail_probability"] for r in docs.select("doc_id", rate(model).alias("r")).collect()}
    right = [(got[i] >= 0.5) == bool(grades[i]) for i in range(0, 600, 3)]
    assert np.mean(right) > 0.95
    assert got[600] == got[601] == 0


def test_disguised_words_are_restored_and_scored(spark):
    # Invented texts; the rude words stand for what a toxicity model must find.
    rng = np.random.default_rng(2)
    words = "this morning people walked along the river and talked about music weather bread idea modern stone you".split()
    texts = [" ".join(rng.choice(words, 30)) for _ in range(300)]
    toxic = [i % 5 == 0 for i in range(300)]
    texts = [f"{t} {rng.choice(['idiot', 'moron'])}" if bad else t for t, bad in zip(texts, toxic)]
    extra = ["what an 1d10t he is", "m o r o n", "such an idioooot", "people walked", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts + extra)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(toxic) if i % 4 != 2], "doc_id int, toxic int")
    model = tox.fit_toxicity(docs, labels)
    got = [r[1] for r in sorted(docs.select("doc_id", tox.toxicity(model, docs)).collect())]
    held_out = [(got[i] >= 0.3) == toxic[i] for i in range(300) if i % 4 == 2]
    assert np.mean(held_out) > 0.95
    assert min(got[300:303]) >= 0.3 > max(got[303:])


def restored(text: str) -> set[str]:
    """Words found in a text, by a character model of a few invented sentences."""
    plain = "you are a stupid man. what an idiot he is. such a moron. people hate him and all of them kill it. this ass is a nazi. good letter. hello there. "
    kinds = tox._CLASS[np.frombuffer(b"   " + plain.encode() * 9, np.uint8)]
    runs = (kinds[:-3] << 15) | (kinds[1:-2] << 10) | (kinds[2:-1] << 5) | kinds[3:]
    reading = tox._reader(tox.character_model(np.bincount(runs, minlength=32**4).astype(float)))
    return {w.decode() for w in tox.restored_words(text.encode(), reading)}


def test_gaps_between_letters_may_end_words():
    # Invented insults in disguised spelling.
    assert "stupid" in restored("he is a s t u p i d man")
    assert {"you", "idiot"} <= restored("so y o u i d i o t, go")
    assert "ass" in restored("an (a s s) here")
    assert "idiot" in restored("i d i o o o o t")


def test_swapped_ends_and_doubled_letters_are_restored():
    # Invented insults in disguised spelling.
    spellings = {"idi07": "idiot", "hat3": "hate", "ki11": "kill", "stuupid": "stupid", "idi00t!": "idiot", "naz!": "nazi", "a$$": "ass"}
    for disguised, word in spellings.items():
        assert word in restored(f"so {disguised} it")
    assert restored("hello! good letter!!") >= {"hello", "good", "letter"}
    assert "helloi" not in restored("hello! there")


def test_long_pieces_are_restored():
    # Invented insults in disguised spelling.
    assert "stupid" in restored(f"so st{'u' * 5000}pid")
    assert {"idiot", "moron"} <= restored("such/a/good/letter/of/the/1d10t-who.is/a/m0r0n/and/hates/people")
    assert "idiot" in restored("x1" * 3000 + "/1d10t a")


def test_pages_follow_their_host(spark):
    # Invented pages of one layout; the last has more text in its comments.
    body = (
        "<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='main-7'><h1>Head {i}</h1>"
        "<p>First &amp; {long}<p>Second\n  line<br>more</div><div class=talk{i}>{talk}</div><script>var a='<p>';</script>"
        "<div class='ad'>Buy</div><footer>f</footer></body>"
    )
    rows = [(i, "http://a.example/x", body.format(i=i, long="long text " * 9, talk="hm")) for i in range(4)]
    rows += [(4, "http://a.example/y", body.format(i=4, long="short", talk="chatter " * 50))]
    rows += [(5, None, None), (6, "bad url", "plain <b>text"), (7, "http://b.example", "<!-- open")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[4] == "Head 4\nFirst & short\nSecond line more"
    assert got[0].startswith("Head 0\nFirst & long text")
    assert (got[5], got[6], got[7]) == ("", "plain text", "")


def page_text(body: str) -> str:
    """Text of an invented page that is alone on its host."""
    return Page(f"<html><body>{body}</body></html>").text(None)


def test_heading_outside_the_inner_body_is_kept():
    inner = f"<h1>Head</h1><p>Lead</p><div class=body><p>{'text ' * 99}</p></div>"
    whole = "Head\nLead\n" + ("text " * 99).strip()
    assert page_text(f"<article>{inner}<div>Note</div></article><div>Talk</div>") == whole + "\nNote"
    assert page_text(f"<div class=post>{inner}</div><div>Talk</div>") == whole
    assert page_text(f"<div><a href=x>Other pages</a></div><div class=post>{inner}</div>") == whole


def test_marked_wrapper_of_the_article_is_kept():
    long = ("text " * 99).strip()
    ad = "<div class=ad>Buy</div>"
    assert page_text(f"<div class='content with-sidebar'><p>{long}</p>{ad}</div><div>Talk</div>") == long
    assert page_text(f"<div class=widget-post><article>{long}</article></div><div class=comments>{'talk ' * 9}</div>{ad}") == long
    assert page_text(f"<article>Short</article><div class=comments>{long}</div>") == "Short"
    assert page_text(f"<p>{long}</p><div class=related>Others</div><ul class=menu><li>One</ul>") == long


def test_an_article_inside_a_form_keeps_its_own_header():
    long = ("text " * 99).strip()
    search = "<form><label>Search</label><input><button>Go</button></form>"
    assert page_text(f"<form id=page>{search}<div class=main><p>{long}</p></div></form>") == long
    article = f"<article><header><h1>Head</h1><nav>Up</nav></header><p>{long}</p>{search}</article>"
    assert page_text(f"<header>Site</header>{article}<form class=reply>Your reply</form>") == f"Head\n{long}"


def test_links_count_however_deep_their_text_is():
    menu = "<div><a href=x><b><i><u><em><span class=x><b>" + "Other pages " * 99 + "</b></span></em></u></i></b></a></div>"
    assert page_text(f"{menu}<div class=post><p>Short text</p></div>") == "Short text"


def test_deep_nesting_takes_memory_by_the_number_of_tags():
    tracemalloc.start()
    page = Page("<div>" * 100_000 + "deep" + "</div>" * 100_000)
    assert page.text(None) == "deep"
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()


PIECES = st.lists(st.sampled_from([*chat.CONTROLS, chat.ESCAPE, "<", "|", "[", "/", "s>", "a", "é"])).map("".join)


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_escaping_is_reversible_and_hides_controls(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(control in escaped for control in chat.CONTROLS)


def test_parts_become_placeholders_in_order():
    part = dict.fromkeys(["text", "ref", "width", "height", "seconds", "pages"])
    turn = chat.format_turn(
        "assistant",
        [
            part | {"kind": "text", "text": "See <|end|> "},
            part | {"kind": "image", "ref": "a.png", "width": 56, "height": 29},
            None,
            part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0},
            part | {"kind": "document", "ref": "c.pdf", "pages": 3},
        ],
    )
    assert [(a["place"], a["ref"], a["tokens"]) for a in turn["attachments"]] == [(0, "a.png", 4), (1, "b.wav", 50), (2, "c.pdf", 2400)]
    learned = turn["formatted"][turn["loss_start"] : turn["loss_end"]]
    assert learned == "See <\\|end|> <|image|><|audio|><|document|>"
    assert chat.format_turn(None, None)["attachments"] == []


# Chat parts made up to put control strings together from pieces.
PARTS = st.lists(st.one_of(PIECES, st.sampled_from(["<|e", "nd|>", "<|image|>", None]), st.just(("image",))))


@settings(max_examples=300, deadline=None)
@given(PARTS)
def test_parts_read_back_as_written(parts):
    blank = dict.fromkeys(["text", "ref", "width", "height", "seconds", "pages"])
    given_parts = [blank | ({"kind": "image"} if isinstance(p, tuple) else {"kind": "text", "text": p}) for p in parts]
    want: list = []
    for p in parts:
        if isinstance(p, tuple):
            want.append(("image", ""))
        elif p and want and want[-1][0] == "text":
            want[-1] = ("text", want[-1][1] + p)
        elif p:
            want.append(("text", p))
    formatted = chat.format_turn("user", given_parts)["formatted"]
    assert chat.read_parts(formatted) == want
    assert formatted.count(chat.TURN_END) == 1


def test_capture_times_are_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(1).select(*[utc_text(F.lit(x)) for x in (1_730_619_000, -1, 0)]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(times) == ["2024-11-03T07:30:00Z", "1969-12-31T23:59:59Z", "1970-01-01T00:00:00Z"]
