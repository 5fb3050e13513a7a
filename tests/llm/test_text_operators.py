"""Text operators against brute force, exact round trips and held-out labels.
All texts, labels and pages here are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentframe.llm import bpe, html_text, near_duplicates, quality, repeated_bytes, repeated_words
from talentframe.llm.common import Steps
from talentframe.llm.words import hashed_words

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple]:
    """Copies, near copies, shared passages, repeats within a text, null, empty,
    blank, short and long texts, in several scripts."""
    r = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    say = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, base = say(30), say(120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), f"{say(20)} {passage} {say(9)}", f"{passage}\n{say(40)}", f"{say(5)}\t{passage}", None, "", " \n", "one", "one", "ONE two",
             say(5000), say(13), " ".join(["la"] * 60), " ".join(["la"] * 50), "漢字 " * 40, "漢字 " * 39, *[f"{say(r.randint(0, 8))} {passage} {say(6)}" for _ in range(30)]]
    return [(i * 3, t, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    # Columns whose names the operators use themselves must do no harm.
    return spark.createDataFrame(odd_texts, "doc_id long, text string, seed string").withColumn("spans", F.lit(1)).repartition(3)


def covered(units, length: int, ids: list[int]) -> list[bytearray]:
    """Brute force: the units of each text in a window that a smaller id has too."""
    first, out = {}, []
    for i, text in zip(ids, units):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first.setdefault(tuple(text[at:at + length]), i) < i:
                gone[at:at + length] = b"\1" * length
        out.append(gone)
    return out


@pytest.mark.parametrize("group", [20_000, 2])
def test_repeated_words_match_brute_force(spark, docs, odd_texts, group, monkeypatch):
    # With tiny groups, common seeds take the path of those that no task could hold.
    plain = repeated_words.repeated_spans
    monkeypatch.setattr(repeated_words, "repeated_spans", lambda *a: plain(*a, group=group))
    units = [WORD.findall((t or "").encode()) for _, t, _ in odd_texts]
    want = {i: (len(u), sum(g), b" ".join(w for w, x in zip(u, g) if not x)) for (i, _, _), u, g in zip(odd_texts, units, covered(units, 13, [d[0] for d in odd_texts]))}
    got = repeated_words.remove_repeats(docs, Steps(spark)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, b" ".join(WORD.findall((r.text or "").encode()))) for r in got} == want
    assert sum(r.n_removed for r in got) > 900 and got[0].seed == "x"


@pytest.mark.parametrize("group", [20_000, 2])
def test_repeated_bytes_match_brute_force(spark, docs, odd_texts, group, monkeypatch):
    plain = repeated_bytes.repeated_spans
    monkeypatch.setattr(repeated_bytes, "repeated_spans", lambda *a: plain(*a, group=group))
    units = [(t or "").encode() for _, t, _ in odd_texts]
    want = {i: (bytes(b for b, x in zip(u, g) if not x), len(re.findall(b"\1+", g))) for (i, _, _), u, g in zip(odd_texts, units, covered(units, 50, [d[0] for d in odd_texts]))}
    got = repeated_bytes.remove_repeated_bytes(docs, Steps(spark)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in got} == want


def test_rows_that_share_an_id_keep_their_own_words(spark):
    r = random.Random(8)
    say = lambda n: " ".join(r.choice("abcdefghij") + str(r.randint(0, 99)) for _ in range(n))
    passage = say(30)
    # The second row of id 2 has the passage elsewhere, the third not at all; the last two are equal.
    texts = [(1, passage), (2, f"{say(3)} {passage}"), (2, f"{say(40)} {passage} {say(2)}"), (2, say(20)), (3, f"{passage} z"), (3, f"{passage} z")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, _id int")
    left = lambda text: text.replace(passage, "").split()
    got = repeated_words.remove_repeats(docs, Steps(spark)).collect()
    assert sorted((x.doc_id, x.n_removed, x.text.split()) for x in got) == sorted((i, 30 * (i > 1 and passage in t), left(t) if i > 1 else t.split()) for i, t in texts)
    got = repeated_bytes.remove_repeated_bytes(docs, Steps(spark)).collect()
    assert [bytes(x.kept).decode().split() for x in got if x.doc_id == 3] == [["z"], ["z"]]
    assert all(0 <= sum(s.end - s.start for s in x.removed) == x.n_bytes - len(x.kept) for x in got)


def test_intervals_list_all_occurrences():
    # Suffixes 0 to 2 share 5 bytes and 1 and 2 share 8; 3 and 4 share 6.
    assert sorted(repeated_bytes.intervals([0, 5, 8, 2, 6], 4)) == [(5, 0, 2), (6, 3, 4), (8, 1, 2)]


def test_maximal_repeats_of_words():
    # "a b c" comes after different words and goes on differently; "b c" only ever within it.
    hashes, bounds = hashed_words([b"x a b c d", b"y a b c e", b"a b c"])
    starts, ends = np.array([0, 1, 2, 3, 5, 6, 7, 8, 10, 11]), np.repeat(bounds[1:], [4, 4, 2])
    found = repeated_words.maximal_repeats(hashes, starts, ends, np.isin(starts, bounds), 2)
    assert [(size, starts[suffix].tolist(), len(set(repeat))) for size, suffix, repeat in found] == [(3, [1, 6, 10], 1)]


@pytest.mark.parametrize("block", [2048, 3])
def test_near_duplicates_match_brute_force(spark, docs, odd_texts, block):
    sets = {}
    for i, t, _ in odd_texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode())
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, Steps(spark), words=4, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_rows_that_share_an_id_are_compared_once(spark):
    base = [f"w{i}" for i in range(200)]
    near = " ".join([*base[:100], "changed", *base[101:]])
    # Two near copies, each many times, and an id with two different texts.
    rows = [(1, " ".join(base))] * 2000 + [(2, near)] * 2000 + [(3, near), (3, "something else altogether here"), (4, "something else altogether here"), (None, near)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), Steps(spark), words=4)
    counts = {(r.doc_id, r.component_id): r["count"] for r in got.groupBy("doc_id", "component_id").count().collect()}
    assert sum(counts.values()) == len(rows)
    assert counts == {(1, 1): 2000, (2, 1): 2000, (3, 1): 1, (3, 3): 1, (4, 3): 1, (None, 1): 1}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert repeated_words.remove_repeats(none, Steps(spark)).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none, Steps(spark)).count() == 0
    assert near_duplicates.near_duplicate_groups(none, Steps(spark)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, docs, odd_texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_ENDS)
    library, r = Tokenizer.from_file(path), random.Random(1)
    texts = [t for _, t, _ in odd_texts] + ["<|endoftext|> it's <|", "".join(r.choice("aAsStT' \x1c\x85\nΣςİßéÑ漢か１2!?<|>🎉ǅﬁ") for _ in range(3000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_texts(rows, path, decoded="back").collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want and row.back == library.decode(want, skip_special_tokens=False)


def test_main_text_of_odd_pages(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/x>Menu</a></nav>
      <div class="sidebar">Buy, buy, buy, buy now</div><div id=post><h1>Head &amp; line</h1><p>First  para, with\n<b>bo</b>ld, and more.
      <p>Second one,<br>unclosed.</div><div class="comments"><p>Great, great, great post!</p></div><form>Name</form><footer>&copy; Me</footer></body>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just text"), (5, "<div>" * 5000 + "deep"), (6, "<nav>only menu</nav>")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    assert got == {1: "Head & line First para, with bold, and more. Second one, unclosed.", 2: "", 3: "", 4: "just text", 5: "deep", 6: ""}


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>{}</article></div>',
    '<div class="row sidebar-right">{}</div>',
    '<div class="row sidebar"><article>{}</article></div><div class="related"><article><p>Another one</p></article></div>',
    '<form><nav>Menu</nav><div class="widget">{}</div></form>',
    '<article>{}</article><div id="comments"><article><p>Great, great, great, great, great, great, great, great post!</p></article></div>',
    '<article>{}</article><footer>' + "All rights reserved, " * 50 + "</footer>",
])
def test_names_around_an_article_dont_hide_it(page):
    text = '<h1 class="header">Pills</h1><p>What they do, and why.</p><section id="side-effects"><h2 id="notice">Effects</h2><p>None, so far.</p></section>'
    assert html_text.main_text(page.format(text)) == "Pills What they do, and why. Effects None, so far."


@pytest.mark.parametrize("page", [
    "<body><article>{}</article><div>Small print</div></body>",
    "<main>{}</main><div>Small print</div>",
    "<article><header>{}</header></article>",
    '<div><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul>{}<p><a href="/y">Next page</a></p></div>',
])
def test_short_blocks_beside_the_text_stay(page):
    text = ('<h1><a href="/pills">Pills</a></h1><p>In short.</p><div class="body"><p>What they do, and why, and when, and how.</p><p>Then, at last, more.</p></div>'
            "<ul><li>One</li></ul><blockquote>Said <b>so</b>mebody</blockquote><table><tr><td>1<td>2</table>Loose <i>end</i>s")
    assert html_text.main_text(page.format(text)) == (
        "Pills In short. What they do, and why, and when, and how. Then, at last, more. One Said somebody 1 2 Loose ends")


@pytest.mark.parametrize("name", ["social-share", "cookie-notice", "site-footer", "ad-banner", "newsletter-signup", "top-nav", "comment-list", "siteFooter", "footer_links"])
def test_parts_of_names_mark_what_is_no_article(name):
    page = f'<div class="post comments-open has-sidebar"><div class="entry-header"><h1>Pills</h1></div><p>What they do, and why.</p><p>And how.</p></div><div class="{name}"><p>Buy now</p></div>'
    assert html_text.main_text(f"<body>{page}</body>") == "Pills What they do, and why. And how."


@pytest.mark.parametrize("page,text", [
    ("a <b " * 20_000, "a <b " * 19_999 + "a <b"),
    ("<a title=\"x' " * 8_000 + ">end", "end"),
    ("<div>" * 30_000 + "<nav>menu</nav>text", "text"),
    ("<b>x" * 30_000, "x" * 30_000),
    ("<p><header>" * 10_000 + "</div>" * 10_000 + "<!-- <p>" * 10_000, ""),
    ("<li><table>" * 10_000 + "text", "text"),
])
def test_broken_and_deep_pages_take_little_time(page, text):
    start = time.process_time()
    assert html_text.main_text(page) == text
    assert time.process_time() - start < 3


def test_articles_side_by_side_stay():
    assert html_text.main_text("<h1>News</h1><article><p>One, two, three, four, five, six.</p></article><article><p>Seven.</p></article>") == "News One, two, three, four, five, six. Seven."


def test_few_labels_give_every_document_a_score(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    scores = [r.score for r in quality.score_quality(docs, labels).collect()]
    assert len(scores) == 30 and len(set(scores)) == 1 and 0.2 < scores[0] < 0.8


def test_quality_rules_on_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    scored = quality.score_quality(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    held = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.9
    none = quality.score_quality(docs.limit(5), labels.limit(0)).collect()
    assert [r.score for r in none] == [0.5] * 5
