"""Corpus operators against plain versions, on small rows made up here."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from mirrorlake.llm import byte_cnn, line_rules, near_duplicates as nd
from mirrorlake.llm.chat import fold_events, read_loss, read_turns, render
from mirrorlake.llm.decontamination import find_passages, hit_count, remove_passages
from mirrorlake.llm.packing import default_tokenizer, pack
from mirrorlake.llm.page_text import extract_text, read_blocks
from mirrorlake.llm.repeats import remove_repeats
from mirrorlake.llm.samples import labelled_texts
from mirrorlake.llm.sharding import assign_shards
from mirrorlake.llm.url_filter import judge_urls
from mirrorlake.sources.tables import load

R = random.Random(5)
VOCABULARY = [f"{a}{b}" for a in ("ka", "Mo", "té", "ri", "Zu", "x-") for b in ("lo", "na", "si", "", "pö")]


def prose(n):
    return " ".join(R.choice(VOCABULARY) for _ in range(n))


def changed(text, k):
    words = text.split()
    for _ in range(k):
        words[R.randrange(len(words))] = R.choice(VOCABULARY)
    return " ".join(words)


BASE, PASSAGE = prose(160), prose(45)
TEXTS = [None, "", " \n\t", "one", "one", "a b c d", "A b  c\nd", BASE, BASE, BASE.upper(), prose(4000), "x" * 70_000, "tab\tand  two   spaces \n x", "<|endoftext|> is text", "### $$ a | b & <c>\n\nsame line\nsame line\n"]
TEXTS += [changed(BASE, k) for k in range(1, 25)] + [f"{prose(30)} {PASSAGE} {prose(R.randrange(60))}" for _ in range(12)]
DOCS = list(enumerate(TEXTS))


@pytest.fixture(scope="module")
def docs(spark):
    clash = "doc_id long, text string, n_words string, shard string, score string, host string"
    return spark.createDataFrame([(i, t, "n", "s", "c", "h") for i, t in DOCS], clash).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_packing_places_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    ids = {i: [*Tokenizer.from_file(default_tokenizer()).encode(t or "", add_special_tokens=False).ids, 0] for i, t in DOCS[:15]}
    rows = pack(docs, default_tokenizer(), length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, want in ids.items():
        assert np.frombuffer(b"".join(r.tokens for r in sorted(by_doc[i], key=lambda r: r.start)), np.uint32).tolist() == want
    for s, pieces in by_sequence.items():
        assert sum(n for _, n in pieces) == 64 or s == max(by_sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))
    assert pack(nothing, default_tokenizer()).count() == 0


def test_shards_are_even_and_slots_without_gaps(spark, docs, nothing):
    for rows in (docs, spark.range(500).select(F.lit(None).cast("long").alias("doc_id"))):
        got = assign_shards(rows, "doc_id", shards=7, points=5).collect()
        slots = defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        assert len(got) == rows.count() and len(slots) == 7
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(nothing, "doc_id").count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_passages(spark, docs, nothing, block_bytes):
    items = [(1, PASSAGE), (2, " ".join(BASE.split()[5:20])), (3, "B c"), (4, None), (5, "?!"), (10, BASE.split()[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(docs, benchmark, block_bytes=block_bytes)
    got = sorted((r.doc_id, r.n_words, r.n, r["items"]) for r in found.select("doc_id", "n_words", hit_count().alias("n"), "items").collect())
    assert got == plain.benchmark_hits(DOCS, items)
    left = [(r.doc_id, r.text) for r in remove_passages(found).collect()]
    hits = {d: n - h for d, n, h, _ in got}
    assert all(len(plain.words(t, plain.ALNUM)) in (hits[d], hits[d] + 1) or hits[d] < 4 for d, t in left if "-" not in (t or ""))
    assert find_passages(nothing, benchmark).count() == 0 and find_passages(docs, benchmark.limit(0)).where(hit_count() > 0).count() == 0


def test_rule_counts_and_line_labels(docs, nothing):
    good, junk = [prose(80) for _ in range(30)], [" ".join(f"{w}$$$" for w in prose(80).split()) for _ in range(30)]
    chain = line_rules.train_chain(good + junk, [True] * 30 + [False] * 30)
    got = {r.doc_id: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in line_rules.judge(docs, chain).collect()}
    assert got == {i: plain.rule_counts(t) for i, t in DOCS}
    new = docs.sparkSession.createDataFrame([(0, prose(90)), (1, junk[0] + "\n" + junk[1])], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in line_rules.judge(new, chain).collect()} == {0: True, 1: False}
    assert line_rules.judge(nothing, chain).count() == 0


def test_repeats_go_but_for_the_first(docs, nothing):
    got = sorted((r.doc_id, r.n_words, r.n_removed, b" ".join(plain.words(r.text))) for r in remove_repeats(docs).collect())
    assert got == plain.without_repeats(DOCS)
    twice = {r.n_removed for r in remove_repeats(docs.where("doc_id = 10").unionByName(docs.where("doc_id = 10"))).collect()}
    assert twice == {plain.without_repeats([DOCS[10]])[0][2]} and remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("small, block", [(32, 256), (2, 6)])
def test_near_duplicate_groups(docs, nothing, monkeypatch, small, block):
    monkeypatch.setattr(nd, "SMALL", small)
    monkeypatch.setattr(nd, "BLOCK", block)
    assert sorted(tuple(r) for r in nd.near_duplicates(docs).collect()) == plain.near_duplicates(DOCS)
    if small > 2:
        assert nd.near_duplicates(nothing).count() == 0


def test_documents_with_one_chance_phrase_are_not_compared(spark, monkeypatch):
    rows = []
    for i in range(60):
        phrase = " ".join(f"p{i}x{k}" for k in range(5))
        rows += [(2 * i + side, " ".join(f"{side}w{i}x{k}" for k in range(3)) + " " + phrase + f" {side}e{i} {side}f{i}") for side in (0, 1)]
    looked_up, maybe_close = [], nd._maybe_close

    def counted(pairs, *args):
        looked_up.append(pairs.count())
        return maybe_close(pairs, *args)

    monkeypatch.setattr(nd, "_maybe_close", counted)
    assert all(r.component_id == r.doc_id for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert looked_up == [0, 0]


def test_classifier_learns_and_reads_whole_texts(docs):
    good, bad = [prose(60) for _ in range(60)], [" ".join(f"{w}%%%" for w in prose(60).split()) for _ in range(60)]
    net = byte_cnn.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    rows = list(enumerate(good[40:] + bad[40:] + [prose(3000) + " " + bad[0], None, ""]))
    got = [r.score for r in byte_cnn.score(docs.sparkSession.createDataFrame(rows, "doc_id long, text string").coalesce(1), net).orderBy("doc_id").collect()]
    assert np.mean(np.array(got[:40]) > 0.5) == 0.5 and min(got[:20]) > max(got[20:40])
    assert got[40] < min(got[:20]) and got[41] == got[42] and 0 <= got[41] <= 1
    held = {r.doc_id: r.h for r in docs.select("doc_id", byte_cnn.is_held_out("doc_id").alias("h")).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in DOCS}


def test_few_labels_are_enough_to_rank_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (load(spark, folder, name) for name in ("documents", "labels"))
    known = labels.where("quality in (0, 1)").where(byte_cnn.is_held_out("doc_id"))
    rows = byte_cnn.score(docs, byte_cnn.learn(docs, labels)).join(known, "doc_id").select("quality", "score").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.9 * len(good) * len(bad) > 0


def test_training_reads_documents_of_every_length(spark):
    long = "".join(f"{i:07d} " for i in range(40_000))
    docs = spark.createDataFrame([(1, "short"), (2, long), (3, long[:90_000]), (4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 5)], "doc_id long, quality int")
    texts, qualities = labelled_texts(docs.where("text is not null"), labels, 10, 1 << 20, 100_000)
    got = dict(zip(map(len, texts), zip(texts, qualities)))
    assert got.pop(5) == ("short", 1) and got.pop(90_000) == (long[:90_000], 1)
    [(text, quality)] = got.values()
    assert quality == 0 and 99_000 < len(text) <= 100_000 and text[:3999] == long[:3999] and text[-3999:] == long[-3999:]
    assert all(passage in long for passage in text.split("\n"))


def test_chat_events_fold_render_and_read_back(spark):
    # Made-up turns, some with texts that look like marks.
    marks = ["<|turn|>", r"<\|end|>", r"\### Assistant: </turn> ok", "a$1\\", "", "😀<|"]
    log = [(1, 0, 0, "message", "user", marks[0]), (1, 1, 0, "delta", "assistant", "draft"), (1, 1, 1, "regenerate", None, None), (1, 1, 3, "delta", None, marks[5]),
           (1, 1, 2, "delta", "assistant", marks[1]), (1, 2, 0, "message", "user", "x"), (1, 2, 1, "edit", None, marks[2]), (1, 3, 0, "message", "assistant", marks[3]), (2, 0, 0, "message", None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string").repartition(4)
    got = {r.conv_id: r for r in render(fold_events(events)).select("conv_id", "n_turns", read_turns("formatted").alias("turns"), read_loss("formatted", "loss").alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", marks[0]), ("assistant", marks[1] + marks[5]), ("user", marks[2]), ("assistant", marks[3])]
    assert got[1].learned == marks[1] + marks[5] + marks[3] and [tuple(t) for t in got[2].turns] == [("", "")]
    assert render(fold_events(events.limit(0))).count() == 0


def test_main_text_without_menus_and_template_texts(spark):
    page = '<html><head><title>t</title><script>"<p>no</p>"</script></head><body><nav><li>menu</nav><div class="side ad">buy</div><article><h1>Head {0}</h1><p>Read on</p><p>a&amp;b <b>bo</b>ld\n {0}<br>next<p>last<form>mail</form><div class="comments">me too</div></article><footer>end</footer>'
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(25)] + [(100, None, None), (101, "http://b.example/", "plain <i>te</i>xt"), (102, "http://b.example/", page.format("é"))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head 3 Read on a&b bold 3 next last"  # an article stays whole on hosts of any size
    assert got[102] == "Head é Read on a&b bold é next last"
    assert got[100] == "" and got[101] == "plain text"


def test_an_article_on_all_pages_of_a_host_stays(spark):
    rows = [(i, "http://a.example/", f"<body><div>{i}</div><article><p>One article</article>") for i in range(25)]
    rows += [(i, "http://b.example/", f"<body><p>On every page<p>Text {i}") for i in range(25)]
    got = Counter(r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got == Counter({"One article": 25} | {f"Text {i}": 1 for i in range(25)})


def test_templates_of_pages_without_an_article(spark):
    frame = "<body><ul><li>Start<li>Contact</ul><div><p>Text {0}<p>More {0}</div>{1}<table><td>Our shop</table>"
    rows = [(i, "http://a.example/", frame.format(i, "<section><h2>Reviews</h2><i>by {0}</i></section>".format(i) if i % 2 else "")) for i in range(12)]
    rows += [(20 + i, "http://b.example/", f"<body><nav>{i}</nav><p>The same notice") for i in range(12)] + [(40, "http://c.example/", frame.format(1, ""))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Text 2 More 2" and got[3] == "Text 3 More 3 by 3"  # a nested template's heading goes too
    assert got[20] == "The same notice" and got[40] == "Start Contact Text 1 More 1 Our shop"


def article_text(page):
    return " ".join(text for _, text, name in read_blocks(page)[0] if name == "article")


def test_what_holds_the_article_is_no_aside():
    story = "<article><p>Story {}</article>"
    for around in ('<body class="no-sidebar">{}', '<body><main class="with-comments">{}</main>', "<body><form>{}</form>", '<div id="menu-page"><body>{}</div>', '<div class="has-sidebar">{}</div><article>Tip</article>'):
        assert article_text(around.format(story)).startswith("Story {}")
    assert article_text('<article class="social">Story</article>') == "Story"
    assert article_text('<form><article>St<b id="x">or</b>y</article></form>') == "Story"
    assert article_text(f'<form>{story}<div class="related"><article>Tip</article></div></form>') == "Story {}"
    assert article_text('<div class="with-menu"><article>One</article></div><div class="with-menu"><article>Second</article></div>') == "One Second"


def test_no_text_is_lost_behind_an_element_without_an_end():
    for tag in ('<svg class="x" />', "<svg/>", "<button-group>", "<select-box/>", "<title-bar>", "<iframe src='a'/>", "<button>", "<object data=a>", "<script src='a'/>", "<!-->", '<div class="ad"/>'):
        assert article_text(f"<article><p>One</p>{tag}<p>Two</p></article><svg><path/>icon</svg><button>Buy</button><!-- end -->") == "One Two"
    page = "<article>One<button>Buy</button><svg><title>t</title><svg>a</svg>b</svg><STYLE>p</STYLE ><script>'<!--<p>'</script> two<script>never closed<p>"
    assert article_text(page) == "One two"


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("a.org", "/", "block")]
    urls = ["http://X.net/a", "https://www.example.net/en/1?q", "https://example.net/de", "http://net", "http://b.a.org/fr/x", "http://a.org/fr", "none", None, "://net/", "http://ne.t/x", "http://É.NET/#a"]
    got = Counter(tuple(r)[1:] for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect())
    assert got == Counter(plain.url_verdict(u, rules) for u in urls)
