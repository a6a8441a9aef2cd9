"""Contamination, surrogates, packing, page text and URLs on small rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runnel.llm import decontaminate, html_text, packing, pii, url_filter
from runnel.llm.queries import URL_RULES, tokenizer_path

DOCS = "doc_id long, text string"


def test_benchmark_hits_match_brute_force(spark):
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choices(["a", "b", "C", "d1", "é"], k=n))
    items = [(1, text(6)), (2, text(5)), (3, "only three words"), (4, ""), (5, None), (None, "a b"), (6, "only three words")]
    texts = [*(text(draw.randint(0, 80)) for _ in range(60)), None, "", "...", "x ONLY, three; words y", "only three", "only three words"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS + ", hits int")
    for block_chars in (10**6, 10):  # in one block, and item by item
        for row in decontaminate.benchmark_hits(docs, benchmark, window=4, block_chars=block_chars).collect():
            words, hit, names = decontaminate.words_of(texts[row.doc_id]), set(), set()
            for item, passage in items:
                wanted = decontaminate.words_of(passage)
                size = min(4, len(wanted))
                for i in range(len(wanted) - size + 1 if wanted else 0):
                    for j in range(len(words) - size + 1):
                        if words[j : j + size] == wanted[i : i + size]:
                            hit.update(range(j, j + size))
                            names.update([] if item is None else [str(item)])
            assert {k for a, b in row.hits.spans for k in range(a, b)} == hit
            assert row.hits["items"] == sorted(names) and row.hits.n_words == len(words)
    clean = decontaminate.without_benchmark(docs, benchmark, window=4)
    assert decontaminate.benchmark_hits(clean, benchmark, window=4).where("size(hits.spans) > 0").count() == 0
    assert clean.where("doc_id = 64").first().text == "only three"


def test_passages_of_items_without_ids_are_found_and_cut(spark):
    docs = spark.createDataFrame([(1, "Before. one two three four. After")], DOCS)
    benchmark = spark.createDataFrame([(None, "one two three four")], "item_id long, text string")
    hits = decontaminate.benchmark_hits(docs, benchmark, window=4).first().hits
    assert (hits.spans, hits["items"]) == ([[1, 5]], [])
    assert "two" not in decontaminate.without_benchmark(docs, benchmark, window=4).first().text


def test_surrogates(spark):
    # all persons and numbers here are made up for the test
    rows = [
        (1, "Write to Anna.Berg@mail.example.com or ANNA.BERG@MAIL.EXAMPLE.COM, card 4111 1111 1111 1112"),
        (2, "card 4111111111111112, ip 10.1.2.3, Mr. John Smith met Mrs Smith; call +1 (414) 555-1791"),
        (3, "nothing to hide on 2024-01-01, 12.5 % of it"),
        (4, None),
        (5, ""),
        (6, 'token = "9742a250774262d69ad6a86100194ed53da5a0ef" and госпожа Иванова'),
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], DOCS + ", turns string")
    got = {r.doc_id: r.text for r in pii.with_surrogates(docs, "key").collect()}
    again = {r.doc_id: r.text for r in pii.with_surrogates(docs, "key").collect()}
    assert got == again and [got[i] for i in (3, 4, 5)] == [rows[2][1], None, ""]
    everything = " ".join(t for t in got.values() if t).lower()
    for secret in ("anna", "berg", "4111", "10.1.2.3", "smith", "555-1791", "9742a250", "иванова"):
        assert secret not in everything
    mail = got[1].split()[2], got[1].split()[4].rstrip(",")
    assert mail[0].upper() == mail[1]
    assert got[1].split("card ")[1].replace(" ", "") == got[2].split("card ")[1].split(",")[0]
    him, her = got[2].split("Mr. ")[1].split(" met Mrs "), got[6].split("госпожа ")[1]
    assert him[0].split()[1] == her_name(him[1]) and all("а" <= c.lower() <= "я" for c in her)


# all persons and numbers here are made up for the test
@pytest.mark.parametrize(
    "text, hidden, kept",
    [
        ("Mr. John Smith called. John Smith said that Smith was late, SMITH!", ["john", "smith"], "Mr. {0} {1} called. {0} {1} said that {1} was late, {1}!"),
        ("Dr. Anna Berg and Prof. Berg met Herr Dr. Müller-Lund's son", ["anna", "berg", "müller", "lund"], "Dr. {0} {1} and Prof. {1} met Herr Dr. {2}'s son"),
        ("Mr Νίκος Παππάς και Παππάς", ["νίκος", "παππάς"], "Mr {0} {1} και {1}"),
        ("call 555.123.4567, 555 123 4567 or 030 1234567 at 12:30:45", ["4567"], None),
        ("from 2001:db8::1 to fe80:0:0:0:1:2:3:4 by std::vector", ["2001:db8", "1:2:3:4"], None),
    ],
)
def test_surrogates_of_titles_later_mentions_and_numbers(spark, text, hidden, kept):
    rows = [(1, text), (2, text), (3, "smith, Berg and Smithville have no title here: 12.5")]
    got = [r.text for r in pii.with_surrogates(spark.createDataFrame(rows, DOCS), "key").orderBy("doc_id").collect()]
    assert got[0] == got[1] and got[2] == rows[2][1]
    assert not [h for h in hidden if h in got[0].lower()]
    if kept is None:
        assert text.split()[-1] == got[0].split()[-1] and len(got[0]) == len(text)
        return
    pattern, seen = re.escape(kept), set()
    for name in re.findall(r"\\{(\d)\\}", pattern):
        pattern = pattern.replace(rf"\{{{name}\}}", rf"(?P<n{name}>[^\W\d_]+)" if name not in seen else rf"(?i:(?P=n{name}))", 1)
        seen.add(name)
    found = re.fullmatch(pattern, got[0])
    assert found, got[0]
    if "Παππάς" in text:
        assert all("Ͱ" <= c <= "Ͽ" for c in found["n0"] + found["n1"])


def her_name(text: str) -> str:
    return text.split(";")[0]


def test_clashing_surrogates_move_on(spark):
    values = spark.createDataFrame([("code", str(n)) for n in range(8)], "kind string, normal string")
    later = {r.normal: r.turn for r in pii._later_turns(values.where("normal < '4'"), "key").collect()}
    kinds, made = F.col("kind"), {}
    for normal in "0123":
        one = values.where(F.col("normal") == normal)
        made[normal] = one.select(pii._surrogate(kinds, F.col("normal"), F.lit(later.get(normal, 0)), "key")).first()[0]
    assert len(set(made.values())) == 4 and not set(made.values()) & set("0123")


def test_packing_round_trip(spark):
    texts = [None, "", "short", "word " * 3_000, "é ß 漢字 <|endoftext|> x", "a" * 5_000, *[f"text number {i} " * i for i in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = packing.pack(docs, tokenizer_path(), capacity=128).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert r.piece == 0 or r.length == 128
            at += r.length
        assert at == ids.size
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        ends = [0, *np.cumsum([r.length for r in held])]
        assert [r.offset for r in held] == ends[:-1] and ends[-1] <= 128
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 128 + 1


def test_plan_holds_every_piece():
    draw = random.Random(4)
    for _ in range(50):
        counts = {draw.randint(1, 100): draw.randint(1, 40) for _ in range(draw.randint(1, 30))}
        held: dict[int, int] = {}
        for fill in packing.plan(counts, 100, groups=draw.choice([2, 7, 100])):
            assert 0 < fill.used <= 100 and fill.count > 0
            for length, times in fill.holds:
                held[length] = held.get(length, 0) + times * fill.count
        assert held == counts


def test_long_pieces_share_few_rounded_lengths():
    counts = {length: 5 for length in range(129, 1_025)}
    least = -(-sum(length * n for length, n in counts.items()) // 1_024)
    sequences = {groups: sum(f.count for f in packing.plan(counts, 1_024, groups)) for groups in (64, 512)}
    assert least <= sequences[512] <= sequences[64] <= 1.1 * least


def _fewest(pieces: tuple[int, ...], rooms: tuple[int, ...], capacity: int) -> int:
    """The fewest sequences that hold ``pieces``, by trying all places."""
    if not pieces:
        return len(rooms)
    ways = [_fewest(pieces[1:], (*rooms, capacity - pieces[0]), capacity)]
    for i in {room: i for i, room in enumerate(rooms) if room >= pieces[0]}.values():
        ways.append(_fewest(pieces[1:], (*rooms[:i], rooms[i] - pieces[0], *rooms[i + 1 :]), capacity))
    return min(ways)


def test_packing_is_close_to_the_best():
    draw, ours, best = random.Random(6), 0, 0
    for _ in range(60):
        pieces = sorted((draw.randint(1, 20) for _ in range(draw.randint(1, 8))), reverse=True)
        ours += sum(f.count for f in packing.plan({n: pieces.count(n) for n in pieces}, 20))
        best += _fewest(tuple(pieces), (), 20)
    assert best <= ours <= 1.03 * best


def test_main_text():
    page = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><header>Site</header><div id=nav><a href=/>Home</a></div>
    <div class="content"><h1>A  title</h1><p>The cat sat on the mat &amp; it was happy with that for a long time, as we all know.<p>Yes.
    <p>It is one of the things that he had to do before he was able to go to the sea with her.</div>
    <div class="comments"><p>The user said that it was not the case and that he was right about the thing all along.</div>
    <form><label>The name of the one who is to be told about the news from all of us</label></form><footer>&copy; Site</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == [
        "A title",
        "The cat sat on the mat & it was happy with that for a long time, as we all know.",
        "Yes.",
        "It is one of the things that he had to do before he was able to go to the sea with her.",
    ]
    assert html_text.main_text("<article><p>### $$$</p><p>a<b>b</b><br>c</p></article><aside>x</aside>") == "### $$$\nab c"
    assert [html_text.main_text(x) for x in (None, "", "<!-- x -->", "<script>x</script>")] == [""] * 4


def test_main_text_keeps_links_and_formulas_of_an_article():
    page = """<nav><a href="/">Home</a></nav><article><h2><a href="/t">Title</a></h2><p>Let <math><semantics><mi>x</mi><annotation encoding="t">\\x</annotation>
    </semantics></math> be.</p><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></article>"""
    assert html_text.main_text(page) == "Title\nLet x be.\nOne\nTwo"


def test_main_text_in_languages_without_stop_words():
    russian = "Вчера вечером жители города собрались на площади, чтобы послушать музыку и посмотреть на огни."
    chinese = "昨天晚上,城里的居民聚集在广场上听音乐,看灯光,一直待到深夜才回家。"
    for text in (russian, chinese):
        page = f"<body><div><a href='/a'>{text}</a></div><div><p>{text}</p><p>{text}</p></div><footer>{text}</footer></body>"
        assert html_text.main_text(page) == f"{text}\n{text}"


def test_url_verdicts(spark):
    urls = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.org/x?y": ("a.org", "/x", "org/"), "http://b.example.org/en/12#t": ("b.example.org", "/en/12", "example.org/en/1"),
        "https://example.org/es/": ("example.org", "/es/", "example.org/es/"), "http://notexample.org/es/": ("notexample.org", "/es/", "org/"), "x://y.com": ("y.com", "", None),
        "http://a.com/de/1/2/3/4/5": ("a.com", "/de/1/2/3/4/5", "com/de/"),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rejected int")
    got = url_filter.judged_urls(pages, URL_RULES).collect()
    assert {r.url: (r.judged.host, r.judged.path, r.judged.rule) for r in got} == urls
    assert {r.judged.verdict for r in got if r.judged.rule in ("com/de/", "example.org/es/", "example.org/en/1")} == {"block"}


def test_templates_learn_from_the_rules(spark):
    # one section of a host is blocked by rule under one name, and found again on another host
    urls = [f"http://a.com/{s}/{i}" for s in ("de", "fr") for i in range(60)] + [f"http://b.net/{s}/{i}" for s in ("de", "fr") for i in range(60)]
    rules = [("block", "a.com/de/"), ("allow", "a.com/fr/"), ("block", "b.net/de/1"), ("allow", "b.net/fr/1")]
    judged = url_filter.judged_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    free = {(r.judged.path.split("/")[1], r.judged.verdict) for r in judged if r.judged.rule is None}
    assert free == {("de", "block"), ("fr", "allow")}


@pytest.mark.parametrize("above", ["", "a/", "a/b/", "a/b/c/", "a/b/c/d/e/"])
def test_blocked_sections_are_found_at_any_depth(spark, above):
    urls = [f"http://x.com/{above}{section}/{i}" for section in ("bad", "good") for i in range(100, 200)]
    rules = [("block", f"x.com/{above}bad/1{i}") for i in range(5)] + [("allow", f"x.com/{above}good/1{i}") for i in range(5)]
    judged = url_filter.judged_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    free = {("/bad/" in r.url, r.judged.verdict) for r in judged if r.judged.rule is None}
    assert free == {(True, "block"), (False, "allow")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_hits(docs, benchmark).count() == 0
    assert pii.with_surrogates(docs, "key").count() == 0
    assert packing.pack(docs, os.path.join(tokenizer_path())).count() == 0
    assert url_filter.judged_urls(spark.createDataFrame([], "url string"), URL_RULES).count() == 0
    assert html_text.with_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_words_are_counted_without_a_benchmark(spark):
    docs = spark.createDataFrame([(1, "One two-three"), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    hits = {r.doc_id: r.hits for r in decontaminate.benchmark_hits(docs, nothing).collect()}
    assert (hits[1].n_words, hits[1].spans, hits[1]["items"], hits[2].n_words) == (3, [], [], 0)
    assert [r.text for r in decontaminate.without_benchmark(docs, nothing).orderBy("doc_id").collect()] == ["One two-three", None]


def test_long_runs_of_white_space_are_packed(spark):
    text = "a" + " " * 1_500_000 + "b"
    ids = packing.token_ids(text, tokenizer_path())
    assert packing.byte_bpe(tokenizer_path()).decode(ids) == text
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_path(), 1024, 2).agg({"length": "sum"}).first()[0] == len(ids) + 1


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "right-sidebar", "no-sidebar", "nav-open"])
def test_article_in_a_wrapper_named_after_its_layout(wrapper):
    article = "<h1>Title</h1><p>" + "The sea is not as calm as it was when we came to the coast in the north. " * 3 + "</p>"
    comments = '<div class="comments"><article><p>' + "I do not think that it is as the author has said to us here. " * 3 + "</p></article></div>"
    page = f'<body><div class="{wrapper}"><div class="menu">Home</div><article>{article}</article>{comments}<div class="sidebar"><p>More of this</p></div></div></body>'
    text = html_text.main_text(page)
    assert text.startswith("Title\nThe sea") and text.count("\n") == 1
