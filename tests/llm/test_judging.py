"""Url rules, quality, language and page text: brute force, held-out accuracy and odd rows."""

import os
import time

import numpy as np
import pytest

from pasarlytics.llm import extraction, language, quality, url_filter

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, language int"


def plain_verdict(url, rules):
    head, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None, "allow"
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fitting = [(len((h + p).encode()), h + p, verdict) for verdict, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_urls_are_judged_by_the_longest_rule(spark, tables_odd):
    urls = [None, "", "no scheme", "://", "x://com", "x://COM/", "http://example.com/en/", "http://a.example.com/en/1?x#y",
            "http://www.example.com/en/a", "http://www.example.com/en", "https://net/es/", "http://xnet/es/", "a://b://c.net/fr/",
            "http://É.net/fr/é?", "http://a.net\n/es/", "http://com.com:80/", "http://com/#/en/", "http://a..com/"]
    pages = spark.read.parquet(os.path.join(tables_odd, "pages.parquet")).select("page_id", "url").collect()
    rows = [*map(tuple, pages), *enumerate(urls, 10_000)]
    more = [("block", "net", "/"), ("block", "é.net", "/fr"), ("allow", "com", "/"), ("block", "com", "/")]
    frame = spark.createDataFrame([(i, url, "r", "h") for i, url in rows], "page_id long, url string, rule string, host string")
    for rules in (url_filter.DOMAIN_RULES, more, []):
        first = {(host, path): verdict for verdict, host, path in reversed(rules)}
        unique = [(verdict, *place) for place, verdict in first.items()]
        for part_bytes in (url_filter.PART_BYTES, 60):
            found = url_filter.judge_urls(frame, rules, part_bytes).collect()
            assert sorted(map(str, found)) == sorted(
                str(type(found[0])(page_id=i, url=url, **dict(zip(("host", "path", "rule", "verdict"), plain_verdict(url, unique)))))
                for i, url in rows)


def test_colliding_digests_are_told_apart_by_their_strings(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "digests", lambda keys: np.array([len(key) % 2 for key in keys], np.uint64))
    path = tmp_path / "rules"
    path.write_bytes(url_filter.index_bytes(url_filter.DOMAIN_RULES))
    index = url_filter.RuleIndex(str(path))
    places = [("a.com", "/x"), ("example.com", "/en/x"), ("q.net", "/fr/"), ("q.org", "/fr/")]
    assert index.judge(places) == [("com/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block"), (None, "allow")]


def test_quality_on_held_out_documents(spark, tables_01):
    scores = quality.run_score_quality(spark, tables_01)
    labels = spark.read.parquet(os.path.join(tables_01, "labels.parquet")).select("doc_id", "quality")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert scores.count() == 1000 and all(0 <= row["score"] <= 1 for row in rows)
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) >= 0.9


def test_quality_of_odd_texts_and_tables(spark, tables_01):
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    texts = [None, "", " \n", "word", "word " * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, text, None, None, None, "x", 1) for i, text in enumerate(texts)], DOCUMENT)
    for marks in (labels, labels.limit(0)):
        found = quality.score_quality(docs, quality.fit_on_documents(docs, marks)).collect()
        scores = {row["doc_id"]: row["score"] for row in found}
        assert len(found) == 7 and scores[0] == scores[1] == scores[2] and scores[5] == scores[6]
        assert quality.keep_good_documents(docs, marks).columns == docs.columns[:5]
        assert quality.keep_good_documents(docs.limit(0), marks).count() == 0


def test_languages_of_all_documents(spark, tables_odd):
    found = language.run_document_languages(spark, tables_odd)
    docs = spark.read.parquet(os.path.join(tables_odd, "documents.parquet"))
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    told = [row for row in rows if row["text"] and row["lang"]]
    assert np.mean([row["language"] == row["lang"] for row in told]) >= 0.98
    assert all(row["language"] == "und" and not row["accepted"] for row in rows if not row["text"])


def test_host_and_declaration_decide_short_texts(spark):
    english, german = "the house and the garden of this town", "das Haus und der Garten dieser Stadt"
    rows = [(i, german, "de", "a.de") for i in range(40)] + [(i, english, "en", "b.uk") for i in range(100, 140)]
    rows += [(200, "ta", "de", "c.de"), (201, "ta", "en", "d.uk"), (202, "ta", None, None), (203, "12 !", "de", "a.de"),
             (204, None, None, None), (205, "", "xx-yy", "nowhere")]
    frame = spark.createDataFrame([(*row, "x") for row in rows],
                                  "id long, text string, declared string, host string, language string")
    model = language.fit_text_model(frame.selectExpr("declared as lang", "text"))
    found = {row["id"]: row for row in language.identify_languages(frame.drop("language"), model).collect()}
    assert (found[200]["language"], found[201]["language"]) == ("de", "en")
    assert found[200]["confidence"] > found[202]["confidence"]
    assert [found[i]["language"] for i in (203, 204, 205)] == ["und"] * 3
    assert language.identify_languages(frame.limit(0).drop("language"), model).count() == 0
    nothing = language.identify_languages(frame.drop("language"), language.fit_text_model(frame.selectExpr("declared as lang", "text").limit(0)))
    assert {row["language"] for row in nothing.collect()} == {"und"}


def test_spellings_of_a_tag_are_one_language(spark):
    english, german = "the house and the garden of this town ", "das Haus und der Garten dieser Stadt "
    rows = [(i, (german if i % 2 else english) * 3, tag, "a") for i, tag in
            enumerate(["en", "DE", "EN", "de-AT", "en-GB", "de", "En_us", "De"] * 20)]
    rows += [(500, english * 3, "", "a"), (501, german * 3, None, "a"), (502, "talo ja puutarha", "fi", "a"), (503, None, "en", "a")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows + rows[:1]],
                                 "doc_id long, text string, lang string, source string, n_chars long, language string")
    assert language.fit_text_model(docs)[0] == ["de", "en"]
    found = {row["doc_id"]: row["language"] for row in language.document_languages(docs).collect()}
    assert found == {i: "de" if i % 2 else "en" for i in [*range(160), 500, 501]} | {502: "und", 503: "und"}
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns[:5]
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted([0, *range(160), 500, 501])
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_rare_languages_and_those_of_long_texts_are_learned(spark):
    english, german = "the house and the garden of this town ", "das Haus und der Garten dieser Stadt "
    finnish = "talo ja puutarha ovat kaupungin laidalla "
    rows = [(i, english * 3, "en", "a") for i in range(2000)]
    rows += [(3000 + i, finnish * 10, "fi", "a") for i in range(5)] + [(4000 + i, german * 1000, "de", "a") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {row["doc_id"]: row for row in language.document_languages(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["language"] == lang and found[i]["confidence"] >= 0.5 for i, _, lang, _ in rows)


def test_languages_of_pages(spark, tables_01):
    found = language.run_page_languages(spark, tables_01)
    pages = spark.read.parquet(os.path.join(tables_01, "pages.parquet"))
    rows = found.join(pages, "page_id").collect()
    assert np.mean([f'lang="{row["language"]}"' in row["html"] for row in rows]) >= 0.98


LONG = "A sentence of some length that tells a part of the story. " * 5
PAGES = [
    (f"<body><nav><a>x</a></nav><article><h1>T</h1><p>{LONG}<p>Short.<ul><li>1<li>2</ul></article><footer>f</footer>",
     ["T", LONG.strip(), "Short.", "1", "2"]),
    (f"<div class='content'><h1>T</h1><div><p>{LONG}</p><p>a<br>b &lt;i&gt; <b>c</b>d</p></div></div>"
     f"<div class='sidebar'><p>{LONG}</p></div><div id='comments'><p>{LONG}</p></div><div><a>l</a> <a>m</a></div>",
     ["T", LONG.strip(), "a b <i> cd"]),
    (f"<main><section class='cookie-notice'>{LONG}</section><p>{LONG}</p><form>{LONG}</form><script>'<p>x</p>'</script></main>",
     [LONG.strip()]),
    (f"<article><div class='elementor-widget elementor-widget-theme-post-content'><h2>T</h2><p>{LONG}</p>"
     f"<div class='share'>s</div></div></article><div class='widget'>{LONG[:90]}</div>", ["T", LONG.strip()]),
    (f"<div class='layout-sidebar-right'><div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div class='sidebar'><p>{LONG}</p></div></div>",
     ["T", LONG.strip(), LONG.strip()]),
    (f"<body><form id='aspnetForm'><div class='menu'>m</div><div><h1>T</h1><p>{LONG}</p></div><select><option>o</select></form>",
     ["T", LONG.strip()]),
    (f"<div><p>{LONG}</p></div><ol class='comments'>" + f"<li class='comment'>{LONG}" * 9 + "</ol>", [LONG.strip()]),
    (f"<div class='ad'>{LONG}</div><article><h1>T</h1><p>Short.</p></article>", ["T", "Short."]),
    (f"<body><div class=content><h1>T</h1><div><p>{LONG * 3}</p></div><div><p>Short with <a>a link</a></p></div></div>"
     "<div><a>Home</a> <a>About</a></div>", ["T", (LONG * 3).strip(), "Short with a link"]),
    (f"<div><div><p>{LONG * 5}</p></div><div><p>{LONG} <a>l</a></p></div></div>", [(LONG * 5).strip(), f"{LONG}l"]),
    (f"<article><header><h1>T</h1><nav>n</nav></header><div class='entry-header'><h2>U</h2></div><h3 class='article-header'>V</h3>"
     f"<p class='market-share'>{LONG}</p><h2 id='related-work'>W</h2><p>Short.</p><ul class='share-buttons'><li>s</ul></article>",
     ["T", "U", "V", LONG.strip(), "W", "Short."]),
    (f"<div class='page-header'>p</div><div><div class='entry-header'><h1 class='header'>T</h1></div><p>{LONG}</p></div>", ["T", LONG.strip()]),
    ("plain &amp; simple", ["plain & simple"]), ("<nav>menu</nav>", []), ("", []), (None, []), ("<p", []),
    ("<div>" * 3000 + "deep", ["deep"]),
]


@pytest.mark.parametrize("html, blocks", PAGES)
def test_main_text_of_made_up_pages(html, blocks):
    assert extraction.main_text(html) == "\n\n".join(blocks)


def test_stray_end_tags_take_little_time():
    started = time.perf_counter()
    assert extraction.main_text("<div>" * 16_000 + "</p></li>" * 16_000 + "<li>deep") == "deep"
    assert time.perf_counter() - started < 5


def test_extraction_keeps_every_row(spark):
    rows = [(1, None, html, "x") for html, _ in PAGES] * 2
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extraction.extract_main_text(frame)
    assert sorted(row["text"] for row in found.collect()) == sorted(["\n\n".join(blocks) for _, blocks in PAGES] * 2)
    assert extraction.extract_main_text(frame.limit(0)).count() == 0


def test_contents_tell_good_texts_from_others_of_the_same_form(spark):
    names = ["ab", "cd", "ef", "gh", "ij", "kl", "mn", "op"]
    def text(i, ending):
        return " ".join(names[(i * step + step) % 8] + ending for step in range(1, 30))
    rows = [(i, text(i, "q" if i % 2 else "z")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, 1) for i in range(1, 200, 2)], "doc_id long, quality int")
    scores = {row["doc_id"]: row["score"] for row in quality.score_quality(docs, quality.fit_on_documents(docs, marks)).collect()}
    assert min(scores[i] for i in range(201, 400, 2)) > max(scores[i] for i in range(200, 400, 2))
