"""Each corpus operation against a plain in-memory version, on small texts made up for the test."""

from __future__ import annotations

import gc
import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import (components, decontamination, fingerprints, html_extraction, language_id, ngram_join, packing, quality,
                         secret_scan, substring_dedup, url_filter)

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [a + b for a in ["ra", "No", "té", "li", "ÉX", "qu"] for b in ["m", "st", "o", "ß", "x1", "-a", "K"]]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = say(20), say(120).split(" ")
    out = {i: say(rng.choice([1, 2, 12, 13, 40, 200])) for i in range(40)}
    out |= {40: None, 41: "", 42: " \t\n", 43: "one", 44: "one", 45: "two words", 46: say(6000)}
    for i in range(50, 80):  # near copies of one text, each with one word changed, and exact copies among them
        copy = list(base)
        copy[rng.randrange(0, 120, 20)] = "changed"
        out[i] = " ".join(copy)
    for i in range(80, 90):
        out[i] = f"{say(15)}\n{shared}  {say(9)}"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operations' own must not disturb them.
    rows = [(i, t, "x", 7, 0.5, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, n long, score double, doc string").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def test_near_duplicate_groups(docs, no_docs, texts):
    sets = {}
    for i, t in texts.items():
        w = SPACE.findall((t or "").translate(ASCII_LOWER))
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, words=3, similarity=(90, 100)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[44] == 43 and group[42] == 42
    assert ngram_join.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("in_one_task", [1_000_000, 0])
def test_connected_components(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(components, "ONE_TASK_LINKS", in_one_task)
    rng = random.Random(6)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(5, 7), (7, 5), (9, 9), (2000, 7)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    rng.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert len(found) == len(group) and {r.node: r.component for r in found} == group
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_passages(spark, docs, no_docs, texts):
    rule = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: rule.findall((t or "").translate(ASCII_LOWER))
    items = [(1, " ".join((texts[46] or "").split()[100:130])), (2, "ONE"), (2, "one"), (3, None), (4, ""), (None, "two"), (5, texts[80])]
    wanted = {}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for item, text in items:
            q = split(text)
            size = min(13, len(q))
            windows = {tuple(q[j:j + size]) for j in range(len(q) - size + 1)} if q else set()
            for j in range(len(w) - size + 1):
                if tuple(w[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found |= {str(item)} if item is not None else set()
        wanted[i] = (len(w), sorted(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert got == wanted
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert all(not r.hit_words for r in decontamination.find_passages(docs, benchmark.where("item_id = 99")).collect())


def test_repeated_passages(docs, no_docs, texts):
    first, wanted = {}, {}
    for i, t in sorted(texts.items()):
        w, gone = SPACE.findall(t or ""), set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j:j + 13]), i) < i:
                gone |= set(range(j, j + 13))
        wanted[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == wanted and sum(n for _, n, _ in wanted.values())
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_packing(docs, no_docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path)
    ids: dict[int, list[int]] = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids) // 4 <= 2048
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    placed = packing.pack(pieces.drop("ids"), ["doc_id", "piece"]).toPandas().sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 2048
    alone = packing.best_fit(np.bincount(placed["length"], minlength=2049))
    assert placed["sequence_id"].nunique() <= sum(alone.values())
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("changes", [{}, {"normalizer": {"type": "Lowercase"}}, {"prefix": True}])
def test_token_ids_are_the_tokenizers_own(tmp_path, changes):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        parts = json.load(f)
    parts["normalizer"] = changes.get("normalizer")
    parts["pre_tokenizer"]["add_prefix_space"] = changes.get("prefix", False)
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(parts), encoding="utf-8")
    encode, tokenizer = packing._encoder(str(path), 0), Tokenizer.from_file(str(path))
    for text in ("It's the End  of\r\n\tlines,they'LL say ", "na\u00efve \u00bd\u2167 \u6f22\u5b57\u00ad \U0001f600\x00\x1c\x85\xa0",
                 "".join(map(chr, range(1, 0x800))), "a<|endoftext|> b"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_known_words_go_with_their_task():
    encode = packing._encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)
    assert encode("two words")
    del encode
    assert not any(type(o) is packing._WordIds for o in gc.get_objects())


def test_fitted_patterns_use_every_piece_once():
    histogram = np.zeros(65, np.int64)
    histogram[1:] = np.random.default_rng(3).integers(0, 30, 64)
    used = np.zeros(65, np.int64)
    for lengths, times in packing.fit_patterns(histogram):
        assert sum(lengths) <= 64
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()


def test_fingerprints(docs, no_docs, texts):
    order = sorted(texts)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, edited = texts[i] or "", fingerprints.replace_second_half(texts[i] or "", texts[following] or "")
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].fingerprint == fingerprints.fingerprint(text) and 0 <= got[i].near_edited <= 1
    assert got[46].near_edited > got[46].near_next
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def test_signature_distance():
    def plain(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(1)
    pairs = [["".join(rng.choice("ABC") for _ in range(rng.choice([0, 1, 7, 63, 64]))) for _ in range(2)] for _ in range(60)]
    left, right = map(list, zip(*pairs))
    assert fingerprints.edit_distances(left, right).tolist() == [plain(a, b) for a, b in pairs]


def test_url_rules(spark):
    urls = ["http://a.Example.NET/en/1?x", "http://example.net", "https://net/", "x://example.net.evil/en/", None, "no scheme", "http://",
            "http://anet/", "http://a..net/en/", "http://b.example.net/fr/#t", "http://b.example.net/fr/#t"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/", "allow"), ("b.example.net", "/fr", "block")]
    wanted = {}
    for i, url in enumerate(urls):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].translate(ASCII_LOWER), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        wanted[i] = (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.apply_rules(pages, table).collect()}
    assert got == wanted
    assert {r.verdict for r in url_filter.apply_rules(pages, table.where("false")).collect()} == {"allow"}
    assert url_filter.apply_rules(pages.where("false"), table).count() == 0


def test_language(spark):
    rng = random.Random(2)
    parts = {"xa": ["the", "and", "of", "ing", "tion"], "xb": ["der", "und", "ß", "sch", "keit"]}
    say = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))
    known = spark.createDataFrame([(lang, say(lang)) for lang in parts for _ in range(30)] + [(None, "x"), ("xa", None)], "lang string, text string")
    models = language_id.fit(known)
    asked = [("xa", say("xa")), ("xb", say("xb").upper()), ("und", None), ("und", ""), ("und", "12 ... !")]
    table = spark.createDataFrame([(i, want, t, 1) for i, (want, t) in enumerate(asked)], "i int, want string, text string, lang_score int")
    for r in language_id.identify(table, models).collect():
        assert r.lang_pred == r.want and r.lang_accepted == (r.want != "und") and 0 <= r.lang_score <= 1
    foreign = spark.createDataFrame([("зима пришла рано " * 9,)], "text string")
    assert not language_id.identify(foreign, models).first().lang_accepted
    assert language_id.identify(table, language_id.fit(known.where("false"))).first().lang_pred == "und"


def test_language_costs_use_every_gram(spark, monkeypatch):
    """Costs and the bound of acceptance equal a plain model of all counts, also with texts in many blocks."""
    rng = random.Random(8)
    letters = [chr(0x4E00 + i) for i in range(3000)]  # made-up text in a script of many characters
    say = lambda: "".join(rng.choices(letters, k=400))
    texts = {"xa": [say() for _ in range(20)], "xb": ["some words of another kind"] * 3}
    grams = {lang: Counter(g for t in own for g in zip(*["\0" * (3 - i) + t.replace(" ", "\0") for i in range(4)])) for lang, own in texts.items()}

    def probability(level, gram):
        if not gram:
            return 1 / 65536
        counts = level[len(gram)]
        total, kinds = counts[1].get(gram[:-1], (0, 0))
        below = probability(level, gram[1:])
        return below if not total else (0.75 * kinds * below + max(counts[0][gram] - 0.75, 0)) / total

    expected = {}
    for lang, counts in grams.items():
        level, own = {}, counts
        for order in range(4, 0, -1):
            contexts = {}
            for g, n in own.items():
                total, kinds = contexts.get(g[:-1], (0, 0))
                contexts[g[:-1]] = total + n, kinds + 1
            level[order], own = (own, contexts), Counter(g[1:] for g in own)
        expected[lang] = sum(n * -np.log(probability(level, g)) for g, n in counts.items()) / counts.total()
    table = spark.createDataFrame([(lang, t) for lang, own in texts.items() for t in own], "lang string, text string").coalesce(1)
    models = language_id.fit(table)
    assert models.languages == ["xa", "xb"] and np.allclose(models.expected, [expected["xa"], expected["xb"]])
    assert models.levels[-1].count() == sum(map(len, grams.values()))
    whole = sorted(map(tuple, language_id.identify(table, models).collect()))
    assert len(whole) == 23 and all(r[0] == r[2] and r[4] for r in whole)
    # Models too large for arrays give the same, whatever the size of the blocks.
    monkeypatch.setattr(language_id, "ARRAY_GRAMS", 0)
    for size in (language_id.BLOCK_BYTES, 1):
        monkeypatch.setattr(language_id, "BLOCK_BYTES", size)
        joined = sorted(map(tuple, language_id.identify(table, models).collect()))
        assert [r[:3] + r[4:] for r in joined] == [r[:3] + r[4:] for r in whole]
        assert np.allclose([r[3] for r in joined], [r[3] for r in whole])


def test_quality(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["river", "walks", "under", "Stone", "bridge,", "slowly."]) + str(rng.randrange(9)) * (rng.random() < .1) for _ in range(60))
    rows = [(i, prose() if i % 2 else "buy buy buy ### " * rng.randrange(5, 40), float(i % 2)) for i in range(200)] + [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    statistics = quality.text_statistics(table).join(table.select("doc_id", "label"), "doc_id")
    scored = statistics.select("label", quality.fit(statistics.where("doc_id < 120")).score().alias("score")).where("label IS NOT NULL").collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.97
    assert statistics.select(quality.fit(statistics.where("false")).score().alias("s")).first().s == 0.5


def test_many_copies_of_one_text_do_not_fill_the_quality_sample(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 300)
    rng = random.Random(8)
    # Made-up texts: two thirds are copies of one.
    good = lambda: " ".join(rng.choice(["river", "walks", "under", "Stone", "bridge,", "slowly."]) for _ in range(60))
    rows = [(i, "one text that comes again, and again." if i % 3 else good() if i % 2 else "buy ### " * rng.randrange(9, 40),
             1.0 if i % 3 else float(i % 2)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    statistics = quality.text_statistics(table).join(table.select("doc_id", "label"), "doc_id")
    scored = statistics.select("label", quality.fit(statistics).score().alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.97


def test_secrets(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))  # made-up keys, valid nowhere
    made = [key() for _ in range(60)]
    rows = [(i, f'set token = "{k}" and go') for i, k in enumerate(made)] + [(100 + i, f"call {rng.randrange(10**15, 10**16)} now") for i in range(60)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    found = secret_scan.scan(docs)
    assert {r.secret for r in found.where("is_secret").collect()} == set(made)
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert len(clean) == 122 and clean[0] == 'set token = "[SECRET]" and go' and clean[100] == rows[60][1] and clean[500] is None
    assert secret_scan.scan(docs.where("false")).count() == 0


def test_short_and_wordlike_secrets(spark):
    """Values assigned to credential names are found whatever their length and characters."""
    rng = random.Random(9)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789&!$%"
    # All passwords and keys here are made up for the test and valid nowhere.
    made = ["Tr0ub4dor&3", "kqzvXWjpRtmB", "a" * 70 + "1b2", *("".join(rng.choices(signs, k=rng.randrange(8, 14))) for _ in range(60))]
    rows = [(i, f'set password = "{k}" and go') for i, k in enumerate(made)]
    rows += [(100 + i, f"call {rng.randrange(10**15, 10**16)} now, the password: required as the required form says") for i in range(60)]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.secret for r in found.where("is_secret").collect()} == set(made)
    assert [secret_scan.CANDIDATE.findall("x" * 80 + "7")] == [["x" * 80 + "7"]]


def test_secret_training_sample_has_every_kind(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 400)
    rows = [(i, 0, [float(i % 50 == 0)], 0.0) for i in range(10_000)] + [(i, 9, [2.0], 1.0) for i in range(100)]
    drawn = secret_scan.training_sample(spark.createDataFrame(rows, "doc_id long, start long, features array<double>, label double")).collect()
    assert {r.features[0] for r in drawn} == {0.0, 1.0, 2.0} and 300 < len(drawn) < 500
    assert sum(r.label for r in drawn) == 100 and abs(sum(r.weight for r in drawn) - 10_100) < 2_500


def test_page_text(spark):
    page = ("<html><body><nav><a href=1>Home page</a></nav><article><h1>T{0}</h1><p>A &eacute; b,\n c <b>bold</b> text.<p>More, and more; {0}."
            "</article><div class='ad'>Buy now</div><footer>&copy; us</footer></body>")
    pages = spark.createDataFrame([(i, page.format(i)) for i in range(40)] + [(50, None), (51, ""), (52, "<p>x<script>y")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_extraction.extract(pages, html_extraction.fit(pages)).collect()}
    assert got[3] == "T3\n\nA é b, c bold text.\n\nMore, and more; 3." and got[50] == got[51] == "" and len(got) == 43
    assert html_extraction.extract(pages.where("false"), html_extraction.fit(pages.where("false"))).count() == 0


def test_long_comments_are_not_main_text(spark):
    comments = "<{0} class='comments'>" + "<div class='text'><p>A reader says much more than the article does.</p></div>" * 9 + "</{0}>"
    pages = {
        1: "<article><p>Short news.</p>" + comments.format("section") + "</article>",
        2: "<main><p>Short news.</p><div id='comments'>" + "<p>A reader says much more than the article does.</p>" * 9 + "</div></main>",
        3: "<div class='sidebar-left'><article><p>Short news.</p></article></div>",
    }
    got = html_extraction.extract(spark.createDataFrame(list(pages.items()), "page_id long, html string"), []).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(pages, "Short news.")


def test_parts_inside_an_article(spark):
    """Comments and share links go whatever else their names say; a title stays under the name of a header."""
    pages = {
        1: "<article><h1 class='header'>News</h1><p>It rained.</p><div class='article-comments'><p>So it did.</p></div></article>",
        2: "<article><h1>News</h1><p>It rained.</p><div class='comment-body'><p>So it did.</p></div></article>",
        3: "<article><header class='article-header'><h1>News</h1></header><p>It rained.</p><div class='post-share'>Send on</div></article>",
        4: "<div class='has-comments'><article><h1>News</h1><p>It rained.</p></article><div class='article-comments'>So it did.</div></div>",
    }
    got = html_extraction.extract(spark.createDataFrame(list(pages.items()), "page_id long, html string"), []).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(pages, "News\n\nIt rained.")


def test_very_long_inputs():
    """Time stays linear on megabytes of one word and on very deep pages."""
    assert secret_scan._credential_values("token" * 200_000) == []
    text = "x" * 1_000_000 + " token: 'abc d'"
    assert [text[a:b] for a, b in secret_scan._credential_values(text)] == ["abc d"]
    page = html_extraction.PageTree("<div>" * 20_000 + "deep" + "</div>" * 20_000 + "</p>" * 20_000)
    assert page.blocks == ["deep"] and page.at is page.root


def test_redaction_keeps_all_other_columns(spark):
    docs = spark.createDataFrame([(1, "a KEY b", 5, "s", 0), (2, "c", 6, "t", 1), (3, None, 7, "u", 2)],
                                 "doc_id long, text string, _id long, spans string, id long")
    found = spark.createDataFrame([(1, 2, 3, True), (2, 0, 1, False)], "doc_id long, start long, length long, is_secret boolean")
    clean = secret_scan.redact(docs, found)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == [(1, "a [SECRET] b", 5, "s", 0), (2, "c", 6, "t", 1), (3, None, 7, "u", 2)]


def test_near_copies_meet_few_leaders(spark, monkeypatch):
    met = []
    within_reach = ngram_join._within_reach
    monkeypatch.setattr(ngram_join, "_within_reach", lambda texts, pairs, *rest: met.append(pairs.count()) or within_reach(texts, pairs, *rest))
    # Made-up texts of 200 words that differ in one word each.
    texts = [(i, " ".join(f"new{i}" if k == i else f"w{k}" for k in range(200))) for i in range(160)]
    groups = ngram_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in groups} == {0} and len(groups) == 160
    assert met[0] < 160 * 2 * ngram_join.LEADERS, "the pairs must not grow with the square of the group"
