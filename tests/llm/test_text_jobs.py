"""Text jobs against brute-force versions, on small tables that the tests make up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from edrates.llm import (decontamination, language_id, line_dedup, main_text, mixing, quality, secrets, simhash,
                         url_rules, warc)
from edrates.llm.components import component_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ru te so na vi pe du".split()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: plain, empty, null, repeated, near copies, odd white space, one very long."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(0, 120)) for _ in range(60)]
    texts += [None, "", " \n\t ", "One", "É ß\x0bü", texts[3], texts[3], texts[4] + " end", sentence(rng, 60_000)]
    texts += ["\n".join([texts[5], "same line", texts[6], "same line", ""]), "a b c a b c " * 30]
    out = [(i, t, rng.choice(["x", "y", None]), rng.choice(["s1", "s2", "S", None])) for i, t in enumerate(texts)]
    return [*out, out[7], (None, texts[8], "x", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({"code": F.lit("own"), "size": F.lit(1), "_quality": F.lit(2)})


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_quality_statistics(docs, rows):
    def expected(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        n, covered, seen, again = Counter(windows), set(), set(), 0
        for i, w in enumerate(windows):
            if n[w] > 1:
                covered |= {i, i + 1, i + 2}
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)

    q = quality.judge(docs).select("doc_id", *[f"quality.{m}" for m in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]).collect()
    assert ordered(q) == ordered((r[0], *expected(r[1])) for r in rows)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert all(r.text and len(WORD.findall(r.text)) >= 50 for r in kept.collect())


def test_shuffled_words_are_no_text(spark):
    """Invented texts of fixed phrases; the last has the same words in random order."""
    rng = random.Random(8)
    phrases = [sentence(rng, 6) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(80)]
    words = " ".join(rng.sample(phrases, 20)).split()
    rng.shuffle(words)
    table = spark.createDataFrame([*enumerate(texts), (80, " ".join(words))], "doc_id long, text string")
    judged = quality.judge(table.withColumn("lang", F.lit("x"))).where("not quality.base_failed")
    kept = {r.doc_id: r.kept for r in judged.select("doc_id", "quality.kept").collect()}
    assert len(kept) > 40 and not kept.pop(80) and all(kept.values())


def kneser_ney(texts: list[list[str]], own: int) -> tuple[float, float] | None:
    """Mean surprise of a text's words after the word before and by themselves, from all other texts' pairs."""
    pairs = [list(zip(t, t[1:])) for t in texts]
    whole = Counter(p for other in pairs for p in other)
    rest = Counter(p for k, other in enumerate(pairs) if k != own for p in other)
    n = [len(whole), *[sum(c == k for c in whole.values()) for k in (1, 2, 3, 4)]]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    off = [0, *[min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.1), k) if n[k] and n[k + 1] else k / 2 for k in (1, 2, 3)]]
    into = Counter(right for _, right in whole)
    once, twice = (sum(c == k for c in into.values()) for k in (1, 2))
    off_word = once / (once + 2 * twice) if once else 0.5
    logs = []
    for left, right in pairs[own]:
        before = sum(r == right for _, r in rest)
        alone = (max(before - off_word, 0) + off_word * len(into) / (len(into) + 1)) / max(len(rest), 1)
        followers = {r: c for (l, r), c in rest.items() if l == left}
        seen = followers.get(right, 0)
        spare = sum(off[min(c, 3)] for c in followers.values())
        p = (max(seen - off[min(seen, 3)], 0) + spare * alone) / sum(followers.values()) if followers else alone
        logs.append((-math.log(p), -math.log(alone)))
    return tuple(np.mean(logs, axis=0)) if logs else None


def test_perplexity_is_that_of_a_model_of_the_other_texts(spark):
    rng = random.Random(4)
    texts = ["a b a b c", "A b d", "a b", None, "e", "", "a b", *[" ".join(rng.choices("abcdefgh", k=30)) for _ in range(12)]]
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "key long, lang string, text string")
    words = [(t or "").lower().split() for t in texts]
    for table in (docs.coalesce(1), docs.repartition(5)):  # one block, and several
        found = {r.key: (r.log_perplexity, r.word_choice) for r in quality.word_perplexity(table).collect()}
        assert len(found) == len(texts)
        for i in range(len(texts)):
            expected = kneser_ney(words, i)
            assert found[i] == (pytest.approx(expected) if expected else (None, None))


def test_simhash_groups(docs, rows):
    def code(text):
        words = WORD.findall(lower(text or ""))
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [code(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    found = simhash.near_copy_groups(docs).collect()
    assert ordered(found) == ordered((r[0], c - (c >> 63 << 64), least[g]) for r, c, g in zip(rows, codes, group))
    kept = Counter(r.doc_id for r in simhash.drop_near_copies(docs).collect())
    assert {k: 1 for k in set(least.values())} == {k: n for k, n in kept.items() if k is not None}


def test_index_loses_no_link(spark):
    """Dense and sparse fingerprints, with nodes so small that the index has several levels."""
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    codes = {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (1 << 64) - 1 for _ in range(300)}
    codes = [c - (c >> 63 << 64) for c in codes | {rng.getrandbits(64) for _ in range(300)}]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in codes], "code long"), 4, node_size=120)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    same = lambda a, b: roots.get(a, a) == roots.get(b, b)
    near = [(a, b) for i, a in enumerate(codes) for b in codes[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert near and all(same(a, b) for a, b in near)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {501: 500}


def test_benchmark_passages(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(WORD.findall(rows[10][1] or "a b")[2:30])), (2, "ONE"), (3, None), (4, "..."), (1, "ß ü"),
             (None, "same line"), (5, rows[3][1])]
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    expected = []
    for r in rows:
        words, hit, found = word.findall(lower(r[1] or "")), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        expected.append((r[0], len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_passages(docs, benchmark).drop("row_text").collect()
    assert ordered(got) == ordered(expected)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.count() == sum(not e[2] for e in expected) and clean.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_repeated_passages_stay_once(spark):
    rng = random.Random(9)
    long_line = sentence(rng, 70)
    passage = "\n".join(sentence(rng, 9) for _ in range(30))
    texts = [f"{sentence(rng, 8)}\n{p}\n{sentence(rng, 7)}\nshort stock line" for p in [long_line, passage] * 4]
    data = spark.createDataFrame([*enumerate(texts), (None, None), (90, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(data, count_name="gone").collect()}
    assert out[0].text == texts[0] and out[1].text == texts[1] and out[90].text == "" and out[None].text is None
    for i in range(2, 8):
        own = texts[i].split("\n")
        left = out[i].text.split("\n")
        assert left[0] == own[0] and left[-2:] == own[-2:] and len(own) - len(left) == out[i].gone
        assert out[i].gone >= (1 if i % 2 == 0 else 10)


def test_short_passages_go_whole(spark):
    """Passages of 2 to 10 lines of 10 words, each in three documents; the shortest has too few words."""
    rng = random.Random(12)
    passages = ["\n".join(sentence(rng, words) for _ in range(lines)) for lines, words in [(2, 9)] + [(n, 10) for n in range(2, 11)]]
    parts = [(sentence(rng, 8), p, sentence(rng, 7)) for _ in range(3) for p in passages]
    data = spark.createDataFrame([(i, "\n".join(p)) for i, p in enumerate(parts)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(data).collect()}
    for i, (head, passage, tail) in enumerate(parts):
        stays = i < len(passages) or i % len(passages) == 0
        assert out[i] == "\n".join([head, passage, tail] if stays else [head, tail])


def test_passage_whose_parts_stand_elsewhere(spark):
    """Four lines of six words in three documents, while each pair of them also stands in an earlier one."""
    rng = random.Random(13)
    lines = [sentence(rng, 6) for _ in range(4)]
    texts = ["\n".join([sentence(rng, 5), *lines[i:i + 2], sentence(rng, 5)]) for i in range(3)]
    ends = [(sentence(rng, 5), sentence(rng, 5)) for _ in range(3)]
    texts += ["\n".join([head, *lines, tail]) for head, tail in ends]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(data).collect()}
    assert [out[i] for i in range(4)] == texts[:4] and [out[4], out[5]] == ["\n".join(e) for e in ends[1:]]


def test_every_repeated_window_goes(spark):
    """Documents pieced together from few lines, against a search of all runs of lines in plain Python."""
    rng = random.Random(14)
    stock = ["", *(sentence(rng, rng.choice([2, 5, 9, 14, 55])) for _ in range(25))]
    texts = ["\n".join(rng.choice(stock) if rng.random() < 0.3 else line for line in (stock * 2)[at:at + rng.randint(1, 12)])
             for at in (rng.randrange(26) for _ in range(60))]
    seen, must = {}, set()
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                words = sum(len(WORD.findall(line)) for line in lines[a:b])
                if lines[a] and words >= (20 if b - a > 1 else 50):
                    if seen.setdefault(tuple(lines[a:b]), (doc, a)) != (doc, a):
                        must |= {(doc, i) for i in range(a, b) if lines[i]}
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = {(r.row_id, i - 1) for r in line_dedup.repeated_passages(data).collect() for i in range(r.first, r.last + 1)}
    assert must and {(doc, i) for doc, i in gone if texts[doc].split("\n")[i]} == must


def test_match_reaches_over_a_stock_pair():
    """The middle of the passage also stands elsewhere, so only its ends have anchors here."""
    lines = [f"line {k} of the passage" for k in range(8)]
    text, kept = "\n".join(["own", *lines, "end"]), "\n".join(["x", "y", *lines])
    assert line_dedup.common_passages(text, kept, -1, [2, 7]) == [(2, 9)]
    assert line_dedup.common_passages("a b\n" * 20 + "c", "a b\n" * 20 + "c", 1, [2]) == [(2, 20)]


def test_mix_meets_its_targets(docs, rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        free = [s for s in names if s not in full]
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    for r in mixing.mix_sources(docs).collect():
        taken[r.source] += len(WORD.findall(r.text))
    for s in names:
        target = 2 * sizes[s] if s in full else level * weight[s]
        assert abs(taken[s] - target) <= max(3, mixing.MAX_MISS * target)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_keeps_texts_whole(spark):
    """Invented sources of ten-word texts: all taken but for a rounding error, and cut between two texts."""
    rows = [(None if i % 3 else i, f"{i} " + "w " * 9, "a" if i < 100 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = mixing.mix_sources(docs.where("source = 'a'"), total_share=0.99986).collect()
    assert sorted(r.text for r in whole) == sorted(r[1] for r in rows[:100])
    some = mixing.mix_sources(docs, weights=(1.0,), total_share=0.403)
    assert {r.text for r in some.collect()} <= {r[1] for r in rows}
    sizes = {r.source: r["count"] for r in some.groupBy("source").count().collect()}
    assert all(abs(10 * n - 0.403 * 2000) <= mixing.MAX_MISS * 806 for n in sizes.values())


def test_texts_that_share_an_id_are_told_apart(spark):
    rng = random.Random(6)
    one, other, third = (sentence(rng, 80) for _ in range(3))
    rows = [(1, one), (1, other), (1, other), (2, other), (None, third), (None, third), (None, one)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert ordered(kept) == ordered([(1, one), (1, other), (None, third)])


def test_url_rules(spark):
    urls = ["http://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "example.org/es/", None, "x://org", "x://b.com/fr/",
            "x://notcom/fr/", "x://com/de/?q", "http://example.org/en/2", "x://..org/", "x://example.org/en/1"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = url_rules.apply_rules(pages, url_rules.rule_table(spark, url_rules.CRAWL_RULES)).orderBy("page_id").collect()
    assert [r.rule_1 for r in found] == ["example.org/es/", "example.org/en/1", None, None, None, "com/fr/", None, "com/de/",
                                         "org/", "org/", "example.org/en/1"]
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block",
                                          "allow", "allow", "block"]
    assert found[0].host == "a.example.org" and found[0].path == "/es/1" and found[0].rule == "own"


def test_main_text():
    """A made-up page with everything that is no article text."""
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><div class="ad">Buy</div><article><h1>Head&amp;line</h1><p>First
      <b>pa</b>ra.<div class="sidebar"><div>Side</div> bar</div><p>Ok.</p></article><section id="comments"><p>I think so
      too, and I have a lot more to say about it.</p></section><form>Mail</form><footer>(c)</footer></body></html>"""
    assert main_text.main_text(page) == "Head&line\nFirst para.\nOk."
    assert main_text.main_text(None) == main_text.main_text("<p></p>") == ""
    plain = "<div id='menu'>Home</div><p>" + "words of the text " * 9 + "</p><p>Short.</p>"
    assert main_text.main_text(plain).endswith("text\nShort.")
    unclosed = "<article><p>One.<p class=advert>Buy<p>Two.<p class=notice>Wait</article>"
    assert main_text.main_text(unclosed) == "One.\nTwo."


@pytest.mark.parametrize("page, text", [
    ("<div class='no-sidebar'><article><p>Text.</p></article></div>", "Text."),
    ("<div class='social-science share-price'><p>Text.</p></div>", "Text."),
    ("<div class='related-page'><main><p>Text.</p></main></div><div class='related'><article>More</article></div>", "Text."),
    ("<ul><li class=share><a>x</a> y<li>Item</ul><p>Text.</p>", "Item\nText."),
    ("<div><ul><li class=share>x</ul></div><p>Text.</p>", "Text."),
    ("<h1>Head</h1><div class=ad>Buy</div><p>" + "long " * 60 + "</p><div class=share-bar>s</div><p>End.</p>",
     "Head\n" + ("long " * 60).strip() + "\nEnd.")])
def test_names_of_elements_lose_no_text(page, text):
    """Made-up pages whose wrappers, unclosed items or adverts stand around article text."""
    assert main_text.main_text(page) == text


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    for page in ("<a " * 350_000, "<script " * 130_000, "<div class=ad>" * 70_000 + "<article>x"):
        main_text.main_text(page)
    assert time.perf_counter() - start < 30


def test_only_hidden_elements_are_skipped():
    page = "<article><div {}>Text of the page.</div></article>"
    for shown in ("style='overflow:hidden'", 'data-x="hidden"', "aria-hidden=false", 'title="display:none"'):
        assert main_text.main_text(page.format(shown)) == "Text of the page."
    for gone in ("hidden", 'hidden=""', "aria-hidden='true'", 'style="color:red; display: none"', "style=visibility:hidden"):
        assert main_text.main_text(page.format(gone)) == ""


def test_held_out_languages(spark):
    """Four invented languages, told apart by documents that did not train."""
    rng = random.Random(3)
    letters = {"aa": "aeklmn ", "bb": "iourst ", "cc": "äöüpqz ", "dd": "абвгде "}
    data = [(i, "".join(rng.choice(letters[l]) for _ in range(80)), l) for i in range(160) for l in [list(letters)[i % 4]]]
    table = spark.createDataFrame([*data, (900, None, "aa"), (901, "12 3!", "aa")], "key long, text string, lang string")
    models = language_id.train(table.where("key < 100 and text is not null"))
    found = table.select("key", "lang", language_id.predict(F.col("text"), spark, models).alias("p")).collect()
    assert all(r.p.lang == (r.lang if r.key < 900 else "und") and 0 <= r.p.score <= 1 for r in found)
    none = language_id.train(table.limit(0))
    assert {r[0] for r in table.select(language_id.predict(F.col("text"), spark, none)["lang"]).collect()} == {"und"}


def test_secrets_under_layers():
    """The credential is made up."""
    plain = 'password="abcdefghij1234567"'
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in plain)
    for text in (packed, escaped, plain.replace("=", "%3D").replace('"', "%22"), base64.b64encode(packed.encode()).decode()):
        base, found = secrets.find_secrets(f"see {text} end")
        assert not base and len(found) == 1 and found[0][:2] == (4, 0) and found[0][2] <= 4 + len(text)
    assert secrets.find_secrets("token: secret: abcdefghijklmnop") == ([], [])
    assert [s[1] for s in secrets.find_secrets("AKIA" + "A1" * 8 + " " + "0f" * 8)[0]] == [1, 2]
    assert secrets.find_secrets(None) == ([], [])


def test_encoded_secrets_in_paths():
    """Made-up credentials behind signs that base64 uses too."""
    plain = 'password="abcdefghij1234567"'
    for data in (plain.encode(), gzip.compress(plain.encode())):
        packed = base64.b64encode(data).decode().rstrip("=")
        for head in ("https://h.org/path/", "id_", "a-b-cd/", "x/y_z/"):
            found = secrets.find_secrets(f"{head}{packed} end")[1]
            assert [(start, kind) for start, kind, _ in found] == [(len(head), 0)] and found[0][2] <= len(head + packed)
    assert secrets.find_secrets("a/path/of_many-words/that/hold_nothing/" * 50_000) == ([], [])


def test_repeated_encoded_secret_is_found_at_each_place():
    """The credential is made up."""
    plain = 'password="abcdefghij1234567"'
    for text in (base64.b64encode(plain.encode()).decode(), plain.replace("=", "%3D")):
        found = secrets.find_secrets(f"{text}\n{text}\n{text}")[1]
        assert [start // (len(text) + 1) for start, _, _ in found] == [0, 1, 2]


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://b.a/x", "a\r\n"), (2, None, "b\r\n\r\n"), (3, "u\nv", "\r\n\r\nWARC/1.1\r\n\r\n"),
             (None, "http://b", "b\r\n\r\n"), (5, "q://é", None), (6, "q://é", ""), (7, "q://é", "ü" * 70_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured", F.lit("t"))
    warc.write_archives(table, str(tmp_path / "warc"))
    found = warc.capture_histories(warc.read_archives(spark, str(tmp_path / "warc"))).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    first = {None: 2, 6: 5}
    assert ordered((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == ordered(
        (p, len((t or "").encode()), digest(t), "revisit" if p in first else "response", first.get(p)) for p, _, t in pages)
    keys = [(r.url_key, r.captured) for r in found]
    assert keys == sorted(keys)


def test_loser_tree():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted(rng.randint(0, 20) for _ in range(rng.randint(0, 6))) for _ in range(n)]
        assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality.keep_good(none).count() == line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.drop_near_copies(none).count() == 0
