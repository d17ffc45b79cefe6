"""Training-data operators on small made-up tables, against brute force, round trips and held-out texts.

All texts, keys and passwords here are made up for the tests.
"""

import hashlib
import itertools
import random
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import contamination, html_text, language_id, linking, mixing, quality_ratio, queries, resharding, secret_scan, shingle_join, warc
from eventlens.llm.components import connected_components
from eventlens.llm.shingles import shingle_set
from eventlens.llm.token_rollup import TokenRollup, count_changes
from eventlens.session import run_folder
from eventlens.sources.tables import read_table

# Columns beyond those that operators read, named like ones that they make themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, shard string, slot string, size string, "
          "copies string, path string, words string")
VOCABULARY = {
    "en": "the of and to in is that for with this from was are by not have river bridge stone".split(),
    "de": "der die das und ist nicht mit von zu ein eine auf für über straße grün schön haus".split(),
}


def prose(seed, words=120, lang="en"):
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY[lang]) + pick.choice(["", "", "s", "er", "ung"]) for _ in range(words))


def edited(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def documents(spark, rows):
    """A documents table of (doc_id, text, lang, source) with extra columns."""
    return spark.createDataFrame([(*r, len(r[1] or ""), *["x"] * 6) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    long_text = prose(99, 30000)
    rows = [(i, prose(i, 80, lang), lang, f"s{i % 3}") for i, lang in zip(range(60), itertools.cycle(["en", "de"]))]
    rows += [(100, None, "en", "s0"), (101, "", None, None), (102, " \n\t ", "en", ""), (103, long_text, "en", "s1"), (104, "12 34!", "en", "s1")]
    rows += [(105, prose(0, 80), None, "s1"), (106, edited(prose(1, 80, "de"), 70), "de", "s2"), (107, "one two", "en", "s2")]
    return documents(spark, [*rows, rows[5]])


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("doc_id < 0")


def pairs_by_brute_force(texts):
    sets = {i: set(shingle_set(t, 5).tolist()) for i, t in texts.items()}
    return [(a, b) for a, b in itertools.combinations(sets, 2)
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]


def groups_by_brute_force(texts, pairs):
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_similarity_join_equals_brute_force(spark, odd, empty, monkeypatch):
    # Small limits, so that buckets are split and groups dealt into blocks.
    monkeypatch.setattr(shingle_join, "BUCKET", 8)
    monkeypatch.setattr(linking, "BLOCK_ROWS", 10)
    texts = {i: prose(i) for i in range(40)}
    texts |= {100 + i: edited(prose(0), 110 - i) for i in range(30)} | {200 + i: prose(1) for i in range(12)}
    texts |= {300 + i: prose(777, 60) + " " + prose(300 + i, 60) for i in range(25)} | {400: None, 401: "", 402: "a b", 403: "A  b"}
    docs = documents(spark, [(i, t, "en", "s") for i, t in texts.items()])
    pairs = pairs_by_brute_force(texts)
    links = Counter(itertools.chain(*pairs))
    found = {r.doc_id: r for r in shingle_join.join_similar(docs).collect()}
    assert {i: r.class_id for i, r in found.items()} == groups_by_brute_force(texts, pairs)
    for i, row in found.items():
        assert (row.n_links > 0) == (links[i] > 0) == (row.linked_to is not None) and row.n_links == links[i]
        assert row.linked_to is None or tuple(sorted((i, row.linked_to))) in pairs and row.similarity >= 0.8
    assert shingle_join.join_similar(empty).count() == 0


def test_one_text_of_each_class_stays(spark, odd, empty):
    kept = shingle_join.one_of_each(odd)
    assert kept.columns == odd.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert len(ids) == len(set(ids)) and {0, 1, 100, 101, 102, 103} <= set(ids) and not {105, 106} & set(ids)
    rows = [(1, prose(1), "en", "s"), (1, prose(2), "en", "s"), (None, prose(3), "en", "s"), (None, prose(3), "en", "s"), (None, edited(prose(1), 90), "en", "s"),
            (7, prose(3), "en", "s"), (8, None, "en", "s"), (9, None, "en", "s")]
    left = [(r.doc_id, r.text) for r in shingle_join.one_of_each(documents(spark, rows)).collect()]
    assert sorted(left, key=str) == sorted([(1, prose(1)), (1, prose(2)), (7, prose(3)), (8, None), (9, None)], key=str)
    assert shingle_join.one_of_each(empty).count() == 0


def test_links_of_a_large_group_grow_with_its_rows(spark):
    counts = []
    for n in (200, 400):
        rows = [(1, i, 8 * 40, np.unique(np.append(np.arange(39), 1000 + i)).astype(np.uint64).tobytes()) for i in range(n)]
        table = spark.createDataFrame(rows, "group_id long, id long, bytes long, item binary")
        links = linking.link_groups(table.drop("item"), table.select("id", "item"), linking.set_similarity(0.8), block_rows=50).collect()
        parts = {r.component for r in connected_components(spark.createDataFrame([(r.a, r.b) for r in links], "a long, b long")).collect()}
        assert parts == {0}
        counts.append(len(links))
    assert counts[1] <= 2.2 * counts[0]


def test_similarity_join_keeps_its_recall_when_all_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BUCKET", 1)
    pick, texts = random.Random(11), {}
    for i in range(0, 3000, 2):
        words = [str(pick.randrange(10**9)) for _ in range(94)]
        # Two changed words leave 80 of 100 shingles in common.
        texts |= {i: " ".join(words), i + 1: " ".join([*words[:30], "x", *words[31:60], "y", *words[61:]])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert shingle_join.join_similar(docs).where("linked_to IS NOT NULL").count() >= 0.99 * len(texts)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_archives_read_back_every_page(spark):
    page = "<p>ä</p>" * 300
    rows = [(1, "http://a", page), (2, "http://b", page), (3, None, "short"), (4, "http://c\nX: y", "short"), (5, "u", None), (6, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = run_folder(spark, "test_archives")
    warc.write_archives(warc.as_records(pages, "urn:page:"), path)
    found = {int(r.record_id[9:]): r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.record_type for i, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response", 6: "response"}
    assert found[1].refers_to == "urn:page:2" and found[1].payload is None
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id].payload_bytes == len(data) and found[page_id].payload_digest == hashlib.sha1(data).hexdigest()
        assert page_id == 1 or bytes(found[page_id].payload) == data
    only = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit' AND target_uri LIKE 'http://a%'")
    assert [(r.record_id, r.payload) for r in only.collect()] == [("urn:page:1", None)]
    nothing = run_folder(spark, "test_archives")
    warc.write_archives(warc.as_records(pages.where("false"), "urn:page:"), nothing)
    assert warc.read_archives(spark, nothing).count() == 0


def test_secret_patterns_and_network(spark, odd, empty):
    key = "AKIA" + "Q7" * 8
    text = f"ü password = 'hunter2hunter2' token=short {key} deadbeefdeadbeef00 secret: secret=abcdefghijklmn"
    spans = [(secret_scan.KINDS[k], text[s:e]) for s, k, e in secret_scan.pattern_spans(text)]
    assert spans == [("assign", "password = 'hunter2hunter2"), ("access", key), ("hex", "deadbeefdeadbeef00"), ("assign", "secret: secret=abcdefghijklmn")]
    model = secret_scan.train_secret_model(secret_scan.labelled_findings(empty))
    assert secret_scan.scan_secrets(odd, model).count() == odd.count()
    assert secret_scan.scan_secrets(empty, model).count() == 0
    # Kinds of keys and harmless tokens that the network has not learned from.
    pick = random.Random(3)
    signs = string.ascii_letters + string.digits
    keys = {i: "".join(pick.choices(signs, k=30)) for i in range(200)}
    leads = ["Bearer ", "npm_", "postgres://admin:", "x" * 40 + "/" + "path/" * 20, "shpat_", "https://hooks.example.org/services/T/B/"]
    rows = [(i, f"{prose(i, 8)} {leads[i % 6]}{key} {prose(i, 5)}", "en", "s") for i, key in keys.items()]
    harmless = ["https://en.example.org/wiki/Stone_bridge_(river)", "donaudampfschifffahrtsgesellschaft", "first.last+list@mail.example.org", "978-3-16-148410-0",
                "org.example.bridge.StoneBuilder", "2024-03-04T12:00:00+01:00", "INTERNATIONALISATION", "~/documents/report_final_2.pdf", "a=b&page=2&sort=name"]
    rows += [(1000 + i, f"{prose(i, 8)} {token} {prose(i, 5)}", "en", "s") for i, token in enumerate(harmless)]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(documents(spark, rows), model).collect()}
    text_of = {i: t for i, t, *_ in rows}
    hits = [i for i, key in keys.items() if any(key in text_of[i][s.start : s.end] for s in found[i].spans)]
    assert len(hits) >= 0.9 * len(keys) and not any(found[1000 + i].spans for i in range(len(harmless)))


def secrets_by_brute_force(text):
    """Pattern spans found without regular expressions, one start at a time."""
    value, upper, lower = (set(c) for c in (string.ascii_letters + string.digits + "+/_.=-", string.ascii_uppercase + string.digits, "0123456789abcdef"))

    def run(at, signs):
        return next((i for i in range(at, len(text)) if text[i] not in signs), len(text))

    spans = []
    for kind, (lead, signs, least) in enumerate([(None, value, 12), ("AKIA", upper, 18), ("", lower, 16)]):
        at = 0
        while at < len(text):
            end = None
            if lead is not None:
                end = run(at + len(lead), signs) if text.startswith(lead, at) else None
                end = None if end == at + len(lead) else end
                size = (end or at) - at
            else:
                for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
                    if text[at : at + len(name)].lower() == name and text[at : at + len(name)].isascii():
                        i = at + len(name)
                        i += text[i : i + 1] in ("'", '"')
                        i = run(i, " ")
                        if text[i : i + 1] in (":", "="):
                            i = run(i + 1, " ")
                            i += text[i : i + 1] in ("'", '"')
                            end = run(i, value)
                            size, end = end - i, end if end > i else None
                            break
            if end and size >= least:
                spans.append((at, kind, end))
            at = end or at + 1
    return ",".join(f"{secret_scan.KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def test_secret_columns_equal_brute_force(spark):
    pick, texts = random.Random(8), {0: None, 1: ""}
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "AKIA", "'", '"', " ", ":", "=", "\n", "ü", "ſecret", "deadbeef", "0123456789", "ABCDEFGH12", "x.y/z+", "token="]
    texts |= {i: "".join(pick.choices(parts, k=30)) for i in range(2, 400)}
    folder = run_folder(spark, "test_secrets")
    documents(spark, [(i, t, "en", "s") for i, t in texts.items()]).write.parquet(f"{folder}/documents.parquet")
    for row in queries.document_secrets(spark, folder).collect():
        listed = secrets_by_brute_force(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [listed.count(kind + ":") for kind in ("assign", "access", "hex")]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_main_text_of_unseen_layouts(spark):
    tree = html_text.train_block_tree()
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p><b>First\n  line.<br><p>Second <i>li</i>ne</p><!-- no --><div class='comments'><p>I disagree with all of this.</p></div>"
            "<form>Your mail <input></form></article><footer>&copy; X</footer>")
    assert html_text.main_text(page, tree) == "A & B\nFirst line.\nSecond line"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p unclosed"), (5, "u", "<article>" + "<div>word " * 3000)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), tree)
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[2] == texts[3] == "" and texts[5].count("word") == 3000


def test_main_text_without_marked_article():
    tree = html_text.train_block_tree()
    long = "The river rose again last night and several streets near the old mill had to be closed to all traffic until morning."
    for name in ("layout no-sidebar", "content search-result", "has-share"):
        page = f"<nav><a href=/>Home</a></nav><div class='{name}'><h2>Short title</h2><p>{long}</p><p>He said yes.</p><p>{long}</p></div><footer>X</footer>"
        assert html_text.main_text(page, tree) == f"Short title\n{long}\nHe said yes.\n{long}"
    # The same line of links stays between paragraphs and goes between links.
    line, link = "<p><a href=/r>Read the report</a></p>", "<p><a href=/h>Home</a></p>"
    assert html_text.main_text(f"<p>{long}</p>{line}<p>{long}</p>", tree).count("report") == 1
    assert html_text.main_text(f"{link}{line}{link}", tree) == ""
    inside = f"<article><p>A</p><div class='share'><a href=/s>Share</a></div><div>B</div><p><a href=/c>C</a></p><div class='main-menu'>{long}</div></article>"
    assert html_text.main_text(inside, tree) == "A\nB\nC"


def test_broken_markup_takes_no_longer():
    tree = html_text.train_block_tree()
    start = time.process_time()
    for part in ("<a ", '<a ">" ', "<div></p>", "<a '", "</script ", "<title>", "<!--", "<", "<p class="):
        html_text.main_text(part * (1_000_000 // len(part)), tree)
    assert time.process_time() - start < 9


def test_contamination_finds_edited_copies_only(spark, odd, empty):
    items = spark.createDataFrame([(i, prose(5000 + i, 40)) for i in range(20)] + [(50, None), (51, "too short"), (None, "a b c d e")], "item_id long, text string")
    item = prose(5003, 40).split(" ")
    cases = {1: " ".join(item), 2: edited(" ".join(item), 9), 3: " ".join(item[:18] + ["new", "words"] + item[18:]), 4: " ".join(item[:6])}
    rows = [(i, f"{prose(i, 200)} {t} {prose(i + 50, 200)}", "en", "s") for i, t in cases.items()] + [(9, prose(9, 5000), "en", "s")]
    docs = documents(spark, rows).union(odd)
    found = contamination.find_contamination(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 3), (2, 3), (3, 3)}
    # A row of its own text stays, though another with its doc_id goes; a copy without doc_id goes too.
    more = docs.union(documents(spark, [(1, prose(77), "en", "s"), (None, rows[0][1], "en", "s"), (None, prose(78), "en", "s")]))
    copies = {text for i, text, *_ in rows if i in (1, 2, 3)}
    left = contamination.without_contamination(more, items)
    assert left.columns == docs.columns and sorted(map(str, left.collect())) == sorted(str(r) for r in more.collect() if r.text not in copies)
    assert contamination.find_contamination(empty, items).count() == contamination.find_contamination(docs, items.where("false")).count() == 0


def test_contamination_finds_edited_copies_beside_whole_ones(spark):
    item = prose(5100, 37)
    rows = [(i, f"{prose(i, 100)} {item} {prose(i + 50, 100)}", "en", "s") for i in range(5)]
    rows += [(10 + n, f"{prose(10 + n, 100)} {edited(item, n)} {prose(60 + n, 100)}", "en", "s") for n in (5, 6, 7)]
    found = contamination.find_contamination(documents(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {0, 1, 2, 3, 4, 15, 16, 17}


def test_common_phrases_pair_no_texts_but_copies_are_found(spark):
    phrase = prose(5200, 8)

    def around(seed, words):
        # Words that no other text holds, so that only the phrase is shared.
        return f"{' '.join(f'a{seed}b{k}' for k in range(words))} {phrase} {' '.join(f'c{seed}d{k}' for k in range(words))}"

    def tables(n):
        items = [(i, around(i, 12)) for i in range(n)]
        rows = [(i, around(5000 + i, 40), "en", "s") for i in range(n)]
        rows += [(10_000 + i, f"{prose(i, 50)} {edited(items[i][1], 7)}", "en", "s") for i in range(0, n, 20)]
        return documents(spark, rows), spark.createDataFrame(items, "item long, text string")

    for n in (100, 200):
        docs, items = tables(n)
        assert contamination.pairs_to_align(docs, items, 0.5).count() == n // 20
        found = contamination.find_contamination(docs, items.withColumnRenamed("item", "item_id"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10_000 + i, i) for i in range(0, n, 20)}


def test_items_made_of_common_phrases_are_found(spark):
    # All items hold the same long stretch, so each text that copies it copies half of every item.
    stretch = prose(5300, 20)
    items = spark.createDataFrame([(i, f"{stretch} {prose(6000 + i, 8)}") for i in range(60)], "item_id long, text string")
    found = contamination.find_contamination(documents(spark, [(1, f"{prose(1, 30)} {stretch} {prose(2, 30)}", "en", "s")]), items)
    assert found.count() == 60


def test_contamination_equals_alignment_of_all_pairs(spark):
    pick = random.Random(8)
    items = [(i, prose(6000 + i, pick.randrange(12, 60))) for i in range(30)]
    rows = []
    for i in range(60):
        words = items[i % 30][1].split(" ")
        for _ in range(pick.randrange(len(words) // 4)):
            words[pick.randrange(len(words))] = "other"
        rows.append((i, f"{prose(i, 60)} {' '.join(words)} {prose(i + 70, 60)}", "en", "s"))
    found = contamination.find_contamination(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    hashes = lambda text: contamination.word_hashes(contamination.words_of(text))
    wanted = {(d, i) for d, text, *_ in rows for i, item in items if contamination.align(hashes(item), hashes(text)) >= 0.5}
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= wanted and len(got) >= 0.98 * len(wanted)


def test_alignment_equals_full_table():
    pick = random.Random(5)
    for _ in range(30):
        a, b = ([pick.randrange(6) for _ in range(pick.randrange(1, 15))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert contamination.align(np.array(a), np.array(b)) == table.max() / (2 * len(a))


def test_quality_counts_equal_brute_force(spark, odd, empty):
    repeated = "a b c d e f\na b c d e f\nx\n x\nx a b c d e #$%"
    docs = odd.union(documents(spark, [(200, repeated, "en", "s"), (201, "y " * 500, "en", "s"), (202, "w x\x0by\x1fz", "en", "s")]))
    weights = quality_ratio.ratio_weights(docs, docs.where("doc_id < 30"), slots=256)
    for row in quality_ratio.score_quality(docs, weights).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        words = text.translate({i: 32 for i in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words)) and not (row.kept and row.base_failed)
    assert quality_ratio.score_quality(empty, quality_ratio.ratio_weights(empty, empty)).count() == 0


def test_languages_of_held_out_texts(spark, odd, empty):
    train = documents(spark, [(i, prose(i, 60, lang), lang, "s") for i in range(120) for lang in ("en", "de")])
    model = language_id.train_language_model(train)
    found = language_id.identify_languages(odd, model, ["doc_id", "lang"]).collect()
    judged = [r for r in found if r.doc_id < 60 or r.doc_id == 103]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {100, 101, 102, 104} and all(0 <= r.score <= 1 for r in found)
    kept = language_id.keep_identified(odd, model)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 4
    assert language_id.identify_languages(empty, language_id.train_language_model(empty)).count() == 0


def test_texts_in_no_learned_language_go(spark):
    model = language_id.train_language_model(documents(spark, [(i, prose(i, 60, lang), lang, "s") for i in range(200) for lang in ("en", "de")]), foreign=True)
    clean = [(i, prose(5000 + i, words, lang), lang, "s") for i, (words, lang) in enumerate(itertools.product((1, 2, 5, 20, 300), ("en", "de") * 10))]
    # Made up for the test: text in other languages, encoded data and random letters.
    pick = random.Random(4)
    strange = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw, są obdarzeni rozumem i sumieniem.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.", "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心。",
               pick.randbytes(400).hex(), " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(50))]
    docs = documents(spark, clean + [(1000 + i, t, "en", "s") for i, t in enumerate(strange)])
    kept = {r.doc_id for r in language_id.keep_identified(docs, model).collect()}
    assert not {i for i in kept if i >= 1000} and len(kept) >= 0.99 * len(clean)


def test_languages_are_learned_from_every_text(spark):
    # Made up for the test: two languages in twenty subjects, each with words of its own, so that one text tells little of the others.
    pick = random.Random(8)
    words = {(lang, k): ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(3)] for lang in ("xx", "yy") for k in range(20)}
    texts = [(i, " ".join(pick.choices(words[lang, i % 20], k=400)), lang, "s") for i in range(200) for lang in ("xx", "yy")]
    docs = documents(spark, texts).coalesce(2)
    for foreign in (False, True):
        model = language_id.train_language_model(docs, per_language=2, windows_per_text=1, foreign=foreign)
        found = language_id.identify_languages(docs, model, ["lang"]).collect()
        assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_least_scores_come_from_all_held_texts(spark):
    texts = [prose(i, 1 + i % 70, "en") for i in range(300)]
    net = language_id.ByteConvNet(3, seed=3)
    found = language_id.find_least_scores(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]), net)
    windows = [t.encode()[i : i + 128] for t in texts for i in range(0, len(t.encode()), 128)]
    for size, least in zip(language_id.SIZES, found):
        scores = language_id.softmax(net.logits(language_id.as_windows([w[:size] for w in windows if len(w) >= size])))[:, :-1].sum(axis=1)
        assert abs(least - language_id.MARGIN * np.quantile(scores, 0.001, method="lower")) <= 1e-4


def test_resharding_balances_bytes_and_numbers_rows(spark, odd, empty):
    hot = [(1000 + i, "same text" * 30, "en", "s") for i in range(300)]
    docs = documents(spark, [(i, prose(i, 1 + i % 90), "en", "s") for i in range(900)] + hot).union(odd.where("doc_id <> 103"))
    rows = resharding.reshard(docs, resharding.plan_resharding(spark, docs)).collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and sorted(size) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.25 * min(size.values())
    assert resharding.reshard(empty, resharding.plan_resharding(spark, empty)).count() == 0


def test_flow_moves_the_fewest_bytes():
    flow = resharding.min_cost_flow([10, 2, 0], [4, 4, 4], [[0, 1, 5], [1, 0, 1], [1, 1, 0]])
    # Sending two units on through the second shard costs less than sending four straight to the third.
    assert flow == [[4, 4, 2], [0, 0, 2], [0, 0, 0]]


def test_mix_meets_targets(spark, odd, empty):
    docs = odd.select("doc_id", "source", mixing.text_words(F.col("text")).alias("size"))
    large = spark.range(4000).select("id", F.when(F.col("id") < 2500, "a").when(F.col("id") < 3900, "b").otherwise("c"), F.col("id") % 50)
    rows = mixing.mix_sources(large.toDF("doc_id", "source", "size")).collect()
    total = sum(r.size for r in rows)
    target, source_size = ({r.source: r[c] for r in rows} for c in ("target", "source_size"))
    assert target["c"] == 3 * source_size["c"]
    assert target["a"] == pytest.approx((total - target["c"]) / 3) and target["b"] == pytest.approx(2 * target["a"])
    for source, wanted in target.items():
        assert sum(r.copies * r.size for r in rows if r.source == source) == pytest.approx(wanted, rel=0.02)
    assert max(r.copies for r in rows) == 3
    assert sorted(rows) == sorted(mixing.mix_sources(large.toDF("doc_id", "source", "size")).collect())
    assert mixing.mix_sources(docs).count() == odd.count() and mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mixed_documents(empty).count() == 0
    # Half the rows have no doc_id; each is taken for itself.
    nameless = documents(spark, [(i if i % 2 else None, prose(i, 20 + i % 60), "en", "ab"[i % 2]) for i in range(800)] + [(1, None, "en", "a")])
    total = sum(len(r.text.split()) for r in nameless.where("text IS NOT NULL").collect())
    mixed = Counter()
    for r in mixing.mixed_documents(nameless).collect():
        mixed[r.source] += len((r.text or "").split())
    assert mixed["a"] == pytest.approx(total / 3, rel=0.02) and mixed["b"] == pytest.approx(2 * total / 3, rel=0.02)


def test_token_totals_follow_changes_once(spark):
    ranks = {bytes([i]): i for i in range(256)}  # one token per byte
    rollup = TokenRollup(spark, run_folder(spark, "test_rollup"))
    schema = "change_type string, source string, lang string, text string"
    batches = [
        [("insert", "a", "en", "four"), ("insert", "a", "en", "four"), ("insert", None, "de", None), ("insert", "b", None, "ü")],
        [("update_preimage", "a", "en", "four"), ("update_postimage", "a", "en", "sixsix"), ("delete", "b", None, "ü")],
    ]
    assert rollup.totals().count() == 0
    for i in (0, 1, 1):
        added = rollup.commit(i, count_changes(spark.createDataFrame(batches[i], schema), ranks, "bytes"))
    assert not added
    assert rollup.commit(2, count_changes(spark.createDataFrame([], schema), ranks, "bytes"))
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}
    assert found == {("a", "en"): (2, 10), (None, "de"): (1, 0), ("b", None): (0, 0)}
    with pytest.raises(Exception, match="unknown change type"):
        count_changes(spark.createDataFrame([("moved", "a", "en", "x")], schema), ranks, "bytes").collect()


def crc(value):
    return zlib.crc32(str(value).encode())


def test_jobs_on_rows_without_id_and_odd_texts(spark):
    """Each job's own columns on a small folder of tables, against what Python makes of the same rows."""
    texts = [None, "", "½ ² ① 12", "ß", *(prose(i, 30, lang) for i in range(40) for lang in ("en", "de"))]
    rows = [(i if i != 9 else None, t, ("en", "de")[i % 2], "s") for i, t in enumerate(texts)]
    folder = run_folder(spark, "test_jobs")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    page = "<p>ä</p>" * 300
    pages = [(1, "http://a", page), (None, "http://b", page), (7, None, page), (8, "u", None), (None, "u", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    text_of = {i: t for i, t, *_ in rows}

    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: i is not None and crc(i) % 4 == 2 for i in text_of}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2}

    stored = queries.archived_pages(spark, folder).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in stored) == sorted(
        [("1", "revisit", 7, len(page.encode())), ("None", "response", None, len(page.encode())), ("7", "response", None, len(page.encode())),
         ("8", "response", None, 0), ("None", "response", None, 5)])

    mix = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in mix} == {i: len((t or "").split()) for i, t in text_of.items()}
    assert all(r.taken <= 3 * r.size and r.source_size == r.target == sum(len((t or "").split()) for t in texts) for r in mix)


def test_shards_of_few_rows(spark):
    # So few texts leave most shards as they were, so that their rows are not read back from rewritten files.
    for n in (1, 5, 40):
        folder = run_folder(spark, "test_shards")
        documents(spark, [(i, "x" * i, "en", "s") for i in range(n)]).write.parquet(f"{folder}/documents.parquet")
        slots = {}
        for r in queries.sharded_documents(spark, folder).collect():
            slots.setdefault(r.shard, []).append(r.slot)
            assert (r["size"], r.text_crc32) == (r.doc_id + 1, crc("x" * r.doc_id))
        assert sum(map(len, slots.values())) == n and set(slots) <= set(range(16))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_jobs_over_the_small_tables(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    for row in queries.sharded_documents(spark, small_dir).collect():
        data = (texts.pop(row.doc_id) or "").encode()
        assert (row["size"], row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "bytes")
    assert not texts
