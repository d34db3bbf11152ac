"""Text jobs against brute force on small tables with odd rows.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm import decontaminate, language, packing, personal_data, scoring, secret_scan, simhash, topk, url_filter, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, copy string"


def table(spark, texts):
    """Documents with ids from 0, columns that clash with the jobs' own, and null values."""
    rows = [(i, t, "en" if i % 3 else None, None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeghilmnorstu", k=pick.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(20, 200))) for _ in range(40)]
    near = [t.replace(" ", "  ", 3).upper() for t in texts[:5]]
    return [*texts, *near, texts[0], texts[0], None, "", " \t\n", "Één kort", "!!! ...", "long " * 30_000]


def test_near_duplicate_classes_match_all_pairs(spark, prose):
    got = {r.doc_id: r for r in simhash.near_duplicate_classes(table(spark, prose)).collect()}
    codes = np.array([got[i].fingerprint for i in range(len(prose))], np.int64).view(np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    reached = near.copy()
    while (wider := (reached.astype(int) @ near.astype(int)) > 0).sum() > reached.sum():
        reached = wider
    assert [got[i].component_id for i in range(len(prose))] == reached.argmax(axis=1).tolist()
    assert got[40].component_id == got[45].component_id == 0 and got[47].fingerprint == got[48].fingerprint == 0


def test_index_finds_every_link_in_a_dense_group():
    pick = random.Random(3)
    codes = {0x0123456789ABCDEF}
    while len(codes) < 1500:
        code = 0x0123456789ABCDEF
        for bit in pick.sample(range(64), pick.randint(1, 5)):
            code ^= 1 << bit
        codes.add(code)
    codes = np.array(sorted(codes), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    label = simhash.classes_below(np.zeros(len(codes), int), codes, 2)
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2)
    assert (label == simhash.merge_labels(np.arange(len(codes)), a, b)).all()


def test_masks_leave_no_pair_apart():
    masks = simhash.block_masks(2)
    pick = random.Random(1)
    for _ in range(500):
        change = sum(1 << bit for bit in pick.sample(range(64), 2))
        assert any(change & mask == 0 for mask in masks)


def spans_of(found, names):
    return {r.doc_id: [(names[s.kind], s.start, s.end) for s in r.spans] for r in found.collect()}


def test_personal_data_matches_plain_patterns(spark):
    texts = [
        "mail a.b@mail.example.com, c@d.e_f@g.h or x@nodot; 😀 10.0.0.256 and 1.2.3.4.5",
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +1 (555) 010-9999 now",
        None, "", "7" * 50_000, "a@" * 20_000, " ".join(["9.9.9.9"] * 2000),
    ]
    found = personal_data.find_personal_data(table(spark, texts)).collect()
    assert len(found) == len(texts)
    base = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.base] for r in found}
    first, second = texts[:2]
    place = lambda t, s, kind: (kind, t.index(s), t.index(s) + len(s))
    assert base[0] == [place(first, "a.b@mail.example.com", "email"), place(first, "c@d.e", "email"),
                       place(first, "_f@g.h", "email"), place(first, "1.2.3.4", "ip")]
    assert base[1] == [place(second, "4111 1111 1111 1111", "card"), place(second, "+1 (555) 010-9999", "phone")]
    assert base[2] == base[3] == base[4] == base[5] == []
    assert base[6] == [("ip", 8 * i, 8 * i + 7) for i in range(2000)]


def test_contexts_reveal_identifiers_without_a_strict_form(spark):
    seeds = [f"text {w} reach me under +1 555 010 {1000 + i} today" for i, w in enumerate("abcdefghijklmnopqrst")]
    found = personal_data.find_personal_data(table(spark, [*seeds, "please reach me under 555-0188 today", "room 55501 is free"]))
    spans = spans_of(found, personal_data.KINDS)
    assert spans[20] == [("phone", 22, 30)] and spans[21] == []
    assert all(len(spans[i]) == 1 for i in range(20))


def test_contexts_reveal_identifiers_written_in_groups(spark):
    seeds = [f"text {w} reach me under +1 555 010 {1000 + i} today" for i, w in enumerate("abcdefghijklmnopqrst")]
    numbers = ["555 0188", "(030) 1234567", "0171 2345678", "030 - 555.01 88"]
    texts = [*(f"please reach me under {n} today" for n in numbers), "reach me under 555 0188 10.0.0.1", "reach me under 555 0188. 24 hours"]
    spans = spans_of(personal_data.find_personal_data(table(spark, [*seeds, *texts])), personal_data.KINDS)
    for i, n in enumerate(numbers):
        assert spans[20 + i] == [("phone", 22, 22 + len(n))], n
    assert spans[24] == [("phone", 15, 23), ("ip", 24, 32)] and spans[25] == [("phone", 15, 24)]


def test_secrets_are_scanned_once_per_text_and_rule_version(spark, tmp_path):
    hexes = "0123456789abcdef" * 2
    texts = [f'x token = "{hexes}" y', f'x token = "{hexes}" y', "PassWord:abc12", "password:abc123", None, "", "AKIA" + "Z" * 16, "AKIASHORT"]
    ledger, names = str(tmp_path / "ledger"), [r.kind for r in secret_scan.RULES]
    docs = table(spark, texts)
    spans = spans_of(secret_scan.find_secrets(docs, ledger), names)
    assert spans == {0: [("assign", 2, 43), ("hex", 11, 43)], 1: [("assign", 2, 43), ("hex", 11, 43)], 2: [],
                     3: [("assign", 0, 15)], 4: [], 5: [], 6: [("access", 0, 20)], 7: []}
    scanned = lambda: spark.read.schema(secret_scan.LEDGER).parquet(ledger)
    assert scanned().count() == 6  # distinct texts
    assert spans_of(secret_scan.find_secrets(docs, ledger), names) == spans and scanned().count() == 6
    newer = [secret_scan.Rule("assign", 2, r"token", 0), *secret_scan.RULES[1:]]
    assert spans_of(secret_scan.find_secrets(docs, ledger, newer), names)[0] == [("assign", 2, 7), ("hex", 11, 43)]
    assert [r.rules for r in scanned().collect()].count(["assign:2"]) == 6


def test_language_on_held_out_texts(spark):
    german, english = "der die das und nicht ein sie ist auf mit schön".split(), "the of and to in that is was for with".split()
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(w, k=12)), name) for i, (name, w) in enumerate([("de", german), ("en", english)] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 100"))
    odd = spark.createDataFrame([(200, None, None), (201, "12 !", None), (202, "the " * 200_000, "en")], docs.schema)
    got = {r.doc_id: r for r in language.identify(docs.filter("doc_id >= 100").union(odd), model).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(100, 200))
    assert got[200].lang_pred == got[201].lang_pred == "und" and got[202].lang_pred == "en"
    nothing = language.train(docs.filter("false"))
    assert language.identify(docs.limit(1), nothing).first().lang_pred == "und"


def test_small_languages_and_copies_in_a_bounded_sample(spark):
    rare = [(i, f"{chr(0x3B1 + i)} word", f"l{i}") for i in range(20)]
    copies = [(i, "the same words", "en") for i in range(100, 4100)]
    docs = spark.createDataFrame(rare + copies, "doc_id long, text string, lang string")
    assert set(language.train(docs, max_documents=400).languages) == {"en", *(name for _, _, name in rare)}
    used = Counter(r.lang for r in language.training_sample(docs, 400, "text", "lang", "doc_id").collect())
    assert 300 < used.pop("en") < 460 and set(used.values()) == {1}
    assert language.even_share([10, 1000, 50, 1000], 460) == 200 and language.even_share([3, 4], 7) > 4


def test_packing_round_trip(spark, prose):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*prose, "It's 5 o'clock, été ÉTÉ. Σας İstanbul... <|endoftext|> Straße,", "a\x1cb\tc"]
    packed = packing.pack(table(spark, texts), capacity=256, with_ids=True).collect()
    parts, places = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length == len(r.ids) // 4 <= 256 and r.ids_crc32 == zlib.crc32(r.ids)
        parts[r.doc_id].append((r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = np.frombuffer(b"".join(p for _, p in sorted(parts[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for slots in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(slots)])
        assert [offset for offset, _ in sorted(slots)] == ends[:-1].tolist() and ends[-1] <= 256


def test_plan_gives_every_piece_one_slot():
    pick = random.Random(4)
    histogram = {n: pick.randint(1, 50) for n in pick.sample(range(1, 65), 30)}
    held = Counter()
    for length, rank, first, wide, offset in sorted(packing.plan_slots(histogram, 64).tolist(), key=lambda r: (-r[0], r[1])):
        later = [r[1] for r in packing.plan_slots(histogram, 64) if r[0] == length and r[1] > rank]
        for i in range(min([*later, histogram[length]]) - rank):
            assert held[first + i % wide] == offset + i // wide * length
            held[first + i % wide] += length
    assert sum(held.values()) == sum(n * c for n, c in histogram.items()) and max(held.values()) <= 64


def test_benchmark_passages_match_brute_force(spark, prose):
    items = [prose[0].split()[5:40], prose[1].split()[:10], ["one", "two"], prose[2].split()[:9] + ["unseen"], []]
    texts = [*prose, "x One, TWO y", " ".join(prose[0].split()[5:14])]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontaminate.contamination(*decontaminate.find_passages(table(spark, texts), benchmark))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found.collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        hit, names = set(), set()
        for name, item in enumerate(items):
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if item else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(str(name))
        assert got[i] == (len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest())


def test_every_document_comes_once_when_anchors_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "TERMS_AT_ONCE", 2)
    items = ["one two", "three four", "five six", "seven eight", "nine ten"]
    texts = [*items, "two one", "other words", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contamination(*decontaminate.find_passages(table(spark, texts), benchmark))
    assert sorted((r.doc_id, r.n_hit) for r in found.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2), (4, 2), (5, 0), (6, 0), (7, 0)]


def test_url_rules_and_templates(spark):
    rules = [url_filter.UrlRule("allow", "org", "/"), url_filter.UrlRule("block", "a.org", "/x/")]
    urls = [None, "no scheme", "http://B.A.org/x/1?q#f", "http://a.org", "ftp://notorg/x/1", "http://org/x", "http://é.net/" + "d/" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path[:9], r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("b.a.org", "/x/1", "a.org/x/", "block"),
                   3: ("a.org", "", None, "allow"), 4: ("notorg", "/x/1", None, "allow"), 5: ("org", "/x", "org/", "allow"),
                   6: ("é.net", "/d/d/d/d/", None, "allow")}


def test_templates_learn_from_labelled_pages(spark):
    rules = [url_filter.UrlRule("block", "h.net", "/ads/1"), url_filter.UrlRule("allow", "h.net", "/news/1")]
    urls = [f"http://h.net/{part}/{i}" for part, i in product(("ads", "news"), range(100, 300))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        assert r.verdict == ("block" if r.path.startswith("/ads") else "allow"), r


def test_highest_products_match_brute_force(spark):
    make = np.random.default_rng(8)
    vectors = make.integers(-40, 40, (300, 16))
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10, vectors[10].tolist()), (301, None), (302, [1, None]), (None, [1] * 16)]
    found = topk.highest_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("id") % 30 == 0, k=5)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    whole = [(i, v) for i, v in rows[:301]]
    for q in range(0, 300, 30):
        want = sorted((-int(np.dot(vectors[q], v)), i) for n, (i, v) in enumerate(whole) if n != q)[:5]
        assert got[q] == want


def test_byte_model_is_a_distribution_and_scores_add_up(spark, prose):
    counts = np.zeros([scoring.SYMBOLS] * 4, np.int64)
    counts[1, 2, 3, 4:9], counts[5, 2, 3, 4] = 7, 2
    chances = 10.0 ** scoring.code_lengths(counts).reshape(-1, scoring.SYMBOLS)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)
    few = scoring.score(table(spark, prose), F.col("doc_id") % 5 != 0, most_common=20).collect()
    many = {r.doc_id: r for r in scoring.score(table(spark, prose), F.col("doc_id") % 5 != 0).collect()}
    words = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(prose)}
    seen = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    for r in few:
        want = sum(np.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in words[r.doc_id])
        assert r.n_known == sum(seen[w] > 0 for w in words[r.doc_id]) == many[r.doc_id].n_known
        assert r.base_score == pytest.approx(want) and many[r.doc_id].base_score == pytest.approx(want)
    assert scoring.score(table(spark, prose), F.lit(False)).count() == len(prose)


def test_rare_bytes_are_predicted_from_their_context(spark):
    common = "".join(map(chr, range(32, 127))) * 20
    texts = [common, "λόγος " * 20, "λόγος", "σογόλ"]  # the last two have the same bytes
    scores = {r.doc_id: r.score for r in scoring.score(table(spark, texts), F.col("doc_id") < 2).collect()}
    assert scores[2] > scores[3] + 1
    counts = np.zeros([scoring.SYMBOLS] * 4, np.int64)
    counts[:, 1, scoring.STOP - 1, :20] = 3  # all that can follow
    assert np.allclose((10.0 ** scoring.code_lengths(counts)).reshape(-1, scoring.SYMBOLS).sum(axis=1), 1, atol=1e-5)


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é" + "x" * 200
    rows = [(5, "http://a/ b\n", page), (3, None, page), (9, "u", page), (4, "u", "short"), (6, "u", "short"), (7, "u", None),
            (3, "again", page), (None, "u", page), (8, "u", "\r\n\r\n" * 90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    files = warc.write_archives(pages, folder, file_bytes=1000, shard_bytes=300)
    back = warc.read_archives(files, folder).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in back)
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        again = html == page and page_id != 3
        want.append((page_id or 0, "revisit" if again else "response", 3 if again else None, len(payload), hashlib.sha256(payload).hexdigest()))
    assert kinds == sorted(want, key=lambda r: r[:2])
    assert {r.html for r in back if r.record_type == "response"} == {page, "short", "", "\r\n\r\n" * 90}
    assert files.count() > 1 and files.agg(F.sum("records")).first()[0] == len(rows)
    other = warc.write_archives(pages.repartition(3), str(tmp_path / "other"), file_bytes=1000, shard_bytes=300)
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, files.collect()))  # the same bytes


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = table(spark, ["x"]).filter("false")
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(F.col("doc_id")).alias("vector"))
    folder = str(tmp_path / "warc")
    for result in (
        simhash.near_duplicate_classes(docs), personal_data.find_personal_data(docs), packing.pack(docs),
        secret_scan.find_secrets(docs, str(tmp_path / "ledger")), language.identify(docs, language.train(docs)),
        decontaminate.contamination(*decontaminate.find_passages(docs, benchmark)), url_filter.judge_urls(pages, []),
        topk.highest_products(vectors, F.lit(True)), scoring.score(docs, F.lit(True)),
        warc.read_archives(warc.write_archives(pages, folder), folder),
    ):
        assert result.count() == 0
