"""Corpus operators on small inputs that the tests build, against plain versions."""

from __future__ import annotations

import hashlib
import io
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm import (
    benchmark_leaks,
    bpe,
    language_model,
    line_quality,
    near_duplicates,
    queries,
    surrogates,
    token_counts,
    token_store,
    url_rules,
    web_archive,
)
from starling.llm.common import Memo, tokenizer_file

BYTE_BPE, WORD_BPE = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
PROSE = "the quick brown fox jumps over lazy dogs while seven wizards mix potions under a pale autumn moon".split()


def prose(seed: int, n: int) -> str:
    """Made-up sentences of ``n`` words in all."""
    rng = random.Random(seed)
    words = [rng.choice(PROSE) + rng.choice(["", "s", "ly", "ing"]) for _ in range(n)]
    return "\n".join(" ".join(words[k : k + 12]).capitalize() + "." for k in range(0, n, 12))


#: Made up to be awkward: mixed white space, marks inside words, special strings, long runs.
ODD_TEXTS = [None, "", " ", "\n\n a  b \n", "It's  ＡＢ é é Σσς 中文 😀!!", "x<|endoftext|>y", "ab" * 3000, "\x1c\x85\xa0 z", prose(1, 400)]


@pytest.fixture
def odd(spark):
    rows = [(k, t, k) for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", 0)], "doc_id long, text string, n_tokens int")


def test_byte_bpe_equals_the_library_and_decodes(odd):
    path = tokenizer_file(BYTE_BPE)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.codec(path).ranks, special_tokens={})
    checked = odd.select("text", bpe.encode_checked(F.col("text"), path).alias("c")).select("text", "c.*").collect()
    assert all(r.restored and r.token_ids == library.encode_ordinary(r.text or "") for r in checked)
    encoded = odd.select("text", bpe.encode(F.col("text"), path).alias("ids"))
    for row in encoded.select("text", "ids", bpe.decode(F.col("ids"), path).alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choices("aaabeinrst 's\n é1", k=rng.randint(0, 400)))
        assert list(bpe.codec(path).encode(text)) == library.encode_ordinary(text)


def test_byte_bpe_encodes_a_word_once_whatever_stands_beside_it(monkeypatch):
    codec = bpe.BytePairCodec(tokenizer_file(BYTE_BPE))
    encoded = []
    encode = codec.transducer.encode
    monkeypatch.setattr(codec.transducer, "encode", lambda piece: encoded.append(piece) or encode(piece))
    codec.encode("an enderstion, an enderstion. An enderstion! (an enderstion)")
    assert encoded.count(b" enderstion") == 1


def test_kept_results_stay_while_they_are_asked_for():
    computed = []
    kept = Memo(lambda key: computed.append(key) or key.upper(), 10)
    for n in range(100):
        assert kept["often"] == "OFTEN" and kept[f"rare {n}"] == f"RARE {n}"
        assert len(kept) + len(kept.older) <= 10
    assert computed.count("often") == 1 and len(computed) == 101


def test_decoding_keeps_characters_that_tokens_split():
    codec = bpe.codec(tokenizer_file(BYTE_BPE))
    single = [codec.ranks[bytes([b])] for b in ("é" * 5000).encode()]
    assert "".join(codec.decode(single)) == "é" * 5000
    assert "".join(codec.decode(single[:-1])) == "é" * 4999 + "�"


def test_token_counts_equal_the_library(odd):
    library = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    counted = odd.select("text", token_counts.token_count(F.col("text"), tokenizer_file(WORD_BPE)).alias("n")).collect()
    assert [r.n for r in counted] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in counted]


def test_token_files_give_back_every_document_and_token(spark, odd):
    library = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    files = token_store.write_tokens(odd, tokenizer_file(WORD_BPE), 2)
    got = sorted(token_store.read_documents(files).collect(), key=lambda r: r.start)
    docs = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for row, doc in zip(got, docs, strict=True):
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_store.read_documents(token_store.write_tokens(odd.limit(0), tokenizer_file(WORD_BPE), 2)).count() == 0


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2**31], 3000).astype("<u4")
    file = token_store.TokenFile(io.BytesIO(token_store.pack([5, None], [ids[:10], ids[10:]])))
    assert [file.token(i) for i in range(3000)] == ids.tolist()
    assert [(d, a, len(x)) for d, a, x in file.documents()] == [(5, 0, 10), (None, 10, 2990)]


def test_bad_lines_go_and_documents_that_lose_too_much(spark):
    menu = " | ".join(["Home", "News", "Sport", "Weather", "About", "Contact"] * 9)
    texts = {1: prose(1, 120), 2: prose(2, 60) + "\n" + menu * 3, 3: prose(3, 200) + "\n" + menu, 4: "too short", 5: None, 6: "buy now " * 80}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    assert [k for k in texts if got[k].kept] == [1, 3]
    assert got[3].clean_text == prose(3, 200)
    assert (got[6].n_words, got[6].n_repeat_words, got[6].base_failed) == (160, 160, True)
    assert (got[5].n_words, got[5].clean_text, got[5].base_failed) == (0, None, True)
    assert line_quality.judge_documents(docs.limit(0)).count() == 0


def test_near_duplicates_share_a_class(spark):
    base, other = prose(4, 300).split(), prose(5, 300).split()
    edited = [*base[:150], "changed", *base[151:]]
    half = [*base[:150], *other[150:]]
    texts = [base, base, edited, other, half, [], None, ["two", "words"], ["two", "words"]]
    rows = [(k + 10, None if t is None else " ".join(t), "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", "y")], "doc_id long, text string, class_id string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 16, 17: 17, 18: 17}
    kept = near_duplicates.one_of_each_class(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 10, 13, 14, 15, 16, 17]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_strays_of_a_bucket_find_every_text_they_are_near(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PACK_BYTES", 8192)
    rng, base = random.Random(12), prose(11, 80).split()
    texts = [list(base) for _ in range(70)]
    for k, words in enumerate(texts):
        for place in rng.sample(range(80), k % 5):
            words[place] = f"edit{k}"
    shingles = [{tuple(t[k : k + 5]) for k in range(76)} for t in texts]
    classes = list(range(70))
    for a in range(70):
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                one, two = sorted([classes[a], classes[b]])
                classes = [one if c == two else c for c in classes]
    assert 1 < len(set(classes)) < 60
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_classes(docs).collect()) == dict(enumerate(classes))


def test_few_strays_of_a_bucket_are_compared_at_once(spark, monkeypatch):
    rng, base = random.Random(12), prose(11, 80).split()
    texts = [list(base) for _ in range(90)]
    for k, words in enumerate(texts):
        for place in rng.sample(range(80), k % 5):
            words[place] = f"edit{k}"
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    want = sorted(near_duplicates.near_duplicate_classes(docs).collect())
    links = near_duplicates.connecting_links

    def few(pack, strays):
        assert len(strays) <= 9, f"{len(strays)} strays at once"
        return links(pack, strays)

    monkeypatch.setattr(near_duplicates, "connecting_links", few)
    monkeypatch.setattr(near_duplicates, "STRAY_PACK_BYTES", 2048, raising=False)
    assert sorted(near_duplicates.near_duplicate_classes(docs).collect()) == want


def test_signatures_do_not_depend_on_the_texts_signed_with_them():
    base = prose(10, 400).encode().split()
    texts = [[b"one"], base, [*base[:200], b"changed", *base[201:]], [b"a", b"b", b"c", b"d", b"e"] * 3, base[:5]]
    together = near_duplicates.signatures(*near_duplicates.elements(texts))
    for words, signature in zip(texts, together):
        assert (near_duplicates.signatures(*near_duplicates.elements([words]))[0] == signature).all()
    # One changed word leaves 391 of 401 elements in common.
    assert (together[1] == together[2]).mean() > 0.9
    assert (together[0] == together[1]).mean() < 0.1


def test_chains_of_links_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 80), (80, 90)], "a long, b long")
    got = {r.id: r.class_id for r in near_duplicates.components(links).collect()}
    assert got == {**{k: 1 for k in range(2, 41)}, 90: 80}


def test_items_are_found_with_few_edits(spark):
    item = prose(6, 30)
    edited = item.replace("e", "3", 4)
    docs = spark.createDataFrame(
        [(1, prose(7, 90) + " " + item + " " + prose(8, 50)), (2, "A " + edited.upper()), (3, prose(9, 500)), (4, None), (None, item)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, item), (7, item), (8, "not there"), (9, None), (None, item)], "item_id long, text string")
    assert sorted(benchmark_leaks.find_leaks(docs, items).collect(), key=str) == sorted([(1, 7, 0), (2, 7, 4), (None, 7, 0)], key=str)
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()) == [3, 4]
    assert benchmark_leaks.without_leaks(docs, items.limit(0)).count() == 5


def test_edit_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        p, t = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        row = [0] * (len(t) + 1)
        for i, a in enumerate(p, 1):
            last, row = row, [i]
            for j, b in enumerate(t, 1):
                row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
        assert benchmark_leaks.distance_within(p, t) == min(row)


def test_archives_store_a_payload_once(spark):
    big = "é" * 600
    pages = [(1, "http://a/", big), (2, None, big), (3, "http://b/\r\nX: y", big), (4, "u", "small"), (5, "u", "small"), (6, "u", None)]
    df = spark.createDataFrame([*pages, pages[3]], "page_id long, url string, html string")
    index = web_archive.write_archive(df)
    got = sorted(tuple(r) for r in web_archive.read_archive(index).collect())
    want = []
    for page, _, html in sorted([*pages, pages[3]], key=lambda p: p[0]):
        data, revisit = (html or "").encode(), page in (1, 2)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert got == want
    row = index.where("page_id = 3").first()
    head, block = web_archive.read_record(row.path, row.frame, row.offset, row.length)
    assert head["WARC-Record-ID"] == "<urn:page:3>" and block.endswith(big.encode())
    assert web_archive.read_archive(web_archive.write_archive(df.limit(0))).count() == 0


def test_damaged_payloads_show_when_read(spark, monkeypatch):
    whole = web_archive.record
    # Corrupted on purpose.
    monkeypatch.setattr(web_archive, "record", lambda page, date: whole(page, date).replace(b"payload", b"pavload"))
    index = web_archive.write_archive(spark.createDataFrame([(1, "u", "a payload")], "page_id long, url string, html string"))
    row = web_archive.read_archive(index).first()
    assert (row.payload_bytes, row.payload_digest) == (9, hashlib.sha1(b"a pavload").hexdigest())


def test_mined_rules_block_what_blocked_urls_share(spark):
    urls = [f"http://casino-win.site{'abcdefghij'[k % 10]}.com/p/{k}" for k in range(30)]
    urls += [f"http://good.site{'abcdefghij'[k % 10]}.com/p/{k}" for k in range(170)]
    odd = [None, "", "no scheme", "HTTP://Sub.Example.ORG/es/x?q#f", "http://win.sitea.net/"]
    df = spark.createDataFrame([(k, u) for k, u in enumerate(urls + odd)], "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge_urls(df, {"org/": "allow", "example.org/es/": "block"}, ["casino"]).collect()}
    assert [k for k, r in got.items() if r.verdict == "block" and k < 200] == [k for k in got if k < 30]
    assert [(got[k].host, got[k].path, got[k].rule) for k in (200, 202)] == [("", "", None)] * 2
    assert tuple(got[203])[1:] == ("sub.example.org", "/es/x", "example.org/es/", "block")
    assert got[204].verdict == "block"


def test_listed_rules_teach_nothing_about_other_sites(spark):
    urls = [f"http://blog.site{'abcdefghij'[k % 10]}.com/de/{k}" for k in range(40)] + ["http://blog.other.net/de/1", "http://casino.net/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(df, {"com/de/": "block"}, ["casino"]).collect()}
    assert got == {**{k: ("com/de/", "block") for k in range(40)}, 40: (None, "allow"), 41: (None, "block")}


def test_rare_unwanted_sites_are_blocked_and_mined(spark):
    urls = [f"http://{'poker' if k < 6 else 'lucky'}-royal.com/{k}" for k in range(7)] + ["http://spam.net/"]
    urls += [f"http://good.site{'abcdefghij'[k % 10]}.com/p/{k}" for k in range(6000)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(df, {}, queries.UNWANTED_HOSTS).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in got) == list(range(8))
    assert url_rules.judge_urls(df, {}, []).where("verdict = 'block'").count() == 0
    # Neither word is blocked alone, only both together.
    tokens = [(["a", "b"], True)] * 5 + [(["a"], False), (["b"], False)] * 5
    rules = url_rules.mine_rules(spark.createDataFrame(tokens, "tokens array<string>, blocked boolean")).collect()
    assert [(sorted(r.tokens), r.confidence, r.support) for r in rules] == [(["a", "b"], 1.0, 1.0)]


def test_surrogates_keep_kind_and_identity(spark):
    # Invented people, numbers and keys.
    text = 'Mr. John Smith, mail j.smith@corp.de or +1 (555) 010-2030. Mr Smith: 10.0.0.7, 4111 1111 1111 1111, key="%s".' % ("0a" * 20)
    docs = spark.createDataFrame([(1, text, 0), (2, "Ask Mr Smith at 10.0.0.8.", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, entities int")
    done = surrogates.replace_personal_data(docs, "k")
    got = {r.doc_id: r for r in done.collect()}
    assert len(got[1].entities) == 7
    assert not any(e in got[1].text for e in got[1].entities)
    for old, new in zip(got[1].entities, got[1].surrogates):
        # Names and parts of addresses may change their length, the kind of what stands there may not.
        assert re.sub(r"\w+", "w", old) == re.sub(r"\w+", "w", new) and any(map(str.isdigit, old)) == any(map(str.isdigit, new))
    assert got[1].surrogates[0].split()[1] in surrogates.FIRST_NAMES[0]
    assert got[2].surrogates[0] == got[1].surrogates[3]
    assert (got[3].text, got[4].text) == (None, "")
    assert surrogates.collisions(done).count() == 0


def test_model_scores_held_out_text_better_than_frequencies(spark):
    docs = spark.createDataFrame([(k, " ".join(PROSE[k % 5 :] * 3)) for k in range(60)] + [(None, None)], "doc_id long, text string")
    got = language_model.score_documents(docs, F.col("doc_id") % 10 != 0).collect()
    held = [r for r in got if r.held_out]
    assert len(held) == 7 and all(r.score > r.base_score for r in held if r.doc_id is not None)
    tokens = [f"{t} ".lower().split() for t in (" ".join(PROSE[k % 5 :] * 3) for k in range(60) if k % 10)]
    assert {r.train_tokens for r in got} == {sum(len(t) + 1 for t in tokens)}
    assert all(r.n_known == r.n_tokens for r in got)


def test_personal_data_is_found_in_other_forms(spark):
    # Invented people, numbers and keys.
    found = ["9233A8EC" * 5, "9233a8EC" * 4, "+49 30 12345678", "+33 1 23 45 67 89", "+49 (0)89/123456", "+4930123456", "0044 20 7946 0958"]
    found += ["01 23 45 67 89", "01.23.45.67.89", "030 12345678", "(089) 1234-567", "+1 (555) 010-2030", "4111 1111 1111 1111"]
    found += ["Anna Schmidt", "John F. Kennard", "Dr. Weber", "Prof. Dr. Lena Vogt", "Иван Петров"]
    kept = ["on 2020-01-11 at 10:30", "version 1.02.03", "0.5 045", "Mark my words", "Annabel Street", "abc0123456789"]
    docs = spark.createDataFrame([(k, f"so = {t}, then") for k, t in enumerate(found + kept)], "doc_id long, text string")
    done = surrogates.replace_personal_data(docs, "k")
    got = {r.doc_id: r for r in done.collect()}
    assert [got[k].entities for k in range(len(got))] == [[t] for t in found] + [[]] * len(kept)
    for k, old in enumerate(found):
        new = got[k].surrogates[0]
        assert new != old and got[k].text == f"so = {new}, then"
        assert re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "w", new)) == re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "w", old)) or k < 2
    assert re.fullmatch("[0-9A-F]{40}", got[0].surrogates[0])
    assert surrogates.collisions(done).count() == 0


def test_a_filter_too_large_to_share_gives_the_same_scores(spark, monkeypatch):
    rows = [(k, prose(k, 80) + f" only{k} here{k}") for k in range(1200)] + [(1200, "never seen words"), (1201, prose(1, 30_000)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learns = F.col("doc_id") % 10 != 0
    want = {r.doc_id: r for r in language_model.score_documents(docs, learns).collect()}
    build, built = language_model.build_filter, []
    monkeypatch.setattr(language_model, "build_filter", lambda *a: built.append(a) or build(*a))
    monkeypatch.setattr(language_model, "SHARED_WORDS", 1 << 10)
    monkeypatch.setattr(language_model, "PART_BYTES", 1 << 16)
    got = {r.doc_id: r for r in language_model.score_documents(docs, learns).collect()}
    assert built and got.keys() == want.keys()
    for k, row in got.items():
        assert tuple(row)[:5] == tuple(want[k])[:5]
        assert (row.base_score, row.score) == pytest.approx((want[k].base_score, want[k].score))
    # More segments, as a larger filter has.
    monkeypatch.setattr(language_model, "SEGMENT_WORDS", 16)
    assert language_model.filter_segments(language_model.filter_words(100_000)) > 256
    finer = {r.doc_id: r.score for r in language_model.score_documents(docs, learns).collect()}
    assert np.mean([finer[k] == pytest.approx(want[k].score, abs=2) for k in finer]) > 0.9


def test_a_filter_too_large_to_share_moves_texts_once_and_stores_no_ngrams(spark, monkeypatch):
    docs = spark.createDataFrame([(k, prose(k, 80)) for k in range(200)], "doc_id long, text string")
    stored = []
    monkeypatch.setattr(language_model, "SHARED_WORDS", 0)
    monkeypatch.setattr(language_model, "materialize", lambda df, name: stored.append(name) or df)
    scored = language_model.score_documents(docs, F.col("doc_id") % 10 != 0)
    assert scored.count() == 200 and not stored
    scored.collect()
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()


def test_the_filter_never_forgets():
    grams, counts = np.arange(1, 3000, dtype=np.uint64), np.arange(1, 3000)
    size = 1 << 12
    model = language_model.LogFrequencyFilter(np.zeros(size, np.uint64))
    model.add(near_duplicates.mix(grams) & np.uint64(2**56 - 1), counts, size)
    whole = language_model.LogFrequencyFilter(np.concatenate([model.words, np.zeros(255 * size, np.uint64)]), 256)
    assert (whole.count(near_duplicates.mix(grams) & np.uint64(2**56 - 1)) >= counts / 2).all()
