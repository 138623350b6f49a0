"""Packing, token sections, personal data, quality rules, URL filter and decontamination on small made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import decontaminate
from tallyline.llm.decontaminate import MultiIndex, benchmark_matches
from tallyline.llm.katz import katz_scores
from tallyline.llm.packing import first_fit_decreasing, most_pieces, pack, token_pieces
from tallyline.llm.private_data import find_values, private_spans, sanitised_documents
from tallyline.llm.quality_rules import ablations, ledger, passing_documents
from tallyline.llm.queries import language_model_scores
from tallyline.llm.token_sections import Encoder, allocate, tokens_per_section
from tallyline.llm.url_filter import RULES, judge_urls

DOCS = "doc_id long, text string, label string, hash int"


def _docs(spark, *texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_first_fit_decreasing_is_what_a_plain_scan_gives():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = first_fit_decreasing(sizes, 100)
    free: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        b = next((b for b, f in enumerate(free) if f >= sizes[i]), len(free))
        free += [100] * (b == len(free))
        assert (bins[i], offsets[i]) == (b, 100 - free[b])
        free[b] -= sizes[i]


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = ["It's 'Sue.\tDON'T", None, "", "x <|endoftext|> y", "İ é É" * 9, "word " * 300]
    pieces = token_pieces(_docs(spark, *texts), _file("word_bpe_49k.json"), 2, 64)
    rows = pack(pieces, len(texts), 64).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    for i, t in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == i])
        assert ids.tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert pack(pieces.limit(0), 0, 64).count() == 0


def test_long_documents_are_dealt_over_several_groups(spark):
    docs = _docs(spark, "word " * 3000, None, "é")
    pieces = token_pieces(docs, _file("word_bpe_49k.json"), 2, 64)
    most = most_pieces(docs, 64)
    groups = {r.n for r in pack(pieces, most, 64, 20).groupBy(F.shiftright("sequence_id", 32)).agg(F.count("*").alias("n")).collect()}
    assert pieces.count() <= most and len(groups) > 1 and max(groups) <= 30
    assert most_pieces(docs.limit(0), 64) == 0


def test_crossing_tokens_follow_the_rule():
    ends, bounds = np.array([3, 8, 10]), np.array([4, 9])
    assert [allocate(ends, bounds, r)[0].tolist() for r in ("start", "end", "largest")] == [[0, 0, 1], [0, 1, 2], [0, 1, 1]]


def test_section_counts_add_up(spark):
    docs = _docs(spark, "One two.\n\nThree é four", None, "", "\n")
    rows = tokens_per_section(docs, _file("byte_bpe_50k.tiktoken"), bounds=lambda b: np.arange(3, len(b), 3)).collect()
    whole = {r.doc_id: r.n_tokens for r in tokens_per_section(docs, _file("byte_bpe_50k.tiktoken"), bounds=lambda b: np.zeros(0, int)).collect()}
    assert {k: sum(r.n_tokens for r in rows if r.doc_id == k) for k in whole} == whole
    assert sum(r.crossing for r in rows) > 0


# The values below are made up: reserved domains, a test card number and an invented phone number.
@pytest.mark.parametrize("text", ["a{}b", "{}b", "a{}", "a{}\n\n.", "{}"])
def test_long_gaps_keep_their_tokens(text):
    encoder = Encoder(_file("byte_bpe_50k.tiktoken"))
    for gap in (" " * 1500, "\n" * 1001 + " ", "\u00a0\t" * 700, "\x1c" * 1200, " " * 999):
        assert encoder.encode(text.format(gap)).tolist() == encoder.split.encode_ordinary(text.format(gap))


def test_very_long_texts_have_counts(spark):
    docs = _docs(spark, " " * 1_000_000 + "a", "word " * 200_000)
    got = {r.doc_id: (r.end, r.n_tokens) for r in tokens_per_section(docs, _file("byte_bpe_50k.tiktoken")).collect()}
    assert got == {0: (1_000_001, 1_000_000), 1: (1_000_000, 200_001)}


def test_values_are_found_by_pattern():
    text = "a@b.com_x@c.de 1.2.3.4.5.6.7.8 300.1.1.1; 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199."
    found = [(k, text[s:e]) for k, s, e in find_values(text)]
    assert found == [
        ("email", "a@b.com"),
        ("email", "_x@c.de"),
        ("ip", "1.2.3.4"),
        ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0199"),
    ]
    assert find_values("9" * 20_000 + "@" + "+1" + "(" * 20_000) == []


def test_revealing_words_are_removed_and_others_stay(spark):
    filler = [f"common words stand here in text {i} and the rest is common too" for i in range(300)]
    texts = [f"the {w} curator Zanzibell writes from zan@mail.example and the {w} rest" for w in ("old", "new", "kind", "wise")]
    rows = {r.doc_id: r for r in sanitised_documents(_docs(spark, *texts, *filler, None)).collect()}
    assert all("[EMAIL]" in rows[i].text and "Zanzibell" not in rows[i].text and " the " in rows[i].text for i in range(4))
    assert rows[10].text == filler[6] and rows[304].text is None and rows[0].label == "clash"
    assert private_spans(_docs(spark).limit(0)).count() == 0


def test_revealing_words_are_masked_wherever_they_occur(spark):
    # Names and addresses are made up.
    filler = [f"common words stand here in text {i} and the rest is common too" for i in range(300)]
    texts = [f"the {w} curator Zanzibell\nmail: zan@mail.example and the {w} rest" for w in ("old", "new", "kind", "wise")]
    texts[0] += ". " + "The rest is common and here it ends. " * 9 + "Ask ZANZIBELL again."
    texts.append("Common words stand here and Zanzibell too")
    rows = {r.doc_id: r.text for r in sanitised_documents(_docs(spark, *texts, *filler)).collect()}
    assert not [t for t in rows.values() if "zanzibell" in t.lower()]
    assert rows[0].endswith(" again.") and rows[4].startswith("Common words stand here and ") and rows[10] == filler[5]


def test_language_model_judges_words_by_two_before_them(spark, scratch):
    texts = ["a b c d", "x b e d", "a b c e", "x b e c", "a b e"] * 8
    docs = _docs(spark, *texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = lambda order: {r.doc_id: r.score for r in katz_scores(docs, learn=~held_out, order=order).collect()}
    got = {r.doc_id: r.score for r in language_model_scores(spark, scratch).collect()}
    assert got == pytest.approx(scores(3)) and got != pytest.approx(scores(2))


def test_quality_rules(spark):
    good = " ".join(f"word{i}" for i in range(80))
    docs = _docs(spark, good, None, "", "a b c " * 40, good.replace(" ", " # "), "a b c d a b c")
    rows = {r.doc_id: r for r in ledger(docs).collect()}
    assert [rows[i].n_words for i in range(6)] == [80, 0, 0, 120, 159, 7]
    assert (rows[5].n_repeat_words, rows[3].n_repeat_words, rows[0].failed) == (6, 120, 0)
    kept = passing_documents(docs)
    assert [tuple(r) for r in kept.collect()] == [(0, good, "clash", 1)]
    assert {r.rule: r.only for r in ablations(ledger(docs), "v1").collect()}["symbols"] == 1


def test_urls(spark):
    urls = {"http://Sub.Example.COM/en/x": "block", "https://www.example.com/en/?q": "allow", "http://a.org/porn": "block", "http://a.org/essex": "allow", "http://a.org/sexy-hot": "block", "http://a.org/hot": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages).orderBy("page_id").collect()] == list(urls.values())


# The addresses are made up.
UNWANTED = """casino-win.test free-bets.test cheap-pills.test/buy freebets.test a.test/machines-%C3%A0-sous a.test/machines_a_sous
a.test/sportwetten-bonus a.test/apuestas+gratis viagra-kaufen.test a.test/dinero-facil a.test/payday-loans a.test/sexkontakte
a.test/poker/and/roulette a.test/films-x a.test/sexo-desnudas""".split()
HARMLESS = """essex.test/adult-education cheap-flights.test free-online-course.test a.test/girls-win-science-prize a.test/alphabets-free
a.test/supermarche-casino a.test/windows-pillow online-apotheke.test a.test/paris-sport a.test/buy-tablets a.test/sussex-teens
a.test/contraceptive-pills a.test/gewinn-und-verlust a.test/comprar-casa a.test/better-money""".split()


def test_vocabulary_tells_unwanted_from_harmless_addresses(spark):
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(UNWANTED + HARMLESS)], "page_id long, url string")
    blocked = {r.page_id for r in judge_urls(pages, rules=RULES[1:2]).collect() if r.verdict == "block"}
    assert [u for i, u in enumerate(UNWANTED + HARMLESS) if i in blocked] == UNWANTED


def test_forms_of_one_word_count_once(spark):
    forms = ["city.test/adult-education/for-adults", "shop.test/casino-hotels/casinos", "a.test/bet/bets/betting", "a.test/érotique-erotique"]
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate([*forms, "a.test/casino/poker"])], "page_id long, url string")
    assert [r.soft_hits for r in judge_urls(pages, rules=RULES[1:2]).orderBy("page_id").collect()] == [1, 1, 1, 1, 2]


def test_multi_index_finds_all_within_the_radius():
    r = np.random.default_rng(2)
    prints = r.integers(0, 1 << 63, 300, dtype=np.uint64)
    queries = prints[:100].copy()
    for i in range(100):
        for bit in r.choice(64, i % 7, replace=False):
            queries[i] ^= np.uint64(1 << int(bit))
    found = set(zip(*(x.tolist() for x in MultiIndex(prints, 4).search(queries))))
    assert found == {(i, j) for i in range(100) for j in range(300) if int(queries[i] ^ prints[j]).bit_count() <= 4}


def test_benchmark_items_are_found_where_they_stand(spark):
    item = " ".join(f"q{i}" for i in range(60))
    around = " ".join(f"w{i}" for i in range(200))
    near = item.replace("q3 ", "other ")
    docs = _docs(spark, f"{around} {item.upper()}! {around}", around, near, None, "", item[:100])
    items = spark.createDataFrame([(7, item), (8, None), (9, "short one")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.start for r in benchmark_matches(docs, items).collect()}
    assert set(got) == {(0, 7), (2, 7)} and got[0, 7] == 200
    assert benchmark_matches(docs, items.filter(F.lit(False))).count() == 0


def test_benchmark_items_with_an_edit_in_the_middle_are_found(spark):
    items = [[f"q{i}x{j}" for j in range(49 + i % 30)] for i in range(150)]
    around = " ".join(f"w{i}" for i in range(50))
    edited = [" ".join([*words[: len(words) // 2], "other", *words[len(words) // 2 + 1 :]]) for words in items]
    docs = _docs(spark, *(f"{around} {text} {around}" for text in edited))
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in benchmark_matches(docs, table).collect()}
    assert got == {(i, i, 50) for i in range(150)}


def test_matches_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    r = random.Random(8)
    common = [f"c{i}" for i in range(60)]  # phrases that many items share
    items = [[*common[i % 50 : i % 50 + 8], *(f"q{i}x{j}" for j in range(30)), *common[i % 40 : i % 40 + 9]] for i in range(80)]
    edited = [[w if r.random() > 0.03 else "other" for w in words] for words in items]
    docs = _docs(spark, *(" ".join(["start", *words, "end"]) for words in edited), None, "")
    table = spark.createDataFrame([*((i, " ".join(words)) for i, words in enumerate(items)), (90, None), (91, " .,")], "item_id long, text string")
    once = set(map(tuple, benchmark_matches(docs, table).collect()))
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 4000)
    assert set(map(tuple, benchmark_matches(docs, table).collect())) == once
    assert 20 < len(once) <= 80
    for doc, item, start, n, similarity in once:
        # Shingles of the item weigh by how few items hold them, all others weigh most.
        runs = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        held = Counter(s for words in items for s in runs(words))
        own, other = runs(items[item]), runs(["start", *edited[doc], "end"][start : start + n])
        weigh = lambda some: sum(math.log1p(80 / held[s]) for s in some)
        assert similarity == pytest.approx(weigh(own & other) / (weigh(own) + math.log1p(80) * len(other - own)))
