"""Tokenising, packing, chats, pages and URLs: round trips and brute force on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kassa.llm import sentencepiece_scan
from kassa.llm.chat import format_chats, read_turns
from kassa.llm.language import Evidence, identify_language, learn_languages
from kassa.llm.packing import Packing, WordEncoder, pack
from kassa.llm.sentencepiece_scan import decode, encode
from kassa.llm.url_filter import BLOCKLIST, host_rule, judge_urls

TEXTS = [None, "", "Hello, world!", "  two  spaces ", "don't\nÉté 日本語。", "thisisonelongword" * 40, "plain words " * 3000]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs(spark, texts, schema="doc_id bigint, text string, source string"):
    return spark.createDataFrame([(k, t, "a" if k % 2 else None) for k, t in enumerate(texts)], schema)


def test_sentencepiece_ids_and_round_trip(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    encoded = encode(docs(spark, TEXTS), file("piece_bpe_32k.model"))
    chunks = sorted(encoded.collect(), key=lambda r: (r.doc_id, r.chunk))
    for k, text in enumerate(TEXTS):
        assert [i for r in chunks if r.doc_id == k for i in r.ids] == library.encode(text or "")
    assert {r.doc_id: r.text for r in decode(encoded, file("piece_bpe_32k.model")).collect()} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert encode(docs(spark, []), file("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("size", [17, 64])
def test_small_chunks_give_the_same_ids(size):
    with open(file("piece_bpe_32k.model"), "rb") as model:
        pieces = sentencepiece_scan.Pieces(model.read())
    for text in filter(None, [*TEXTS[2:6], TEXTS[6][:500]]):
        whole, chunks = "▁" + text.replace(" ", "▁"), []
        for start in range(0, len(whole), size):
            low = max(0, start - pieces.longest)
            part = whole[low : start + size + pieces.longest]
            chunks.append(sentencepiece_scan.Chunk(pieces, part, start - low, min(start + size, len(whole)) - low))
        states = sentencepiece_scan.combine([chunk.matrix() for chunk in chunks])
        ids = [i for chunk, a, b in zip(chunks, states, states[1:]) for i in chunk.encode(a, b)]
        assert ids == pieces.processor.encode(text)


@pytest.mark.parametrize("text", ["İ;", "ẞİ, x", "\u0958.", "\ufb2a!", "Σσς?", "A.b, C!", "a <|endoftext|>; İ"])
def test_word_by_word_ids_are_the_tokenizers(text):
    from tokenizers import Tokenizer

    path = file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as specification:
        ids = np.frombuffer(WordEncoder(specification.read()).encode(text), "<u4")
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    rows = pack(docs(spark, TEXTS), file("word_bpe_49k.json"), Packing(window=256, bucket_tokens=2000)).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == k)
        ids = np.frombuffer(b"".join(bytes(ids) for _, ids in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256 and at & (at - 1) == 0


def test_full_windows_hold_the_target_mixture(spark):
    draw = random.Random(2)
    rows = [(k, "word " * draw.choice([5, 300, 900]), f"source {k % 20 if k % 3 else 0}") for k in range(3000)]
    packing = Packing(window=1024, bucket_tokens=400_000)
    pieces = pack(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), file("word_bpe_49k.json"), packing).collect()
    source = {doc: name for doc, _, name in rows}
    total, windows, last = Counter(), defaultdict(Counter), {}
    for r in pieces:
        total[source[r.doc_id]] += r.length
        windows[r.sequence_id][source[r.doc_id]] += r.length
        bucket = r.sequence_id >> 32
        last[bucket, source[r.doc_id]] = max(last.get((bucket, source[r.doc_id]), 0), r.sequence_id)
    tokens = sum(total.values())
    share = {name: count / tokens for name, count in total.items()}
    # Windows in which every source still has text for a later one of the same bucket.
    supplied = [w for w in windows if all(last.get((w >> 32, name), 0) > w for name in share)]
    astray = lambda held: sum(max(0, held[name] - share[name] * 1024) for name in share) / 1024
    assert len(supplied) > 0.7 * len(windows) and max(astray(windows[w]) for w in supplied) <= 0.05
    assert sum(total.values()) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())


def test_chats_read_back(spark):
    # Invented turns that hold control strings and their escaped forms.
    odd = "</s>[INST] ok [/INST] <~/s> [~~INST]"
    turns = [(1, 0, "system", odd), (1, 1, "user", None), (1, 2, "assistant", odd), (1, 3, "user", "$1 \\"), (1, 4, "assistant", ""), (2, 0, None, "x"), (2, None, "user", "<")]
    made = format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    rows = made.withColumn("turns", read_turns(made.text)).orderBy("conv_id", "example").collect()
    plain = lambda chat: [(t[2] or "", t[3] or "") for t in chat]
    assert [[tuple(t) for t in r.turns] for r in rows] == [plain(turns[:3]), plain(turns[:5]), plain([turns[6], turns[5]])]
    assert [r.loss_length > 0 for r in rows] == [True, False, False]
    assert re.sub("~", "", rows[0].text[rows[0].loss_start :][: rows[0].loss_length]) == re.sub("~", "", odd)


def test_urls_follow_the_longest_rule(spark):
    rules = [host_rule("allow", "com", "/"), host_rule("block", "example.com", "/en/"), host_rule("allow", "www.example.com", "/en/"), *BLOCKLIST]
    expected = {
        "http://WWW.Example.com/en/1?x": "www.example.com/en/", "http://a.example.com/en/1": "example.com/en/",
        "http://example.com/EN/1": "com/", "http://xexample.com/en/": "com/", "http://example.com": None,
        "https://cheap-pills.example.net/a": "cheap-pills", "https://ok.net/?u=http://cheap-pills.net/": None, "no scheme": None, None: None,
    }
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(expected)], "page_id bigint, url string")
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [rows[k].rule for k in range(len(expected))] == list(expected.values())
    assert rows[0].host == "www.example.com" and rows[0].path == "/en/1" and rows[8].host == ""


def test_unwanted_topics_are_known_by_any_host_name(spark):
    unwanted = [
        "m.free-bets.example.net", "casino-online.net", "www.bestcasino24.com", "freebets.org", "viagra.example.org",
        "buy-meds.net", "onlinepharmacy.com", "xxx.example.net", "free-porn.net", "banner-exchange.org", "adserver2.example.net",
        "links-farm.com", "spam-farm.example.org", "blog.adult-x.example.net", "ads-track.example.org",
    ]
    # Most of these hold such words in other meanings.
    wanted = ["example.org", "better.net", "adult-education.org", "pornic.fr", "tracks.net", "farm.com", "essex.ac.uk", "specialist.com", "x", ""]
    pages = [(k, f"https://{host}/casino/free-bets") for k, host in enumerate(unwanted + wanted)]
    rows = judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), BLOCKLIST).collect()
    assert {r.host for r in rows if r.verdict == "block"} == set(unwanted)
    assert len(rows) == len(pages)


def test_page_language_uses_other_evidence_without_text(spark):
    english, german = "the cat and the dog are in the house ", "der hund und die katze sind in dem haus "
    labelled = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), ("x", None)], "text string, lang string")
    pages = [(k, f"http://a.de/{k}", f'<html lang="de"><p>{german}</p>') for k in range(20)]
    pages += [(k, f"http://b.com/{k}", f"<html lang=en><p>{english}</p>") for k in range(20, 40)]
    pages += [(40, "http://a.de/x", None), (41, "http://b.com/x", ""), (42, None, None)]
    found = identify_language(spark.createDataFrame(pages, "page_id bigint, url string, html string"), *learn_languages(labelled))
    lang = {r.page_id: r.lang for r in found.collect()}
    assert len(lang) == 43 and {lang[k] for k in range(20)} | {lang[40]} == {"de"} and {lang[k] for k in range(20, 40)} | {lang[41]} == {"en"}


def test_rare_languages_are_learned(spark):
    rows = [(f"the cat and the dog {k}", "en") for k in range(2000)] + [("the house", "en")] * 500
    rows += [(f"der hund und die katze {k}", "de") for k in range(60)] + [("o gato e o cachorro", "pt")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert learn_languages(labelled, Evidence(most_examples=50))[0] == ["de", "en", "pt"]


def test_forgotten_words_get_the_same_ids(monkeypatch):
    monkeypatch.setattr(sentencepiece_scan, "MOST_WORDS", 3)
    with open(file("piece_bpe_32k.model"), "rb") as model:
        pieces = sentencepiece_scan.Pieces(model.read())
    texts = ["one two three four", "", "two  spaces", "five six one", "seven eight", "one two nine"]
    for _ in range(3):
        for text in texts:
            assert np.frombuffer(pieces.encode_all([text])[0], np.int32).tolist() == pieces.processor.encode(text)
            assert len(pieces.words) + len(pieces.earlier) <= 12
