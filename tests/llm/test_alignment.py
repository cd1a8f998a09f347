"""Token alignment against plain encoding of whole texts and comparing all their tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kassa.llm import alignment
from kassa.llm.queries import token_alignment, vocabulary

TEXTS = [
    "Plain words, and plain words again.",
    "  two  spaces   and\ttabs \n\n  lines \r\n ends  ",
    "漢字 and 😀😀 smile, naïve cafés — “quotes” ﬁ ①",
    "a stray ▁ mark", "▁", "x▁y z",
    "<|endoftext|> </s> <s> <0x0A> are ordinary text",
    "don't we'll I'm", " no break 　 wide ", "\x00\x01 control \x1c\x1d x", " ", "\n", "a",
    "़ combining é", "z" * 5000, "word " * 3000, None, "", "Plain words, and plain words again.",
]


def brute_force(docs):
    """As the query returns it, from the definitions."""
    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    out, links_of = [], []
    for doc, text in docs:
        whole = f" {text or ''}".encode()
        tokens = []
        ids = a.encode(f" {text or ''}", add_special_tokens=False).ids
        tokens.append([(k, bytes(letters[c] for c in a.id_to_token(k))) for k in ids])
        piece = lambda k: bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
        tokens.append([(k, piece(k)) for k in b.encode(text or "")])
        if not text or any(b"".join(x for _, x in own) != whole for own in tokens):
            out.append([doc, 0, 0, 0, 0, ""])
            links_of.append([])
            continue
        spans = []
        for own in tokens:
            end, kind = 0, []
            for k, x in own:
                kind.append((k, end, end := end + len(x)))
            spans.append(kind)
        cuts = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
        groups, begin = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(k) for k, _, end in kind if begin < end <= cut) for kind in spans))
            begin = cut
        links, low = [], 0
        for k, begin, end in spans[0]:
            while spans[1][low][2] <= begin:
                low += 1
            at = low
            while at < len(spans[1]) and spans[1][at][1] < end:
                links.append((k, spans[1][at][0]))
                at += 1
        out.append([doc, len(spans[0]), len(spans[1]), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()])
        links_of.append(links)
    counts = Counter(link for links in links_of for link in set(links))
    best = {}
    for (k, _), count in counts.items():
        best[k] = max(count, best.get(k, 0))
    return [
        (*row[:5], sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), row[5])
        for row, links in zip(out, links_of)
    ]


def aligned_rows(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS links").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted((tuple(row) for row in token_alignment(spark, folder).collect()), key=str)


def test_tokens_groups_and_links_equal_brute_force(spark, scratch):
    docs = [*enumerate(TEXTS), (3, TEXTS[0]), (None, TEXTS[1]), (None, None)]
    assert aligned_rows(spark, scratch, docs) == sorted(brute_force(docs), key=str)


def test_small_blocks_and_forgotten_sections_change_nothing(spark, sf0001, monkeypatch, scratch):
    docs = [tuple(row) for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").limit(60).collect()]
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)
    assert aligned_rows(spark, scratch, docs) == sorted(brute_force(docs), key=str)
    aligner = alignment.Aligner(*(read(vocabulary(name)) for read, name in ((lambda p: open(p, encoding="utf-8").read(), "byte_bpe_50k.json"), (lambda p: open(p, "rb").read(), "piece_bpe_32k.model"))))
    texts = [text for _, text in docs]
    together = [x[1] for x in aligner.align(texts)]
    monkeypatch.setattr(alignment, "MOST_SECTIONS", 0)
    assert [next(aligner.align([text]))[1] for text in texts] == together


def test_an_empty_table_gives_an_empty_result(spark, scratch):
    assert aligned_rows(spark, scratch, []) == []
