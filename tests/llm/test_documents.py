"""Document operators against brute force, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import pytest

from kassa.llm.exact_dedup import exact_duplicates
from kassa.llm.near_dedup import Similarity, near_duplicates
from kassa.llm.quality_rules import judge_quality
from kassa.llm.secrets import Automaton, Formats, Learning, Ordinary, find_secrets, find_spans, learn_formats, redact_secrets
from kassa.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, node string, ids int"


def documents(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    rows = [(k, text, None if k % 7 == 0 else "en", "a" if k % 3 else None, "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def edited_texts(groups, copies, seed=3):
    """Groups of copies with a growing number of changed words, and odd texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    texts = [None, "", "  \n ", "one two", "One TWO", "one two three four five", "é" * 50, "x " * 3000]
    for _ in range(groups):
        base = [word() for _ in range(120)]
        for k in range(copies):
            text = list(base)
            for _ in range(k % 6):
                text[draw.randrange(len(text))] = word()
            texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize(("groups", "copies"), [(12, 6), (1, 130)])
def test_near_duplicates_match_all_pairs(spark, groups, copies):
    texts = edited_texts(groups, copies)
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(documents(spark, texts), Similarity(percent=85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))
    }


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = [None, "", "a", "a ", "A", "a", "b" * 100_000, "b" * 100_000] + ["same"] * 200
    plain = [text or "" for text in texts]
    last = {text: k for k, text in enumerate(plain)}
    count = Counter(plain)
    rows = exact_duplicates(documents(spark, texts)).collect()
    assert {tuple(r) for r in rows} == {
        (k, last[t], count[t], last[t] == k, hashlib.sha256(t.encode()).hexdigest()) for k, t in enumerate(plain)
    }


def test_exact_duplicates_with_one_opening_repeated_and_missing_ids(spark):
    texts = [f"{'the same opening ' * 10}{k % 700}" for k in range(2000)]
    rows = [(None if k % 50 == 0 else k // 2, text) for k, text in enumerate(texts)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), keep="smallest").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = {}
    for doc, text in rows:
        ids.setdefault(digest(text), []).append(doc)
    least = {text: min((doc for doc in docs if doc is not None), default=None) for text, docs in ids.items()}
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter((doc, digest(text)) for doc, text in rows)
    assert all((r.keep_id, r.group_size) == (least[r.text_sha256], len(ids[r.text_sha256])) for r in found)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(ids.keys())


def test_quality_measures_match_a_plain_count(spark):
    texts = [None, "", "a b c a b c d", "# x <y>\n\n# x <y>\nz", "é ü\x0bö", "w\n" * 9] + edited_texts(3, 3)
    rows = {r.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        row = rows[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def quality_text(draw, symbols=0):
    """60 different words made up for the test, ``symbols`` of them marks of eight symbols."""
    words = ["".join(draw.choices("abcdefghijklmnop", k=8)) for _ in range(60 - symbols)]
    words += ["".join(draw.choices("#*$%&|<>", k=8)) for _ in range(symbols)]
    draw.shuffle(words)
    return " ".join(words)


def test_a_large_share_of_junk_does_not_raise_the_cutoffs(spark):
    draw = random.Random(4)
    # Source: clean texts, junk texts, symbol words in its clean texts (4 of 60 are 7%).
    sources = {"mixed": (180, 120, 0), "junk": (30, 120, 0), "marks": (150, 0, 4), "clean": (300, 0, 0)}
    rows, junk = [], set()
    for source, (clean, bad, marks) in sources.items():
        for k in range(clean + bad):
            if k >= clean:
                junk.add(len(rows))
            rows.append((len(rows), quality_text(draw, marks if k < clean else draw.randrange(8, 30)), "en", source))
    judged = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == junk


def test_a_few_repeated_lines_do_not_reject_a_short_text(spark):
    draw = random.Random(6)

    def text(repeats):
        """Three lines of 30 words and a line of nine words, which comes again ``repeats`` times."""
        line = " ".join(quality_text(draw).split()[:9])
        body = [" ".join(quality_text(draw).split()[:30]) for _ in range(3)]
        return "\n".join([line, *(part for k in range(3) for part in [body[k]] + [line] * (k < repeats))] + [line] * (repeats - 3))

    texts = [quality_text(draw) for _ in range(150)] + [text(1), text(2), text(3), text(5)]
    rows = [(k, t, "en", "a") for k, t in enumerate(texts)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert {r.doc_id: r.n_dup_lines for r in judged if r.doc_id >= 150} == {150: 1, 151: 2, 152: 3, 153: 5}
    assert {r.doc_id for r in judged if not r.kept} == {152, 153} and not any(r.base_failed for r in judged)


def test_secrets_are_found_and_redacted(spark):
    draw = random.Random(5)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    # Invented credentials.
    texts = [f'use token = "{key(40)}" here' for _ in range(60)]
    texts += [None, "", "Secret: short", "PASSWORD=hunter2000", "AKIA" + "Z9" * 8, "card 4111111111111111", "plain words only"]
    docs = documents(spark, texts)
    formats = learn_formats(docs)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs, formats).collect()}
    assert found[0] == [("assign", 4, 53), ("hex", 13, 53)]
    assert [found[k] for k in range(60, 67)] == [[], [], [], [("assign", 0, 19)], [("access", 0, 20)], [], []]
    cleaned = {r.doc_id: r for r in redact_secrets(docs, formats).collect()}
    assert cleaned[0].text == 'use [secret]" here' and cleaned[60].text is None and cleaned[66].text == texts[66]
    assert cleaned[0].asDict().keys() == set(docs.columns)


def test_learned_formats_find_secrets_without_a_name(spark):
    draw = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = lambda n, chars=letters + "0123456789": "".join(draw.choices(chars, k=n))
    syllables = ["the", "ing", "ver", "con", "tion", "al", "re", "der", "en", "sta"]
    words = ["".join(draw.choices(syllables, k=4)) for _ in range(3000)]
    prose = lambda: " ".join(draw.choices(words, k=30))
    # Invented credentials: named ones to learn from, then bare ones of other lengths and characters.
    texts = [f"{prose()} token={key(20)}.{key(8)} {prose()}." for _ in range(400)]
    bare = [key(20, letters) for _ in range(50)] + [key(12) for _ in range(50)] + [f"{key(20)}.{key(8)}" for _ in range(50)]
    texts += [f"{prose()} {secret}. {prose()}" for secret in bare]
    plain = [f"{prose()}, 2024-05-17, {words[0].capitalize()} {words[1].upper()} élan{words[2]}é 4111111111111111" for _ in range(100)]
    docs = documents(spark, texts + plain)
    rows = {r.doc_id: r.spans for r in find_secrets(docs, learn_formats(docs)).collect()}
    assert all([s.kind for s in rows[k]] == ["assign"] for k in range(400))
    found = [[texts[k][s.start : s.end] for s in rows[k]] == [bare[k - 400]] for k in range(400, 550)]
    assert sum(found) >= 145
    assert not any(rows[k] for k in range(550, 650))


def test_many_secrets_in_one_text_take_linear_time():
    # Invented credentials.
    text = "token=abcdef123 plainword\n" * 200_000
    formats = Formats([Automaton(["abcdef123"] * 20, Learning())], Ordinary(["plainword"]), Learning())
    started = time.perf_counter()
    assert len(find_spans(text, formats)) == 200_000
    assert time.perf_counter() - started < 30


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(9)
    plain = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    insults = ["scum", "moron", "clown"]
    texts = [" ".join(draw.choices(plain, k=40) + (draw.choices(insults, k=3) if k % 5 == 0 else [])) for k in range(800)]
    docs = documents(spark, texts + [None, ""]).select("doc_id", "text")
    labelled = docs.where("doc_id < 600").selectExpr("doc_id", "text", "cast(doc_id % 5 = 0 as int) toxic")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(labelled)).collect()}
    right = sum((scores[k] >= 0.5) == (k % 5 == 0) for k in range(600, 800))
    assert right >= 196 and scores[800] == scores[801] < 0.5


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    assert near_duplicates(docs).count() == exact_duplicates(docs).count() == judge_quality(docs).count() == 0
    assert find_secrets(docs, learn_formats(docs)).count() == 0
    weights = learn_toxicity(docs.selectExpr("doc_id", "text", "1 toxic"))
    assert score_toxicity(docs, weights).count() == 0
