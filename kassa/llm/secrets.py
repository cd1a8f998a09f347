"""Credentials in text: fixed patterns, and formats learned from the credentials they find.

The values that the patterns find are labelled examples. For each label, their prefix tree is
folded into a probabilistic automaton by merging states whose futures do not differ
significantly. Every other string in a text that is made of the same characters is scored: it
counts as a secret when an automaton finds it far likelier than a model of the texts' ordinary
strings does.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from zlib import crc32
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store

# Kind, pattern, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# A text without any of these, in lower case, has no assignment.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEARNED, ORDINARY = "format", "ordinary"
# Strings with the characters and the least length of the values above.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}+")
LEAST = 6
SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


@dataclass(frozen=True)
class Learning:
    """``most_examples``: distinct values per kind that an automaton is learned from, those
    with the smallest hashes. ``most_ordinary``: the same for ordinary strings. ``alpha``:
    significance at which states count as different. ``odds``: how many times likelier a secret is under its format than
    as an ordinary string; about one ordinary string in so many is taken for a secret."""

    most_examples: int = 2000
    most_ordinary: int = 20_000
    alpha: float = 0.01
    odds: float = 100_000


def _symbol(char: str) -> str:
    """Characters are told apart by class; punctuation stands for itself."""
    if char.isdigit():
        return "0"
    if char.isalpha():
        low = "a" if char in "abcdefABCDEF" else "g"
        return low if char.islower() else low.upper()
    return char


# Characters of each class that stands for more than one.
CLASS_SIZE = {"0": 10, "a": 6, "A": 6, "g": 20, "G": 20}


class Automaton:
    """A probabilistic automaton over character classes."""

    def __init__(self, examples: list[str], learning: Learning):
        self.seen, self.ends, self.next, self.passed = [0], [0], [{}], [defaultdict(int)]
        words = ["".join(map(_symbol, example)) for example in examples]
        for word in words:
            state = 0
            self.seen[0] += 1
            for symbol in word:
                self.passed[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.seen)
                    self.seen.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.passed.append(defaultdict(int))
                state = self.next[state][symbol]
                self.seen[state] += 1
            self.ends[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / learning.alpha))
        self._merge_states()

    def _differ(self, x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) > self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.seen[a], self.seen[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.passed[a].keys() | self.passed[b].keys():
                if self._differ(self.passed[a].get(symbol, 0), n, self.passed[b].get(symbol, 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b] and self.next[a][symbol] != self.next[b][symbol]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree ``b`` to state ``a``."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, count in self.passed[b].items():
                self.passed[a][symbol] += count
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    waiting.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        kept, known = [0], {0}
        while True:
            fringe = [(s, x, c) for s in kept for x, c in self.next[s].items() if c not in known]
            if not fringe:
                return
            parent, symbol, state = max(fringe, key=lambda item: self.seen[item[2]])
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                known.add(state)
            else:
                self.next[parent][symbol] = match
                self._fold(match, state)

    def score(self, text: str) -> float:
        """Log-likelihood of the characters; unseen steps make it minus infinity."""
        state, total = 0, 0.0
        for symbol in map(_symbol, text):
            count = self.passed[state].get(symbol, 0)
            if not count:
                return -math.inf
            total += math.log(count / self.seen[state] / CLASS_SIZE.get(symbol, 1))
            state = self.next[state][symbol]
        return total


class Ordinary:
    """Likelihood of each character after the one before it, from ordinary strings.

    Until many examples say otherwise, a string stays within small letters, capitals or digits.
    """

    KINDS = (frozenset("abcdefghijklmnopqrstuvwxyz"), frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), frozenset("0123456789"), frozenset("+/_.=-"))
    CHARACTERS = sorted(frozenset().union(*KINDS))
    STAYS = 0.98
    # Weight of that expectation, in examples.
    EXPECTED = 100

    def __init__(self, examples: list[str]):
        pairs, firsts = Counter(), Counter()
        for example in examples:
            pairs.update(zip(" " + example, example))
            firsts.update(" " + example[:-1])
        self.scores = {}
        for a in [" ", *self.CHARACTERS]:
            kind = next((kind for kind in self.KINDS if a in kind), frozenset())
            others = len(self.CHARACTERS) - len(kind)
            for b in self.CHARACTERS:
                expected = self.STAYS / len(kind) if b in kind else (1 - self.STAYS if kind else 1) / others
                self.scores[a, b] = math.log((pairs[a, b] + self.EXPECTED * expected) / (firsts[a] + self.EXPECTED))

    def score(self, text: str) -> float:
        """Log-likelihood of the characters."""
        return sum(map(self.scores.__getitem__, zip(" " + text, text)))


class Formats:
    """The learned formats and what they are weighed against."""

    MOST_KNOWN = 200_000

    def __init__(self, automata: list[Automaton], ordinary: Ordinary, learning: Learning):
        self.automata, self.ordinary, self.needed = automata, ordinary, math.log(learning.odds)
        self.known: dict[str, bool] = {}

    def evidence(self, text: str) -> float:
        """Logarithm of how many times likelier ``text`` is under the best format than as an ordinary string."""
        best = max((automaton.score(text) for automaton in self.automata), default=-math.inf)
        return best if best == -math.inf else best - self.ordinary.score(text)

    def accept(self, text: str) -> bool:
        """Whether ``text`` has the format of a secret. Answers on short strings are remembered."""
        answer = self.known.get(text)
        if answer is None:
            answer = self.evidence(text) >= self.needed
            if len(text) <= 64:
                if len(self.known) >= self.MOST_KNOWN:
                    self.known.clear()
                self.known[text] = answer
        return answer


def _base(text: str) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, value) of every pattern's matches, in order."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign":
            lower = text.lower()
            if not any(word in lower for word in ASSIGN_WORDS):
                continue
        found += [(m.start(), rank, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def _others(text: str, base: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int]]:
    """Start and end of every candidate that no span of ``base`` touches, in one walk over both."""
    at = covered = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if text[end : end + 1].isalnum() or text[start - 1 : start].isalnum():
            continue  # part of a word with other letters
        while text[end - 1] == "." and end > start:
            end -= 1  # a sentence may end here
        while at < len(base) and base[at][0] < end:
            covered = max(covered, base[at][2])
            at += 1
        if covered <= start and end - start >= LEAST:
            yield start, end


def find_spans(text: str, formats: Formats) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start."""
    base, kinds = _base(text), list(PATTERNS)
    spans = [(start, rank, end) for start, rank, end, _ in base]
    if formats.automata:
        spans += [(start, len(kinds), end) for start, end in _others(text, base) if formats.accept(text[start:end])]
    return [((*kinds, LEARNED)[rank], start, end) for start, rank, end in sorted(spans)]


def learn_formats(docs: DataFrame, learning: Learning = Learning(), text_col: str = "text") -> Formats:
    """One automaton per kind of credential that the patterns find anywhere in ``docs``, and a
    model of the other strings. Without credentials there are no formats, and nothing fits them."""
    smallest = lambda strings: heapq.nsmallest(learning.most_ordinary, strings, key=lambda x: (crc32(x.encode()), x))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, ordinary = list(PATTERNS), set()
        for batch in batches:
            found = set()
            for text in filter(None, batch.column(0).to_pylist()):
                base = _base(text)
                found.update((kinds[rank], value) for _, rank, _, value in base)
                ordinary.update(text[start:end] for start, end in _others(text, base))
                if len(ordinary) > 10 * learning.most_ordinary:
                    ordinary = set(smallest(ordinary))
            columns = list(zip(*found)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["kind", "value"])
        rest = smallest(ordinary)
        yield pa.RecordBatch.from_arrays([pa.array([ORDINARY] * len(rest), pa.string()), pa.array(rest, pa.string())], names=["kind", "value"])

    labelled = docs.select(F.col(text_col)).mapInArrow(values, "kind string, value string").distinct()
    labelled = store(labelled, "secret-values")

    def sample(kind: str, most: int, by: Column) -> list[str]:
        return [row.value for row in labelled.where(F.col("kind") == kind).orderBy(by, "value").limit(most).collect()]

    examples = [sample(kind, learning.most_examples, F.xxhash64("value")) for kind in PATTERNS]
    automata = [Automaton(words, learning) for words in examples if words]
    others = sample(ORDINARY, learning.most_ordinary, F.crc32("value"))
    # Secrets without a name are among them: leave out what looks like one to a model of the other half.
    halves = others[::2], others[1::2]
    judges = [Formats(automata, Ordinary(half), learning) for half in reversed(halves)]
    ordinary = [text for half, judge in zip(halves, judges) for text in half if not judge.accept(text)]
    return Formats(automata, Ordinary(ordinary), learning)


def find_secrets(docs: DataFrame, formats: Formats, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row of ``docs`` with ``spans``: kind, start and end (exclusive) of every
    secret in its whole text, in characters. Null and empty texts have none. An empty table gives
    an empty result."""
    source = docs.select(id_col, text_col)
    schema = T.StructType([source.schema[0], T.StructField("spans", SPANS)])
    as_arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text or "", formats)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, as_arrow)], names=schema.names)

    return source.mapInArrow(found, schema)


def redact_secrets(docs: DataFrame, formats: Formats, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; null texts stay null. An
    empty table gives an empty result."""

    def clean(text: str | None) -> str | None:
        parts, upto = [], 0
        for _, start, end in find_spans(text or "", formats):
            if start >= upto:
                parts += [text[upto:start], mark]
            upto = max(upto, end)
        return "".join(parts) + text[upto:] if parts else text

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, text_col, texts)

    return docs.mapInArrow(cleaned, docs.schema)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
