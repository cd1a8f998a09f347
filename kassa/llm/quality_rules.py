"""Quality rules whose cutoffs adapt to each language and source.

Every whole text is measured once. The shares that mark junk (symbols, repeated lines,
repeated phrases, odd word lengths) are summarised per language and source as mergeable
quantile sketches; a document is rejected when one of its shares lies far outside the bulk
of its own group. Junk lies above the clean texts, so the bulk is read from the median and
below, which junk hardly moves while it is the smaller part. A source that is mostly junk is
held near its language's cutoffs, and groups too small to tell use those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store
from kassa.llm.words import BEGINS_CHAR, IS_SPACE, SPACES, Words, hash_words, per_text, slices, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
# Words repeated as phrases, without those of a few repeated lines.
PHRASES = "n_phrase_words"
# Repeated lines that any good text may have, such as a heading or a closing line.
FEW_LINES = 2
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LINE_SPACES = SPACES.decode()

# Shares compared with the group, each with the least distance that counts as far.
SHARES = {
    "symbol_share": ("n_symbols / word_chars", 0.05),
    "dup_line_share": (f"if(n_dup_lines > {FEW_LINES}, n_dup_lines, 0) / n_lines", 0.20),
    "repeat_share": (f"{PHRASES} / n_words", 0.15),
    "word_length": ("word_chars / n_words", 2.0),
}


@dataclass(frozen=True)
class QualityLimits:
    """Fixed base rules, and how the adaptive cutoffs are drawn.

    A cutoff lies above the median by ``spreads`` times the distance from the lowest tenth to
    the median, and never by less than the share's own least distance. A source's cutoff is at
    most that least distance above its language's. Groups with fewer than ``least_group``
    measured documents use their language's cutoffs.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    spreads: float = 6.0
    least_group: int = 100
    sketch_size: int = 400


def _repeated(words: Words, texts: int) -> np.ndarray:
    """Per text, the words in three-word windows that occur twice or more in it."""
    codes, at = windows(words, 3)
    # The text takes part in the code, so only windows of one text are equal.
    codes = codes + words.text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(codes)
    ranked = codes[order]
    same = ranked[1:] == ranked[:-1]
    again = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    inside = np.zeros(len(words.text) + 2, bool)
    for k in range(3):
        inside[again + k] = True
    return np.bincount(words.text[inside[: len(words.text)]], minlength=texts)


def _measure(texts: list[str | None]) -> np.ndarray:
    """One column per measure and one for ``PHRASES``, one row per text."""
    out = np.zeros((len(texts), len(MEASURES) + 1), np.int64)
    for first, raw in slices(texts):
        words = hash_words(raw)
        rows = out[first : first + len(raw)]
        rows[:, 0] = np.bincount(words.text, minlength=len(raw))
        rows[:, 1] = per_text((BEGINS_CHAR & ~IS_SPACE)[words.data], words)
        rows[:, 2] = per_text(IS_SYMBOL[words.data], words)
        once = {}
        for k in range(len(raw)):
            lines = [x for x in (texts[first + k] or "").split("\n") if x.strip(LINE_SPACES)]
            different = dict.fromkeys(lines)
            rows[k, 3] = len(lines) - len(different)
            rows[k, 5] = len(lines)
            if 0 < rows[k, 3] <= FEW_LINES:
                once[k] = "\n".join(different).encode("utf-8")
        rows[:, 4] = rows[:, 6] = _repeated(words, len(raw))
        if once:
            rows[list(once), 6] = _repeated(hash_words(list(once.values())), len(once))
    return out


def measure_texts(docs: DataFrame, text_col: str = "text", keep_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep_cols`` of ``docs`` with the measures of each whole text; a null text has none.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to
    an earlier line, ``n_repeat_words`` the words in three-word windows that occur twice or
    more in the text. ``n_phrase_words`` is the same without the copies of repeated lines if
    there are one or two of them.
    """
    source = docs.select(*keep_cols, F.col(text_col).alias("_text"))
    schema = T.StructType(source.schema.fields[:-1] + [T.StructField(m, T.LongType()) for m in (*MEASURES, PHRASES)])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measure(batch.column(batch.num_columns - 1).to_pylist())
            columns = batch.columns[:-1] + [pa.array(found[:, k]) for k in range(found.shape[1])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(measured, schema)


def _cutoffs(sketches: DataFrame, limits: QualityLimits, suffix: str) -> DataFrame:
    """The highest accepted value of each share, from one quantile sketch per group."""
    out = []
    for name, (_, least) in SHARES.items():
        low, middle = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.1, 0.5))
        out.append((middle + F.greatest(F.lit(limits.spreads) * (middle - low), F.lit(least))).alias(f"{name}{suffix}"))
    return sketches.select("_lang", "_source", "_documents", *out)


def judge_quality(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``, ``lang``, ``source``): its
    measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeat_percent``
    per cent of the words repeated. A document that passes is ``kept`` unless one of its
    shares lies beyond its group's cutoff; one or two repeated lines and the phrases in them
    do not count there. Null languages and sources form groups of their
    own. Null and empty texts fail; an empty table gives an empty result.
    """
    measured = measure_texts(docs, keep_cols=("doc_id", "lang", "source")).select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("_lang"),
        F.coalesce("source", F.lit("")).alias("_source"),
        *MEASURES,
        PHRASES,
        (
            (F.col("n_words") < limits.least_words)
            | (100 * F.col("n_repeat_words") > limits.most_repeat_percent * F.col("n_words"))
        ).alias("base_failed"),
    )
    measured = store(measured, "quality-measures")
    shares = measured.where(~F.col("base_failed")).select(
        "_lang", "_source", *[F.expr(share).alias(name) for name, (share, _) in SHARES.items()]
    )
    by_source = store(
        shares.groupBy("_lang", "_source").agg(
            F.count(F.lit(1)).alias("_documents"),
            *[F.kll_sketch_agg_double(name, F.lit(limits.sketch_size)).alias(name) for name in SHARES],
        ),
        "quality-sketches",
    )
    by_lang = by_source.groupBy("_lang").agg(
        F.lit("").alias("_source"),
        F.sum("_documents").alias("_documents"),
        *[F.kll_merge_agg_double(name).alias(name) for name in SHARES],
    )
    own = _cutoffs(by_source, limits, "_own")
    common = _cutoffs(by_lang, limits, "_lang_wide").drop("_source", "_documents")
    enough = F.col("_documents") >= limits.least_group
    most = []
    for name, (_, least) in SHARES.items():
        wide = F.col(f"{name}_lang_wide")
        most.append(F.when(enough, F.least(f"{name}_own", wide + least)).otherwise(wide).alias(f"most_{name}"))
    cutoffs = store(own.join(common, "_lang").select("_lang", "_source", *most), "quality-cutoffs")
    beyond = F.lit(False)
    for name, (share, _) in SHARES.items():
        beyond = beyond | F.coalesce(F.expr(share) > F.col(f"most_{name}"), F.lit(False))
    return measured.join(cutoffs, ["_lang", "_source"], "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~beyond).alias("kept")
    )
