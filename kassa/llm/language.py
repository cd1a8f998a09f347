"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

The text gives a likelihood for every language. The language that the markup declares, the
suffix of the address and the host add theirs: how often each goes with a language is counted
over all pages, weighted by what their texts say. A host with few pages leans on its domain,
and a domain with few pages on the whole collection.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store

MARKUP = re.compile(r"(?si)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
BUCKETS = 1 << 15
_PLAIN = np.frombuffer(bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)), np.uint8)


@dataclass(frozen=True)
class Evidence:
    """``most_examples``: different labelled texts per language, about so many at most, those
    with the smallest hashes.
    ``text_weight``: trigrams that a text counts as at most, since neighbours are not
    independent. ``smoothing``: pages that a wider group counts as in a narrower one."""

    most_examples: int = 5000
    text_weight: float = 40.0
    smoothing: float = 5.0


def _trigrams(text: str | None) -> np.ndarray:
    data = _PLAIN[np.frombuffer(f" {text or ''} ".lower().encode("utf-8"), np.uint8)].astype(np.uint32)
    code = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]
    return (code * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


def learn_languages(labelled: DataFrame, evidence: Evidence = Evidence()) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram bucket in each, from ``labelled``
    (``text``, ``lang``). Every language with a text takes part, however rare. Rows without a
    language are left out."""
    rows = labelled.where(F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    # One row per language. Hashes are spread evenly, so a share of their range is that share of the texts.
    sizes = rows.groupBy("lang").agg(F.count_distinct("hash").alias("texts")).collect()
    upto = [(row.lang, min(2**63 - 1, 2**64 * evidence.most_examples // row.texts - 2**63)) for row in sizes]
    limits = labelled.sparkSession.createDataFrame(upto, "lang string, upto bigint")
    drawn = rows.join(F.broadcast(limits), "lang").where(F.col("hash") <= F.col("upto"))
    sample = drawn.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                bucket, n = np.unique(_trigrams(text), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(bucket), pa.array(n)], names=["lang", "bucket", "n"])

    found = sample.mapInArrow(counted, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # at most BUCKETS rows per language
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[[languages.index(lang) for lang in table["lang"].to_pylist()], table["bucket"].to_numpy()] += table["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_language(
    pages: DataFrame, languages: list[str], model: np.ndarray, evidence: Evidence = Evidence(), id_col: str = "page_id"
) -> DataFrame:
    """One row per row of ``pages`` (id, ``url``, ``html``): its id, ``lang``, ``probability``,
    and ``text_lang``, the language that the text alone suggests.

    A page without text, declaration or address gets the commonest language of the rest. Null
    columns are missing evidence. Without any known language, all but the id is null. An empty table
    gives an empty result.
    """
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select(id_col, none.alias("lang"), none.cast("double").alias("probability"), none.alias("text_lang"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#:]*)", 1))
    source = pages.select(
        F.col(id_col).alias("id"),
        host.alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        F.col("html"),
    )
    fields = source.schema.fields[:3] + [T.StructField("text_log", T.ArrayType(T.DoubleType()))]
    most = evidence.text_weight

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for page in batch.column(3).to_pylist():
                codes = _trigrams(html.unescape(MARKUP.sub(" ", page or "")))
                logs.append((model[:, codes].mean(axis=1) * min(len(codes), most) if len(codes) else np.zeros(len(model))).tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(logs, pa.list_(pa.float64()))], names=["id", "host", "declared", "text_log"]
            )

    rows = source.mapInArrow(read, T.StructType(fields)).withColumn("row", F.monotonically_increasing_id())
    top = F.array_max("text_log")
    scale = F.aggregate("text_log", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    names = F.array(*[F.lit(name) for name in languages])
    each = rows.select(
        "row", "id", "host",
        F.substring_index("host", ".", -2).alias("domain"),
        F.substring_index("host", ".", -1).alias("suffix"),
        "declared",
        F.explode(F.arrays_zip(names.alias("lang"), F.transform("text_log", lambda x: x - top - F.log(scale)).alias("log"))).alias("l"),
    ).select("row", "id", "host", "domain", "suffix", "declared", F.col("l.lang").alias("lang"), F.col("l.log").alias("log"))
    each = store(each, "language-texts")

    m = F.lit(evidence.smoothing)
    by_host = store(
        each.groupBy("host", "domain", "suffix", "declared", "lang").agg(F.sum(F.exp("log")).alias("n")), "language-counts"
    )
    whole = by_host.groupBy("lang").agg(F.sum("n").alias("n_all"))
    total = float(whole.agg(F.sum("n_all")).first()[0] or 1.0)

    def within(group: str) -> DataFrame:
        """Pages of each language in each ``group``, next to all pages of the group."""
        held = by_host.groupBy(group, "lang").agg(F.sum("n").alias(f"n_{group}"))
        sums = held.groupBy(group).agg(F.sum(f"n_{group}").alias(f"all_{group}"))
        return held.join(sums, group)

    domain_share = (F.col("n_domain") + m * F.col("n_all") / total) / (F.col("all_domain") + m)
    priors = (
        by_host.select("host", "domain").distinct()
        .join(within("domain").join(whole, "lang").select("domain", "lang", domain_share.alias("wider")), "domain")
        .join(within("host"), ["host", "lang"])
        .select("host", "lang", F.log((F.col("n_host") + m * F.col("wider")) / (F.col("all_host") + m)).alias("prior"))
    )

    def given(clue: str) -> DataFrame:
        """Log-probability of each value of ``clue`` in each language."""
        chance = (F.col(f"n_{clue}") + m * F.col(f"all_{clue}") / total) / (F.col("n_all") + m)
        return within(clue).join(whole, "lang").select(clue, "lang", F.log(chance).alias(f"log_{clue}"))

    score = F.col("log") + F.col("prior") + F.col("log_declared") + F.col("log_suffix")
    judged = (
        each.join(store(priors, "language-hosts"), ["host", "lang"])
        .join(store(given("declared"), "language-declared"), ["declared", "lang"])
        .join(store(given("suffix"), "language-suffixes"), ["suffix", "lang"])
        .select("row", "id", "lang", "log", score.alias("score"))
        .groupBy("row")
        .agg(
            F.first("id").alias(id_col),
            F.max_by("lang", F.struct("score", "lang")).alias("lang"),
            F.max("score").alias("best"),
            F.collect_list("score").alias("scores"),
            F.max_by("lang", F.struct("log", "lang")).alias("text_lang"),
        )
    )
    mass = F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best")))
    return judged.select(id_col, "lang", (1 / mass).alias("probability"), "text_lang")
