"""The operators applied to stored tables, each returning compact digests of its output.

``location`` is a folder with one Parquet table per name (``documents``, ``labels``, ``pages``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.alignment import align_tokens, score_links
from kassa.llm.chat import format_chats, read_turns, unescape
from kassa.llm.exact_dedup import exact_duplicates
from kassa.llm.language import identify_language, learn_languages
from kassa.llm.lexical_search import search
from kassa.llm.licences import scan_licences
from kassa.llm.near_dedup import Similarity, near_duplicates
from kassa.llm.packing import pack
from kassa.llm.quality_rules import judge_quality
from kassa.llm.secrets import PATTERNS, find_secrets, learn_formats, spans_text
from kassa.llm.sentencepiece_scan import decode, encode
from kassa.llm.storage import store
from kassa.llm.toxicity import learn_toxicity, score_toxicity
from kassa.llm.url_filter import BLOCKLIST, Rule, host_rule, judge_urls

# Host and path rules that hold before the blocklist of unwanted hosts.
SITE_RULES: tuple[Rule, ...] = (
    host_rule("allow", "com", "/"),
    host_rule("block", "example.com", "/en/"),
    host_rule("allow", "www.example.com", "/en/"),
    host_rule("block", "net", "/es/"),
    host_rule("block", "net", "/fr/"),
)
# One labelled document in five is kept out of training.
FOLDS = 5


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, from labels of the documents that are not held out."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = table(spark, location, "labels").select("doc_id", "toxic").where(~held_out)
    weights = learn_toxicity(docs.join(labels, "doc_id"))
    scores = score_toxicity(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles or more."""
    return near_duplicates(table(spark, location, "documents"), Similarity(percent=85))


def exact_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each stays."""
    return exact_duplicates(table(spark, location, "documents"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return judge_quality(table(spark, location, "documents"))


def sentencepiece_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Per document: number of SentencePiece ids and chunks, a digest of the ids, and the digest
    and equality of the text decoded from them. Repeated and null ids give a row each."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = table(spark, location, "documents").select(F.struct("doc_id", digest).alias("doc_id"), "text")
    model = vocabulary("piece_bpe_32k.model")
    encoded = store(encode(docs, model), "encoded-documents")
    sizes = encoded.groupBy("row").agg(
        F.first("doc_id").alias("doc"),
        F.sum(F.size("ids")).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_chunks"),
        # Order within the text counts through the chunk number.
        F.sum(F.xxhash64("chunk", "ids").cast("decimal(38,0)")).cast("string").alias("ids_digest"),
    )
    texts = decode(encoded, model).select("row", F.sha2("text", 256).alias("decoded_sha256"))
    same = (F.col("decoded_sha256") == F.col("doc.text_sha256")).alias("same_text")
    return sizes.join(texts, "row").select("doc.doc_id", "n_tokens", "n_chunks", "ids_digest", "decoded_sha256", same)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its training examples: its turns and trained text."""
    examples = format_chats(turns)
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    parts = examples.select(
        "conv_id",
        "example",
        F.length("text").cast("long").alias("chars"),
        F.expr("substring(text, loss_start + 1, loss_length)").alias("trained"),
        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"),
    ).select(
        "conv_id",
        "chars",
        F.struct("example", "trained").alias("trained"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.transform("turns", line)), 256).alias("turns_sha256"),
    )
    whole = F.col("n_turns") >= 0
    from_examples = parts.groupBy("conv_id").agg(
        F.max(F.when(whole, F.col("n_turns"))).alias("n_turns"),
        F.max(F.when(whole, F.col("turns_sha256"))).alias("turns_sha256"),
        F.array_sort(F.collect_list("trained")).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return from_examples.withColumn("trained", F.concat_ws("", F.transform("trained", lambda t: unescape(t["trained"])))).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in every document, by the patterns and by learned formats."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_formats(docs))
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every page, with a text model learned from the documents."""
    languages, model = learn_languages(table(spark, location, "documents"))
    return identify_language(table(spark, location, "pages"), languages, model)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document in training sequences of 4096 tokens, one row per piece."""
    pieces = pack(table(spark, location, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the address of every page, with the site rule that it follows, if any."""
    judged = judge_urls(table(spark, location, "pages"), SITE_RULES + BLOCKLIST)
    site = F.col("rule").isin(*[rule.name for rule in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict")


def benchmark_matches(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, to find leaked benchmark texts."""
    return search(table(spark, location, "documents"), table(spark, location, "benchmark"), top=50)


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how common their links are."""
    docs = table(spark, location, "documents")
    aligned = align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(store(aligned.withColumn("groups", digest), "aligned-documents"))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices and expressions of every document. ``score`` is their burden on reuse."""
    found = scan_licences(table(spark, location, "documents").select("doc_id", "text"))
    always = F.filter("notices", lambda notice: notice["always"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(always).cast("long").alias("n_base"),
        F.array_min(always["word"]).alias("first_word"),
        F.array_max(always["word"]).alias("last_word"),
        joined(always["label"]).alias("base_labels"),
        joined(F.concat(F.col("notices.label"), F.flatten("expressions.labels"))).alias("labels"),
        F.col("burden").alias("score"),
    )
