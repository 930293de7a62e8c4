"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, folder) and returns one small row per document or
page, with digests in place of long texts, so that results are easy to compare
and store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boroughlens import session
from boroughlens.llm import bpe, divergence, exact_dedup, language, line_dedup, packing, quality, simhash, substring_dedup, toxicity, url_rules

#: Which addresses a crawl may use: action, host, path.
CRAWL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Identical documents as SQL.
EXACT_DUPLICATES_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
  doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""

#: Verdicts of CRAWL_RULES as SQL.
URL_VERDICTS_SQL = r"""
WITH u AS (
  SELECT page_id, translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
r(action, host, path) AS (VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/'))
SELECT u.page_id, u.host, u.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
  coalesce(max_by(r.action, length(r.host || r.path)), 'allow') AS verdict
FROM u LEFT JOIN r ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY ALL
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return session.prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _unsigned_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    rows = bpe.encode_documents(_table(spark, folder, "documents"), word_tokenizer(), decoded=True)
    return rows.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's address."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, CRAWL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the passages of lines that stand earlier."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_chunks(docs).select("row.doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    rows = simhash.near_duplicates(_table(spark, folder, "documents"))
    return rows.select("doc_id", _unsigned_hex("fingerprint").alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each one's text, and how many are equal."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    rows = exact_dedup.mark_duplicates(docs, columns=("doc_id", "text_sha256"))
    return rows.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    rows = quality.judge(_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    rows = packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer())
    return rows.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return language.identify(docs, language.fit(docs.where("NOT held_out")), ("doc_id", "held_out"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated windows, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of words lies from the other sources of its language, and its most typical terms."""
    return divergence.audit(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and its offending sentences; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = toxicity.fit(docs.where("NOT held_out"), _table(spark, folder, "labels"))
    rows = toxicity.score(docs, model, ("doc_id", "held_out"))
    return rows.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
