"""Corpus jobs ``(spark, data_dir) -> DataFrame`` over the tables of a corpus.

``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html) are Parquet datasets in ``data_dir``. Every job works on all rows
and whole texts and returns one row per document, piece, vector or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm.decontamination import find_benchmark_passages, is_contaminated, words_hit
from ladderflow.llm.html_text import with_main_text
from ladderflow.llm.language import fit_languages, with_language
from ladderflow.llm.line_dedup import remove_repeated_lines
from ladderflow.llm.packing import pack_documents
from ladderflow.llm.simhash import fingerprint_text, near_duplicate_groups
from ladderflow.llm.substring_dedup import remove_repeated_passages
from ladderflow.llm.token_files import read_token_files, write_token_files
from ladderflow.llm.toxicity import fit_toxicity, with_toxicity
from ladderflow.llm.url_templates import Rule, judge_urls
from ladderflow.llm.vector_links import link_vectors
from ladderflow.sources.tables import work_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its number's text modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, the items concerned, and the verdict."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, data_dir, "benchmark"), into="found").drop("text")
    result = F.col("found")
    items = F.array_sort(F.transform(result["items"], lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        words_hit(result).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        is_contaminated(result).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    scored = with_toxicity(docs, fit_toxicity(docs, labels), into="score")
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the ``lang`` of two folds in three."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(3) != 1))
    found = with_language(docs.select("doc_id", "text"), model, into="found")
    return found.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document before and after passages of earlier documents are removed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs, into="cut")
    # Texts that lost nothing still have their own white space.
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    docs = _table(spark, data_dir, "documents")
    path = f"{work_root(spark)}/ladderflow/token-files/{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0, vocabulary=50_257)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat three in a row, and how many lines went."""
    return remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor of every vector at a cosine of 0.9."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    docs = _table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = with_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = near_duplicate_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", fingerprint_text().alias("fingerprint"), "component_id")


# Hosts and languages that are wanted or not.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its address alone."""
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")
