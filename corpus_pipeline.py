"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``. ``run`` writes every stage's result
to the shared folder and hands the table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm.decontamination import find_benchmark_passages, is_contaminated
from ladderflow.llm.language import UNDETERMINED, fit_languages, has_letter, with_language
from ladderflow.llm.line_dedup import remove_repeated_lines
from ladderflow.llm.occurrences import free_name
from ladderflow.llm.packing import pack_documents
from ladderflow.llm.queries import tokenizer_file
from ladderflow.llm.simhash import near_duplicate_groups
from ladderflow.sources.tables import checkpointed


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go.

    Without any labelled document no language can be learned, and all documents with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    language = free_name(docs, "_language")
    found = with_language(docs, model, into=language)
    return found.where(F.col(language)["lang"] != UNDETERMINED).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat, three in a row, what came before; ``n_chars`` follows the text."""
    cut = remove_repeated_lines(docs, into=free_name(docs, "_removed"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest number.

    A row is known by its number and text, so rows without a number or with a
    repeated one are judged one by one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"))
    name = free_name(docs, "_row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, row).join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    result = free_name(docs, "_found")
    found = find_benchmark_passages(docs, benchmark, into=result)
    return found.where(~is_contaminated(F.col(result))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
