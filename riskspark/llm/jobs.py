"""Corpus jobs: each reads full tables from a directory and applies one operator to them.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding), each stored as a Parquet file or directory.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.jaccard_join import group_by_jaccard_similarity
from riskspark.llm.language_id import fit_language_model, identify_languages
from riskspark.llm.license_scan import (
    generate_training_examples,
    fit_license_model,
    scan_licenses,
)
from riskspark.llm.line_dedup import remove_duplicate_lines
from riskspark.llm.mixing import plan_mix, repeating_weights
from riskspark.llm.neighbours import find_nearest_neighbours
from riskspark.llm.packing import pack_pieces, shuffle_rows
from riskspark.llm.span_dedup import remove_duplicate_spans
from riskspark.llm.tokens import tokenize_documents
from riskspark.llm.url_filter import ALLOW, BLOCK, filter_urls

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``input_dir``."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the byte-level tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with at most two copies of each document."""
    return plan_mix(
        docs, repeating_weights(SOURCE_WEIGHTS), total_share=1.5, most_copies=2
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents that are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def judge_page_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or a tree model trained on URLs they label."""
    classified_df = filter_urls(read_corpus_table(spark, input_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def search_embeddings(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product of every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k)


def pack_documents(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and token ID checksum."""
    docs = read_corpus_table(spark, input_dir, "documents")
    chunks_df = tokenize_documents(
        docs, tokenizer_file or default_tokenizer_file(), SEQUENCE_TOKENS
    )
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(shuffle_rows(checksums_df), SEQUENCE_TOKENS)


def deduplicate_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document."""
    return remove_duplicate_spans(
        read_corpus_table(spark, input_dir, "documents")["doc_id", "text"]
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's group and edge count at a word 5-gram Jaccard threshold of 0.75."""
    return group_by_jaccard_similarity(read_corpus_table(spark, input_dir, "documents"))


def mix_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = plan_standard_mix(read_corpus_table(spark, input_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def find_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect licence notices with a classifier that uses corpus text as negative examples."""
    docs = read_corpus_table(spark, input_dir, "documents")
    scanned_df = scan_licenses(
        docs, fit_license_model(generate_training_examples(docs))
    )
    return scanned_df.select("doc_id", "license", "licenses", "notices")


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, input_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "rejected")


def deduplicate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return remove_duplicate_lines(
        read_corpus_table(spark, input_dir, "documents")["doc_id", "text"]
    )
