"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns. Null, empty and duplicate rows are handled as documented
by the operators in :mod:`riskspark.llm`, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.sql import quote
from riskspark.llm.expressions import has_words
from riskspark.llm.jaccard_join import drop_near_duplicates
from riskspark.llm.jobs import (
    SEQUENCE_TOKENS,
    default_tokenizer_file,
    plan_standard_mix,
    read_corpus_table,
)
from riskspark.llm.language_id import fit_language_model, identify_languages
from riskspark.llm.line_dedup import remove_duplicate_lines
from riskspark.llm.mixing import mix_documents
from riskspark.llm.packing import pack_pieces
from riskspark.llm.tokens import tokenize_documents
from riskspark.sources.files import unique_name
from riskspark.sources.workspace import resolve_output_folder, scratch_scope


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and nest the rest in a struct to avoid name collisions."""
    passthrough_cols = [
        quote(name) for name in docs.columns if name not in required_cols
    ]
    return docs.select(*required_cols, F.struct(*passthrough_cols).alias("rest"))


def _select_original_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    """Project ``df`` onto the columns of ``docs``, in their original order."""
    return df.select(*map(quote, docs.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language model and fill in missing ``lang`` values.

    The model is trained on the labelled documents. Documents whose text is null or has no letters
    are dropped. If no document is labelled, the result is empty.
    """
    identified_df = identify_languages(
        _pack_passthrough_columns(docs, "text", "lang"), fit_language_model(docs)
    )
    accepted_df = identified_df.filter("NOT rejected")
    return _select_original_columns(
        docs,
        accepted_df.selectExpr("text", "coalesce(lang, lang_pred) AS lang", "rest.*"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves with no words."""
    deduped_df = remove_duplicate_lines(
        _pack_passthrough_columns(docs, "doc_id", "text")
    )
    filtered_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | has_words(F.col("text"))
    )
    n_chars = F.length("text").cast("long")
    return _select_original_columns(
        docs,
        filtered_df.select("doc_id", "text", "rest.*").withColumn("n_chars", n_chars),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights. Upsampled copies keep their ``doc_id``."""
    mixed_df = mix_documents(
        _pack_passthrough_columns(docs, "doc_id", "source"), plan_standard_mix(docs)
    )
    return _select_original_columns(docs, mixed_df.select("doc_id", "source", "rest.*"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per chunk with its token ids and sequence position."""
    chunks_df = tokenize_documents(docs, default_tokenizer_file(), SEQUENCE_TOKENS)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage is materialized as Parquet and read back, in a new directory under ``output_dir``
    (default: ``spark.checkpoint.dir``). A stage's scratch tables are deleted once it is written.
    """
    run_dir = resolve_output_folder(spark, output_dir) / unique_name("corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, start=1):
        path = (run_dir / f"{stage_no}-{name}").path
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
