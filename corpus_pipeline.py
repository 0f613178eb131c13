"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
Documents have the nullable columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, plus any
extra columns. Every stage except the last preserves its input columns. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.llm import decontamination, language, packing, secret_scan, simhash
from touchmark.llm.frames import unique_column_name
from touchmark.llm.queries import DOCUMENT_OWNERSHIP, read_table
from touchmark.sources.store import TableStore


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the ``lang`` labels and drop documents that clearly match no known language.

    Null and empty texts are dropped. Mixed-language texts are kept, as are texts whose language has two
    labels. If no document is labelled, there is nothing to train on and all rows are kept.
    """
    return language.drop_unidentified(docs, language.train_language_id_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the smallest id. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Rows are checked independently; null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied example values, and recompute ``n_chars`` where the text changed.

    A document's owner is its ``source``. Documents without one do not count towards classifying a value
    as an example. No rows are dropped.
    """
    original_hash_col = unique_column_name(docs, "text_hash")
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_hash_col, F.xxhash64("text")), DOCUMENT_OWNERSHIP
    )
    n_chars = F.when(
        F.xxhash64("text") == F.col(original_hash_col), F.col("n_chars")
    ).otherwise(F.length("text"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, split it into sequences, and assign the sequences to batches by length bucket.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return packing.pack_documents(docs, packing.Tokenizer.load(), with_tokens=True)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage's result is written to ``output``, or to the shared directory by default. If ``output`` is
    given, a ``batches`` table is also written, with each batch as a padded matrix of token ids for training.
    """
    store = TableStore(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.replace(name, stage(spark, docs, sf_dir))
    if output:
        store.replace(
            "batches",
            packing.build_padded_batches(docs, packing.Tokenizer.load().end_id),
        )
    return docs
