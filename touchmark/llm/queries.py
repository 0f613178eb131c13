"""Queries that run the corpus operators with production settings over full tables in an input folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``benchmark.parquet``
(item_id, text), ``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.llm import (
    archives,
    decontamination,
    extraction,
    language,
    ngrams,
    packing,
    periodic_runs,
    quality,
    secret_scan,
    sharding,
    simhash,
    vectors,
)
from touchmark.llm.frames import join_skewed_groups
from touchmark.scratch import pin
from touchmark.sources.store import TableStore

SHARDS = 24
# Documents have no repository column, so treat each one as its own repository, owned by its source.
DOCUMENT_OWNERSHIP = secret_scan.OwnershipConfig(
    owner_col="source", repository_col="doc_id"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``num_folds`` that is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def length_bucket_batches(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's sequences with their length bucket, batch and slot."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), packing.Tokenizer.load(vocabulary)
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output`` as ARC files, convert them to WARC, and read back each page's metadata."""
    index = archives.archive_pages(
        read_table(spark, folder, "pages"), output and f"{output}/archives"
    )
    return archives.read_pages(index).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_sha1 AS payload_digest",
        "record_type",
        "refers_to",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, their spans, and a digest of non-speculative findings.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """
    scanned = secret_scan.scan_secrets(
        read_table(spark, folder, "documents"), DOCUMENT_OWNERSHIP
    )
    kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.speculative
    ]
    verdicts = (
        secret_scan.LIVE,
        secret_scan.SHARED,
        secret_scan.EXAMPLE,
        secret_scan.PLACEHOLDER,
    )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def to_match_span(finding: Column) -> Column:
        rank = F.array_position(
            F.lit([detector.kind for detector in secret_scan.DETECTORS]), finding.kind
        )
        start = finding.match_start.alias("start")
        end = finding.end.alias("end")
        kind = finding.kind.alias("kind")
        return F.struct(start, rank.alias("rank"), end, kind)

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_match_span))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in verdicts
        ),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the words of 200 pages in synthetic layouts."""
    pages = read_table(spark, folder, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.train_extractor(extraction.labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and margin, using a model trained on 3/4 of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out(4))
    predictions = language.identify_language(
        docs, language.train_language_id_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.margin AS score",
        "language.rejected",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, along with its record size and checksum.

    A record is an 8-byte header followed by the UTF-8 text; a null text has an empty payload. Shards are
    balanced by row count, and changing the shard count reassigns all rows, so ``grown_shard`` is always null.
    """
    payload = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(payload).cast("long") + 8).alias("size"),
        F.crc32(payload).alias("text_crc32"),
    )
    return sharding.assign_shards(records, SHARDS).selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "row_number",
    )


def quality_verdicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the quality metrics table to ``output`` and return it with the current policy applied."""
    metrics = TableStore(spark, output).replace(
        "quality_ledger",
        quality.build_quality_metrics(read_table(spark, folder, "documents")),
    )
    base_failed = (
        F.col("failed_rules").bitwiseAND(quality.rule_bitmask(quality.BASE_RULES)) != 0
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Report the documents and words each quality rule filters out per policy, and its overlap with other rules."""
    return quality.compute_ablations(
        quality.build_quality_metrics(read_table(spark, folder, "documents"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and digest of matched items."""
    scanned = decontamination.with_benchmark_hits(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return scanned.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model on 6/7 of the documents, save it to ``output``, and score every document."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out(7))
    model = ngrams.train_model(docs.filter("NOT held_out"), order=3, folder=output)
    return ngrams.score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "lm.n_tokens",
        "lm.n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"),
        F.col("lm.unigram_log10_probability").alias("base_score"),
        F.col("lm.log10_probability").alias("score"),
        "lm.perplexity",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label and the smallest id in its group."""
    return vectors.similar_vector_groups(
        read_table(spark, folder, "embeddings"), min_cosine=0.93, scope_col="label"
    )


def embedding_link_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the link recall of ``embedding_groups`` on the sample of vectors whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    groups = embedding_groups(spark, folder)
    return vectors.link_recall(
        embeddings,
        groups,
        F.col("vec_id") % 20 == 0,
        min_cosine=0.93,
        scope_col="label",
    )


def embedding_codes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each finite embedding's 8-byte code and quantization error, its label's total error and a codebook digest.

    If ``output`` is set, write the ``codebooks`` table there for decoding the codes and encoding new vectors.
    """
    embeddings = read_table(spark, folder, "embeddings")
    codebooks = vectors.train_codebooks(
        embeddings, parts=8, entries=16, passes=6, scale=4096
    )
    if output:
        TableStore(spark, output).replace(
            "codebooks", vectors.codebook_table(spark, codebooks)
        )
    # Wrap the label in a struct to make the join key null-safe.
    label_key = F.struct("label").alias("label")
    encoded = pin(
        vectors.encode_vectors(embeddings, codebooks).select(
            "vec_id", label_key, "compressed.*"
        )
    )
    label_stats = pin(
        encoded.groupBy("label").agg(
            F.sum("error").alias("label_error"), F.count("*").alias("size")
        )
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel()))
    return join_skewed_groups(encoded, label_stats, "label", "size").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    return describe_runs(read_table(spark, folder, "documents"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Compute the ``document_runs`` summary for any DataFrame with ``doc_id`` and ``text`` columns."""
    runs = F.col("runs")
    with_runs = periodic_runs.find_runs(docs).withColumn(
        "strongest", periodic_runs.most_repeated_run(runs)
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run.first_word, run.length, run.period
        ),
    )
    collapsed = periodic_runs.remove_repeats(F.coalesce("text", F.lit("")), runs)
    single_spaced = F.trim(
        F.regexp_replace(collapsed, r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    return with_runs.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.col("strongest.first_word").alias("start"),
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(single_spaced, 256).alias("collapsed_sha256"),
    )
