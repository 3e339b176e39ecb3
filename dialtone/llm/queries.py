"""Queries that run each operator with production settings on a full table in a dataset folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.decontamination.leaks import find_leaks
from dialtone.llm.frames import text_or_empty
from dialtone.llm.language.identify import fit_language_model, identify_languages
from dialtone.llm.mixing import build_capped_targets, schedule_documents
from dialtone.llm.neighbours.index import build_index
from dialtone.llm.neighbours.search import find_nearest_neighbours
from dialtone.llm.pii.kinds import BASE_KINDS
from dialtone.llm.pii.spans import detect_pii
from dialtone.llm.sharding import assign_shards, document_size
from dialtone.llm.simhash import group_near_duplicates
from dialtone.llm.tables import read_corpus_table, read_documents
from dialtone.llm.tokens.output import Vocabulary, token_checksums, write_token_files
from dialtone.llm.warc.archive import read_records, resolve_revisits, write_archive
from dialtone.session import materialize_table, temporary_folder


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").absolute()
    return Vocabulary(f"file:{path}", end_id=2, by_word=True)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise PII per document: base span counts by kind, a base span hash, and all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return detect_pii(read_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        *[count_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS],
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each page's record metadata."""
    folder = f"{temporary_folder(spark, 'warc')}/archive"
    write_archive(read_corpus_table(spark, sf_dir, "pages"), folder)
    pages = resolve_revisits(
        read_records(spark, folder),
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule all documents into a data mix, capping source shares so that none dominates."""
    docs = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return schedule_documents(docs, build_capped_targets(docs)).drop("text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    return find_leaks(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition documents by length, language and source into 24 shards of similar byte size."""
    metadata = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = assign_shards(
        materialize_table(metadata),
        [F.log("size"), F.col("lang"), F.col("source")],
        size=F.col("size"),
        identity=F.col("doc_id"),
        group=F.col("text_hash"),
        shards=24,
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, sf_dir)
    model = fit_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files in ``doc_id`` order, read them back, and return per-document checksums."""
    folder = f"{temporary_folder(spark, 'tokens')}/corpus"
    write_token_files(
        read_corpus_table(spark, sf_dir, "documents"), folder, load_word_vocabulary()
    )
    return token_checksums(spark, folder)
