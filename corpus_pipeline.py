"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes a SparkSession, the previous stage's documents and the dataset directory. Its
output is materialized as Parquet and read back as the next stage's input. All stages but the last
preserve their input columns, including any extra ones, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dialtone.llm.decontamination.leaks import drop_contaminated
from dialtone.llm.language.identify import fit_language_model, filter_by_language_score
from dialtone.llm.mixing import build_capped_targets, mix_sources
from dialtone.llm.queries import load_word_vocabulary
from dialtone.llm.simhash import drop_near_duplicates
from dialtone.llm.tables import read_corpus_table, read_documents
from dialtone.llm.tokens.output import (
    file_order_columns,
    token_checksums,
    write_token_files,
)
from dialtone.session import materialize_table, scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and filter by language score.

    Drops texts that are null, contain no letters or match no language.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample oversized sources and interleave all sources. Null counts as its own source."""
    return mix_sources(docs, build_capped_targets(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the mix's stored order and return their per-document checksums.

    The files are left in a new ``tokens-*`` directory under the shared directory. Null texts are
    treated as empty.
    """
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, load_word_vocabulary(), order=file_order_columns()
    )
    return token_checksums(spark, output_dir)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
