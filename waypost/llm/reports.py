"""Reports that run each operator with standard settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from waypost.llm.decontamination import find_contamination
from waypost.llm.language import fit_language_model, identify_languages
from waypost.llm.license_templates import BASE_PHRASES
from waypost.llm.licenses import scan_licenses
from waypost.llm.main_text import extract_main_text
from waypost.llm.neighbours import find_nearest_neighbours
from waypost.llm.packing import pack_pieces
from waypost.llm.quotations import format_chats, thread_messages
from waypost.llm.repeats import remove_repeats
from waypost.llm.sharding import shard_documents
from waypost.llm.simhash import find_near_duplicate_groups
from waypost.llm.tables import read_corpus
from waypost.llm.tokens import tokenize_into_chunks
from waypost.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Flag a third of the documents, by ``doc_id`` hash, as held out of language model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a transcript in reply order, with quotations removed."""
    return format_chats(thread_messages(read_corpus(spark, data_dir, "conversations")))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts for 100-byte substring deduplication and a hash of the output."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and top similarity score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, then predict each document's main language and language list."""
    docs = read_corpus(spark, data_dir)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def kd_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    return shard_documents(read_table(spark, data_dir, "documents"), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of each document chunk."""
    docs = read_corpus(spark, data_dir)
    pieces = tokenize_into_chunks(
        docs, default_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
