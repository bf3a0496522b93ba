"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input schema.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row with
the maximum text. Other columns may be null or have any name. Texts are never truncated, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from waypost.llm.decontamination import decontaminate
from waypost.llm.language import fit_language_model, filter_by_language
from waypost.llm.packing import pack_pieces
from waypost.llm.repeats import strip_repeats
from waypost.llm.reports import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    default_tokenizer_path,
    is_held_out,
)
from waypost.llm.simhash import drop_near_duplicates
from waypost.llm.tables import read_corpus
from waypost.llm.tokens import tokenize_into_chunks
from waypost.session import build_session
from waypost.sources.scratch import Workspace
from waypost.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model and keep documents written at least half in the labelled languages.

    Drops texts that are null, empty or have no letters. Drops all rows if none has a ``lang``.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and recompute ``n_chars``.

    Drops documents whose resulting text is empty or null.
    """
    stripped_df = strip_repeats(docs, length=100).filter(col("text") != "")
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text produces only the end-of-document token.
    """
    chunks_df = tokenize_into_chunks(
        docs, default_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is materialized as Parquet in the shared scratch directory and read back.
    It is deleted once the next stage has written its own output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        with Workspace() as workspace:
            return workspace.keep(stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare training sequences from documents."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
