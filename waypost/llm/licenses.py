"""Licence detection by n-gram diagonal voting, using only built-in Spark functions.

A word n-gram at position p in a document and position q in a template votes for the diagonal
p - q. An exact copy of the template puts all its votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one. Bands of nearby diagonals with enough
votes give candidate spans, which are then verified by word-level edit distance to the template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    inline_outer,
    lag,
    least,
    levenshtein,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from waypost.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from waypost.llm.tables import broadcast_if_small, deduplicate_by_id
from waypost.llm.words import (
    find_words,
    lower_ascii,
    get_ngram_words,
    word_ngram_structs,
)
from waypost.sources.scratch import Workspace, materialize

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_FIRST_WORD_SYMBOL = 0x10000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and all template ``matches`` in ``text``.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template``
    index, its ``label``, and ``similarity`` (1 - word edit distance / template length). Matches are
    sorted by those fields and may overlap. Matching ignores punctuation and ASCII case. A template
    shorter than `ngram_size` words is treated as a single n-gram.

    Null and empty texts have zero words, and texts are never truncated. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest text. Empty input produces
    empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    templates_df = _build_template_table(docs.sparkSession, templates, ngram_size)
    with Workspace() as workspace:
        diagonals = materialize(_count_diagonal_votes(texts, templates_df))
        spans = materialize(_merge_diagonals(diagonals, templates_df))
        match = struct("start", "end", "template", "label", "similarity")
        results = (
            _verify_spans(spans, texts, templates_df)
            .select("doc_id", match.alias("match"))
            .unionByName(
                diagonals.select("doc_id", "n_words"), allowMissingColumns=True
            )
        )
        matches = sort_array(collect_set("match")).alias("matches")
        return workspace.keep(
            results.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), matches)
        )


def _words() -> Column:
    return find_words(lower_ascii("text"), _WORD_PATTERN)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Build the template table from literals, so anything derived from it is safe to broadcast."""
    if not templates:
        raise ValueError("there are no templates to look for")
    rows = array(
        *[
            struct(lit(index), lit(label), lit(text), lit(float(min_similarity)))
            for index, (label, text, min_similarity) in enumerate(templates)
        ]
    )
    length = size("wording")
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows).alias("template", "label", "text", "min_similarity"))
        .withColumn("wording", _words())
        .select(
            "template",
            "label",
            "wording",
            length.alias("length"),
            least(length, lit(ngram_size)).alias("width"),
            floor((1 - col("min_similarity")) * length + 1e-9).alias("max_edits"),
        )
    )


def _count_diagonal_votes(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Count votes per document, template and diagonal, keeping at least one row per document."""
    widths = sorted({row.width for row in templates_df.select("width").collect()})
    if widths[0] < 1:
        raise ValueError("every template needs a word")

    def build_ngrams(words_col: str) -> Column:
        return word_ngram_structs(words_col, widths[-1], size(words_col))

    hashes = {width: xxhash64(*get_ngram_words(col("run"), width)) for width in widths}
    ngram_hash = coalesce(
        *[when(col("width") == width, hashes[width]) for width in widths]
    )
    template_ngrams = (
        templates_df.select(
            "*", posexplode(build_ngrams("wording")).alias("place", "run")
        )
        .filter("place + width <= length")
        .select(ngram_hash.alias("gram"), "template", "place")
    )
    return (
        texts.select("doc_id", _words().alias("words"))
        .withColumn("n_words", size("words").cast("long"))
        .select(
            "doc_id",
            "n_words",
            posexplode_outer(build_ngrams("words")).alias("position", "run"),
        )
        .withColumn("gram", explode(array(*hashes.values())))
        .join(broadcast(template_ngrams), "gram", "left")
        .filter("template IS NOT NULL OR coalesce(position, 0) = 0")
        .groupBy(
            "doc_id", "n_words", "template", expr("position - place").alias("diagonal")
        )
        .agg(
            count("*").alias("votes"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
        )
    )


def _merge_diagonals(diagonals: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands and return their candidate spans.

    One edit affects at most ``width`` n-grams, which determines the minimum vote count for a band.
    """
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    start_diagonal = min_by(
        "diagonal", struct("first_place", -col("votes"), "diagonal")
    )
    end_diagonal = min_by(
        "diagonal", struct(-col("last_place"), -col("votes"), "diagonal")
    )
    return (
        diagonals.join(broadcast(templates_df), "template")
        .withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
        .groupBy(
            "doc_id", "template", "band", "n_words", "length", "width", "max_edits"
        )
        .agg(
            F.sum("votes").alias("votes"),
            greatest(start_diagonal, lit(0)).alias("start"),
            least(end_diagonal + col("length"), col("n_words").cast("int")).alias(
                "end"
            ),
        )
        .filter("votes >= length - width + 1 - width * max_edits AND start < end")
        .select("doc_id", "template", "start", "end")
    )


def _verify_spans(
    spans: DataFrame, texts: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Look up each span's words and keep the spans within ``max_edits`` of their template."""

    def encode_words(words_col: str) -> Column:
        """Encode each word as one character; all words not in the template share the same one."""
        positions = transform(
            words_col, lambda word: array_position("wording", word).cast("int")
        )
        symbols = transform(
            positions, lambda n: format_string("%c", n + _FIRST_WORD_SYMBOL)
        )
        return array_join(symbols, "")

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("template", "start", "end")).alias("spans")
    )
    return (
        texts.join(broadcast_if_small(spans_by_doc, spans.count()), "doc_id")
        .select("doc_id", "spans", _words().alias("words"))
        .select("doc_id", "words", inline_outer("spans"))
        .withColumn("words", F.slice("words", col("start") + 1, expr("end - start")))
        .join(broadcast(templates_df), "template")
        .withColumn(
            "edits", levenshtein(encode_words("words"), encode_words("wording"))
        )
        .filter("edits <= max_edits")
        .withColumn("similarity", 1 - col("edits") / col("length"))
    )
