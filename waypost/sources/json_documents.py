"""Strict parsing of JSON objects from a string column or a directory of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from waypost.functions.columns import evaluate_once
from waypost.functions.text import SPACE, trim_white_space
from waypost.sources.filesystem import Folder
from waypost.sources.schemas import build_post_schema

# Delimiter between documents in a multi-document file, as in RFC 7464.
RECORD_SEPARATOR = "\x1e"

_CHECKSUM_FIELD = "_envelope_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Matches everything up to the next "}{" outside a string literal. No valid JSON value contains
# that sequence, so it can only be the boundary between two concatenated objects.
_OBJECT_CHUNK_PATTERN = rf"""(?sx)
    (?=.)
    (?:
        " (?: [^"\\]++ | \\. )*+ "?    # a string, possibly cut off
      | [^"}}]++                       # other text without a closing brace
      | \}} (?! {SPACE}*+ \{{ )        # a closing brace that is no joint
    )*+
    \}}?
"""
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"


def parse_objects(
    df: DataFrame, col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse a string column into the struct `output_col`; null unless exactly one JSON object.

    Surrounding whitespace is ignored, and fields with a type mismatch are read as null.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped in an
    envelope between two checksum sentinels. Well-formed input is parsed once; only records flagged
    as corrupt are parsed again, to distinguish syntax errors from type mismatches.
    """
    raw = F.col(col)
    text = F.col("_text")
    envelope = F.col("_envelope")
    trimmed = when(raw.startswith("{") & raw.endswith("}"), raw).otherwise(
        trim_white_space(raw)
    )
    parsed = when(
        _is_single_object(envelope, text),
        get(envelope["items"], 1).dropFields(_CHECKSUM_FIELD),
    ).when(
        _is_single_object(_parse_in_envelope(text, StructType()), text),
        from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    return (
        df.withColumn("_text", trimmed)
        .withColumn("_envelope", _parse_in_envelope(text, schema))
        .withColumn(output_col, evaluate_once(parsed))
        .drop("_text", "_envelope")
    )


def explode_objects(
    df: DataFrame, col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Explode strings that consist entirely of concatenated JSON objects into one row per object.

    ``object_no`` is the object's 1-based position in its string. Only the few strings that fail to
    parse as a single object are scanned for object boundaries.
    """
    single_object = F.col("_single")
    chunks = transform(
        regexp_extract_all(col, lit(_OBJECT_CHUNK_PATTERN), 0), trim_white_space
    )
    envelopes = transform(
        "_pieces", lambda chunk: _parse_in_envelope(chunk, StructType())
    )
    all_valid = forall(
        zip_with(envelopes, "_pieces", _is_single_object), lambda is_valid: is_valid
    )
    objects = when(single_object.isNotNull(), array(single_object)).when(
        all_valid,
        transform(
            "_pieces", lambda chunk: from_json(chunk, schema, _STRICT_JSON_OPTIONS)
        ),
    )
    return (
        parse_objects(df, col, schema, "_single")
        .withColumn("_pieces", when(single_object.isNull(), chunks))
        .select(*df.columns, posexplode(objects).alias("object_no", output_col))
        .withColumn("object_no", F.col("object_no") + 1)
    )


def read_json_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    glob: str = "*.txt",
) -> DataFrame:
    """Read a directory of JSON documents, using the post schema by default.

    Each file contains either one (possibly multiline) document or many delimited by
    `RECORD_SEPARATOR`; the latter scales far better. Subdirectories, files that don't match `glob`
    and documents that are not exactly one JSON object are skipped.
    """
    folder = Folder(spark, path)
    # Recursive lookup disables partition discovery on subdirectories. The file path filter
    # then prunes their files before any are opened.
    raw_df = spark.read.text(
        folder.path,
        lineSep=RECORD_SEPARATOR,
        pathGlobFilter=glob,
        recursiveFileLookup=True,
    ).filter(
        _get_path_depth(F.col("_metadata.file_path"))
        == _get_path_depth(lit(folder.child("file")))
    )
    documents = parse_objects(
        raw_df, "value", schema or build_post_schema(), "document"
    )
    return documents.filter(F.col("document").isNotNull()).select("document.*")


def _compute_checksum(text: Column) -> Column:
    """Hash the input so it cannot forge a sentinel. Cast to string so the field takes any value."""
    return xxhash64(text).cast("string")


def _parse_in_envelope(text: Column, schema: StructType) -> Column:
    sentinel = concat(
        lit(f'{{"{_CHECKSUM_FIELD}":"'), _compute_checksum(text), lit('"}')
    )
    body = when(text.startswith("{"), text)
    envelope_json = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    item_schema = StructType(
        [*schema.fields, StructField(_CHECKSUM_FIELD, StringType())]
    )
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("fault", StringType())
    )
    return from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_single_object(envelope: Column, text: Column) -> Column:
    checksums = envelope["items"][_CHECKSUM_FIELD]
    expected = _compute_checksum(text)
    return (
        envelope["fault"].isNull()
        & (get(checksums, 0) == expected)
        & (get(checksums, 2) == expected)
    )


def _get_path_depth(uri: Column) -> Column:
    return regexp_count(regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, ""), lit("/"))
