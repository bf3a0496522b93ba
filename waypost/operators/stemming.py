"""Rule-based stemming implemented with Spark string expressions.

English uses the Porter2 algorithm (Porter, 2001). Each step looks up a word's longest matching
suffix in a table and replaces it if it lies within the required region: R1, which starts after the
first vowel-consonant pair, or R2, which starts after the second.

Spanish, Portuguese, French and Italian use a light stemmer that strips one inflectional suffix.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from waypost.functions.columns import evaluate_once

# A "y" that acts as a consonant is marked as "Y" during stemming.
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_R1_PREFIX_PATTERN = f"(?>gener|commun|arsen|.*?{_VOWEL}{_CONSONANT})"
_SHORT_SYLLABLE = f"(?:^{_VOWEL}{_CONSONANT}|{_CONSONANT}{_VOWEL}[^aeiouywxY])$"

# Exception lists and suffix tables from the Porter2 specification.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{word: word for word in "sky news howe atlas cosmos bias andes".split()},
}
_INVARIANT_AFTER_STEP_1A = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    **dict.fromkeys(["izer", "ization"], "ize"),
    **dict.fromkeys(["ational", "ation", "ator"], "ate"),
    **dict.fromkeys(["alism", "aliti", "alli"], "al"),
    **dict.fromkeys(["fulness", "fulli"], "ful"),
    **dict.fromkeys(["ousli", "ousness"], "ous"),
    **dict.fromkeys(["iveness", "iviti"], "ive"),
    **dict.fromkeys(["biliti", "bli"], "ble"),
    "ogi": "og",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    **dict.fromkeys(["icate", "iciti", "ical"], "ic"),
    **dict.fromkeys(["ful", "ness", "ative"], ""),
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# Suffixes for gender and number, followed by common verb forms, adverbs and diminutives.
_INFLECTIONS = {
    "es": "o a e os as es ar er ir ando iendo ado ada ados adas ido ida idos idas mente"
    " ito ita itos itas",
    "pt": "o a e os as es ão ões ães ar er ir ando endo indo ado ada ados adas ido ida idos idas"
    " mente inho inha inhos inhas",
    "fr": "e s x es er é ée és ées ons ez ent ais ait aient ant ement",
    "it": "o a e i are ere ire ando endo ato ata ati ate mente",
}
_MIN_LIGHT_STEM_LENGTH = 3


def stem_words(
    df: DataFrame, col: str, lang_col: str | None = None, output: str = "stem"
) -> DataFrame:
    """Add the stem of each word in `col`. Words must be lowercase and free of punctuation.

    Uses the English stemmer unless `lang_col` specifies a language that has a light stemmer. Run
    this on a deduplicated vocabulary rather than on every token.
    """
    light_stem = _light_stem(col, lang_col) if lang_col else lit(None).cast("string")
    prepared_df = df.withColumn("_light", evaluate_once(light_stem))
    prepared_df = prepared_df.withColumn("_word", when(isnull("_light"), F.col(col)))
    return (
        _with_english_stem(prepared_df, "_word", output)
        .withColumn(output, coalesce("_light", output))
        .drop("_light", "_word")
    )


def get_stemmer_name(lang_col: str) -> Column:
    """Return the stemmer `stem_words` uses for a language: ``light-<code>`` or ``porter2``."""
    light_stemmer_name = concat(lit("light-"), lang_col)
    return when(F.col(lang_col).isin(*_INFLECTIONS), light_stemmer_name).otherwise(
        "porter2"
    )


def _light_stem(col: str, lang_col: str) -> Column:
    """Strip the longest inflectional suffix, or return null if the language is unsupported."""
    stems = []
    for lang, suffixes in _INFLECTIONS.items():
        pattern = f"^(.{{{_MIN_LIGHT_STEM_LENGTH},}}?)(?:{'|'.join(suffixes.split())})$"
        stems.append(when(F.col(lang_col) == lang, regexp_replace(col, pattern, "$1")))
    return coalesce(*stems)


def _with_english_stem(df: DataFrame, col: str, output: str) -> DataFrame:
    word, stem = F.col(col), F.col("_stem")
    r1, r2 = F.col("_r1"), F.col("_r2")
    regions = {
        "_r1": _matched_prefix_length(f"^{_R1_PREFIX_PATTERN}|.*"),
        "_r2": _matched_prefix_length(
            f"^{_R1_PREFIX_PATTERN}.*?{_VOWEL}{_CONSONANT}|.*"
        ),
    }
    steps = [
        _strip_verb_suffix(F.col("_singular"), r1),
        regexp_replace(stem, f"(.{_CONSONANT})[yY]$", "$1i"),
        _replace_suffix(stem, _STEP_2_SUFFIXES, r1),
        _replace_suffix(
            stem, _STEP_3_SUFFIXES, when(stem.endswith("ative"), r2).otherwise(r1)
        ),
        _replace_suffix(stem, _STEP_4_SUFFIXES, r2),
        _strip_final_letter(stem, r1, r2),
    ]
    stemmed_df = df.withColumn("_stem", regexp_replace(word, f"(^|{_VOWEL})y", "$1Y"))
    stemmed_df = stemmed_df.withColumns({**regions, "_singular": _singular(stem)})
    for step in steps:
        stemmed_df = stemmed_df.withColumn("_stem", evaluate_once(step))
    final_stem = coalesce(
        when(length(word) <= 2, word),
        _look_up(_IRREGULAR_STEMS, word),
        when(F.col("_singular").isin(_INVARIANT_AFTER_STEP_1A), F.col("_singular")),
        translate(stem, "Y", "y"),
    )
    return stemmed_df.withColumn(output, final_stem).drop(
        "_stem", "_singular", *regions
    )


def _singular(word: Column) -> Column:
    return (
        when(word.rlike("^.?ie[ds]$"), regexp_replace(word, ".$", ""))
        .when(word.rlike("(?:sses|ie[ds])$"), regexp_replace(word, "..$", ""))
        .otherwise(regexp_replace(word, f"^({_CONSONANT}*+{_VOWEL}.*[^us])s$", "$1"))
    )


def _strip_verb_suffix(word: Column, r1: Column) -> Column:
    base = regexp_replace(word, "(?:ed|ing)(?:ly)?$", "")
    is_short = (length(base) <= r1) & base.rlike(_SHORT_SYLLABLE)
    return (
        when(
            word.rlike("eed(?:ly)?$"),
            _replace_suffix(word, {"eed": "ee", "eedly": "ee"}, r1),
        )
        .when((base == word) | ~base.rlike(_VOWEL), word)
        .when(base.rlike("(?:at|bl|iz)$") | is_short, concat(base, lit("e")))
        .otherwise(regexp_replace(base, r"([bdfgmnprt])\1$", "$1"))
    )


def _strip_final_letter(word: Column, r1: Column, r2: Column) -> Column:
    base = regexp_replace(word, "(?:e|(?<=l)l)$", "")
    has_removable_e = (
        word.endswith("e") & (length(base) >= r1) & ~base.rlike(_SHORT_SYLLABLE)
    )
    return when((length(base) >= r2) | has_removable_e, base).otherwise(word)


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], region_start: Column
) -> Column:
    """Replace the longest matching suffix if it begins at or after `region_start`."""
    suffix = regexp_extract(word, _build_suffix_pattern(replacements), 0)
    suffix_start = length(word) - length(suffix)
    replaced = concat(left(word, suffix_start), _look_up(replacements, suffix))
    return coalesce(when(suffix_start >= region_start, replaced), word)


def _build_suffix_pattern(suffixes: Iterable[str]) -> str:
    alternatives = (
        (
            f"(?<=[{_REQUIRED_PRECEDING_LETTERS[s]}]){s}"
            if s in _REQUIRED_PRECEDING_LETTERS
            else s
        )
        for s in suffixes
    )
    return f"(?:{'|'.join(alternatives)})$"


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    entries = ", ".join(f"'{old}', '{new}'" for old, new in mapping.items())
    return try_element_at(expr(f"map({entries})"), key)


def _matched_prefix_length(prefix_pattern: str) -> Column:
    return length(regexp_extract("_stem", prefix_pattern, 0))
