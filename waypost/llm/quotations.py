"""Turning threads that quote each other into chat transcripts, with built-in functions only.

A line that starts with ``>`` marks is quoted, at the level that their number gives. Quoted and
own text are cut into *passages*, lines and sentences, which are hashed without regard to case,
punctuation and line wrapping. Joining those hashes tells which message a quotation comes from.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. They were written in the order of their
turns, null last; a hash of role and text orders those that share a turn. Identical rows count once,
rows without a conversation are ignored, a null text is empty, and texts of any length are read
whole. An empty table gives no rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    length,
    lit,
    lower,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from waypost.functions.columns import evaluate_once
from waypost.llm.reply_order import compute_reply_positions
from waypost.llm.words import null_to_empty
from waypost.sources.scratch import Workspace, materialize

_MESSAGE_KEY = ["conv_id", "message"]
_MAX_TURN = (1 << 63) - 1
_QUOTE_PREFIX_PATTERN = r"^ {0,3}>[> \t]*"
# A line such as "On Monday, Sam wrote:" right before a quotation.
_ATTRIBUTION_VERB_PATTERN = r"\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?: ?"
_ATTRIBUTION_PATTERN = (
    rf"(?md)^.{{0,200}}+(?<={_ATTRIBUTION_VERB_PATTERN})\s*?\n(?= {{0,3}}>)"
)
_CODE_FENCE_PATTERN = r"\n(?=```)"
_SENTENCE_END_PATTERN = r"[.!?]\s"
# These need no space after them. As a part of the pattern they would make it several times slower.
_FULLWIDTH_SENTENCE_ENDS = "。！？"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return, for each quote level of each message, the earlier message that it quotes.

    The columns are ``conv_id``, ``turn``, ``level``, ``source_turn`` and ``n_chars``, the letters
    and digits in the passages that match. A passage stems from the first message of its
    conversation that has it as own text. Of several sources, a level goes to the one with the most
    characters, then to the latest. A quotation from elsewhere gives no row.
    """
    return _match_quoted_passages(
        materialize(_extract_passages(_parse_messages(messages)))
    ).select(
        "conv_id",
        "message.turn",
        "level",
        col("source.turn").alias("source_turn"),
        "n_chars",
    )


def thread_messages(messages: DataFrame, row_messages: int = 256) -> DataFrame:
    """Return the messages without quotations, and their places in their conversation's reply tree.

    A message replies to the source of its outermost linked quotation, or else to the message before
    it. ``position`` (from 0) follows the tree depth first, so that each exchange is read to its end
    before the next reply to an earlier message. The other columns are ``conv_id``, ``depth``,
    ``turn``, ``reply_to_turn``, ``is_linked`` (by a quotation), ``role`` and ``text``.

    A conversation of more than `row_messages` messages is ordered by many tasks together.
    """
    parsed = _parse_messages(messages)
    with Workspace() as work:
        places = work.keep(
            compute_reply_positions(
                materialize(_resolve_quote_sources(parsed)), row_messages
            )
        )
    own_lines = F.filter("lines", lambda line: line.level == 0)["text"]
    own_text = btrim(array_join(own_lines, "\n"), lit("\n")).alias("text")
    reply_to = col("reply_to.turn").alias("reply_to_turn")
    place = ["position", "depth", "message.turn", reply_to, "is_linked"]
    return (
        parsed.select(*_MESSAGE_KEY, "role", own_text)
        .dropDuplicates(_MESSAGE_KEY)
        .join(places, _MESSAGE_KEY)
        .select("conv_id", *place, "role", "text")
    )


def format_chats(threaded: DataFrame, part_messages: int = 256) -> DataFrame:
    """Write the result of `thread_messages` as a transcript per ``conv_id`` and ``part``.

    A longer conversation continues in further parts, so that no row grows without bound. Beside
    the ``text`` stand ``n_messages``, ``n_linked``, and the ``turns`` and ``reply_to_turns`` in
    reading order. A null role is written ``unknown``.
    """
    role = coalesce("role", lit("unknown"))
    written = concat(lit("<|im_start|>"), role, lit("\n"), "text", lit("<|im_end|>\n"))
    message = struct("position", "turn", "reply_to_turn", written.alias("written"))
    return (
        threaded.groupBy(
            "conv_id", floor(col("position") / part_messages).alias("part")
        )
        .agg(
            count("*").alias("n_messages"),
            count_if("is_linked").alias("n_linked"),
            sort_array(collect_list(message)).alias("messages"),
        )
        .withColumns(
            {
                "turns": col("messages.turn"),
                "reply_to_turns": col("messages.reply_to_turn"),
                "text": array_join("messages.written", ""),
            }
        )
        .drop("messages")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Give each message its ``lines``, and a key that sorts in the order of writing."""
    key = struct(
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("order"),
        xxhash64(null_to_empty("role"), isnull("role"), null_to_empty("text")).alias(
            "digest"
        ),
        "turn",
    )
    return messages.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        key.alias("message"),
        "role",
        _split_lines(null_to_empty("text")).alias("lines"),
    )


def _split_lines(text: Column) -> Column:
    """Split a text into lines (``level``, ``text``). Between code fences, ``>`` quotes nothing.

    Quoted lines keep their marks. A plain search, which is far cheaper, goes before each pattern.
    """

    def read(line: Column, is_code: Column) -> Column:
        n_marks = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        level = when(~is_code & substring(line, 1, 4).contains(">"), n_marks).otherwise(
            0
        )
        return struct(level.alias("level"), line.alias("text"))

    def read_section(section: Column, number: Column) -> Column:
        return transform(split(section, "\n"), lambda line: read(line, number % 2 == 1))

    unified = when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )
    plain = when(text.contains(">"), regexp_replace(unified, _ATTRIBUTION_PATTERN, ""))
    body = concat(lit("\n"), plain.otherwise(unified))
    sections = when(text.contains("```"), split(body, _CODE_FENCE_PATTERN)).otherwise(
        array(body)
    )
    return flatten(transform(sections, read_section))


def _extract_passages(parsed: DataFrame) -> DataFrame:
    """Return for each ``level`` of each message its ``passages``: their hashes and lengths."""

    def hashed(letters: Column) -> Column:
        return struct(
            xxhash64(letters).alias("passage"), length(letters).alias("n_chars")
        )

    def end_sentences(text: Column, mark: str) -> Column:
        return replace(text, lit(mark), lit("\n"))

    at_level = transform(
        "lines",
        lambda line: when(line.level == col("level"), line.text).otherwise("\n"),
    )
    # Beside letters and digits, only "\r" is left at each line's end and "\n" at each sentence's.
    marked = regexp_replace(
        lower(array_join(at_level, " \r")), _SENTENCE_END_PATTERN, "\n"
    )
    marked = reduce(end_sentences, _FULLWIDTH_SENTENCE_ENDS, marked)
    normalised = regexp_replace(replace(marked, lit(" ")), r"[^\p{L}\p{N}\r\n]+", "")
    lines = split(replace("normalised", lit("\n")), "\r")
    sentences = split(replace("normalised", lit("\r")), "\n")
    passages = array_remove(array_distinct(concat(lines, sentences)), "")
    return (
        parsed.select(*_MESSAGE_KEY, evaluate_once("lines").alias("lines"))
        .withColumn("level", explode(array_distinct("lines.level")))
        .select(*_MESSAGE_KEY, "level", evaluate_once(normalised).alias("normalised"))
        .select(*_MESSAGE_KEY, "level", transform(passages, hashed).alias("passages"))
    )


def _match_quoted_passages(levels: DataFrame) -> DataFrame:
    """Join quoted to own passages. Both come from one stored result of `_passages`."""
    passages = levels.select(*_MESSAGE_KEY, "level", inline("passages"))
    quoted = passages.filter("level > 0")
    own = passages.filter("level = 0")
    originals = own.groupBy("conv_id", "passage").agg(F.min("message").alias("source"))
    return (
        quoted.join(originals, ["conv_id", "passage"])
        .filter(col("source") < col("message"))
        .groupBy(*_MESSAGE_KEY, "level", "source")
        .agg(F.sum("n_chars").alias("n_chars"))
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(F.max(struct("n_chars", "source")).alias("best"))
        .select(*_MESSAGE_KEY, "level", "best.*")
    )


def _resolve_quote_sources(parsed: DataFrame) -> DataFrame:
    """Return each message's key, and the ``source`` of its outermost linked quotation, if any."""
    levels = materialize(_extract_passages(parsed))
    every_message = levels.select(*_MESSAGE_KEY).unionByName(
        _match_quoted_passages(levels), allowMissingColumns=True
    )
    return every_message.groupBy(*_MESSAGE_KEY).agg(
        min_by("source", "level").alias("source")
    )
