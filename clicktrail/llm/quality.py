"""Line-first text cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails when it reads as navigation (several separators, or a short menu word), as
boilerplate (cookie, script, licence and rights notices), as decoration (one symbol in six
characters or more), or when it is long enough to be a sentence but closes without punctuation.
Sentences may be wrapped over lines, so closing punctuation and boilerplate are judged on the passage
that wrapped lines form: it is boilerplate when notices make up much of it, not when it mentions one.
A document is rejected when it is too short, when most of its words lie in repeated three-word
windows, or when the failing lines held more than ``MOST_LOST`` of its characters.

Everything is built from SQL functions on single rows, so cleaning needs no shuffle and no group.

Defined results: null, empty and blank texts have no words and are rejected; a rejected document
keeps its counts; repeated rows are judged alike. Input columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import WHITE_SPACE, let, words_of

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Largest share of a document's word characters that failing lines may hold.
MOST_LOST = 0.5
# A line of so many characters is a sentence and must close with punctuation.
SENTENCE_CHARS = 60
# Text is wrapped at lines of at least so many characters; shorter ones are headings, menus or verse.
WRAPPED_CHARS = 45
# A passage is boilerplate when it has a notice in every so many characters.
NOTICE_CHARS = 120
WINDOW_WORDS = 3

SYMBOLS = r"[#*$%&|<>]"
# Sentence ends of Latin, Greek and Cyrillic, East Asian, Indic, Arabic, Armenian, Ethiopic, Burmese, Khmer and
# Tibetan text. Thai and Lao have none: a line may close with any of their letters.
ENDS = ".!?…。！？｡．।॥؟۔։።፧။។៕།༎"
CLOSED = rf"[{ENDS}:;,،؛、\"'”’»)\]\p{{IsThai}}\p{{IsLao}}]$"
SENTENCE_END = rf"[{ENDS}][\"'”’»)\]]*$"
NAVIGATION = r"(?:[|»›>•·].*){3,}|^(?i:home|menu|search|login|log in|sign in|sign up|next|previous|read more|share|back to top)$"
BOILERPLATE = (
    r"(?i)\b(?:use cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|"
    r"all rights reserved|subscribe to our newsletter|lorem ipsum)\b"
)


def repeated_words(text_words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

        def in_repeats(order: Column) -> Column:
            again = F.filter(
                order,
                lambda w, i: (w["h"] == F.get(order, i + 1)["h"]) | ((i > 0) & (w["h"] == F.get(order, i - 1)["h"])),
            )
            places = F.transform(again, lambda w: F.array(*(w["at"] + i for i in range(WINDOW_WORDS))))
            return F.size(F.array_distinct(F.flatten(places)))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, in_repeats))

    def counted(words: Column) -> Column:
        last = F.size(words) - WINDOW_WORDS
        starts = F.sequence(F.lit(0), last)
        windows = F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(WINDOW_WORDS))))
        return F.when(last < 1, 0).otherwise(let(windows, covered)).cast("long")

    # The words are bound once here: a filter on the count may be pushed below the column that holds them.
    return let(text_words, counted)


def passages(lines: Column) -> Column:
    """The lines joined to passages, with line feeds inside: a wrapped line and the next are in one.

    A line is wrapped when it ends within a sentence and the first word of the next line would have made
    it longer than that line.
    """
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))

    def joined(trimmed: Column) -> Column:
        def ended(line: Column, i: Column) -> Column:
            own, following = F.get(trimmed, i), F.coalesce(F.get(trimmed, i + 1), F.lit(""))
            room = F.length(own) + 1 + F.length(F.substring_index(following, " ", 1))
            wrapped = (
                (F.length(own) >= WRAPPED_CHARS)
                & (following != "")
                & (room > F.length(following))
                & ~F.right(own, F.lit(8)).rlike(SENTENCE_END)
            )
            return F.concat(line, F.when(i + 1 == F.size(trimmed), "").when(wrapped, "\n").otherwise("\n\n"))

        return F.split(F.array_join(F.transform(lines, ended), ""), "\n\n")

    return let(bare, joined)


def line_passes(line: Column, passage: Column) -> Column:
    """Whether a line of a passage stays in the cleaned text; a line without words always does."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    open_end = (F.length(bare) >= SENTENCE_CHARS) & ~bare.rlike(CLOSED) & ~F.btrim(passage, F.lit(WHITE_SPACE)).rlike(CLOSED)
    decorated = F.regexp_count(bare, F.lit(SYMBOLS)) * 6 >= F.length(bare)
    notices = bare.rlike(BOILERPLATE) & (F.regexp_count(passage, F.lit(BOILERPLATE)) * NOTICE_CHARS >= F.length(passage))
    return (bare == "") | ~(open_end | decorated | bare.rlike(NAVIGATION) | notices)


def passing_lines(lines: Column) -> Column:
    """The lines that stay, in order."""
    return F.flatten(F.transform(passages(lines), lambda p: F.filter(F.split(p, "\n"), lambda line: line_passes(line, p))))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the cleaned text, the counts behind the verdict, ``base_failed`` and ``kept``.

    Adds ``cleaned`` (the lines that pass), ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``lost_chars`` (word characters in failing lines), ``base_failed`` and ``kept``.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    lines = F.split(whole, "\n")
    read = docs.withColumns({"_words": words_of(whole), "_passing": passing_lines(lines)})
    spoken = F.filter(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    chars = F.length(F.array_join("_words", ""))
    counted = read.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": chars.cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "cleaned": F.array_join("_passing", "\n"),
        }
    )
    left = F.length(F.regexp_replace("cleaned", r"[\x20\x09-\x0D]+", ""))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        counted.withColumn("lost_chars", F.col("word_chars") - left)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MOST_LOST * F.col("word_chars")))
        .drop("_words", "_passing")
    )
