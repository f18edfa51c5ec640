"""Line-level quality filtering: remove failing lines, then reject documents that lose too much text.

All rules are row-level column expressions, so they need no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    col,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from zonalog.functions.basics import evaluate_once
from zonalog.llm.columns import (
    has_word,
    indices,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

LINE_FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>~^=\\]|(?<=[!?])[!?]|[!?](?=[!?])"
_SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
_MENU_SEPARATOR = r"\s[|»›>·•/]\s"
# Link and button labels, matched against the whole line.
_MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "login",
    "log in",
    "sign in",
    "sign up",
    "register",
    "contact us",
    "about us",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "share",
)
# Phrases that mark a short line as website boilerplate.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "click here",
    "powered by",
    "lorem ipsum",
    "todos los derechos reservados",
    "tous droits réservés",
    "alle rechte vorbehalten",
)
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Ratios are integer percentages so that comparisons are exact; a ratio at its limit passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    max_noise_percent: int = 10
    menu_item_chars: int = 30
    boilerplate_chars: int = 200


def line_failure_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule a line fails, or null if it passes. Lines without words always pass.

    navigation: a single menu item, or two or more separators with short items between them.
    boilerplate: a short line containing a boilerplate phrase.
    punctuation: no sentence-ending punctuation, or too high a ratio of symbols and runs of ``!`` and ``?``.
    """
    length = F.length(line).cast("long")
    is_short = length <= rules.boilerplate_chars
    is_menu_item = is_short & line.rlike(rf"(?i)^\W*+(?:{'|'.join(_MENU_ITEMS)})\W*+$")
    is_menu_bar = evaluate_once(
        regexp_count(line, lit(_MENU_SEPARATOR)),
        lambda n_separators: (n_separators >= 2)
        & (length < (n_separators + 1) * rules.menu_item_chars),
    )
    is_noisy = (
        regexp_count(line, lit(_NOISE)).cast("long") * 100
        > length * rules.max_noise_percent
    )
    return (
        when(~has_word(line), None)
        .when(is_menu_item | is_menu_bar, "navigation")
        .when(
            is_short & line.rlike(f"(?iu){'|'.join(_BOILERPLATE_PHRASES)}"),
            "boilerplate",
        )
        .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return all word n-grams with their positions, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - (_REPEAT_NGRAM_SIZE - 1), lit(0))
    shifted = [
        F.slice(words, shift + 1, count).alias(f"word{shift}")
        for shift in range(_REPEAT_NGRAM_SIZE)
    ]
    return sort_array(arrays_zip(*shifted, indices(count).alias("at")))


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def equals_next(ngram: Column, index: Column) -> Column:
        matches = [
            ngram[f"word{n}"] == get(ngrams, index + 1)[f"word{n}"]
            for n in range(_REPEAT_NGRAM_SIZE)
        ]
        return matches[2] & matches[1] & matches[0]

    def covered_positions(index: Column) -> Column:
        return array(
            *(
                ngrams[index + offset]["at"] + shift
                for offset in (0, 1)
                for shift in range(_REPEAT_NGRAM_SIZE)
            )
        )

    duplicate_indices = array_compact(
        transform(ngrams, lambda ngram, index: when(equals_next(ngram, index), index))
    )
    return size(
        array_distinct(flatten(transform(duplicate_indices, covered_positions)))
    )


def _total_length(strings: Column) -> Column:
    return F.length(array_join(strings, "")).cast("long")


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from each text and flag whether the document passes the quality rules.

    Adds metrics for the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` is true
    if the text as a whole is too short or too repetitive. Also adds ``clean_text`` (the text without failing lines),
    ``n_<reason>_lines`` for each failure reason, ``lost_share`` (the fraction of line characters removed) and ``kept``,
    which is true unless ``base_failed`` is set or more than ``max_lost_percent`` was removed.

    A null or empty text has zero counts and an empty ``clean_text``, and fails the length check. Rows are evaluated
    independently, so ids, duplicate rows and other columns have no effect. Existing output columns are replaced.
    """
    temp_names = [
        temp_column_name(purpose) for purpose in ("words", "lines", "windows", "faults")
    ]
    words, lines, ngrams, reasons = map(col, temp_names)
    prepared = documents.withColumns(
        {
            temp_names[0]: extract_words(text_or_empty()),
            temp_names[1]: split(text_or_empty(), "\n"),
        }
    ).withColumns(
        {
            temp_names[2]: _sorted_ngrams(words),
            temp_names[3]: transform(lines, lambda x: line_failure_reason(x, rules)),
        }
    )

    passing_lines = F.filter(lines, lambda _, index: reasons[index].isNull())
    removed_chars = _total_length(
        F.filter(lines, lambda _, index: reasons[index].isNotNull())
    )
    counts = {
        "n_words": size(words),
        "word_chars": _total_length(words),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": evaluate_once(
            F.filter(lines, has_word),
            lambda word_lines: size(word_lines) - size(array_distinct(word_lines)),
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(ngrams),
        **{
            f"n_{reason}_lines": size(reasons) - size(array_remove(reasons, reason))
            for reason in LINE_FAILURE_REASONS
        },
    }
    metrics_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        array_join(passing_lines, "\n").alias("clean_text"),
        removed_chars.alias("lost_chars"),
        _total_length(lines).alias("line_chars"),
    )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        lost_chars = metrics["lost_chars"]
        line_chars = metrics["line_chars"]
        is_repetitive = (
            metrics["n_repeat_words"] * 100 > n_words * rules.max_repeat_percent
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        return struct(
            *(metrics[name].alias(name) for name in (*counts, "clean_text")),
            (lost_chars / greatest(line_chars, lit(1))).alias("lost_share"),
            base_failed.alias("base_failed"),
            (
                ~base_failed & (lost_chars * 100 <= line_chars * rules.max_lost_percent)
            ).alias("kept"),
        )

    return with_struct_fields(
        prepared, evaluate_once(metrics_struct, apply_thresholds)
    ).drop(*temp_names)
