"""PII detection and redaction using regex candidate generation and a gradient-boosted tree classifier.

High-recall generators produce candidate spans, which may overlap. A span that matches a strict format and passes
validation, such as a card number with a valid Luhn checksum, is marked certain. All other spans are scored by
gradient-boosted trees on format and context features, and are redacted if their calibrated probability meets the
threshold for their PII kind.

The trees are compiled to SQL, so detection is a single column expression with no shuffle and no Python UDFs. All
patterns run in linear time and none recurses, so very long runs of letters or digits are safe.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    conv,
    exists,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from zonalog.functions.basics import array_of, evaluate_once, map_of
from zonalog.llm import boosting
from zonalog.llm.columns import (
    prefix_scan,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from zonalog.llm.pii_examples import generate_synthetic_examples

KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "iban")

_CONTEXT_WINDOW_CHARS = 28
# Context keywords that indicate each PII kind, followed by those that indicate a non-PII number or code.
_CONTEXT_KEYWORDS = {
    "email": "e?mail|write|contact|correo|courriel",
    "ip": "ip|host|address|server|client",
    "card": "card|visa|amex|credit|tarjeta|(?:kredit)?karte|carte",
    "phone": "call|(?:tele)?phone|t[eé]l|telefon|tel[eé]fono|mobile|fax|whatsapp|handy|m[oó]vil",
    "ssn": "ssn|social security",
    "secret": "(?:api|access|auth|client)?(?:token|key|secret)|pass(?:word|wort|wd|phrase)|pwd|bearer|credential",
    "iban": "iban|account|konto|compte|cuenta",
}
_NON_PII_KEYWORDS = "order|invoice|tracking|serial|part|isbn|version|build|release|commit|sha|md5|checksum|doi"
# API key and token prefixes used by well-known services.
_SECRET_KEY_PREFIX = (
    "(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|glpat-|hf_|[sprw]k[_-]|xox[abps]-)"
)
_COMMON_WORD_BEFORE_AT = r"(?i)^(?:look|looks|looking|is|are|was|were|it|me|us|him|her|them|you|work|works) at | the "
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def luhn_term(digit: Column, idx: Column) -> Column:
            doubled = get(array_of((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)), digit.cast("int"))
            return when(idx % 2 == 1, doubled).otherwise(digit.cast("int"))

        terms = transform(split(reverse(digits), ""), luhn_term)
        has_valid_checksum = aggregate(terms, lit(0), operator.add) % 10 == 0
        return when(length(digits).between(14, 19), has_valid_checksum).otherwise(False)

    return evaluate_once(_extract_digits(value), passes_luhn)


def _is_valid_iban(value: Column) -> Column:
    def mod97_step(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    has_valid_checksum = aggregate(split(rotated, ""), lit(0), mod97_step) == 1
    return when(
        value.rlike(r"\A[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,38}\z"), has_valid_checksum
    ).otherwise(False)


def _whole_word_pattern(words: str) -> str:
    """Build a case-insensitive regex that matches any of ``words``, or its plural, with no adjacent letters."""
    return rf"(?iu)(?<!\p{{L}})(?:{words})s?(?!\p{{L}})"


class CandidateGenerator(NamedTuple):
    """A candidate regex for one PII kind. ``needs`` is a cheaper prefilter regex that must also match, and ``check``
    is a validator that marks a match as certain. Matches with fewer than ``min_digits`` digits are discarded.
    """

    kind: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] | None = None
    min_digits: int = 0


_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# Every key contains a digit, dash, underscore or inner capital. Starting with one character class scans fastest.
_SECRET_KEY_HINT = "[0-9A-Z_-](?<=[0-9_-]|[A-Za-z][A-Z])"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_valid_card, 12
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda x: length(_extract_digits(x)).between(10, 15),
        7,
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
        r"(?i)[\[(](?:at|dot)[\])]| dot ",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        ":",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    CandidateGenerator(
        "phone",
        r"(?:\+[0-9]{1,3} ?)?(?<![0-9])\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])",
        "[0-9]",
        min_digits=7,
    ),
    CandidateGenerator(
        "ssn", r"(?<![0-9])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![0-9])", "[0-9]"
    ),
    # Secrets: long base64 strings other than plain words, keys with a known prefix, and values assigned to a keyword.
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]{16,}+={0,2}",
        _SECRET_KEY_HINT,
    ),
    CandidateGenerator(
        "secret",
        rf"(?<![\w-]){_SECRET_KEY_PREFIX}[\w-]{{12,}}+(?:\.[\w-]++){{0,2}}",
        _SECRET_KEY_HINT,
    ),
    CandidateGenerator(
        "secret",
        rf"""(?i)(?<=[=: "'])(?<=(?:{_CONTEXT_KEYWORDS["secret"]})["']? ?[=:] ?["']?)[^\s"',;]{{4,}}+""",
        "[=:]",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "[0-9]",
    ),
)


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model: boosted trees, margin calibration (slope, intercept) and per-kind probability thresholds."""

    trees: list[boosting.Tree]
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]


def _extract_candidates(text: Column, generator_idx: int) -> Column:
    """Return one generator's leftmost matches with their offsets and surrounding context."""
    generator = CANDIDATE_GENERATORS[generator_idx]

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def to_candidate(value: Column, idx: Column) -> Column:
            return struct(
                (ends[idx] - length(value)).alias("start"),
                ends[idx].alias("end"),
                lit(KINDS.index(generator.kind)).alias("kind"),
                lit(generator_idx).alias("generator"),
                (generator.check(value) if generator.check else lit(False)).alias(
                    "certain"
                ),
                value.alias("value"),
                right(gaps[idx], lit(_CONTEXT_WINDOW_CHARS)).alias("before"),
                left(gaps[idx + 1], lit(_CONTEXT_WINDOW_CHARS)).alias("after"),
            )

        return F.filter(
            transform(matches, to_candidate),
            lambda x: length(_extract_digits(x["value"])) >= generator.min_digits,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda value, idx: length(gaps[idx]) + length(value)
        )
        return evaluate_once(
            evaluate_once(lengths, lambda x: prefix_scan(x, operator.add)),
            lambda ends: build_candidates(matches, gaps, ends),
        )

    def locate_if_nonempty(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            evaluate_once(
                split(text, generator.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(generator.pattern), 0), locate_if_nonempty
    )


def _candidate_features(candidate: Column) -> Column:
    value, before, after, kind = (
        candidate[name] for name in ("value", "before", "after", "kind")
    )
    keyword_pattern = get(
        array_of(_whole_word_pattern(_CONTEXT_KEYWORDS[name]) for name in KINDS), kind
    )
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        "[A-Z]",
        " ",
        "-",
        r"\.",
        ":",
        r"[(\[]",
        r"\+",
        "[a-z][A-Z]",
    )
    features = (
        kind,
        candidate["generator"],
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        regexp_count(value, lit("[0-9]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        value.rlike(_COMMON_WORD_BEFORE_AT),
        value.contains("::"),
        _is_valid_card(value),
        _is_valid_iban(value),
        value.rlike(f"^{_SECRET_KEY_PREFIX}"),
        regexp_like(before, keyword_pattern),
        before.rlike(_whole_word_pattern(_NON_PII_KEYWORDS)),
        before.rlike(r"(?:\w|[0-9][.-]|/)\z"),
        after.rlike(r"^(?:\w|[.-][0-9])"),
        before.rlike(r"""[=:] ?["']?\z"""),
    )
    return array(*(feature.cast("double") for feature in features))


def _with_candidates(df: DataFrame, output_col: str) -> DataFrame:
    """Add an array column of candidate spans from all generators, each as (start, end, kind, certain, features)."""
    text = text_or_empty()
    prefilters = list(
        dict.fromkeys(generator.needs for generator in CANDIDATE_GENERATORS)
    )

    def run_generators(prefilter_hits: Column) -> Column:
        arrays = [
            when(
                prefilter_hits[prefilters.index(x.needs)],
                _extract_candidates(text, idx),
            )
            for idx, x in enumerate(CANDIDATE_GENERATORS)
        ]
        return flatten(array_compact(array(*arrays)))

    def featurize(candidate: Column) -> Column:
        span_fields = (
            candidate[field].alias(field)
            for field in ("start", "end", "kind", "certain")
        )
        return struct(*span_fields, _candidate_features(candidate).alias("features"))

    candidates = transform(
        evaluate_once(
            array(*(text.rlike(pattern) for pattern in prefilters)), run_generators
        ),
        featurize,
    )
    return with_struct_fields(df, struct(candidates.alias(output_col)))


def _find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold that maximizes the F-beta score, breaking ties by distance to the theoretical value."""
    theoretical_threshold = 1 / (1 + recall_weight)

    def scaled_f_beta(threshold: float) -> float:
        predicted = probabilities >= threshold
        return labels[predicted].sum() / max(
            recall_weight**2 * labels.sum() + predicted.sum(), 1
        )

    return float(
        max(
            np.arange(1, 20) / 20,
            key=lambda threshold: (
                scaled_f_beta(threshold),
                -abs(threshold - theoretical_threshold),
            ),
        )
    )


def fit_detector(
    examples: DataFrame, *, max_candidates: int = 50_000, recall_weight: float = 2.0
) -> PiiDetector:
    """Fit a detector on annotated (text, spans) rows, where each span has ``kind``, ``start`` and ``end``.

    A candidate is labelled positive if its intersection over union with an annotated span of the same kind is at
    least 0.8. At most ``max_candidates`` are sampled. The trees are trained on 75% of the texts; the rest are held
    out for calibration and per-kind threshold tuning, with recall weighted ``recall_weight`` times as much as
    precision. Null ``spans`` are treated as empty.
    """

    def matches_annotation(span: Column) -> Column:
        intersection = least("end", span["end"]) - greatest("start", span["start"])
        union = greatest("end", span["end"]) - least("start", span["start"])
        return (span["kind"] == get(array_of(KINDS), col("kind"))) & (
            5 * intersection >= 4 * union
        )

    candidates = _with_candidates(
        examples.select("text", "spans"), "candidates"
    ).select(xxhash64("text").alias("draw"), "spans", inline("candidates"))
    is_positive = coalesce(exists("spans", matches_annotation), lit(False)).alias(
        "right"
    )
    sample = candidates.filter(~col("certain")).select(
        "draw", "kind", "features", is_positive
    )
    rows = sample.orderBy(*sample.columns).limit(max_candidates).collect()
    if not rows:
        return PiiDetector([], (0.0, 0.0), dict.fromkeys(KINDS, 1.0))
    text_hashes, kinds, features, labels = map(np.array, zip(*rows))

    is_holdout = text_hashes % 4 == 0
    trees = boosting.fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        boosting.predict_margins(trees, features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = boosting.fit_calibration(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_best_threshold(
            probabilities[kinds == kind_idx], labels[kinds == kind_idx], recall_weight
        )
        for kind_idx, kind in enumerate(KINDS)
    }
    return PiiDetector(trees, (slope, intercept), thresholds)


def fit_default_detector(spark: SparkSession) -> PiiDetector:
    """Fit a detector on synthetic examples. Fitting on annotated text from the target corpus gives better results."""
    return fit_detector(generate_synthetic_examples(spark))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets of spans sorted by start offset."""
    return evaluate_once(
        transform(spans, lambda span: span["end"]),
        lambda ends: prefix_scan(ends, greatest),
    )


def _previous_max_end(max_ends: Column, idx: Column) -> Column:
    return coalesce(get(max_ends, idx - 1), lit(0))


def _select_spans(scored_spans: Column, thresholds: Mapping[str, float]) -> Column:
    """Keep the certain spans, plus those that meet their threshold and are not contained in another kept span."""

    def with_sort_key(span: Column) -> Column:
        sort_key = (span["start"], -span["end"], ~span["certain"], -span["probability"])
        return struct(*sort_key, span.alias("span"))

    def drop_nested(spans: Column) -> Column:
        return evaluate_once(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, idx: span["certain"]
                | (span["end"] > _previous_max_end(max_ends, idx)),
            ),
        )

    def with_kind_name(span: Column) -> Column:
        kind = get(array_of(KINDS), span["kind"]).alias("kind")
        return struct(
            kind,
            *(
                span[name].alias(name)
                for name in ("start", "end", "certain", "probability")
            ),
        )

    kind_thresholds = array_of(thresholds[kind] for kind in KINDS)
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"] >= get(kind_thresholds, span["kind"]),
    )
    return transform(
        sort_array(
            evaluate_once(
                sort_array(transform(accepted_spans, with_sort_key))["span"],
                drop_nested,
            )
        ),
        with_kind_name,
    )


def find_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` array of (kind, start, end, certain, probability), sorted by start and then ``KINDS`` order.

    Offsets are zero-based code points, and ``end`` is exclusive. Certain spans are always kept, even if they
    overlap; they are the leftmost matches of the first four generators that pass validation. Among uncertain spans
    with identical offsets, the most probable is kept. Null or empty texts have no spans. Rows are processed
    independently, and an existing ``spans`` column is overwritten.
    """
    candidates_col = temp_column_name("candidates")
    slope, intercept = detector.calibration
    probability_sql = f"1 / (1 + exp(-({slope!r}D * ({boosting.margin_sql(detector.trees, 'x.features')}) + {intercept!r}D)))"
    scored_spans = expr(
        f"transform({candidates_col}, x -> struct(x.start, x.kind, x.end, x.certain, IF(x.certain, 1D, {probability_sql}) AS probability))"
    )
    spans = struct(_select_spans(scored_spans, detector.thresholds).alias("spans"))
    return with_struct_fields(_with_candidates(documents, candidates_col), spans).drop(
        candidates_col
    )


def redact(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``spans`` and ``clean_text``, in which each span is replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text yields an empty string.
    """
    spans = col("spans")
    placeholders = map_of({kind: f"[{kind.upper()}]" for kind in KINDS})

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, idx: Column) -> Column:
            prev_end = _previous_max_end(max_ends, idx)
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholders[span["kind"]]),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    redacted_text = evaluate_once(
        split(text_or_empty(), ""),
        lambda characters: evaluate_once(
            _running_max_end(spans), lambda x: replace_spans(characters, x)
        ),
    )
    docs_with_spans = find_personal_data(documents, detector)
    return docs_with_spans.withColumn(
        "clean_text", when(size(spans) > 0, redacted_text).otherwise(text_or_empty())
    )
