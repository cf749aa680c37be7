"""Credential detection using regex patterns and randomness tests on long tokens.

The scan uses only row-level SQL expressions, so it needs no shuffle and no Python UDFs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import (
    array_sum,
    let,
    regex_match_spans,
    prefix_scan,
    text_or_empty,
    expand_struct,
)

# Span kinds, in tie-breaking order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# A value assigned to a credential keyword, a cloud access key ID, and a long lower-case hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"

# Below 20 characters the tests cannot distinguish a key from a word.
CANDIDATE_PATTERN = r"(?<![\w+/-])[\w+/-]{20,}"

# Alphabets from narrowest to widest. A token uses the first one that contains all its characters.
# Letters are ordered by English frequency, so words cluster at one end of an alphabet.
DIGITS = "0123456789"
LOWER = "etaoinsrhldcumfpgwybvkxjqz"
UPPER = LOWER.upper()
ONE_CASE_ALPHABETS = (
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    UPPER + "234567",
    UPPER + DIGITS,
    LOWER + DIGITS,
)
MIXED_CASE_ALPHABETS = tuple(
    symbols + LOWER + DIGITS + UPPER for symbols in ("", "+/", "-_", "+/-_")
)

# Standard deviation of the sum of the three statistics; runs and serial have a correlation of 3/4.
COMBINED_STDDEV = math.sqrt(3 + 2 * 0.75)
# Names, words and paths of length n have a combined statistic of at least about this times sqrt(n).
NULL_HYPOTHESIS_DRIFT = 0.9
# A token whose combined statistic exceeds this in magnitude is not random, regardless of length.
RANDOMNESS_THRESHOLD = 4.0

PLACEHOLDER = "[REDACTED]"


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` findings, sorted by start and then kind.

    Offsets are zero-based code points, with an exclusive end. The kinds ``assign`` (the assigned
    value), ``access`` and ``hex`` are matched by regex and may overlap. ``random`` marks other
    tokens of 20 or more characters that pass randomness tests in their inferred encoding:
    chi-squared uniformity, runs and serial correlation. The tests give a p-value, the probability
    that ordinary text of that length looks as random, and the Benjamini-Hochberg procedure limits
    the expected fraction of false positives in a document's findings to ``false_discovery_rate``.

    Each finding also has ``match_start``, the offset of its full match. This is the start of the
    keyword for ``assign`` and equals ``start`` for every other kind.

    Null or empty text has no findings, and long text is scanned in full. Rows are scanned
    independently, including duplicates, and only ``text`` is read. Empty input returns no rows.
    Other columns pass through; an existing ``secrets`` column is replaced.
    """

    def find_spans(text: Column) -> Column:
        def add_random_spans(pattern_spans: Column) -> Column:
            matched = F.transform(
                pattern_spans, lambda span: _span("random", span.start, span.end)
            )
            random_spans = F.array_except(
                _find_random_spans(text, false_discovery_rate), matched
            )
            return F.sort_array(F.concat(pattern_spans, random_spans))

        return F.transform(
            let(_find_pattern_spans(text), add_random_spans),
            lambda span: F.struct(
                F.lit(list(KINDS))[span.kind].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
                span.match_start.alias("match_start"),
            ),
        )

    return expand_struct(
        docs, F.struct(let(text_or_empty(), find_spans).alias("secrets"))
    )


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Run :func:`scan_secrets` and replace the findings in ``text`` with ``[REDACTED]``.

    Overlapping findings share one placeholder. Text without findings, including null, is left
    unchanged. The offsets in ``secrets`` refer to the original text.
    """
    text, spans = F.col("text"), F.col("secrets")

    def redact_text(running_max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            prefix = F.substring(text, previous_end + 1, span.start - previous_end)
            return F.when(
                span.start >= previous_end, F.concat(prefix, F.lit(PLACEHOLDER))
            )

        suffix = F.substr(text, F.element_at(running_max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    redacted = let(prefix_scan(spans.end, F.greatest), redact_text)
    scanned_df = scan_secrets(docs, false_discovery_rate)
    return scanned_df.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(text)
    )


def randomness_tests(token: Column) -> Column:
    """Compute the ``uniformity``, ``runs`` and ``serial`` test statistics of a token.

    Each is approximately standard normal for characters drawn uniformly and independently from the
    token's alphabet, and positive for the repeats and runs of common letters in ordinary text.
    """

    def test_against_alphabet(alphabet: Column) -> Column:
        size, n = F.length(alphabet), F.length(token)

        def compute_statistics(centred: Column) -> Column:
            squared_counts = F.transform(
                F.array_distinct(F.split(token, "")),
                lambda char: F.pow(n - F.length(F.replace(token, char)), 2),
            )
            chi_squared = array_sum(squared_counts) * size / n - n
            products = F.zip_with(
                F.slice(centred, 1, n - 1),
                F.slice(centred, 2, n - 1),
                lambda a, b: a * b,
            )
            sign_changes = F.size(F.filter(products, lambda product: product < 0))
            return F.struct(
                ((chi_squared - size + 1) / F.sqrt(2 * (size - 1))).alias("uniformity"),
                ((n - 1 - 2 * sign_changes) / F.sqrt(n - 1)).alias("runs"),
                (array_sum(products) * 12 / (size * size - 1) / F.sqrt(n - 1)).alias(
                    "serial"
                ),
            )

        midpoint = (size + 1) / 2
        chars = F.split(token, "")
        return let(
            F.transform(chars, lambda c: F.position(c, alphabet) - midpoint),
            compute_statistics,
        )

    return let(_infer_alphabet(token), test_against_alphabet)


def _infer_alphabet(token: Column) -> Column:
    """Return the narrowest alphabet that matches the token.

    Single-case keys contain digits, so a token without digits gets a mixed-case alphabet.
    """

    def match_alphabet(alphabet: str) -> Column:
        digit_lookahead = r"(?=.*\d)" if alphabet in ONE_CASE_ALPHABETS else ""
        char_class = alphabet.replace("-", r"\-")
        return F.when(token.rlike(rf"\A{digit_lookahead}[{char_class}]++\z"), alphabet)

    return F.coalesce(*map(match_alphabet, ONE_CASE_ALPHABETS + MIXED_CASE_ALPHABETS))


def _span(
    kind: str, start: Column, end: Column, match_start: Column | None = None
) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(KINDS.index(kind)).alias("kind"),
        end.alias("end"),
        (start if match_start is None else match_start).alias("match_start"),
    )


def _find_pattern_spans(text: Column) -> Column:
    def find_full_matches(kind: str, pattern: str) -> Column:
        matches = regex_match_spans(text, F.lit(pattern))
        return F.transform(matches, lambda match: _span(kind, match.start, match.end))

    def to_value_span(match: Column) -> Column:
        length = F.length(F.regexp_extract(match.found, ASSIGNMENT_PATTERN, 2))
        return _span("assign", match.end - length, match.end, match.start)

    value_spans = F.transform(
        regex_match_spans(text, F.lit(ASSIGNMENT_PATTERN)), to_value_span
    )
    return F.concat(
        F.filter(
            value_spans, lambda span: span.end - span.start >= MIN_ASSIGNED_LENGTH
        ),
        find_full_matches("access", ACCESS_KEY_PATTERN),
        find_full_matches("hex", HEX_PATTERN),
    )


def _find_random_spans(text: Column, false_discovery_rate: float) -> Column:
    def score_candidate(match: Column) -> Column:
        span = _span("random", match.start, match.end)
        return F.struct(
            _ordinary_text_p_value(match.found).alias("chance"), span.alias("span")
        )

    def apply_benjamini_hochberg(ranked: Column) -> Column:
        step = false_discovery_rate / F.size(ranked)
        passing = F.transform(
            ranked, lambda test, i: F.when(test.chance <= (i + 1) * step, i + 1)
        )
        return F.slice(ranked.span, 1, F.coalesce(F.array_max(passing), F.lit(0)))

    # Skip tokens without letters: account and order numbers look as random as keys.
    candidates = F.filter(
        regex_match_spans(text, F.lit(CANDIDATE_PATTERN)),
        lambda m: m.found.rlike("[A-Za-z]"),
    )
    return let(
        F.sort_array(F.transform(candidates, score_candidate)), apply_benjamini_hochberg
    )


def _ordinary_text_p_value(token: Column) -> Column:
    """Return the p-value under the null hypothesis that the token is ordinary text.

    The combined statistic grows with length for ordinary text, but not for a random key.
    """

    def to_p_value(combined: Column) -> Column:
        z_score = combined - NULL_HYPOTHESIS_DRIFT * F.sqrt(F.length(token))
        return F.when(
            F.abs(combined) <= RANDOMNESS_THRESHOLD, let(z_score, _normal_cdf)
        ).otherwise(1.0)

    def combine_statistics(tests: Column) -> Column:
        # A strongly negative statistic, as from an alternating pattern, must not cancel the others.
        stats = [tests.uniformity, tests.runs, tests.serial]
        adjusted = [
            F.when(stat < -RANDOMNESS_THRESHOLD, -stat).otherwise(stat)
            for stat in stats
        ]
        return sum(adjusted) / COMBINED_STDDEV

    return let(let(randomness_tests(token), combine_statistics), to_p_value)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF within 0.0002 (logistic fit; Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-z * (1.5976 + 0.07056 * z * z)))
