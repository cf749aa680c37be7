"""Detect license statements in each row using ordered signature rules, without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import (
    let,
    regex_match_spans,
    prefix_scan,
    text_or_empty,
    expand_struct,
)
from clickloom.llm.license_rules import (
    BASE_RULES,
    MAX_WORDS,
    Rule,
    build_signature_rules,
)
from clickloom.sources.literals import array_literal

# Words are delimited by ASCII punctuation, control characters and spaces.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULE_TYPE = (
    "struct<label string, keyword string, pattern string, priority int, rank int>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan each text for licenses and add ``n_words``, ``base_phrases`` and ``licenses``.

    The last two are arrays of ``(label, start, end, priority)`` sorted by start, with zero-based,
    end-exclusive word offsets. ``base_phrases`` contains every occurrence of the three phrases that
    are always reported. ``licenses`` contains the matches for ``rules``, which defaults to the
    built-in signatures. A rule runs only if its keyword is among the text's words.

    Nested detections are suppressed, so "Lesser General Public License" is not also reported as
    the GPL. For partial overlaps, the lower-priority detection is dropped. If priorities are equal
    or spans are identical, the earlier rule takes precedence.

    Null or empty text has no words or detections, and long texts are not truncated. Rows, including
    duplicates, are processed independently, and only ``text`` is read. Empty input returns no rows.
    Other columns pass through unless they share a name with an output column.
    """
    rules = build_signature_rules() if rules is None else rules
    all_keywords = sorted({rule.keyword for rule in (*BASE_RULES, *rules)})

    def scan(words: Column) -> Column:
        def build_result(keywords: Column) -> Column:
            normalized_text = F.when(
                F.size(keywords) > 0, _normalize_text(text_or_empty())
            )
            return let(
                normalized_text,
                lambda text: F.struct(
                    F.size(words).cast("bigint").alias("n_words"),
                    _format_detections(_match_rules(text, keywords, BASE_RULES)).alias(
                        "base_phrases"
                    ),
                    _format_detections(
                        _resolve_overlaps(_match_rules(text, keywords, rules))
                    ).alias("licenses"),
                ),
            )

        return let(
            F.array_intersect(words, array_literal(all_keywords, "string")),
            build_result,
        )

    # Unicode lowercasing is fast, preserves word boundaries and can only make the keyword
    # prefilter more permissive.
    return expand_struct(docs, let(_extract_words(F.lower(text_or_empty())), scan))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _normalize_text(text: Column) -> Column:
    """Lowercase A-Z and join the words with spaces, adding a leading and a trailing space."""
    words = _extract_words(F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()))
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _match_rules(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches sorted by start offset, then descending length, then rule order."""
    rule_rows = [
        rule._replace(pattern=f" (?:{rule.pattern})(?= )")._asdict() | {"rank": rank}
        for rank, rule in enumerate(rules)
    ]

    def apply_rule(rule: Column) -> Column:
        return F.transform(
            regex_match_spans(text, rule.pattern, _count_spaces),
            lambda match: F.struct(
                match.start.alias("start"),
                (-match.end).alias("longest_first"),
                rule["rank"].alias("rank"),
                match.end.alias("end"),
                rule.label.alias("label"),
                rule.priority.alias("priority"),
            ),
        )

    candidate_rules = F.filter(
        array_literal(rule_rows, RULE_TYPE),
        lambda rule: F.array_contains(keywords, rule.keyword),
    )
    matches = F.sort_array(F.flatten(F.transform(candidate_rules, apply_rule)))
    return F.when(F.size(keywords) > 0, matches).otherwise(F.array())


def _resolve_overlaps(detections: Column) -> Column:
    def drop_nested(matches: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            return F.filter(
                matches,
                lambda match, i: (i == 0) | (match.end > F.get(running_max_end, i - 1)),
            )

        return let(prefix_scan(matches.end, F.greatest), filter_by_max_end)

    def filter_by_precedence(matches: Column) -> Column:
        # Start offsets are now unique, so overlapping matches are at most MAX_WORDS entries apart.
        def is_suppressed(match: Column, i: Column) -> Column:
            neighbors = F.slice(
                matches, F.greatest(i + 1 - MAX_WORDS, F.lit(1)), 2 * MAX_WORDS + 1
            )
            return F.exists(
                neighbors,
                lambda other: (_precedence(other) < _precedence(match))
                & (other.start < match.end)
                & (match.start < other.end),
            )

        return F.filter(matches, lambda match, i: ~is_suppressed(match, i))

    return let(let(detections, drop_nested), filter_by_precedence)


def _precedence(detection: Column) -> Column:
    return F.array(-detection.priority, detection["rank"])


def _format_detections(detections: Column) -> Column:
    fields = ("label", "start", "end", "priority")
    return F.transform(
        detections,
        lambda detection: F.struct(*[detection[name].alias(name) for name in fields]),
    )
