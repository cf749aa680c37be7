"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.queries import secret_findings
from clickloom.llm.secret_scan import randomness_tests, redact_secrets, scan_secrets
from tests.comparison import as_rows, assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    with_conflicting_columns,
    documents,
)

HEX = "0123456789abcdef"
ACCESS_KEY = "AKIA" + "MADEUP42" * 2
SECRET_PATTERN_TEXTS = [
    f'😀 é Token = "{HEX * 2}" then {ACCESS_KEY}x and {ACCESS_KEY[:-1]}',
    "token=token: abcdefgh, PassWD':'a.b/c=-' api_key=short apikey  :  longer1 ſecret=abcdefg",
    f"{HEX}0123456 {HEX}01234567 AKIA{ACCESS_KEY} secret={ACCESS_KEY}",
    f"ü password=hunter22 {HEX * 2}\n" * 2000,
]
NON_SECRET_TEXTS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "getElementsByClassName",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "org/example/project/utilities",
    "quarterly-report-2023-final",
    "chapter12section3paragraph4",
    "aZ" * 15,
    string.ascii_lowercase + string.ascii_uppercase,
    "83749201837465920183746",
]


def random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def extract_secrets(spark, texts: list[str], **options) -> list[list[str]]:
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [
        [row.text[span.start : span.end] for span in row.secrets]
        for row in scanned_df.collect()
    ]


def test_pattern_findings_match_python_regex_reference(spark, stored, sample_texts):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *SECRET_PATTERN_TEXTS, *sample_texts.values()]),
        *[(None, SECRET_PATTERN_TEXTS[0])] * 2,
    ]
    findings_df = secret_findings(
        spark, stored(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        findings_df.drop("spans"),
        [(doc_id, *plain.summarize_secret_matches(text)) for doc_id, text in rows],
    )
    assert (
        findings_df.filter("doc_id IS NULL").first().spans
        == "assign:4:45,hex:13:45,access:52:72"
    )


def test_assignment_span_includes_name_but_secret_covers_only_value(spark, stored):
    texts = [
        "😀 passwd: 'hunter22'",
        f"secret={ACCESS_KEY}",
        f"{ACCESS_KEY}TOKEN=abcdef",
        "token=short",
    ]
    findings_df = secret_findings(spark, stored(documents(spark, enumerate(texts))))
    expected_spans = [
        "assign:2:19",
        "assign:0:27,access:7:27",
        "access:0:25,assign:20:32",
        "",
    ]
    assert_same_rows(
        findings_df.select("doc_id", "spans", "base_sha256"),
        [
            (doc_id, spans, plain.sha256(spans))
            for doc_id, spans in enumerate(expected_spans)
        ],
    )
    assert extract_secrets(spark, texts[:1]) == [["hunter22"]]


def test_randomness_statistics_match_known_values(spark):
    statistics = spark.range(1).select(randomness_tests(F.lit("00ff" * 5))).first()[0]
    chi_squared = 2 * 10**2 * 16 / 20 - 20
    transitions = 9
    assert statistics.uniformity == pytest.approx((chi_squared - 15) / 30**0.5)
    assert statistics.runs == pytest.approx((19 - 2 * transitions) / 19**0.5)
    assert statistics.serial == pytest.approx(
        (10 - transitions) * 7.5**2 / 21.25 / 19**0.5
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        HEX.upper(),
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_random_tokens_have_standard_normal_statistics_and_are_detected(
    spark, alphabet
):
    tokens = random_tokens(alphabet, 40, 400)
    docs = documents(spark, enumerate(tokens))
    statistics = np.array(
        as_rows(docs.select(F.inline(F.array(randomness_tests(F.col("text"))))))
    )
    assert np.allclose(statistics.mean(axis=0), 0, atol=0.25)
    assert np.allclose(statistics.std(axis=0), 1, atol=0.25)
    secrets_per_doc = extract_secrets(
        spark, [f"the key is {token}." for token in tokens]
    )
    assert sum(
        secrets == [token] for secrets, token in zip(secrets_per_doc, tokens)
    ) >= 0.98 * len(tokens)


def test_ignores_identifiers_words_and_non_random_patterns(spark):
    assert extract_secrets(spark, NON_SECRET_TEXTS) == [[]] * len(NON_SECRET_TEXTS)


def test_many_non_secret_tokens_reduce_recall_for_short_keys_only(spark):
    non_secret_text = " ".join(NON_SECRET_TEXTS * 10)

    def count_detections(length: int, context: str) -> int:
        tokens = random_tokens(string.ascii_letters + string.digits, length, 50)
        return sum(
            map(len, extract_secrets(spark, [f"{context} {token}" for token in tokens]))
        )

    assert count_detections(20, non_secret_text) < count_detections(20, "")
    assert count_detections(64, non_secret_text) == 50


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        SECRET_PATTERN_TEXTS[0],
        f"secret=pre.{HEX * 2}.post, ok",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(documents(spark, enumerate(texts)))
    expected = [
        f'😀 é Token = "[REDACTED]" then [REDACTED]x and {ACCESS_KEY[:-1]}',
        "secret=[REDACTED], ok",
        *EDGE_CASE_TEXTS,
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), list(enumerate(expected)))
    assert not scan_secrets(redacted_df).filter("size(secrets) > 0").collect()


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    assert_preserves_extra_columns(redact_secrets(docs), ["secrets"])
    assert not redact_secrets(docs.limit(0)).collect()
