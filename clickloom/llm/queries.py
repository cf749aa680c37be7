"""Summary queries that run each operator over a corpus directory with production settings.

Texts, spans and token ids are reduced to counts and digests, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import tables
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.expressions import array_sum, text_or_empty
from clickloom.llm.language_model import score_texts
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from clickloom.llm.packing import pack_by_retrieval
from clickloom.llm.quality import COUNT_COLUMNS, assess_quality
from clickloom.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from clickloom.llm.sharding import DIMENSIONS, assign_hilbert_shards
from clickloom.llm.substrings import remove_repeated_passages
from clickloom.llm.toxicity import fit_chain, score_categories
from clickloom.sources.workspace import materialize

NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
CHAINED_CATEGORIES = ("quality", "toxic")
TOXICITY_THRESHOLD = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and length."""
    doc_metadata = tables.documents(spark, data_dir).select(
        "doc_id",
        *DIMENSIONS,
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_hilbert_shards(
        materialize(doc_metadata), NUM_SHARDS, tie_breakers=["doc_id", "text_crc32"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of pattern-matched secrets, plus all secret spans, per document.

    A span covers the full match; for an assignment, it runs from the name to the end of the value.
    """

    def to_sortable_entry(span: Column) -> Column:
        return F.struct(
            span.match_start.alias("start"),
            F.array_position(F.lit(list(KINDS)), span.kind).alias("rank"),
            F.concat_ws(":", span.kind, span.match_start, span.end).alias("spelled"),
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry)).spelled, ","
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(serialize_spans(filter_secrets(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, overlap count and matched word count."""
    contamination = find_contamination(
        tables.documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("bigint").alias("n_overlaps"),
        array_sum(F.col("overlaps.matched")).cast("bigint").alias("matched_words"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts and a text digest per document after removing repeats of 20+ words."""
    deduplicated = remove_repeated_passages(
        tables.documents(spark, data_dir), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with token id checksums."""
    return with_checksums(
        pack_documents(tables.documents(spark, data_dir), tokenizer_dir)
    ).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes length, repetition and divergence checks."""
    fails_base_checks = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return assess_quality(tables.documents(spark, data_dir)).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        f"{fails_base_checks} AS base_failed",
        f"NOT ({fails_base_checks} OR diverges) AS kept",
        "char_distance",
        "word_distance",
    )


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a classifier chain trained on the corpus labels."""
    docs = tables.documents(spark, data_dir)
    predictions = classify_toxicity(docs, tables.labels(spark, data_dir))
    return predictions.select("doc_id", "toxic", "toxic_probability")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scores = score_texts(tables.documents(spark, data_dir), is_train)
    return scores.withColumnRenamed("unigram_score", "base_score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts at 80% word bigram similarity."""
    docs = tables.documents(spark, data_dir)
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop(
        "text_hash"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the highest confidence as ``score``."""
    return scan_licenses(tables.documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base_phrases)) AS n_base",
        "bigint(array_min(base_phrases.start)) AS first_word",
        "bigint(array_max(base_phrases.start)) AS last_word",
        "array_join(sort_array(array_distinct(base_phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base_phrases.label, licenses.label)), ',') AS labels",
        "nvl(array_max(concat(base_phrases.priority, licenses.priority)), 0) / 100 AS score",
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a classifier chain on ``docs`` and add category probabilities and the ``toxic`` flag."""
    scored = score_categories(docs, fit_chain(docs, labels, CHAINED_CATEGORIES))
    return scored.withColumn("toxic", F.col("toxic_probability") >= TOXICITY_THRESHOLD)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_by_retrieval(docs, path, EOD_TOKEN_ID)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    source_exprs = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    )
    return pieces.selectExpr(*source_exprs, "sequence_id", "offset", "ids")
