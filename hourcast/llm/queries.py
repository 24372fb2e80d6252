"""Reports that run the corpus operators on a data directory, replacing large outputs with digests.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
for a subset of the documents, and the evaluation items in ``benchmark`` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hourcast.frames import derive, select_columns
from hourcast.llm import bpe
from hourcast.llm.columns import utf8
from hourcast.llm.compression import fit_floors, judge_quality
from hourcast.llm.decontamination import find_contamination
from hourcast.llm.identifiers import IDENTIFIER_KINDS
from hourcast.llm.importance import resample
from hourcast.llm.language import fit_languages, identify_language
from hourcast.llm.personal_data import find_personal_data
from hourcast.llm.samples import attach_labels
from hourcast.llm.sharding import assign_shards, content_order
from hourcast.llm.simhash import near_duplicate_groups
from hourcast.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 24


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> str:
    return f"crc32(CAST(doc_id AS string)) % {num_folds} = {fold}"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule-based PII matches (counts by kind and a digest) and all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    annotated = find_personal_data(read_corpus_table(spark, data_dir))
    return select_columns(
        derive(annotated, evident="filter(spans, span -> span.evident)"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(evident, span -> span.kind = '{kind}')))"
            for kind in IDENTIFIER_KINDS
        },
        base_sha256=f"sha2({format_spans('evident')}, 256)",
        spans=format_spans("spans"),
        n_discovered="bigint(size(spans) - size(evident))",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the least id among its near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return derive(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of documents and holding out the rest for evaluation."""
    docs = derive(read_corpus_table(spark, data_dir), held_out=_in_fold(0, 5))
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    holdout_condition = _in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"toxic IS NOT NULL AND NOT {holdout_condition}"
    )
    model = fit_toxicity(attach_labels(docs, labels.select("doc_id", "toxic")))
    scored = score_toxicity(derive(docs, held_out=holdout_condition), model)
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "log_likelihood_ratio"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return select_columns(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, keeping identical texts adjacent.

    Balancing by size reassigns documents when a shard is added, so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(utf8("text"))
    )
    sharded = derive(
        assign_shards(docs, SHARDS, content_order()),
        law="'bytes'",
        grown_shard="CAST(NULL AS int)",
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's similarity to those labelled high quality, and whether importance resampling selects it.

    The sampling fraction is the proportion of labelled documents that are high quality, or 1 if none are labelled.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    sample_fraction = labels.selectExpr("coalesce(avg(int(quality = 1)), 1D)").first()[
        0
    ]
    return resample(
        docs,
        attach_labels(docs, labels.filter("quality = 1").select("doc_id")),
        sample_fraction,
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded bytes."""
    tokenized = bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), bpe.Codec.from_file(rank_file), packed=True
    )
    return select_columns(
        tokenized,
        "doc_id",
        n_tokens="length(token_ids) div 4",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, compression ratios and whether it passes filters fitted to the corpus."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return judge_quality(docs, fit_floors(docs)).drop("text")
