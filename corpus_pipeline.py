"""Convert a directory of raw documents into token sequences for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, size, when, xxhash64

from hourcast.frames import unused_name
from hourcast.llm import bpe
from hourcast.llm.columns import utf8
from hourcast.llm.decontamination import drop_contaminated
from hourcast.llm.language import fit_languages, filter_by_language
from hourcast.llm.personal_data import redact_personal_data
from hourcast.llm.queries import read_corpus_table
from hourcast.llm.simhash import drop_near_duplicates
from hourcast.session import session_builder
from hourcast.sources.scratch import scratch_path, scratch_scope
from hourcast.sources.versions import CommitLog

# Prose scores 2 to 3 bits per byte, and up to about 8 if it is short and half of it is a key or a number. After
# training on a few hundred KB per language, random letters, Base64 and other scripts score about 12 or more.
MAX_BITS_PER_BYTE = 10.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents with no letters or no likely language.

    The score is relative to the trained languages, so the code length must also be within ``MAX_BITS_PER_BYTE``.
    Null texts are dropped. A document with a null ``lang`` is classified by its text like any other.
    """
    return filter_by_language(
        docs, fit_languages(docs), max_bits_per_byte=MAX_BITS_PER_BYTE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, and one of repeated rows."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put tags in place of personal data, and recount ``n_chars`` where that changed the length. No row goes."""
    length_col = unused_name("length")
    masked_df = redact_personal_data(docs.withColumn(length_col, length("text")))
    n_chars = when(length("text") != col(length_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the ``lossless`` round-trip flag. A null text has no tokens."""
    decoded_df = bpe.encode_and_decode(docs, bpe.Codec.from_file())
    checks = {
        "n_tokens": size("token_ids").cast("bigint"),
        "lossless": col("decoded") == utf8("text"),
    }
    return decoded_df.withColumns(checks).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_overlap),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def _table_files_digest(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's data files without reading any data columns."""
    metadata = df.metadataColumn("_metadata")
    files = df.select(
        xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        ).alias("file")
    )
    return files.distinct().select(bit_xor("file")).first()[0]


def _side_input_digests(
    spark: SparkSession, sf_dir: str
) -> dict[str, int | str | None]:
    """Return the digests of the stages' side inputs, keyed by stage name."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return {
        "decontamination": _table_files_digest(benchmark_df),
        "bpe": bpe.Codec.from_file().digest,
    }


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next.

    If ``out`` is set, outputs are stored there in one directory per stage, and a later call resumes after the last
    completed stage. A change to the documents, benchmark files or token ranks reruns the stage that reads them and
    all downstream stages. Without ``out``, outputs are only kept for the lifetime of the application.
    """
    docs = read_corpus_table(spark, sf_dir)
    output_dir = out or scratch_path(spark)
    upstream_id, side_inputs = (
        (_table_files_digest(docs), _side_input_digests(spark, sf_dir))
        if out
        else (sf_dir, {})
    )
    for name, stage in STAGES:
        commit_log = CommitLog(spark, f"{output_dir}/{name}")
        fingerprint = [upstream_id, side_inputs.get(name)]
        if commit_log.record.get("source") != fingerprint:
            with commit_log.publish(source=fingerprint) as version_dir, scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(version_dir.path)
        docs = spark.read.parquet(commit_log.current().path)
        upstream_id = commit_log.record["folders"]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token sequences for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the result of each stage"
    )
    args = parser.parse_args()
    tokens_df = run(
        session_builder("corpus-pipeline").getOrCreate(), args.data, args.out
    )
    tokens_df.selectExpr(
        "count(*) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
