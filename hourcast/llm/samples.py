"""Deterministic, size-limited samples of labelled documents for training classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from hourcast.frames import aggregate, derive, create_local_df
from hourcast.llm.columns import named, uniform, utf8
from hourcast.llm.tasks import CHUNK_BYTES
from hourcast.sources.scratch import materialize

# A label cardinality above the number of existing languages indicates that the wrong column was passed.
MAX_LABELS = 10_000


@dataclass(frozen=True)
class TextSample:
    """Distinct sampled ``(label, text)`` rows, and each label's approximate distinct text count before sampling."""

    rows: DataFrame
    population: dict


def attach_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    join_key: str = "doc_id",
) -> DataFrame:
    """Inner join documents to a uniform sample of at most ``max_rows`` label rows.

    The sample is broadcast to avoid shuffling the texts.
    """
    sampled_labels = labels.orderBy(
        xxhash64(named(join_key)), *map(named, labels.columns)
    ).limit(max_rows)
    return docs.drop(*set(labels.columns) - {join_key}).join(
        broadcast(materialize(sampled_labels)), join_key
    )


def sample_texts(
    docs: DataFrame, label: str, text: str, sample_bytes: int
) -> TextSample:
    """Take a stratified sample of whole texts in hash order, splitting ``sample_bytes`` equally among labels.

    Texts are deduplicated, and rows with no label or text are dropped. A text larger than its label's byte
    budget is sampled only if the label has no text that fits.
    """
    spark = docs.sparkSession
    rows = docs.select(named(label).alias("label"), utf8(text).alias("text"))
    rows = derive(rows, size="length(text)").where("label IS NOT NULL AND size > 0")
    stats_df = aggregate(
        rows,
        ["label"],
        texts="approx_count_distinct(text, 0.02)",
        mean="sum(size) / count(*)",
    )
    label_stats = stats_df.limit(MAX_LABELS + 1).collect()
    if len(label_stats) > MAX_LABELS:
        raise ValueError(
            f"{label} has over {MAX_LABELS} distinct values; it cannot be a class label"
        )
    bytes_per_label = sample_bytes // max(len(label_stats), 1)

    def filter_by_label_limit(df: DataFrame, column: str, limits: dict) -> DataFrame:
        records = ({"label": name, "bound": bound} for name, bound in limits.items())
        bounds = create_local_df(
            spark, records, {"label": dict(rows.dtypes)["label"], "bound": "double"}
        )
        return (
            df.join(broadcast(bounds), "label")
            .where(f"{column} <= bound")
            .drop("bound")
        )

    # Oversample by about 2x, then compute each label's cutoff from the text sizes alone.
    rates = {
        row.label: (2 * bytes_per_label / row.mean + 100) / row.texts
        for row in label_stats
    }
    candidates = filter_by_label_limit(
        rows.withColumn("draw", uniform(col("text"), lit("sample"))), "draw", rates
    )
    candidates = materialize(
        derive(
            candidates.dropDuplicates(["label", "draw"]),
            place=f"draw + int(size > {bytes_per_label})",
        )
    )
    sizes_pdf = (
        candidates.select("label", "place", "size")
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    cum_bytes = sizes_pdf["size"].astype("int64").groupby(sizes_pdf["label"]).cumsum()
    cutoffs = (
        sizes_pdf[(cum_bytes <= bytes_per_label) | (cum_bytes == sizes_pdf["size"])]
        .groupby("label")["place"]
        .max()
        .to_dict()
    )
    sampled = (
        filter_by_label_limit(candidates, "place", cutoffs)
        .select("label", "text")
        .repartition(sample_bytes // CHUNK_BYTES + 1)
    )
    return TextSample(
        materialize(sampled), {row.label: row.texts for row in label_stats}
    )
