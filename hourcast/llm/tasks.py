"""Apply Python functions to texts inside Spark tasks, in chunks of bounded byte size."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Working memory scales with this limit or the longest text, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is less than ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return list(map(slice, boundaries, boundaries[1:]))


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a text array into slices by byte length using :func:`chunk_slices`."""
    return chunk_slices(pc.binary_length(texts).to_numpy())


def map_texts(
    func: Callable[..., list], return_type: str, texts: Column, *other_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing each chunk as a list of texts in bytes plus a list per extra column."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice].to_pylist() for column in columns]
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(func(*chunk), arrow_type) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, spark_type)(texts, *other_cols)


def count_text_chunks(
    df: DataFrame, func: Callable[[list[bytes]], Iterable[Mapping]], counts_schema: str
) -> DataFrame:
    """Group each chunk of ``text`` by ``label`` and return the partial counts that ``func`` produces as columns."""
    schema = StructType([df.schema["label"], *StructType.fromDDL(counts_schema)])
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            texts_by_label = defaultdict(list)
            for label, text in zip(
                chunk["label"].to_pylist(), chunk["text"].to_pylist()
            ):
                texts_by_label[label].append(text)
            for label, texts in texts_by_label.items():
                for columns in func(texts):
                    labels = pa.repeat(
                        pa.scalar(label, arrow_schema[0].type),
                        len(next(iter(columns.values()))),
                    )
                    yield pa.RecordBatch.from_pydict(
                        {"label": labels, **columns}, arrow_schema
                    )

    return df.select("label", "text").mapInArrow(count_partition, schema)


class _PickleByValue:
    """Unpickles to the wrapped object, including its classes, so executors do not need the package installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
