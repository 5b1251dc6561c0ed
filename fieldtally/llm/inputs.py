"""Input column selection and vector validation for the operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(documents: DataFrame) -> DataFrame:
    """Cap Arrow batches at `BATCH_BYTES` unless the session already sets a limit. Return `documents` unchanged.

    By default a batch of texts takes up to 64 MB, in several off-heap copies, and idle workers retain
    that memory. The setting stays in the session, because Spark reads it only when the DataFrame is evaluated.
    """
    conf = documents.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return documents


def select_text_columns(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with the columns an operator adds."""
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    return limit_arrow_batch_size(texts)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = F.forall(
        vector,
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    return F.coalesce(all_finite, F.lit(False))


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for each id with a finite vector. Duplicate ids keep the one that sorts first."""
    valid_vectors = embeddings.filter(
        F.isnotnull("vec_id") & is_finite(F.col("embedding"))
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def vectors_to_matrix(
    vectors: pa.ChunkedArray, dtype: type, fill_value: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, padding shorter lists with `fill_value`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value, dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
