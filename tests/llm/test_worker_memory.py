"""Tests for limiting Python worker memory usage in the text operators."""

import pyarrow as pa

from fieldtally.llm import arrays
from fieldtally.llm.inputs import select_text_columns


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    documents = spark.range(1000, 2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 4000) AS text"
    )
    batches = (
        select_text_columns(documents)
        .mapInArrow(measure_batch_sizes, "texts bigint, size bigint")
        .collect()
    )
    assert sum(batch.texts for batch in batches) == 1000
    assert max(batch.size for batch in batches) < 3 * 2**20


def test_task_uses_system_allocator_and_restores_default():
    @arrays.returns_memory
    def get_allocator_names(batches):
        for _ in batches:
            yield pa.default_memory_pool().backend_name

    default_backend = pa.default_memory_pool().backend_name
    assert list(get_allocator_names(range(2))) == ["system", "system"]
    assert pa.default_memory_pool().backend_name == default_backend
