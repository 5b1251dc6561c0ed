import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from fieldtally.llm import queries
from fieldtally.llm.token_counts import count_document_tokens, count_tokens
from fieldtally.llm.token_planes import (
    ShardLayout,
    from_planes,
    read_token_planes,
    to_planes,
    write_token_planes,
)
from fieldtally.llm.tokenizing import TextEncoder
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

LONG_TEXT = generate_text(random.Random(8), 750_000)
EDGE_CASE_ROWS = [
    (None, "no id"),
    (-1, LONG_TEXT),
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
]


@pytest.fixture(scope="module")
def given_ids(data_dir, tiktoken_ids):
    documents = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: tiktoken_ids(row["text"]) for row in documents}


def simulate_executor_loss(documents):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return documents.select("doc_id", "text").mapInArrow(
        fail_on_first_attempt, "doc_id bigint, text string"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(9)
    fragments = [
        *"ab sZ9  \n\t'.é日\u00a0\u2003\u3000\u1680\x85\x1c\x00",
        "'ll",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=30)) for _ in range(2000)],
    ]
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, ids, offsets),) = TextEncoder.from_file(path, 2).encode([batch], {})
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_counts_sample_document_tokens_from_flat_files(spark, data_dir, given_ids):
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        [(doc_id, len(ids)) for doc_id, ids in given_ids.items()],
    )


@pytest.mark.parametrize(("block_ids", "id_bytes"), [(1, 2), (4, 4), (1000, 2)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, block_ids, id_bytes
):
    files = {
        "a b.bin": [7, 1, 7, 7, *[1] * 20, 7],
        "open.bin": [1, 7, 1, 0x0700, 0],
        "none.bin": [1] * 9,
        "0.bin": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + b"\x07"
        )
    assert collect_sorted_rows(
        count_tokens(spark, str(tmp_path), 7, id_bytes, block_ids)
    ) == [
        ("a b.bin", 0, 0, 0, True),
        ("a b.bin", 1, 1, 1, True),
        ("a b.bin", 2, 3, 0, True),
        ("a b.bin", 3, 4, 20, True),
        ("none.bin", 0, 0, 9, False),
        ("open.bin", 0, 0, 1, True),
        ("open.bin", 1, 2, 3, False),
    ]


def test_edge_case_token_counts_are_correct_after_task_retries(
    spark, tmp_path, tokenizer_file, tiktoken_ids
):
    encoder = TextEncoder.from_file(tokenizer_file, 50256)
    expected = [(doc_id, len(tiktoken_ids(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        count_document_tokens(table(spark, EDGE_CASE_ROWS), f"{tmp_path}/a", encoder),
        expected,
    )
    flaky_df = simulate_executor_loss(table(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        count_document_tokens(flaky_df, f"{tmp_path}/b", encoder), expected
    )


def test_rejects_separator_token_present_in_text(spark, tmp_path, tokenizer_file):
    with pytest.raises(Exception, match="cannot separate"):
        count_document_tokens(
            table(spark, [(1, "#")]),
            str(tmp_path),
            TextEncoder.from_file(tokenizer_file, 2),
        )


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_plane_encoding_round_trips_token_ids(plane_bits, dtype):
    ids = np.random.default_rng(0).integers(
        0, np.iinfo(dtype).max, 1001, dtype, endpoint=True
    )
    planes = to_planes(ids, plane_bits)
    assert len(planes) == 8 * ids.itemsize // plane_bits
    assert np.array_equal(from_planes(list(planes), plane_bits, len(ids)), ids)


def test_sample_documents_round_trip_through_token_planes(spark, data_dir, given_ids):
    sequences = [np.array([*ids, 2], "<u4") for ids in given_ids.values()]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = zip(given_ids, offsets, map(len, sequences), map(zlib.crc32, sequences))
    assert_same_rows(queries.token_plane_checksums(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("layout", "end_id"),
    [(ShardLayout(1, 1001, 1), 70_000), (ShardLayout(), 2)],
    ids=["bits", "bytes"],
)
def test_full_and_range_reads_return_edge_case_rows_in_order(
    spark, tmp_path, tokenizer_file, tiktoken_ids, layout, end_id
):
    encoder = TextEncoder.from_file(tokenizer_file, end_id)
    manifest = write_token_planes(
        table(spark, EDGE_CASE_ROWS[::-1]), str(tmp_path), encoder, layout
    ).toPandas()
    sequences = [[*tiktoken_ids(text), end_id] for _, text in EDGE_CASE_ROWS]
    offsets = list(accumulate(map(len, sequences), initial=0))
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(EDGE_CASE_ROWS, offsets, sequences)
    ]
    assert_same_rows(read_token_planes(spark, str(tmp_path)), expected)
    assert_same_rows(
        read_token_planes(spark, str(tmp_path), offsets[6] + 1, offsets[8]),
        expected[6:8],
    )
    assert manifest.n_bytes.sum() < 0.75 * encoder.id_bytes * offsets[-1]
    assert (len(manifest) > 1) == (layout.shard_ids == 1)
    with pytest.raises(FileExistsError):
        write_token_planes(table(spark, []), str(tmp_path), encoder)


def test_reading_corrupted_shard_raises(spark, tmp_path, tokenizer_file):
    write_token_planes(
        table(spark, [(1, LONG_TEXT[:900])]),
        str(tmp_path),
        TextEncoder.from_file(tokenizer_file, 2),
    )
    (shard,) = tmp_path.glob("*.planes")
    # Simulate corruption by flipping one bit in the first compressed frame.
    content = bytearray(shard.read_bytes())
    content[40] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="decompression error"):
        read_token_planes(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path, tokenizer_file):
    encoder = TextEncoder.from_file(tokenizer_file, 50256)
    assert (
        collect_sorted_rows(
            count_document_tokens(table(spark, []), f"{tmp_path}/flat", encoder)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            write_token_planes(table(spark, []), f"{tmp_path}/planes", encoder)
        )
        == []
    )
    assert collect_sorted_rows(read_token_planes(spark, f"{tmp_path}/planes")) == []
