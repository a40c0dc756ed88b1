import zlib
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from duewatch.llm import queries, rans, token_files
from duewatch.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_bpe import TOKENIZER_PATH, library_ids
from tests.support import rows

EOS_TOKEN_ID = 50256


def stored(spark, output_dir) -> list[tuple]:
    records = rows(read_token_files(spark, str(output_dir)).orderBy("start"))
    return [(*row, np.frombuffer(ids, "<u4").tolist()) for *row, ids in records]


@pytest.fixture(scope="module")
def long_file(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    text = random_text("long", 100_000)
    write_token_files(
        make_documents(spark, [(1, text)]),
        str(output_dir),
        TOKENIZER_PATH,
        EOS_TOKEN_ID,
    )
    return next(output_dir.glob("files/*.rans")), [*library_ids(text), EOS_TOKEN_ID]


@pytest.mark.parametrize(
    "size", [1, 63, 64, 65, rans.BLOCK_TOKENS, 2 * rans.BLOCK_TOKENS + 1]
)
@pytest.mark.parametrize("alphabet", [1, 2, 200_000])
def test_rans_round_trip(size, alphabet):
    tokens = np.random.default_rng(size).integers(alphabet, size=size)
    table = rans.FrequencyTable.of(tokens)
    assert np.array_equal(rans.decode(*rans.encode(tokens, table), table), tokens)


def test_encoded_size_is_within_two_percent_of_entropy():
    tokens = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000
    counts = np.unique(tokens, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(tokens))).sum() / 8
    checkpoints, words = rans.encode(tokens, rans.FrequencyTable.of(tokens))
    assert checkpoints.nbytes + words.nbytes < 1.02 * entropy_bytes


def test_documents_round_trip_in_id_order_across_many_files(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, seed) for seed in range(80))]
    docs = [(37 * i % 101 - 20, text) for i, text in enumerate(texts)]
    clashing_df = with_clashing_columns(
        make_documents(spark, docs), "start", "ids", "file"
    )
    write_token_files(
        clashing_df, str(tmp_path), TOKENIZER_PATH, EOS_TOKEN_ID, file_tokens=500
    )

    ids = {doc_id: [*library_ids(text), EOS_TOKEN_ID] for doc_id, text in sorted(docs)}
    offsets = accumulate(map(len, ids.values()), initial=0)
    assert stored(spark, tmp_path) == [
        (doc_id, start, len(ids[doc_id]), ids[doc_id])
        for doc_id, start in zip(ids, offsets)
    ]
    assert len(list(tmp_path.glob("files/*"))) > 10


def test_handles_null_ids_ties_duplicates_and_orphan_files(spark, tmp_path):
    docs = [(2, "b"), (None, "a"), (2, "b"), (2, "c"), (1, None)]
    write_token_files(
        make_documents(spark, docs), tmp_path.as_uri(), TOKENIZER_PATH, EOS_TOKEN_ID
    )
    (tmp_path / "files" / "00000000-000000-lost.rans").write_bytes(b"half a file")
    actual = stored(spark, tmp_path)
    assert [row[:2] for row in actual] == [(None, 0), (1, 2), (2, 3), (2, 5), (2, 7)]
    assert sorted(row[3] for row in actual) == [
        [64, EOS_TOKEN_ID],
        [65, EOS_TOKEN_ID],
        [65, EOS_TOKEN_ID],
        [66, EOS_TOKEN_ID],
        [EOS_TOKEN_ID],
    ]


def test_files_are_stored_with_manifest_and_validated_against_it(spark, tmp_path):
    output_dir = tmp_path / "run #1 50%25"
    docs = make_documents(spark, [(1, "a"), (2, "b c")])
    write_token_files(
        docs, f"file:{output_dir}", TOKENIZER_PATH, EOS_TOKEN_ID, file_tokens=1
    )
    assert [row[:3] for row in stored(spark, output_dir)] == [(1, 0, 2), (2, 2, 3)]

    # Deliberately overwrite one file with another valid file.
    first, second = sorted(output_dir.glob("files/*.rans"))
    second.write_bytes(first.read_bytes())
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        stored(spark, output_dir)


def test_hadoop_paths_are_converted_to_arrow_uris(monkeypatch):
    monkeypatch.setattr(token_files, "FileSystem", SimpleNamespace(from_uri=str))
    # These URIs are test placeholders.
    assert (
        token_files._resolve_filesystem("s3a://example/run #1")
        == "s3://example/run%20%231"
    )
    assert (
        token_files._resolve_filesystem("hdfs://example:8020/ids")
        == "hdfs://example:8020/ids"
    )


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path), TOKENIZER_PATH, EOS_TOKEN_ID
    )
    assert stored(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, [(1, "a")]),
            str(tmp_path),
            TOKENIZER_PATH,
            EOS_TOKEN_ID,
        )


def test_reads_arbitrary_ranges_of_long_document(long_file):
    path, ids = long_file
    for start, stop in [
        (0, 1),
        (65_535, 65_537),
        (140_000, 140_010),
        (70_000, len(ids)),
    ]:
        assert TokenFile(str(path)).read(start, stop).tolist() == ids[start:stop]


def test_corruption_is_detected_and_isolated_to_its_block(long_file, tmp_path):
    path, ids = long_file
    original = path.read_bytes()
    corrupt_path = tmp_path / "damaged.rans"
    # Deliberate corruption: flip a bit in the last block, truncate the file, and alter the index.
    for content in (
        original[:-99] + bytes([original[-99] ^ 1]) + original[-98:],
        original[:-6],
    ):
        corrupt_path.write_bytes(content)
        assert TokenFile(str(corrupt_path)).read(0, 100).tolist() == ids[:100]
        with pytest.raises(rans.CorruptDataError):
            TokenFile(str(corrupt_path)).read(0, len(ids))
    for content in (original[:30] + b"?" + original[31:], b""):
        corrupt_path.write_bytes(content)
        with pytest.raises(rans.CorruptDataError):
            TokenFile(str(corrupt_path))


def test_query_matches_reference_tokenizer(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = sorted(rows(queries.read_table(spark, folder), "doc_id", "text"))
    ids = {doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in docs}
    offsets = accumulate(map(len, ids.values()), initial=0)
    assert sorted(rows(queries.token_file_round_trip(spark, folder))) == [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(ids, offsets)
    ]
