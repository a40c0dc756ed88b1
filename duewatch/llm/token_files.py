"""Store a corpus as one token id stream, in entropy-coded files with block-level random access.

    <target>/files/*.rans   consecutive documents in each file
    <target>/manifest/      Parquet: each file's name, sizes and offset in the stream

Each task attempt writes to unique file names. Spark commits the manifest last, and it lists only
files from successful attempts. At worst, a lost executor leaves orphan files.

File layout (all little-endian):

    magic        8 bytes
    sizes        uint32 each: documents, table entries, blocks, and crc32 of the next five sections
    doc_ids      int64 per document
    has_id       one byte per document; 0 where the id is null
    lengths      uint32 per document
    table        uint32 ids, then their uint32 frequencies, shared by all blocks of the file
    checkpoints  one `rans.CHECKPOINT` per block
    words        uint32, concatenated in block order
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from duewatch.llm import rans
from duewatch.llm.arrays import sizes_to_offsets, from_arrow_lists, to_arrow_binary
from duewatch.llm.spans import ByteLevelEncoder, parse_byte_level_config
from duewatch.llm.tasks import cache_per_worker, ship_library, iter_slices
from duewatch.operators.ordered import with_running_aggregate
from duewatch.storage.folders import Folder
from duewatch.storage.scratch import materialize, scratch_scope

_MAGIC = b"TOKRANS1"
_HEADER = struct.Struct("<8s4I")
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SPANS_PER_CALL = 256

_URI_PATTERN = re.compile(
    r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their PyArrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each full text, append `end_id`, and write the tokens in ascending `doc_id` order.

    Null text is treated as empty and produces only the end id. Null ids sort first, ties on id are
    broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored. Empty
    input produces an empty manifest.

    Args:
        target: Output directory. It must not contain a manifest and must be accessible to Spark
            and PyArrow from all executors.
        tokenizer_path: A byte-level BPE file for the `tokenizers` library.
        file_tokens: Token count at which to roll over to a new file. Documents are never split.
    """
    spark = docs.sparkSession
    # Fully qualify the path; without a scheme, each executor would resolve it to its local disk.
    target = Folder(spark, target).full_path
    if "manifest" in Folder(spark, target).names():
        raise FileExistsError(f"{target} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    parse_byte_level_config(tokenizer_json)
    get_encoder = cache_per_worker(spark, partial(_encoder, tokenizer_json))
    ship_library(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        tokenized = _tokenize_batches(batches, get_encoder(), file_tokens)
        for file_index, documents in enumerate(tokenized):
            yield _write_file(
                target,
                f"{partition_id:08d}-{file_index:06d}-{attempt_id}.rans",
                documents,
                end_id,
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope():
        files_df = materialize(
            sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token-files"
        )
        stream_df = files_df.withColumn("stream", lit(0))
        manifest_df = with_running_aggregate(
            stream_df, ["stream"], ["file"], "start", "sum", "n_tokens"
        )
        manifest_df.drop("stream").write.parquet(f"{target}/manifest")


def read_token_files(
    spark: SparkSession, target: str, files_per_task: int = 4
) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens`, packed uint32 `ids`.

    The job fails with `rans.CorruptDataError` if a file is corrupt, or if its document or token
    count does not match the manifest.
    """
    target = Folder(spark, target).full_path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(f"{target}/files/{entry['file']}")
            if (len(file.doc_ids), file.bounds[-1]) != (
                entry["n_docs"],
                entry["n_tokens"],
            ):
                raise rans.CorruptDataError(
                    f"{entry['file']} is not the file that the manifest lists"
                )
            ids = to_arrow_binary(file.read(0, file.bounds[-1]), 4 * file.bounds).cast(
                pa.binary()
            )
            starts = entry["start"] + file.bounds[:-1]
            lengths = np.diff(file.bounds)
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )

    ship_library(spark)
    manifest_df = spark.read.parquet(f"{target}/manifest")
    num_partitions = 1 + manifest_df.count() // files_per_task
    return manifest_df.repartitionByRange(num_partitions, "start").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFile:
    """Reader for one token file. Document `i` spans the token range `bounds[i]:bounds[i + 1]`."""

    def __init__(self, location: str) -> None:
        self._files, self._path = _resolve_filesystem(location)
        with self._files.open_input_file(self._path) as file:
            header = file.read(_HEADER.size).ljust(_HEADER.size)
            magic, num_docs, num_entries, num_blocks, checksum = _HEADER.unpack(header)
            layout = [
                ("<i8", num_docs),
                ("?", num_docs),
                ("<u4", num_docs),
                ("<u4", 2 * num_entries),
            ]
            layout.append((rans.CHECKPOINT, num_blocks))
            offsets = sizes_to_offsets(
                [np.dtype(dtype).itemsize * count for dtype, count in layout]
            )
            index = file.read(min(offsets[-1], file.size()))
        if magic != _MAGIC or zlib.crc32(index) != checksum:
            raise rans.CorruptDataError(f"{location} is not a whole token file")
        doc_ids, has_id, lengths, table, self._checkpoints = (
            np.frombuffer(index, dtype, count, offset)
            for (dtype, count), offset in zip(layout, offsets)
        )
        self.doc_ids = pa.array(doc_ids, mask=~has_id)
        self.bounds = sizes_to_offsets(lengths)
        self._table = rans.FrequencyTable(*np.split(table.copy(), 2))
        self._offsets = (
            _HEADER.size + len(index) + 4 * sizes_to_offsets(self._checkpoints["words"])
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.bounds[-1]:
            raise IndexError(f"the file has no ids from {start} up to {stop}")
        start_block = start // rans.BLOCK_TOKENS
        end_block = -(-stop // rans.BLOCK_TOKENS)
        with self._files.open_input_file(self._path) as file:
            payload = file.read_at(
                self._offsets[end_block] - self._offsets[start_block],
                self._offsets[start_block],
            )
        words = np.frombuffer(payload, "<u4", len(payload) // 4)
        ids = rans.decode(self._checkpoints[start_block:end_block], words, self._table)
        return ids[start - start_block * rans.BLOCK_TOKENS :][: stop - start]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: ByteLevelEncoder, file_tokens: int
) -> Iterator[pa.Table]:
    """Tokenize the documents and yield one table of `doc_id` and `ids` per output file."""
    buffer, capacity = [], file_tokens
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        remaining = pa.table(
            {"doc_id": texts["doc_id"], "ids": encoder.encode(texts["text"])}
        )
        while len(remaining):
            cumulative_tokens = np.cumsum(
                remaining["ids"].chunk(0).value_lengths().to_numpy() + 1
            )
            num_rows = min(
                np.searchsorted(cumulative_tokens, capacity) + 1, len(remaining)
            )
            buffer.append(remaining[:num_rows])
            remaining = remaining[num_rows:]
            capacity = capacity - cumulative_tokens[num_rows - 1]
            if capacity <= 0:
                yield pa.concat_tables(buffer)
                buffer, capacity = [], file_tokens
    if buffer:
        yield pa.concat_tables(buffer)


def _write_file(
    target: str, name: str, documents: pa.Table, end_id: int
) -> pa.RecordBatch:
    """Write one token file and return its manifest entry."""
    ids, offsets = from_arrow_lists(documents["ids"])
    ids = np.insert(ids, offsets[1:], end_id)
    table = rans.FrequencyTable.of(ids)
    checkpoints, words = rans.encode(ids, table)
    sections = [
        documents["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        documents["doc_id"].is_valid().to_numpy(),
        (np.diff(offsets) + 1).astype("<u4"),
        table.ids,
        table.frequencies,
        checkpoints,
    ]
    index = b"".join(section.tobytes() for section in sections)
    header_fields = len(documents), len(table.ids), len(checkpoints), zlib.crc32(index)

    fs, directory = _resolve_filesystem(f"{target}/files")
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{name}") as file:
        num_bytes = file.write(
            _HEADER.pack(_MAGIC, *header_fields) + index + words.tobytes()
        )
    return pa.RecordBatch.from_pylist(
        [
            {
                "file": name,
                "n_docs": len(documents),
                "n_tokens": len(ids),
                "n_bytes": num_bytes,
            }
        ]
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a filesystem and path as Spark would, treating spaces, `%`, `#` and `?` literally."""
    scheme, host, path = _URI_PATTERN.fullmatch(location).groups("")
    if scheme in ("", "file"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """Build an encoder that delegates uncached spans to the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_spans(spans: list[str]) -> Iterator[bytes]:
        for start in range(0, len(spans), _SPANS_PER_CALL):
            batch = spans[start : start + _SPANS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield from to_arrow_binary(
                np.array(encoding.ids, np.int32), 4 * offsets
            ).to_numpy(False)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return ByteLevelEncoder(encode_spans, added_tokens)
