"""Remove passages that appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
A window's *anchor* (minimizer) is the smallest hash among its shorter word n-grams. Equal windows
have equal anchors, and adjacent windows usually share one, so a document splits into *phrases* that
each need to be checked only against their anchor's shard:

1. The documents are partitioned into blocks. This is the only shuffle of full texts.
2. Each block counts its anchors, and the counts are aggregated to find those in multiple documents.
3. Each block sends the phrases with shared anchors to their shards, deduplicated by text.
4. Each shard builds its index, queries it with the phrases, and emits the intervals whose
   matching statistics reach the window length.
5. Each block removes those intervals.

Hashes are used only for routing. Words are compared by value, so the result is exact.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from duewatch.llm.arrays import (
    sizes_to_offsets,
    from_arrow_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_arrow_binary,
    to_arrow_lists,
)
from duewatch.llm.columns import row_key
from duewatch.llm.fm_index import FMIndex
from duewatch.llm.tasks import ship_library
from duewatch.llm.words import Words, hash_windows, mix64
from duewatch.operators.joins import lookup

_Step = Callable[[pa.Table], pa.Table]
_Batches = Iterator[pa.RecordBatch]

_ANCHOR_SCHEMA = "bucket long, block long, anchors array<long>, counts array<long>"
_SHARED_ANCHOR_SCHEMA = "block long, anchors array<long>, crowded array<boolean>"
_PHRASE_SCHEMA = """shard long, route int, doc_id long, block long, row long, starts array<long>,
    length long, phrase binary"""
_INTERVAL_SCHEMA = "block long, row long, start long, stop long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,stop:long>>"

# Phrases overlap, so a fully duplicated text expands by roughly this factor.
_SHARDS_PER_BLOCK = 4
# Anchors are small, and fewer buckets let a block pack more of them into a row.
_BLOCKS_PER_BUCKET = 6
# Per-row overhead counted towards the block size, which also limits the rows per block.
_ROW_BYTES = 32


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = 3 << 20, crowd: int = 1000
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Returns every row with the deduplicated `text`, `n_words` (before removal), `n_removed`, and
    `removed`: zero-based word index ranges with an exclusive `stop`. Words are delimited by ASCII
    whitespace, and matches are evaluated against the original input. Each word is removed with its
    trailing whitespace; everything else is preserved.

    Null and short texts are unchanged. Rows with a null id are unchanged and never match others.
    Rows with the same id are not matched against each other, and duplicate rows are preserved.
    Other columns pass through unless named like a result column. Empty input gives empty output.

    Args:
        block_bytes: Bytes of text a task processes at a time. A longer text is never split.
        crowd: Hot-key threshold. An anchor in more documents than this has its windows spread
            across all shards.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    ship_library(docs.sparkSession)
    row_size = zeroifnull(octet_length("text")) + _ROW_BYTES
    key_sizes = docs.groupBy(row_key()).agg(
        F.sum(row_size).alias("all"), F.max(row_size).alias("one")
    )
    total_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    job = _Job(window, crowd, blocks=math.ceil((total_bytes or 1) / block_bytes))
    if (max_duplicate_bytes or 0) <= block_bytes:
        return _run_job(job, docs, block_bytes)

    # A row's duplicates would all hash to one block and overflow it, so deduplicate and join back.
    result_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    distinct_docs = (
        docs.select("doc_id", "text").distinct().withColumn("key", row_key())
    )
    keyed_docs = docs.select(
        row_key().alias("key"), struct("*").dropFields(*result_columns).alias("rest")
    )
    cleaned_docs = lookup(
        keyed_docs, _run_job(job, distinct_docs, block_bytes), ["key"], "inner"
    )
    return cleaned_docs.select("rest.*", *result_columns)


def _run_job(job: "_Job", docs: DataFrame, block_bytes: int) -> DataFrame:
    """Partition the documents into blocks and run the job's steps on them."""
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    # All three consumers read every column, so Spark reuses a single shuffle for them.
    partitioned_docs = docs.select(
        pmod(xxhash64(row_key()["hash"]), lit(job.blocks)).alias("block"),
        row_key()["hash"].alias("hash"),
        col("doc_id").cast("long").alias("doc_id"),
        "text",
        struct("*").dropFields(*result_schema.names).alias("rest"),
    )
    blocks = _group_round_robin(partitioned_docs, "block")
    anchors = blocks.applyInArrow(
        lambda block: job.count_anchors(block), _ANCHOR_SCHEMA
    )
    find_shared = _make_streaming_step(
        job.find_shared, job.fold_crowded, 8 * block_bytes
    )
    shared_anchors = _group_round_robin(anchors, "bucket").applyInArrow(
        find_shared, _SHARED_ANCHOR_SCHEMA
    )
    phrases = blocks.cogroup(_group_round_robin(shared_anchors, "block")).applyInArrow(
        lambda block, block_anchors: job.send_phrases(block, block_anchors),
        _PHRASE_SCHEMA,
    )
    match = _make_streaming_step(job.match, _deduplicate_phrases, 8 * block_bytes)
    intervals = _group_round_robin(phrases, "shard").applyInArrow(
        match, _INTERVAL_SCHEMA
    )
    cleaned_docs = blocks.cogroup(_group_round_robin(intervals, "block")).applyInArrow(
        _cut, StructType([partitioned_docs.schema["rest"], *result_schema])
    )
    return cleaned_docs.select("rest.*", *result_schema.names)


def _group_round_robin(df: DataFrame, key_column: str) -> GroupedData:
    """Group by an integer key. Round-robin assignment balances tasks better than hashing."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = df.withColumn(key_column, col(key_column).cast("int"))
    return keyed_df.repartitionById(n_partitions, key_column).groupBy(key_column)


def _make_streaming_step(
    step: _Step, compact: _Step, max_bytes: int
) -> Callable[[_Batches], _Batches]:
    """Wrap `step` to run incrementally on a group that may get the same key from every block.

    When the buffer exceeds its limit, `step` processes it and `compact` keeps only what later rows
    need. `step` may therefore reprocess a row, and its output must stay valid as more rows arrive.
    """

    def process_batches(batches: _Batches) -> _Batches:
        buffer, limit = [], max_bytes
        for batch in batches:
            if sum(buffered.nbytes for buffered in buffer) > limit:
                table = pa.Table.from_batches(buffer)
                yield from step(table).to_batches()
                table = compact(table).cast(table.schema)
                buffer, limit = table.to_batches(), max(limit, 2 * table.nbytes)
            buffer.append(batch)
        yield from step(pa.Table.from_batches(buffer)).to_batches()

    return process_batches


class _Block:
    """The distinct rows of a block, indexed in the same deterministic order for every consumer."""

    def __init__(self, docs: pa.Table) -> None:
        doc_ids = docs["doc_id"].fill_null(0).to_numpy()
        keys = np.column_stack([docs["hash"], doc_ids])
        _, first_indices, self.row_of_doc = np.unique(
            keys, return_index=True, return_inverse=True, axis=0
        )
        self.number = docs["block"][0].as_py()
        self.words = Words.split(docs["text"].take(first_indices))
        self.has_id = docs["doc_id"].is_valid().to_numpy()[first_indices]
        self.doc_ids = doc_ids[first_indices]


class _Phrases(NamedTuple):
    """Runs of consecutive windows; `firsts` holds their starting word offsets within the block."""

    rows: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, indices: np.ndarray) -> "_Phrases":
        return _Phrases(*(column[indices] for column in self))


@dataclass(frozen=True)
class _Job:
    """The executor-side steps and their shared configuration."""

    window: int
    crowd: int
    blocks: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the block's rows containing each anchor, packed into one output row per bucket."""
        block = _Block(docs)
        phrases = self._phrases(block)
        phrases = phrases.take(np.argsort(phrases.anchors, kind="stable"))
        distinct_row_anchors = phrases.anchors[
            run_offsets(phrases.anchors, phrases.rows)[:-1]
        ]
        anchors, counts = np.unique(distinct_row_anchors, return_counts=True)
        buckets = (mix64(anchors) % math.ceil(self.blocks / _BLOCKS_PER_BUCKET)).astype(
            np.int64
        )
        packed = _collect_lists_by_key(
            "bucket", buckets, anchors=anchors, counts=counts
        )
        return packed.append_column(
            "block", pa.array(np.full(len(packed), block.number))
        )

    def find_shared(self, bucket: pa.Table) -> pa.Table:
        """Return the anchors that occur in multiple rows of the corpus, grouped by block."""
        blocks, anchors, _, totals = _unpack_bucket(bucket)
        blocks, anchors, totals = (
            column[totals > 1] for column in (blocks, anchors, totals)
        )
        return _collect_lists_by_key(
            "block", blocks, anchors=anchors, crowded=totals > self.crowd
        )

    def fold_crowded(self, bucket: pa.Table) -> pa.Table:
        """Compact the bucket by collapsing each hot anchor into one entry with its total count."""
        blocks, anchors, counts, totals = _unpack_bucket(bucket)
        keep_mask = totals <= self.crowd
        keep_mask[np.unique(anchors, return_index=True)[1]] = True
        counts = np.where(totals > self.crowd, totals, counts)
        packed = _collect_lists_by_key(
            "block",
            blocks[keep_mask],
            anchors=anchors[keep_mask],
            counts=counts[keep_mask],
        )
        return packed.add_column(0, "bucket", bucket["bucket"][: len(packed)])

    def send_phrases(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Route the block's candidate phrases to shards, combining duplicates before the shuffle.

        Only the earliest document emits a phrase's text, along with all its positions there. Later
        documents are known duplicates and emit only intervals, spread across the shards. A shard
        therefore receives each phrase's text at most once per block, however frequent it is.
        """
        block = _Block(docs)
        phrases = self._shared_phrases(block, shared_anchors)
        lengths = phrases.windows + self.window - 1
        doc_ids = block.doc_ids[phrases.rows]
        encoded = block.words.phrases(phrases.firsts, lengths).dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        is_dup = doc_ids > _min_per_group(phrase_ids, doc_ids)[phrase_ids]

        originals = np.flatnonzero(~is_dup)
        originals = originals[np.argsort(phrase_ids[originals], kind="stable")]
        group_offsets = run_offsets(phrase_ids[originals], phrases.rows[originals])
        first_indices = originals[group_offsets[:-1]]
        dup_rows, dup_starts, dup_stops = _merge(
            phrases.rows[is_dup],
            phrases.firsts[is_dup],
            (phrases.firsts + lengths)[is_dup],
        )

        rows = np.concatenate([phrases.rows[first_indices], dup_rows])
        routes = mix64(
            np.concatenate(
                [phrases.anchors[first_indices], dup_starts + (block.number << 32)]
            )
        )
        offsets = sizes_to_offsets(
            np.concatenate([np.diff(group_offsets), np.ones_like(dup_rows)])
        )
        starts = np.concatenate([phrases.firsts[originals], dup_starts])
        texts = encoded.dictionary.take(phrase_ids[first_indices]).cast(pa.binary())
        return pa.table(
            {
                "shard": (routes % (_SHARDS_PER_BLOCK * self.blocks)).astype(np.int64),
                "route": (routes >> 33).astype(np.int32),
                "doc_id": block.doc_ids[rows],
                "block": np.full(len(rows), block.number),
                "row": rows,
                "starts": to_arrow_lists(
                    starts - block.words.bounds[rows][parent_indices(offsets)], offsets
                ),
                "length": np.concatenate(
                    [lengths[first_indices], dup_stops - dup_starts]
                ),
                "phrase": pa.concat_arrays(
                    [texts, pa.nulls(len(dup_rows), pa.binary())]
                ),
            }
        )

    def match(self, shard: pa.Table) -> pa.Table:
        """Return the duplicate intervals in a shard's phrases as document-relative word offsets."""
        has_text = shard["phrase"].is_valid().to_numpy()
        dup_indices = np.flatnonzero(~has_text)
        offsets = np.zeros_like(dup_indices)
        lengths = shard["length"].to_numpy()[dup_indices]
        if has_text.any():
            phrase_indices, match_offsets, match_lengths = self._search(
                shard.filter(has_text)
            )
            dup_indices = np.concatenate(
                [dup_indices, np.flatnonzero(has_text)[phrase_indices]]
            )
            offsets = np.concatenate([offsets, match_offsets])
            lengths = np.concatenate([lengths, match_lengths])

        starts, list_offsets = from_arrow_lists(shard["starts"].take(dup_indices))
        parents = parent_indices(list_offsets)
        starts = starts + offsets[parents]
        return (
            shard.select(["block", "row"])
            .take(dup_indices[parents])
            .append_column("start", pa.array(starts))
            .append_column("stop", pa.array(starts + lengths[parents]))
        )

    def _search(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return phrase index, offset and length of each maximal match at least a window long."""
        encoded = shard["phrase"].combine_chunks().dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        words = Words.split(encoded.dictionary)
        vocabulary = words.column.dictionary_encode()
        symbols = vocabulary.indices.to_numpy().astype(np.int64)
        doc_ranks = np.unique(shard["doc_id"], return_inverse=True)[1]
        min_ranks = _min_per_group(phrase_ids, doc_ranks)
        index = FMIndex(symbols, words.bounds, min_ranks, len(vocabulary.dictionary))

        # Skip each route's earliest document, which has nothing earlier to match.
        routes = np.unique(shard["route"], return_inverse=True)[1]
        queries = np.flatnonzero(doc_ranks > _min_per_group(routes, doc_ranks)[routes])
        sizes = words.counts[phrase_ids[queries]]
        offsets = sizes_to_offsets(sizes)
        match_lengths = index.matching_statistics(
            symbols[concat_ranges(words.bounds[phrase_ids[queries]], sizes)],
            offsets,
            doc_ranks[queries],
        )
        is_maximal = np.diff(match_lengths, prepend=0) >= 0
        hits = np.flatnonzero(is_maximal & (match_lengths >= self.window))
        parents = np.searchsorted(offsets, hits, side="right") - 1
        return queries[parents], hits - offsets[parents], match_lengths[hits]

    def _phrases(self, block: _Block) -> _Phrases:
        """Assign each window of the block to exactly one phrase of at most `window` windows."""
        counts = np.maximum(block.words.counts - self.window + 1, 0) * block.has_id
        starts = concat_ranges(block.words.bounds[:-1], counts)
        rows = parent_indices(sizes_to_offsets(counts))
        anchor_words = max(1, self.window // 2)
        hashes = hash_windows(block.words.hashes, anchor_words)
        min_hashes = hashes.copy()
        for shift in range(1, self.window - anchor_words + 1):
            np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
        anchors = min_hashes[starts]

        runs = run_offsets(anchors, rows)
        split_counts = -(-np.diff(runs) // self.window)
        first_indices = np.repeat(
            runs[:-1], split_counts
        ) + self.window * concat_ranges(0, split_counts)
        window_counts = np.diff(first_indices, append=len(starts))
        return _Phrases(
            rows[first_indices],
            starts[first_indices],
            window_counts,
            anchors[first_indices],
        )

    def _shared_phrases(self, block: _Block, shared_anchors: pa.Table) -> _Phrases:
        """Return phrases with a shared anchor, rekeying each hot-anchor window by its own hash."""
        anchors = from_arrow_lists(shared_anchors["anchors"])[0]
        phrases = self._phrases(block)
        phrases = phrases.take(np.flatnonzero(_isin_sorted(phrases.anchors, anchors)))
        is_hot = _isin_sorted(
            phrases.anchors, anchors[from_arrow_lists(shared_anchors["crowded"])[0]]
        )

        split_counts = np.where(is_hot, phrases.windows, 1)
        parents = parent_indices(sizes_to_offsets(split_counts))
        starts = concat_ranges(phrases.firsts, split_counts)
        window_hashes = hash_windows(block.words.hashes, self.window)[starts]
        return _Phrases(
            phrases.rows[parents],
            starts,
            (phrases.windows // split_counts)[parents],
            np.where(is_hot[parents], window_hashes, phrases.anchors[parents]),
        )


def _unpack_bucket(
    bucket: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's block, anchor and count, plus the anchor's total count."""
    (anchors, offsets), (counts, _) = from_arrow_lists(
        bucket["anchors"]
    ), from_arrow_lists(bucket["counts"])
    anchor_ids = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(anchor_ids, counts).astype(np.int64)[anchor_ids]
    return (
        np.repeat(bucket["block"].to_numpy(), np.diff(offsets)),
        anchors,
        counts,
        totals,
    )


def _deduplicate_phrases(shard: pa.Table) -> pa.Table:
    """Drop fully duplicated phrases, keeping those that an earlier document may still match."""
    shard = shard.filter(shard["phrase"].is_valid())
    phrase_ids = shard["phrase"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    return shard.filter(doc_ids == _min_per_group(phrase_ids, doc_ids)[phrase_ids])


def _cut(docs: pa.Table, intervals: pa.Table) -> pa.Table:
    """Remove the words covered by `intervals` from the block's documents."""
    block = _Block(docs)
    words, rows = block.words, intervals["row"].to_numpy()
    rows, starts, stops = _merge(
        rows,
        *(
            intervals[column].to_numpy() + words.bounds[rows]
            for column in ("start", "stop")
        )
    )
    row_offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
    removed = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], stops - words.bounds[rows]], ["start", "stop"]
    )

    next_word_starts = np.append(words.starts, len(words.data))[stops]
    sizes = (
        np.minimum(next_word_starts, words.byte_bounds[rows + 1]) - words.starts[starts]
    )
    boundaries = np.column_stack(
        [words.starts[starts], words.starts[starts] + sizes]
    ).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(words.data))
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    texts = to_arrow_binary(
        retained_bytes, words.byte_bounds - sizes_to_offsets(sizes)[row_offsets]
    ).cast(pa.binary())
    text_indices = pa.array(block.row_of_doc, mask=docs["text"].is_null().to_numpy())
    return pa.table(
        {
            "rest": docs["rest"],
            "text": texts.view(pa.string()).take(text_indices),
            "n_words": words.counts[block.row_of_doc],
            "n_removed": segment_sums(stops - starts, row_offsets)[block.row_of_doc],
            "removed": to_arrow_lists(removed, row_offsets).take(block.row_of_doc),
        }
    )


def _merge(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each row. Word offsets are block-relative."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    after_gap = starts > np.roll(max_stops, 1)
    runs = run_offsets(rows, np.cumsum(after_gap))
    return rows[runs[:-1]], starts[runs[:-1]], max_stops[runs[1:] - 1]


def _collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group by key and collect each column's values into a list."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    lists = {
        column: to_arrow_lists(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({name: keys[order[offsets[:-1]]], **lists})


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def _isin_sorted(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    lookup_hashes = np.sort(np.append(lookup_hashes, -1))
    return (
        lookup_hashes[np.searchsorted(lookup_hashes, hashes, side="right") - 1]
        == hashes
    )
