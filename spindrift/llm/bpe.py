"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join.

Spark splits the texts into words. Each block of a few thousand documents is dictionary-encoded
into its distinct words and a dictionary index (`slot`) per position. Only the distinct words are
shuffled, so even the most frequent word is shuffled just once per block. The lookup table encodes
each word once for the whole corpus, a join attaches token ids to each slot, and each block expands
them back into document order. The blocks themselves are never shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from spindrift.llm.arrays import offsets, apply_in_chunks, to_list_array, split_by_size
from spindrift.llm.corpus import sanitise_text
from spindrift.llm.scratch import get_bucket_count, materialise, materialise_bucketed
from spindrift.llm.vocabulary import Vocabulary

MAX_VOCABULARY = 2**20
_WORDS_PER_BLOCK = 2**23
_WORDS_PER_BATCH = 2**18
# Per-row overhead far exceeds the cost of joining an id, so several ids are decoded per row.
_LANES = range(12)
_BLOCK_SCHEMA = "block long, doc_ids array<long>, lengths array<int>, slots binary, words array<string>"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each full text, returning one row of `doc_id` and token `ids` per input row.

    Null or empty text yields no tokens. Special tokens are recognised in the text but never added.
    Document ids may be null or duplicated, other columns are ignored, and empty input yields
    empty output.
    """
    num_buckets = get_bucket_count(docs.sparkSession)
    doc_words_df = docs.select(
        col("doc_id").cast("long"), vocabulary.words(sanitise_text()).alias("words")
    )
    blocks_df = materialise_bucketed(
        doc_words_df.mapInArrow(_to_blocks, _BLOCK_SCHEMA),
        "blocks",
        "block",
        num_buckets,
    )
    block_words_df = blocks_df.select(
        "block", posexplode_outer("words").alias("slot", "word")
    )

    distinct_words_df = (
        block_words_df.select("word")
        .dropna()
        .repartition(num_buckets, "word")
        .distinct()
    )
    encoded_df = distinct_words_df.withColumn(
        "ids", apply_in_chunks(vocabulary.merges.encode, "array<int>", "word")
    )
    lookup_df = materialise_bucketed(encoded_df, "words", "word", num_buckets)

    slots_df = materialise(
        block_words_df.join(lookup_df.hint("merge"), "word").drop("word"), "slots"
    )
    cogrouped = (
        blocks_df.drop("words").groupBy("block").cogroup(slots_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(_ids_by_position, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column with the decoded `text`.

    Null and unknown ids are skipped, a null or empty array yields empty text, and invalid UTF-8
    becomes U+FFFD. An existing `text` column is overwritten. The vocabulary is broadcast, which
    avoids a shuffle and keeps each row's tokens contiguous and in order.
    """
    if len(vocabulary.pieces) > MAX_VOCABULARY:
        raise ValueError(
            f"A vocabulary of over {MAX_VOCABULARY} tokens is too large to broadcast"
        )
    ids, pieces = zip(*vocabulary.pieces.items())
    vocab_table = pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces})
    id_to_piece = broadcast(encoded_df.sparkSession.createDataFrame(vocab_table))

    passthrough_columns = encoded_df.drop("ids", "text").columns
    row = struct(
        *(col(f"`{name}`") for name in passthrough_columns), lit(True).alias("ids")
    )
    first_chunk_row = when(col("position") == 0, col("row")).alias("row")
    tokens_df = encoded_df.select(
        row.alias("row"), posexplode(_split_ids_into_lanes()).alias("position", "ids")
    )
    tokens_df = tokens_df.select(first_chunk_row, "ids.*")
    for lane in _LANES:
        tokens_df = tokens_df.join(
            id_to_piece.toDF(f"id{lane}", f"piece{lane}"), f"id{lane}", "left"
        )
    joined_pieces = concat(*(coalesce(f"piece{lane}", lit(b"")) for lane in _LANES))
    chunks_df = tokens_df.select("row", joined_pieces.alias("piece"))
    schema = StructType([chunks_df.schema["row"], StructField("text", StringType())])
    return (
        chunks_df.mapInArrow(_concatenate_chunks, schema)
        .select("row.*", "text")
        .drop("ids")
    )


def _split_ids_into_lanes() -> Column:
    """Split `ids` into one or more structs with one id per lane, padding the last with nulls."""

    def build_chunk(start: Column) -> Column:
        return struct(*(get("ids", start + lane).alias(f"id{lane}") for lane in _LANES))

    last_index = greatest(size("ids") - 1, lit(0))
    return transform(sequence(lit(0), last_index, lit(len(_LANES))), build_chunk)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        lengths = batch["words"].value_lengths().to_numpy()
        for span in split_by_size(lengths, _WORDS_PER_BLOCK):
            words, slots = _dictionary_encode_by_frequency(
                batch["words"][span].flatten().dictionary_encode()
            )
            doc_arrays = {"doc_ids": batch["doc_id"][span], "lengths": lengths[span]}
            doc_columns = {
                name: to_list_array(values, [len(values)])
                for name, values in doc_arrays.items()
            }
            word_columns = {
                "slots": [_compress(slots)],
                "words": to_list_array(words, [len(words)]),
            }
            yield pa.record_batch(
                {"block": [next(block_ids)], **doc_columns, **word_columns}
            )


def _dictionary_encode_by_frequency(
    words: pa.DictionaryArray,
) -> tuple[pa.Array, np.ndarray]:
    """Assign the lowest indices to the most frequent words so that the high bytes compress well."""
    indices = words.indices.to_numpy()
    counts = np.zeros(len(words.dictionary), np.int32)
    np.add.at(counts, indices, np.int32(1))
    frequency_table = pa.table({"count": counts, "word": words.dictionary})
    order = pc.sort_indices(
        frequency_table, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    return words.dictionary.take(order), np.argsort(order).astype("<i4")[indices]


def _compress(slots: np.ndarray) -> bytes:
    return zstandard.compress(slots.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress(compressed_slots: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed_slots), np.uint8
    ).reshape(4, -1)
    return byte_planes.T.ravel().view("<i4")


def _ids_by_position(block: pa.Table, answers: pa.Table) -> pa.Table:
    doc_ids = block["doc_ids"][0].values
    lengths = block["lengths"][0].values.to_numpy()
    slots = _decompress(block["slots"][0].as_py())
    doc_offsets = offsets(lengths)
    ids_by_slot = answers.sort_by("slot")["ids"].combine_chunks()
    tables = []
    for span in split_by_size(lengths, _WORDS_PER_BATCH):
        ids_by_word = ids_by_slot.take(
            slots[doc_offsets[span.start] : doc_offsets[span.stop]]
        )
        token_counts = np.diff(ids_by_word.offsets.to_numpy()[offsets(lengths[span])])
        tables.append(
            pa.table(
                {
                    "doc_id": doc_ids[span],
                    "ids": to_list_array(ids_by_word.flatten(), token_counts),
                }
            )
        )
    return pa.concat_tables(tables)


def _concatenate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate chunks from each non-null `row` up to the next; a text may span many batches."""

    def build_batch(rows: list[pa.Array], texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array([text.decode(errors="replace") for text in texts])
        return pa.record_batch({"row": pa.concat_arrays(rows), "text": decoded})

    rows, texts = [], []
    for batch in batches:
        starts = pc.indices_nonzero(batch["row"].is_valid()).to_pylist()
        chunks_by_row = to_list_array(
            batch["piece"].fill_null(b""), np.diff([0, *starts, len(batch)])
        )
        continuation, *new_texts = pc.binary_join(chunks_by_row, b"").to_pylist()
        if continuation:
            texts[-1] += continuation
        rows += [batch["row"].slice(start, 1) for start in starts]
        texts += map(bytearray, new_texts)
        if len(rows) > 1:
            yield build_batch(rows[:-1], texts[:-1])
            rows, texts = rows[-1:], texts[-1:]
    if rows:
        yield build_batch(rows, texts)
