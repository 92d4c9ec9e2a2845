"""Count tokens using rank-synchronous BPE merging, in one pass and without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from spindrift.llm.arrays import offsets, apply_in_chunks
from spindrift.llm.corpus import sanitise_text
from spindrift.llm.vocabulary import Vocabulary

# Each distinct word is encoded once per chunk, so larger chunks avoid more duplicate work.
_CHUNK_BYTES = 16 * 2**20


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 512
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    Texts are never truncated, and null text is treated as empty. A special token in the text counts
    as one token; none are added. Rows are independent, so ids may be null or duplicated, and empty
    input produces empty output. Existing columns with these three names are replaced.
    """
    sizes = {
        "n_bytes": octet_length(sanitise_text()).cast("long"),
        "n_tokens": token_count(vocabulary),
    }
    return docs.withColumns(sizes).withColumn("over_limit", col("n_tokens") > limit)


def token_count(vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in `text`, for use as a size when mixing or sharding."""
    merges = vocabulary.merges

    def count_chunk_tokens(texts: pa.ListArray) -> pa.Array:
        words = texts.flatten().dictionary_encode()
        tokens_per_word = merges.encode(words.dictionary).value_lengths().to_numpy()
        cumulative_tokens = offsets(tokens_per_word[words.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_tokens[offsets(texts.value_lengths().to_numpy())])
        )

    words = vocabulary.words(sanitise_text())
    return apply_in_chunks(count_chunk_tokens, "long", words, piece_bytes=_CHUNK_BYTES)
