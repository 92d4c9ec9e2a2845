"""Extract two separate feature views of a document: text content and page metadata."""

from __future__ import annotations

import operator
import string
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, lit

from spindrift.llm.arrays import to_list_array, to_struct_array, matrix_to_list_array
from spindrift.llm.corpus import sanitise_text

VIEWS = ("content", "metadata")
_VIEW_SCHEMA = "struct<terms: array<int>, measures: array<float>>"
VIEWS_SCHEMA = f"struct<content: {_VIEW_SCHEMA}, metadata: {_VIEW_SCHEMA}>"

# Bytes not listed here (the remaining symbols) form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:'\"()-",
    b"!?",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_PUNCTUATION = string.punctuation.encode()

_Features = tuple[Iterable[bytes], Iterable[float]]


def view_inputs(metadata_cols: Iterable[str]) -> tuple[Column, Column]:
    """Build the inputs to `describe`: binary text, and `metadata_cols` as `name=value` tags."""
    tags = (
        concat_ws("=", lit(name), col(name).cast("string")) for name in metadata_cols
    )
    return sanitise_text().cast("binary"), array(*tags).cast("array<binary>")


def describe(texts: pa.BinaryArray, tags: pa.ListArray) -> pa.StructArray:
    """Compute both feature views of each document, as hashed `terms` and numeric `measures`.

    The content view covers words, character-class bigrams and word repetition. The metadata view
    covers the tags and the page's size and layout, but none of its words.
    """
    texts, compressor = texts.to_pylist(), zstandard.ZstdCompressor(level=1)
    layouts = (_layout(text, len(compressor.compress(text))) for text in texts)
    return to_struct_array(
        content=_to_view_array(map(_extract_content_features, texts)),
        metadata=_to_view_array(zip(tags.to_pylist(), layouts)),
    )


def _extract_content_features(text: bytes) -> _Features:
    words = text.lower().translate(None, _PUNCTUATION).split()
    classes = np.frombuffer((b" " + text + b" ").translate(_BYTE_TO_CLASS), np.uint8)
    bigram_counts = np.bincount(
        classes[:-1] * _CLASS_COUNT + classes[1:], minlength=_CLASS_COUNT**2
    )
    distinct_words = set(words)
    repeat_rate = sum(map(operator.eq, words, words[1:])) / (len(words) + 1)
    lexical_diversity = np.log(len(distinct_words) + 2) / np.log(len(words) + 2)
    return distinct_words, np.append(
        np.sqrt(bigram_counts / bigram_counts.sum()),
        [repeat_rate, repeat_rate**0.5, lexical_diversity],
    )


def _layout(text: bytes, compressed_size: int) -> list[float]:
    size, lines = len(text) + 1, text.split(b"\n")
    num_words = text.count(b" ") + len(lines)
    num_sentences = text.count(b". ") + text.count(b".\n") + 1
    full_stop_rate = sum(line.endswith(b".") for line in lines) / len(lines)
    ratios = [
        size,
        size / len(lines),
        size / num_words,
        num_words / num_sentences,
        size / compressed_size,
    ]
    logs = np.log(ratios)
    # Squared and interaction terms let a linear model learn what is typical for a page's size.
    return [
        full_stop_rate,
        len(set(lines)) / len(lines),
        *logs,
        *logs**2,
        *logs[1:] * logs[0],
    ]


def _to_view_array(features: Iterable[_Features]) -> pa.StructArray:
    terms, measures = [], []
    for raw_terms, values in features:
        terms.append(
            np.sort(np.fromiter(map(zlib.crc32, raw_terms), np.uint32).view(np.int32))
        )
        measures.append(values)
    return to_struct_array(
        terms=to_list_array(np.concatenate(terms), list(map(len, terms))),
        measures=matrix_to_list_array(np.array(measures, np.float32)),
    )
