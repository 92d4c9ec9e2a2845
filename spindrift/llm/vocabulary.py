"""Load a byte-level BPE vocabulary from a `tokenizers` JSON file and pre-tokenize text."""

from __future__ import annotations

import functools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    flatten,
    lit,
    regexp_extract_all,
    split,
    when,
    zip_with,
)
from tokenizers import Regex, pre_tokenizers

from spindrift.llm.merging import MergeTable

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Unicode whitespace.
_SPACE = r"\x09-\x0D\x20\x85\xA0\p{Z}"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token id to bytes, with the BPE merge table."""

    pieces: dict[int, bytes]
    merges: MergeTable

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, by default `DEFAULT_FILE` in the `TOKENIZER_DIR` directory.

        Executors do not need the file. Raises `ValueError` for an unsupported tokenizer.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        merge_rules = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merge_rules]
        ).T

        rank_by_token = np.full(max(ids.values()) + 1, -1)
        rank_by_token[merged] = ranks = np.arange(len(merged))
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(f"{file} merges a token before the merge that makes it")

        pairs = left << 32 | right
        pair_order = np.argsort(pairs).astype(np.int32)
        byte_ids = np.array([ids[byte_to_char[byte]] for byte in range(256)], np.int32)
        byte_decoder = {ord(char): byte for byte, char in byte_to_char.items()}
        pieces = {
            token: text.translate(byte_decoder).encode("latin-1")
            for text, token in ids.items()
        }
        pieces |= {token: text.encode() for text, token in special.items()}
        table = MergeTable(
            byte_ids, pairs[pair_order], pair_order, merged.astype(np.int32), special
        )
        return cls(pieces, table)

    def words(self, text: Column) -> Column:
        """Pre-tokenize text into the words that bound BPE merges. The split is lossless.

        A special token is always a separate word, wherever it appears.
        """
        pattern = lit(_word_pattern())
        special = sorted(self.merges.special, key=len, reverse=True)
        if not special:
            return regexp_extract_all(text, pattern, 0)

        def split_segment(segment: Column, separator: Column) -> Column:
            words = regexp_extract_all(segment, pattern, 0)
            return when(separator.isNull(), words).otherwise(
                array_append(words, separator)
            )

        special_pattern = "|".join(rf"\Q{token}\E" for token in special)
        separators = regexp_extract_all(text, lit(special_pattern), 0)
        return flatten(
            zip_with(split(text, special_pattern), separators, split_segment)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


def _bytes_to_unicode() -> dict[int, str]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    shifted = {byte: chr(0x100 + index) for index, byte in enumerate(non_printable)}
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | shifted


@functools.cache
def _word_pattern() -> str:
    """Return the byte-level BPE pre-tokenization pattern in Java regex syntax."""
    letter = _unicode_category_pattern("L")
    number = _unicode_category_pattern("N")
    return (
        rf"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{_SPACE}{letter}{number}]+"
        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


def _unicode_category_pattern(category: str) -> str:
    """Build a pattern for a Unicode category as defined by `tokenizers`.

    Its Unicode version may be newer than Java's. The long list of ranges is checked only for
    characters that Java considers unassigned.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    matcher = pre_tokenizers.Split(Regex(rf"\p{{{category}}}+"), "removed", invert=True)
    ranges = "".join(
        f"{run[0]}-{run[-1]}" for run, _ in matcher.pre_tokenize_str(characters)
    )
    return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"
