"""Line-level cleaning: remove lines that violate a rule, then evaluate document quality.

A good article surrounded by a menu and a cookie notice is kept with those lines removed. A page
made up mostly of such lines is rejected. Runs in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from spindrift.llm.arrays import apply_in_chunks
from spindrift.llm.corpus import sanitise_text, with_struct_fields

_WHITESPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
# Delimiters between menu entries and breadcrumbs.
_SEPARATORS = ("|", " > ", " » ", " › ", " · ", " • ", " :: ")
_UP_TO_LAST_SENTENCE_END = re.compile(
    r""".*(?:[.!?…؟।]["'”’»)\]]*(?!\S)|[。！？][」』”]?)""", re.S
)
# Matches lines that consist only of a link or button label.
_LINK_LABEL = re.compile(
    r"\W*(home|menu|search|next|previous|back to top|skip to (main )?content|read more"
    r"|share( this)?|(sign|log) ?(in|up|out)|register|subscribe"
    r"|contact( us)?|about( us)?|page \d+( of \d+)?)\W*"
)
# Phrases that indicate legal notices, prompts and placeholder text.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "our newsletter",
    "click here",
    "lorem ipsum",
)
_RULE_NAMES = ("navigation", "boilerplate", "punctuation")
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_TYPE = pa.struct(
    dict.fromkeys(_COUNT_FIELDS, pa.int64())
    | {"base_failed": pa.bool_(), "kept": pa.bool_()}
    | {f"n_{rule}_lines": pa.int64() for rule in _RULE_NAMES}
    | {"lost_share": pa.float64(), "text": pa.string()}
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for individual lines, the fraction of text removed, and the original document.

    A line is *navigation* if it is a link label, or has at least two separators and at least one
    per `words_per_entry` words. It is *boilerplate* if it duplicates an earlier line, or contains
    one of `phrases` and has at most `notice_words` words. It fails on *punctuation* if less than
    `min_sentence_share` of it is in complete sentences, or if its count of symbols and exclamation
    marks exceeds both two and `max_symbol_share` of its length.
    """

    words_per_entry: int = 5
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_words: int = 30
    min_sentence_share: float = 0.25
    max_symbol_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20

    def broken_by(self, line: str, is_repeat: bool) -> str | None:
        """Return the name of the first rule that a non-blank line violates, or None."""
        data = line.encode().strip()
        n_words, line = len(data.split()), data.decode()
        short_line = line.lower() if n_words <= self.notice_words else ""
        n_separators = sum(map(line.count, _SEPARATORS))
        if n_separators >= max(
            2, n_words / self.words_per_entry
        ) or _LINK_LABEL.fullmatch(short_line):
            return "navigation"
        if is_repeat or any(phrase in short_line for phrase in self.phrases):
            return "boilerplate"
        sentence_match = _UP_TO_LAST_SENTENCE_END.match(line)
        if not sentence_match or sentence_match.end() < self.min_sentence_share * len(
            line
        ):
            return "punctuation"
        if _count_matching_bytes(data, _SYMBOLS + b"!") > max(
            2, self.max_symbol_share * len(line)
        ):
            return "punctuation"
        return None


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove failing lines from `text`, and add quality metrics and a `kept` flag to every row.

    Words are split on ASCII whitespace and lines on LF. These columns describe the original text:
    `n_words`; `word_chars` (code points in words); `n_symbols` (occurrences of `#*$%&|<>`);
    `n_dup_lines` (non-blank lines that duplicate an earlier one); `n_repeat_words` (words covered
    by repeated n-grams); and `base_failed` (too few words or too much repetition).
    `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines` count the removed lines,
    and `lost_share` is the fraction of `word_chars` removed. A row is `kept` unless it is
    `base_failed` or exceeds `max_lost_share`. Blank lines are preserved.

    Null text is treated as empty, so it fails the minimum word count. Texts are never truncated.
    Rows are processed independently, so ids may be null or duplicated. Empty input produces empty
    output. Existing columns with the names above are overwritten.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_evaluate_document(text, rules) for text in texts.to_pylist()],
            _RESULT_TYPE,
        )

    return with_struct_fields(
        docs, apply_in_chunks(evaluate, from_arrow_type(_RESULT_TYPE), sanitise_text())
    )


def _evaluate_document(text: str, rules: LineRules) -> dict:
    seen = set()
    kept_lines = []
    removed_counts = Counter()
    n_dup_lines = removed_chars = 0
    for line in text.split("\n"):
        failed_rule = None
        if line_chars := _count_word_chars(line):
            n_dup_lines += line in seen
            failed_rule = rules.broken_by(line, is_repeat=line in seen)
            seen.add(line)
        if failed_rule:
            removed_counts[failed_rule] += 1
            removed_chars += line_chars
        else:
            kept_lines.append(line)

    data = text.encode()
    words = data.split()
    word_chars = _count_word_chars(text)
    n_repeat_words = _count_repeated_ngram_words(words, rules.window_words)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    base_failed = len(words) < rules.min_words or is_repetitive
    removed_ratio = removed_chars / max(word_chars, 1)
    counts = (
        len(words),
        word_chars,
        _count_matching_bytes(data, _SYMBOLS),
        n_dup_lines,
        n_repeat_words,
    )
    return {
        **dict(zip(_COUNT_FIELDS, counts)),
        "base_failed": base_failed,
        "kept": not base_failed and removed_ratio <= rules.max_lost_share,
        **{f"n_{rule}_lines": removed_counts[rule] for rule in _RULE_NAMES},
        "lost_share": removed_ratio,
        "text": "\n".join(kept_lines),
    }


def _count_matching_bytes(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_word_chars(text: str) -> int:
    return len(text) - _count_matching_bytes(text.encode(), _WHITESPACE)


def _count_repeated_ngram_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    n_covered = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, covered_end)
            covered_end = start + ngram_size
    return n_covered
