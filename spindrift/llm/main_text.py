"""Extracting the main text of web pages with a recurrent block labeller.

As in BoilerNet (Leonhardt, Anand and Khosla, 2020), a page is the sequence of its leaf blocks, each
a vector of its tag path and its words. A bidirectional LSTM reads the whole sequence, so the
verdict on a block depends on everything before and after it.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from spindrift.llm import lstm
from spindrift.llm.arrays import offsets, piecewise
from spindrift.llm.corpus import whole_text
from spindrift.llm.page_blocks import Outline, Page
from spindrift.llm.page_examples import composed, self_labelled
from spindrift.operators.joins import sized

# Dense markup makes a block of every few bytes, and a block takes some kilobytes while it is read.
_PIECE_BYTES = 2**19


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network, and the place of each tag-path token in its input."""

    path_tokens: dict[str, int]
    weights: lstm.Weights

    @classmethod
    def fit(
        cls,
        sample: Sequence[str],
        layouts: int = 2_000,
        epochs: int = 8,
        hidden: int = 32,
        max_path_tokens: int = 192,
        seed: int = 0,
    ) -> BlockLabeller:
        """Learn from the pages that label themselves, and from their texts in random `layouts`."""
        pages = [Page(html) for html in sample]
        chance = random.Random(seed)
        texts = [
            block.text
            for page in pages
            for block in page.blocks
            if block.link_share < 0.5
        ]
        made = (composed(texts or ["Some text."], chance) for _ in range(layouts))
        labelled = itertools.chain(filter(None, map(self_labelled, pages)), made)
        outlines = [
            (Outline.of(page), labels) for page, labels in labelled if page.blocks
        ]

        seen = Counter(
            token for page, _ in outlines for token in sorted(set().union(*page.paths))
        )
        tokens = {
            token: at for at, (token, _) in enumerate(seen.most_common(max_path_tokens))
        }
        examples = [
            (page.vectors(tokens).astype(np.float16), labels)
            for page, labels in outlines
        ]
        return cls(tokens, lstm.train(examples, hidden, epochs, seed))

    def label(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text."""
        vectors = [
            Outline.of(page).vectors(self.path_tokens) for page in pages if page.blocks
        ]
        if not vectors:
            return [np.zeros(0, bool) for _ in pages]
        lengths = np.array([len(page.blocks) for page in pages])
        log_odds, _ = lstm.run(self.weights, np.concatenate(vectors), lengths)
        return np.split(log_odds > 0, offsets(lengths)[1:-1])

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """For each page, the blocks labelled as main text, joined in order by single spaces."""
        pages = [Page(html) for html in htmls]
        return [
            " ".join(block.text for block in itertools.compress(page.blocks, is_main))
            for page, is_main in zip(pages, self.label(pages))
        ]


def train_labeller(
    pages: DataFrame, sample_pages: int = 300, **options: int
) -> BlockLabeller:
    """Fit a labeller, with the `options` of `BlockLabeller.fit`, to the `html` of some pages.

    Fitting happens in one process, on at most `sample_pages` pages chosen by hash. So the same
    pages give the same labeller however they are partitioned.
    """
    hashed = pages.select(whole_text("html").alias("html")).withColumn(
        "hash", xxhash64("html")
    )
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(sample_pages)
    sample = hashed.join(sized(chosen, sample_pages), "hash").distinct().collect()
    return BlockLabeller.fit([html for _, html in sorted(sample)], **options)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main `text` of each row's `html`, and `n_chars`; one pass and no shuffle.

    Character references are decoded, and white space becomes single spaces. Pages of any length
    and with any faults of markup are read whole. Null html, or a page without main text, gives an
    empty text. Rows are independent, so ids may be null or repeated, and no rows give no rows.
    Columns with the two names are replaced.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(labeller.main_texts(htmls.to_pylist()), pa.string())

    text = piecewise(extract, "string", whole_text("html"), piece_bytes=_PIECE_BYTES)
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
