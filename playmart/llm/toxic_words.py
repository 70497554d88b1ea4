"""Toxic word filter that overrides the quality classifier, whose two feature sets both rate well-formed toxic text highly.

There is no predefined word list. It is learned from labels: words far more frequent in toxic documents than in clean ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import flat_map_texts, stored, with_arrow_columns
from playmart.llm.words import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    distinct,
    split_words,
    sum_by_text,
)
from playmart.scratch import discarding_scratch

# One fold of the clean documents is held out to calibrate the threshold to the target specificity.
_NUM_FOLDS = 5
_TARGET_SPECIFICITY = 0.995


class ToxicWords(NamedTuple):
    """Hashes of the learned toxic words, and the toxic word fraction above which a text is classified as toxic."""

    hashes: np.ndarray = np.zeros(0, np.uint64)
    threshold: float = 1.0

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of toxic words in each text. A single match is insufficient evidence and scores zero."""
        if not len(self.hashes):
            return np.zeros(len(texts))
        words = split_words(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        candidate_indices = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        match_counts = sum_by_text(
            self.hashes[candidate_indices] == hashes, words.bounds
        )
        return match_counts * (match_counts > 1) / np.maximum(words.counts(), 1)


@discarding_scratch()
def learn_toxic_words(
    docs: DataFrame,
    verdicts: DataFrame,
    max_labelled: int,
    min_documents: int = 5,
    lift: float = 30.0,
    min_share: float = 0.01,
) -> ToxicWords:
    """Learn toxic words from a sample of up to ``max_labelled`` ``verdicts`` (one boolean ``label`` per ``doc_id``).

    A word is toxic if it occurs in at least ``min_documents`` distinct toxic texts and its relative document frequency
    is at least ``lift`` times as high in toxic texts as in clean ones. The model keeps every such word in the sample.
    The threshold is ``min_share``, raised if needed to reach the target specificity on held-out clean texts. Unless
    the sample contains both classes, no text is classified as toxic.
    """
    sample = F.broadcast(
        verdicts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = stored(
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("text", "label")
        .dropna()
        .distinct()
    )
    is_holdout = ~F.col("label") & (F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)) == 0)
    training = texts.filter(~is_holdout)
    n_toxic, n_clean = training.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()

    partial_counts = flat_map_texts(
        training, _count_document_frequencies, "word long, toxic long, clean long"
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = partial_counts.groupBy("word").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    toxic_words = counts.filter(
        (toxic >= min_documents)
        & (toxic * (n_clean + 1) >= lift * n_toxic * (clean + 0.5))
    )
    word_hashes = toxic_words.select("word").toArrow()["word"]
    model = ToxicWords(np.sort(word_hashes.to_numpy().view(np.uint64)))

    shares = with_arrow_columns(
        texts.filter(is_holdout),
        lambda batch: [model.shares(batch)],
        "share double",
        "text",
    )
    calibrated_threshold = shares.agg(
        F.percentile("share", _TARGET_SPECIFICITY)
    ).first()[0]
    return model._replace(threshold=max(min_share, calibrated_threshold or 0.0))


def _count_document_frequencies(texts: pa.Array, toxic: pa.Array) -> list:
    """Return each distinct word hash with its document frequency in toxic and in clean texts."""
    words = split_words(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    vocabularies = [
        distinct(hashes) for hashes in np.split(words.hashes(), words.bounds[1:-1])
    ]
    toxic_mask = np.repeat(
        toxic.to_numpy(zero_copy_only=False),
        [len(vocabulary) for vocabulary in vocabularies],
    )
    hashes, inverse_indices = np.unique(
        np.concatenate(vocabularies), return_inverse=True
    )
    counts_by_class = [
        np.bincount(inverse_indices[mask], minlength=len(hashes))
        for mask in (toxic_mask, ~toxic_mask)
    ]
    return [hashes.view(np.int64), *counts_by_class]
