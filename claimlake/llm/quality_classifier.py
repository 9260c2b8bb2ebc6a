"""Quality by compression: does a dictionary of good or of bad text fit a document better?"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from claimlake.llm.compression import compressor, labelled_sample, learned, score_documents

CHUNK_BYTES = 64
DICTIONARY_BYTES = 16_384
_LEVEL = 3


def _chunks(text: str) -> list[bytes]:
    data = text.lower().encode()
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


def _dictionary(texts: Sequence[str]) -> bytes:
    """The pieces that recur most in ``texts``; all of them where that is too little to choose from."""
    chunks = [c for t in texts for c in _chunks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[-DICTIONARY_BYTES:] or b"        "


def _learn(texts: Sequence[str], labels: np.ndarray):
    """A function from a text to its features."""
    known = [_dictionary([t for t, y in zip(texts, labels) if y == kind]) for kind in (0, 1)]
    models: list = []

    def measure(text: str) -> list[float]:
        if not models:  # compressors can't be sent to tasks, dictionaries can
            models.extend(compressor(c, _LEVEL) for c in known)
        chunks = _chunks(text)
        size = max(1, sum(map(len, chunks)))
        bad, good = (sum(len(m.compress(c)) for c in chunks) / size for m in models)
        whole = len(models[1].compress(text.encode())) / size
        return [(bad - good) / max(bad, good, 1e-9), good, whole, whole - good, np.log1p(size)]

    return measure


def score_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """``documents`` with ``score``, the probability that each is good; a column of that name
    is replaced.

    ``documents`` needs a long ``doc_id`` and a string ``text``; ``labels`` a ``doc_id`` and
    ``quality``, 1 or 0.  The normalised difference of a text's compressed sizes under the
    two dictionaries is turned into a probability on held-back labelled documents.  At most
    ``per_class`` labelled documents of each kind are learned from; every document is scored
    by its whole text.  NULL and empty texts compress to nothing under either and are scored
    as such.  With too few labels to learn from, every score is the share of good labels, or
    0.5 without any.
    """
    measure, calibration, otherwise = learned(labelled_sample(documents, labels, "quality", per_class), _learn)
    return score_documents(documents, measure, calibration, otherwise)
