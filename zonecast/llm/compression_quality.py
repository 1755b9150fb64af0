"""Document quality from how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled text and one from bad. A
text is compressed block by block with each, so that the dictionaries matter
along its whole length. The normalised difference of the two sizes, with the
better ratio and the length that put it in proportion, is calibrated to a
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.labelled import fit_logistic, fold, probability, training_sample
from zonecast.llm.working import read_table

DICTIONARY_BYTES = 65_536
# Bytes of a piece of training text, and pieces taken of a long text, evenly from start to end.
PIECE = 1_024
PIECES = 8
BLOCK = 512
LEVEL = 3
# The most labelled rows, and bytes of each, that the classifier learns from.
TRAINING_ROWS = 12_000
LONGEST_TRAINING_TEXT = 30_000
GOOD_ENOUGH = 0.3


def pieces_of(text: bytes) -> list[bytes]:
    """A text cut into pieces, or ``PIECES`` of them that reach from its start to its end."""
    if len(text) <= PIECE * PIECES:
        return [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
    step = (len(text) - PIECE) / (PIECES - 1)
    return [text[int(i * step) : int(i * step) + PIECE] for i in range(PIECES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of the texts; few texts serve as they are."""
    samples = [piece for text in texts for piece in pieces_of(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


class SizeDifference:
    """Compressed sizes of a text under the good and the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(d),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for d in (good, bad)
        )

    def features(self, text: bytes) -> tuple[float, ...]:
        blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
        good = sum(len(self._good(b)) for b in blocks)
        bad = sum(len(self._bad(b)) for b in blocks)
        difference = 20 * (bad - good) / (bad + good + 20)
        ratio = np.log((min(good, bad) + 20) / (len(text) + 40))
        length = np.log1p(len(text)) / 10
        return 1.0, difference, ratio, ratio * ratio, length, length * difference, length * ratio


def quality_scorer(documents: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives the probability that a text is good.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 is good). Learns from at most ``TRAINING_ROWS`` labelled
    rows outside fold 0: half of them build the dictionaries, half calibrate.
    With labels of one kind only, or none, every score is their smoothed share
    of good ones. Null texts are scored as empty ones.
    """
    texts, good = training_sample(documents, labels, "quality", TRAINING_ROWS, LONGEST_TRAINING_TEXT)
    first = np.arange(len(texts)) % 2 == 0
    model = None
    if len(set(good[first])) == 2:
        dictionaries = [build_dictionary([t for t, f, g in zip(texts, first, good) if f and g == kind]) for kind in (1, 0)]
        sizes = SizeDifference(*dictionaries)
        held = [t for t, f in zip(texts, first) if not f]
        model = (*dictionaries, fit_logistic(np.array([sizes.features(t) for t in held]), good[~first]))
    share = (good.sum() + 1) / (len(good) + 2)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if shared.value:
            good_dictionary, bad_dictionary, weights = shared.value
            sizes = SizeDifference(good_dictionary, bad_dictionary)
        for texts in batches:
            scores = np.full(len(texts), share)
            if shared.value and len(texts):
                scores = probability(np.array([sizes.features(t.as_py() or b"") for t in texts]) @ weights)
            yield pa.array(scores)

    return lambda text: score(text.cast("binary"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score and whether it passes ``GOOD_ENOUGH``."""
    documents = read_table(spark, source, "documents")
    score = quality_scorer(documents, read_table(spark, source, "labels"))
    return documents.select("doc_id", (fold() == 0).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_ENOUGH).cast("int")
    )
