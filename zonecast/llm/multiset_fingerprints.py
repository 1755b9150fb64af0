"""Document fingerprints that are sums over paragraphs.

Every paragraph is hashed to a wide vector of 32-bit numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, modulo 2^32 in each place.
Texts with the same paragraphs in any order have equal fingerprints, and
inserting or deleting paragraphs adds or subtracts their vectors, without the
rest of the text. The first places hold a cryptographic hash of the paragraph.
The others count its runs of 16 bytes with random signs, so the distance of two
fingerprints there tells how much text the documents share.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Places that identify paragraphs, and places that measure likeness.
EXACT, ALIKE = 16, 112
RUN = 16
# Zeros between paragraphs keep runs apart.
GAP = bytes(RUN - 1)
# Bytes of a text whose runs are hashed at once.
PIECE = 1 << 20
# Odd multipliers that spread the bits of a run: powers of one join runs of 1, 2, 4 and 8 bytes.
JOIN = {n: np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4, 8)}
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def vector_of(text: bytes) -> np.ndarray:
    """The sum of the vectors of a text's paragraphs, which line feeds separate."""
    digests = b"".join(blake2b(paragraph).digest() for paragraph in text.split(b"\n"))
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT).sum(axis=0, dtype=np.uint32)
    spaced = np.frombuffer(GAP + text.replace(b"\n", GAP), np.uint8)
    alike = np.zeros(ALIKE, np.int64)
    for start in range(0, len(spaced) - RUN + 1, PIECE):
        alike += _signed_runs(spaced[start : start + PIECE + RUN - 1])
    return np.concatenate([exact, alike.astype(np.uint32)])


def _signed_runs(piece: np.ndarray) -> np.ndarray:
    """How often the runs that end in a character fall in each place, half of them negative."""
    runs = piece.astype(np.uint64)
    for length, factor in JOIN.items():
        runs = runs[:-length] * factor + runs[length:]
    runs = runs[piece[RUN - 1 :] != 0]
    runs = (runs ^ runs >> np.uint64(32)) * SPREAD
    runs ^= runs >> np.uint64(32)
    places = np.bincount((runs % np.uint64(2 * ALIKE)).astype(np.int64), minlength=2 * ALIKE)
    return places[:ALIKE] - places[ALIKE:]


def written(vector: np.ndarray) -> bytes:
    return vector.astype("<u4").tobytes()


def read(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint, "<u4")


def likeness_of(a: np.ndarray, b: np.ndarray) -> float:
    """0 for texts that share nothing to 1 for the same paragraphs.

    Half the text in common gives about a half. The figure is an estimate with
    a standard error under 0.1.
    """
    if np.array_equal(a[:EXACT], b[:EXACT]):
        return 1.0
    apart = (a - b)[EXACT:].view(np.int32).astype(float)
    sizes = sum(float((v[EXACT:].view(np.int32).astype(float) ** 2).sum()) for v in (a, b))
    return float(np.clip(1 - (apart**2).sum() / sizes, 0, 1)) if sizes else 0.0


@F.arrow_udf(T.BinaryType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([written(vector_of(t.as_py() or b"")) for t in texts], pa.binary())


@F.arrow_udf(T.BinaryType())
def _revised(fingerprints: pa.Array, deleted: pa.Array, inserted: pa.Array) -> pa.Array:
    changes = zip(fingerprints, deleted, inserted)
    vectors = (read(f.as_py()) - vector_of(d.as_py() or b"") + vector_of(i.as_py() or b"") for f, d, i in changes)
    return pa.array(map(written, vectors), pa.binary())


@F.arrow_udf(T.DoubleType())
def _likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array([likeness_of(read(a.as_py()), read(b.as_py())) for a, b in zip(first, second)], pa.float64())


def fingerprint(text: Column) -> Column:
    """A text's fingerprint, as bytes. A null text is an empty one; an empty text is one empty paragraph."""
    return _fingerprint(text.cast("binary"))


def revised(fingerprint: Column, deleted: Column, inserted: Column) -> Column:
    """The fingerprint after the paragraphs of one text leave a document and those of another join it."""
    return _revised(fingerprint, deleted.cast("binary"), inserted.cast("binary"))


def likeness(first: Column, second: Column) -> Column:
    """How much text two fingerprinted documents share, from 0 to 1."""
    return _likeness(first, second)
