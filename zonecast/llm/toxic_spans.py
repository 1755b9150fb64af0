"""Toxic spans by a linear-chain conditional random field.

Each word of a text is tagged clean or toxic. Labels exist for documents, so
words become labelled tokens first: in a toxic document, words whose own form
or beginning appears far more often in toxic documents than in clean ones are
toxic, all other words are clean. The field weighs those forms and the tags of
neighbouring words; its forward-backward marginals give every word a
probability. A document scores as its most probably toxic word does, whatever
its length, and words past one half are its offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.labelled import fold, training_sample
from zonecast.llm.working import PretokenCache, read_table, words_of

# The most labelled rows, and bytes of each, that the field learns from.
TRAINING_ROWS = 8_000
LONGEST_TRAINING_TEXT = 30_000
FIT_STEPS = 30
STEP = 0.2
# A form marks toxic words if at least this part of its documents is toxic, and
# chance would produce such a form with a probability under exp(-CERTAINTY).
MIN_TOXIC_PART = 0.9
CERTAINTY = 3.0
PREFIXES = (4, 5)
CACHE_ENTRIES = 400_000
# Words after which a text without a marked one goes on evenly.
EVEN_WORDS = 256
# Change in a text's probability that counts as none.
SETTLED = 1e-12

SIGNS = b".,;:!?*#$%&|<>()[]{}\"'`~^_=+/\\-"
WORD = re.compile("[^\x20\x09-\x0d]+")


def forms(word: bytes) -> list[str]:
    """What the field looks at in a word: its letters and how they begin."""
    core = word.strip(SIGNS).decode("utf-8", "replace")
    return [core, *(core[:n] + "-" for n in PREFIXES if len(core) > n)]


def numbered(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Texts as arrays of word numbers, far smaller than lists of words, and the words."""
    numbers: dict[bytes, int] = {}
    documents = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(text)], np.int32) for text in texts]
    return documents, list(numbers)


def marking_forms(documents: list[np.ndarray], words: list[bytes], toxic: np.ndarray) -> list[str]:
    """Forms that set toxic documents apart from clean ones.

    A form counts if toxic documents hold it far beyond their share, by a
    likelihood ratio that chance alone would not reach among so many forms.
    """
    holders = np.zeros((2, len(words)), int)
    for document, kind in zip(documents, toxic):
        holders[int(kind), np.unique(document)] += 1
    counts = Counter(), Counter()
    for kind in (0, 1):
        for i in np.flatnonzero(holders[kind]):
            counts[kind].update(dict.fromkeys(forms(words[i]), int(holders[kind, i])))
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    chance = np.log(len(counts[0]) + len(counts[1]) + 1) + CERTAINTY

    def stands_out(form: str, n: int) -> bool:
        if not form or not n:
            return False
        part = n / (n + counts[0][form])
        evidence = n * np.log(part / share) + (counts[0][form] * np.log((1 - part) / (1 - share)) if part < 1 else 0.0)
        return part >= MIN_TOXIC_PART and evidence > chance

    candidates = {f for f, n in counts[1].items() if stands_out(f, n)}
    # Copies of one toxic document repeat its harmless words too, always after
    # the same word; only different surroundings count as evidence.
    surroundings: dict[str, set] = {f: set() for f in candidates}
    marked = {int(i): found for i in np.flatnonzero(holders[1]) if (found := candidates.intersection(forms(words[i])))}
    is_marked = np.isin(np.arange(len(words)), list(marked))
    for document in (d for d, kind in zip(documents, toxic) if kind):
        for at in np.flatnonzero(is_marked[document]):
            for form in marked[int(document[at])]:
                surroundings[form].add(int(document[at - 1]) if at else None)
    return sorted(f for f in candidates if stands_out(f, len(surroundings[f])))


class Chain:
    """Forward-backward over many texts at once, as odds of toxic to clean.

    ``moves[i, j]`` weighs tag j after tag i. Texts are aligned at their first
    word and stepped through together, longest first, so that the texts still
    running are always the first ones.
    """

    def __init__(self, moves: np.ndarray):
        self.moves = moves

    def run(self, odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds from the words so far, from those to come, and first-word places."""
        (stay, enter), (leave, remain) = self.moves
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        begin, running = starts[order], np.cumsum(np.bincount(lengths)[::-1])[::-1]
        before, after = odds.copy(), np.ones_like(odds)
        for t in range(1, int(lengths.max(initial=0))):
            at = begin[: running[t + 1] if t + 1 < len(running) else 0] + t
            last = before[at - 1]
            before[at] = odds[at] * (last * remain + enter) / (last * leave + stay)
        for t in range(int(lengths.max(initial=0)) - 2, -1, -1):
            at = begin[: running[t + 2] if t + 2 < len(running) else 0] + t
            coming = odds[at + 1] * after[at + 1]
            after[at] = (leave + remain * coming) / (stay + enter * coming)
        return before, after, starts

    def marginals(self, odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        before, after, _ = self.run(odds, lengths)
        return before * after / (1 + before * after)


def by_length(lengths: list[int], even: int = EVEN_WORDS) -> dict[int, int]:
    """How often to count a text of each length so that sums over its words come out as over ``lengths``.

    Beyond ``even`` words each further one adds the same to any sum, so longer
    texts are a line through the sums of two lengths.
    """
    counts = Counter(min(n, even) for n in lengths)
    further = sum(n - even for n in lengths if n > even)
    if further:
        counts[even] -= further
        counts[even + 1] += further
    return dict(counts)


def fit_field(texts: list[bytes], toxic: np.ndarray) -> tuple[dict[str, float], float, np.ndarray]:
    """Weights of forms, the weight of any word, and the weights of moves.

    Gradient ascent on the conditional likelihood of all labelled tokens.
    Documents without a marking form differ in length alone, so those of equal
    length are computed once and counted as often as they occur.
    """
    documents, words = numbered(texts)
    names = marking_forms(documents, words, toxic)
    marks = {f: i for i, f in enumerate(names)}
    held = {i: found for i, w in enumerate(words) if (found := [marks[f] for f in forms(w) if f in marks])}
    is_marked = np.isin(np.arange(len(words)), list(held))
    places = [np.flatnonzero(is_marked[d]) for d in documents]
    plain = by_length([len(d) for d, at in zip(documents, places) if len(d) and not len(at)])
    chosen = [i for i, at in enumerate(places) if len(at)]
    lengths = np.array([len(documents[i]) for i in chosen] + list(plain), int)
    if not chosen:
        return {}, -CERTAINTY * 4, np.ones((2, 2))
    times = np.repeat(np.array([1] * len(chosen) + list(plain.values()), float), lengths)
    starts = np.cumsum(lengths) - lengths
    pairs = np.array([(start + at, f) for i, start in zip(chosen, starts) for at in places[i] for f in held[int(documents[i][at])]], int)
    tags = np.zeros(len(times))
    tags[pairs[:, 0]] = 1
    tags *= np.repeat(np.append(toxic[chosen], np.zeros(len(plain))), lengths)

    # Start from each form's own odds, shared among the forms of a word.
    bias = float(np.log((tags.sum() + 1) / times.sum()))
    found, seen = (np.bincount(pairs[:, 1], v, len(marks)) for v in (tags[pairs[:, 0]], None))
    shared = np.bincount(pairs[:, 1], np.bincount(pairs[:, 0])[pairs[:, 0]], len(marks)) / seen
    weights, moves = (np.log((found + 0.5) / (seen - found + 0.5)) - bias) / shared, np.zeros((2, 2))
    inner = np.ones(len(times), bool)
    inner[starts] = False
    here = np.flatnonzero(inner)
    was, now, often = tags[here - 1], tags[here], times[here]
    moved = np.array([[(a * b * often).sum() for b in (1 - now, now)] for a in (1 - was, was)])
    speed = [np.full(len(marks), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(FIT_STEPS):
        log_odds = bias + np.bincount(pairs[:, 0], weights[pairs[:, 1]], minlength=len(times))
        odds, potentials = np.exp(np.clip(log_odds, -30, 30)), np.exp(moves)
        before, after, _starts = Chain(potentials).run(odds, lengths)
        p = before * after / (1 + before * after)
        last, coming = before[here - 1], odds[here] * after[here]
        joint = np.array([np.full_like(last, potentials[0, 0]), potentials[0, 1] * coming, potentials[1, 0] * last, potentials[1, 1] * last * coming])
        expected = (joint * (often / joint.sum(0))).sum(1).reshape(2, 2)
        gradients = [
            found - np.bincount(pairs[:, 1], p[pairs[:, 0]], minlength=len(marks)) - 0.1 * weights,
            ((tags - p) * times).sum() - 0.1 * bias,
            moved - expected - moves,
        ]
        speed = [s + g * g for s, g in zip(speed, gradients)]
        weights, bias, moves = (
            value + STEP * g / np.sqrt(s) for value, g, s in zip((weights, bias, moves), gradients, speed)
        )
    return {f: float(weights[i]) for f, i in marks.items()}, float(bias), np.exp(moves)


class Tagger:
    """Scores texts and finds their toxic words with fitted weights."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray):
        self._chain = Chain(moves)
        self._plain = float(np.exp(bias))

        def odds(words: list[bytes]) -> list[float]:
            sums = (sum(weights.get(f, 0.0) for f in forms(w)) for w in words)
            return [float(np.exp(min(30.0, bias + s))) if s else self._plain for s in sums]

        self._odds = PretokenCache(odds, CACHE_ENTRIES)

    def marginals(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The probability of each word of each text that it is toxic."""
        odds = [np.fromiter(self._odds.values_of(words), float) for words in map(words_of, texts)]
        lengths = np.array([len(o) for o in odds], int)
        # Texts without a marked word depend on their length alone.
        marked = np.array([bool(np.any(o != self._plain)) for o in odds], bool)
        out = [np.zeros(0)] * len(texts)
        for i in np.flatnonzero(~marked & (lengths > 0)):
            out[i] = np.full(lengths[i], self._background(int(lengths[i])))
        chosen = np.flatnonzero(marked)
        if len(chosen):
            p = self._chain.marginals(np.concatenate([odds[i] for i in chosen]), lengths[chosen])
            for i, part in zip(chosen, np.split(p, np.cumsum(lengths[chosen])[:-1])):
                out[i] = part
        return out

    def _background(self, length: int) -> float:
        """The highest marginal of a text of ``length`` words without any marked one.

        It settles as texts get longer; past that length it stays the same.
        """
        if not hasattr(self, "_by_length"):
            self._by_length = [0.0]
            while len(self._by_length) < 3 or abs(self._by_length[-1] - self._by_length[-2]) > SETTLED:
                n = len(self._by_length)
                self._by_length.append(float(self._chain.marginals(np.full(n, self._plain), np.array([n])).max()))
        return self._by_length[min(length, len(self._by_length) - 1)]


def toxic_places(text: bytes, marginals: np.ndarray) -> list[dict[str, int]]:
    """Start and length, in characters, of each run of toxic words."""
    words = list(WORD.finditer(text.decode("utf-8", "replace")))
    toxic = np.flatnonzero(marginals >= 0.5)
    runs = np.split(toxic, np.flatnonzero(np.diff(toxic) > 1) + 1) if len(toxic) else []
    return [{"start": words[r[0]].start(), "length": words[r[-1]].end() - words[r[0]].start()} for r in runs]


def toxicity_tagger(documents: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives each text's toxic ``score`` and ``spans``.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 is toxic). Learns from at most ``TRAINING_ROWS`` labelled rows
    outside fold 0; without any, no text is toxic. ``spans`` holds start and
    length, in characters, of each run of toxic words. Null, empty and blank
    texts score 0 and have no spans.
    """
    texts, toxic = training_sample(documents, labels, "toxic", TRAINING_ROWS, LONGEST_TRAINING_TEXT)
    shared = documents.sparkSession.sparkContext.broadcast(fit_field(texts, toxic))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    @F.arrow_udf("score double, spans array<struct<start:int,length:int>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = Tagger(*shared.value)
        for batch in batches:
            scores, places = [], []
            for start in range(0, len(batch), 512):
                rows = batch.slice(start, 512).to_pylist()
                for text, marginals in zip(rows, tagger.marginals(rows)):
                    scores.append(float(marginals.max(initial=0.0)))
                    places.append(toxic_places(text, marginals) if scores[-1] >= 0.5 else [])
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(places, spans)], names=["score", "spans"]
            )

    return lambda text: tag(text.cast("binary"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Every document's toxicity score, verdict and offending spans."""
    documents = read_table(spark, source, "documents")
    tag = toxicity_tagger(documents, read_table(spark, source, "labels"))
    return documents.select("doc_id", (fold() == 0).alias("held_out"), tag(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )
