"""Tell toxic documents by how well their windows compress with toxic and with ordinary words.

Two zstandard dictionaries share their ordinary words; one of them also holds the words that
are more frequent in toxic texts than chance explains, the other more ordinary ones.  A window
that compresses shorter with the toxic dictionary speaks for toxicity.  Before compression every
word stem is replaced by a code of fixed length, so that only whole stems match and not chance
runs of letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from sys import intern

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

WORDS = re.compile(r"\w+")
STEM_LETTERS = 5
CODE_BYTES = 8
WINDOW_WORDS = 8
ORDINARY_STEMS = 7_500
#: A stem is typical of toxic texts if it surely (by so many standard errors) is more than so
#: many times as frequent there.  Slight differences would count as much as insults do.  Of these
#: numbers of times, training takes the one that tells its own folds apart best.
TYPICAL_ERRORS, TYPICAL_TIMES = 3, (2, 4, 8)
#: Both kinds count as if one more text had this share of a stem, so that few texts prove little.
DOUBT = 0.02
#: Shorter texts count as so long, lest each of their words seems frequent.
LEAST_LENGTH = 20
FOLDS = 4
#: Size of zstandard's tables; in smaller ones the stems of a dictionary displace each other.
TABLE_LOG = 17
#: A window counts from this difference in bytes; less is chance.
LEAST_DIFFERENCE = 3
THRESHOLD = 0.7
#: At most so many labelled documents of each kind are used for training.
TRAINING_DOCUMENTS = {1: 2_000, 0: 4_000}


class StemCodes(dict):
    """Code of each stem, kept for the stems met so far while they are not too many."""

    def __missing__(self, stem: str) -> bytes:
        code = blake2b(stem.encode(), digest_size=CODE_BYTES).digest()
        if len(self) < 1_000_000:
            self[stem] = code
        return code


def stems(text: str | None) -> list[str]:
    return [word[:STEM_LETTERS] for word in WORDS.findall((text or "").lower())]


class StemShares:
    """The stems of some texts, and how large a part each is of each text.

    The root of a stem's share is kept, which tames texts that repeat one word.
    """

    def __init__(self, texts: list[list[str]]):
        numbers: dict[str, int] = {}
        rows = [(numbers.setdefault(stem, len(numbers)), n, times / max(len(text), LEAST_LENGTH))
                for n, text in enumerate(texts) for stem, times in Counter(text).items()]
        self.names = list(numbers)
        self.stem, self.text = (np.array([row[i] for row in rows], int) for i in (0, 1))
        self.root = np.array([row[2] for row in rows], float) ** 0.5

    def frequency(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean root of every stem in the chosen texts (a mask), and the mean's variance."""
        chosen, total = texts[self.text], max(1, int(texts.sum()))
        stem, root = self.stem[chosen], self.root[chosen]
        mean = np.bincount(stem, root, len(self.names)) / total
        square = (np.bincount(stem, root ** 2, len(self.names)) + DOUBT) / total
        return mean, (square - mean ** 2) / total


class CompressionDistance:
    """Measures documents against dictionaries trained on texts of both kinds."""

    def __init__(self, shares: StemShares, ordinary: np.ndarray, toxic: np.ndarray, times: int):
        (there, there_error), (here, here_error) = map(shares.frequency, (ordinary, toxic))
        excess = (here - times * there) / np.sqrt(here_error + times ** 2 * there_error)
        order = np.argsort(excess, kind="stable")
        typical = order[excess[order] >= TYPICAL_ERRORS]
        # Ordinary texts may hold typical stems too, but only the toxic dictionary has them.
        common = np.argsort(-there, kind="stable")
        common = common[(there[common] > 0) & (excess[common] < TYPICAL_ERRORS)]
        shared, more = np.split(common[:ORDINARY_STEMS + len(typical)], [ORDINARY_STEMS])
        codes = StemCodes()
        # zstandard does not look up the last bytes of a dictionary, so they hold no stem.
        self.contents = [b"".join(codes[shares.names[n]] for n in (*shared, *own)) + bytes(CODE_BYTES)
                         for own in (more, typical)]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.contents:
            settings = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=CODE_BYTES * WINDOW_WORDS, dict_size=len(content),
                hash_log=TABLE_LOG, chain_log=TABLE_LOG,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            words = zstandard.ZstdCompressionDict(content,
                                                  dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        return made

    def of(self, texts: Iterator[list[str]]) -> Iterator[float]:
        """Per text, the bytes that the toxic dictionary saves, set against its length."""
        ordinary, toxic = self.compressors()
        codes, step = StemCodes(), CODE_BYTES * WINDOW_WORDS
        for text in texts:
            whole = b"".join(map(codes.__getitem__, text))
            if len(whole) < step:  # a shorter window would hardly compress at all
                whole = (whole * WINDOW_WORDS)[:step]
            saved = 0
            for at in range(0, len(whole), step):
                at = min(at, len(whole) - step)
                window = whole[at:at + step]
                less = len(ordinary.compress(window)) - len(toxic.compress(window))
                saved += less if less >= LEAST_DIFFERENCE else 0
            yield saved / max(1.0, len(whole) / step) ** 0.5


class ToxicityModel:
    """Score from 0 to 1 by compression distance, calibrated on texts not in the dictionaries."""

    def __init__(self, texts: list[str | None], toxic: list[int]):
        parts, labels = [list(map(intern, stems(t))) for t in texts], np.array(toxic, int)
        shares = StemShares(parts)
        fold = np.arange(len(parts)) % FOLDS
        least = np.inf
        for times in TYPICAL_TIMES:
            found = np.zeros(len(parts))
            for turn in range(FOLDS):
                others = [(labels == kind) & (fold != turn) for kind in (0, 1)]
                found[fold == turn] = list(CompressionDistance(shares, *others, times).of(
                    p for p, f in zip(parts, fold) if f == turn))
            weights, loss = logistic_fit(np.log1p(found), labels)
            if loss < least:
                least, self.times, self.weights = loss, times, weights
        self.distance = CompressionDistance(shares, labels == 0, labels == 1, self.times)

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        found = np.log1p(np.fromiter(self.distance.of(map(stems, texts)), float))
        return 1 / (1 + np.exp(-(self.weights[0] + self.weights[1] * found)))


def logistic_fit(values: np.ndarray, labels: np.ndarray, ridge: float = 0.01
                 ) -> tuple[np.ndarray, float]:
    """Intercept and slope of a logistic regression, by Newton's method, and its loss."""
    x = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (labels - p) - ridge * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2),
                                            slope)
    return weights, float(np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ weights)).sum())


def held_out(doc_id: str = "doc_id"):
    """Rows that are never trained on: a third of them, by a checksum of their id."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1,
                      F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to labelled documents that are not held out.

    Of each label at most ``TRAINING_DOCUMENTS`` texts are fetched, chosen by a hash of their
    ids.  Rows without label or id are left out.  Without any toxic example every score is low.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull())
    chosen = None
    for label, most in TRAINING_DOCUMENTS.items():
        part = (known.where(F.col("toxic") == label).select("doc_id", F.lit(label).alias("label"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").join(written(chosen, "training-labels"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label").collect())
    return ToxicityModel([r.text for r in rows], [r.label for r in rows])


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text (null and empty texts: that of no evidence).

    An input column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts))
    return docs.withColumn(name, score("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model trained on ``labels`` scores at the threshold or above."""
    return (with_toxicity(docs, train(docs, labels), "__toxicity")
            .where(F.col("__toxicity") < THRESHOLD).drop("__toxicity"))
