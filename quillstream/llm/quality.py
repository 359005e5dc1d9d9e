"""Text quality by compression.

Two zstandard dictionaries are built from texts labelled good and bad, both from the texts as
they are and from their shape: every run of letters or digits is one mark, so that only case,
punctuation and layout stay. A text that is closer to the good texts compresses better with
their dictionary. The differences of the compressed sizes, relative to the larger one, are
calibrated to a probability by logistic regression over the labelled sample.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved
from quillstream.llm.filters import keep_where, worker_cache
from quillstream.llm.language import compressed_size, compressor

_REPEATED = re.compile(rb"(\S+)(?: \1(?=\s))+")
_UPPER = re.compile(rb"(?:[A-Z]|\xc3[\x80-\x9e])+")
_LOWER = re.compile(rb"[a-z\x80-\xff]+")
_DIGITS = re.compile(rb"[0-9]+")
#: Bytes of shape that are compressed on their own, so that a text cannot teach its own habits.
CHUNK = 256


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    good_shape: bytes
    bad_shape: bytes
    weights: tuple[float, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]


def shape(text: bytes) -> bytes:
    """``Two Words, two!`` becomes ``Aa Aa, a!``; a word said again at once becomes ``=``."""
    text = _REPEATED.sub(rb"\1 = =", text + b" ")
    return _DIGITS.sub(b"0", _LOWER.sub(b"a", _UPPER.sub(b"A", text)))


def _compressors(dictionaries: tuple[bytes, ...]):
    """One for each dictionary, and one without any."""
    return worker_cache(f"quality {hash(dictionaries)}", lambda: tuple(compressor(x) for x in (*dictionaries, b"")))


def features(text: str | None, dictionaries: tuple[bytes, ...]) -> list[float]:
    """Relative size differences of the text and of its shape, and how far the text shrinks."""
    good, bad, good_shape, bad_shape, alone = _compressors(dictionaries)
    data = (text or "").encode("utf-8", "replace")
    outline = shape(data)
    parts = [outline[k:k + CHUNK] for k in range(0, len(outline), CHUNK)]
    by_good, by_bad = (sum(len(x.compress(p)) for p in parts) for x in (good_shape, bad_shape))
    whole_good, whole_bad = compressed_size(good, data), compressed_size(bad, data)
    form = (by_bad - by_good) / max(by_bad, by_good)
    # A text that a dictionary happens to hold a copy of would outweigh everything else.
    words = float(np.clip((whole_bad - whole_good) / max(whole_bad, whole_good), -0.15, 0.15))
    # By itself: repetition shows, copies that a dictionary holds do not.
    shrunk = max(-3.0, float(np.log((len(alone.compress(data)) + 8) / (len(data) + 8))))
    return [form, words, shrunk, form * form, shrunk * shrunk, form * shrunk]


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights (the last is the constant), means and scales of a ridge logistic regression."""
    means, scales = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - means) / scales, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    ridge = 1e-4 * len(x) * np.eye(len(w)) + 1e-6 * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve(z.T @ (z * (p * (1 - p) + 1e-6)[:, None]) + ridge, z.T @ (y - p) - ridge @ w)
    return w, means, scales


def learn_quality(docs: DataFrame, labels: DataFrame | None = None, text_col: str = "text", label_col: str = "quality",
                  id_col: str = "doc_id", sample_docs: int = 4000, dictionary_bytes: int = 65_536,
                  text_bytes: int = 4096) -> QualityModel | None:
    """Fit the model on about ``sample_docs`` labelled texts of each class, picked by the texts'
    hash, with up to ``dictionary_bytes`` of each text. A dictionary takes up to ``text_bytes`` from
    each. All three bound the model alone.

    Labels are a column of ``docs``, or a table of their own that shares ``id_col``. Rows without
    a label or text teach nothing. Returns None unless both classes occur.
    """
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    key = F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)).alias("key")
    if labels is None:
        keyed = docs.select(key, label_col)
    else:  # only ids and hashes are joined; of the texts, just the sample's are fetched
        keyed = docs.select(id_col, key).join(labels.select(id_col, label_col), id_col)
    known = keyed.select("key", F.col(label_col).cast("int").alias("label")).filter("key is not null and label in (0, 1)")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, sample_docs / sizes[1])).otherwise(min(1.0, sample_docs / sizes[0]))
    picked = saved(known.filter(F.pmod("key", F.lit(1_000_000)) < share * 1_000_000).distinct(), "quality-sample")
    rows = texts.join(F.broadcast(picked), "key").groupBy("label", "key") \
        .agg(F.first(F.left("text", F.lit(dictionary_bytes))).alias("text")).orderBy("key").toLocalIterator()
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in rows:
        texts[row["label"]].append(row["text"])

    def dictionary(label: int, view) -> bytes:
        out = bytearray()
        for text in texts[label][::2]:  # the other half calibrates, as texts that are new to the dictionaries
            if len(out) >= dictionary_bytes:
                break
            out += view(text.encode("utf-8", "replace"))[:text_bytes] + b"\n"
        return bytes(out[:dictionary_bytes]) or b"\n" * 8

    dictionaries = (dictionary(1, bytes), dictionary(0, bytes), dictionary(1, shape), dictionary(0, shape))
    held = [(t, label) for label in (0, 1) for t in (texts[label][1::2] or texts[label])]
    x = np.array([features(t, dictionaries) for t, _ in held])
    y = np.array([label for _, label in held], float)
    w, means, scales = _fit(x, y)
    # The classes are sampled apart; the constant restores how often each occurs.
    drawn, true = y.mean() / (1 - y.mean()), sizes[1] / sizes[0]
    w[-1] += np.log(true / drawn)
    return QualityModel(*dictionaries, tuple(w), tuple(means), tuple(scales))


#: Texts whose probability of good quality is below this are rejected.
THRESHOLD = 0.3


def _scores(texts: list[str | None], model: QualityModel) -> np.ndarray:
    x = (np.array([features(text, model[:4]) for text in texts]) - np.array(model.means)) / np.array(model.scales)
    return 1 / (1 + np.exp(-np.clip(np.c_[x, np.ones(len(x))] @ np.array(model.weights), -30, 30)))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    return keep_where(docs, lambda text: bool(_scores([text], model)[0] >= threshold), text_col)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``' ids with ``score``, the probability of good quality, and ``predicted`` (1 where
    it is at least ``threshold``), one row per row. Null texts count as empty and get a score
    too. Without a model nothing is known, and every score is 0.5. Ids may be null or repeated;
    other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                score = _scores(batch.column(1).to_pylist(), model) if model else np.full(batch.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, score double, predicted int")
