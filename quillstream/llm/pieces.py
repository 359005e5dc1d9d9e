"""SentencePiece encoding and decoding in a single pass over the text.

An Aho-Corasick automaton over the model's pieces reads a text once. At each position its
output links give every piece that ends there, and each of them may improve the best way to
reach that position. In a unigram model the best way has the highest sum of scores. In a BPE
model, scores only order the merges; there a piece may follow another if merging the two
pieces' text gives just these two, and exactly one way to each position is made of such
neighbours: the model's own encoding. Characters without a piece are spelled in byte pieces.
"""

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Segmentations a worker keeps, by word.
KEPT_WORDS = 400_000
#: No piece continues past the end of a word, so each word is segmented on its own.
_WORDS = regex.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of a ``.model`` file.

    A space is added in front of every text, and spaces become U+2581, as the models expect; a
    U+2581 in a text therefore comes back as a space.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.bytes = {int(self.pieces[k][3:5], 16): k for k in range(len(self.pieces)) if model.is_byte(k)}
        self.raw = {k: bytes([b]) for b, k in self.bytes.items()}
        self.unknown = model.unk_id()
        self.automaton = ahocorasick.Automaton()
        self.scores: dict[str, float] = {}
        for k, piece in enumerate(self.pieces):
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
                self.scores[piece] = model.get_score(k)
                self.automaton.add_word(piece, (len(piece), self.scores[piece], k))
                self.raw[k] = piece.replace(SPACE, " ").encode()
        self.automaton.make_automaton()
        # BPE trainers number the merges with whole scores; unigram scores are log-probabilities.
        self.merges = all(score == int(score) for score in self.scores.values())
        self.spelled = min(self.scores.values(), default=0.0) - 10.0
        self.beside: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of the two pieces gives them back; ``left`` is -1 for none."""
        pair = (left, right)
        if pair not in self.beside:
            wanted = [self.pieces[k] for k in pair if k >= 0]
            parts = list("".join(wanted))
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if score == -np.inf:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            self.beside[pair] = parts == wanted
        return self.beside[pair]

    def segment(self, text: str) -> list[int]:
        """The ids of prepared text."""
        n = len(text)
        best, last = [0.0] + [-np.inf] * n, [(1, -1)] * (n + 1)
        done = 0  # the best way to positions up to here is final
        for end, (size, score, piece) in self.automaton.iter(text):
            while done < end:  # a character that no piece reaches is spelled
                done += 1
                if best[done] == -np.inf:
                    best[done] = best[done - 1] + self.spelled
            start = end + 1 - size
            if self.merges:
                if best[end + 1] == -np.inf and self._stay_apart(last[start][1] if start else -1, piece):
                    best[end + 1], last[end + 1] = 0.0, (size, piece)
            elif best[start] + score > best[end + 1]:
                best[end + 1], last[end + 1] = best[start] + score, (size, piece)
        out, at = [], n
        while at:
            size, piece = last[at]
            out += [piece] if piece >= 0 else [
                self.bytes.get(b, self.unknown) for b in reversed(text[at - 1].encode("utf-8", "replace"))]
            at -= size
        return out[::-1]

    def _word(self, word: str) -> bytes:
        ids = np.array(self.segment(word), "<i4").tobytes()
        if len(self.known) < KEPT_WORDS:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Signed 32-bit ids; none for an empty text."""
        if not text:
            return np.zeros(0, np.int32)
        known = self.known
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([known.get(w) or self._word(w) for w in words]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        raw = self.raw
        return b"".join([raw.get(k, b"") for k in ids.tolist()]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` of the whole text, ``n_ids``, and ``round_trip``: whether decoding the
    ids gives the text again. One row per row; null texts count as empty and have no ids; ids of
    rows may be null or repeated; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]):
        codec = piece_codec(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                texts = [x or "" for x in part.column(1).to_pylist()]
                ids = [codec.encode(x) for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32()),
                     pa.array([codec.decode(i) == x for i, x in zip(ids, texts)], pa.bool_())],
                    ["doc_id", "ids", "n_ids", "round_trip"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, ids array<int>, n_ids int, round_trip boolean")


def decode_pieces(coded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of a table with ``doc_id`` and ``ids``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]):
        codec = piece_codec(model)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
