"""Token ids of whole texts, with each distinct word tokenized once per worker."""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillstream.llm.filters import worker_cache

#: Words whose ids a worker keeps. Later words are tokenized each time they occur.
KEPT_WORDS = 600_000
#: Characters of the longest word whose ids are kept.
KEPT_LENGTH = 40
#: Texts whose new words are tokenized together, each once.
GROUP = 4000
#: Words in one call of the tokenizer, which takes longer for each word of a long text.
_TOGETHER = 200

#: Where a word with letters beyond ASCII is cut further: before a mark or a line's end, and after a line's end.
_PARTS = re.compile(r"(?<=[À-ÖØ-öø-ÿ])(?=[!-/:-@\[-`{-~\n])|(?<=\S\n)(?=[À-ÖØ-öø-ÿ])")

_OTHER, _LETTER, _MARK, _WHITE, _SPACE, _NEWLINE = range(6)
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: The kind of every byte.
_KINDS = bytes(
    _SPACE if x == 32 else _NEWLINE if x == 10 else _WHITE if x in b"\t\v\f\r\x1c\x1d\x1e\x1f" else
    _LETTER if x in _LETTERS else _MARK if 32 < x < 127 and not 48 <= x < 58 else _OTHER for x in range(256))
#: White space of several bytes in UTF-8.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def word_starts(data: bytes) -> np.ndarray:
    """Whether a word starts at each byte of UTF-8 ``data``: at a single space, at a mark or a line's end
    after a letter, and at a letter after a single line's end."""
    kinds = np.frombuffer(bytearray(data).translate(_KINDS), np.uint8)
    for found in _WIDE_SPACE.finditer(data):
        kinds[found.start():found.end()] = _WHITE
    solid, letter, newline = kinds < _WHITE, kinds == _LETTER, kinds == _NEWLINE
    starts = np.zeros(len(kinds), bool)
    starts[1:] = letter[:-1] & ((kinds == _MARK) | newline)[1:]
    starts[1:-1] |= solid[:-2] & (kinds == _SPACE)[1:-1] & solid[2:]
    starts[2:] |= solid[:-2] & newline[1:-1] & letter[2:]
    return starts


def _parts(word: str) -> list[str]:
    """``word`` cut at letters beyond ASCII as ``word_starts`` cuts at those of ASCII."""
    return [word] if word[1:].isalpha() else _PARTS.split(word)


class TextEncoder:
    """Ids of texts by a ``tokenizers`` file, equal to encoding each text as a whole.

    Tokenizers that split text into words never join characters across a single space between
    two words, nor letters with a mark after them. So a text's ids are those of its words one by one,
    each with the space before it. Runs of white space stay within a word, and texts that name one of
    the tokenizer's added tokens are one word.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words. Short ones with one space before them and no white space at their ends are tokenized
        together and cut apart where they end."""
        found = {}
        joined = [w for w in words if len(w) <= KEPT_LENGTH and w[0] == " " and 0 < len(w.strip()) == len(w) - 1]
        for k in range(0, len(joined), _TOGETHER):
            part = joined[k:k + _TOGETHER]
            text = "".join(part)
            if any(token in text for token in self.added):  # some added tokens take the white space beside them
                continue
            coded = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = np.cumsum(list(map(len, part)))
            cuts = (4 * np.searchsorted([start for start, _ in coded.offsets], ends)).tolist()
            found.update(zip(part, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))
        alone = [w for w in words if w not in found]
        for k in range(0, len(alone), _TOGETHER):
            part = alone[k:k + _TOGETHER]
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found.update(zip(part, [np.array(x.ids, "<u4").tobytes() for x in coded]))
        return found

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words."""
        known = self.ids
        found = list(map(known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        split = {k: _parts(words[k]) for k in new if not words[k].isascii() and not any(x in words[k] for x in self.added)}
        split = {k: parts for k, parts in split.items() if len(parts) > 1}
        learned = self._learn([words[k] for k in new if k not in split])
        learned |= self._learn([x for x in set(chain.from_iterable(split.values())) if x not in known and x not in learned])
        for k in new:
            parts = split.get(k)
            found[k] = b"".join([learned[x] if x in learned else known[x] for x in parts]) if parts else learned[words[k]]
        if len(learned) <= KEPT_WORDS - len(known):
            known.update((word, ids) for word, ids in learned.items() if len(word) <= KEPT_LENGTH)
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids per text; null counts as empty."""
        out = []
        for k in range(0, len(texts), GROUP):
            some = pa.array([t or "" for t in texts[k:k + GROUP]], pa.large_string())
            begins, data = np.frombuffer(some.buffers()[1], np.int64), (some.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            begins, data = begins[:len(some) + 1], data[:begins[len(some)]]
            starts = word_starts(data)
            for token in self.added:
                for text in np.flatnonzero(pc.match_substring(some, token)):
                    starts[begins[text]:begins[text + 1]] = False
            starts[begins[begins < len(data)]] = True
            places = np.append(np.flatnonzero(starts), len(data))
            words = pa.Array.from_buffers(pa.large_string(), len(places) - 1,
                                          [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
            ids = self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            coded = pa.array(ids, pa.large_binary()).take(words.indices)
            row = np.frombuffer(coded.buffers()[2] or b"", "<u4")
            ends = np.frombuffer(coded.buffers()[1] or bytes(8), np.int64)[np.searchsorted(places, begins)] // 4
            out += [row[low:high] for low, high in zip(ends, ends[1:])]
        return out


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; every node must have the file at ``path``."""
    return worker_cache(f"tokens {path}", lambda: TextEncoder(path))
