"""Token ids of whole texts with a word-level memo in front of the tokenizer."""

from __future__ import annotations

import os
import struct
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrow_text import WordHasher, ascii_lower, byte_set, text_buffer

_UNUSABLE = "\0"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Letters(dict):
    """How the vocabulary writes each letter, by code point; unusable where normalising makes it anything but one
    letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, point: int) -> str:
        lower = self.tokenizer.normalizer.normalize_str(chr(point))
        single = len(lower) == 1 and lower.isalpha()
        self[point] = self.tokenizer.pre_tokenizer.pre_tokenize_str(lower)[0][0] if single else _UNUSABLE
        return self[point]


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file that lower-cases, separates letters from punctuation and never joins
    text across white space.

    Words between white space are encoded once and remembered by their 64-bit hash, since a corpus repeats them; the
    ids of a text are the ids of its words in order. The memo starts anew when it holds ``memo`` words, so memory is
    bounded.
    """

    def __init__(self, path: str, memo: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _Letters(self.tokenizer)
        self.memo: dict[int, bytes] = {}
        self.limit = memo
        words = ~byte_set((0x09, 0x0D), (0x20, 0x20))
        self.any_case, self.exact = WordHasher(words, ascii_lower()), WordHasher(words)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        """Adds words to the memo. Most are letters alone, with or without a full stop or comma, which is a token of
        its own; their letters go straight to the vocabulary's model, without splitting the word first."""
        memo, tokenize, rest = self.memo, self.tokenizer.model.tokenize, []
        stops = {m: _packed(self.tokenizer.encode(m, add_special_tokens=False).ids) for m in (".", ",")}
        for number, word in zip(hashes, words, strict=True):
            text, stop = word.decode(), b""
            if text[-1] in stops and text[-2:-1].isalpha():
                stop, text = stops[text[-1]], text[:-1]
            written = _UNUSABLE
            if text.isalpha():
                if text.isascii():
                    written = text.lower()
                elif is_normalized("NFC", text):
                    written = text.translate(self.letters)
            if _UNUSABLE in written:
                rest.append((number, word))
            else:
                memo[number] = _packed([t.id for t in tokenize(written)]) + stop
        found = self.tokenizer.encode_batch_fast([w.decode() for _, w in rest], add_special_tokens=False)
        memo.update((n, _packed(e.ids)) for (n, _), e in zip(rest, found, strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids (32 bits each) of every text of an Arrow column; a NULL or empty text has none."""
        if len(self.memo) > self.limit:
            self.memo = {}
        data, bounds = text_buffer(texts)
        # Special tokens are matched before lower-casing, so case counts where one may stand.
        found = (self.exact if b"<|" in data.tobytes() else self.any_case)(data, bounds)
        distinct, first, number = np.unique(found.hashes, return_index=True, return_inverse=True)
        hashes = distinct.tolist()
        ids = list(map(self.memo.get, hashes))
        missing = [i for i, x in enumerate(ids) if x is None]
        if missing:
            raw, at = data.tobytes(), first[missing]
            spans = zip(found.begin[at].tolist(), found.end[at].tolist(), strict=True)
            self._learn([hashes[i] for i in missing], [raw[b:e] for b, e in spans])
            for i in missing:
                ids[i] = self.memo[hashes[i]]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[number])])
        out = flat[np.arange(ends[-1]) + np.repeat(starts[number] - ends[:-1], sizes[number])]
        cuts = ends[found.bounds]
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
