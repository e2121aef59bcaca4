"""Token ids and token bytes by the vocabulary files of public tokenizers.

Models are loaded once for each Python process and path.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# How byte-level vocabularies split a text before they merge bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_GAP = re.compile(r"\s{10000}")


def _alphabet() -> dict[str, int]:
    """The character by which byte-level vocabulary files write each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE vocabulary (``tokenizers`` JSON file): ids of texts and the bytes of every id.

    Texts go through the faster of two libraries with equal results. White
    space beyond 10,000 characters at a stretch exhausts its stack, so such
    texts go through the other.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _alphabet()
        ranks = {bytes(map(letters.__getitem__, word)): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.token_bytes = [b""] * (max(*ranks.values(), *special.values(), 0) + 1)
        for word, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.token_bytes[i] = word
        self._path = path
        self._fast = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, special: bool = True) -> list[int]:
        """Ids of a text; without ``special``, the strings of special tokens in it are ordinary text."""
        if len(text) >= 10000 and _LONG_GAP.search(text):
            slow = tokenizers.Tokenizer.from_file(self._path)
            slow.encode_special_tokens = not special
            return slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if special else self._fast.encode_ordinary(text)


class PieceTokenizer:
    """A ``sentencepiece`` model: ids of texts and the bytes of every id."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self._model.get_piece_size()
        self.token_bytes = [
            bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self._model.id_to_piece(list(range(n))))]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def token_sizes(tokenizer: ByteTokenizer | PieceTokenizer) -> np.ndarray:
    """Length in bytes of every id."""
    return np.fromiter(map(len, tokenizer.token_bytes), np.int64, len(tokenizer.token_bytes))
