"""Token ids of a byte-level BPE vocabulary file, many times faster than by the library it is made for.

``tokenizers`` keeps the place of every character through each step, which costs most of its time. The same
vocabulary and split pattern in ``tiktoken`` give the same ids. Texts that hold one of the
vocabulary's added tokens (such as an end-of-text mark) still go through ``tokenizers``.
"""

from __future__ import annotations

import json
import os

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"
#: How byte-level BPE splits a text before merging; the vocabulary file names this split as "ByteLevel".
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default that of ``DEFAULT_FILE`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        return f.read()


def _letters_to_bytes() -> dict[str, int]:
    """In the file, a printable Latin-1 byte stands for itself; the others are counted on from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder:
    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        spec = json.loads(vocabulary)
        self._added = [t["content"] for t in spec["added_tokens"]]
        to_byte = _letters_to_bytes()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self._added}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._vocabulary, self._full = vocabulary, None

    def ids(self, text: str) -> np.ndarray:
        if not any(t in text for t in self._added):
            return np.array(self._fast.encode_ordinary(text), np.uint32)
        if self._full is None:
            from tokenizers import Tokenizer

            self._full = Tokenizer.from_str(self._vocabulary)
        return np.array(self._full.encode(text, add_special_tokens=False).ids, np.uint32)
