"""Byte-level BPE encoding from a tokenizer file, with the compiled encoder."""

from __future__ import annotations

import numpy as np
import tiktoken

# How the byte-level tokenizer splits a text before merging, as its format defines.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves; the other bytes take the
    characters from 256 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes texts with a byte-level tokenizer, special tokens in them included."""

    _last: tuple[int, "ByteBpe"] | None = None

    def __init__(self, spec: dict):
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @classmethod
    def shared(cls, spec: dict) -> "ByteBpe":
        """One instance for all tasks of a worker process."""
        size = len(spec["model"]["vocab"])
        if cls._last is None or cls._last[0] != size:
            cls._last = (size, cls(spec))
        return cls._last[1]

    def encode(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")
