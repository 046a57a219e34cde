"""Fast token ids of whole texts for a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

#: How byte-level vocabularies split a text into words.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies; those without a visible one start at 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class TextEncoder:
    """Encodes texts as a tokenizer's JSON file says, special tokens included."""

    def __init__(self, tokenizer: str):
        described = json.loads(tokenizer)
        vocabulary, characters = described["model"]["vocab"], byte_characters()
        # Merges apply in the order in which they are listed, whatever ids their results have.
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in described["model"]["merges"]]
        pieces = list(dict.fromkeys([*characters, *merged]))
        special = {t["content"]: len(pieces) + i for i, t in enumerate(described["added_tokens"])}
        self.ids = np.array([vocabulary[p] for p in pieces] + [t["id"] for t in described["added_tokens"]], np.uint32)
        ranks = {bytes(characters[c] for c in piece): rank for rank, piece in enumerate(pieces)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.ids[self.encoding.encode_to_numpy(text, allowed_special="all")]


@cache
def text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(tokenizer)
