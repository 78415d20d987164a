"""Tokens of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

#: How byte-level BPE cuts a text before merging, when the file names no other pattern.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast coder's pattern matcher gives up on white space some hundred thousand characters long.
_LONG_SPACE = re.compile(r"\s{50000}")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A coder from the JSON of a byte-level BPE tokenizer whose ids follow its
    merge order. special: whether the strings of special tokens inside a text
    stand for these tokens; else they are text like any other."""

    def __init__(self, definition: str, special: bool = True):
        import tiktoken

        spec = json.loads(definition)
        known = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in known}
        self.definition, self.special = definition, special
        self.token_bytes = {i: token for token, i in ranks.items()}
        self._coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=known if special else {})

    @cached_property
    def _patient(self):
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(self.definition)
        coder.encode_special_tokens = not self.special
        return coder

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50000 and _LONG_SPACE.search(text):
            return self._patient.encode(text, add_special_tokens=False).ids
        return self._coder.encode(text, allowed_special="all") if self.special else self._coder.encode_ordinary(text)


@lru_cache(maxsize=2)
def load_bpe(definition: str, special: bool = True) -> ByteBpe:
    return ByteBpe(definition, special)
