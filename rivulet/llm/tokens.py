"""Token ids of Arrow text columns from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa

#: How byte-level BPE cuts a text before it merges: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes, in order, for the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """The ids that a byte-level BPE file of the ``tokenizers`` library gives.

    The file's merges are run by ``tiktoken``, which gives the same ids several times faster. ``plain_specials`` takes
    the strings of special tokens inside texts for ordinary text; else they give their single ids.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, cut = found["model"], found["pre_tokenizer"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if (found["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]
                or merged != sorted(merged)):
            raise ValueError(f"{path} isn't a plain byte-level BPE file with ids in the order of its merges")
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self._coder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._specials = set() if plain_specials else "all"
        known = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.token_bytes = [known.get(i, b"") for i in range(max(known) + 1)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in order, and how many each text has. Null counts as empty."""
        found = [self._coder.encode_to_numpy(t or "", allowed_special=self._specials, disallowed_special=())
                 for t in texts.to_numpy(zero_copy_only=False)]
        ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        return ids, np.fromiter(map(len, found), np.int64, len(found))


@cache
def byte_tokenizer(path: str, plain_specials: bool = False) -> ByteTokenizer:
    """The process's own tokenizer, loaded once for all tasks of a worker."""
    return ByteTokenizer(path, plain_specials)
