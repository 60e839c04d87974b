"""Fast encoding with byte-level BPE tokenizers that the tokenizers library defines.

The ids are the library's own.  They are computed with tiktoken from the same vocabulary, in about a third of the time.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken

_BLOCK_CHARS = 1 << 20
# Between two visible characters, in front of the blank that parts them: no token spans this place.
_CUT = re.compile(r"(?<=\S)(?= \S)")

# How texts are cut into pieces: in general, and where white space never stands in longer runs.
_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_PLAIN_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
_RARE_SPACES = "\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_NOT_PLAIN = ("  ", "\n\n", " \n", "\n ", *_RARE_SPACES)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, are written as those from U+0100 on.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173}
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelEncoder:
    """Encodes texts with a byte-level tokenizer, given its JSON; control strings in texts are plain text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, level = parsed["model"], parsed["pre_tokenizer"]
        control = {token["id"] for token in parsed["added_tokens"]}
        of_character = byte_of_character()
        ranks = {bytes(map(of_character.__getitem__, text)): i for text, i in model["vocab"].items() if i not in control}
        merged = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
        ids = [model["vocab"][text] for text in merged]
        if (level["type"] != "ByteLevel" or level["add_prefix_space"] or not level.get("use_regex", True)
                or parsed["normalizer"] or model.get("ignore_merges") or any(a >= b for a, b in pairwise(ids))):
            raise ValueError("Not a plain byte-level BPE tokenizer whose ids follow the order of its merges.")
        self.tokens = {i: token for token, i in ranks.items()}
        self.general, self.plain = (tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                    for pattern in (_PIECES, _PLAIN_PIECES))

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        encoding = self.general if any(s in text for s in _NOT_PLAIN) else self.plain
        ids = [id_array(encoding.encode_ordinary(part)) for part in blocks(text)]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)


def id_array(ids: list[int]) -> np.ndarray:
    """Unsigned 32-bit integers; several times as fast as numpy's own reading of lists."""
    return np.frombuffer(array("I", ids), np.uint32)


def blocks(text: str, size: int = _BLOCK_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where no token goes across."""
    at = 0
    while len(text) - at > size and (cut := _CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> ByteLevelEncoder:
    """One encoder for each tokenizer in a worker process, whatever number of tasks it runs."""
    return ByteLevelEncoder(definition)
