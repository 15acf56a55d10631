"""Fast exact token ids of whole texts with byte-level BPE tokenizers.

A tokenizer file names merges in order. Where every entry of the vocabulary is what its own text
merges to, merging by the rank of the result gives the same ids, which tiktoken does several times
faster than the tokenizers library. Other files, and texts that tiktoken can't take, use the latter.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that stand for themselves in a vocabulary; the others are written as U+0100 and following.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _by_rank(library: Tokenizer) -> tiktoken.Encoding | None:
    """The tokenizer as merges by rank, or None where its ids could differ."""
    spec = json.loads(library.to_str())
    model, cut, special = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = (model["type"] == "BPE" and spec["normalizer"] is None and cut.get("type") == "ByteLevel" and cut["use_regex"]
             and not cut["add_prefix_space"] and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special))
    if not plain:
        return None
    names = {t["content"] for t in special}
    vocabulary = {piece: i for piece, i in model["vocab"].items() if piece not in names}
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged != sorted(set(merged)) or any([t.id for t in library.model.tokenize(piece)] != [i] for piece, i in vocabulary.items()):
        return None
    hidden = sorted(set(range(256)) - set(_VISIBLE))
    byte = {chr(b): b for b in _VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in vocabulary.items()}
    return tiktoken.Encoding("by rank", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in special})


@lru_cache(maxsize=2)
def _coders(path: str) -> tuple[Tokenizer, tiktoken.Encoding | None]:
    library = Tokenizer.from_file(path)
    return library, _by_rank(library)


def token_ids(texts: Iterable[str | None], path: str) -> Iterator[bytes]:
    """Token ids of each text (none for null), as bytes of little-endian 32-bit numbers.

    ``path`` names a file of the tokenizers library, whose ids these are. No special tokens are added.
    """
    library, by_rank = _coders(path)
    for text in texts:
        ids = None
        if by_rank is not None:
            try:
                ids = by_rank.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
            except ValueError:  # hundreds of thousands of blanks in a row are too many for its pattern search
                pass
        if ids is None:
            ids = library.encode(text or "", add_special_tokens=False).ids
        yield np.asarray(ids, "<u4").tobytes()
