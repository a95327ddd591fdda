"""Token ids of whole texts by a compiled tokenizer, for operators that need ids but not the merge steps."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken

from clicktrail.llm.bpe import SPLIT_PATTERN, codec


@lru_cache(maxsize=2)
def packed_encoder(path: str) -> Callable[[str | None], bytes]:
    """A function from a text to its packed 32-bit token ids under the vocabulary file ``path``."""
    own = codec(path)
    special = own.special
    ranks = {s: i for i, s in own.strings.items() if i not in special.values()}
    compiled = tiktoken.Encoding("packed", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    plain = compiled.encode_ordinary

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in special):
            return array("I", compiled.encode(text, allowed_special="all")).tobytes()
        return array("I", plain(text)).tobytes()

    return encode
