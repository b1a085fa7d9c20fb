"""Encode texts to token ids fast: each distinct piece of text is encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: White space as tokenizers see it (Unicode White_Space).
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = r"[^\W_]+"
_SIGNS = f"(?:[^\\w{_BLANK}]|_)+"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: The character that stands for each byte in the vocabulary of a byte-level BPE.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(_PRINTED))}


class _Pieces(dict):
    """Ids of pieces of text as bytes, encoded when first asked for; starts anew beyond `most` pieces."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _read_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class _Encoder:
    """Encodes texts; where a text spells out a token that the file adds, such as an end mark, it gets that token's id.

    The parts between such tokens are encoded each on their own, as the tokenizers library does.
    """

    def __init__(self, spec: dict):
        self.added = {token["content"]: _packed([token["id"]]) for token in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.added)) + ")" if self.added else r"(?!)")

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(self.added.get(part) or self.plain(part) for part in self.marks.split(text) if part)
                if self.marks.search(text) else self.plain(text) for text in texts]


class WordEncoder(_Encoder):
    """Ids of a tokenizers file whose words end in a marker, which lower-cases and drops white space.

    Its split pattern never joins anything across white space, nor a run of letters and digits with
    signs beside it, so those are encoded apart and put together again. A run of letters alone is
    one word to it and goes straight to its BPE model.
    """

    pieces = re.compile(f"'?{_RUN}|{_SIGNS}").findall
    #: Characters whose lower case depends on their place, and those that only Python takes for white space.
    whole_only = re.compile("[İΣ\x1c-\x1f]").search

    def __init__(self, path: str, most: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__(_read_spec(path))
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.word = self.tokenizer.model.tokenize
        self.cache = _Pieces(self._piece, most)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _piece(self, piece: str) -> bytes:
        if piece.isalpha():
            signs = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_SIGNS)
            return _packed([token.id for token in self.word(signs)])
        parts = self.pieces(piece)
        return self._whole(piece) if len(parts) == 1 else b"".join(map(self.cache.__getitem__, parts))

    def plain(self, text: str) -> bytes:
        if self.whole_only(text) or not (text.isascii() or _composed(text)):
            return self._whole(text)
        return b"".join(map(self.cache.__getitem__, text.lower().split()))


def _composed(text: str) -> bool:
    import unicodedata

    return unicodedata.is_normalized("NFC", text)


class ByteEncoder(_Encoder):
    """Ids of a byte-level BPE tokenizers file, computed with tiktoken from the file's vocabulary.

    Its ids are in order of merging, which is all that tiktoken needs to give the same ids. A blank
    belongs to the word after it, and no token spans two words, so each distinct word is encoded once.
    """

    pieces = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+").findall
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str, most: int = 600_000):
        import tiktoken

        spec = _read_spec(path)
        super().__init__(spec)
        bytes_of = {sign: b for b, sign in BYTE_SIGNS.items()}
        ranks = {bytes(bytes_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
        self.cache = _Pieces(lambda piece: _packed(self.encoding.encode_ordinary(piece)), most)

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.cache.__getitem__, self.pieces(text)))


@lru_cache(maxsize=2)
def encoder(kind: type, path: str):
    """One encoder per worker process, so that its cache serves all tasks that run there."""
    return kind(path)
