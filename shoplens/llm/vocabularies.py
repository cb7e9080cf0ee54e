"""Token ids and token bytes of a byte-level BPE vocabulary and of a piece vocabulary.

The files are read once where a job is planned and travel to the tasks with the
code, so workers need no folder of their own. Encoders are kept for the life of a
process.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np

#: How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between a character and a letter always begins a word, so a text may be cut there.
_CUT = re.compile(r"(?<=\S)(?= [^\W\d_])")
_CUT_CHARS = 1 << 20
#: White space so long that the fast encoder runs out of stack.
_LONG_GAP = re.compile(r"(?<!\s)\s{100000}")

_kept: dict[tuple, object] = {}


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder`` (default: the setting TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _once(key: tuple, make: Callable[[], object]) -> object:
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_bpe_entries(vocabulary: bytes) -> tuple[list[bytes], dict[str, int]]:
    """Bytes of every id in a byte-level ``tokenizer.json``, and its special tokens."""

    def make():
        file, letters = json.loads(vocabulary), _byte_letters()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        entries = [b""] * (1 + max([*file["model"]["vocab"].values(), *special.values()]))
        for token, i in file["model"]["vocab"].items():
            entries[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        return entries, special

    return _once(("entries", hash(vocabulary)), make)


def byte_bpe_encoder(vocabulary: bytes, special: bool) -> Callable[[str], np.ndarray]:
    """A function from text to ids; the strings of special tokens are their ids if ``special``, else plain text."""

    def fast():
        import tiktoken

        entries, names = byte_bpe_entries(vocabulary)
        ranks = {b: i for i, b in enumerate(entries) if b and i not in names.values()}
        return tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=names)

    def patient():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary.decode())
        tokenizer.encode_special_tokens = not special
        return tokenizer

    encoding, names = _once(("fast", hash(vocabulary)), fast), list(byte_bpe_entries(vocabulary)[1])

    def ids(text: str) -> np.ndarray:
        if len(text) >= 100_000 and _LONG_GAP.search(text):
            encoder = _once(("patient", special, hash(vocabulary)), patient)
            return np.array(encoder.encode(text, add_special_tokens=False).ids, np.uint32)
        if special and any(name in text for name in names):
            return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
        parts, at = [], 0
        while len(text) - at > _CUT_CHARS and (cut := _CUT.search(text, at + _CUT_CHARS)):
            parts.append(np.array(encoding.encode_ordinary(text[at : cut.start()]), np.uint32))
            at = cut.start()
        return np.concatenate([*parts, np.array(encoding.encode_ordinary(text[at:]), np.uint32)])

    return ids


def piece_encoder(vocabulary: bytes):
    """The encoder of a piece vocabulary (``encode``), and the bytes of every id."""

    def make():
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        size = pieces.get_piece_size()
        entries = [
            bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(size)
        ]
        return pieces, entries

    return _once(("pieces", hash(vocabulary)), make)
