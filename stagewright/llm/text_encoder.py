"""Encode text to token ids using a `tokenizers` definition file, caching the ids of common words.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across the splits.
Texts are therefore split into fragments at guaranteed regex boundaries, and the ids of each
distinct fragment are cached. Plain-word fragments skip pre-tokenization and go directly to the
tokenizer's model. Other tokenizer types receive whole texts.
"""

import codecs
import json
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MOST_REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 32
_UNSURE, _LETTER, _SIGN, _WHITE = range(4)
_BYTE_CLASS_TABLE = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASS_TABLE[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASS_TABLE[list((string.digits + string.punctuation).encode())] = _SIGN
_BYTE_CLASS_TABLE[list(b" \t\r\n")] = _WHITE
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    The tokenizer file is read at construction time, so executors do not need access to it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known: dict[bytes, bytes] = {}
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(map(_PLAIN_WORD_PATTERN.fullmatch, self._added_tokens))
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. `texts` must be non-empty and contain no nulls."""
        data, text_offsets = _get_bytes_and_offsets(texts.cast(pa.large_binary()))
        split_offsets = np.flatnonzero(self._cuts(texts, data, text_offsets))
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        fragments = fragments.dictionary_encode()
        encoded = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = _get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        return np.split(
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[split_offsets.searchsorted(text_offsets[1:-1])]
            // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets that are text boundaries or guaranteed regex splits.

        The regex splits at the end of a run of ASCII letters, between a digit or punctuation mark
        and whitespace, before the last character of a whitespace run, and after that character
        unless it is a space. Added tokens can span these points, so texts with one are not split.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if not self._may_cut:
            return is_split
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_whitespace_end = (
            (before == _WHITE)
            & ((after == _LETTER) | (after == _SIGN))
            & ~is_split[1:-1]
        )
        is_split[1:-1] |= (before != _UNSURE) & (after > before)
        is_split[1:-1] |= is_whitespace_end & (data[:-1] != ord(" "))
        is_split[:-2] |= is_whitespace_end
        for token in self._added_tokens:
            for n in np.flatnonzero(pc.match_substring(texts, token)):
                is_split[text_offsets[n] + 1 : text_offsets[n + 1]] = False
        return is_split

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        cache_has_capacity = len(self._known) < _MOST_REMEMBERED
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        for n in [n for n, ids in enumerate(encoded) if ids is None]:
            text = fragments[n].decode(errors="replace")
            if self._may_cut and _PLAIN_WORD_PATTERN.fullmatch(text):
                byte_level_text, _ = codecs.charmap_decode(
                    fragments[n], "strict", _BYTE_TO_UNICODE
                )
                ids = [token.id for token in tokenize_word(byte_level_text)]
            else:
                ids = encode(text, add_special_tokens=False).ids
            encoded[n] = array("I", ids).tobytes()
            if cache_has_capacity and len(fragments[n]) <= _LONGEST_REMEMBERED:
                self._known[fragments[n]] = encoded[n]
        return encoded


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each value's start offset, plus the final end offset."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
