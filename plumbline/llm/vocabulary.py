"""Tokenize Arrow batches using a byte-level BPE vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from plumbline.llm.batches import binary_array, counts_to_bounds, to_byte_buffer
from plumbline.llm.merge_tree import MergeTable

ID_TYPE = np.dtype("<u4")
# The byte-level pre-tokenizer's built-in split pattern, and the bytes it leaves unescaped.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
# Below U+0500, letter and digit classification is stable across recent Unicode versions. Higher
# code points have a UTF-8 lead byte of at least this value and use the file's own pre-tokenizer.
_UNSETTLED_BYTE = 0xD4
_WORDS_PER_CALL = 256


class Vocabulary:
    """Encoder and decoder for the tokenizer file at ``path``. Does not add special tokens.

    The file must define a standard byte-level BPE, whose pre-tokens never cross the start of a
    space-separated word. Special tokens that appear in the input are encoded as their ids.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is not a plain BPE vocabulary")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pattern = regex.compile(_split_pattern(config["pre_tokenizer"]))
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + word_suffix] for char in alphabet])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        tokens = {token_id: _unescape(token) for token, token_id in vocab.items()}
        if word_suffix:
            tokens = {
                i: token.replace(word_suffix.encode(), b" ")
                for i, token in tokens.items()
            }
        tokens |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as little-endian 32-bit token ids, running BPE once per distinct word."""
        data, text_bounds = to_byte_buffer(texts)
        word_bounds = _find_word_boundaries(data, text_bounds)
        words = binary_array(data, word_bounds).dictionary_encode()
        ids, bounds = to_byte_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return binary_array(ids, bounds[np.searchsorted(word_bounds, text_bounds)])

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode the output of `encode`. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        packed, id_bounds = to_byte_buffer(ids)
        clipped_ids = np.minimum(packed.view(ID_TYPE), len(self._spellings) - 1)
        data, bounds = to_byte_buffer(self._spellings.take(clipped_ids))
        texts = binary_array(data, bounds[id_bounds // ID_TYPE.itemsize]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        pre_tokens, counts = self._split(words)
        distinct = pre_tokens.dictionary_encode()
        ids, bounds = to_byte_buffer(
            self._encode_pieces(distinct.dictionary).take(distinct.indices)
        )
        return binary_array(ids, bounds[counts_to_bounds(counts)])

    def _split(self, words: pa.BinaryArray) -> tuple[pa.BinaryArray, list[int]]:
        """Return the flattened pre-tokens of all words and the number of pre-tokens per word."""
        data, bounds = to_byte_buffer(words)
        special_lead_bytes = [token.encode()[0] for token in self._special_ids]
        needs_fallback = (data >= _UNSETTLED_BYTE) | np.isin(
            data, [0, *special_lead_bytes]
        )
        is_fast_path = np.diff(counts_to_bounds(needs_fallback)[bounds]) == 0
        pre_tokens = [pa.array([], pa.binary())]
        counts = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            fast_mask = is_fast_path[start : start + _WORDS_PER_CALL]
            joined = b"\0".join(np.where(fast_mask, chunk, b"")).decode(
                errors="replace"
            )
            splits = list(
                map(self._pattern.findall, self._normalize(joined).split("\0"))
            )
            for index in np.flatnonzero(~fast_mask):
                splits[index] = self._split_unusual(
                    chunk[index].decode(errors="replace")
                )
            pre_tokens.append(pa.array(list(chain.from_iterable(splits)), pa.binary()))
            counts.extend(map(len, splits))
        return pa.concat_arrays(pre_tokens), counts

    def _split_unusual(self, word: str) -> list[bytes]:
        """Run the file's pre-tokenizer, prefixing special tokens with 0xFF (never valid UTF-8)."""
        pre_tokens = []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                pre_tokens.append(b"\xff" + part.encode())
            else:
                escaped = self._pre_tokenizer.pre_tokenize_str(self._normalize(part))
                pre_tokens.extend(_unescape(pre_token) for pre_token, _ in escaped)
        return pre_tokens

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _encode_pieces(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        data, bounds = to_byte_buffer(pre_tokens)
        symbols = self._inner_ids[data]
        keep_mask = np.ones(len(data), bool)
        symbols[bounds[1:] - 1] = self._final_ids[data[bounds[1:] - 1]]
        for index in np.flatnonzero(data[bounds[:-1]] == 0xFF):
            symbols[bounds[index]] = self._special_ids[
                pre_tokens[index].as_py()[1:].decode()
            ]
            keep_mask[bounds[index] + 1 : bounds[index + 1]] = False
        ids, id_bounds = self._merges.apply(
            symbols[keep_mask], counts_to_bounds(keep_mask)[bounds]
        )
        return binary_array(ids.astype(ID_TYPE), id_bounds)


def _unescape(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def _split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {pre_tokenizer}")


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return guaranteed pre-token boundaries: text boundaries and spaces after a visible character.

    Visible means printable ASCII or a two-byte character from U+00C0 up, so never whitespace.
    """
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_boundary = np.append(after_visible & (data == 0x20), True)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
