"""Encoding of full texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import re
import string
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logtally.llm.arrays import lengths_to_offsets, get_bytes_and_offsets, concat_ranges
from logtally.llm.words import classify_bytes, tokenize_runs

# Normalizer and pre-tokenizer steps of tokenizers that lowercase text and encode it word by word.
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_MARK = bytes(chr(byte) in string.punctuation for byte in range(256))
_MAX_CACHED_IDS = 5_000_000

# For a lowercase Latin word, those steps reduce to the byte-level character mapping:
# printable bytes map to themselves, and the rest to consecutive code points from U+0100.
_LOWERCASE_LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


class Encoder:
    """Encoder that passes every text directly to the tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        id_lists = [self._ids_of(text) for text in texts.to_numpy(zero_copy_only=False)]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(lengths)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordwiseEncoder(Encoder):
    """Encoder that produces the same token ids much faster by caching them per word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Case and punctuation matter inside added tokens and before combining accents.
        self._delicate = "|".join([r"[\x{300}-\x{36f}]", *map(re.escape, added_tokens)])
        self._model = self._tokenizer.model
        self._forget()

    def _ids_of(self, text: str) -> list[int]:
        if not _LOWERCASE_LATIN_WORD.fullmatch(text):
            return super()._ids_of(text)
        byte_level_text = text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [token.id for token in self._model.tokenize(byte_level_text)]

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        needs_raw_text = pc.match_substring_regex(
            texts, self._delicate, ignore_case=True
        )
        content, offsets = get_bytes_and_offsets(
            pc.if_else(needs_raw_text, texts, pc.ascii_lower(texts))
        )
        split_points = 1 + np.flatnonzero(
            classify_bytes(content, _LETTER)[:-1] & classify_bytes(content, _MARK)[1:]
        )
        can_split = ~needs_raw_text.to_numpy(zero_copy_only=False)
        split_points = split_points[
            can_split[np.searchsorted(offsets, split_points, "right") - 1]
        ]
        words = tokenize_runs(
            content, offsets, classify_bytes(content, _NOT_SPACE), split_points
        )

        slots = self._look_up(words.vocabulary)
        starts = self._bounds[slots]
        lengths = (self._bounds[slots + 1] - starts)[words.ids]
        return (
            self._ids[concat_ranges(starts[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        cache_keys = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._slots.get, cache_keys, repeat(-1)), np.int64)
        is_cache_miss = slots < 0
        slots[is_cache_miss] = len(self._slots) + np.arange(is_cache_miss.sum())
        ids, offsets = super().encode(words.filter(is_cache_miss))
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        self._slots.update(
            zip(cache_keys[is_cache_miss], slots[is_cache_miss].tolist())
        )
        return slots


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the fastest exact encoder for a tokenizer's JSON, cached per worker across tasks."""
    config = json.loads(tokenizer_json)
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    has_whitespace_token = any(
        re.search(r"\s", token["content"]) for token in config["added_tokens"]
    )
    is_wordwise = steps == _WORDWISE_STEPS and not has_whitespace_token
    return (WordwiseEncoder if is_wordwise else Encoder)(tokenizer_json)
