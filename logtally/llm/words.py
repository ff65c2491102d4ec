"""Vectorized word tokenization for batches of text, avoiding a Python object per token."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logtally.llm.arrays import get_bytes_and_offsets, string_array


def _build_byte_classes(separators: str, apart: str = "") -> bytes:
    """Build a byte-to-class lookup table. A token is a run of bytes with the same nonzero class.

    Spaces, control bytes and ``separators`` map to 0, ``apart`` to 2, and all other bytes to 1.
    """
    return bytes(
        (
            0
            if byte <= 0x20 or byte == 0x7F or chr(byte) in separators
            else 1 + (chr(byte) in apart)
        )
        for byte in range(256)
    )


# Tokens are runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = _build_byte_classes(separators=string.punctuation)
WORDS_AND_PUNCTUATION = _build_byte_classes(separators="", apart=string.punctuation)
WHITESPACE_DELIMITED = _build_byte_classes(separators="")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text ``i`` has ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across chunks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(class_table), np.uint8)


def split_words(texts: pa.Array, class_table: bytes = PLAIN_WORDS) -> TokenizedTexts:
    data, offsets = get_bytes_and_offsets(texts)
    return tokenize_runs(data, offsets, classify_bytes(data, class_table))


def find_runs(classes: np.ndarray, split_points: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal ``classes``, also splitting at ``split_points``."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def tokenize_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    split_points: np.ndarray | None = None,
) -> TokenizedTexts:
    """Tokenize bytes into runs of one nonzero class, splitting at text ends and ``split_points``."""
    run_offsets = find_runs(
        classes,
        offsets if split_points is None else np.concatenate([offsets, split_points]),
    )
    is_token = classes[run_offsets[:-1]] != 0
    encoded = (
        string_array(data, run_offsets).filter(pa.array(is_token)).dictionary_encode()
    )
    token_offsets = np.searchsorted(run_offsets[:-1][is_token], offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)
