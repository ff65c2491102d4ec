"""Deobfuscate words with a noisy-channel model.

The source model is a character n-gram language model trained on the corpus. The channel model
covers look-alike substitutions (``h3ll0``), inserted separators (``h e l l o``, ``hel.lo``) and
repeated letters (``heeello``). A word's candidate decodings form a lattice, and Viterbi decoding
selects the most likely one under both models. The unchanged word is always a candidate.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
)
from logtally.llm.corpus import prepare_texts
from logtally.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from logtally.llm.words import (
    WHITESPACE_DELIMITED,
    PLAIN_WORDS,
    classify_bytes,
    find_runs,
    split_words,
    tokenize_runs,
)

# Maps each leetspeak symbol to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    # Cyrillic, Greek and full-width homoglyphs of Latin letters.
    **dict(zip("асеіјорѕху", "aceijopsxy")),
    **dict(zip("αικορυν", "aikopuv")),
    **{chr(ord(letter) + 0xFEE0): letter for letter in string.ascii_lowercase},
}

# Channel log probabilities: substitution, inserted separator, repeated letter and literal symbol.
_SWAPPED, _SPACED, _STRETCHED, _LITERAL = map(math.log, (0.02, 0.05, 0.001, 0.002))
# Spaced-out text rarely uses the same separator between words as between letters.
_GAP_AS_BREAK_LOG_PROB = math.log(0.01)

# Model alphabet: a word boundary, a-z, and 13 buckets shared by all other letters.
_BOUNDARY, _SYMBOLS = 0, 40
_ORDER = 4
_NUM_NGRAMS = _SYMBOLS**_ORDER
# N-grams of order _ORDER + 1 are counted in a hash table of this prime size.
_LONG_NGRAM_BUCKETS = 2_097_143
_BACKOFF_COUNT = 8

_HAS_SYMBOLS = (
    rf"\pL\PL+\pL|[{re.escape(''.join(LOOK_ALIKES))}]"
    r"|[a-z][\p{Cyrillic}\p{Greek}]|[\p{Cyrillic}\p{Greek}][a-z]"
)
_SPACED_OUT = re.compile(r"[\w@$]([\W_]{1,3})[\w@$]\1[\w@$]")
_SPACED_CHARACTERS = bytes(
    kind or chr(byte) in "@$" for byte, kind in enumerate(PLAIN_WORDS)
)
_MAX_GAP_WIDTH = 3
_WORD_CACHE_SIZE = 200_000
# Symbol-heavy words can reach thousands of states, so prune to the highest-scoring ones.
_BEAM_WIDTH = 128


@dataclass(frozen=True)
class CharacterModel:
    """A character 5-gram language model that takes 28 MB regardless of corpus size.

    ``log_chances`` holds 4-gram log probabilities. The hashed 5-gram counts in ``long_counts``
    refine them when ``gram_counts`` shows that the four-symbol context was observed.
    """

    log_chances: np.ndarray
    gram_counts: np.ndarray
    long_counts: np.ndarray
    _decoded: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, long_counts: np.ndarray
    ) -> "CharacterModel":
        """Build a model using Witten-Bell interpolation up to the n-gram order of ``counts``."""
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            observed = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            num_types = np.maximum(
                np.count_nonzero(observed, axis=-1, keepdims=True), 1
            )
            probs = (observed + num_types * probs) / (
                observed.sum(axis=-1, keepdims=True) + num_types
            )
        tables = np.log(probs).ravel(), counts, long_counts
        return cls(*(table.astype(np.float32) for table in tables))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts, collapse whitespace and decode obfuscated words."""
        content, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        byte_classes = classify_bytes(content, WHITESPACE_DELIMITED)
        byte_classes[_find_spaced_word_gaps(content, offsets)] = 1
        words = tokenize_runs(content, offsets, byte_classes)
        is_ambiguous = self._has_other_readings(words.vocabulary)
        ambiguous_words = words.vocabulary.filter(is_ambiguous).to_pylist()
        decoded_words = pa.array(map(self.decode, ambiguous_words), pa.string())
        restored = pc.replace_with_mask(words.vocabulary, is_ambiguous, decoded_words)
        return pc.binary_join(list_array(restored.take(words.ids), words.bounds), " ")

    def _has_other_readings(self, words: pa.Array) -> pa.Array:
        """Flag words with look-alikes, symbols between letters or unlikely repeated letters."""
        ngrams, offsets = _extract_ngrams(words)
        symbol = ngrams % _SYMBOLS
        previous = ngrams // _SYMBOLS % _SYMBOLS
        repeats = np.flatnonzero((symbol == previous) & (symbol != _BOUNDARY))
        is_triple = symbol[repeats] == ngrams[repeats] // _SYMBOLS**2 % _SYMBOLS
        unlikely = repeats[
            is_triple | (self.log_chances[ngrams[repeats] % _NUM_NGRAMS] < _STRETCHED)
        ]
        is_elongated = np.diff(np.searchsorted(unlikely, offsets)) > 0
        return pc.or_(pc.match_substring_regex(words, _HAS_SYMBOLS), is_elongated)

    def decode(self, word: str) -> str:
        """Return the most likely decoding of a lowercase word."""
        if word not in self._decoded:
            if len(self._decoded) >= _WORD_CACHE_SIZE:
                self._decoded.clear()
            self._decoded[word] = self._best_path(build_lattice(word))
        return self._decoded[word]

    def _best_path(self, lattice: list[tuple]) -> str:
        """Run Viterbi, storing each state's best path as (score, (last segment, backpointer))."""
        tables = self.log_chances, self.gram_counts, self.long_counts
        log_probs, ngram_counts, long_counts = map(memoryview, tables)

        def score_ngram(ngram: int) -> float:
            backoff = log_probs[ngram % _NUM_NGRAMS]
            context_count = ngram_counts[ngram // _SYMBOLS]
            if not context_count:
                return backoff
            count = min(
                long_counts[ngram % _LONG_NGRAM_BUCKETS], context_count
            ) + _BACKOFF_COUNT * math.exp(backoff)
            return math.log(count / (context_count + _BACKOFF_COUNT))

        paths = {_BOUNDARY: (0.0, None)}
        for edges in lattice:
            next_paths = {}
            for prev_state, (prev_score, path) in paths.items():
                for segment, symbols, channel_log_prob in edges:
                    state = prev_state
                    score = prev_score + channel_log_prob
                    for symbol in symbols:
                        if ngram := state * _SYMBOLS + symbol:
                            score += score_ngram(ngram)
                        state = ngram % _NUM_NGRAMS if symbol else _BOUNDARY
                    if state not in next_paths or score > next_paths[state][0]:
                        next_paths[state] = score, (segment, path)
            paths = next_paths
            if len(paths) > _BEAM_WIDTH:
                paths = dict(
                    sorted(paths.items(), key=lambda item: -item[1][0])[:_BEAM_WIDTH]
                )
        segments, (_, path) = [], paths[_BOUNDARY]
        while path:
            segment, path = path
            segments.append(segment)
        return "".join(reversed(segments))


def build_lattice(word: str) -> list[tuple]:
    """Build the edges for each character run as (decoded text, symbols, channel log probability)."""
    gaps = {
        run for gap in _SPACED_OUT.findall(word)[:1] for run in _run_length_encode(gap)
    }
    steps = [_build_edges(*run, is_gap=run in gaps) for run in _run_length_encode(word)]
    return [*steps, (("", (_BOUNDARY,), 0.0),)]


def _run_length_encode(text: str) -> list[tuple[str, int]]:
    return [(character, len(list(run))) for character, run in groupby(text)]


@lru_cache(maxsize=4096)
def _build_edges(character: str, run_length: int, is_gap: bool) -> tuple:
    run = character * run_length
    letters = dict.fromkeys(LOOK_ALIKES.get(character, ""), _SWAPPED)
    if character.isalpha():
        letters[character], candidates = 0.0, {run: 0.0}
    elif is_gap:
        candidates = {"": 0.0, run: _GAP_AS_BREAK_LOG_PROB}
    else:
        candidates = {run: 0.0 if character.isspace() else _LITERAL}
        if not character.isdigit():
            candidates[""] = candidates[run] + _SPACED
    for letter, log_prob in letters.items():
        for length in range(1, min(run_length, 2) + 1):
            candidates[letter * length] = log_prob + (length < run_length) * _STRETCHED
    return tuple(
        (segment, tuple(map(_encode_character, segment)), log_prob)
        for segment, log_prob in candidates.items()
    )


def _encode_character(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % (_SYMBOLS - 27) if character.isalpha() else _BOUNDARY


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded 5-gram at each character and word end, plus per-word offsets."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    symbol_lookup = np.bincount(code_points).astype(np.int32)
    distinct_points = np.flatnonzero(symbol_lookup)
    symbol_lookup[distinct_points] = [
        _encode_character(chr(point)) for point in distinct_points
    ]
    lengths = pc.utf8_length(words).to_numpy()
    symbols = np.insert(
        symbol_lookup[code_points], lengths_to_offsets(lengths)[1:], _BOUNDARY
    )
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER + 1):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols != _BOUNDARY
        ngrams += lagged_symbols * in_word * _SYMBOLS**lag
    return ngrams, lengths_to_offsets(lengths + 1)


def _find_spaced_word_gaps(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte indices between three or more consecutive single characters in one text."""
    byte_classes = classify_bytes(content, _SPACED_CHARACTERS)
    runs = find_runs(byte_classes, offsets)
    lead_bytes = content[runs[:-1]]
    char_widths = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], lead_bytes, "right")
    singles = np.flatnonzero(
        (byte_classes[runs[:-1]] != 0) & (np.diff(runs) == char_widths)
    )
    starts = runs[singles[:-1] + 1]
    ends = runs[singles[1:]]
    in_same_text = np.diff(np.searchsorted(offsets, runs[singles], "right")) == 0
    is_short_gap = np.pad(
        in_same_text & (np.diff(singles) == 2) & (ends - starts <= _MAX_GAP_WIDTH), 1
    )
    in_spaced_word = is_short_gap[1:-1] & (is_short_gap[:-2] | is_short_gap[2:])
    return concat_ranges(starts[in_spaced_word], (ends - starts)[in_spaced_word])


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train on the n-grams of purely alphabetic words. An empty corpus yields a uniform model."""

    def count_ngrams(batches: Batches) -> Iterator[list]:
        counts = np.zeros(_NUM_NGRAMS + _LONG_NGRAM_BUCKETS, np.int64)
        for chunk in iter_text_chunks(batches):
            words = split_words(pc.utf8_lower(chunk["text"]))
            is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
            ngrams, offsets = _extract_ngrams(words.vocabulary)
            frequencies = (np.bincount(words.ids) * is_alpha)[
                offsets_to_row_indices(offsets)
            ]
            np.add.at(counts, ngrams % _NUM_NGRAMS, frequencies)
            np.add.at(counts, _NUM_NGRAMS + ngrams % _LONG_NGRAM_BUCKETS, frequencies)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        prepare_texts(documents), count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(),
        totals["n"].to_numpy(),
        _NUM_NGRAMS + _LONG_NGRAM_BUCKETS,
    )
    return CharacterModel.from_counts(counts[:_NUM_NGRAMS], counts[_NUM_NGRAMS:])


def restore_texts(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Apply ``CharacterModel.restore`` to each document and return (doc_id, text).

    See ``corpus.prepare_texts`` for how malformed rows are handled.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        prepare_texts(documents),
        lambda chunk: [chunk["doc_id"], broadcast_model.value.restore(chunk["text"])],
        "doc_id long, text string",
    )
