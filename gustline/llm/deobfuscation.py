"""Deobfuscate leetspeak, inserted spacing and repeated characters with a noisy channel model.

Each observed character can be kept, replaced with a similar-looking letter, or deleted, each at a
cost. Viterbi decoding finds the path through this lattice that minimises the sum of the channel
cost and the character model cost. Most text is unambiguous, so candidate segments are detected with
vectorised operations and only those are decoded.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from gustline.llm import batches
from gustline.llm.character_model import (
    CONTEXT_MASK,
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    is_letter,
)

# Candidate letters for digits, symbols and Cyrillic homoglyphs.
CHAR_SUBSTITUTIONS = {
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
    "@": "a",
    "$": "s",
    "€": "e",
    "£": "l",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}
# Substitutable characters that are treated as punctuation at the end of a word.
TRAILING_PUNCTUATION = "!|*"
# Separators, other than spaces, inserted between the letters of a word. The last four are invisible.
SPACERS = "._-~*|\u00ad\u200b\u200c\u200d"

# Channel costs in nats.
SUBSTITUTION_COST = 1.0
SPACER_COST = 0.5
DOUBLING_COST = 3.0
STRETCHING_COST = 0.5

_BEAM_THRESHOLD = 12.0
# Double letters are common, so flag one only if it adds more than this many nats to the word's cost.
_ODD_DOUBLE_COST = 2 * DOUBLING_COST
# Gaps are also common, so flag fragments only if merging them saves this many nats per gap.
_ODD_GAP_COST = 8.0
# Gap costs are integers, so sums are exact and results don't depend on earlier texts in the batch.
_UNITS_PER_NAT, _NEVER = 256, 1 << 36
_SEGMENT_CACHE_SIZE = 1 << 16
_LETTER = 1
_DISGUISE = 2
_TRAILING = 4
_SPACER = 8


def _shift_mask(mask: np.ndarray, offset: int) -> np.ndarray:
    """Return ``mask[i + offset]`` for each index ``i``, or False where that is out of bounds."""
    padded = np.concatenate(
        [np.zeros(abs(offset), bool), mask, np.zeros(abs(offset), bool)]
    )
    return padded[abs(offset) + offset :][: len(mask)]


def _chain_gains(item_gains: np.ndarray, link_gains: np.ndarray) -> np.ndarray:
    """Return the maximum total gain of a chain of two or more items ending at each item."""
    totals = np.cumsum(item_gains + np.append(0, link_gains))
    return np.append(
        -_NEVER, totals[1:] - np.minimum.accumulate(totals - item_gains)[:-1]
    )


def build_lattice(segment: str) -> list[list[tuple[str, float]]]:
    """Return the ``(output, channel cost)`` candidates for each observed character."""
    lattice = []
    for position, char in enumerate(segment):
        candidates = [(char, 0.0)]
        candidates += (
            (letter, SUBSTITUTION_COST) for letter in CHAR_SUBSTITUTIONS.get(char, "")
        )
        if char == " " or char in SPACERS:
            candidates.append(("", SPACER_COST))
        elif segment.endswith(char, 0, position):
            third_or_later = segment.endswith(2 * char, 0, position)
            candidates.append(
                ("", STRETCHING_COST if third_or_later else DOUBLING_COST)
            )
        lattice.append(candidates)
    return lattice


class Deobfuscator:
    """Per-task decoder with a bounded LRU cache of decoded segments."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._costs = memoryview(model.costs)
        self._symbols = model.symbols.tobytes()
        self._kinds = is_letter(model.symbols).astype(np.uint8) * _LETTER
        char_classes = (
            (_DISGUISE, CHAR_SUBSTITUTIONS),
            (_TRAILING, TRAILING_PUNCTUATION),
            (_SPACER, SPACERS),
        )
        for kind, characters in char_classes:
            self._kinds[[ord(character) for character in characters]] |= kind
        self._undisguised = model.symbols.copy()
        for character, letters in CHAR_SUBSTITUTIONS.items():
            if not character.isalpha():
                self._undisguised[ord(character)] = model.symbols[ord(letters[0])]
        self._decoded = lru_cache(_SEGMENT_CACHE_SIZE)(self.decode)

    def decode(self, segment: str) -> str:
        """Return the most likely original text of a lowercase segment between word boundaries.

        Each Viterbi state is a model context. Beam pruning drops states far costlier than the best.
        """
        costs, symbols = self._costs, self._symbols
        states = {0: (0.0, None)}
        for candidates in build_lattice(segment):
            beam_cutoff = min(cost for cost, _ in states.values()) + _BEAM_THRESHOLD
            next_states = {}
            for output, channel_cost in candidates:
                symbol = symbols[min(ord(output), len(symbols) - 1)] if output else 0
                for context, (cost, path) in states.items():
                    if cost > beam_cutoff:
                        continue
                    cost += channel_cost
                    if output:
                        ngram = context << SYMBOL_BITS | symbol
                        cost += costs[ngram]
                        context, path = ngram & CONTEXT_MASK, (path, output)
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, path)
            states = next_states
        best = min(
            states,
            key=lambda context: states[context][0] + costs[context << SYMBOL_BITS],
        )
        path, outputs = states[best][1], []
        while path:
            path, output = path
            outputs.append(output)
        return "".join(reversed(outputs))

    def _odd_doubles(
        self, code_points: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the positions where removing a repeated letter makes the word much more likely."""
        context_size = ORDER - 1
        windows = np.pad(code_points, context_size)[
            positions[:, None] + np.arange(2 * context_size + 1)
        ]
        word = self._model.symbols.take(windows, mode="clip")
        for half_window in (word[:, context_size::-1], word[:, context_size:]):
            half_window *= np.logical_and.accumulate(is_letter(half_window), axis=1)
        cost = self._model.row_costs(word) - self._model.row_costs(
            np.delete(word, context_size, axis=1)
        )
        return positions[cost > _ODD_DOUBLE_COST]

    def _odd_gaps(
        self, code_points: np.ndarray, lengths: np.ndarray, removable: np.ndarray
    ) -> np.ndarray:
        """Flag gaps where the merged word is much more likely than its separate fragments.

        Args:
            code_points: The characters of all fragments, without the gaps.
            lengths: The length of each fragment.
            removable: For each gap, whether the channel may have inserted all of it.
        """

        def get_cost(ngrams: np.ndarray) -> np.ndarray:
            return (self._model.costs[ngrams] * _UNITS_PER_NAT).astype(np.int64)

        context_size = ORDER - 1
        padded = np.pad(
            self._undisguised.take(code_points, mode="clip"), context_size
        ).astype(np.int32)
        ngrams = sum(
            padded[context_size - k : len(padded) - k] << SYMBOL_BITS * k
            for k in range(ORDER)
        )
        ends = np.cumsum(lengths)
        # Cost of each fragment starting a longer word, ending one, or remaining a separate word.
        end_context = ngrams[ends - 1] & CONTEXT_MASK
        start_cost = 0
        end_cost = get_cost(end_context << SYMBOL_BITS)
        split_cost = get_cost(
            (end_context & (1 << SYMBOL_BITS * np.minimum(lengths, context_size)) - 1)
            << SYMBOL_BITS
        )
        for offset in range(context_size):
            ngram = ngrams[ends - lengths + offset]
            delta = get_cost(ngram & (1 << SYMBOL_BITS * (offset + 1)) - 1) - get_cost(
                ngram
            )
            start_cost = start_cost + delta
            split_cost = split_cost + delta * (offset < lengths)

        item_gains = split_cost - start_cost - end_cost
        savings = end_cost[:-1] + start_cost[1:] - int(_ODD_GAP_COST * _UNITS_PER_NAT)
        link_gains = np.where(removable, savings, -_NEVER)
        left = _chain_gains(item_gains, link_gains)[:-1]
        right = _chain_gains(item_gains[::-1], link_gains[::-1])[-2::-1]
        merged_gains = (
            np.maximum(left, item_gains[:-1])
            + link_gains
            + np.maximum(right, item_gains[1:])
        )
        return removable & (merged_gains > np.maximum(left, 0) + np.maximum(right, 0))

    def _joiners(
        self, code_points: np.ndarray, is_word_char: np.ndarray, is_spacer: np.ndarray
    ) -> np.ndarray:
        """Flag the characters in runs of spaces and spacers that may have split a word."""
        starts, ends = batches.find_true_runs(is_word_char)
        if len(starts) < 2:
            return np.zeros(len(code_points), bool)
        lengths = ends - starts
        gap_starts = ends[:-1]
        gap_ends = starts[1:]
        is_boundary = ~(is_word_char | is_spacer | (code_points == ord(" ")))
        removable = ~np.logical_or.reduceat(is_boundary, starts)[:-1]
        between_single_chars = removable & (lengths[:-1] == 1) & (lengths[1:] == 1)
        spelt_out = between_single_chars & (
            _shift_mask(between_single_chars, -1) | _shift_mask(between_single_chars, 1)
        )
        single_spacer = is_spacer[gap_starts] & (gap_ends - gap_starts == 1)
        selected = (
            spelt_out
            | single_spacer
            | self._odd_gaps(code_points[is_word_char], lengths, removable)
        )
        edges = np.zeros(len(code_points), bool)
        edges[gap_starts[selected]] = edges[gap_ends[selected]] = True
        return np.logical_xor.accumulate(edges)

    def _doubtful_stretches(self, code_points: np.ndarray) -> zip:
        """Return ``(start, end)`` for words with suspected splits, repeats or substitutions."""
        kinds = self._kinds.take(code_points, mode="clip")
        is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
        is_substitute, is_spacer, is_trailing = (
            kinds & kind > 0 for kind in (_DISGUISE, _SPACER, _TRAILING)
        )
        is_word_char = (kinds & (_LETTER | _DISGUISE) > 0) & ~is_trailing
        is_word_char |= is_trailing & (
            _shift_mask(is_word_char, 1)
            | _shift_mask(is_trailing, 1) & _shift_mask(is_word_char, 2)
        )

        is_joiner = self._joiners(code_points, is_word_char, is_spacer)
        is_repeat = is_latin & np.append(False, code_points[1:] == code_points[:-1])
        next_to_latin = _shift_mask(is_latin, -1) | _shift_mask(is_latin, 1)
        is_elongated = is_repeat & (
            _shift_mask(is_repeat, 1)
            | _shift_mask(is_repeat, 2) & _shift_mask(is_repeat, 4)
        )
        is_suspect = (
            (is_substitute & is_word_char) | is_joiner
        ) & next_to_latin | is_elongated
        is_suspect[self._odd_doubles(code_points, np.flatnonzero(is_repeat))] = True

        starts, ends = batches.find_true_runs(is_word_char | is_joiner)
        selected = np.unique(np.searchsorted(ends, np.flatnonzero(is_suspect), "right"))
        return zip(starts[selected].tolist(), ends[selected].tolist())

    def restore(self, texts: Sequence[str | None]) -> list[str]:
        """Lowercase the texts and decode every candidate segment. Nulls become empty strings."""
        texts = [(text or "").lower() for text in texts]
        code_points, offsets = batches.code_points(texts)
        segments = self._doubtful_stretches(code_points)
        start, end = next(segments, (len(code_points), None))
        restored = []
        for text, offset in zip(texts, offsets.tolist()):
            parts, cursor = [], 0
            while start - offset < len(text):
                segment = text[start - offset : end - offset]
                parts += (text[cursor : start - offset], self._decoded(segment))
                cursor = end - offset
                start, end = next(segments, (len(code_points), None))
            restored.append("".join([*parts, text[cursor:]]))
        return restored
