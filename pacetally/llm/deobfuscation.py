"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in a candidate chunk has a few possible decodings, each with
a cost, and the Viterbi algorithm finds the most likely path through that lattice under a character language model. The
model is trained on all unobfuscated words in the corpus. Its alphabet is reduced to 32 symbols, so its size is fixed.
"""

import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacetally.llm.workers import ChunkedTexts, prepare_workers

NGRAM_ORDER = 4
SYMBOL_BITS = 5
SYMBOLS = 1 << SYMBOL_BITS
BEAM_NATS = 12.0
FIRST_CYRILLIC = 0x400

# Candidate letters for each obfuscated form: leetspeak first, then Cyrillic homoglyphs of Latin letters.
LEETSPEAK = {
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
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "()": "o",
    "|<": "k",
    "|)": "d",
    "\\/": "v",
    "/\\": "a",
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
SEPARATORS = " \t.-_*~/­·​‌‍"

# Noisy-channel costs, in nats.
SUBSTITUTION_COST = 2.0
SEPARATOR_COST = 1.5
LONE_SEPARATOR_COST = 6.0
WORD_GAP_COST = 6.0
ELONGATION_COST = 0.5
DOUBLING_COST = 7.0
SPECIAL_CHAR_COST = 4.0
NEXT_SPECIAL_CHAR_COST = 1.5
MIXED_SPECIAL_CHAR_COST = 8.0

_LETTER = r"[^\W\d_]"
_OBFUSCATION_PATTERN = re.compile(
    rf"""
      {_LETTER}[0-9@$€] | [0-9@$€!|+(]{_LETTER} | \(\) | \|[<)] | \\/ | /\\
    | [a-z][а-і] | [а-і][a-z]
    | ({_LETTER})\1\1 | ({_LETTER})\2({_LETTER})\3
    | {_LETTER}[{re.escape(SEPARATORS[2:])}]++\w
    | \S[ \t]++\S[ \t]++\S
    """,
    re.VERBOSE,
)
_DOUBLED_CHAR_PATTERN = re.compile(r"(.)\1")
_HAS_LETTER = re.compile(_LETTER).search
_HAS_SPECIAL_CHAR = re.compile(
    "|".join(re.escape(token) for token in LEETSPEAK if not token.isalpha())
).search
# Special-character sequences that don't occur in prices or punctuation: matches "@$$", but not "$$$" or "@$40".
_HAS_MIXED_SPECIAL_CHARS = re.compile(
    r"([0-9@$€!|+])(?!\1)[@$€]{2}(?![0-9])|([@$€])(?!\2)[@$€](?![0-9])"
).search
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_STARTS_SYMBOL = np.array(
    [byte >= 0xC0 or bytes([byte]).isalnum() for byte in range(256)]
)


def word_cuts(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return a chunk boundary mask for ``ChunkedTexts``.

    Splits at the start of each whitespace run, except between single letters, which may form a spaced-out word.
    """
    is_space = _IS_SPACE[data]
    boundaries = starts_text.copy()
    boundaries[1:] |= is_space[1:] & ~is_space[:-1]
    starts = np.flatnonzero(boundaries)
    is_single_char = np.add.reduceat(_STARTS_SYMBOL[data], starts, dtype=np.int32) <= 1
    boundaries[starts[1:][is_single_char[1:] & is_single_char[:-1]]] = False
    return boundaries


@cache
def _build_symbol_table() -> bytes:
    """Map code points up to U+FFFF to symbols: 0 for non-letters, 1-26 for Latin letters, 27-31 for other letters."""

    def encode_char(char: str) -> int:
        base = unicodedata.normalize("NFKD", char)[0].lower()[0]
        return (
            0
            if not char.isalpha()
            else ord(base) - ord("a") + 1 if "a" <= base <= "z" else 27 + ord(base) % 5
        )

    return bytes(encode_char(chr(code_point)) for code_point in range(0x10000))


class EncodedChunks:
    """Chunks concatenated and encoded as model ``symbols`` for vectorized filtering.

    ``grams`` holds the 4-gram ending at each symbol. The context resets at every word boundary.
    """

    def __init__(self, chunks: list[str]):
        self.lengths = np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._points = np.frombuffer(
            " ".join([*chunks, ""]).encode("utf-32-le"), np.uint32
        )
        self.symbols = np.frombuffer(_build_symbol_table(), np.uint8).take(
            self._points, mode="clip"
        )
        self.grams, in_word = self.symbols.astype(np.int32), np.ones(
            len(self.symbols), bool
        )
        for lag in range(1, NGRAM_ORDER):
            prev_symbols = np.roll(self.symbols, lag)
            in_word &= prev_symbols > 0
            self.grams |= (prev_symbols * in_word).astype(np.int32) << (
                SYMBOL_BITS * lag
            )
        self.doubled = (self.symbols == np.roll(self.symbols, 1)) & (self.symbols > 0)

    def having(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each chunk contains a symbol selected by ``mask``."""
        return np.logical_or.reduceat(mask, self.starts)

    def irregular(self) -> np.ndarray:
        """Return a mask of potentially obfuscated chunks.

        Flags everything except single Latin words with no elongation, ignoring a leading whitespace character and a
        trailing period or comma.
        """
        mask = (self.symbols == 0) | (self._points >= FIRST_CYRILLIC)
        ends = self.starts + self.lengths - 1
        mask[self.starts] &= self._points[self.starts] > ord(" ")
        mask[ends - 1] &= ~np.isin(self._points[ends - 1], list(b".,"))
        mask[ends] = False
        return self.having(
            mask | self.doubled & (np.roll(self.doubled, 1) | np.roll(self.doubled, 2))
        )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each symbol 4-gram in unobfuscated words."""
    chunks = ChunkedTexts(texts, word_cuts)
    encoded = EncodedChunks(chunks.distinct)
    counts = chunks.counts().astype(np.float64)
    for i in np.flatnonzero(encoded.irregular()):
        counts[i] *= not _OBFUSCATION_PATTERN.search(chunks.distinct[i].lower())
    totals = np.bincount(
        encoded.grams, np.repeat(counts, encoded.lengths), SYMBOLS**NGRAM_ORDER
    )
    totals[0] = 0
    return totals


class Deobfuscator:
    """A Viterbi decoder backed by a character 4-gram model with Witten-Bell smoothing."""

    def __init__(self, ngram_counts: np.ndarray):
        probs = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(1, NGRAM_ORDER + 1):
            counts = ngram_counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
            backoff_weight = 1 + np.count_nonzero(counts, axis=-1, keepdims=True)
            probs = (counts + backoff_weight * probs) / (
                counts.sum(axis=-1, keepdims=True) + backoff_weight
            )
        self._costs = array(
            "f", np.minimum(-np.log(probs), BEAM_NATS).astype(np.float32).tobytes()
        )

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on the ``text`` column.

        N-gram counts are pre-aggregated per partition, and at most 32 ** 4 totals are collected to the driver.
        """
        prepare_workers(docs.sparkSession)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = sum(
                (count_ngrams(batch["text"]) for batch in batches),
                np.zeros(SYMBOLS**NGRAM_ORDER),
            )
            yield pa.record_batch(
                {"gram": np.flatnonzero(totals), "total": totals[totals > 0]}
            )

        ngrams = (
            docs.select("text")
            .mapInArrow(count_partition, "gram bigint, total double")
            .groupBy("gram")
            .sum("total")
        )
        return cls(
            np.bincount(
                *map(np.asarray, ngrams.toArrow().columns), SYMBOLS**NGRAM_ORDER
            )
        )

    def suspects(self, encoded: EncodedChunks) -> np.ndarray:
        """Flag the chunks to decode: irregular ones, and those where dropping a doubled letter lowers the cost."""
        costs = np.frombuffer(self._costs, np.float32)
        positions = np.flatnonzero(encoded.doubled)
        with_repeat, without_repeat = (
            encoded.grams[positions],
            encoded.grams[positions - 1],
        )
        gain = costs[with_repeat]
        in_word = np.ones(len(positions), bool)
        for offset in range(1, NGRAM_ORDER):
            symbol = encoded.symbols.take(positions + offset, mode="clip")
            with_repeat, without_repeat = (
                (ngram << SYMBOL_BITS | symbol) % SYMBOLS**NGRAM_ORDER
                for ngram in (with_repeat, without_repeat)
            )
            gain += (costs[with_repeat] - costs[without_repeat]) * in_word
            in_word &= symbol > 0
        lowers_cost = np.zeros(len(encoded.symbols), bool)
        lowers_cost[positions] = gain > DOUBLING_COST
        return encoded.irregular() | encoded.having(lowers_cost)

    def restore(self, chunk: str) -> str:
        """Decode a chunk from ``word_cuts`` to its most likely original. Unobfuscated characters keep their case."""
        lowered = chunk.lower()
        if not (
            _HAS_SPECIAL_CHAR(chunk)
            or _HAS_LETTER(chunk)
            and (
                _DOUBLED_CHAR_PATTERN.search(lowered)
                or _OBFUSCATION_PATTERN.search(lowered)
            )
        ):
            return chunk
        char_costs = _get_special_char_costs(lowered)
        normalized = lowered if len(lowered) == len(chunk) else chunk
        # Viterbi trellis: position -> model state -> (lowest cost, best path as a linked list).
        trellis = {0: {0: (0.0, None)}}
        for pos in range(len(chunk)):
            paths = trellis.pop(pos)
            beam_threshold = min(cost for cost, _ in paths.values()) + BEAM_NATS
            for width, output, arc_cost in _get_lattice_arcs(
                chunk, normalized, pos, char_costs
            ):
                next_paths = trellis.setdefault(pos + width, {})
                for state, (cost, path) in paths.items():
                    if cost <= beam_threshold:
                        next_state, total_cost = self._advance(
                            state, cost + arc_cost, output
                        )
                        if (
                            next_state not in next_paths
                            or total_cost < next_paths[next_state][0]
                        ):
                            next_paths[next_state] = total_cost, (path, output)
        paths = trellis[len(chunk)]
        path = paths[
            min(paths, key=lambda state: self._advance(state, paths[state][0], " ")[1])
        ][1]
        outputs = []
        while path:
            path, output = path
            outputs.append(output)
        restored = "".join(reversed(outputs))
        # If the result has no letters, the separators and repeats weren't obfuscation, so keep the original.
        return restored if _HAS_LETTER(restored) else chunk

    def _advance(self, state: int, cost: float, output: str) -> tuple[int, float]:
        """Return the next state (the word's last three symbols) and the total cost after emitting ``output``."""
        if not output:
            return state, cost
        symbol = _build_symbol_table()[min(ord(output), 0xFFFF)]
        ngram = state << SYMBOL_BITS | symbol
        return ngram % SYMBOLS ** (NGRAM_ORDER - 1) if symbol else 0, (
            cost + self._costs[ngram] if ngram else cost
        )


def _get_special_char_costs(lowered: str) -> dict[str, float]:
    """Return cost overrides for keeping special characters, where context indicates whether they are literal."""
    if _HAS_LETTER(lowered):
        return {} if _OBFUSCATION_PATTERN.search(lowered) else {"!": 0.0}
    if _HAS_MIXED_SPECIAL_CHARS(lowered):
        return dict.fromkeys("@$€", MIXED_SPECIAL_CHAR_COST)
    return dict.fromkeys("0123456789!", 0.0)


def _get_lattice_arcs(
    chunk: str, normalized: str, pos: int, char_costs: dict[str, float]
) -> list[tuple[int, str, float]]:
    """Return the outgoing lattice arcs at ``pos`` as ``(characters consumed, output, cost)`` tuples."""
    char = normalized[pos]
    prev_char = normalized[pos - 1] if pos else " "
    is_special = char in LEETSPEAK and not char.isalpha()
    default_cost = (
        0.0
        if not is_special
        else NEXT_SPECIAL_CHAR_COST if prev_char in LEETSPEAK else SPECIAL_CHAR_COST
    )
    arcs = [(1, chunk[pos], char_costs.get(char, default_cost))]
    if char in SEPARATORS:
        arcs = (
            _get_separator_arcs(normalized, pos) if 0 < pos < len(chunk) - 1 else arcs
        )
    elif char == prev_char and (char.isalpha() or is_special):
        is_elongated = char * 3 in normalized[max(pos - 2, 0) : pos + 2]
        arcs.append(
            (
                1,
                "",
                (ELONGATION_COST if is_elongated else DOUBLING_COST)
                + NEXT_SPECIAL_CHAR_COST * is_special,
            )
        )
    for token in dict.fromkeys((char, normalized[pos : pos + 2])):
        arcs += [
            (len(token), letter, SUBSTITUTION_COST)
            for letter in LEETSPEAK.get(token, "")
        ]
    return arcs


def _get_separator_arcs(normalized: str, pos: int) -> list[tuple[int, str, float]]:
    """Return arcs that keep an interior separator as a word boundary, drop it, or drop it with a repeated letter."""
    prev_char, separator, next_char = normalized[pos - 1 : pos + 2]
    context = normalized[max(pos - 2, 0) : pos + 3]
    # A separator that follows every character is unlikely to also mark a word boundary.
    is_alternating = context.count(separator) > 1 and separator * 2 not in context
    is_spaced_out = any(
        char in SEPARATORS
        for char in normalized[max(pos - 2, 1) : pos].strip(prev_char)
    )
    is_spaced_out |= (
        separator in normalized[pos + 1 : pos + 4] or prev_char in SEPARATORS
    )
    arcs = [
        (1, separator, WORD_GAP_COST * is_alternating),
        (1, "", SEPARATOR_COST if is_spaced_out else LONE_SEPARATOR_COST),
    ]
    if is_alternating and prev_char == next_char:
        is_elongated = (
            separator.join(prev_char * 3) in normalized[max(pos - 3, 0) : pos + 4]
        )
        arcs.append(
            (
                2,
                "",
                SEPARATOR_COST + (ELONGATION_COST if is_elongated else DOUBLING_COST),
            )
        )
    return arcs
