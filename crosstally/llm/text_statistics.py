"""Document-level text statistics for quality filtering in any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from crosstally.llm import arrays
from crosstally.llm.columns import text_bytes, text_udf

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

# Repeated words are counted within tumbling windows of this size. Otherwise any long text would look repetitive.
_WORDS_PER_WINDOW = 100

_SPACE, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_ASCII_CHAR_CLASSES = {
    _SPACE: string.whitespace,
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _PUNCTUATION: ".,;:!?'\"()-",
}
# Non-ASCII bytes are classified as lowercase letters.
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in _ASCII_CHAR_CLASSES.items()
            if chr(byte) in chars
        ),
        _SYMBOL,
    )
    for byte in range(128)
) + bytes([_SMALL] * 128)


def text_statistics() -> Column:
    """Return a struct column of ``STATISTICS`` for the ``text`` column. All fields are 0 for null or empty text."""
    return text_udf(
        _compute_statistics, pa.struct(dict.fromkeys(STATISTICS, pa.float64()))
    )(text_bytes())


def _compute_statistics(texts: pa.Array) -> pa.Array:
    text, bounds = arrays.flatten_bytes(texts)
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    class_counts = np.bincount(
        arrays.parent_indices(np.diff(bounds)) * len(_KINDS) + char_classes,
        minlength=len(texts) * len(_KINDS),
    )
    class_counts = class_counts.reshape(-1, len(_KINDS)).T
    n_non_space = np.diff(bounds) - class_counts[_SPACE]
    n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
    letter_cumsum = arrays.sizes_to_offsets(
        (char_classes == _SMALL) | (char_classes == _CAPITAL)
    )
    words = _TextUnits(text.lower(), char_classes != _SPACE, bounds)
    lines = _TextUnits(
        text, np.frombuffer(text.replace(b"\r", b"\n"), np.uint8) != ord("\n"), bounds
    )
    prev_hashes = words.preceding(1)
    stats = {
        "words": words.counts.astype(float),
        "word_length": _safe_ratio(n_non_space, words.counts),
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "letter_share": _safe_ratio(n_letters, n_non_space),
        "capital_share": _safe_ratio(class_counts[_CAPITAL], n_letters),
        "digit_share": _safe_ratio(class_counts[_DIGIT], n_non_space),
        "punctuation_share": _safe_ratio(class_counts[_PUNCTUATION], n_non_space),
        "symbol_share": _safe_ratio(class_counts[_SYMBOL], n_non_space),
        "short_word_share": words.share(words.ends - words.starts <= 3),
        "letterless_word_share": words.share(
            letter_cumsum[words.ends] == letter_cumsum[words.starts]
        ),
        "stutter_share": words.share(words.hashes == prev_hashes),
        "repeated_word_share": words.repeated_share(
            words.hashes + arrays.mix64(words.places // _WORDS_PER_WINDOW)
        ),
        "repeated_trigram_share": words.repeated_share(
            words.hashes + 3 * prev_hashes + 5 * words.preceding(2)
        ),
        "repeated_line_share": lines.repeated_share(lines.hashes),
        "finished_line_share": lines.share(
            char_classes[lines.ends - 1] == _PUNCTUATION
        ),
    }
    return arrays.struct_column(**{name: stats[name] for name in STATISTICS})


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _TextUnits:
    """Offsets and hashes of the units (words or lines) in a batch of texts."""

    def __init__(self, text: bytes, unit_mask: np.ndarray, bounds: np.ndarray):
        self.starts, self.ends = arrays.find_runs(unit_mask, bounds)
        self.hashes = arrays.hash_ranges(text, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.bounds)
        self.places = arrays.concat_ranges(0, self.counts).view(np.uint64)

    def preceding(self, lag: int) -> np.ndarray:
        """Return, for each unit, the hash of the unit ``lag`` positions earlier in the same text, or 0 if none."""
        return np.roll(self.hashes, lag) * (self.places >= lag)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's units for which ``mask`` is true."""
        return _safe_ratio(arrays.range_sums(mask, self.bounds), self.counts)

    def repeated_share(self, hashes: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's units whose hash occurs earlier in the same text."""
        text_index_bits = len(self.counts).bit_length()
        keys = (
            arrays.parent_indices(self.counts).view(np.uint64) << (64 - text_index_bits)
            | hashes >> text_index_bits
        )
        return self.share(~arrays.change_mask(np.sort(keys)))
