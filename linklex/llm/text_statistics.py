"""Language-agnostic text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linklex.llm.words import TokenizedTexts, combine_hashes

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "long_words",
    "upper_case_words",
    "capitalised_words",
    "symbol_words",
    "numeric_words",
    "sentence_ends",
    "clause_ends",
    "vocabulary_growth",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)

# Leading and trailing punctuation to strip from words.
_PUNCTUATION = ".,;:!?'\"()¿¡«»“”„‘’"


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTICS`` over each full text. A text with no words gets all zeros."""
    words = TokenizedTexts(texts)
    text_indices = words.owners
    word_counts = np.maximum(words.counts, 1)
    pair_keys, pair_counts = np.unique(
        text_indices << 32 | words.ids, return_counts=True
    )
    pair_text_indices = pair_keys >> 32
    pair_word_ids = pair_keys & 0xFFFFFFFF

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts))

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)
        return (
            sum_by_text(pair_text_indices, values[pair_word_ids] * pair_counts)
            / word_counts
        )

    def duplicate_ratio(indices: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        # Pack the text index above a 40-bit hash, so a single sort finds the duplicates.
        hash_bits = np.uint64(40)
        packed = np.sort(
            indices.astype(np.uint64) << hash_bits
            | combine_hashes(*keys) >> np.uint64(24)
        )
        duplicate_text_indices = (
            packed[1:][packed[1:] == packed[:-1]] >> hash_bits
        ).astype(np.int64)
        return sum_by_text(duplicate_text_indices) / np.maximum(sum_by_text(indices), 1)

    raw_words = words.vocabulary
    stripped_words = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    lengths = pc.utf8_length(raw_words)
    is_alnum = pc.utf8_is_alnum(stripped_words)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, pair_text_indices, pair_counts)
    is_adjacent_repeat = (words.ids[1:] == words.ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    line_text_indices, line_ids = _encode_lines(texts)
    columns = {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_over_words(lengths)),
        "log_words_per_line": np.log1p(
            words.counts / np.maximum(sum_by_text(line_text_indices), 1)
        ),
        "short_words": mean_over_words(pc.less_equal(lengths, 3)),
        "long_words": mean_over_words(pc.greater_equal(lengths, 12)),
        "upper_case_words": mean_over_words(pc.utf8_is_upper(stripped_words)),
        "capitalised_words": mean_over_words(pc.utf8_is_title(stripped_words)),
        "symbol_words": mean_over_words(pc.invert(is_alnum)),
        "numeric_words": mean_over_words(
            pc.and_not(is_alnum, pc.utf8_is_alpha(stripped_words))
        ),
        "sentence_ends": mean_over_words(pc.ends_with(raw_words, ".")),
        "clause_ends": mean_over_words(pc.ends_with(raw_words, ",")),
        "vocabulary_growth": np.log1p(sum_by_text(pair_text_indices))
        / np.log1p(word_counts),
        "commonest_word": top_word_counts / word_counts,
        "doubled_words": sum_by_text(text_indices[1:][is_adjacent_repeat])
        / word_counts,
        "repeated_trigrams": duplicate_ratio(
            text_indices[trigram_starts],
            *(words.ids[trigram_starts + offset] for offset in range(3)),
        ),
        "repeated_lines": duplicate_ratio(line_text_indices, line_ids),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _encode_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary-encoded id of each non-blank line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    is_non_blank = pc.not_equal(lines, "")
    text_indices = pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    return (
        text_indices,
        lines.filter(is_non_blank).dictionary_encode().indices.to_numpy(),
    )
