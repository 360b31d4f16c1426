"""Build the tokens, features and edges used to tag personal data in text.

A token is a run of letters and digits. It becomes a variable in the graph if it does not start with
a lowercase letter, or if it repeats another variable in the same text. All other tokens are fixed
to the background label and only provide context.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linklex.llm.skip_chain import TokenGraph
from linklex.llm.words import GOLDEN_GAMMA, combine_hashes, mix64
from linklex.llm.workers import lengths_to_offsets

# Words that introduce a mention, grouped by cue type. Matching ignores case and accents.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau monsieur madame señor señora",
    "person": "name named dear hello contact signed regards sincerely patient author nom nombre",
    "telephone": "phone tel telephone telefon teléfono mobile call fax",
    "account": "account ssn passport iban customer konto compte cuenta",
    "address": "address lives resides adresse dirección",
}
# Words allowed between a cue and its mention.
FILLER_WORDS = "is number no id me us at on ist est es"
STREET_WORDS = "street road avenue lane drive boulevard square"
GIVEN_NAMES = (
    "alice anna barbara carlos carmen daniel david elena elizabeth emma george hans james jane "
    "jennifer john josé julia laura linda lucas maria marie mark mary michael mohammed paul peter "
    "pierre robert sarah sophie stefan susan thomas william"
)

# Separators allowed within a mention, and between a cue and its mention, respectively.
_INNER_SEPARATORS = (" ", "-", ".", "/", "'", ") ")
_LEADING_SEPARATORS = (" ", ":", ": ", ".: ", " (", ": (", " #", ", ", ",\n")

# Each text is padded with these dummy tokens so that context windows never cross text boundaries.
_TEXT_SEPARATOR = "\nx\nx\nx\nx\n"
_MAX_FILLER_WORDS = 2
_MIN_LINKED_TOKEN_LENGTH = 3

_GAP, _LOWER, _UPPER, _DIGIT, _CASELESS = range(5)


class Mentions(NamedTuple):
    """The variable tokens in a batch of texts, with their text indices, offsets and graph.

    ``uses`` holds a key shared by all occurrences of a word within one text. ``is_hinted`` flags
    the tokens supported by a cue, a given name or a street word.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    uses: np.ndarray
    is_hinted: np.ndarray
    graph: TokenGraph


def build_mention_graph(texts: list[str]) -> Mentions:
    """Build the skip-chain graph for ``texts``.

    Chain edges link adjacent tokens within a candidate mention. Skip edges link a word to its next
    occurrence in the same text.
    """
    tokens = _Tokens(_TEXT_SEPARATOR + _TEXT_SEPARATOR.join(texts) + _TEXT_SEPARATOR)
    cues = np.zeros(len(tokens.words), np.int8)
    for cue_id, words in enumerate(CUE_WORDS.values(), 1):
        cues[_matches_any_word(tokens.words, words.split())] = cue_id
    text_starts = lengths_to_offsets(
        [len(text) + len(_TEXT_SEPARATOR) for text in texts]
    ) + len(_TEXT_SEPARATOR)
    text_ids = np.searchsorted(text_starts, tokens.starts, "right") - 1
    is_candidate = (tokens.initials >= _UPPER) & (cues == 0)
    is_linkable = tokens.ends - tokens.starts >= _MIN_LINKED_TOKEN_LENGTH
    is_linkable |= tokens.initials == _CASELESS
    word_keys = combine_hashes(tokens.words, text_ids)
    matches_candidate = pc.is_in(word_keys, pa.array(word_keys[is_candidate])).to_numpy(
        zero_copy_only=False
    )
    var_idx = np.flatnonzero(is_candidate | (is_linkable & matches_candidate))
    text_ids = text_ids[var_idx]
    starts, ends = (
        offsets[var_idx] - text_starts[text_ids]
        for offsets in (tokens.starts, tokens.ends)
    )
    words = tokens.words[var_idx]
    shapes = tokens.shapes[var_idx]
    initials = tokens.initials[var_idx]

    continues_run = (np.diff(var_idx, prepend=0) == 1) & _matches_any_word(
        tokens.gaps[var_idx], _INNER_SEPARATORS
    )
    continues_run &= (initials == _LOWER) == (tokens.initials[var_idx - 1] == _LOWER)
    continues_run &= (initials == _CASELESS) == (
        tokens.initials[var_idx - 1] == _CASELESS
    )
    # Do not merge a capitalized sentence-initial word into the name that follows it.
    is_given_name = _matches_any_word(words, GIVEN_NAMES.split())
    follows_sentence_start = (
        tokens.initials[var_idx - 1] == _UPPER
    ) & ~_matches_any_word(tokens.gaps[var_idx - 1], [" "])
    continues_run &= ~(
        is_given_name
        & follows_sentence_start
        & (cues[var_idx - 2] == 0)
        & ~np.roll(is_given_name, 1)
    )
    run_ids = np.cumsum(~continues_run) - 1
    run_starts = var_idx[~continues_run]
    run_positions = np.minimum(var_idx - run_starts[run_ids], 4)
    preceding_cues = _find_preceding_cues(tokens, cues, run_starts)[run_ids]
    is_given_name = is_given_name[~continues_run][run_ids]
    is_street = (
        np.bincount(run_ids, _matches_any_word(words, STREET_WORDS.split())) > 0
    )[run_ids]

    # A stable sort makes the occurrences of a word within a text adjacent, in reading order.
    order = np.argsort(word_keys[var_idx], kind="stable")
    is_repeat = np.zeros(len(var_idx), bool)
    is_repeat[1:] = (np.diff(words[order]) == 0) & (np.diff(text_ids[order]) == 0)
    is_repeat &= is_linkable[var_idx][order]
    skip_edges = np.stack([order[np.flatnonzero(is_repeat) - 1], order[is_repeat]])
    # All occurrences of a word share the potential of the strongest cue among them.
    group_ids = np.empty(len(var_idx), np.int64)
    group_cues = np.zeros(len(var_idx), np.int8)
    group_ids[order] = np.cumsum(~is_repeat) - 1
    np.maximum.at(
        group_cues,
        group_ids,
        np.where(run_positions < 3, np.maximum(preceding_cues, is_given_name), 0),
    )

    templates = [
        (shapes,),
        (words,),
        (tokens.words[var_idx - 1], tokens.gaps[var_idx], initials),
        (tokens.gaps[var_idx], initials),
        (tokens.shapes[var_idx - 1], tokens.gaps[var_idx], shapes),
        (shapes, tokens.gaps[var_idx + 1], tokens.shapes[var_idx + 1]),
        (preceding_cues, initials),
        (preceding_cues, shapes, run_positions),
        (is_given_name, initials, run_positions),
        (is_street, tokens.initials[run_starts][run_ids]),
        (group_cues[group_ids], initials),
    ]
    features = [
        combine_hashes(*parts, np.full(1, n)) for n, parts in enumerate(templates)
    ]
    chain_targets = np.flatnonzero(continues_run)
    chain_edges = np.stack([chain_targets - 1, chain_targets])
    cross_run_edges = skip_edges[:, run_ids[skip_edges[0]] != run_ids[skip_edges[1]]]
    graph = TokenGraph(np.column_stack(features), chain_edges, cross_run_edges)
    return Mentions(
        text_ids,
        starts,
        ends,
        word_keys[var_idx],
        (preceding_cues > 0) | is_given_name | is_street,
        graph,
    )


class _Tokens:
    """Tokens of a text that starts and ends with a separator. ``gaps[i]`` precedes token ``i``."""

    def __init__(self, text: str):
        code_points = _code_points(text)
        char_classes = _build_character_tables()[0].take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(char_classes != _GAP, prepend=True))
        hashes = _segment_hashes(code_points, boundaries)
        self.starts = boundaries[1::2]
        self.ends = boundaries[2::2]
        self.gaps = hashes[::2].copy()
        self.words = hashes[1::2].copy()
        self.initials, last_classes = (
            char_classes[self.starts],
            char_classes[self.ends - 1],
        )
        lengths = np.minimum(
            self.ends - self.starts, np.where(last_classes == _DIGIT, 7, 2)
        )
        self.shapes = 25 * lengths + 5 * self.initials + last_classes


def _find_preceding_cues(
    tokens: _Tokens, cues: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Return the id of the cue preceding each token in ``run_starts``, or 0 if there is none."""
    cue_ids = np.zeros(len(run_starts), np.int8)
    is_searching = _matches_any_word(tokens.gaps[run_starts], _LEADING_SEPARATORS)
    # A period ends a sentence unless it abbreviates a title or precedes a number.
    may_be_abbreviation = (cues[run_starts - 1] == 1) | (
        tokens.initials[run_starts] == _DIGIT
    )
    is_searching |= may_be_abbreviation & _matches_any_word(
        tokens.gaps[run_starts], [". "]
    )
    for lookback in range(1, _MAX_FILLER_WORDS + 2):
        cue_ids = np.where(is_searching, cues[run_starts - lookback], cue_ids)
        is_searching &= _matches_any_word(
            tokens.words[run_starts - lookback], FILLER_WORDS.split()
        )
    return cue_ids


def _matches_any_word(hashes: np.ndarray, words) -> np.ndarray:
    offsets = lengths_to_offsets([len(word) for word in words])[:-1]
    return np.isin(hashes, _segment_hashes(_code_points("".join(words)), offsets))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _segment_hashes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return case- and accent-insensitive polynomial hashes of segments starting at ``offsets``."""
    powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN_GAMMA), len(code_points)))
    terms = _build_character_tables()[1].take(code_points, mode="clip")
    terms *= powers
    # Shift each segment to the end of the text, then back to 0, so hashes are position-independent.
    inverse_shift = np.uint64(pow(GOLDEN_GAMMA, -len(code_points), 2**64))
    return np.add.reduceat(terms, offsets) * powers[::-1][offsets] * inverse_shift


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and normalized-form hash tables for the Basic Multilingual Plane."""
    characters = list(map(chr, range(2**16)))
    char_classes = [
        (
            _DIGIT
            if "0" <= c <= "9"
            else _UPPER if c.isupper() else _LOWER if c.isalpha() else _GAP
        )
        for c in characters
    ]
    is_caseless = [c.isalpha() and not (c.isupper() or c.islower()) for c in characters]
    char_classes = np.where(is_caseless, _CASELESS, char_classes)
    normalized = [
        ord(unicodedata.normalize("NFD", c.lower())[0]) + 1 for c in characters
    ]
    return np.array(char_classes, np.int8), mix64(np.array(normalized, np.uint64))
