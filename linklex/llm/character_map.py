"""The normalisation rules of a SentencePiece model, applied by longest match.

The ``tokenizers`` library can load the same rules, but applies them grapheme by grapheme and takes
the shortest match. That loses the second accent of a letter, and leaves Hangul jamo apart.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator


class CharacterNormalizer:
    """Callable that normalizes text, leaving ``protected_symbols`` unchanged."""

    def __init__(self, charsmap: bytes, protected_symbols: Iterable[str] = ()):
        self._rules = dict(_rules(charsmap)) | {
            symbol: symbol for symbol in protected_symbols
        }
        self._longest = max(map(len, self._rules), default=1)
        self._singles = {
            ord(key): value for key, value in self._rules.items() if len(key) == 1
        }
        continuation_chars = "".join({char for key in self._rules for char in key[1:]})
        # No rule extends past the end of a cluster, so all other text can be mapped per character.
        self._clusters = re.compile(rf"(?s)(.[\0{re.escape(continuation_chars)}]+)")

    def __call__(self, text: str) -> str:
        parts = self._clusters.split(text)
        parts[::2] = (part.translate(self._singles) for part in parts[::2])
        parts[1::2] = (
            "".join(self._longest_matches(cluster)) for cluster in parts[1::2]
        )
        return "".join(parts)

    def _longest_matches(self, cluster: str) -> Iterator[str]:
        start = 0
        while start < len(cluster):
            key = cluster[start : start + self._longest]
            while len(key) > 1 and key not in self._rules:
                key = key[:-1]
            yield self._rules.get(key, key)
            start += len(key)


def _rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield each key of a double-array trie with the null-terminated replacement it points to.

    A unit with its top bit set points to a replacement. Any other unit stores a label byte in bits
    0 to 7, an end-of-key flag in bit 8, and the offset of its children in the remaining bits.
    """
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
    replacements = charsmap[4 + trie_size :]
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if unit < 2**31 and unit & 0xFF:
            children[index ^ (unit & 0xFF)].append(index)

    stack = [(0, b"")]
    while stack:
        index, key = stack.pop()
        unit = units[index]
        base = index ^ ((unit >> 10) << (8 if unit & 0x200 else 0))
        if unit & 0x100:
            start = units[base] % 2**31
            yield key.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [(child, key + bytes([child ^ base])) for child in children[base]]
