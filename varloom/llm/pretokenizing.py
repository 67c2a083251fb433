"""Vectorized byte-level pre-tokenization that finds the split points for a batch of texts.

A pre-token is a run of letters, digits or symbols with an optional leading space,
a run of whitespace, or an English contraction.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# One example per character class: letter, digit, symbol, whitespace.
_CHAR_CLASS_EXAMPLES = "a1! "
_SPACE, _UNKNOWN = 3, 4
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Finds pre-token boundaries. Character classes are cached from `tokenizers` to match its Unicode version."""

    def __init__(self):
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self._learn(np.arange(128))

    def _learn(self, code_points: np.ndarray) -> None:
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                len(self._library.pre_tokenize_str(example + chr(code))) == 1
                for example in _CHAR_CLASS_EXAMPLES
            )
            self._kinds[code] = next(
                char_class for char_class, is_match in enumerate(matches) if is_match
            )

    def _kinds_by_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[:256][data]
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), dtype="<u4"
        )
        self._learn(code_points)
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] > 0xBF) - 1
        ]
        return char_classes

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a pre-token boundary mask over each byte, plus the end, of the UTF-8 texts delimited by `offsets`."""
        char_classes = self._kinds_by_byte(data)
        is_split, is_text_boundary = np.zeros((2, len(data) + 1), dtype=bool)
        is_text_boundary[offsets] = True
        is_split[1:-1] = char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            is_split[1:-1] & ~is_text_boundary[1:-1] & (char_classes[:-1] == _SPACE)
        )
        is_split[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_split[last_spaces] = True
        is_split |= is_text_boundary

        apostrophes = np.flatnonzero(is_split[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes + 1
            for i, letter in enumerate(suffix):
                starts = starts[~is_text_boundary[starts + i]]
                starts = starts[data[starts + i] == letter]
            is_split[starts], is_split[starts + len(suffix)] = False, True
        return is_split
