"""Split text into words, defined as consecutive letters of the same Unicode script."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from claimlake.llm.arrays import counts_to_offsets, run_offsets

# First and last code point of the main Unicode blocks of each script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_NO_LETTER, _MARK, _OTHER_SCRIPT, _FIRST_NAMED = range(4)
SCRIPT_COUNT = _FIRST_NAMED + len(SCRIPT_RANGES)

# Unicode has no letters beyond its first four planes.
_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in input order.

    Attributes:
        text, start: Each word's text index and its code point offset within that text.
        script: Each word's script id.
        letters, offsets: The concatenated lowercase code points and each word's offset into them.
    """

    text: np.ndarray
    start: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables mapping each code point to its script id and lowercase form."""

    scripts: np.ndarray
    lower: np.ndarray

    def words(self, texts: pa.Array) -> Words:
        """Split UTF-8 texts into words. Combining marks inherit the preceding letter's script."""
        decoded = [" " + text.decode(errors="replace") for text in texts.to_pylist()]
        text_offsets = counts_to_offsets([len(text) for text in decoded])
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        code_points = np.minimum(code_points, _CODE_POINTS - 1)
        scripts = self.scripts[code_points]
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
            ]

        run_bounds = run_offsets(scripts)
        is_word = scripts[run_bounds[:-1]] != _NO_LETTER
        starts = run_bounds[:-1][is_word]
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        return Words(
            text=text_indices,
            start=starts - text_offsets[text_indices] - 1,
            script=scripts[starts],
            letters=self.lower[code_points[scripts != _NO_LETTER]],
            offsets=counts_to_offsets(np.diff(run_bounds)[is_word]),
        )


@cache
def unicode_alphabet() -> Alphabet:
    characters = [chr(code_point) for code_point in range(_CODE_POINTS)]
    categories = np.array([unicodedata.category(char)[0] for char in characters])
    scripts = np.full(_CODE_POINTS, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _FIRST_NAMED):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts[categories != "L"] = _NO_LETTER
    scripts[categories == "M"] = _MARK
    return Alphabet(
        scripts, np.array([ord(char.lower()[0]) for char in characters], np.uint32)
    )
