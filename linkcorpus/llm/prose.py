"""Tokenize texts, normalize obfuscated words and detect quoted spans."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkcorpus.llm.arrays import Ragged, span_coverage_mask
from linkcorpus.llm.words import Words, byte_class

CUE_WORDS = 4
"""Maximum distance, in words, between a cue and the span it applies to."""

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your youre yourself u ur bist dich dir dein deine tu toi vous eres usted ustedes"
).split()
# Words that signal reported speech or the mention of a word, in the same languages.
REPORTED_SPEECH_WORDS = (
    "said says wrote writes read reads told shouted yelled posted replied called calling "
    "quote quoted word term slur "
    "sagte schrieb las rief nannte wort begriff "
    "dit écrit crié traité mot terme "
    "dijo escribió gritó llamó palabra término"
).split()

_WORD_BYTE_TABLE = byte_class(rb"[0-9A-Za-z@$!*\x80-\xFF]")
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»「」『』]": '"',
    "[‘’‚‹›]": "'",
    r"[\x{80}-\x{AC}\x{AE}-\x{BF}\x{2000}-\x{200A}\x{2010}-\x{205F}\x{3000}-\x{3003}"
    r"\x{1F300}-\x{1FAFF}]": " ",
}
# Emphasis markers around a word, and invisible characters inserted to obfuscate it.
_DECORATION = r"^[!*]+|[!*]+$|[@$!*]{3,}$|[\x{AD}\x{200B}-\x{200F}\x{2060}\x{FEFF}]"
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

# An opening quote cannot follow a letter or digit (as in 5"), and a closing quote cannot precede one.
_QUOTATION = re.compile(
    rb"""
      "(?<!\w") [^"]*+ "(?!\w)
    | '(?<![\w\x80-\xFF]') (?: [^']++ | (?<=[\w\x80-\xFF])'(?=[\w\x80-\xFF]) )*+ '(?![\w\x80-\xFF])
    | >(?<![^\n]>) .*+ (?:\n>.*+)*+""",
    re.VERBOSE,
)
_MIN_REPLY_LENGTH = 3


def normalize_words(words: pa.Array) -> pa.StringArray:
    """Undo simple obfuscation: casing, decoration, leetspeak and repeated letters."""
    cleaned = pc.utf8_lower(
        pc.replace_substring_regex(words.cast(pa.string()), _DECORATION, "")
    )
    rows = Ragged.from_binary(cleaned)
    letters = np.frombuffer(rows.values.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)
    word_indices = rows.owners
    is_excess_repeat = np.zeros(len(letters), bool)
    matches_previous_two = (letters[2:] == letters[1:-1]) & (
        letters[2:] == letters[:-2]
    )
    is_excess_repeat[2:] = matches_previous_two & (
        word_indices[2:] == word_indices[:-2]
    )
    normalized = Ragged(letters, rows.offsets).keep(
        ~is_excess_repeat | (letters > 0x7F)
    )
    return normalized.to_binary().cast(pa.string())


class TokenizedProse(Words):
    """Tokenized texts with quotation marks normalized to ASCII. Words are not deobfuscated."""

    def __init__(self, texts: pa.Array) -> None:
        for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        super().__init__(texts, _WORD_BYTE_TABLE, lower=True)

    def has_cue(
        self,
        cue_mask: np.ndarray,
        text_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return whether each word span, clipped to its text, contains a cue word."""
        cue_positions = np.flatnonzero(cue_mask)
        starts = np.searchsorted(
            cue_positions, np.maximum(starts, self.offsets[text_indices])
        )
        return starts < np.searchsorted(
            cue_positions, np.minimum(stops, self.offsets[text_indices + 1])
        )

    def _quotations(self) -> Iterator[tuple[int, int, int]]:
        has_quote_marks = pc.match_substring_regex(self._texts, "[\"'>]")
        for text_index in pc.indices_nonzero(has_quote_marks).to_pylist():
            for match in _QUOTATION.finditer(self.bytes[text_index].data):
                yield text_index, *match.span()

    def quotations(self, reporting_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of all quoted words and of the words in attributed quotations.

        A quotation is either enclosed in double or single quotes, possibly across lines, or a block
        quote of lines starting with ``>``. It is attributed if a word in ``reporting_mask`` occurs
        shortly before or after it. A block quote also counts as attributed if the text has at least
        three unquoted words.
        """
        text_indices, *byte_spans = (
            np.array([*self._quotations()], np.int64).reshape(-1, 3).T
        )
        byte_spans = self.bytes.offsets[text_indices] + byte_spans
        starts, stops = np.searchsorted(self.starts, byte_spans)
        quoted = span_coverage_mask(starts, stops, len(self))
        is_block_quote = self.bytes.values[byte_spans[0]] == ord(">")
        attributed = (
            self.has_cue(reporting_mask, text_indices, starts - CUE_WORDS, starts)
            | self.has_cue(reporting_mask, text_indices, stops, stops + CUE_WORDS)
            | is_block_quote
            & (Ragged(~quoted, self.offsets).sums()[text_indices] >= _MIN_REPLY_LENGTH)
        )
        return quoted, span_coverage_mask(
            starts[attributed], stops[attributed], len(self)
        )
