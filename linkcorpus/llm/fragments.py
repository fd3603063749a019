"""Split texts into word fragments so that tokenization results can be cached.

Tokenizing a word takes microseconds, and most words in a corpus are repeats. Texts are therefore
split at boundaries that no token can span, and only cache misses are passed to the tokenizer.
"""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linkcorpus.llm.arrays import Ragged
from linkcorpus.llm.memo import MemoCache
from linkcorpus.llm.words import byte_class

_SPACE = byte_class(rb"[\x20\x09-\x0D]")
# Exclude C2, E1, E2 and E3, the lead bytes of all non-ASCII whitespace. Also exclude the brackets
# that open special tokens, since the text before one is tokenized as if the input ended there.
_STARTS_WORD = byte_class(rb"(?![<\[])[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
# ASCII punctuation, excluding the characters used in special tokens.
_PUNCTUATION = byte_class(rb"[!-/:;=?@]")
_BYTE_CLASS_FLAGS = bytes(
    is_space | is_word_start << 1 | is_letter << 2 | is_punct << 3
    for is_space, is_word_start, is_letter, is_punct in zip(
        _SPACE, _STARTS_WORD, _LETTER, _PUNCTUATION
    )
)

_PROBE_TEXT = (
    "It's  two words,\n\n  then 12 more; naïve  text.\r\n\t(x.y) 'll\n \nend! "
)


def tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class Fragments:
    """Texts split before each flagged byte, as flattened ``strings`` with per-text ``offsets``."""

    def __init__(self, texts: Ragged, split_mask: np.ndarray) -> None:
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.strings = Ragged(texts.values, boundaries)
        self.offsets: np.ndarray = np.searchsorted(boundaries, texts.offsets)

    def looked_up(self, cache: MemoCache) -> Ragged:
        """Look up each fragment in the cache and concatenate the results per text."""
        return cache.rows(self.strings).joined(self.offsets)


def split_word_fragments(texts: pa.Array) -> Fragments:
    """Split texts at boundaries where word-level pre-tokenizers are guaranteed to split too.

    Splits occur before the last whitespace character preceding a word, also after that character
    unless it is a space, and between a letter and most punctuation.
    """
    text_bytes = Ragged.from_binary(texts)
    flags = np.frombuffer(
        text_bytes.values.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8
    )
    is_space, is_word_start, is_letter, is_punct = (
        flags & 1 << bit != 0 for bit in range(4)
    )
    precedes_word = is_space[:-1] & is_word_start[1:]
    precedes_word[
        text_bytes.offsets[(text_bytes.offsets > 0) & (text_bytes.offsets < len(flags))]
        - 1
    ] = False
    split_mask = np.zeros(len(flags), bool)
    split_mask[:-1] = precedes_word
    split_mask[1:] |= (
        precedes_word & (text_bytes.values[:-1] != 0x20) | is_letter[:-1] & is_punct[1:]
    )
    # Also split before punctuation that follows a letter from U+00DF to U+00F6 (C3 9F to C3 B6).
    split_mask[2:] |= (
        (text_bytes.values[:-2] == 0xC3)
        & (text_bytes.values[1:-1] - 0x9F <= 0x17)
        & is_punct[2:]
    )
    return Fragments(text_bytes, split_mask)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file, raising if tokens cross :func:`split_word_fragments` boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe_text = "\n\n".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
    fragments = split_word_fragments(pa.array([probe_text]))
    fragment_texts = fragments.strings.to_binary().cast(pa.string()).to_pylist()
    fragment_encoding = tokenizer.encode(
        fragment_texts, is_pretokenized=True, add_special_tokens=False
    )
    if (
        fragment_encoding.ids
        != tokenizer.encode(probe_text, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not tokenise word by word")
    return tokenizer
