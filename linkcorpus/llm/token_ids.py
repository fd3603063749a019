"""Encode texts as token ids with the ``tokenizers`` library, caching each distinct word."""

from functools import partial
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkcorpus.llm.arrays import Ragged, lengths_to_offsets
from linkcorpus.llm.fragments import load_tokenizer, split_word_fragments
from linkcorpus.llm.memo import MemoCache
from linkcorpus.llm.tasks import kept_in_worker

# Latin, Greek or Cyrillic letters with an optional leading space: always one byte-level pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"

# Byte-level vocabularies map unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = np.arange(256, dtype="<u2")
_BYTE_SPELLING[_UNPRINTABLE] = 0x100 + np.arange(len(_UNPRINTABLE))


def _encode_fragments(tokenizer: Tokenizer, fragments: list[bytes]) -> Ragged:
    words = [fragment.decode() for fragment in fragments]
    encoded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
    return Ragged.from_lengths(np.array(encoded.ids, np.int64), lengths)


def _encode_byte_level(
    tokenizer: Tokenizer, token_bytes: np.ndarray, fragments: list[bytes]
) -> Ragged:
    """Encode fragments. Plain words skip preprocessing, which would double their cost."""
    is_plain = np.asarray(
        pc.match_substring_regex(pa.array(fragments, pa.string()), _PLAIN_WORD)
    )
    joined = np.frombuffer(
        b"\xff".join([*compress(fragments, is_plain.tolist()), b""]), np.uint8
    )
    words = _BYTE_SPELLING[joined].tobytes().decode("utf-16-le").split("\xff")[:-1]
    tokens = chain.from_iterable(map(tokenizer.model.tokenize, words))
    ids = np.fromiter(map(attrgetter("id"), tokens), np.int64)
    word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
    plain_ids = Ragged(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), word_starts)
    )
    other_ids = _encode_fragments(
        tokenizer, list(compress(fragments, (~is_plain).tolist()))
    )
    order = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain))
        - 1
    )
    return Ragged.concatenate([plain_ids, other_ids]).take(order)


def _build_fragment_cache(tokenizer_file: str) -> MemoCache:
    tokenizer = load_tokenizer(tokenizer_file)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level_only = isinstance(pre_tokenizer, ByteLevel) and not (
        pre_tokenizer.add_prefix_space or tokenizer.normalizer
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_added_words = any(
        f"a{token.content.strip()}".isalpha() for token in added_tokens
    )
    vocab = tokenizer.get_vocab()
    id_dtype = np.min_scalar_type(max(vocab.values()))
    if (
        not is_byte_level_only
        or has_added_words
        or not vocab.keys() >= set(ByteLevel.alphabet())
    ):
        return MemoCache(partial(_encode_fragments, tokenizer), id_dtype)
    token_bytes = np.bincount(list(vocab.values()), list(map(len, vocab))).astype(int)
    return MemoCache(partial(_encode_byte_level, tokenizer, token_bytes), id_dtype)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> Ragged:
    """Return each text's token ids without added special tokens. Null texts give empty rows."""
    return split_word_fragments(texts).looked_up(
        kept_in_worker(_build_fragment_cache, tokenizer_file)
    )
