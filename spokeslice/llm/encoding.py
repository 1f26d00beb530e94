"""Encode text to token ids using a ``tokenizers`` file, with per-word caching where the tokenizer allows it."""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHE_BYTES = 32 << 20
# Latin-1 letters. Unicode normalisation never composes them with each other.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = f" {_LETTERS}  The {'. '.join(_LETTERS)}\tit's, (1984)\n\nNaïve!? end;\r\x0b\x0cstop: ".encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _MemoizedMapper:
    """Maps a bytes function over string arrays, caching the result per distinct string. The cache is cleared when full."""

    def __init__(self, function: Callable[[bytes], bytes]) -> None:
        self._function = function
        self._known = self._results = pa.array([], pa.binary())

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._known.nbytes + self._results.nbytes > _MAX_CACHE_BYTES:
            self._known = self._results = pa.array([], pa.binary())
        # Dictionary encoding orders values by first appearance, so cached values keep their indices.
        num_cached = len(self._known)
        encoded = pa.concat_arrays(
            [self._known, strings.view(pa.binary())]
        ).dictionary_encode()
        cache_misses = encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        self._known = encoded.dictionary
        self._results = pa.concat_arrays(
            [
                self._results,
                pa.array(list(map(self._function, cache_misses)), pa.binary()),
            ]
        )
        return self._results.take(encoded.indices[num_cached:])


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    letter = letter if normalizer is None else normalizer.normalize_str(letter)
    return (
        letter
        if pre_tokenizer is None
        else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
    )


def build_text_encoder(tokenizer_json: str) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Build a function that encodes UTF-8 texts as little-endian 32-bit token ids, without adding special tokens.

    If the tokenizer ignores whitespace and case, a text's ids are the concatenated ids of its words, which can be cached.
    Normalisation and pre-tokenisation dominate the runtime but reduce to a character mapping for plain letters, so such
    words go directly to the model. If this fast path is wrong on a probe text, fall back to encoding full texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize
    char_map = {
        ord(letter): _normalize_letter(tokenizer, letter) for letter in _LETTERS
    }

    def encode_text(text: bytes) -> bytes:
        return _ids_to_bytes(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    encode_letters = _MemoizedMapper(
        lambda word: _ids_to_bytes(
            [token.id for token in tokenize_word(word.decode().translate(char_map))]
        )
    )
    encode_remainder = _MemoizedMapper(encode_text)

    def encode_by_word(texts: Sequence[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        encoded = words.values.dictionary_encode()
        is_plain = pc.match_substring_regex(
            encoded.dictionary, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        plain_words = pc.if_else(is_plain, encoded.dictionary, "")
        letter_ids = encode_letters(
            pc.ascii_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION))
        )
        remainder_ids = encode_remainder(
            pc.if_else(
                is_plain, pc.utf8_ltrim(plain_words, _LETTERS), encoded.dictionary
            )
        )
        ids = pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
            encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def encode_full_texts(texts: Sequence[bytes]) -> list[bytes]:
        return list(map(encode_text, texts))

    return (
        encode_by_word
        if encode_by_word([_PROBE_TEXT]) == encode_full_texts([_PROBE_TEXT])
        else encode_full_texts
    )
