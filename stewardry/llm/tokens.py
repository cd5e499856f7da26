"""Batch tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across them. Texts are
therefore split at guaranteed pre-tokenizer boundaries, and each segment's token ids are cached.
Any other kind of tokenizer receives whole texts.
"""

import re
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stewardry.llm.batches import binary_array, flatten_binary_array

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 2**19
_WORDS_PER_CALL = 32
# 0xFF never occurs in UTF-8, so no BPE merge involves it. 0xFFFFFFFF is not a token id either.
_SEPARATOR = b"\xff"
_CODES = np.arange(256)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_OTHER_ASCII = (_CODES < 128) & ~_IS_LETTER
# UTF-8 continuation bytes that encode a letter after the lead byte 0xC3.
_ENDS_LATIN_LETTER = np.array(
    [code >= 128 and chr(code + 64).isalpha() for code in range(256)]
)
# Non-ASCII whitespace starts with one of these four lead bytes in UTF-8.
_STARTS_VISIBLE_CHAR = (_CODES > 32) & ~np.isin(_CODES, [0xC2, 0xE1, 0xE2, 0xE3])
# Byte-level vocabularies map non-printable bytes and the space to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == 32 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    )
    for code in range(256)
)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(token.content[0] in "<[" for token in added_tokens)
        )
        self._added = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a binary array of texts, and each text's offsets."""
        content, text_offsets = flatten_binary_array(texts)
        is_boundary = self._find_cuts(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(content, boundaries).dictionary_encode()
        encoded = self._recall(words.dictionary.to_numpy(zero_copy_only=False))
        ids, word_offsets = flatten_binary_array(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _find_cuts(self, content: np.ndarray) -> np.ndarray:
        """Mark splits at ASCII or Latin-1 word ends and at the last space before visible text."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._is_byte_level and len(content):
            non_letter_offsets = np.flatnonzero(_IS_OTHER_ASCII.take(content[2:-1])) + 2
            prev_bytes = content[non_letter_offsets - 1]
            is_accented = (
                content[non_letter_offsets - 2] == 0xC3
            ) & _ENDS_LATIN_LETTER[prev_bytes]
            is_boundary[non_letter_offsets] = _IS_LETTER[prev_bytes] | is_accented
            space_offsets = non_letter_offsets[content[non_letter_offsets] == ord(" ")]
            is_boundary[
                space_offsets[_STARTS_VISIBLE_CHAR[content[space_offsets + 1]]]
            ] = True
            for match in (
                match for pattern in self._added for match in pattern.finditer(content)
            ):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        return is_boundary

    def _recall(self, words: np.ndarray) -> np.ndarray:
        """Return each distinct segment's token ids as bytes, encoding and caching any misses."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        encoded = np.fromiter(map(self._known.get, words), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        texts = [word.decode(errors="replace") for word in words[cache_misses]]
        use_fast_path = np.array(
            [text.removeprefix(" ").isalpha() for text in texts], bool
        )
        use_fast_path &= self._is_byte_level
        if use_fast_path.any():
            encoded[cache_misses[use_fast_path]] = self._merge(
                words[cache_misses[use_fast_path]].tolist()
            )
        for i in np.flatnonzero(~use_fast_path):
            ids = self._tokenizer.encode(texts[i], add_special_tokens=False).ids
            encoded[cache_misses[i]] = np.array(ids, ID_TYPE).tobytes()
        self._known.update(zip(words[cache_misses], encoded[cache_misses]))
        return encoded

    def _merge(self, words: list[bytes]) -> np.ndarray:
        """Encode alphabetic words directly with the model, as they need no pre-tokenization."""
        model, ids = self._tokenizer.model, []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined = (
                _SEPARATOR.join(words[start : start + _WORDS_PER_CALL]) + _SEPARATOR
            )
            byte_level_text, _ = charmap_decode(joined, None, _BYTE_TO_UNICODE)
            ids += [token.id for token in model.tokenize(byte_level_text)]
        ids = np.array(ids, ID_TYPE)
        ids[ids == model.token_to_id(_BYTE_TO_UNICODE[ord(_SEPARATOR)])] = np.iinfo(
            ID_TYPE
        ).max
        return np.fromiter(
            ids.tobytes().split(_SEPARATOR * ID_TYPE.itemsize)[:-1], object
        )
