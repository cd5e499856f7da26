"""Word tokenization for the text classifiers."""

import re

# Non-ASCII punctuation, symbols and whitespace, the replacement character, and emoji.
_SYMBOL_PATTERN = re.compile(
    r"[\x80-\xbf\xd7\xf7\u2000-\u2bff\u3000-\u303f\ufffd\U0001f000-\U0001faff]"
)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercase words, dropping digits and punctuation."""
    if not text.isascii():
        text = _SYMBOL_PATTERN.sub(" ", text.decode(errors="replace").lower()).encode()
    return text.lower().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
