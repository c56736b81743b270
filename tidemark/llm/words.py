"""Words of a text as bytes."""

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a blank.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()
