"""JVM-side decoding for UTF-8, UTF-16, UTF-32 and ASCII-compatible single-byte charsets."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_replace,
    translate,
    unhex,
)

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Regexes matching one valid hex-encoded character in each UTF-16 and UTF-32 variant.
_WIDE_CHARACTER_PATTERNS = {
    "UTF-16LE": "..(?!D[89A-F])..|..D[89AB]..D[C-F]",
    "UTF-16BE": "(?!D[89A-F])....|D[89AB]..D[C-F]..",
    "UTF-32LE": "..(?!D[89A-F]00)..(?:0.|10)00",
    "UTF-32BE": "00(?!00D[89A-F])(?:0.|10)....",
}
_ALL_BYTES = bytes(range(256))


def resolve_charset(name: str, leading_bytes: bytes = b"") -> str:
    """Resolve a charset alias to its canonical name. Raise ``LookupError`` if it is unknown or unsupported.

    If a UTF-16 or UTF-32 name omits the byte order, infer it from the BOM in the file's ``leading_bytes``.
    """
    charset = (
        codecs.lookup(name)
        .name.upper()
        .removesuffix("-SIG")
        .replace("-LE", "LE")
        .replace("-BE", "BE")
    )
    if charset in ("UTF-16", "UTF-32"):
        charset += "LE" if leading_bytes.startswith(codecs.BOM_UTF16_LE) else "BE"
    if charset == UTF_8 or charset in _WIDE_CHARACTER_PATTERNS:
        return charset
    characters = _ALL_BYTES.decode(charset, errors="replace")
    if (
        len(characters) != len(_ALL_BYTES)
        or characters[:128] != _ALL_BYTES[:128].decode()
    ):
        raise LookupError(f"unsupported encoding: {name}")
    return charset


def line_feed_charset(charset: str) -> str:
    """Return a JVM-supported charset that encodes a line feed the same way as ``charset``."""
    return charset if charset in _WIDE_CHARACTER_PATTERNS else UTF_8


def decode_as(raw: Column, charset: str) -> Column:
    """Decode bytes using a resolved charset, replacing invalid sequences with U+FFFD."""
    if charset == UTF_8:
        return make_valid_utf8(raw.cast("string"))
    if charset in _WIDE_CHARACTER_PATTERNS:
        replacement_hex = REPLACEMENT_CHARACTER.encode(charset).hex()
        invalid_unit_pattern = rf"\G((?:{_WIDE_CHARACTER_PATTERNS[charset]})*+).{{1,{len(replacement_hex)}}}"
        sanitized_hex = regexp_replace(
            F.hex(raw), invalid_unit_pattern, rf"$1\{replacement_hex}"
        )
        # Spark supports UTF-32 only without an LE/BE suffix, so prepend a BOM to set the byte order.
        return decode(
            concat(lit(BYTE_ORDER_MARK.encode(charset)), unhex(sanitized_hex)),
            charset[:-2],
        )
    char_pairs = zip(
        _ALL_BYTES.decode(LATIN_1), _ALL_BYTES.decode(charset, errors="replace")
    )
    char_map = {
        latin_char: target_char
        for latin_char, target_char in char_pairs
        if latin_char != target_char
    }
    text = decode(raw.cast("binary"), LATIN_1)
    return (
        translate(text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else text
    )


def is_decodable(raw: Column, charset: str) -> Column:
    """Return true if ``decode_as`` can decode the bytes without replacements."""
    if charset == UTF_8:
        return is_valid_utf8(raw.cast("string"))
    if charset in _WIDE_CHARACTER_PATTERNS:
        return F.hex(raw).rlike(rf"\A(?:{_WIDE_CHARACTER_PATTERNS[charset]})*+\z")
    if REPLACEMENT_CHARACTER not in _ALL_BYTES.decode(charset, errors="replace"):
        return lit(True)
    return ~decode_as(raw, charset).contains(REPLACEMENT_CHARACTER)
