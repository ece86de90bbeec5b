"""Text normalisation that reverses obfuscation used to evade word filters, such as homoglyphs and leetspeak."""

import unicodedata

import pyarrow as pa
import regex

from tabwright.llm import arrays
from tabwright.llm.words import split_words

# Latin letters mapped to their upper- and lowercase Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Latin letters mapped to their leetspeak substitutes. "1" can mean "i" or "l", so both normalise to "i".
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!lL",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_TO_LATIN = {
    ord(char): letter
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
    for letter in table
    for char in table[letter]
}
# Unmapped uppercase letters use their lowercase mapping, which keeps normalisation idempotent.
_TO_LATIN = {
    ord(chr(code_point).upper()): letter for code_point, letter in _TO_LATIN.items()
} | _TO_LATIN
_INVISIBLE = regex.compile(r"\p{Cf}")
# A symbol counts as a letter only if more of the word follows it; an exclamation mark never starts a word.
_WORD = regex.compile(r"[@$]?[\p{L}\p{M}\p{N}]+(?:[@$!]+[\p{L}\p{M}\p{N}]+)*")


def normalise_text(text: str) -> str:
    """Return the text's words, deobfuscated and lowercased, each followed by one space. Numbers are preserved."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text))
    words = [
        word if word.isdigit() else word.translate(_TO_LATIN)
        for word in _WORD.findall(text)
    ]
    return " ".join([*words, ""]).lower()


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Apply ``normalise_text`` to an Arrow array, normalising each distinct word only once."""
    words = split_words(texts)
    normalised = pa.array(
        [
            normalise_text(word)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ],
        pa.string(),
    )
    data, offsets = arrays.flatten_bytes(normalised.take(words.codes))
    return arrays.to_binary_array(data, offsets[words.offsets]).cast(pa.string())
