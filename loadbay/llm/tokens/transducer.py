"""A complete byte-level BPE tokenizer as a deterministic transducer from bytes to token counts.

It composes four small state machines in sequence: special token matching, UTF-8 decoding,
pre-tokenization into pieces, and BPE merging. Where the tokenizer needs lookahead, the state
buffers the few bytes that are still ambiguous.
"""

from __future__ import annotations

import json
from enum import IntEnum, auto
from functools import cache
from itertools import permutations
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

from loadbay.llm.tokens.merges import MergeTransducer, MergeState

# End-of-text sentinel that never occurs in UTF-8. It flushes pending tokens and resets the state.
END = 0xFF

# Suffixes that the standard pre-tokenizer splits into separate pieces.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = {
    suffix[:size] for suffix in CONTRACTIONS for size in range(1, len(suffix))
}


class CharacterClass(IntEnum):
    """The class of a character or piece. ``NONE`` marks the boundary between two pieces."""

    NONE = auto()
    LETTER = auto()
    NUMBER = auto()
    SIGN = auto()
    BLANK = auto()


class State(NamedTuple):
    """The tokenizer state after the bytes consumed so far.

    Attributes:
        special: The buffered prefix of a possible special token.
        partial: The bytes of an incomplete UTF-8 character.
        held: Buffered whitespace or a contraction prefix, whose piece depends on what follows.
        piece: The character class of the current piece.
        merging: The BPE merge state within the current piece.
    """

    special: bytes = b""
    partial: bytes = b""
    held: str = ""
    piece: CharacterClass = CharacterClass.NONE
    merging: MergeState = MergeState()


class TokenTransducer:
    """A token-counting transducer built from the JSON contents of a ``tokenizers`` file."""

    start = State()

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.specials = [token["content"].encode() for token in config["added_tokens"]]
        if any(token in other for token, other in permutations(self.specials, 2)):
            raise ValueError("one special token is part of another")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self.merges = MergeTransducer(
            [tuple(map(_token_to_bytes, pair)) for pair in pairs]
        )

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Return the next state and the number of tokens that the transition emits."""
        transition = _Transition(self, state)
        if byte == END:
            transition.end_text()
        else:
            transition.match_special(byte)
        return (
            State(
                transition.special,
                transition.partial,
                transition.held,
                transition.piece,
                transition.merging,
            ),
            transition.emitted,
        )


class _Transition:
    """Mutable working state for passing one byte through the four state machines."""

    def __init__(self, transducer: TokenTransducer, state: State):
        self._specials = transducer.specials
        self._merges = transducer.merges
        self.special, self.partial, self.held, self.piece, self.merging = state
        self.emitted = 0

    def match_special(self, byte: int) -> None:
        prefix = self.special + bytes([byte])
        while prefix and not any(
            special.startswith(prefix) for special in self._specials
        ):
            self._decode(prefix[0])
            prefix = prefix[1:]
        if prefix in self._specials:
            self._close_with_held()
            self.emitted += 1
            prefix = b""
        self.special = prefix

    def end_text(self) -> None:
        for byte in self.special:
            self._decode(byte)
        self.special = b""
        self._close_with_held()

    def _decode(self, byte: int) -> None:
        self.partial += bytes([byte])
        if character := self.partial.decode(errors="ignore"):
            self.partial = b""
            self._split(character)

    def _split(self, character: str) -> None:
        char_class = _classify_character(character)
        buffered = self.held
        self.held = ""
        if buffered.startswith("'"):
            self._after_apostrophe(buffered, character)
        elif buffered:
            self._after_blank(buffered, character)
        elif char_class == self.piece:
            self._extend(character, char_class)
        else:
            self._close()
            if char_class == CharacterClass.BLANK or character == "'":
                self.held = character
            else:
                self._extend(character, char_class)

    def _after_apostrophe(self, buffered: str, character: str) -> None:
        if buffered + character in CONTRACTIONS:
            self._extend(buffered + character, CharacterClass.LETTER)
            self._close()
        elif buffered + character in _CONTRACTION_PREFIXES:
            self.held = buffered + character
        else:
            self._extend("'", CharacterClass.SIGN)
            for char in buffered[1:] + character:
                self._split(char)

    def _after_blank(self, buffered: str, character: str) -> None:
        """Split off the last whitespace character before other text. A space prefixes that text."""
        if _classify_character(character) == CharacterClass.BLANK:
            self._extend(buffered, CharacterClass.BLANK)
            self.held = character
            return
        self._close()
        if buffered == " ":
            self._extend(buffered + character, _classify_character(character))
        else:
            self._extend(buffered, CharacterClass.BLANK)
            self._split(character)

    def _extend(self, characters: str, char_class: CharacterClass) -> None:
        self.piece = char_class
        for byte in characters.encode():
            self.merging, n_finalized = self._merges.step(self.merging, byte)
            self.emitted += n_finalized

    def _close(self) -> None:
        self.emitted += self.merging.owed
        self.piece, self.merging = CharacterClass.NONE, MergeState()

    def _close_with_held(self) -> None:
        """Flush the buffer, splitting an incomplete contraction into an apostrophe and a letter."""
        for character in self.held:
            self._extend(character, _classify_character(character))
            self._close()
        self.held = ""
        self._close()


@cache
def _classify_character(character: str) -> CharacterClass:
    """Classify a character by probing ``ByteLevel``, so that both use the same Unicode tables."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for sample, char_class in (
        ("a", CharacterClass.LETTER),
        ("1", CharacterClass.NUMBER),
        ("!", CharacterClass.SIGN),
    ):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return CharacterClass.BLANK


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_unicode_to_byte_map()).encode("latin-1")


@cache
def _unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points from U+0100 onwards to the bytes with no visible Latin-1 glyph."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(unprintable, start=256))
