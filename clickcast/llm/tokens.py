"""Token ids of texts by the byte-pair vocabularies of tokenizer definition files.

The files' own library takes most of a packing job's time, so the vocabulary is
handed to a faster one, which merges the same pairs in the same order. Two kinds
of definition are known: pairs of bytes over a text as it is, and pairs within
lower-case words whose last letter is told from the same letter elsewhere.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import regex
import tiktoken

#: What a piece of text may be, by its characters, and the endings that are split off after an apostrophe.
SPACE, LETTER, NUMBER, OTHER = range(4)
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Lower-case text holds neither of these two letters, so they can mark where words and texts end.
WORD_END, TEXT_END = "A", "B"


def _symbol_bytes() -> dict[str, int]:
    """The characters that stand for bytes in vocabularies: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Ids of texts as they are, blanks included."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        symbols, self._suffix = _symbol_bytes(), parsed["model"].get("end_of_word_suffix") or ""
        ranks = {}
        for token, number in parsed["model"]["vocab"].items():
            ends = bool(self._suffix) and token.endswith(self._suffix)
            plain = token[: -len(self._suffix)] if ends else token
            ranks[bytes(symbols[c] for c in plain) + WORD_END.encode() * ends] = number
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=self._pattern(), mergeable_ranks=ranks, special_tokens=self._used_special())
        self._definition = definition

    def _pattern(self) -> str:
        return BYTE_PIECES

    def _used_special(self) -> dict[str, int]:
        return self._special

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        for text in texts:
            yield self._encoding.encode_to_numpy(text, allowed_special="all")


class WordTokenizer(ByteTokenizer):
    """Ids of the lower-case words, digits and signs of texts, without the blanks between them."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._text_end = self._encoding.encode_single_token(TEXT_END)
        self._classes = np.full(0x110000, 255, np.uint8)
        self._plain = None

    def _pattern(self) -> str:
        return f"{TEXT_END}|[^{WORD_END}{TEXT_END}]+{WORD_END}"

    def _used_special(self) -> dict[str, int]:
        return {}

    def _class_of(self, points: np.ndarray) -> np.ndarray:
        found = self._classes[points]
        if (found == 255).any():
            for point in np.unique(points[found == 255]).tolist():
                kinds = (r"\s", r"\p{L}", r"\p{N}")
                self._classes[point] = next((i for i, k in enumerate(kinds) if regex.fullmatch(k, chr(point))), OTHER)
            found = self._classes[points]
        return found

    def _marked(self, text: str) -> str:
        """The text without blanks, with a mark behind every piece that the vocabulary knows as a word."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = self._class_of(points)
        last = np.ones(len(points), bool)
        last[:-1] = (kind[1:] != kind[:-1]) | (kind[:-1] == NUMBER)
        starts = np.flatnonzero(points == 0x27)
        if len(starts):  # an apostrophe after no other sign takes certain endings with it
            starts = starts[(starts == 0) | (kind[np.maximum(starts - 1, 0)] != OTHER)]
            after = np.append(points, [0, 0]).astype(np.uint32)
            one, two = after[starts + 1], after[starts + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            pair = one * np.uint32(1 << 16) + two
            long = np.isin(pair, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")])
            last[starts[short | long]] = False
            last[starts[long] + 1] = False
            last[starts[short] + 1] = last[starts[long] + 2] = True
        last &= kind != SPACE
        ends_text = points == ord(TEXT_END)
        last &= ~ends_text
        kept = np.flatnonzero(kind != SPACE)
        place = np.arange(len(kept)) + np.cumsum(last[kept]) - last[kept]
        out = np.full(len(kept) + int(last.sum()), ord(WORD_END), "<u4")
        out[place] = points[kept]
        return out.tobytes().decode("utf-32-le")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        # composed letters, the sigma at a word's end and special tokens are left to the definition's own library
        alone = {i for i, t in enumerate(texts) if not t.isascii() and ("Σ" in t or not is_normalized("NFC", t)) or "<|" in t}
        together = "".join(("" if i in alone else t.lower()) + f" {TEXT_END} " for i, t in enumerate(texts))
        ids = self._encoding.encode_to_numpy(self._marked(together))
        start = 0
        for i, end in enumerate(np.flatnonzero(ids == self._text_end).tolist()):
            yield self._exactly(texts[i]) if i in alone else ids[start:end]
            start = end + 1

    def _exactly(self, text: str) -> np.ndarray:
        from tokenizers import Tokenizer

        if self._plain is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._plain = Tokenizer.from_str(self._definition)
        return np.array(self._plain.encode(text, add_special_tokens=False).ids, np.uint32)


_loaded: dict[str, ByteTokenizer] = {}


def load_tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of a definition file's text; a worker keeps the one it used last."""
    if definition not in _loaded:
        words = bool(json.loads(definition)["model"].get("end_of_word_suffix"))
        _loaded.clear()
        _loaded[definition] = WordTokenizer(definition) if words else ByteTokenizer(definition)
    return _loaded[definition]
