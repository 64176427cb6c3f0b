"""Fast whole-text encoding with a tokenizer of the ``tokenizers`` library.

A tokenizer spends most of its time on words it has met before. Texts are therefore cut
at single white-space characters, where these tokenizers always cut as well, and each
different piece is encoded once per worker. The result equals encoding whole texts; a
text with unusual white space or a special token's name, where pieces might differ, is
encoded whole.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces remembered per worker before starting afresh.
MAX_PIECES = 1_000_000

# White space at an end, in a row, or of another kind than space and line break; and the
# character that marks a text's start below.
_UNUSUAL = (r"^[ \n]|[ \n]$|[ \n][ \n]|[\x00\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


class TextEncoder:
    """Encodes columns of texts; ``keeps_spaces`` says whether white space has tokens."""

    def __init__(self, tokenizer_file: str, keeps_spaces: bool):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # A special token's name in a text stands for that token and may touch other words.
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = "|".join([*names, *([_UNUSUAL] if keeps_spaces else [])])
        self.keeps_spaces = keeps_spaces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _text_of(self, piece: str) -> str:
        if not self.keeps_spaces or piece.startswith("\n"):
            return piece
        return piece[1:] if piece.startswith("\x00") else " " + piece

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and append them to the table of known ones."""
        ids, counts = [self.ids], []
        for at in range(0, len(pieces), 10_000):
            part = [self._text_of(p) for p in pieces[at:at + 10_000]]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part)))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in a row, and where each text's ids start and end."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        whole = np.zeros(0, np.int64)
        cut = texts
        if self.unusual:
            unusual = pc.match_substring_regex(texts, self.unusual)
            whole = np.flatnonzero(unusual.to_numpy(zero_copy_only=False))
            cut = pc.if_else(unusual, "", texts)
        if self.keeps_spaces:
            cut = pc.binary_join_element_wise("\x00", cut, "")
        pieces = pc.split_pattern(pc.replace_substring(cut, "\n", " \n"), " ")
        coded = pieces.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > MAX_PIECES:
            self._forget()
        new = list(filterfalse(self.known.__contains__, words))
        if new:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        counts = self.starts[place + 1] - self.starts[place]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[place] - ends[:-1], counts) + np.arange(ends[-1])]
        offsets = ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        if not len(whole):
            return ids, offsets
        parts = np.split(ids, offsets[1:-1])
        for i in whole:
            parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=4)
def shared_encoder(tokenizer_file: str, keeps_spaces: bool) -> TextEncoder:
    """The worker process's own encoder, which keeps what it learned from task to task."""
    return TextEncoder(tokenizer_file, keeps_spaces)
