"""Encodes many texts with one tokenizer, part by part.

Tokenizers of this kind first cut a text into pieces and encode each piece alone. A piece always begins
at a single space after another character, and where a letter meets a comma or a full stop. So the ids
of a text are those of its parts between such places, and each distinct part is encoded only once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: A worker remembers parts until they have so many characters together; then the memory starts anew.
MAX_CHARACTERS = 10_000_000
#: New words that are encoded at once.
TOGETHER = 500

LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word of plain letters; a comma or full stop, with a line break before a letter; or anything else
#: up to the next white space.
PART = re.compile(rf" ?[{LETTER}]+(?=[ .,\n]|\Z)|[.,](?:\n(?=[{LETTER}])|(?=[{LETTER} ]|\Z))"
                  rf"|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class Numbers(dict):
    """Numbers texts as they are looked up, and lists the new ones."""

    def __init__(self):
        self.new = []

    def __missing__(self, text) -> int:
        self[text] = n = len(self)
        self.new.append(text)
        return n


class Encoder:
    """Encodes texts, remembering the ids of the parts that they consist of."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        #: Whether a space belongs to the token after it. Otherwise tokens mark where a word ends.
        self.keeps_space = bool(self._encode([" "])[0])
        self.edge = np.zeros(max(tokens.values()) + 1, bool)
        self.edge[[i for x, i in tokens.items()
                   if (x.startswith("Ġ") if self.keeps_space else x.endswith("</w>"))]] = True
        self.forget()

    def forget(self) -> None:
        self.parts, self.characters = Numbers(), 0
        self.ids = np.zeros(0, np.int32)
        self.start, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each part's ids are

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str], words: bool) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each part has, and all ids. Words are encoded as one text, whose ids are then
        cut between them."""
        if words:
            ids = np.array(self._encode(["".join(parts)])[0], np.int32)
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(parts):
                return (np.diff(edges, append=len(ids)) if self.keeps_space else np.diff(edges, prepend=-1)), ids
        found = self._encode(parts)
        n = np.fromiter(map(len, found), np.int64, len(found))
        return n, np.fromiter(chain.from_iterable(found), np.int32, n.sum())

    def _learn(self) -> None:
        new, self.parts.new = self.parts.new, []
        if not new:
            return
        is_word = np.fromiter((x[0] == " " and x[1:].isalpha() for x in new), bool, len(new))
        places = [(np.flatnonzero(~is_word), False)]
        words = np.flatnonzero(is_word)
        places += [(words[k: k + TOGETHER], True) for k in range(0, len(words), TOGETHER)]
        start, n, ids, total = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), [self.ids], len(self.ids)
        for at, plain in places:
            if len(at):
                own, found = self._encode_parts([new[i] for i in at.tolist()], plain)
                n[at], start[at] = own, total + np.cumsum(own) - own
                ids.append(found)
                total += len(found)
        self.ids = np.concatenate(ids)
        self.start, self.n = np.append(self.start, start), np.append(self.n, n)
        self.characters += sum(map(len, new))

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and how many each text has."""
        if self.characters > MAX_CHARACTERS:
            self.forget()
        number = self.parts.__getitem__
        used = [np.array(list(map(number, PART.findall(x))), np.int64) if x else np.zeros(0, np.int64)
                for x in texts]
        self._learn()
        part = np.concatenate([np.zeros(0, np.int64), *used])
        n = self.n[part]
        till = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.repeat(self.start[part] - till[:-1], n) + np.arange(till[-1])]
        ends = till[np.cumsum([len(x) for x in used], dtype=np.int64)]
        return np.insert(ids, ends, end).astype(np.int32), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """One encoder for each Python worker, which runs many tasks."""
    return Encoder(path)
