"""Encoding with a SentencePiece model, with the n best segmentations, and decoding.

A text's lattice has an edge for each piece of the model that stands somewhere in the text; a
segmentation is a path, and its score the sum of its pieces' scores. A forward Viterbi pass gives
the best score of every prefix. These scores are an exact heuristic for the A* search that runs from
the end of the text back to its start, so paths come out in order of their score and the search
leaves the best paths only for the next best ones.

No piece continues after a space inside it, so the lattice falls apart between words. Each distinct
word is searched once, and a text's n best paths are put together from those of its words. Most words
only need their best path and the score of the second one, which arrays find for thousands of words
side by side.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, chain, compress, groupby
from threading import Timer
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeprep.llm.frames import table

SPACE = "▁"
N_BEST = 2
#: Words whose segmentations a Python worker remembers, and their characters in all; beyond either the
#: memory starts anew. Longer words aren't remembered: without spaces, a whole text is one word.
MAX_WORDS, MAX_CHARACTERS, MAX_LENGTH = 250_000, 15_000_000, 60
BATCH_TEXTS = 500
#: Characters of the texts, and of the new words, that are searched together (and one more text or word).
TOGETHER_TEXTS, TOGETHER_WORDS = 500_000, 100_000
#: A worker that hasn't segmented texts for so long forgets all words, as other work may need the memory.
IDLE_SECONDS = 5.0

Path = tuple[float, tuple[int, ...]]
#: The score of a word's best path, how much less the second path scores, and the ids of the best one.
Word = tuple[float, float, tuple[int, ...]]


class Found(NamedTuple):
    """What ``Word`` has, for many words."""

    scores: np.ndarray
    losses: np.ndarray
    ids: np.ndarray  #: of all words, one after another
    till: np.ndarray  #: 0, and where the ids of each word end


class Memory(Mapping[str, Word]):
    """Words in the order in which they came. Numbers lie in arrays, as objects take several times the memory."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.scores, self.losses, self.ids, self.till = array("d"), array("d"), array("i"), array("q", [0])

    def __len__(self) -> int:
        return len(self.numbers)

    def __iter__(self) -> Iterator[str]:
        return iter(self.numbers)

    def __contains__(self, word: object) -> bool:
        return word in self.numbers

    def __getitem__(self, word: str) -> Word:
        k = self.numbers[word]
        return self.scores[k], self.losses[k], tuple(self.ids[self.till[k]: self.till[k + 1]])

    def add(self, words: Iterable[str], found: Found) -> None:
        """Words that aren't there yet."""
        self.numbers.update(zip(words, range(len(self), len(self) + len(found.scores)), strict=True))
        self.till.frombytes((found.till[1:] + len(self.ids)).astype(np.int64).tobytes())
        self.scores.frombytes(found.scores.tobytes())
        self.losses.frombytes(found.losses.tobytes())
        self.ids.frombytes(found.ids.astype(np.int32).tobytes())

    def look_up(self, words: list[str]) -> Found:
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        start, end = (np.frombuffer(self.till, np.int64)[at + k] for k in (0, 1))
        till = np.concatenate([[0], np.cumsum(end - start)])
        place = np.repeat(start - till[:-1], end - start) + np.arange(till[-1])
        return Found(np.frombuffer(self.scores)[at], np.frombuffer(self.losses)[at],
                     np.frombuffer(self.ids, np.int32)[place], till)

    def forget_last(self, n: int) -> None:
        for _ in range(n):
            self.numbers.popitem()
        del self.scores[len(self):], self.losses[len(self):], self.till[len(self) + 1:]
        del self.ids[self.till[-1]:]


def together(texts: Iterable[str], characters: int) -> Iterator[list[str]]:
    """The texts in groups of about so many characters."""
    for _, group in groupby(zip(accumulate(map(len, texts)), texts), lambda x: x[0] // characters):
        yield [text for _, text in group]


class PieceTree:
    """The pieces of a model as a tree in arrays, to search many words side by side."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        nodes, steps = {"": 0}, []
        for piece in pieces:
            for k in range(len(piece)):
                if piece[:k + 1] not in nodes:
                    nodes[piece[:k + 1]] = len(nodes)
                    steps.append(nodes[piece[:k]] << 21 | ord(piece[k]))
        #: Steps from a node by a character, in order, and the nodes that they lead to.
        self.steps = np.array(steps, np.int64)
        self.nodes = np.argsort(self.steps) + 1
        self.steps.sort()
        #: Id and score of the piece that ends at a node.
        self.ids = np.array([pieces.get(x, (-1, 0))[0] for x in nodes], np.int32)
        self.scores = np.array([pieces.get(x, (-1, -np.inf))[1] for x in nodes])
        self.depth = max(map(len, pieces))
        self.characters = {piece for piece in pieces if len(piece) == 1}

    def search(self, words: list[str]) -> Found:
        """Each of ``words``, which aren't empty and have only ``characters``."""
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes + 1) - 1  # one place after each word
        text = np.full(ends[-1] + 1 + self.depth, -1, np.int64)
        inside = np.ones(ends[-1] + 1, bool)
        inside[ends] = False
        text[:len(inside)][inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)

        # The node of the piece with k + 1 characters from each place.
        node = np.zeros((len(text), self.depth), np.int32)
        at, here = np.flatnonzero(inside), 0
        for k in range(self.depth):
            step = here << 21 | text[at + k]
            found = np.searchsorted(self.steps[:-1], step)
            known = self.steps[found] == step
            at, here = at[known], self.nodes[found[known]]
            node[at, k] = here

        # The two best scores from each place to its word's end, and the first piece's length in the best path.
        best, second = np.zeros(len(text)), np.full(len(text), -np.inf)
        length = np.zeros(len(text), np.int64)
        for left in range(1, sizes.max() + 1):
            at = ends[sizes >= left] - left
            each, lengths = np.arange(len(at)), np.arange(1, min(left, self.depth) + 1)
            own = self.scores[node[at, :len(lengths)]]
            total = best[at[:, None] + lengths] + own
            first = total.argmax(1)
            best[at], length[at] = total[each, first], first + 1
            total[each, first] = second[at + first + 1] + own[each, first]
            second[at] = total.max(1)

        starts = at = ends - sizes
        path = np.zeros(len(text), bool)
        while len(at):
            path[at] = True
            at = at + length[at]
            at = at[text[at] >= 0]
        return Found(best[starts], best[starts] - second[starts], self.ids[node[path, length[path] - 1]],
                     np.concatenate([[0], np.cumsum(path)[ends]]))


class Lattice:
    """The pieces of a model and the search for the best paths."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in usual}
        #: The longest piece that begins with three given characters.
        self.longest: dict[str, int] = {}
        for piece in self.pieces:
            self.longest[piece[:3]] = max(len(piece), self.longest.get(piece[:3], 0))
        # No piece goes on after a letter with one of these, so letters before them are a word.
        after = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        ends = re.escape("".join(c for c in string.punctuation + "\n" if c not in after)) + SPACE
        line = "" if any("\n" in piece for piece in self.pieces) else "\n"
        self.words = re.compile(
            rf"{SPACE}*[^\W\d_]+(?=[{ends}]|\Z)|{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n")
        #: A character without a piece costs more than any piece of the vocabulary proper.
        self.unknown_score = -2.0 * len(ids)
        self.unknown = model.unk_id()
        self.text = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])

    def _edges(self, word: str) -> tuple[list[float], list[list[tuple[int, tuple[int, ...], float]]]]:
        """The best score of each prefix, and the edges (start, ids, score) that end at each place."""
        n, get, longest = len(word), self.pieces.get, self.longest.get
        best = [0.0] + [-float("inf")] * n
        ending: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(n + 1)]
        for i in range(n):
            here = best[i]
            for j in range(i + 1, min(n, i + longest(word[i: i + 3], 2)) + 1):
                found = get(word[i:j])
                if found is not None:
                    ending[j].append((i, found[:1], found[1]))
                    if here + found[1] > best[j]:
                        best[j] = here + found[1]
                elif j == i + 1:
                    own = tuple(self.bytes.get(b, self.unknown) for b in word[i:j].encode("utf-8", "replace"))
                    score = self.unknown_score * len(own)
                    ending[j].append((i, own, score))
                    best[j] = max(best[j], here + score)
        return best, ending

    def n_best(self, word: str, n: int) -> list[Path]:
        """Up to ``n`` paths with their scores, best first."""
        best, ending = self._edges(word)
        heap = [(-best[-1], 0, len(word), 0.0, None)]
        found: list[Path] = []
        made = 0
        while heap and len(found) < n:
            _, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids: list[int] = []
                while path is not None:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, own, score in ending[at]:
                made += 1
                total = behind + score
                heapq.heappush(heap, (-(total + best[start]), made, start, total, (own, path)))
        return found


class Segmenter:
    """Encodes and decodes texts, remembering the best path of each word."""

    def __init__(self, model_file: str, n: int):
        self.lattice, self.n = Lattice(model_file), n
        self.tree = PieceTree(self.lattice.pieces)
        self.known = Memory()
        self.characters = 0

    def _search(self, words: list[str]) -> Found:
        """Each word alone, with any characters."""
        paths = [self.lattice.n_best(word, 2) for word in words]
        return Found(np.array([best[0] for best, *_ in paths], float),
                     np.array([best[0] - other[0][0] if other else np.inf for best, *other in paths], float),
                     np.array([i for best, *_ in paths for i in best[1]], np.int32),
                     np.cumsum([0, *(len(best[1]) for best, *_ in paths)]))

    def _learn(self, words: set[str]) -> int:
        """Remembers ``words``. Returns how many of them are long: they come last, to be forgotten soon."""
        short = [w for w in words if len(w) <= MAX_LENGTH]
        new = [w for w in short if w not in self.known]
        if len(self.known) + len(new) > MAX_WORDS or self.characters + sum(map(len, new)) > MAX_CHARACTERS:
            self.known = Memory()
            self.characters, new = 0, short
        self.characters += sum(map(len, new))
        usual = self.tree.characters.issuperset
        for some in together([w for w in new if usual(w)], TOGETHER_WORDS):
            found = self.tree.search(some)
            # Of two best paths the lattice's search takes the first.
            clear = found.losses >= 1e-6
            size = np.diff(found.till)
            self.known.add(compress(some, clear.tolist()), Found(
                found.scores[clear], found.losses[clear], found.ids[np.repeat(clear, size)],
                np.concatenate([[0], np.cumsum(size[clear])])))
        alone = [w for w in new if w not in self.known]
        long = [w for w in words if len(w) > MAX_LENGTH]
        self.known.add(alone + long, self._search(alone + long))
        return len(long)

    def _choose(self, words: list[str], scores: list[float], loss: list[float]) -> list[tuple[float, dict[int, Path]]]:
        """The n best segmentations: their score, and the words that don't take their best path.

        Only the n - 1 words that lose least by their second path can be among those. They are added one
        by one, keeping the n best combinations each time.
        """
        ways: list[tuple[float, dict[int, Path]]] = [(sum(scores), {})]
        for k in heapq.nsmallest(self.n - 1, range(len(words)), key=loss.__getitem__):
            first, *other = self.lattice.n_best(words[k], self.n)
            ways += [(score + path[0] - first[0], changed | {k: path}) for score, changed in ways for path in other]
            ways = heapq.nsmallest(self.n, ways, key=lambda x: -x[0])
        return ways

    def n_best(self, text: str) -> list[Path]:
        """The n best segmentations with their scores, best first."""
        return [(score, tuple(ids.tolist())) for score, ids in next(self.n_best_of_all([text]))]

    def n_best_of_all(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """``n_best`` of each text, with ids in arrays. New words of many texts are searched together."""
        split = self.lattice.words.findall
        for some in together(texts, TOGETHER_TEXTS):
            # A text begins with a space, as the model expects.
            split_texts = [split(SPACE + text.replace(" ", SPACE)) if text else [] for text in some]
            n_long = self._learn(set(chain.from_iterable(split_texts)))
            found = self.known.look_up(list(chain.from_iterable(split_texts)))
            self.known.forget_last(n_long)
            end = 0
            for words in split_texts:
                begin, end = end, end + len(words)
                till, paths = found.till[begin: end + 1], []
                for score, changed in self._choose(
                        words, found.scores[begin:end].tolist(), found.losses[begin:end].tolist()):
                    parts, at = [], till[0]
                    for k in sorted(changed):
                        parts += [found.ids[at: till[k]], np.array(changed[k][1], np.int32)]
                        at = till[k + 1]
                    paths.append((score, np.concatenate([*parts, found.ids[at: till[-1]]])))
                yield paths

    def decode(self, ids) -> str:
        ids = np.asarray(ids, np.int32).tolist()
        return b"".join(map(self.lattice.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


segmenter_of = lru_cache(maxsize=1)(Segmenter)


def _give_up() -> None:
    segmenter_of.cache_clear()
    gc.collect()  # else Python and Arrow keep much of the memory
    pa.default_memory_pool().release_unused()


_forget = Timer(0, _give_up)


@contextmanager
def shared_segmenter(model_file: str, n: int) -> Iterator[Segmenter]:
    """One for each Python worker, which runs many tasks. It is given up when no task has used it for
    ``IDLE_SECONDS``: Spark keeps workers for whatever comes next."""
    global _forget
    _forget.cancel()
    try:
        yield segmenter_of(model_file, n)
    finally:
        _forget = Timer(IDLE_SECONDS, _give_up)
        _forget.daemon = True
        _forget.start()


ENCODED = "struct<ids: array<int>, scores: array<double>, restored: boolean, others: array<array<int>>>"
ENCODED_ARROW = pa.struct([("ids", pa.list_(pa.int32())), ("scores", pa.list_(pa.float64())),
                           ("restored", pa.bool_()), ("others", pa.list_(pa.list_(pa.int32())))])


def encoded_parts(batches: Iterator[pa.Array], model_file: str, n: int) -> Iterator[pa.Array]:
    """What ``encode`` adds to each text, in parts of at most ``BATCH_TEXTS``: the ids of a whole batch
    would take much memory here and in the executor."""
    with shared_segmenter(model_file, n) as own:
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                texts = [x or "" for x in batch.slice(at, BATCH_TEXTS).to_pylist()]
                ids, scores, restored, others = [], [], [], []
                for x, found in zip(texts, own.n_best_of_all(texts)):
                    (_, best), *other = found
                    ids.append(best)
                    scores.append([score for score, _ in found])
                    others.append([path for _, path in other])
                    restored.append(all(own.decode(path) == x for _, path in found))
                till = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(till), pa.array(np.concatenate(ids))),
                     pa.array(scores, pa.list_(pa.float64())), pa.array(restored),
                     pa.array(others, ENCODED_ARROW.field("others").type)], fields=list(ENCODED_ARROW))


def encode(docs: DataFrame, model_file: str, text: str = "text", n: int = N_BEST,
           to: str = "encoded") -> DataFrame:
    """``docs`` with the struct column ``to``, which is replaced if there: ids of the best
    segmentation, the scores of the n best ones (fewer if there aren't as many), whether decoding
    restores the text from each of them, and the ids of the other segmentations in the order of their
    scores.

    NULL and empty texts have no ids and the score 0. A space mark of the model in a text comes back
    as a space.
    """
    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_parts(batches, model_file, n)

    return docs.withColumn(to, encoded(F.col(text)))


def default_model() -> str:
    """piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document by size, score and a hash of their ids, and whether
    decoding restores the text from both. What belongs to the second one is NULL if there is only one."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = encode(docs, default_model()).drop("text")
    other = F.get("encoded.others", F.lit(0))
    return found.select("doc_id", F.size("encoded.ids").alias("n_pieces"),
                        F.get("encoded.scores", F.lit(0)).alias("score"),
                        F.get("encoded.scores", F.lit(1)).alias("next_score"), "encoded.restored",
                        F.size(other).alias("next_n_pieces"), F.xxhash64("encoded.ids").alias("ids_hash"),
                        F.when(other.isNotNull(), F.xxhash64(other)).alias("next_ids_hash"))
