"""Token counts by a SentencePiece tokenizer, without making the tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a word.  Dynamic
programming then carries the number of pieces from each position to the next:

* for a unigram vocabulary along the path with the best score, the longer
  last piece winning a tie;
* for byte-pair merges along the only path that merging would leave.  A
  sequence of pieces is what merging makes of a text exactly if that holds for
  each two neighbours, so a piece may follow only a piece that it is left apart from.

Words are independent, as no piece goes on after a word's end.  A task
remembers the counts of words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlane.sources.tables import read_table

SPACE = "▁"
#: Words, or pairs of pieces, that a task remembers before it starts anew.
REMEMBERED = 1 << 20
#: Longer texts are not cut into a list of words first, and longer words aren't remembered.
LONG_TEXT, LONG_WORD = 1 << 20, 64

_SPLITTERS_OF_PYTHON_ONLY = re.compile("[\x1c-\x1f]")
_WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter:
    """Counts the pieces of texts by the vocabulary of a SentencePiece file.

    A character without a piece counts as its UTF-8 bytes; words part there.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal, kind = spec.normalizer_spec, spec.trainer_spec
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
        characters = {c for piece in self.scores for c in piece}
        if (kind.model_type not in (kind.UNIGRAM, kind.BPE) or not kind.byte_fallback or normal.precompiled_charsmap or normal.remove_extra_whitespaces
                or not normal.escape_whitespaces or any(p.type == p.USER_DEFINED for p in spec.pieces)
                or any(SPACE in p.lstrip(SPACE) for p in self.scores) or not characters <= self.scores.keys()):
            raise ValueError("counts need a unigram or byte-pair vocabulary with byte fallback and all its characters, unchanged text, and pieces that end with their word")
        self.prefix = SPACE if normal.add_dummy_prefix else ""
        self.unknown = re.compile(f"[^{re.escape(''.join(sorted(characters)))}]")
        merges = kind.model_type == kind.BPE
        self.pieces_of = self._merged_pieces if merges else self._best_pieces
        self.pieces = [p for p in self.scores if not merges or self._merged(list(p)) == [p]]  # merging never makes some pieces
        self.longest = max(map(len, self.pieces))
        self.found = ahocorasick.Automaton()
        for k, piece in enumerate(self.pieces):
            self.found.add_word(piece, (len(piece), k))
        self.found.make_automaton()
        self.words: dict[str, int] = {}
        self.apart: dict[int, bool] = {}

    def _merged(self, pieces: list[str]) -> list[str]:
        """Merge neighbours, the best-scored piece first and the leftmost of equals."""
        while len(pieces) > 1:
            score, k = max((self.scores.get(a + b, -float("inf")), -k) for k, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if score == -float("inf"):
                break
            pieces[-k : 2 - k] = [pieces[-k] + pieces[1 - k]]
        return pieces

    def _left_apart(self, key: int) -> bool:
        """Whether merging leaves two pieces as they are; ``key`` holds both."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        a, b = (self.pieces[k] for k in divmod(key, len(self.pieces)))
        self.apart[key] = apart = self._merged([*a, *b]) == [a, b]
        return apart

    def _merged_pieces(self, word: str) -> int:
        """Pieces that merging makes of a word, by the last piece and the number of
        pieces before each of the latest positions."""
        slots = min(len(word), self.longest) + 1
        last, counts, done, apart, n = [-1] * slots, [0] * slots, -1, self.apart, len(self.pieces)
        for end, (size, piece) in self.found.iter(word):
            if end == done:  # only one piece can end here
                continue
            start, stop = (end + 1 - size) % slots, (end + 1) % slots
            if size <= end:
                key = last[start] * n + piece
                fits = apart.get(key)
                if not (self._left_apart(key) if fits is None else fits):
                    continue
            last[stop], counts[stop], done = piece, counts[start] + 1 if size <= end else 1, end
        return counts[len(word) % slots]

    def _best_pieces(self, word: str) -> int:
        """Pieces on the best-scored path through a word."""
        slots = min(len(word), self.longest) + 1
        best, counts, done = [0.0] * slots, [0] * slots, -1
        for end, (size, piece) in self.found.iter(word):  # of pieces with one end, the longest comes first
            start, stop = (end + 1 - size) % slots, (end + 1) % slots
            score = best[start] + self.scores[self.pieces[piece]]
            if end != done or score > best[stop]:
                best[stop], counts[stop], done = score, counts[start] + 1, end
        return counts[len(word) % slots]

    def _count(self, word: str) -> int:
        if not self.unknown.search(word):
            return self.pieces_of(word)
        return sum(self.pieces_of(part) for part in self.unknown.split(word) if part) + sum(
            len(c.encode("utf-8", "surrogatepass")) for c in self.unknown.findall(word))

    def count(self, text: str) -> int:
        if not text:
            return 0
        total, words, text = 0, self.words, self.prefix + text.replace(" ", SPACE)
        for word in _SEGMENT.findall(text) if len(text) < LONG_TEXT else (m[0] for m in _SEGMENT.finditer(text)):
            n = words.get(word)
            if n is None:
                n = self._count(word)
                if len(words) >= REMEMBERED:
                    words.clear()
                if len(word) <= LONG_WORD:
                    words[word] = n
            total += n
        return total


def count_words(text: str) -> int:
    """Words as Python splits them, but for four separators that are not white space elsewhere."""
    if len(text) >= LONG_TEXT:
        return sum(1 for _ in _WORD.finditer(text))
    return len(_WORD.findall(text) if _SPLITTERS_OF_PYTHON_ONLY.search(text) else text.split())


def read_model(path: str) -> bytes:
    """A SentencePiece file, as the tasks get it."""
    with open(path, "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every whole text; a null text has none."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(held.value)
        for batch in batches:
            sizes, totals = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sizes.append(count_words(text))
                totals.append(counter.count(text))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document of ``documents``, by the tokenizer in
    ``model_file``, or in piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return count_tokens(read_table(spark, folder, "documents"), read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
