"""Count a text's unigram tokens without listing them.

For every prefix of a word, dynamic programming carries the best score that any
segmentation reaches and how many pieces it has. An Aho-Corasick automaton gives
the vocabulary pieces that end there, longest first; a later one wins only with a
higher score, which is how unigram tokenizers settle ties.
"""

from __future__ import annotations

import math
import os
import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import functions as F

#: Stands for a space at the start of a word.
SPACE = "▁"
#: A character without a piece of its own scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Counted words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

Pieces = tuple[tuple[str, float], ...]


class UnigramCounter:
    """Counts for a vocabulary of scored pieces, of which one marks unknown text."""

    def __init__(self, pieces: Pieces, unknown: int = 0):
        self.endings = ahocorasick.Automaton()
        for number, (piece, score) in enumerate(pieces):
            self.endings.add_word(piece, (len(piece), score, number == unknown))
        self.endings.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        matches: list[list[tuple[int, float, bool]]] = [[] for _ in word]
        for end, match in self.endings.iter(word):
            matches[end].append(match)
        # Best score, its pieces, and whether the last one is unknown: neighbours of that kind are one token.
        best = [(0.0, 0, False)]
        for end, found in enumerate(matches, 1):
            if not found or found[-1][0] != 1:
                found.append((1, self.unknown, True))
            top = None
            for length, score, unknown in found:
                before, count, after_unknown = best[end - length]
                if top is None or before + score > top[0]:
                    top = before + score, count + (not (unknown and after_unknown)), unknown
            best.append(top)
        return best[-1][1]

    def count(self, text: str) -> int:
        text = text.replace(" ", SPACE)
        if text and text[0] != SPACE:
            text = SPACE + text
        words = re.findall(f"{SPACE}[^{SPACE}]*", text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.word(word)
        return sum(map(self.known.__getitem__, words))


def ranked_pieces(path: str | None = None) -> Pieces:
    """A sentencepiece model's pieces, scored by rank as word frequencies fall (Zipf's law).

    ``path`` defaults to a model in the folder ``TOKENIZER_DIR``. Its merge ranks
    are no log-probabilities, so the ``n``-th piece gets that of frequency ``1/n``.
    Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i))]
    plain.sort(key=lambda i: (not model.is_unknown(i), i))
    return tuple((model.id_to_piece(i), -math.log(n)) for n, i in enumerate(plain, 1))


@cache
def counter(pieces: Pieces) -> UnigramCounter:
    """One counter for each worker."""
    return UnigramCounter(pieces)


def token_counter(pieces: Pieces | None = None):
    """UDF from a whole text to its number of unigram tokens; NULL and empty texts have none.

    The first of ``pieces`` marks unknown text. They default to :func:`ranked_pieces`.
    """
    pieces = pieces or ranked_pieces()

    def count(texts: pa.Array) -> pa.Array:
        of = counter(pieces).count
        return pa.array([of(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "long")
