"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton reports every vocabulary piece inside a word. Dynamic programming carries, for each place in the
word, the best total score of a segmentation that ends there and its number of pieces. As in unigram tokenizers, of two
equal scores the one whose last piece starts earlier wins, and a character without a piece costs the lowest score less 10
and counts as its bytes.

Edge cases: a null or empty text, or one of white space, has no pieces. Repeated ids are counted row by row.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from jobsift.llm.common import map_texts, read_corpus
from jobsift.llm.vocabularies import UNIT_CHARS, piece_processor, tokenizer_dir

VOCABULARY = "piece_bpe_32k.model"
WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


def scored_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of ordinary text in a vocabulary file, with their scores."""
    model = piece_processor(path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()) if not special(i)]


class PieceCounter(dict):
    """Best score and number of pieces of words, remembered from word to word."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        lowest = 0.0
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
            lowest = min(lowest, score)
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY

    def segment(self, text: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation of ``text``."""
        # Per place in the text: best score, pieces, and where the last piece starts.
        best: list[tuple[float, int]] = [(0.0, 0)]
        matches = self.automaton.iter(text)
        end, piece = next(matches, (len(text), None))
        for place, character in enumerate(text):
            chosen, start_of_chosen, single = None, place + 1, False
            while end == place:
                length, score = piece
                start = place + 1 - length
                single |= length == 1
                total = best[start][0] + score
                if chosen is None or total > chosen[0] or (total == chosen[0] and start < start_of_chosen):
                    chosen, start_of_chosen = (total, best[start][1] + 1), start
                end, piece = next(matches, (len(text), None))
            if not single:
                total = best[place][0] + self.unknown
                if chosen is None or total > chosen[0]:
                    chosen = total, best[place][1] + len(character.encode())
            best.append(chosen)
        return best[-1]

    def __missing__(self, word: str) -> tuple[float, int]:
        found = self.segment(WORD_MARK + word)
        # Text without blanks is one long word, which hardly comes again.
        if len(word) <= UNIT_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


def count_tokens(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """``id``, ``n_words``, ``n_tokens`` and the total ``score`` of every whole text."""

    def make():
        counter = PieceCounter(scored_pieces(vocabulary))

        def count(text: str) -> tuple[int, int, float]:
            found = [counter[word] for word in text.split()]
            return len(found), sum(pieces for _, pieces in found), sum(score for score, _ in found)

        return lambda texts: list(zip(*map(count, texts), strict=True))

    return map_texts(docs, id_col, text_col, "n_words bigint, n_tokens bigint, score double", make)


def document_token_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Words and tokens of every document of the corpus."""
    vocabulary = os.path.join(tokenizer_dir(folder), VOCABULARY)
    return count_tokens(read_corpus(spark, tables_dir), "doc_id", "text", vocabulary).withColumnRenamed("id", "doc_id")
