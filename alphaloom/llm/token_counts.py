"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi
recurrence tracks only the best score and its piece count, so it needs no lattice or backtracking.
No shuffle is required.
"""

import heapq
import math
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from alphaloom.llm.arrays import (
    Kernel,
    WordCache,
    make_batched_udf,
    flatten_binary_array,
    split_words,
    segment_sums,
)
from alphaloom.llm.rows import text_bytes

# SentencePiece's space marker, and its unknown-character penalty below the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the best-scoring segmentation of the full `text`.

    Pieces, scores and normalisation come from a SentencePiece model. For a unigram model the count
    matches SentencePiece's encoding, unless its single-precision sums miss the best path. A BPE
    model is treated as a unigram vocabulary, so the count can differ from its merge-based encoding.

    Null and empty texts have 0 tokens, texts may be of any length, and duplicate rows get the same
    count. See `UnigramCounter` for how ties and unknown characters are handled.
    """
    model_proto = Path(model_path).read_bytes()

    def make_kernel() -> Kernel:
        processor = SentencePieceProcessor(model_proto=model_proto)
        counter = UnigramCounter.of_model(processor)
        return lambda texts: counter(
            pa.array(processor.normalize(texts.to_pylist()), pa.binary())
        )

    count_udf = make_batched_udf(docs.sparkSession, make_kernel, "long")
    return docs.withColumn("n_tokens", count_udf(text_bytes()))


class UnigramCounter:
    """Counts the pieces in normalised texts using unigram tokenization.

    Scores are summed in double precision, and ties between paths to a character go to the one with
    the longest last piece. A character that is not itself a piece may be consumed as unknown. With
    byte fallback it counts as one token per byte; without it, a run of unknowns is a single token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._words_stand_alone = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._word_counts = WordCache(self._count_each)

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count.

        If no piece spans a word boundary, every segmentation splits there, so counts can be cached
        per word and summed.
        """
        if not self._words_stand_alone:
            return self._count_each(texts)
        data, offsets = flatten_binary_array(texts)
        byte0, byte1, byte2 = SPACE.encode()
        is_space = np.zeros(len(data), bool)
        is_space[:-2] = (
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_word_start = is_space.copy()
        is_word_start[3:] &= ~is_space[:-3]
        words, text_offsets = split_words(data, offsets, is_word_start)
        return pa.array(
            segment_sums(np.asarray(self._word_counts(words)), text_offsets)
        )

    def _count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._viterbi(text.decode()) for text in texts.to_pylist()], pa.int64()
        )

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = heapq.merge(
                matches, self._unknown_matches(text), key=itemgetter(0)
            )
        # State per character: the best score so far, that path's piece count, and whether it ends
        # in a run of unknown characters. The extra entry at index -1 is the initial state.
        best = [(-math.inf, 0, False)] * len(text) + [(0.0, 0, False)]
        for end, (length, score, n_pieces) in matches:
            prev_score, prev_count, in_unknown_run = best[end - length]
            if prev_score + score > best[end][0]:
                count = prev_count + (n_pieces or not in_unknown_run)
                best[end] = (prev_score + score, count, not n_pieces)
        return best[len(text) - 1][1]

    def _unknown_matches(self, text: str):
        """Yield a match per unknown character. A piece count of 0 merges adjacent unknowns."""
        for position, character in enumerate(text):
            if character not in self._alphabet:
                n_pieces = len(character.encode()) if self._byte_fallback else 0
                yield position, (1, self._unknown_score, n_pieces)
