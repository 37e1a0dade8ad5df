"""Exact token counts for every prefix of a text, computed by dynamic programming.

A sequence of pieces is the byte-pair encoding of its text if and only if every adjacent pair,
encoded in isolation, yields the same two pieces. So only one of the pieces ending at a position can
follow the last piece of the preceding prefix, and ``count[i] = count[i - len(piece)] + 1``.

The counts are delta-encoded in ``token_steps`` as one signed byte per character. A delta can be
negative because a longer prefix may need fewer tokens. Truncation and budget queries are then
prefix sums over those bytes and do not need a tokenizer.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import pairwise
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourmill.llm.tasks import add_text_metrics, ship_library
from hourmill.llm.texts import Texts

# The marker SentencePiece uses to represent a space in its pieces.
_SPACE_MARK = "▁"
# Covers whitespace, Unicode compatibility forms and rare characters to detect unsupported models.
_PROBE_TEXT = "  Counting   ﬁne Ａ\ttokens,\nunbelievably 𝔘😀 </s> "
_MAX_CACHED_SEGMENT_LENGTH = 48
_SLICE_BYTES = 8 << 20


class PrefixCounter:
    """Computes prefix token counts for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        tokenizer = SentencePieceProcessor(model_proto=model)
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_byte,
            tokenizer.is_unused,
        )
        self._scores = {
            tokenizer.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): tokenizer.get_score(piece_id)
            for piece_id in range(tokenizer.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._merged_pieces = ahocorasick.Automaton()
        for piece in self._scores:
            if len(piece) > 1:
                self._merged_pieces.add_word(piece, (piece, len(piece)))
        self._merged_pieces.make_automaton()
        self._can_follow = lru_cache(1 << 18)(self._stay_apart)
        self._cached_steps = lru_cache(1 << 18)(self._segment_steps)

        expected = [
            len(tokenizer.encode(_PROBE_TEXT[: index + 1]))
            for index in range(len(_PROBE_TEXT))
        ]
        actual = _prefix_counts(self.steps(pa.array([_PROBE_TEXT]))[0])[1:].tolist()
        if actual != expected or any(
            re.search("[^ ] ", piece) for piece in self._scores
        ):
            raise ValueError(
                "expected word-bounded BPE with byte fallback and no normalisation"
            )

    def steps(self, texts: pa.Array) -> pa.Array:
        """Return the per-character token count deltas for each text.

        No piece spans a word and its trailing spaces, so texts are split at those boundaries
        and each distinct segment is processed once.
        """
        normalised = Texts.of(pc.replace_substring(texts, _SPACE_MARK, " "))
        non_empty = normalised.lengths > 0
        # The model prepends a space to every text (SentencePiece's dummy prefix).
        data = np.insert(normalised.data, normalised.offsets[:-1][non_empty], ord(" "))
        n_inserted = np.concatenate([[0], np.cumsum(non_empty)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[normalised.offsets + n_inserted] = True
        bounds = np.flatnonzero(is_boundary)

        segments = Texts(data, bounds).to_arrow().dictionary_encode()
        segment_deltas = [
            (
                self._segment_steps(segment)
                if len(segment) > _MAX_CACHED_SEGMENT_LENGTH
                else self._cached_steps(segment)
            )
            for segment in segments.dictionary.cast(pa.large_string()).to_numpy(False)
        ]
        concatenated = Texts.of(
            pa.array(segment_deltas, pa.large_binary()).take(segments.indices)
        )

        offsets = concatenated.offsets[
            np.searchsorted(bounds, normalised.offsets + n_inserted)
        ]
        deltas = concatenated.data.copy()
        space_indices = offsets[:-1][non_empty]
        deltas[space_indices + 1] += deltas[space_indices]
        return Texts(np.delete(deltas, space_indices), offsets - n_inserted).to_arrow()

    def _segment_steps(self, segment: str) -> bytes:
        # last_piece[i] is the final piece of the first i characters; it defaults to character i.
        last_piece = ["", *segment]
        matched_end = -1
        can_follow = self._can_follow
        for end, (piece, length) in self._merged_pieces.iter(segment):
            if end != matched_end and can_follow(last_piece[end + 1 - length], piece):
                last_piece[end + 1], matched_end = piece, end
        counts, vocab = [0], self._scores
        for piece in last_piece[1:]:
            counts.append(
                counts[-len(piece)] + (1 if piece in vocab else len(piece.encode()))
            )
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merging (highest score, then leftmost) reproduces the two pieces."""
        symbols = list(left + right)
        while merges := [
            (-self._scores[first + second], index)
            for index, (first, second) in enumerate(pairwise(symbols))
            if first + second in self._scores
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


@lru_cache(1)
def _get_prefix_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def _prefix_counts(steps: pa.Scalar) -> np.ndarray:
    """Decode deltas into token counts indexed by prefix length, starting at 0."""
    return np.cumsum(
        np.frombuffer(b"\0" + (steps.as_py() or b""), np.int8), dtype=np.int64
    )


def _longest_prefix_within_budget(counts: np.ndarray, budget: int) -> int:
    if counts[-1] <= budget:
        return len(counts) - 1
    return int(np.flatnonzero(counts <= max(budget, 0))[-1])


def count_prefix_tokens(
    docs: DataFrame, model_path: str, budget: int = 4096
) -> DataFrame:
    """Add ``token_steps``, ``n_tokens`` and ``fitting_chars`` to documents, without a shuffle.

    ``fitting_chars`` is the length of the longest prefix that encodes to ``budget`` tokens or
    fewer. BOS and EOS tokens are not counted, and strings such as ``</s>`` are ordinary text.

    Null and empty texts have empty ``token_steps`` and zero tokens. Texts are counted in full
    regardless of length. Rows are processed independently, so duplicates and null IDs pass through
    and empty input produces empty output. Other columns are preserved unless they share a name
    with an output column.
    """
    model_bytes = Path(model_path).read_bytes()
    _get_prefix_counter(
        model_bytes
    )  # Reject unsupported models on the driver, not in every task.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def compute_token_metrics(texts: pa.Array):
        token_steps = _get_prefix_counter(broadcast_model.value).steps(texts)
        counts_per_text = map(_prefix_counts, token_steps)
        totals, fitting_chars = zip(
            *(
                (counts[-1], _longest_prefix_within_budget(counts, budget))
                for counts in counts_per_text
            )
        )
        return token_steps, list(totals), list(fitting_chars)

    schema_ddl = "token_steps binary, n_tokens long, fitting_chars long"
    return add_text_metrics(docs, compute_token_metrics, schema_ddl, _SLICE_BYTES)


def with_prefix_tokens(docs: DataFrame, n_chars: Column) -> DataFrame:
    """Add ``prefix_tokens``, the token count of each text's first ``n_chars`` characters.

    The result is null if ``n_chars`` is null.
    """

    def count_at(counts: np.ndarray, length: int) -> int:
        return counts[min(max(length, 0), len(counts) - 1)]

    return docs.withColumn("prefix_tokens", _query_token_steps(docs, count_at, n_chars))


def truncate_to_budget(docs: DataFrame, budget: Column) -> DataFrame:
    """Add ``truncated``, the longest prefix of each text that fits the token budget.

    The result is null if the text or the budget is null.
    """
    length = _query_token_steps(docs, _longest_prefix_within_budget, budget)
    return docs.withColumn("truncated", F.left("text", length.cast("int")))


def _query_token_steps(docs: DataFrame, query_fn, argument: Column) -> Column:
    """Apply ``query_fn`` to the prefix counts stored by :func:`count_prefix_tokens`."""
    ship_library(docs.sparkSession)

    def query_batch(token_steps: pa.Array, arguments: pa.Array) -> pa.Array:
        results = [
            None if value is None else query_fn(_prefix_counts(steps), value)
            for steps, value in zip(token_steps, arguments.to_pylist())
        ]
        return pa.array(results, pa.int64())

    return F.arrow_udf(query_batch, "long")("token_steps", argument.cast("long"))
