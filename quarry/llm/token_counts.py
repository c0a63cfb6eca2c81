"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-pair encoding splits a text so that each pair of neighbouring tokens is what the merges make
of the two joined; so the last token of a prefix follows from the last tokens of shorter prefixes.
That makes the encoder a deterministic transducer. Its state holds the longest suffix read so far
that still starts a vocabulary piece, with the last token and the relative token count at each
position of that suffix; a transition on one character carries the number of tokens it adds (or
takes back, when pieces join). States and transitions are compiled when a text first needs them.

No piece has a blank after another character, so the transducer is in its start state wherever a
blank follows one. A text is cut there into chunks, whose state maps all lead from the start state
to the start state and differ only in their count; maps of chunks met before are kept, and a prefix
scan over the chunks of a batch composes them into the counts of its texts.

Defined results: a null text counts as empty and has no bytes and no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices

BLANK = "▁"       # stands for a space in vocabulary pieces
MAX_STATES = 250_000   # compiled states kept; beyond it compilation starts anew
MAX_CHUNKS = 1_000_000  # chunk counts kept
_CHUNKS = re.compile(" *[^ ]+| +").findall


class _State(dict):
    """Transitions by character: (tokens added, next state). ``tail``: what the future depends on."""

    __slots__ = ("tail",)


class CountingTransducer:
    """Counts the tokens of a vocabulary of pieces, each with its merge score (higher merges first)."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.openings = {p[:i] for p in pieces for i in range(1, len(p))}
        self.edges: dict[str, tuple[tuple, tuple] | None] = {}
        self.opened: dict[tuple, tuple] = {}
        self.counts: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        # A tail is (suffix, edges, counts relative to the end), one entry more than characters.
        self.states: dict[tuple, _State] = {}
        self.start = self._state(("", ((),), (0,)))

    def _state(self, tail: tuple) -> _State:
        if tail not in self.states:
            self.states[tail] = _State()
            self.states[tail].tail = tail
        return self.states[tail]

    def _edges(self, piece: str) -> tuple[tuple, tuple] | None:
        """What stands at the left and the right edge of ``piece`` while it is being merged.

        Each entry is (part, score of the merge that takes it up); the piece itself comes last.
        """
        if piece not in self.edges:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                score, at = max((self.pieces.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if score == -np.inf:
                    break
                if at == 0:
                    left.append((parts[0], score))
                if at == 2 - len(parts):
                    right.append((parts[-1], score))
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            whole = len(parts) == 1  # else no text is ever encoded with this piece
            self.edges[piece] = ((*left, (piece, -np.inf)), (*right, (piece, -np.inf))) if whole else None
        return self.edges[piece]

    def _stay_apart(self, before: tuple, piece: str) -> bool:
        """Whether the merges keep ``piece`` apart from a token with the right edge ``before``."""
        after = self._edges(piece)
        if not after:
            return False
        for a, until in before:
            for b, taken in after[0]:
                # Of equal merges the leftmost goes first.
                if (score := self.pieces.get(a + b)) is not None and score > until and score >= taken:
                    return False
        return True

    def _open(self, edge: tuple, since: str) -> tuple:
        """What of ``edge`` can still join with the start of a piece that begins with ``since``."""
        if (edge, since) not in self.opened:
            if len(self.opened) > MAX_STATES:
                self.opened.clear()
            self.opened[edge, since] = tuple((part, until) for part, until in edge if part + since in self.openings or any(
                part + since[:i] in self.pieces for i in range(1, len(since) + 1)))
        return self.opened[edge, since]

    def _compile(self, state: _State, char: str) -> tuple[int, _State]:
        suffix, edges, counts = state.tail
        if char not in self.pieces:  # written as its bytes; nothing joins across it
            return len(char.encode()), self.start
        read = suffix + char
        for at in range(len(read)):
            if read[at:] in self.pieces and self._stay_apart(edges[at], read[at:]):
                break
        added = counts[at] + 1
        edges = (*edges, self._edges(read[at:])[1])
        # Later pieces can only start where what was read since is the opening of a piece.
        cut = next((i for i in range(len(read)) if read[i:] in self.openings), len(read))
        kept, relative = [], []
        for i in range(cut, len(read) + 1):
            since = read[i:]
            live = since in self.openings or not since
            kept.append(self._open(edges[i], since) if live else None)
            relative.append((counts[i] - added if since else 0) if live else None)
        return added, self._state((read[cut:], tuple(kept), tuple(relative)))

    def run(self, chunk: str) -> int:
        """Tokens of a chunk read from the start state."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, total = self.start, 0
        for char in chunk:
            step = state.get(char)
            if step is None:
                step = state[char] = self._compile(state, char)
            total += step[0]
            state = step[1]
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        known, each, ends = self.counts, [], []
        if len(known) > MAX_CHUNKS:
            known.clear()
        for text in texts:
            if text:
                text = text.replace(BLANK, " ")
                if "  " in text or text[0] == " " or text[-1] == " ":
                    chunks = [c[1:] for c in _CHUNKS(" " + text)]
                else:
                    chunks = text.split(" ")
                for chunk in set(chunks).difference(known):
                    known[chunk] = self.run(BLANK + chunk.replace(" ", BLANK))
                each += map(known.__getitem__, chunks)
            ends.append(len(each))
        scan = np.concatenate(([0], np.cumsum(np.array(each, np.int64))))
        return np.diff(scan[[0, *ends]])


@lru_cache(maxsize=1)
def _compiled(model: bytes) -> CountingTransducer:
    """The transducer of a Python worker, shared by the tasks it runs."""
    return CountingTransducer(load_pieces(model))


def load_pieces(model: bytes) -> dict[str, float]:
    """Pieces that merges can form, with their scores, from a serialised SentencePiece BPE model."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    return {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in range(vocabulary.get_piece_size())
            if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row (key, n_bytes, n_tokens, over_limit) per row of ``docs``.

    ``model_path``: a SentencePiece BPE model with byte fallback and without text normalisation,
    read on the driver and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(model)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                tokens = transducer.count(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                     pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                    names=[key, "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
