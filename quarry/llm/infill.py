"""Documents rearranged for training a model to fill in the middle of a text.

A text is cut into prefix, middle and suffix at two line ends drawn from its id, and written with marks in
the order suffix-prefix-middle or prefix-suffix-middle, so that a model reading left to right learns the
middle last. The cuts are numbers of lines, while texts are sliced by code points: an indexable skip list
over the lines, whose links carry both widths, leads from one to the other.

Defined results: a null text counts as empty; an empty text, and one that already holds a mark, stays as it
is (form ``plain``); rows with one id are cut by the same draws, those without an id by the draws of an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SPAN = 16                      # links of one lane that a link of the lane above passes


class SkipList:
    """The units of a text in order, below express lanes of ever longer links.

    Every link is a pair (units, code points) that it passes.
    """

    def __init__(self, widths: Sequence[int]):
        self.lanes = [[(1, width) for width in widths]]
        while len(self.lanes[-1]) > SPAN:
            below = self.lanes[-1]
            self.lanes.append([tuple(map(sum, zip(*below[at:at + SPAN]))) for at in range(0, len(below), SPAN)])

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units: go as far as each lane allows, then down to the next."""
        at = units = points = 0
        for lane in reversed(self.lanes):
            while at < len(lane) and units + lane[at][0] <= rank:
                units, points, at = units + lane[at][0], points + lane[at][1], at + 1
            at *= SPAN
        return points


def line_widths(text: str) -> list[int]:
    """Code points of every line, its line feed included."""
    *ended, last = text.split("\n")
    return [len(line) + 1 for line in ended] + ([len(last)] if last else [])


def _check_marks(marks: Sequence[str]) -> None:
    """Marks are recognised next to any text only if none starts with the end of one or lies within another."""
    overlap = any(a[n:] == b[:len(a) - n] for a in marks for b in marks for n in range(1, len(a)))
    if overlap or any(a in b for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j):
        raise ValueError(f"these marks can run into one another: {marks}")


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 100, suffix_first: int = 50,
              seed: int = 7, marks: Sequence[str] = MARKS) -> DataFrame:
    """One row (key, n_units, form, prefix_chars, middle_chars, output) per row of ``docs``.

    ``rate``: percent of the texts to rearrange. ``suffix_first``: percent of those in the form ``spm``, the
    others being ``psm``. ``output`` is the new text; :func:`restore` turns it back.
    """
    _check_marks(marks)
    before_prefix, before_suffix, before_middle = marks
    rows = docs.select(F.col(key), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def cut(name: str, text: str) -> tuple[int, str, int | None, int | None, str]:
        widths = line_widths(text)
        drawn = sha256(f"{seed}:{name}".encode()).digest()
        first, second, chance, order = (int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4))
        if not text or chance % 100 >= rate or any(mark in text for mark in marks):
            return len(widths), "plain", None, None, text
        lines = SkipList(widths)
        start, end = (lines.code_points_before(rank) for rank in sorted(x % (len(widths) + 1) for x in (first, second)))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < suffix_first:
            return len(widths), "spm", start, end - start, "".join((before_suffix, suffix, before_prefix, prefix, before_middle, middle))
        return len(widths), "psm", start, end - start, "".join((before_prefix, prefix, before_suffix, suffix, before_middle, middle))

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                columns = zip(*map(cut, part.column("name").to_pylist(), part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns, types)],
                                                 names=[key, "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(cut_all, f"`{key}` {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: str = "output", form: str = "form", marks: Sequence[str] = MARKS) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""
    before_prefix, before_suffix, before_middle = marks
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, before_middle, -1)
    return (F.when(F.col(form) == "psm", F.concat(between(before_prefix, before_suffix), middle, between(before_suffix, before_middle)))
            .when(F.col(form) == "spm", F.concat(between(before_prefix, before_middle), middle, between(before_suffix, before_prefix)))
            .otherwise(F.col(output)))
