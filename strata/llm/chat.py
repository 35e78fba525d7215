"""Chat conversations as single training texts with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.words import text_slices

OPEN, BODY, CLOSE = "<s>", "<|text|>", "</s>"
# Strings with a meaning in this or in a common instruction template; inside texts they are escaped.
CONTROLS = (OPEN, BODY, CLOSE, "[INST]", "[/INST]")
TURN = re.compile(f"{re.escape(OPEN)}(.*?){re.escape(BODY)}(.*?){re.escape(CLOSE)}", re.DOTALL)
LEARNED_ROLE = "assistant"
LONGEST_BYTES = 64 << 20  # of one row

FORMATTED = "conv_id long, part int, turns int, formatted string, loss_starts array<long>, loss_ends array<long>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(texts: pa.Array) -> pa.Array:
    r"""Double each backslash, then put one after the first character of each control string."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\")
    for control in CONTROLS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def assemble(columns: list[pa.Array | str], rows: int) -> pa.Array:
    """Join columns and constants row by row into one string column.

    All segment lengths are known first, so every byte has its place in one
    buffer of the final size, and each segment column is copied there at once.
    """
    lengths = np.empty((rows, len(columns)), np.int64)
    for k, column in enumerate(columns):
        lengths[:, k] = len(column.encode()) if isinstance(column, str) else pc.binary_length(column).to_numpy(zero_copy_only=False)
    places = np.append(0, np.cumsum(lengths.ravel()))
    out = np.empty(places[-1], np.uint8)
    starts = places[:-1].reshape(rows, len(columns))
    for k, column in enumerate(columns):
        sizes = lengths[:, k]
        before = np.cumsum(sizes) - sizes
        target = np.repeat(starts[:, k] - before, sizes) + np.arange(sizes.sum())
        if isinstance(column, str):
            out[target] = np.tile(np.frombuffer(column.encode(), np.uint8), rows)
        else:
            flat = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), column), "").cast(pa.binary())[0].as_buffer()
            out[target] = np.frombuffer(flat, np.uint8)
    bounds = np.append(starts[:, 0], places[-1]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(bounds), pa.py_buffer(out))


def format_turns(turns: pa.RecordBatch, first_part: int) -> pa.RecordBatch:
    """One row for each conversation of ``turns``; the first one is part ``first_part`` of its conversation."""
    rows = turns.num_rows
    roles, texts = escape(turns.column("role")), escape(turns.column("text"))
    formatted = assemble([OPEN, roles, BODY, texts, CLOSE], rows)
    first = conversation_starts(turns)
    turns_of = np.diff(np.append(first, rows))
    # characters before each turn, from the start of its conversation
    chars = pc.utf8_length(formatted).to_numpy(zero_copy_only=False)
    begins = np.cumsum(chars) - chars
    begins -= np.repeat(begins[first], turns_of)
    starts = begins + len(OPEN) + pc.utf8_length(roles).to_numpy(zero_copy_only=False) + len(BODY)
    ends = begins + chars - len(CLOSE)
    learned = pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.array(np.append(0, np.cumsum(np.add.reduceat(learned.astype(np.int32), first))), pa.int32())
    places = np.frombuffer(formatted.buffers()[1], np.int64)[: rows + 1]
    joined = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(places[np.append(first, rows)]), formatted.buffers()[2])
    return pa.RecordBatch.from_arrays(
        [
            turns.column("conv_id").take(pa.array(first)).cast(pa.int64()),
            pa.array(np.append(first_part, np.zeros(len(first) - 1)), pa.int32()),
            pa.array(turns_of, pa.int32()),
            joined.cast(pa.string()),
            pa.ListArray.from_arrays(spans, pa.array(starts[learned], pa.int64())),
            pa.ListArray.from_arrays(spans, pa.array(ends[learned], pa.int64())),
        ],
        names=[field.split()[0] for field in FORMATTED.split(", ")],
    )


def conversation_starts(turns: pa.RecordBatch) -> np.ndarray:
    ids = turns.column("conv_id").fill_null(-(2**63)).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))


def whole_conversations(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Cut sorted turns only between conversations, or where one exceeds ``LONGEST_BYTES``.

    The turns of the last conversation of a slice wait for the next slice. With each
    batch comes the part number of its first conversation.
    """
    waiting: list[pa.RecordBatch] = []
    part, now = 0, None
    for turns in slices:
        starts = conversation_starts(turns)
        if now is not None and turns.column("conv_id")[0] != now:
            if waiting:
                yield pa.concat_batches(waiting), part
            waiting, part = [], 0
        if len(starts) > 1:
            last = int(starts[-1])
            yield pa.concat_batches([*waiting, turns.slice(0, last)]), part
            waiting, part, turns = [], 0, turns.slice(last)
        waiting.append(turns)
        now = turns.column("conv_id")[0]
        if sum(t.nbytes for t in waiting) > LONGEST_BYTES:
            yield pa.concat_batches(waiting), part
            waiting, part = [], part + 1
    if waiting:
        yield pa.concat_batches(waiting), part


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text for each conversation, with the character spans that carry loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows go by turn, those of one turn by role and text; repeated rows
    stay. A null role or text is empty. The spans are the assistant's escaped texts.

    A conversation is one row, ``part`` 0. Only one of more than ``LONGEST_BYTES``
    goes on in further rows, numbered by ``part`` and one after the other in one
    partition, so that a task holds a bounded piece of it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (part for batch in batches for part in text_slices(batch, "text"))
        for held, part in whole_conversations(slices):
            yield format_turns(held, part)

    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(write, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, as they were before."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what the formatted texts and loss spans say, to compare with the source.

    Reads the rows of :func:`format_conversations` in their order; the hashes
    run on over the rows of a long conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = zip(*(field.split() for field in DIGESTS.split(", ")), strict=True)
        now, done = None, []

        def closed() -> tuple:
            return (now, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == "string" else pa.int64()) for c, k in zip(columns, kinds, strict=True)], names=names)

        n_turns = loss_chars = chars = 0
        all_turns, loss, started = sha256(), sha256(), False
        for batch in batches:
            for row in batch.to_pylist():
                if not started or row["conv_id"] != now:
                    if started:
                        done.append(closed())
                    now, started = row["conv_id"], True
                    n_turns = loss_chars = chars = 0
                    all_turns, loss = sha256(), sha256()
                for role, text in read_turns(row["formatted"]):
                    all_turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for start, end in zip(row["loss_starts"], row["loss_ends"], strict=True):
                    text = unescape(row["formatted"][start:end])
                    loss.update(text.encode())
                    loss_chars += len(text)
                chars += len(row["formatted"])
            if done:
                yield packed(done)
                done = []
        if started:
            yield packed([closed()])

    return formatted.mapInArrow(digest, DIGESTS)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return the checksums of each."""
    return conversation_digests(format_conversations(turns))
