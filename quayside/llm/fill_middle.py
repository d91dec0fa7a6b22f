"""Fill-in-the-middle training texts: a text is cut in three and reordered.

A part of the texts is cut into prefix, middle and suffix at word borders, and
written so that the middle comes last, for a model that learns to fill gaps.
In the form ``psm`` the prefix comes first, in ``spm`` the suffix; marks tell
the parts apart. Other texts stay ``plain``.

All texts of a slice are moved at once, as bytes. The borders of the parts
give a difference array, its running sum the shift of every byte, and one
scatter writes all outputs. To restore the texts, the marks are looked up in
the outputs and one gather takes every byte back from where it went.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import read, texts

SEED = 42
#: Share of the texts that are cut, and of these the share in the form spm.
CUT_PERCENT = 50
SPM_PERCENT = 80

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Bytes that are moved together, unless one text alone has more.
SLICE_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of slices of a text column; text k
    of a slice is ``bytes[bounds[k]:bounds[k + 1]]``."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, flat[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def text_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts between the bounds as an Arrow column."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)


def shifts(size: int, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The shift of each of ``size`` bytes, where ``shift[k]`` holds from byte
    ``at[k]`` to ``at[k + 1]``. ``at`` ascends; of equal ones the last holds."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, at, np.diff(shift, prepend=0))
    return np.cumsum(steps[:-1])


def word_ends(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit ends, and the units before each bound. A unit is a word
    with the white space before it; white space at the end is one by itself."""
    space = WHITE_SPACE[flat]
    last = ~space
    last[:-1] &= space[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, bounds, side="right")


def marks(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a mark begins, within one text."""
    at = np.flatnonzero(flat[: 1 - MARK] == PREFIX[0]) if len(flat) >= MARK else np.empty(0, np.int64)
    named = np.isin(flat[at + 1], [mark[1] for mark in (PREFIX, SUFFIX, MIDDLE)])
    at = at[named & (flat[at + 2] == PREFIX[2])]
    return at[at + MARK <= bounds[np.searchsorted(bounds, at, side="right")]]


def cut(flat: np.ndarray, bounds: np.ndarray, draws: np.ndarray, cut_percent: int, spm_percent: int) -> dict[str, pa.Array]:
    """Outputs and their description for the texts of a slice. ``draws`` holds
    four random numbers per text: two borders, whether to cut, and the form."""
    start, end = bounds[:-1], bounds[1:]
    ends, before = word_ends(flat, bounds)
    units = np.diff(before)
    marked = np.diff(np.searchsorted(marks(flat, bounds), bounds)) > 0
    plain = (start == end) | marked | (draws[:, 2] % 100 >= cut_percent)
    spm = ~plain & (draws[:, 3] % 100 < spm_percent)

    chosen = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1)
    borders = np.concatenate(([0], ends))
    first, second = (np.where(k > 0, borders[before[:-1] + k], start) for k in chosen.T)
    prefix, middle, suffix = first - start, second - first, end - second

    out_bounds = np.concatenate(([0], np.cumsum(end - start + np.where(plain, 0, 3 * MARK))))
    out = out_bounds[:-1]
    place = {
        "prefix": np.where(spm, out + suffix + 2 * MARK, out + MARK),
        "suffix": np.where(spm, out + MARK, out + prefix + 2 * MARK),
        "middle": out + prefix + suffix + 3 * MARK,
    }
    by = [np.where(plain, out - start, place[k] - at) for k, at in (("prefix", start), ("middle", first), ("suffix", second))]
    shift = shifts(len(flat), np.stack((start, first, second), 1).ravel(), np.stack(by, 1).ravel())
    moved = np.empty(out_bounds[-1], np.uint8)
    moved[np.arange(len(flat)) + shift] = flat
    for mark, name in ((PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle")):
        moved[place[name][~plain, None] + np.arange(-MARK, 0)] = np.frombuffer(mark, np.uint8)

    letters = np.concatenate(([0], np.cumsum((flat & 0xC0) != 0x80)))
    return {
        "n": pa.array(units, pa.int64()),
        "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")).tolist(), pa.string()),
        "prefix_chars": pa.array(letters[first] - letters[start], pa.int64(), mask=plain),
        "middle_chars": pa.array(letters[second] - letters[first], pa.int64(), mask=plain),
        "output": text_array(moved, out_bounds),
    }


def joined(flat: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> pa.Array:
    """The texts from which the outputs of a slice were made."""
    start, end = bounds[:-1], bounds[1:]
    plain, spm = forms == "plain", forms == "spm"
    found = marks(flat, bounds)
    found = found[~plain[np.searchsorted(bounds, found, side="right") - 1]]
    if not np.array_equal(np.diff(np.searchsorted(found, bounds)), np.where(plain, 0, 3)):
        raise ValueError("a text that was cut must hold three marks")
    one, two, three = (start.copy() for _ in range(3))
    one[~plain], two[~plain], three[~plain] = found.reshape(-1, 3).T
    prefix = np.where(spm, three - two, two - one) - MARK
    middle = end - three - MARK

    back_bounds = np.concatenate(([0], np.cumsum(end - start - np.where(plain, 0, 3 * MARK))))
    to = back_bounds[:-1]
    # Where prefix, middle and suffix begin in the restored text and in the output.
    begins = [to, np.where(plain, to, to + prefix), np.where(plain, to, to + prefix + middle)]
    source = [np.where(spm, two, one) + MARK, three + MARK, np.where(spm, one, two) + MARK]
    by = [np.where(plain, start - to, s - b) for s, b in zip(source, begins)]
    size = int(back_bounds[-1])
    shift = shifts(size, np.stack(begins, 1).ravel(), np.stack(by, 1).ravel())
    return text_array(flat[np.arange(size) + shift], back_bounds)


def appended(
    df: DataFrame, columns: str, work: Callable[[pa.RecordBatch], Iterator[tuple[int, int, list[pa.Array]]]]
) -> DataFrame:
    """``df`` without its last column, and with the ``columns`` that ``work``
    gives for slices of its rows."""
    kept = df.columns[:-1]
    names = [*kept, *(c.split(" ")[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, arrays in work(batch):
                held = batch.slice(row, end - row).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays([*held, *arrays], names=names)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes[:-1])
    return df.mapInArrow(run, f"{schema}, {columns}")


def fill_in_middle(
    df: DataFrame,
    cut_percent: int = CUT_PERCENT,
    spm_percent: int = SPM_PERCENT,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, draw, n, form, prefix_chars, middle_chars, output) of every row.

    ``n`` counts the units a text can be cut between, ``draw`` is the hash of
    seed and id that all choices come from, so equal ids are cut alike and a
    repeated run gives the same texts. Null texts count as empty; these, and
    texts that hold a mark already, stay plain, with null character counts.
    Any text gives exactly one row, whatever its length.
    """
    source = texts(df, id_col, text_col)
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    drawn = source.select(id_col, F.sha2(F.concat(F.lit(f"{seed}:"), key), 256).alias("draw"), text_col)

    def work(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[pa.Array]]]:
        digests = b"".join(bytes.fromhex(d[:32]) for d in batch.column(1).to_pylist())
        draws = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
        for row, end, flat, bounds in text_slices(batch.column(2)):
            yield row, end, list(cut(flat, bounds, draws[row:end], cut_percent, spm_percent).values())

    return appended(drawn, "n long, form string, prefix_chars long, middle_chars long, output string", work)


def restore_texts(df: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """All columns of ``df`` but the output, with the text it was made from as
    ``restored``. Needs nothing but output and form."""

    def work(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[pa.Array]]]:
        forms = np.array(batch.column(form).to_pylist(), object)
        for row, end, flat, bounds in text_slices(batch.column(batch.num_columns - 1)):
            yield row, end, [joined(flat, bounds, forms[row:end])]

    kept = [c for c in df.columns if c not in (output_col, "restored")]
    form = kept.index(form_col)
    return appended(df.select(*kept, F.coalesce(output_col, F.lit("")).alias(output_col)), "restored string", work)


def documents_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut, with digests of the training text and of the
    text restored from it."""
    made = fill_in_middle(read(spark, tables_dir, "documents"))
    described = made.withColumn("output_sha256", F.sha2("output", 256))
    return restore_texts(described).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.sha2("restored", 256).alias("restored_sha256"),
    )
