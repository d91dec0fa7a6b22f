"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Every shingle of five words is hashed once. The top bits of a hash name its
bin, and each bin keeps its least hash. A bin that no shingle fell into
borrows from another bin by optimal densification: it looks the bins up in an
order of its own, the same for all documents, and takes the first one filled.
Only the low 4 bits of each bin are kept, packed 16 bins to a 64-bit integer.
As unequal bins agree by chance once in 16 times, the likeness of two
fingerprints corrects for that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import let

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PER_INTEGER = 64 // KEPT_BITS
PROBES = 8
CHANCE = 1 / (1 << KEPT_BITS)
#: The lowest of every 4 bits.
LOW_BITS = 0x1111111111111111


def bin_of(value: Column) -> Column:
    """Hashes have 63 bits; the top ones name the bin, so order is by bin."""
    return F.shiftright(value, 63 - BIN_BITS).cast("int")


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Ascending 63-bit hashes of the lower-case word shingles, repeats
    included. A text of fewer words is one shingle."""

    def windows(words: Column) -> Column:
        shingles = F.transform(
            F.sequence(F.lit(0), F.size(words) - width),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]),
        )
        return F.when(F.size(words) <= width, F.array(F.xxhash64(words))).otherwise(shingles)

    words = F.split(F.lower(F.btrim(text, F.lit(" \t\r\n\f\v"))), r"\s+")
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.array_sort(F.transform(hashed, lambda h: F.shiftrightunsigned(h, 1)))


def filled_bins(hashes: Column) -> Column:
    """The least hash of each bin that has one, by bin."""
    return let(
        hashes,
        lambda all_: F.filter(all_, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(all_, i - 1)))),
    )


def all_bins(least: Column) -> Column:
    """One value per bin: its own least hash, or a borrowed one."""

    def spread(held: Column) -> Column:
        def gap(h: Column, i: Column) -> Column:
            following = F.coalesce(bin_of(F.get(held, i + 1)), F.lit(BINS))
            return F.concat(F.array(h), F.array_repeat(F.lit(None).cast("long"), following - bin_of(h) - 1))

        first = F.array_repeat(F.lit(None).cast("long"), bin_of(F.get(held, F.lit(0))))
        return F.concat(first, F.flatten(F.transform(held, gap)))

    def borrow(held: Column, bins: Column) -> Column:
        def value(own: Column, i: Column) -> Column:
            probes = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
            # Past these probes the order goes on by a hash of both bins.
            rest = F.array_min(
                F.transform(held, lambda h: F.struct(F.xxhash64(i, bin_of(h)).alias("order"), h.alias("hash")))
            )["hash"]
            return F.coalesce(own, *probes, rest)

        return F.transform(bins, value)

    return let(least, lambda held: let(spread(held), lambda bins: borrow(held, bins)))


def fingerprint(text: Column) -> Column:
    """Packed fingerprint of a whole text, an array of 64-bit integers. Null
    counts as empty; equal texts have equal fingerprints."""

    def packed(bins: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(BINS // PER_INTEGER - 1)),
            lambda k: F.aggregate(
                F.slice(bins, k * PER_INTEGER + 1, F.lit(PER_INTEGER)),
                F.lit(0).cast("long"),
                lambda sum_, h: F.shiftleft(sum_, KEPT_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))),
            ),
        )

    return let(all_bins(filled_bins(shingle_hashes(F.coalesce(text, F.lit(""))))), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprints, 0 to 1."""

    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(LOW_BITS)))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda sum_, n: sum_ + n)
    return F.greatest(F.lit(0.0), (1 - differing / BINS - CHANCE) / (1 - CHANCE))


def written(packed: Column) -> Column:
    """A fingerprint as a hexadecimal text, one digit per bin."""
    return F.array_join(F.transform(packed, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row."""
    return df.select(id_col, fingerprint(F.col(text_col)).alias("fingerprint"))
