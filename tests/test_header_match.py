"""Pairs of missing and unexpected headers against all ways to pair them."""

import random
from itertools import permutations

import pytest
from quayside.plans import vendor


def _all_ways(distances):
    names, columns = len(distances), len(distances[0])
    ways = []
    for way in set(permutations([*range(columns), *[columns] * names], names)):
        pairs = [(i, c) for i, c in enumerate(way) if c < columns]
        if all(distances[i][c] is not None for i, c in pairs):
            ways.append((-len(pairs), sum(distances[i][c] for i, c in pairs), way))
    return [None if c == columns else c for c in min(ways)[2]]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_header_repairs(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"

    def edits(a, b):
        a, b = a.strip(" ").lower(), b.strip(" ").lower()
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
        return row[-1] if row[-1] * 3 <= max(len(a), len(b)) else None

    unexpected = {r.file_id: r.unexpected for r in vendor.unexpected_columns(spark, tables).collect()}
    want = set()
    for r in vendor.missing_headers(spark, tables).collect():
        if r.file_id in unexpected:
            found = unexpected[r.file_id]
            distances = [[edits(m, u) for u in found] for m in r.missing]
            for i, c in enumerate(_all_ways(distances)):
                if c is not None:
                    want.add((r.file_id, r.missing[i], found[c], distances[i][c]))
    repairs = vendor.header_repairs(spark, tables)
    got = [tuple(r) for r in repairs.collect()]
    assert set(got) == want and len(got) == len(want) == repairs.count()
