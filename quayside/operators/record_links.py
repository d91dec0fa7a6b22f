"""Records that are probably one person, without labelled examples.

Two records are compared if at least two of three facts agree: the mail
address, the birth date and the beginning of the name. Each comparison gives a
pattern: whether name, date and address are equal, close, other or missing.

How often unrelated people agree is counted over random pairs. How often records
of one person agree, and how many such pairs there are, is learned from the
candidates by expectation-maximisation. That needs only the number of pairs
with each pattern, so it runs over at most 64 rows, whatever the data's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER, CLOSE, EQUAL, MISSING = range(4)
FACTS = ("name", "born", "email")

#: Letters of a name that must agree, and edits that leave a text close.
START = 3
EDITS = 2
#: Random pairs for each record, from which chance agreement is counted.
RANDOM_PAIRS = 16
#: Records of a block that are compared with the whole block in one group.
SLICE = 1000


def probable_links(records: DataFrame) -> DataFrame:
    """(left_id, right_id, match_probability) of each pair of records that is
    more likely one person than two.

    ``records`` has employee_id (unique), employee_name, date_of_birth and email.
    Missing facts count neither for nor against a pair; blank texts are missing.
    """
    people = _prepared(records).checkpoint()
    number = people.count()
    pairs = candidate_pairs(people).checkpoint()
    chance = _counts(random_pairs(people, number))
    probability = match_probabilities(_counts(pairs), chance, number * (number - 1) / 2)
    rows = [(pattern, p) for pattern, p in probability.items() if p > 0.5]
    likely = people.sparkSession.createDataFrame(rows, "pattern int, match_probability double")
    return pairs.join(F.broadcast(likely), "pattern").select("left_id", "right_id", "match_probability")


def _prepared(records: DataFrame) -> DataFrame:
    def text(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    return records.where("employee_id is not null").select(
        F.col("employee_id").alias("id"),
        text("employee_name").alias("name"),
        F.col("date_of_birth").alias("born"),
        text("email").alias("email"),
        F.substring(text("employee_name"), 1, START).alias("start"),
        # Written once here and not for every pair.
        F.col("date_of_birth").cast("string").alias("born_text"),
    )


# --- pairs -----------------------------------------------------------------------

#: Facts that agree within a block. A pair is taken from the first that it shares.
BLOCKS = (("email", "start"), ("born", "start"), ("email", "born"))


def _agree(facts: tuple[str, ...]) -> Column:
    same = F.lit(True)
    for fact in facts:
        same = same & F.coalesce(F.col(f"l.{fact}") == F.col(f"r.{fact}"), F.lit(False))
    return same


def candidate_pairs(people: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """(left_id, right_id, pattern) of each pair that shares a block, once.

    A large block is cut into slices, each compared with the whole block by a
    group of its own, so that no task holds all pairs of a block.
    """
    keys = [
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(i).alias("rule"), F.col(a).cast("string").alias("a"),
                                                                   F.col(b).cast("string").alias("b")))
        for i, (a, b) in enumerate(BLOCKS)
    ]
    blocked = people.select(F.struct("*").alias("person"), F.explode(F.array_compact(F.array(*keys))).alias("block"))
    sizes = blocked.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sliced = blocked.join(sizes.select("block", F.ceil(F.col("n") / slice_size).alias("slices")), "block")
    left = sliced.select("block", F.pmod(F.xxhash64("person.id"), "slices").alias("slice"), F.col("person").alias("l"))
    right = sliced.select("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"),
                          F.col("person").alias("r"))
    first_shared = (
        F.when(_agree(BLOCKS[0]), 0).when(_agree(BLOCKS[1]), 1).otherwise(2)
    )
    pairs = left.join(right, ["block", "slice"]).where((F.col("l.id") < F.col("r.id")) & (F.col("block.rule") == first_shared))
    return pairs.select(F.col("l.id").alias("left_id"), F.col("r.id").alias("right_id"), pattern().alias("pattern"))


def random_pairs(people: DataFrame, number: int) -> DataFrame:
    """The patterns of some pairs for each record, drawn by hash. Pairs that
    share a block are left out, as many of them are one person."""
    groups = max(1, number // RANDOM_PAIRS)

    def dealt(side: str, seed: int) -> DataFrame:
        return people.select(F.struct("*").alias(side), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)).alias("group"))

    unrelated = ~(_agree(BLOCKS[0]) | _agree(BLOCKS[1]) | _agree(BLOCKS[2]))
    pairs = dealt("l", 1).join(dealt("r", 2), "group").where((F.col("l.id") != F.col("r.id")) & unrelated)
    return pairs.select(pattern().alias("pattern"))


def pattern() -> Column:
    """How name, birth date and address of ``l`` and ``r`` compare, as one
    number with a digit of base 4 for each."""

    def level(fact: str, close: Column) -> Column:
        left, right = F.col(f"l.{fact}"), F.col(f"r.{fact}")
        return (
            F.when(left.isNull() | right.isNull(), MISSING).when(left == right, EQUAL).when(close, CLOSE).otherwise(OTHER)
        )

    def few_edits(fact: str, edits: int) -> Column:
        return F.levenshtein(F.col(f"l.{fact}"), F.col(f"r.{fact}"), edits) >= 0

    next_day = F.abs(F.datediff("l.born", "r.born")) == 1
    levels = (
        level("name", few_edits("name", EDITS)),
        level("born", next_day | few_edits("born_text", 1)),
        level("email", few_edits("email", EDITS)),
    )
    return levels[0] * 16 + levels[1] * 4 + levels[2]


def _counts(pairs: DataFrame) -> dict[int, int]:
    return {r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()}


# --- learning ----------------------------------------------------------------------

def _levels(code: int) -> tuple[int, int, int]:
    return code // 16, code // 4 % 4, code % 4


def _rates(weights: dict[int, float]) -> list[list[float]]:
    """Per fact, the share of each level among pairs where it isn't missing.
    Half a pair is added to each, as none seen doesn't mean impossible."""
    rates = []
    for fact in range(len(FACTS)):
        seen = [0.5, 0.5, 0.5]
        for code, weight in weights.items():
            if (level := _levels(code)[fact]) != MISSING:
                seen[level] += weight
        rates.append([s / sum(seen) for s in seen])
    return rates


def match_probabilities(
    candidates: dict[int, int], chance: dict[int, int], all_pairs: float, steps: int = 200
) -> dict[int, float]:
    """The probability that pairs of each pattern are one person, from the number of
    candidates and of random pairs with each. Pairs that are no candidates
    count as two persons."""
    by_chance = _rates(chance)
    same = [[0.05, 0.15, 0.8] for _ in FACTS]
    matches = sum(candidates.values()) / 2
    found: dict[int, float] = {}
    for _ in range(steps):
        before = found
        found = {}
        for code in candidates:
            one, two = matches, max(all_pairs - matches, 0.5)
            for fact, level in enumerate(_levels(code)):
                if level != MISSING:
                    one, two = one * same[fact][level], two * by_chance[fact][level]
            found[code] = one / (one + two)
        weights = {code: n * found[code] for code, n in candidates.items()}
        matches, same = sum(weights.values()), _rates(weights)
        if before and max(abs(found[c] - before[c]) for c in found) < 1e-9:
            break
    return found
