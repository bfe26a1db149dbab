"""Order-independent document fingerprints that can be updated piece by piece.

A text is the multiset of its paragraphs (lines), each also cut into
phrases of a few words so that short texts have many pieces.  A phrase ends
after certain letters, so an edit changes only the phrases that it touches.
Every piece is hashed to a wide vector, and a fingerprint is the sum of these
vectors, each place modulo a power of two.  Sums do not depend on order, and a piece is added to or taken out of a
fingerprint without the text it came from.

Most places are narrow lanes of 0 and 1.  They are random signs once centred, so the inner product of two
fingerprints estimates how many pieces two texts share (standard error about
0.09 of the larger text).

Four lanes are packed in a 64-bit integer.  The last integers are sums of whole
hashes, which tell texts apart however often a piece is repeated, and the number
of pieces.

Defined cases: a null text counts as an empty one; an empty text is one empty
paragraph; repeated paragraphs count as often as they occur; texts of any
length are summed whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHIFTS = range(16)      # lanes taken from each quarter of a 64-bit hash
SEEDS = (17, 4099)      # one 64-bit hash per seed
LANE_MODULUS = 1 << 14  # each lane counts modulo this power of two
ONES = 0x0001000100010001
LANE_MASK = (LANE_MODULUS - 1) * ONES
WORDS = len(SHIFTS) * len(SEEDS)
LANES = 4 * WORDS
SUM_MODULUS = 1 << 62   # for the sums of whole hashes and the number of pieces

PHRASE_END = r"\n|(?<=[.!?,aou]) "


def _shifts() -> Column:
    return F.array(*[F.lit(at) for at in SHIFTS])


def _pieces(text: Column) -> Column:
    """All paragraphs and all phrases of a text."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(F.split(whole, "\n"), F.split(whole, PHRASE_END))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``array<bigint>``."""
    hashes = F.transform(_pieces(text), lambda piece: F.struct(
        *[F.xxhash64(F.lit(seed), piece).alias(f"h{k}") for k, seed in enumerate(SEEDS)]))

    def add(total: Column, piece: Column) -> Column:
        def part(k: int) -> Column:
            return F.zip_with(total[f"s{k}"], _shifts(), lambda acc, at: (
                acc + F.call_function("shiftright", piece[f"h{k}"], at)
                .bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(LANE_MASK)))

        def whole(k: int) -> Column:
            return (total[f"t{k}"] + piece[f"h{k}"].bitwiseAND(F.lit(SUM_MODULUS - 1))).bitwiseAND(
                F.lit(SUM_MODULUS - 1))
        return F.struct(*[part(k).alias(f"s{k}") for k in range(len(SEEDS))],
                        *[whole(k).alias(f"t{k}") for k in range(len(SEEDS))],
                        (total["n"] + 1).alias("n"))

    zero = F.array(*[F.lit(0).cast("long") for _ in SHIFTS])
    sums = [f"t{k}" for k in range(len(SEEDS))] + ["n"]
    start = F.struct(*[zero.alias(f"s{k}") for k in range(len(SEEDS))],
                     *[F.lit(0).cast("long").alias(name) for name in sums])
    return F.aggregate(hashes, start, add, lambda total: F.concat(
        *[total[f"s{k}"] for k in range(len(SEEDS))], F.array(*[total[name] for name in sums])))


def _placewise(left: Column, right: Column, rule: Callable[[Column, Column, int], Column]) -> Column:
    """Combine two fingerprints by ``rule``, given both places and what adds nothing to them."""
    def part(start: int, length: int, mask: int, nothing: int) -> Column:
        return F.zip_with(F.slice(left, start, length), F.slice(right, start, length),
                          lambda a, b: rule(a, b, nothing).bitwiseAND(F.lit(mask)))
    return F.concat(part(1, WORDS, LANE_MASK, LANE_MODULUS * ONES),
                    part(WORDS + 1, len(SEEDS) + 1, SUM_MODULUS - 1, SUM_MODULUS))


def insert(left: Column, right: Column) -> Column:
    """The fingerprint of both texts' pieces together."""
    return _placewise(left, right, lambda a, b, _: a + b)


def remove(left: Column, right: Column) -> Column:
    """The fingerprint left when the pieces of ``right`` are taken out of ``left``."""
    return _placewise(left, right, lambda a, b, nothing: a + F.lit(nothing) - b)


def to_text(value: Column) -> Column:
    """A fingerprint as fixed-width hexadecimal text."""
    return F.array_join(F.transform(value, lambda v: F.lpad(F.hex(v), 16, "0")), "")


def signs(value: Column) -> Column:
    """The centred lanes of a fingerprint: sums of +1 and -1, one per lane."""
    half = LANE_MODULUS // 2

    def quarter(k: int) -> Column:
        def centred(word: Column) -> Column:
            lane = F.shiftright(word, 16 * k).bitwiseAND(F.lit(LANE_MODULUS - 1))
            return F.pmod(2 * lane - F.element_at(value, -1) + half,
                          F.lit(LANE_MODULUS)) - half
        return F.transform(F.slice(value, 1, WORDS), centred)
    return F.concat(*[quarter(k) for k in range(4)])


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of pieces in common, 0 to 1, from two ``signs`` columns."""
    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")),
                           F.lit(0.0), lambda total, x: total + x)
    size = product(left, left) + product(right, right)
    return F.when(left == right, 1.0).when(size == 0, 0.0).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * product(left, right) / size)))
