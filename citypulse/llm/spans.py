"""Pattern matches with their positions, as column expressions.

Spark's regular-expression functions return matched texts without positions.  Here each
match is enclosed in two control characters, the text is split at the first of them,
and the running sum of the pieces' lengths gives the positions, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"
CONTEXT_CHARS = 40
SUM_BLOCK = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of the value, which is evaluated once however often body uses it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def _block_sums(values: Column) -> Column:
    first = F.array(F.lit(0).cast("int"))
    sums = F.aggregate(values, first, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
    return F.slice(sums, 2, F.greatest(F.size(sums) - 1, F.lit(0)))


def running_sum(values: Column) -> Column:
    """Sums of the first 1, 2, ... values of a non-empty array<int>, block by block.

    A fold that extends an array copies it each time, so one fold over everything
    would take time with the square of the number of values.
    """
    def in_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / SUM_BLOCK).cast("int"))
        return F.transform(starts, lambda b: _block_sums(F.slice(values, b * SUM_BLOCK + 1, F.lit(SUM_BLOCK))))

    def with_earlier(blocks: Column) -> Column:
        last = F.transform(blocks, lambda b: F.element_at(b, -1))
        before = F.concat(F.array(F.lit(0).cast("int")), _block_sums(last))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)),
                                    lambda block, base: F.transform(block, lambda x: x + base)))

    return bound(bound(values, in_blocks), with_earlier)


def _matches(pieces: Column, ends: Column) -> Column:
    """The matches that open all pieces but the first, given where each piece ends."""
    def match(piece: Column, i: Column) -> Column:
        body = F.substring_index(piece, CLOSE, 1)
        return F.struct(F.get(ends, i).alias("start"), (F.get(ends, i) + F.length(body)).alias("end"),
                        body.alias("text"),
                        F.substring(F.get(pieces, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))

    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    return F.when(F.size(pieces) > 1, F.transform(F.slice(pieces, 2, F.size(pieces) - 1), match)).otherwise(none)


def of_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of the kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def with_matches(df: DataFrame, text: str, patterns: dict[str, tuple[str, str | None]]) -> DataFrame:
    """df with one array column for each name in patterns: name -> (pattern, needed).

    An element is a match: start and end (code points, end exclusive), text, and before,
    the last characters in front of it.  Matches are leftmost and don't overlap.  A text
    without the pattern needed, a cheap necessary condition, is not searched.  A null
    text has no matches.
    """
    plain = F.translate(F.col(text), OPEN + CLOSE, OTHER * 2)
    marked = {}
    for name, (pattern, needed) in patterns.items():
        pieces = F.split(F.regexp_replace(plain, F.lit(pattern), F.lit(f"{OPEN}$0{CLOSE}")), OPEN)
        marked[name] = F.when(F.col(text).rlike(needed), pieces) if needed else pieces
    sums = {f"{name} ends": running_sum(F.transform(
        F.col(name), lambda x, i: F.length(x) - F.when(i > 0, 1).otherwise(0))) for name in patterns}
    found = {name: _matches(F.col(name), F.col(f"{name} ends")) for name in patterns}
    return df.withColumns(marked).withColumns(sums).withColumns(found).drop(*sums)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
