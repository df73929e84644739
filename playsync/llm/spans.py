"""Positions of pattern matches in texts, as built-in column functions.

Positions count code points from 0; ends are exclusive.  A span is a struct
``(start, kind, end)``, where ``kind`` is the position in a tuple of kind names,
so that sorting spans orders them by start and then by kind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int>"
NO_SPANS = f"array<{SPAN}>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern, leftmost first and without overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, pattern: str, found: Column) -> Column:
    """``found`` (the matches of ``pattern``) as structs ``(start, end, value)``.

    What lies between the matches comes from splitting at the same pattern;
    adding up the lengths of both gives the positions.
    """
    gaps = F.split(text, pattern, -1)
    both = F.arrays_zip(F.transform(F.slice(gaps, 1, F.size(found)), F.length).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def step(acc: Column, item: Column) -> Column:
        begin = acc["at"] + item["gap"]
        end = begin + F.length(item["value"])
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), item["value"].alias("value")))).alias("out"))

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.size(found) > 0, F.aggregate(both, start, step, lambda acc: acc["out"])).otherwise(empty)


def as_spans(places: Column, kind: int) -> Column:
    """Located matches as spans of one kind."""
    return F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(kind).alias("kind"),
                                                  p["end"].alias("end")))


def of_kind(spans: Column, kind: int) -> Column:
    """How many of ``spans`` have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by ``mark(span)``; overlapping spans become one."""
    merged = F.aggregate(F.array_sort(spans), F.array().cast(NO_SPANS), lambda acc, s: F.when(
        (F.size(acc) > 0) & (s["start"] < F.get(acc, F.size(acc) - 1)["end"]),
        F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
            F.get(acc, F.size(acc) - 1)["start"].alias("start"), F.get(acc, F.size(acc) - 1)["kind"].alias("kind"),
            F.greatest(s["end"], F.get(acc, F.size(acc) - 1)["end"]).alias("end"))))
    ).otherwise(F.concat(acc, F.array(s))))
    done = F.aggregate(merged, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
                       lambda acc, s: F.struct(s["end"].alias("at"), F.concat(acc["out"], F.array(
                           F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), mark(s))).alias("out")),
                       lambda acc: F.concat(F.array_join(acc["out"], ""),
                                            F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
