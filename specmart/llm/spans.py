"""Places of pattern matches in texts, found with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add one array per pattern: ``start, end, value, before`` of each match.

    Matches are leftmost and do not overlap; places count code points from 0, the end
    exclusive; ``before`` is the text since the match before.  Splitting a text at its
    matches gives the stretches between them, whose lengths add up to the places.
    """
    names = list(patterns)
    has = {name: F.col(text).rlike(patterns[name]) for name in names}
    parts = rows.withColumns(
        {f"_{name}_found": F.when(has[name], F.regexp_extract_all(text, F.lit(patterns[name]), F.lit(0))) for name in names}
    ).withColumns({f"_{name}_between": F.when(F.col(f"_{name}_found").isNotNull(), F.split(text, patterns[name], -1)) for name in names})
    return parts.withColumns({name: _places(f"_{name}_found", f"_{name}_between") for name in names}).drop(
        *(f"_{name}_{part}" for name in names for part in ("found", "between"))
    )


_MATCH = "array<struct<start:int,end:int,value:string,before:string>>"


def _places(found: str, between: str) -> Column:
    pairs = F.arrays_zip(F.col(found).alias("value"), F.slice(between, F.lit(1), F.size(found)).alias("before"))

    def step(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["before"])
        match = F.struct(
            start.alias("start"),
            (start + F.length(pair["value"])).alias("end"),
            pair["value"].alias("value"),
            pair["before"].alias("before"),
        )
        return F.concat(done, F.array(match)).cast(_MATCH)

    none = F.array().cast(_MATCH)
    return F.when(F.col(found).isNull(), none).otherwise(F.aggregate(pairs, none, step))


def as_spans(matches: Column, order: int, kind: str) -> Column:
    """Matches as ``place, kind, start, end`` (``place``: the kind's rank in outputs)."""
    return F.transform(
        matches,
        lambda m: F.struct(
            F.lit(order).alias("place"), F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")
        ),
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
