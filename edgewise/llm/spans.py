"""Places of pattern matches in a text column, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaps(text: Column, pattern: str) -> Column:
    """The parts of the text between the matches of a pattern, one more than there are matches."""
    return F.split(text, pattern, -1)


def match_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Array of (start, end, value) for the leftmost non-overlapping matches; places count characters.

    A place is the total length of what stands before: the gaps between matches and the matches so far.
    The pattern may not match an empty string. value is the given group of the match.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.transform(gaps(text, pattern), F.length).alias("gap"), F.transform(hits, F.length).alias("size"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    kind = "array<struct<start:int,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    spans = F.aggregate(F.filter(parts, lambda p: p["size"].isNotNull()), start, lambda done, p: F.struct(
        (done["at"] + p["gap"] + p["size"]).alias("at"),
        F.concat(done["found"], F.array(F.struct((done["at"] + p["gap"]).alias("start"), (done["at"] + p["gap"] + p["size"]).alias("end"), p["value"].alias("value")))).alias("found")))
    return F.when(text.rlike(pattern), spans["found"]).otherwise(F.array().cast(kind))
