"""Secrets in texts, told apart by who else has them.

Every candidate is looked up in the whole corpus: in how many repositories and with how many owners its
value stands. A key that many owners have is an example from a manual; one that a single owner has looks
live. Long opaque strings without any keyword count as secrets only on that evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.spans import match_spans
from edgewise.operators.saved import SavedTables

#: Kinds in the order of the report: pattern, group that holds the value, and the value's least length.
BASE_KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: A run of 32 or more letters, digits, - and _ that has a capital, a small letter and a digit.
OPAQUE = r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{32,}"


def _of_kind(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    spans = F.filter(match_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _found(text: Column) -> Column:
    """Array of (start, kind number, end, value) of all candidates in a text."""
    kinds = [*BASE_KINDS.values(), (OPAQUE, 0, 32)]
    long_hex = F.when(text.rlike(f"[0-9a-f]{{{BASE_KINDS['hex'][2]}}}"), text).otherwise("")  # short runs are everywhere
    return F.array_sort(F.concat(*[_of_kind(long_hex if pattern == BASE_KINDS["hex"][0] else text, n, pattern, group, least)
                                   for n, (pattern, group, least) in enumerate(kinds)]))


def _count(number: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*BASE_KINDS, "opaque")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "lang", widely: int = 3) -> DataFrame:
    """Per document: key, base and spans (arrays of start, kind, end, value), n_specific and n_copied.

    base holds the matches of BASE_KINDS; spans adds opaque strings whose value fewer than `widely`
    owners have. n_specific and n_copied count base matches whose value has fewer, or at least, so many
    owners. A repository is an owner's name with the repository column. Nulls count as empty texts or
    names. Keys are expected to be unique. Further columns are not read.
    """
    tables = SavedTables(docs.sparkSession, "secrets")
    who = F.coalesce(F.col(owner).cast("string"), F.lit(""))
    found = tables.save(docs.select(F.col(key).alias("key"), who.alias("owner"), F.concat_ws("/", who, F.col(repository).cast("string")).alias("repository"),
                                    F.coalesce(F.col(text), F.lit("")).alias("text")).select("key", "owner", "repository", _found(F.col("text")).alias("found")))
    each = found.where(F.size("found") > 0).select("key", "owner", "repository", F.explode("found").alias("s")).withColumn("hash", F.sha2("s.value", 256))
    places = each.groupBy("hash", "owner", "repository").agg(F.count("*").alias("n"))  # a hot value is summed up before it moves
    spread = places.groupBy("hash", "owner").agg(F.count("*").alias("n")).groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = each.join(spread, "hash").groupBy("key").agg(
        F.array_sort(F.collect_list(F.when((F.col("s.kind") < len(BASE_KINDS)) | (F.col("owners") < widely), F.col("s")))).alias("spans"),
        F.count_if((F.col("s.kind") < len(BASE_KINDS)) & (F.col("owners") < widely)).alias("n_specific"),
        F.count_if((F.col("s.kind") < len(BASE_KINDS)) & (F.col("owners") >= widely)).alias("n_copied"))
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("key", base.alias("base")).join(judged, "key", "left").select(
        F.col("key").alias(key), "base", F.coalesce("spans", "base").alias("spans"), F.coalesce("n_specific", F.lit(0)).alias("n_specific"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, and how many of them only few sources have."""
    out = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [_count(n).alias(f"n_{kind}") for n, kind in enumerate(BASE_KINDS)]
    return out.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), "n_specific", "n_copied")
