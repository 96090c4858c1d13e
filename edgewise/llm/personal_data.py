"""Replacement of personal data by surrogates of the same type and form.

E-mail addresses, phone numbers, card numbers, IPv4 addresses and names after a form of address are found
in every text. Each distinct one gets a surrogate derived from a secret key: letters become letters of the
same case and script, digits become digits, and names keep to their gender. The same entity has the same
surrogate everywhere. Surrogates of the whole corpus are checked against each other and against the
entities, and those that collide are derived anew, so that different entities stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.spans import gaps
from edgewise.operators.saved import SavedTables

_LATIN, _CYRILLIC, _GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
_WOMEN, _MEN = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Госпожа", "Κυρία"), ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
#: Endings by script that make a surrogate name a woman's or a man's.
_ENDINGS = {_LATIN: ("ina", "er"), _CYRILLIC: ("ова", "ов"), _GREEK: ("ου", "ης")}
#: A capitalised word with its hyphens and apostrophes, but without a genitive s, or an initial before another one.
_NAME = r"(?:\p{Lu}\.(?=\x20\p{Lu})|\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!s(?!\p{L}))\p{L}[\p{L}\p{M}]*+)*+)"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\p{L}\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "phone abroad": r"(?<![\p{L}\d+])\+[1-9](?:(?:[\x20./-]|\x20?\(|\)[\x20-]?)?\d){7,14}(?!\d)",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\p{L}\d])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join((*_WOMEN, *_MEN))})\.?\x20{_NAME}(?:\x20{_NAME})*+",
}
ENTITY = "|".join(PATTERNS.values())
_FORM = rf"^(?:{'|'.join((*_WOMEN, *_MEN))})\.?\x20"


def _number(*parts: Column | str) -> Column:
    """64 digits that look random, drawn from the secret key and the entity."""
    return F.translate(F.sha2(F.concat_ws("\x1f", *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256), "abcdef", "314159")


def _redrawn(value: Column, number: Column) -> Column:
    """The value with its letters and digits moved on in their alphabets by the digits of the number."""

    def one(letter: Column, i: Column) -> Column:
        shift = F.substr(number, F.pmod(i * 2, F.lit(62)) + 1, F.lit(2)).cast("int")
        out = F.when(letter.rlike("[0-9]"), F.pmod(letter.cast("int") + shift, F.lit(10)).cast("string"))
        for script in (_LATIN, _CYRILLIC, _GREEK):
            for letters in (script, script.upper()):
                at = F.position(letter, F.lit(letters))
                out = out.when(at > 0, F.substr(F.lit(letters), F.pmod(at + shift, F.lit(len(letters))) + 1, F.lit(1)))
        return out.otherwise(letter)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _longer(kind: Column, number: Column, turn: Column) -> Column:
    """What a surrogate gets on top when shorter ones ran out: with every further turn, two more letters or digits."""
    size = F.greatest((turn - 2) * 2, F.lit(0))
    digits = _redrawn(F.repeat(F.lit("0"), size), F.reverse(number))
    return F.when(size == 0, "").when(kind.isin("name", "email"), _redrawn(F.repeat(F.lit("a"), size), F.reverse(number))) \
        .when(kind == "address", F.concat(F.lit(":"), digits)).otherwise(digits)


def _surrogate(kind: Column, value: Column, woman: Column, number: Column, more: Column) -> Column:
    local, host = F.substring_index(value, "@", 1), F.substring_index(F.substring_index(value, "@", -1), ".", 1)
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}(?!\d)|[17]|\d\d)[ .-]?", 0)
    octets = [(F.pmod(F.substr(number, F.lit(1 + 5 * i), F.lit(5)).cast("int"), F.lit(254)) + 1).cast("string") for i in range(4)]
    stem = _redrawn(F.regexp_replace(value, r"(?<=\p{L}{2})\p{L}{1,2}$", ""), number)
    ending = F.lit("")
    for script, (hers, his) in _ENDINGS.items():
        ending = F.when(F.lower(value).rlike(f"^[{script}]"), F.when(woman, hers).otherwise(his)).otherwise(ending)
    out = F.when(kind == "email", F.concat(_redrawn(local, number), more, F.lit("@"), _redrawn(host, F.reverse(number)), F.lit(".example.com"))) \
        .when(kind == "phone", F.concat(country, _redrawn(F.substr(value, F.length(country) + 1), number))) \
        .when(kind == "address", F.concat_ws(".", *octets)).when(kind == "card", _redrawn(value, number)).otherwise(F.concat(stem, ending))
    return F.when(kind == "email", out).otherwise(F.concat(out, more))


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(value, surrogate) for each distinct value; no surrogate is used twice or is itself a value.

    A form of address before a name stays, and the name after it is one entity for each gender.
    """
    tables = SavedTables(entities.sparkSession, "surrogates")
    v = F.col("value")
    kind = F.when(v.contains("@"), "email").when(v.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address").when(v.rlike(_FORM), "name") \
        .when(v.rlike(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$"), "card").otherwise("phone")
    form = F.when(kind == "name", F.regexp_extract(v, _FORM, 0)).otherwise("")
    named = tables.save(entities.select("value").distinct().select("value", kind.alias("kind"), form.alias("form"), F.substr(v, F.length(form) + 1).alias("core"),
                                                                  F.regexp_replace(form, r"[. ]", "").isin(*_WOMEN).alias("woman")))
    cores = named.select("kind", "core", "woman").distinct().withColumn("turn", F.lit(0))
    while True:
        number = _number(secret, F.col("kind"), F.col("core"), F.col("woman").cast("string"), F.col("turn").cast("string"))
        more = _longer(F.col("kind"), number, F.col("turn"))
        drawn = tables.save(cores.withColumn("surrogate", _surrogate(F.col("kind"), F.col("core"), F.col("woman"), number, more)))
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("core", "woman")).alias("first"), F.count("*").alias("n")).where("n > 1").select("surrogate", "first")
        taken = named.select(F.col("core").alias("surrogate")).distinct().withColumn("taken", F.lit(True))
        clash = F.coalesce("taken", F.lit(False)) | F.coalesce(F.col("first") != F.struct("core", "woman"), F.lit(False))
        judged = tables.save(drawn.join(first, "surrogate", "left").join(taken, "surrogate", "left").select("kind", "core", "woman", "turn", "surrogate", clash.alias("clash")))
        if judged.where("clash").isEmpty():
            break
        cores = judged.select("kind", "core", "woman", (F.col("turn") + F.col("clash").cast("int")).alias("turn"))
    return named.join(judged, ["kind", "core", "woman"]).select("value", F.concat("form", "surrogate").alias("surrogate"))


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """docs with its columns, every entity in the text replaced by its surrogate, and n_replaced.

    The result depends on the secret, the entities and nothing else. Each row counts on its own, so keys may
    be null or repeat. A null text stays null. A column named n_replaced is replaced.
    """
    tables, docs = SavedTables(docs.sparkSession, "personal-data"), docs.drop("n_replaced")
    row, has = "row of the text", F.coalesce(F.col(text).rlike(ENTITY), F.lit(False))
    own = tables.save(docs.where(has).withColumn(row, F.monotonically_increasing_id()))
    found = tables.save(own.select(row, F.posexplode(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).alias("place", "value")))
    named = found.join(surrogates(found, secret), "value").groupBy(row) \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "surrogate"))), lambda s: s["surrogate"]).alias("surrogates of the text"))
    new = F.col("surrogates of the text")
    rebuilt = F.array_join(F.transform(gaps(F.col(text), ENTITY), lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), "")
    changed = own.join(named, row).withColumn(text, rebuilt).withColumn("n_replaced", F.size(new).cast("long"))
    return docs.where(~has).withColumn("n_replaced", F.lit(0).cast("long")).union(changed.select(*docs.columns, "n_replaced"))


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data, under this data set's own key."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.conf.get("edgewise.surrogate.secret", "documents"))
