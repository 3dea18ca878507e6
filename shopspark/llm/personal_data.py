"""Find personal data in whole texts with Spark's own functions and boosted trees.

Exact patterns with checks (number ranges, the Luhn digit) find e-mail addresses,
IP addresses, card and phone numbers; these always count. Generators with high
recall propose further spans, which may overlap: credentials after a name such as
``password=``, long codes, phone numbers without a country code, disguised e-mail
addresses, bank account and social security numbers, IPv6 addresses. Boosted trees judge each proposal by its format and the words before
it, and a threshold set on examples apart from training selects what to redact.

Patterns start at the beginning of a run of matching characters and give nothing
back once matched, so even very long texts take linear time.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: Exact kinds in order, each with its pattern.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of proposals, each with its pattern.
PROPOSED = {
    "credential": r"(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api_?key|key)\x20?[:=]\x20?[\"']?[^\s\"',;]{6,}+",
    "code": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+)] |[0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "hidden_email": r"(?<![\w.])[\w.]{2,}+\x20?[\[(]\x20?at\x20?[\])]\x20?[\w.]{2,}+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "social_security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "ipv6": r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}+(?::[0-9A-Fa-f]{1,4}){1,6}+)(?![0-9A-Za-z:])",
    "national_phone": r"(?<![0-9A-Za-z+/.-])\(?0[0-9]{1,4}\)?[\x20/-][0-9]{2,8}(?:[\x20-][0-9]{2,4}){0,4}+(?![0-9A-Za-z])",
}
KINDS = [*EXACT, *PROPOSED]
#: Characters before a proposal that count as its context.
CONTEXT = 24
#: Share of harmless examples that may be selected.
FALSE_SHARE = 0.002
EXAMPLES = 6000

FEATURES = ["length", "digits", "upper", "lower", "switches", "signs", "named", "introduced", "at", "account"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(
        places,
        F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 1, F.substring(digits, -i, 1).cast("int")).otherwise(
            F.substring(digits, -i, 1).cast("int") * 2 % 10 + F.floor(F.substring(digits, -i, 1).cast("int") / 5).cast("int")
        ),
    )
    return total % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """The checks that a match of an exact pattern must pass."""
    size = F.length(_digits(value))
    parts = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
    small = F.forall(parts, lambda x: (F.length(x) < 3) | (F.length(x) == 3) & (x <= "255"))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(size.between(12, 19), luhn(_digits(value))).otherwise(False))
        .when(kind == "phone", size.between(9, 15))
        .otherwise(True)
    )


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern in order, with the length and the end of the text between them."""
    rule = F.lit(pattern)
    between = F.split(text, pattern, -1)
    found = F.transform(
        F.regexp_extract_all(text, rule, F.lit(0)),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(between, i)).alias("gap"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"), m.alias("value"),
        ),
    )
    some = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(pattern)
    return F.when(some, found).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,before:string,value:string>>"))


def _described(spans: DataFrame) -> DataFrame:
    """Add the features of proposals: their format, and the words before them."""
    v, size = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    share = lambda pattern: F.regexp_count(v, F.lit(pattern)) / size
    return spans.withColumns(
        {
            "length": F.length(v).cast("double"),
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "lower": share("[a-z]"),
            "switches": F.regexp_count(v, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")).cast("double"),
            "signs": share(r"[^A-Za-z0-9\s]"),
            "named": v.rlike("(?i)^(password|passwd|pwd|secret|token|api_?key|key)").cast("double"),
            "introduced": F.col("before").rlike(r"(?i)(call|phone|tel|mobile|mail|contact|card|account|login|user|id|key|token|secret)\S*\W*$").cast("double"),
            "account": v.rlike(r"^[A-Z]{2}[0-9]{2}[\x20A-Z0-9]{11,}$").cast("double"),
            "at": v.rlike(r"(?i)[\[(]\s?at\s?[\])]|@").cast("double"),
        }
    )


def examples(spark: SparkSession) -> DataFrame:
    """Made-up spans of either class, spelled by hashes: ``before``, ``value``, ``label``."""
    rows = spark.range(EXAMPLES).select("id", F.md5(F.col("id").cast("string")).alias("h"), F.pmod(F.xxhash64("id"), F.lit(10**10)).cast("string").alias("d"))
    pad = F.lpad("d", 10, "7")
    cut = lambda a, b: F.substring("h", a, b)
    digits = lambda a, b: F.substring(pad, a, b)
    joined = lambda *parts: F.concat(*(F.lit(x) if isinstance(x, str) else x for x in parts))
    word = F.translate(cut(1, 14), "0123456789", "aeioulnrst")
    size = 12 + F.col("id") % 21
    code = F.substring("h", F.lit(1), size.cast("int"))
    phone = joined(digits(1, 3), "-", digits(4, 3), "-", digits(7, 4))
    chosen = joined(F.substring(word, 1, 6), digits(1, 4))  # a password as people choose them
    private = [
        joined("password=", code), joined('token = "', code), joined("api_key: ", code), F.upper(F.translate(code, "0123456", "ghkmnpq")), code,
        joined("password=", chosen), joined("pwd: ", chosen), joined("secret=", F.initcap(cut(1, 11))), phone, joined("(", digits(1, 3), ") ", F.substring(phone, 5, 8)),
        joined(F.substring(word, 1, 6), " [at] ", F.substring(word, 7, 6), ".com"),
        joined("DE", digits(1, 2), " ", digits(1, 4), " ", digits(5, 4), " ", digits(3, 4), " ", digits(2, 4), " ", digits(9, 2)),
        joined("FR", digits(1, 10), digits(2, 8), F.upper(F.substring(word, 1, 1)), digits(4, 6)),
        joined("GB", digits(1, 2), F.upper(F.substring(word, 1, 4)), digits(1, 10), digits(3, 4)),
        joined(digits(1, 3), "-", digits(4, 2), "-", digits(6, 4)), joined("2001:db8:", cut(1, 4), ":", cut(5, 4), "::", cut(9, 4)),
        joined("0", digits(1, 3), " ", digits(4, 7)), joined("06 ", digits(1, 2), " ", digits(3, 2), " ", digits(5, 2), " ", digits(7, 2)), joined("030/", digits(1, 8)),
    ]
    harmless = [
        joined("key: ", word), joined("secret: ", word), joined("token: ", F.substring(word, 1, 7)), joined("password: ", F.substring(word, 1, 9)),
        joined(word, "2"), joined(F.initcap(word), "2024"), joined(F.substring(word, 1, 9), F.substring("d", 1, 3)),
        joined(F.substring(word, 1, 6), " (at) ", F.substring(word, 7, 3)), joined("Version", F.substring("d", 1, 6)),
        joined("0", digits(1, 1), " ", digits(2, 2)), joined("0", digits(1, 1), "-", digits(2, 2)), joined("0", digits(1, 1), "/", digits(2, 2), " ", digits(4, 2)),
    ]
    # What stands before says little for itself: both classes are introduced alike.
    chance = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int") + 1
    before = F.element_at(F.array(*map(F.lit, ["call ", "the ", "login ", "of ", "contact: ", "on "])), chance(6, 1))
    label = F.col("id") % 2
    value = F.when(label == 1, F.element_at(F.array(*private), chance(len(private), 2))).otherwise(F.element_at(F.array(*harmless), chance(len(harmless), 2)))
    return rows.select("id", before.alias("before"), value.alias("value"), label.cast("double").alias("label"))


def _vectors(spans: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_described(spans))


def fit_judge(labelled: DataFrame) -> tuple[GBTClassificationModel, float]:
    """Boosted trees for ``labelled(id, before, value, label)``, and the score from which to redact."""
    rows = _vectors(labelled.coalesce(1)).select("id", "features", "label").persist()
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(rows.filter("id % 5 > 1"))
    harmless = model.transform(rows.filter("id % 5 <= 1 and label = 0")).select(vector_to_array("probability")[1].alias("p"))
    limit = harmless.agg(F.percentile("p", 1 - FALSE_SHARE)).first()[0]
    rows.unpersist()
    return model, max(0.5, limit or 0.5)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, judge: GBTClassificationModel, limit: float) -> DataFrame:
    """Per row of ``docs(id, text)``: counts of the exact kinds, and all spans.

    Returns ``id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``exact`` and
    ``spans``; spans count characters from 0, their end is exclusive. Selected
    proposals that lie within another span are dropped; others stay whole, even if
    an exact span, such as a card number in a long key, lies within them. Null and empty texts
    hold nothing. Ids may repeat or be null.
    """
    stages = Stages(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.concat(*(_matches(text, kind, p) for kind, p in (EXACT | PROPOSED).items()))
    rows = stages.write(docs.select(F.monotonically_increasing_id().alias("row"), "id", found.alias("found")))
    matches = rows.filter(F.size("found") > 0).select("row", F.inline("found"))
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap").cast("long") + F.length("value")).over(so_far)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    placed = matches.select("row", "kind", "before", "value", rank.alias("rank"), (end - F.length("value")).alias("start"), end.alias("end"))
    exact = placed.filter(F.col("rank") < len(EXACT)).filter(_valid(F.col("kind"), F.col("value"))).withColumn("p", F.lit(2.0))
    judged = judge.transform(_vectors(placed.filter(F.col("rank") >= len(EXACT)))).withColumn("p", vector_to_array("probability")[1]).filter(F.col("p") >= limit)
    columns = ["row", "p", "rank", "start", "end"]
    spans = exact.select(columns).unionByName(judged.select(columns))
    by_start = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("p"), "rank")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    kept = spans.withColumn("reach", F.coalesce(reach, F.lit(-1))).filter((F.col("end") > F.col("reach")) | (F.col("p") == 2.0))
    span = F.struct("start", "rank", "end")
    summed = kept.groupBy("row").agg(
        *(F.count_if(F.col("rank") == i).alias(f"n_{kind}") for i, kind in enumerate(EXACT)),
        F.collect_list(F.when(F.col("rank") < len(EXACT), span)).alias("exact"),
        F.collect_list(span).alias("all"),
    )
    none = F.lit(0).cast("long")
    return rows.select("row", "id").join(summed, "row", "left").select(
        "id", *(F.coalesce(f"n_{kind}", none).alias(f"n_{kind}") for kind in EXACT),
        F.coalesce(_joined(F.col("exact")), F.lit("")).alias("exact"), F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"),
    )


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = find_personal_data(docs, *fit_judge(examples(spark)))
    return found.select(
        F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone", F.sha2("exact", 256).alias("base_sha256"), "spans"
    )
