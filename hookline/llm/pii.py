"""Find personal data: strict patterns always count, boosted trees judge looser forms.

Strict patterns give mail addresses, IP addresses, card and phone numbers. Loose
ones propose much more: addresses spelled out or spaced, IPv6, cards and phone
numbers in groups of any kind. Their spans may overlap, and one number may be
proposed as several kinds. Gradient-boosted trees judge each proposal by format
and neighbouring words, with a threshold for each kind.

The trees learn from labelled findings, or else from the corpus itself: valid
strict matches, rewritten in looser forms, are right as their kind and wrong as
any other. Matches that fail a checksum or range are wrong, as are dates, times
and addresses without a domain's ending.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.spans import SPANS, context, matches, overlaps
from hookline.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Parts are possessive where giving characters back can't help, so that long runs need no recursion.
STRICT = (
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[ -]?+[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
AT = r"(?: ?[\[({<]at[\])}>] ?| ?@ ?| at (?=[a-z0-9-]{1,63} dot ))"
DOT = r"(?:\.| ?[\[({<](?:\.|dot)[\])}>] ?| dot )"
LOOSE = (
    rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{AT}[a-z0-9-]{{1,63}}(?:{DOT}[a-z0-9-]{{1,63}}){{1,5}}",
    rf"(?i)(?<![\w:.])(?:(?:[0-9a-f]{{0,4}}:){{2,7}}[0-9a-f]{{0,4}}|[0-9]{{1,3}}(?:(?: ?\. ?|{DOT})[0-9]{{1,3}}){{3}})(?![\w:])",
    r"(?<![0-9])(?:[0-9]{4}(?:[ ./_-]{0,3}[0-9]{4}){3}|[0-9]{4}[ ./_-]{0,3}[0-9]{6}[ ./_-]{0,3}[0-9]{5})(?![0-9])",
    r"(?<![\w.,+-])(?:[0-9]{7,15}|(?:\([0-9]{1,5}\) ?|[0-9]{1,5}[ ./-]{1,2})[0-9]{2,8}(?:[ ./-]{1,2}[0-9]{2,8}){0,4})(?![0-9])",
)
# A text without this can't match the strict or the loose pattern of an IP address, card or phone number.
NEEDS = (r"[0-9]\.[0-9]", r"[0-9][ -]?[0-9]", r"\+[0-9]")
LOOSE_NEEDS = (r":[0-9A-Fa-f]{0,4}:|[0-9] ?(?:[\[({<.]|[Dd][Oo][Tt] )", "[0-9]{4}", "[0-9][0-9) ./-]")
SPELLED = ("@", "at)", "at]", "at}", "at>", "AT)", "AT]", " dot ", " DOT ")  # one of these stands in every loose mail address
# Words before a span that speak for its kind.
HINTS = (
    r"(?i)\b(e-?mail|mail|contact|write|reply|correo|courriel)\b",
    r"(?i)\b(ip|ipv[46]|host|server|address|client|login)\b",
    r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\b",
    r"(?i)\b(phone|tel|telefon|call|mobile|fax|dial|sms|whatsapp)\b",
)
# Endings of mail domains: countries and the common general ones.
ENDING = r"(?i)(?<![a-z0-9-])(?:[a-z]{2}|app|biz|com|dev|edu|gov|info|int|mil|name|net|org)$"
AROUND = 24
MOST_WEIGHT = 300.0  # of all valid or all failed matches of a kind together, so that no kind drowns the others
PRECISION = 0.95  # of what a kind's threshold lets through, on examples left out of training
FEATURES = ("kind", "sound", "hinted", "digits", "letters", "groups", "last", "dots", "dashes", "spaces", "slashes", "colons", "brackets", "touching", "amount")


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _by_kind(kind: Column, values: list[Column]) -> Column:
    return F.when(kind == 0, values[0]).when(kind == 1, values[1]).when(kind == 2, values[2]).otherwise(values[3])


def _luhn(found: Column) -> Column:
    return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))


def _valid(kind: Column, found: Column) -> Column:
    """Whether a strict match passes the ranges and checksum of its kind."""
    return _by_kind(kind, [F.lit(True), found.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"), _luhn(found), F.length(_digits(found)).between(9, 15)])


def _placed(text: Column, patterns: tuple[str, ...], needed: list[Column]) -> Column:
    """Matches of each pattern, where what it needs is there, as ``span, before, after``."""
    none = F.array().cast(SPANS)
    found = F.concat(*[F.coalesce(F.when(n, matches(text, p, k)), none) for k, (p, n) in enumerate(zip(patterns, needed))])
    return F.transform(found, lambda s: F.struct(s.alias("span"), *[c.alias(n) for c, n in zip(context(text, s, AROUND), ("before", "after"))]))


def _features(kind: Column, found: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the trees see of a proposal, each as double."""
    count = lambda p: F.regexp_count(found, F.lit(p))
    parts = F.regexp_replace(found, "[^0-9]+", ".")
    six = found.rlike(r"(?i)^([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}$") | (found.rlike(r"(?i)^[0-9a-f:]{6,}$") & (count("::") == 1) & ~found.contains(":::") & (count("(?i)[0-9a-f]+") >= 2))
    sound = [found.rlike(ENDING), six | (~found.contains(":") & parts.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")), _luhn(found), F.length(_digits(found)).between(7, 15)]
    values = (
        kind, _by_kind(kind, sound), _by_kind(kind, [before.rlike(h) for h in HINTS]), F.length(_digits(found)), count("[A-Za-z]"), count("[0-9]+"),
        F.length(F.regexp_extract(found, "([0-9]+)$", 1)), count(r"\."), count("-"), count(" "), count("/"), count(":"), count(r"[(\[]"),
        before.rlike(r"[\w][ .-]?$") & before.rlike(r"[0-9][ .-]?$") | after.rlike(r"^[ .-]?[0-9]"), before.rlike(r"[$€£#=] ?$") | after.rlike(r"^ ?[%°€$£]"),
    )
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in zip(FEATURES, values)}


def looser(kind: Column, found: Column) -> Column:
    """A strict match as people also write it, in an array of forms that the loose patterns propose."""
    groups = lambda by: F.regexp_replace(_digits(found), "(.{4})(?=.)", f"$1{by}")
    spelled = lambda at, dot: F.regexp_replace(F.regexp_replace(found, r"\.(?=[^@]*$)", dot), "@", at)
    home = F.regexp_replace(found, r"^\+[0-9]{1,3}[ .-]?", "")
    six = F.regexp_replace(F.md5(found), "(.{4})(?=.)", "$1:")
    return _by_kind(kind, [
        F.array(spelled(" at ", " dot "), spelled(" (at) ", "."), spelled(" @ ", ".")),
        F.array(F.replace(found, F.lit("."), F.lit("[.]")), F.replace(found, F.lit("."), F.lit(" . ")), F.when(_valid(kind, found), six).otherwise(F.substring(six, 1, 14)), F.when(_valid(kind, found), F.concat(F.substring(six, 1, 9), F.lit("::1"))).otherwise(F.substring(six, 1, 9))),
        F.array(groups("."), groups("  "), groups("/")),
        F.array(home, F.concat(F.lit("0"), _digits(home)), F.regexp_replace(home, "[ ()-]+", "/")),
    ])


def _examples(tried: DataFrame) -> DataFrame:
    """``kind, found, before, after, truth, weight`` from all strict matches ``key, kind, start, found, before, after``."""
    spark = tried.sparkSession
    tried = tried.withColumn("valid", _valid(F.col("kind"), F.col("found")))
    counts = {(r["kind"], r["valid"]): r["count"] for r in tried.groupBy("kind", "valid").count().collect()}
    weight = F.lit(1.0)
    for (kind, valid), count in counts.items():
        weight = F.when((F.col("kind") == kind) & (F.col("valid") == valid), min(1.0, MOST_WEIGHT / count)).otherwise(weight)
    forms = tried.select("kind", "valid", "before", "after", weight.alias("weight"), F.explode(looser(F.col("kind"), F.col("found"))).alias("found"))
    judged = lambda as_kind: F.when(F.col("valid"), as_kind == F.col("kind")).when(as_kind == F.col("kind"), F.lit(False))
    right = forms.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.struct(k.alias("kind"), judged(k).alias("truth")))).alias("as"), "found", "before", "after", "weight")
    # Words that only read like an address end in no domain.
    unended = forms.where("valid and kind = 0").select("kind", F.concat("found", F.lit("word")).alias("found"), "before", "after", F.lit(False).alias("truth"), "weight")
    day = F.timestamp_seconds(F.col("id") * 7_654_321)
    dates = spark.range(200).select(F.explode(F.array(*[F.date_format(day, p) for p in ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "HH:mm:ss", "yyyyMMdd", "yyyy-MM-dd HH")])).alias("found"))
    wrong = dates.select(F.explode(F.array(*map(F.lit, range(1, 4)))).alias("kind"), "found", F.lit(" ").alias("before"), F.lit(" ").alias("after"), F.lit(False).alias("truth"), F.lit(1.0).alias("weight"))
    return right.select("as.kind", "found", "before", "after", "as.truth", "weight").where("truth is not null").unionByName(unended).unionByName(wrong)


def _judged(proposals: DataFrame, examples: DataFrame) -> DataFrame | None:
    """Proposals that the trained trees accept, with ``chance``; None without examples of both labels."""
    place = [F.col(c) for c in ("kind", "found", "before", "after")]
    assembler = VectorAssembler(inputCols=[f"features.{name}" for name in FEATURES], outputCol="vector")
    measures = F.struct(*[value.alias(name) for name, value in _features(*place).items()]).alias("features")
    # Stored as numbers, so that no round of training reads the texts again. Many examples measure the same; they become one row.
    measured = examples.select("kind", measures, F.col("truth").cast("int").alias("label"), (F.pmod(F.xxhash64("found"), F.lit(4)) == 0).alias("held_out"), "weight")
    known = stored(measured.groupBy("kind", "features", "label", "held_out").agg(F.sum("weight").alias("weight")))
    if known.where("not held_out").select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=10, maxDepth=5, seed=3).fit(assembler.transform(known.where("not held_out")))
    chance = vector_to_array("probability")[1]
    steps = trees.transform(assembler.transform(known.where("held_out"))).groupBy("kind", F.floor(chance * 20).alias("step")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("step")).collect()
    least = []
    for kind in range(len(KINDS)):
        right = every = 0
        lowest = 0.95
        for row in (r for r in steps if r["kind"] == kind):
            right, every = right + row["right"], every + row["all"]
            if right >= PRECISION * every:
                lowest = min(lowest, max(row["step"] / 20, 0.5))
        least.append(F.lit(lowest))
    return trees.transform(assembler.transform(proposals.select("key", "span", "kind", measures))).withColumn("chance", chance).where(F.col("chance") >= _by_kind(F.col("kind"), least))


def find_personal_data(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Personal data in each text as spans.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id,
    strict, spans``: arrays of ``start, kind, end, found`` in order of start,
    then kind, where ``kind`` is a place in KINDS. ``strict`` has the pattern
    matches, ``spans`` also what the trees accept; of accepted spans that overlap,
    the likeliest stays. ``findings`` are labelled examples (``kind, found,
    before, after, truth``) to learn from instead of the corpus. Null and empty
    texts have none; repeated rows are searched each; an empty table gives an
    empty result.
    """
    text = F.col("text")
    # Most texts hold no digit, and one look for it is much cheaper than the patterns.
    digit = text.rlike("[0-9]")
    needed = [text.contains("@"), *[digit & text.rlike(n) for n in NEEDS]]
    loosely = [reduce(Column.__or__, [text.contains(x) for x in SPELLED]), *[digit & text.rlike(n) for n in LOOSE_NEEDS]]
    found = stored(docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", _placed(text, STRICT, needed).alias("tried"), _placed(text, LOOSE, loosely).alias("loose")))
    none = F.array().cast(SPANS)
    valid = F.sort_array(F.transform(F.filter("tried", lambda t: _valid(t["span"]["kind"], t["span"]["found"])), lambda t: t["span"]))
    # Stored once more, as validity would else be checked again for each proposal.
    scanned = stored(found.select("key", "doc_id", F.coalesce(valid, none).alias("strict"), "tried", "loose"))
    strict = scanned.select("key", "doc_id", "strict")

    each = lambda name: scanned.select("key", "strict", F.explode(name).alias("p")).select("key", "strict", "p.span", "p.span.*", "p.before", "p.after")
    open_ones = each("loose").where(~F.exists("strict", lambda s: overlaps(s, F.col("span")))).drop("strict")
    accepted = _judged(open_ones, _examples(each("tried").drop("strict")) if findings is None else findings.withColumn("weight", F.lit(1.0)))
    if accepted is None:
        return strict.select("doc_id", "strict", F.col("strict").alias("spans"))
    ranked = F.sort_array(F.collect_list(F.struct("chance", "span")), asc=False)
    apart = lambda kept, p: F.when(F.exists(kept, lambda s: overlaps(s, p["span"])), kept).otherwise(F.concat(kept, F.array(p["span"])))
    added = accepted.groupBy("key").agg(ranked.alias("ranked")).select("key", F.aggregate("ranked", none, apart).alias("added"))
    both = F.sort_array(F.concat("strict", F.coalesce("added", none)))
    return strict.join(added, "key", "left").select("doc_id", "strict", both.alias("spans"))


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts by kind, spans as text, and their number."""
    named = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(named, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.transform("strict", lambda s: F.get(named, s["kind"]))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in KINDS]
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", *counts, F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))
