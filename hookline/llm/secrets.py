"""Find credentials in texts: broad patterns propose, a random forest removes false alarms.

Candidates are values assigned to a credential's name, whatever their length
and characters, keys with a known prefix, and long runs of letters and digits.
Format and place settle many of them: a known key, or a value that a credential's
name is given, is a secret; what reads like words, paths, dates or numbers isn't.
A random forest learns from these, or from labelled findings, and judges the
others by length, changes between letters, digits and cases, how much reads
like words, and the words before.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.spans import context, matches, overlaps
from hookline.llm.storage import small_side, stored

PASSWORD = r"(?:passphrase|passw(?:or)?d|pwd)"
NAMES = rf"(?:{PASSWORD}|api[_-]?key|access[_-]?key|auth(?!or)|credential|private[_-]?key|secret|token)"
# Between the start of a name and the value given to it.
GIVEN = r"""s?(?:[_-]?(?:base|key|string|value))*[0-9]*["']?\s{0,9}(?:=>|:=|[=:])\s{0,9}"""
ASSIGNED = rf"(?i:{NAMES}{GIVEN})"
# A quoted value up to its closing quote, or else one up to white space without the sentence's punctuation.
VALUE = r"""(?:"(?:[^"\\\r\n]++|\\.)++|'(?:[^'\\\r\n]++|\\.)++|[^\s"'](?:\S*[^\s"'.,;:)\]}>])?)"""
KNOWN = (
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{36,}+|github_pat_[A-Za-z0-9_]{22,}+|glpat-[A-Za-z0-9_-]{20,}+|xox[abeoprs]-[A-Za-z0-9-]{10,}+"
    r"|sk-[A-Za-z0-9_-]{20,}+|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}+|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)"
)
RUN = r"[A-Za-z0-9_+/-]{12,}+={0,2}"
ANY = f"{ASSIGNED}|{KNOWN}|{RUN}"
# Masks, variables and calls that stand where a value would.
PLACEHOLDER = r"^[*.•_xX-]+$|^[<$%{\[]|^[A-Za-z_][A-Za-z0-9_.]*[(\[]"
AROUND = 32
SAMPLE = 20_000  # labelled findings learned from, at most about so many
REDACTED = "[secret]"
FEATURES = ("length", "changes", "digits", "wordlike", "distinct", "path", "named", "assigned", "quoted")


def candidates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, start, end, found, before, after`` for each value that may be a credential; none overlap."""
    text = F.col("text")

    def value(s: Column) -> Column:
        found = F.regexp_replace(s["found"], f"^{ASSIGNED}[\"']?", "")
        return F.struct((s["end"] - F.length(found)).alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), found.alias("found"))

    apart = lambda spans, others: F.filter(spans, lambda s: ~F.exists(others, lambda o: overlaps(s, o)))
    # A quoted sentence with a key in it is no value; the key counts.
    given = F.filter(F.transform(matches(text, ASSIGNED + VALUE, 0), value), lambda s: (F.length(s["found"]) > 0) & ~(s["found"].rlike(r"\s") & s["found"].rlike(f"{KNOWN}|{RUN}")))
    runs = F.filter(matches(text, RUN, 0), lambda s: s["found"].rlike("[0-9]") | (F.length(s["found"]) >= 16))
    rows = docs.where(text.rlike(ANY)).select(key, "text", given.alias("given"), matches(text, KNOWN, 0).alias("known"), runs.alias("runs"))
    rows = rows.select(key, "text", "runs", F.concat("given", apart(F.col("known"), F.col("given"))).alias("sure"))
    rows = rows.select(key, "text", F.explode(F.concat("sure", apart(F.col("runs"), F.col("sure")))).alias("span"))
    before, after = context(text, F.col("span"), AROUND)
    return rows.select(key, "span.start", "span.end", "span.found", before.alias("before"), after.alias("after"))


def features(found: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the forest sees of a candidate, each as double."""
    size = F.length(found)
    share = lambda pattern: F.regexp_count(found, F.lit(pattern)) / size
    wordlike = F.length(F.array_join(F.regexp_extract_all(found, F.lit("[A-Z]?[a-z]{4,}|[A-Z]{5,}"), F.lit(0)), "")) / size
    values = (
        size,
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        share("[0-9]"),
        wordlike,
        F.size(F.array_distinct(F.split(found, ""))) / size,
        (before.rlike(r"[/.~]$") | found.rlike("/[a-z]+/")).cast("int"),
        before.rlike(f"(?i){NAMES}").cast("int"),
        before.rlike(r"""[=:]\s*["']?$""").cast("int"),
        (before.rlike("""["']$""") & after.rlike("""^["']""")).cast("int"),
    )
    return {name: value.cast("double") for name, value in zip(FEATURES, values)}


def settled(found: Column, before: Column, after: Column) -> Column:
    """1 for a secret, 0 for a harmless value, null where format and place don't settle it."""
    wordlike = features(found, before, after)["wordlike"]
    end = r"""["']?$"""
    named, password = before.rlike(ASSIGNED + end), before.rlike(f"(?i:{PASSWORD}{GIVEN}){end}")
    quoted = before.rlike("""["']$""") & after.rlike("""^["']""")
    digit, spaced = found.rlike("[0-9]"), found.rlike(r"\s")
    harmless = (wordlike >= 0.6) | found.rlike(r"^(\p{Lu}?\p{Ll}*|\p{Lu}+|[0-9TZ\s.,:/_+-]+)$")
    given = named & ~spaced & ((password & (quoted | digit)) | (digit & ~harmless))
    return F.when(found.rlike(KNOWN), 1).when(named & found.rlike(PLACEHOLDER), 0).when(given, 1).when(harmless & ~(named & quoted), 0)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5, key: str = "doc_id") -> DataFrame:
    """Credentials in each text.

    Takes ``text`` and the column ``key``, ``doc_id`` by default (other columns
    are ignored), and returns ``key, start, end, found, probability``, positions
    in code points. ``findings`` are labelled candidates (``found, before, after,
    secret``); the forest then judges every candidate, else those that aren't
    settled. If all examples have one label, that label decides. Null and empty
    texts hold none; repeated rows are searched each; an empty table gives an
    empty result.
    """
    place = [F.col(c) for c in ("found", "before", "after")]
    every = stored(candidates(docs, key).withColumn("secret", settled(*place) if findings is None else F.lit(None).cast("int")))
    labelled = (every if findings is None else findings).where("secret is not null")
    total = max(labelled.count(), 1)
    sample = labelled.where(F.pmod(F.xxhash64("found", "before"), F.lit(total)) < SAMPLE).select(F.col("secret").cast("int").alias("secret"), *place)
    if findings is None:
        # Elsewhere the same key has no name before it, and another one is shorter.
        bare = sample.where("secret = 1").select("secret", F.explode(F.array("found", F.substring("found", 1, 20))).alias("found"), F.lit("").alias("before"), F.lit("").alias("after"))
        sample = sample.unionByName(bare.where(F.length("found") >= 12))
    sample = stored(sample)
    counts = {r["secret"]: r["count"] for r in sample.groupBy("secret").count().collect()}
    shown = [key, "start", "end", "found", "probability"]
    sure = F.col("secret").cast("double")
    if len(counts) < 2:
        return every.withColumn("probability", F.coalesce(sure, F.lit(float(1 in counts)))).where(F.col("probability") >= threshold).select(*shown)
    vectors = lambda df: VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(df.withColumns(features(*place)))
    # Rare secrets weigh as much as the many harmless runs.
    weight = F.when(F.col("secret") == 1, 1 / counts[1]).otherwise(1 / counts[0]) * sum(counts.values())
    forest = RandomForestClassifier(labelCol="secret", featuresCol="vector", weightCol="weight", numTrees=30, maxDepth=6, seed=5).fit(vectors(sample.withColumn("weight", weight)))
    judged = forest.transform(vectors(every)).withColumn("probability", F.coalesce(sure, vector_to_array("probability")[1]))
    return judged.where(F.col("probability") >= threshold).select(*shown)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each found credential replaced by REDACTED; all rows and columns stay.

    Null and empty texts stay as they are. Equal texts are redacted alike, whatever
    their ids; an id may be null.
    """
    # Findings go back to their text by its digest, so that only they are stored.
    digest = F.when(F.col("text").rlike(ANY), F.sha2("text", 256))
    found = find_secrets(docs.select(digest.alias("digest"), "text"), key="digest")
    found = stored(found.groupBy("digest").agg(F.sort_array(F.collect_set(F.struct("start", "end", "found")), asc=False).alias("secrets")))
    # From the last one to the first, so that earlier places stay right.
    placed = F.aggregate("secrets", F.col("doc.text"), lambda t, s: F.overlay(t, F.lit(REDACTED), s["start"] + 1, s["end"] - s["start"]))
    # A long one may stand elsewhere in the text too; a short one could be part of any word.
    long = F.filter("secrets", lambda s: (F.length(s["found"]) >= 8) & s["found"].rlike("[0-9]"))
    clean = F.aggregate(long, placed, lambda t, s: F.replace(t, s["found"], F.lit(REDACTED)))
    joined = docs.select(F.struct(*docs.columns).alias("doc"), digest.alias("digest")).join(small_side(found), "digest", "left")
    redacted = F.coalesce(clean, "doc.text")
    return joined.select(*[redacted.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the ``documents`` table."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
