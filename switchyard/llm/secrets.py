"""Secret scan: known forms of credentials, and tokens that look random.

Everything runs as Spark expressions. Known forms are found by pattern. Other
long tokens take a battery of randomness tests over the alphabet of their
inferred encoding: chi-squared uniformity, runs above and below the middle, and
serial correlation. Ordinary long words take the same tests: those of the texts,
and joined common words for every length, since texts may hold few long ones. They
show how often a token of that length passes by chance, and so which tokens can be
reported at a bounded rate of false discoveries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from switchyard.llm.tables import saved

# Kinds in the order in which spans with the same start are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ASSIGNED = 6  # fewest characters of an assigned value
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
ENCODINGS = [  # what a token must match, and the alphabet it is then tested over
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
STEP, STEPS = 0.5, 60  # of the histogram of test results
COMMON = (
    "the of and to in is for that with this from are have not which will more about other their would these time people than first been could "
    "after only into over such year work between state most through system where before should number because during without against program "
    "question government company problem world information development business service different national important"
).split()
JOINED = 20_000  # names made of common words, for each size


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Where ``pattern`` matches: start and end in characters, kind, and the matched text."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    empty = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,rank:int,end:int,kind:string,match:string>>))")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    found = F.filter(F.aggregate(pairs, empty, add)["found"], lambda s: s["match"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(empty["found"])


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _codes(token: Column) -> Column:
    """The size of the alphabet of a token's encoding, and each character's number in it."""
    letters = F.rtrim(token, F.lit("="))
    alphabet = F.coalesce(*(F.when(token.rlike(p), F.lit(a)) for p, a in ENCODINGS))
    k = F.length(alphabet).cast("double")
    chars = F.split(letters, "")
    codes = F.transform(chars, lambda c: (F.position(c, alphabet) - 1).cast("double"))
    return F.struct(k.alias("k"), codes.alias("codes"))


def _departure(k: Column, codes: Column) -> Column:
    """How far characters are from random ones: the squared results of the three tests."""
    n = F.size(codes).cast("double")
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))
    chi = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    steps = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
    middle = (k - 1) / 2
    turns = F.size(F.filter(steps, lambda s: (s["a"] > middle) != (s["b"] > middle)))
    runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    product = F.aggregate(steps, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    serial = product / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.pow(F.greatest(chi, F.lit(0.0)), F.lit(2.0)) + F.pow(runs, F.lit(2.0)) + F.pow(serial, F.lit(2.0))


def _joined_words(spark: SparkSession) -> DataFrame:
    """Names such as identifiers and paths, made of common words, as short as each size allows."""
    sizes = F.explode(F.array(*(F.struct(F.lit(s).alias("size"), F.lit(math.ceil(2 ** (s / 2))).alias("length")) for s in range(6, 13))))
    names = spark.range(JOINED).select("id", sizes.alias("s")).select("id", "s.*")
    words, style, between = F.array(*map(F.lit, COMMON)), F.col("id") % 4, F.element_at(F.array(*map(F.lit, ["", "", "-", "_", "/"])), (F.col("id") % 5 + 1).cast("int"))
    picked = F.transform(F.sequence(F.lit(0), (F.col("length") / 2).cast("int")), lambda i: F.element_at(words, (F.pmod(F.xxhash64("id", "length", i), F.lit(len(COMMON))) + 1).cast("int")))
    picked = F.transform(picked, lambda w: F.when(style == 1, F.initcap(w)).when(style == 2, F.upper(w)).otherwise(w))
    joined = F.aggregate(picked, F.lit(""), lambda name, w: F.when(name == "", w).otherwise(F.concat(name, between, w)))
    return names.select(F.substring(joined, F.lit(1), F.col("length")).alias("token"))


def random_tokens(tokens: DataFrame, rate: float = 0.01) -> DataFrame:
    """The distinct values of ``token`` that are random, with at most ``rate`` false discoveries expected.

    Tokens are judged length by length. Those without a digit are held against
    names made of common words; those with a digit and a letter are held against
    these and the tokens without a digit that don't look random.
    """
    tokens = tokens.select("token").distinct().where("length(rtrim('=', token)) >= 8").withColumn("made", F.lit(False))
    tokens = tokens.union(_joined_words(tokens.sparkSession).withColumn("made", F.lit(True)))
    tokens = tokens.withColumn("word", ~F.col("token").rlike("[0-9]")).where("token rlike '[A-Za-z]'")
    tokens = tokens.withColumn("test", _codes(F.col("token")))
    tokens = tokens.withColumn("step", F.least(F.floor(_departure(F.col("test.k"), F.col("test.codes")) / STEP), F.lit(STEPS)).cast("int"))
    tokens = tokens.withColumn("size", F.least(F.floor(F.log2(F.length("token")) * 2), F.lit(12)).cast("int")).select("token", "made", "word", "size", "step")
    tokens = saved(tokens, "secret-tokens")
    # At most 13 sizes by 61 steps, whatever the number of tokens.
    bins = tokens.groupBy("size", "step").agg(
        F.count_if("made").alias("made"), F.count_if(~F.col("made") & F.col("word")).alias("words"), F.count_if(~F.col("word")).alias("others")
    )
    size = Window.partitionBy("size")
    upto = size.orderBy("step")

    def last(judged: str, ordinary: str) -> Column:
        chance = (F.sum(ordinary).over(upto) + 1) / (F.sum(ordinary).over(size) + 1)
        return F.when(chance * F.sum(judged).over(size) / F.greatest(F.sum(judged).over(upto), F.lit(1)) <= rate, F.col("step"))

    bins = bins.withColumn("limit", last("words", "made")).withColumn("last_word", F.coalesce(F.max("limit").over(size), F.lit(-1)))
    bins = bins.withColumn("ordinary", F.col("made") + F.when(F.col("step") > F.col("last_word"), F.col("words")).otherwise(0))
    bins = bins.withColumn("limit", last("others", "ordinary")).withColumn("last_other", F.coalesce(F.max("limit").over(size), F.lit(-1)))
    limits = bins.select("size", "last_word", "last_other").distinct()
    found = tokens.where("not made").join(F.broadcast(limits), "size")
    return found.where("step <= if(word, last_word, last_other)").select("token")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the known forms, and all spans.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms; ``base_sha256``
    is the hash of their list. ``spans`` lists them and the random tokens outside
    them as kind:start:end, comma-joined, by start and then kind; positions are in
    characters, the end exclusive. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = {kind: _spans(text, p, kind, i) for i, (kind, p) in enumerate(PATTERNS.items())}
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.filter(kinds["assign"], lambda s: F.length(F.regexp_extract(s["match"], PATTERNS["assign"], 1)) >= ASSIGNED).alias("assign"),
        kinds["access"].alias("access"),
        kinds["hex"].alias("hex"),
        F.when(text.rlike(TOKEN), _spans(text, TOKEN, "random", len(PATTERNS))).otherwise(F.array()).alias("tokens"),
    )
    found = found.withColumn("base", F.concat("assign", "access", "hex"))
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    found = saved(found.withColumn("tokens", free).where("doc_id is not null").dropDuplicates(["doc_id"]), "secret-spans")
    tokens = found.select("doc_id", F.explode("tokens").alias("span"))
    random = random_tokens(tokens.select(F.col("span.match").alias("token")))
    more = tokens.join(random, F.col("span.match") == F.col("token")).groupBy("doc_id").agg(F.collect_list("span").alias("more"))
    everything = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))
    return found.join(more, "doc_id", "left").select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(everything).alias("spans"),
    )


def mask(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of what ``spans``, as ``secret_spans`` lists them, cover."""
    places = F.transform(F.split(spans, ","), lambda s: F.struct(F.split(s, ":")[1].cast("int").alias("start"), F.split(s, ":")[2].cast("int").alias("end")))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(places, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
