"""Secret scan: known credential shapes, and strings that pass a battery of randomness tests.

Three kinds of span have a shape of their own: an assignment to a secret's name
(``assign``), an access key id (``access``) and a long hexadecimal run (``hex``).  Other
long tokens are candidates (``random``): an encoding is inferred from their characters,
and three tests ask whether the symbols could have been drawn at random from it -- a
chi-squared test of uniform use, a runs test about the middle of the alphabet and the
correlation of neighbouring symbols.  Fisher's method combines the three.  Tokens without
a letter are numbers or rules and no candidates, nor are those of letters alone whose only
capitals begin words: fewer than one random key in 10,000 looks like either.

A candidate is dismissed as ordinary text only where its p-value stays significant under
the Benjamini-Hochberg procedure, carried out over the whole corpus within bands of
length, because short strings give weak tests.  So at most ``FALSE_DISMISSALS`` of the
dismissed tokens of any length are expected to be random after all.

Positions count code points, ends are exclusive.  Defined results: a NULL or empty text
has no spans.  Repeated rows get the same spans.  Columns other than doc_id and text are
never read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmos.llm.frames import documents, text_or_empty, written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kind, pattern and least characters, in the order in which spans of one start are listed.
# A shorter match still uses up its text.
SHAPES = (
    ("assign", ASSIGN, 0),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]{24,}+", 24),
    ("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", 20),
)
MIN_ASSIGNED = 6

# A digit, or capitals where ordinary words have none.
UNLIKE_WORDS = "[0-9]|[a-z][A-Z]|[A-Z]{2}"

# Symbols in order of value, by encoding; a token belongs to the first that has all its symbols.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
FALSE_DISMISSALS = 0.01
LENGTH_BANDS = (24, 32, 48, 64, 128)


def _version() -> Column:
    return F.xxhash64(text_or_empty("text"))


def shaped_spans(docs: DataFrame) -> DataFrame:
    """(version, kind, start, end, match) for every match of ``SHAPES`` in each distinct text.

    A text is split around its matches; the lengths of what lies between give the places."""
    text = text_or_empty("text")
    hits = [
        F.when(
            text.rlike(pattern),
            F.arrays_zip(
                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
            ),
        )
        for _, pattern, _ in SHAPES
    ]
    found = docs.select(_version().alias("version"), F.posexplode(F.array(*hits)).alias("kind", "hits")).where("hits is not null")
    in_order = Window.partitionBy("version", "kind").orderBy("pos")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in SHAPES]), F.col("kind") + 1)
    return (
        found.select("version", "kind", F.posexplode("hits").alias("pos", "hit"))
        .select("version", "kind", "pos", F.col("hit.match").alias("match"), F.col("hit.gap").alias("gap"))
        .distinct()
        .withColumn("start", F.sum("gap").over(in_order) + F.coalesce(F.sum(F.length("match")).over(before), F.lit(0)))
        .withColumn("end", F.col("start") + F.length("match"))
        .where(F.length("match") >= least)
        .where((F.col("kind") != 0) | (F.length(F.regexp_extract("match", ASSIGN, 2)) >= MIN_ASSIGNED))
        .select("version", "kind", "start", "end", "match")
    )


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation, error below 0.0002)."""
    bound = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * bound + 0.070565992 * bound * bound * bound))


def randomness(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``p``: the chance that random symbols of the inferred encoding look as uneven as ``match``."""
    body = F.rtrim(F.col("match"), F.lit("="))
    alphabet = F.coalesce(*[F.when(F.translate("body", a, "") == "", F.lit(a)) for a in ENCODINGS], F.lit(ENCODINGS[3] + "-_"))
    n, size = F.size("values").cast("double"), F.length("alphabet").cast("double")
    used = F.transform(F.split("alphabet", ""), lambda c: F.length("body") - F.length(F.replace("body", c)))
    squares = F.aggregate(used, F.lit(0.0), lambda s, x: s + x * x)
    freedom = size - 1
    # Wilson and Hilferty: the cube root of chi-squared over its freedom is nearly normal.
    uneven = (F.pow((squares * size / n - n) / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
    follow = F.slice("values", F.lit(2), F.size("values") - 1)
    lead = F.slice("values", F.lit(1), F.size("values") - 1)
    middle = F.floor(size / 2)
    changes = F.aggregate(F.zip_with(lead, follow, lambda a, b: ((a < middle) != (b < middle)).cast("double")), F.lit(0.0), lambda s, x: s + x)
    runs = F.abs(2 * changes - (n - 1)) / F.sqrt(n - 1)
    mean = (size - 1) / 2
    product = F.aggregate(F.zip_with(lead, follow, lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda s, x: s + x)
    serial = F.abs(product / ((size * size - 1) / 12)) / F.sqrt(n - 1)
    half = -(F.log(_upper_tail(uneven)) + F.log(2 * _upper_tail(runs)) + F.log(2 * _upper_tail(serial)))
    return (
        candidates.withColumn("body", body)
        .withColumn("alphabet", alphabet)
        .withColumn("values", F.transform(F.split("body", ""), lambda c: F.instr("alphabet", c) - 1))
        .withColumn("p", F.exp(-half) * (1 + half + half * half / 2))
        .drop("body", "alphabet", "values")
    )


def random_strings(candidates: DataFrame) -> DataFrame:
    """The ``candidates`` (with ``p``) not dismissed as ordinary text.

    P-values are ranked in steps of a twentieth of a power of ten, so the ranking needs
    one small row per step and band whatever the corpus holds."""
    band = F.size(F.filter(F.array(*map(F.lit, LENGTH_BANDS)), lambda x: x <= F.length("match")))
    stepped = candidates.withColumn("band", band).withColumn("step", F.floor(-20 * F.log10(F.greatest("p", F.lit(1e-300)))))
    counts = stepped.groupBy("band", "step").agg(F.count("*").alias("n"))
    smaller, whole = Window.partitionBy("band").orderBy(F.col("step").desc()), Window.partitionBy("band")
    significant = F.pow(F.lit(10.0), -F.col("step") / 20) <= FALSE_DISMISSALS * F.sum("n").over(smaller) / F.sum("n").over(whole)
    limits = counts.withColumn("significant", significant).groupBy("band").agg(F.min(F.when(F.col("significant"), F.col("step"))).alias("least"))
    return stepped.join(limits, "band").where(F.col("least").isNull() | (F.col("step") < F.col("least"))).drop("band", "step", "least", "p")


def secret_spans(docs: DataFrame) -> DataFrame:
    """(version, kind, start, end) of every secret; ``random`` ones only where no other span lies."""
    spans = written(shaped_spans(docs), "secret-spans")
    added = F.col("kind") == len(SHAPES) - 1
    order = Window.partitionBy("version").orderBy("start", "kind")
    reach = F.max(F.when(~added, F.col("end"))).over(order)
    following = F.min(F.when(~added, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    mixed = F.col("match").rlike("[A-Za-z]") & F.col("match").rlike(UNLIKE_WORDS)
    candidates = spans.withColumn("free", free).where(added & F.col("free") & mixed).drop("free")
    secrets = random_strings(randomness(candidates))
    return spans.where(~added).drop("match").union(secrets.select("version", "kind", "start", "end"))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row, ``spans`` listing (start, kind, end) in order."""
    by_text = secret_spans(docs).groupBy("version").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return docs.select("doc_id", _version().alias("version")).join(by_text, "version", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by shape, and the spans written as kind:start:end."""
    names = F.array(*[F.lit(kind) for kind, _, _ in SHAPES])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(SHAPES) - 1)
    return scan(documents(spark, folder)).select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
