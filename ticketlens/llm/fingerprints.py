"""Homomorphic fingerprints: sums of vectors hashed from a text's paragraphs.

A fingerprint is the sum of one wide vector for each paragraph, modulo powers of two, so it does not
depend on the order of paragraphs, and a paragraph is inserted or deleted by adding or subtracting its
vector (M. Bellare and D. Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). A vector has

* eight 32-bit lanes hashed from the whole paragraph, which decide whether texts are equal, and
* 64 lanes that count, for the hash of every run of up to three words, which bits are set. Texts that
  share most runs have similar counts, so these lanes tell how alike two texts are. Two lanes share a
  long; a text has fewer than 2^31 bytes, and so fewer runs than either lane can count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EQUAL_HASHES = 4
LANE_BITS = 32
LANE_MASK = 1 + (1 << LANE_BITS)
LOW = 0xFFFFFFFF
SUMS = [f"s{i}" for i in range(2 * EQUAL_HASHES + LANE_BITS)] + ["runs"]


def fingerprint_sums(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The lane sums of every `text`, grouped by `keys`; other columns are dropped."""
    paragraphs = texts.select(*keys, F.explode(F.split("text", "\n")).alias("paragraph"))
    words = F.split("paragraph", " ")
    runs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"), F.slice(words, 3, F.size(words)).alias("c"))
    rows = paragraphs.select(*keys, "paragraph", F.posexplode(runs).alias("at", "run")) \
        .select(*keys, "paragraph", "at", F.xxhash64("run.a", "run.b", "run.c").alias("h"))
    equal = []
    for seed in range(EQUAL_HASHES):
        whole = F.when(F.col("at") == 0, F.xxhash64(F.lit(seed), "paragraph")).otherwise(0)
        equal += [F.sum(whole.bitwiseAND(LOW)), F.sum(F.shiftrightunsigned(whole, 32))]
    alike = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(LANE_MASK)) for i in range(LANE_BITS)]
    return rows.groupBy(*keys).agg(*[s.alias(name) for s, name in zip([*equal, *alike, F.count("*")], SUMS, strict=True)])


def fingerprint_text() -> Column:
    """The fingerprint as hexadecimal digits, from the columns of fingerprint_sums."""
    fixed = lambda name, mask, width: F.lpad(F.lower(F.hex(F.col(name).bitwiseAND(mask))), width, "0")
    n = 2 * EQUAL_HASHES
    return F.concat(*[fixed(s, LOW, 8) for s in SUMS[:n]], *[fixed(s, (1 << 63) - 1, 16) for s in SUMS[n:-1]])


def likeness_lanes() -> Column:
    """How far each lane's count is from half of all runs."""
    return F.array(*[2 * F.shiftright(F.col(s), i * LANE_BITS).bitwiseAND(LOW) - F.col("runs") for s in SUMS[2 * EQUAL_HASHES:-1] for i in range(2)])


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two texts' lanes, 0 to 1: near the share of word runs that they have in common."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    product = lambda x, y: total(F.zip_with(x, y, lambda p, q: p.cast("double") * q))
    norm = F.sqrt(product(a, a) * product(b, b))
    return F.when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / norm))).otherwise((a == b).cast("double"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row. A null text counts as empty; equal texts have equal prints."""
    keyed = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return fingerprint_sums(keyed, ["doc_id", "row"]).select("doc_id", fingerprint_text().alias("fingerprint"))


def _ranges(docs: DataFrame) -> list[int]:
    """Ids at which ranges of about equal numbers of documents begin, the smallest id first."""
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / n for i in range(1, n)], 20 * n)).first()
    return sorted({row[0], *row[1]}) if row[0] is not None else []


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edit replaces the last quarter of a text's characters by as many from the start of the next
    document, by ascending doc_id; the first follows the last. Repeated ids stand side by side. A null
    text counts as empty; rows without an id are left out, and other columns are ignored.

    Texts are dealt out once, by ranges of ids. The first document of a range also goes to the range
    before it, so that every document meets its successor.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    begins = _ranges(docs)
    if not begins:
        begins = [0]
    bounds = F.array(*map(F.lit, begins))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(begins).bit_length()))])
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= F.col("doc_id"), at + step).otherwise(at))
    last = len(begins) - 1
    before = F.when(F.get(bounds, F.col("own")) == F.col("doc_id"), F.when(F.col("own") > 0, F.col("own") - 1).otherwise(last))
    places = F.array(F.struct(F.col("own").alias("range"), F.lit(0).alias("guest")), F.struct(before.alias("range"), F.lit(1).alias("guest")))
    dealt = docs.withColumn("own", own).select("doc_id", "text", F.inline(places)).where("range is not null")

    order = Window.partitionBy("range").orderBy("guest", "doc_id")
    n = F.length("text")
    edit = F.concat(F.substring(F.col("text"), F.lit(1), n - F.floor(n / 4).cast("int")), F.substring(F.lead("text").over(order), F.lit(1), F.floor(n / 4).cast("int")))
    edited = dealt.withColumn("edited", F.coalesce(edit, F.lit(""))).withColumn("row", F.monotonically_increasing_id())
    sha = F.sha2("edited", 256)
    kept = ["range", "guest", "doc_id", "row", "n_chars", *(f"sha{i}" for i in range(4))]
    both = edited.select("range", "guest", "doc_id", "row", F.length("text").cast("long").alias("n_chars"),
                         *[F.conv(F.substring(sha, 16 * i + 1, 16), 16, -10).cast("long").alias(f"sha{i}") for i in range(4)],
                         F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprint_sums(both, [*kept, "version"]).select(*kept, "version", F.struct(fingerprint_text().alias("print"), likeness_lanes().alias("lanes")).alias("of"))
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("of")))
    rows = prints.groupBy(*kept).agg(of(0).alias("own"), of(1).alias("new"))
    following = rows.withColumn("next", F.lead("own.lanes").over(Window.partitionBy("range").orderBy("guest", "doc_id", "row"))).where("guest = 0")
    return following.select(
        "doc_id", "n_chars", F.concat(*[F.lpad(F.lower(F.hex(f"sha{i}")), 16, "0") for i in range(4)]).alias("edited_sha256"),
        F.col("own.print").alias("fingerprint"), F.col("new.print").alias("edited_fingerprint"),
        likeness(F.col("own.lanes"), F.col("new.lanes")).alias("near_edited"), likeness(F.col("own.lanes"), F.col("next")).alias("near_next"))
