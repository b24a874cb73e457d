"""Secret scans: credentials of known shape, and weaker candidates that count
only beside their complementary parts.  SQL functions only.

Strong shapes are reported wherever they stand: assignments (``token = ...``),
access key ids and long hex strings.  User names, mixed-case random strings
and service addresses are weak: alone they are mostly harmless.  A weak part
is reported when parts of other roles stand near it in the same text, so that
together they can open something: an identifier needs a secret, a random
string an identifier, an endpoint both.

Spans are ``kind:start:end`` in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import written

# kind, role, pattern, group whose length counts, least length; strong kinds first, in the order of equal starts.
STRONG = [
    ("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", "secret", r"[0-9a-f]+", 0, 24),
]
WEAK = [
    ("login", "identifier", r"""(?i)\b(?:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?[\w.@-]+""", 0, 6),
    ("random", "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 32),
    ("endpoint", "endpoint", r"""(?i)\b(?:https?|ftp|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", 0, 10),
]
KINDS = STRONG + WEAK
SPAN = "array<struct<start:int,rank:int,end:int>>"

# Code points around a part in which its complementary parts must stand.
SCOPE = 200

MASK = "[secret]"


def matches(text: Column, rank: int) -> Column:
    """Spans of one kind: the leftmost matches that do not overlap, without
    those that are too short.  The text between matches gives their places."""
    _, _, pattern, group, least = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(found, F.length)
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else sizes
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.lit(None).cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["counted"] >= least, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    parts = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), counted.alias("counted"))
    spans = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    hint = pattern if least < 20 or group else {"access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}.get(KINDS[rank][0], pattern)
    return F.coalesce(F.when(text.rlike(hint), spans), none, F.array().cast(SPAN))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts whose complementary parts stand within ``scope``.

    ``parts`` has ``id``, ``hash``, ``start``, ``rank``, ``end``.  Texts are
    cut into cells of ``scope`` code points.  A weak part lies in all cells that
    it touches, the others in all that they touch when widened by ``scope``, so
    parts near each other share a cell and no text's parts are all paired."""
    roles = F.array(*[F.lit(k[1]) for k in KINDS])
    rows = parts.withColumn("role", F.get(roles, F.col("rank")))
    cells = lambda wider: F.explode(F.sequence(F.floor((F.col("start") - wider) / scope), F.floor((F.col("end") + wider) / scope)))
    weak = rows.filter(F.col("rank") >= len(STRONG)).withColumn("cell", cells(0))
    # Per cell and role the nearest parts on either side decide, so one row a role is enough for whole cells; edges are checked exactly.
    other = rows.select(
        F.col("id").alias("o_id"), F.col("hash").alias("o_hash"), F.col("role").alias("o_role"), F.col("start").alias("o_start"), F.col("end").alias("o_end"),
        cells(scope).alias("o_cell"),
    ).groupBy("o_id", "o_hash", "o_cell", "o_role").agg(F.sort_array(F.collect_set(F.struct("o_start", "o_end"))).alias("places"))
    near = F.exists("places", lambda p: (p["o_start"] <= F.col("end") + scope) & (p["o_end"] >= F.col("start") - scope))
    on = (F.col("id").eqNullSafe(F.col("o_id"))) & (F.col("hash") == F.col("o_hash")) & (F.col("cell") == F.col("o_cell")) & (F.col("role") != F.col("o_role"))
    met = weak.join(other, on, "inner").filter(near).groupBy("id", "hash", "start", "rank", "end", "role").agg(F.collect_set("o_role").alias("met"))
    needs = (F.when(F.col("role") == "identifier", F.array_contains("met", "secret"))
             .when(F.col("role") == "secret", F.array_contains("met", "identifier"))
             .otherwise(F.array_contains("met", "identifier") & F.array_contains("met", "secret")))
    return met.filter(needs).select("id", "hash", "start", "rank", "end")


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Per document ``id``, ``hash`` (of its text), ``base`` (strong spans) and
    ``spans`` (all), sorted by start and kind.

    The texts are scanned once; the found places, a small table, are written
    before they are linked.  Rows that repeat an id and a text share a result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    found = written(scanned.select(
        "id", "hash",
        F.array_sort(F.concat(*[matches(F.col("text"), k) for k in range(len(STRONG))])).alias("base"),
        F.concat(*[matches(F.col("text"), k) for k in range(len(STRONG), len(KINDS))]).alias("weak"),
    ), "credential-parts")
    parts = (found.filter(F.size("weak") > 0).dropDuplicates(["id", "hash"])
             .select("id", "hash", F.explode(F.concat("base", "weak")).alias("part")).select("id", "hash", "part.*"))
    kept = linked(parts, scope).groupBy("id", "hash").agg(F.collect_set(F.struct("start", "rank", "end")).alias("kept"))
    kept = kept.select(F.col("id").alias("k_id"), F.col("hash").alias("k_hash"), F.col("kept").cast(SPAN).alias("kept"))
    on = F.col("id").eqNullSafe(F.col("k_id")) & (F.col("hash") == F.col("k_hash"))
    every = F.array_sort(F.concat("base", F.coalesce("kept", F.array().cast(SPAN))))
    return found.join(kept, on, "left").select("id", "hash", "base", every.alias("spans"))


def report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per strong kind, the digest of the strong spans and all spans
    of every document; a text without any has zeros and an empty list."""
    rows = find_spans(docs, id_col, text_col)
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return rows.select(
        F.col("id").alias(id_col), *[count(i).alias(f"n_{k[0]}") for i, k in enumerate(STRONG)],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def redacted(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with each span (overlapping ones as one) replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], F.concat(acc["out"], fresh)).otherwise(acc["out"]).alias("out"))

    tail = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, tail)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every reported span masked; other columns, rows and a
    null text stay as they are."""
    spans = find_spans(docs, id_col, text_col).filter(F.size("spans") > 0).dropDuplicates(["id", "hash"])
    spans = spans.select(F.struct("id", "hash").alias("_where"), F.col("spans").alias("_spans"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    text = F.col("_row")[text_col]
    on = F.col("_row")[id_col].eqNullSafe(F.col("_where.id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_where.hash"))
    new = F.when(F.col("_spans").isNotNull(), redacted(text, F.col("_spans"), mask)).otherwise(text)
    return keyed.join(spans, on, "left").select(*[(new if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns])
