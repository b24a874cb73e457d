"""Document fingerprints: a Merkle tree over sections, paragraphs and runs of
words, built from SQL functions only.

A text is cut into paragraphs (lines), each paragraph into runs of
``LEAF_WORDS`` words, and every ``SECTION_PARAGRAPHS`` paragraphs make a
section.  Leaves, sections and the whole have digests.  The fingerprint reads

    root|section:leaves,leaves,...;section:leaves,...

Equal roots mean equal texts; where roots differ, the sections that differ,
and in them the paragraphs that differ, locate the edit.  Null and empty
texts share one fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

LEAF_WORDS = 8
SECTION_PARAGRAPHS = 16
LEAF_HEX = 6

# Documents in one block of the id order: what one task sorts.
DOCS_PER_BLOCK = 1000
# Block bounds are searched in two steps, over every so many bounds and then within them.
BOUND_STEP = 64


def _digest(c: Column, digits: int) -> Column:
    return F.lower(F.right(F.lpad(F.hex(F.xxhash64(c)), 16, "0"), F.lit(digits)))


def paragraph_leaves(text: Column) -> Column:
    """Per paragraph, the digests of its runs of words as one string; the
    runs cover every character, white space included."""
    runs = F.lit(r"\s*(?:\S+\s*){1,%d}|\s+" % LEAF_WORDS)
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda p: F.array_join(F.transform(F.regexp_extract_all(p, runs, F.lit(0)), lambda x: _digest(x, LEAF_HEX)), ""),
    )


def fingerprint(text: Column, paragraphs: Column) -> Column:
    """The fingerprint of ``text`` given its ``paragraph_leaves``."""
    starts = F.sequence(F.lit(1), F.array_size(paragraphs), F.lit(SECTION_PARAGRAPHS))

    def section(start: Column) -> Column:
        body = F.array_join(F.slice(paragraphs, start, SECTION_PARAGRAPHS), ",")
        return F.concat(_digest(body, 8), F.lit(":"), body)

    root = F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)
    return F.concat(root, F.lit("|"), F.array_join(F.transform(starts, section), ";"))


def root(print_: Column) -> Column:
    return F.substring_index(print_, "|", 1)


def leaves(print_: Column) -> Column:
    """The distinct leaf digests of a fingerprint."""
    flat = F.regexp_replace(F.substring_index(print_, "|", -1), "[0-9a-f]{8}:|[,;]", "")
    return F.array_distinct(F.regexp_extract_all(flat, F.lit("[0-9a-f]{%d}" % LEAF_HEX), F.lit(0)))


def likeness(a: Column, b: Column, a_leaves: Column | None = None, b_leaves: Column | None = None) -> Column:
    """1 for equal texts; otherwise the share of leaves that the two
    fingerprints have in common (twice the common ones over all), below 1."""
    a_leaves, b_leaves = leaves(a) if a_leaves is None else a_leaves, leaves(b) if b_leaves is None else b_leaves
    both = F.array_size(a_leaves) + F.array_size(b_leaves)
    common = 2 * F.array_size(F.array_intersect(a_leaves, b_leaves))
    return F.when(root(a) == root(b), 1.0).otherwise(common / (both + 1.0))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """1-based numbers of the paragraphs of ``a`` whose branch in ``b`` (same
    place in the tree) differs or is missing."""
    def flat(p: Column) -> Column:
        return F.split(F.regexp_replace(F.substring_index(p, "|", -1), "[0-9a-f]{8}:", ""), "[,;]", -1)

    left, right = flat(a), flat(b)
    numbers = F.sequence(F.lit(1), F.array_size(left))
    return F.filter(numbers, lambda i: ~F.get(left, i - 1).eqNullSafe(F.get(right, i - 1)))


def with_next_text(docs: DataFrame, id_col: str, text_col: str, derived: dict[str, Column] | None = None,
                   docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text that follows in ascending
    id order; the first follows the last.  Each of ``derived``, made from
    ``text`` and earlier ones, comes along in the same way.

    The order is cut into blocks at sampled ids, so that no task sorts more
    than a block.  A block also gets a copy of the next block's first row.
    Rows without an id come first; rows of one id are ordered by text.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"),
    )
    n = docs.count()
    blocks = max(1, -(-n // docs_per_block))
    shares = [i / blocks for i in range(1, blocks)]
    found = rows.agg(F.min("key").alias("low"), F.percentile_approx("key", shares or [0.5], 20 * blocks).alias("bounds")).first()
    # Bounds are ids of rows; the first block begins at the smallest one.
    bounds = sorted({x for x in (found.bounds or []) if shares and x > found.low})

    def block(key: Column) -> Column:
        if not bounds:
            return F.lit(0)
        # Counts the bounds up to the key: whole steps first, then within one.
        steps = F.array_size(F.filter(F.lit(bounds[BOUND_STEP - 1::BOUND_STEP]).cast("array<bigint>"), lambda b: b <= key))
        within = F.slice(F.lit(bounds).cast("array<bigint>"), steps * BOUND_STEP + 1, BOUND_STEP)
        return steps * BOUND_STEP + F.array_size(F.filter(within, lambda b: b <= key))

    own = block(F.col("key"))
    first = F.col("key").isin(bounds) if len(bounds) <= BOUND_STEP else F.array_contains(F.lit(bounds).cast("array<bigint>"), F.col("key"))
    before = F.when(F.col("key") == found.low, F.lit(len(bounds))).when(first, own - 1)
    copies = F.when(before.isNull(), F.array(F.struct(own.alias("block"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(own.alias("block"), F.lit(False).alias("guest")), F.struct(before.alias("block"), F.lit(True).alias("guest"))))
    dealt = rows.select("id", "text", "key", F.explode(copies).alias("to")).select("id", "text", "key", "to.*").repartition("block")
    names = ["text", *(derived or {})]
    for name in names[1:]:
        dealt = dealt.withColumn(name, derived[name])
    order = W.partitionBy("block").orderBy("guest", "key", "text")
    after = [F.lead(name).over(order).alias(f"next_{name}") for name in names]
    return dealt.select("id", "guest", *names, *after).filter(~F.col("guest")).drop("guest")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, in which the last
    quarter of the code points gives way to the first as many of the next
    text (all of it, if it is shorter), and how alike the fingerprints are:
    ``near_edited`` to the edited copy's, ``near_next`` to the next text's."""
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")

    def tree(name: str) -> dict[str, Column]:
        return {f"{name}_parts": paragraph_leaves(F.col(name)), f"{name}_print": fingerprint(F.col(name), F.col(f"{name}_parts"))}

    rows = with_next_text(docs, id_col, text_col, tree("text"))
    rows = rows.withColumn("edited", F.concat(F.left("text", length - quarter), F.left("next_text", quarter)))
    for name, made in tree("edited").items():
        rows = rows.withColumn(name, made)
    for name in ("text", "edited", "next_text"):
        rows = rows.withColumn(f"{name}_leaves", leaves(F.col(f"{name}_print")))
    near = lambda other: likeness(F.col("text_print"), F.col(f"{other}_print"), F.col("text_leaves"), F.col(f"{other}_leaves"))
    return rows.select(
        F.col("id").alias(id_col), length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.col("text_print").alias("fingerprint"), F.col("edited_print").alias("edited_fingerprint"),
        near("edited").alias("near_edited"), near("next_text").alias("near_next"),
    )
