"""Fingerprints of texts that can be updated paragraph by paragraph.

Each paragraph is hashed to a wide vector of small numbers, and a text's fingerprint is the sum of
its paragraphs' vectors, each number modulo a power of two. So the order of paragraphs doesn't
matter, equal texts have equal fingerprints, and a changed paragraph is subtracted and its new
version added without reading the rest of the text.

A vector has two parts. The first comes from the paragraph's SHA-256 and tells different paragraphs
apart. The second counts, for each of 120 random bits, the paragraph's phrases that have it; from
such counts the cosine of two texts' phrases can be estimated.

Everything is SQL over whole columns. Four numbers of 14 bits share one 60-bit integer, with a
spare bit each that catches a carry and is then cleared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table

LANE_BITS, LANES = 15, 4
ONES = sum(1 << (LANE_BITS * k) for k in range(LANES))
SPARE = ONES << (LANE_BITS - 1)
KEPT = SPARE - ONES
MODULUS = 1 << (LANE_BITS - 1)

# Integers from a paragraph's SHA-256, 15 hexadecimal digits each; hashes per phrase, 60 bits each.
EXACT, PHRASE_HASHES = 4, 2
WIDTH = 1 + EXACT + PHRASE_HASHES * LANE_BITS

# Phrases end at white space after some letters and marks, so an edit changes the phrases around it only.
PHRASE_END = r"(?<=[gry.,;:!?])\\s+"

# Documents that are put in order in one task, about.
DOCS_AT_ONCE = 20_000


def _paragraph(p: str) -> str:
    """SQL of a paragraph's vector: number of phrases, exact part, counts of random bits."""
    exact = ", ".join(f"cast(conv(substr(d, {1 + 15 * k}, 15), 16, 10) as bigint) & {KEPT}L" for k in range(EXACT))
    counts = (
        f"flatten(transform(sequence(1, {PHRASE_HASHES}), seed -> element_at(transform(array("
        f"transform(phrases, x -> xxhash64(seed, x))), hashes -> transform(sequence(0, {LANE_BITS - 1}), j -> "
        f"aggregate(hashes, 0L, (s, h) -> (s + (shiftright(h, j) & {ONES}L)) & {KEPT}L))), 1)))"
    )
    return (
        f"element_at(transform(array(split({p}, '{PHRASE_END}')), phrases -> concat(array(cast(size(phrases) as bigint)), "
        f"element_at(transform(array(sha2({p}, 256)), d -> array({exact})), 1), {counts})), 1)"
    )


def _sum(a: str, b: str) -> str:
    rest = f"zip_with(slice({a}, 2, {WIDTH - 1}), slice({b}, 2, {WIDTH - 1}), (x, y) -> (x + y) & {KEPT}L)"
    return f"concat(array({a}[0] + {b}[0]), {rest})"


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column, as an array of integers; null counts as an empty text."""
    none = f"array_repeat(0L, {WIDTH})"
    return F.expr(
        f"aggregate(split(coalesce({text}, ''), '\\n'), {none}, (s, p) -> "
        f"element_at(transform(array({_paragraph('p')}), v -> {_sum('s', 'v')}), 1))"
    )


def added(a: str, b: str) -> Column:
    """The fingerprint of two texts' paragraphs together, from the columns of their fingerprints."""
    return F.expr(_sum(a, b))


def removed(a: str, b: str) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``, which it must contain."""
    rest = f"zip_with(slice({a}, 2, {WIDTH - 1}), slice({b}, 2, {WIDTH - 1}), (x, y) -> ((x | {SPARE}L) - y) & {KEPT}L)"
    return F.expr(f"concat(array({a}[0] - {b}[0]), {rest})")


def written(a: str) -> Column:
    """A fingerprint as text."""
    return F.expr(f"lower(array_join(transform({a}, x -> hex(x)), '-'))")


def _signs(a: str) -> str:
    """Phrases with a random bit minus those without, for every bit; counts come back from their remainders."""
    count = f"(shiftright(x, l * {LANE_BITS}) & {MODULUS - 1})"
    near = f"({count} + {MODULUS} * floor(({a}[0] / 2D - {count}) / {MODULUS} + 0.5D))"
    return f"flatten(transform(slice({a}, {EXACT + 2}, {WIDTH}), x -> transform(sequence(0, {LANES - 1}), l -> 2D * {near} - {a}[0])))"


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of the phrases of two fingerprints' texts: 1 if they are equal, 0 if nothing is shared.

    Estimates have a standard error of about 0.09.
    """
    product = "aggregate(zip_with(m, n, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    norm = "sqrt(aggregate(m, 0D, (s, x) -> s + x * x)) * sqrt(aggregate(n, 0D, (s, x) -> s + x * x))"
    cosine = f"coalesce(try_divide({product}, {norm}), 0D)"
    both = f"element_at(transform(array({_signs(b)}), n -> greatest(0D, least(1D, {cosine}))), 1)"
    return F.expr(f"if({a} = {b}, 1D, element_at(transform(array({_signs(a)}), m -> {both}), 1))")


def range_ends(docs: DataFrame, docs_at_once: int) -> list[int]:
    """The largest doc_id of each of some ranges of about equally many documents."""
    rows, most = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    if not rows:
        return [0]
    # More ranges than tasks, so that the tasks get about equally many.
    ranges = max(math.ceil(rows / docs_at_once), 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = min(ranges, rows)
    found = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges + 1)], max(10_000, 10 * ranges))).first()[0]
    return sorted({*found, most})


def with_next(docs: DataFrame, columns: list[str], docs_at_once: int = DOCS_AT_ONCE) -> DataFrame:
    """Adds ``next``, a struct of the next document's ``columns`` by falling doc_id; after the last comes the first.

    Documents are dealt out by ranges of doc_id. The first of each range also goes to the range
    before it, as the last one's next.
    """
    ends = range_ends(docs, docs_at_once)
    steps, middle = len(ends).bit_length() + 1, "shiftright(s.a + s.b, 1)"
    place = (
        f"aggregate(sequence(1, {steps}), named_struct('a', 1, 'b', {len(ends)}), (s, i) -> if(element_at(ends, {middle}) >= k, "
        f"named_struct('a', s.a, 'b', {middle}), named_struct('a', least({middle} + 1, {len(ends)}), 'b', s.b)), s -> s.a)"
    )
    located = docs.withColumn("_range", F.expr(
        f"element_at(transform(array(array({', '.join(f'{x}L' for x in ends)})), ends -> "
        f"element_at(transform(array(coalesce(doc_id, {ends[0]}L)), k -> {place}), 1)), 1)"
    ))
    last = F.element_at(F.lit(ends), F.col("_range")) == F.col("doc_id")
    # Without any doc_id there is one range, and its first document is everyone's guest.
    own, guest = F.struct(F.lit(False).alias("guest"), F.col("_range").alias("at")), F.struct(
        F.lit(True).alias("guest"), (F.col("_range") % len(ends) + 1).alias("at")
    )
    dealt = located.withColumn("_to", F.explode(F.when(last, F.array(own, guest)).otherwise(F.array(own)))).drop("_range")
    order = Window.partitionBy("_to.at").orderBy("_to.guest", F.desc_nulls_last("doc_id"), *columns)
    first = F.first(F.struct(*columns)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    following = F.coalesce(F.lead(F.struct(*columns)).over(order), first)
    return dealt.withColumn("next", following).filter("not _to.guest").drop("_to")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they follow an edit of the second half of each text.

    The edit replaces the last half of a text's characters, rounded down, by as many from the start
    of the next document by falling doc_id. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint``, and ``near_edited`` and ``near_next``, the likeness of the text's
    fingerprint to those of the edited text and of the next document. The edited fingerprint comes
    from the old one, by taking out the paragraphs that changed and adding their new versions.

    Null texts are empty. Documents without a doc_id come last, repeated ones go by their text.
    Other columns are left out; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("print", fingerprint("text")), ["text", "print"])
    half = "length(text) div 2"
    cut = pairs.withColumns({
        "kept": F.expr(f"left(text, length(text) - {half})"), "gone": F.expr(f"right(text, {half})"),
        "come": F.expr(f"left(next.text, {half})"),
    })
    # The paragraph with the cut changes too.
    opened = cut.withColumn("open", F.expr("substring_index(kept, '\\n', -1)"))
    old = opened.withColumns({"old": fingerprint("concat(open, gone)"), "new": fingerprint("concat(open, come)")})
    rest = old.withColumn("rest", removed("print", "old"))
    edited = rest.withColumn("edited", added("rest", "new"))
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.concat("kept", "come"), 256).alias("edited_sha256"),
        written("print").alias("fingerprint"), written("edited").alias("edited_fingerprint"),
        likeness("print", "edited").alias("near_edited"), likeness("print", "next.print").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit of half their text."""
    return fingerprinted(read_table(spark, tables_dir, "documents"))
