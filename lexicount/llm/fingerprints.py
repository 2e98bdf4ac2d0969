"""I-Match fingerprints of documents, robust to small and large edits.

Terms whose document frequency lies within a band make up the lexicon: common
ones say nothing about a text, rare ones change with every edit. A text's
distinct lexicon terms are sorted and hashed once for each of several random
subsets of the lexicon. Half of the subsets are dense, which tells apart texts
with few terms, and half are sparse, which lets long edited texts still agree.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import read_documents, stored
from lexicount.operators.joins import small_side

LEAST_SHARE = 0.002
MOST_SHARE = 0.03
SUBSETS = 16
SLOTS = 1 << 20
DOCUMENTS_TOGETHER = 500


def terms(text: str | Column) -> Column:
    """Hashes of the distinct lower-case words of a text, split at ASCII white space."""
    words = F.split(F.lower(text), "[\\x20\\x09-\\x0D]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def learn_lexicon(texts: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """One row with ``slots``, a bit for each hashed term that ``least_share`` to ``most_share`` of all texts contain.

    No more than (mean terms of a text) / ``least_share`` terms can be that
    frequent, however large the corpus is, so the table has a fixed size.
    """
    n = texts.count()
    counts = texts.select(F.explode(terms("text")).alias("term")).groupBy("term").count()
    band = counts.where((F.col("count") >= least_share * n) & (F.col("count") <= max(1.0, most_share * n)))
    slot = F.col("term").bitwiseAND(SLOTS - 1)
    words = band.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, int(term & 63))")).alias("bits"))
    every = texts.sparkSession.range(SLOTS // 64).withColumnRenamed("id", "place").join(words, "place", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda s: s["bits"]).alias("slots"))


def _bits(value: Column, start: Column | int, mask: int) -> Column:
    return F.call_function("shiftright", value, start if isinstance(start, Column) else F.lit(start)).bitwiseAND(mask)


def _subsets(own: str, start: int) -> Column:
    """Four digits for each subset of the terms in ``own``, told apart by their bits from ``start``; ``-`` for an empty one."""

    def digits(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.right(F.hex(F.xxhash64(found)), F.lit(4))).otherwise("-")

    return F.transform(F.array(*map(F.lit, range(SUBSETS))), lambda i: digits(F.filter(own, lambda t: _bits(t, start, SUBSETS - 1) == i)))


def with_hashes(docs: DataFrame, text: str, slots: Column, name: str) -> DataFrame:
    """Add ``name``, a hash of the terms of ``text`` for each subset of the lexicon in ``slots``.

    A text without any lexicon term is represented by all of its terms.
    """
    slot = lambda t: F.get("_slots", _bits(t, 6, SLOTS // 64 - 1).cast("int"))
    known = lambda t: _bits(slot(t), t.bitwiseAND(63).cast("int"), 1) == 1
    found = docs.withColumn("_every", terms(text)).withColumn("_slots", slots).withColumn("_band", F.filter("_every", known))
    found = found.withColumn("_own", F.sort_array(F.when(F.size("_band") > 0, F.col("_band")).otherwise(F.col("_every"))))
    found = found.withColumn("_few", F.filter("_own", lambda t: _bits(t, 32, SUBSETS - 1) == 0))
    return found.withColumn(name, F.concat(_subsets("_own", 24), _subsets("_few", 40))).drop("_every", "_slots", "_band", "_own", "_few")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among the subsets of which either text has a term; 1 for two texts without terms."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: (p["a"] != "-") | (p["b"] != "-"))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(same / F.size(pairs))


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document with the next higher ``doc_id``; the last has the first.

    Documents lie in ranges of ids of equal width, and the first one of each
    range is handed to the range before as well, so none needs the whole table.
    Null ids come first; documents with equal ids are ordered by their text.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low, width = (low or 0), max(1.0, ((high or 0) - (low or 0) + 1) / max(1, n) * DOCUMENTS_TOGETHER)
    place = F.coalesce("doc_id", F.lit(low - 1))
    docs = docs.withColumn("place", place).withColumn("range", F.floor((F.col("place") - (low - 1)) / width))
    ranges = docs.groupBy("range").agg(F.min("place").alias("place"))
    order = Window.orderBy("range")
    last = F.max("range").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ahead = ranges.select("place", F.coalesce(F.lag("range").over(order), last).alias("range"))
    both = docs.withColumn("ahead", F.lit(0)).unionByName(docs.drop("range").join(small_side(stored(ahead, "next_ranges")), "place").withColumn("ahead", F.lit(1)))
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("range").orderBy("ahead", "place", "text"))
    return both.withColumn("next", following).where("ahead = 0").drop("place", "range", "ahead")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy has the second half of its text replaced by the beginning of the
    next document. Rows: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. A null text counts as empty.
    """
    docs = read_documents(spark, root, "doc_id", "text").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    slots = stored(learn_lexicon(docs), "lexicon").scalar()
    own = with_next(with_hashes(docs, "text", slots, "hashes"), "text", "hashes")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = own.withColumn("edited", F.concat(F.left("text", n - half), F.left(F.col("next.text"), half)))
    return with_hashes(edited, "edited", slots, "edited_hashes").select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("hashes", "").alias("fingerprint"),
        F.array_join("edited_hashes", "").alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"),
    )
