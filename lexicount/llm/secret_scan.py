"""Secrets in texts, told apart from examples by how many owners have them.

A credential that many owners have is an example out of some manual. One that
looks random and that a single owner has may be in use. So all candidates of the
corpus are hashed, and for each hash the distinct owners and repositories are
counted. Assignments, access keys and long hexadecimal numbers are always
reported; what looks like a credential in use is reported as ``live`` as well,
wherever it stands.

Only DataFrame functions are used, and no secret is written to intermediate
tables, only its hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import read_documents, stored


@dataclass(frozen=True)
class Kind:
    """``value``: the group that holds the secret, which ends where the match ends. Shorter values are dropped."""

    pattern: str
    value: int
    shortest: int


# Patterns may not find less than a search for all matches that drops the short ones would.
KINDS = {
    "assign": Kind(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": Kind(r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": Kind(r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    # Long words with both a digit and a letter, as most providers issue.
    "word": Kind(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20),
}
REPORTED = ("assign", "access", "hex")
LIVE = "live"
# A credential in use has at least so many different characters, and not more owners than this.
LEAST_VARIETY = 8
MOST_OWNERS = 1
# From so many owners on, it is an example.
LEAST_COPIED = 3
# Hashes that hold more than this part of all candidates are joined apart from the others.
FREQUENT_PART = 1e-4


def matches(text: str, kind: str) -> Column:
    """The matches of one kind in a text: kind, place in order, characters before it since the last one, length, and the secret's length, hash and variety."""
    own = KINDS[kind]
    gaps = F.transform(F.split(text, own.pattern, -1), F.char_length)
    whole = F.regexp_extract_all(text, F.lit(own.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(own.pattern), F.lit(own.value)) if own.value else whole
    both = F.arrays_zip(whole.alias("whole"), secrets.alias("secret"), gaps.alias("gap"))

    def describe(m: Column, i: Column) -> Column:
        secret = m["secret"]
        return F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), m["gap"].alias("gap"), F.char_length(m["whole"]).alias("size"),
            F.char_length(secret).alias("length"), F.sha2(secret, 256).alias("secret"), F.size(F.array_distinct(F.split(secret, ""))).alias("variety"),
        )

    found = F.transform(both, describe)
    return F.when(F.regexp_like(text, F.lit(own.pattern)), F.filter(found, lambda m: m["size"].isNotNull()))


def placed(found: DataFrame, row: str) -> DataFrame:
    """Candidates with ``start``, ``end`` and ``secret_start`` instead of gaps, without those that are too short; ``row`` tells texts apart."""
    so_far = Window.partitionBy(row, "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    found = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).withColumn("secret_start", F.col("end") - F.col("length"))
    long_enough = F.lit(False)
    for name, kind in KINDS.items():
        long_enough = long_enough | ((F.col("kind") == name) & (F.col("length") >= kind.shortest))
    return found.where(long_enough).drop("gap", "size", "place")


def count_owners(candidates: DataFrame, owner: str, repository: str) -> DataFrame:
    """For each ``secret``: ``found``, distinct ``repositories`` and distinct ``owners``; those without an owner count as one.

    Counted in steps, so that a secret with very many copies is spread over its repositories first.
    """
    each = candidates.groupBy("secret", owner, repository).agg(F.count(F.lit(1)).alias("found"))
    each = each.groupBy("secret", owner).agg(F.sum("found").alias("found"), F.count(F.lit(1)).alias("repositories"))
    return each.groupBy("secret").agg(F.sum("found").alias("found"), F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def with_owners(candidates: DataFrame, owner: str = "owner", repository: str = "repository") -> DataFrame:
    """Candidates with the numbers of ``count_owners``.

    Secrets with a large part of all candidates are few and joined by
    broadcast; the others are joined by their hash.
    """
    counts = stored(count_owners(candidates, owner, repository), "secret_owners")
    total = counts.agg(F.sum("found")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("found") > FREQUENT_PART * total))  # fewer than 1 / FREQUENT_PART rows
    rest = candidates.join(frequent.select("secret"), "secret", "left_anti")
    return candidates.join(frequent, "secret").unionByName(rest.join(counts, "secret"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, with ``found``: all spans with their kind and owners, by start and kind.

    ``found`` has kind, start, end (in characters, end exclusive), repositories
    and owners. A secret counts as ``live`` if it is varied enough and has no
    more than ``MOST_OWNERS`` owners. A null or empty text has no spans.
    """
    texts = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), "text")
    found = F.flatten(F.array_compact(F.array(*(matches("text", k) for k in KINDS))))
    rows = stored(texts.select("row", "repository", "owner", found.alias("found")).withColumn("number", F.monotonically_increasing_id()), "secret_candidates")
    each = rows.where(F.size("found") > 0).select("number", "repository", "owner", F.inline("found"))
    candidates = with_owners(stored(placed(each, "number"), "placed_secrets"))
    live = candidates.where((F.col("variety") >= LEAST_VARIETY) & (F.col("owners") <= MOST_OWNERS))
    live = live.select("number", F.lit(LIVE).alias("kind"), F.col("secret_start").alias("start"), "end", "repositories", "owners").distinct()
    spans = candidates.where(F.col("kind").isin(*REPORTED)).select(*live.columns).unionByName(live)
    order = F.array_position(F.array(*map(F.lit, (*REPORTED, LIVE))), F.col("kind"))
    spans = spans.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind", "repositories", "owners"))).alias("found"))
    return rows.select("row", "number").join(spans, "number", "left").select("row", F.coalesce("found", F.array().cast(spans.schema["found"].dataType)).alias("found"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document, where each source is an owner and each document a repository.

    Rows: doc_id, n_assign, n_access, n_hex, base_sha256 (of those three kinds'
    spans), spans (``kind:start:end``, joined by commas), n_live, n_copied
    (secrets of the three kinds that at least ``LEAST_COPIED`` owners have).
    """
    found = scan_secrets(read_documents(spark, root, "doc_id", "source", "text"))
    number = lambda test: F.size(F.filter("found", test)).cast("long")
    of_kind = lambda kind: number(lambda s: s["kind"] == kind)
    base = F.filter("found", lambda s: s["kind"] != LIVE)
    return found.select(
        "row.doc_id",
        *(of_kind(k).alias(f"n_{k}") for k in REPORTED),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        of_kind(LIVE).alias("n_live"),
        number(lambda s: (s["kind"] != LIVE) & (s["owners"] >= LEAST_COPIED)).alias("n_copied"),
    )
