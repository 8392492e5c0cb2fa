"""Finds credentials in texts and tells live-looking ones from copied examples.

A credential that one owner uses appears in that owner's files alone; one from a
manual or a tutorial is copied everywhere. So every candidate's value is hashed
and counted across the whole corpus by distinct repositories and owners. Values
with a telling form (an assignment to a password, a key id, a long hex string)
are always reported, with those counts. Long mixed strings without such a form
are reported only if few owners and repositories have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasekit.llm.common import cut, whole

#: Kind, pattern, the group that holds the value and its least length. The keys of
#: an assignment match in either case. Its length is tested after matching, as a
#: short value still uses up its text; key ids and hex strings are whole runs, so
#: their patterns can ask for the length and skip the short runs in every word.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Strings without a telling form: this long, with lower case, upper case and digits.
MIXED = ("mixed", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
#: From this many owners on, a value counts as a copied example.
EXAMPLE_OWNERS = 3
#: So it does from this many repositories on, even if one owner has them all.
EXAMPLE_REPOSITORIES = 20


def matches(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, rank, end, kind,
    value), in characters, with values shorter than ``least`` dropped.

    Spark returns what matched but not where; the places follow from the lengths
    of the matches and of the text between them.
    """
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kind_of = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.char_length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), value.alias("value"))
        long_enough = F.char_length(value) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(kind_of).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind_of).alias("spans"))
    return F.aggregate(pairs, start, place, lambda done: done["spans"])


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repo_col: str) -> DataFrame:
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
                       F.col(repo_col).cast("string").alias("repo"), whole(text_col).alias("text"))
    base = F.concat(*(matches(text, *form, rank) for rank, form in enumerate(FORMS)))
    mixed = F.filter(matches(text, *MIXED, len(FORMS)), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]")
                     & s["value"].rlike("[A-Z]"))
    return cut(rows.select(F.monotonically_increasing_id().alias("row"), "id", "owner", "repo",
                           base.alias("base"), mixed.alias("mixed")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repo_col: str = "doc_id") -> DataFrame:
    """One row per input row: ``id`` and ``spans``, an array of (start, rank, end,
    kind, owners, repositories, live) ordered by start and kind; ends are
    exclusive and both count characters. ``live`` is false for values that
    ``EXAMPLE_OWNERS`` or more owners have, or ``EXAMPLE_REPOSITORIES`` or more repositories.

    A null text counts as empty and has no spans. Rows without an owner count as
    one owner together, likewise repositories; repeated rows are reported each.
    """
    found = candidates(docs, id_col, text_col, owner_col, repo_col)
    free = F.filter("mixed", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    spans = found.select("row", "owner", "repo", F.explode(F.concat("base", free)).alias("span")).select(
        "row", "span", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repo", F.lit("")).alias("repo"),
        F.sha2("span.value", 256).alias("hash"))

    # Each step combines before it shuffles, so that a value in a third of all
    # rows arrives as a few counts.
    spread = (spans.groupBy("hash", "owner", "repo").agg(F.lit(1).alias("one"))
              .groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    # From files, both sides of the join are shuffled for it alone, and Spark
    # can split the partition of a frequent value.
    judged = spans.join(cut(spread), "hash").withColumn("live", (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES))
    told = judged.where((F.col("span.rank") < len(FORMS)) | F.col("live")).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(
            "span.start", "span.rank", "span.end", "span.kind", "owners", "repositories", "live"))).alias("spans"))
    return found.select("row", "id").join(told, "row", "left").select(
        "id", F.coalesce("spans", F.array().cast(told.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
