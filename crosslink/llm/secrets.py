"""Credentials in texts, told apart by who else has them.

Patterns find candidates: assignments such as ``password = ...``, access key ids and long hex
strings, which always count, and long mixed strings, which alone could be anything. For every
distinct value the corpus tells how many repositories and owners have it. A value that many
owners share is an example that was copied around; one that stays with a single owner looks
live. Live mixed strings become findings of their own, and every finding carries its verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslink.llm.arrays import BLOCK, before, let
from crosslink.session import durable

#: Kind, pattern, which group holds the value, and its least length; in the order that spans of one start take.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("mixed", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{24,}", 0, 24),
)
ALWAYS = ("assign", "access", "hex")
COPIED_OWNERS = 3  # a value that so many owners have is an example

SPAN = "struct<start:int,rank:int,end:int,kind:string,value_sha256:string>"


def _further(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern as structs with start, end (code points, end exclusive), kind and hashed value."""
    # A match lies between two pieces of the text that the pattern splits; their lengths tell where.
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )

    def place(piece: Column, at: Column) -> Column:
        value = F.regexp_extract(piece["match"], pattern, group) if group else piece["match"]
        start = at + piece["gap"]
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(piece["match"])).alias("end"), F.lit(kind).alias("kind"),
            F.when(F.length(value) >= least, F.sha2(value, 256)).alias("value_sha256"),
        )

    def located(cut: Column) -> Column:
        passed = F.transform(cut, lambda piece: piece["gap"] + F.coalesce(F.length(piece["match"]), F.lit(0)))
        return F.zip_with(cut, before(passed, lambda n, more: n + more, F.lit(0)), place)

    found = F.filter(let(pieces, located), lambda s: s["value_sha256"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(f"array<{SPAN}>")


def may_have_secrets(text: Column) -> Column:
    """Whether any pattern matches; a text without a match has no spans."""
    return F.coalesce(reduce(Column.__or__, [text.rlike(pattern) for _, pattern, *_ in KINDS]), F.lit(False))


def candidates(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """The ``keep`` columns of each row and ``spans``, its candidates by start and then kind.

    Mixed strings that overlap a finding of another kind are part of it and left out.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    kinds = {kind: _matches(F.col("text"), rank, kind, *rest) for rank, (kind, *rest) in enumerate(KINDS)}
    loose = len(ALWAYS)

    def apart(spans: Column) -> Column:
        """Mixed strings never overlap each other, so the furthest end before and the next start tell."""
        ends = F.transform(spans, lambda s: F.when(s["rank"] < loose, s["end"]).otherwise(0))
        after = lambda i: F.get(spans, i + 1)
        free = lambda s, i, reach: (F.get(reach, i) <= s["start"]) & F.coalesce((after(i)["rank"] == loose) | (after(i)["start"] >= s["end"]), F.lit(True))
        return let(before(ends, _further, F.lit(0)), lambda reach: F.filter(spans, lambda s, i: (s["rank"] < loose) | free(s, i, reach)))

    parts = docs.select(*keep, text.alias("text")).select("*", F.sort_array(F.concat(*kinds.values())).alias("found"))
    return parts.select("*", F.when(F.size("found") > 1, let(F.col("found"), apart)).otherwise(F.col("found")).alias("spans")).drop("found")


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
    copied_owners: int = COPIED_OWNERS,
) -> DataFrame:
    """Find credentials in all texts: a row ``(id, spans)`` for each input row.

    ``spans`` holds structs of kind, start and end (code points, end exclusive), value_sha256,
    repositories and owners (how many have the value in the whole corpus) and verdict:
    ``copied`` if at least ``copied_owners`` owners have it, else ``live``. Mixed strings are
    findings only if live. A null or empty text has no spans. Rows with a null or repeated id
    are scanned like all others; a null repository or owner counts as one more of its kind. An
    empty table gives an empty result, and further columns of ``docs`` are left out.
    """
    who = [docs[id_col].alias("id"), docs[repository_col].alias("repository"), docs[owner_col].alias("owner")]
    rows = durable(candidates(docs, text_col, *who).select(F.monotonically_increasing_id().alias("row"), "id", "repository", "owner", "spans"))
    found = rows.select("row", "repository", "owner", F.explode("spans").alias("span")).select("row", "repository", "owner", "span", "span.value_sha256")
    # First one row for each owner and repository of a value, then one for each owner: no step
    # gathers a widely copied value's rows in one place.
    held = found.groupBy("value_sha256", "owner", "repository").agg(F.lit(1).alias("n"))
    owners = held.groupBy("value_sha256", "owner").agg(F.count("*").alias("repositories"))
    spread = owners.groupBy("value_sha256").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    verdict = F.when(F.col("owners") >= copied_owners, "copied").otherwise("live")
    judged = (
        found.join(spread, "value_sha256")
        .withColumn("verdict", verdict)
        .where(F.col("span.kind").isin(*ALWAYS) | (F.col("verdict") == "live"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.rank", "span.end", "span.kind", "value_sha256", "repositories", "owners", "verdict"))).alias("found"))
    )
    spans = F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value_sha256:string,repositories:long,owners:long,verdict:string>>")),
        lambda s: F.struct(*[s[name].alias(name) for name in ("kind", "start", "end", "value_sha256", "repositories", "owners", "verdict")]),
    )
    return rows.select("row", "id").join(judged, "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by a note of its verdict; overlapping spans become one."""

    def cut(parts: Column) -> Column:
        """``parts`` has start, end, note and ``reach``, the furthest end before; its last one is the text's end."""

        def block(b: Column) -> Column:
            # Finding a place in a text takes as long as the text before it, so blocks get texts of their own.
            first, following = F.get(parts, b * BLOCK)["reach"], F.get(parts, F.least((b + 1) * BLOCK, F.size(parts) - 1))
            own = text.substr(first + 1, F.greatest(following["reach"], following["start"]) - first)
            piece = lambda t, s: F.when(s["start"] >= s["reach"], F.concat(t.substr(s["reach"] - first + 1, s["start"] - s["reach"]), s["note"])).otherwise("")
            return let(own, lambda t: F.array_join(F.transform(F.slice(parts, b * BLOCK + 1, F.lit(BLOCK)), lambda s: piece(t, s)), ""))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), block), "")

    note = lambda s: F.when(s["verdict"] == "copied", "[example credential]").otherwise("[credential]")
    ends = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), note(s).alias("note")))
    final = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("note"))
    reached = lambda all_: F.zip_with(
        all_, before(F.transform(all_, lambda s: s["end"]), _further, F.lit(0)),
        lambda s, reach: F.struct(s["start"].alias("start"), s["note"].alias("note"), reach.alias("reach")),
    )
    return let(let(F.concat(ends, F.array(final)), reached), cut)
