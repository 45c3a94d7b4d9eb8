"""Quality rules for texts as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once for each document. The ledger keeps what was measured and one
bit for each rule that the document fails. A policy is a named set of rules: applying it, or a
changed one later, only tests bits of the stored ledger, and so does an ablation, which tells
what each rule of a policy rejects alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document; ``fails`` makes a condition from the struct of measurements."""

    name: str
    fails: Callable[[Column], Column]


#: A rule's bit is its position here. Add new rules at the end, so that stored ledgers stay valid.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("word_length", lambda m: (m.word_chars > 15 * m.n_words) | (m.word_chars < 2 * m.n_words)),
    Rule("capitals", lambda m: 10 * m.n_capitals > 3 * m.word_chars),
    Rule("stuttering", lambda m: 10 * m.n_stutters > 3 * m.n_words),
)

#: Policies by version: the names of the rules whose failure rejects a document.
POLICIES = {
    "base-1": ("too_few_words", "repeated_passages"),
    "prose-1": ("too_few_words", "repeated_passages", "symbols", "repeated_lines", "word_length", "capitals", "stuttering"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column) -> Column:
    """How many words the windows cover that occur more than once; ``hashes`` has one for each window."""

    def repeated(placed: Column) -> Column:
        same = lambda k, h: F.coalesce(F.get(placed, k)["h"] == h, F.lit(False))
        starts = F.transform(placed, lambda w, k: F.when(same(k - 1, w["h"]) | same(k + 1, w["h"]), w["i"]).otherwise(-1))
        return F.sort_array(F.array_remove(starts, -1))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_once(_once(placed, repeated), covered))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row as a struct ``row``, with a struct ``ledger`` of its measurements and failure bits beside it.

    Words are runs of characters other than ASCII white space. A null text is measured like an
    empty one. The ledger has: n_words, word_chars (characters in words), n_symbols (of
    ``#*$%&|<>``), n_capitals,
    n_stutters (words that the next one equals), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier one), n_repeat_words (words in five-word windows that occur twice or more) and
    failed (bit i for rule i).
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    cut = F.struct(
        text.alias("text"),
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    # Each step's values are bound once. As columns of their own they could be computed again for
    # every word, since a filter on the result is pushed below them.
    ledger = _once(_once(cut, _measurements), _with_failures)
    return docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), ledger.alias("ledger"))


def _measurements(cut: Column) -> Column:
    text, words, lines = cut["text"], cut["words"], cut["lines"]
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": kept(r"[^#*$%&|<>]+"),
        "n_capitals": kept(r"[^\p{Lu}]+"),
        "n_stutters": F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _once(hashes, _covered_words),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _with_failures(ledger: Column) -> Column:
    bits = [F.when(rule.fails(ledger), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)]
    return ledger.withField("failed", sum(bits[1:], bits[0]))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger of all documents: a row ``(id, measurements, failed)`` for each input row.

    Rows with a null or repeated id are measured like all others, an empty table gives an empty
    ledger, and further columns of ``docs`` are left out. See :func:`measured` for the columns.
    """
    return measured(docs.select(docs[id_col], docs[text_col]), text_col).select(F.col("row")[id_col].alias(id_col), "ledger.*")


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failed.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail only it.

    ``rejected_alone`` is what the policy would keep in addition without the rule. The ledger is
    first reduced to one row for each combination of bits.
    """
    found = ledger.select(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).groupBy("bits").agg(F.count("*").alias("n"))
    rules = [(rule.name, 1 << i) for i, rule in enumerate(RULES) if rule.name in POLICIES[policy]]
    listed = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit")) for name, bit in rules]))
    per_rule = found.select("bits", "n", listed.alias("r")).select("bits", "n", "r.*")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return per_rule.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("rejected"), count(F.col("bits") == F.col("bit")).alias("rejected_alone")
    )
