"""Quality rules as a bitmask ledger.

Every rule is evaluated once for a document. The ledger keeps the measurements and one failure
bit a rule, so that policies (versioned sets of rules) can be applied, compared and ablated
later by bit operations, without reading the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionary.llm.columns import WORD, unused, words

#: Rules in bit order, each true for a document that fails it, over the ledger's measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "capitals": "100 * n_capitals > 35 * word_chars AND n_words >= 20",
    "repeated_lines": "2 * n_dup_lines > n_lines AND n_dup_lines > 2",
    "long_words": "word_chars > 40 * n_words",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(rule) for rule in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(RULES))


def _windows(all_words: Column) -> Column:
    """A 64-bit hash of every three-word window, in order."""
    return F.transform(F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2)))


def _covered(ordered: Column) -> Column:
    """Words lying in repeated windows, from ``(h, at)`` pairs in order of the hash.

    Equal neighbours are repeated windows; their starts, in order, give the union's length.
    """
    starts = F.array_sort(F.transform(
        F.filter(ordered, lambda x, i: F.coalesce(x.h == F.get(ordered, i - 1).h, F.lit(False))
                 | F.coalesce(x.h == F.get(ordered, i + 1).h, F.lit(False))), lambda x: x["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + 3 - F.greatest(at, a["end"])).alias("n"), (at + 3).alias("end")),
        lambda a: a["n"])


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements of its texts; a column of the same name is replaced.

    A null text measures as an empty one: zeros throughout.
    """
    plain, parts, lines, windows, ordered = (unused(docs, n) for n in ("_plain", "_words", "_lines", "_windows", "_ordered"))
    first = docs.withColumn(plain, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    split = first.withColumns({
        parts: words(F.col(plain)),
        lines: F.filter(F.split(plain, "\n"), lambda line: line.rlike(WORD)),
    })
    hashed = split.withColumn(windows, _windows(F.col(parts)))
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)  # most texts have none and skip the sort
    sorted_ = hashed.withColumn(ordered, F.when(repeated, F.array_sort(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    return sorted_.withColumns({
        "n_words": F.size(parts).cast("long"),
        "word_chars": F.char_length(F.array_join(parts, "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(plain, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(_covered(F.col(ordered)), F.lit(0)).cast("long"),
        "n_capitals": F.char_length(F.regexp_replace(plain, r"[^\p{Lu}]+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
    }).drop(plain, parts, lines, windows, ordered)


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failures``, one bit for each rule that it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, text_col).withColumn("failures", total.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does over a ledger: ``(version, rule, failed, failed_alone)``.

    ``failed_alone`` counts the documents that would be kept without the rule. One aggregation
    over the failure bits.
    """
    names = [name for name in RULES if name in policy.rules]
    bad = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = rows.agg(*[c for name in names for bit in [1 << list(RULES).index(name)] for c in (
        F.count_if(bad.bitwiseAND(F.lit(bit)) != 0).alias(f"{name}_any"), F.count_if(bad == bit).alias(f"{name}_alone"))])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(policy.version).alias("version"), F.lit(n).alias("rule"), F.col(f"{n}_any").alias("failed"),
                 F.col(f"{n}_alone").alias("failed_alone")) for n in names])).alias("r")).select("r.*")


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, columns unchanged.

    Columns of ``docs`` that share a measurement's name keep their own values.
    """
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("_text"))
    # The row number keeps the filter above the measurements; pushed below, it would repeat each of them many times.
    rows = ledger(inner, "_text").withColumn("_at", F.monotonically_increasing_id())
    return rows.where(passes(policy) & (F.col("_at") >= 0)).select("row.*")
