"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

A host on which most documents break a rule is unlikely to offer good ones, so all of its documents go. A few
documents prove little, so each host's failure rate is first shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions import let, once
from tickweir.llm.tables import join_lookup, document_key_columns, materialize, without

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"

# The prior weighs at least as much as the uniform one, and stays finite when the hosts do not differ at all.
_MIN_PRIOR_WEIGHT, _MAX_PRIOR_WEIGHT = 2.0, 1e6


@dataclass(frozen=True)
class QualityThresholds:
    """The limits of the rules. A value exactly at its limit passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_capital_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """For each rule, whether a row of ``measure`` breaks it."""
        words = F.col("n_words")
        return {
            "short": words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "capitals": 100 * F.col("n_capitals")
            > self.max_capital_percent * F.col("word_chars"),
        }


class BetaPrior(NamedTuple):
    """Imagined failed and passed documents, which are added to those of every host."""

    alpha: float
    beta: float


def compute_text_metrics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, the ``host`` named by a column of domains or URLs, and the text's counts.

    ``n_lines`` counts lines with a word, and ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words``
    counts the words inside any three-word window that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *document_key_columns(),
        _extract_host(host).alias("host"),
        text.alias("text"),
        once(F.regexp_extract_all(text, F.lit(_WORD), 0)).alias("words"),
    ).withColumn(
        "lines", once(F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_ascii(_SYMBOLS),
        "n_capitals": _count_ascii("A-Z"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeat_words(F.col("words")),
    }
    return split.select(
        "doc_id",
        "text_hash",
        "host",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """The beta distribution of failure rates behind ``(n_docs, n_failed)`` rows, by the method of moments.

    The spread that chance alone gives to small hosts is taken off first, as in Kleinman, "Proportions with
    Extraneous Variance" (1973). All hosts weigh the same, so that a huge one does not set the standard.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, chance = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if variance is None or mean in (0, 1) or chance == 1:
        return BetaPrior(1.0, 1.0)
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    weight = max(
        1 / max(correlation, 1 / (_MAX_PRIOR_WEIGHT + 1)) - 1, _MIN_PRIOR_WEIGHT
    )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def evaluate_hosts(
    measured: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Per host: its documents, their failures in all and by rule, the shrunk ``host_rate`` and ``host_kept``."""
    failures = rules.failures()
    tallies = (
        measured.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.greatest(*failures.values())).alias("n_failed"),
            *(
                F.count_if(failed).alias(f"n_failed_{name}")
                for name, failed in failures.items()
            ),
        )
    )
    hosts = materialize(tallies, "hosts")
    alpha, beta = fit_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_rate": rate, "host_kept": rate <= rules.max_host_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Per row: the columns of ``measure``, the ``failed_rules``, ``host_rate``, ``host_kept`` and ``kept``.

    A document is kept if it breaks no rule and its host is kept. A null text has no words, and a very long one is
    counted to its end. A row without a host is judged by its text alone, and its host columns are null. Repeated rows
    each count, and null ids are carried along. Other columns are ignored, and no documents give no rows.
    """
    measured = materialize(compute_text_metrics(docs, host), "quality")
    verdicts = evaluate_hosts(measured, rules).select("host", "host_rate", "host_kept")
    broken = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.failures().items()))
    )
    judged = join_lookup(measured, verdicts, "host").select(
        *measured.columns, broken.alias("failed_rules"), "host_rate", "host_kept"
    )
    return judged.withColumn(
        "kept", (F.size("failed_rules") == 0) & F.coalesce("host_kept", F.lit(True))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The rows that ``judge`` keeps, with all their columns. A document on several hosts is judged on each."""
    return without(
        docs,
        evaluate_documents(docs, rules, host).filter("NOT kept"),
        host=_extract_host(host),
    )


def _extract_host(column: str) -> Column:
    return F.nullif(F.regexp_extract(F.lower(column), _HOST, 1), F.lit(""))


def _count_ascii(characters: str) -> Column:
    return F.octet_length("text") - F.octet_length(
        F.regexp_replace("text", f"[{characters}]+", "")
    )


def _count_repeat_words(words: Column) -> Column:
    """Sorting a text's windows brings equal ones together, so no word leaves its row.

    Numbers sort much faster than texts. So the windows are first sorted by a hash, with their position in its
    lower bits, and only those that share their hash are then compared as text.
    """

    def window(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    def spelt_out(code: Column) -> Column:
        at = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(F.concat_ws(" ", *window(at)).alias("text"), at.alias("at"))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    codes = F.transform(
        starts, lambda at: F.shiftleft(F.xxhash64(*window(at)), 31).bitwiseOR(at)
    )
    suspects = _filter_duplicate_keys(codes, lambda code: F.shiftright(code, 31))
    repeated = _filter_duplicate_keys(
        F.transform(suspects, spelt_out), lambda found: found["text"]
    )
    covered = F.flatten(
        F.transform(repeated, lambda found: F.sequence(found["at"], found["at"] + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key, which must lead their sort order, another item has too."""

    def beside_their_like(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda item, i: (key(item) == key(F.get(ranked, i - 1)))
            | (key(item) == key(F.get(ranked, i + 1))),
        )

    return let(F.sort_array(items), beside_their_like)
