"""Cosine similarity between passages and licence templates over sparse TF-IDF vectors, using only built-in functions.

Terms are unigrams and bigrams, weighted by ``1 + ln(count)`` times ``1 + ln((1 + n) / (1 + d))``, where ``d`` of the
``n`` templates contain the term. Out-of-vocabulary terms, such as names and years, get the minimum IDF. Vectors are
stored as one row per term, so dot products are computed by joining on the term.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions import let, once
from tickweir.llm import tables
from tickweir.llm.tables import materialize
from tickweir.session import broadcast_if_small, get_shuffle_partitions

UNRECOGNIZED = "NOASSERTION"

# A template is related to a passage if their shared terms make up at least this fraction of the passage's squared norm.
_MIN_RELATED_SIMILARITY = 0.6
# Fraction of the required template overlap that the prefilter assumes every passage already has.
_GRANT_THRESHOLD = 0.8
_SLOTS, _PROBES, _WHOLE = 2**17, 3, 10**4


class LicenseMatcher:
    """Match passages against the TF-IDF vectors of ``(license, text)`` templates, subject to a similarity threshold."""

    def __init__(self, templates: DataFrame, min_similarity: float = 0.0):
        self.min_similarity = min_similarity
        templates = templates.select("license", "text").dropna().distinct()
        tf_df = _compute_term_weights(
            templates.selectExpr(
                "struct(license, xxhash64(text) AS id) AS template", "text"
            )
        )
        idf = (1 + F.log((1 + templates.count()) / (1 + F.count("*")))).alias("rarity")
        self._rarities = _materialize_and_broadcast(tf_df.groupBy("term").agg(idf))
        norm = F.sqrt(
            F.sum(F.col("template_weight") ** 2).over(Window.partitionBy("template"))
        )
        tfidf_df = tf_df.join(self._rarities, "term")
        tfidf_df = tfidf_df.selectExpr(
            "term", "template", "weight * rarity AS template_weight"
        )
        self._postings = _materialize_and_broadcast(
            tfidf_df.withColumn("template_norm", F.round(norm, 9))
        )
        self.licenses = _materialize_and_broadcast(
            templates.select("license").distinct()
        )
        self._charges = self._charge_terms()

    def may_reach(self, passage: Column) -> Column:
        """Return a join-free prefilter that is false only if the passage cannot match any template.

        The squared cosine is bounded above by the fraction of the template's squared norm covered by the passage's
        terms. Every passage is assumed to contain a template's short, common terms. Each other term is scored by the
        fraction of the remaining required overlap that it supplies. A passage cannot match unless its scores sum to at
        least one.
        """

        def append_bigram_hashes(word_hashes: Column) -> Column:
            return F.concat(
                word_hashes,
                F.transform(
                    word_hashes,
                    lambda word_hash, i: _pair_hash(
                        word_hash, F.get(word_hashes, i + 1)
                    ),
                ),
            )

        def sum_scores(score_table: Column) -> Column:
            def has_score(term_hash: Column) -> Column:
                return reduce(
                    operator.and_,
                    (score_table[slot] > 0 for slot in _hash_slots(term_hash)),
                )

            def add_score(acc: Column, term_hash: Column) -> Column:
                return acc + F.least(
                    *(score_table[slot] for slot in _hash_slots(term_hash))
                )

            word_hashes = F.transform(words(passage), lambda word: F.xxhash64(word))
            return F.aggregate(
                F.array_distinct(
                    F.filter(let(word_hashes, append_bigram_hashes), has_score)
                ),
                F.lit(0.0),
                add_score,
            )

        # Bind the score table once; otherwise each reference would duplicate it in the query plan.
        return let(self._charges, sum_scores) >= _WHOLE

    def closest(self, passages: DataFrame) -> DataFrame:
        """Return the best template's ``license``, ``similarity``, ``weight`` and id for each ``(passage, text)`` row.

        ``akin`` lists the related templates, which contain most of the passage's wording. If a template of another
        licence matches on exactly the same terms, the passage is ambiguous and its licence is ``NOASSERTION``. Passages
        that share no term with any template, or score below ``min_similarity`` against all of them, are dropped.
        """
        # Everything below groups by passage, so repartitioning the texts once avoids shuffling their exploded terms.
        passages = passages.repartition(
            get_shuffle_partitions(passages.sparkSession), "passage"
        )
        vectors_df = _compute_term_weights(passages).join(
            self._rarities, "term", "left"
        )
        vectors_df = vectors_df.withColumn(
            "weight", F.expr("weight * coalesce(rarity, 1)")
        )
        vectors_df = vectors_df.withColumn(
            "square",
            F.sum(F.expr("weight * weight")).over(Window.partitionBy("passage")),
        )
        match_sql = """struct(
            round(product / sqrt(square) / template_norm, 9) AS similarity, template.license, template.id AS template,
            round(product, 6) AS product, template_norm AS weight)"""
        matches_df = (
            vectors_df.join(self._postings, "term")
            .groupBy("passage", "square", "template", "template_norm")
            .agg(
                F.expr("sum(weight * template_weight) AS product"),
                F.expr("sum(weight * weight) AS shared"),
            )
            .withColumn("fit", F.expr(match_sql))
            .groupBy("passage")
            .agg(
                F.collect_list(
                    F.when(F.col("fit.similarity") >= self.min_similarity, F.col("fit"))
                ).alias("fits"),
                F.expr(
                    f"collect_list(if(shared >= {_MIN_RELATED_SIMILARITY} * square, template.id, NULL)) AS akin"
                ),
            )
        )
        best_df = matches_df.filter("size(fits) > 0").withColumn(
            "best", F.array_max("fits")
        )
        has_equal_product = F.expr(
            "exists(fits, fit -> fit.license != best.license AND fit.product = best.product)"
        )
        is_tied = has_equal_product & (F.col("best.similarity") < 1)
        license = (
            F.when(is_tied, UNRECOGNIZED)
            .otherwise(F.col("best.license"))
            .alias("license")
        )
        return best_df.select(
            "passage",
            "best.similarity",
            license,
            "best.weight",
            "best.template",
            "akin",
        )

    def _charge_terms(self) -> Column:
        """Build the fixed-size score table. Each hash slot of a term holds at least its maximum score, rounded up."""
        tokens = F.split("term", " ")
        required_overlap = max(self.min_similarity**2, 1e-9)
        common_first_order = (
            F.array_max(F.transform(tokens, lambda word: F.length(word))),
            F.size(tokens),
            "term",
        )
        template_window = Window.partitionBy("template")
        norm_fraction = F.expr("pow(template_weight / template_norm, 2)")
        is_assumed_present = (
            F.sum(norm_fraction).over(template_window.orderBy(*common_first_order))
            <= _GRANT_THRESHOLD * required_overlap
        )
        remaining_overlap = required_overlap - F.sum(
            F.when(F.col("is_granted"), norm_fraction).otherwise(0)
        ).over(template_window)
        first_hash = F.xxhash64(tokens[0])
        second_hash = F.xxhash64(F.get(tokens, 1))
        term_hash = F.when(F.size(tokens) == 1, first_hash).otherwise(
            _pair_hash(first_hash, second_hash)
        )
        scores_df = (
            self._postings.withColumn("is_granted", is_assumed_present)
            .withColumn(
                "charge",
                F.least(
                    F.floor(norm_fraction / remaining_overlap * _WHOLE) + 1,
                    F.lit(_WHOLE),
                ),
            )
            .filter("NOT is_granted")
            .withColumn("slot", F.explode(F.array(*_hash_slots(term_hash))))
        )
        score_by_slot = dict(scores_df.groupBy("slot").agg(F.max("charge")).collect())
        return F.from_json(
            F.lit(str([score_by_slot.get(slot, 0) for slot in range(_SLOTS)])),
            "ARRAY<INT>",
        )


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, normalizing "licence" to "license"."""
    return F.array_remove(
        F.split(
            F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
            r"[^\p{L}\p{N}]+",
        ),
        "",
    )


def _pair_hash(first_hash: Column, second_hash: Column) -> Column:
    return F.shiftleft(first_hash, 1).bitwiseXOR(second_hash)


def _hash_slots(term_hash: Column) -> list[Column]:
    return [
        F.shiftright(term_hash, 20 * probe + 1).bitwiseAND(_SLOTS - 1).cast("int")
        for probe in range(_PROBES)
    ]


def _compute_term_weights(texts_df: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency, ``1 + ln(count)``, of each unigram and bigram in ``(key, text)`` rows."""
    key_col = texts_df.columns[0]
    tokens = F.col("words")
    bigrams = F.transform(
        tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
    )
    return (
        texts_df.select(key_col, once(words(F.col("text"))).alias("words"))
        .select(
            key_col, F.explode(F.concat(tokens, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(key_col, "term")
        .agg((1 + F.log(F.count("*"))).alias("weight"))
    )


def _materialize_and_broadcast(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df, "templates"), tables.MAX_BROADCAST_BYTES)
