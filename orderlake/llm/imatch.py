"""I-Match fingerprints with randomised lexicons, with built-in functions only.

The lexicon is the corpus's terms within a band of inverse document frequency, which leaves out
both filler words and typos (Chowdhury et al., 2002). A text's signature is the hash of its sorted,
distinct lexicon terms. One changed term changes that, so a fingerprint also holds the signatures
under random subsets of the lexicon (Kołcz, Chowdhury and Alspector, 2004). Each subset here is
thinner than the one before, so the more two texts share, the more of their signatures agree.

A term is a run of letters, marks and digits, in lower case. A null text is empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import distinct_documents, text_or_empty
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

# Terms count if they are in at most one document in 5, and at least one in 2,000.
IDF_BAND = (math.log(5), math.log(2000))
# Subset i keeps each term with probability THINNING ** i, so the first is the whole lexicon.
NUM_SUBSETS = 32
SUBSAMPLING_RATE = 0.82
# A lexicon row is two longs. Larger lexicons are joined by a salted shuffle.
MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, seed: int = 0
) -> DataFrame:
    """The terms whose ln(rows / rows that hold the term) is within the band, counted over all rows.

    `term` is the term's hash. The upper half of `code` orders the terms, and bit i of its lower
    half says whether subset i keeps the term. However large the corpus, the lexicon has at most
    exp(upper end of the band) times as many terms as the average document.
    """
    idf = F.log(docs.count() / F.col("count"))

    def add_subset(bits: Column, subset: Column) -> Column:
        draw = F.pmod(F.xxhash64("term", subset, F.lit(seed)), F.lit(1 << 30)) / (
            1 << 30
        )
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), subset)
        return F.when(
            draw < F.pow(F.lit(SUBSAMPLING_RATE), subset), bits.bitwiseOR(bit)
        ).otherwise(bits)

    code = F.aggregate(
        F.lit(list(range(NUM_SUBSETS))), F.shiftleft("term", NUM_SUBSETS), add_subset
    )
    return materialize(
        docs.select(F.explode(_terms(text_or_empty())).alias("word"))
        .groupBy(F.xxhash64("word").alias("term"))
        .count()
        .filter(idf.between(*idf_band))
        .select("term", code.alias("code"))
    )


def fingerprint_documents(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """`doc_id` and `fingerprint` per document. Rows that repeat id and text are one document."""
    texts = distinct_documents(docs)
    return fingerprint_texts(texts, lexicon, ["doc_key"], ["doc_id"]).drop("doc_key")


def fingerprint_texts(
    texts: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    carried: Sequence[str] = (),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """The unique `key` and the `carried` columns of each row, and the `fingerprint` of its `text`.

    A fingerprint is an array of one signature per subset, null where the text has no term of the
    subset. A text without any lexicon term is hashed whole, so that it matches only its copies.
    """
    facts = F.struct(*carried, F.xxhash64(text_or_empty()).alias("_whole_text"))
    terms = (
        texts.select(
            *key, facts.alias("_facts"), _terms(text_or_empty()).alias("_terms")
        )
        .select(*key, "_facts", F.posexplode_outer("_terms").alias("_place", "_word"))
        .select(
            *key,
            F.expr("if(_place > 0, NULL, _facts) AS _facts"),
            F.xxhash64("_word").alias("term"),
        )
    )
    if lexicon.count() <= max_broadcast_terms:
        coded = terms.join(F.broadcast(lexicon), "term", "left")
    else:
        coded = lookup_join(
            terms.withColumn("_row", F.hash(*key)), lexicon, "term", spread="_row"
        )

    def signatures(codes: Column) -> Column:
        def signature(bit: Column) -> Column:
            return F.xxhash64(F.filter(codes, lambda code: code.bitwiseAND(bit) == bit))

        def unless_empty(value: Column, subset: Column) -> Column:
            has_terms = value != F.xxhash64(F.array().cast("array<long>"))
            return F.when(has_terms, value).when(
                subset == 0, F.col("_facts._whole_text")
            )

        bits = F.lit([1 << subset for subset in range(NUM_SUBSETS)]).cast("array<long>")
        return F.transform(F.transform(bits, signature), unless_empty)

    # Passing the codes as a lambda's argument sorts them once, not once per subset.
    fingerprint = F.transform(F.array(F.sort_array("_codes")), signatures)[0]
    return (
        coded.filter("code IS NOT NULL OR _facts IS NOT NULL")
        .groupBy(*key)
        .agg(
            F.collect_list("code").alias("_codes"),
            F.first("_facts", True).alias("_facts"),
        )
        .select(*key, "_facts.*", fingerprint.alias("fingerprint"))
        .drop("_whole_text")
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of signatures on which two fingerprints agree, of those that either has."""

    def agree(left: Column, right: Column) -> Column:
        return F.when(left.isNotNull() | right.isNotNull(), left.eqNullSafe(right))

    votes = F.array_compact(F.zip_with(one, other, agree))
    return F.size(F.array_remove(votes, False)) / F.size(votes)


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as its signatures in hexadecimal, between hyphens."""
    return F.array_join(
        F.transform(fingerprint, lambda signature: F.hex(signature)), "-", ""
    )


def _terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
