"""Detect licences in documents using the Dice coefficient of word bigrams against known templates.

A licence is usually a small part of a document, so the text is split into *segments* at line and sentence boundaries,
and each *passage* (any run of consecutive segments) is scored separately. Three filters prune most comparisons without
causing false negatives. A coefficient of ``t`` requires at least ``t / (2 - t)`` of each side's bigrams to be shared,
so:

* a passage is compared only with templates whose size is within that ratio of its own,
* it is compared only if at least that fraction of its bigrams occurs in the templates, and
* a document is segmented only if it contains one of a few long keywords, without which no template can match.

A single pass over the segments maintains a list of recent distinct bigrams, newest first. Every passage ending at the
current segment is a prefix of that list, so the cost is linear in the text length, even when lines repeat.

The scan is a single expression of built-in functions, with no shuffle and no Python on the executors.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    ceil,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from doorstep.llm.columns import let, text_or_empty, word_ngrams
from doorstep.llm.license_templates import TEMPLATES, Template

_SEGMENT_BOUNDARY_PATTERN = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\R"
_TEMPLATES_SCHEMA = "array<struct<license string, terms string, text string, bigrams array<string>, quotes array<string>>>"
_RECENT_BIGRAMS_SCHEMA = "array<struct<bigram string, piece int, known boolean>>"
_MATCHES_SCHEMA = "array<struct<dice double, license string, terms string, quotes array<string>, shared array<string>>>"
_EPSILON = 1e-9
_SHORT_WORD_LENGTH = 3


def normalised_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, dropping punctuation and comment markers and unifying licence/license."""
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(text: Column) -> Column:
    return let(
        normalised_words(text), lambda words: array_distinct(word_ngrams(words, 2))
    )


def _templates_literal(templates: Sequence[dict]) -> Column:
    return from_json(lit(json.dumps(templates)), _TEMPLATES_SCHEMA)


def _with_bigrams(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Compute each template's bigrams using the same normalisation as for documents.

    ``quotes`` lists the other licences that have a template whose bigrams are a proper subset of this template's.
    """
    templates_df = spark.range(1).select(
        inline(_templates_literal([template._asdict() for template in templates]))
    )
    rows = templates_df.select(
        "license", "terms", _bigrams(col("text")).alias("bigrams")
    ).collect()
    license_bigrams = [(row.license, set(row.bigrams)) for row in rows if row.bigrams]

    def find_contained_licenses(row: Row) -> list[str]:
        return sorted(
            {
                spdx_id
                for spdx_id, bigrams in license_bigrams
                if bigrams < set(row.bigrams)
            }
            - {row.license}
        )

    return [
        {**row.asDict(), "quotes": find_contained_licenses(row)}
        for row in rows
        if row.bigrams
    ]


def _select_keywords(bigrams: Sequence[str], ratio: float) -> set[str]:
    """Select keywords, longest first, so that a text with none of them has less than ``ratio`` of ``bigrams``.

    Short words are too common to be selective, so their bigrams are used instead.
    """
    remaining, keywords = [bigram.split() for bigram in bigrams], set()
    while len(remaining) >= ratio * len(bigrams):
        longest = max(
            (word for pair in remaining for word in pair),
            key=lambda word: (len(word), word),
        )
        keywords |= (
            {longest}
            if len(longest) > _SHORT_WORD_LENGTH
            else {" ".join(pair) for pair in remaining if longest in pair}
        )
        remaining = [pair for pair in remaining if longest not in pair]
    return keywords


def _contains_any_keyword(words: Column, keywords: Sequence[str]) -> Column:
    """Check whether any word or bigram of ``words`` is in ``keywords``."""

    def starts_keyword(word: Column, i: Column) -> Column:
        is_keyword = word.isin(keywords) | concat_ws(" ", word, get(words, i + 1)).isin(
            keywords
        )
        return (
            word.isin(sorted({keyword.split()[0] for keyword in keywords})) & is_keyword
        )

    return F.size(F.filter(words, starts_keyword)) > 0


def _segment_bigrams(text: Column, known_bigrams: Sequence[str]) -> Column:
    """Split text into segments and return the bigrams that end in each one.

    Each entry holds the ``bigram``, the index of the segment where it starts (``piece``) and whether it is ``known``.
    """

    def annotate(bigrams: Column, segment_idx: Column) -> Column:
        def build_entry(bigram: Column) -> Column:
            return struct(
                bigram.alias("bigram"),
                segment_idx.alias("piece"),
                bigram.isin(known_bigrams).alias("known"),
            )

        return transform(bigrams, build_entry)

    def extract_bigrams(segments: Column) -> Column:
        def build_entries(words: Column, i: Column) -> Column:
            boundary = array_compact(
                array(concat(element_at(get(segments, i - 1), -1), lit(" "), words[0]))
            )
            inner_bigrams = array_distinct(word_ngrams(words, 2))
            return let(
                inner_bigrams,
                lambda inner: concat(
                    annotate(inner, i), annotate(array_except(boundary, inner), i - 1)
                ),
            )

        return transform(segments, build_entries)

    segment_words = transform(split(text, _SEGMENT_BOUNDARY_PATTERN), normalised_words)
    return let(
        F.filter(segment_words, lambda words: F.size(words) > 0), extract_bigrams
    )


def _candidate_passages(recent: Column, ratio: float) -> Column:
    """Return the bigrams of each passage ending at the current segment, if at least ``ratio`` of them are known."""

    def select_prefixes(known_positions: Column) -> Column:
        def is_candidate(size: Column) -> Column:
            is_segment_boundary = ~recent[size - 1]["piece"].eqNullSafe(
                get(recent, size)["piece"]
            )
            return is_segment_boundary & (
                get(known_positions, ceil(size * ratio).cast("int") - 1) < size
            )

        sizes = sequence(
            lit(1), least(F.size(recent), F.size(known_positions) / ratio).cast("int")
        )
        return transform(
            F.filter(sizes, is_candidate),
            lambda size: F.slice(recent, 1, size)["bigram"],
        )

    positions = array_compact(
        transform(recent["known"], lambda is_known, i: when(is_known, i))
    )
    return when(
        array_contains(recent["known"], True), let(positions, select_prefixes)
    ).otherwise(array())


def _scan_segments(
    segments: Column, max_bigrams: int, find_matches: Callable[[Column], Column]
) -> Column:
    """Apply ``find_matches`` to the recent bigrams after each segment and collect the distinct matches."""

    def collect_matches(state: Column) -> Column:
        return concat(
            state["found"], array_except(find_matches(state["recent"]), state["found"])
        )

    def update_state(state: Column, segment: Column) -> Column:
        def exclude_bigrams(bigrams: Column) -> Column:
            return F.filter(
                state["recent"], lambda entry: ~array_contains(bigrams, entry["bigram"])
            )

        # Keep one extra bigram to detect whether a maximum-size prefix ends on a segment boundary.
        recent = F.slice(
            concat(segment, let(segment["bigram"], exclude_bigrams)), 1, max_bigrams + 1
        )
        return struct(recent.alias("recent"), collect_matches(state).alias("found"))

    initial = struct(
        array().cast(_RECENT_BIGRAMS_SCHEMA).alias("recent"),
        array().cast(_MATCHES_SCHEMA).alias("found"),
    )
    return aggregate(segments, initial, update_state, collect_matches)


def _best_match(bigrams: Column, templates: Column, ratio: float) -> Column:
    """Return the highest-scoring match among templates of compatible size. Ties go to the licence that sorts last."""

    def has_compatible_size(template: Column) -> Column:
        return F.size(template["bigrams"]).between(
            F.size(bigrams) * ratio, F.size(bigrams) / ratio
        )

    def score_template(template: Column) -> Column:
        def build_match(shared: Column) -> Column:
            dice = 2 * F.size(shared) / (F.size(bigrams) + F.size(template["bigrams"]))
            fields = [
                template[name].alias(name) for name in ("license", "terms", "quotes")
            ]
            return struct(dice.alias("dice"), *fields, shared.alias("shared"))

        return let(array_intersect(template["bigrams"], bigrams), build_match)

    return array_max(
        transform(F.filter(templates, has_compatible_size), score_template)
    )


def _best_matches_for_licenses(spdx_ids: Column, matches: Column) -> Column:
    return transform(
        spdx_ids,
        lambda spdx_id: array_max(
            F.filter(matches, lambda match: match["license"] == spdx_id)
        ),
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches whose shared bigrams all occur in a better match, e.g. a GPL header truncated before its version."""

    def drop_subsumed(best_matches: Column) -> Column:
        def subsumes(other: Column, match: Column) -> Column:
            return (other["dice"] > match["dice"]) & (
                F.size(array_except(match["shared"], other["shared"])) == 0
            )

        return F.filter(
            matches,
            lambda match: ~exists(best_matches, lambda other: subsumes(other, match)),
        )

    return let(
        _best_matches_for_licenses(array_distinct(matches["license"]), matches),
        drop_subsumed,
    )


def _best_per_license(matches: Column) -> Column:
    best = _best_matches_for_licenses(
        array_except(matches["license"], flatten(matches["quotes"])), matches
    )
    return sort_array(
        transform(best, lambda match: match.dropFields("quotes", "shared")), asc=False
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` with its ``terms`` and ``dice``, and all ``matches`` per input row.

    A passage matches its most similar template if their Dice coefficient is at least ``threshold``. ``matches`` holds
    the best match per licence in descending score order; if nothing matches, it is empty and the other three result
    columns are null. A licence is omitted when its text is contained in that of another matched licence, as
    BSD-2-Clause is in BSD-3-Clause. A match is also omitted when a higher-scoring match has all of its shared bigrams.

    Null or empty text matches no licence. IDs are passed through, so they may be null or duplicated. Texts may be any
    length, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = threshold / (2 - threshold) * (1 - _EPSILON)
    prepared = _with_bigrams(documents.sparkSession, templates)
    keywords = sorted(
        {
            word
            for template in prepared
            for word in _select_keywords(template["bigrams"], ratio)
        }
    )
    known_bigrams = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    max_bigrams = int(
        max((len(template["bigrams"]) for template in prepared), default=0) / ratio
    )
    templates_col = _templates_literal(prepared)

    def has_keyword(text: Column) -> Column:
        return let(
            normalised_words(text), lambda words: _contains_any_keyword(words, keywords)
        )

    def find_matches(recent: Column) -> Column:
        scored = transform(
            _candidate_passages(recent, ratio),
            lambda bigrams: _best_match(bigrams, templates_col, ratio),
        )
        return F.filter(scored, lambda match: match["dice"] >= threshold)

    segments = when(
        has_keyword(text_or_empty()), _segment_bigrams(text_or_empty(), known_bigrams)
    ).otherwise(array())
    matches = let(
        _scan_segments(segments, max_bigrams, find_matches), _drop_subsumed_matches
    )
    scanned = documents.select(
        "doc_id", explode(array(let(matches, _best_per_license))).alias("matches")
    )
    best = get("matches", 0)
    return scanned.select(
        "doc_id",
        *[best[name].alias(name) for name in ("license", "terms", "dice")],
        "matches"
    )
