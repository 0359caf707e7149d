"""Spans of text that may be personal data, with features of their format and context. All built-in functions.

*Strict* generators match the canonical formats; their matches are ``confirmed`` if they pass the format's own check.
*Loose* generators aim at recall alone, overlap freely, and leave the decision to a model.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from doorstep.llm.columns import let, running


class CandidateGenerator(NamedTuple):
    """A PII regex. ``needs`` is a cheap prefilter that must match every text that ``pattern`` matches."""

    kind: str
    pattern: str
    needs: str
    is_strict: bool = False


# Possessive quantifiers and lookbehinds keep matching linear in the text length and avoid stack overflows.
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_WRITTEN_AT = r"[\[(](?:at|AT)[\])]"
_WRITTEN_DOT = r" ?[\[(](?:dot|DOT)[\])] ?"
GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART_PATTERN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        is_strict=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", is_strict=True
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", is_strict=True),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", is_strict=True),
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART_PATTERN} ?{_WRITTEN_AT} ?[\w-]++(?:(?:\.|{_WRITTEN_DOT})[\w-]++)++",
        r"[\[(]",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){2}[ ./-]?[0-9]{3,4}(?![0-9])",
        "[0-9]",
    ),
    CandidateGenerator(
        "phone", r"[+(]?(?<![0-9])[0-9](?:[ ()./-]{0,2}+[0-9]){6,14}(?![0-9])", "[0-9]"
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9-])", "[0-9]"
    ),
)
STRICT_KINDS = [generator.kind for generator in GENERATORS if generator.is_strict]

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers.
_CUES = {
    "email": "e-?mail|mail|contact|write",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|tel|telephone|mobile|cell|fax|call",
    "national_id": "ssn|social security|taxpayer",
}
_NEGATIVE_CUES = (
    "order|invoice|isbn|sku|serial|tracking|ticket|version|build|total|price|ref"
)
_CONTEXT_CHARS = 24
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MIN_SPAN_LENGTH = 5

FEATURES = (
    *(f"is_{kind}" for kind in _CUES),
    "length",
    "digits",
    "digit_groups",
    "last_group_digits",
    "first_digit",
    "has_plus",
    "has_brackets",
    "passes_luhn",
    "is_well_formed",
    "is_date_or_time",
    "is_glued",
    "has_cue",
    "has_decoy",
)


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _featurize_match(match: Column) -> Column:
    kind = match["kind"]
    value = match["value"]
    digits = match["digits"]
    left_context = match["before"]
    is_well_formed = (
        when(
            kind == "ip",
            value.rlike(
                rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$|::|^(?:\w++:){{7}}"
            ),
        )
        .when(kind == "card", _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )
    cues = [
        when(kind == name, left_context.rlike(rf"(?i)\b(?:{words})\b"))
        for name, words in _CUES.items()
    ]
    features = {
        **{f"is_{name}": kind == name for name in _CUES},
        "length": length(value),
        "digits": length(digits),
        "digit_groups": regexp_count(value, lit("[0-9]+")),
        "last_group_digits": length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        "first_digit": coalesce(left(digits, lit(1)).try_cast("int"), lit(-1)),
        "has_plus": value.startswith("+"),
        "has_brackets": value.contains(")"),
        "passes_luhn": _passes_luhn(digits),
        "is_well_formed": is_well_formed,
        "is_date_or_time": value.rlike(
            r"^(?:\d{4}[./-]\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-]\d{4}|\d\d?:\d\d:\d\d)\b"
        ),
        "is_glued": left_context.rlike(r"\p{L}\z") | match["after"].rlike(r"\p{L}"),
        "has_cue": coalesce(*cues),
        "has_decoy": left_context.rlike(rf"(?i)\b(?:{_NEGATIVE_CUES})\b"),
    }
    return struct(
        *[match[name].alias(name) for name in ("start", "end", "kind")],
        (match["is_strict"] & is_well_formed).alias("confirmed"),
        array(*[features[name].cast("int") for name in FEATURES]).alias("features"),
    )


def _locate_matches(found: Column) -> Column:
    """Return one generator's matches, with offsets computed from the running sum of match and gap lengths."""
    values, gaps = found["values"], found["gaps"]

    def build_match(end: Column, i: Column) -> Column:
        return struct(
            found["kind"].alias("kind"),
            found["is_strict"].alias("is_strict"),
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            regexp_replace(values[i], "[^0-9]+", "").alias("digits"),
            substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            substring(gaps[i + 1], 1, 1).alias("after"),
        )

    lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
    ends = F.slice(running(lengths, lambda acc, x: acc + x), 2, size(values))
    return F.filter(
        transform(ends, build_match),
        lambda span: span["end"] - span["start"] >= _MIN_SPAN_LENGTH,
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches and the gaps around them, or null if there are no matches."""

    def with_gaps(values: Column) -> Column:
        fields = lit(generator.kind).alias("kind"), lit(generator.is_strict).alias(
            "is_strict"
        )
        gaps = split(text, generator.pattern)
        return when(
            size(values) > 0,
            struct(*fields, values.alias("values"), gaps.alias("gaps")),
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)


def candidate_spans(text: Column) -> Column:
    """Return an array of ``start``, ``end`` (code points, end exclusive), ``kind``, ``confirmed`` and ``features``."""
    searches = [
        when(
            text.rlike(prefilter),
            array(
                *[_find_matches(text, g) for g in GENERATORS if g.needs == prefilter]
            ),
        )
        for prefilter in dict.fromkeys(generator.needs for generator in GENERATORS)
    ]
    matches = array_compact(flatten(array_compact(array(*searches))))
    return transform(flatten(transform(matches, _locate_matches)), _featurize_match)


def weak_label(candidate: Column) -> Column:
    """Label an unannotated candidate using format checks and context keywords. Returns null if inconclusive."""

    def is_set(name: str) -> Column:
        return candidate["features"][FEATURES.index(name)] == 1

    return (
        when(candidate["confirmed"], True)
        .when(
            ~is_set("is_well_formed")
            | is_set("is_date_or_time")
            | is_set("has_decoy")
            | is_set("is_glued"),
            False,
        )
        .when(is_set("has_cue") | is_set("passes_luhn") | is_set("is_email"), True)
    )
