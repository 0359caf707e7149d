"""Labeled examples for training the span model when a corpus has no annotations. All values are synthetic.

Format checks and context keywords cannot label the most important candidates, such as a phone number with no keyword
or an amount that resembles one. These examples cover such cases, with labels that are not derived from any feature.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)


class ExampleTemplate(NamedTuple):
    """Prefixes (``leads``) and value formats (``layouts``) to combine. ``kind`` is None for hard negatives."""

    kind: str | None
    leads: list[str]
    layouts: list[str]


# Prefixes that carry no signal, and prefixes that indicate a reference number or a phone number.
_NEUTRAL_PREFIXES = ["and", "it is", "see"]
_REFERENCE_PREFIXES = ["order", "invoice no.", "serial"]
_PHONE_PREFIXES = ["call", "tel.", "mobile:"]
# Value formats, where # is a placeholder for any digit.
_PHONE_FORMATS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "1-8##-###-####",
    "0## #### ####",
    "(0##) #### ####",
    "0# ## ## ## ##",
]
_BARE_NUMBER_FORMATS = ["#########", "##########", "###########", "############"]
_AMOUNT_FORMATS = [
    "1## ### ###",
    "2 ### ### ###",
    "3#.###.###.###",
    "4##.###.###.###",
    "#######.##",
    "##.########",
]
_DATE_FORMATS = ["20##-0#-1#", "1#.0#.20##", "20##-0#-1# 1#:3#:0#", "19##-20##"]
EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        [*_NEUTRAL_PREFIXES, "write to"],
        ["user## [at] example [dot] org", "user##(at)example.com"],
    ),
    ExampleTemplate(
        "ip",
        [*_NEUTRAL_PREFIXES, "host"],
        ["2001:db8::##:#a#", "fe80::#f:##", "2001:0db8:####:#a##:####:####:##c#:####"],
    ),
    ExampleTemplate(
        "card",
        [*_NEUTRAL_PREFIXES, "card"],
        ["4111.1111.1111.1111", "5555/5555/5555/4444"],
    ),
    ExampleTemplate("phone", _NEUTRAL_PREFIXES + _PHONE_PREFIXES, _PHONE_FORMATS),
    ExampleTemplate("phone", _PHONE_PREFIXES, _BARE_NUMBER_FORMATS),
    ExampleTemplate("national_id", [*_NEUTRAL_PREFIXES, "SSN"], ["###-##-####"]),
    ExampleTemplate(
        None,
        _NEUTRAL_PREFIXES,
        [*_BARE_NUMBER_FORMATS, *_AMOUNT_FORMATS, "978-#-###-#####-#"],
    ),
    ExampleTemplate(None, _NEUTRAL_PREFIXES + _PHONE_PREFIXES, _DATE_FORMATS),
    ExampleTemplate(
        None,
        _REFERENCE_PREFIXES,
        [*_PHONE_FORMATS, *_BARE_NUMBER_FORMATS, "###-##-####"],
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, examples_per_format: int = 60
) -> DataFrame:
    """Short ``text``s with their ``truth``: an array of the ``start``, ``end`` and ``kind`` of their personal data."""

    def to_struct(template: ExampleTemplate) -> Column:
        return struct(
            *[lit(value).alias(name) for name, value in template._asdict().items()]
        )

    def sample_index(position: Column, num_choices: Column) -> Column:
        return pmod(xxhash64("id", "layout", position), num_choices).cast("int")

    def fill_placeholder(character: Column, position: Column) -> Column:
        return when(
            character == "#", sample_index(position, lit(10)).cast("string")
        ).otherwise(character)

    templates = spark.range(examples_per_format).select(
        "id", inline(array(*map(to_struct, EXAMPLE_TEMPLATES)))
    )
    parts = templates.withColumn("layout", explode("layouts")).select(
        "kind",
        concat(col("leads")[sample_index(lit(-1), size("leads"))], lit(" ")).alias(
            "lead"
        ),
        concat_ws("", transform(split("layout", ""), fill_placeholder)).alias("value"),
    )
    text = concat("lead", "value")
    span = struct(length("lead").alias("start"), length(text).alias("end"), "kind")
    return parts.select(
        text.alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("truth"),
    )
