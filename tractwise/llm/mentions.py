"""Finding personal data of fixed formats, and tokens shaped like identifiers, in SQL expressions.

The regular expressions are possessive and start only at the beginning of a run of their characters.
That leaves their matches unchanged, but keeps time linear and the stack flat on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.corpus import text_digest, text_or_empty

_CONTEXT_CHARS = 60
_MIN_IDENTIFIER_CHARS = 6


@dataclass(frozen=True)
class PiiFormat:
    """Leftmost, non-overlapping matches of ``regex`` are of this ``kind`` if they pass a test."""

    kind: str
    regex: str
    passes: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn test."""

    def term(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, addend: total + addend)
    return F.when(F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0)


FIXED_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)

# Groups of digits, as in "030 1234 567", or a token with a digit, an at sign or an underscore.
IDENTIFIER_FORMAT = PiiFormat(
    "identifier",
    r"(?<![\p{L}0-9@_./+-])(?:[0-9]++(?:\)? \(?[0-9][0-9-]*+)++(?!\p{L})"
    r"|(?=[\p{L}./+-]*+[0-9@_])[\p{L}0-9@_./+-]*[\p{L}0-9])",
    lambda value: F.length(value) >= _MIN_IDENTIFIER_CHARS,
)

FORMATS = (*FIXED_FORMATS, IDENTIFIER_FORMAT)


def find_mentions(docs: DataFrame, text: str) -> DataFrame:
    """One row per match that passes its test, in each row of ``docs``.

    The columns are the text's ``digest``, the ``kind``, ``start`` and ``end`` in code points, the
    digest of the matched value as ``instance``, and the lexical ``patterns`` around it.
    """
    # Every format needs one of these characters, so other texts can't have a match.
    texts = docs.select(text_or_empty(text).alias("text")).filter(
        F.col("text").rlike("[0-9@_]")
    )
    cut = texts.select(
        text_digest("text").alias("digest"),
        *(
            F.regexp_extract_all("text", F.lit(f.regex), 0).alias(f.kind)
            for f in FORMATS
        ),
        *(F.split("text", f.regex).alias(f"{f.kind}_gaps") for f in FORMATS),
    )
    matches = F.concat(
        *(
            _build_valid_matches(f, F.col(f.kind), F.col(f"{f.kind}_gaps"))
            for f in FORMATS
        )
    )
    return cut.select("digest", F.inline(matches)).select(
        "digest",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        text_digest("value").alias("instance"),
        _extract_context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )


def _build_valid_matches(form: PiiFormat, values: Column, gaps: Column) -> Column:
    """The values that pass, each with its ``end`` and the gaps ``before`` and ``after`` it."""
    before = F.slice(gaps, 1, F.size(values))
    after = F.slice(gaps, 2, F.size(values))
    steps = F.zip_with(
        before, values, lambda gap, value: F.length(gap) + F.length(value)
    )
    matches = F.arrays_zip(
        values.alias("value"),
        _prefix_sums(steps).alias("end"),
        before.alias("before"),
        after.alias("after"),
        F.array_repeat(F.lit(form.kind), F.size(values)).alias("kind"),
    )
    return F.filter(matches, lambda match: form.passes(match["value"]))


def _prefix_sums(values: Column) -> Column:
    """Prefix sums in log n sweeps. Appending them one by one would copy the array n times."""
    sweeps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def sweep(sums: Column, distance: Column) -> Column:
        return F.transform(
            sums, lambda own, i: own + F.zeroifnull(F.get(sums, i - distance))
        )

    return F.aggregate(
        F.transform(sweeps, lambda k: F.pow(2, k).cast("int")), values, sweep
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Up to two neighbouring words on the same line: ``b _``, ``a b _``, ``b _ c``, ``_ c d``."""

    def word(context: Column, index: int) -> Column:
        words = F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        return F.try_element_at(words, F.lit(index))

    left = F.substring_index(F.right(before, F.lit(_CONTEXT_CHARS)), "\n", -1)
    right = F.substring_index(F.left(after, F.lit(_CONTEXT_CHARS)), "\n", 1)
    a = word(left, -2)
    b = word(left, -1)
    c = word(right, 1)
    d = word(right, 2)
    return F.array_compact(
        F.array(
            F.concat(b, F.lit(" _")),
            F.concat(a, F.lit(" "), b, F.lit(" _")),
            F.concat(b, F.lit(" _ "), c),
            F.concat(F.lit("_ "), c, F.lit(" "), d),
        )
    )
