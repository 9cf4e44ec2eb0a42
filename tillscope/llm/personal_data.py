"""Finding and masking emails, IP addresses, card numbers, phone numbers and secrets, in SQL functions only.

A span is a struct of `start` and `end` in code points, end exclusive, its `kind` with that kind's `rank`, the `value`
that it covers and the `replacement` for it. All work on a text takes time in proportion to its length.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillscope.llm.expressions import let, running

SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string, value string, replacement string>>"
PII_KINDS = ("email", "ip", "card", "phone", "number", "secret", "term")
# The lookbehinds and possessive quantifiers change no match. They keep Java's matcher from trying a long run of
# letters or digits again at each of its characters, and from recursing once per digit.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A card or phone number that stands right beside other digits, which the patterns above take in as well.
STANDALONE_CARD_PATTERN = r"[0-9](?<![0-9][0-9])[0-9]{11,18}(?![0-9])"
INTERNATIONAL_PHONE_PATTERN = r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}(?![0-9])"
# A long value with a digit in it that is assigned to a name for credentials, together with that name.
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)["']?\x20{0,3}[=:]\x20{0,3}"""
    r"""(["']?)(?=[A-Za-z_+/.-]{0,63}[0-9])[\w+/.-]{16,}+=*+\1"""
)
PREFILTER_PATTERN = "[0-9@]"
UTF_32_BYTES = 4


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
}


def empty_spans() -> Column:
    """The empty list of spans."""
    return array().cast(SPANS_SCHEMA)


def find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """A span for each leftmost, non-overlapping match. Offsets are the running lengths of the matches and the gaps."""

    def locate(values: Column) -> Column:
        def span(value: Column, end: Column) -> Column:
            start = end - length(value)
            rank = lit(PII_KINDS.index(kind))
            return struct(start, rank, end, lit(kind), value, lit(f"[{kind.upper()}]"))

        def strides(gaps: Column) -> Column:
            return transform(values, lambda value, n: length(gaps[n]) + length(value))

        offsets = running(let(split(text, pattern), strides), add)
        return let(
            offsets,
            lambda ends: transform(values, lambda value, n: span(value, ends[n + 1])),
        )

    found = regexp_extract_all(text, lit(pattern), 0)
    return let(
        found,
        lambda values: when(
            size(values) > 0, locate(values).cast(SPANS_SCHEMA)
        ).otherwise(empty_spans()),
    )


def personal_spans(text: Column) -> Column:
    """The spans of all four kinds in a text that is not null, by start and then by kind.

    Each kind is matched on its own, so spans of different kinds may overlap. A match that fails its kind's check is
    dropped, and its characters are not tried again.
    """

    def checked(kind: str) -> Column:
        spans = find_match_spans(text, PATTERNS[kind], kind)
        return (
            F.filter(spans, lambda span: VALIDATORS[kind](span["value"]))
            if kind in VALIDATORS
            else spans
        )

    return when(
        text.rlike(PREFILTER_PATTERN), sort_array(concat(*map(checked, PATTERNS)))
    ).otherwise(empty_spans())


def run_on_numbers(text: Column) -> Column:
    """Spans of the kind `number` for cards and phones that are valid once their neighbouring digits are left out."""
    cards = F.filter(
        find_match_spans(text, STANDALONE_CARD_PATTERN, "number"),
        lambda span: _is_card(span["value"]),
    )
    return when(
        text.rlike("[0-9]"),
        concat(cards, find_match_spans(text, INTERNATIONAL_PHONE_PATTERN, "number")),
    ).otherwise(empty_spans())


def assigned_secrets(text: Column) -> Column:
    """Spans of the kind `secret` for tokens, keys and passwords that are written out as in a program or its settings."""
    has_assignment = text.contains("=") | text.contains(":")
    return when(
        has_assignment, find_match_spans(text, SECRET_ASSIGNMENT_PATTERN, "secret")
    ).otherwise(empty_spans())


def normalise_entity(span: Column) -> Column:
    """What a span names, whatever its case and separators."""
    value = when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(lower(span["value"]))
    return concat_ws(":", span["kind"], value)


def spelled(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    labels = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(labels, ",")


def running_max_ends(spans: Column) -> Column:
    """For sorted spans, how far the text is covered before each of them, and lastly after all of them."""
    return running(spans["end"], greatest)


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild(points: Column, reach: Column) -> Column:
        def with_following_text(span: Column, n: Column) -> Column:
            stop = coalesce(get(spans, n + 1)["start"] * UTF_32_BYTES, length(points))
            start = reach[n + 1] * UTF_32_BYTES
            # The decoder takes the first byte order mark away, so it is given one that is not the text's own.
            following = concat(
                lit("\ufeff".encode("utf-32-be")),
                substring(points, start + 1, stop - start),
            )
            replacement = when(span["start"] >= reach[n], span["replacement"])
            return concat_ws("", replacement, decode(following, "UTF-32"))

        return concat(
            left(text, spans[0]["start"]),
            array_join(transform(spans, with_following_text), ""),
        )

    # In UTF-8, finding a code point means reading all the text before it. In UTF-32 it is a multiplication.
    rebuilt = let(
        encode(text, "UTF-32"),
        lambda points: let(
            running_max_ends(spans), lambda reach: rebuild(points, reach)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with its sorted spans replaced. Overlapping spans are replaced as one, like the first of them."""
    return let(spans, lambda found: _replace_spans(text, found))
