"""Finding and redacting personal data with built-in functions only.

A pattern proposes spans, a validator such as a checksum confirms them, and the words nearby raise
or lower their score. The patterns are possessive and start only where a run of their characters
does, so long runs of letters or digits take linear time and no stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.columns import evaluate_once, prefix_sums, sanitize_text

MIN_SCORE = 0.5

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.3
# Words that announce a number which identifies a thing rather than a person.
_NEGATIVE_CONTEXT_WORDS = "order|invoice|serial|version|sku|isbn|tracking|part|batch"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

# The countries whose international bank account numbers have each length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Texts without a match of the cheap `hint` are not searched. A match of `pattern` that
    `is_valid` starts at `score`, and gains if one of the `context` words is near. A `certain`
    kind is reported whatever its score.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(match: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), term)
    total = F.aggregate(terms, F.lit(0), lambda so_far, value: so_far + value)
    return F.length(_extract_digits(match)).between(12, 19) & (total % 10 == 0)


def _iban_pattern() -> str:
    """A known length tells the last group from a following word; other countries are guessed."""
    known = (
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    other = (
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}[0-9]|[A-Z0-9]{1,3})?"
    )
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(known)}|{other})\b"


def _passes_mod_97(match: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), append)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _passes_mod_23(match: Column) -> Column:
    # The check letters of Spanish identity numbers, by remainder.
    letters = F.lit("TRWAGMYFPDXBNJZSQVHLCKE")
    letter = F.substr(letters, _extract_digits(match).cast("int") % 23 + 1, F.lit(1))
    return match.endswith(letter)


def _has_valid_octets(match: Column) -> Column:
    byte = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return F.forall(F.split(match, r"\."), lambda part: part.rlike(byte))


RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda match: F.lit(True),
        score=0.8,
        context="e-?mail|contact|write|courriel|correo",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=_has_valid_octets,
        score=0.6,
        context="ip|address|host|server|client|adresse|dirección",
        certain=True,
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=_passes_luhn,
        score=0.65,
        context="card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta",
        certain=True,
    ),
    Recognizer(
        kind="phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.6,
        context="phone|tel|telephone|call|mobile|fax|téléphone|telefon|teléfono",
        certain=True,
    ),
    Recognizer(
        kind="iban",
        hint="[0-9]",
        pattern=_iban_pattern(),
        is_valid=_passes_mod_97,
        score=0.8,
        context="iban|account|bank|transfer|compte|konto|cuenta",
    ),
    Recognizer(
        kind="dni",
        hint="[0-9]",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        is_valid=_passes_mod_23,
        score=0.5,
        context="dni|nif|identidad|documento",
    ),
    Recognizer(
        kind="ssn",
        hint="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        context="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]",
        pattern=r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+\b",
        is_valid=lambda match: F.length(_extract_digits(match)).between(9, 12),
        score=0.3,
        context="phone|tel|telephone|call|mobile|fax|téléphone|telefon|teléfono",
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The spans of personal data in a text that is not null, by `start` and then by `rank`.

    A span has a `kind`, that kind's `rank` among `recognizers`, a `score`, and a `start` and an
    exclusive `end` in code points. Spans of one kind never overlap, but those of two kinds may.
    """
    found = (
        _find_spans(text, kind, rank, min_score)
        for rank, kind in enumerate(recognizers)
    )
    return F.sort_array(F.concat(*found))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """One row per row of `docs`: its `doc_id` and the `spans` of `personal_data` in its `text`.

    A null or empty text has no spans, and long texts are searched whole. Null and repeated
    `doc_id`s pass through, other columns are ignored, and no rows give no rows.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    spans = detect_pii_spans(F.col("text"), recognizers, min_score)
    return texts.select("doc_id", spans.alias("spans"))


def redact_documents(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """`docs` with each span of `text` replaced by its kind, as in `<EMAIL>`.

    Spans that overlap share the placeholder of the first. A null text stays null, and every row
    and every other column stays as it is.
    """
    spans = evaluate_once(
        sanitize_text(), lambda text: detect_pii_spans(text, recognizers, min_score)
    )

    def redacted(found: Column) -> Column:
        return F.when(
            F.size(found) > 0, _replace_spans(sanitize_text(), found)
        ).otherwise(F.col("text"))

    return docs.withColumn("text", evaluate_once(spans, redacted))


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """The matches and the gaps between them give all offsets, with no search for each match.

    A span's context is cut from the whole text, so it reaches past the matches beside it.
    """

    def located(matches: Column, gaps: Column, wide: Column) -> Column:
        def span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            before = _slice_utf32(
                wide, F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start
            )
            after = _slice_utf32(wide, end, end + _CONTEXT_CHARS)
            fields = {
                "start": start,
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(recognizer.kind),
                "score": _score_context(F.concat_ws(" ", before, after), recognizer),
            }
            found = F.struct(*(value.alias(name) for name, value in fields.items()))
            return F.when(recognizer.is_valid(matches[i]), found)

        advances = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        lowest = 0.0 if recognizer.certain else min_score
        spans = F.transform(prefix_sums(advances), span)
        return F.filter(spans, lambda found: found["score"] >= lowest)

    def confirmed(matches: Column) -> Column:
        def among(gaps: Column) -> Column:
            encoded = F.encode(text, "UTF-32")
            return evaluate_once(encoded, lambda wide: located(matches, gaps, wide))

        spans = evaluate_once(F.split(text, recognizer.pattern), among)
        return F.when(F.size(matches) > 0, spans)

    proposed = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = F.when(text.rlike(recognizer.hint), evaluate_once(proposed, confirmed))
    return F.coalesce(spans, F.array().cast(_SPANS_SCHEMA))


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def mentions(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    shift = _SUPPORT * mentions(recognizer.context) - _DOUBT * mentions(
        _NEGATIVE_CONTEXT_WORDS
    )
    return F.round(
        F.greatest(F.least(recognizer.score + shift, F.lit(1.0)), F.lit(0.0)), 2
    )


def _slice_utf32(wide: Column, start: Column, end: Column) -> Column:
    """The code points from `start` up to `end` of a text in UTF-32, as far as it has them."""
    part = F.substr(wide, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")


def _replace_spans(text: Column, spans: Column) -> Column:
    """Cut `text` as UTF-32, where an offset is found at once instead of by counting up to it.

    With starts and ends sorted apart, the text between the i-th end and the next start is covered
    by no span, and all other text is.
    """

    def joined(wide: Column, ends: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            covered = F.coalesce(F.get(ends, i - 1), F.lit(0))
            placeholder = F.format_string("<%S>", span["kind"])
            piece = F.concat(_slice_utf32(wide, covered, span["start"]), placeholder)
            return F.when(span["start"] >= covered, piece)

        rest = _slice_utf32(wide, F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda wide: evaluate_once(
            F.sort_array(spans["end"]), lambda ends: joined(wide, ends)
        ),
    )
