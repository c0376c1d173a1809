"""Find and mask personal data with Spark SQL functions only.

Patterns propose spans; checksums and ranges confirm them (Luhn for payment
cards, mod 97 for bank accounts, 0-255 for address parts); words nearby raise
or lower the score of what is left uncertain.

Kinds and what makes a span count:

- ``email``, ``ip``, ``card``, ``phone``: the pattern and its check alone.
- ``iban``: two letters, two check digits and 11 to 30 more characters, valid by mod 97.
- ``local_phone``: a number without country code, only beside a word such as "call".

Positions count code points from 0; ends are exclusive. Spans of one kind never
overlap; spans of different kinds can.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.columns import unused_name

# Repetitions are matched 500 at a time, so that very long runs don't exhaust the stack
# of the pattern matcher. Each pattern is written so that it fails early inside words.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
    r"(?:(?>(?:\.[A-Za-z0-9-]++){1,500}))++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:(?>(?:[\x20-]?[0-9]){1,500}))++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+.-])(?<![0-9+][\x20(])\(?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-][0-9]{3,4}(?![\x20.-]?[0-9])"

# Words that make a bare number a phone number, within CONTEXT characters before it.
PHONE_WORDS = r"(?i)(?<!\p{L})(?:phone|tel|telephone|call|mobile|fax|telefon|anruf|téléphone|appelez|teléfono|llame|móvil)(?!\p{L})"
CONTEXT = 30

TOGETHER = 256  # findings put into one array at a time; appending copies what is there

KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
BASE_KINDS = KINDS[:4]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a right last digit by the Luhn rule."""
    n = F.length(digits)
    total = F.aggregate(
        F.sequence(F.lit(1), n),
        F.lit(0),
        lambda s, i: s
        + F.when((n - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), F.substring(digits, i, F.lit(1)).cast("int") + 1)
        ),
    )
    return total % 10 == 0


def iban_valid(text: Column) -> Column:
    """Whether an account number is 1 modulo 97 once its first four characters stand last
    and letters count from 10."""
    plain = F.replace(text, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


def _confirmed(kind: str, hit: Column, before: Column) -> tuple[Column, Column]:
    """Whether a proposed span counts, and its score."""
    n = F.length(_digits(hit))
    if kind == "ip":
        # As doubles, parts of any length compare rightly.
        return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255), F.lit(0.8)
    if kind == "card":
        return n.between(14, 19) & luhn_valid(_digits(hit)), F.lit(0.9)
    if kind == "phone":
        return n.between(10, 15), F.lit(0.8)
    if kind == "iban":
        return iban_valid(hit), F.lit(0.95)
    if kind == "local_phone":
        score = F.when(before.rlike(PHONE_WORDS), 0.7).otherwise(0.3)
        return n.between(8, 12) & (score >= 0.5), score
    return F.lit(True), F.lit(0.95)


def _gathered(items: Column, found: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``at`` and the arrays ``found`` after ``step`` went through all ``items``, which begin with
    0 and ``found``; the arrays of every ``TOGETHER`` items are kept apart and joined at last."""
    last = F.floor((F.size(items) - 1) / TOGETHER).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * TOGETHER + 1, TOGETHER))

    def block(state: Column, some: Column) -> Column:
        return F.aggregate(
            some,
            F.struct(state["at"].alias("at"), found.alias("found")),
            step,
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")),
        )

    none = F.slice(F.array(found), 1, 0)
    return F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        block,
        lambda done: F.struct(done["at"].alias("at"), F.flatten(done["found"]).alias("found")),
    )


def _spans(df: DataFrame, kind: str, pattern: str, possible: Column) -> DataFrame:
    """Add the array ``kind`` of ``(start, order, end, kind, score)``.

    The text between the hits gives their positions. ``possible`` is a cheap
    test without which the pattern can't match."""
    hits, gaps, pairs = f"_{kind}_hits", f"_{kind}_gaps", f"_{kind}_pairs"
    df = df.withColumn(hits, F.when(possible, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))))
    df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.split("_text", pattern, -1)))
    df = df.withColumn(pairs, F.arrays_zip(F.slice(F.col(gaps), 1, F.size(hits)).alias("gap"), F.col(hits).alias("hit")))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        valid, score = _confirmed(kind, pair["hit"], F.right(pair["gap"], F.lit(CONTEXT)))
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            score.cast("double").alias("score"),
        )
        found = F.when(valid, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = _gathered(F.col(pairs), empty, step)["found"]
    return df.withColumn(kind, F.when(F.size(hits) > 0, found).otherwise(empty)).drop(hits, gaps, pairs)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data`` (under an unused name if that is taken, see
    :func:`unused_name`): an array of ``(start, order, end, kind, score)``
    by start and then by kind. NULL and empty texts have none."""
    kept = docs.columns
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.coalesce(text, F.lit("")).alias("_text"))
    df = df.withColumn("_digit", F.col("_text").rlike("[0-9][^0-9]{0,3}[0-9]"))
    df = _spans(df, "email", EMAIL, F.contains("_text", F.lit("@")))
    df = _spans(df, "ip", IP, F.col("_digit") & F.contains("_text", F.lit(".")))
    df = _spans(df, "card", CARD, F.col("_digit"))
    df = _spans(df, "phone", PHONE, F.col("_digit") & F.contains("_text", F.lit("+")))
    df = _spans(df, "iban", IBAN, F.col("_digit"))
    df = _spans(df, "local_phone", LOCAL_PHONE, F.col("_digit"))
    return df.select(
        *[F.col(f"_row.`{c}`") for c in kept],
        F.array_sort(F.concat(*KINDS)).alias(unused_name(docs, "personal_data")),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``.
    Overlapping spans become one, named for the first. NULL texts stay NULL."""
    found = find_personal_data(docs, text)
    whole, spans, parts = F.col(text), F.col(unused_name(docs, "personal_data")), unused_name(docs, "masked_parts")

    def start_of(i: Column) -> Column:
        return F.coalesce(F.get(spans, i)["start"], F.length(whole))

    def with_text(b: Column) -> Column:
        """The spans of a block, each with the text up to the next span. It is cut out of the
        block's text, as cutting takes longer the farther behind a place is."""
        first = b * TOGETHER
        block = F.substring(whole, start_of(first) + 1, start_of(first + TOGETHER) - start_of(first))
        some = F.slice(spans, first + 1, TOGETHER)

        def cut(own: Column) -> Column:
            return F.transform(
                some,
                lambda s, i: F.struct(
                    s["start"].alias("start"),
                    s["end"].alias("end"),
                    s["kind"].alias("kind"),
                    F.substring(own, s["start"] - start_of(first) + 1, start_of(first + i + 1) - s["start"]).alias("text"),
                ),
            )

        return F.transform(F.array(block), cut)[0]

    def step(state: Column, s: Column) -> Column:
        end = F.greatest(state["at"], s["end"])
        name = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        shown = F.concat(name, F.substr(s["text"], end - s["start"] + 1))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(shown)).alias("found"))

    blocks = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / TOGETHER).cast("int"))
    found = found.withColumn(parts, F.when(F.size(spans) > 0, F.flatten(F.transform(blocks, with_text))))
    shown = _gathered(F.col(parts), F.array().cast("array<string>"), step)["found"]
    masked = F.concat(F.substring(whole, F.lit(1), start_of(F.lit(0))), F.array_join(shown, ""))
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(whole)).select(*docs.columns)
