"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Card numbers, phone numbers, social security numbers, IP addresses and dates
are validated and then permuted by a keyed Feistel network within their own
format: a valid card number becomes another valid one, a date another date.
A permutation never merges two values, and equal values stay equal across
documents.  Covered are phone numbers with three digits, three and four, or with
a country code, dates such as 1984-03-12, 12/03/1984, 12.03.1984 and 4 March 1984,
and IPv4 addresses.  Names in e-mail addresses and credentials have no fixed alphabet;
they become keyed hashes.

Defined results: null and empty texts, and texts without personal data, stay
as they are; a number that fails its check is not personal data and stays;
all other columns are untouched; an existing ``n_replaced`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days of the calendar that dates are permuted in: 1800-01-01 up to 2199-12-31, 189 * 773 days.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)

#: A day or month of two digits.
TWO = r"(?:0[1-9]|[12]\d|3[01])"
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Possessive quantifiers keep matching linear on very long words.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)",
    "spaced": r"(?<![\w+])(?<!\d[ .-])\d{3} \d{3} \d{4}(?!\w|[ .-]\d)",
    "abroad": r"(?<![\w+])\+[2-9]\d{0,2}(?=(?:[ .()-]{0,2}\d){7,12}(?!\w))(?:[ .-]?(?:\(\d{1,4}\)|\d{2,12})){1,5}(?!\w)",
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "date": r"(?<![\w-])(?:18|19|20|21)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])",
    "numeric": "|".join(rf"(?<![\w/.]){TWO}{mark}{TWO}{mark}(?:18|19|20|21)\d\d(?![\w/]|\.\d)" for mark in ("/", r"\.")),
    "written": rf"(?<![\w.])(?:[12]\d|3[01]|[1-9]) (?:{'|'.join(MONTHS)}) (?:18|19|20|21)\d\d(?!\w)",
    "address": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)",
    "credential": r"(?<!\w)(?:AKIA[0-9A-Z]{16}(?!\w)|(?:password|passwd|token|secret|api_key) ?[=:] ?\"?[\w+/.-]{8,}\"?)",
}
#: A card number may have other numbers beside it, so the whole run of numbers is searched; other kinds end the run.
OTHER = "|".join(PATTERNS[name] for name in ("phone", "social", "date"))
GROUP = rf"(?!{OTHER})\d++(?!\w|-(?!\d))"
PATTERNS["card"] = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -]{GROUP})*+"
ANY = "|".join(PATTERNS.values())
CARD = r"^\d(?:[ -]?\d){12,18}$"
#: How the digits of a card are grouped when other numbers stand beside it.
GROUPED = (r"\d{13,19}", *("[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in (
    (4, 4, 4, 4, 3), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (6, 13),
)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn_sum(digits: Column, doubled_from_right: int) -> Column:
    """Checksum of a digit string; every second digit counts double, from position 0 or 1 at the right."""
    reverse = F.reverse(digits)
    each = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.element_at(
            F.when((i - 1) % 2 == doubled_from_right, F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))).otherwise(
                F.array(*map(F.lit, range(10)))
            ),
            F.substr(reverse, i, F.lit(1)).cast("int") + 1,
        ),
    )
    return F.aggregate(each, F.lit(0), lambda total, x: total + x)


def _is_card(text: Column) -> Column:
    return text.rlike(CARD) & (_luhn_sum(_digits(text), 1) % 10 == 0)


def _cards(run: Column) -> Column:
    """A run of numbers, cut into the valid cards in it and what lies before, between and after them."""

    def first_card(near: Column) -> Column:
        tries = F.array(*[F.regexp_extract(near, rf"^{shape}(?!\d)", 0) for shape in GROUPED])
        return F.get(F.filter(tries, _is_card), F.lit(0))

    def step(state: Column, number: Column) -> Column:
        at, after = state["at"], state["at"] + F.length(number["own"])
        card = F.when(at >= state["next"], first_card(number["near"]))
        return F.transform(F.array(card), lambda c: F.struct(
            F.when(c.isNull(), state["cut"]).otherwise(
                F.concat(state["cut"], F.array(F.substr(run, state["next"], at - state["next"]), c))
            ).alias("cut"),
            F.when(c.isNull(), state["next"]).otherwise(at + F.length(c)).alias("next"), after.alias("at"),
        ))[0]

    # Each number with what follows it, up to the longest card, read off in one pass.
    own = F.regexp_extract_all(run, F.lit(r"\d++[ -]?"), F.lit(0))
    near = F.regexp_extract_all(run, F.lit(r"(?=(.{1,40}))\d++[ -]?"), F.lit(1))
    found = F.aggregate(
        F.zip_with(own, near, lambda a, b: F.struct(a.alias("own"), b.alias("near"))),
        F.struct(F.array().cast("array<string>").alias("cut"), F.lit(1).alias("next"), F.lit(1).alias("at")), step,
        lambda state: F.concat(state["cut"], F.array(F.substr(run, state["next"], F.length(run)))),
    )
    return F.when(_is_card(run), F.array(run)).otherwise(found)


def _month_first(raw: Column) -> Column:
    return raw.rlike(r"^(?:0\d|1[0-2])/")


def _date(raw: Column) -> Column:
    """The day that a match stands for; null if there is none.  Slashed dates have the month first if they can."""
    words, numbers = F.split(raw, " "), F.split(raw, "[/.]")
    year, first, second = (F.get(numbers, F.lit(k)) for k in (2, 0, 1))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.get(words, F.lit(1)))
    return (
        F.when(raw.rlike("^\\d{4}-"), raw)
        .when(raw.contains(" "), F.concat_ws("-", F.get(words, F.lit(2)), F.lpad(month.cast("string"), 2, "0"), F.lpad(F.get(words, F.lit(0)), 2, "0")))
        .when(_month_first(raw), F.concat_ws("-", year, first, second)).otherwise(F.concat_ws("-", year, second, first))
    ).try_cast("date")


def _dated(raw: Column, day: Column) -> Column:
    """``day`` in the form of ``raw``."""
    month = F.get(F.array(*map(F.lit, MONTHS)), F.month(day) - 1)
    return (
        F.when(raw.rlike("^\\d{4}-"), day.cast("string")).when(raw.contains(" "), F.concat_ws(" ", F.dayofmonth(day), month, F.year(day)))
        .when(raw.contains("."), F.date_format(day, "dd.MM.yyyy")).when(_month_first(raw), F.date_format(day, "MM/dd/yyyy"))
        .otherwise(F.date_format(day, "dd/MM/yyyy"))
    )


def _parsed(raw: Column) -> Column:
    """A match with its ``kind``, and the number to permute as ``left`` and ``right`` below ``a`` and ``b``."""
    digits = _digits(raw)

    def kind(*names: str) -> Column:
        return raw.rlike(f"^(?:{'|'.join(PATTERNS[name] for name in names)})$")

    def parts(name: str, left: Column, right: Column, a: Column | int, b: Column | int) -> Column:
        wide = [F.lit(x) if isinstance(x, int) else x for x in (a, b)]
        return F.struct(
            raw.alias("raw"), F.lit(name).alias("kind"), left.cast("long").alias("left"), right.cast("long").alias("right"),
            wide[0].cast("long").alias("a"), wide[1].cast("long").alias("b"),
        )

    nothing = F.lit(0)
    body = F.length(digits) - 1  # a card's last digit is its check digit
    octets = F.split(raw, r"\.")
    day = F.datediff(_date(raw), F.lit(FIRST_DAY).cast("date"))
    return (
        F.when(kind("email"), parts("email", nothing, nothing, 1, 1))
        .when(kind("credential"), parts("credential", nothing, nothing, 1, 1))
        .when(kind("social"), parts("social", F.substr(digits, F.lit(1), F.lit(4)), F.substr(digits, F.lit(5), F.lit(5)), 10**4, 10**5))
        .when(kind("phone", "spaced", "abroad"), parts("phone", F.substr(digits, F.length(digits) - 6, F.lit(3)), F.substr(digits, F.length(digits) - 3, F.lit(4)), 10**3, 10**4))
        .when(kind("date", "numeric", "written") & day.isNotNull(), parts("date", F.floor(day / DAYS[1]), day % DAYS[1], *DAYS))
        .when(
            kind("address"),
            parts("address", octets[0].cast("int") * 256 + octets[1].cast("int"), octets[2].cast("int") * 256 + octets[3].cast("int"), 1 << 16, 1 << 16),
        )
        .when(
            _is_card(raw),
            parts("card", F.substr(digits, F.lit(1), F.lit(6)), F.substr(digits, F.lit(7), body - 6), 10**6, F.rpad(F.lit("1"), body - 5, "0")),
        )
        .otherwise(parts("other", nothing, nothing, 1, 1))
    )


def _round(key: str, turn: int) -> Callable[[Column], Column]:
    """One Feistel round: one half is shifted by a keyed hash of the other."""
    return lambda value: _shifted(value, key, turn)


def _shifted(value: Column, key: str, turn: int) -> Column:
    left, right = value["left"], value["right"]

    def keyed(half: Column) -> Column:
        """60 bits of a SHA-256 over the key, the round and the other half."""
        message = F.concat_ws("|", F.lit(key), F.lit(turn), value["kind"], value["b"], half)
        return F.conv(F.substr(F.sha2(message, 256), F.lit(1), F.lit(15)), 16, 10).cast("long")

    if turn % 2:
        right = F.pmod(right + F.pmod(keyed(left), value["b"]), value["b"])
    else:
        left = F.pmod(left + F.pmod(keyed(right), value["a"]), value["a"])
    return F.struct(
        value["raw"].alias("raw"), value["kind"].alias("kind"), left.alias("left"), right.alias("right"), value["a"].alias("a"), value["b"].alias("b")
    )


def _refilled(raw: Column, digits: Column) -> Column:
    """``raw`` with its digits replaced in order by those of ``digits``, punctuation kept."""
    characters = F.transform(
        F.sequence(F.lit(1), F.length(raw)),
        lambda i: F.when(
            F.substr(raw, i, F.lit(1)).rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(raw, F.lit(1), i))), F.lit(1))
        ).otherwise(F.substr(raw, i, F.lit(1))),
    )
    return F.array_join(characters, "")


def _rendered(value: Column, key: str) -> Column:
    raw, kind, left, right = (value[c] for c in ("raw", "kind", "left", "right"))
    digits = _digits(raw)

    def padded(number: Column, width: Column | int) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    def hashed(text: Column) -> Column:
        return F.substr(F.sha2(F.concat(F.lit(key), text), 256), F.lit(1), F.lit(16))

    body = F.concat(padded(left, 6), padded(right, F.length(digits) - 7))
    octet = [F.floor(left / 256), left % 256, F.floor(right / 256), right % 256]
    return (
        F.when(kind == "email", F.concat(F.lit("u"), hashed(F.lower(raw)), F.lit("@"), F.substring_index(raw, "@", -1)))
        .when(kind == "credential", F.concat(F.lit("credential-"), hashed(raw)))
        .when(kind == "social", _refilled(raw, F.concat(padded(left, 4), padded(right, 5))))
        .when(kind == "phone", _refilled(raw, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 7), padded(left, 3), padded(right, 4))))
        .when(kind == "date", _dated(raw, F.date_add(F.lit(FIRST_DAY).cast("date"), (left * DAYS[1] + right).cast("int"))))
        .when(kind == "address", F.concat_ws(".", *(o.cast("string") for o in octet)))
        .when(kind == "card", _refilled(raw, F.concat(body, ((10 - _luhn_sum(body, 0) % 10) % 10).cast("string"))))
        .otherwise(raw)
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replacements as ``n_replaced``."""
    df = docs.withColumn("__found", F.when(F.col("text").rlike(ANY), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    # Only runs of numbers consist of so many digits, spaces and hyphens.
    df = df.withColumn("__parts", F.transform("__found", lambda m: F.when(m.rlike(r"^\d[\d -]{12,}$"), _cards(m)).otherwise(F.array(m))))
    df = df.withColumn("__values", F.transform(F.flatten("__parts"), _parsed))
    for turn in range(ROUNDS):
        df = df.withColumn("__values", F.transform("__values", _round(key, turn)))
    df = df.withColumn("__new", F.transform("__values", lambda v: _rendered(v, key)))
    between = F.flatten(F.zip_with(
        F.split("text", ANY), "__parts", lambda a, parts: F.concat(F.array(a), F.array_repeat(F.lit(""), F.coalesce(F.size(parts), F.lit(1)) - 1))
    ))
    text = F.array_join(F.flatten(F.zip_with(between, "__new", lambda a, b: F.array(a, b))), "")
    return df.withColumns(
        {
            "text": F.when(F.col("__found").isNotNull(), text).otherwise(F.col("text")),
            "n_replaced": F.coalesce(F.size(F.filter("__values", lambda v: v["kind"] != "other")), F.lit(0)).cast("long"),
        }
    ).drop("__found", "__parts", "__values", "__new")
