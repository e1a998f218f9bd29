"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A keyed Feistel network permutes each value among the values of its format: a
card number becomes another valid card number, a date another date. Equal
values get equal pseudonyms in every text, so links between texts survive, and
no table of values is kept. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.batches import unused

ROUNDS = 8
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
HEX = "0123456789abcdef"
KEY_SETTING = "spark.hearthmeter.pseudonym.key"

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}"
SECRET = r"(?<![\p{L}0-9])[0-9A-Fa-f]{32,1024}(?![\p{L}0-9])"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"(?<![\p{{L}}0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
ISO_DATE = r"(?<![0-9/.-])(?:1[0-9]|2[01])[0-9]{2}([-/.])[01][0-9]\1[0-3][0-9](?![0-9])"
DAY_DATE = r"(?<![0-9/.-])[0-3][0-9]([-/.])[0-3][0-9]\2(?:1[0-9]|2[01])[0-9]{2}(?![0-9])"
PHONE = r"(?<![\p{L}0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])|(?<![\p{L}0-9])\+[0-9](?:[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]){7,14}(?![0-9])"
SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
#: From each group of digits on, the longest run that may hold a card number.
CARD_RUN = r"(?<![\p{L}0-9])(?=([0-9](?:[ -]?[0-9]){12,18})(?![0-9]))"
CARD_ALONE = r"(?<![\p{L}0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
#: How cards are usually written, and the first digits and lengths that issuers use.
CARD_SHAPE = r"^(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})$"
ISSUED = r"^(?:4(?:.{12}|.{15}|.{18})|(?:5[1-5]|2[2-7]).{14}|3[47].{13}|3(?:0[0-5]|[689]).{11,16}|(?:35|6).{14,17}|(?:5[06-8]|6).{11,17})$"
PATTERN = "|".join([EMAIL, SECRET, IPV4, ISO_DATE, DAY_DATE, PHONE, SOCIAL])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def keyed(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts), F.lit(key)), 256)


def permute_pair(key: str, kind: str, left: Column, right: Column, n_left: int, n_right: int) -> Column:
    """Permute pairs of numbers below ``n_left`` and ``n_right``: a struct of l and r."""

    def step(state: Column, i: Column) -> Column:
        def moved(own: Column, other: Column, n: int) -> Column:
            drawn = F.conv(F.substring(keyed(key, F.lit(kind), i, other), 1, 14), 16, 10).cast("long")
            return (own + drawn) % n

        odd = i % 2 == 1
        return F.struct(
            F.when(odd, moved(state["l"], state["r"], n_left)).otherwise(state["l"]).alias("l"),
            F.when(odd, state["r"]).otherwise(moved(state["r"], state["l"], n_right)).alias("r"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step)


def permute_text(key: str, kind: str, text: Column, alphabets: list[str]) -> Column:
    """Permute texts of one shape: characters stay in their alphabet, all others stay as they are."""

    def shifted(own: Column, other: Column, i: Column) -> Column:
        def moved(k: Column, drawn: Column) -> Column:
            char = F.substr(own, k, F.lit(1))
            by = F.conv(F.substr(drawn, (k - 1) % 31 * 2 + 1, F.lit(4)), 16, 10).cast("int")
            out = char
            for alphabet in alphabets:
                at = F.instr(F.lit(alphabet), char)
                out = F.when(at > 0, F.substr(F.lit(alphabet), (at - 1 + by) % len(alphabet) + 1, F.lit(1))).otherwise(out)
            return out

        places = F.sequence(F.lit(1), F.length(own))
        new = let(keyed(key, F.lit(kind), i, F.length(own), other), lambda drawn: F.array_join(F.transform(places, lambda k: moved(k, drawn)), ""))
        return F.when(F.length(own) == 0, own).otherwise(new)

    def step(state: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, shifted(state["l"], state["r"], i)).otherwise(state["l"]).alias("l"),
            F.when(odd, state["r"]).otherwise(shifted(state["r"], state["l"], i)).alias("r"),
        )

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("l"), F.substr(text, half + 1, F.length(text)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["l"], s["r"]))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a number whose last digit has weight one: a multiple of ten for valid cards."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def cards(text: Column) -> Column:
    """The card numbers in a text, as written.

    Other numbers may stand next to a card, so every row of whole digit groups
    is tried. Its check digit must be valid, and it must be written like a card,
    start like one, or stand alone. One that holds a usual card is left out.
    """
    def parts(run: Column) -> Column:
        return F.array(*(F.regexp_extract(run, rf"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(19, 12, -1)))

    def valid(value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        return (value != "") & (value.rlike(CARD_SHAPE) | digits.rlike(ISSUED) | F.array_contains(F.regexp_extract_all(text, F.lit(CARD_ALONE), F.lit(0)), value)) & (luhn_sum(digits) % 10 == 0)

    found = F.filter(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(CARD_RUN), F.lit(1)), parts))), valid)
    usual = lambda all: F.filter(all, lambda v: v.rlike(CARD_SHAPE))
    return let(found, lambda all: let(usual(all), lambda u: F.filter(all, lambda v: ~F.exists(u, lambda w: (v != w) & v.contains(w)))))


def fill_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def char(i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(shape, F.lit(1), i), "[^0-9]", ""))
        own = F.substr(shape, i, F.lit(1))
        return F.when(own.rlike("[0-9]"), F.substr(digits, before, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), char), "")


def card(key: str, value: Column) -> Column:
    """Another valid number in the same grouping; a number that isn't valid stays."""
    def replaced(digits: Column) -> Column:
        body = permute_text(key, "card", F.substr(digits, F.lit(1), F.length(digits) - 1), [DIGITS])
        checked = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, let(checked, lambda new: fill_digits(value, new))).otherwise(value)

    return let(F.regexp_replace(value, "[^0-9]", ""), replaced)


def ipv4(key: str, value: Column) -> Column:
    number = lambda octets, i: octets[i].cast("long") * 256 + octets[i + 1].cast("long")
    new = let(F.split(value, r"\."), lambda octets: permute_pair(key, "ip", number(octets, 0), number(octets, 2), 65536, 65536))
    return let(new, lambda n: F.concat_ws(".", F.floor(n["l"] / 256), n["l"] % 256, F.floor(n["r"] / 256), n["r"] % 256))


def date(key: str, value: Column) -> Column:
    """Another day of the same 400-year cycle, written alike; no day of the calendar stays as it is.

    Such a cycle has 146,097 = 189 x 773 days. Where the year comes last, the
    day comes first unless only the month can.
    """
    part = lambda at, n: F.substring(value, at, n)
    mark = F.regexp_extract(value, "([^0-9])", 1)
    year_first = part(5, 1) == mark
    day_first = part(4, 2).cast("int") <= 12
    fields = F.when(year_first, F.concat_ws("-", part(1, 4), part(6, 2), part(9, 2))).when(
        day_first, F.concat_ws("-", part(7, 4), part(4, 2), part(1, 2))).otherwise(F.concat_ws("-", part(7, 4), part(1, 2), part(4, 2)))
    origin = F.lit("1000-01-01").cast("date")

    def moved(days: Column) -> Column:
        within = days % 146097
        new = permute_pair(key, "date", F.floor(within / 773), within % 773, 189, 773)
        return F.date_add(origin, let(new, lambda n: days - within + n["l"] * 773 + n["r"]).cast("int"))

    def written(day: Column) -> Column:
        shape = F.when(year_first, F.date_format(day, "yyyy-MM-dd")).when(day_first, F.date_format(day, "dd-MM-yyyy")).otherwise(F.date_format(day, "MM-dd-yyyy"))
        return F.when(day.isNull(), value).otherwise(F.regexp_replace(shape, F.lit("-"), mark))

    return let(let(F.datediff(F.try_to_date(fields, "yyyy-MM-dd"), origin), moved), written)


def email(key: str, value: Column) -> Column:
    """The name and the host in front of the registered domain change; the domain stays.

    Capital letters stay in their places and don't count, as in delivery.
    """
    domain = F.regexp_extract(value, r"@(?:.*\.)??([^.@]+\.[^.@]+)$", 1)
    own = F.substr(value, F.lit(1), F.length(value) - F.length(domain))

    def capitals(new: Column) -> Column:
        char = lambda i: F.substr(new, i, F.lit(1))
        placed = lambda i: F.when(F.substr(own, i, F.lit(1)).rlike("[A-Z]"), F.upper(char(i))).otherwise(char(i))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(own)), placed), "")

    return F.concat(let(permute_text(key, "email", F.translate(own, LOWER.upper(), LOWER), [LOWER, DIGITS]), capitals), domain)


def phone(key: str, value: Column) -> Column:
    """The digits after the country code change, however they are grouped. Only the codes 1 and 7 have one digit."""
    code = F.regexp_extract(value, r"^(\+[0-9]{1,3}[ .-]|\+[0-9]{1,3}(?=\()|\+[17]|\+[0-9]{2})", 1)
    own = F.substr(value, F.length(code) + 1, F.length(value))
    new = permute_text(key, "phone", F.regexp_replace(own, "[^0-9]", ""), [DIGITS])
    return F.concat(code, let(new, lambda digits: fill_digits(own, digits)))


def secret(key: str, value: Column) -> Column:
    """Other hexadecimal digits, in capitals if the value has no small letters."""
    new = permute_text(key, "secret", F.lower(value), [HEX])
    return F.when(value.rlike("[a-f]"), new).otherwise(F.upper(new))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of a value that PATTERN found."""
    whole = lambda p: value.rlike(f"^(?:{p})$")
    return (
        F.when(value.contains("@"), email(key, value))
        .when(value.rlike("^[0-9A-Fa-f]{32,}$"), secret(key, value))
        .when(whole(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), ipv4(key, value))
        .when(whole(r"[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4}"), date(key, value))
        .when(whole(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), permute_text(key, "social", value, [DIGITS]))
        .when(whole(r"[0-9](?:[ -]?[0-9]){12,18}"), card(key, value))
        .otherwise(phone(key, value))
    )


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal values in the column ``text``; all columns stay, and ``n_pseudonyms`` is added.

    Found are e-mail addresses, IPv4 addresses, phone numbers, card numbers with
    a valid check digit, calendar dates of the years 1000 to 2199, social
    security numbers and hexadecimal secrets of 32 to 1,024 digits. Different spellings of
    a card, phone number, address or secret get the same pseudonym, spelt alike.
    The rest of a text stays as it is. A null text stays null with no pseudonyms; a column ``n_pseudonyms``
    is replaced. ``key`` is the secret that fixes the permutations.
    """
    text = F.col("text")
    some = F.when(text.rlike("[0-9](?:[ -]?[0-9]){12}"), cards(text)).otherwise(F.array().cast("array<string>"))
    with_cards = lambda c: F.concat(F.lit(PATTERN + r"|(?<![\p{L}0-9])(?:"), F.array_join(c, "|"), F.lit(")(?![0-9])"))
    pattern = let(some, lambda c: F.when(F.size(c) > 0, with_cards(c)).otherwise(PATTERN))

    def replaced(pattern: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        return let(F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(key, v).alias("new"))), lambda pairs: rebuilt(pairs, pattern))

    def rebuilt(pairs: Column, pattern: Column) -> Column:
        new = F.concat(F.transform(pairs, lambda p: p["new"]), F.array(F.lit("")))
        joined = F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda gap, n: F.concat(gap, n)), "")
        return F.struct(joined.alias("text"), F.size(F.filter(pairs, lambda p: p["old"] != p["new"])).alias("n"))

    has = F.coalesce(text.rlike("[0-9@]"), F.lit(False))
    new = unused(documents, "_done")
    done = documents.withColumn(new, F.when(has, let(pattern, replaced)))
    return done.withColumns({"text": F.coalesce(f"{new}.text", "text"), "n_pseudonyms": F.coalesce(f"{new}.n", F.lit(0))}).drop(new)


def session_key(spark: SparkSession) -> str:
    """The secret in the session setting KEY_SETTING. Without it pseudonyms are stable but not secret."""
    return spark.conf.get(KEY_SETTING, "not secret")


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal values."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymize(documents, session_key(spark))
