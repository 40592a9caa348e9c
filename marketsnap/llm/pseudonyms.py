"""Personal data in text, replaced by pseudonyms of the same format.

Card and bank account numbers (with valid check digits), social security numbers, phone numbers,
IP addresses and dates are permuted within their format by a keyed Feistel network: equal values
get equal pseudonyms in all documents, different values different ones, and a pseudonym is again
a valid value.  The name in an e-mail address becomes letters that depend on key and address.
Other numbers stay.  DataFrame expressions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsnap.llm.frames import column, free_name, read_table

ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
# A country code and any grouping of 8 to 15 digits in all.
ABROAD = r"(?<![\d+])\+(?=(?:[ .()-]{0,2}\d){8,15}(?![ .-]?\d))\d{1,3}(?:[ .-]\(?\d{1,5}\)?){1,7}(?!\d)"
SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?\d{1,3})?(?![\p{L}\p{N}])"
LONG_ADDRESS = r"(?<![\p{L}\p{N}:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\p{L}\p{N}:])"
CANDIDATE = "|".join((EMAIL, ADDRESS, DATE, PHONE, ABROAD, SECURITY, ACCOUNT, LONG_ADDRESS, CARD))

# Dates from 1900-01-01 on, 73,050 days: 150 x 487.
FIRST_DAY, DAY_PARTS = "1900-01-01", (150, 487)

# A permutation is repeated until its value is allowed, which over half of all values are.
MOST_TURNS = 60


def _draw(key: Column | str, *inputs: Column) -> Column:
    """A number of 60 bits that depends on the key and the inputs."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[x.cast("string") for x in inputs]).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permuted(key: Column | str, kind: str, left: Column, right: Column, parts: tuple[Column | int, Column | int]) -> Column:
    """struct(left, right): a keyed permutation of all pairs below the two parts."""
    sizes = [p if isinstance(p, Column) else F.lit(p).cast("bigint") for p in parts]

    def turn(state: Column, i: Column) -> Column:
        moved = F.pmod(state["left"] + F.pmod(_draw(key, F.lit(kind + "l"), i, state["right"]), sizes[0]), sizes[0])
        return F.struct(moved.alias("left"), state["right"].alias("right"))

    def turn_back(state: Column, i: Column) -> Column:
        moved = F.pmod(state["right"] + F.pmod(_draw(key, F.lit(kind + "r"), i, state["left"]), sizes[1]), sizes[1])
        return F.struct(state["left"].alias("left"), moved.alias("right"))

    begin = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    rounds = F.sequence(F.lit(1), F.lit(2 * ROUNDS))
    return F.aggregate(rounds, begin, lambda s, i: F.when(i % 2 == 1, turn(s, i)).otherwise(turn_back(s, i)))


def permuted_digits(key: Column | str, kind: str, digits: Column) -> Column:
    """A digit string (2 to 18 digits) permuted among those of its length."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    mixed = permuted(key, kind, F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest),
                     (F.pow(F.lit(10), half).cast("bigint"), F.pow(F.lit(10), rest).cast("bigint")))
    return F.transform(F.array(mixed), lambda m: F.concat(
        F.lpad(m["left"].cast("string"), half, "0"), F.lpad(m["right"].cast("string"), rest, "0")))[0]


def repeated(turn: Callable[[Column], Column], allowed: Callable[[Column], Column], value: Column) -> Column:
    """A permutation of all values as one of the allowed values: applied until the result is allowed."""
    return F.aggregate(F.sequence(F.lit(2), F.lit(MOST_TURNS)), turn(value), lambda x, _: F.when(allowed(x), x).otherwise(turn(x)))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, in order, by others; all else stays in place."""
    places = F.sequence(F.lit(1), F.length(value))
    return F.array_join(F.transform(places, lambda i: F.when(
        F.substr(value, i, F.lit(1)).rlike(r"\d"),
        F.substr(digits, F.length(digits_of(F.substr(value, F.lit(1), i))), F.lit(1))).otherwise(F.substr(value, i, F.lit(1)))), "")


def check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; from the right, digits at places of this parity (0: the last) count double."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)

    def worth(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 != doubled, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i))


def card_pseudonym(key: Column | str, value: Column) -> Column:
    """A card number with a valid check digit as another such number; others unchanged."""
    digits = digits_of(value)

    def other(body: Column) -> Column:
        return F.concat(body, F.pmod(-check_sum(body, 0), F.lit(10)).cast("string"))

    body = F.array(permuted_digits(key, "card", F.substr(digits, F.lit(1), F.length(digits) - 1)))
    return F.when(check_sum(digits, 1) % 10 == 0, refilled(value, F.transform(body, other)[0])).otherwise(value)


def phone_pseudonym(key: Column | str, value: Column) -> Column:
    """A phone number with its last ten digits permuted; the country code stays."""
    digits = digits_of(value)
    return refilled(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10),
                                    permuted_digits(key, "phone", F.right(digits, F.lit(10)))))


def abroad_pseudonym(key: Column | str, value: Column) -> Column:
    """A phone number with all digits after its country code permuted."""
    country = digits_of(F.regexp_extract(value, r"^\+\d+", 0))
    rest = F.substr(digits_of(value), F.length(country) + 1)
    return refilled(value, F.concat(country, permuted_digits(key, "phone", rest)))


def security_pseudonym(key: Column | str, value: Column) -> Column:
    """A social security number as another one; numbers that are never issued stay."""
    def issued(digits: Column) -> Column:
        return digits.rlike(r"^(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}$")

    return F.when(issued(digits_of(value)), refilled(value, repeated(
        lambda x: permuted_digits(key, "security", x), issued, digits_of(value)))).otherwise(value)


def remainder_97(text: Column) -> Column:
    """Digits and capital letters (A is 10) read as one number, modulo 97."""
    def add(total: Column, c: Column) -> Column:
        return F.when(c.rlike(r"\d"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(text, "(?<=.)(?=.)"), F.lit(0), add)


def account_pseudonym(key: Column | str, value: Column) -> Column:
    """An international bank account number with its last digits (18 at most) permuted; country and letters stay.

    A short number after it that belongs to the text, or a card number in a false one, is told apart.
    """
    def checks(v: Column) -> Column:
        plain = F.replace(v, F.lit(" "))
        return remainder_97(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))) == 1

    def other(v: Column) -> Column:
        digits = F.substr(digits_of(v), F.lit(3))
        stay = F.greatest(F.length(digits) - 18, F.lit(0))
        body = F.array(F.concat(F.lit("00"), F.substr(digits, F.lit(1), stay), permuted_digits(key, "account", F.substr(digits, stay + 1))))

        def checked(unchecked: Column) -> Column:
            plain = F.replace(unchecked, F.lit(" "))
            rest = remainder_97(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))))
            return F.concat(F.substr(unchecked, F.lit(1), F.lit(2)), F.lpad((98 - rest).cast("string"), 2, "0"), F.substr(unchecked, F.lit(5)))

        return F.transform(F.transform(body, lambda b: refilled(v, b)), checked)[0]

    stem, tail = F.regexp_replace(value, r" \d{1,3}$", ""), F.regexp_extract(value, r" \d{1,3}$", 0)
    begin, rest = F.regexp_extract(value, r"^[A-Z]{2}\d{2} ", 0), F.regexp_replace(value, r"^[A-Z]{2}\d{2} ", "")
    return (F.when(checks(value), other(value)).when(checks(stem), F.concat(other(stem), tail))
            .when(rest.rlike(f"^(?:{CARD})$"), F.concat(begin, card_pseudonym(key, rest))).otherwise(value))


def long_address_pseudonym(key: Column | str, value: Column) -> Column:
    """An IPv6 address as another one of the same provider (its first 32 bits stay), written in eight groups.

    Times and other text between colons stay.
    """
    def groups(part: Column) -> Column:
        return F.filter(F.split(part, ":"), lambda g: g != "")

    halves = F.split(value, "::")
    given = groups(value)
    gap = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(given), F.lit(0)))
    full = F.when(F.size(halves) == 2, F.concat(groups(halves[0]), gap, groups(F.get(halves, F.lit(1))))).otherwise(given)
    numbers = F.transform(full, lambda g: F.conv(g, 16, 10).cast("bigint"))

    def written(n: Column) -> Column:
        sides = [n[i] * (1 << 32) + n[i + 1] * (1 << 16) + n[i + 2] for i in (2, 5)]
        mixed = F.array(permuted(key, "long", *sides, (1 << 48, 1 << 48)))
        return F.transform(mixed, lambda m: F.concat_ws(":", *[F.lower(F.hex(n[i])) for i in (0, 1)], *[
            F.lower(F.hex(F.pmod(F.shiftright(m[side], by), F.lit(65536)))) for side in ("left", "right") for by in (32, 16, 0)]))[0]

    real = F.when(F.size(halves) == 2, F.size(given).between(2, 7)).otherwise((F.size(halves) == 1) & (F.size(given) == 8))
    return F.when(real & value.rlike(r"\d"), F.transform(F.array(numbers), written)[0]).otherwise(value)


def address_pseudonym(key: Column | str, value: Column) -> Column:
    """An IPv4 address as another one; four numbers that are no address stay."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    mixed = permuted(key, "address", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536))
    written = F.transform(F.array(mixed), lambda m: F.concat_ws(
        ".", *[F.pmod(F.shiftright(m[side], by), F.lit(256)).cast("string") for side in ("left", "right") for by in (8, 0)]))[0]
    return F.when(F.forall(parts, lambda x: x < 256), written).otherwise(value)


def date_pseudonym(key: Column | str, value: Column, pattern: str) -> Column:
    """A real date as another one in the same pattern; impossible dates stay."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    mixed = permuted(key, "date", F.floor(day / DAY_PARTS[1]), day % DAY_PARTS[1], DAY_PARTS)
    written = F.transform(F.array(mixed), lambda m: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (m["left"] * DAY_PARTS[1] + m["right"]).cast("int")), pattern))[0]
    return F.when(day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), written).otherwise(value)


def slashed_date_pseudonym(key: Column | str, value: Column) -> Column:
    """A date as month/day/year or, where that is no date, as day/month/year; each stays of its kind."""
    day_first = value.rlike(r"^(1[3-9]|[23]\d)/")
    return F.when(day_first, repeated(lambda x: date_pseudonym(key, x, "dd/MM/yyyy"), lambda x: x.rlike(r"^(1[3-9]|[23]\d)/"), value)
                  ).otherwise(date_pseudonym(key, value, "MM/dd/yyyy"))


def email_pseudonym(key: Column | str, value: Column) -> Column:
    """The address with twelve letters for its name; case does not matter, the domain stays."""
    name = F.translate(F.substring(F.sha2(F.concat(F.lit(key), F.lit("|email|"), F.lower(value)).cast("binary"), 256), 1, 12),
                       "0123456789", "ghijklmnop")
    return F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(key: Column | str, value: Column) -> Column:
    """The pseudonym of one match of CANDIDATE."""
    return (F.when(value.contains("@"), email_pseudonym(key, value))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), address_pseudonym(key, value))
            .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), date_pseudonym(key, value, "yyyy-MM-dd"))
            .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), slashed_date_pseudonym(key, value))
            .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), date_pseudonym(key, value, "dd.MM.yyyy"))
            .when(value.contains(":"), long_address_pseudonym(key, value))
            .when(value.rlike("^[A-Z]{2}"), account_pseudonym(key, value))
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), security_pseudonym(key, value))
            .when(value.rlike(f"^{PHONE}$"), phone_pseudonym(key, value))
            .when(value.startswith("+"), abroad_pseudonym(key, value))
            .otherwise(card_pseudonym(key, value)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """docs with personal data in `text` replaced, and `n_replaced`, the number of values changed.

    Null texts stay null with no values changed.  An existing column n_replaced is replaced.
    The key reaches the tasks as data, so query plans and event logs do not show it.
    """
    found_name, changed_name, key_name = free_name(docs, "found"), free_name(docs, "changed"), free_name(docs, "pseudonym_key")
    secret = docs.sparkSession.createDataFrame([(key,)], "value string").scalar()
    content = column(text)
    found = F.coalesce(F.regexp_extract_all(content, F.lit(CANDIDATE), F.lit(0)), F.array().cast("array<string>"))
    marked = docs.withColumns({found_name: found, key_name: secret}).withColumn(
        changed_name, F.when(F.size(found_name) > 0, F.transform(found_name, lambda m: pseudonym(F.col(key_name), m))))
    between = F.split(content, CANDIDATE, -1)
    woven = F.array_join(F.flatten(F.zip_with(between, changed_name, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(found_name, changed_name, lambda a, b: a != b), lambda other: other))
    return marked.withColumns({
        text: F.when(F.col(changed_name).isNull(), content).otherwise(woven),
        "n_replaced": F.when(F.col(changed_name).isNull(), 0).otherwise(changed),
    }).drop(found_name, changed_name, key_name)


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with pseudonyms for personal data.  Give a secret key outside of trials."""
    return pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
