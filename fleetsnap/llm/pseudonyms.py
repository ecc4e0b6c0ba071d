"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value found is checked for validity, written as a number below the count of
valid values of its kind, and permuted there by a keyed Feistel network. The
result is again a valid value in the same format. Equal values get equal
pseudonyms in all documents, different values different ones, and only the key
leads back. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.llm.columns import let
from fleetsnap.sources.tables import read_table

ROUNDS = 8
#: For trying things out; real jobs pass a secret of their own.
EXAMPLE_KEY = "example key"

#: At most 64 characters stand before the @ and 127 labels after it, so a long text without breaks is read once.
EMAIL = (r"(?<![A-Za-z0-9_%+-])(?=[A-Za-z0-9_%+.-]{1,64}+@)[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+"
         r"@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,126}\.[A-Za-z]{2,63}")
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)"
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
US_DATE = r"(?<![\d/])(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])/(?:19|20)\d\d(?![\d/])"
DAY_FIRST_DATE = r"(?<![\d/])(?:1[3-9]|2\d|3[01])/(?:0[1-9]|1[0-2])/(?:19|20)\d\d(?![\d/])"
DOTTED_DATE = r"(?<![\d.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)|\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)"
#: Country codes by the least and most digits that follow them.
COUNTRIES = {
    (10, 10): "7|30|57|58|90|91|98|225", (9, 9): "27|31|33|34|40|41|48|56|61|93|94|212|221|233|237|254|351|380|420|421|595|966",
    (8, 8): "45|47|53|65|216|370|371|386|50[2-6]|591|598|852", (8, 9): "32|36|51|66|213|385|593|886|97[12]", (9, 10): "81|84|92",
    (10, 11): "52|54|55", (8, 10): "20|60|63|64|82|880", (9, 11): "86", (7, 10): "44|46|95|234", (7, 9): "353|354|359", (7, 8): "372|507",
    (8, 12): "62", (6, 12): "39", (6, 13): "43|49", (5, 12): "352|358"}
#: All other countries; 6 to 12 digits follow.
OTHER_COUNTRIES = r"2[1-69]\d|3[578]\d|42\d|5[09]\d|6[7-9]\d|8[058]\d|9[679]\d"
#: What stands between two digits, and the zero for calls within the country.
BETWEEN, TRUNK = r"(?:\) ?| ?[\/-] ?|[ \u00a0.])?", r"(?:[ \u00a0]?\(0\))?+"
INTERNATIONAL = r"(?<![\d+])\+(?:" + "|".join(
    [rf"(?:{codes}){TRUNK}{BETWEEN}\(?\d(?:{BETWEEN}\d){{{least - 1},{most - 1}}}" for (least, most), codes in COUNTRIES.items()]
    + [rf"(?!(?:{'|'.join(COUNTRIES.values())}))(?:{OTHER_COUNTRIES}){TRUNK}{BETWEEN}\(?\d(?:{BETWEEN}\d){{5,11}}"]) + r")(?!\d)"
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
KINDS = {"email": EMAIL, "ip_address": ADDRESS, "iso_date": ISO_DATE, "us_date": US_DATE, "day_first_date": DAY_FIRST_DATE, "dotted_date": DOTTED_DATE,
         "social_security": SOCIAL, "phone": PHONE, "international": INTERNATIONAL, "card": CARD}
DATE_FORMATS = {"iso_date": "yyyy-MM-dd", "us_date": "MM/dd/yyyy", "day_first_date": "dd/MM/yyyy", "dotted_date": "dd.MM.yyyy"}
ANY = "|".join(KINDS.values())
#: The calendar repeats every 28 years between 1901 and 2099; a date moves within its 28 years.
FIRST_YEAR, CYCLE_YEARS = 1901, 28
#: Days up to the 12th of their month in 28 years, and days after it. Only a day after the 12th shows that a slash date
#: has the day first, so both sorts keep to themselves in every format, and a date has one pseudonym however it is written.
EARLY_DAYS, LATE_DAYS = (63, 64), (59, 105)


def keyed(key: str, *parts: Column) -> Column:
    """A number below 2^60 that depends on the key and all parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def permuted(number: Column, left: int, right: int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``, by halves modulo ``left`` and ``right``."""
    start = F.struct(F.floor(number / F.lit(right)).cast("long").alias("l"), F.pmod(number, F.lit(right)).cast("long")
                     .alias("r"), F.lit(left).cast("long").alias("m"), F.lit(right).cast("long").alias("n"))

    def turn(half: Column, step: Column) -> Column:
        return F.struct(half["r"].alias("l"), F.pmod(half["l"] + keyed(key, F.lit(kind), step, half["r"]), half["m"])
                        .alias("r"), half["n"].alias("m"), half["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda half: half["l"] * right + half["r"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def refilled(template: Column, new_digits: Column) -> Column:
    """``template`` with its digits replaced, in order, and all else in place."""
    def place(i: Column) -> Column:
        char = F.substring(template, i, F.lit(1))
        return F.when(char.rlike(r"\d"), F.substring(new_digits, F.length(digits(F.substring(template, F.lit(1), i))), F.lit(1))
                      ).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), place), "")


def new_date(value: Column, pattern: str, key: str) -> Column:
    """Another day of the same 28 years, on the same side of the 12th of its month; not a real date: unchanged."""
    def late_before(first: Column, month: Column) -> Column:
        return F.datediff(F.add_months(first, month), first) - month * 12

    def early(first: Column, month: Column, day: Column) -> Column:
        number = permuted((month * 12 + F.day(day) - 1).cast("long"), *EARLY_DAYS, key, "early date").cast("int")
        return let(number, lambda n: F.date_add(F.add_months(first, F.floor(n / 12).cast("int")), F.pmod(n, F.lit(12))))

    def late(first: Column, month: Column, day: Column) -> Column:
        number = permuted((late_before(first, month) + F.day(day) - 13).cast("long"), *LATE_DAYS, key, "late date").cast("int")

        def dated(n: Column) -> Column:
            near = F.floor(n * (CYCLE_YEARS * 12) / (LATE_DAYS[0] * LATE_DAYS[1])).cast("int")
            months = F.filter(F.sequence(F.greatest(near - 2, F.lit(0)), near + 2), lambda m: late_before(first, m) <= n)
            return let(F.array_max(months), lambda m: F.date_add(F.add_months(first, m), n - late_before(first, m) + 12))
        return let(number, dated)

    def moved(day: Column) -> Column:
        start = F.make_date(F.floor((F.year(day) - FIRST_YEAR) / CYCLE_YEARS).cast("int") * CYCLE_YEARS + FIRST_YEAR, F.lit(1), F.lit(1))

        def written(first: Column) -> Column:
            month = (F.year(day) - F.year(first)) * 12 + F.month(day) - 1
            return F.date_format(F.when(F.day(day) > 12, late(first, month, day)).otherwise(early(first, month, day)), pattern)
        return let(start, written)

    return let(F.try_to_date(value, pattern), lambda d: F.when(d.isNull() | ~F.year(d).between(FIRST_YEAR, 2096), value).otherwise(moved(d)))


def new_card(value: Column, key: str) -> Column:
    """Another number of the same length and first two digits with a right check digit; no card number: unchanged."""
    def moved(number: Column) -> Column:
        inner = F.substring(number, F.lit(3), F.length(number) - 3)
        new_inner = F.coalesce(*[F.when(F.length(inner) == n, padded(permuted(
            inner.cast("long"), 10 ** (n // 2), 10 ** (n - n // 2), key, f"card{n}"), n)) for n in range(10, 17)])
        return let(F.concat(F.substring(number, 1, 2), new_inner), lambda payload: refilled(value, F.concat(
            payload, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", 
                F.concat(payload, d.cast("string"))))[0].cast("string"))))
    return let(digits(value), lambda number: F.when(F.call_function("luhn_check", number) & ~number.rlike("^0+$"), moved(number))
               .otherwise(value))


def new_phone(value: Column, key: str) -> Column:
    """Another number of the North American plan in the same writing.

    Area codes and exchanges below 200 aren't in use, but people write such numbers
    after +1; they stay below 200, so that no two numbers get the same pseudonym.
    """
    def moved(number: Column) -> Column:
        part = lambda start, size: F.substring(F.right(number, F.lit(10)), start, size).cast("long")
        least = lambda code: F.when(code < 200, 0).otherwise(200)
        count = lambda code: F.when(code < 200, 200).otherwise(800)
        area, exchange = part(1, 3), part(4, 3)
        rank = (area - least(area)) * count(exchange) + exchange - least(exchange)
        return let(permuted(rank * 10_000 + part(7, 4), count(area) * count(exchange), 10_000, key, "phone"), lambda n: refilled(
            value, F.concat(F.substring(number, F.lit(1), F.length(number) - 10),
                            padded(F.floor(n / (count(exchange) * 10_000)) + least(area), 3),
                            padded(F.pmod(F.floor(n / 10_000), count(exchange)) + least(exchange), 3), padded(F.pmod(n, F.lit(10_000)), 4))))
    return let(digits(value), moved)


def new_international(value: Column, key: str) -> Column:
    """Another number of the same country, length and first digit in the same writing."""
    codes = "|".join([*COUNTRIES.values(), OTHER_COUNTRIES])
    def moved(number: Column) -> Column:
        kept = F.length(digits(F.regexp_extract(value, rf"^\+(?:{codes}){TRUNK}{BETWEEN}\(?\d", 0)))
        rest = F.substring(number, kept + 1, F.length(number))
        return let(rest, lambda tail: refilled(value, F.concat(F.substring(number, F.lit(1), kept), F.coalesce(*[
            F.when(F.length(tail) == n, padded(permuted(tail.cast("long"), 10 ** (n // 2), 10 ** (n - n // 2), key, f"phone{n}"), n))
            for n in range(4, 13)]))))
    return let(digits(value), moved)


def new_social(value: Column, key: str) -> Column:
    """Another valid social security number."""
    area = F.substring(value, 1, 3).cast("long")
    rank = area - 1 - (area > 666).cast("long")  # 1 to 899 without 666
    number = (rank * 99 + F.substring(value, 5, 2).cast("long") - 1) * 9999 + F.substring(value, 8, 4).cast("long") - 1
    def written(n: Column) -> Column:
        first = F.floor(n / (99 * 9999)) + 1
        return F.concat_ws("-", padded(first + (first >= 666).cast("long"), 3),
                           padded(F.pmod(F.floor(n / 9999), F.lit(99)) + 1, 2), padded(F.pmod(n, F.lit(9999)) + 1, 4))
    return let(permuted(number, 898 * 99, 9999, key, "social"), written)


def new_address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda sum, part: sum * 256 + part.cast("long"))
    return let(permuted(number, 1 << 16, 1 << 16, key, "ip"), lambda n: F.concat_ws(
        ".", *[F.pmod(F.shiftright(n, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]))


def new_email(value: Column, key: str) -> Column:
    """Another name of the same shape at the same domain: a Feistel network over the two halves of the name."""
    def shifted(text: Column, digest: Column) -> Column:
        def char(i: Column) -> Column:
            by = F.conv(F.substring(digest, F.pmod(i, F.lit(30)) * 2 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(F.substring(text, i, F.lit(1)))
            turned = lambda first, size: F.char(F.pmod(code - first + by, F.lit(size)) + first)
            return (F.when(code.between(48, 57), turned(48, 10)).when(code.between(97, 122), turned(97, 26))
                    .when(code.between(65, 90), turned(65, 26)).otherwise(F.substring(text, i, F.lit(1))))
        return F.when(F.length(text) == 0, text).otherwise(
            F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), char), ""))

    def turn(half: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), step.cast("string"), half["r"]).cast("binary"), 256)
        return F.struct(half["r"].alias("l"), let(digest, lambda d: shifted(half["l"], d)).alias("r"))

    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    middle = F.floor(F.length(name) / 2).cast("int")
    halves = F.struct(F.substring(name, F.lit(1), middle).alias("l"),
                      F.substring(name, middle + 1, F.length(name)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn,
                       lambda half: F.concat(half["l"], half["r"], F.lit("@"), domain))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` has found."""
    whole = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    chosen = F.when(whole("email"), new_email(value, key)).when(whole("ip_address"), new_address(value, key))
    for kind, pattern in DATE_FORMATS.items():
        chosen = chosen.when(whole(kind), new_date(value, pattern, key))
    return (chosen.when(whole("social_security"), new_social(value, key)).when(whole("phone"), new_phone(value, key))
            .when(whole("international"), new_international(value, key)).otherwise(new_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The input rows with personal values in ``text_col`` replaced, and the number of them in ``replaced``.

    Replaced are e-mail names, IPv4 addresses, real dates from 1901 to 2096,
    valid US social security numbers, North American phone numbers, numbers after
    ``+`` and a country code with a length of that country, and card numbers with a
    right check digit. Slash dates are read month first where they can be. All other text stays as it is, also numbers
    that only look alike and names of over 64 characters before an ``@``, which no address has. A NULL text stays NULL with 0 replaced; a column named
    ``replaced`` in the input is replaced.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), 1)
    fresh = F.transform(found, lambda value: pseudonym(value, key))
    between = F.split(text, ANY, -1)
    changed = F.struct(F.array_join(F.flatten(F.zip_with(between, fresh, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
                       .alias("text"), F.size(F.filter(F.arrays_zip(found.alias("a"), fresh.alias("b")),
                                                       lambda x: x["a"] != x["b"])).alias("replaced"))
    kept = F.struct(text.alias("text"), F.lit(0).alias("replaced"))
    both = docs.withColumn("__changed", F.when(text.rlike(ANY), changed).otherwise(kept))
    return (both.withColumn(text_col, F.col("__changed.text")).withColumn("replaced", F.col("__changed.replaced"))
            .drop("__changed"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for the personal values in their texts."""
    return pseudonymise(read_table(spark, folder, "documents"), EXAMPLE_KEY).select("doc_id", "text", "replaced")
