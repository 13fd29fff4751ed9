"""Format-preserving pseudonyms for personal data in texts, with DataFrame functions only.

Found and replaced are e-mail addresses, telephone numbers, payment card
numbers with a right check digit, United States social security numbers, IPv4
addresses, dates from 1900 to 2099 and the values of passwords, tokens and
keys. Numbers and dates go through a Feistel network keyed with the caller's
secret, which permutes all values of one format: a card number becomes another
valid card number, a date another date in the same notation. Equal values get
equal pseudonyms in all documents, different numbers and dates different
ones, and everything around them stays as it is.

Odd rows: a NULL text stays NULL. Numbers that fail their check (a card
number with a wrong check digit, the 31st of February) are not personal data
and stay. Rows that repeat a document get the same result. All columns pass
through; columns named ``_found`` are reserved, others may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
SECRET = r"(?i:(?<![a-z])(?:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)\s{0,3}[=:]\s{0,3}\"?(?=[^\s\"]{0,200}\d)[^\s\"]{6,}+)"
IP_ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d\.[01]?\d\.(?:19|20)\d\d|[01]?\d/[0-3]?\d/(?:19|20)\d\d)(?![./-]?\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
PERSONAL = "|".join([EMAIL, SECRET, IP_ADDRESS, DATE, SOCIAL_SECURITY, PHONE, CARD])


def _keyed_number(key: str, *parts: Column) -> Column:
    """A number below 2^60 that depends on the secret and the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256), 1, 15), 16, 10).cast("long")


def permuted(a: Column, b: Column, a_size: Column, b_size: Column, key: str, kind: Column) -> Column:
    """A struct (``a``, ``b``) from a keyed permutation of all pairs with ``a < a_size`` and ``b < b_size``."""

    def one_round(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair["a"] + _keyed_number(key, kind, i, pair["b"]), pair["a_size"])
        return F.struct(pair["b"].alias("a"), moved.alias("b"), pair["b_size"].alias("a_size"), pair["a_size"].alias("b_size"))

    start = F.struct(*(x.cast("long").alias(n) for n, x in (("a", a), ("b", b), ("a_size", a_size), ("b_size", b_size))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = permuted(F.substr(digits, F.lit(1), left), F.substr(digits, left + 1), size(left), size(right), key, F.concat(F.lit(kind), F.length(digits)))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), left, F.lit("0")), F.lpad(p["b"].cast("string"), right, F.lit("0"))))[0]


def luhn_sum(digits: Column) -> Column:
    """Sum of a number's digits from the right, every second one doubled and reduced to one digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.coalesce((d.cast("int") * 2) % 9 + F.when(d == "9", 9).otherwise(0), F.lit(0))))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by those of ``digits``."""
    parts = F.regexp_extract_all(text, F.lit(r"\d+|\D+"), F.lit(0))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def add(done: Column, part: Column) -> Column:
        number = part.rlike(r"^\d")
        added = F.when(number, F.substr(digits, done["next"], F.length(part))).otherwise(part)
        return F.struct(F.concat(done["text"], added).alias("text"), (done["next"] + F.when(number, F.length(part)).otherwise(0)).alias("next"))

    return F.aggregate(parts, start, add, lambda done: done["text"])


def _only(value: Column, make) -> Column:
    """``make(value)`` with the value computed once."""
    return F.transform(F.array(value), make)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _card(text: Column, key: str) -> Column:
    def new(digits: Column) -> Column:
        body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _only(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    return _only(_digits(text), lambda d: F.when(luhn_sum(d) % 10 == 0, _with_digits(text, new(d))).otherwise(text))


def _phone(text: Column, key: str) -> Column:
    """The last ten digits change; what comes before them is the country."""
    def new(digits: Column) -> Column:
        country = F.greatest(F.length(digits) - 10, F.lit(0))
        return F.concat(F.substr(digits, F.lit(1), country), permuted_digits(F.substr(digits, country + 1), key, "phone"))

    return _with_digits(text, _only(_digits(text), new))


def _ip_address(text: Column, key: str) -> Column:
    part = [F.split(text, r"\.")[k].cast("int") for k in range(4)]
    pair = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, F.lit("ip"))
    return _only(pair, lambda p: F.concat_ws(".", *(x.cast("string") for half in (p["a"], p["b"]) for x in (F.floor(half / 256), half % 256))))


def _date(text: Column, key: str) -> Column:
    """The 73,049 days from 1900 to 2099 are 17 times 4,297."""
    first = F.lit("1900-01-01").cast("date")

    def moved(writing: str):
        def move(day: Column) -> Column:
            pair = permuted(F.floor(day / 4297), day % 4297, F.lit(17), F.lit(4297), key, F.lit("date"))
            return _only(pair, lambda p: F.date_format(F.date_add(first, (p["a"] * 4297 + p["b"]).cast("int")), writing))

        return move

    out = text
    for separator, reading, writing in (("-", "y-M-d", "yyyy-MM-dd"), (r"\.", "d.M.y", "dd.MM.yyyy"), ("/", "M/d/y", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_timestamp(text, F.lit(reading)).cast("date"), first)
        out = F.when(text.rlike(separator), F.coalesce(_only(day, moved(writing)), text)).otherwise(out)
    return out


def _email(text: Column, key: str) -> Column:
    name = F.translate(F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(text)), 256), 1, 12), "0123456789", "ghijklmnop")
    return F.concat(name, F.regexp_extract(text, "@.*$", 0))


def _secret(text: Column, key: str) -> Column:
    value = F.regexp_extract(text, r'[=:]\s*"?([^\s"]+)$', 1)
    hidden = _only(value, lambda v: F.substr(F.repeat(F.sha2(F.concat(F.lit(f"{key}|secret|"), v), 256), F.ceil(F.length(v) / 64).cast("int")), F.lit(1), F.length(v)))
    return F.concat(F.substr(text, F.lit(1), F.length(text) - F.length(value)), hidden)


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data."""
    whole = lambda pattern: text.rlike(f"^(?:{pattern})$")
    cases = F.when(whole(SECRET), _secret(text, key)).when(text.contains("@"), _email(text, key)).when(whole(IP_ADDRESS), _ip_address(text, key))
    cases = cases.when(whole(DATE), _date(text, key)).when(whole(SOCIAL_SECURITY), _with_digits(text, permuted_digits(_digits(text), key, "ssn")))
    return cases.when(whole(PHONE), _phone(text, key)).otherwise(_card(text, key))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with pseudonyms in their texts, and ``n_replaced``, the number of values replaced."""
    text = F.col(f"`{text_col}`")
    # A look for single characters spares most texts the long pattern.
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    marked = docs.withColumn("_found", found).withColumn("_found", F.when(F.size("_found") > 0, F.transform("_found", lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))))
    around = F.split(text, PERSONAL, -1)
    new = F.when(F.col("_found").isNull(), text).otherwise(F.array_join(F.zip_with(around, F.col("_found.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    replaced = F.coalesce(F.size(F.filter("_found", lambda x: x["old"] != x["new"])), F.lit(0)).cast("long")
    others = [F.col(f"`{c}`") if c != text_col else new.alias(c) for c in docs.columns]
    return marked.select(*others, F.greatest(replaced, F.lit(0)).alias("n_replaced"))
