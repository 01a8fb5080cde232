"""Format-preserving pseudonyms for personal data.

E-mail addresses, dates, IP addresses, phone numbers, secret tokens and card numbers are
found by pattern and, where a format has rules, validated. Each is replaced by another value
of the same format through a keyed Feistel permutation: equal values stay equal across all
documents, different ones stay different, and only the key leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.tables import bind, read_table

ROUNDS = 8
#: Each starts where its run of characters starts, so a long word is read once.
PATTERNS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+",
    "date": r"(?<![0-9.-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ -]?[0-9]{3}[ -]?[0-9]{3,4}(?![0-9])",
    "secret": r"(?<![\p{L}0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}(?![\p{L}0-9])",
    "card": r"(?<![\p{L}0-9])(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{1,4})(?![\p{L}0-9])",
}
#: Every pattern needs a digit or an at sign; texts without either are passed over.
_HINT, _ANY = "[0-9@]", "|".join(PATTERNS.values())
_DIGITS, _HEX, _WORD = "0123456789", "0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyz"


def permute(digits: Column, bounds: Column, key: Column, name: str) -> Column:
    """Keyed permutation of the digit sequences in which place i runs from 0 to bounds[i] - 1.

    Each round shifts the digits of one half, modulo their bounds, by a keyed hash of the
    other half. ``name`` keeps formats apart.
    """
    cut = F.floor(F.size(digits) / 2).cast("int")

    def step(state: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        other = F.array_join(F.transform(F.filter(state, lambda _, i: (i < cut) != first), lambda d: d.cast("string")), ",")

        def shift(d: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", key, F.lit(name), F.size(state), turn, i, other), 256)
            return (d + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")) % F.get(bounds, i)

        return F.transform(state, lambda d, i: F.when((i < cut) == first, shift(d, i)).otherwise(d))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.transform(digits, lambda d: d.cast("long")), step)


def permute_characters(value: Column, alphabet: str, key: Column, name: str) -> Column:
    """Permute the characters of ``value`` that are in ``alphabet``; the others stay in place."""
    def spell(numbers: Column) -> Column:
        letters = F.transform(numbers, lambda d: F.substring(F.lit(alphabet), d.cast("int") + 1, F.lit(1)))
        between = F.split(value, f"[{alphabet}]", -1)
        return F.array_join(F.zip_with(between, letters, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    found = F.transform(F.regexp_extract_all(value, F.lit(f"[{alphabet}]"), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return bind(permute(found, F.transform(found, lambda _: F.lit(len(alphabet))), key, name), spell)


def _same_case(value: Column, out: Column) -> Column:
    return F.when(value == F.upper(value), F.upper(out)).otherwise(out)


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number without its check digit."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: Column) -> Column:
    """A valid card number with the same first digit and grouping; an invalid one is left."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    check = lambda number: ((10 - _luhn_sum(number) % 10) % 10).cast("string")
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    new = F.concat(F.left(body, F.lit(1)), permute_characters(body.substr(F.lit(2), F.length(body)), _DIGITS, key, "card"))
    full = bind(new, lambda n: F.concat(n, check(n)))
    grouped = bind(full, lambda n: F.array_join(F.zip_with(F.split(value, "[0-9]", -1), F.split(n, ""), lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), ""))
    return F.when(check(body) == F.right(digits, F.lit(1)), grouped).otherwise(value)


def _ip(value: Column, key: Column) -> Column:
    """Another IPv4 address; text with a part above 255 is left."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    new = permute(parts, F.array_repeat(F.lit(256), 4), key, "ip")
    return F.when(F.array_max(parts) < 256, F.array_join(F.transform(new, lambda p: p.cast("string")), ".")).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Another day of the same century (1900-1999 or 2000-2099); no real date is left as it is.

    The centuries have 36,524 = 92 * 397 and 36,525 = 75 * 487 days, so a day is a pair of
    digits with these bounds.
    """
    day, out = value.try_cast("date"), value
    for start, end, left, right in (("1900-01-01", "1999-12-31", 92, 397), ("2000-01-01", "2099-12-31", 75, 487)):
        number = F.datediff(day, F.lit(start))
        new = permute(F.array(F.floor(number / right), number % right), F.array(F.lit(left), F.lit(right)), key, "date" + start)
        moved = bind(new, lambda d: F.date_add(F.lit(start).cast("date"), (F.get(d, F.lit(0)) * right + F.get(d, F.lit(1))).cast("int")))
        out = F.when(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")), moved.cast("string")).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by PATTERNS."""
    low, at = F.lower(value), F.instr(value, "@")
    is_a = lambda kind: value.rlike("^(?:" + PATTERNS[kind] + ")$")
    name, host = low.substr(F.lit(1), at - 1), low.substr(at, F.length(value))
    code = F.regexp_extract(value, r"^\+(?:1|[0-9]{1,3}(?=[ (]))?", 0)
    return (F.when(at > 0, _same_case(value, F.concat(permute_characters(name, _WORD, key, "email"), host)))
            .when(is_a("date"), _date(value, key))
            .when(is_a("ip"), _ip(value, key))
            .when(F.left(value, F.lit(1)) == "+", F.concat(code, permute_characters(
                value.substr(F.length(code) + 1, F.length(value)), _DIGITS, key, "phone")))
            .when(is_a("secret"), _same_case(value, permute_characters(low, _HEX, key, "secret")))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace personal data in ``text`` and add the number of values replaced.

    A null text stays null and an empty one empty, with 0 replaced. Whole texts are searched.
    A value may, rarely, be its own pseudonym; it then isn't counted.
    """
    whole = F.col(text)
    found = F.regexp_extract_all(whole, F.lit(_ANY), F.lit(0))
    pairs = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, F.lit(key)).alias("new")))
    rewritten = bind(pairs, lambda p: F.struct(
        F.array_join(F.zip_with(F.split(whole, _ANY, -1), p["new"], lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
        F.size(F.filter(p, lambda x: x["old"] != x["new"])).alias("n")))
    out = F.when(whole.rlike(_HINT), rewritten).otherwise(F.struct(whole.alias("text"), F.lit(0).alias("n")))
    return docs.withColumn("_out", out).withColumns({text: F.col("_out.text"), count: F.col("_out.n")}).drop("_out")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "corpus-release-1") -> DataFrame:
    """Every document with its personal data replaced: doc_id, text and n_replaced.

    ``key`` links releases made with it; keep it secret where the texts are handed on.
    """
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key)
