"""String and number expressions that follow JVM rules, all as native Spark columns.

* Splitting drops trailing empty pieces (``"a,b,,"`` gives ``a, b``), keeps inner and
  leading ones, gives one empty piece for an empty string and none for a string made
  only of separators.
* Lengths count UTF-16 code units, so a character outside the basic plane counts 2.
* The string hash folds ``h = 31 * h + unit`` over UTF-16 units in 32-bit arithmetic.
* Doubles print in the shortest form that reads back, ``36.0`` and ``1.0E7`` style.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """A Java regular expression matching ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_drop_trailing(c: Column | str, separator: str) -> Column:
    """Split on a literal separator and drop trailing empty pieces."""
    s = _col(c)
    sep = quote_regex(separator)
    stripped = F.regexp_replace(s, f"(?:{sep})+\\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def utf16_length(c: Column | str) -> Column:
    """Number of UTF-16 code units of a string."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / F.lit(2)).cast("int")


# Java String.hashCode over UTF-16 units, as SQL: the unsigned 32-bit fold, then the
# factor and the wrap to a signed int.  Registered as SQL functions by
# sensorflow.functions.udfs so that SQL and the DataFrame form share one definition.
JVM_HASH_SQL = """
aggregate(
  transform(array_repeat(0, CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)),
            (x, i) -> CAST(conv(substr(hex(encode(s, 'UTF-16BE')), 4 * i + 1, 4), 16, 10) AS BIGINT)),
  CAST(0 AS BIGINT),
  (h, u) -> pmod(31 * h + u, 4294967296))
"""

HASH_CODE_SQL = """
CAST(pmod({hash}(s) * CAST(factor AS BIGINT), 4294967296)
     - CASE WHEN pmod({hash}(s) * CAST(factor AS BIGINT), 4294967296) >= 2147483648
            THEN 4294967296 ELSE 0 END AS INT)
"""


def java_string_hash(c: Column | str, factor: int = 1) -> Column:
    """The JVM string hash of ``c`` times ``factor``, wrapped to a signed 32-bit int."""
    s = _col(c)
    hexed = F.hex(F.encode(s, "UTF-16BE"))
    n_units = (F.octet_length(F.encode(s, "UTF-16BE")) / F.lit(2)).cast("int")
    units = F.transform(F.array_repeat(F.lit(0), n_units),
                        lambda x, i: F.conv(hexed.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"))
    h = F.aggregate(units, F.lit(0).cast("bigint"),
                    lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))
    scaled = F.pmod(h * F.lit(factor).cast("bigint"), F.lit(_TWO_32))
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(
        (scaled - F.when(scaled >= _TWO_31, F.lit(_TWO_32)).otherwise(F.lit(0))).cast("int"))


def narrow_to_int(c: Column | str) -> Column:
    """Low 32 bits of a long read as a signed int (wraps, never fails)."""
    r = F.pmod(_col(c), F.lit(_TWO_32))
    return (r - F.when(r >= _TWO_31, F.lit(_TWO_32)).otherwise(F.lit(0))).cast("int")


def jvm_double_string(c: Column | str) -> Column:
    """A double printed the JVM way: ``36.0``, ``35.8``, ``1.0E7``, ``1.0E-4``."""
    return _col(c).cast("string")


def plain_double_string(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, never in exponent form:
    ``36.0``, ``35.8``, ``10000000.0``, ``0.0001``.

    Starts from the JVM form (shortest digits, exponent at 1e7 and above or below 1e-3)
    and moves the decimal point of the exponent forms.
    """
    jvm = _col(c).cast("string")
    has_exp = jvm.contains("E")
    mantissa = F.substring_index(jvm, "E", 1)
    exp = F.substring_index(jvm, "E", -1).try_cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(mantissa, "-", ""), r"\.", "")
    # drop the trailing zero of a one-digit mantissa such as "1.0"
    digits = F.when(F.length(digits) > 1, F.regexp_replace(digits, "0+$", "")).otherwise(digits)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    return _plain(jvm, has_exp, exp, negative, digits, F.length(digits))


def _plain(jvm: Column, has_exp: Column, exp: Column, negative: Column, digits: Column,
           n: Column) -> Column:
    int_part = F.when(exp >= n - 1, F.concat(digits, F.repeat(F.lit("0"), exp - n + 1)))
    big = F.when(exp >= n - 1, F.concat(int_part, F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                 F.substring(digits, exp + 2, F.lit(1000))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    body = F.when(exp >= 0, big).otherwise(small)
    signed = F.when(negative, F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(has_exp, signed).otherwise(jvm)
