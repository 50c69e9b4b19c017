"""Order batch files: CSV lines ``order_id,price,product_id``.

Rules per line, in order:

1. one trailing carriage return is dropped;
2. blank lines (spaces only) and lines whose first non-space character is
   ``#`` are skipped, and so is line 1 when its comma-separated fields, trimmed
   and lower-cased, are ``order_id, price, product_id`` (the header);
3. any other line is split on commas; each field is trimmed of ASCII spaces
   and loses one pair of surrounding double quotes; the line is a valid order
   only with exactly three fields where order_id and product_id are optionally
   signed ASCII-digit 32-bit integers and price is an ASCII decimal number
   (optional sign, digits, optional fraction, optional exponent).

Every other line is quarantined with the first failing check as its reason.
The third field is the product key the order is looked up under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = ["order_id", "price", "product_id"]
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def _clean_field(f: Column) -> Column:
    t = F.trim(f, F.lit(" "))
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def _int32(s: Column) -> Column:
    """INT value of an ASCII integer text, or null when not one or out of range."""
    digits = F.regexp_replace(s, r"^([+-]?)0+([0-9])", "$1$2")
    n = F.when(s.rlike(INT_PATTERN), digits.try_cast("long"))
    return F.when((n >= INT_MIN) & (n <= INT_MAX), n.cast("int"))


def parse_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Add ``kind`` (valid / skipped / quarantined), ``reason`` and the parsed
    ``order_id``, ``price``, ``product_id`` of each line."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    raw_fields = F.split(text, ",", -1)
    header = F.transform(raw_fields, lambda x: F.lower(F.trim(x, F.lit(" "))))
    is_header = (F.col(line_no_col) == 1) & (header == F.array(*[F.lit(h) for h in HEADER]))
    blank = text.rlike(r"^ *\z")
    comment = text.rlike(r"^ *#")
    fields = F.transform(raw_fields, _clean_field)
    df = lines.withColumn("_fields", fields).withColumn("_skip", blank | comment | is_header) \
              .withColumn("is_header", is_header)
    n = F.size("_fields")
    oid = _int32(F.col("_fields")[0])
    pid = _int32(F.col("_fields")[2])
    price_txt = F.col("_fields")[1]
    price = F.when(price_txt.rlike(DECIMAL_PATTERN), price_txt.try_cast("float"))
    df = df.withColumn("order_id", F.when(n == 3, oid)).withColumn("product_id", F.when(n == 3, pid)) \
           .withColumn("price", F.when(n == 3, price))
    reason = (F.when(F.col("_skip"), F.lit(None).cast("string"))
              .when(n != 3, F.lit("field_count"))
              .when(F.col("order_id").isNull(), F.lit("bad_order_id"))
              .when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("product_id").isNull(), F.lit("bad_product_id")))
    kind = (F.when(F.col("_skip"), F.lit("skipped"))
            .when(reason.isNotNull(), F.lit("quarantined")).otherwise(F.lit("valid")))
    return df.withColumn("reason", reason).withColumn("kind", kind).drop("_fields", "_skip")


def valid_orders(parsed: DataFrame) -> DataFrame:
    """Valid lines as keyed orders (key = product_id)."""
    v = parsed.filter(F.col("kind") == "valid")
    return v.select(F.col("product_id").alias("key"), "order_id", "price", "product_id", "file_name", "line_no")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "quarantined").select("file_name", "line_no", "line", "reason")
