"""Parse landed customer CSV and clickstream JSON Lines into typed rows.

Landed files arrive as line tables ``(file_path, line_no, line)``: one row per
physical line. A record never spans lines, so every line is parsed on its own,
in parallel, with no shuffle. Each parser returns the typed valid records and a
reject table ``(file_path, line_no, line, reason)``; together they account for
every data line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Customer CSV
# ---------------------------------------------------------------------------

CUSTOMER_CSV_COLUMNS = ["customer_id", "first_name", "last_name", "email", "region",
                        "signup_date"]

# One CSV field: double-quoted (a doubled quote inside is a quote) or plain text
# without commas or quotes. Possessive repeats neither backtrack nor recurse, so
# a field of any length is read in linear time.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_CSV_LINE = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+$"
_CUSTOMER_ID = r"^ *[+-]?[0-9]+ *$"
_SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
_DASH_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` without its quoting; an empty field is NULL."""
    raw = F.get(fields, i)
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(raw.startswith('"'), inner)
            .otherwise(raw))


def _computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions Spark doesn't copy into those that use them.

    Copies inside copies would make code too large to compile. Spark never merges projections across a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def csv_fields(lines: DataFrame, count: int) -> DataFrame:
    """Add the first fields of each CSV line as ``field_1`` and so on, also of lines with wrong quoting."""
    text = F.regexp_replace("line", "\r$", "")
    split = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_CSV_FIELD})"), F.lit(1))
    rows = _computed_once(lines, __fields=split)
    return rows.select(*lines.columns, *[_field(F.col("__fields"), i).alias(f"field_{i + 1}") for i in range(count)])


def parse_date_text(text: Column) -> Column:
    """A real calendar date written yyyy/MM/dd or yyyy-MM-dd; NULL otherwise."""
    return (F.when(text.rlike(_SLASH_DATE), F.try_to_date(text, "yyyy/MM/dd"))
            .when(text.rlike(_DASH_DATE), F.try_to_date(text, "yyyy-MM-dd")))


def check_customer_csv(lines: DataFrame) -> DataFrame:
    """Every landed customer record with its location, typed fields and ``reason`` (NULL if valid).

    Only files whose path ends in '.csv' (case matters) are read, at any folder
    depth. One trailing carriage return is dropped per line; line 1 (the header)
    and empty lines are skipped. Fields are comma-separated with double-quote
    quoting, an empty field is NULL, and other text is kept exactly.

    A record is rejected, with the first failing rule as reason, when it does
    not have six well-quoted fields ('field_count'), when customer_id is not an
    integer with optional surrounding spaces ('customer_id'), or when
    signup_date is not a real date in yyyy/MM/dd or yyyy-MM-dd ('signup_date').
    """
    text = F.when(F.col("line").endswith("\r"),
                  F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    records = (lines.where(F.col("file_path").endswith(".csv"))
               .select("file_path", "line_no", text.alias("line"))
               .where((F.col("line_no") != 1) & (F.col("line") != "")))
    split = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(f",({_CSV_FIELD})"), F.lit(1))
    records = _computed_once(records, __fields=F.when(F.col("line").rlike(_CSV_LINE), split))
    records = _computed_once(records, **{name: _field(F.col("__fields"), i) for i, name in enumerate(CUSTOMER_CSV_COLUMNS)})
    number, date = F.nullif(F.col("customer_id"), F.lit("")), F.nullif(F.col("signup_date"), F.lit(""))
    records = _computed_once(
        records, __id=F.when(number.rlike(_CUSTOMER_ID), F.expr("try_cast(trim(customer_id) AS bigint)")),
        __date=parse_date_text(date))
    reason = (F.when(F.col("__fields").isNull() | (F.size("__fields") != len(CUSTOMER_CSV_COLUMNS)), F.lit("field_count"))
              .when(number.isNotNull() & F.col("__id").isNull(), F.lit("customer_id"))
              .when(date.isNotNull() & F.col("__date").isNull(), F.lit("signup_date")))
    return records.select("file_path", "line_no", "line", F.col("__id").alias("customer_id"), "first_name", "last_name",
                          "email", "region", F.col("__date").alias("signup_date"), reason.alias("reason"))


def located_customers(lines: DataFrame) -> DataFrame:
    """Valid customer records with the file and line that they come from."""
    return (check_customer_csv(lines).where(F.col("reason").isNull())
            .select("file_path", "line_no", *CUSTOMER_CSV_COLUMNS))


def parse_customer_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer records and rejects from landed CSV lines; see :func:`check_customer_csv`."""
    rejects = check_customer_csv(lines).where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return located_customers(lines).select(*CUSTOMER_CSV_COLUMNS), rejects


# ---------------------------------------------------------------------------
# Clickstream JSON Lines
# ---------------------------------------------------------------------------

CLICK_JSON_FIELDS = ["event_id", "timestamp", "user_id", "event_type", "page_url",
                     "duration_ms"]
_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
            r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)$")
# An escaped half of a character pair without its other half; escaped backslashes are skipped in pairs.
_HALF_PAIR = (r"(?i)(?<!\\)(?:\\\\)*+\\u(?:d[89ab][0-9a-f]{2}(?!\\ud[c-f])|(?<!\\ud[89ab][0-9a-f]{2}\\u)d[c-f])")


def json_objects(rows: DataFrame) -> DataFrame:
    """Add ``__keys`` and ``__values`` of the JSON object in ``line``, both NULL if it isn't exactly one.

    ``__keys`` are as written, repeats included; ``__values`` maps each to its value. Key names are limited to
    50,000 characters, and text with half of an escaped character pair is no text.
    """
    # In brackets, so that anything behind the object is an error too, unless it starts with a bracket itself.
    several = F.col("line").rlike(r"\}\s*\]")
    whole = F.when(several, F.expr("try_parse_json(concat('{\"x\":', line, '}'))").isNotNull()).otherwise(F.lit(True))
    rows = _computed_once(rows, __doc=F.expr("try_variant_get(try_parse_json(concat('[', line, ']')), '$', 'array<variant>')"))
    alone = (F.size("__doc") == 1) & whole & ~F.col("line").rlike(_HALF_PAIR)
    rows = _computed_once(rows, __values=F.when(alone, F.expr("try_variant_get(get(__doc, 0), '$', 'map<string,variant>')")))
    return rows.withColumn("__keys", F.when(F.col("__values").isNotNull(), F.json_object_keys("line"))).drop("__doc")


def with_click_record(rows: DataFrame) -> DataFrame:
    """Add the six typed fields of the click record in ``line``, and ``reason`` (NULL for a valid record).

    ``reason`` names the first failing rule: 'json', 'duplicate_key', 'timestamp', 'user_id',
    'duration_ms' or 'type'. The fields of invalid records mean nothing.
    """
    columns = rows.columns
    keys = F.transform("__keys", F.lower)
    unique = F.size(keys) == F.size(F.array_distinct(keys))
    rows = _computed_once(json_objects(rows), __unique=unique)
    lowered = F.when(F.col("__unique"), F.transform_keys("__values", lambda k, _: F.lower(k)))
    rows = _computed_once(rows, __fields=lowered)
    value = {name: F.element_at("__fields", name) for name in CLICK_JSON_FIELDS}
    rows = _computed_once(rows, **{f"__type_{name}": F.nullif(F.schema_of_variant(v), F.lit("VOID")) for name, v in value.items()},
                          **{f"__text_{name}": F.try_variant_get(v, "$", "string") for name, v in value.items()})
    kind, text = (lambda name: F.col(f"__type_{name}")), (lambda name: F.col(f"__text_{name}"))
    number = lambda name: F.when((kind(name) == "BIGINT") | (kind(name) == "STRING") & text(name).rlike("^[0-9]+$"),
                                 text(name).try_cast("bigint"))
    # Spark wants seconds, and the minutes of an offset behind a colon.
    zoned = text("timestamp")
    for short, full in ((r"^(.{16})(?!:)", "$1:00"), (r"([+-]\d\d)$", "$1:00"), (r"([+-]\d\d)(\d\d)$", "$1:$2")):
        zoned = F.regexp_replace(zoned, short, full)
    instant = F.when((kind("timestamp") == "STRING") & text("timestamp").rlike(_INSTANT), zoned.try_cast("timestamp"))
    rows = _computed_once(rows, timestamp=instant, user_id=number("user_id"), duration_ms=number("duration_ms"),
                          **{name: text(name) for name in ("event_id", "event_type", "page_url")})
    wrong = lambda name: kind(name).isNotNull() & F.col(name).isNull()
    not_text = [kind(name).isNotNull() & (kind(name) != "STRING") for name in ("event_id", "event_type", "page_url")]
    reason = (F.when(F.col("__values").isNull(), "json").when(~F.col("__unique"), "duplicate_key")
              .when(wrong("timestamp"), "timestamp").when(wrong("user_id"), "user_id")
              .when(wrong("duration_ms"), "duration_ms").when(not_text[0] | not_text[1] | not_text[2], "type"))
    return rows.select(*columns, reason.alias("reason"), *CLICK_JSON_FIELDS)


def blank_line(c: Column | str = "line") -> Column:
    """True for empty or white-space lines."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"^\s*$")


def check_click_json(lines: DataFrame) -> DataFrame:
    """Every non-blank landed line with its check result columns."""
    return with_click_record(lines.where(~blank_line("line")).select("file_path", "line_no", "line"))


def valid_click_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*CLICK_JSON_FIELDS)


def rejected_click_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason")


def parse_click_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed clickstream records and rejects from landed JSON Lines.

    Every file is read; blank lines are skipped. Keys bind to columns ignoring
    letter case, other keys are ignored, and a missing key or JSON null gives
    NULL. Text fields must be JSON strings, the timestamp an ISO-8601 instant
    with 'Z' or a numeric offset, and user_id and duration_ms a JSON integer or
    a string of decimal digits.
    """
    checked = check_click_json(lines)
    return valid_click_records(checked), rejected_click_records(checked)
