"""Validation of the prediction service's raw requests.

POST bodies must be one JSON object whose ``text`` key holds a string (the
last of repeated keys wins; other keys are ignored; NaN and Infinity are not JSON).  GET requests carry the
text in the URL query: pairs split on ``&``, the last pair named ``text``
counts, ``+`` is a space and ``%XX`` escapes are UTF-8 bytes.  Every check is
a built-in expression, so validation runs inside the scan stage of a batch
or a streaming query.

Rejection reasons:
  POST  bad_json      body is null, empty or not parsable JSON
        not_object    JSON that is not an object ([], null, a number, a string)
        missing_text  an object without the key ``text``
        not_string    ``text`` is null, a number, an array, an object or a boolean
  GET   bad_escape    a malformed escape, or escapes that are not valid UTF-8
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TEXT = "This product is amazing!"
PREDICT_PATH = "/predict"

_REPLACEMENT = "�"


def is_post_predict() -> Column:
    return (F.col("method") == "POST") & (F.col("url") == PREDICT_PATH)


def is_get_predict() -> Column:
    return (F.col("method") == "GET") & (F.substring_index(F.col("url"), "?", 1) == PREDICT_PATH)


def _seal(body: Column) -> Column:
    return F.hex(F.xxhash64(body))


def _parsed(body: Column) -> Column:
    """The body in an array before its own hash.

    Parsers stop after the first whole value.  The hash is the second item only
    if the body is one value, and nothing in a body can stand in for it.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), _seal(body), F.lit('"]')))


def _body_fields(body: Column, parsed: Column) -> Column:
    whole = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _seal(body), F.lit(False))
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0].text", "variant"))
    is_object = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant")).startswith("OBJECT")
    reason = (
        F.when(~whole, F.lit("bad_json"))
        .when(kind == "STRING", F.lit(None))
        .when(~is_object, F.lit("not_object"))
        .when(kind.isNull(), F.lit("missing_text"))
        .otherwise(F.lit("not_string"))
    )
    text = F.when(whole & (kind == "STRING"), F.try_variant_get(parsed, "$[0].text", "string"))
    return F.struct(text.alias("text"), reason.alias("reason"))


def with_body_fields(df: DataFrame, body: str = "body", out: str = "body_fields") -> DataFrame:
    """Add ``out``, a struct of the ``text`` of a POST body and the ``reason`` to refuse it, one of which is null.

    Every body is parsed once, and the last of repeated keys counts at any depth.  Spark takes that rule from a session
    setting when a column is added; the setting is put back at once.
    """
    conf, name = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        rows = df.withColumn("_parsed", _parsed(F.col(body)))
    finally:
        conf.set(name, before)
    return rows.withColumn(out, _body_fields(F.col(body), F.col("_parsed"))).drop("_parsed")


def read_json_requests(log: DataFrame) -> DataFrame:
    """POST /predict rows with ``text``, ``valid`` and ``error`` (null exactly when valid)."""
    return (
        with_body_fields(log.where(is_post_predict()))
        .withColumn("text", F.col("body_fields.text"))
        .withColumn("error", F.col("body_fields.reason"))
        .withColumn("valid", F.col("error").isNull())
        .drop("body_fields")
    )


def url_text_fields(url: Column | str = "url") -> tuple[Column, Column, Column]:
    """(text, present, reason) of a GET URL's ``text`` parameter.

    ``present`` is false when no pair is named ``text``; ``reason`` is
    ``bad_escape`` for a malformed escape or bytes that are not UTF-8.
    """
    u = F.col(url) if isinstance(url, str) else url
    query = F.when(F.instr(u, "?") > 0, F.substring(u, F.instr(u, "?") + 1, 1 << 30))
    pairs = F.split(query, "&")
    named = F.filter(pairs, lambda p: (p == "text") | p.startswith("text="))
    raw = F.try_element_at(named, F.lit(-1))
    present = raw.isNotNull()
    value = F.when(F.instr(raw, "=") > 0, F.substring(raw, F.instr(raw, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    malformed = value.rlike("%(?![0-9A-Fa-f]{2})")
    decoded = F.when(~malformed, F.try_url_decode(value))
    # Bytes that are not UTF-8 decode to U+FFFD; more replacement characters
    # than the raw value spells out means the escapes were invalid.
    spelled = (F.length(value) - F.length(F.replace(value, F.lit(_REPLACEMENT), F.lit("")))) + F.size(
        F.regexp_extract_all(value, F.lit("(?i)%EF%BF%BD"), 0)
    )
    found = F.length(decoded) - F.length(F.replace(decoded, F.lit(_REPLACEMENT), F.lit("")))
    bad = present & (decoded.isNull() | (found > spelled))
    reason = F.when(bad, F.lit("bad_escape"))
    text = F.when(present & ~bad, decoded)
    return text, present, reason


def read_url_requests(log: DataFrame) -> DataFrame:
    """GET /predict rows with decoded ``text`` (null when absent or invalid), ``valid`` and ``error``."""
    text, present, reason = url_text_fields("url")
    return (
        log.where(is_get_predict())
        .withColumn("text", text)
        .withColumn("text_present", present)
        .withColumn("error", reason)
        .withColumn("valid", F.col("error").isNull())
    )


def default_text(df: DataFrame, default: str = DEFAULT_TEXT) -> DataFrame:
    """Fill the service's default text where a valid GET request gave none.

    An empty ``text=`` stays empty; ``defaulted`` marks the filled rows.
    """
    use = F.col("valid") & ~F.col("text_present")
    return df.withColumn("defaulted", use).withColumn(
        "text", F.when(use, F.lit(default)).otherwise(F.col("text"))
    )


def request_texts(log: DataFrame, default: str = DEFAULT_TEXT) -> DataFrame:
    """Every prediction request (POST bodies and GET queries) with its text or rejection reason.

    Columns added: ``text`` (after the GET default), ``reason`` (null when
    valid), ``raw`` (the body for POST, the URL for GET).  Other paths and
    methods are dropped.
    """
    utext, upresent, ureason = url_text_fields("url")
    post, get = is_post_predict(), is_get_predict()
    return (
        with_body_fields(log.where(post | get))
        .withColumn(
            "text",
            F.when(post, F.col("body_fields.text")).when(upresent, utext).when(ureason.isNull(), F.lit(default)),
        )
        .withColumn("reason", F.when(post, F.col("body_fields.reason")).otherwise(ureason))
        .withColumn("raw", F.when(post, F.col("body")).otherwise(F.col("url")))
        .drop("body_fields")
    )


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id; replays are exact copies, so any copy serves."""
    return log.dropDuplicates(["request_id"])
