"""Decoding of transaction payloads.

A payload is accepted when it is UTF-8 text of one JSON object whose keys are
only the six wire fields (exact case) and whose ``userId`` is a string or a
number. Numbers may arrive as JSON numbers or as strings holding one; missing
or null numbers become 0 and a missing ``transactionId`` becomes null. The
JSON literal ``null`` is skipped. Every other record is rejected with the
first reason that applies, in this order:

``empty``          value null, no bytes, or only white space
``malformed``      not UTF-8, not JSON, or JSON other than an object
``unknown_field``  a key outside the six wire fields
``no_user``        userId missing, null, or neither a string nor a number
``bad_value``      a number field that holds no number, a fractional timestamp
                   string, or a transactionId that is neither text nor a number

An ordinary payload, one object of plain numbers and plain ASCII strings under
the wire names, is recognised by a pattern and read straight into typed
fields. Any other is parsed into a VARIANT, which tells numbers, strings and
missing values apart; there, only a payload with a '}' before its last one, or
a numeric userId, is parsed again. Everything stays inside Spark's JVM
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import WIRE_FIELDS

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
REJECT_REASONS = ("empty", "malformed", "unknown_field", "no_user", "bad_value")

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
#: A decimal number, or the names of the values that are none; no type suffix and no hexadecimal digits.
_DECIMAL_TEXT = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf(inity)?)\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_SPACE = r"[ \t\r\n]*+"
#: One field of an ordinary payload. "-0" is none: as a JSON number it loses its sign.
_FIELD = (rf'(?:"(?:amount|lat|lon)"{_SPACE}:{_SPACE}(?:0|-?[1-9][0-9]{{0,14}}+)(?:\.[0-9]{{1,15}}+)?+'
          rf'|"timestamp"{_SPACE}:{_SPACE}[1-9][0-9]{{0,17}}+'
          rf'|"(?:userId|transactionId)"{_SPACE}:{_SPACE}"[ !#-\[\]-~]{{0,1000}}+"){_SPACE}')
_ORDINARY = rf"\A\{{{_SPACE}{_FIELD}(?:,{_SPACE}{_FIELD}){{0,11}}+\}}\z"
_ORDINARY_DDL = "transactionId string, userId string, amount double, `timestamp` bigint, lat double, lon double"
_FIELDS_STRUCT = "struct<" + ", ".join(f"`{name}`: variant" for name in WIRE_FIELDS) + ">"


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _absent(kind: Column) -> Column:
    """Missing key (no type) or JSON null (VOID)."""
    return kind.isNull() | (kind == "VOID")


def _is_ordinary() -> Column:
    """Whether the payload was read into ``_o``; one without an account is judged like the unusual ones."""
    return F.col("_o")["userId"].isNotNull()


def _parse_stage(records: DataFrame, value_col: str) -> DataFrame:
    """Parse each payload once: an ordinary one into ``_o``, others into the six wire fields and their JSON types."""
    # JSON allows a repeated key (the last one counts); Spark's parser rejects such objects unless told.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(value_col)
    text = raw.cast("string")
    records = records.withColumn("_o", F.when(text.rlike(_ORDINARY), F.from_json(text, _ORDINARY_DDL)))
    ordinary = _is_ordinary()
    utf8 = ordinary | F.expr(f"is_valid_utf8(CAST({value_col} AS STRING))")
    opens = text.startswith("{")
    two_braces = F.expr("locate('}', {0}, locate('}', {0}) + 1) > 0".replace("{0}", f"CAST({value_col} AS STRING)"))
    parsed = records.select(
        "*",
        (raw.isNull() | (F.length(raw) == 0) | (~opens & text.rlike(r"^[ \t\r\n]*$"))).alias("_empty"),
        utf8.alias("_utf8"),
        F.when(~ordinary & utf8, F.expr(f"try_parse_json(CAST({value_col} AS STRING))")).alias("_v"),
        # An object spans the whole payload: '{' first and '}' last, white space aside. The parser
        # itself stops after the first value. Text after an inner '}' must also parse as the only
        # element of an array and as the only value of an object, which no trailing text does.
        (ordinary | ((opens & text.endswith("}")) | text.rlike(r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$")) & (~two_braces | (
            F.expr(f"try_parse_json(concat('[', CAST({value_col} AS STRING), ']'))").isNotNull()
            & F.expr(f"try_parse_json(concat('{{\"k\":', CAST({value_col} AS STRING), '}}'))").isNotNull()))
         ).alias("_brace"),
        (~opens & text.rlike(r"^[ \t\r\n]*null[ \t\r\n]*$")).alias("_json_null"),
    )
    allowed = F.array(*[F.lit(k) for k in WIRE_FIELDS])
    keys = F.map_keys(F.expr("try_variant_get(_v, '$', 'map<string,variant>')"))
    fields = parsed.select(
        *[c for c in parsed.columns if c != "_v"],
        (ordinary | F.col("_v").isNotNull()).alias("_parsed"),
        F.coalesce(F.size(F.array_except(keys, allowed)) > 0, F.lit(False)).alias("_unknown"),
        F.expr(f"try_variant_get(_v, '$', '{_FIELDS_STRUCT}')").alias("_f"),
    )
    return fields.select(
        "*", *[F.expr(f"schema_of_variant(_f.`{name}`)").alias(f"_k_{name}") for name in WIRE_FIELDS])


def _value_stage(df: DataFrame, value_col: str) -> DataFrame:
    """Typed candidate values and per-field validity, from the split-out fields."""
    cols = []
    ordinary, plain = _is_ordinary(), F.col("_o")
    for name in ("amount", "lat", "lon"):
        kind = F.col(f"_k_{name}")
        from_text = F.expr(f"try_cast(try_variant_get(_f.`{name}`, '$', 'string') AS DOUBLE)")
        given = F.expr(f"try_variant_get(_f.`{name}`, '$', 'string')")
        value = (F.when(ordinary, F.coalesce(plain[name], F.lit(0.0)))
                 .when(_absent(kind), F.lit(0.0))
                 .when(_is_number(kind), F.expr(f"try_variant_get(_f.`{name}`, '$', 'double')"))
                 .when((kind == "STRING") & given.rlike(_DECIMAL_TEXT), from_text))
        cols.append(value.alias(f"_d_{name}"))
    kind = F.col("_k_timestamp")
    ts_text = F.expr("try_variant_get(_f.`timestamp`, '$', 'string')")
    ts = (F.when(ordinary, F.coalesce(plain["timestamp"], F.lit(0).cast("bigint")))
          .when(_absent(kind), F.lit(0).cast("bigint"))
          .when(_is_number(kind), F.expr("try_variant_get(_f.`timestamp`, '$', 'bigint')"))
          .when((kind == "STRING") & ts_text.rlike(_INTEGER_TEXT),
                F.expr("try_cast(trim(try_variant_get(_f.`timestamp`, '$', 'string')) AS BIGINT)")))
    cols.append(ts.alias("_d_timestamp"))
    user_kind, tid_kind = F.col("_k_userId"), F.col("_k_transactionId")
    # A numeric id keeps the digits it was sent with: other spellings are other accounts.
    cols.append(F.when(ordinary, plain["userId"])
                .when(user_kind == "STRING", F.expr("try_variant_get(_f.userId, '$', 'string')"))
                .when(_is_number(user_kind), F.from_json(F.col(value_col).cast("string"), "userId string")["userId"])
                .alias("_d_userId"))
    cols.append(F.when(ordinary, plain["transactionId"])
                .when((tid_kind == "STRING") | _is_number(tid_kind),
                      F.expr("try_variant_get(_f.transactionId, '$', 'string')")).alias("_d_transactionId"))
    cols.append((_absent(tid_kind) | (tid_kind == "STRING") | _is_number(tid_kind)).alias("_tid_ok"))
    return df.select("*", *cols)


def decode_records(records: DataFrame, value_col: str = "value", ignore_unknown: bool = False) -> DataFrame:
    """Classify and decode topic records.

    Keeps every input column and adds ``status`` (accepted, rejected or
    skipped), ``reason`` (for rejected records) and the typed transaction
    fields ``transaction_id, user_id, amount, ts_ms, lat, lon`` (for accepted
    records; null otherwise). With ``ignore_unknown``, keys outside the wire
    fields do not matter, whatever they hold.
    """
    staged = _value_stage(_parse_stage(records, value_col), value_col)
    values_ok = (F.col("_tid_ok") & F.col("_d_amount").isNotNull() & F.col("_d_lat").isNotNull()
                 & F.col("_d_lon").isNotNull() & F.col("_d_timestamp").isNotNull())
    reason = (F.when(F.col("_empty"), F.lit("empty"))
              .when(~F.col("_utf8") | ~F.col("_parsed"), F.lit("malformed"))
              .when(F.col("_json_null"), F.lit(None).cast("string"))
              .when(~F.col("_brace"), F.lit("malformed"))
              .when(F.col("_unknown") & F.lit(not ignore_unknown), F.lit("unknown_field"))
              .when(F.col("_d_userId").isNull(), F.lit("no_user"))
              .when(~values_ok, F.lit("bad_value")))
    judged = staged.select("*", reason.alias("reason"))
    status = (F.when(F.col("reason").isNotNull(), F.lit(REJECTED))
              .when(F.col("_json_null"), F.lit(SKIPPED))
              .otherwise(F.lit(ACCEPTED)))
    judged = judged.select("*", status.alias("status"))
    accepted = F.col("status") == ACCEPTED
    typed = [
        F.when(accepted, F.col("_d_transactionId")).alias("transaction_id"),
        F.when(accepted, F.col("_d_userId")).alias("user_id"),
        F.when(accepted, F.col("_d_amount")).alias("amount"),
        F.when(accepted, F.col("_d_timestamp")).alias("ts_ms"),
        F.when(accepted, F.col("_d_lat")).alias("lat"),
        F.when(accepted, F.col("_d_lon")).alias("lon"),
    ]
    keep = [c for c in records.columns]
    missing = [F.when(_is_ordinary(), F.col("_o")[name].isNull()).otherwise(_absent(F.col(f"_k_{name}"))).alias(f"_missing_{name}")
               for name in ("amount", "timestamp", "lat", "lon")]
    out = judged.select(*keep, "reason", "status", *typed, *missing)
    # Emit each decoded row through a generator: filters on the outcome (say,
    # status = 'accepted') then run on the finished row instead of being
    # pushed down into, and re-evaluating, the parsing expressions.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def defaulted_fields(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Accepted records with ``missing_<field>`` true where a number field was absent or null (and took 0)."""
    decoded = decode_records(records, value_col).where(F.col("status") == ACCEPTED)
    return decoded.select("*", *[F.col(f"_missing_{k}").alias(f"missing_{k}")
                                 for k in ("amount", "timestamp", "lat", "lon")])
