"""Parse report bodies from raw broker messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import evaluate_once
from payloom.functions.dates import parse_iso_instant
from payloom.sources.schemas import REPORT_BODY_SCHEMA

POSITION_COLUMNS = ("msg_shard", "msg_offset")

_EVENT_TIME_COLUMN = "acceptance_date_time"
_STRING_FIELDS = [
    name
    for name in REPORT_BODY_SCHEMA.names
    if name not in ("amount", _EVENT_TIME_COLUMN)
]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each JSON payload, adding typed report columns and validation flags.

    ``is_object``: the payload is exactly one valid JSON object with no duplicate keys.
    ``id_is_text`` and ``amount_is_number``: the field has the expected JSON type, so ``"12"`` is
    not a valid amount. ``time_is_readable``: the timestamp is absent or a valid ISO 8601 instant.
    """
    # Spark's parser ignores anything after the first JSON value. Wrap the payload in an array with
    # its own hash as a sentinel, so trailing content fails either the parse or the sentinel check.
    parsed = messages.selectExpr("*", "string(xxhash64(payload)) AS _seal").select(
        "*",
        evaluate_once(
            F.expr("try_parse_json(concat('[', payload, ',', _seal, ']')) AS _json")
        ),
    )
    fields_ddl = ", ".join(
        f"{name}: string" for name in (*_STRING_FIELDS, _EVENT_TIME_COLUMN)
    )
    extracted = parsed.selectExpr(
        *messages.columns,
        f"try_variant_get(_json, '$[0]', 'struct<{fields_ddl}>') AS _body",
        "try_variant_get(_json, '$[0].amount') AS _amount",
        "try_variant_get(_json, '$[0].src_txn_id') AS _id",
        r"""coalesce(try_variant_get(_json, '$[1]', 'string') = _seal
                     AND payload RLIKE r'\A\s*\{', false) AS is_object""",
    )
    is_number = F.expr(
        "is_object AND coalesce(schema_of_variant(_amount) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', false)"
    )
    event_time = parse_iso_instant(f"_body.{_EVENT_TIME_COLUMN}")
    return extracted.select(
        *messages.columns,
        *(f"_body.{name}" for name in _STRING_FIELDS),
        F.when(is_number, F.col("_amount").try_cast("double")).alias("amount"),
        event_time.alias(_EVENT_TIME_COLUMN),
        "is_object",
        F.expr("is_object AND schema_of_variant(_id) <=> 'STRING' AS id_is_text"),
        is_number.alias("amount_is_number"),
        (F.isnull(f"_body.{_EVENT_TIME_COLUMN}") | event_time.isNotNull()).alias(
            "time_is_readable"
        ),
    )
