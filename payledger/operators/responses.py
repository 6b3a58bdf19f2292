"""Parse block explorer API responses, classify their outcomes and extract their transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    lower,
    octet_length,
    posexplode_outer,
    struct,
    when,
)

from payledger.functions.numbers import or_zero
from payledger.functions.parsing import (
    parse_json_strict,
    parse_json_fields,
    once,
    get_string_field,
)

# Explorer API values that indicate success, an empty range and rate limiting.
OK_STATUS = "1"
EMPTY_MESSAGE = "No transactions found"
RATE_LIMIT_PHRASE = "rate limit"

# Maps the JSON fields of a transfer to raw log columns.
ELEMENT_FIELD_MAPPING = {
    "hash": "tx_hash",
    "blockNumber": "block_number",
    "timeStamp": "time_stamp",
    "from": "from_address",
    "to": "to_address",
    "value": "raw_value",
    "gasUsed": "gas_used",
}
ELEMENT_SCHEMA = ", ".join(f"`{name}` string" for name in ELEMENT_FIELD_MAPPING)
# Keep elements as JSON strings at first, so a non-object element cannot break parsing of the rest.
BODY_SCHEMA = "status variant, message variant, result array<string>"

REQUEST_KEYS = ["wallet", "contract_address", "from_block", "to_block"]


def http_succeeded() -> Column:
    """Check whether `http_status` is 2xx. Timeouts leave it null and count as failures."""
    return col("http_status").isNotNull() & col("http_status").between(200, 299)


def fetch_succeeded() -> Column:
    """Check whether a response's `outcome` indicates that its entire range was fetched."""
    return col("outcome").isin("ok", "empty")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `outcome`, body size, transfer count and, on success, `result`."""
    body = when(http_succeeded(), col("body"))
    document = col("document")
    message = get_string_field(document, "message")
    outcome = (
        when(~http_succeeded(), "http_error")
        .when(get_string_field(document, "status") == OK_STATUS, "ok")
        .when(message == EMPTY_MESSAGE, "empty")
        .when(message.contains(RATE_LIMIT_PHRASE), "rate_limited")
        .otherwise("api_error")
    )
    parsed = responses.withColumn(
        "document", once(parse_json_strict(body, BODY_SCHEMA))
    )
    classified = parsed.withColumn("outcome", once(outcome))
    result = when(col("outcome") == "ok", document["result"])
    return classified.withColumns(
        {
            "wallet": lower("wallet"),
            "contract_address": lower("contract_address"),
            "body_bytes": or_zero(octet_length("body")).cast("bigint"),
            "transfer_count": or_zero(array_size(result)).cast("bigint"),
            "result": result,
        }
    ).drop("document")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response's outcome and transfer count, without shuffling bodies."""
    return parse_responses(responses).drop("body", "result").distinct()


def explode_response_elements(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one raw transfer per element, without deduplicating."""
    response_cols = ["wallet", "contract_address", "fetched_at"]
    # An inner explode makes Spark add a filter on the array, which would parse it a second time.
    elements = parsed.select(
        "response_id",
        *response_cols,
        posexplode_outer("result").alias("element_index", "element"),
    )
    fields = parse_json_fields(col("element"), ELEMENT_SCHEMA)
    elements = elements.filter(col("element_index").isNotNull()).withColumn(
        "element", fields
    )
    return elements.select(
        "response_id",
        "element_index",
        *response_cols,
        *(
            col("element")[field].alias(name)
            for field, name in ELEMENT_FIELD_MAPPING.items()
        ),
    )


def find_failed_ranges(parsed: DataFrame) -> DataFrame:
    """Return the requests with no successful attempt, along with the last attempt's outcome."""
    attempt_cols = ["attempt", "fetched_at", "response_id", "outcome"]
    return (
        parsed.select(*REQUEST_KEYS, *attempt_cols)
        .distinct()
        .groupBy(*REQUEST_KEYS)
        .agg(
            bool_or(fetch_succeeded()).alias("answered"),
            count("*").alias("answer_count"),
            F.max(struct(*attempt_cols)).alias("last"),
        )
        .filter(~col("answered"))
        .select(
            *REQUEST_KEYS,
            "answer_count",
            col("last.outcome").alias("last_outcome"),
            col("last.fetched_at").alias("last_fetched_at"),
        )
    )
