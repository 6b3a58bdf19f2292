"""Tests for parsing block explorer API responses. The malformed bodies are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from payledger.errors import NoUsableHead
from payledger.operators import responses
from payledger.operators.blocks import get_chain_height
from payledger.operators.head_history import HeadHistory
from payledger.session import configured
from payledger.sources.schemas import HEAD_RESPONSES, TRANSFER_RESPONSES
from payledger.sources.scratch import materialize
from payledger.streaming.confirmations import CHAIN_HEADS, HELD_TRANSFERS
from tests.odd_market import BAD_HEAD_BODIES
from tests.rows import (
    make_response,
    at,
    make_response_body,
    make_df,
    head,
    make_transfer,
    values,
)

RESPONSE_CLASSIFICATION_CASES = [
    (200, '{"status":"1","result":[{"hash":"a"},7,null]}', "ok", 3),
    (200, '{"result":[{"input":"a","input":"b"}],"status":"0","status":"1"}', "ok", 1),
    (200, '{"result":{"hash":["a"]},"status":"1"}', "ok", 0),
    (200, '{"result":"[{}]","status":"1"}', "ok", 0),
    (299, '{"status":"1","result":"none"}', "ok", 0),
    (200, '{"status":"1","message":"rate limit"}', "ok", 0),
    (200, '{"status":"0","message":"No transactions found","result":[{}]}', "empty", 0),
    (200, '{"status":"0","message":"over the rate limit"}', "rate_limited", 0),
    (
        200,
        '{"status":"0","message":"NOTOK","result":"over the rate limit"}',
        "api_error",
        0,
    ),
    (200, '{"status":1,"result":[{}]}', "api_error", 0),
    (200, '{"status":"1","result":[{"hash":"a"}', "api_error", 0),
    (200, None, "api_error", 0),
    (503, '{"status":"1","result":[{}]}', "http_error", 0),
    (None, None, "http_error", 0),
]


@pytest.mark.parametrize("duplicate_keys", ["false", "true"])
def test_classifies_responses_regardless_of_duplicate_keys_config(
    spark, duplicate_keys
):
    rows = [
        make_response(n, case[1], http_status=case[0])
        for n, case in enumerate(RESPONSE_CLASSIFICATION_CASES)
    ]
    classified = responses.classify_responses(
        make_df(spark, TRANSFER_RESPONSES, rows * 2)
    )
    expected = [(n, *case[2:]) for n, case in enumerate(RESPONSE_CLASSIFICATION_CASES)]
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": duplicate_keys}):
        assert (
            values(classified, "response_id", "outcome", "transfer_count") == expected
        )


def test_parses_all_transfers_when_body_exceeds_variant_size_limit(spark):
    element = '{"hash":"a","input":"' + "0" * 14_000 + '"},'
    elements = repeat(lit(element), col("attempt") * 10_000)
    body = concat(lit('{"status":"1","result":['), elements, lit('{"hash":"last"}]}'))
    responses_df = materialize(
        make_df(spark, TRANSFER_RESPONSES, [make_response(1, None)])
    )
    result = responses.explode_response_elements(
        responses.parse_responses(responses_df.withColumn("body", body))
    )
    assert dict(result.groupBy("tx_hash").count().collect()) == {"a": 10_000, "last": 1}


def test_parses_multi_megabyte_body_without_truncation(spark):
    transfers = [make_transfer(n, n, "ann", "alpha") for n in range(10_000)]
    parsed = responses.parse_responses(
        make_df(
            spark, TRANSFER_RESPONSES, [make_response(1, make_response_body(transfers))]
        )
    )
    actual = values(
        responses.explode_response_elements(parsed), "element_index", "tx_hash"
    )
    assert actual == [(row["seq"], row["tx_hash"]) for row in transfers]


def test_chain_height_uses_latest_valid_response_even_if_lower(spark):
    polls = [head(1, 500, at(hours=1)), head(2, 400, at(hours=2))]
    polls.append(head(3, 600, at(hours=3), http_status=500))
    assert get_chain_height(make_df(spark, HEAD_RESPONSES, polls)) == 400


def test_chain_height_raises_without_valid_response(spark):
    polls = [head(n, 0, body=body) for n, body in enumerate(BAD_HEAD_BODIES)]
    with pytest.raises(NoUsableHead):
        get_chain_height(make_df(spark, HEAD_RESPONSES, polls))


@pytest.mark.parametrize("answers", [0, 3, 27, 70])
def test_head_history_matches_brute_force_search(spark, answers):
    rng = Random(answers)
    heads = sorted(
        (at(minutes=rng.randint(0, 60)), poll_id, rng.randint(0, 100))
        for poll_id in range(answers)
    )
    landed = [
        (seq, rng.randint(0, 100), at(minutes=seq % 64 - 1)) for seq in range(400)
    ]
    polls = [{"fetched_at": t, "poll_id": p, "height": h} for t, p, h in heads]
    history = HeadHistory(make_df(spark, CHAIN_HEADS, polls), page_size=3)
    transfers = make_df(
        spark,
        HELD_TRANSFERS,
        [{"seq": s, "block_number": b, "landed_at": t} for s, b, t in landed],
    )

    expected_heads, expected_confirmations = [], []
    for seq, block, landed_at in landed:
        expected_heads.append(
            (seq, max((h for t, _, h in heads if t < landed_at), default=None))
        )
        expected_confirmations += [
            (seq, t, p, h) for t, p, h in heads if t >= landed_at and h >= block + 10
        ][:1]
    assert (
        values(history.with_known_head(transfers), "seq", "known_head")
        == expected_heads
    )
    result = history.confirmations(transfers, 10)
    assert (
        values(result, "seq", "confirmed_at", "poll_id", "head_block")
        == expected_confirmations
    )
