"""Builders for small test input tables. All addresses, hashes and names are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from payledger import Settings
from payledger.operators.registry import ROOT_HASH
from payledger.sources.schemas import Table

TOKEN = Settings().token
START = datetime(2025, 3, 1)
RUN_AT = datetime(2025, 5, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,6)": pa.decimal128(20, 6),
    "decimal(30,6)": pa.decimal128(30, 6),
}


def hash_of(name: object) -> str:
    return "0x" + sha256(str(name).encode()).hexdigest()


def address(name: object) -> str:
    return hash_of(f"address of {name}")[:42]


def upper(hex_text: str) -> str:
    return hex_text[:2] + hex_text[2:].upper()


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def entry(full_name: str, **columns) -> dict:
    label, _, parent = full_name.partition(".")
    parent_hash = hash_of(parent) if parent else ROOT_HASH
    name_fields = {
        "namehash": hash_of(full_name),
        "parent_hash": parent_hash,
        "label": label,
    }
    return {**name_fields, "full_name": full_name, **columns}


def make_note(full_name: str, label: str, value: str | None) -> dict:
    return {"entry_hash": hash_of(full_name), "label": label, "interpreted_data": value}


def make_transfer(
    seq: int, block: int, payer: str, recipient: str, units: int = 1, **columns
) -> dict:
    """Build a raw transfer between two named addresses, timestamped `block` hours after START."""
    mined_at = at(hours=block)
    return {
        "seq": seq,
        "tx_hash": hash_of(seq),
        "block_number": str(block),
        "time_stamp": str(int(mined_at.replace(tzinfo=UTC).timestamp())),
        "from_address": address(payer),
        "to_address": address(recipient),
        "raw_value": str(units),
        "gas_used": "21000",
        "contract_address": TOKEN,
        "landed_at": mined_at,
        **columns,
    }


def make_payment(
    number: object, timestamp: datetime, payer: str, wallet: str, amount="1", **columns
) -> dict:
    """Build a ledger row for a payment between two named addresses."""
    return {
        "tx_hash": hash_of(f"payment {number}"),
        "block_number": (timestamp - START) // timedelta(hours=1),
        "block_time": timestamp,
        "from_address": address(payer),
        "from_name": f"grid-wallet.{payer}.node",
        "to_address": address(wallet),
        "to_provider_id": f"{wallet}.node",
        "value_usdc": Decimal(amount),
        **columns,
    }


def make_leaderboard_row(name: str, **columns) -> dict:
    """Build a provider's leaderboard row, deriving its wallet address from its name."""
    return {
        "provider_entry_namehash": hash_of(f"{name}.grid.hub"),
        "provider_entry_name": f"{name}.grid.hub",
        "provider_id": f"{name}.node",
        "wallet_address": address(name),
        **columns,
    }


def head(poll_id: int, height: int, timestamp: datetime = START, **columns) -> dict:
    body = json.dumps({"result": hex(height)})
    return {
        "poll_id": poll_id,
        "fetched_at": timestamp,
        "http_status": 200,
        "body": body,
        **columns,
    }


def make_response_body(transfers: Iterable[dict]) -> str:
    """Build a successful explorer response body containing the given raw transfers."""
    result = [
        {
            "hash": row["tx_hash"],
            "blockNumber": row["block_number"],
            "timeStamp": row["time_stamp"],
            "from": row["from_address"],
            "to": row["to_address"],
            "value": row["raw_value"],
            "gasUsed": row["gas_used"],
        }
        for row in transfers
    ]
    return json.dumps({"status": "1", "message": "OK", "result": result})


def make_response(response_id: int, body: str | None, **columns) -> dict:
    return {
        "response_id": response_id,
        "wallet": address("alpha"),
        "contract_address": TOKEN,
        "from_block": 1,
        "to_block": 100,
        "attempt": 1,
        "fetched_at": START,
        "http_status": 200,
        "body": body,
        **columns,
    }


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def write_input_file(data_dir: Path, table: Table, rows: Iterable[dict]) -> str:
    """Write rows to a new Parquet file in the table's directory and return that directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid4().hex}"
    pq.write_table(_to_arrow_table(table, rows), temp_file)
    temp_file.rename(table_dir / f"{uuid4().hex}.parquet")
    return str(table_dir)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write the input tables under `data_dir` and return its path."""
    for table, rows in tables.items():
        write_input_file(data_dir, table, rows)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()), key=_nulls_first_sort_key
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def _nulls_first_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
