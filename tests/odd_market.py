"""Synthetic market data dominated by edge cases. All malformed strings are intentional.

Values are drawn from small pools, so ties, shared keys, boundary values and duplicates are common.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from payledger.operators.payments import LEDGER_ADDRESS_COLUMNS
from payledger.plans.deployment import CHECK_TIME, WATCHED_WALLET
from payledger.sources import schemas
from tests import rows
from tests.rows import TOKEN, address, entry, hash_of, make_note, upper

FIRST_BLOCK = 9_000_000
FIRST_BLOCK_AT = datetime(2025, 3, 18)
BLOCKS_PER_DAY = 43_200
CURSOR = FIRST_BLOCK + 4 * BLOCKS_PER_DAY
HEAD = FIRST_BLOCK + 24 * BLOCKS_PER_DAY + 10

WALLETS = [
    WATCHED_WALLET,
    *(address(f"wallet {n}") for n in range(14)),
    "",
    "not a wallet",
]
SENDERS = [*(address(f"sender {n}") for n in range(12)), "", WALLETS[3]]
UNREGISTERED_ADDRESSES = [address(f"stranger {n}") for n in range(14)]
UNITS = [0, 1, 5_000, 5_000, 5_000, 5_000, 500_000, 500_001, 10**20 - 1]

MALFORMED_VALUES = {
    "tx_hash": [None, "", "0x" + "a" * 65, upper(hash_of(1))],
    "block_number": [
        None,
        "",
        "0",
        "09000000",
        "9000000\n",
        " 1",
        "-5",
        "1e7",
        "٩",
        "1" * 19,
    ],
    "time_stamp": [None, "0", "12345678901", "1742256000.5"],
    "from_address": [None, "0x" + "b" * 41],
    "to_address": [None, WALLETS[1] + " "],
    "raw_value": [None, "", "007", "1.5", "+3", "0x10", "1" * 21, "１２"],
    "gas_used": [None, "", "n/a", "9" * 19],
    "contract_address": [None, upper(TOKEN), address("another token")],
}

BAD_BODIES = [
    None,
    "",
    "{}",
    "null",
    '[{"status":"1"}]',
    "<html>é</html>",
    '{"status":1}',
    '{"status":"1"}',
    '{"status":"1"} and more',
    '{"status":"1","result":"[]"}',
    '{"status":"1","result":[{"hash":"0x1"}',
    '{"status":"0","message":"No transactions found"}',
    '{"status":"0","message":"hit the rate limit"}',
    '{"status":"0","message":"Rate Limit","result":"rate limit"}',
    '{"status":"0","message":["rate limit"]}',
]

BAD_HEAD_BODIES = [
    None,
    '{"result":"0x"}',
    '{"result":"0X10"}',
    '{"result":16}',
    '{"result":"0x10\\n"}',
    '{"result":"0x1000000000000000"}',
    '{"result":"0x10","error":{"message":"down"}}',
    '{"result":"0x10","error":false}',
    '{"result":"0x10"',
]


def _block_time(block: int) -> datetime:
    return FIRST_BLOCK_AT + timedelta(seconds=2 * (block - FIRST_BLOCK))


class EdgeCaseDataset(Random):
    """Seeded generator of edge-case input tables."""

    def tables(self) -> dict[schemas.Table, list[dict]]:
        providers = [f"p{n}.grid.hub" for n in range(16)]
        providers += [f"p{n}.grid-beta.hub" for n in range(6)]
        transfers = self._transfers()
        return {
            schemas.ENTRIES: self._entries(providers),
            schemas.NOTES: self._with_repeats(self._notes(providers)),
            schemas.TRANSFERS: self._with_repeats(transfers),
            schemas.TRANSFER_RESPONSES: self._with_repeats(self._answers(transfers)),
            schemas.HEAD_RESPONSES: self._heads(),
            schemas.LEDGER: self._ledger(),
            schemas.EXPORTED_LEADERBOARD: self._leaderboard(providers),
            schemas.GLOBAL_STATE: [
                {"last_processed_block": CURSOR, "updated_at": None},
                {"last_processed_block": 7, "updated_at": FIRST_BLOCK_AT},
            ],
            schemas.RUN_LOG: self._runs(),
        }

    def _any_case(self, text: str) -> str:
        return upper(text) if self.random() < 0.3 else text

    def _or_null(self, value):
        return None if self.random() < 0.15 else value

    def _skewed(self, pool: list[str]) -> str:
        return self._any_case(pool[0] if self.random() < 1 / 3 else self.choice(pool))

    def _with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        self.shuffle(with_duplicates)
        return with_duplicates

    def _block(self, first_day: int, last_day: int) -> int:
        block_offset = self.choice([0, 0, 1, 5, 6, 899, 900, 1_799])
        return (
            FIRST_BLOCK
            + self.randint(first_day, last_day) * BLOCKS_PER_DAY
            + block_offset
        )

    def _entries(self, providers: list[str]) -> list[dict]:
        names = [
            "hub",
            "grid.hub",
            "grid-beta.hub",
            "Grid.hub",
            "deep.p0.grid.hub",
            *providers,
        ]
        branch = ["node"]
        for level in range(18):
            branch.append(f"雲{level}.{branch[-1]}")
        detached = {
            "ring-a": "ring-b",
            "ring-b": "ring-c",
            "ring-c": "ring-a",
            "tail": "ring-b",
            "knot": "knot",
            "orphan": "gone",
        }
        records = [entry(name) for name in names + branch]
        records += [
            entry(name, parent_hash=hash_of(parent))
            for name, parent in detached.items()
        ]
        records.append(entry("grid.hub", namehash="0x" + "f" * 64))
        for row, account in zip(records[-5:], UNREGISTERED_ADDRESSES, strict=False):
            row["tba"] = account
        parents = self.sample(branch, len(branch) - len(detached)) + list(detached)
        accounts = SENDERS + self.choices(SENDERS, k=len(parents) - len(SENDERS))
        for parent, account in zip(reversed(parents), accounts, strict=True):
            records.append(entry(f"grid-wallet.{parent}", tba=self._any_case(account)))
        return [*records, entry("Grid-Wallet.node", tba=UNREGISTERED_ADDRESSES[5])]

    def _notes(self, providers: list[str]) -> list[dict]:
        ids = [
            *(f"id{n}" for n in range(30)),
            "",
            "",
            "ID1",
            " id2",
            "ïd",
            WALLETS[2],
            None,
        ]
        wallets = [*WALLETS, WALLETS[1] + "\n", None]
        records = [make_note("p0.grid.hub", "~wallet", WALLETS[0])]
        records.append(make_note("p0.grid.hub", "~provider-id", "0"))
        for name in [*providers, "deep.p0.grid.hub", "gone"]:
            for _ in range(self.choice([0, 1, 1, 1, 1, 2])):
                wallet = self.choice(wallets)
                records.append(
                    make_note(name, "~wallet", wallet and self._any_case(wallet))
                )
            for _ in range(self.choice([0, 1, 1, 1, 1, 2])):
                records.append(make_note(name, "~provider-id", self.choice(ids)))
            records.append(make_note(name, "~wallet ", UNREGISTERED_ADDRESSES[0]))
        return records

    def _transfers(self) -> list[dict]:
        routes = [
            *[(SENDERS, WALLETS)] * 10,
            *[(WALLETS, SENDERS)] * 3,
            (UNREGISTERED_ADDRESSES, WALLETS),
            (WALLETS + UNREGISTERED_ADDRESSES, UNREGISTERED_ADDRESSES),
            (UNREGISTERED_ADDRESSES, SENDERS + UNREGISTERED_ADDRESSES),
        ]
        records = []
        for seq in range(600):
            payers, recipients = self.choice(routes)
            block = self._block(*self.choice([(0, 5), (0, 26), (23, 25)]))
            delay = self.choice([0, 20, 3_600, 3_600.000001, 86_400, 300_000])
            row = {
                "seq": seq,
                "tx_hash": hash_of(block % 89 if self.random() < 0.4 else seq),
                "block_number": str(block),
                "time_stamp": str(
                    int(_block_time(block).replace(tzinfo=UTC).timestamp())
                ),
                "from_address": self._skewed(payers),
                "to_address": self._skewed(recipients),
                "raw_value": str(self.choice(UNITS)),
                "gas_used": "21000",
                "contract_address": TOKEN,
                "landed_at": _block_time(block) + timedelta(seconds=delay),
            }
            while self.random() < 0.2:
                column = self.choice(list(MALFORMED_VALUES))
                row[column] = self.choice(MALFORMED_VALUES[column])
            records.append(row)
        return records

    def _answers(self, transfers: list[dict]) -> list[dict]:
        records = []
        for response_id in range(200):
            wallet = self._skewed(WALLETS)
            from_block = FIRST_BLOCK + self.randint(0, 8) * BLOCKS_PER_DAY
            wallet_transfers = [
                row
                for row in transfers
                if wallet.lower()
                in {str(row[column]).lower() for column in LEDGER_ADDRESS_COLUMNS}
            ]
            valid_body = rows.make_response_body(
                self.choices(wallet_transfers or transfers, k=self.randint(0, 8))
            )
            records.append(
                rows.make_response(
                    response_id,
                    valid_body if self.random() < 0.45 else self.choice(BAD_BODIES),
                    wallet=wallet,
                    contract_address=self.choice(
                        [TOKEN] * 6 + MALFORMED_VALUES["contract_address"][1:]
                    ),
                    from_block=from_block,
                    to_block=from_block
                    + self.choice(
                        [
                            -1,
                            0,
                            BLOCKS_PER_DAY - 1,
                            BLOCKS_PER_DAY - 1,
                            BLOCKS_PER_DAY - 2,
                            3 * BLOCKS_PER_DAY,
                        ]
                    ),
                    attempt=self.randint(1, 3),
                    fetched_at=FIRST_BLOCK_AT
                    + timedelta(minutes=5 * self.randint(-60, 150)),
                    http_status=self.choice([200] * 10 + [299, 300, 199, None]),
                )
            )
        return records

    def _heads(self) -> list[dict]:
        records = []
        for poll_id in range(150):
            block = self._block(1, 25)
            height = block + self.choice(
                [
                    0,
                    9,
                    10,
                    10,
                    11,
                    -BLOCKS_PER_DAY,
                    -9 * BLOCKS_PER_DAY,
                    2 * BLOCKS_PER_DAY,
                ]
            )
            row = rows.head(poll_id, height, _block_time(block))
            if self.random() < 0.2:
                row["body"] = self.choice(BAD_HEAD_BODIES)
            records.append({**row, "http_status": self._or_null(200)})
        last_poll = _block_time(FIRST_BLOCK + 26 * BLOCKS_PER_DAY)
        return [
            *records,
            rows.head(200, HEAD + BLOCKS_PER_DAY, last_poll),
            rows.head(
                201, 0, last_poll, body=f'{{"error":null,"result":"0x{HEAD:X}"}}'
            ),
            rows.head(202, HEAD + BLOCKS_PER_DAY, last_poll, http_status=503),
        ]

    def _ledger(self) -> list[dict]:
        records = []
        for index in range(500):
            block = self._block(*self.choice([(-45, 4), (-10, 4), (0, 4)]))
            mined_at = _block_time(block) + timedelta(
                microseconds=self.choice([0, 0, 0, 1])
            )
            lag = timedelta(seconds=self.choice([-0.5, 0, 1.5, 620, 620.9, 621, 9_000]))
            sender = self._skewed(SENDERS + UNREGISTERED_ADDRESSES[:6])
            wallet = self._skewed(WALLETS[:-4])
            if index < 24:
                sender = address(index)
                wallet = address(index + index % 9 // 2)
            records.append(
                {
                    "tx_hash": hash_of(5 * index),
                    "block_number": block if index else -1,
                    "block_time": mined_at,
                    "from_address": sender,
                    "from_name": self.choice(["a", "b", "é"]),
                    "to_address": wallet,
                    "to_provider_id": "",
                    "provider_entry_name": self._or_null("p0.grid.hub"),
                    "value_usdc": Decimal(self.choice([*UNITS, -5_000])).scaleb(-6),
                    "gas_used": self._or_null(21_000),
                    "created_at": self._or_null(mined_at + lag),
                }
            )
        return records

    def _leaderboard(self, providers: list[str]) -> list[dict]:
        idle_durations = [
            timedelta(days=1, microseconds=offset)
            for offset in (-1, 0, 1, 1, 1_999_999)
        ]
        return [
            {
                "provider_entry_namehash": hash_of(name),
                "provider_entry_name": self.choice([name, "Zed", "ａ", "😀"]),
                "provider_id": f"id{self.randint(0, 3)}",
                "wallet_address": self._skewed(WALLETS),
                "total_usdc_received": self._or_null(Decimal(self.randint(0, 2))),
                "transaction_count": self._or_null(self.randint(0, 2)),
                "unique_sender_count": self._or_null(0),
                "last_transaction_at": self._or_null(
                    CHECK_TIME - self.choice(idle_durations)
                ),
                "created_at": self._or_null(rows.START),
                "processing_checkpoint": self._or_null("{}"),
            }
            for name in [*self.sample(providers, 14), "gone"]
        ]

    def _runs(self) -> list[dict]:
        records = []
        for run_id in self.sample(range(1_000), 150):
            started_at = rows.at(minutes=10 * self.randint(0, 200))
            minutes = self.choice([-1, 0, 3, 3, 10, 10, 25, 900])
            records.append(
                {
                    "run_id": run_id,
                    "started_at": started_at,
                    "finished_at": self._or_null(
                        started_at + timedelta(minutes=minutes)
                    ),
                    "error_message": self.choice([None, None, "", f"error {run_id}"]),
                }
            )
        return records
