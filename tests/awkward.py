"""Small test feeds with many edge cases: ties, boundary values, nulls, duplicates and skewed keys.

All names, contacts, accounts and malformed strings here are synthetic.
"""

import json
import random
from datetime import date, timedelta
from functools import cache

from payloom.functions.dates import MICROSECOND
from payloom.sources.schemas import LEDGER_SCHEMA, REPORT_BODY_SCHEMA
from tests.support import START

# Time offsets and amounts at or near the rule thresholds.
DAY_OFFSETS = (0, 0, 1, 1, 2, 3, 7, 63, 64, 89, 90, 91, 93, 119, 120)
MINUTE_OFFSETS = (0, 0, 0, 5, 10, 20, 30, 60, 90, 12 * 60, 17 * 60)
AMOUNTS = (10.0, 100.0, 729.0, 800.0, 810.0, 900.0, 1000.0, 1000.0, 9000.0, 9500.0)
EDGE_CASE_AMOUNTS = (
    0.0,
    -0.001,
    0.004,
    0.005,
    1.005,
    2.675,
    -12.5,
    999.995,
    8999.995,
    9999.995,
    5e4,
)
HUGE_AMOUNTS = (1e16, -1e16, float("inf"), float("nan"))
NUMBER_STRINGS = (
    "10",
    "100.00",
    " 900.0 ",
    "1,000.00",
    "1000",
    "-1000",
    "-100",
    "9,000",
    "999.995",
)
EDGE_CASE_NUMBER_STRINGS = (
    "12,50",
    "1e3",
    "+5",
    ".5",
    "5.",
    "",
    "n/a",
    "1,0000",
    "9" * 17,
)
EDGE_CASE_NUMBER_STRINGS += ("10\n", "\t10", "１０")
RATES = (
    "1",
    "1.0000",
    "1.3456785",
    "1.35",
    "0.9",
    "0",
    "-1",
    "0.0000004",
    "9" * 13,
    "x",
)
DATES = (
    "2020-01-01",
    "2024-03-05",
    "2024-04-01",
    " 2024-06-02 ",
    "2024-07-01",
    "9999-12-31",
)
EDGE_CASE_DATES = (
    "2024-02-30",
    "2024-7-1",
    "31/05/2024",
    "0000-00-00",
    "",
    "2024-07-01T00:00",
)
LOCAL_TIMESTAMPS = (
    "2024-03-10 02:30:00",
    " 2024-04-07 03:00:00 ",
    "2024-03-04 24:00:00",
    "2024-03-04 1:00",
)
AGENTS = ("CA000010", "CA000010", "CA000020", "CA000030", "CA000040", "CA000050")
EDGE_CASE_AGENTS = ("ca000020", " CA000030", "", "CA0000400", "CA000099")
EDGE_CASE_ACCOUNTS = ("", "010-00162", "010-000-000", "1-2-3-4", " 010-1-2", "010--7")
EDGE_CASE_ACCOUNTS += ("010-1-2\n", "a-0b-c")
NAMES = (
    "Ana Vel",
    "VEL,  ana",
    " ana   vell ",
    "Anä Vel Inc.",
    "Aná Vel",
    "Orz Bakery Ltd",
    "Bakery Orz",
    "岚澄",
    "岚 𝒳澄",
    "Ltd.",
    "",
)
TEXTS = ("plain", "", " ", " padded ", 'say "hi"', "a,b;c|d")
TEXTS += ("two\nlines\r\n", "back\\", "🙂", "UNKN")
STATUSES = ("PENDING", "ACCEPTED", "SETTLED")
RARE_ACTIONS = ("HOLD", "SKIPPED", "block") * 8 + ("BLOCK",)
BANK_NAMES = ("North", "South", "Ère", "UNKN")
ISO_TIMES = (
    "2024-03-04T12:00:00Z",
    "2024-03-04T08:00:00.123456-04:00",
    "2024-03-04T12:00:00.1234567Z",
    "2024-02-30T12:00:00Z",
    "2024-03-04T12:00:00",
    "2024-03-04 12:00:00Z",
    None,
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "7",
    '{"amount": 1',
    '{"amount": 1} x',
    "{'amount': 1}",
)


class _RandomFeedGenerator(random.Random):
    def value(self, typical_values, edge_cases=()):
        """Return a typical value most of the time, and occasionally an edge case or null."""
        roll = self.random()
        return (
            None
            if roll < 0.06
            else self.choice(
                edge_cases if edge_cases and roll < 0.2 else typical_values
            )
        )

    def number(self, upper_bound: int) -> int:
        """Return a skewed integer: 0 a third of the time, with larger values increasingly rare."""
        return 0 if self.random() < 1 / 3 else int(upper_bound ** self.random())

    def key(self, prefix: str, cardinality: int) -> str | None:
        return self.value(
            [f"{prefix}{self.randrange(cardinality)}"],
            ["", f"{prefix}1 ", f"{prefix}0"],
        )

    def padded(self, number: int) -> str | None:
        return self.value([str(number), f"{number:05d}"])

    def instant(self):
        offset = timedelta(
            days=self.choice(DAY_OFFSETS), minutes=self.choice(MINUTE_OFFSETS)
        )
        return START + offset + self.choice((0, 0, 0, 1, -1)) * MICROSECOND

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 20)
        self.shuffle(rows)
        return rows

    def account(self, member_id: int) -> str | None:
        return self.value(
            [f"010-{member_id % 3:05d}-{member_id + 1:07d}"], EDGE_CASE_ACCOUNTS
        )

    def contact(self, member_id: int) -> str | None:
        contact_id = member_id + self.choice([0] * 30 + [1])
        email = f"m{contact_id}@example.test"
        typical_values = [email, f" {email.upper()} ", f"+1 (555) 000-{contact_id:04d}"]
        return self.value(typical_values, ["0000000000", "555"])

    def report(self, report_id: int) -> dict:
        payer = self.number(40)
        payee = self.number(40)
        account_id = self.number(30)
        amounts = self.choice([AMOUNTS] * 16 + [EDGE_CASE_AMOUNTS] * 3 + [HUGE_AMOUNTS])
        return {name: self.value(TEXTS) for name in REPORT_BODY_SCHEMA.names} | {
            "report_id": report_id,
            "received_at": self.instant(),
            "cr_dr_ind": self.value(
                ("C", "C", "CRDT", "D", "DBIT"), ("c", "CRDT ", "")
            ),
            "account_servicer_reference": self.key("K", 700),
            "src_txn_id": self.key("P", 2_000),
            "transaction_id": self.choice((None, self.key("K", 700))),
            "debtor_id": self.value([f"M{payer}"], [""]),
            "creditor_id": self.value([f"M{payee}"]),
            "debtor_account": self.account(payer),
            "creditor_account": self.account(payee),
            "party_key": self.value([f"Y{self.number(5)}"]),
            "account_number": self.padded(account_id),
            "holding_branch_key": self.padded(account_id % 3),
            "account_key": self.value([f"A{account_id}"]),
            "acceptance_date_time": self.value([self.instant()]),
            "currency": self.value(("CAD", "CAD", "CAD", "USD"), ("EUR", "cad", "JPY")),
            "amount": self.choice(amounts),
            "payment_status": self.value(STATUSES, ("RETURNED", "pending")),
            "creditor_name": self.value(NAMES),
            "creditor_legal_name": self.value(NAMES),
            "creditor_mobile_no": self.contact(payee),
            "creditor_email_phone": self.contact(payee),
            "instructing_agent_fi": self.value(AGENTS, EDGE_CASE_AGENTS),
            "instructed_agent_fi": self.value(AGENTS, EDGE_CASE_AGENTS),
            "fraud_check_action": self.value(["ALLOW"], RARE_ACTIONS),
        }

    def booking(self) -> dict:
        account_id = self.number(30)
        booked_at = self.instant()
        return {name: self.value(TEXTS) for name in LEDGER_SCHEMA.names} | {
            "txn_id": self.key("P", 3_000),
            "source_transaction_id": self.choice(
                (self.key("K", 700), self.key("K", 900), "UNLINKED")
            ),
            "account_number": self.padded(account_id),
            "holding_branch_key": self.padded(account_id % 3),
            "account_key": self.value([f"A{account_id}"]),
            "execution_local_date_time": self.value([booked_at]),
            "posting_date": self.value([booked_at]),
            "processing_date": self.value(
                [booked_at.date()], [date(2024, 7, 1), date(2024, 7, 2)]
            ),
            "cr_dr_code": self.value("CD", ("c", "")),
            "operation_type": self.value(("PAY_IN", "PAY_OUT", "REVERSAL")),
            "orig_curr_cd": self.value(("CAD", "CAD", "USD"), ("EUR", "cad")),
            "acct_curr_amount": self.value(NUMBER_STRINGS, EDGE_CASE_NUMBER_STRINGS),
            "orig_curr_amount": self.value(NUMBER_STRINGS, EDGE_CASE_NUMBER_STRINGS),
            "cad_equivalent_amt": self.value(NUMBER_STRINGS, EDGE_CASE_NUMBER_STRINGS),
            "txn_to_cad_rate": self.value(RATES),
            "orig_process_date": self.value(DATES, EDGE_CASE_DATES),
            "user_session_date_time": self.value(LOCAL_TIMESTAMPS),
            "loaded_to_cerebro": self.value("NY", ("n", "N ")),
            "user_id": self.value([f"U{self.number(12)}"]),
            "ip_address": self.value([f"192.0.2.{self.number(12)}"]),
            "user_device_type": self.value(("PHONE", " phone ", "WEB")),
            "debtor_id": self.value([f"M{self.number(40)}"]),
        }

    def code(self) -> dict:
        bank = ("financial_institution_number", "CERTAPAY")
        system = ("source_system", "RDM_DFLT")
        code_type, source_id = self.choice(
            [bank] * 5 + [system] * 2 + [(bank[0], "OTHER"), (None, None)]
        )
        return {
            "typ": code_type,
            "source_id": source_id,
            "source_cd": self.value(["CERTAPAY"], ["OTHER"]),
            "target_cd": self.choice(("CPAY", None)),
            "effective_from": self.value(DATES[:-1], EDGE_CASE_DATES),
            "effective_to": self.value(DATES[1:], EDGE_CASE_DATES),
            "effectibve_to": self.value(DATES[3:]),
            "source_json": self.value(
                [{"fl_num": self.value(AGENTS, EDGE_CASE_AGENTS[:3])}]
            ),
            "target_json": self.value([{"full_name": self.value(BANK_NAMES)}]),
        }

    def holder(self) -> dict:
        account_id = self.number(25)
        return {
            "party_key": self.value([f"Y{self.number(5)}"]),
            "account_number": self.padded(account_id),
            "holding_branch_key": self.padded(account_id % 3),
            "amount_key": self.value([f"A{account_id}"]),
            "ecif_composite_key": self.value(
                [f"C{self.randrange(90)}", f"C{account_id}"]
            ),
        }

    def opening(self) -> dict:
        account_id = self.randrange(35)
        return {
            "ecif_composite_key": self.value(
                [f"C{self.randrange(90)}", f"C{account_id}"]
            ),
            "curr_plc_acc_num": self.padded(account_id),
            "holding_branch_key_source": self.padded(account_id % 3),
        }

    def message(self, index: int) -> dict:
        body = {
            "src_txn_id": self.value([f"P{self.randrange(200)}"], [""]),
            "amount": self.value((*AMOUNTS, 7, 1.005, 1e-9, 1e30), ("12", True, [1])),
            "acceptance_date_time": self.value(ISO_TIMES[:2], ISO_TIMES),
            "payment_status": self.value(("PENDING", "SETTLED")),
            "creditor_memo": self.value(TEXTS),
            "extra": {"amount": 5, "src_txn_id": "nested"},
        }
        body.pop(self.choice([*body, *["extra"] * 20]))
        return {
            "msg_shard": index % 3,
            "msg_offset": index // 3,
            "published_at": self.instant(),
            "payload": self.value([json.dumps(body)], MALFORMED_PAYLOADS),
        }


@cache
def feeds(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every feed, deterministically for a given seed."""
    generator = _RandomFeedGenerator(seed)
    return {
        "payment_reports": generator.with_copies(
            [generator.report(i) for i in range(1_200)]
        ),
        "ledger_txns": generator.with_copies([generator.booking() for _ in range(700)]),
        "ref_codes": generator.with_copies([generator.code() for _ in range(40)]),
        "party_products": generator.with_copies(
            [generator.holder() for _ in range(80)]
        ),
        "opened_accounts": generator.with_copies(
            [generator.opening() for _ in range(30)]
        ),
        "report_messages": generator.with_copies(
            [generator.message(i) for i in range(300)]
        ),
    }
