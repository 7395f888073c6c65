"""A sequential reference implementation of the ledger rules, and a random call log generator for fuzz testing."""

import random
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

ZERO_ADDRESS = "0x" + "0" * 40


@dataclass
class ReplayResult:
    accepted: dict = field(default_factory=dict)
    early_votes: set = field(default_factory=set)
    reused: set = field(default_factory=set)
    balances: Counter = field(default_factory=Counter)
    minted: Counter = field(default_factory=Counter)
    redeemed: Counter = field(default_factory=Counter)
    history: dict = field(default_factory=dict)
    overdrafts: list = field(default_factory=list)
    missed_credits: Counter = field(default_factory=Counter)

    @property
    def holdings(self):
        return [
            (*account, Decimal(balance))
            for account, balance in self.balances.items()
            if balance > 0
        ]


def _all_valid(*values):
    return all(
        value is not None
        and value != ZERO_ADDRESS
        and (isinstance(value, str) or value >= 0)
        for value in values
    )


def _lower(address):
    return address and address.lower()


class _Company:
    def __init__(self, deploy_call, outcome):
        charter = defaultdict(lambda: None, deploy_call["charter"] or {})
        self.id = deploy_call["company_id"]
        self.founder = deploy_call["sender"].lower()
        self.outcome = outcome
        self.board = [_lower(member) for member in charter["board_members"] or []]
        self.treasury = _lower(charter["system_address"])
        self.origin = charter["origin_token_count"]
        self.proposals = 0
        self.tally = Counter()
        self.voted = set()
        self.used = set()
        self.operators = set()

    def propose(self, sender, call):
        if sender in self.board:
            self.proposals += 1
            self.tally[self.proposals] = 0
        return sender in self.board

    def confirm(self, sender, call):
        proposal_no = call["proposal_no"]
        if (
            sender not in self.board
            or not _all_valid(proposal_no)
            or (proposal_no, sender) in self.voted
        ):
            return False
        self.voted.add((proposal_no, sender))
        self.tally[proposal_no] += 1
        if not 1 <= proposal_no <= self.proposals:
            self.outcome.early_votes.add((self.id, call["seq"]))
        return True

    def issue(self, sender, call):
        return self.reissue(sender, call | {"amount": self.origin})

    def reissue(self, sender, call):
        proposal_no = call["proposal_no"]
        token = call["token_no"]
        amount = call["amount"]
        if (
            sender != self.founder
            or sender not in self.board
            or not _all_valid(proposal_no, token, amount, self.treasury)
        ):
            return False
        if self.tally[proposal_no] != len(self.board):
            return False
        if proposal_no in self.used:
            self.outcome.reused.add((self.id, call["seq"]))
        self.used.add(proposal_no)
        self.outcome.balances[self.id, token, self.treasury] += int(amount)
        self.outcome.minted[self.id, token] += int(amount)
        return True

    def _take(self, call):
        holder = _lower(call["from_address"])
        token = call["token_no"]
        amount = call["amount"]
        if not _all_valid(holder, token, amount):
            return False
        if (balance := self.outcome.balances[self.id, token, holder]) < amount:
            missed_credits = self.outcome.missed_credits
            overdraft_details = (
                amount,
                Decimal(balance),
                Decimal(int(amount) - balance),
                missed_credits[self.id, token, holder],
            )
            self.outcome.overdrafts.append(
                (self.id, token, call["seq"], holder, *overdraft_details)
            )
            missed_credits[self.id, token, _lower(call["to_address"])] += (
                call["call_name"] != "redeem"
            )
            return False
        self.outcome.balances[self.id, token, holder] -= int(amount)
        return True

    def redeem(self, sender, call):
        if sender != self.founder or not self._take(call):
            return False
        self.outcome.redeemed[self.id, call["token_no"]] += int(call["amount"])
        return True

    def transfer(self, sender, call):
        return sender == self.founder and self.direct_transfer(sender, call)

    def direct_transfer(self, sender, call):
        holder = _lower(call["from_address"])
        recipient = _lower(call["to_address"])
        is_authorised = sender == holder or (holder, sender) in self.operators
        if not is_authorised or not _all_valid(recipient) or not self._take(call):
            return False
        self.outcome.balances[self.id, call["token_no"], recipient] += int(
            call["amount"]
        )
        return True

    def set_approval(self, sender, call):
        operator = _lower(call["to_address"])
        if not _all_valid(operator, call["approved"]) or operator == sender:
            return False
        (self.operators.add if call["approved"] else self.operators.discard)(
            (sender, operator)
        )
        return True


CALLS = (
    "propose",
    "confirm",
    "issue",
    "reissue",
    "redeem",
    "transfer",
    "direct_transfer",
    "set_approval",
)


def replay(log, stop_at_gaps=False, with_history=False):
    """Replay a log of call dicts in order and return the outcome, optionally stopping at each company's first gap."""
    outcome = ReplayResult()
    companies = {}
    applied_counts = Counter()
    for (company_id, seq), call in sorted(
        {(call["company_id"], call["seq"]): call for call in log}.items()
    ):
        if stop_at_gaps and seq != applied_counts[company_id]:
            continue
        applied_counts[company_id] += 1
        call = defaultdict(lambda: None, call)
        if seq == 0 and call["call_name"] == "deploy":
            companies[company_id] = _Company(call, outcome)
        elif seq > 0:
            has_handler = company_id in companies and call["call_name"] in CALLS
            handler = (
                getattr(companies[company_id], call["call_name"])
                if has_handler
                else None
            )
            outcome.accepted[company_id, seq] = has_handler and handler(
                call["sender"].lower(), call
            )
        for account, balance in outcome.balances.items() if with_history else ():
            changes = outcome.history.setdefault(account, [(0, 0)])
            if changes[-1][1] != balance:
                changes.append((seq, balance))
    return outcome


def generate_random_log(seed, companies=40, calls=120):
    """Generate a shuffled call log with few addresses, proposals and tokens, so that calls often conflict.

    Company 0 is skewed, with ten times as many calls as each of the others.
    """
    rng, log = random.Random(seed), []
    addresses = [f"0x{0xABC0 + index:040x}" for index in range(4)]

    def maybe_edge_case(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def random_address(choices=addresses):
        return rng.choice([str.lower, str.upper])(rng.choice(choices)).replace(
            "0X", "0x"
        )

    for company_id in range(companies):
        board = rng.choice(
            [
                addresses[:1],
                addresses[:2],
                addresses[:2],
                addresses[:3],
                addresses[1:2],
                addresses[:1] * 2,
                [],
                None,
            ]
        )
        charter = {
            "board_members": (
                addresses[:1]
                if company_id == 0
                else board and [random_address([member]) for member in board]
            ),
            "origin_token_count": maybe_edge_case(
                Decimal(100), None, Decimal(-1), Decimal(10**35 + 1)
            ),
            "system_address": (
                maybe_edge_case(random_address(addresses[:2]), None, ZERO_ADDRESS)
                if company_id
                else addresses[0]
            ),
        }
        first_call = {
            "call_name": (
                maybe_edge_case("deploy", "propose") if company_id else "deploy"
            ),
            "charter": charter,
        }
        log.append(
            {
                "company_id": company_id,
                "seq": 0,
                "sender": random_address(addresses[:1]),
                **first_call,
            }
        )
        for seq in range(1, calls * (10 if company_id == 0 else 1)):
            call_name = rng.choices(
                [*CALLS, "deploy", "Transfer"], [2, 8, 3, 3, 3, 5, 14, 4, 0.3, 0.3]
            )[0]
            sender = random_address([*addresses, addresses[0], addresses[0]])
            call = {
                "company_id": company_id,
                "seq": seq,
                "call_name": call_name,
                "sender": sender,
                "proposal_no": maybe_edge_case(rng.randint(0, 4), None, -1),
                "token_no": maybe_edge_case(rng.choice([0, 0, 0, 1]), None, -1),
                "from_address": maybe_edge_case(
                    rng.choice([sender, random_address()]), None, ZERO_ADDRESS
                ),
                "to_address": maybe_edge_case(random_address(), None, ZERO_ADDRESS),
                "amount": maybe_edge_case(
                    Decimal(rng.randint(0, 150)),
                    None,
                    Decimal(-5),
                    Decimal(0),
                    Decimal(10**35 - 1),
                ),
                "approved": maybe_edge_case(rng.random() < 0.7, None),
            }
            log += [call] * rng.choices([1, 2, 0], [95, 5, 0.2 if company_id else 0])[0]
    rng.shuffle(log)
    return [call | {"logged_at": datetime(2022, 1, 1)} for call in log]
