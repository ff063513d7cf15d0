"""Clients brought together by their contacts, checked against a plain search; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from tesoura.operators.clients import client_directory
from tesoura.operators.links import linked_groups

SALES = (
    "line_id bigint, service_date date, total_amount decimal(10,2), client_name string, "
    "client_cpf string, client_phone string, client_email string"
)


def groups_of(links):
    """Each node's smallest reachable node, by relabelling until nothing changes."""
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {x: first for x, first in label.items() if x != first}


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    shuffled = rng.sample(range(2000, 2060), 60)
    links = [*chain, *zip(shuffled, shuffled[1:]), *[(3000, 3000 + i) for i in range(50)], *[(i, 4100) for i in range(4000, 4050)], (7, 7)]
    links += [(rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(110)]
    given = spark.createDataFrame([*links, *links[:20], (None, 5)], "a bigint, b bigint")
    assert {r.node: r.first for r in linked_groups(given).select("node", "first").collect()} == groups_of(links)
    assert linked_groups(given.limit(0)).count() == 0


def test_clients_meet_through_any_contact(spark):
    day = lambda d: dt.date(2026, 2, d)
    rows = [
        (1, day(3), D("10.00"), "Bia", "123.456.789-01", "", ""),
        (2, day(5), None, " ", "12345678901", "(11) 98765-4321", None),
        (3, day(4), D("5.50"), "Bia Souza", None, "11987654321.0", " Bia@Example.com "),
        (4, day(4), D("1.00"), "B. Souza", "", "123", "bia@example.com"),
        (5, day(1), None, None, "", "1133334444", "none"),
        (6, day(1), D("9.00"), "Bia", "123", "nan", "bia"),
        (7, day(2), None, "JoÃ£o", "", "", "joao@example.com"),
    ]
    got = {r.client_id: tuple(r)[1:] for r in client_directory(spark.createDataFrame(rows, SALES)).collect()}
    assert got == {
        1: ("B. Souza", 4, day(3), day(5), D("16.50")),
        5: (None, 1, day(1), day(1), None),
        7: ("João", 1, day(2), day(2), None),
    }
    assert client_directory(spark.createDataFrame([], SALES)).count() == 0
