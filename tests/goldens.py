"""Small member tables for load-mode goldens: 13 seeded accounts and five batches.

All handles and ids are made up for the tests.
"""

from __future__ import annotations

SCHEMA = "usrname string, id bigint, brand string, viplevel string, vipstartdate string, vipstatus string, datestamp string"


def _row(i: int, start: str, status: str = "VIP"):
    return (f"member{i:02d}", 10_000_000 + i, "brandx", "null" if i % 3 else "2", start, status, start[:10])


def seed_rows():
    return [_row(i, "2017-01-01 00:00:00") for i in range(1, 7)] + [_row(i, "2017-01-02 00:00:00") for i in range(7, 14)]


def batch_rows(ids, start):
    return [_row(i, start, "Former VIP") for i in ids]


# Batch, then expected (rows, distinct ids) for: upsert, reload, keep latest by key,
# keep latest by day group, full replace.
CASES = {
    "three_restamped": (batch_rows(range(1, 4), "2017-02-01 09:30:00"), [(13, 13), (13, 13), (13, 13), (16, 13), (3, 3)]),
    "move_into_populated": (batch_rows(range(1, 4), "2017-01-02 12:00:00"), [(13, 13), (6, 6), (13, 13), (9, 6), (3, 3)]),
    "empty_a_partition": (batch_rows(range(1, 7), "2017-02-01 09:30:00"), [(13, 13), (13, 13), (13, 13), (19, 13), (6, 6)]),
    "older_incoming": (batch_rows([7], "2016-12-31 08:00:00"), [(13, 13), (13, 13), (13, 13), (14, 13), (1, 1)]),
    "empty_batch": ([], [(13, 13), (13, 13), (13, 13), (13, 13), (0, 0)]),
}
