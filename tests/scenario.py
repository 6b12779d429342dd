"""A hand-sized set of tables with every edge case spelled out.

Times are milliseconds after 2024-01-01 00:00:00 UTC. The parties and cities
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.schemas import TRANSFER_LOG, USER_LOG

T0 = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


# (seq, ms, name, city, deleted)
USERS = [
    (0, 0, "Ada", "Oslo", False),
    (1, 0, "Bo", "Riga", False),
    (2, 5000, "Ada", "Malmö", False),
    (3, 8000, "Bo", None, True),
]

# (seq, ms, credit, debtor, amount, location)
TRANSFERS = [
    (0, 1000, "Ada", "Bo", 16000.00, "Oslo"),
    (1, 2999, "Ada", "Bo", 15000.00, "Bern"),
    (2, 3000, "Ada", "Bo", 12.00, "Oslo"),
    (3, 5000, "Ada", "Ada", 50.00, "Malmö"),
    (4, 5999, "Ada", "Bo", 0.10, "Oslo"),
    (5, 6000, "Bo", "Ada", 100.00, "Riga"),
    (6, 9000, "Bo", "Ada", 15000.01, "Bern"),
    (7, 9500, "Cy", "Bo", 0.20, "Bern"),
]


def write_tables(spark, folder: str, copies: tuple[int, ...] = ()) -> str:
    """Write transfer_log and user_log below ``folder``; ``copies`` lists
    offsets delivered twice."""
    users = [(s, 0, n, at(ms), None if d else n, c, d) for s, ms, n, c, d in USERS]
    transfers = [(s, 0, cr, at(ms), a, de, cr, "date", loc)
                 for s, ms, cr, de, a, loc in TRANSFERS]
    transfers += [r for r in transfers if r[0] in copies]
    spark.createDataFrame(users, USER_LOG).coalesce(1).write.parquet(f"{folder}/user_log.parquet")
    spark.createDataFrame(transfers, TRANSFER_LOG).coalesce(1).write.parquet(
        f"{folder}/transfer_log.parquet")
    return folder
