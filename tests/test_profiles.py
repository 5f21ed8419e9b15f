"""The exact profile of every feed column against DuckDB, and the values behind
failed checks."""

from __future__ import annotations

import os

import pytest
from ledgerline.plans import audits
from tests.helpers import duck


def test_exact_profile_of_every_column(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(folder)
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in audits.profile_columns_exact(spark, folder).collect()}
    columns = [(table, *row[:2]) for table in ("customer_feed", "account_feed", "card_feed", "txn_feed") for row in con.execute(f"DESCRIBE {table}").fetchall()]
    assert len(got) == len(columns)
    for table, column, kind in columns:
        counts = con.execute(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}").fetchone()
        moments = (None, None, None)
        if kind in ("BIGINT", "INTEGER", "DOUBLE"):
            number = f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"
            moments = con.execute(f"SELECT avg({number}), stddev_samp({number}), median({number}) FROM {table}").fetchone()
        found = got[table, column]
        assert found[:3] == counts, (table, column)
        assert [x is None for x in found[3:]] == [x is None for x in moments]
        assert [x for x in found[3:] if x is not None] == pytest.approx([x for x in moments if x is not None])
