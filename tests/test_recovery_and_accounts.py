"""Recovered keys and periods, accounts, changes between exports, and archives that are still to be downloaded."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

from compare import assert_same_rows
from ledgerlake.functions.parsing import MONEY
from ledgerlake.operators import accounts
from ledgerlake.operators.changes import export_changes

LINES = f"RegistroANS int, Trimestre string, Ano string, account string, VL_SALDO_INICIAL {MONEY}, ValorDespesas {MONEY}"


def _lines(spark, rows):
    return spark.createDataFrame([(*r[:4], Decimal(r[4]), Decimal(r[5])) for r in rows], LINES)


def test_subtotal_accounts_are_left_out_once(spark):
    codes = ["4", "41", "41", "411", "41999", "42", "14", None]
    got = accounts.facts_without_subtotals(_lines(spark, [(7, "1T", "2024", c, 0, 10) for c in codes] + [(0, "1T", "2024", "4", 0, 1)]))
    assert_same_rows(got.collect(), [(7, "1T", "2024", Decimal(50), Decimal(30), 2)])


def test_balances_are_compared_with_the_quarter_before_only(spark):
    rows = [
        (7, "4T", "2023", "41", 0, 5),
        (7, "4T", "2023", "42", 0, 8),
        (7, "1T", "2024", "41", 5, 6),
        (7, "1T", "2024", None, 1, 0),
        (7, "3T", "2024", "41", 9, 9),  # follows a gap
        (7, "N/A", "2024", "41", 9, 9),
    ]
    want = [(7, "1T", "2024", "42", Decimal(8), Decimal(0), Decimal(-8)), (7, "1T", "2024", None, Decimal(0), Decimal(1), Decimal(1))]
    assert_same_rows(accounts.balance_breaks(_lines(spark, rows)).collect(), want)


def test_number_style_is_no_change(spark):
    columns = (
        "export_row_id long, export_file string, line_no long, registroans string, cnpj string, razaosocial string, modalidade string, "
        "uf string, trimestre string, ano string, valordespesas string, totaldespesas string, mediatrimestral string, desviopadrao string"
    )
    row = lambda i, file, key, value, uf="SP": (i, file, i, key, None, "A", None, uf, "1T", "2.024", value, "1", None, "")
    rows = [
        row(1, "a", "310.042", "1.234,50"),
        row(2, "a", "5", "1"),
        row(3, "b", "310042", "1234,5"),
        row(4, "b", "6", "2"),
        row(5, "b", "6", "3"),  # a repeated key: the first line counts
        row(6, "c", "310042", "7", uf=None),
        row(7, "c", "6", "2"),
    ]
    got = export_changes(spark.createDataFrame(rows, columns)).collect()
    want = [
        ("b", 5, 2024, "1T", "removed", [], Decimal(1), None),
        ("b", 6, 2024, "1T", "added", [], None, Decimal(2)),
        ("c", 310042, 2024, "1T", "changed", ["uf", "valordespesas"], Decimal("1234.5"), Decimal(7)),
    ]
    assert_same_rows(got, want)
    assert export_changes(spark.createDataFrame([], columns)).collect() == []


def test_account_sums_are_dealt_over_as_many_parts_as_the_ledger_needs(spark):
    assert accounts.parts_for(spark.range(10)) == 1 and accounts.parts_for(spark.range(20_000_000)) > 20
    lines = _lines(spark, [(7, "1T", "2024", "4", 1, 10), (7, "2T", "2024", "4", 9, 10)])
    for query in (accounts.balance_breaks, accounts.facts_without_subtotals):
        assert query(lines, 40).rdd.getNumPartitions() == 40
