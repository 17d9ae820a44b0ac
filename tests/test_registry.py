"""The published registry file, the history of registrations and places within large groups."""

from __future__ import annotations

import datetime
import os
import tempfile

from compare import assert_same_rows
from ledgerlake.operators import registry
from ledgerlake.operators.ranking import ranked


def _files(**texts: str) -> str:
    folder = tempfile.mkdtemp(prefix="registry-")
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "wb") as f:
            f.write(text.encode("latin-1"))
    return folder


# Made-up registry files: blanks, case and accents in headers, other column orders, short and long lines, quoted fields.
FIRST = (
    " Registro_Operadora ;cnpj;Razão_Social;Modalidade;uf;Data_Registro_ANS\r\n"
    '310042;00000000000191;"SAÚDE ""A""; B ";Medicina;SP;2020-01-02\r\n'
    "310043;00000000000191;NEWER;Medicina;RJ;03/02/2021\r\n"
    "\r\n"
    "1;2;3;4;5;6;7\r\n"
    "310044;;;\r\n"
)
SECOND = "UF;RAZAO_SOCIAL;CNPJ;REGISTRO_OPERADORA\nMG;Ção;0123;5\n"


def test_history_ends_with_the_key_that_cleaning_keeps(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/operator_registry.parquet")
    current = registry.registry_history(raw).filter("is_current").select("CNPJ", "REGISTRO_OPERADORA").collect()
    kept = registry.clean_registry(raw).selectExpr("CNPJ", "cast(RegistroANS as string)").collect()
    assert_same_rows(current, [tuple(r) for r in kept])


def test_history_of_a_missing_tax_id(spark):
    columns = "line_no long, REGISTRO_OPERADORA string, CNPJ string, DATA_REGISTRO_ANS string"
    rows = [(1, "a", None, "2020-01-01"), (2, "b", None, None), (3, "c", None, "2021-01-01"), (4, "d", None, "2021-01-01"), (5, "a", None, "x")]
    got = registry.registry_history(spark.createDataFrame(rows, columns)).collect()
    day = lambda y: datetime.date(y, 1, 1)
    want = [
        (None, "b", 1, None, day(2020), False),
        (None, "a", 2, day(2020), day(2021), False),
        (None, "d", 3, day(2021), day(2021), False),
        (None, "c", 4, day(2021), None, True),
    ]
    assert_same_rows(got, want)


def test_ranks_of_groups_that_span_ranges(spark):
    rows = [(None if i % 3 else "a", i * 7919 % 1000) for i in range(1000)]
    got = ranked(spark.createDataFrame(rows, "g string, v int").repartition(5), "g", ["v"]).collect()
    want = []
    for g in (None, "a"):
        own = sorted(v for h, v in rows if h == g)
        want += [(g, v, i, len(own)) for i, v in enumerate(own)]
    assert_same_rows(got, want)
    assert ranked(spark.createDataFrame([], "g string, v int"), "g", ["v"]).collect() == []
