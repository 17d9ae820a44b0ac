"""The API request log: parsing, and answering every logged request in batch against the served table.

Answering list requests is a search of many terms over many rows. Pairing every request with every row would grow as
requests x rows, so terms are looked up in an inverted index instead, which lists the line numbers of the served rows
under the 1-, 2- or 3-character substrings of their searchable fields. A term of up to three characters is answered by
its list; a longer one meets the rows listed under its first three, and a substring test confirms them. Positions of
matches within a term are then computed in fixed-width buckets of ``line_no`` (see ``positions_by_bucket``), so a term
matching most rows never sorts in one task. Only terms and line numbers are moved so far; each request finally fetches
the rows of its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators import serving
from ledgerlake.session import written

ROUTES = [
    ("list", r"^/api/operadoras$"),
    ("detail", r"^/api/operadoras/[^/]+$"),
    ("history", r"^/api/operadoras/[^/]+/despesas$"),
    ("growth", r"^/api/estatisticas/crescimento$"),
    ("by_state", r"^/api/estatisticas/despesas_uf$"),
    ("above_average", r"^/api/estatisticas/acima_media$"),
]

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 50
# Characters of a term by which it is looked up.
ANCHOR = 3
# Size in memory up to which a table is copied to all tasks, and what a row takes there besides its texts.
SHARED_BYTES = 16 << 20
ROW_BYTES = 64


def route_of(path: Column) -> Column:
    """The API route a path addresses, or 'other'."""
    expr = F.lit("other")
    for name, pattern in reversed(ROUTES):
        expr = F.when(path.rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def _decode(text: Column) -> Column:
    # Form decoding: '+' is a blank, %XX are UTF-8 bytes; a '%' that starts no escape stands for itself.
    return F.coalesce(F.try_url_decode(F.regexp_replace(text, "%(?![0-9a-fA-F]{2})", "%25")), text)


def _param(pairs: Column, name: str) -> Column:
    """The last value given for ``name`` among decoded (name, value) pairs, NULL when absent."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def _int_param(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request: route, operator key text, decoded q, page and limit, and whether it is valid."""
    pairs = F.transform(
        F.filter(F.split(F.coalesce(F.col("query"), F.lit("")), "&"), lambda p: p != ""),
        lambda p: F.struct(
            _decode(F.split(p, "=", 2)[0]).alias("name"),
            _decode(F.coalesce(F.try_element_at(F.split(p, "=", 2), F.lit(2)), F.lit(""))).alias("value"),
        ),
    )
    route = route_of(F.col("path"))
    is_list = route == "list"
    page_text, limit_text = _param(F.col("_pairs"), "page"), _param(F.col("_pairs"), "limit")
    page = F.when(is_list, F.when(page_text.isNull(), F.lit(DEFAULT_PAGE)).otherwise(_int_param(page_text)))
    limit = F.when(is_list, F.when(limit_text.isNull(), F.lit(DEFAULT_LIMIT)).otherwise(_int_param(limit_text)))
    parsed = requests.select("request_id", "requested_at", "path", pairs.alias("_pairs")).select(
        "request_id",
        "requested_at",
        route.alias("route"),
        F.when(route.isin("detail", "history"), F.regexp_extract("path", r"^/api/operadoras/([^/]+)", 1)).alias(
            "key_text"
        ),
        _param(F.col("_pairs"), "q").alias("q"),
        page.alias("page"),
        limit.alias("limit"),
    )
    page_ok = F.coalesce(F.col("page") >= 1, F.lit(False))
    limit_ok = F.coalesce(F.col("limit") >= 1, F.lit(False))
    return parsed.withColumn("valid", F.when(F.col("route") == "list", page_ok & limit_ok).otherwise(F.lit(True)))


def invalid_list_requests(requests: DataFrame) -> DataFrame:
    """List requests whose page or limit is not an integer of at least 1; they get no answer."""
    return parse_requests(requests).filter((F.col("route") == "list") & ~F.col("valid"))


def _grams(text: Column, lengths: list[int]) -> Column:
    """Substrings of the given lengths (1 to 3) of a text (empty for NULL)."""
    n = F.length(text)

    def of_length(k: int) -> Column:
        # One-argument lambdas only: a second parameter would receive the element index.
        starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: i + (k - 1) <= n)
        return F.coalesce(F.transform(starts, lambda i: F.substring(text, i, k)), F.array().cast("array<string>"))

    return F.concat(*[of_length(k) for k in lengths]) if lengths else F.array().cast("array<string>")


def shared(table: DataFrame, width: Column) -> DataFrame:
    """A written table, marked to be copied to all tasks if its rows, of ``width`` bytes each, are small in memory.

    Otherwise both sides of the join are shuffled. Spark alone would go by the size of the files, in which repeated texts
    and lists take a small part of their room in memory.
    """
    size = table.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(table) if size <= SHARED_BYTES else table.hint("merge")


def substring_index(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """(gram, line_no): the served rows whose name, key text or tax id holds each substring of the given lengths."""
    return texts.select("line_no", F.explode(F.array_distinct(F.concat(*[_grams(F.col(f), lengths) for f in ("name", "key", "cnpj")]))).alias("gram"))


def term_matches(served: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, line_no) for every distinct lower-cased term and every row it matches.

    ``terms`` has one column ``term``; the empty term matches every row. Line numbers are unique among served rows.
    """
    anchors = terms.filter(F.col("term") != "").select("term", F.substring("term", 1, ANCHOR).alias("gram"))
    # The index holds only substrings as long as some anchor: at most three lengths, gathered on the driver, so a log
    # of long terms costs one substring per position instead of three.
    lengths = sorted(r[0] for r in anchors.select(F.length("gram")).distinct().collect())
    # Written first, so that a text is lower-cased once and not again for each of its substrings.
    texts = written(served.select("line_no", F.lower("razaosocial").alias("name"), serving.key_text().alias("key"), "cnpj"), "search-texts")
    # The index is many times larger than the texts it is made from, so it is never the side that is copied to all tasks.
    found = substring_index(texts, lengths).join(shared(anchors, F.octet_length("term") + ROW_BYTES), "gram")
    listed = written(found.select("term", "line_no"), "term-candidates")
    whole = F.length("term") <= ANCHOR
    term = F.col("term")
    confirmed = listed.filter(~whole).join(texts.hint("merge"), "line_no").filter(
        F.col("name").contains(term) | F.col("key").contains(term) | F.col("cnpj").contains(term)
    )
    # The empty term matches every row: an equi-join on the empty text, present only if a request has no term.
    # That side holds at most one row, so it is broadcast and the served rows are not shuffled.
    empty_term = F.broadcast(terms.filter(F.col("term") == ""))
    every = texts.select("line_no", F.lit("").alias("none")).join(empty_term, F.col("term") == F.col("none"))
    return listed.filter(whole).unionByName(confirmed.select("term", "line_no")).unionByName(every.select("term", "line_no"))


def positions_by_bucket(df: DataFrame, group: str, order: str, bucket_width: int = 4096) -> DataFrame:
    """Adds ``position``: the 1-based rank of each row by the integer ``order`` within its ``group``.

    Rows are cut into buckets of ``bucket_width`` consecutive ``order`` values. Counts per (group, bucket) give
    each bucket its starting offset, and rows are numbered only within their bucket, so no window ever holds
    more than ``bucket_width`` rows however large a group is.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    counts = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(group, "_bucket").orderBy(order)
    return (
        bucketed.join(offsets.hint("merge"), [group, "_bucket"])
        .withColumn("position", (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def answer_list_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Every valid list request answered as ``list_entities`` would: its page, limit, total and page records.

    A page that several requests ask for is put together once. Every table between the steps is written, and joined by
    shuffling unless it is known to be small, so the driver never holds more than a bounded part of any.
    """
    listed = parse_requests(requests).filter(F.col("route") == "list")
    listed = listed.select("request_id", "page", "limit", F.lower(F.coalesce(F.col("q"), F.lit(""))).alias("term"))
    asked = written(listed, "list-requests").filter("page >= 1 and limit >= 1")
    terms = written(asked.select("term").distinct(), "terms")
    # Two numbers and a term for each match, written once for the totals and the pages.
    matches = written(positions_by_bucket(written(term_matches(served, terms), "term-matches"), "term", "line_no"), "term-positions")
    totals = written(matches.groupBy("term").agg(F.count(F.lit(1)).alias("total")), "term-totals")
    page_key = ["term", "page", "limit"]
    wanted = asked.select(*page_key).distinct().join(shared(totals, F.octet_length("term") + ROW_BYTES), "term", "left")
    wanted = written(wanted.withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint")), "pages-asked")
    start = (F.col("page").cast("bigint") - 1) * F.col("limit") + 1
    stop = F.least(F.col("page").cast("bigint") * F.col("limit"), F.col("total"))
    places = wanted.filter(start <= stop).select(*page_key, F.explode(F.sequence(start, stop)).alias("position"))
    record = F.struct(*[F.col(src).alias(dst) for dst, src in serving.LIST_FIELDS])
    filled = (
        places.join(matches.hint("merge"), ["term", "position"])
        .join(served.select("line_no", record.alias("r")).hint("merge"), "line_no")
        .groupBy(*page_key)
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "r"))), lambda x: x["r"]).alias("data"))
    )
    empty = F.array().cast(filled.schema["data"].dataType)
    pages = wanted.join(filled.hint("merge"), page_key, "left").withColumn("data", F.coalesce(F.col("data"), empty))
    pages = shared(written(pages, "pages"), F.octet_length("term") + ROW_BYTES * (F.size("data") * len(serving.LIST_FIELDS) + 1))
    return asked.join(pages, page_key).select("request_id", "page", "limit", "total", "data")


def _detail_rows(served: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("razaosocial", "uf"), F.col("line_no"))
    return served.groupBy("registroans").agg(first.alias("f"), F.sum("valordespesas").cast("decimal(38,2)").alias("t")).select(
        serving.key_text().alias("key_text"),
        F.col("registroans").alias("RegistroANS"),
        F.col("f.razaosocial").alias("RazaoSocial"),
        F.col("f.uf").alias("UF"),
        F.col("t").alias("TotalDespesas"),
    )


def answer_detail_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Every operator-detail request answered; ``found`` is false for keys matching no served row."""
    asked = parse_requests(requests).filter(F.col("route") == "detail").select("request_id", "key_text")
    joined = asked.join(_detail_rows(served), "key_text", "left")
    return joined.select(
        "request_id",
        F.col("RegistroANS").isNotNull().alias("found"),
        "RegistroANS",
        "RazaoSocial",
        "UF",
        "TotalDespesas",
    )


def answer_history_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Every expense-history request answered with the operator's served quarters in line order."""
    item = F.struct(
        F.col("ano").alias("Ano"),
        F.col("trimestre").alias("Trimestre"),
        F.col("valordespesas").alias("ValorDespesas"),
        F.col("mediatrimestral").alias("MediaTrimestral"),
        F.col("desviopadrao").alias("DesvioPadrao"),
    )
    histories = served.groupBy(serving.key_text().alias("key_text")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", item.alias("h")))), lambda x: x["h"]).alias("history")
    )
    asked = parse_requests(requests).filter(F.col("route") == "history").select("request_id", "key_text")
    empty = F.array().cast(histories.schema["history"].dataType)
    return asked.join(histories, "key_text", "left").select(
        "request_id", F.coalesce(F.col("history"), empty).alias("history")
    )


def statistics_answers(served: DataFrame) -> DataFrame:
    """The three statistics answers of the served table, one row per route."""
    growth = serving.top_growth_serving(served).withColumn("_o", F.row_number().over(
        Window.orderBy(F.desc("crescimento_percentual"), "registroans", "razaosocial")))
    states = serving.region_distribution_serving(served).withColumn("_o", F.row_number().over(
        Window.orderBy(F.desc("total_despesas_uf"), "uf")))
    above = serving.above_average_serving(served).withColumn(
        "_o",
        F.struct(
            (-F.col("trimestres_acima_media")).alias("a"),
            (-F.col("total_despesas_acima_media")).alias("b"),
            F.col("registroans").alias("c"),
            F.col("razaosocial").alias("d"),
        ),
    )
    parts = []
    for route, df in (("growth", growth), ("by_state", states), ("above_average", above)):
        rows = df.select(*[c for c in df.columns if c != "_o"], "_o")
        payload = rows.drop("_o")
        ranked = F.array_sort(F.collect_list(F.struct(F.col("_o").alias("o"), F.struct(*payload.columns).alias("r"))))
        parts.append(
            rows.agg(F.to_json(F.transform(ranked, lambda x: x["r"]), {"ignoreNullFields": "false"}).alias("answer")).select(
                F.lit(route).alias("route"), "answer"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def answer_stats_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Every statistics request answered with the JSON rows of its analysis of the served table."""
    asked = parse_requests(requests).filter(F.col("route").isin("growth", "by_state", "above_average"))
    return asked.select("request_id", "route").join(statistics_answers(served), "route").select(
        "request_id", "route", "answer"
    )
