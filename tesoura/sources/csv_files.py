"""Readers for the shop system's CSV exports: sales reports and service catalogs.

Both read every ``*.csv`` below a root folder in one scan.  Fields are bound
by the header name of each file (exports do not agree on column order).  Rows
with fewer fields than their header are rejected and returned separately, or
kept with their missing fields empty; rows with more keep their named fields.
Empty fields read as ''.

Large files are read by many tasks.  A quoted field may span lines, so the
start of a byte range does not tell whether it lies inside one.  Each line is
therefore known by what it does to that question (leaves it as it is, turns
it, or settles it), these effects are combined per byte range and then over
the ranges of a file, and only then are records numbered and parsed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoura.functions.text import strip_ws
from tesoura.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from tesoura.sources.storage import materialize, materialize_counted

# Sales report header names and the columns they feed.
SALES_HEADERS = {
    "Data": "service_date",
    "Cód. Comanda": "order_code",
    "Serviço": "service_name",
    "Categoria": "category",
    "Qts": "quantity",
    "Preço Uni.": "unit_price",
    "Total": "total_amount",
    "Saldo": "balance",
    "Colaborador": "professional_name",
    "Cliente": "client_name",
    "CPF": "client_cpf",
    "Email": "client_email",
    "Telefone": "client_phone",
    "Forma Pagto": "payment_method",
}

# Service catalog header names and the columns they feed.
CATALOG_HEADERS = {
    "Nome": "service_name",
    "Categoria": "category",
    "Preço": "price",
    "Custo": "cost",
    "Tempo": "duration",
    "Comissão": "commission",
}

CORRUPT = "_corrupt_record"

# What a quoted field holds up to its end: anything but a quote, or two quotes for one.
QUOTED = r'(?:[^"]++|"")*+"'


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def _field_count(raw: Column, sep: str) -> Column:
    """Fields in a raw CSV record: separators outside quoted sections, plus one."""
    unquoted = F.regexp_replace(raw, f'"{QUOTED}', "")
    return F.size(F.split(unquoted, f"[{sep}]", -1))


def _ends_quoted(line: Column, sep: str) -> Column:
    """Whether a line that begins outside quotes ends inside a quoted field."""
    closed = f'(?:^|(?<=[{sep}]))"{QUOTED}(?=[{sep}]|\\r?$)'
    return F.regexp_replace(line, closed, "").rlike(f'(?:^|[{sep}])"')


def _with_effect(lines: DataFrame, sep: str) -> DataFrame:
    """Add what a line does to being inside quotes (0 or 1): ``fixed``, the state it always ends in, or else whether it turns it, ``turn``.

    Only lines with a quote are looked into; the others change nothing.
    """
    line, outside, inside = F.col("line"), F.col("from_outside"), F.col("from_inside")
    rest = F.regexp_replace(line, f"^{QUOTED}", "x")
    ends = {"from_outside": _ends_quoted(line, sep), "from_inside": ~line.rlike(f"^{QUOTED}") | _ends_quoted(rest, sep)}
    looked_into = lines.withColumns({name: F.when(line.contains('"'), end) for name, end in ends.items()})
    return looked_into.withColumns(
        {"fixed": F.when(outside == inside, outside.cast("int")), "turn": F.when(outside & ~inside, 1).otherwise(0)}
    ).drop("from_outside", "from_inside")


def _with_state(df: DataFrame, by: list[str], order: str) -> DataFrame:
    """Combine the effects ``fixed`` and ``turn`` of the rows before each one, in order.

    Adds ``base`` and ``turns`` (before the row), ``next_base`` and
    ``next_turns`` (after it) for ``_state``.
    """
    w = Window.partitionBy(*by).orderBy(order)
    summed = df.withColumn("next_turns", F.sum("turn").over(w))
    last = F.last(F.when(F.col("fixed").isNotNull(), F.col("fixed") - F.col("next_turns")), ignorenulls=True)
    return summed.withColumn("next_base", last.over(w)).withColumns(
        {"base": F.lag("next_base").over(w), "turns": F.coalesce(F.lag("next_turns").over(w), F.lit(0))}
    )


def _state(start: Column | int, base: str = "base", turns: str = "turns") -> Column:
    """Inside quotes (1) or not (0), for rows whose group began in state ``start``."""
    first = F.lit(start) if isinstance(start, int) else start
    return F.pmod(F.coalesce(F.col(base), first) + F.col(turns), F.lit(2))


def _fields(text: Column, width: int, sep: str) -> Column:
    """The fields of a CSV record with up to ``width`` of them, empty ones NULL, and the record itself if it has another number."""
    schema = ", ".join([f"_c{i} string" for i in range(width)] + [f"{CORRUPT} string"])
    options = {"sep": sep, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    listed = lambda row: F.array(*[row[f"_c{i}"] for i in range(width)], row[CORRUPT])
    # Within a function, the record is parsed once for all its fields.
    return F.transform(F.array(F.from_csv(text, F.lit(schema), options)), listed)[0]


def _records(
    spark: SparkSession, root: str, sep: str, encoding: str, read_header: Callable[[Column, int], Column], least: int
) -> tuple[DataFrame, int]:
    """CSV records below ``root`` with the widest header's number of columns, ``least`` at least.

    A record has ``file`` (path), ``line_no`` (the header is 1; blank lines do
    not count), ``header`` (what ``read_header`` takes from the file's first
    line, given that number) and ``record`` (its text).
    """
    lines = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(root)
        .select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"), F.decode(F.col("value").cast("binary"), encoding).alias("line"),
        )
    )
    placed = _with_state(_with_effect(lines, sep), ["file", "block"], "seq")
    filled, upto = ~F.col("line").isin("", "\r"), Window.partitionBy("file", "block").orderBy("seq")
    # How many records begin up to each line, for both states that its range may begin in.
    for start in (0, 1):
        placed = placed.withColumn(f"begun_{start}", F.sum((filled & (_state(start) == 0)).cast("long")).over(upto))
    # Stored, as the ranges are summed up before the records can be numbered.
    placed = materialize(placed.drop("fixed", "turn"))
    end = F.max_by(F.struct("next_base", "next_turns", "begun_0", "begun_1"), "seq").alias("end")
    first = F.min_by(F.when(F.col("block") == 0, F.col("line")), F.when(filled, F.col("seq"))).alias("header")
    ranges = placed.groupBy("file", "block").agg(end, first).select("file", "block", "end.*", "header").withColumns(
        {
            "fixed": F.when(F.col("next_base").isNotNull(), _state(0, "next_base", "next_turns")),
            "turn": F.when(F.col("next_base").isNull(), F.col("next_turns") % 2).otherwise(0),
        }
    ).drop("next_base", "next_turns")
    in_file = Window.partitionBy("file").orderBy("block")
    begun = F.when(F.col("inside") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    ranges, n_ranges = materialize_counted(
        _with_state(ranges, ["file"], "block").withColumn("inside", _state(0))
        .select(
            "file", "block", "inside",
            F.coalesce(F.sum(begun).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.regexp_replace(F.first("header", ignorenulls=True).over(in_file), "^\ufeff|\\r$", "").alias("header"),
        )
    )
    width = max(least, ranges.agg(F.max(_field_count(F.col("header"), sep))).first()[0] or 0)
    ranges = ranges.withColumn("header", read_header(F.col("header"), width))
    inside = F.col("inside")
    numbered = lookup_join(placed, ranges, ["file", "block"], "inner", small=n_ranges <= MAX_BROADCAST_ROWS).select(
        "file", "header", "block", "seq", "line",
        (F.col("before") + F.when(inside == 0, F.col("begun_0")).otherwise(F.col("begun_1"))).alias("line_no"),
        _state(inside).alias("continues"), _state(inside, "next_base", "next_turns").alias("goes_on"),
    )
    whole = numbered.filter(filled & (F.col("continues") == 0) & (F.col("goes_on") == 0))
    # Only records that span lines are put together by a shuffle.
    parts = numbered.filter((F.col("continues") == 1) | (F.col("goes_on") == 1)).groupBy("file", "header", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "seq", "line"))).alias("parts")
    )
    joined = parts.select("file", "header", "line_no", F.array_join(F.col("parts.line"), "\n").alias("record"))
    records = whole.select("file", "header", "line_no", F.col("line").alias("record")).unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", "\\r$", "")), width


def read_export_csv(
    spark: SparkSession,
    root: str,
    headers: dict[str, str],
    sep: str = ",",
    encoding: str = "UTF-8",
    clean_header=None,
    keep_short: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of every CSV export below ``root``.

    ``rows`` has source_file (relative to ``root``), line_no (the record's
    number in its file; the header is 1) and one string column per entry of
    ``headers``; other columns of a file are left out.  ``rejected`` has
    source_file, line_no, reason and fields (the record as written) for rows
    too short for their header (``short_row``; with ``keep_short`` they are
    among ``rows``, missing fields empty) and all rows of files whose header
    lacks one of ``headers`` (``missing_column``).
    """

    def places(header: Column, width: int) -> Column:
        """How many columns a header has, and where among them those of ``headers`` are (0: nowhere)."""
        names = F.filter(F.slice(_fields(header, width, sep), 1, width), lambda x: x.isNotNull())
        names = names if clean_header is None else F.transform(names, clean_header)
        return F.struct(F.size(names).alias("size"), F.array(*[F.array_position(names, h).cast("int") for h in headers]).alias("at"))

    records, width = _records(spark, root, sep, encoding, places, len(headers))
    base = _qualified(spark, root)
    quoted = F.col("record").contains('"')
    data = records.filter("line_no > 1").select(
        F.url_decode(F.substring("file", len(base) + 2, 1 << 20)).alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"), "record", "header",
        # Most records have no quotes, and their fields are what lies between separators.
        F.when(quoted, _fields(F.col("record"), width, sep)).otherwise(F.split("record", sep, -1)).alias("_fields"),
    )
    too_few = F.get("_fields", F.lit(width)).isNotNull() & (_field_count(F.col("record"), sep) < F.col("header.size"))
    short = F.when(quoted, too_few).otherwise(F.size("_fields") < F.col("header.size"))
    incomplete = F.array_contains("header.at", 0)
    bad = incomplete if keep_short else short | incomplete
    cols = []
    for i, col in enumerate(headers.values()):
        at = F.col("header.at")[i]
        cols.append(F.coalesce(F.when(at > 0, F.get("_fields", at - 1)), F.lit("")).alias(col))
    reason = F.when(incomplete, "missing_column").otherwise("short_row")
    # Parsed once for all that reads the rows or the rejected ones.
    stored = materialize(
        data.withColumn("bad", bad).select(
            "source_file", "line_no", *cols, F.when(F.col("bad"), reason).alias("reason"), F.when(F.col("bad"), F.col("record")).alias("fields")
        )
    )
    return stored.filter("reason is null").select("source_file", "line_no", *headers.values()), stored.filter(
        "reason is not null"
    ).select("source_file", "line_no", "reason", "fields")


def read_sales_csv(spark: SparkSession, root: str, keep_short: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sales report exports: UTF-8, comma-separated, bound by header name."""
    return read_export_csv(spark, root, SALES_HEADERS, keep_short=keep_short)


def read_catalog_csv(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Catalog exports: ISO-8859-1, semicolon-separated; header names lose outer white space and quotes.

    A short row is a service whose missing fields are empty.
    """
    return read_export_csv(
        spark,
        root,
        CATALOG_HEADERS,
        sep=";",
        encoding="ISO-8859-1",
        clean_header=lambda h: F.replace(strip_ws(h), F.lit('"'), F.lit("")),
        keep_short=True,
    )


def with_line_ids(rows: DataFrame, root: str = "") -> DataFrame:
    """Add ``line_id``, the same for a row in every run, and ``line_order``, by which loads rank duplicates.

    The id is a hash of the file's path (``root`` and source_file) and the
    row's number in it, so rows of different folders do not share one, and a
    folder that is read again gives the same ids.
    """
    base = _qualified(rows.sparkSession, root) if root else ""
    line_id = F.xxhash64(F.concat(F.lit(f"{base}/"), F.col("source_file")), F.col("line_no").cast("long"))
    return rows.withColumns({"line_id": line_id.bitwiseAND((1 << 63) - 1), "line_order": F.struct("source_file", "line_no")})
